"""Queries over raw feed files, which are unpacked from the delivery stored in the `feed_lines` table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starblend.operators.boosting import BoostingSettings
from starblend.operators.item_cf import item_cf_predict
from starblend.operators.ordering import number_rows
from starblend.plans import file_jobs
from starblend.plans.hybrid import HybridSettings
from starblend.queries import inputs
from starblend.queries.inputs import AS_OF
from starblend.sources import feeds, predictions
from starblend.sources.delivery import Delivery, rejected_lines, unpack_delivery
from starblend.sources.feeds import JSON_FEEDS, PAIRS, RATINGS, Feed
from starblend.sources.scratch import materialize, new_scratch_path, write_and_read
from starblend.sources.tables import read_table


def _unpack_feeds(
    spark: SparkSession, data_dir: str, selected_feeds: Sequence[Feed]
) -> str:
    folder = new_scratch_path(spark, "delivery")
    unpack_delivery(read_table(spark, data_dir, "feed_lines"), folder, selected_feeds)
    return folder


def _read_accepted_rows(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    folder = _unpack_feeds(spark, data_dir, [feed])
    return Delivery.read(
        spark, {feed: f"{folder}/{feed.file_name}"}, f"{folder}/quarantine"
    ).accepted(feed.name)


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the ratings CSV."""
    return _read_accepted_rows(spark, data_dir, RATINGS)


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the CSV of pairs to score and number them in file order."""
    numbered = number_rows(
        _read_accepted_rows(spark, data_dir, PAIRS), "line_no", "pair_no"
    )
    return numbered.select("line_no", "pair_no", *PAIRS.columns)


def read_user_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the user profile feed."""
    return _read_accepted_rows(spark, data_dir, feeds.USERS)


def read_business_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the business profile feed."""
    return _read_accepted_rows(spark, data_dir, feeds.BUSINESSES)


def read_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stars and vote counts from the valid records in the review feed."""
    return _read_accepted_rows(spark, data_dir, feeds.REVIEWS)


def read_photo_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the photo feed."""
    return _read_accepted_rows(spark, data_dir, feeds.PHOTOS)


def read_checkin_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the check-in feed, preserving the source order of their counts."""
    return _read_accepted_rows(spark, data_dir, feeds.CHECKINS)


def read_tip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records from the tip feed."""
    return _read_accepted_rows(spark, data_dir, feeds.TIPS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid feed lines and their rejection reasons to a quarantine table and read it back."""
    return write_and_read(
        rejected_lines(read_table(spark, data_dir, "feed_lines")),
        new_scratch_path(spark, "quarantine"),
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collaborative filtering predictions to a single ordered CSV file and read it back."""
    scored = item_cf_predict(
        inputs.ratings(spark, data_dir), inputs.requests(spark, data_dir)
    )
    path = f"{new_scratch_path(spark, 'output')}/predictions.csv"
    predictions.write_predictions(
        materialize(scored, "cf-predictions"), path, "cf_prediction"
    )
    return predictions.read_predictions(spark, path)


def cf_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collaborative filtering job on the ratings and pairs CSVs and write a predictions file."""
    folder = _unpack_feeds(spark, data_dir, [RATINGS, PAIRS])
    return file_jobs.run_cf_job(
        spark,
        f"{folder}/{RATINGS.file_name}",
        f"{folder}/{PAIRS.file_name}",
        f"{folder}/predictions.csv",
    )


def predictions_file_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a predictions file and compute its RMSE and error distribution against the labels in the pairs file."""
    folder = _unpack_feeds(spark, data_dir, [RATINGS, PAIRS])
    pairs_path = f"{folder}/{PAIRS.file_name}"
    output_path = f"{folder}/predictions.csv"
    file_jobs.run_cf_job(
        spark, f"{folder}/{RATINGS.file_name}", pairs_path, output_path
    )
    return file_jobs.evaluate_predictions_file(spark, output_path, pairs_path)


def feed_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write feature tables from the JSON feeds and return the features for each requested pair."""
    folder = _unpack_feeds(spark, data_dir, [PAIRS, *JSON_FEEDS])
    return file_jobs.run_feature_job(
        spark, folder, f"{folder}/{PAIRS.file_name}", AS_OF, f"{folder}/features"
    )


def hybrid_rating_job(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Run the hybrid job on all eight feed files and write a predictions file."""
    folder = _unpack_feeds(spark, data_dir, [RATINGS, PAIRS, *JSON_FEEDS])
    return file_jobs.run_hybrid_job(
        spark,
        folder,
        f"{folder}/{PAIRS.file_name}",
        f"{folder}/predictions.csv",
        HybridSettings(AS_OF, boosting),
    )
