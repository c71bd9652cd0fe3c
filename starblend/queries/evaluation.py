"""Queries that evaluate collaborative filtering (CF) and blend it with a training-free profile model."""

from pyspark.sql import DataFrame, SparkSession

from starblend.operators import blend, evaluation
from starblend.operators.item_cf import NeighborIndex, item_cf_predict
from starblend.operators.ratings import current_ratings, filter_valid_stars
from starblend.queries import inputs
from starblend.sources.scratch import materialize


def _profile_model(spark: SparkSession, data_dir: str, pairs: DataFrame) -> DataFrame:
    return blend.clip_predictions(
        blend.profile_score(pairs, *inputs.profiles(spark, data_dir)), "raw_score"
    )


def _truth_with_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = filter_valid_stars(inputs.labelled_pairs(spark, data_dir))
    predictions = NeighborIndex.build(
        inputs.ratings(spark, data_dir), targets=labels
    ).answer(labels)
    return evaluation.match_truth(predictions, labels, "cf_prediction")


def clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's profile-average score, before and after clipping to the rating scale."""
    return _profile_model(spark, data_dir, inputs.requests(spark, data_dir))


def hybrid_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the profile score with the CF prediction, whose weight increases with its neighbor count."""
    scored = item_cf_predict(
        inputs.ratings(spark, data_dir), inputs.requests(spark, data_dir)
    )
    scored = materialize(scored.drop("source"), "cf-predictions")
    return blend.hybrid_blend(
        _profile_model(spark, data_dir, scored).drop("raw_score"),
        blend.largest_support(scored),
    )


def prediction_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the CF predictions on the labelled pairs."""
    return evaluation.prediction_rmse(
        _truth_with_predictions(spark, data_dir), "cf_prediction"
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CF predictions by absolute error, in one-star buckets."""
    return evaluation.error_histogram(
        _truth_with_predictions(spark, data_dir), "cf_prediction"
    )


def cf_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and RMSE across a range of neighbor similarity thresholds."""
    return evaluation.threshold_sweep(
        inputs.ratings(spark, data_dir), inputs.labelled_pairs(spark, data_dir)
    )


def cf_error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CF error by neighbor count to check the blend's assumption that more neighbors improve accuracy."""
    labels = filter_valid_stars(inputs.labelled_pairs(spark, data_dir))
    return evaluation.error_by_support(
        item_cf_predict(inputs.ratings(spark, data_dir), labels)
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DCG@5 and NDCG@5 for each user's labelled businesses, ranked by CF prediction."""
    labels = current_ratings(inputs.labelled_pairs(spark, data_dir))
    scored = materialize(
        item_cf_predict(inputs.ratings(spark, data_dir), labels), "cf-predictions"
    )
    return evaluation.ranking_quality(scored, "cf_prediction")
