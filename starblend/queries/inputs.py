"""Input loaders and date constants shared by the built-in queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starblend.operators.boosting import BoostingSettings
from starblend.operators.features import FeatureTables
from starblend.operators.ratings import PAIR, rating_matrix
from starblend.plans.hybrid import FeatureModel
from starblend.sources.scratch import new_scratch_path
from starblend.sources.tables import Feeds, read_table

# Fixed reference date for day-count features, so that reruns are reproducible.
AS_OF = date(2024, 2, 1)
# Records loaded on or after this date form the incremental batch used to refresh stored tables.
INCREMENT_START = date(2024, 1, 1)


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training ratings."""
    return read_table(spark, data_dir, "ratings")


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating matrix from the latest rating for each user-business pair."""
    return rating_matrix(ratings(spark, data_dir))


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs to score with their ground-truth ratings, for evaluation."""
    return read_table(spark, data_dir, "score_pairs").select("seq", *PAIR, "stars")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pairs to score, dropping `stars` to prevent label leakage."""
    return labelled_pairs(spark, data_dir).drop("stars")


def business_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all versions of the business profiles."""
    return read_table(spark, data_dir, "business_profiles")


def profiles(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read all versions of the user profiles and business profiles."""
    return read_table(spark, data_dir, "user_profiles"), business_profiles(
        spark, data_dir
    )


def feature_tables(
    spark: SparkSession, data_dir: str, extended: bool = False
) -> FeatureTables:
    """Build the user and business feature tables."""
    return FeatureTables.build(Feeds.read(spark, data_dir), AS_OF, extended)


def train_and_reload_model(
    spark: SparkSession, data_dir: str, boosting: BoostingSettings
) -> FeatureModel:
    """Train a model on the ratings, save it and return the reloaded model."""
    model = FeatureModel.train(
        ratings(spark, data_dir), feature_tables(spark, data_dir), boosting
    )
    return model.stored_at(new_scratch_path(spark, "model"))
