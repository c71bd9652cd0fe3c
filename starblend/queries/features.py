"""Queries that compute model features from each feed and combine them into feature tables."""

from pyspark.sql import DataFrame, SparkSession

from starblend.operators import checkins, features
from starblend.operators.ratings import USER
from starblend.plans.feature_store import FeatureStore
from starblend.queries import inputs
from starblend.queries.inputs import AS_OF
from starblend.sources.scratch import new_scratch_path
from starblend.sources.tables import Feeds, read_table


def user_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract average stars, review count and account age from each user's latest profile."""
    return features.user_profile_features(
        read_table(spark, data_dir, "user_profiles"), AS_OF
    )


def item_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract stars, review count and open status from each business's latest profile."""
    return features.item_profile_features(inputs.business_profiles(spark, data_dir))


def item_reaction_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean useful, funny and cool votes per review for each business."""
    return features.item_reaction_means(read_table(spark, data_dir, "reviews"))


def item_photo_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct photos per business."""
    return features.item_photo_counts(read_table(spark, data_dir, "photos"))


def checkin_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each business's check-ins by day of week and by hour of day."""
    return checkins.checkin_histograms(read_table(spark, data_dir, "checkins"))


def checkin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute check-in volume, peak day of week and peak hour for each business."""
    return checkins.checkin_features(read_table(spark, data_dir, "checkins"))


def user_tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tip recency and the number of distinct businesses tipped for each user."""
    return features.user_tip_features(read_table(spark, data_dir, "tips"), AS_OF)


def item_tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tips and distinct tip authors per business."""
    return features.item_tip_features(read_table(spark, data_dir, "tips"))


def user_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five user features to the feature store under their as-of date and read them back."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    user_features = store.write_users(Feeds.read(spark, data_dir), AS_OF)
    return store.user_history().select(USER, "as_of", *user_features.columns[1:])


def item_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 13 business features to the feature store and read them back."""
    return FeatureStore(spark, new_scratch_path(spark, "feature-store")).write_items(
        Feeds.read(spark, data_dir)
    )


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 18 model features to each requested pair."""
    return inputs.feature_tables(spark, data_dir).attach(
        inputs.requests(spark, data_dir)
    )


def pair_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the 18 model features and the 16 business and user rating statistics to each requested pair."""
    return inputs.feature_tables(spark, data_dir, extended=True).attach(
        inputs.requests(spark, data_dir)
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set, with a label and an 18-element feature array per rating."""
    return features.feature_vectors(
        inputs.ratings(spark, data_dir), inputs.feature_tables(spark, data_dir)
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rating with its 18 features as of the start of that day and read the table back."""
    store = FeatureStore(spark, new_scratch_path(spark, "feature-store"))
    return store.write_dated_ratings(
        inputs.ratings(spark, data_dir), Feeds.read(spark, data_dir)
    )
