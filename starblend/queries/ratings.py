"""Queries for the rating matrix, its per-user and per-business aggregates, and review rating statistics."""

from pyspark.sql import DataFrame, SparkSession

from starblend.operators import rating_stats, ratings
from starblend.operators.ratings import ITEM, USER
from starblend.queries import inputs
from starblend.sources.tables import read_table


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating and version count for each user-business pair."""
    return ratings.latest_ratings(inputs.ratings(spark, data_dir))


def item_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the users who rated each business."""
    return ratings.baskets(inputs.ratings(spark, data_dir), ITEM, USER).toDF(
        ITEM, "user_ids", "n_users"
    )


def item_basket_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the users who rated each business in pages of 1,000, for baskets too large for one row."""
    return ratings.paginate_baskets(inputs.ratings(spark, data_dir), ITEM, USER).toDF(
        ITEM, "page", "user_ids"
    )


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the businesses rated by each user."""
    return ratings.baskets(inputs.ratings(spark, data_dir), USER, ITEM).toDF(
        USER, "business_ids", "n_items"
    )


def user_basket_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the businesses rated by each user in pages of 1,000, for baskets too large for one row."""
    return ratings.paginate_baskets(inputs.ratings(spark, data_dir), USER, ITEM).toDF(
        USER, "page", "business_ids"
    )


def item_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating for each business."""
    return ratings.mean_ratings(inputs.ratings(spark, data_dir), ITEM)


def user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating given by each user."""
    return ratings.mean_ratings(inputs.ratings(spark, data_dir), USER)


def default_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global fallback rating as the mean of the per-business means."""
    return ratings.default_rating(inputs.ratings(spark, data_dir))


def cold_start_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested pair's cold-start status and the fallback rating to use if it has no neighbors."""
    return ratings.cold_start_fallback(
        inputs.ratings(spark, data_dir), inputs.requests(spark, data_dir)
    )


def rating_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the most frequent review rating for each user and each business."""
    return rating_stats.rating_mode(read_table(spark, data_dir, "reviews"))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of the review ratings for each business."""
    return rating_stats.item_rating_stats(read_table(spark, data_dir, "reviews"))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute descriptive statistics of the review ratings for each user."""
    return rating_stats.user_rating_stats(read_table(spark, data_dir, "reviews"))
