"""Top-N business recommendations and category-based rating predictions."""

from pyspark.sql import DataFrame, SparkSession

from starblend.operators import content, hit_rate, recommend
from starblend.queries import inputs


def item_cf_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten open, unrated businesses per user, similar to those the user rated highly."""
    return recommend.item_cf_top_n(
        inputs.matrix(spark, data_dir), inputs.business_profiles(spark, data_dir)
    )


def content_match_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each requested pair from the user's ratings in the business's categories."""
    return content.content_match_predict(
        inputs.ratings(spark, data_dir),
        inputs.business_profiles(spark, data_dir),
        inputs.requests(spark, data_dir),
    )


def content_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten open businesses in each user's main city, ranked by category preference."""
    return content.content_top_n(
        inputs.ratings(spark, data_dir), inputs.business_profiles(spark, data_dir)
    )


def city_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated open businesses per city, for cold-start users."""
    return recommend.city_top_items(
        inputs.ratings(spark, data_dir), inputs.business_profiles(spark, data_dir)
    )


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each open business is recommended and how many users rated it."""
    matrix = inputs.matrix(spark, data_dir)
    profiles = inputs.business_profiles(spark, data_dir)
    return recommend.recommendation_exposure(
        recommend.item_cf_top_n(matrix, profiles), matrix, profiles
    )


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare recommenders by top-10 hit rate, where a hit is a business the user later rated four stars or more."""
    training_data = inputs.ratings(spark, data_dir), inputs.business_profiles(
        spark, data_dir
    )
    return hit_rate.compare_recommenders(
        *training_data, inputs.labelled_pairs(spark, data_dir)
    )
