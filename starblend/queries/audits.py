"""Data quality reports on the input tables and features."""

from pyspark.sql import DataFrame, SparkSession

from starblend.operators import audits
from starblend.operators.joins import repartition_if_small
from starblend.queries import inputs
from starblend.sources.tables import read_table

_TABLES_WITH_IDS = ("ratings", "score_pairs", "reviews", "tips", "photos", "checkins")


def _training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(inputs.ratings(spark, data_dir), ["seq"])


def feature_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's completeness and value range between the training and scoring datasets."""
    tables = inputs.feature_tables(spark, data_dir)
    datasets = {
        "train": tables.labelled(_training_ratings(spark, data_dir)),
        "score": tables.attach(inputs.labelled_pairs(spark, data_dir)),
    }
    return audits.feature_coverage(datasets, tables.names)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each of the 34 features with the label, on training and held-out pairs."""
    tables = inputs.feature_tables(spark, data_dir, extended=True)
    datasets = {
        "train": tables.labelled(_training_ratings(spark, data_dir)),
        "score": tables.labelled(inputs.labelled_pairs(spark, data_dir)),
    }
    return audits.feature_label_correlation(datasets, tables.names)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles of each feature over the training rows."""
    tables = inputs.feature_tables(spark, data_dir)
    return audits.feature_quantiles(
        tables.labelled(_training_ratings(spark, data_dir)), tables.names
    )


def approx_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who rated each business, left a tip for it, or did either."""
    return audits.estimate_item_audience(
        inputs.ratings(spark, data_dir), read_table(spark, data_dir, "tips")
    )


def orphan_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table that reference a user or business with no profile."""
    tables = {name: read_table(spark, data_dir, name) for name in _TABLES_WITH_IDS}
    return audits.count_orphan_ids(tables, *inputs.profiles(spark, data_dir))


def profile_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each profile's supplied average with the mean of its training ratings."""
    return audits.compare_profile_averages(
        inputs.ratings(spark, data_dir), *inputs.profiles(spark, data_dir)
    )
