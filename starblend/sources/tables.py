"""Schemas and readers for the typed input tables.

`seq` is a record's position in its source and is unique per table; the version with the highest `seq` is the latest.
`loaded_at` is the ingestion timestamp, used only by incremental and streaming jobs.
"""

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

_RATING_SCHEMA = "seq bigint, user_id string, business_id string, stars double, loaded_at timestamp_ntz"

# Only the columns that jobs read; a table may contain more.
SCHEMAS = {
    "ratings": _RATING_SCHEMA,
    "score_pairs": _RATING_SCHEMA,
    "user_profiles": (
        "seq bigint, user_id string, average_stars double, review_count bigint, member_since date, "
        "loaded_at timestamp_ntz"
    ),
    "business_profiles": (
        "seq bigint, business_id string, city string, categories string, stars double, review_count bigint, "
        "is_open int, loaded_at timestamp_ntz"
    ),
    "reviews": (
        "seq bigint, user_id string, business_id string, stars double, useful bigint, funny bigint, cool bigint, "
        "loaded_at timestamp_ntz"
    ),
    "photos": "business_id string, photo_id string, loaded_at timestamp_ntz",
    "checkins": "seq bigint, business_id string, slots array<struct<slot:string,n:bigint>>, loaded_at timestamp_ntz",
    "tips": "business_id string, user_id string, tip_date date, loaded_at timestamp_ntz",
    "feed_lines": "seq bigint, feed string, raw_line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but include the columns that no job uses."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream files as they arrive in the directory `<landing_dir>/<name>.parquet`."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{landing_dir}/{name}.parquet"
    )


def filter_loaded_before(df: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows loaded before the start of `cutoff_date`."""
    return df.filter(col("loaded_at") < lit(cutoff_date).cast("timestamp_ntz"))


@dataclass(frozen=True)
class Feeds:
    """The six source tables for the model's features."""

    user_profiles: DataFrame
    business_profiles: DataFrame
    reviews: DataFrame
    photos: DataFrame
    checkins: DataFrame
    tips: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Feeds":
        """Read all six feeds from a directory of Parquet tables."""
        return cls(
            **{
                field.name: read_table(spark, data_dir, field.name)
                for field in fields(cls)
            }
        )

    def loaded_before(self, cutoff_date: date) -> "Feeds":
        """Filter all six feeds to the rows loaded before the start of `cutoff_date`."""
        return Feeds(
            **{
                field.name: filter_loaded_before(getattr(self, field.name), cutoff_date)
                for field in fields(self)
            }
        )
