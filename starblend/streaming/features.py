"""Streaming jobs that update the feature tables incrementally.

Exact distinct counts keep one small state row per distinct ID pair instead of a set per business or user.
This spreads a hot key across all tasks and lets the downstream counts be partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, lit, struct, to_date, trunc
from pyspark.sql.streaming import DataStreamWriter

from starblend.operators.checkins import checkin_features
from starblend.operators.features import (
    ITEM_FEATURES,
    VOTE_COLUMNS,
    item_profile_columns,
)
from starblend.operators.joins import union_tables
from starblend.operators.ratings import ITEM, USER
from starblend.sources.stored import KeyedTable
from starblend.streaming.job import StreamingJob, write_stream_to_table

# A tip is late if it is loaded more than this many days after its `tip_date`.
LATE_AFTER_DAYS = 7


def _flag_first_occurrences(
    stream: DataFrame, keys: Sequence[str], value_col: str, flag_col: str
) -> DataFrame:
    """Deduplicate on `keys` and `value_col`, and set `flag_col` to 1, or to 0 if the value is null."""
    deduplicated = stream.select(*keys, value_col).dropDuplicates()
    return deduplicated.select(
        *keys, col(value_col).isNotNull().cast("int").alias(flag_col)
    )


class ItemFeatures(StreamingJob):
    """Upsert the thirteen business features for each business in a micro-batch from any of the five feeds."""

    inputs = ("business_profiles", "reviews", "photos", "checkins", "tips")

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(spark, output_dir, [ITEM])

    def writer(
        self,
        profiles: DataFrame,
        reviews: DataFrame,
        photos: DataFrame,
        checkins: DataFrame,
        tips: DataFrame,
    ) -> DataStreamWriter:
        events = union_tables(
            profiles.select(
                ITEM, struct("seq", *item_profile_columns()).alias("profile")
            ),
            checkins.select(ITEM, struct("seq", "slots").alias("checkin")),
            reviews.select(ITEM, *VOTE_COLUMNS),
            tips.select(ITEM, lit(1).alias("tip_volume")),
            _flag_first_occurrences(tips, [ITEM], USER, "tip_users"),
            _flag_first_occurrences(photos, [ITEM], "photo_id", "photo_count"),
        )
        aggregates = events.groupBy(ITEM).agg(
            *(
                F.max(struct_col).alias(struct_col)
                for struct_col in ("profile", "checkin")
            ),
            *(avg(vote).alias(f"{vote}_avg") for vote in VOTE_COLUMNS),
            *(
                F.sum(count_col).alias(count_col)
                for count_col in ("photo_count", "tip_volume", "tip_users")
            ),
        )
        return write_stream_to_table(aggregates, self.table, self._features)

    @staticmethod
    def _features(updates: DataFrame) -> DataFrame:
        checkin_stats = checkin_features(
            updates.filter(col("checkin").isNotNull()).select(ITEM, "checkin.*")
        )
        return (
            updates.select("*", "profile.*")
            .join(checkin_stats, ITEM, "left")
            .select(ITEM, *ITEM_FEATURES)
        )


class UserTips(StreamingJob):
    """Maintain each user's `last_tip_date` and distinct count of tipped businesses (`tipped_items`)."""

    inputs = ("tips",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(spark, output_dir, [USER])

    def writer(self, tips: DataFrame) -> DataStreamWriter:
        user_tips = tips.filter(col(USER).isNotNull())
        events = union_tables(
            user_tips.select(USER, "tip_date"),
            _flag_first_occurrences(user_tips, [USER], ITEM, "tipped_items"),
        )
        agg_exprs = F.max("tip_date").alias("last_tip_date"), F.sum(
            "tipped_items"
        ).alias("tipped_items")
        return write_stream_to_table(events.groupBy(USER).agg(*agg_exprs), self.table)

    @staticmethod
    def with_recency(df: DataFrame, as_of: date) -> DataFrame:
        """Add `tip_recency_days`, which isn't stored because it changes every day."""
        recency = datediff(lit(as_of), "last_tip_date")
        return df.select(
            USER, "last_tip_date", recency.alias("tip_recency_days"), "tipped_items"
        )


class MonthlyTips(StreamingJob):
    """Aggregate tips by business and calendar month. A late-arriving tip updates its month, however old."""

    inputs = ("tips",)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(spark, output_dir, [ITEM, "tip_month"])

    def writer(self, tips: DataFrame) -> DataStreamWriter:
        keys = self.table.keys
        dated_tips = tips.filter(col("tip_date").isNotNull()).withColumn(
            "tip_month", trunc("tip_date", "month")
        )
        is_late = datediff(to_date("loaded_at"), "tip_date") > LATE_AFTER_DAYS
        events = union_tables(
            dated_tips.select(
                *keys, lit(1).alias("tip_volume"), is_late.cast("int").alias("n_late")
            ),
            _flag_first_occurrences(dated_tips, keys, USER, "tip_users"),
        )
        agg_exprs = (
            F.sum(name).alias(name) for name in ("tip_volume", "tip_users", "n_late")
        )
        return write_stream_to_table(events.groupBy(*keys).agg(*agg_exprs), self.table)
