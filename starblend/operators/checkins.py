"""Check-in histograms and features, computed from each business's latest check-in record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline_outer,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from starblend.functions.text import (
    UNKNOWN_DAY,
    is_slot,
    parse_slot_day,
    parse_slot_hour,
)
from starblend.operators.ordering import latest_by_key
from starblend.operators.ratings import ITEM


def _get_latest_checkins(checkins: DataFrame) -> DataFrame:
    return latest_by_key(checkins.select(ITEM, "seq", "slots"), [ITEM])


def _count_by_time_bucket(checkins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count check-ins by day of week and by hour. Invalid entries and empty arrays produce a row with a null `axis`.

    Every grouping key includes the business, so the only shuffle is the one that selects its latest record.
    """
    slot, n = col("entry.slot"), col("entry.n")
    time_buckets = array(
        struct(lit("day").alias("axis"), parse_slot_day(slot).alias("bucket")),
        struct(lit("hour").alias("axis"), parse_slot_hour(slot).alias("bucket")),
    )
    return (
        checkins.select(*keys, posexplode_outer("slots").alias("offset", "entry"))
        .select(
            *keys,
            "offset",
            n.alias("n"),
            inline_outer(when(is_slot(slot) & n.isNotNull(), time_buckets))
        )
        .groupBy(*keys, "axis", "bucket")
        .agg(F.sum("n").alias("n"), (F.min("offset") + 1).alias("first_pos"))
    )


def checkin_histograms(checkins: DataFrame) -> DataFrame:
    """Return the count `n` and first entry position per business, `axis` (`day` or `hour`) and `bucket`."""
    return _count_by_time_bucket(_get_latest_checkins(checkins), [ITEM]).filter(
        col("axis").isNotNull()
    )


def checkin_features(checkins: DataFrame) -> DataFrame:
    """Compute each business's total check-ins, mean per observed day of week, and peak day and hour.

    Entries with an unknown day count only toward the peak hour. Ties go to the bucket that appears first.
    """
    return version_features(_get_latest_checkins(checkins), [ITEM])


def version_features(checkins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `checkin_features` for each record version. Records must be unique on `keys`."""
    is_known_day = (col("axis") == "day") & (col("bucket") != UNKNOWN_DAY)
    daily_count = when(is_known_day, col("n"))

    def get_peak_bucket(condition: Column) -> Column:
        return max_by("bucket", when(condition, struct("n", -col("first_pos"))))

    return (
        _count_by_time_bucket(checkins, keys)
        .groupBy(*keys)
        .agg(
            coalesce(F.sum(daily_count), lit(0)).alias("total_checkins"),
            coalesce(avg(daily_count), lit(0.0)).alias("avg_checkins_per_day"),
            get_peak_bucket(is_known_day).alias("peak_day"),
            get_peak_bucket(col("axis") == "hour").alias("peak_hour"),
        )
    )
