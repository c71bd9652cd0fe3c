"""Null-safe arithmetic for star ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

MIN_STARS = 1.0
MAX_STARS = 5.0


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, propagating nulls. Spark orders NaN above infinity."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), as_column(value))


def clamp_non_null(
    value: Column | str, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clamp a non-null score to the rating range, evaluating the expression only once."""
    return greatest(lit(low), least(lit(high), as_column(value)))


def clamp(
    value: Column | str, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clamp a score to the rating range, preserving nulls, which `least` and `greatest` would otherwise skip."""
    return when(as_column(value).isNotNull(), clamp_non_null(value, low, high))


def root_mean_square(error: Column) -> Column:
    """Aggregate non-null errors to their root mean square, or null if there are none."""
    return sqrt(avg(F.pow(error, 2)))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Aggregate values to their weighted mean, or null if the weights sum to 0."""
    return try_divide(F.sum(as_column(value) * as_column(weight)), F.sum(weight))


def round_half_up(value: Column | str, decimals: int) -> Column:
    """Round half up in floating point. Spark's `round` converts via a decimal string and is too slow for hot paths."""
    value, scale = as_column(value), 10.0**decimals
    return when(
        F.abs(value) < 2**52 / scale, floor(value * scale + 0.5) / scale
    ).otherwise(value)


def round_for_comparison(score: Column | str) -> Column:
    """Round a score to six decimals so that summation order does not affect ranking or bucketing."""
    return round_half_up(score, 6)
