"""Similarity between two rating vectors, computed from additive sums over their co-rated entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, sqrt, when

from starblend.functions.numeric import round_half_up

# Rating difference at which the similarity of two businesses reaches 0.
STAR_SPAN = 5.0
# Neighbors must have a similarity strictly greater than this.
NEIGHBOR_THRESHOLD = 0.9
# Many similarities equal the threshold exactly; rounding stops floating-point error from pushing them above it.
SIMILARITY_DECIMALS = 9
# With fewer co-ratings, the correlation is always -1, 1 or undefined.
MIN_COMMON_FOR_PEARSON = 3

# A variance this small, relative to the terms subtracted to compute it, is treated as floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-13


def co_rating_terms(x: Column, y: Column) -> dict[str, Column]:
    """Return the term that one pair of co-ratings, `x` and `y`, contributes to each sum."""
    return {
        "sum_x": x,
        "sum_y": y,
        "sum_xx": x * x,
        "sum_yy": y * y,
        "sum_xy": x * y,
        "sum_abs_diff": F.abs(x - y),
    }


def rating_diff_similarity(rating_diff: Column) -> Column:
    """Compute a similarity that decreases linearly with the absolute rating difference."""
    return round_half_up(1 - F.abs(rating_diff) / STAR_SPAN, SIMILARITY_DECIMALS)


def pearson_similarity() -> Column:
    """Compute the Pearson correlation from `n_common` and the co-rating sums, or 0 if either side is constant."""
    n = col("n_common")
    sum_x = col("sum_x")
    sum_y = col("sum_y")
    scale_x = n * col("sum_xx")
    scale_y = n * col("sum_yy")
    scaled_var_x = scale_x - sum_x * sum_x
    scaled_var_y = scale_y - sum_y * sum_y
    has_variance = (scaled_var_x > scale_x * _ZERO_VARIANCE_TOLERANCE) & (
        scaled_var_y > scale_y * _ZERO_VARIANCE_TOLERANCE
    )
    correlation = (n * col("sum_xy") - sum_x * sum_y) / (
        sqrt(scaled_var_x) * sqrt(scaled_var_y)
    )
    return F.round(
        when(has_variance, nanvl(correlation, lit(0.0))).otherwise(0.0),
        SIMILARITY_DECIMALS,
    )


def co_rating_similarity() -> Column:
    """Compute similarity from mean absolute difference for two co-raters or correlation for more; null for fewer."""
    n = col("n_common")
    return when(n >= MIN_COMMON_FOR_PEARSON, pearson_similarity()).when(
        n == 2, rating_diff_similarity(col("sum_abs_diff") / 2)
    )
