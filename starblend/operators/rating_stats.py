"""Distribution statistics of review star ratings, per user or business.

Reviews are first aggregated into a histogram with one row per distinct star value. Exact medians, moments and modes
are computed from these few rows, regardless of how many reviews an entity has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, sqrt, struct, try_divide, when

from starblend.operators.ratings import ITEM, USER, explode_sides, filter_valid_stars

STATISTICS = ("min", "max", "std", "median", "skew", "kurtosis", "consistency", "mode")

_SHAPE_DECIMALS = 9


def _histogram(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    valid_reviews = filter_valid_stars(reviews).dropna(subset=list(keys))
    return valid_reviews.groupBy(*keys, "stars").agg(
        count("*").alias("n"), F.min("seq").alias("first_seq")
    )


def _mode() -> Column:
    return min_by("stars", struct(-col("n"), "first_seq"))


def rating_mode(reviews: DataFrame) -> DataFrame:
    """Return the most frequent star rating of each user and business, breaking ties by first occurrence."""
    entity_reviews = reviews.select(explode_sides(), "stars", "seq")
    return (
        _histogram(entity_reviews, ["side", "entity_id"])
        .groupBy("side", "entity_id")
        .agg(
            _mode().alias("mode_stars"),
            F.max("n").alias("mode_count"),
            F.sum("n").alias("n_reviews"),
        )
    )


def rating_stats(reviews: DataFrame, key: str, prefix: str) -> DataFrame:
    """Compute `n_reviews` and the eight `STATISTICS` per `key`, naming the latter `<prefix>_<statistic>`.

    Uses population moments. Skew and kurtosis are null when all ratings are equal. Consistency (the coefficient of
    variation, standard deviation over mean) is null when the mean is 0.
    """
    stars = col("stars")
    n = col("n")
    total = col("total")
    cum_count = col("through")
    running_window = Window.partitionBy(key).orderBy("stars")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = _histogram(reviews, [key]).withColumns(
        {
            "total": F.sum(n).over(full_window),
            "mean": F.sum(stars * n).over(full_window) / F.sum(n).over(full_window),
            "through": F.sum(n).over(running_window),
        }
    )

    def central_moment(order: int) -> Column:
        return F.sum(n * F.pow(stars - col("mean"), order)) / F.sum(n)

    has_variance = F.min(stars) < F.max(stars)
    std = when(has_variance, sqrt(central_moment(2))).otherwise(0.0)
    median_low = F.min(when(2 * cum_count >= total, stars))
    median_high = F.min(when(2 * cum_count > total, stars))
    stat_exprs = {
        "min": F.min(stars),
        "max": F.max(stars),
        "std": std,
        "median": (median_low + median_high) / 2,
        "skew": when(
            has_variance,
            F.round(
                try_divide(central_moment(3), F.pow(central_moment(2), 1.5)),
                _SHAPE_DECIMALS,
            ),
        ),
        "kurtosis": when(
            has_variance,
            F.round(
                try_divide(central_moment(4), F.pow(central_moment(2), 2)) - 3,
                _SHAPE_DECIMALS,
            ),
        ),
        "consistency": try_divide(std, F.min("mean")),
        "mode": _mode(),
    }
    return histogram.groupBy(key).agg(
        F.sum(n).alias("n_reviews"),
        *(stat_exprs[name].alias(f"{prefix}_{name}") for name in STATISTICS),
    )


def item_rating_stats(reviews: DataFrame) -> DataFrame:
    """Compute rating statistics per business, including reviews from removed accounts."""
    return rating_stats(reviews, ITEM, "item")


def user_rating_stats(reviews: DataFrame) -> DataFrame:
    """Compute rating statistics per user."""
    return rating_stats(reviews, USER, "user")
