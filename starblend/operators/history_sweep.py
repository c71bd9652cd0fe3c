"""Aggregate neighbors over very long histories without joining every request to every rating.

Nearly all similarities depend only on two business means, so a request's neighbors are approximately a range of the
history sorted by mean. `sweep_means` sums that range for all of a user's requests in one pass over the history, and
`compute_link_corrections` adjusts for the few businesses whose similarity comes from common raters instead.

Both take requests with `target`, `target_mean` and `threshold`, and return contributions to the three `NEIGHBOR_SUMS`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    struct,
)

from starblend.functions.similarity import SIMILARITY_DECIMALS, STAR_SPAN
from starblend.operators.joins import union_tables
from starblend.operators.ordering import balanced_running_totals

NEIGHBOR_SUMS = ("n_neighbors", "weight", "weighted_stars")

# Bucket width in stars. Running totals reset per bucket so an extreme mean can't cause precision loss for the others.
_MEAN_BUCKET_WIDTH = 100


def with_contributions(
    df: DataFrame, count: Column, weight: Column, weighted_stars: Column | None = None
) -> DataFrame:
    """Add each row's contribution to its request's sums. `weighted_stars` defaults to `weight * stars`."""
    weighted_stars = weight * col("stars") if weighted_stars is None else weighted_stars
    return df.withColumns(
        dict(zip(NEIGHBOR_SUMS, (count.cast("bigint"), weight, weighted_stars)))
    )


def _similar_mean_range() -> tuple[Column, Column, Column]:
    """Return the lower bound, center and upper bound of the means whose rounded similarity exceeds the threshold."""
    center = col("target_mean")
    radius = STAR_SPAN * (1 - col("threshold") - 0.5 * 10**-SIMILARITY_DECIMALS)
    return center - radius, center, center + radius


def _mean_bucket(mean: Column) -> Column:
    return floor(mean / _MEAN_BUCKET_WIDTH + 0.5)


def sweep_means(
    requests: DataFrame, history: DataFrame, owner: Sequence[str]
) -> DataFrame:
    """Compute contributions from each `owner`'s history of `other_mean` and `stars`, using only mean-based similarity.

    The weight 1 - |mean - target| / span is a box function minus a V-shaped term. Over the sorted history, the box sums
    to a first difference of running totals at the bounds, and the V to a second difference at the bounds and center.
    Each request therefore probes the totals at three points, with `box` and `v` as the coefficients.
    """
    mean, stars, (low, center, high) = col("at"), col("stars"), _similar_mean_range()
    probe_points = (
        struct(point.alias("at"), lit(box_coeff).alias("box"), lit(v_coeff).alias("v"))
        for point, box_coeff, v_coeff in ((low, -1, 1), (center, 0, -2), (high, 1, 1))
    )
    probes = requests.select(
        "*", _mean_bucket(center).alias("zone"), inline(array(*probe_points))
    )
    totals_by_mean = (
        history.groupBy(*owner, col("other_mean").alias("at"))
        .agg(F.count("*").alias("n"), F.sum(stars).alias("stars"))
        .withColumn(
            "zone",
            explode(
                array_distinct(
                    array(
                        _mean_bucket(mean - STAR_SPAN), _mean_bucket(mean + STAR_SPAN)
                    )
                )
            ),
        )
    )
    is_probe = col("box").isNotNull()
    running_totals = balanced_running_totals(
        union_tables(totals_by_mean, probes).fillna({"n": 0, "stars": 0.0}),
        by=[*owner, "zone"],
        order=[mean, is_probe, "target"],
        amounts={
            "n": col("n"),
            "n_at": col("n") * mean,
            "stars": stars,
            "stars_at": stars * mean,
        },
    )

    def weighted_total(name: str) -> Column:
        distance = col(f"{name}_at") - center * col(name)
        return col("box") * col(name) - col("v") * distance / STAR_SPAN

    return with_contributions(
        running_totals.filter(is_probe),
        col("box") * col("n"),
        weighted_total("n"),
        weighted_total("stars"),
    )


def compute_link_corrections(linked_ratings: DataFrame) -> DataFrame:
    """Compute the actual minus the assumed contribution of ratings with a `similarity` from common raters.

    The assumed contribution is based on `class_similarity` or, where that is null, is the one from `sweep_means`.
    """
    mean, (low, center, high) = col("other_mean"), _similar_mean_range()
    similarity = col("similarity")
    class_similarity = col("class_similarity")
    threshold = col("threshold")
    actual_count = (similarity > threshold).cast("int")
    assumed_count = coalesce(
        class_similarity > threshold, (mean > low) & (mean <= high)
    ).cast("int")
    weight = actual_count * similarity - assumed_count * coalesce(
        class_similarity, 1 - F.abs(mean - center) / STAR_SPAN
    )
    return with_contributions(linked_ratings, actual_count - assumed_count, weight)
