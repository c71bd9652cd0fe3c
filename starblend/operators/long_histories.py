"""Process requests from users with very long histories without joining every request to every rating.

The similarity of a business in the history to the target has three sources, each overriding the previous one:

1. Their mean ratings. For predictions `history_sweep` sums these; for neighbor lists, only means in adjacent bands are
   joined.
2. Their classes, if two users with long histories rated both. A class contributes its business count and sum of stars,
   and is expanded for a neighbor list only if it is above the threshold.
3. An individual link, if a user with a short history rated both. These are rare and are applied as per-link
   corrections.

The cost of a request therefore depends on its individual links and rater patterns, not on the length of the history.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count, explode, lit, rint

from starblend.functions.similarity import (
    SIMILARITY_DECIMALS,
    STAR_SPAN,
    rating_diff_similarity,
)
from starblend.operators.history_sweep import (
    NEIGHBOR_SUMS,
    compute_link_corrections,
    sweep_means,
    with_contributions,
)
from starblend.operators.joins import (
    intersect_lists,
    lookup_join,
    many_to_many,
    repartition_if_small,
)
from starblend.operators.links import Links, LinkTable
from starblend.session import side_by_side
from starblend.sources.scratch import materialize

# Sentinel class and pattern for a business that no class-defining user rated. Real codes are never negative.
_UNCLASSIFIED = -1


class LongHistories:
    """Matches materialized `requests` to each user's `history`. `links` must contain all of the targets' links."""

    def __init__(
        self,
        requests: DataFrame,
        history: DataFrame,
        owner_keys: Sequence[str],
        links: LinkTable,
    ):
        self._requests = requests
        self._history = history
        self._owner = list(owner_keys)
        self._links = links

    def shares(self, threshold_expr: Column) -> list[DataFrame]:
        """Return tables of partial `NEIGHBOR_SUMS` that add up to the totals per request and generated `threshold`."""
        requests = self._requests.withColumn("threshold", threshold_expr)
        return [
            sweep_means(requests, self._history, self._owner),
            compute_link_corrections(self._linked(requests)),
        ]

    def neighbors(self, threshold: float) -> list[DataFrame]:
        """Return tables whose union contains every request-neighbor pair with its `similarity`."""
        linked = materialize(self._linked(self._requests), "linked")
        is_similar = col("similarity") > threshold
        pair_keys = [*self._owner, "target", "other"]
        unlinked_neighbors = (
            df.filter(is_similar).join(linked, pair_keys, "left_anti")
            for df in self._presumed(threshold)
        )
        return [linked.filter(is_similar), *unlinked_neighbors]

    def _linked(self, requests: DataFrame) -> DataFrame:
        """Join each request to its individually linked ratings, with the `class_similarity` that each overrides."""
        linked = _join_linked_history(
            requests.withColumnRenamed("n_ratings", "left_size"),
            self._history,
            self._links,
        )
        return linked.withColumn("class_similarity", lit(None).cast("double"))

    def _presumed(self, threshold: float) -> list[DataFrame]:
        """Return candidate neighbors, ignoring individual links. A bounded share of them are false positives."""
        return [self._by_means(*self._banded(threshold))]

    def _banded(self, threshold: float) -> tuple[DataFrame, DataFrame]:
        """Add a `band` join key to the requests and history that matches whenever two means are close enough."""
        band_width = max(STAR_SPAN * (1 - threshold), 10**-SIMILARITY_DECIMALS)
        bands = array_distinct(
            array(
                *(
                    rint(col("target_mean") / band_width) + offset
                    for offset in (-1, 0, 1)
                )
            )
        )
        # Adding 0 normalizes -0.0 to 0.0.
        history = self._history.withColumn(
            "band", rint(col("other_mean") / band_width) + 0
        )
        return self._requests.withColumn("band", explode(bands)), history

    def _by_means(
        self, requests: DataFrame, history: DataFrame, *extra_keys: str
    ) -> DataFrame:
        candidates = many_to_many(
            materialize(requests, "banded-requests"),
            history,
            [*self._owner, "band", *extra_keys],
            "target",
        )
        return candidates.withColumn(
            "similarity", rating_diff_similarity(col("target_mean") - col("other_mean"))
        )


class ClassedHistories(LongHistories):
    """Long histories that overlap so much that their links can only be enumerated by class."""

    def __init__(
        self,
        requests: DataFrame,
        history: DataFrame,
        owner_keys: Sequence[str],
        links: Links,
    ):
        members = links.classes.members.select("member", "class", "pattern")

        def add_class_columns(
            df: DataFrame, endpoint: str, *class_cols: str
        ) -> DataFrame:
            class_lookup = members.select(*members.columns[: 1 + len(class_cols)]).toDF(
                endpoint, *class_cols
            )
            return materialize(
                lookup_join(df, class_lookup, [endpoint]).fillna(
                    _UNCLASSIFIED, list(class_cols)
                ),
                f"{endpoint}-classes",
            )

        requests, history, (individual_links, class_links) = side_by_side(
            requests.sparkSession,
            [
                partial(add_class_columns, requests, "target", "target_class"),
                partial(add_class_columns, history, "other", "other_class", "pattern"),
                partial(links.of, requests),
            ],
        )
        super().__init__(requests, history, owner_keys, individual_links)
        self._asker = [*owner_keys, "target_class"]
        self._met = materialize(self._meet_classes(class_links), "met-classes")
        # Whether two businesses are linked depends on who rated them and not on the stars, so a link applies to
        # every business with the same pattern.
        self._linked_patterns = self._met.select(*self._asker, "pattern").distinct()

    def shares(self, threshold_expr: Column) -> list[DataFrame]:
        requests = self._requests.withColumn("threshold", threshold_expr)
        similarity = col("similarity")
        similar_classes = self._met.withColumn("threshold", threshold_expr).filter(
            similarity > col("threshold")
        )
        class_totals = (
            with_contributions(
                similar_classes,
                col("n"),
                similarity * col("n"),
                similarity * col("stars"),
            )
            .groupBy(*self._asker, "threshold")
            .agg(*(F.sum(name).alias(name) for name in NEIGHBOR_SUMS))
        )
        class_contributions = lookup_join(
            requests, class_totals, [*self._asker, "threshold"], "inner"
        )
        overridden = lookup_join(requests, self._linked_patterns, self._asker, "inner")
        jobs = [
            partial(super().shares, threshold_expr),
            partial(sweep_means, overridden, self._history, [*self._owner, "pattern"]),
        ]
        baseline_sums, overridden_sums = side_by_side(requests.sparkSession, jobs)
        return [
            *baseline_sums,
            overridden_sums.withColumns({name: -col(name) for name in NEIGHBOR_SUMS}),
            class_contributions,
        ]

    def _meet_classes(self, links: LinkTable) -> DataFrame:
        """Join each requested class to the linked classes in the user's history, with their `n` and `stars`."""
        history_classes = self._history.groupBy(
            *self._owner, col("other_class").alias("other"), "pattern"
        )
        history_classes = materialize(
            history_classes.agg(count("*").alias("n"), F.sum("stars").alias("stars")),
            "held-classes",
        )
        requested_classes = self._requests.select(
            *self._owner, col("target_class").alias("target")
        ).distinct()
        class_counts = history_classes.groupBy(*self._owner).agg(
            count("*").alias("left_size")
        )
        requested_classes = materialize(
            lookup_join(
                requested_classes, class_counts, self._owner, "inner", self._requests
            ),
            "asked-classes",
        )
        return _join_linked_history(
            requested_classes, history_classes, links
        ).withColumnsRenamed({"target": "target_class", "other": "other_class"})

    def _linked(self, requests: DataFrame) -> DataFrame:
        linked = materialize(
            super()._linked(requests).drop("class_similarity"), "individually-linked"
        )
        class_similarities = self._met.select(
            *self._asker, "other_class", col("similarity").alias("class_similarity")
        )
        return lookup_join(linked, class_similarities, [*self._asker, "other_class"])

    def _presumed(self, threshold: float) -> list[DataFrame]:
        similar_classes = self._met.filter(col("similarity") > threshold).select(
            *self._asker, "other_class", "similarity"
        )
        classes_to_expand = materialize(
            lookup_join(self._requests, similar_classes, self._asker, "inner"),
            "similar-classes",
        )
        class_neighbors = many_to_many(
            classes_to_expand, self._history, [*self._owner, "other_class"], "target"
        )
        requests, history = self._banded(threshold)
        patterns = history.select(*self._owner, "band", "pattern").distinct()
        requested_bands = requests.select(*self._asker, "band").distinct()
        unlinked_patterns = lookup_join(
            requested_bands, patterns, [*self._owner, "band"], "inner", requests
        ).join(self._linked_patterns, [*self._asker, "pattern"], "left_anti")
        requests = lookup_join(
            requests, unlinked_patterns, [*self._asker, "band"], "inner"
        )
        return [class_neighbors, self._by_means(requests, history, "pattern")]


def _join_linked_history(
    requests: DataFrame, history: DataFrame, links: LinkTable
) -> DataFrame:
    """Join each `target` to every linked `other` in its user's history of `left_size` rows, adding `similarity`."""
    with_sizes = lookup_join(
        requests,
        links.counts.withColumnRenamed("n_links", "right_size"),
        ["target"],
        "inner",
    )
    # Each target may fan out to thousands of rows, so repartition across all cores even if the input fits one task.
    matches = intersect_lists(
        repartition_if_small(with_sizes, like=requests), history, links.both_ways
    ).withColumn("similarity", links.similarity)
    return matches.filter(col("similarity").isNotNull()).drop(*links.rows.columns)
