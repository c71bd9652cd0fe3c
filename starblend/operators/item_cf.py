"""Item-based collaborative filtering.

The neighbors of a request are the businesses in the user's history whose similarity to the target is above a
threshold, and the prediction is the similarity-weighted mean of the user's stars for them.

Only *links*, pairs of businesses with two or more common raters, need those raters' stars; see `links`. Any
other similarity depends only on the two business means and is computed on the fly.

For a user with a short history, each request is compared with the full history, which is packed into arrays and
shuffled with the request to the task holding its target's links. For long histories, that cross join of requests and
ratings is too expensive, so `long_histories` handles them instead. Both paths are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from starblend.functions.numeric import clamp
from starblend.functions.similarity import NEIGHBOR_THRESHOLD, rating_diff_similarity
from starblend.operators.history_sweep import NEIGHBOR_SUMS, with_contributions
from starblend.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    key_hash,
    lookup_join,
    explode_and_lookup,
    prefilter_by_keys,
    pack,
    repartition_if_small,
    union_tables,
    unpack,
    should_prefilter,
)
from starblend.operators.links import (
    MIN_COMMON_RATERS,
    Links,
    symmetrize_links,
    prefilter_links,
)
from starblend.operators.long_histories import ClassedHistories, LongHistories
from starblend.operators.ordering import (
    balanced_running_totals,
    latest_by_key,
    rank_within_groups,
)
from starblend.operators.overlaps import (
    BLOCK_SIZE,
    GroupSizes,
    Overlaps,
    mark_wanted,
    to_memberships,
)
from starblend.operators.ratings import (
    ITEM,
    PAIR,
    USER,
    fallback_columns,
    mean_ratings,
    filter_valid_stars,
)
from starblend.session import side_by_side
from starblend.sources.scratch import materialize


@dataclass(frozen=True)
class NeighborIndex:
    """Precomputed tables for item-based collaborative filtering over a set of ratings.

    Businesses are encoded as integers. Every table except `links` is also keyed by the `scope` columns, so one
    index can hold multiple snapshots of the ratings, such as one per day.
    """

    users: DataFrame  # user_id, user_mean, n_ratings (an upper bound on the history length)
    items: DataFrame  # business_id, target, target_mean
    history: DataFrame  # user_id, neighbor_id, other, other_mean, stars
    links: Links
    default: Column
    longest_history: int
    short_history: int = BLOCK_SIZE
    scope: tuple[str, ...] = ()
    sampled: bool = (
        False  # whether every requesting user's `history` is a sample, so few links are needed
    )

    @classmethod
    def build(
        cls,
        ratings: DataFrame,
        targets: DataFrame | None = None,
        block: int | None = None,
    ) -> "NeighborIndex":
        """Index the ratings. If `targets` is given, the index only supports requests for the businesses in it.

        Histories of up to `block` ratings count as short. The default is derived from the data; see `GroupSizes`.
        """
        (items, history, default_rating), (users, sizes) = side_by_side(
            ratings.sparkSession,
            [
                lambda: _encode_ratings(ratings, targets),
                lambda: _compute_user_stats(ratings, block),
            ],
        )
        raters = to_memberships(history, "other", USER)
        links = Links(
            Overlaps(
                raters,
                MIN_COMMON_RATERS,
                with_self=True,
                block=block or BLOCK_SIZE,
                sizes=sizes,
            )
        )
        return cls(
            users=users,
            items=items.drop("wanted"),
            history=history.drop("wanted"),
            links=links,
            default=lit(default_rating).cast("double"),
            longest_history=sizes.largest,
            short_history=sizes.limit,
        )

    def predict(
        self, pairs: DataFrame, threshold: float = NEIGHBOR_THRESHOLD
    ) -> DataFrame:
        """Add `cf_prediction`, `n_neighbors` and `source` to every row of `pairs`, including duplicates."""
        return lookup_join(pairs, self.answer(pairs, threshold), self._request_key)

    def answer(
        self, pairs: DataFrame, threshold: float = NEIGHBOR_THRESHOLD
    ) -> DataFrame:
        """Return one row per distinct pair with `cf_prediction`, `n_neighbors` and `source`.

        `source` is either `neighbors` or the fallback reason: `cold_user`, `cold_item` or `no_neighbors`.
        """
        return self.answer_at(pairs, [threshold]).drop("threshold")

    def answer_at(self, pairs: DataFrame, thresholds: Sequence[float]) -> DataFrame:
        """Return the result of `answer` for each of the `thresholds`, computing every similarity only once."""
        if not all(0 <= threshold < 1 for threshold in thresholds):
            raise ValueError(f"thresholds must lie in [0, 1), got {thresholds}")
        unique_thresholds = sorted({float(threshold) for threshold in thresholds})
        mean_cols = ("user_mean", "target_mean")
        requests = self._requests(pairs)
        key = self._request_key
        similarity = col("similarity")
        short_contributions = with_contributions(
            self._compare_short(requests, pairs), lit(1), similarity
        )
        contributions = [
            short_contributions.select(
                *key,
                lit(None).cast("double").alias("only_at"),
                *NEIGHBOR_SUMS,
                similarity,
                *mean_cols,
            )
        ]
        if (long_requests := self._long_requests(requests)) is not None:
            long_contributions = self._long_histories(long_requests, pairs).shares(
                explode(lit(unique_thresholds))
            )
            contributions += [
                df.select(*key, col("threshold").alias("only_at"), *NEIGHBOR_SUMS)
                for df in long_contributions
            ]

        def sum_by_threshold(name: str) -> Column:
            conditions = (
                (similarity > threshold) | (col("only_at") == threshold)
                for threshold in unique_thresholds
            )
            return array(
                *(F.sum(when(condition, col(name))) for condition in conditions)
            ).alias(name)

        # Aggregate the sums for all thresholds into arrays so that each request is shuffled only once.
        sums = (
            union_tables(*contributions)
            .groupBy(*key)
            .agg(
                *map(sum_by_threshold, NEIGHBOR_SUMS),
                *(F.max(name).alias(name) for name in mean_cols),
            )
        )
        totals = unpack(
            sums.withColumn("threshold", lit(unique_thresholds)),
            ["threshold", *NEIGHBOR_SUMS],
        )
        totals = totals.withColumns(
            fallback_columns(col("user_mean"), col("target_mean"), self.default)
        )
        has_neighbors = col("n_neighbors") > 0
        source = col("source")
        score = when(has_neighbors, col("weighted_stars") / col("weight")).otherwise(
            col("fallback")
        )
        return totals.select(
            *self._request_key,
            "threshold",
            clamp(score).alias("cf_prediction"),
            coalesce("n_neighbors", lit(0)).alias("n_neighbors"),
            when(has_neighbors, "neighbors")
            .when(source == "known", "no_neighbors")
            .otherwise(source)
            .alias("source"),
        )

    def neighbors(
        self, pairs: DataFrame, threshold: float = NEIGHBOR_THRESHOLD
    ) -> DataFrame:
        """Explain predictions by listing each distinct pair's neighbors with their `similarity`, `stars` and `rank`."""
        key = self._request_key
        order = [desc("similarity"), "neighbor_id"]

        def filter_neighbors(candidates: DataFrame) -> DataFrame:
            return candidates.filter(col("similarity") > threshold).select(
                *key, "neighbor_id", "similarity", "stars"
            )

        requests = self._requests(pairs)
        short_ranked = self._ranked(
            self._compare_short(requests, pairs).filter(col("similarity") > threshold),
            pairs,
        )
        if (long_requests := self._long_requests(requests)) is None:
            return short_ranked
        long_neighbors = union_tables(
            *map(
                filter_neighbors,
                self._long_histories(long_requests, pairs).neighbors(threshold),
            )
        )
        long_ranked = balanced_running_totals(
            long_neighbors, key, order, {"rank": lit(1)}
        )
        return short_ranked.unionByName(
            long_ranked.withColumn("rank", col("rank").cast("int"))
        )

    def estimate(self, pairs: DataFrame, sample_size: int = 100) -> DataFrame:
        """Add `n_history`, plus `cf_prediction` and `n_neighbors` estimated from a sample of each history.

        Systematic sampling takes `sample_size` evenly spaced ratings from the history sorted by stars and business
        mean, so the sample is deterministic and representative of both inputs to a prediction. Histories within that
        size are used in full and give exact results. Sampled histories reuse the links that those need; if no full
        history is requested, only similarities to the sampled businesses are computed.
        """
        n_history = col("n_history")
        position = col("place")
        key = self._user_key
        lengths = (
            prefilter_by_keys(self.history, pairs, key)
            .groupBy(*key)
            .agg(count("*").alias("n_history"))
        )
        in_sample = (
            position * sample_size + floor(n_history / 2)
        ) % n_history < sample_size
        sample = (
            self._sorted_histories(pairs, lengths)
            .filter(in_sample)
            .select(*self.history.columns)
        )
        full_history_users = self.users.filter(col("n_ratings") <= sample_size).join(
            pairs, key, "left_semi"
        )
        index = replace(
            self,
            history=sample,
            short_history=self.longest_history,
            sampled=full_history_users.isEmpty(),
        )
        return lookup_join(
            index.predict(pairs), lengths, key, skewed_like=pairs
        ).select(
            *pairs.columns,
            coalesce(n_history, lit(0)).alias("n_history"),
            "cf_prediction",
            F.round(col("n_neighbors") * greatest(lit(1.0), n_history / sample_size))
            .cast("bigint")
            .alias("n_neighbors"),
        )

    def _sorted_histories(self, pairs: DataFrame, lengths: DataFrame) -> DataFrame:
        """Add `n_history` and each rating's rank (`place`) by stars and business mean. Only short histories use a per-user window."""
        key = self._user_key
        order = ["stars", "other_mean", "neighbor_id"]
        short_ranked = rank_within_groups(
            self._histories(pairs), key, order
        ).withColumnRenamed("rank", "place")
        short_ranked = short_ranked.withColumn(
            "n_history", count("*").over(Window.partitionBy(*key))
        )
        if self.longest_history <= self.short_history:
            return short_ranked
        long_ranked = balanced_running_totals(
            self._histories(pairs, long=True), key, order, {"place": lit(1)}
        )
        return short_ranked.unionByName(
            lookup_join(long_ranked, lengths, key, "inner", self.history)
        )

    @property
    def _request_key(self) -> list[str]:
        return [*self.scope, *PAIR]

    @property
    def _user_key(self) -> list[str]:
        return [*self.scope, USER]

    def _requests(self, pairs: DataFrame) -> DataFrame:
        """Deduplicate the pairs and join them to the user and business tables."""
        requests = repartition_if_small(
            pairs.select(*self._request_key), self._request_key
        ).distinct()
        for table, key in (
            (self.items, [*self.scope, ITEM]),
            (self.users, self._user_key),
        ):
            requests = lookup_join(
                requests, prefilter_by_keys(table, pairs, key), key, skewed_like=pairs
            )
        return requests

    def _long_requests(self, requests: DataFrame) -> DataFrame | None:
        """Return the requests for rated businesses from users with long histories, or None if there are none."""
        if self.longest_history <= self.short_history:
            return None
        is_long = (col("n_ratings") > self.short_history) & col("target").isNotNull()
        long_requests = materialize(
            prefilter_by_keys(requests, self._heavy_users, self._user_key).filter(
                is_long
            ),
            "long-requests",
        )
        return None if long_requests.isEmpty() else long_requests

    @cached_property
    def _heavy_users(self) -> DataFrame:
        heavy_users = self.users.filter(col("n_ratings") > self.short_history)
        return materialize(
            heavy_users.select(*self._user_key, lit(True).alias("is_long")),
            "heavy-users",
        )

    @cached_property
    def _marked_history(self) -> DataFrame:
        """The history with an `is_long` flag, null for short histories. Only needed if the index has long histories."""
        return materialize(
            lookup_join(self.history, self._heavy_users, self._user_key),
            "marked-history",
        )

    def _histories(self, pairs: DataFrame, long: bool = False) -> DataFrame:
        """Return the short or long histories of the requesting users. Other users may also be included."""
        if self.longest_history <= self.short_history:
            history = self.history
        elif fits_broadcast(self._heavy_users):
            history = self.history.join(
                self._heavy_users, self._user_key, "left_semi" if long else "left_anti"
            )
        else:
            history = self._marked_history.filter(
                col("is_long").isNotNull() == long
            ).drop("is_long")
        return prefilter_by_keys(history, pairs, self._user_key)

    def _stored_links(self, pairs: DataFrame) -> DataFrame:
        """Return at least the requested businesses' links. Their codes are broadcast only if `pairs` is broadcastable."""
        links = self.links.stored
        if not should_prefilter(links, pairs):
            return links
        codes = (
            self.items.join(broadcast(pairs.select(ITEM)), ITEM, "left_semi")
            .select("target")
            .distinct()
        )
        a_codes = broadcast(codes.toDF("a"))
        b_codes = broadcast(codes.toDF("b"))
        b_only_links = links.join(a_codes, "a", "left_anti").join(
            b_codes, "b", "left_semi"
        )
        return links.join(a_codes, "a", "left_semi").unionByName(b_only_links)

    def _compare_short(self, requests: DataFrame, pairs: DataFrame) -> DataFrame:
        """Join each request to every rating in its packed history, adding `stars`, `place` and `similarity`.

        Every request yields at least one row. Similarity is null if there is nothing to compare, as for long histories.
        """
        key = self._user_key
        array_cols = ["other", "other_mean", "stars", "place"]
        packed = lookup_join(
            requests,
            pack(self._histories(pairs), key, array_cols[:-1]),
            key,
            skewed_like=pairs,
        )
        packed = packed.withColumn("place", sequence(lit(0), array_size("other") - 1))
        is_known = col("n_ratings").isNotNull() & col("target").isNotNull()
        packed = packed.withColumns(
            {name: when(is_known, col(name)) for name in array_cols}
        )
        similarity = coalesce(
            self.links.similarity,
            rating_diff_similarity(col("target_mean") - col("other_mean")),
        )
        if self.links.are_sparse and not self.sampled:
            links = symmetrize_links(self._stored_links(pairs))
            with_links = explode_and_lookup(
                packed,
                array_cols,
                links,
                "target",
                self._hot_targets(pairs),
                like=pairs,
            )
            return with_links.withColumn("similarity", similarity)
        link_keys = {"a": least("target", "other"), "b": greatest("target", "other")}
        candidates = materialize(
            unpack(packed, array_cols).withColumns(link_keys), "candidates"
        )
        with_links = candidates.join(self.links.among(candidates), ["a", "b"], "left")
        return union_tables(with_links.withColumn("similarity", similarity), requests)

    def _ranked(self, neighbors: DataFrame, pairs: DataFrame) -> DataFrame:
        """Add neighbor ids and ranks to `_compare_short` rows. Ids are shuffled once per history, not per request."""
        key, user_key = self._request_key, self._user_key
        histories = pack(
            self._histories(pairs), user_key, ["other", "neighbor_id", "stars"]
        )
        packed = lookup_join(
            pack(neighbors, key, ["place", "similarity"]),
            histories,
            user_key,
            "inner",
            pairs,
        )

        def to_neighbor_struct(position: Column, similarity: Column) -> Column:
            rating_fields = (
                col(name)[position].alias(name) for name in ("neighbor_id", "stars")
            )
            return struct(
                nanvl(-similarity, lit(-inf)).alias("order"),
                *rating_fields,
                similarity.alias("similarity"),
            )

        ranked = packed.select(
            *key,
            posexplode(sort_array(zip_with("place", "similarity", to_neighbor_struct))),
        )
        return ranked.select(
            *key,
            "col.neighbor_id",
            "col.similarity",
            "col.stars",
            (col("pos") + 1).alias("rank"),
        )

    def _hot_targets(self, pairs: DataFrame) -> list[int]:
        """Return the codes of the few businesses that account for a large share of the requests."""
        if not (hot_key_hashes := list(find_hot_keys(pairs, [ITEM]))):
            return []
        return [
            code
            for (code,) in self.items.filter(key_hash([ITEM]).isin(hot_key_hashes))
            .select("target")
            .distinct()
            .collect()
        ]

    def _long_histories(self, requests: DataFrame, pairs: DataFrame) -> LongHistories:
        history = self._histories(pairs, long=True)
        if not self.links.are_sparse:
            return ClassedHistories(requests, history, self._user_key, self.links)
        links = replace(
            self.links.counted, rows=prefilter_links(self.links.stored, requests)
        )
        return LongHistories(requests, history, self._user_key, links)


def _encode_ratings(
    ratings: DataFrame, targets: DataFrame | None
) -> tuple[DataFrame, DataFrame, float | None]:
    """Build the index's `items` and `history` tables, with target businesses flagged, and its default rating."""
    item_means = mark_wanted(mean_ratings(ratings, ITEM), ITEM, targets)
    code = monotonically_increasing_id().alias("target")
    items = materialize(
        item_means.select(
            ITEM, code, col("mean_rating").alias("target_mean"), "wanted"
        ),
        "items",
    )
    encoded = lookup_join(
        filter_valid_stars(ratings).select(*PAIR, "seq", "stars"),
        items,
        [ITEM],
        "inner",
        ratings,
    )
    # Range partitioning splits long histories but keeps a short one in one file, so it is packed before later shuffles.
    history = latest_by_key(
        encoded.repartitionByRange(*PAIR), [USER, *items.columns]
    ).drop("seq")
    column_renames = {
        ITEM: "neighbor_id",
        "target": "other",
        "target_mean": "other_mean",
    }
    history, default_rating = side_by_side(
        ratings.sparkSession,
        [
            partial(materialize, history.withColumnsRenamed(column_renames), "history"),
            lambda: items.agg(avg("target_mean")).first()[0],
        ],
    )
    return items, history, default_rating


def _compute_user_stats(
    ratings: DataFrame, block: int | None
) -> tuple[DataFrame, GroupSizes]:
    """Build the index's `users` table and compute upper bounds on the history lengths."""
    users = materialize(
        mean_ratings(ratings, USER).withColumnRenamed("mean_rating", "user_mean"),
        "users",
    )
    return users, GroupSizes.of(users, "n_ratings", block)


def item_cf_predict(
    ratings: DataFrame, pairs: DataFrame, threshold: float = NEIGHBOR_THRESHOLD
) -> DataFrame:
    """Predict one batch of pairs. To score multiple batches against the same ratings, reuse a `NeighborIndex`."""
    return NeighborIndex.build(ratings, targets=pairs).predict(pairs, threshold)
