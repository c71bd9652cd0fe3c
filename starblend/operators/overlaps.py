"""Co-occurrence self-join that finds the groups shared by each pair of members, used by every similarity measure.

Input rows are `(member, group, value)`, unique on `(member, group)`. For business similarity, members are businesses
and groups are users; for user similarity the roles are swapped.

A group of n members produces about n^2/2 pairs. This is cheap up to `block` members: each member is shuffled with one
array of the members that sort after it, and its task generates and aggregates the pairs without shuffling them. The
partition count is chosen so that these aggregates fit in memory. A larger group is *oversized* (`crowded`), unless
`GroupSizes` finds that it adds few pairs. Members of oversized groups form the *core*. Pairs of core members are
generated by a join instead; for sums, this only applies to pairs that may share an oversized group.
Two techniques handle oversized groups without approximation:

* Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006): a pair that shares at least `min_common` groups still
  shares one after each member's `min_common - 1` largest oversized groups are deferred (`held`). Deferred rows are
  excluded from the self-join and only looked up for candidate pairs. The largest groups are deferred for every member,
  so they generate no candidates.
* Tiling: the remaining rows of an oversized group are split into tiles of `block` by `block` members, which are
  distributed across all tasks.

Tiling balances the load but is still quadratic. Callers that know which pairs they need can request only those, in
which case oversized groups are only probed, regardless of their number. Callers that need all pairs of many members
in several oversized groups should compare `classes` instead.
"""

from collections.abc import Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starblend.functions.similarity import co_rating_terms
from starblend.operators.joins import (
    PARTITION_ID,
    fits_broadcast,
    find_hot_keys,
    repartition_with_id,
    intersect_lists,
    key_hash,
    hash_partition_id,
    lookup_join,
    repartition_if_small,
    union_tables,
    unpack,
)
from starblend.session import shuffle_partitions
from starblend.sources.scratch import materialize

BLOCK_SIZE = 1024
# The group size limit may be raised to one of these values if the pair count grows by no more than this factor.
WIDER_LIMITS = (2 * BLOCK_SIZE, 4 * BLOCK_SIZE, 8 * BLOCK_SIZE)
MAX_WIDENING = 1.5
# The aggregates for this many pairs take about 100 MB.
PAIRS_PER_TASK = 500_000
# Partner lists are built in batches of this size, so that no single row holds all of a group's pairs.
LISTS_PER_BATCH = 64
# Members of oversized groups are hashed into this many buckets (`cell`) to bound the broadcast size. Hash collisions
# add extra members to the core, which does not affect results.
CORE_CELLS = 1 << 20
# Width of the `marks` bitmask. Each oversized group sets one bit in its members' buckets, so members with disjoint
# bitmasks share no oversized group.
MARK_BITS = 64

_OVERLAP_COLUMNS = ("a", "b", "x", "y")


def to_memberships(
    rows: DataFrame, member_col: str, group_col: str, value: str = "stars"
) -> DataFrame:
    """Project rows to the `member`, `group`, `value` schema, keeping `wanted` if present."""
    wanted_cols = ["wanted"] if "wanted" in rows.columns else []
    return rows.select(member_col, group_col, value, *wanted_cols).toDF(
        "member", "group", "value", *wanted_cols
    )


def mark_wanted(rows: DataFrame, key: str, wanted: DataFrame | None) -> DataFrame:
    """Add a `wanted` flag: whether the row's key is in the `wanted` table. If the table is None, flag every row."""
    if wanted is None:
        return rows.withColumn("wanted", lit(True))
    wanted_keys = wanted.select(key, lit(True).alias("wanted")).distinct()
    return lookup_join(rows, wanted_keys, [key]).fillna({"wanted": False})


def _side(
    rows: DataFrame, member_alias: str, value: str, *extra_cols: str
) -> DataFrame:
    return rows.select(
        col("member").alias(member_alias),
        col("value").alias(value),
        "group",
        *extra_cols,
    )


def cell_of(member_col: str = "member") -> Column:
    """Return the member's hash bucket. The buckets are few enough to broadcast for any number of members."""
    return pmod(xxhash64(member_col), lit(CORE_CELLS))


def aggregate_pairs(
    shared: DataFrame,
    terms: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Aggregate shared-group rows by pair and the `keep` columns, computing `n_common` and the sums of `terms`."""
    terms = co_rating_terms(col("x"), col("y")) if terms is None else terms
    return shared.groupBy("a", "b", *keep).agg(
        count("*").alias("n_common"),
        *(F.sum(term).alias(name) for name, term in terms.items()),
    )


@dataclass(frozen=True)
class GroupSizes:
    """Group size statistics: the `largest` size, the `limit` above which a group is oversized, and `n_pairs` in the rest."""

    largest: int
    limit: int
    n_pairs: int

    @classmethod
    def of(cls, groups: DataFrame, size: str, block: int | None = None) -> "GroupSizes":
        """Compute statistics from group sizes or their upper bounds. The limit is `block` if given, otherwise adaptive.

        The largest groups grow with the data, so a fixed limit would move more and more pairs into the core.
        """
        n = col(size)
        limits = [BLOCK_SIZE, *WIDER_LIMITS] if block is None else [block]
        pair_count_exprs = (
            F.sum(when(n <= limit, n * (n + 1) / 2)) for limit in limits
        )
        largest, *pair_counts = (
            int(stat or 0) for stat in groups.agg(F.max(n), *pair_count_exprs).first()
        )
        return cls(
            largest,
            *max(
                option
                for option in zip(limits, pair_counts)
                if option[1] <= MAX_WIDENING * pair_counts[0]
            ),
        )


class Overlaps:
    """Pairs of members `a < b`, with their values `x` and `y` in each group that they share.

    `rows` is scanned several times, so it should be materialized. If it has a boolean `wanted` column, which must be
    constant per member, only pairs with at least one wanted member are generated. `with_self` also includes self-pairs.
    Passing precomputed group `sizes` skips computing them and sets the limit above which a group is oversized.

    The rows are split into `uncrowded` (regular groups) and `crowded` (oversized groups, with their `size`).
    `crowded` is None if no group is oversized.
    """

    def __init__(
        self,
        rows: DataFrame,
        min_common: int = 1,
        *,
        with_self: bool = False,
        block: int = BLOCK_SIZE,
        sizes: GroupSizes | None = None,
    ):
        self.min_common = min_common
        self.with_self = with_self
        self.block = block
        self.uncrowded = rows = (
            rows if "wanted" in rows.columns else rows.withColumn("wanted", lit(True))
        )
        self.crowded = self._core_cells = None
        groups = rows.groupBy("group").agg(count("*").alias("size"))
        sizes = sizes or GroupSizes.of(groups, "size", block)
        self._tasks = max(
            rows.sparkSession.sparkContext.defaultParallelism,
            ceil(sizes.n_pairs / PAIRS_PER_TASK),
        )
        oversized = groups.filter(col("size") > sizes.limit)
        n_oversized = (
            0
            if sizes.largest <= sizes.limit
            else (oversized := materialize(oversized, "crowds")).count()
        )
        self._most_held = min(min_common - 1, n_oversized)
        self._all_held = n_oversized < min_common
        if n_oversized:
            with_sizes = lookup_join(rows, oversized, ["group"])
            size_rank = row_number().over(
                Window.partitionBy("member").orderBy(desc("size"), "group")
            )
            oversized_rows = with_sizes.filter(col("size").isNotNull()).withColumn(
                "held", size_rank < min_common
            )
            self.crowded = materialize(oversized_rows, "crowded")
            self._core_cells = self._marked_cells(lit(1))
            if fits_broadcast(oversized):
                self.uncrowded = rows.join(oversized, "group", "left_anti").select(
                    *rows.columns
                )
            else:
                self.uncrowded = materialize(
                    with_sizes.filter(col("size").isNull()).drop("size"), "uncrowded"
                )

    @cached_property
    def needs_tiles(self) -> bool:
        """Whether an oversized group still exceeds `block` after prefix filtering, making pair enumeration quadratic."""
        if self._all_held:
            return False
        prefix_counts = self.crowded.filter(~col("held")).groupBy("group").count()
        return not prefix_counts.filter(col("count") > self.block).isEmpty()

    def wanting(self, members: DataFrame) -> "Overlaps":
        """Return a copy that flags only `members`, a materialized table with a `member` column, as wanted."""
        restricted = copy(self)
        restricted.uncrowded = mark_wanted(
            self.uncrowded.drop("wanted"), "member", members
        )
        if self.crowded is not None:
            restricted.crowded = mark_wanted(
                self.crowded.drop("wanted"), "member", members
            )
        return restricted

    def core(self) -> "Overlaps":
        """Return a copy restricted to core members, whose pairs `outer_sums` excludes. Requires an oversized group."""
        restricted = copy(self)
        restricted.uncrowded = self.uncrowded.join(
            self._core_cells, cell_of() == col("cell"), "left_semi"
        )
        return restricted

    def sums(
        self, terms: Mapping[str, Column] | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Return every pair that shares at least `min_common` groups, with `n_common` and the sums of `terms`.

        `terms` are expressions over `x` and `y` and default to those needed for similarities. `predicate` filters on
        `x` and `y` before aggregation and must have the same result in all of a pair's groups.
        """
        if self.crowded is None:
            return self.outer_sums(terms, predicate)
        with_masks = copy(self)
        with_masks._core_cells = self._marked_cells(
            expr(f"shiftleft(1L, pmod(hash(`group`), {MARK_BITS}))")
        )
        return with_masks.outer_sums(terms, predicate).unionByName(
            with_masks.core()._joined_sums(terms, predicate)
        )

    def outer_sums(
        self, terms: Mapping[str, Column] | None = None, predicate: Column | None = None
    ) -> DataFrame:
        """Like `sums`, but only for pairs with a member outside the core. These pairs share no oversized group."""
        parts = (
            aggregate_pairs(df if predicate is None else df.filter(predicate), terms)
            for df in self._outer_parts()
        )
        return union_tables(*parts).filter(col("n_common") >= self.min_common)

    def _marked_cells(self, bitmask: Column) -> DataFrame:
        """Broadcast the core's hash buckets, with `bitmask` ORed into `marks`. Pairs with a common bit use the join path."""
        return broadcast(
            self.crowded.groupBy(cell_of().alias("cell")).agg(
                bit_or(bitmask).alias("marks")
            )
        )

    def _with_common_mark(self, shared: DataFrame) -> DataFrame:
        for side in "ab":
            buckets = self._core_cells.toDF(f"cell_{side}", f"marks_{side}")
            shared = shared.join(buckets, cell_of(side) == col(f"cell_{side}"))
        return shared.filter("marks_a & marks_b != 0").select(*_OVERLAP_COLUMNS)

    def _joined_sums(
        self, terms: Mapping[str, Column] | None, predicate: Column | None
    ) -> DataFrame:
        shared = self._with_common_mark(self._paired_up())
        sums = aggregate_pairs(
            shared if predicate is None else shared.filter(predicate), terms
        )
        if self._most_held:
            candidates = materialize(
                sums.filter(col("n_common") + self._most_held >= self.min_common),
                "overlaps",
            )
            partial_sums = candidates.unionByName(
                aggregate_pairs(self._held_back(candidates.select("a", "b")), terms)
            )
            sums = partial_sums.groupBy("a", "b").agg(
                *(F.sum(name).alias(name) for name in partial_sums.columns[2:])
            )
        return sums.filter(col("n_common") >= self.min_common)

    def shared_values(self) -> DataFrame:
        """Return one row per pair and shared group. Pairs below `min_common` may appear, but no pair is incomplete."""
        shared = self._paired_up()
        if not self._most_held:
            return shared
        return shared.unionByName(
            self._held_back(materialize(shared.select("a", "b").distinct(), "overlaps"))
        )

    def shared_parts(self) -> list[DataFrame]:
        """Like `shared_values`, but split into DataFrames with disjoint pairs. Grouping each separately saves a shuffle."""
        return self._outer_parts() + (
            [] if self.crowded is None else [self.core().shared_values()]
        )

    def shared_values_of(self, pairs: DataFrame) -> DataFrame:
        """Return one row per shared group for `pairs`, which must be materialized, distinct and ordered `a <= b`.

        Oversized groups are only probed, never self-joined.
        """
        left, right = (
            lookup_join(rows, pairs.select(side).distinct(), [side], "inner")
            for side, rows in (
                ("a", _side(self.uncrowded, "a", "x")),
                ("b", _side(self.uncrowded, "b", "y")),
            )
        )
        joined = (
            repartition_if_small(left, ["group"], like=self.uncrowded)
            .join(right, "group")
            .filter(col("a") <= col("b"))
        )
        shared = joined.join(pairs, ["a", "b"], "left_semi").select(*_OVERLAP_COLUMNS)
        return (
            shared
            if self.crowded is None
            else shared.unionByName(self._shared_crowds(pairs))
        )

    def sums_beside(
        self,
        rows: DataFrame,
        pair_exprs: Mapping[str, Column],
        a_lookup: DataFrame,
        join_key: str,
    ) -> DataFrame:
        """Add `n_common` and the co-rating sums for each row's pair, or 0 if the pair shares no group.

        `pair_exprs` defines the pair's columns, with `a <= b`. Each row is shuffled to the partition that aggregates its
        pair, which avoids shuffling the far more numerous unrequested pairs. There it is also left joined on `a` and
        `join_key` with `a_lookup`, which has one row per `a`. Oversized groups are only probed; if there are any, `rows`
        is scanned twice.
        """
        hot_keys = list(find_hot_keys(self.uncrowded, ["member"]))
        is_hot = key_hash(["a"]).isin(hot_keys)
        n_partitions = max(self._tasks, shuffle_partitions(rows.sparkSession))
        lists = self._partner_lists(with_core=True)
        partner_cols = ["b", "y"]
        keys = ["a", "b", PARTITION_ID]

        def repartition_pairs(pairs: DataFrame) -> DataFrame:
            return repartition_with_id(pairs, n_partitions, "a", when(is_hot, col("b")))

        skewed = [unpack(lists.filter(is_hot), partner_cols)] if hot_keys else []
        if self.crowded is not None:
            core_pairs = rows.withColumns(pair_exprs).select("a", "b")
            for side in "ab":
                core_pairs = core_pairs.join(
                    self._core_cells, cell_of(side) == col("cell"), "left_semi"
                )
            skewed.append(
                self._shared_crowds(materialize(core_pairs.distinct(), "core-pairs"))
            )
        partition_ids = when(is_hot, sequence(lit(0), lit(n_partitions - 1))).otherwise(
            array(hash_partition_id(n_partitions, "a"))
        )
        replicated = a_lookup.withColumn(
            PARTITION_ID, explode(partition_ids)
        ).repartitionById(n_partitions, col(PARTITION_ID))
        # Recompute the pair columns after repartitioning, which is cheaper than shuffling them.
        repartitioned = repartition_pairs(rows.withColumns(pair_exprs)).withColumns(
            pair_exprs
        )
        joined = repartitioned.join(
            replicated.hint("shuffle_hash"), ["a", join_key, PARTITION_ID], "left"
        )
        local_sums = aggregate_pairs(
            unpack(
                repartition_with_id(lists.filter(~is_hot), n_partitions, "a"),
                partner_cols,
            ),
            keep=[PARTITION_ID],
        )
        parts = [
            local_sums,
            *(
                [repartition_pairs(aggregate_pairs(union_tables(*skewed)))]
                if skewed
                else []
            ),
        ]
        sum_cols = local_sums.columns[len(keys) :]
        for i, part in enumerate(parts):
            joined = joined.join(
                part.select(*keys, struct(*sum_cols).alias(f"sums_{i}")).hint("merge"),
                keys,
                "left",
            )
        struct_cols = [f"sums_{i}" for i in range(len(parts))]
        totals = {
            name: sum(zeroifnull(col(struct_col)[name]) for struct_col in struct_cols)
            for name in sum_cols
        }
        return joined.withColumns(totals).drop(*keys, *struct_cols)

    def _shared_crowds(self, pairs: DataFrame) -> DataFrame:
        """Return one row per shared oversized group for `pairs`, which must be materialized and distinct."""
        counts = self.crowded.groupBy("member").count()
        with_sizes = pairs.join(counts.toDF("a", "left_size"), "a").join(
            counts.toDF("b", "right_size"), "b"
        )
        return intersect_lists(
            with_sizes, _side(self.crowded, "a", "x"), _side(self.crowded, "b", "y")
        ).select(*_OVERLAP_COLUMNS)

    def _outer_parts(self) -> list[DataFrame]:
        """Return the shared groups of non-core pairs, partitioned by `a` except where `a` is a hot key."""
        lists = self._partner_lists()
        partner_cols = ["b", "y"]
        hot_keys = list(find_hot_keys(self.uncrowded, ["member"]))
        is_hot = key_hash(["a"]).isin(hot_keys)
        repartitioned = lists.filter(~is_hot).repartition(self._tasks, "a")
        return [unpack(repartitioned, partner_cols)] + (
            [unpack(lists.filter(is_hot), partner_cols)] if hot_keys else []
        )

    def _partner_lists(self, with_core: bool = False) -> DataFrame:
        """Return `a` and `x` for each `uncrowded` row, with arrays `b` and `y` of its partners that sort after it."""
        rows = self.uncrowded.dropna(subset=["member", "group"])
        bitmask = lit(0)
        if self.crowded is not None and not with_core:
            rows = rows.join(self._core_cells, cell_of() == col("cell"), "left")
            bitmask = zeroifnull("marks")
        entry = struct("member", "value", "wanted", bitmask.alias("marks"))
        groups = rows.groupBy("group").agg(
            sort_array(collect_list(entry)).alias("entries")
        )
        batch_starts = explode(
            sequence(lit(1), F.size("entries"), lit(LISTS_PER_BATCH))
        ).alias("start")
        tails = groups.select("entries", batch_starts).select(
            F.slice("entries", "start", F.size("entries")).alias("entries")
        )

        def with_partners(current: Column, index: Column) -> Column:
            def is_partner(other: Column) -> Column:
                return (current["wanted"] | other["wanted"]) & (
                    current["marks"].bitwiseAND(other["marks"]) == 0
                )

            candidates = F.slice(
                "entries", index + (1 if self.with_self else 2), F.size("entries")
            )
            return struct(
                current["member"].alias("a"),
                current["value"].alias("x"),
                F.filter(candidates, is_partner).alias("to"),
            )

        lists = tails.select(
            inline(transform(F.slice("entries", 1, LISTS_PER_BATCH), with_partners))
        )
        return lists.select(
            "a", col("to.member").alias("b"), "x", col("to.value").alias("y")
        )

    def _paired_up(self) -> DataFrame:
        """Self-join to find the shared groups that are not deferred for either member."""
        shared = self._pair_up(self.uncrowded, self.uncrowded)
        if self._all_held:
            return shared
        prefix_rows = self.crowded.filter(~col("held"))
        block_counts = prefix_rows.groupBy("group").agg(
            F.ceil(count("*") / self.block).alias("blocks")
        )
        prefix_rows = lookup_join(prefix_rows, block_counts, ["group"], "inner")
        block_id = pmod(xxhash64("member"), "blocks")
        all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
        tile_cols = ("tile_row", "tile_column")
        n_partitions = shuffle_partitions(prefix_rows.sparkSession)
        left = prefix_rows.select(
            "*", block_id.alias(tile_cols[0]), all_block_ids.alias(tile_cols[1])
        ).repartition(n_partitions, "group", *tile_cols)
        right = prefix_rows.select(
            "*", all_block_ids.alias(tile_cols[0]), block_id.alias(tile_cols[1])
        )
        return shared.unionByName(self._pair_up(left, right, *tile_cols))

    def _pair_up(self, left: DataFrame, right: DataFrame, *tile_cols: str) -> DataFrame:
        a, b, x, y = (col(name) for name in _OVERLAP_COLUMNS)
        is_ordered = a <= b if self.with_self else a < b
        joined = _side(left.filter("wanted"), "a", "x", *tile_cols).join(
            _side(right, "b", "y", "wanted", *tile_cols), ["group", *tile_cols]
        )
        return joined.filter(is_ordered | ~col("wanted")).select(
            least(a, b).alias("a"),
            greatest(a, b).alias("b"),
            when(is_ordered, x).otherwise(y).alias("x"),
            when(is_ordered, y).otherwise(x).alias("y"),
        )

    def _held_back(self, pairs: DataFrame) -> DataFrame:
        """Look up the shared groups deferred for either member of the distinct `pairs`, without duplicates."""
        deferred = self.crowded.filter("held")
        prefix_rows = self.crowded.filter(~col("held"))
        deferred_a = lookup_join(pairs, _side(deferred, "a", "x"), ["a"], "inner")
        shared_a = deferred_a.join(
            _side(self.crowded, "b", "y"), ["b", "group"]
        ).select(*_OVERLAP_COLUMNS)
        if self._all_held:
            return shared_a
        deferred_b = lookup_join(pairs, _side(deferred, "b", "y"), ["b"], "inner")
        return shared_a.unionByName(
            deferred_b.join(_side(prefix_rows, "a", "x"), ["a", "group"]).select(
                *_OVERLAP_COLUMNS
            )
        )
