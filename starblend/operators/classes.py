"""Equivalence classes of members that have the same values in the same large groups ("crowds").

Two users who rated everything link every pair of businesses, but their ratings split the businesses into only a few
dozen classes. The contribution of large groups to a pair's sums depends only on its two classes, so it is computed once
per class pair. Only *individual* pairs, which also share a smaller group, are computed at member level. All other pairs
take the result of their class pair.

Each additional group splits the classes further, so pairing the members of smaller groups directly may be cheaper. The
size threshold for class-defining groups is chosen to minimize the pair count and does not affect results.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_except,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from starblend.operators.joins import many_to_many_join, intersect_lists, lookup_join
from starblend.operators.overlaps import Overlaps, aggregate_pairs
from starblend.session import shuffle_partitions, side_by_side
from starblend.sources.scratch import materialize

# Maximum number of class-defining groups, which bounds the array collected per member.
MAX_DEFINING_CROWDS = 4096
# Approximate number of class members per page. Two pages and their excluded pairs are held in a single row.
PAGE_MEMBERS = 256

_CLASS_PAIR_KEYS = ["class_a", "class_b"]
_TILE_KEYS = ["class_a", "page_a", "class_b", "page_b"]
_PART_PAIR_KEYS = ["class_a", "part_a", "class_b", "part_b"]


@dataclass(frozen=True)
class Classes:
    """An `Overlaps` split into class-level and member-level overlaps.

    `members` has a row for each member of a class-defining group, with its `class` (the lowest member id) and that
    class's `size`, `n_crowds` and `pattern`. Classes in the same groups share a `pattern` regardless of their values.
    """

    members: DataFrame
    crowd_rows: DataFrame  # columns: member (a class id), group, value
    between: Overlaps  # class-level overlaps in the class-defining groups, including self-pairs
    rest: Overlaps  # member-level overlaps in all other groups

    @classmethod
    def of(
        cls,
        overlaps: Overlaps,
        pattern_key: Callable[[Column], Column] = lambda value: lit(True),
    ) -> "Classes":
        """Build classes from overlaps with large groups. `pattern_key` extracts the part of a value used in `pattern`."""
        large_groups = overlaps.crowded.withColumn("level", floor(log2("size")))
        is_defining = col("level") >= _find_min_cost_level(large_groups)
        signature = sort_array(collect_list(struct("group", "value"))).alias(
            "signature"
        )
        any_wanted = F.max("wanted").alias("wanted")
        class_id = F.min("member").alias("class")
        signatures = materialize(
            large_groups.filter(is_defining)
            .groupBy("member")
            .agg(signature, any_wanted),
            "signatures",
        )
        group_keys = transform(
            "signature",
            lambda entry: struct(entry["group"], pattern_key(entry["value"])),
        )
        classes = signatures.groupBy("signature").agg(
            class_id, count("*").alias("size"), any_wanted
        )
        classes = materialize(
            classes.withColumns({"crowds": group_keys, "n_crowds": size("signature")}),
            "classes",
        )
        patterns = classes.groupBy("crowds").agg(F.min("class").alias("pattern"))
        class_lookup = lookup_join(
            classes.drop("wanted"), patterns, ["crowds"], "inner"
        )
        members = lookup_join(signatures, class_lookup, ["signature"], "inner")
        class_rows = classes.select(
            col("class").alias("member"), inline("signature"), "wanted"
        )
        member_rows = overlaps.uncrowded.union(
            large_groups.filter(~is_defining).select(*overlaps.uncrowded.columns)
        )
        members, class_overlaps, member_overlaps = side_by_side(
            large_groups.sparkSession,
            [
                lambda: materialize(
                    members.select("member", "class", "size", "n_crowds", "pattern"),
                    "class-members",
                ),
                lambda: Overlaps(
                    class_rows,
                    overlaps.min_common,
                    with_self=True,
                    block=overlaps.block,
                ),
                lambda: Overlaps(
                    member_rows, with_self=overlaps.with_self, block=overlaps.block
                ),
            ],
        )
        return cls(members, class_rows.drop("wanted"), class_overlaps, member_overlaps)

    def wanting(self, members: DataFrame) -> "Classes":
        """Return a copy restricted to pairs that involve a `member` of the materialized `members`, or its class."""
        classes = self.members.join(members, "member", "left_semi").select(
            col("class").alias("member")
        )
        class_overlaps = self.between.wanting(
            materialize(classes.distinct(), "wanted-classes")
        )
        return replace(self, between=class_overlaps, rest=self.rest.wanting(members))

    def sums(
        self, terms: Mapping[str, Column] | None = None, condition: Column | None = None
    ) -> DataFrame:
        """Compute `Overlaps.sums` for the individual pairs, adding the nullable columns `class_a` and `class_b`."""
        member_sums = self.rest.sums(terms, condition)
        min_common = self.between.min_common
        sum_cols = member_sums.columns[2:]
        max_common = col("n_common") + least(
            *(coalesce(f"n_crowds_{side}", lit(0)) for side in "ab")
        )
        pairs = materialize(
            self._with_classes(member_sums).filter(max_common >= min_common),
            "individual-pairs",
        )
        class_sums = aggregate_pairs(self._crowd_values(pairs), terms).toDF(
            *_CLASS_PAIR_KEYS, *(f"crowd_{name}" for name in sum_cols)
        )
        joined = lookup_join(
            pairs, materialize(class_sums, "crowd-sums"), _CLASS_PAIR_KEYS
        )
        totals = (
            (col(name) + coalesce(f"crowd_{name}", lit(0))).alias(name)
            for name in sum_cols
        )
        return joined.select("a", "b", *totals, *_CLASS_PAIR_KEYS).filter(
            col("n_common") >= min_common
        )

    def shared_parts(self) -> list[DataFrame]:
        """Compute `Overlaps.shared_parts` for the individual pairs."""
        member_values = self.rest.shared_values()
        pairs = materialize(
            self._with_classes(member_values.select("a", "b").distinct()),
            "individual-pairs",
        )
        class_values = materialize(
            self._crowd_values(pairs).toDF(*_CLASS_PAIR_KEYS, "x", "y"), "crowd-values"
        )
        return [
            member_values.union(
                lookup_join(pairs, class_values, _CLASS_PAIR_KEYS, "inner").select(
                    *member_values.columns
                )
            )
        ]

    def expand(self, class_pairs: DataFrame, excluded_pairs: DataFrame) -> DataFrame:
        """Expand each class pair `a <= b` to one row per member pair, omitting the materialized `excluded_pairs`.

        In the output, `a` and `b` hold one member of each class, in no particular order. Pairs are generated from two
        pages of members inside the task that consumes them, so they are neither shuffled nor materialized.
        """
        payload_cols = class_pairs.drop("a", "b").columns
        n_pages = ceil(col("size") / PAGE_MEMBERS)
        member_pages = self.members.select(
            "member", "class", pmod(xxhash64("member"), n_pages).alias("page")
        )
        pages = materialize(
            member_pages.groupBy("class", "page").agg(
                collect_list("member").alias("members")
            ),
            "pages",
        )
        last_pages = self.members.filter(col("member") == col("class")).select(
            "class", n_pages - 1
        )
        tiles = materialize(
            class_pairs.withColumnsRenamed(dict(zip("ab", _CLASS_PAIR_KEYS))),
            "class-pairs",
        )
        for side in "ab":
            tiles = lookup_join(
                tiles,
                last_pages.toDF(f"class_{side}", f"page_{side}"),
                [f"class_{side}"],
                "inner",
            )
        for side in "ab":
            tiles = tiles.withColumn(
                f"page_{side}", explode(sequence(lit(0), f"page_{side}"))
            )
            tiles = tiles.repartition(
                shuffle_partitions(tiles.sparkSession), *_TILE_KEYS
            )
        same_class = col("class_a") == col("class_b")
        same_page = col("page_a") == col("page_b")
        tiles = tiles.filter(~same_class | (col("page_a") <= col("page_b")))
        joined = tiles.join(
            _skipped_by_tile(excluded_pairs, member_pages), _TILE_KEYS, "left"
        )
        for side in "ab":
            page_keys = [f"class_{side}", f"page_{side}"]
            joined = lookup_join(
                joined,
                pages.toDF(*page_keys, f"members_{side}"),
                page_keys,
                "inner",
                skewed_like=tiles,
            )
        neighbors = coalesce(
            array_except("members_b", try_element_at("skipped", col("a"))), "members_b"
        )
        pairs = joined.withColumn("a", explode("members_a")).withColumn(
            "b", explode(neighbors)
        )
        return pairs.filter(~(same_class & same_page) | (col("a") < col("b"))).select(
            "a", "b", *payload_cols
        )

    def connect(self, class_pairs: DataFrame, excluded_pairs: DataFrame) -> DataFrame:
        """Return sparse edges `a`, `b` with the same connected components as `expand(class_pairs, excluded_pairs)`.

        Both inputs must be materialized. Each class is split into parts that are known to be connected. Two parts of
        paired classes get an edge unless every pair between them is excluded, which is checked by counting exclusions.
        """
        excluded_pairs = _symmetrize_pairs(excluded_pairs)
        parts = materialize(
            self._parts(_symmetrize_pairs(class_pairs), excluded_pairs), "class-parts"
        )
        part_sizes = materialize(parts.groupBy("class", "part").count(), "part-sizes")
        part_pairs = class_pairs.select("a", "b").toDF(*_CLASS_PAIR_KEYS)
        exclusions = excluded_pairs
        for side in "ab":
            part_keys = [f"class_{side}", f"part_{side}"]
            part_pairs = many_to_many_join(
                part_pairs, part_sizes.toDF(*part_keys, f"size_{side}"), part_keys[:1]
            )
            exclusions = lookup_join(
                exclusions,
                parts.toDF(side, *part_keys),
                [side],
                "inner",
                skewed_like=excluded_pairs,
            )
        has_edge = coalesce("count", lit(0)) < col("size_a").cast("double") * col(
            "size_b"
        )
        part_edges = part_pairs.join(
            exclusions.groupBy(*_PART_PAIR_KEYS).count(), _PART_PAIR_KEYS, "left"
        ).filter(has_edge)
        return (
            parts.select("member", "part")
            .union(part_edges.select("part_a", "part_b"))
            .toDF("a", "b")
            .filter("a != b")
        )

    def _parts(self, class_pairs: DataFrame, excluded_pairs: DataFrame) -> DataFrame:
        """Assign each `member` of a paired `class` a `part`: the class's anchor, or itself if that pair is excluded.

        A class's anchor is the member with the fewest excluded pairs across all classes paired with it. The number of
        singleton parts is therefore at most the mean number of excluded pairs per member in any of those classes.
        """
        members = self.members.select("member", "class")
        exclusion_counts = excluded_pairs.groupBy(col("a").alias("member")).count()
        least_excluded = F.min(struct(coalesce("count", lit(0)), "member")).alias("hub")
        hubs = (
            members.join(exclusion_counts, "member", "left")
            .groupBy(col("class").alias("b"))
            .agg(least_excluded)
        )
        candidates = lookup_join(class_pairs, materialize(hubs, "hubs"), ["b"], "inner")
        anchors = candidates.groupBy(col("a").alias("class")).agg(
            F.min("hub")["member"].alias("anchor")
        )
        member_anchors = lookup_join(
            members, materialize(anchors, "anchors"), ["class"], "inner"
        )
        singleton_lookup = excluded_pairs.select("a", "b", "a").toDF(
            "member", "anchor", "alone"
        )
        part_id = coalesce("alone", "anchor").alias("part")
        return member_anchors.join(
            singleton_lookup, ["member", "anchor"], "left"
        ).select("member", "class", part_id)

    def _with_classes(self, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            class_lookup = self.members.select("member", "class", "n_crowds").toDF(
                side, f"class_{side}", f"n_crowds_{side}"
            )
            pairs = lookup_join(
                pairs,
                class_lookup,
                [side],
                skewed_like=self.rest.uncrowded.withColumnRenamed("member", side),
            )
        return pairs

    def _crowd_values(self, pairs: DataFrame) -> DataFrame:
        """For each class pair `a`, `b` in `pairs`, return the values `x` and `y` in every shared large group."""
        class_pairs = (
            pairs.select(*_CLASS_PAIR_KEYS, "n_crowds_a", "n_crowds_b")
            .dropna()
            .distinct()
        )
        left = self.crowd_rows.toDF("a", "group", "x")
        right = self.crowd_rows.toDF("b", "group", "y")
        return intersect_lists(
            class_pairs.toDF("a", "b", "left_size", "right_size"), left, right
        ).select("a", "b", "x", "y")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").union(pairs.select("b", "a"))


def _find_min_cost_level(large_groups: DataFrame) -> int:
    """Return the `level` (log2 size) threshold for class-defining groups that minimizes the estimated pair count."""
    levels, counts = zip(
        *sorted(
            large_groups.groupBy("level").agg(count_distinct("group")).collect(),
            reverse=True,
        )
    )
    candidate_levels = [
        level
        for level, n_groups in zip(levels, accumulate(counts))
        if n_groups <= MAX_DEFINING_CROWDS
    ]
    if len(candidate_levels) < 2:
        return candidate_levels[0] if candidate_levels else levels[0] + 1
    level_filters = {level: col("level") >= level for level in candidate_levels}
    member_window = Window.partitionBy("member")
    signature_hashes = {
        f"from_{level}": bit_xor(when(is_defining, xxhash64("group", "value"))).over(
            member_window
        )
        for level, is_defining in level_filters.items()
    }
    n_classes = (approx_count_distinct(name).alias(name) for name in signature_hashes)
    group_stats = (
        large_groups.withColumns(signature_hashes)
        .groupBy("group", "level", "size")
        .agg(*n_classes)
    )
    effective_sizes = (
        when(is_defining, col(f"from_{level}")).otherwise(col("size"))
        for level, is_defining in level_filters.items()
    )
    costs = group_stats.agg(*(F.sum(F.pow(n, 2)) for n in effective_sizes)).first()
    return candidate_levels[costs.index(min(costs))]


def _skipped_by_tile(pairs: DataFrame, member_pages: DataFrame) -> DataFrame:
    """Group `pairs` by page pair into `skipped`, a map from first-page members to their second-page neighbors."""
    joined = pairs.select("a", "b")
    for side in "ab":
        page_lookup = member_pages.select(
            "member", struct("class", "page", "member")
        ).toDF(side, f"place_{side}")
        joined = lookup_join(joined, page_lookup, [side], "inner", skewed_like=pairs)
    ordered = joined.select(
        least("place_a", "place_b").alias("low"),
        greatest("place_a", "place_b").alias("high"),
    )
    flattened = ordered.select("low.*", "high.*").toDF(
        "class_a", "page_a", "a", "class_b", "page_b", "b"
    )
    adjacency = flattened.groupBy(*_TILE_KEYS, "a").agg(
        collect_list("b").alias("partners")
    )
    return adjacency.groupBy(*_TILE_KEYS).agg(
        map_from_entries(collect_list(struct("a", "partners"))).alias("skipped")
    )
