"""Skew-aware joins that keep partitions balanced when one key holds a large share of the rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from starblend.session import shuffle_partitions
from starblend.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys, and the minimum count a hot key must reach in the sample.
SAMPLE_FRACTION = 0.01
MIN_SAMPLE_HITS = 20
# Hot key shard size, as a fraction of the average partition's rows. Keys with few shards aren't worth salting.
SHARD_FRACTION = 1 / 16
MIN_SHARDS = 4
# Shards per key are capped at the larger of this and the shuffle partition count; fewer would hash too unevenly.
SHARD_LIMIT_FLOOR = 64
# Any key beyond this many holds under 1% of the rows; adaptive query execution splits those if needed.
MAX_SALTED_KEYS = 100
# Spark reads input below about this size into a single partition.
SMALL_INPUT_BYTES_PER_CORE = 4 << 20
# Rows joined to arrays grow to about this many times their stored size once the arrays are exploded.
LIST_EXPANSION_FACTOR = 64
# This much of a materialized table takes tens of MB in memory as a task's hash table.
HASHED_BYTES_PER_TASK = 4 << 20
# Number of join output rows that a task can group and rank without spilling.
JOINED_ROWS_PER_TASK = 1_000_000
# Column holding each row's partition ID; see `repartition_with_id`.
PARTITION_ID = "lane"

_LEFT_SALT = "left_salt"
_RIGHT_SALT = "right_salt"
_PLACE, _ENTRY = "list_place", "list_entry"


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes for a scan and tends to be high after a join."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is within the session's auto-broadcast join threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def _deterministic_columns(rows: DataFrame) -> list[str]:
    """Return columns safe to partition by. A recomputed float may differ in its last bit and would move the row."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, (StringType, IntegralType, DateType))
    ]


def repartition_if_small(
    rows: DataFrame,
    keys: Sequence[str] = (),
    like: DataFrame | None = None,
    growth: int = 1,
) -> DataFrame:
    """Repartition small inputs across all cores before costly per-row work. Large ones are already distributed.

    Rows with equal `keys` share a partition. If `rows` comes from a join, pass a scan of similar size as `like`.
    `growth` is the expected downstream fan-out, and scales the partition count to suit the result.
    """
    spark = rows.sparkSession
    size_bytes = estimated_bytes(rows if like is None else like)
    if (
        growth == 1
        and size_bytes
        >= spark.sparkContext.defaultParallelism * SMALL_INPUT_BYTES_PER_CORE
    ):
        return rows
    return rows.repartition(
        _choose_num_partitions(spark, size_bytes * growth),
        *(keys or _deterministic_columns(rows)),
    )


def _choose_num_partitions(spark: SparkSession, size_bytes: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism,
        min(size_bytes // SMALL_INPUT_BYTES_PER_CORE, shuffle_partitions(spark)),
    )


def repartition_with_id(
    rows: DataFrame, num_partitions: int, *cols: Column | str
) -> DataFrame:
    """Hash-partition rows by `cols` and add each row's partition ID as the `PARTITION_ID` column.

    Tables with the same partition count can then be joined and grouped without a shuffle on any keys that include the
    ID. After a plain `repartition`, Spark would shuffle again for a join on a superset of the partitioning keys.
    """
    return rows.withColumn(
        PARTITION_ID, hash_partition_id(num_partitions, *cols)
    ).repartitionById(num_partitions, col(PARTITION_ID))


def hash_partition_id(num_partitions: int, *cols: Column | str) -> Column:
    """Return the partition ID that `repartition_with_id` assigns to a row."""
    return pmod(F.hash(*cols), lit(num_partitions))


def pack(rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Collect `value_cols` into parallel arrays per key, sorted by those columns. Groups must be small."""
    grouped = rows.groupBy(*keys).agg(
        sort_array(collect_list(struct(*value_cols))).alias(_ENTRY)
    )
    return grouped.select(
        *keys, *(col(_ENTRY)[name].alias(name) for name in value_cols)
    )


def unpack(
    packed: DataFrame, array_cols: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Explode parallel arrays into one row per position. With `keep_empty`, null or empty arrays yield nulls."""
    first_col, *other_cols = array_cols
    exploded = packed.select(
        "*",
        (posexplode_outer if keep_empty else posexplode)(first_col).alias(
            _PLACE, _ENTRY
        ),
    )
    elements = {
        first_col: col(_ENTRY),
        **{name: col(name)[col(_PLACE)] for name in other_cols},
    }
    return exploded.withColumns(elements).drop(_PLACE, _ENTRY)


def should_prefilter(table: DataFrame, rows: DataFrame) -> bool:
    """Return whether `rows` can be broadcast but `table` can't, as when joining a micro-batch to a stored table."""
    return fits_broadcast(rows) and not fits_broadcast(table)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """If `rows` is small, filter a large `table` with a broadcast semi join to avoid shuffling all of it."""
    if not should_prefilter(table, rows):
        return table
    return table.join(broadcast(rows.select(*keys)), list(keys), "left_semi")


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the join keys consistently, even if one side has an int where the other has a bigint."""
    return xxhash64(*(col(key).cast("string") for key in keys))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its shard count.

    This only affects partitioning, so a sample is sufficient. Inputs within the broadcast threshold have no hot keys.
    """
    if fits_broadcast(rows):
        return {}
    sample_counts = (
        rows.select(key_hash(keys).alias("key"))
        .sample(SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(
        sample_counts.filter(col("count") >= MIN_SAMPLE_HITS)
        .orderBy(desc("count"))
        .take(MAX_SALTED_KEYS + 1)
    )
    shard_size = (
        top_counts.pop(None, 0) / shuffle_partitions(rows.sparkSession) * SHARD_FRACTION
    )
    max_shards = _max_shards(rows)
    return {
        key: min(ceil(count / shard_size), max_shards)
        for key, count in top_counts.items()
        if count >= MIN_SHARDS * shard_size
    }


def _max_shards(rows: DataFrame) -> int:
    return max(shuffle_partitions(rows.sparkSession), SHARD_LIMIT_FLOOR)


def _shard_count(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    hashed_key = key_hash(keys)
    shard_counts = map_from_arrays(lit(list(hot_keys)), lit(list(hot_keys.values())))
    return when(hashed_key.isin(list(hot_keys)), shard_counts[hashed_key]).otherwise(1)


def _salt_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int], salt_col: str
) -> DataFrame:
    """Add a salt that assigns each row of a hot key to one of its shards."""
    return (
        rows.withColumn(
            salt_col,
            pmod(F.hash(*_deterministic_columns(rows)), _shard_count(keys, hot_keys)),
        )
        if hot_keys
        else rows
    )


def _replicate_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys: Mapping[int, int], salt_col: str
) -> DataFrame:
    """Replicate each row of a hot key once per salt value."""
    return (
        rows.withColumn(
            salt_col, explode(sequence(lit(0), _shard_count(keys, hot_keys) - 1))
        )
        if hot_keys
        else rows
    )


def _join_salted(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on the keys and any salt columns, preserving column order."""
    salt_cols = [
        salt_col for salt_col in (_LEFT_SALT, _RIGHT_SALT) if salt_col in left.columns
    ]
    output_cols = [
        name
        for name in dict.fromkeys(left.columns + right.columns)
        if name not in salt_cols
    ]
    return left.join(right, [*keys, *salt_cols], how).select(*output_cols)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows`, which may be heavily skewed, to a lookup `table` with few rows per key.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise hot keys are salted. They are
    detected in `skewed_like`, a cheaper scan with the same key distribution, or else in `rows`. `how` is `left` or
    `inner`.
    """
    hot_keys = (
        {}
        if fits_broadcast(table)
        else find_hot_keys(rows if skewed_like is None else skewed_like, keys)
    )
    return _join_salted(
        _salt_hot_keys(rows, keys, hot_keys, _LEFT_SALT),
        _replicate_hot_keys(table, keys, hot_keys, _LEFT_SALT),
        keys,
        how,
    )


def explode_and_lookup(
    packed: DataFrame,
    array_cols: Sequence[str],
    table: DataFrame,
    key_col: str,
    hot_key_values: Sequence,
    like: DataFrame,
) -> DataFrame:
    """Explode `packed` and left join the materialized `table` on `key_col` and the first array's element.

    Arrays are shuffled before they are exploded, so their elements are neither shuffled nor sorted: they probe a
    partition of the table that is kept small enough for a hash join. Only the arrays of `hot_key_values` are shuffled
    element by element, to spread them across all partitions. Rows without an array are kept, with null elements.
    `like` is a scan with about one row per array, used to estimate the size.
    """
    element_col = array_cols[0]
    is_hot = col(key_col).isin(list(hot_key_values))
    if fits_broadcast(table):
        return unpack(packed, array_cols, keep_empty=True).join(
            table, [key_col, element_col], "left"
        )
    if hot_key_values:
        positions = explode(
            sequence(lit(1), greatest(when(is_hot, size(element_col)), lit(1)))
        )
        slices = {
            name: when(is_hot, F.slice(name, col(_PLACE), 1)).otherwise(col(name))
            for name in array_cols
        }
        packed = packed.withColumn(_PLACE, positions).withColumns(slices).drop(_PLACE)
    num_partitions = _choose_num_partitions(
        packed.sparkSession, estimated_bytes(like) * LIST_EXPANSION_FACTOR
    )
    num_partitions = max(
        num_partitions, estimated_bytes(table) // HASHED_BYTES_PER_TASK
    )
    # Rows with a null array match nothing and can go to any partition. Other rows get a null salt, which hash skips.
    null_array_salt = when(
        col(element_col).isNull(), F.hash(*_deterministic_columns(packed))
    )
    probe_side = repartition_with_id(
        packed,
        num_partitions,
        key_col,
        when(is_hot, get(element_col, 0)),
        null_array_salt,
    )
    build_side = repartition_with_id(
        table, num_partitions, key_col, when(is_hot, col(element_col))
    ).hint("shuffle_hash")
    return (
        unpack(probe_side, array_cols, keep_empty=True)
        .join(build_side, [key_col, element_col, PARTITION_ID], "left")
        .drop(PARTITION_ID)
    )


class RepeatedLookUp:
    """A reusable left `lookup_join` of the same materialized rows to successive tables, as in an iterative fit.

    The first time a table is too large to broadcast, the rows are salted, partitioned, sorted and cached. After that
    only the lookup tables are shuffled. Exiting the `with` block unpersists the cache.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = keys
        self._hot = {}
        self._laid_out = None

    def __call__(self, table: DataFrame) -> DataFrame:
        if fits_broadcast(table):
            return lookup_join(self._rows, table, self._keys)
        if self._laid_out is None:
            self._hot = find_hot_keys(self._rows, self._keys)
            partition_cols = [*self._keys, _LEFT_SALT] if self._hot else self._keys
            salted = _salt_hot_keys(self._rows, self._keys, self._hot, _LEFT_SALT)
            self._laid_out = salted.repartition(
                shuffle_partitions(table.sparkSession), *partition_cols
            ).sortWithinPartitions(*partition_cols)
            # Spark uses a cache's partitioning and sort order only after the cache is populated.
            self._laid_out.persist().count()
        return _join_salted(
            self._laid_out,
            _replicate_hot_keys(table, self._keys, self._hot, _LEFT_SALT),
            self._keys,
            "left",
        )

    def __enter__(self) -> "RepeatedLookUp":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._laid_out is not None:
            self._laid_out.unpersist()


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Inner join two tables, salting the hot keys of both. If given, `skewed_like` is sampled instead of `left`."""
    left_hot_keys = find_hot_keys(left if skewed_like is None else skewed_like, keys)
    right_hot_keys = find_hot_keys(right, keys)
    left = _replicate_hot_keys(
        _salt_hot_keys(left, keys, left_hot_keys, _LEFT_SALT),
        keys,
        right_hot_keys,
        _RIGHT_SALT,
    )
    right = _replicate_hot_keys(
        _salt_hot_keys(right, keys, right_hot_keys, _RIGHT_SALT),
        keys,
        left_hot_keys,
        _LEFT_SALT,
    )
    return _join_salted(left, right, keys, "inner")


def many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    together: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Inner join materialized tables, balancing partitions by output rows rather than input rows.

    Each key is sharded in proportion to the product of its left and right row counts. Its `left` rows are assigned to
    shards by the `together` column, and its `right` rows are replicated once to each partition that has a shard.
    `within` selects a subset of the keys to shard by. The result then includes `PARTITION_ID`, which is the same for
    all rows that share those keys and `together`. Unless `right` is broadcast, the partition count scales with the
    output row count.
    """
    num_partitions, shard_keys = shuffle_partitions(left.sparkSession), list(
        within or keys
    )
    if fits_broadcast(right):
        partitioned_left = (
            repartition_with_id(left, num_partitions, together)
            if within
            else left.repartition(num_partitions, together)
        )
        return partitioned_left.join(right, list(keys))
    key_counts = (
        left.groupBy(*keys)
        .agg(F.count("*").alias("n"))
        .join(right.groupBy(*keys).count(), list(keys))
    )
    pair_counts = key_counts.select(
        *keys, (col("n").cast("double") * col("count")).alias("pairs")
    )
    if within:
        pair_counts = pair_counts.groupBy(*within).agg(F.sum("pairs").alias("pairs"))
    pair_counts = materialize(pair_counts, "shards")
    total_pairs = pair_counts.agg(F.sum("pairs")).first()[0] or 1
    num_partitions = max(num_partitions, ceil(total_pairs / JOINED_ROWS_PER_TASK))
    shard_size = total_pairs / num_partitions * SHARD_FRACTION
    num_shards = least(
        F.ceil(col("pairs") / shard_size), lit(max(num_partitions, SHARD_LIMIT_FLOOR))
    ).cast("int")
    shard_counts = pair_counts.select(*shard_keys, num_shards.alias("shards"))
    hashed_key = key_hash(shard_keys)
    partitioned_left = repartition_with_id(
        lookup_join(left, shard_counts, shard_keys, "inner"),
        num_partitions,
        hashed_key,
        pmod(F.hash(together), "shards"),
    )
    partition_ids = transform(
        expr("sequence(0, shards - 1)"),
        lambda shard_id: hash_partition_id(num_partitions, hashed_key, shard_id),
    )
    replicated_right = lookup_join(right, shard_counts, shard_keys, "inner").withColumn(
        PARTITION_ID, explode(array_distinct(partition_ids))
    )
    sides = (
        side.drop("shards")
        for side in (
            partitioned_left,
            replicated_right.repartitionById(num_partitions, col(PARTITION_ID)),
        )
    )
    joined = _join_salted(*sides, [*keys, PARTITION_ID], "inner")
    return joined if within else joined.drop(PARTITION_ID)


def intersect_lists(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Intersect the two lists of each distinct pair, expanding only the shorter list.

    `left` and `right` are materialized lists in long format. The columns each shares with `pairs` identify a list,
    and the remaining columns they share with each other identify an element. `pairs` gives the list lengths as
    `left_size` and `right_size`. The cost per pair is the smaller of the two, so a list that holds most of the
    table is probed but never expanded.
    """

    def expand_and_probe(
        selected_pairs: DataFrame, shorter: DataFrame, longer: DataFrame
    ) -> DataFrame:
        elements = lookup_join(
            shorter,
            selected_pairs,
            [name for name in shorter.columns if name in selected_pairs.columns],
            "inner",
        )
        return elements.join(
            longer, [name for name in longer.columns if name in elements.columns]
        )

    left_is_shorter = col("left_size") <= col("right_size")
    intersection = expand_and_probe(
        pairs.filter(left_is_shorter), left, right
    ).unionByName(expand_and_probe(pairs.filter(~left_is_shorter), right, left))
    return intersection.drop("left_size", "right_size")
