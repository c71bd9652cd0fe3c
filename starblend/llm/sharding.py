"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

Rows are ranked within each source by a seeded hash. Row `r` of `n` gets the fractional rank `(r + phase) / n`, which
spaces the source evenly between 0 and 1; a seeded phase per source keeps small sources from clustering at the
midpoint. All rows are then sorted by fractional rank and split into equal ranges, so every shard, and every
contiguous range within one, contains each source proportionally.

Only built-in expressions are used. Both rankings are computed in blocks to avoid skew, so a dominant source is
distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    lit,
    md5,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from starblend.operators.joins import lookup_join
from starblend.operators.ordering import running_totals
from starblend.session import shuffle_partitions
from starblend.sources.scratch import materialize, temporary_tables

BLOCKS_PER_TASK = 16


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)


def _add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a one-based row number per group, ordered by `fraction_col`, which should be uniform between 0 and 1."""
    block_bits = (BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession)).bit_length()
    blocks = [floor(col(fraction_col) * (1 << block_bits))]
    return running_totals(
        df, group_cols, [fraction_col, *tiebreakers], blocks, {output_col: lit(1)}
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add or replace `shard` and `slot`, the consecutive row index within the shard. Both are zero-based.

    Shard row counts differ by at most one, so some shards are empty if there are too few rows. The result depends only
    on the seed, sources and `keys`, not on partitioning. Null sources and keys are treated as ordinary values.
    Identical texts with different keys are ranked independently, and rows with the same source and keys get adjacent
    ranks. Every column passes through two shuffles, so use `write_shards` for rows that include the full text.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    hashed_df = df.select(
        struct("*").alias("row"),
        struct(col(source_col).alias("name")).alias("stratum"),
        struct(*keys).alias("key"),
        _hash_to_unit_interval(xxhash64(lit(seed), *keys)).alias("draw"),
    )
    with temporary_tables(df.sparkSession) as materialize_temp:
        hashed_df = materialize_temp(hashed_df)
        n_rows = hashed_df.count()
        counts_df = materialize_temp(
            hashed_df.groupBy("stratum").agg(count("*").alias("n"))
        )
        ranked_df = lookup_join(
            _add_row_number(hashed_df, ["stratum"], "draw", ["key"], "rank"),
            counts_df,
            ["stratum"],
            skewed_like=hashed_df,
        )
        fraction = (
            col("rank") - 1 + _hash_to_unit_interval(xxhash64(lit(seed), "stratum"))
        ) / col("n")
        fractions_df = materialize(
            ranked_df.select("row", "stratum", "rank", fraction.alias("fraction")),
            "fractions",
        )
    numbered_df = _add_row_number(
        fractions_df, [], "fraction", ["stratum", "rank"], "position"
    )
    shard_sql = f"((position - 1) * {n_shards}L div {max(n_rows, 1)}L)"
    slot_sql = (
        f"position - 1 - ({shard_sql} * {n_rows}L + {n_shards - 1}) div {n_shards}"
    )
    row = (
        col("row")
        .withField("shard", expr(shard_sql).cast("int"))
        .withField("slot", expr(slot_sql))
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    output_dir: str,
    n_shards: int,
    source_col: str = "source",
    seed: int = 0,
) -> None:
    """Write full rows to a new directory as Parquet, partitioned by `shard` with files ordered by `slot`.

    Only a digest of each row is ranked. Duplicate rows are preserved.
    """
    df = df.drop("shard", "slot")
    digest = md5(to_json(struct("*"))).alias("digest")
    assignments_df = assign_shards(
        df.select(digest, col(source_col).alias("source")),
        n_shards,
        keys=["digest"],
        seed=seed,
    )
    payloads_df = df.select(digest, struct("*").alias("row")).dropDuplicates(["digest"])
    sharded_df = lookup_join(
        materialize(assignments_df, "shard-plan"), payloads_df, ["digest"], "inner"
    ).select("row.*", "shard", "slot")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
