"""Latest-record deduplication, top-k and running totals that avoid shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    shiftright,
    spark_partition_id,
)

from starblend.sources.scratch import materialize


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """Return the record with the highest `order` per key, preserving nulls. `order` must be unique within a key."""
    latest_values = [
        max_by(name, order).alias(name)
        for name in df.columns
        if name not in (*keys, order)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.max(order).alias(order), *latest_values)
        .select(*df.columns)
    )


def rank_within_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `rank` within each group. Intended for groups known to be small."""
    return df.withColumn(
        "rank", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Spark applies the limit per partition before the shuffle."""
    return rank_within_groups(df, by, order).filter(col("rank") <= k)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    block_exprs: Sequence[Column],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum of each amount within its group, including the current row.

    `block_exprs` split a group into ranges of `order`, coarsest first; each must be non-decreasing in that order. Each
    window spans only one finest-level block, and its offset comes from the much smaller table of block totals.
    """
    block_cols = [f"block_{level}" for level in range(len(block_exprs))]
    with_blocks = df.withColumns({**dict(zip(block_cols, block_exprs)), **amounts})
    block_totals = with_blocks.groupBy(*by, *block_cols).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = _preceding_block_totals(block_totals, list(by), block_cols, list(amounts))
    cumulative_window = (
        Window.partitionBy(*by, *block_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_blocks.join(offsets, [*by, *block_cols])
        .withColumns(
            {
                name: col(f"{name}_before") + F.sum(name).over(cumulative_window)
                for name in amounts
            }
        )
        .select(*(name for name in df.columns if name not in amounts), *amounts)
    )


def with_range_id(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by `order` into roughly equal parts and add the partition ID as `range`.

    The bounds are sampled and vary between executions of the plan, so materialize the result before reading it twice.
    """
    return df.repartitionByRange(*order).withColumn("range", spark_partition_id())


def balanced_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute `running_totals` over sort keys that may be unevenly distributed, such as IDs with a common prefix."""
    range_partitioned = materialize(with_range_id(df, [*by, *order]), "ranges")
    return running_totals(range_partitioned, by, order, [col("range")], amounts).drop(
        "range"
    )


def _preceding_block_totals(
    block_totals: DataFrame,
    by: list[str],
    block_cols: list[str],
    amount_cols: list[str],
) -> DataFrame:
    """Return `<name>_before` for each block: the total of all preceding blocks in its group."""
    *parent_cols, finest_col = block_cols
    preceding_window = (
        Window.partitionBy(*by, *parent_cols)
        .orderBy(finest_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = {
        name: coalesce(F.sum(name).over(preceding_window), lit(0))
        for name in amount_cols
    }
    if parent_cols:
        parent_totals = block_totals.groupBy(*by, *parent_cols).agg(
            *(F.sum(name).alias(name) for name in amount_cols)
        )
        block_totals = block_totals.join(
            _preceding_block_totals(parent_totals, by, parent_cols, amount_cols),
            [*by, *parent_cols],
        )
        offsets = {name: offsets[name] + col(f"{name}_before") for name in amount_cols}
    return block_totals.select(
        *by,
        *block_cols,
        *(offsets[name].alias(f"{name}_before") for name in amount_cols),
    )


def number_rows(
    df: DataFrame, position_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by the unique bigint `position_col`.

    The 64 bits are split into four 16-bit levels, so no window exceeds 65,536 rows for any distribution of positions.
    """
    block_exprs = [shiftright(position_col, bits) for bits in (48, 32, 16)]
    return running_totals(df, by, [position_col], block_exprs, {output_col: lit(1)})
