"""Read text files as numbered lines without sorting or shuffling them.

Each line is tagged with its file, input split and position in the partition, so numbering only requires the line
count per split. A path may be a file, a directory or a glob pattern; multiple files are numbered in filename order.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    left,
    length,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from starblend.operators.joins import lookup_join
from starblend.sources.scratch import materialize

_SPLIT_KEYS = ("file", "split_start")


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read text as `line_no` (1-based) and `raw_line`. Supports LF and CRLF line endings.

    The files are read once. Any columns added by `parse` are materialized with the lines, so downstream
    consumers don't recompute them.
    """
    line = col("value")
    raw_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("raw_line"),
    )
    lines = materialize(parse(raw_df) if parse else raw_df, "lines")
    joined_df = lookup_join(
        lines,
        materialize(_compute_split_offsets(lines), "splits"),
        _SPLIT_KEYS,
        "inner",
    )
    return joined_df.withColumn("line_no", col("position") + col("shift")).drop(
        *_SPLIT_KEYS, "position", "shift"
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute each split's offset from `position` to line number. The global window has only one row per split."""
    splits = lines.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("n"), F.max("position").alias("last")
    )
    # Spark pads part numbers to five digits only, which would sort part-100000 before part-20000.
    file_sort_key = regexp_replace("file", r"/part-([0-9]{5})-", "/part-0$1-")
    cumulative_count = F.sum("n").over(Window.orderBy(file_sort_key, "split_start"))
    return splits.select(*_SPLIT_KEYS, (cumulative_count - col("last")).alias("shift"))
