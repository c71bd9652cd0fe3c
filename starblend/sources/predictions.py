"""Read and write the predictions CSV used by downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    get,
    lit,
    split,
)

from starblend.functions.text import has_line_break
from starblend.operators.joins import union_tables
from starblend.sources import files
from starblend.sources.byte_ranges import concat_by_ranges
from starblend.sources.lines import read_lines

# The header has a space after each comma; the rows have none, and nothing is quoted.
HEADER_LINE = "user_id, business_id, prediction"

_HEADER_FILE = "header.txt"


def _format_lines(predictions: DataFrame, column: str, order: str) -> DataFrame:
    ids = concat("user_id", "business_id")
    line = concat_ws(
        ",", "user_id", "business_id", coalesce(col(column).cast("string"), lit(""))
    )
    valid_df = predictions.filter(~ids.contains(",") & ~has_line_break(ids))
    return valid_df.select(col(order).alias("place"), line.alias("value"))


def _write_text(sorted_df: DataFrame, directory: str) -> None:
    sorted_df.select("value").write.mode("overwrite").option(
        "maxRecordsPerFile", 0
    ).text(directory, compression="none")


def _write_parts(lines: DataFrame, directory: str) -> None:
    _write_text(lines.orderBy("place"), directory)
    files.write_text(
        lines.sparkSession, f"{directory}/{_HEADER_FILE}", HEADER_LINE + "\n"
    )


def _write_single_file(lines: DataFrame, directory: str) -> str:
    """Write the header and all lines to a single file in a new directory, and return its path."""
    spark = lines.sparkSession
    order = [desc("is_header"), "place"]
    merged_path = f"{directory}/whole.txt"
    header = spark.range(1, numPartitions=1).select(
        lit(True).alias("is_header"), lit(HEADER_LINE).alias("value")
    )
    csv_df = union_tables(header, lines)
    local_path = files.get_local_path(spark, directory)
    can_concat = local_path or files.can_concat(spark, directory)
    _write_text(
        (
            csv_df.orderBy(*order)
            if can_concat
            else csv_df.repartition(1).sortWithinPartitions(*order)
        ),
        directory,
    )
    parts = files.part_sizes(spark, directory)
    if len(parts) == 1:
        return next(iter(parts))
    if local_path:
        concat_by_ranges(spark, parts, merged_path)
    else:
        files.concat_files(spark, list(parts), merged_path)
    return merged_path


def write_predictions(
    predictions: DataFrame,
    path: str,
    column: str = "prediction",
    order: str = "seq",
    single_file: bool = True,
) -> None:
    """Write one unrounded prediction per row, sorted by `order`, overwriting any previous output.

    Rows with a comma or line break in an ID are dropped because the format has no quoting. Sorting scans
    `predictions` twice, so an expensive plan should be materialized first.

    Each task sorts, formats and writes one range partition. With `single_file=False`, `path` is a directory whose
    files form the CSV in filename order. For a single file, HDFS concatenates the parts without moving data, while
    on a shared mount tasks copy byte ranges in parallel. The finished file is renamed into place. Object stores
    support neither approach, so a single task has to write the file; use part files for very large outputs.
    """
    spark = predictions.sparkSession
    lines = _format_lines(predictions, column, order)
    if single_file:
        with files.Workspace.beside(spark, path) as workspace:
            files.replace_file(
                spark, _write_single_file(lines, f"{workspace.path}/parts"), path
            )
    else:
        files.check_safe_to_overwrite(spark, path, _HEADER_FILE)
        _write_parts(lines, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the data rows of a predictions file as `line_no`, both IDs, `prediction` and the file's `header`."""
    lines = read_lines(spark, path)
    fields = split("raw_line", ",")
    is_header = col("line_no") == 1
    return lines.filter(~is_header).select(
        "line_no",
        get(fields, 0).alias("user_id"),
        get(fields, 1).alias("business_id"),
        get(fields, 2).try_cast("double").alias("prediction"),
        lines.filter(is_header).select("raw_line").scalar().alias("header"),
    )
