"""Helpers for building reports with a fixed set of rows."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def explode_report_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per mapping of literals or aggregates.

    Selecting it takes a single pass over the table and emits every row even if the table is empty.
    """
    return inline(
        array(
            *(
                struct(*(lit(value).alias(name) for name, value in row.items()))
                for row in rows
            )
        )
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small literal DataFrame. Unlike `createDataFrame`, this needs no Python workers and has a known size."""
    row_type = StructType.fromDDL(schema)
    values = (struct(*map(lit, row)).cast(row_type) for row in rows)
    return spark.range(1, numPartitions=1).select(
        inline(array(*values).cast(ArrayType(row_type)))
    )
