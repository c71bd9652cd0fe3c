"""Helpers for running this package's Arrow functions in Spark tasks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from starblend.sources.shipping import ship_package

Batches = Iterator[pa.RecordBatch]

# Target size of each input batch, which bounds the memory a function uses to process it.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `SLICE_BYTES` for queries that run in the `with` block.

    Each batch is held in full in two off-heap buffers and again in the Python worker. With large rows, Spark's default
    batches use hundreds of MB per task, which isn't available once shuffles have filled the JVM heap.
    """
    previous_limit = spark.conf.get(_BATCH_BYTES_SETTING, None)
    spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_BATCH_BYTES_SETTING)
        else:
            spark.conf.set(_BATCH_BYTES_SETTING, previous_limit)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `function` with `mapInArrow` to non-empty batch slices of about `SLICE_BYTES`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(lambda batches: function(_slice_batches(batches)), schema)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def map_column(
    column: Column, function: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply an Arrow function to one column. The row's other columns stay in the JVM."""
    ship_package(SparkSession.active())

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    return arrow_udf(apply, data_type)(column)
