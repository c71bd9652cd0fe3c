"""Parallel concatenation of part files on a shared mount.

Each part's offset is the cumulative size of the preceding parts. The target is created at its final size, and each task
copies its byte ranges into it. The parts no longer change at that point, so writes are idempotent: a retried or zombie
task writes the same bytes to the same offsets.
"""

import os
import posixpath
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import SparkSession

from starblend.sources import files
from starblend.sources.shipping import ship_package

RANGE_BYTES = 128 << 20
BUFFER_BYTES = 4 << 20


def copy_range(source: str, start: int, length: int, target: str, offset: int) -> None:
    """Copy a byte range from `source` to `offset` in `target`, then fsync the target."""
    with open(source, "rb") as reader, open(target, "r+b") as writer:
        reader.seek(start)
        writer.seek(offset)
        while length:
            if not (data := reader.read(min(length, BUFFER_BYTES))):
                raise OSError(f"{source} is shorter than when it was listed")
            length -= writer.write(data)
        writer.flush()
        os.fsync(writer.fileno())


def _copy_all(
    target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start, length, offset in zip(*batch.to_pydict().values()):
            copy_range(
                posixpath.join(posixpath.dirname(target), name),
                start,
                length,
                target,
                offset,
            )
        yield batch


def concat_by_ranges(
    spark: SparkSession, parts: Mapping[str, int], target: str
) -> None:
    """Concatenate non-empty files from the same directory into `target`. `parts` maps paths to sizes, in order."""
    *offsets, total_bytes = accumulate(parts.values(), initial=0)
    ranges = [
        (
            posixpath.basename(part),
            start,
            min(RANGE_BYTES, size - start),
            offset + start,
        )
        for (part, size), offset in zip(parts.items(), offsets)
        for start in range(0, size, RANGE_BYTES)
    ]
    local_path = files.get_local_path(spark, target)
    with open(local_path, "xb") as target_file:
        target_file.truncate(total_bytes)
    ship_package(spark)
    ranges_df = spark.createDataFrame(
        pa.table(list(zip(*ranges)), ["name", "start", "length", "offset"])
    )
    tasks_df = ranges_df.repartitionByRange(len(ranges), "offset")
    tasks_df.mapInArrow(partial(_copy_all, local_path), ranges_df.schema).write.format(
        "noop"
    ).mode("append").save()
