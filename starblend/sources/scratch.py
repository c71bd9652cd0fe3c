"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result reused by several downstream steps is written once as Parquet. Unlike caching, this survives executor
loss, truncates the lineage, and gives Spark accurate size statistics for choosing broadcast joins.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starblend.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"starblend-{uuid.uuid4().hex}"
_SETUP_LOCK = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this run's scratch directory under `spark.checkpoint.dir`. It is deleted when the application ends."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="starblend-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
        root = f"{checkpoint_dir.rstrip('/')}/{_RUN_FOLDER}"
        files.make_folder(spark, root, temporary=True)
    return root


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory."""
    return f"{get_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def write_and_read(
    rows: DataFrame, path: str, mode: str = "overwrite", **options: str
) -> DataFrame:
    """Write `rows` as Parquet and return a DataFrame backed by the written files."""
    rows.write.mode(mode).options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that is valid until the application ends."""
    return write_and_read(
        rows, new_scratch_path(rows.sparkSession, label), mode="error"
    )


@contextmanager
def temporary_tables(
    spark: SparkSession, **options: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted on exit. `options` configure the Parquet writer."""
    with files.Workspace(spark, get_scratch_root(spark), "temporary") as workspace:
        yield lambda rows: write_and_read(
            rows, f"{workspace.path}/{uuid.uuid4().hex}", "error", **options
        )


class IterationCheckpoint:
    """A rolling checkpoint for iterative jobs. Only the latest version is retained, until the application ends."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._label = label
        self._current = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint and return `rows`. They may depend on the previous version, which is deleted after the write."""
        previous, self._current = self._current, files.Workspace(
            self._spark, get_scratch_root(self._spark), self._label
        )
        checkpointed_df = write_and_read(rows, f"{self._current.path}/rows", "error")
        if previous:
            previous.discard()
        return checkpointed_df
