"""Direct binary file I/O from Spark tasks, on any shared file system that Arrow supports.

Each task attempt writes hidden, uniquely named staging files and reports them in its output rows. Once Spark has
committed those rows, only the files they reference are published. Files from uncommitted attempts stay hidden.
"""

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from starblend.llm.workers import Batches, map_batches
from starblend.sources import files


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output directory, or reuse an empty one, and return its fully qualified URI for use in tasks."""
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    files.make_folder(spark, path)
    return files.qualify_path(spark, path)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for sequential or byte-range reads."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


class PendingFile:
    """A hidden staging file that is published as `name` on commit. `size` is the number of bytes written so far."""

    def __init__(self, folder_uri: str, stem: str, suffix: str):
        file_system, folder = FileSystem.from_uri(folder_uri)
        self.name = f"{stem}-{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._stream = file_system.open_output_stream(
            _staging_path(folder, self.name), compression=None, buffer_size=1 << 20
        )

    def write(self, data: bytes) -> None:
        """Append bytes."""
        self.size += self._stream.write(data)

    def __enter__(self) -> "PendingFile":
        return self

    def __exit__(self, *exc_info) -> None:
        self._stream.close()


def _staging_path(folder: str, name: str) -> str:
    return f"{folder}/.{name}.pending"


def commit_files(manifest_df: DataFrame, folder_uri: str) -> None:
    """Publish the staged files listed in the `file` column of a materialized DataFrame. This is idempotent."""

    def commit_batches(batches: Batches) -> Batches:
        file_system, folder = FileSystem.from_uri(folder_uri)
        for batch in batches:
            for name in batch["file"].to_pylist():
                if (
                    file_system.get_file_info(f"{folder}/{name}").type
                    == FileType.NotFound
                ):
                    file_system.move(_staging_path(folder, name), f"{folder}/{name}")
            yield batch

    map_batches(
        manifest_df.select("file").distinct(), commit_batches, "file string"
    ).write.format("noop").mode("append").save()
