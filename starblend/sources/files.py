"""File utilities for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_CONCAT_CAPABILITY = "fs.capability.paths.concat"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_completed_folders(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of subdirectories that have a `_SUCCESS` marker."""
    return [
        name
        for name in list_names(spark, directory)
        if has_success_marker(spark, f"{directory}/{name}")
    ]


def part_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map the path of each non-empty part file in a directory to its size in bytes, in partition order."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    parts = sorted(
        (int(name.split("-")[1]), name)
        for name, size in sizes.items()
        if size and name.startswith("part-")
    )
    return {f"{directory}/{name}": sizes[name] for _, name in parts}


def get_total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def list_part_files(spark: SparkSession, directory: str) -> list[str]:
    """Return the paths of the non-empty part files in a directory, in partition order."""
    return list(part_sizes(spark, directory))


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the OS path of a file on a local disk or shared mount, or None for other file systems."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write a `_SUCCESS` marker if it is missing, since not every output committer writes one."""
    if not has_success_marker(spark, directory):
        write_text(spark, f"{directory}/{SUCCESS_MARKER}", "")


def check_safe_to_overwrite(
    spark: SparkSession, directory: str, marker_file: str
) -> None:
    """Raise unless the path contains no data or only a previous output, so a mistyped path can't cause data loss.

    Every Spark table consists of part files, so they only count as a previous output if `marker_file` is present.
    """
    names = list_names(spark, directory)
    allowed_prefixes = (
        SUCCESS_MARKER,
        "_temporary",
        *(("part-", marker_file) if marker_file in names else ()),
    )
    for name in names:
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{directory} holds {name}, so it isn't an earlier output that may be replaced"
            )


def make_folder(spark: SparkSession, directory: str, temporary: bool = False) -> None:
    """Create a directory if it is missing. With `temporary`, a newly created directory is deleted when Spark exits."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        if temporary:
            fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        hadoop_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"could not rename {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON document, such as the settings of a run."""
    write_text(spark, path, json.dumps(content, indent=1))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a document written by `write_json`."""
    return json.loads(read_bytes(spark, path))


class Workspace:
    """A new, uniquely named working directory under `parent` that only its creator can discard."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)

    @classmethod
    def beside(cls, spark: SparkSession, path: str) -> "Workspace":
        """Create a hidden staging directory next to `path`, so that its files can be renamed into place."""
        fs, hadoop_path = _get_fs_and_path(spark, path)
        return cls(
            spark, fs.makeQualified(hadoop_path).getParent().toString(), "_staging"
        )

    def discard(self) -> None:
        """Recursively delete the workspace directory."""
        self._file_system.delete(self._location, True)

    def discard_file(self, relative_path: str) -> None:
        """Delete a single file, given its path relative to the workspace."""
        if ".." in relative_path.split("/"):
            raise ValueError(f"{relative_path} lies outside {self.path}")
        self._file_system.delete(self._location.suffix(f"/{relative_path}"), False)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def can_concat(spark: SparkSession, path: str) -> bool:
    """Return whether the path's file system supports native file concatenation."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.hasPathCapability(hadoop_path, _CONCAT_CAPABILITY)


def concat_files(spark: SparkSession, parts: Sequence[str], target: str) -> None:
    """Concatenate non-empty files from the same directory into `target`. May delete them; requires `can_concat`."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    sources = spark.sparkContext._gateway.new_array(path_class, len(parts))
    for index, part in enumerate(parts):
        sources[index] = path_class(part)
    fs.create(hadoop_path, False).close()
    fs.concat(hadoop_path, sources)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Replace `target` with `source` in one atomic rename, so readers see either the old file or the new one."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if fs.isDirectory(hadoop_path):
        raise IsADirectoryError(f"{target} is a folder, not a file")
    if not fs.exists(hadoop_path):
        rename(spark, source, target)
        return
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    if get_local_path(spark, target):
        # Only LocalFileSystem's rename prevents a new file without a checksum from being verified against a stale one.
        local_fs = hadoop_fs.LocalFileSystem()
        local_fs.initialize(fs.getUri(), fs.getConf())
        if not local_fs.rename(hadoop_fs.Path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")
        return
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = hadoop_fs.Options.Rename.OVERWRITE
    file_context = hadoop_fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(hadoop_fs.Path(source), fs.makeQualified(hadoop_path), options)
