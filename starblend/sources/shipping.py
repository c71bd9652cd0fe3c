"""Distribute the package to executors for the few steps that run Python on them."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starblend.sources import files
from starblend.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_SHIPPED_CONTEXTS = weakref.WeakSet()
_SHIPPING_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to executors, unless it was loaded from an archive already sent via `--py-files`."""
    with _SHIPPING_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _SHIPPED_CONTEXTS.add(spark.sparkContext)
