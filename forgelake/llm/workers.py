"""Utilities for executor Python workers, which have limited memory and may not have the library installed."""

import ctypes
import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import SparkSession

from forgelake.sources import files
from forgelake.sources.scratch import Scratch

# Both the JVM and the Python worker hold each Arrow batch off-heap. Spark's default limit suits much smaller rows.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 5 * 1024**2

_supplied_contexts = WeakSet()
_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library source to all current and future executors, once per application.

    Also sets the Arrow batch size limit, unless the session already configures one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    package_dir = Path(__file__).parents[1]
    with _lock:
        # If the library was loaded from an archive, it was submitted with ``--py-files`` and executors already have it.
        if spark.sparkContext not in _supplied_contexts and package_dir.is_dir():
            zip_path = Scratch(spark).path(f"{package_dir.name}-source.zip")
            files.write_bytes(spark, zip_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
            _supplied_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
