"""Distribution of this package to executors, for tasks that run its NumPy code."""

from __future__ import annotations

import functools
import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from couponcast.session import new_run_folder

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on current and future executors via a zip archive in the shared folder."""
    with _shipping_lock:
        if spark.sparkContext not in _shipped_contexts:
            spark.sparkContext.addPyFile(_write_archive(spark))
            _shipped_contexts.add(spark.sparkContext)


@functools.cache
def settle_worker() -> None:
    """Exclude the Python worker's imported objects from post-task garbage collection to speed up short tasks.

    Scanning those objects takes longer than computing the counts for one tree level and blocks the worker's next task.
    """
    gc.collect()
    gc.freeze()


def _write_archive(spark: SparkSession) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(name, source)
    path = f"{new_run_folder(spark, _PACKAGE_NAME)}.zip"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return file_system.makeQualified(hadoop_path).toString()


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
