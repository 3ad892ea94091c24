"""Distribute the library to executors so that Python tasks can import it."""

import io
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from creditloom.files import HadoopFileSystem
from creditloom.scratch import scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source to current and future executors, once per application.

    Does nothing if the library was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        fs = HadoopFileSystem(spark)
        archive_path = f"{scratch_folder(spark)}.zip"
        fs.create(archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.uri(archive_path))
        _shipped_contexts.add(spark.sparkContext)
