"""Distribute the library to Python workers on clusters where it is not installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from reckonry.runtime import files
from reckonry.runtime.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipping_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to all current and future executors, once per application.

    Does nothing if the library was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        zip_path = f"{scratch_folder(spark, 'library', scoped=False)}/{_PACKAGE_DIR.name}-modules.zip"
        files.create(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(sc)
