"""Distribute the library to executors so that their Python workers can import it."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from clicksieve.sources import files
from clicksieve.sources.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to the executors, once per application.

    This is a no-op if the library runs from an archive, since ``--py-files`` has already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        zip_path = (
            files.unique_child_path(get_application_folder(spark), _PACKAGE_DIR.name)
            + ".zip"
        )
        files.create_file(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
        _shipped_contexts.add(spark.sparkContext)
