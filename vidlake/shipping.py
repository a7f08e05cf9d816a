"""Distribute this package to executors so that tasks can import it without installing it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from vidlake import storage

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the zipped package source to executors via the shared folder, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        zip_buffer = io.BytesIO()
        # If the package was submitted as an archive, the executors already have it.
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package_dir.parent)), source.read_bytes()
                    )
            path = f"{storage.shared_folder(spark)}/{package_dir.name}-{storage.unique_name()}.zip"
            storage.write_bytes(spark, path, zip_buffer.getvalue())
            sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)
