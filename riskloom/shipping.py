"""Distribute this package to executors so that Spark tasks can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from riskloom.sources import files
from riskloom.workspace import new_folder

_CODE_ARCHIVE = "riskloom-code.zip"
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors once per application, so it need not be installed there."""
    with _ship_lock:
        if any(name.endswith(_CODE_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{new_folder(spark, 'code')}/{_CODE_ARCHIVE}"
        files.create(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
