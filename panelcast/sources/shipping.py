"""Distribute this package to the executors, which need it to run its Arrow and NumPy code."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from panelcast.session import get_application_folder
from panelcast.sources.folders import resolve_hadoop_path

ARCHIVE_NAME = "panelcast-source.zip"
_SHIPPING_LOCK = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to executors, unless already shipped or imported from an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _SHIPPING_LOCK:
        if not package_dir.is_dir() or any(
            file.endswith(ARCHIVE_NAME) for file in sc.listFiles
        ):
            return
        fs, path = resolve_hadoop_path(
            spark, get_application_folder(spark, ARCHIVE_NAME)
        )
        stream = fs.create(path, False)
        try:
            stream.write(_zip_package(package_dir))
        finally:
            stream.close()
        sc.addPyFile(path.toString())
