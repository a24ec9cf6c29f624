"""Distribute this package to the Python workers of a cluster where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from basketworks.sources.files import write_bytes
from basketworks.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-source.zip"
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application.

    This is a no-op if the package was itself loaded from an archive, as with ``--py-files``.
    """
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_file in _PACKAGE_DIR.rglob("*.py"):
                entry_name = source_file.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, source_file.read_bytes())
        path = f"{new_scratch_path(spark, 'package')}/{_ARCHIVE_NAME}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
