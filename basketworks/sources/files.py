"""Utilities for directories and small control files on any file system that Spark can access."""

import codecs
import json
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's file sources report it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_complete_listing(spark: SparkSession, directory: str) -> None:
    """Raise if the JVM would skip non-ASCII file names when listing a local directory."""
    if (
        get_qualified_path(spark, directory).startswith("file:")
        and _file_name_encoding(spark) == "ascii"
    ):
        raise RuntimeError(
            f"Set LANG=C.UTF-8, or Spark will miss non-ASCII names in {directory}."
        )


def has_unmatched_entries(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether a directory contains an entry whose name does not match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return False
    glob_filter = _get_jvm_class(spark, "GlobFilter")(pattern)
    return len(file_system.listStatus(hadoop_path, glob_filter)) < len(
        file_system.listStatus(hadoop_path)
    )


def list_names_descending(
    spark: SparkSession, directory: str, pattern: str
) -> list[str]:
    """List the names in a directory that match a glob pattern, in descending order."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(
        hadoop_path, _get_jvm_class(spark, "GlobFilter")(pattern)
    )
    return sorted((entry.getPath().getName() for entry in entries), reverse=True)


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or under the paths that match a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    entries = file_system.globStatus(hadoop_path) or ()
    return sum(
        file_system.getContentSummary(entry.getPath()).getLength() for entry in entries
    )


def is_hidden(name: str, is_directory: bool) -> bool:
    """Return whether Spark's file sources ignore a file or directory with this name."""
    is_summary = is_directory and name.startswith(("_metadata", "_common_metadata"))
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        and not is_summary
    )


def overlooked_files(
    spark: SparkSession, directory: str
) -> Iterator[tuple[str, datetime, int]]:
    """Recursively yield (path, modification time, size) for files that are empty or hidden from Spark."""
    file_system, root = _get_fs_and_path(spark, directory)
    stack = [(root, False)]
    while stack:
        current_dir, parent_hidden = stack.pop()
        for entry in file_system.listStatus(current_dir):
            path = entry.getPath()
            name = path.getName()
            is_directory = entry.isDirectory()
            hidden = parent_hidden or is_hidden(name, is_directory)
            if is_directory:
                stack.append((path, hidden))
            elif (hidden or not entry.getLen()) and not name.endswith("._COPYING_"):
                modified_at = datetime.fromtimestamp(
                    entry.getModificationTime() / 1000, UTC
                )
                yield path.toString(), modified_at, entry.getLen()


def create_directory(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def move_directory(spark: SparkSession, source: str, target: str) -> bool:
    """Move a directory and return whether the source existed. The target must not already exist."""
    (file_system, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if not file_system.exists(source_path):
        return False
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")
    return True


def delete_directory(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    file_system.delete(hadoop_path, True)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file, or return ``{}`` if it is missing or malformed (e.g. a partial write)."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def _file_name_encoding(spark: SparkSession) -> str:
    return codecs.lookup(
        spark._jvm.System.getProperty("sun.jnu.encoding", "UTF-8")
    ).name


def _get_jvm_class(spark: SparkSession, name: str) -> Any:
    """Get a Hadoop class by fully qualified name, avoiding a failed lookup per package level."""
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_jvm_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
