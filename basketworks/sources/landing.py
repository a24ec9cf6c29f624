"""Read a landing directory as a batch or streaming DataFrame with one row per file.

The schema matches the ``landed_files`` table: file_id, bucket, object_key, landed_at and
content. Executors list and read the files through Arrow file systems. Streams, and directories
that Arrow cannot open, use Spark's file sources, which skip empty files and names that begin
with ``_`` or ``.``; these *overlooked* files are then listed separately. Only Hadoop checksum
files and in-progress copies are excluded.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    expr,
    lit,
    substr,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketworks.functions.times import timestamp_to_ntz
from basketworks.operators.joins import union_all
from basketworks.sources.files import (
    is_hidden,
    overlooked_files,
    get_qualified_path,
    require_complete_listing,
)
from basketworks.sources.literals import create_local_df
from basketworks.sources.scratch import checkpoint, measure, compute_num_partitions
from basketworks.sources.shipping import distribute_package

DEFAULT_BATCH_BYTES = 16 * 1024**3

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long"
_ENTRIES_PER_BATCH = 10_000
_TASK_BYTES = 32 * 1024 * 1024
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 4 * 1024


def read_landed_files(
    spark: SparkSession, folder: str, bucket: str | None = None
) -> DataFrame:
    """Read every file under ``folder``. ``bucket`` defaults to the directory name."""
    if _arrow_can_list(root := get_qualified_path(spark, folder)):
        return with_file_content(_list_files(spark, root, lit(True)), folder, bucket)
    visible_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).where(
        "length > 0"
    )
    overlooked_df = with_file_content(list_overlooked(spark, folder), folder, bucket)
    return _to_landed_files(visible_df, folder, bucket).unionByName(overlooked_df)


def watch_landed_files(
    spark: SparkSession,
    folder: str,
    overlooked: DataFrame,
    bucket: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the files that land under ``folder`` in micro-batches of about ``batch_bytes``.

    ``overlooked`` is a stream that emits each row of ``list_overlooked`` exactly once.
    """
    visible_df = spark.readStream.load(
        folder,
        "binaryFile",
        f"{_LISTING_SCHEMA}, content binary",
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        # Copied files may keep their mtime, and by default Spark ignores files over a week old.
        maxFileAge="36500d",
    ).where("length > 0")
    return _to_landed_files(visible_df, folder, bucket).unionByName(
        with_file_content(overlooked, folder, bucket)
    )


def list_overlooked(spark: SparkSession, folder: str) -> DataFrame:
    """List the path, modificationTime and length of each file that Spark's file sources skip."""
    if _arrow_can_list(root := get_qualified_path(spark, folder)):
        return _list_files(spark, root, expr("hidden OR length = 0"))
    return create_local_df(spark, overlooked_files(spark, folder), _LISTING_SCHEMA)


def with_file_content(
    listing_df: DataFrame, folder: str, bucket: str | None = None
) -> DataFrame:
    """Convert a listing to ``landed_files`` rows. Files are opened only if ``content`` is used."""
    distribute_package(listing_df.sparkSession)
    return _to_landed_files(
        listing_df.withColumn("content", _read_file_content()), folder, bucket
    )


def arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-reported path, which is not URL-encoded, to an Arrow file system and path."""
    scheme, rest = path.split(":", 1)
    return FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}:{quote(rest, '/:@')}"
    )


def _arrow_can_list(root: str) -> bool:
    try:
        file_system, location = arrow_location(root)
        return file_system.get_file_info(location).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _list_files(spark: SparkSession, root: str, predicate: Column) -> DataFrame:
    """List matching files breadth-first on the executors and repartition them for reading."""
    distribute_package(spark)
    schema = StructType.fromDDL(f"{_LISTING_SCHEMA}, hidden boolean, is_folder boolean")
    arrow_schema = to_arrow_schema(schema)

    def list_directories(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories = (
            directory for batch in batches for directory in batch.to_pylist()
        )
        entries = (
            entry for directory in directories for entry in _scan_directory(**directory)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    is_match = ~col("is_folder") & predicate
    read_cost = zeroifnull(F.sum(when(is_match, col("length") + _FILE_OPEN_COST_BYTES)))
    pending_df = create_local_df(spark, [(root, False)], "path string, hidden boolean")
    levels = []
    while True:
        entries_df = pending_df.mapInArrow(list_directories, schema)
        levels.append(
            measure(entries_df, folders=count_if("is_folder"), cost=read_cost)
        )
        if not (num_subdirs := levels[-1].metrics["folders"]):
            break
        num_partitions = min(num_subdirs, spark.sparkContext.defaultParallelism)
        pending_df = (
            levels[-1]
            .frame.where("is_folder")
            .select("path", "hidden")
            .repartition(num_partitions)
        )
    files_df = (
        union_all(level.frame for level in levels)
        .where(is_match)
        .drop("hidden", "is_folder")
    )
    num_partitions = compute_num_partitions(
        spark, sum(level.metrics["cost"] for level in levels), _TASK_BYTES
    )
    return checkpoint(files_df.repartition(num_partitions))


def _scan_directory(
    path: str, hidden: bool
) -> Iterator[tuple[str, int, int, bool, bool]]:
    """Yield a directory's direct children, truncating timestamps to milliseconds to match Spark."""
    file_system, location = arrow_location(path)
    for entry in file_system.get_file_info(FileSelector(location)):
        name = entry.base_name
        is_dir = entry.type == FileType.Directory
        child_path = f"{path.rstrip('/')}/{name}"
        child_hidden = hidden or is_hidden(name, is_dir)
        is_checksum = (
            path.startswith("file:") and name.startswith(".") and name.endswith(".crc")
        )
        if is_dir:
            yield child_path, 0, 0, child_hidden, True
        elif entry.is_file and not is_checksum and not name.endswith("._COPYING_"):
            yield child_path, entry.mtime_ns // 1_000_000 * 1_000, entry.size, child_hidden, False


def _read_file_content() -> Column:
    def read_batch(paths: pa.Array, lengths: pa.Array) -> pa.Array:
        resolve_location = cache(arrow_location)

        def read_file(path: str, length: int) -> bytes:
            if not length:
                return b""
            parent_dir, _, name = path.rpartition("/")
            file_system, location = resolve_location(parent_dir)
            with file_system.open_input_file(f"{location}/{name}") as file:
                return file.read()

        return pa.array(
            map(read_file, paths.to_pylist(), lengths.to_pylist()), pa.binary()
        )

    return arrow_udf(read_batch, "binary")("path", "length")


def _to_landed_files(files_df: DataFrame, folder: str, bucket: str | None) -> DataFrame:
    require_complete_listing(files_df.sparkSession, folder)
    root = get_qualified_path(files_df.sparkSession, folder).rstrip("/")
    return files_df.select(
        xxhash64("path").alias("file_id"),
        lit(bucket or root.rpartition("/")[2]).alias("bucket"),
        substr("path", lit(len(root) + 2)).alias("object_key"),
        timestamp_to_ntz("modificationTime").alias("landed_at"),
        "content",
    )
