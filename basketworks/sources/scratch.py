"""Materialize intermediate results in the cluster's shared checkpoint directory.

Data stored there survives executor loss, so a job that truncates its lineage here can lose
executors at any time.
"""

import math
import tempfile
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructField

from basketworks.session import overridden
from basketworks.sources.files import delete_directory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES_CONF_KEY = "spark.basketworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_SLOT_BYTES = 8
_MATERIALIZE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Upstream shuffle files are never read again once a result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    if not configured_dir and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="basketworks-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame, spread: bool = False) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory, truncating its lineage.

    Set ``spread`` when rows are far more expensive to process than their size suggests: it stops
    adaptive query execution (AQE) from coalescing them into fewer partitions than there are cores.
    """
    get_scratch_dir(frame.sparkSession)
    with overridden(
        frame.sparkSession,
        _MATERIALIZE_CONF | (_SMALL_PARTITIONS_CONF if spread else {}),
    ):
        return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet, which is smaller and supports column pruning."""
    return _materialize_to_parquet(new_scratch_path(frame.sparkSession, "table"), frame)


def trigger_garbage_collection(spark: SparkSession) -> None:
    """Run a JVM GC to free plans, broadcasts and checkpoints that a long loop no longer references.

    Spark only cleans them up after a GC, and by default triggers one every 30 minutes.
    """
    spark._jvm.System.gc()


def ensure_min_partitions(frame: DataFrame) -> DataFrame:
    """Ensure ``frame`` has at least one partition per core before expensive per-row work.

    Large tables already have more partitions than that and are not shuffled.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(num_cores)
        if frame.rdd.getNumPartitions() < num_cores
        else frame
    )


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return enough partitions to cap each task at ``max_per_task`` and keep every core busy."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the measured size, in bytes, at or above which a table is not broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES)))


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its observed row count, size and metrics."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any]

    @property
    def fits(self) -> bool:
        """Whether the DataFrame is small enough to be broadcast."""
        return self.size_bytes < get_broadcast_threshold(self.frame.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a join hint, for use as a lookup table with about one row per key.

        It is broadcast if its measured size is below the threshold. Otherwise it uses a sort-merge
        join, which can spill to disk and lets AQE split skewed partitions.
        """
        return self.frame.hint("broadcast" if self.fits else "merge")

    def select(self, *columns: Column | str) -> "Measured":
        """Select or rename columns, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def measure(frame: DataFrame, **metrics: Column) -> Measured:
    """Checkpoint ``frame``, collecting its size and any aggregate ``metrics`` in the same pass."""
    return _materialize_with_metrics(checkpoint, frame, metrics)


def measure_via_parquet(frame: DataFrame, **metrics: Column) -> Measured:
    """Like ``measure``, but materialize to Parquet. Use this for iterative self-joins.

    A checkpoint propagates Spark's size estimate. Each self-join squares that estimate, until
    planning takes longer than execution; a Parquet table resets it to the actual size.
    """
    return _materialize_with_metrics(written, frame, metrics)


class Workspace:
    """Manages a job's temporary tables so that intermediate results do not accumulate on disk.

    Only the latest ``keep`` tables are retained, which suits loops that derive each state from the
    previous one. An older table is deleted once its successor is fully written. Exiting the
    ``with`` block deletes the rest, so materialize the result inside it with the module-level
    ``written`` or ``measure``. A workspace only deletes directories that it created.
    """

    def __init__(self, spark: SparkSession, keep: float = math.inf) -> None:
        self._spark = spark
        self._keep = keep
        self._folders: list[str] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._shrink_to(0)

    def written(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` as the latest table."""
        path = new_scratch_path(self._spark, "step")
        materialized_df = _materialize_to_parquet(path, frame)
        self._folders.append(path)
        self._shrink_to(self._keep)
        return materialized_df

    def measure(self, frame: DataFrame, **metrics: Column) -> Measured:
        """Materialize ``frame`` as the latest table, collecting its size and any ``metrics``."""
        return _materialize_with_metrics(self.written, frame, metrics)

    def _shrink_to(self, max_tables: float) -> None:
        while len(self._folders) > max_tables:
            delete_directory(self._spark, self._folders.pop(0))


def _materialize_to_parquet(path: str, frame: DataFrame) -> DataFrame:
    with overridden(frame.sparkSession, _MATERIALIZE_CONF):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    metrics: dict[str, Column],
) -> Measured:
    size_exprs = (
        f"zeroifnull({size})" for size in map(_variable_size_sql, frame.schema) if size
    )
    row_bytes = " + ".join([f"{_SLOT_BYTES * (len(frame.schema) + 1)}L", *size_exprs])
    aggs = {"_rows": expr("count(*)"), "_bytes": expr(f"sum({row_bytes})"), **metrics}
    observation = Observation()
    materialized_df = materialize(
        frame.observe(observation, *(aggs[name].alias(name) for name in aggs))
    )
    observed = dict(observation.get)
    return Measured(
        materialized_df, observed.pop("_rows"), observed.pop("_bytes") or 0, observed
    )


def _variable_size_sql(field: StructField) -> str | None:
    """Return SQL estimating a field's variable-length bytes, or None for fixed-width types."""
    column = f"`{field.name}`"
    match field.dataType:
        case StringType() | BinaryType():
            return f"octet_length({column})"
        case AtomicType():
            return None
        case ArrayType(elementType=StringType()):
            return f"array_size({column}) * {_SLOT_BYTES} + octet_length(concat_ws('', {column}))"
        case ArrayType(elementType=AtomicType()):
            return f"array_size({column}) * {_SLOT_BYTES}"
        case _:
            return f"octet_length(to_json({column}))"
