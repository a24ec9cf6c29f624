"""SparkSession setup. The CLI uses this session; library functions work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs reuse the same generated code, and the default codegen cache is small.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

TASK_BYTES_CONF_KEY = "spark.basketworks.taskBytes"
DEFAULT_TASK_BYTES = 16 * 1024 * 1024

# Upper bound for each Spark partition size setting, as a fraction of the target task size.
_TASK_SIZE_FACTORS = {
    "spark.sql.files.maxPartitionBytes": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 0.2,
}
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_MAX_PARTITIONS = 20_000
# Approximate ratio of shuffle size to on-disk size for order lines.
_SHUFFLE_EXPANSION_FACTOR = 6


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from the cluster."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target task size, in on-disk bytes of order lines."""
    return _parse_byte_size(
        spark, spark.conf.get(TASK_BYTES_CONF_KEY, str(DEFAULT_TASK_BYTES))
    )


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Tune partition settings to keep tasks small for a table of the given on-disk size.

    Spark sizes tasks by compressed bytes, but order lines are about 15 times larger when sorted or
    grouped. DataFrames are planned lazily, so the settings are left in place on the session.
    Partitions are only ever made smaller, and nothing changes if the table fits in a single task.
    """
    task_bytes = get_task_bytes(spark)
    if table_bytes <= task_bytes:
        return
    for key, factor in _TASK_SIZE_FACTORS.items():
        if _parse_byte_size(spark, spark.conf.get(key)) > factor * task_bytes:
            spark.conf.set(key, int(factor * task_bytes))
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_CONF_KEY, spark.conf.get("spark.sql.shuffle.partitions")
    )
    target_partitions = min(
        _MAX_PARTITIONS, _SHUFFLE_EXPANSION_FACTOR * table_bytes // task_bytes
    )
    if target_partitions > int(current_partitions):
        spark.conf.set(_INITIAL_PARTITIONS_CONF_KEY, target_partitions)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_byte_size(spark: SparkSession, size: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)
