"""The retailer's input tables, each a Parquet file or directory under one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketworks.schemas import RETAIL_COLUMNS, RETAIL_SCHEMA
from basketworks.session import tune_partition_sizes, get_task_bytes
from basketworks.sources.files import get_size_bytes
from basketworks.sources.scratch import ensure_min_partitions
from basketworks.sources.warehouse import Warehouse

TRANSACTIONS = "retail_transactions"
RESENDS = "retail_resends"
LANDED_FILES = "landed_files"
ARRIVAL_NOTICES = "arrival_notices"
TRACKING_RUNS = "tracking_runs"
PRODUCT_LABELS = "product_labels"

TABLES = (
    TRANSACTIONS,
    RESENDS,
    LANDED_FILES,
    ARRIVAL_NOTICES,
    TRACKING_RUNS,
    PRODUCT_LABELS,
)


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. Large order line tables also lower the session's partition sizes."""
    path = get_table_path(data_dir, table)
    if table in (TRANSACTIONS, RESENDS):
        tune_partition_sizes(spark, get_size_bytes(spark, path))
    return spark.read.parquet(path)


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines from the sellers' feed, typed but not cleaned."""
    return read_table(spark, data_dir, TRANSACTIONS)


def read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order lines with only the retail columns, matching the sellers' file layout."""
    return read_transactions(spark, data_dir).select(*RETAIL_COLUMNS)


def is_large_feed(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the feed exceeds the target task size, making a sort costlier than a rescan."""
    return get_size_bytes(
        spark, get_table_path(data_dir, TRANSACTIONS)
    ) > get_task_bytes(spark)


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed files, partitioned across cores because each expands into many lines."""
    return ensure_min_partitions(read_table(spark, data_dir, LANDED_FILES))


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the raw order lines registered under their table name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.attach(
        TRANSACTIONS, get_table_path(data_dir, TRANSACTIONS), RETAIL_SCHEMA
    )
    return warehouse


def landed_before(cutoff_date: str) -> Column:
    """Return a predicate for rows that landed before the start of ``cutoff_date`` (yyyy-MM-dd)."""
    return col("landed_at") < lit(cutoff_date).cast("timestamp_ntz")
