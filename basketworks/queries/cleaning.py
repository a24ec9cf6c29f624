"""Jobs that clean the raw order lines or audit the effects of cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from basketworks.operators import cleaning
from basketworks.schemas import LINE_KEY_COLUMNS
from basketworks.sources.dataset import (
    is_large_feed,
    read_retail_lines,
    read_transactions,
)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null return statuses and payment modes in the raw lines with their defaults."""
    return cleaning.fill_defaults(read_transactions(spark, data_dir))


def drop_noise_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the known noise columns from the raw lines."""
    return cleaning.drop_noise_columns(read_transactions(spark, data_dir))


def fill_and_drop_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill defaults and drop noise columns without deduplicating the raw lines."""
    return cleaning.drop_noise_columns(fill_defaults(spark, data_dir))


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate lines by order and product.

    Keys use exact, null-safe equality. For each key, the line that sorts first by the remaining
    columns is kept unchanged; values are not summed.
    """
    lines = read_retail_lines(spark, data_dir)
    return cleaning.dedupe_by_key(lines, rescan=is_large_feed(spark, data_dir))


def dedupe_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows before and after deduplication, and the exact duplicates removed."""
    return cleaning.dedupe_audit(read_retail_lines(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting values, where deduplication would lose information.

    ``versions`` counts a key's distinct lines, treating null as distinct from any non-null value.
    """
    return cleaning.find_key_conflicts(read_retail_lines(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's completeness and cardinality to find uninformative columns."""
    return cleaning.profile_columns(read_transactions(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently landed lines as a preview of the feed."""
    sort_order = [desc("landed_at"), *map(asc_nulls_last, LINE_KEY_COLUMNS)]
    lines = read_transactions(spark, data_dir)
    return cleaning.preview(lines, ["landed_at", *LINE_KEY_COLUMNS], order=sort_order)
