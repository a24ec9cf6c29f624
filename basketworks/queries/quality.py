"""Data quality jobs that detect implausible order lines not caught by cleaning."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import quality
from basketworks.sources.dataset import read_transactions


def order_line_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that fail each quality check, such as a ship date before the order date."""
    return quality.count_check_failures(read_transactions(spark, data_dir))


def mixed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs spanning multiple customers, regions or dates, which create false baskets."""
    return quality.find_inconsistent_orders(read_transactions(spark, data_dir))


def misfiled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose sub-category differs from the product's dominant one, and report both."""
    return quality.find_miscategorized_lines(read_transactions(spark, data_dir))
