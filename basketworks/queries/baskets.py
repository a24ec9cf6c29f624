"""Jobs that build baskets from orders and profile them."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size

from basketworks.functions.items import WIDE_SEPARATOR, format_itemset_label
from basketworks.operators import baskets
from basketworks.operators.joins import union_all
from basketworks.sources.dataset import read_transactions
from basketworks.sources.warehouse import Warehouse


def basket_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each order's sub-categories into one string, keeping duplicates.

    Values are sorted to make the output deterministic.
    """
    return baskets.build_basket_text(read_transactions(spark, data_dir))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's distinct items, both as whole sub-categories and split into words."""
    return _union_item_modes(
        read_transactions(spark, data_dir), baskets.basket_items
    ).select(
        "item_mode",
        col("basket").alias("order_id"),
        format_itemset_label("items", WIDE_SEPARATOR).alias("item_list"),
        size("items").alias("n_items"),
    )


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize basket counts, sizes and item vocabulary for both item modes."""
    return _union_item_modes(read_transactions(spark, data_dir), baskets.basket_profile)


def itemset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per distinct basket, labelled like a rule's antecedent or consequent."""
    orders = baskets.basket_items(
        baskets.to_item_lines(read_transactions(spark, data_dir))
    )
    itemset_counts = orders.groupBy("items").agg(count("*").alias("n_orders"))
    return itemset_counts.select(
        format_itemset_label("items").alias("itemset"), "n_orders"
    )


def basket_one_hot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the one-hot order-by-word matrix and its column mapping; return rows as bit strings."""
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = baskets.to_item_lines(read_transactions(spark, data_dir), split_words=True)
    matrix = baskets.one_hot_encode_baskets(lines)
    warehouse.overwrite("basket_matrix_columns", matrix.legend)
    stored_matrix = replace(
        matrix, rows=warehouse.overwrite("basket_matrix", matrix.rows)
    )
    return stored_matrix.as_digits().withColumnRenamed("basket", "order_id")


def _union_item_modes(
    orders: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def transform_for_mode(mode: str) -> DataFrame:
        result = transform(baskets.to_item_lines(orders, split_words=mode == "word"))
        return result.select(lit(mode).alias("item_mode"), "*")

    return union_all(map(transform_for_mode, ("whole", "word")))
