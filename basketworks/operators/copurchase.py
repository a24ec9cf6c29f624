"""Co-purchase analysis of products bought in the same order, including rare products."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)

from basketworks.operators.ordering import add_global_row_number, top_per_group
from basketworks.operators.pairs import explode_pairs, generate_pairs_per_group
from basketworks.sources.scratch import Measured, checkpoint, measure

# Require two shared orders to link products, since a single one may be coincidence.
MIN_SHARED_ORDERS = 2

# An order with more products than this indicates a placeholder ID rather than a real purchase.
LARGE_ORDER_THRESHOLD = 1_000
_MAX_FLAGGED_ORDERS = 16


@dataclass(frozen=True)
class CoPurchases:
    """Co-purchase graph of products (product, product_name, n_orders) and links (a, b, weight).

    ``product`` is an ID assigned in name order. Each link is stored once, with a < b, and its
    weight is the number of orders containing both products.
    """

    products: Measured
    links: DataFrame

    def both_ways(self) -> DataFrame:
        """Return each link in both directions as (source, target, weight)."""
        endpoints = explode(array(array("a", "b"), array("b", "a")))
        return self.links.select(endpoints.alias("ends"), "weight").select(
            col("ends")[0].alias("source"), col("ends")[1].alias("target"), "weight"
        )

    def named(self, df: DataFrame, id_column: str, name_column: str) -> DataFrame:
        """Look up the product ID in ``id_column`` and add its name as ``name_column``."""
        names = self.products.lookup.select("product", "product_name").toDF(
            id_column, name_column
        )
        return df.join(names, id_column)


def get_order_products(orders: DataFrame) -> DataFrame:
    """Checkpoint the distinct (order_id, product_name) pairs where neither is null or empty."""
    valid_lines = orders.where((col("order_id") != "") & (col("product_name") != ""))
    return checkpoint(valid_lines.select("order_id", "product_name").distinct())


def index_products(orders: DataFrame, min_orders: int) -> tuple[Measured, DataFrame]:
    """Index products in at least ``min_orders`` orders and checkpoint their (order_id, product)."""
    order_products = get_order_products(orders)
    counts = order_products.groupBy("product_name").agg(count("*").alias("n_orders"))
    frequent_products = counts.where(col("n_orders") >= min_orders)
    products = add_global_row_number(frequent_products, ["product_name"], "product")
    order_product_ids = order_products.join(products.lookup, "product_name").select(
        "order_id", "product"
    )
    return products, checkpoint(order_product_ids)


def build_copurchase_network(
    orders: DataFrame, outsized: int = LARGE_ORDER_THRESHOLD
) -> CoPurchases:
    """Build the exact co-purchase graph, linking products that share at least two orders.

    Products sold only once cannot be linked and are pruned before pair generation. The largest
    orders with more than ``outsized`` products are counted in full without expanding their pairs.
    """
    products, order_product_ids = index_products(orders, MIN_SHARED_ORDERS)
    large_orders = (
        order_product_ids.groupBy("order_id").count().where(col("count") > outsized)
    )
    flagged_orders = (
        large_orders.orderBy(desc("count"), "order_id")
        .limit(_MAX_FLAGGED_ORDERS)
        .collect()
    )
    if flagged_orders:
        weights = _compute_weights_with_flagged_orders(
            order_product_ids, [row.order_id for row in flagged_orders]
        )
    else:
        pairs = generate_pairs_per_group(order_product_ids, ["order_id"], "product")
        weights = pairs.groupBy("a", "b").agg(count("*").alias("weight"))
    return CoPurchases(products, weights.where(col("weight") >= MIN_SHARED_ORDERS))


def get_top_partners(network: CoPurchases, k: int = 5) -> DataFrame:
    """Return each linked product's top ``k`` partners by weight, breaking ties by partner name."""
    order = [desc("weight"), "target"]
    top_partners = top_per_group(
        network.both_ways(), ["source"], order, k, "partner_rank"
    )
    source_products = network.products.lookup.withColumnRenamed("product", "source")
    return network.named(
        top_partners.join(source_products, "source"), "target", "partner_name"
    ).select(
        "product_name",
        "partner_rank",
        "partner_name",
        col("weight").alias("shared_orders"),
        (col("weight") / col("n_orders")).alias("confidence"),
    )


def find_frequent_pairs(orders: DataFrame, min_share: float) -> DataFrame:
    """Find product pairs that account for at least ``min_share`` of all pairs across all orders.

    The total is computed from order sizes alone. A pair cannot be more frequent than either of
    its products, and the number of products that reach a fixed share of the total does not grow
    with the data. Pairs are generated only for those products, so the number of counters is
    bounded, as in a sketch, while the counts remain exact.
    """
    order_products = get_order_products(orders)
    order_size = col("count")
    order_sizes = order_products.groupBy("order_id").count()
    total_pairs = (
        order_sizes.agg(F.sum(order_size * (order_size - 1))).first()[0] or 0
    ) // 2
    is_frequent = col("count") >= math.ceil(min_share * total_pairs)
    frequent_products = measure(
        order_products.groupBy("product_name")
        .count()
        .where(is_frequent)
        .select(monotonically_increasing_id().alias("product"), "product_name")
    )
    order_product_ids = order_products.join(
        frequent_products.lookup, "product_name"
    ).select("order_id", "product")
    pair_counts = (
        generate_pairs_per_group(order_product_ids, ["order_id"], "product")
        .groupBy("a", "b")
        .count()
    )
    return (
        pair_counts.where(is_frequent)
        .join(frequent_products.lookup.toDF("a", "name_a"), "a")
        .join(frequent_products.lookup.toDF("b", "name_b"), "b")
        .select(
            least("name_a", "name_b").alias("product_a"),
            greatest("name_a", "name_b").alias("product_b"),
            col("count").alias("shared_orders"),
            lit(total_pairs).cast("long").alias("total_pairs"),
        )
    )


def _compute_weights_with_flagged_orders(
    order_product_ids: DataFrame, flagged_order_ids: list[str]
) -> DataFrame:
    """Compute weights for all links without expanding the flagged orders into pairs.

    Each product is tagged with the flagged orders containing it, and a pair's weight increases by
    one per flagged order its products share. Every link appears either in an unflagged order or
    in the intersection of two flagged orders, where every pair qualifies as a link.
    """
    is_flagged = col("order_id").isin(flagged_order_ids)
    flag_index = array_position(lit(flagged_order_ids), col("order_id"))
    product_flags = measure(
        order_product_ids.where(is_flagged)
        .groupBy("product")
        .agg(sort_array(collect_list(flag_index)).alias("marks"))
    )
    unflagged_pairs = generate_pairs_per_group(
        order_product_ids.where(~is_flagged), ["order_id"], "product"
    )
    overlaps = explode_pairs(product_flags.frame, "marks", "one_mark", "other_mark")
    overlap_pairs = generate_pairs_per_group(
        overlaps, ["one_mark", "other_mark"], "product"
    )
    flagged_weight = greatest(size(array_intersect("marks_a", "marks_b")), lit(0))
    return (
        unflagged_pairs.withColumn("weight", lit(1))
        .unionByName(overlap_pairs.withColumn("weight", lit(0)))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
        .join(product_flags.lookup.toDF("a", "marks_a"), "a", "left")
        .join(product_flags.lookup.toDF("b", "marks_b"), "b", "left")
        .select("a", "b", (col("weight") + flagged_weight).alias("weight"))
    )
