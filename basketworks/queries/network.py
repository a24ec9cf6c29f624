"""Jobs that analyze the product co-purchase network."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import copurchase, shelves
from basketworks.operators.copurchase import CoPurchases
from basketworks.sources.dataset import read_transactions

MIN_PAIR_SHARE = 0.00015


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, regardless of its support.

    A partner needs at least two shared orders. Confidence is the fraction of the product's orders
    that also contain the partner.
    """
    return copurchase.get_top_partners(_build_network(spark, data_dir))


def approx_frequent_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent product pairs without keeping a count for every pair.

    A pair is included if it accounts for at least ``MIN_PAIR_SHARE`` of all pair occurrences.
    """
    pairs = copurchase.find_frequent_pairs(
        read_transactions(spark, data_dir), MIN_PAIR_SHARE
    )
    return pairs.withColumnRenamed("shared_orders", "estimated_orders")


def anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality to identify anchors for store layout and promotions.

    The score is PageRank over edges with at least two shared orders, weighted by that count.
    """
    return shelves.rank_anchor_products(_build_network(spark, data_dir))


def shelf_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of frequently co-purchased products to suggest shelf groupings.

    Communities are based only on graph edges, not on product names or categories.
    """
    return shelves.detect_shelf_communities(_build_network(spark, data_dir))


def _build_network(spark: SparkSession, data_dir: str) -> CoPurchases:
    return copurchase.build_copurchase_network(read_transactions(spark, data_dir))
