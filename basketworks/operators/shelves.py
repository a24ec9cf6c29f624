"""Derive anchor products and shelf groupings for store layout from the co-purchase network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from basketworks.operators.copurchase import CoPurchases
from basketworks.operators.graphs import Graph, detect_communities, page_rank
from basketworks.sources.scratch import measure


def rank_anchor_products(network: CoPurchases) -> DataFrame:
    """Compute the degree and weighted PageRank of each product with a co-purchase edge."""
    graph = Graph.of(network.both_ways())
    scores = page_rank(graph).join(graph.nodes.lookup, "node")
    return network.named(scores, "node", "product_name").select(
        "product_name", col("degree").alias("n_partners"), "score"
    )


def detect_shelf_communities(network: CoPurchases) -> DataFrame:
    """Group co-purchased products into communities, each named after its lowest-id product."""
    graph = Graph.of(network.both_ways())
    members = detect_communities(graph)
    shelves = members.groupBy("community").agg(
        F.min("node").alias("first"), count("*").alias("community_size")
    )
    shelf_assignments = members.join(graph.nodes.lookup, "node").join(
        measure(network.named(shelves, "first", "shelf")).lookup, "community"
    )
    return network.named(shelf_assignments, "node", "product_name").select(
        "product_name",
        col("strength").alias("link_weight"),
        col("shelf").alias("community"),
        "community_size",
    )
