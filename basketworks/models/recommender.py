"""Personalized product recommendations based on each customer's category affinity.

The probability that a customer buys a product is modelled as their affinity for its category
times the product's share of that category. Affinity is the customer's own category distribution,
smoothed towards the global distribution when they have few purchases.

All customers rank products identically within a category, and likewise across the categories
they have never bought from. If a customer has bought n products from such a ranking, its top k
unpurchased products are among the first n + k. This gives the exact top k from about as many
candidates as there are purchases, without scoring every product for every customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from basketworks.operators.lookups import join_hot_keys_first
from basketworks.operators.ordering import (
    mode_per_key,
    add_global_row_number,
    top_per_group,
)
from basketworks.sources.scratch import (
    Measured,
    get_broadcast_threshold,
    checkpoint,
    measure,
    compute_num_partitions,
)

_RANKS_PER_ROW = 1_000
_RANKS_PER_TASK = 500_000


def recommend(
    orders: DataFrame, k: int = 10, prior_purchases: float = 8.0
) -> DataFrame:
    """Return the top ``k`` unpurchased products for each customer, with their ``score``.

    ``prior_purchases`` is the weight of the global category distribution, as a purchase pseudo-count.
    """
    valid_orders = orders.where(
        (col("customer_id") != "") & (col("product_name") != "")
    )
    purchases = measure(valid_orders.select("customer_id", "product_name").distinct())
    products = _rank_products(valid_orders, purchases.frame)
    categories = measure(
        products.frame.groupBy("category").agg(
            F.sum("buyers").alias("category_buyers"),
            F.min("product").alias("first"),
            F.max("product").alias("last"),
        )
    )
    purchased_products = measure(
        purchases.frame.join(products.lookup, "product_name").select(
            "customer_id", "product", "category"
        )
    )
    customer_category_counts = measure(
        purchased_products.frame.groupBy("customer_id", "category").agg(
            count("*").alias("in_category")
        )
    )
    customers = measure(
        customer_category_counts.frame.groupBy("customer_id").agg(
            F.sum("in_category").alias("in_all")
        )
    )
    prior_weight = prior_purchases / max(purchases.rows, 1)
    customer_share = col("in_category") / col("category_buyers")
    smoothed_total = col("in_all") + prior_purchases

    # A product's score is its buyer count times the customer's weight for its category (``pull``).
    category_ranges = (
        customer_category_counts.frame.join(categories.lookup, "category")
        .join(customers.lookup, "customer_id")
        .withColumn("last", least("last", col("first") + col("in_category") + (k - 1)))
        .withColumn("pull", (customer_share + prior_weight) / smoothed_total)
    )
    global_ranges = customers.frame.withColumns(
        {
            "first": lit(0),
            "last": col("in_all") + (k - 1),
            "pull": prior_weight / smoothed_total,
        }
    )
    best_sellers = _get_best_sellers(products)

    def generate_candidates(
        rank_ranges: DataFrame, n_ranges: int, rank_col: str
    ) -> DataFrame:
        num_partitions = compute_num_partitions(
            orders.sparkSession, purchased_products.rows + k * n_ranges, _RANKS_PER_TASK
        )
        return join_hot_keys_first(
            _explode_rank_ranges(rank_ranges, rank_col, num_partitions),
            best_sellers,
            products,
            rank_col,
        )

    seen_category_candidates = generate_candidates(
        category_ranges, customer_category_counts.rows, "product"
    ).join(purchased_products.lookup, ["customer_id", "product"], "left_anti")
    unseen_category_candidates = generate_candidates(
        global_ranges, customers.rows, "overall_place"
    ).join(customer_category_counts.lookup, ["customer_id", "category"], "left_anti")
    score = (col("pull") * col("buyers")).alias("score")
    scored = seen_category_candidates.unionByName(unseen_category_candidates).select(
        "customer_id", "product", score
    )
    sort_order = [desc("score"), "product"]
    recommendations = checkpoint(
        top_per_group(scored, ["customer_id"], sort_order, k, "suggestion_rank")
    )
    return join_hot_keys_first(
        recommendations, best_sellers, products, "product"
    ).select("customer_id", "suggestion_rank", "product_name", "score")


def _rank_products(orders: DataFrame, purchases: DataFrame) -> Measured:
    """Return products with their category, buyer count and two popularity rankings.

    ``overall_place`` is the global popularity rank. ``product`` is a global row number ordered by
    category, then by popularity.
    """
    product_categories = orders.select(
        "product_name", coalesce("category", lit("")).alias("category")
    )
    products = (
        purchases.groupBy("product_name")
        .agg(count("*").alias("buyers"))
        .join(
            mode_per_key(product_categories, "product_name", "category"), "product_name"
        )
    )
    ranked_products = add_global_row_number(
        products, [desc("buyers"), "product_name"], "overall_place"
    )
    return add_global_row_number(
        ranked_products.frame, ["category", "overall_place"], "product"
    )


def _get_best_sellers(products: Measured) -> Measured:
    """Return the top products that fit in a broadcast. Nearly every candidate list includes them."""
    best_sellers = products
    broadcast_threshold = get_broadcast_threshold(products.frame.sparkSession)
    while best_sellers.rows and not best_sellers.fits:
        max_rows = (
            best_sellers.rows * broadcast_threshold // (2 * best_sellers.size_bytes)
        )
        best_sellers = measure(
            best_sellers.frame.where(col("overall_place") < max_rows)
        )
    return best_sellers


def _explode_rank_ranges(
    rank_ranges: DataFrame, rank_col: str, num_partitions: int
) -> DataFrame:
    """Explode each [first, last] range into one row per rank, splitting long ranges across partitions."""
    start = col("start")
    chunk_starts = explode(sequence("first", "last", lit(_RANKS_PER_ROW))).alias(
        "start"
    )
    chunks = rank_ranges.select("customer_id", "pull", "last", chunk_starts)
    repartitioned = checkpoint(
        chunks.repartition(num_partitions, "customer_id", "start")
    )
    ranks = explode(sequence(start, least("last", start + (_RANKS_PER_ROW - 1))))
    return repartitioned.select("customer_id", "pull", ranks.alias(rank_col))
