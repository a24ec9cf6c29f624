"""Train product embeddings from co-purchases and find each product's nearest neighbours.

Every product starts with a random vector, which is iteratively replaced by the average vector of
its co-purchased products (Rychalska et al., 2021). The average is computed from per-order sums,
so the cost scales with the number of order lines and product pairs are never generated. Lines
are partitioned by order before the vectors are joined, to avoid shuffling the vectors.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, greatest, lit, xxhash64

from basketworks.models.nearest import find_nearest_vectors
from basketworks.operators.copurchase import index_products
from basketworks.operators.lookups import join_partitioned_by_group
from basketworks.sources.scratch import Measured, measure, compute_num_partitions

# Weight of a product's own vector in each update, so products always bought alone stay non-zero.
_INERTIA = 0.01

_LINES_PER_TASK = 500_000


def train_product_embeddings(
    orders: DataFrame, dimensions: int = 32, min_orders: int = 10, passes: int = 3
) -> DataFrame:
    """Return products in at least ``min_orders`` orders, with a unit ``vector`` of size ``dimensions``."""
    products, order_products = index_products(orders, min_orders)
    num_partitions = compute_num_partitions(
        orders.sparkSession, order_products.count(), _LINES_PER_TASK
    )
    vector_cols = [f"v{i}" for i in range(dimensions)]
    initial_values = [
        (xxhash64("product", lit(c)) / 2.0**63).alias(c) for c in vector_cols
    ]
    vectors = _normalize_vectors(
        products.frame.select("product", *initial_values), vector_cols
    )

    order_window = Window.partitionBy("order_id")
    other_product_count = greatest(count("*").over(order_window) - 1, lit(1)).alias(
        "others"
    )
    order_sums = [F.sum(c).over(order_window).alias(f"all_{c}") for c in vector_cols]
    row_bytes = 1 + vectors.size_bytes // max(vectors.rows, 1)
    for _ in range(passes):
        line_vectors = join_partitioned_by_group(
            order_products, vectors, "product", "order_id", num_partitions, row_bytes
        )
        lines_with_sums = line_vectors.select("*", other_product_count, *order_sums)
        update_exprs = [
            f"avg((all_{c} - {c}) / others + {_INERTIA} * {c}) AS {c}"
            for c in vector_cols
        ]
        vectors = _normalize_vectors(
            lines_with_sums.groupBy("product").agg(*map(expr, update_exprs)),
            vector_cols,
        )
    return products.frame.join(vectors.lookup, "product").select(
        "product", "product_name", "n_orders", array(*vector_cols).alias("vector")
    )


def find_nearest_products(
    vectors: DataFrame, k: int = 5, probe_factor: float = 3.0, tile_size: int = 4_096
) -> DataFrame:
    """Return each product's approximate ``k`` nearest neighbours by cosine similarity.

    ``vectors`` is the output of ``train_product_embeddings``. Each product is compared with those
    in its nearest k-means cells, probing ``probe_factor`` times the square root of the cell count.
    """
    products = measure(vectors)
    top_neighbours = find_nearest_vectors(products, k, probe_factor, tile_size)
    neighbour_names = products.lookup.select("product", "product_name").toDF(
        "other", "neighbour_name"
    )
    return (
        top_neighbours.join(products.lookup, "product")
        .join(neighbour_names, "other")
        .select(
            "product_name", "neighbour_rank", "n_orders", "neighbour_name", "similarity"
        )
    )


def _normalize_vectors(vectors: DataFrame, vector_cols: list[str]) -> Measured:
    """L2-normalize the vectors and materialize the result."""
    squared_norm_expr = " + ".join(f"{c} * {c}" for c in vector_cols)
    vectors_with_norm = vectors.selectExpr(
        "*", f"greatest(sqrt({squared_norm_expr}), 1e-300) AS length"
    )
    return measure(
        vectors_with_norm.selectExpr(
            "product", *(f"{c} / length AS {c}" for c in vector_cols)
        )
    )
