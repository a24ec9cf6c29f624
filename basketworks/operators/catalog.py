"""A product catalog and brand reports, derived from order lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    ifnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    transform,
    try_divide,
    when,
    xxhash64,
)

from basketworks.functions.casing import capitalize, lower_case
from basketworks.functions.items import to_single_item
from basketworks.functions.names import get_attribute_tokens, tokenize_name
from basketworks.functions.numbers import finite_or_null, total
from basketworks.functions.times import format_month
from basketworks.operators.cleaning import is_returned
from basketworks.operators.enrichment import enrich_products
from basketworks.operators.joins import join_on
from basketworks.operators.ordering import (
    mode_per_key,
    with_running_total,
    top_per_group,
)
from basketworks.schemas import EXTRACTED_COLUMNS
from basketworks.sources.scratch import checkpoint, measure

# Maps each brand reach metric to the column used for its distinct count.
REACH_COLUMNS = {
    "orders": "order_id",
    "customers": "customer_id",
    "products": "product_name",
}

# A HyperLogLog sketch of 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
_SKETCH_BITS = 14

# Matches a pack size such as "12 x 30g": an optional count, a number and a unit.
_PACK_SIZE_PATTERN = (
    r"(?i)(?<![\p{L}\p{N}.])(?:([0-9]{1,9}) ?x ?)?([0-9]{1,9}(?:\.[0-9]{1,9})?) ?"
    r"(kg|g|ml|litre|l)(?![\p{L}\p{N}])"
)


def get_most_common_sub_categories(lines: DataFrame) -> DataFrame:
    """Return the most common non-empty ``sub_category`` (or null) per non-empty product name."""
    named_lines = lines.where(col("product_name") != "")
    sub_categories = named_lines.select(
        "product_name", to_single_item("sub_category").alias("sub_category")
    )
    return mode_per_key(sub_categories, "product_name", "sub_category")


def compute_median_prices(lines: DataFrame) -> DataFrame:
    """Compute the exact median of each product's finite list prices without collecting them."""
    prices = lines.select("product_name", finite_or_null("list_price").alias("price"))
    return _compute_group_medians(prices, ["product_name"], "price", "median_price")


def build_product_catalog(lines: DataFrame) -> DataFrame:
    """Build one row per product name with extracted fields, top sub-category, reach and price."""
    named_lines = lines.where(col("product_name") != "")
    product_stats = named_lines.groupBy("product_name").agg(
        count_distinct("order_id").alias("n_orders"),
        count_distinct("customer_id").alias("n_customers"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )
    return (
        enrich_products(product_stats)
        .join(get_most_common_sub_categories(named_lines), "product_name")
        .join(compute_median_prices(named_lines), "product_name", "left")
        .select(
            "product_name",
            *EXTRACTED_COLUMNS,
            "sub_category",
            "n_orders",
            "n_customers",
            "median_price",
            "first_seen",
            "last_seen",
        )
    )


def build_brand_type_rollup(enriched: DataFrame) -> DataFrame:
    """Roll up sales, customers and returns by brand and type; a null in either marks a total."""
    dimensions = ["extracted_brand", "extracted_product_type"]
    fact_columns = ["order_id", "customer_id", "quantity", "sales", "returned_status"]
    lines = checkpoint(enriched.select(*dimensions, *fact_columns))
    additive_metrics = {
        "n_lines": count("*"),
        "units": total("quantity"),
        "sales_total": total(finite_or_null("sales")),
        "returned_lines": count_if(is_returned()),
    }
    preaggregated = lines.groupBy(*dimensions).agg(
        *(expr.alias(name) for name, expr in additive_metrics.items())
    )
    report = preaggregated.rollup(*dimensions).agg(
        *(F.sum(name).alias(name) for name in additive_metrics)
    )
    # Two distinct counts in a single rollup would expand each input row into nine.
    for name, column in {"n_orders": "order_id", "n_customers": "customer_id"}.items():
        counts = lines.rollup(*dimensions).agg(count_distinct(column).alias(name))
        report = join_on(report, counts, dimensions)
    return report.select(
        *dimensions, "n_lines", "n_orders", "n_customers", *list(additive_metrics)[1:]
    )


def compute_unit_prices(lines: DataFrame) -> DataFrame:
    """Compute each product's pack size in g or ml and its median price per 100 g or ml.

    ``price_index`` is that unit price divided by the median for the same sub-category and unit.
    """
    pack_count, item_size, unit = (
        regexp_extract("product_name", _PACK_SIZE_PATTERN, group) for group in (1, 2, 3)
    )
    unit = lower(nullif(unit, lit("")))
    amount = ifnull(pack_count.try_cast("double"), lit(1.0)) * item_size.try_cast(
        "double"
    )
    has_price_and_size = (col("median_price") > 0) & (col("pack_amount") > 0)
    products = checkpoint(
        get_most_common_sub_categories(lines)
        .join(compute_median_prices(lines), "product_name", "left")
        .withColumn(
            "pack_amount", amount * when(unit.isin("g", "ml"), 1).otherwise(1000)
        )
        .withColumn(
            "pack_unit", when(unit.endswith("g"), "g").when(unit.isNotNull(), "ml")
        )
        .withColumn(
            "price_per_100",
            when(has_price_and_size, F.expr("100 * median_price / pack_amount")),
        )
    )
    group_keys = ["sub_category", "pack_unit"]
    group_medians = measure(
        _compute_group_medians(products, group_keys, "price_per_100", "usual")
    )
    return products.join(group_medians.lookup, group_keys, "left").select(
        *products.drop("median_price").columns,
        try_divide("price_per_100", "usual").alias("price_index"),
    )


def build_attribute_facets(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` attributes per product type, ranked by distinct product name count."""
    type_column = "extracted_product_type"
    attributes = array_distinct(transform(get_attribute_tokens("tokens"), lower_case))
    products = checkpoint(
        lines.select("product_name")
        .distinct()
        .select(tokenize_name("product_name").alias("tokens"))
        .select(
            capitalize(get("tokens", 1)).alias(type_column),
            attributes.alias("attributes"),
        )
    )
    type_counts = products.groupBy(type_column).agg(count("*").alias("all_products"))
    attribute_counts = (
        products.select(type_column, explode("attributes").alias("attribute"))
        .groupBy(type_column, "attribute")
        .agg(count("*").alias("n_products"))
    )
    top_attributes = top_per_group(
        attribute_counts,
        [type_column],
        [desc("n_products"), "attribute"],
        k,
        "facet_rank",
    )
    share = col("n_products") / col("all_products")
    return top_attributes.join(type_counts, type_column).select(
        type_column,
        "facet_rank",
        "attribute",
        "n_products",
        share.alias("product_share"),
    )


def build_monthly_brand_sketches(enriched: DataFrame) -> DataFrame:
    """Build a line count and HLL sketches of ``REACH_COLUMNS`` per brand and landing month."""

    def build_sketch(column: str) -> Column:
        # Hash first: the sketch ignores empty strings, which must count as values here.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_agg(hashed, _SKETCH_BITS)

    return enriched.groupBy(
        "extracted_brand", format_month("landed_at").alias("landed_month")
    ).agg(
        count("*").alias("n_lines"),
        *(
            build_sketch(column).alias(metric)
            for metric, column in REACH_COLUMNS.items()
        ),
    )


def estimate_brand_reach(sketches: DataFrame) -> DataFrame:
    """Merge the given monthly sketches to estimate each brand's distinct counts."""
    return sketches.groupBy("extracted_brand").agg(
        F.sum("n_lines").alias("n_lines"),
        *(
            hll_sketch_estimate(hll_union_agg(metric)).alias(f"approx_{metric}")
            for metric in REACH_COLUMNS
        ),
    )


def _compute_group_medians(
    df: DataFrame, group_keys: list[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median per group, ignoring rows with a null group key or value."""
    counts = (
        df.select(*group_keys, value_column)
        .dropna()
        .groupBy(*group_keys, value_column)
        .count()
    )
    cumulative = with_running_total(
        counts, group_keys, [value_column], "count", "up_to", "all"
    )
    midpoint = col("all") / 2
    running_count = col("up_to")
    median_rows = cumulative.where(
        (running_count - col("count") <= midpoint) & (midpoint <= running_count)
    )
    return median_rows.groupBy(*group_keys).agg(
        (F.min(value_column) / 2 + F.max(value_column) / 2).alias(output_column)
    )
