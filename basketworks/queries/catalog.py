"""Jobs that build a product catalog, report on brands and find duplicate products."""

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import catalog, name_matching
from basketworks.operators.cleaning import dedupe_by_key
from basketworks.operators.enrichment import enrich_products
from basketworks.sources.dataset import (
    is_large_feed,
    read_retail_lines,
    read_transactions,
)
from basketworks.sources.warehouse import Warehouse


def product_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return each product's extracted fields, most common sub-category, reach and price.

    Products are keyed by exact, non-empty name. The price is the exact median list price.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    products = catalog.build_product_catalog(read_transactions(spark, data_dir))
    return warehouse.overwrite("product_catalog", products)


def catalog_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price per 100 g or ml with its sub-category median.

    The pack size is parsed from the product name.
    """
    return catalog.compute_unit_prices(read_transactions(spark, data_dir))


def brand_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, customers and returns by brand and product type.

    Includes subtotals and a grand total. Lines are deduplicated first. Order and customer counts
    are distinct at each level.
    """
    lines = dedupe_by_key(
        read_retail_lines(spark, data_dir), rescan=is_large_feed(spark, data_dir)
    )
    return catalog.build_brand_type_rollup(enrich_products(lines))


def attribute_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent attributes per product type, for use as catalog facets."""
    return catalog.build_attribute_facets(read_transactions(spark, data_dir))


def approx_brand_reach(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct orders, customers and names per brand from stored monthly sketches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    sketches = catalog.build_monthly_brand_sketches(
        enrich_products(read_transactions(spark, data_dir))
    )
    return catalog.estimate_brand_reach(warehouse.overwrite("brand_sketches", sketches))


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each brand at edit distance 1 from a more frequent brand.

    Brands shorter than five characters are excluded because they often produce false positives.
    """
    return name_matching.find_brand_spelling_variants(
        read_transactions(spark, data_dir)
    )


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate product names, such as typos and relistings.

    Names match at a character trigram similarity of at least 0.8. Under 1% of such pairs are missed.
    """
    return name_matching.find_similar_names(read_transactions(spark, data_dir))


def product_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product name to the canonical name of its cluster.

    Names with a token Jaccard similarity of at least 0.8 are linked, and each connected component
    forms a cluster. The name with the most order lines is canonical.
    """
    return name_matching.cluster_names(read_transactions(spark, data_dir))
