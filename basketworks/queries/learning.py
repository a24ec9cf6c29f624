"""Jobs that train, persist and apply models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from basketworks.models.embeddings import (
    train_product_embeddings,
    find_nearest_products,
)
from basketworks.models.name_tagger import tag_names, train_tagger
from basketworks.models.recommender import recommend
from basketworks.models.segments import segment_baskets, segment_profiles
from basketworks.models.sub_categories import classify, train_classifier
from basketworks.operators.baskets import to_item_lines
from basketworks.operators.catalog import get_most_common_sub_categories
from basketworks.plans.ledger import utc_now
from basketworks.sources.dataset import (
    PRODUCT_LABELS,
    landed_before,
    read_table,
    read_transactions,
)
from basketworks.sources.scratch import checkpoint
from basketworks.sources.warehouse import Warehouse

TRAINING_END = "2025-07-01"


def learned_name_extraction(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a tagger on labeled names, and predict brand and product type for the holdout set.

    Each model is saved in its own directory, ``name_tagger_<date>_<time>``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    labels_df = read_table(spark, data_dir, PRODUCT_LABELS)
    tagger = train_tagger(labels_df.where(~_is_held_out()))
    if tagger is not None:
        tagger.save(warehouse.folder(f"name_tagger_{utc_now():%Y%m%d_%H%M%S}"))
    return tag_names(labels_df.where(_is_held_out()), tagger).select(
        "label_id", "product_name", "predicted_brand", "predicted_product_type"
    )


def sub_category_classifier(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train on product names, and predict sub-categories for held-out and unlabeled products."""
    warehouse = warehouse or Warehouse.scratch(spark)
    products_df = checkpoint(
        get_most_common_sub_categories(read_transactions(spark, data_dir)), spread=True
    )
    is_training_example = ~_is_held_out() & col("sub_category").isNotNull()
    votes_df = train_classifier(products_df.where(is_training_example))
    model_df = warehouse.overwrite("sub_category_votes", votes_df)
    inference_df = products_df.where(~is_training_example).withColumnRenamed(
        "sub_category", "known_sub_category"
    )
    return classify(inference_df, model_df)


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, training on lines that landed before July 2025."""
    return recommend(
        read_transactions(spark, data_dir).where(landed_before(TRAINING_END))
    )


def basket_segments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Cluster orders into eight segments, store their profiles, and return each order's segment.

    Orders are clustered by the sub-categories they contain; orders with none are excluded.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    segmented_df = segment_baskets(to_item_lines(read_transactions(spark, data_dir)))
    warehouse.overwrite("segment_profiles", segment_profiles(segmented_df))
    return segmented_df.select(
        col("basket").alias("order_id"), size("items").alias("n_items"), "segment_no"
    )


def product_embeddings(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and store product embeddings, and return each product's five nearest neighbors.

    Only products in ten or more orders are included. Embeddings are based solely on co-occurrence
    in orders, and neighbors are ranked by cosine similarity.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    embeddings_df = train_product_embeddings(read_transactions(spark, data_dir))
    return find_nearest_products(warehouse.overwrite("product_vectors", embeddings_df))


def _is_held_out() -> Column:
    """Flag about a fifth of the names for holdout, keeping identical names in the same split."""
    return length("product_name") % 5 == 0
