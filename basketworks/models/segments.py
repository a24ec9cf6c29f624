"""Basket segmentation using k-means over binary item vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from basketworks.operators.baskets import basket_items
from basketworks.sources.scratch import checkpoint, measure


def segment_baskets(lines: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Return each non-empty ``basket`` in ``lines`` with its ``items`` and cluster (``segment_no``).

    Identical baskets are deduplicated into one weighted point, so k-means iterates over distinct
    baskets only.
    """
    baskets = checkpoint(basket_items(lines.where(col("item").isNotNull())))
    distinct_baskets = measure(baskets.groupBy("items").count())
    if not distinct_baskets.rows:
        return baskets.withColumn("segment_no", lit(0))
    n_items = distinct_baskets.frame.select(explode("items")).distinct().count()
    vectorizer = CountVectorizer(
        inputCol="items", outputCol="features", vocabSize=n_items
    )
    points = vectorizer.fit(distinct_baskets.frame).transform(distinct_baskets.frame)
    kmeans = KMeans(
        k=k, seed=seed, tol=1e-3, weightCol="count", predictionCol="segment_no"
    )
    segments = measure(
        kmeans.fit(points).transform(points).select("items", "segment_no")
    )
    return baskets.join(segments.lookup, "items")


def segment_profiles(segmented_baskets: DataFrame) -> DataFrame:
    """Return each segment's size and the share of its baskets that contain each item."""
    segment_sizes = segmented_baskets.groupBy("segment_no").agg(
        count("*").alias("segment_size")
    )
    segment_items = segmented_baskets.select(
        "segment_no", explode("items").alias("item")
    )
    item_share = col("count") / col("segment_size")
    return (
        segment_items.groupBy("segment_no", "item")
        .count()
        .join(segment_sizes, "segment_no")
        .select("segment_no", "segment_size", "item", item_share.alias("item_share"))
    )
