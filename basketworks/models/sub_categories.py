"""Classify products into sub-categories from the words in their names.

The model is a table of weighted votes, with one row per feature (unigram or bigram) and
sub-category. A vote is the squared excess of the sub-category's share of names with that feature
over its share of all names, so a discriminative word such as 'kettle' outweighs many generic ones.
Training is one aggregation, inference is one join, and the vocabulary size is unbounded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    when,
)

from basketworks.functions.names import tokenize_lowercase
from basketworks.operators.lookups import join_partitioned_by_group
from basketworks.operators.ordering import first_per_group
from basketworks.sources.scratch import measure, compute_num_partitions

# Every name has the bias feature, so names with no known words get the most frequent sub-category.
# Its weight is kept too small to override a word, however frequent that sub-category is.
_BIAS_FEATURE = ""
_BIAS_FEATURE_WEIGHT = 0.001

# Pseudo-count added to each feature's name count, to down-weight features seen only once or twice.
_VOTE_SMOOTHING = 1.5

# Estimated size of one vote, including its sub-category name.
_VOTE_BYTES = 128


def train_classifier(examples: DataFrame) -> DataFrame:
    """Build the (feature, sub_category, vote) model from (product_name, sub_category) examples."""
    class_counts = measure(
        examples.groupBy("sub_category").count(), n_names=F.sum("count")
    )
    class_prior = try_divide("count", lit(class_counts.metrics["n_names"])).alias(
        "usual_share"
    )
    feature_counts = (
        examples.select(
            explode(_extract_features("product_name")).alias("feature"), "sub_category"
        )
        .groupBy("feature", "sub_category")
        .count()
        .join(class_counts.lookup.select("sub_category", class_prior), "sub_category")
    )
    feature_total = F.sum("count").over(Window.partitionBy("feature"))
    excess_share = (col("count") - col("usual_share") * feature_total) / (
        feature_total + _VOTE_SMOOTHING
    )
    vote = when(
        col("feature") == _BIAS_FEATURE, _BIAS_FEATURE_WEIGHT * col("usual_share")
    ).when(excess_share > 0, excess_share**2)
    return feature_counts.select("feature", "sub_category", vote.alias("vote")).dropna()


def classify(
    products: DataFrame, model: DataFrame, scores_per_task: int = 400_000
) -> DataFrame:
    """Add ``predicted_sub_category`` to distinct products; it is null only for an empty model.

    Each name has one score per sub-category. Votes are exploded only in the task that aggregates
    them, so each task holds about ``scores_per_task`` scores regardless of word frequency skew.
    """
    names = measure(products.select("product_name"))
    vote_list = collect_list(struct("sub_category", "vote")).alias("ballot")
    feature_votes = measure(
        model.groupBy("feature").agg(vote_list), classes=F.max(size("ballot"))
    )
    n_classes = feature_votes.metrics["classes"] or 1
    num_partitions = compute_num_partitions(
        products.sparkSession, names.rows * n_classes, scores_per_task
    )
    name_features = names.frame.withColumn(
        "feature", explode(_extract_features("product_name"))
    )
    scores = (
        join_partitioned_by_group(
            name_features,
            feature_votes,
            "feature",
            "product_name",
            num_partitions,
            n_classes * _VOTE_BYTES,
        )
        .select("product_name", inline("ballot"))
        .groupBy("product_name", col("sub_category").alias("predicted_sub_category"))
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
    )
    predictions = first_per_group(
        scores, ["product_name"], [desc("votes"), "predicted_sub_category"]
    )
    return products.join(predictions.drop("votes"), "product_name", "left")


def _extract_features(name_col: str) -> Column:
    words = tokenize_lowercase(name_col)
    bigrams = regexp_extract_all(
        array_join(words, " "), lit(r"(?=([^ ]++ [^ ]++))[^ ]++"), 1
    )
    return array_distinct(concat(array(lit(_BIAS_FEATURE)), words, bigrams))
