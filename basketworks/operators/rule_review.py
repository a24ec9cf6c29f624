"""Condense, prune and test mined patterns using only their support counts."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    sort_array,
    try_divide,
    zeroifnull,
)

from basketworks.functions.numbers import exact_product
from basketworks.operators.itemsets import Itemsets, Thresholds, mine_frequent_itemsets
from basketworks.operators.joins import join_on
from basketworks.operators.rules import (
    ITEMS_PER_STEP,
    generate_association_rules,
    expand_subsets,
    summarize_rules,
    with_itemset_count,
    with_measures,
)
from basketworks.sources.literals import create_local_df

# Chi-square critical value for p = 0.001 with one degree of freedom.
CHI_SQUARE_CRITICAL_VALUE = 10.828


def find_closed_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return the closed itemsets, flagging those with no frequent superset as ``is_maximal``.

    An itemset is closed if no superset has the same count. Support is anti-monotone, so both
    checks only need the supersets with one extra item.
    """
    join_keys = [*itemsets.by, "itemset"]
    superset_counts = (
        itemsets.frame.withColumn("_extra", explode("itemset"))
        .withColumn("itemset", array_remove("itemset", col("_extra")))
        .groupBy(*join_keys)
        .agg(F.max("freq").alias("_superset_freq"))
    )
    return (
        join_on(itemsets.frame, superset_counts, join_keys, "left")
        .where(~col("freq").eqNullSafe(col("_superset_freq")))
        .withColumn("is_maximal", isnull("_superset_freq"))
        .drop("_superset_freq")
    )


def prune_redundant_rules(rules: DataFrame, itemsets: Itemsets) -> DataFrame:
    """Keep the counted rules whose confidence exceeds that of every more general rule.

    A more general rule has the same consequents and a proper subset of the antecedents,
    possibly empty. It does not need to meet any threshold.
    """
    subsets = rules.withColumn("_given", col("antecedents"))
    for offset in range(0, itemsets.largest, ITEMS_PER_STEP):
        subsets = expand_subsets(subsets, "_given", "antecedents", offset)
    general_rules = subsets.where(col("_given") != col("antecedents")).withColumn(
        "_both", sort_array(concat("_given", "consequents"))
    )
    general_rule_counts = join_on(
        with_itemset_count(general_rules, itemsets, "_both", "_both_baskets"),
        itemsets.counts("_given", "_given_baskets"),
        [*itemsets.by, "_given"],
        "left",
    ).withColumn("_given_baskets", coalesce("_given_baskets", "n_baskets"))
    improves_confidence = exact_product("baskets", "_given_baskets") > exact_product(
        "_both_baskets", "antecedent_baskets"
    )
    evaluated_rules = general_rule_counts.groupBy(*rules.columns).agg(
        F.max(col("_both_baskets") / col("_given_baskets")).alias(
            "best_simpler_confidence"
        ),
        bool_and(improves_confidence).alias("_beats_all"),
    )
    return evaluated_rules.where("_beats_all").drop("_beats_all")


def with_significance(
    rules: DataFrame, critical_value: float = CHI_SQUARE_CRITICAL_VALUE
) -> DataFrame:
    """Add a 2x2 contingency table, chi-square test and smoothed odds ratio to counted rules."""
    joint_count = col("baskets")
    total_count = col("n_baskets")
    antecedent_count = col("antecedent_baskets")
    consequent_count = col("consequent_baskets")
    contingency_table = {
        "n_both": joint_count,
        "n_antecedent_only": antecedent_count - joint_count,
        "n_consequent_only": consequent_count - joint_count,
        "n_neither": total_count - antecedent_count - consequent_count + joint_count,
    }
    a, b, c, d = (col(name).cast("double") for name in contingency_table)
    determinant = exact_product("n_both", "n_neither") - exact_product(
        "n_antecedent_only", "n_consequent_only"
    )
    marginal_product = ((a + b) * (c + d)) * ((a + c) * (b + d))
    chi_square = zeroifnull(
        try_divide(total_count * determinant.cast("double") ** 2, marginal_product)
    )
    return rules.withColumns(contingency_table).withColumns(
        {
            "chi_square": chi_square,
            "odds_ratio": (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)),
            "is_significant": chi_square >= critical_value,
        }
    )


def sweep_thresholds(
    lines: DataFrame, supports: Sequence[float], confidences: Sequence[float]
) -> DataFrame:
    """Summarize the results for each support/confidence pair, mining once at the lowest values."""
    itemsets = mine_frequent_itemsets(lines, Thresholds(min(supports)))
    threshold_cols = ["min_support", "min_confidence"]
    grid = create_local_df(
        lines.sparkSession,
        product(supports, confidences),
        "min_support double, min_confidence double",
    )
    itemset_counts = (
        itemsets.frame.withColumn("min_support", explode(lit(list(supports))))
        .where(col("freq") / col("n_baskets") >= col("min_support"))
        .groupBy("min_support")
        .agg(count("*").alias("n_itemsets"))
    )
    qualifying_rules = (
        with_measures(generate_association_rules(itemsets, min(confidences)))
        .withColumn("min_support", explode(lit(list(supports))))
        .where(col("support") >= col("min_support"))
        .withColumn("min_confidence", explode(lit(list(confidences))))
        .where(col("confidence") >= col("min_confidence"))
    )
    return (
        grid.join(itemset_counts, "min_support", "left")
        .join(summarize_rules(qualifying_rules, threshold_cols), threshold_cols, "left")
        .fillna(0)
    )
