"""Jobs that mine, evaluate and apply frequent itemsets and association rules.

Unless a job says otherwise, a basket is an order, its items are full sub-category names, and the
thresholds are a support of 0.005 and a confidence of 0.05, both inclusive. Lines without an order
id form one basket, and empty baskets still count towards the total.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from basketworks.functions.items import WIDE_SEPARATOR, format_itemset_label
from basketworks.functions.names import extract_leading_brand
from basketworks.operators import (
    itemsets,
    rule_review,
    rule_usage,
    rule_variants,
    rules,
    sequences,
)
from basketworks.operators.baskets import to_item_lines
from basketworks.operators.cleaning import clean_lines
from basketworks.operators.itemsets import Itemsets, Thresholds
from basketworks.operators.rules import (
    BRIEF_RULE_COLUMNS,
    PAIR_RULE_COLUMNS,
    build_rule_table,
)
from basketworks.schemas import GOLD_COLUMNS, RULE_SIDE_COLUMNS
from basketworks.sources.dataset import (
    is_large_feed,
    landed_before,
    read_retail_lines,
    read_transactions,
)

SWEEP_SUPPORTS = (0.005, 0.01, 0.02, 0.05, 0.2)
SWEEP_CONFIDENCES = (0.05, 0.1, 0.3, 0.6)
HOLDOUT_START = "2025-07-01"


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all sub-category itemsets that occur in at least 0.5% of orders."""
    support = (col("freq") / col("n_baskets")).alias("support")
    return _with_itemset_labels(_mine_itemsets(spark, data_dir).frame).select(
        "itemset", "n_items", "freq", support
    )


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent itemsets from a random sample of orders, for quick exploration.

    The fixed sample size keeps the error below 0.002 for support values near the threshold.
    """
    mined_itemsets = rule_variants.mine_sampled_itemsets(
        _read_item_lines(spark, data_dir)
    )
    return _with_itemset_labels(mined_itemsets.frame).select(
        "itemset",
        "n_items",
        (col("freq") / col("n_baskets")).alias("estimated_support"),
        col("n_baskets").alias("sample_baskets"),
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets of words, flagging the maximal ones.

    An itemset is closed if every proper superset has lower support, and maximal if none is frequent.
    """
    word_lines_df = to_item_lines(read_transactions(spark, data_dir), split_words=True)
    closed_df = rule_review.find_closed_itemsets(
        itemsets.mine_frequent_itemsets(word_lines_df)
    )
    return _with_itemset_labels(closed_df).select(
        "itemset", "n_items", "freq", "is_maximal"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between sub-categories, with all eight metrics.

    Both sides of a rule may contain several items; ``baskets`` counts the orders with all of them.
    """
    return build_rule_table(
        rules.mine_rules(_read_item_lines(spark, data_dir)), [*GOLD_COLUMNS, "baskets"]
    )


def rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight metrics and underlying basket counts for category-level rules."""
    lines_df = to_item_lines(read_transactions(spark, data_dir), "category")
    count_columns = ("baskets", "antecedent_baskets", "consequent_baskets", "n_baskets")
    return build_rule_table(rules.mine_rules(lines_df), [*GOLD_COLUMNS, *count_columns])


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule count and maximum lift."""
    return rules.summarize_rules(association_rules(spark, data_dir))


def product_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine product-level rules with a minimum support of 0.001 and at least three orders."""
    lines_df = to_item_lines(read_transactions(spark, data_dir), "product_name")
    rules_df = rules.mine_rules(lines_df, Thresholds(min_support=0.001, min_baskets=3))
    return build_rule_table(rules_df, BRIEF_RULE_COLUMNS, WIDE_SEPARATOR)


def brand_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules between the brands extracted from product names."""
    lines_df = to_item_lines(
        read_transactions(spark, data_dir), extract_leading_brand("product_name")
    )
    return build_rule_table(rules.mine_rules(lines_df), BRIEF_RULE_COLUMNS)


def regional_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules per region in one job, requiring at least ten orders per rule.

    An order spanning several regions is a basket in each, and null is treated as its own region.
    """
    lines_df = to_item_lines(read_transactions(spark, data_dir), keep=["region"])
    rules_df = rules.mine_rules(lines_df, Thresholds(min_baskets=10), by=["region"])
    return build_rule_table(rules_df, ["region", *BRIEF_RULE_COLUMNS])


def multilevel_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules across category, sub-category and product type that no single product explains.

    A product always co-occurs with its own category, so a rule's two items must come from different
    products in the order.
    """
    rules_df = rule_variants.mine_multilevel_rules(read_transactions(spark, data_dir))
    return rules_df.select(*PAIR_RULE_COLUMNS)


def customer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sub-category rules over customer purchase histories, with same-order customer counts."""
    return rule_variants.mine_customer_rules(read_transactions(spark, data_dir)).select(
        "antecedent",
        "consequent",
        col("baskets").alias("n_customers"),
        "same_order_customers",
        "support",
        "confidence",
        "lift",
    )


def return_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the payment modes, regions, segments and sub-categories associated with returns.

    Each deduplicated line is one observation, and lift is relative to the overall return rate.
    """
    rules_df = rule_variants.mine_return_rules(_read_clean_lines(spark, data_dir))
    return rules_df.withColumn("conditions", array_join("conditions", WIDE_SEPARATOR))


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sub-category pairs that co-occur at most half as often as expected under independence.

    Only pairs with an expected count of at least five orders are included.
    """
    return rule_variants.find_substitute_pairs(_read_item_lines(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sub-category purchase sequences shared by at least 5% of customers.

    Each step is on a later day than the previous one, with no maximum gap, and items may repeat.
    """
    return sequences.mine_purchase_sequences(read_transactions(spark, data_dir)).select(
        array_join("steps", " > ").alias("purchase_sequence"),
        size("steps").alias("n_steps"),
        "n_customers",
        "support",
        "confidence",
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mining results over a grid of support and confidence thresholds, for tuning."""
    return rule_review.sweep_thresholds(
        _read_item_lines(spark, data_dir), SWEEP_SUPPORTS, SWEEP_CONFIDENCES
    )


def non_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules with higher confidence than every simpler rule with the same consequents."""
    mined_itemsets = _mine_itemsets(spark, data_dir)
    non_redundant_df = rule_review.prune_redundant_rules(
        rules.generate_association_rules(mined_itemsets), mined_itemsets
    )
    return build_rule_table(
        non_redundant_df,
        [*RULE_SIDE_COLUMNS, "confidence", "best_simpler_confidence", "lift"],
    )


def rule_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each rule's statistical significance, to avoid acting on rules backed by few orders.

    The test is a chi-square test of independence at the 0.1% level.
    """
    significance_df = rule_review.with_significance(
        rules.mine_rules(_read_item_lines(spark, data_dir))
    )
    contingency_columns = (
        "n_both",
        "n_antecedent_only",
        "n_consequent_only",
        "n_neither",
    )
    return build_rule_table(
        significance_df,
        [
            *RULE_SIDE_COLUMNS,
            *contingency_columns,
            "chi_square",
            "odds_ratio",
            "is_significant",
        ],
    )


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules on orders that landed before July 2025, and evaluate them on later orders."""
    transactions_df = read_transactions(spark, data_dir)
    return rules.with_labels(
        rule_usage.evaluate_on_holdout(transactions_df, landed_before(HOLDOUT_START))
    )


def rule_trend_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's metrics per quarter, to distinguish stable patterns from seasonal ones.

    An order belongs to the quarter of its earliest parsable date. Thresholds apply only overall.
    """
    return rules.with_labels(
        rule_usage.trend_by_quarter(read_transactions(spark, data_dir))
    )


def word_split_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify Gold rules that are artifacts of splitting one sub-category name into words."""
    return rules.with_labels(
        rule_usage.find_word_split_artifacts(read_transactions(spark, data_dir))
    )


def bundle_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue of each frequent bundle and of the orders that contain it.

    Lines are deduplicated first. An order counts for every itemset in it, so rows are not additive.
    """
    bundles_df = rule_usage.compute_bundle_revenue(_read_clean_lines(spark, data_dir))
    return bundles_df.withColumn("itemset", format_itemset_label("itemset"))


def cross_sell_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three additional sub-categories per order using association rules.

    A single-consequent rule matches if the order contains all its antecedents. Items are ranked by
    their highest-confidence matching rule.
    """
    return rule_usage.cross_sell(read_transactions(spark, data_dir))


def _read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines(
        read_retail_lines(spark, data_dir), rescan=is_large_feed(spark, data_dir)
    )


def _read_item_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_item_lines(read_transactions(spark, data_dir))


def _mine_itemsets(spark: SparkSession, data_dir: str) -> Itemsets:
    return itemsets.mine_frequent_itemsets(_read_item_lines(spark, data_dir))


def _with_itemset_labels(itemsets_df: DataFrame) -> DataFrame:
    return itemsets_df.withColumns(
        {"n_items": size("itemset"), "itemset": format_itemset_label("itemset")}
    )
