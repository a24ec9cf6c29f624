"""Generate association rules from frequent itemsets.

Operators exchange rules as *counted rules*: sorted arrays for each side (``antecedents``,
``consequents`` and their union, ``itemset``) plus the counts ``baskets``,
``antecedent_baskets``, ``consequent_baskets`` and ``n_baskets``. Labels and metrics are added
last, because items may contain the label separator and counts can be compared exactly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bround,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
)

from basketworks.functions.items import ITEM_SEPARATOR, format_itemset_label
from basketworks.functions.measures import compute_rule_metrics
from basketworks.operators.itemsets import Itemsets, Thresholds, mine_frequent_itemsets
from basketworks.operators.joins import join_on
from basketworks.schemas import GOLD_COLUMNS, RULE_SIDE_COLUMNS

# Number of items processed in each step of subset enumeration.
ITEMS_PER_STEP = 8

# Compact column sets for rules with sides of any size and for single-item pair rules.
BRIEF_RULE_COLUMNS = (*RULE_SIDE_COLUMNS, "baskets", "support", "confidence", "lift")
PAIR_RULE_COLUMNS = (
    "antecedent",
    "consequent",
    "baskets",
    "support",
    "confidence",
    "lift",
)


def mine_rules(
    lines: DataFrame, thresholds: Thresholds = Thresholds(), by: Sequence[str] = ()
) -> DataFrame:
    """Mine counted rules from item lines, separately for each ``by`` group."""
    return generate_association_rules(
        mine_frequent_itemsets(lines, thresholds, by), thresholds.min_confidence
    )


def generate_association_rules(
    itemsets: Itemsets, min_confidence: float = Thresholds.min_confidence
) -> DataFrame:
    """Split frequent itemsets into all rules with non-empty sides that meet ``min_confidence``.

    Items move from the antecedent to the consequent in batches. Moving an item never increases
    confidence, so candidates below the threshold are pruned after each batch.
    """
    candidates = itemsets.frame.withColumnRenamed("freq", "baskets")
    candidates = candidates.withColumn("antecedents", col("itemset"))
    for offset in range(0, max(itemsets.largest, 1), ITEMS_PER_STEP):
        subsets = expand_subsets(
            candidates.drop("antecedent_baskets"), "antecedents", "itemset", offset
        )
        subset_counts = with_itemset_count(
            subsets, itemsets, "antecedents", "antecedent_baskets"
        )
        candidates = subset_counts.where(
            col("baskets") / col("antecedent_baskets") >= min_confidence
        )
    rules = candidates.withColumn("consequents", array_except("itemset", "antecedents"))
    return with_itemset_count(rules, itemsets, "consequents", "consequent_baskets")


def with_itemset_count(
    df: DataFrame, itemsets: Itemsets, itemset_col: str, count_col: str
) -> DataFrame:
    """Add the support count of ``itemset_col`` as ``count_col``, dropping unmatched rows."""
    return join_on(
        df, itemsets.counts(itemset_col, count_col), [*itemsets.by, itemset_col]
    )


def expand_subsets(
    df: DataFrame, subset_col: str, itemset_col: str, offset: int
) -> DataFrame:
    """Emit one row for each way to remove zero or more of a batch's items from ``subset_col``.

    The batch is up to ``ITEMS_PER_STEP`` items of ``itemset_col``, starting at ``offset``.
    """
    batch_sql = f"slice({itemset_col}, {offset + 1}, {ITEMS_PER_STEP})"
    masks = F.expr(f"explode(sequence(0, shiftleft(1, size({batch_sql})) - 1))")
    remaining_items = F.expr(
        f"array_except({subset_col}, filter({batch_sql}, (item, at) -> getbit(_mask, at) = 1))"
    )
    return (
        df.withColumn("_mask", masks)
        .withColumn(subset_col, remaining_items)
        .drop("_mask")
    )


def with_measures(rules: DataFrame) -> DataFrame:
    """Add the eight rule metrics to counted rules."""
    return rules.withColumns(compute_rule_metrics())


def with_labels(rules: DataFrame, separator: str = ITEM_SEPARATOR) -> DataFrame:
    """Format the antecedents and consequents as string labels."""
    return rules.withColumns(
        {side: format_itemset_label(side, separator) for side in RULE_SIDE_COLUMNS}
    )


def build_rule_table(
    rules: DataFrame,
    columns: Sequence[str] = GOLD_COLUMNS,
    separator: str = ITEM_SEPARATOR,
) -> DataFrame:
    """Flatten counted rules into a table (Gold columns by default), typed even when empty."""
    return with_labels(with_measures(rules), separator).select(*columns)


def generate_pair_rules(
    pair_counts: DataFrame, item_counts: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Generate rules with a single ``antecedent`` and ``consequent``, including their metrics.

    ``pair_counts`` has one row per pair with item_a, item_b and baskets; ``item_counts`` has item,
    freq and n_baskets. Extra columns in ``pair_counts`` are passed through.
    """

    def make_rule_struct(antecedent_col: str, consequent_col: str) -> Column:
        return struct(
            col(antecedent_col).alias("antecedent"),
            col(consequent_col).alias("consequent"),
        )

    def get_side_counts(side: str) -> DataFrame:
        return item_counts.withColumnsRenamed({"item": side, "freq": f"{side}_baskets"})

    both_directions = inline(
        array(
            make_rule_struct("item_a", "item_b"), make_rule_struct("item_b", "item_a")
        )
    )
    rules = with_measures(
        pair_counts.select("*", both_directions)
        .drop("item_a", "item_b")
        .join(get_side_counts("antecedent"), "antecedent")
        .join(get_side_counts("consequent").drop("n_baskets"), "consequent")
    )
    meets_min_confidence = col("confidence") >= thresholds.min_confidence
    return rules.where(thresholds.is_frequent("baskets") & meets_min_confidence)


def summary_metrics() -> dict[str, Column]:
    """Return aggregate expressions for the rule count and maximum lift, both 0 for empty input."""
    return {
        "total_rules_discovered": count("*"),
        "max_lift_metric": bround(coalesce(F.max("lift"), lit(0.0)), 4),
    }


def summarize_rules(rules: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``summary_metrics`` over rules with metrics, either per ``by`` group or overall."""
    return rules.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in summary_metrics().items())
    )
