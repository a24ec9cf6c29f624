"""Apply mined patterns to orders for validation, trends, revenue and recommendations.

Each operator shuffles the lines into baskets once, computing any extra basket attributes in the
same pass. It mines those baskets, then finds the itemsets each one contains with
``match_itemsets_to_baskets``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    arrays_overlap,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    exists,
    explode,
    flatten,
    inline,
    lag,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from basketworks.functions.items import split_into_items
from basketworks.functions.measures import compute_rule_metrics
from basketworks.functions.numbers import finite_or_null, total
from basketworks.functions.parsing import parse_order_date
from basketworks.operators.baskets import to_item_lines
from basketworks.operators.itemsets import (
    Baskets,
    CountedLines,
    Itemsets,
    Thresholds,
    build_candidate_baskets,
    find_candidate_items,
    match_itemsets_to_baskets,
    mine_baskets,
    collect_sorted_items,
)
from basketworks.operators.joins import join_on
from basketworks.operators.ordering import top_per_group
from basketworks.operators.rules import generate_association_rules
from basketworks.schemas import RULE_SIDE_COLUMNS
from basketworks.sources.scratch import checkpoint, measure


def evaluate_on_holdout(
    orders: DataFrame, train_condition: Column, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules from orders with a line matching ``train_condition`` and evaluate on the rest."""
    lines = to_item_lines(orders, keep=[train_condition.alias("is_early")])
    is_training = bool_or("is_early").eqNullSafe(True).alias("is_training")
    baskets = build_candidate_baskets(
        lines, thresholds, facts=[is_training], counted=col("is_early")
    )
    baskets = baskets.merged("is_training")
    itemsets = mine_baskets(baskets.where(col("is_training")), thresholds)
    holdout_baskets = baskets.frame.where(~col("is_training"))
    metrics = compute_rule_metrics()
    rules = generate_association_rules(itemsets, thresholds.min_confidence).select(
        *RULE_SIDE_COLUMNS,
        "itemset",
        metrics["confidence"].alias("train_confidence"),
        metrics["lift"].alias("train_lift"),
        holdout_baskets.agg(total("weight")).scalar().alias("n_baskets"),
    )
    return _recount_rules(rules, holdout_baskets, itemsets).select(
        *RULE_SIDE_COLUMNS,
        "train_confidence",
        "train_lift",
        col("antecedent_baskets").alias("test_antecedent_baskets"),
        col("baskets").alias("test_baskets"),
        metrics["confidence"].alias("test_confidence"),
        metrics["lift"].alias("test_lift"),
    )


def trend_by_quarter(
    orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine rules from all orders and compute quarterly metrics by each order's earliest date."""
    lines = to_item_lines(
        orders, keep=[parse_order_date(col("order_date")).alias("day")]
    )
    quarter = trunc(F.min("day"), "quarter").alias("quarter_start")
    baskets = CountedLines.of(lines).baskets(thresholds, facts=[quarter])
    itemsets = mine_baskets(baskets, thresholds)
    dated_baskets = baskets.frame.where(col("quarter_start").isNotNull())
    # The list has one entry per quarter, so it stays small regardless of order volume.
    quarters = (
        dated_baskets.groupBy("quarter_start")
        .agg(F.sum("weight").alias("n_baskets"))
        .agg(collect_list(struct("quarter_start", "n_baskets")))
    )
    rules = (
        generate_association_rules(itemsets, thresholds.min_confidence)
        .withColumn("quarters", quarters.scalar())
        .select(*RULE_SIDE_COLUMNS, "itemset", inline("quarters"))
    )
    metrics = compute_rule_metrics()
    quarterly_metrics = _recount_rules(
        rules, dated_baskets, itemsets, ["quarter_start"]
    ).select(
        *RULE_SIDE_COLUMNS,
        "quarter_start",
        "baskets",
        *(metrics[name].alias(name) for name in ("support", "confidence", "lift")),
    )
    rule_window = Window.partitionBy(*RULE_SIDE_COLUMNS).orderBy("quarter_start")
    return quarterly_metrics.withColumn("previous_lift", lag("lift").over(rule_window))


def compute_bundle_revenue(
    orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Sum item sales and whole-order sales for each frequent itemset of two or more items."""
    lines = checkpoint(
        to_item_lines(orders, keep=["sales"])
        .groupBy("basket", "item")
        .agg(total(finite_or_null("sales")).alias("sales"))
    )
    item_sales_entry = when(col("item").isNotNull(), struct("item", "sales"))
    sales_aggs = [
        map_from_entries(collect_list(item_sales_entry)).alias("item_sales"),
        F.sum("sales").alias("basket_sales"),
    ]
    baskets = CountedLines.of(lines).baskets(thresholds, facts=sales_aggs, merge=False)
    bundle_items = (
        match_itemsets_to_baskets(
            baskets.frame, mine_baskets(baskets.merged(), thresholds)
        )
        .where(size("itemset") > 1)
        .select("*", posexplode("itemset").alias("place", "item"))
    )
    is_first_item = col("place") == 0
    return bundle_items.groupBy("itemset").agg(
        count_if(is_first_item).alias("baskets"),
        F.sum(col("item_sales")[col("item")]).alias("bundle_sales"),
        F.sum(when(is_first_item, col("basket_sales"))).alias("order_sales"),
    )


def find_word_split_artifacts(
    orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """For each word-level rule, count baskets where one sub-category name overlaps both sides.

    A rule supported only by such baskets is a tokenization artifact, e.g. Hair -> Care.
    """
    words, n_baskets = find_candidate_items(
        to_item_lines(orders, split_words=True), thresholds
    )
    phrases = measure(
        orders.select("sub_category")
        .distinct()
        .withColumn("item", explode(split_into_items("sub_category")))
        .join(words.lookup, "item")
        .groupBy("sub_category")
        .agg(collect_sorted_items().alias("phrase"))
    )
    order_phrases = (
        orders.join(phrases.lookup, "sub_category")
        .groupBy("order_id")
        .agg(sort_array(collect_set("phrase")).alias("phrases"))
        .select(
            sort_array(array_distinct(flatten("phrases"))).alias("items"),
            F.filter("phrases", lambda phrase: size(phrase) > 1).alias("phrases"),
            lit(n_baskets).cast("long").alias("n_baskets"),
            lit(1).alias("weight"),
        )
    )
    baskets = Baskets(order_phrases, (), n_baskets).merged("phrases")
    itemsets = mine_baskets(baskets, thresholds)
    # Only words in the itemset matter, so dropping the rest leaves few groups per itemset.
    itemset_phrases = F.filter(
        transform("phrases", lambda phrase: array_intersect(phrase, "itemset")),
        lambda phrase: size(phrase) > 1,
    )
    phrase_counts = (
        match_itemsets_to_baskets(baskets.frame.where(size("phrases") > 0), itemsets)
        .where(size("itemset") > 1)
        .groupBy("itemset", itemset_phrases.alias("phrases"))
        .agg(F.sum("weight").alias("weight"))
    )

    def overlaps_both_sides(phrase: Column) -> Column:
        return arrays_overlap(phrase, "antecedents") & arrays_overlap(
            phrase, "consequents"
        )

    has_overlapping_phrase = exists("phrases", overlaps_both_sides)
    return (
        generate_association_rules(itemsets, thresholds.min_confidence)
        .join(phrase_counts, "itemset", "left")
        .groupBy(*RULE_SIDE_COLUMNS, "baskets")
        .agg(
            total(when(has_overlapping_phrase, col("weight"))).alias(
                "straddling_baskets"
            )
        )
        .withColumn("is_artifact", col("straddling_baskets") == col("baskets"))
    )


def cross_sell(
    orders: DataFrame, k: int = 3, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Recommend the top ``k`` items not already in each order, ranked by rule confidence.

    Recommendations are computed once per distinct basket and then joined back to the orders.
    """
    baskets = CountedLines.of(to_item_lines(orders)).baskets(thresholds, merge=False)
    distinct_baskets = baskets.merged()
    itemsets = mine_baskets(distinct_baskets, thresholds)
    rules = measure(
        generate_association_rules(itemsets, thresholds.min_confidence)
        .where(size("consequents") == 1)
        .select(
            col("antecedents").alias("itemset"),
            col("consequents")[0].alias("suggestion"),
            compute_rule_metrics()["confidence"].alias("confidence"),
        )
    )
    recommendations = (
        match_itemsets_to_baskets(distinct_baskets.frame, itemsets)
        .join(rules.lookup, "itemset")
        .where(~array_contains("items", col("suggestion")))
        .groupBy("items", "suggestion")
        .agg(F.max("confidence").alias("confidence"), count("*").alias("n_rules"))
    )
    top_k = top_per_group(
        recommendations, ["items"], [desc("confidence"), "suggestion"], k, "rank"
    )
    return baskets.frame.join(measure(top_k).lookup, "items").select(
        col("basket").alias("order_id"),
        col("rank").alias("suggestion_rank"),
        col("suggestion").alias("sub_category"),
        "confidence",
        "n_rules",
    )


def _recount_rules(
    rules: DataFrame, baskets: DataFrame, itemsets: Itemsets, by: Sequence[str] = ()
) -> DataFrame:
    """Recompute each rule's support counts on the given weighted baskets, defaulting to 0."""
    counts = measure(
        match_itemsets_to_baskets(baskets, itemsets)
        .groupBy(*by, "itemset")
        .agg(F.sum("weight").alias("freq"))
    )
    count_cols = {
        "itemset": "baskets",
        "antecedents": "antecedent_baskets",
        "consequents": "consequent_baskets",
    }
    for itemset_col, count_col in count_cols.items():
        renamed_counts = counts.lookup.withColumnsRenamed(
            {"itemset": itemset_col, "freq": count_col}
        )
        rules = join_on(rules, renamed_counts, [*by, itemset_col], "left")
    return rules.fillna(0, list(count_cols.values()))
