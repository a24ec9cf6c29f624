"""Rule mining variants with baskets or items other than orders and their sub-categories."""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    get,
    grouping_id,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from basketworks.functions.casing import capitalize
from basketworks.functions.items import to_single_item
from basketworks.functions.names import get_token_at
from basketworks.operators.baskets import basket_items, to_item_lines
from basketworks.operators.cleaning import is_returned
from basketworks.operators.itemsets import (
    CountedLines,
    Itemsets,
    Thresholds,
    find_candidate_items,
    mine_frequent_itemsets,
    match_itemsets_to_baskets,
)
from basketworks.operators.joins import join_on
from basketworks.operators.pairs import explode_pairs
from basketworks.operators.rules import generate_pair_rules
from basketworks.sources.scratch import (
    Measured,
    checkpoint,
    measure,
    compute_num_partitions,
)

RETURN_CONDITIONS = ("payment_mode", "region", "segment", "sub_category")

# Each line explodes into several items, so size basket partitions by row count, not bytes.
_LINES_PER_TASK = 200_000
# Baskets with more lines than this are pre-aggregated before repartitioning by basket.
_LARGE_BASKET_THRESHOLD = 1_000


def mine_customer_rules(
    orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine pair rules, treating each customer's full purchase history as one basket.

    ``same_order_customers`` counts the customers who bought both items in a single order.
    """
    customer_orders = orders.where(col("customer_id").isNotNull())
    lines = to_item_lines(customer_orders, basket="customer_id", keep=["order_id"])
    itemsets = mine_frequent_itemsets(lines, replace(thresholds, max_size=2))
    order_lines = lines.where(col("order_id").isNotNull()).join(itemsets.items, "item")
    same_order_counts = (
        match_itemsets_to_baskets(basket_items(order_lines, ["order_id"]), itemsets)
        .where(size("itemset") == 2)
        .groupBy("itemset")
        .agg(count_distinct("basket").alias("same_order_customers"))
    )
    first_item = get("itemset", 0)
    second_item = get("itemset", 1)
    pair_counts = (
        itemsets.frame.where(size("itemset") == 2)
        .join(same_order_counts, "itemset", "left")
        .select(
            first_item.alias("item_a"),
            second_item.alias("item_b"),
            col("freq").alias("baskets"),
            zeroifnull("same_order_customers").alias("same_order_customers"),
        )
    )
    item_counts = itemsets.table.lookup.where(size("itemset") == 1)
    return generate_pair_rules(
        pair_counts,
        item_counts.select(first_item.alias("item"), "freq", "n_baskets"),
        thresholds,
    )


def mine_multilevel_rules(
    orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine pair rules across categories, sub-categories and product types.

    Two items co-occur only if they come from different products. A pair is therefore excluded
    from a basket exactly when both items come solely from the same product.
    """
    levels = {
        "category": to_single_item("category"),
        "sub_category": to_single_item("sub_category"),
        "type": capitalize(get_token_at("product_name", 1)),
    }
    lines = orders.select(
        col("order_id").alias("basket"),
        xxhash64("product_name").alias("product"),
        array(
            *(_format_condition(name, value) for name, value in levels.items())
        ).alias("items"),
    )
    candidates, n_baskets = find_candidate_items(_explode_items(lines), thresholds)
    sole_product = when(F.min("product") == F.max("product"), F.min("product"))
    baskets = checkpoint(
        _explode_items(_repartition_by_basket(lines, candidates))
        .join(candidates.lookup, "item", "left_semi")
        .groupBy("basket", "item")
        .agg(sole_product.alias("sole_product"))
        .groupBy("basket")
        .agg(sort_array(collect_list(struct("item", "sole_product"))).alias("members"))
        .drop("basket"),
        spread=True,
    )
    item_counts = (
        baskets.select(explode("members.item").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("freq"), lit(n_baskets).alias("n_baskets"))
    )
    pair_counts = (
        explode_pairs(baskets, "members", "a", "b")
        .where(~(col("a.sole_product") == col("b.sole_product")).eqNullSafe(True))
        .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
        .agg(count("*").alias("baskets"))
    )
    return generate_pair_rules(pair_counts, item_counts, thresholds)


def mine_return_rules(
    lines: DataFrame,
    columns: Sequence[str] = RETURN_CONDITIONS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Find combinations of ``column=value`` conditions whose order lines have a high return rate.

    Each line has one value per column, so a cube over the columns yields every combination.
    """
    line_counts = measure(
        lines.groupBy(
            *(
                _format_condition(name, to_single_item(name)).alias(name)
                for name in columns
            )
        ).agg(
            count("*").alias("n_lines"), count_if(is_returned()).alias("returned_lines")
        ),
        all_lines=F.sum("n_lines"),
        all_returned=F.sum("returned_lines"),
    )
    cube = line_counts.frame.cube(*columns).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("returned_lines").alias("returned_lines"),
        (len(columns) - bit_count(grouping_id())).alias("n_grouped"),
    )
    confidence = try_divide("returned_lines", "n_lines")
    return (
        cube.withColumns(
            {
                name: lit(value).cast("long")
                for name, value in line_counts.metrics.items()
            }
        )
        .withColumn("conditions", array_compact(array(*columns)))
        .where((col("n_grouped") > 0) & (size("conditions") == col("n_grouped")))
        .where(thresholds.is_frequent("n_lines", "all_lines"))
        .where(confidence >= thresholds.min_confidence)
        .select(
            "conditions",
            "n_lines",
            "returned_lines",
            confidence.alias("confidence"),
            try_divide(confidence, try_divide("all_returned", "all_lines")).alias(
                "lift"
            ),
        )
    )


def find_substitute_pairs(
    lines: DataFrame,
    thresholds: Thresholds = Thresholds(),
    max_lift: float = 0.5,
    min_expected: float = 5,
) -> DataFrame:
    """Find pairs of frequent items that co-occur far less often than expected by chance.

    Pairs that never co-occur cannot be derived from the baskets, so candidates are generated
    from the list of frequent items. The support threshold bounds the size of that list.
    """
    baskets = CountedLines.of(lines).baskets(thresholds)
    frequent_items = (
        baskets.frame.select(explode("items").alias("item"), "n_baskets", "weight")
        .groupBy("item", "n_baskets")
        .agg(F.sum("weight").alias("freq"))
        .where(thresholds.is_frequent())
        .agg(sort_array(collect_list(struct("item", "freq"))).alias("singles"))
    )
    expected_baskets = try_divide(
        col("a.freq").cast("double") * col("b.freq"), lit(baskets.total)
    )
    expected_counts = explode_pairs(frequent_items, "singles", "a", "b").select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        expected_baskets.alias("expected_baskets"),
    )
    observed_counts = (
        explode_pairs(baskets.frame, "items", "item_a", "item_b")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("baskets"))
    )
    return (
        expected_counts.where(col("expected_baskets") >= min_expected)
        .join(observed_counts, ["item_a", "item_b"], "left")
        .select(
            "item_a",
            "item_b",
            zeroifnull("baskets").alias("baskets"),
            "expected_baskets",
        )
        .where(col("baskets") <= max_lift * col("expected_baskets"))
        .withColumn("lift", col("baskets") / col("expected_baskets"))
    )


def compute_sample_size(
    min_support: float, tolerance: float, failure_prob: float
) -> int:
    """Return the basket count needed to estimate support near ``min_support`` within ``tolerance``.

    By Bernstein's inequality, the error for a given itemset exceeds ``tolerance`` with
    probability below ``failure_prob``.
    """
    variance = min_support + tolerance
    return math.ceil(
        2 * (variance + tolerance / 3) * math.log(2 / failure_prob) / tolerance**2
    )


def mine_sampled_itemsets(
    lines: DataFrame,
    thresholds: Thresholds = Thresholds(),
    tolerance: float = 0.002,
    failure_prob: float = 1e-9,
    seed: int = 0,
) -> Itemsets:
    """Mine frequent itemsets from a uniform sample of baskets; ``n_baskets`` is the sample size.

    Sampling by a hash of the basket id keeps baskets whole without a shuffle and is deterministic
    across task retries. Small inputs are mined in full.
    """
    n_baskets = lines.agg(approx_count_distinct("basket", 0.02)).first()[0]
    fraction = compute_sample_size(
        thresholds.min_support, tolerance, failure_prob
    ) / max(0.9 * n_baskets, 1)
    normalized_hash = xxhash64("basket", lit(seed)) / 2.0**64 + 0.5
    sample = (
        lines
        if fraction >= 1
        else checkpoint(lines.where(normalized_hash < fraction).hint("rebalance"))
    )
    return mine_frequent_itemsets(sample, thresholds)


def _explode_items(lines: DataFrame) -> DataFrame:
    """Explode ``items`` to one row per item. A plain ``explode`` would evaluate the array twice."""
    return lines.select("basket", "product", explode_outer("items").alias("item"))


def _repartition_by_basket(lines: DataFrame, candidates: Measured) -> DataFrame:
    """Repartition lines by basket into partitions of bounded size.

    To limit skew, large baskets keep only the min and max product hash per candidate item. That
    is enough to tell whether the item comes from a single product, and from which one.
    """
    large_baskets = measure(
        lines.groupBy("basket").count().where(col("count") > _LARGE_BASKET_THRESHOLD)
    )
    preaggregated_lines = (
        _explode_items(join_on(lines, large_baskets.lookup, ["basket"], "left_semi"))
        .join(candidates.lookup, "item", "left_semi")
        .groupBy("basket", "item")
        .agg(array(F.min("product"), F.max("product")).alias("ends"))
        .select(
            "basket", explode("ends").alias("product"), array("item").alias("items")
        )
    )
    small_basket_lines = join_on(lines, large_baskets.lookup, ["basket"], "left_anti")
    num_partitions = compute_num_partitions(
        lines.sparkSession, lines.count(), _LINES_PER_TASK
    )
    return small_basket_lines.unionByName(preaggregated_lines).repartition(
        num_partitions, "basket"
    )


def _format_condition(name: str, value: Column) -> Column:
    """Format a condition as ``name=value``, or return null if the value is null."""
    return concat(lit(f"{name}="), value)
