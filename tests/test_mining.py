"""Tests for itemsets, association rules and metrics on small, independently verifiable baskets."""

from collections import Counter
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import col, lit, when

from basketworks.operators.baskets import (
    basket_items,
    one_hot_encode_baskets,
    to_item_lines,
)
from basketworks.operators.itemsets import (
    CountedLines,
    Thresholds,
    mine_frequent_itemsets,
    match_itemsets_to_baskets,
)
from basketworks.operators.rules import (
    generate_association_rules,
    mine_rules,
    summarize_rules,
    build_rule_table,
)
from basketworks.operators.sequences import mine_purchase_sequences
from basketworks.schemas import GOLD_COLUMNS
from basketworks.sources.dataset import read_transactions
from basketworks.sources.literals import create_local_df
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.running import collect_tuples
from tests.support.shop import INFINITY, frame, make_order_line


def make_item_lines_df(spark, baskets):
    """Build a (basket, item) DataFrame from strings in which each letter is an item."""
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items or [None]
    ]
    return create_local_df(spark, rows, "basket int, item string")


def collect_itemset_counts(itemsets_df, itemset_col="itemset"):
    return {
        tuple(sorted(items)): freq
        for items, freq in collect_tuples(itemsets_df, itemset_col, "freq")
    }


def test_rule_metrics_match_expected_values(spark):
    lines_df = make_item_lines_df(spark, ["ABC", "ABC", "AB", "A", "C", "C", "C", ""])
    rules_df = build_rule_table(
        mine_rules(lines_df, Thresholds(min_support=0.25, min_confidence=0.4))
    )
    expected = [
        ("A", "B", 1 / 2, 3 / 8, 3 / 8, 3 / 4, 2.0, 3 / 16, 5 / 2, 1.0),
        ("B", "A", 3 / 8, 1 / 2, 3 / 8, 1.0, 2.0, 3 / 16, INFINITY, 4 / 5),
        ("A", "C", 1 / 2, 5 / 8, 1 / 4, 1 / 2, 4 / 5, -1 / 16, 3 / 4, -1 / 3),
        ("C", "A", 5 / 8, 1 / 2, 1 / 4, 2 / 5, 4 / 5, -1 / 16, 5 / 6, -2 / 5),
        ("B", "C", 3 / 8, 5 / 8, 1 / 4, 2 / 3, 16 / 15, 1 / 64, 9 / 8, 1 / 10),
        ("C", "B", 5 / 8, 3 / 8, 1 / 4, 2 / 5, 16 / 15, 1 / 64, 25 / 24, 1 / 6),
        ("A", "B, C", 1 / 2, 1 / 4, 1 / 4, 1 / 2, 2.0, 1 / 8, 3 / 2, 1.0),
        ("B", "A, C", 3 / 8, 1 / 4, 1 / 4, 2 / 3, 8 / 3, 5 / 32, 9 / 4, 1.0),
        ("C", "A, B", 5 / 8, 3 / 8, 1 / 4, 2 / 5, 16 / 15, 1 / 64, 25 / 24, 1 / 6),
        ("A, B", "C", 3 / 8, 5 / 8, 1 / 4, 2 / 3, 16 / 15, 1 / 64, 9 / 8, 1 / 10),
        ("A, C", "B", 1 / 4, 3 / 8, 1 / 4, 1.0, 8 / 3, 5 / 32, INFINITY, 5 / 6),
        ("B, C", "A", 1 / 4, 1 / 2, 1 / 4, 1.0, 2.0, 1 / 8, INFINITY, 2 / 3),
    ]
    assert_same_rows(collect_tuples(rules_df), expected)


def test_split_words_generates_rules_within_a_single_item_name(spark):
    sub_category = when(col("id") < 1_448, "Office Supplies").otherwise("Furniture")
    orders_df = spark.range(9_994).select(
        col("id").alias("order_id"), sub_category.alias("sub_category")
    )
    word_rules_df = build_rule_table(
        mine_rules(to_item_lines(orders_df, split_words=True))
    )
    name_rules_df = build_rule_table(mine_rules(to_item_lines(orders_df)))

    support = 1_448 / 9_994
    metrics = (
        support,
        support,
        support,
        1.0,
        1 / support,
        support - support**2,
        INFINITY,
        1.0,
    )
    expected = [("Office", "Supplies", *metrics), ("Supplies", "Office", *metrics)]
    assert_same_rows(collect_tuples(word_rules_df), expected)
    assert collect_tuples(summarize_rules(word_rules_df)) == [(2, 6.9019)]
    assert tuple(name_rules_df.columns) == GOLD_COLUMNS and collect_tuples(
        summarize_rules(name_rules_df)
    ) == [(0, 0.0)]


def test_min_support_is_inclusive(spark):
    lines_df = make_item_lines_df(spark, ["AB"] * 7 + ["CCC"] * 6 + [""] * 87)
    itemsets = mine_frequent_itemsets(lines_df, Thresholds(min_support=0.07))
    assert collect_itemset_counts(itemsets.frame) == {
        ("A",): 7,
        ("B",): 7,
        ("A", "B"): 7,
    }


def test_zhangs_metric_is_zero_for_item_in_every_basket(spark):
    rules_df = build_rule_table(mine_rules(make_item_lines_df(spark, ["AB", "A"])))
    assert collect_tuples(rules_df, "lift", "zhangs_metric") == [(1.0, 0.0)] * 2


@given(
    st.lists(st.text("ABCDEF", max_size=9), min_size=8), st.sampled_from([0.1, 0.25])
)
def test_itemsets_and_rules_match_brute_force(spark, baskets, min_support):
    lines_df = make_item_lines_df(spark, baskets)
    itemsets = mine_frequent_itemsets(lines_df, Thresholds(min_support))
    rules = collect_tuples(
        generate_association_rules(itemsets, 0.5), "antecedents", "consequents"
    )
    matches = collect_tuples(
        match_itemsets_to_baskets(basket_items(lines_df), itemsets), "itemset"
    )

    expected = brute_force.find_frequent_itemsets(map(set, baskets), min_support)
    assert collect_itemset_counts(itemsets.frame) == expected
    assert Counter(tuple(items) for (items,) in matches) == expected
    assert {
        tuple(map(tuple, rule)) for rule in rules
    } == brute_force.find_association_rules(expected, 0.5)


def test_itemsets_match_fp_growth(spark, larger_dir):
    lines_df = to_item_lines(read_transactions(spark, larger_dir), split_words=True)
    expected_df = FPGrowth(minSupport=0.005).fit(basket_items(lines_df)).freqItemsets
    assert collect_itemset_counts(
        mine_frequent_itemsets(lines_df).frame
    ) == collect_itemset_counts(expected_df, "items")


@pytest.mark.parametrize(("max_size", "n_sets"), [(1, 5), (3, 25), (None, 31)])
def test_max_size_limits_itemset_size(spark, max_size, n_sets):
    itemsets = mine_frequent_itemsets(
        make_item_lines_df(spark, ["ABCDE"]), Thresholds(max_size=max_size)
    )
    assert itemsets.frame.count() == n_sets


def test_min_support_is_applied_per_group(spark):
    small_df = make_item_lines_df(spark, ["AB", "C"]).withColumn(
        "shop", lit(None).cast("string")
    )
    large_df = make_item_lines_df(spark, ["AB"] * 2 + ["C"] * 8).withColumn(
        "shop", lit("large")
    )
    rules_df = mine_rules(
        small_df.union(large_df), Thresholds(min_support=0.5), by=["shop"]
    )
    assert collect_tuples(rules_df, "shop", "n_baskets") == [(None, 2)] * 2


@pytest.mark.parametrize(
    "wrong", [{"min_support": 0}, {"min_confidence": 1.5}, {"max_size": 0}]
)
def test_invalid_thresholds_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Thresholds(**wrong)


def test_one_hot_encoding_spans_multiple_column_groups(spark):
    matrix = one_hot_encode_baskets(
        make_item_lines_df(spark, ["ABE", "CD", "E"]), group_size=2
    )
    assert sorted(collect_tuples(matrix.as_digits(), "presence")) == [
        ("00001",),
        ("00110",),
        ("11001",),
    ]
    assert sorted(collect_tuples(matrix.legend))[-2:] == [
        (1, "item_1", "D"),
        (2, "item_0", "E"),
    ]


def test_multi_step_rule_generation_matches_brute_force(spark):
    baskets = ["ABCDEFGHIJ", "ABCDEFGHIJ", "ABCDEFG", "AJ", "EFGHIJ", "BI"]
    rules_df = mine_rules(
        make_item_lines_df(spark, baskets), Thresholds(0.3, min_confidence=0.9)
    )
    actual = [
        tuple(map(tuple, rule))
        for rule in collect_tuples(rules_df, "antecedents", "consequents")
    ]
    expected = brute_force.find_association_rules(
        brute_force.find_frequent_itemsets(list(map(set, baskets)), 0.3), 0.9
    )
    assert sorted(actual) == sorted(expected)


def test_overestimated_basket_count_does_not_drop_items(spark):
    counted_lines = replace(
        CountedLines.of(make_item_lines_df(spark, ["AB", "A"])), fewest_baskets=4
    )
    baskets = counted_lines.baskets(Thresholds(min_support=0.5))
    assert sorted(collect_tuples(baskets.frame, "items")) == [(["A"],), (["A", "B"],)]


def test_sequences_require_distinct_dates_and_allow_repeated_items(spark):
    purchases = [("Tea", "2025-01-01"), ("Pens", "01/01/2025"), ("Tea", "2025-03-01")]
    lines_df = frame(
        spark,
        [make_order_line(sub_category=item, order_date=day) for item, day in purchases],
    )
    sequences_df = mine_purchase_sequences(lines_df, Thresholds(min_support=1.0))
    assert sorted(collect_tuples(sequences_df, "steps")) == [
        (["Pens", "Tea"],),
        (["Tea", "Tea"],),
    ]
