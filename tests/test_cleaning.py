"""Tests for deduplication, default values, column name cleanup and data quality reports."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from basketworks.operators import cleaning, quality
from tests.support.running import collect_tuples
from tests.support.shop import NAN, START_TIME, frame, make_order_line


@pytest.mark.parametrize("partitions", [1, 3])
def test_dedupe_keeps_smallest_row_with_nan_and_null_last(spark, partitions):
    versions = [(None, 1), (NAN, 2), (5.0, 4), (5.0, 3), (7.0, 0)]
    lines = [
        make_order_line("OD-1", list_price=price, quantity=quantity)
        for price, quantity in versions
    ]
    lines += [
        make_order_line("OD-2", list_price=price, quantity=quantity)
        for price, quantity in versions[:2]
    ]
    deduped_df = cleaning.dedupe_by_key(frame(spark, lines).repartition(partitions))
    assert sorted(collect_tuples(deduped_df, "order_id", "quantity")) == [
        ("OD-1", 3),
        ("OD-2", 2),
    ]


def test_dedupe_key_comparison_is_exact_and_null_safe(spark):
    names = [None, "", "Mug", "mug", "Mug ", "Café", "Café"]
    lines_df = frame(
        spark,
        [make_order_line(order_id, name) for order_id in (None, "") for name in names]
        * 2,
    )
    assert cleaning.dedupe_by_key(lines_df).count() == 2 * len(names)


def test_dedupe_can_keep_latest_record(spark):
    lines_df = frame(
        spark,
        [
            make_order_line(quantity=1),
            make_order_line(quantity=9, landed_at=START_TIME + timedelta(1)),
        ],
    )
    assert collect_tuples(
        cleaning.dedupe_by_key(lines_df, newest=["landed_at"]), "quantity"
    ) == [(9,)]


def test_defaults_fill_only_nulls_and_do_not_affect_deduplication(spark):
    payment_modes = [("A", None), ("A", "Wallet"), ("B", None), ("C", "")]
    lines = [
        make_order_line(order_id, payment_mode=mode, returned_status=None)
        for order_id, mode in payment_modes
    ]
    cleaned_df = cleaning.clean_lines(frame(spark, lines)).orderBy("order_id")
    expected = [("Wallet", "No"), ("Unknown", "No"), ("", "No")]
    assert collect_tuples(cleaned_df, "payment_mode", "returned_status") == expected
    assert cleaning.clean_lines(cleaned_df).exceptAll(cleaned_df).isEmpty()


def test_noise_columns_are_dropped_by_exact_name(spark):
    df = spark.sql("SELECT 1 AS unnamed, 2 AS Unnamed, 3 AS noise_field, 4 AS `a.b`")
    assert cleaning.drop_noise_columns(df).first().asDict() == {"Unnamed": 2, "a.b": 4}


def test_sanitize_column_names_replaces_spaces_and_rejects_collisions(spark):
    df = spark.sql("SELECT 1 AS `antecedent support`, 2 AS lift")
    assert cleaning.sanitize_column_names(df).columns == ["antecedent_support", "lift"]
    with pytest.raises(ValueError, match="order_id"):
        cleaning.sanitize_column_names(df.toDF("Order ID", "order_id"))


def test_counts_custom_check_failures(spark):
    lines_df = frame(
        spark,
        [make_order_line(list_price=price) for price in (9999.0, 10.0, None, 1.0)],
    )
    counts_df = quality.count_check_failures(
        lines_df, {"placeholder_price": col("list_price") == 9999}
    )
    assert collect_tuples(counts_df) == [("placeholder_price", 1, 0.25)]


def test_order_consistency_check_ignores_case_date_format_and_nulls(spark):
    equivalent_line = make_order_line(
        "A", region="NORTH", order_date="06/01/2025", customer_id=None
    )
    lines_df = frame(
        spark,
        [
            make_order_line("A"),
            equivalent_line,
            make_order_line("B"),
            make_order_line("B", customer_id="CU-2"),
        ],
    )
    assert collect_tuples(quality.find_inconsistent_orders(lines_df)) == [
        ("B", 2, 2, 1, 1)
    ]
