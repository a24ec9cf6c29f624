"""Tests for number, date and object key parsing, timestamp conversions and percentages."""

from datetime import date, datetime, timedelta
from fractions import Fraction
from urllib.parse import unquote_plus

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from basketworks.functions import parsing
from basketworks.functions.numbers import percentage
from basketworks.functions.times import (
    to_epoch_micros,
    timestamp_to_ntz,
    ntz_to_timestamp,
)
from basketworks.session import overridden
from tests.support.running import collect_tuples, evaluate_expression

# Synthetic fragments of URL-encoded object keys, both valid and malformed.
ENCODED_KEY_FRAGMENTS = (
    "a é + % %2 %2B %25 %zz %C3 %A9 %e2%82 %AC %FF %ED%A0%80 %F0%9F%98%80".split()
)


def assert_parses(spark, parser, cases):
    assert evaluate_expression(spark, parser(col("value")), list(cases)) == list(
        cases.values()
    )


def test_parse_decimal(spark):
    valid_cases = {"12": 12.0, "-1.5": -1.5, "+.5": 0.5, "3.": 3.0, "1e3": 1000.0}
    invalid_inputs = [
        "",
        "1,299.00",
        "10%",
        "NaN",
        "Infinity",
        "1d",
        " 1",
        "1\n",
        "0x1p3",
        None,
    ]
    assert_parses(
        spark, parsing.parse_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_integer(spark):
    valid_cases = {"+7": 7, "007": 7, "-2147483648": -(2**31)}
    invalid_inputs = ["2.0", "2147483648", "1e1", "٣", ""]
    assert_parses(
        spark, parsing.parse_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_order_date(spark):
    valid_cases = dict.fromkeys(["2024-02-29", "29/02/2024"], date(2024, 2, 29))
    invalid_inputs = [
        "2025-02-29",
        "02/29/2024",
        "2025-1-6",
        "2025-01-06 ",
        "0000-01-01",
        "",
        None,
    ]
    assert_parses(
        spark, parsing.parse_order_date, valid_cases | dict.fromkeys(invalid_inputs)
    )


@given(
    st.lists(st.lists(st.sampled_from(ENCODED_KEY_FRAGMENTS)).map("".join), min_size=50)
)
@example(["a+b%2B%.csv", "100%", "%2520"])
def test_decode_object_key_matches_unquote_plus(spark, keys):
    assert_parses(
        spark, parsing.decode_object_key, {key: unquote_plus(key) for key in keys}
    )


def test_ntz_conversions_ignore_session_time_zone(spark):
    # In New York, the first timestamp falls in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 0, 1),
        datetime(1969, 1, 1),
    ]
    epoch_micros = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]
    value = col("value")
    with overridden(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert (
            evaluate_expression(
                spark, to_epoch_micros(value), timestamps, "timestamp_ntz"
            )
            == epoch_micros
        )
        assert (
            evaluate_expression(
                spark,
                timestamp_to_ntz(ntz_to_timestamp(value)),
                timestamps,
                "timestamp_ntz",
            )
            == timestamps
        )


def test_percentage_rounds_half_to_even(spark):
    counts_df = spark.range(20_001).withColumn("whole", lit(20_000))
    for numerator, percent in collect_tuples(
        counts_df, "id", percentage("id", "whole")
    ):
        assert percent == float(round(Fraction(numerator, 200), 2))
