"""Strict validation of landed CSV files, catching errors the permissive reader accepts."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    greatest,
    is_valid_utf8,
    isnull,
    lit,
    octet_length,
    size,
    split,
    transform,
    translate,
    when,
)

from basketworks.operators.cleaning import NOISE_COLUMNS
from basketworks.schemas import RETAIL_COLUMNS
from basketworks.sources.retail_csv import (
    CSV_SUFFIX,
    NUMERIC_COLUMNS,
    count_cells,
    parse_data_lines,
    split_file_lines,
    split_non_blank_lines,
    get_text_cell,
    parse_cells,
    strip_bom,
)

LOADED = "loaded"


def get_file_outcomes(files: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return each file's load ``outcome``, ``size_bytes`` and ``lines_read``."""
    text = col("content").cast("string")
    outcome = (
        when(~is_valid_utf8(text), "invalid_utf8")
        .when(~col("object_key").endswith(CSV_SUFFIX), "not_csv")
        .otherwise(LOADED)
    )
    n_data_lines = when(col("outcome") == LOADED, size(split_non_blank_lines(text)) - 1)
    return files.withColumn("outcome", outcome).select(
        *keep,
        "outcome",
        octet_length("content").cast("long").alias("size_bytes"),
        greatest(n_data_lines, lit(0)).cast("long").alias("lines_read"),
    )


def validate_lines(files: DataFrame) -> DataFrame:
    """Parse data lines into typed columns with the first rejection ``reason``, or null if valid.

    A line may have as many cells as its file's header, so a seller's noise columns are allowed.
    """
    expected_cells = len(RETAIL_COLUMNS)
    n_cells = col("n_cells")
    lines = parse_data_lines(files, ["file_id"]).select(
        "*", count_cells("raw_line").alias("n_cells"), *parse_cells()
    )
    parse_failures = [
        when(get_text_cell(name).isNotNull() & isnull(name), name)
        for name in NUMERIC_COLUMNS
    ]
    bad_columns = concat_ws(",", *parse_failures)
    reason = (
        when(strip_bom("raw_line") == col("header"), "repeated_header")
        .when(n_cells < expected_cells, "too_few_cells")
        .when(
            (n_cells > expected_cells) & (n_cells > count_cells("header")),
            "too_many_cells",
        )
        .when(bad_columns != "", "bad_number")
        .when(isnull("order_id") | isnull("product_name"), "missing_key")
    )
    return (
        lines.withColumn("reason", reason)
        .withColumn("bad_columns", when(col("reason") == "bad_number", bad_columns))
        .drop("header", "cells")
    )


def audit_headers(files: DataFrame) -> DataFrame:
    """Report each file's sanitized column names and whether they match the expected schema."""
    headers = split_file_lines(files, ["file_id"]).where(col("header").isNotNull())
    raw_names = split("header", ",")
    sanitized_names = split(translate("header", " ", "_"), ",")
    lowercase_names = transform(
        "kept", lambda name: translate(name, ascii_uppercase, ascii_lowercase)
    )
    return (
        headers.withColumn(
            "kept", F.filter(sanitized_names, lambda name: ~name.isin(*NOISE_COLUMNS))
        )
        .withColumn("folded", lowercase_names)
        .select(
            "file_id",
            array_join("kept", ",").alias("clean_header"),
            size(F.filter(raw_names, lambda name: name.contains(" "))).alias("renamed"),
            (size(raw_names) - size("kept")).alias("dropped"),
            (size(array_distinct("folded")) < size("folded")).alias("has_collision"),
            (col("folded") == lit(list(RETAIL_COLUMNS))).alias("matches_schema"),
        )
    )
