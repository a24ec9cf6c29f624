"""Data quality checks for order lines that match the schema but contain invalid values.

Such lines distort baskets and rules, and cleaning leaves them unchanged. These reports count and
identify them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    greatest,
    struct,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from basketworks.functions.casing import lower_case, to_upper_case
from basketworks.functions.names import is_missing
from basketworks.functions.numbers import finite_or_null
from basketworks.functions.parsing import parse_order_date
from basketworks.sources.scratch import measure


def default_line_checks() -> dict[str, Column]:
    """Return the default checks as a mapping from check name to failure condition."""
    order_id = col("order_id")
    order_date = parse_order_date(col("order_date"))
    ship_date = parse_order_date(col("ship_date"))
    return {
        "missing_order_id": is_missing(order_id),
        "padded_or_lower_case_order_id": order_id != to_upper_case(trim(order_id)),
        "missing_product_name": is_missing("product_name"),
        "missing_sub_category": is_missing("sub_category"),
        "unreadable_order_date": order_date.isNull(),
        "unreadable_ship_date": ship_date.isNull(),
        "shipped_before_ordered": ship_date < order_date,
        "discount_outside_0_to_1": ~col("discount").between(0, 1),
        "quantity_not_positive": col("quantity") <= 0,
        "sales_not_a_number": finite_or_null("sales").isNull(),
    }


def count_check_failures(
    lines: DataFrame, checks: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the count and fraction of lines failing each check, in a single pass."""
    failure_counts = (
        count_if(condition).alias(name)
        for name, condition in (checks or default_line_checks()).items()
    )
    failure_rate = zeroifnull(try_divide("n_failed", "n_lines"))
    return (
        lines.agg(count("*").alias("n_lines"), *failure_counts)
        .unpivot("n_lines", None, "check_name", "n_failed")
        .select("check_name", "n_failed", failure_rate.alias("failed_share"))
    )


def find_inconsistent_orders(lines: DataFrame) -> DataFrame:
    """Find order IDs whose lines span multiple customers, regions or order dates.

    Mining treats these separate purchases as one basket. Missing values, unparseable dates and
    differences in region case or date format do not count as conflicts.
    """
    attributes = {
        "n_customers": col("customer_id"),
        "n_regions": lower_case(col("region")),
        "n_days": parse_order_date(col("order_date")),
    }
    grouped = lines.groupBy(
        "order_id", *(expr.alias(name) for name, expr in attributes.items())
    )
    return (
        grouped.count()
        .groupBy("order_id")
        .agg(
            F.sum("count").alias("n_lines"),
            *(count_distinct(name).alias(name) for name in attributes)
        )
        .where(greatest(*attributes) > 1)
    )


def find_miscategorized_lines(
    lines: DataFrame, min_lines: int = 5, min_share: float = 0.8
) -> DataFrame:
    """Find lines whose sub-category is missing or differs from their product's dominant one.

    A dominant sub-category covers at least ``min_lines`` and ``min_share`` of a product's lines.
    """
    grouped = lines.where(col("product_name") != "").groupBy(
        "product_name", "sub_category"
    )
    categorized_count = when(col("sub_category") != "", col("count"))
    dominant_count = col("usual.n_lines")
    dominant_sub_categories = measure(
        grouped.count()
        .groupBy("product_name")
        .agg(
            F.max(struct(categorized_count.alias("n_lines"), "sub_category")).alias(
                "usual"
            ),
            F.sum("count").alias("n_lines"),
        )
        .where(dominant_count >= min_lines)
        .select(
            "product_name",
            col("usual.sub_category").alias("usual_sub_category"),
            (dominant_count / col("n_lines")).alias("usual_share"),
        )
        .where(col("usual_share") >= min_share)
    )
    return (
        lines.join(dominant_sub_categories.lookup, "product_name")
        .where(~equal_null("sub_category", "usual_sub_category"))
        .select(
            "order_id",
            "product_name",
            "sub_category",
            "usual_sub_category",
            "usual_share",
        )
    )
