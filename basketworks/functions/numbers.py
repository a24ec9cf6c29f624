"""Numeric helpers that safely handle invalid amounts and empty tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, col, lit, try_divide, when


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = col(value) if isinstance(value, str) else value
    return when(F.abs(column) < float("inf"), column)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percentage(numerator_col: str, denominator_col: str) -> Column:
    """Compute a percentage, rounded half-even to two decimals; a zero denominator yields 0.

    Dividing last preserves exact ties so that they round correctly.
    """
    return coalesce(
        bround(try_divide(col(numerator_col) * 100, denominator_col), 2), lit(0.0)
    )


def exact_product(left_col: str, right_col: str) -> Column:
    """Multiply two counts as decimals, since a long could overflow and a double lose precision."""
    return col(left_col).cast("decimal(18,0)") * col(right_col).cast("decimal(18,0)")
