"""Locale-independent Unicode case mapping.

Spark's built-in ``upper`` and ``lower`` use the JVM locale unless a collation overrides it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    concat,
    initcap,
    length,
    lower,
    substr,
    substring,
    upper,
)

_LOCALE_NEUTRAL_COLLATION = "UNICODE"


def to_upper_case(text: Column) -> Column:
    """Convert text to uppercase."""
    return upper(collate(text, _LOCALE_NEUTRAL_COLLATION)).cast("string")


def lower_case(text: Column) -> Column:
    """Convert text to lowercase."""
    return lower(collate(text, _LOCALE_NEUTRAL_COLLATION)).cast("string")


def capitalize(text: Column) -> Column:
    """Title-case the first character and lowercase the rest, including subsequent words.

    The whole string is lowercased at once because a letter's lowercase form can depend on
    the preceding characters, as with the Greek final sigma.
    """
    first_char = substring(text, 1, 1)
    return concat(
        initcap(first_char),
        substr(lower_case(text), length(lower_case(first_char)) + 1),
    )
