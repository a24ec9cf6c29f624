"""Basket item extraction and itemset label formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    explode_outer,
    lit,
    nullif,
    sort_array,
    split,
)

ITEM_SEPARATOR = ", "
# For items that may contain commas, such as product names.
WIDE_SEPARATOR = " || "


def to_single_item(value: Column | str) -> Column:
    """Return the value as a single item, or null if it is null or empty."""
    return nullif(value, lit(""))


def split_into_items(value: Column | str) -> Column:
    """Split the value on spaces into non-empty items, preserving case."""
    return array_remove(split(coalesce(value, lit("")), " "), "")


def extract_item(value: Column | str, split_words: bool = False) -> Column:
    """Return the item expression for a ``select``; ``split_words`` explodes it to a row per word.

    An order line with no items yields one null row so that its basket is still counted.
    """
    return (
        explode_outer(split_into_items(value)) if split_words else to_single_item(value)
    )


def format_itemset_label(
    items: Column | str, separator: str = ITEM_SEPARATOR
) -> Column:
    """Sort items by code point and join them, so that equal itemsets get the same label."""
    return array_join(sort_array(items), separator)
