"""Group order lines into item baskets. Empty orders and the null order ID count as baskets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    left,
    lit,
    repeat,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from basketworks.functions.items import (
    WIDE_SEPARATOR,
    extract_item,
    format_itemset_label,
)
from basketworks.operators.itemsets import collect_sorted_items
from basketworks.operators.ordering import add_global_row_number
from basketworks.sources.scratch import checkpoint

# Spark plans and Parquet footers grow unwieldy with more columns than this.
COLUMNS_PER_GROUP = 500


def to_item_lines(
    lines: DataFrame,
    item: Column | str = "sub_category",
    basket: str = "order_id",
    split_words: bool = False,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Project order lines to ``basket`` and ``item`` columns, with null for a missing item.

    With ``split_words``, each word is a separate item: 'Hair Care' becomes 'Hair' and 'Care'.
    """
    item_column = extract_item(item, split_words).alias("item")
    return lines.select(*keep, col(basket).alias("basket"), item_column)


def build_basket_text(
    lines: DataFrame,
    basket: str = "order_id",
    item: str = "sub_category",
    separator: str = " ",
) -> DataFrame:
    """Concatenate each basket's sorted, non-null values into a ``product_basket`` string.

    Duplicates are preserved: they are shuffled as counts and expanded only in the final step.
    """
    counts = lines.groupBy(basket, col(item).alias("value")).count()
    runs = sort_array(collect_list(struct("value", "count")))

    def expand_run(run: Column) -> Column:
        prefixed_value = concat(lit(separator), run["value"])
        return concat(
            run["value"], repeat(prefixed_value, (run["count"] - 1).cast("int"))
        )

    text = array_join(transform(runs, expand_run), separator)
    return counts.groupBy(basket).agg(text.alias("product_basket"))


def basket_items(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate item lines into a sorted array of distinct ``items`` per basket."""
    return lines.groupBy(*by, "basket").agg(collect_sorted_items())


def basket_profile(lines: DataFrame) -> DataFrame:
    """Summarize item lines in one row: basket counts, basket sizes and item vocabulary."""
    distinct_lines = checkpoint(lines.select("basket", "item").distinct())
    items = distinct_lines.select("item").distinct().agg(collect_list("item"))
    sizes = distinct_lines.groupBy("basket").agg(count("item").alias("size"))
    profile = sizes.agg(
        count("*").alias("n_baskets"),
        count_if(col("size") == 0).alias("empty_baskets"),
        zeroifnull(avg("size")).alias("mean_size"),
        zeroifnull(F.max("size")).cast("int").alias("max_size"),
    )
    return profile.withColumn("items", items.scalar()).select(
        "n_baskets",
        "empty_baskets",
        size("items").cast("long").alias("n_items"),
        format_itemset_label("items", WIDE_SEPARATOR).alias("vocabulary"),
        "mean_size",
        "max_size",
    )


@dataclass(frozen=True)
class OneHotMatrix:
    """One-hot encoded baskets, split into column groups to support any vocabulary size.

    ``rows`` has one row of boolean flags per ``basket`` and ``column_group``. ``legend`` maps each
    ``column_group`` and ``column_name`` to its ``item``. Columns are numbered in item sort order
    because item names may differ only by case or contain arbitrary characters.
    """

    rows: DataFrame
    legend: DataFrame
    n_items: int

    def as_digits(self) -> DataFrame:
        """Return each ``basket`` with its full encoding as ``presence``, a string of 0s and 1s."""
        flag_columns = (name for name in self.rows.columns if name.startswith("item_"))
        digits = concat(
            *(expr(f"if({name}, '1', '0')") for name in flag_columns)
        ).alias("digits")
        groups = sort_array(collect_list(struct("column_group", "digits")))
        presence = left(array_join(groups["digits"], ""), lit(self.n_items))
        group_digits = self.rows.select("basket", "column_group", digits)
        return group_digits.groupBy("basket").agg(presence.alias("presence"))


def one_hot_encode_baskets(
    lines: DataFrame, group_size: int = COLUMNS_PER_GROUP
) -> OneHotMatrix:
    """One-hot encode item lines into a basket-by-item matrix."""
    items = add_global_row_number(
        lines.select("item").dropna().distinct(), ["item"], "place"
    )
    legend = items.frame.selectExpr(
        f"place div {group_size} AS column_group",
        f"concat('item_', place % {group_size}) AS column_name",
        "item",
    )
    group_expr = (
        f"explode(sequence(0L, {max(items.rows - 1, 0) // group_size})) AS column_group"
    )
    flag_exprs = (
        f"array_contains(items, column_group * {group_size} + {offset}) AS item_{offset}"
        for offset in range(min(items.rows, group_size))
    )
    baskets = (
        lines.join(items.lookup, "item", "left")
        .groupBy("basket")
        .agg(collect_sorted_items("place"))
    )
    rows = baskets.selectExpr("*", group_expr).selectExpr(
        "basket", "column_group", *flag_exprs
    )
    return OneHotMatrix(rows, legend, items.rows)
