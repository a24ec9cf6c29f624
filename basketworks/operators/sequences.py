"""Sequential pattern mining over items that customers buy on different days.

Like itemsets, sequences are extended level by level, matching each next item at its earliest
visit. A visit is a day with a purchase, so a customer's history is bounded by the number of
calendar days, even when a shared customer id has a large number of lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_repeat,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from basketworks.functions.parsing import parse_order_date
from basketworks.operators.baskets import to_item_lines
from basketworks.operators.itemsets import (
    Baskets,
    Thresholds,
    find_candidate_items,
    mine_frequent_patterns,
)
from basketworks.sources.scratch import checkpoint

SEQUENCE_THRESHOLDS = Thresholds(min_support=0.05, min_confidence=0.0, min_baskets=10)


def mine_purchase_sequences(
    orders: DataFrame, thresholds: Thresholds = SEQUENCE_THRESHOLDS
) -> DataFrame:
    """Mine frequent sequences of two or more ``steps``, with their customer counts and metrics.

    Confidence is the fraction of customers matching the prefix who go on to buy the last item.
    """
    day = parse_order_date(col("order_date")).alias("day")
    purchases = to_item_lines(orders, basket="customer_id", keep=[day]).dropna()
    candidates, n_customers = find_candidate_items(purchases, thresholds)
    histories = _build_customer_histories(
        purchases.join(candidates.lookup, "item", "left_semi")
    ).withColumns({"n_baskets": lit(n_customers), "weight": lit(1), "visit": lit(0)})
    customer_baskets = Baskets(histories, (), n_customers).stored()
    patterns = mine_frequent_patterns(
        customer_baskets, thresholds, _extend_sequences, may_repeat=True
    )
    sequences = checkpoint(patterns.hint("rebalance"))

    prefixes = sequences.select(
        col("itemset").alias("prefix"), col("freq").alias("began")
    )
    return (
        sequences.withColumn("prefix", F.slice("itemset", 1, size("itemset") - 1))
        .join(prefixes, "prefix")
        .select(
            col("itemset").alias("steps"),
            col("freq").alias("n_customers"),
            (col("freq") / col("n_baskets")).alias("support"),
            (col("freq") / col("began")).alias("confidence"),
        )
        .where(col("confidence") >= thresholds.min_confidence)
    )


def _build_customer_histories(purchases: DataFrame) -> DataFrame:
    """Build each customer's ``history``: their items, each with a ``next_visits`` lookup array.

    Visits are numbered from 1, and entry v is the first visit after v that includes the item.
    Extending a sequence then takes one lookup per item, regardless of history length.
    """

    def get_visit_number(day: Column) -> Column:
        return zeroifnull(array_position("visit_days", day)).cast("int")

    def with_next_visits(entry: Column) -> Column:
        def backfill_visits(day: Column, index: Column) -> Column:
            return array_repeat(
                get_visit_number(day),
                get_visit_number(day) - get_visit_number(get(entry["days"], index - 1)),
            )

        next_visits = flatten(transform(entry["days"], backfill_visits))
        return struct(entry["item"].alias("item"), next_visits.alias("next_visits"))

    return (
        purchases.groupBy("basket", "item")
        .agg(sort_array(collect_set("day")).alias("days"))
        .groupBy("basket")
        .agg(collect_list(struct("item", "days")).alias("bought"))
        .withColumn("visit_days", sort_array(array_distinct(flatten("bought.days"))))
        .select(transform("bought", with_next_visits).alias("history"))
    )


def _extend_sequences(matches: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Extend each match with every item bought after its ``visit``, in the column ``steps[-1]``."""
    return (
        matches.selectExpr("*", f"inline(history) AS ({steps[-1]}, next_visits)")
        .selectExpr("* EXCEPT (visit, next_visits)", "get(next_visits, visit) AS visit")
        .where("visit IS NOT NULL")
    )
