"""Incrementally maintain association rules between sub-category pairs from streaming order lines.

Items are deduplicated per order in the state store and appended to a log. Each micro-batch looks
up its affected orders in the log and adds the newly formed pairs to the stored counts. An item's
pairs are tracked permanently once it approaches the support threshold, so its historical orders
are backfilled only once.

A micro-batch never modifies the state written by the previous one, so retries after a failure
are idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from basketworks.operators.baskets import to_item_lines
from basketworks.operators.itemsets import Thresholds
from basketworks.operators.joins import join_on
from basketworks.operators.pairs import explode_pairs
from basketworks.operators.rules import PAIR_RULE_COLUMNS, generate_pair_rules
from basketworks.sources.literals import create_local_df
from basketworks.sources.scratch import Measured, checkpoint, measure
from basketworks.sources.warehouse import Warehouse
from basketworks.streaming.runtime import start, drop_local_duplicates

PAIR_RULES = "pair_rules"

# Fraction of the minimum support at which an item's pairs start being tracked.
_TRACKING_THRESHOLD_RATIO = 0.25

# Every basket also gets a null sentinel item, whose count equals the number of baskets.
_BASKET_ITEMS_SCHEMA = "basket string, item string, batch bigint"
_COUNT_SCHEMAS = {
    "items": "item string, freq bigint, is_tracked boolean",
    "pairs": "item_a string, item_b string, baskets bigint",
}


def start_pair_rules(
    warehouse: Warehouse,
    lines: DataFrame,
    thresholds: Thresholds = Thresholds(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that overwrites the pair rules table after each micro-batch of order lines."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _MicroBatch(warehouse, thresholds, batch_id).apply(checkpoint(batch_df))

    basket_items = to_item_lines(lines).withColumn(
        "item", explode(array("item", lit(None)))
    )
    writer = (
        drop_local_duplicates(basket_items)
        .dropDuplicates()
        .writeStream.foreachBatch(process_batch)
    )
    checkpoint_path = warehouse.folder(f"{PAIR_RULES}__progress")
    return start(warehouse, writer.option("checkpointLocation", checkpoint_path), every)


@dataclass(frozen=True)
class _MicroBatch:
    warehouse: Warehouse
    thresholds: Thresholds
    number: int

    def apply(self, fresh: DataFrame) -> None:
        """Update item and pair counts with the new basket items, and write the resulting rules."""
        log_path = self.warehouse.folder(f"{PAIR_RULES}__members")
        fresh.dropna(subset="item").write.parquet(
            f"{log_path}/batch={self.number}", "overwrite"
        )
        history = self.warehouse.spark.read.schema(_BASKET_ITEMS_SCHEMA).parquet(
            log_path
        )
        items = self._tracked_items(fresh)
        affected_baskets = fresh.select("basket")
        if items.metrics["newly_tracked"] and self.number:
            affected_baskets = affected_baskets.union(_past_baskets(history, items))
        basket_items = join_on(
            history,
            measure(affected_baskets.distinct()).lookup,
            ["basket"],
            "left_semi",
        )
        is_new = (col("batch") == self.number) | ~col("was_tracked")
        new_pairs = _generate_new_pairs(
            basket_items.join(items.lookup, "item").withColumn("is_new", is_new)
        )
        partial_counts = self._counts("pairs", self.number - 1).unionByName(new_pairs)
        pair_counts = partial_counts.groupBy("item_a", "item_b").agg(
            F.sum("baskets").alias("baskets")
        )
        item_counts = items.lookup.select("item", "freq", "n_baskets")
        rules = generate_pair_rules(
            self._store_counts("pairs", pair_counts), item_counts, self.thresholds
        )
        self.warehouse.overwrite(PAIR_RULES, rules.select(*PAIR_RULE_COLUMNS))

    def _tracked_items(self, fresh: DataFrame) -> Measured:
        """Write updated counts for all items, and return the items whose pairs are tracked."""
        increments = fresh.select(
            "item", lit(1).alias("freq"), lit(False).alias("is_tracked")
        )
        item_counts = measure(
            self._counts("items", self.number - 1)
            .unionByName(increments)
            .groupBy("item")
            .agg(
                F.sum("freq").alias("freq"), bool_or("is_tracked").alias("was_tracked")
            ),
            n_baskets=F.max("freq"),
        )
        n_baskets = lit(item_counts.metrics["n_baskets"]).cast("long")
        meets_tracking_threshold = (
            col("freq")
            >= n_baskets * self.thresholds.min_support * _TRACKING_THRESHOLD_RATIO
        )
        flagged_items = item_counts.frame.withColumns(
            {
                "n_baskets": n_baskets,
                "is_tracked": col("was_tracked") | meets_tracking_threshold,
            }
        )
        self._store_counts("items", flagged_items.select("item", "freq", "is_tracked"))
        tracked_items = flagged_items.where(col("is_tracked") & col("item").isNotNull())
        return measure(tracked_items, newly_tracked=count_if(~col("was_tracked")))

    def _store_counts(self, kind: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(self._counts_folder(kind, self.number), "overwrite")
        return self._counts(kind, self.number)

    def _counts(self, kind: str, batch_id: int) -> DataFrame:
        """Read the counts as of ``batch_id``, or an empty DataFrame before the first batch."""
        spark = self.warehouse.spark
        schema = _COUNT_SCHEMAS[kind]
        if batch_id < 0:
            return create_local_df(spark, [], schema)
        return spark.read.schema(schema).parquet(self._counts_folder(kind, batch_id))

    def _counts_folder(self, kind: str, batch_id: int) -> str:
        """Return one of two alternating directories, as a batch needs only the previous counts."""
        return self.warehouse.folder(f"{PAIR_RULES}__{kind}_{batch_id % 2}")


def _past_baskets(history: DataFrame, items: Measured) -> DataFrame:
    """Return the baskets that contain a newly tracked item and need their pairs backfilled."""
    return history.join(items.lookup.where("NOT was_tracked"), "item", "semi").select(
        "basket"
    )


def _generate_new_pairs(basket_items: DataFrame) -> DataFrame:
    """Return one row per basket and item pair where at least one item is flagged ``is_new``."""
    sorted_items = sort_array(collect_list(struct("item", "is_new")))
    baskets = basket_items.groupBy("basket").agg(sorted_items.alias("members"))
    pairs = explode_pairs(baskets, "members", "a", "b")
    return pairs.where(col("a.is_new") | col("b.is_new")).select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        lit(1).alias("baskets"),
    )
