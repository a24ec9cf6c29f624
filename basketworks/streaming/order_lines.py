"""Streaming jobs over order lines: fallback rate monitoring and basket sessionization."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_set,
    date_sub,
    explode,
    flatten,
    floor,
    lit,
    make_interval,
    sequence,
    session_window,
    sort_array,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from basketworks.functions.items import to_single_item
from basketworks.functions.times import to_epoch_micros, ntz_to_timestamp
from basketworks.operators.enrichment import (
    count_fallbacks,
    enrich_products,
    sum_fallbacks,
    with_fallback_rate,
)
from basketworks.operators.joins import join_on
from basketworks.sources.scratch import checkpoint, measure
from basketworks.sources.warehouse import Warehouse
from basketworks.streaming.runtime import start

FALLBACK_WINDOWS = "fallback_windows"
BASKET_SESSIONS = "basket_sessions"


def start_fallback_rate(
    warehouse: Warehouse,
    lines: DataFrame,
    window_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of fallback rates over sliding windows that start at each midnight.

    State holds only one row per day, so no watermark is needed and late rows are never dropped.
    Daily counts are rolled up into windows at write time.
    """

    def write_windows(daily_counts: DataFrame, _batch_id: int) -> None:
        window_start = explode(sequence(date_sub("day", window_days - 1), "day"))
        window_counts = sum_fallbacks(
            daily_counts.withColumn("window_start", window_start), ["window_start"]
        )
        warehouse.overwrite(FALLBACK_WINDOWS, with_fallback_rate(window_counts))

    daily_counts = count_fallbacks(
        enrich_products(lines), [to_date("landed_at").alias("day")]
    )
    writer = daily_counts.writeStream.outputMode("complete").foreachBatch(write_windows)
    checkpoint_path = warehouse.folder(f"{FALLBACK_WINDOWS}__progress")
    return start(warehouse, writer.option("checkpointLocation", checkpoint_path), every)


def start_basket_sessions(
    warehouse: Warehouse,
    lines: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of basket sessions, each closed by inactivity longer than ``gap``.

    Subsequent lines of the same order start a new session. Each micro-batch is merged with the
    stored sessions of the affected orders, so late lines are never dropped: they can extend a
    closed session or merge two. The batch ID is stored with each write to make retries idempotent.
    """
    if warehouse.exists(BASKET_SESSIONS) and "batch" not in warehouse.facts(
        BASKET_SESSIONS
    ):
        raise ValueError(f"A stream would hide the batch rows of {BASKET_SESSIONS}.")

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = checkpoint(_merge_sessions(batch_df, gap))
        if not warehouse.exists(BASKET_SESSIONS):
            warehouse.overwrite(BASKET_SESSIONS, new_sessions, batch=batch_id)
        elif batch_id > warehouse.facts(BASKET_SESSIONS)["batch"]:
            affected_orders = measure(new_sessions.select("order_id")).lookup
            stored_sessions = join_on(
                warehouse.read(BASKET_SESSIONS),
                affected_orders,
                ["order_id"],
                "left_semi",
            )
            merged_sessions = _merge_sessions(
                new_sessions.unionByName(stored_sessions), gap
            )
            warehouse.upsert(
                BASKET_SESSIONS, merged_sessions, ["order_id"], batch=batch_id
            )

    line_sessions = lines.select(
        "order_id",
        col("landed_at").alias("first_at"),
        col("landed_at").alias("last_at"),
        lit(1).alias("n_lines"),
        array_compact(array(to_single_item("sub_category"))).alias("items"),
    )
    checkpoint_path = f"{warehouse.folder(BASKET_SESSIONS)}/_progress"
    writer = line_sessions.writeStream.foreachBatch(upsert_sessions).option(
        "checkpointLocation", checkpoint_path
    )
    return start(warehouse, writer, every)


def _merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge sessions of the same order that overlap or are at most ``gap`` apart.

    Sessions are pre-aggregated in ``gap``-sized start-time buckets to reduce skew from hot orders.
    """
    first_at = col("first_at")
    last_at = col("last_at")
    gap_micros = gap // timedelta(microseconds=1)
    window_micros = to_epoch_micros(last_at) - to_epoch_micros(first_at) + gap_micros
    window_duration = make_interval(
        secs=(window_micros.cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    )
    aggregations = [
        F.min(first_at).alias("first_at"),
        F.max(last_at).alias("last_at"),
        F.sum("n_lines").alias("n_lines"),
        sort_array(array_distinct(flatten(collect_set("items")))).alias("items"),
    ]
    return (
        sessions.groupBy("order_id", floor(to_epoch_micros(first_at) / gap_micros))
        .agg(*aggregations)
        .withColumn("opens", ntz_to_timestamp(first_at))
        .groupBy("order_id", session_window("opens", window_duration))
        .agg(*aggregations)
        .drop("session_window")
    )
