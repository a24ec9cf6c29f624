"""Streaming jobs that run on historical data replayed in arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from basketworks.functions.items import WIDE_SEPARATOR, format_itemset_label
from basketworks.plans.layers import SILVER
from basketworks.sources.dataset import (
    LANDED_FILES,
    ARRIVAL_NOTICES,
    TRANSACTIONS,
    read_landed_files,
    read_table,
    read_transactions,
)
from basketworks.sources.warehouse import Warehouse
from basketworks.streaming import landing, order_lines, pair_rules
from basketworks.streaming.replay import StreamReplay

# Longer than the watermark delays, so that the streams emit their final results.
CLOSING_DELAY = timedelta(days=2)


def stream_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file as it lands, exactly once across restarts, and return the audit table."""
    warehouse = Warehouse.scratch(spark)
    replay = _replay_files(read_table(spark, data_dir, LANDED_FILES))
    replay.run(lambda: landing.start_file_audit(warehouse, replay.stream(LANDED_FILES)))
    return warehouse.read(landing.FILE_AUDIT).drop("file_id", "landed_at")


def stream_csv_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update Bronze and Silver as CSV files land, and return Silver.

    Lines are deduplicated by order and product. The first to arrive is kept, no matter how late
    its duplicates arrive.
    """
    warehouse = Warehouse.scratch(spark)
    replay = _replay_files(read_landed_files(spark, data_dir))
    replay.run(
        lambda: landing.start_bronze(warehouse, replay.stream(LANDED_FILES)),
        lambda: landing.start_silver(warehouse),
    )
    return warehouse.read(SILVER)


def stream_arrival_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match landed files to arrival notices, and flag files without an on-time notice.

    A notice is on time if received between 1 minute before and 15 minutes after the file lands.
    """
    warehouse = Warehouse.scratch(spark)
    files = read_table(spark, data_dir, LANDED_FILES).drop("content")
    notices = read_table(spark, data_dir, ARRIVAL_NOTICES)
    replay = StreamReplay(
        spark,
        {LANDED_FILES: (files, "landed_at"), ARRIVAL_NOTICES: (notices, "received_at")},
    )
    replay.run(
        lambda: landing.start_notice_matching(
            warehouse,
            replay.stream(LANDED_FILES),
            replay.stream(ARRIVAL_NOTICES),
            replay.clock(),
        ),
        closing_delay=CLOSING_DELAY,
    )
    return landing.get_file_statuses(warehouse)


def stream_fallback_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the extraction fallback rate of incoming lines over sliding seven-day windows."""
    warehouse = Warehouse.scratch(spark)
    replay = _replay_lines(spark, data_dir, "product_name")
    replay.run(
        lambda: order_lines.start_fallback_rate(warehouse, replay.stream(TRANSACTIONS))
    )
    return warehouse.read(order_lines.FALLBACK_WINDOWS).drop("missing_names")


def stream_basket_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming lines into baskets using a 30-minute inactivity gap."""
    warehouse = Warehouse.scratch(spark)
    replay = _replay_lines(spark, data_dir, "order_id", "sub_category")
    replay.run(
        lambda: order_lines.start_basket_sessions(
            warehouse, replay.stream(TRANSACTIONS)
        )
    )
    sessions = warehouse.read(order_lines.BASKET_SESSIONS)
    return sessions.withColumn(
        "item_list", format_itemset_label("items", WIDE_SEPARATOR)
    ).drop("items")


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute association rules for sub-category pairs, refreshed after each micro-batch.

    An order is treated as one basket even if its lines arrive weeks apart, so the final rules
    match the one-to-one rules of the ``association_rules`` job.
    """
    warehouse = Warehouse.scratch(spark)
    replay = _replay_lines(spark, data_dir, "order_id", "sub_category")
    replay.run(
        lambda: pair_rules.start_pair_rules(warehouse, replay.stream(TRANSACTIONS))
    )
    return warehouse.read(pair_rules.PAIR_RULES)


def _replay_files(files: DataFrame) -> StreamReplay:
    return StreamReplay(files.sparkSession, {LANDED_FILES: (files, "landed_at")})


def _replay_lines(spark: SparkSession, data_dir: str, *columns: str) -> StreamReplay:
    lines = read_transactions(spark, data_dir).select(*columns, "landed_at")
    return StreamReplay(spark, {TRANSACTIONS: (lines, "landed_at")})
