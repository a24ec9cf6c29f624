"""Tests for streaming jobs across restarts and failures."""

import random
from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from basketworks.operators.itemsets import Thresholds
from basketworks.queries.common_sql import (
    FILL_DEFAULTS_CLAUSE,
    RETAIL_SELECT_LIST,
    enrich_sql,
)
from basketworks.queries.landing_sql import CSV_SCAN_TYPED
from basketworks.queries.streams import stream_csv_to_silver
from basketworks.schemas import DELIVERY_SCHEMA, LINE_KEY_COLUMNS
from basketworks.sources.warehouse import Warehouse
from basketworks.streaming import order_lines, pair_rules
from basketworks.streaming.pair_rules import PAIR_RULES, start_pair_rules
from basketworks.streaming.replay import StreamReplay
from basketworks.streaming.runtime import await_query, drop_local_duplicates
from tests.support.compare import connect, arrow_to_rows
from tests.support.running import collect_tuples, run_on_datasets
from tests.support.shop import START_TIME, frame, make_order_line


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends order lines to a file source and runs a job until caught up."""
    source_dir = str(tmp_path / "feed")

    def append_and_run(start_job, lines, **options):
        if lines:
            frame(spark, lines).coalesce(1).write.parquet(source_dir, "append")
        stream_df = spark.readStream.schema(DELIVERY_SCHEMA).parquet(source_dir)
        await_query(start_job(warehouse, stream_df, **options))

    return append_and_run


def baskets(**items_by_order):
    return [
        make_order_line(order, sub_category=item)
        for order, items in items_by_order.items()
        for item in items
    ]


def make_lines_landed_after(*minute_offsets):
    return [
        make_order_line(landed_at=START_TIME + timedelta(minutes=offset))
        for offset in minute_offsets
    ]


def test_silver_stream_keeps_one_complete_input_row_per_key(spark, data_dirs):
    lines_sql = f"(SELECT * {FILL_DEFAULTS_CLAUSE} FROM (SELECT {RETAIL_SELECT_LIST} FROM ({CSV_SCAN_TYPED})))"
    for data_dir, silver in run_on_datasets(
        spark, stream_csv_to_silver, data_dirs
    ).items():
        candidates = (
            connect(data_dir).sql(f"FROM {enrich_sql(lines_sql)}").to_arrow_table()
        )
        keys = arrow_to_rows(silver.select(LINE_KEY_COLUMNS))
        assert (
            len(keys)
            == len(set(keys))
            == len(set(arrow_to_rows(candidates.select(LINE_KEY_COLUMNS))))
        )
        assert set(arrow_to_rows(silver)) <= set(arrow_to_rows(candidates))


def test_replay_splits_long_history_into_ordered_micro_batches(spark, tmp_path):
    history_df = frame(
        spark, make_lines_landed_after(59, 0, 1, 25, 45, 44)
    ).repartition(2)
    replay = StreamReplay(
        spark, {"lines": (history_df, "landed_at")}, rows_per_period=1
    )
    batch_sizes = []
    writer = replay.stream("lines").writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    replay.run(writer.option("checkpointLocation", str(tmp_path)).start)
    assert batch_sizes == [2, 0, 1, 0, 2, 1]


def test_local_deduplication_reduces_skew_and_preserves_all_keys(spark):
    skewed_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "id"
    )
    keys = [key for key, _ in collect_tuples(drop_local_duplicates(skewed_df, ["key"]))]
    assert len(set(keys)) == 20_001 and keys.count(None) <= 3


def test_pair_rules_track_orders_across_batches(warehouse, deliver):
    def run_and_collect_rules(lines):
        deliver(start_pair_rules, lines, thresholds=Thresholds(min_support=0.5))
        rules = collect_tuples(
            warehouse.read(PAIR_RULES), "antecedent", "consequent", "baskets"
        )
        return {
            antecedent + consequent: count
            for antecedent, consequent, count in rules
            if antecedent < consequent
        }

    assert run_and_collect_rules(baskets(a="ABC", b="A", c="B", d="D")) == {}
    assert run_and_collect_rules(baskets(a="AB", b="B")) == {"AB": 2}
    assert run_and_collect_rules(baskets(c="C")) == {"AB": 2, "BC": 2}
    assert run_and_collect_rules(baskets(e="BC")) == {"BC": 3}


def test_item_is_backfilled_only_when_it_first_nears_min_support(warehouse, deliver):
    def make_single_item_lines(item, start, stop):
        return baskets(**{f"order {number}": item for number in range(start, stop)})

    batches = [
        baskets(early="AB") + make_single_item_lines("A", 0, 9),
        make_single_item_lines("B", 0, 4),
        make_single_item_lines("A", 9, 12),
        make_single_item_lines("B", 4, 12),
    ]
    counts = []
    with patch.object(
        pair_rules, "_past_baskets", wraps=pair_rules._past_baskets
    ) as backfill_spy:
        for lines in batches:
            deliver(start_pair_rules, lines, thresholds=Thresholds(min_support=0.5))
            counts.append(
                {
                    count
                    for (count,) in collect_tuples(
                        warehouse.read(PAIR_RULES), "baskets"
                    )
                }
            )
    assert counts == [set(), {5}, set(), {13}] and backfill_spy.call_count == 1


def test_batch_retry_after_writing_counts_is_idempotent(warehouse, deliver):
    deliver(start_pair_rules, baskets(a="AB", b="A"))
    with patch.object(Warehouse, "overwrite", side_effect=ConnectionError):
        with pytest.raises(StreamingQueryException):
            deliver(start_pair_rules, baskets(b="B", c="AB", d="B"))
    deliver(start_pair_rules, [])
    assert (
        collect_tuples(warehouse.read(PAIR_RULES), "baskets", "support")
        == [(3, 0.75)] * 2
    )


def test_session_gap_is_inclusive_across_restarts(warehouse, deliver):
    for lines in (
        make_lines_landed_after(0),
        make_lines_landed_after(60.001, 30),
        make_lines_landed_after(10_000),
    ):
        deliver(order_lines.start_basket_sessions, lines)
    sessions_df = warehouse.read(order_lines.BASKET_SESSIONS).orderBy("first_at")
    assert collect_tuples(sessions_df, "n_lines") == [(2,), (1,), (1,)]


@pytest.mark.parametrize("arrange", [list.reverse, random.Random(0).shuffle])
def test_sessions_are_independent_of_batch_order(warehouse, deliver, arrange):
    minute_offsets = [0, 30, 60, 60, 90.001, 20_000, 20_029, 50_000]
    arrange(minute_offsets)
    for batch_index in range(3):
        deliver(
            order_lines.start_basket_sessions,
            make_lines_landed_after(*minute_offsets[batch_index::3]),
        )
    sessions_df = warehouse.read(order_lines.BASKET_SESSIONS).orderBy("first_at")
    assert collect_tuples(sessions_df, "n_lines") == [(4,), (1,), (2,), (1,)]


def test_batch_retry_after_session_upsert_is_idempotent(warehouse, deliver):
    original_upsert = Warehouse.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise ConnectionError

    deliver(order_lines.start_basket_sessions, make_lines_landed_after(0))
    with patch.object(Warehouse, "upsert", upsert_then_fail), pytest.raises(
        StreamingQueryException
    ):
        deliver(order_lines.start_basket_sessions, make_lines_landed_after(1))
    deliver(order_lines.start_basket_sessions, [])
    assert collect_tuples(warehouse.read(order_lines.BASKET_SESSIONS), "n_lines") == [
        (2,)
    ]


def test_fallback_rate_includes_late_arriving_lines(warehouse, deliver):
    deliver(order_lines.start_fallback_rate, make_lines_landed_after(0, 500_000))
    deliver(order_lines.start_fallback_rate, [make_order_line(product_name="Tea")])
    windows_df = warehouse.read(order_lines.FALLBACK_WINDOWS).orderBy("window_start")
    assert (
        collect_tuples(windows_df, "fallback_rate_percentage")
        == [(50.0,)] * 7 + [(0.0,)] * 7
    )


def test_stream_rejects_target_table_written_by_batch_job(spark, warehouse, deliver):
    warehouse.overwrite(order_lines.BASKET_SESSIONS, spark.range(1))
    with pytest.raises(ValueError, match="hide"):
        deliver(order_lines.start_basket_sessions, [make_order_line()])
