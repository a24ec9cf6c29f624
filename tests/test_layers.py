"""Tests for warehouse layers: overwrites, upserts, run tracking and failure recovery."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit
from basketworks.plans.intake import (
    ACCEPTED_LINES,
    ingest_notified_files,
    quarantine_lines,
    trace_intake,
)
from basketworks.plans.layers import BRONZE
from basketworks.queries.layers import medallion_run, support_threshold_search
from basketworks.sources.dataset import LANDED_FILES, ARRIVAL_NOTICES
from basketworks.sources.warehouse import Warehouse
from tests.support import brute_force
from tests.support.compare import connect
from tests.support.running import collect_tuples, collect_on_datasets
from tests.support.shop import (
    START_TIME,
    make_csv_file,
    frame,
    write_landing_files,
    make_landed_file,
    make_order_line,
    make_notice,
    make_notice_payload,
)

LATER_LANDED_AT = START_TIME + timedelta(days=40)
LINES = [
    make_order_line(),
    make_order_line(),
    make_order_line("OD-1", "Tea", sub_category="Tea"),
    make_order_line("OD-2", landed_at=LATER_LANDED_AT),
]


def list_data_files(warehouse, table, partition):
    partition_dir = Path(
        warehouse.data_folders(table)[0].removeprefix("file:"), partition
    )
    return sorted(partition_dir.glob("*.parquet"))


def fail_before_commit(table):
    """Inject a failure after a table's new rows are written but before they are committed."""
    original_publish = Warehouse._publish

    def publish_or_fail(warehouse, name, *args):
        if name == table:
            raise ConnectionError
        original_publish(warehouse, name, *args)

    return patch.object(Warehouse, "_publish", publish_or_fail)


def fail_on_metadata_write(should_fail):
    """Inject a failure before any table metadata write that matches the predicate."""
    original_set_note = Warehouse.set_note

    def set_note_or_fail(warehouse, name, topic, **metadata):
        if should_fail(name, topic, metadata):
            raise ConnectionError
        original_set_note(warehouse, name, topic, **metadata)

    return patch.object(Warehouse, "set_note", set_note_or_fail)


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_tables_persist_after_catalog_entry_is_dropped(spark, warehouse, file_format):
    warehouse = replace(warehouse, file_format=file_format)
    drop_table_sql = f"DROP TABLE {warehouse.table_name('counts')}"
    warehouse.overwrite("counts", spark.range(3).withColumn("a b", lit("01")), "a_b")
    spark.sql(drop_table_sql)
    assert sorted(collect_tuples(warehouse.read("counts"))) == [
        (0, "01"),
        (1, "01"),
        (2, "01"),
    ]
    spark.sql(drop_table_sql)
    assert collect_tuples(warehouse.overwrite("counts", spark.range(1))) == [(0,)]


def test_upsert_preserves_unmatched_rows_in_null_partition(spark, warehouse):
    df = spark.sql(
        "FROM VALUES (1, 'old', NULL), (2, 'old', NULL), (3, 'old', 'a') t(id, v, p)"
    )
    warehouse.overwrite("counts", df, "p")
    assert (
        warehouse.upsert("counts", df.where("id = 1").replace("old", "new"), ["id"])
        == 1
    )
    assert dict(collect_tuples(warehouse.read("counts"), "id", "v")) == {
        1: "new",
        2: "old",
        3: "old",
    }


def test_upsert_change_sets_are_merged_and_compaction_preserves_rows(spark, warehouse):
    warehouse.overwrite("counts", spark.range(5).withColumn("step", lit(-1)))
    with patch("basketworks.sources.warehouse._MOST_CHANGE_SETS", 2):
        for step in range(4):
            updates_df = spark.range(step, step + 2).withColumn("step", lit(step))
            warehouse.upsert(
                "counts", updates_df, ["id"], removed=spark.range(1), step=step
            )
    expected = [(1, 1), (2, 2), (3, 3), (4, 3)]
    assert (
        sorted(collect_tuples(spark.table(warehouse.table_name("counts")))) == expected
    )
    original_dirs = warehouse.data_folders("counts")
    warehouse.compact("counts")
    assert sorted(collect_tuples(warehouse.read("counts"))) == expected
    assert len(original_dirs) == 3 and set(original_dirs) < set(
        warehouse.superseded_folders("counts")
    )
    assert warehouse.facts("counts") == {"step": 3}


def test_failed_overwrite_leaves_previous_version_readable(spark, warehouse):
    warehouse.overwrite("counts", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.overwrite(
            "counts", spark.range(0, 9, 1, 3).selectExpr("1 / (8 - id) AS other")
        )
    assert spark.table(warehouse.table_name("counts")).count() == 3
    spark.sql(f"DROP TABLE {warehouse.table_name('counts')}")
    reopened_warehouse = replace(warehouse, spark=spark.newSession())
    assert sorted(collect_tuples(reopened_warehouse.read("counts"), "id")) == [
        (0,),
        (1,),
        (2,),
    ]


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    write_landing_files(tmp_path, {"retail/bronze/orders.csv": b"kept"})
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path)).overwrite(BRONZE, spark.range(1))
    assert (tmp_path / "retail/bronze/orders.csv").read_bytes() == b"kept"


def test_two_warehouses_cannot_share_a_namespace(spark, warehouse, tmp_path):
    warehouse.overwrite("counts", spark.range(3))
    with pytest.raises(ValueError, match="already lies"):
        replace(warehouse, root=str(tmp_path / "other")).overwrite(
            "counts", spark.range(1)
        )
    assert warehouse.read("counts").count() == 3


def test_path_traversal_in_table_name_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="letters"):
        warehouse.overwrite("../other", spark.range(1))


def test_intake_is_idempotent_and_keeps_latest_record_with_out_of_order_notices(
    spark, warehouse
):
    old_file = make_landed_file(1, make_csv_file(make_order_line()))
    new_file = make_landed_file(
        2, make_csv_file(make_order_line(quantity=9)), landed_at=LATER_LANDED_AT
    )
    files_df = frame(spark, [old_file, new_file], LANDED_FILES)
    loaded_counts = [
        ingest_notified_files(
            warehouse,
            frame(spark, [make_notice(1, make_notice_payload(key))], ARRIVAL_NOTICES),
            files_df,
        )
        for key in ("2.csv", "1.csv", "2.csv", "missing.csv")
    ]
    assert loaded_counts == [1, 1, 0, 0]
    assert collect_tuples(warehouse.read(BRONZE), "file_id", "quantity") == [(2, 9)]


@pytest.mark.parametrize("stopping_at", [BRONZE, "loaded_files", "notice_answers"])
def test_intake_traces_each_notice_exactly_once_after_restart(
    spark, warehouse, stopping_at
):
    files_df = frame(
        spark,
        [make_landed_file(1, make_csv_file(make_order_line(), make_order_line()))],
        LANDED_FILES,
    )
    notices_df = frame(
        spark,
        [*[make_notice(1, make_notice_payload("1.csv"))] * 2, make_notice(2, None)],
        ARRIVAL_NOTICES,
    )
    with fail_before_commit(stopping_at), pytest.raises(ConnectionError):
        ingest_notified_files(warehouse, notices_df, files_df)
    ingest_notified_files(warehouse, notices_df, files_df)
    trace = sorted(
        collect_tuples(trace_intake(warehouse), "outcome", "lines_read", "rows_kept")
    )
    assert trace == [("already_loaded", 0, 0), ("bad_payload", 0, 0), ("loaded", 2, 1)]


def test_every_line_is_either_accepted_or_quarantined(spark, warehouse):
    content = make_csv_file(
        make_order_line(), make_order_line(quantity="2.0", sales="n/a"), "OD-9,short"
    )
    quarantined_df = quarantine_lines(
        warehouse, frame(spark, [make_landed_file(1, content)], LANDED_FILES)
    )
    reasons = dict(collect_tuples(quarantined_df, "reason", "bad_columns"))
    assert reasons == {"bad_number": "quantity,sales", "too_few_cells": None}
    assert collect_tuples(warehouse.read(ACCEPTED_LINES), "file_id", "quantity") == [
        (1, 2)
    ]


def test_support_threshold_search_matches_brute_force(spark, all_dirs):
    for data_dir, result in collect_on_datasets(
        spark, support_threshold_search, all_dirs
    ).items():
        baskets = brute_force.collect_sets_by_key(
            brute_force.read_rows(data_dir), "order_id", "sub_category"
        )
        expected, is_last = [], False
        while not is_last:
            inverse_support = 25 * 2 ** len(expected)
            n_rules = len(
                brute_force.find_association_rules(
                    brute_force.find_frequent_itemsets(
                        baskets.values(), 1 / inverse_support
                    )
                )
            )
            is_last = n_rules >= 2_000 or len(baskets) < 6 * inverse_support
            min_count = -(-len(baskets) // inverse_support)
            expected.append(
                (len(expected) + 1, 1 / inverse_support, min_count, n_rules, is_last)
            )
        assert [tuple(row.values()) for row in result] == expected
