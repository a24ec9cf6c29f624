"""The commands, from folders of files to stored tables and exports."""

import time
from datetime import timedelta
from unittest.mock import patch

import pytest

from basketworks.cli import main
from basketworks.models.sub_categories import classify
from basketworks.plans.intake import INTAKE_TRACE
from basketworks.plans.layers import BRONZE, GOLD, SILVER
from basketworks.sources.dataset import ARRIVAL_NOTICES
from basketworks.streaming.landing import FILE_AUDIT
from basketworks.streaming.order_lines import BASKET_SESSIONS, FALLBACK_WINDOWS
from basketworks.streaming.pair_rules import PAIR_RULES
from tests.support.running import collect_tuples
from tests.support.shop import (
    START_TIME,
    make_csv_file,
    frame,
    write_landing_files,
    make_order_line,
    make_notice,
    make_notice_payload,
)

TEA_LINE = make_order_line("OD-1", "Brisko's Tea 100g", sub_category="Tea")
EMPTY_AND_HIDDEN_FILES = {
    "empty.csv": b"",
    **{
        key: make_csv_file(make_order_line(key))
        for key in ("_b.csv", ".c.csv", "_dir/d.csv")
    },
}


@pytest.fixture
def source(tmp_path):
    return write_landing_files(
        tmp_path / "drop",
        {
            "monday/a b.csv": make_csv_file(
                make_order_line(), make_order_line(), TEA_LINE
            )
        },
    )


@pytest.fixture
def command(warehouse):
    warehouse_args = ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]
    return lambda *args: main([*args, *warehouse_args])


def test_run_builds_and_exports_all_layers(command, source, tmp_path):
    export_args = ["--single-file", "--export-root", str(tmp_path / "out")]
    assert command("run", "--source", source, "--min-support", "0.5", *export_args) == 0
    files = (tmp_path / "out").rglob("*.csv")
    row_counts = {
        file.parent.name: len(file.read_text().splitlines()) - 1 for file in files
    }
    assert row_counts == {BRONZE: 2, SILVER: 2, GOLD: 12}


def test_layers_can_be_built_individually(command, source, warehouse):
    assert command("bronze", "--source", source) == 0
    assert command("export") == 1
    assert (
        command("silver", "--tokenizer", "english")
        == command("gold", "--whole-items")
        == 0
    )
    assert command("export") == 0
    assert ("100_g",) in collect_tuples(warehouse.read(SILVER), "extracted_attributes")
    assert sorted(collect_tuples(warehouse.read(GOLD), "antecedents")) == [
        ("Hair Care",),
        ("Tea",),
    ]


def test_merge_updates_all_layers(spark, command, warehouse, tmp_path):
    for day, lines in {"monday": [make_order_line()], "tuesday": [TEA_LINE]}.items():
        frame(spark, lines).write.parquet(str(tmp_path / day))
        assert command("merge", "--delivery", str(tmp_path / day)) == 0
    assert warehouse.read(SILVER).count() == warehouse.read(GOLD).count() == 2


def test_intake_loads_only_notified_files(spark, command, source, warehouse, tmp_path):
    write_landing_files(
        tmp_path / "drop", {"unannounced.csv": make_csv_file(make_order_line("OD-2"))}
    )
    notices_path = str(tmp_path / "notices")
    frame(
        spark, [make_notice(1, make_notice_payload("monday/a+b.csv"))], ARRIVAL_NOTICES
    ).write.parquet(notices_path)
    assert command("intake", "--source", source, "--notices", notices_path) == 0
    assert collect_tuples(warehouse.read(BRONZE), "order_id") == [("OD-1",)] * 2


def test_intake_records_outcomes_for_empty_and_hidden_files(
    spark, command, warehouse, tmp_path
):
    source = write_landing_files(tmp_path / "drop", EMPTY_AND_HIDDEN_FILES)
    notices_path = str(tmp_path / "notices")
    notices = [
        make_notice(1, make_notice_payload(key))
        for key in (*EMPTY_AND_HIDDEN_FILES, "absent.csv")
    ]
    frame(spark, notices, ARRIVAL_NOTICES).write.parquet(notices_path)
    assert command("intake", "--source", source, "--notices", notices_path) == 0
    outcomes = dict(
        collect_tuples(warehouse.read(INTAKE_TRACE), "object_key", "outcome")
    )
    assert outcomes == dict.fromkeys(EMPTY_AND_HIDDEN_FILES, "loaded") | {
        "absent.csv": "missing_file"
    }
    assert warehouse.read(BRONZE).count() == 3


def test_sync_reverts_rows_from_deleted_file(
    command, source, warehouse, tmp_path, capsys
):
    write_landing_files(
        tmp_path / "drop",
        {
            "_late.csv": make_csv_file(
                TEA_LINE | {"quantity": 9}, make_order_line("OD-2")
            )
        },
    )
    assert command("sync", "--source", source) == 0
    assert warehouse.read(BRONZE).count() == 3
    (tmp_path / "drop/_late.csv").unlink()
    assert (
        command("sync", "--source", source) == command("sync", "--source", source) == 0
    )
    assert (
        command("compact", BRONZE) == 0
        and len(capsys.readouterr().out.splitlines()) == 2
    )
    assert (
        collect_tuples(warehouse.read(BRONZE), "order_id", "quantity")
        == [("OD-1", 2)] * 2
    )


def test_watch_with_trigger_interval_ingests_empty_and_hidden_files(
    spark, command, source, warehouse, tmp_path
):
    def write_files_and_await_ingestion(streams):
        write_landing_files(tmp_path / "drop", EMPTY_AND_HIDDEN_FILES)
        deadline = time.monotonic() + 120
        while [warehouse.read(table).count() for table in (FILE_AUDIT, SILVER)] != [
            5,
            5,
        ]:
            assert time.monotonic() < deadline
            time.sleep(1)

    try:
        with patch.object(
            type(spark.streams), "awaitAnyTermination", write_files_and_await_ingestion
        ):
            assert command("watch", "--source", source, "--every", "1 second") == 0
    finally:
        for stream in spark.streams.active:
            stream.stop()


def test_watch_processes_only_new_files_after_restart(
    command, source, warehouse, tmp_path
):
    assert command("watch", "--source", source) == 0
    # The invalid UTF-8 in the second file is synthetic.
    write_landing_files(
        tmp_path / "drop",
        {"b.csv": make_csv_file(TEA_LINE, make_order_line("OD-2")), "c.csv": b"\xffA"},
    )
    assert command("watch", "--source", source) == 0
    audit_rows = sorted(
        collect_tuples(warehouse.read(FILE_AUDIT), "object_key", "valid_utf8")
    )
    assert audit_rows == [("b.csv", True), ("c.csv", False), ("monday/a b.csv", True)]
    assert warehouse.read(BRONZE).count() == warehouse.read(SILVER).count() == 3


def test_monitor_populates_window_rule_and_session_tables(
    spark, command, warehouse, tmp_path
):
    next_week_line = make_order_line("OD-2", landed_at=START_TIME + timedelta(days=7))
    frame(spark, [make_order_line(), TEA_LINE, next_week_line]).write.parquet(
        str(tmp_path / "feed")
    )
    assert command("monitor", "--delivery", str(tmp_path / "feed")) == 0
    tables = (FALLBACK_WINDOWS, PAIR_RULES, BASKET_SESSIONS)
    assert [warehouse.read(table).count() for table in tables] == [14, 2, 2]


def test_model_persisted_by_query_can_be_reused(spark, command, warehouse, odd_dir):
    assert command("query", "sub_category_classifier", "--data", odd_dir) == 0
    product_df = frame(spark, [make_order_line(product_name="Newbrand Cream")]).select(
        "product_name"
    )
    predictions_df = classify(product_df, warehouse.read("sub_category_votes"))
    assert collect_tuples(predictions_df) == [("Newbrand Cream", "Skin Care")]
    with pytest.raises(SystemExit, match="stores nothing"):
        command("query", "dedupe_audit", "--data", odd_dir)


def test_queries_can_be_listed_and_run(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "dedupe_audit: " in capsys.readouterr().out
    assert (
        main(
            ["query", "dedupe_audit", "--data", odd_dir, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().rows_removed > 0


def test_unknown_tokenizer_is_rejected_before_execution(command):
    with pytest.raises(SystemExit):
        command("silver", "--tokenizer", "klingon")
