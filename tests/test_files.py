"""Tests for reading seller landing files and arrival notices. All corrupt data is synthetic."""

import csv
import json
from functools import partial
from unittest.mock import patch

import pytest

from basketworks.operators.arrivals import (
    audit_files,
    check_arrivals,
    parse_notification_records,
)
from basketworks.session import overridden
from basketworks.sources.dataset import LANDED_FILES, ARRIVAL_NOTICES, read_table
from basketworks.sources.landing import (
    list_overlooked,
    read_landed_files,
    watch_landed_files,
)
from basketworks.sources.retail_csv import read_csv_folder, scan_landed_csv
from tests.support.brute_force import read_rows
from tests.support.compare import assert_same_table
from tests.support.running import collect_tuples
from tests.support.shop import (
    make_csv_file,
    frame,
    write_landing_files,
    make_landed_file,
    make_order_line,
    make_notice,
    make_notice_payload,
)


def test_folder_readers_match_landed_files_table(spark, data_dirs, tmp_path):
    for i, data_dir in enumerate(data_dirs):
        files = read_rows(data_dir, LANDED_FILES)
        contents = {
            f"{file['bucket']}/{file['object_key']}": file["content"] for file in files
        }
        landing_dir = write_landing_files(tmp_path / str(i), contents)
        expected = scan_landed_csv(read_table(spark, data_dir, LANDED_FILES)).toArrow()
        assert_same_table(read_csv_folder(spark, landing_dir).toArrow(), expected)
        assert_same_table(
            scan_landed_csv(read_landed_files(spark, landing_dir)).toArrow(), expected
        )


def test_large_file_is_partitioned_and_fully_rejected_if_corrupt(spark, tmp_path):
    content = make_csv_file(
        *(make_order_line(f"OD-{i}", "Café Mug") for i in range(500))
    )
    landing_dir = write_landing_files(
        tmp_path, {"sound.csv": content, "damaged.csv": content + b"\xff\n"}
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        lines_df = read_csv_folder(spark, landing_dir)
        assert lines_df.rdd.getNumPartitions() > 2
        assert lines_df.count() == lines_df.distinct().count() == 500


def test_read_landed_files_preserves_object_keys(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in box", {"day=1/a b+é%20.csv": ("é" * 150).encode(), "b": b"\xffA"}
    )
    audit_df = audit_files(read_landed_files(spark, landing_dir)).drop(
        "file_id", "landed_at"
    )
    assert sorted(collect_tuples(audit_df)) == [
        ("in box", "b", 2, False, None),
        ("in box", "day=1/a b+é%20.csv", 300, True, "é" * 100),
    ]


def test_readers_include_empty_and_hidden_files(spark, tmp_path):
    keys = [
        "a.csv",
        "_b.csv",
        ".c é%20.csv",
        "_dir/d.csv",
        "_day=1/e.csv",
        "_metadata/f.csv",
    ]
    landing_dir = write_landing_files(
        tmp_path / "in box",
        {"empty.csv": b""} | {k: make_csv_file(make_order_line(k)) for k in keys},
    )
    files_df = read_landed_files(spark, landing_dir)
    audit_rows = collect_tuples(audit_files(files_df), "object_key", "valid_utf8")
    assert sorted(audit_rows) == sorted((key, True) for key in [*keys, "empty.csv"])
    for lines_df in (scan_landed_csv(files_df), read_csv_folder(spark, landing_dir)):
        assert sorted(collect_tuples(lines_df, "order_id")) == sorted(zip(keys))


def test_executor_file_listing_matches_hadoop_listing(spark, tmp_path):
    keys = ["a.csv", "_b.csv", "_held/deep/c é.csv", "day=1/d%20.csv"]
    excluded_files = {".gone.csv.crc": b"1", "e.csv._COPYING_": b"1"}
    landing_dir = write_landing_files(
        tmp_path, {"empty": b""} | dict.fromkeys(keys, b"text") | excluded_files
    )
    readers = (read_landed_files, list_overlooked)
    with patch(
        "basketworks.sources.landing.overlooked_files", side_effect=AssertionError
    ):
        executor_results = [
            sorted(collect_tuples(read(spark, landing_dir))) for read in readers
        ]
    with patch("basketworks.sources.landing._arrow_can_list", return_value=False):
        assert executor_results == [
            sorted(collect_tuples(read(spark, landing_dir))) for read in readers
        ]
    assert list(map(len, executor_results)) == [5, 3]


def test_json_type_mismatch_is_reported_as_bad_payload(spark):
    records = json.loads(make_notice_payload("1.csv"))["Records"]
    bad_key_records = [
        [{"s3": {"bucket": {"name": "drop"}, "object": {"key": k}}}]
        for k in ({"x": 1}, 1)
    ]
    invalid_records = [
        json.dumps(records),
        [json.dumps(records[0])],
        "[]",
        *bad_key_records,
    ]
    notices_df = frame(
        spark,
        [make_notice(1, json.dumps({"Records": x})) for x in invalid_records],
        ARRIVAL_NOTICES,
    )
    responses_df = check_arrivals(
        notices_df, frame(spark, [make_landed_file(1, b"")], LANDED_FILES)
    )
    assert collect_tuples(responses_df, "status_code", "error") == [
        (500, "bad_payload")
    ] * len(invalid_records)
    assert collect_tuples(parse_notification_records(notices_df), "object_key") == [
        (None,)
    ] * len(invalid_records)


@pytest.mark.parametrize(
    "read",
    [read_csv_folder, read_landed_files, partial(watch_landed_files, overlooked=None)],
)
def test_readers_reject_locale_that_would_skip_files(spark, tmp_path, read):
    with patch("basketworks.sources.files._file_name_encoding", return_value="ascii"):
        with pytest.raises(RuntimeError, match="LANG"):
            read(spark, str(tmp_path))
