"""Tests for the two-pass shuffle, using an in-place Fisher-Yates shuffle as the reference."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, octet_length

from basketworks.llm.queries import training_shards
from basketworks.llm.sharding import (
    fisher_yates_positions,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support.running import collect_tuples, evaluate_expression


def shard_documents(df, num_shards, **options):
    return shuffle_into_shards(df, num_shards, octet_length("text"), **options)


def assert_balanced_and_contiguous(assignments, num_shards):
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_positions_match_in_place_shuffle(spark):
    rng = random.Random(0)
    sizes = [*range(1, 40), 20_000]
    cases = [[rng.randint(0, i) for i in range(size)] for size in sizes]
    cases += [[0] * 70, list(range(70)), [0, *range(69)]]
    results = evaluate_expression(
        spark, fisher_yates_positions(col("value")), cases, "array<int>"
    )
    for swaps, positions in zip(cases, results, strict=True):
        items = list(range(len(swaps)))
        for i, j in enumerate(swaps):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in positions] == list(range(len(swaps)))


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    df = make_documents_df(spark, ["text"] * 1003)
    baseline, repartitioned, reseeded = (
        sorted(
            collect_tuples(
                shard_documents(input_df, 7, seed=seed, bucket_bytes=9000).drop("text")
            )
        )
        for input_df, seed in ((df, 1), (df.repartition(5), 1), (df, 2))
    )
    assert baseline == repartitioned != reseeded
    assert_balanced_and_contiguous([row[1:] for row in baseline], 7)
    assert (
        100
        < sum(row[1] == next_row[1] for row, next_row in zip(baseline, baseline[1:]))
        < 190
    )


@pytest.mark.parametrize("texts", [(), EDGE_CASE_TEXTS * 2])
def test_edge_case_and_duplicate_rows_get_unique_slots(spark, texts):
    ids = [None if i % 4 == 0 else i % 4 for i in range(len(texts))]
    df = with_conflicting_columns(make_documents_df(spark, texts, ids)).withColumn(
        "a.map", expr("map(1, 2)")
    )
    result_df = shard_documents(df, 20)
    assert result_df.columns == df.columns and not uses_python_worker(result_df)
    assert Counter(collect_tuples(result_df, "doc_id", "text")) == Counter(
        zip(ids, texts)
    )
    assert_balanced_and_contiguous(collect_tuples(result_df, "shard", "slot"), 20)


@pytest.mark.parametrize("common_id", [None, 7])
def test_skewed_key_is_distributed_across_all_shards(spark, common_id):
    ids = [1000 + i if i % 3 else common_id for i in range(1200)]
    result_df = shard_documents(
        make_documents_df(spark, ["text"] * len(ids), ids), 8, bucket_bytes=9000
    )
    rows = collect_tuples(result_df, "doc_id", "shard", "slot")
    assert Counter(row[0] for row in rows) == Counter(ids)
    assert_balanced_and_contiguous([row[1:] for row in rows], 8)
    counts_by_shard = Counter(shard for doc_id, shard, _ in rows if doc_id == common_id)
    assert all(25 < counts_by_shard[shard] < 75 for shard in range(8))


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    df = make_documents_df(spark, map(str, range(300)))
    stored_df = write_shards(
        shard_documents(df, 3, bucket_bytes=8000), str(tmp_path / "shards")
    )
    assert sorted(collect_tuples(stored_df, "doc_id", "text")) == sorted(
        collect_tuples(df)
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(100))


@pytest.mark.parametrize("texts", [(), EDGE_CASE_TEXTS * 5])
def test_query_returns_stored_document_metadata(spark, tmp_path, texts):
    with_conflicting_columns(make_documents_df(spark, texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(collect_tuples(training_shards(spark, str(tmp_path))))
    contents = enumerate((text or "").encode() for text in texts)
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents
    ]
    assert [row[:4] for row in rows] == expected
    assert_balanced_and_contiguous([row[4:6] for row in rows], 16)
