"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import re
import string

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from basketworks.llm.bit_slices import find_hamming_pairs
from basketworks.llm.queries import near_duplicate_documents
from basketworks.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from basketworks.sources.dataset import read_table
from basketworks.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    label_connected_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support.running import collect_tuples

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count, flips):
    rng = np.random.default_rng(count)
    fingerprints = rng.choice(rng.integers(0, 2**64, 6, np.uint64), count)
    for _ in range(flips):
        should_flip, bit_positions = (
            rng.integers(0, limit, count, np.uint64) for limit in (2, 64)
        )
        fingerprints ^= should_flip << bit_positions
    return fingerprints


def pairwise_hamming_distances(fingerprints):
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints)


def test_fingerprints_match_reference_simhash():
    for text in (*EDGE_CASE_TEXTS, "A b C d É", generate_text(1), "a b " * 40_000):
        assert compute_fingerprint((text or "").encode(), 4) == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 8])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = make_clustered_fingerprints(330, flips=6)
    bucket_sizes = [1, 63, 64, 2, 200]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    expected = np.triu(pairwise_hamming_distances(fingerprints) <= radius, 1) & (
        bucket_ends[:, None] == bucket_ends
    )
    assert sorted(zip(*find_hamming_pairs(fingerprints, bucket_ends, radius))) == list(
        zip(*np.nonzero(expected))
    )


def test_skewed_buckets_preserve_connected_components(spark):
    fingerprints = np.unique(make_clustered_fingerprints(900, flips=9))
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    df = create_local_df(spark, zip(signed_fingerprints), "fingerprint long")
    adjacency = np.zeros((len(fingerprints), len(fingerprints)), bool)
    for edge in collect_tuples(link_fingerprints(df, radius=4, tile_size=16)):
        src, dst = map(signed_fingerprints.index, edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    assert label_connected_components(adjacency) == label_connected_components(
        pairwise_hamming_distances(fingerprints) <= 4
    )


def test_query_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    ids, texts = zip(
        *sorted(
            collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
        )
    )
    fingerprints = [reference_simhash(text) for text in texts]
    roots = label_connected_components(
        pairwise_hamming_distances(np.array(fingerprints, np.uint64)) <= 4
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(ids, fingerprints, roots)
    ]
    assert sorted(collect_tuples(near_duplicate_documents(spark, data_dir))) == expected


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        *((doc_id, generate_text(1).upper()) for doc_id in range(100, 600)),
        *[(7, generate_text(1))] * 2,
        (7, generate_text(2)),
        (None, generate_text(2)),
        *[(None, generate_text(3))] * 2,
        (8, None),
        (9, " "),
    ]
    ids, texts = zip(*rows)
    df = with_conflicting_columns(make_documents_df(spark, texts, ids))
    deduped_df = drop_near_duplicates(df)
    expected = [
        (7, generate_text(1)),
        (7, generate_text(2)),
        (None, generate_text(3)),
        (8, None),
    ]
    assert deduped_df.columns == df.columns
    assert sorted(collect_tuples(deduped_df, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
