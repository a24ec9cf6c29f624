"""Tests for byte-level BPE against tiktoken and a quadratic reference implementation."""

import itertools
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from basketworks.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from basketworks.llm.merge_trees import BpeMerger
from basketworks.llm.queries import load_standard_vocabulary, token_round_trip
from basketworks.sources.dataset import read_table
from basketworks.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support.running import collect_tuples

TOKENS = [
    bytes(token)
    for size in (2, 3, 4)
    for token in itertools.product(b"ab", repeat=size)
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def reference_bpe_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while candidates := [
        (ranks[left + right], i)
        for i, (left, right) in enumerate(itertools.pairwise(parts))
        if left + right in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


@settings(max_examples=300)
@given(
    st.lists(
        st.text("ab", max_size=40) | st.text("ab", min_size=60, max_size=140),
        max_size=8,
    ),
    st.lists(st.sampled_from(TOKENS), unique=True),
)
def test_merges_leftmost_lowest_rank_pair_first(texts, merges):
    single_bytes = [bytes([byte]) for byte in range(256)]
    ranks = {token: rank for rank, token in enumerate([*single_bytes, *merges])}
    pieces = [text.encode() for text in texts]
    expected = [reference_bpe_merge(piece, ranks) for piece in pieces]
    assert BpeMerger(ranks).ids(pieces).to_pylist() == expected


def test_encodes_mixed_length_pieces_in_one_batch(vocabulary, library_ids):
    letters = "".join(filter(str.isalpha, generate_text(3, 100)))
    texts = [
        text[:size] for size in range(140) for text in (letters, "a" * size, "é" * size)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


@settings(max_examples=500)
@given(st.text() | st.text(" \n\t\x1c\x85 's1é."))
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library_ids, text):
    token_ids = vocabulary.encode(pa.array([text]))
    assert token_ids.to_pylist() == [library_ids(text)]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode()]


def test_edge_case_long_and_duplicate_rows_round_trip(spark, library_ids):
    vocabulary = load_standard_vocabulary()
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", generate_text(0, 150_000)]
    df = with_conflicting_columns(make_documents_df(spark, texts))
    result = decode(encode(df.union(df), vocabulary), vocabulary)
    expected = [
        (doc_id, library_ids(text), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(collect_tuples(result, "doc_id", "token_ids", "decoded")) == sorted(
        expected * 2
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [[vocabulary.ranks[b"a"]], [], None, [1, -1], [10**6], [None]]
    result = decode(
        create_local_df(spark, zip(token_id_lists), "token_ids array<int>"), vocabulary
    )
    assert collect_tuples(result, "decoded") == list(
        zip([b"a", b"", b"", None, None, None])
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(
    spark, samples, library_ids
):
    sf_dir = str(samples / "sf0.001")
    expected = []
    for doc_id, text in collect_tuples(
        read_table(spark, sf_dir, "documents"), "doc_id", "text"
    ):
        token_ids = np.array(library_ids(text), "<u4")
        digests = (
            sha256(content).hexdigest()
            for content in (token_ids.tobytes(), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(collect_tuples(token_round_trip(spark, sf_dir))) == sorted(expected)
