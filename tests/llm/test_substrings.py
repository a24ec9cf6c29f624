"""Tests for repeated passage removal against a brute-force count of all sliding windows."""

import random
from collections import Counter

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketworks.llm.queries import repeated_passages
from basketworks.llm.queries_sql import REMOVE_REPEATED_PASSAGES_SQL
from basketworks.llm.relative_lz import find_long_factors
from basketworks.llm.substrings import remove_repeated_passages
from basketworks.session import overridden
from basketworks.sources.scratch import BROADCAST_BYTES_CONF_KEY
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
    words,
)
from tests.support.compare import assert_same_table
from tests.support.running import collect_tuples

short_word_lists = st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=25)


def sliding_windows(tokens, window):
    return [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]


def find_duplicate_word_positions(tokenized_texts, window):
    passage_counts = Counter(
        passage
        for tokens in tokenized_texts
        for passage in sliding_windows(tokens, window)
    )
    return [
        {
            start + offset
            for start, passage in enumerate(sliding_windows(tokens, window))
            if passage_counts[passage] > 1
            for offset in range(window)
        }
        for tokens in tokenized_texts
    ]


def assert_matches_brute_force(spark, texts, window):
    tokenized_texts = [(text or "").encode().split() for text in texts]
    rows = sorted(
        remove_repeated_passages(make_documents_df(spark, texts), window).collect()
    )
    for row, tokens, removed_positions in zip(
        rows,
        tokenized_texts,
        find_duplicate_word_positions(tokenized_texts, window),
        strict=True,
    ):
        assert (row.text or "").encode().split() == [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(tokens), len(removed_positions))
        assert [i for span in row.spans for i in range(*span)] == sorted(
            removed_positions
        )


@settings(max_examples=300)
@given(short_word_lists, st.lists(short_word_lists, max_size=3), st.integers(1, 6))
def test_factors_cover_exactly_the_repeated_windows(block, references, window):
    factors = find_long_factors(b" ".join(block), map(b" ".join, references), window)
    covered_positions = {i for factor in factors for i in range(*factor)}
    assert (
        covered_positions
        == find_duplicate_word_positions([block, *references], window)[0]
    )


def test_finds_repeat_across_factor_boundary():
    assert list(find_long_factors(b"a b c d e f", [b"a b c d", b"c d e"], 3)) == [
        (0, 4),
        (2, 5),
    ]


@pytest.mark.parametrize("window", [1, 8])
def test_random_small_vocabulary_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(400))) for _ in range(12)]
    assert_matches_brute_force(spark, [*texts, *EDGE_CASE_TEXTS], window)


def test_removes_injected_duplicates_with_broadcast_disabled(spark):
    cross_doc_passage = words(0, 60)
    within_doc_passage = words(1, 35)
    tokenized_texts = [
        *(
            words(seed, seed) + cross_doc_passage + words(-seed - 500, 9)
            for seed in range(2, 302)
        ),
        words(400, 100) + cross_doc_passage[:34],
        cross_doc_passage[25:] + words(401, 50),
        within_doc_passage + words(402, 60_000) + within_doc_passage,
        ["again"] * 36,
        ["once"] * 35,
    ]
    with overridden(
        spark,
        {BROADCAST_BYTES_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_matches_brute_force(
            spark, [" ".join(tokens) for tokens in tokenized_texts], 35
        )


def test_preserves_whitespace_extra_columns_and_rows_with_null_or_duplicate_ids(spark):
    texts = [
        "\tkeep  this\na b\tc \nand that ",
        "a b c",
        "x y z",
        "x y z",
        "no  id",
        None,
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, 2, 2, None, None])
    )
    result_df = remove_repeated_passages(df, window=3)
    expected = ["\tkeep  this\nand that ", "", "", "", "no  id", None]
    assert Counter(collect_tuples(result_df, "text")) == Counter(zip(expected))
    assert set(collect_tuples(result_df, *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, samples):
    data_dir = samples / "sf0.001"
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "documents.parquet")).create_view("documents")
    expected = conn.sql(REMOVE_REPEATED_PASSAGES_SQL).to_arrow_table()
    assert_same_table(repeated_passages(spark, str(data_dir)).toArrow(), expected)
