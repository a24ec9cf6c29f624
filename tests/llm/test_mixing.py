"""Tests for raking against a dense reference implementation of iterative proportional fitting."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from basketworks.llm.mixing import Margin, sample_mixture, fit_mixture
from basketworks.llm.topics import with_tokens_and_topic
from basketworks.sources.literals import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_worker,
    with_conflicting_columns,
)
from tests.support.running import collect_tuples

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"


def compute_expected_tokens(df, group_column):
    expected_tokens = F.sum(col("n_tokens") * col("probability"))
    return dict(collect_tuples(df.groupBy(group_column).agg(expected_tokens)))


def test_probabilities_match_dense_ipf_and_sample_meets_targets(spark):
    targets = {
        "source": {"web": 0.4, "books": 0.4, None: 0.2},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {0: 0.5, 1: 0.5},
    }
    counts = np.random.default_rng(0).integers(400, 1500, (3, 2, 2))
    counts[0] *= 3
    cells = list(itertools.product(*targets.values()))
    rows = [cell for cell, count in zip(cells, counts.ravel()) for _ in range(count)]
    df = create_local_df(
        spark, ((doc_id, *cell, 10) for doc_id, cell in enumerate(rows)), SCHEMA
    )
    fitted_counts = counts.astype(float)
    for axis, shares in [*enumerate(targets.values())] * 50:
        view = np.moveaxis(fitted_counts, axis, -1)
        view *= (
            0.2 * counts.sum() * np.array([*shares.values()]) / view.sum(axis=(0, 1))
        )

    margins = [Margin(column, shares) for column, shares in targets.items()]
    result = sample_mixture(df, fit_mixture(df, margins, share=0.2))
    probabilities = {
        row[:3]: row[3] for row in collect_tuples(result, *targets, "probability")
    }
    assert probabilities == pytest.approx(
        dict(zip(cells, (fitted_counts / counts).ravel())), rel=2e-3
    )
    sampled_counts = dict(
        collect_tuples(result.where("sampled").groupBy("source").count())
    )
    expected_counts = {
        source: 0.2 * len(rows) * share for source, share in targets["source"].items()
    }
    assert sampled_counts == pytest.approx(expected_counts, rel=0.08)
    assert not uses_python_worker(result)


def test_fully_samples_scarce_source_and_excludes_unlisted_source(spark):
    tokens_by_source = {"rare": 10, "web": 1000, "books": 600, "spam": 390}
    rows = [
        (doc_id, source, "en", 0, n_tokens)
        for doc_id, (source, n_tokens) in enumerate(tokens_by_source.items())
    ]
    df = create_local_df(spark, rows, SCHEMA)
    mixture = fit_mixture(
        df, [Margin("source", {"rare": 1, "web": 2, "books": 1, "absent": 5})]
    )
    expected = {"rare": 10, "web": 660, "books": 330, "spam": 0}
    assert compute_expected_tokens(
        sample_mixture(df, mixture), "source"
    ) == pytest.approx(expected)


def test_reports_conflicting_targets(spark, caplog):
    df = create_local_df(
        spark, [(1, "web", "en", 0, 100), (2, "books", "de", 0, 100)], SCHEMA
    )
    margins = [
        Margin("lang", {"en": 1, "de": 3}),
        Margin("source", {"web": 3, "books": 1}),
    ]
    mixture = fit_mixture(df, margins)
    assert mixture.error == pytest.approx(0.5) and "missed" in caplog.text
    tokens_by_source = compute_expected_tokens(sample_mixture(df, mixture), "source")
    assert tokens_by_source == pytest.approx({"web": 75, "books": 25})


@pytest.mark.parametrize("rows", [[], [(None,) * 5] * 2 + [(1, "web", None, 0, 8)] * 2])
def test_handles_nulls_duplicates_and_conflicting_columns(spark, rows):
    df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    result = sample_mixture(
        df, fit_mixture(df, [Margin("source", exponent=0.0), Margin("cell")])
    )
    assert sorted(collect_tuples(result, "probability", "cell")) == [
        (0.5, "mine")
    ] * len(rows)


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = [
        "gardening",
        "the astronomy of gardening and gardening tools",
        *EDGE_CASE_TEXTS,
    ]
    annotated_df = with_tokens_and_topic(
        with_conflicting_columns(make_documents_df(spark, texts)), topics=1000
    )
    token_counts, topics = zip(*collect_tuples(annotated_df, "n_tokens", "topic"))
    assert token_counts == (1, 7, 0, 0, 0, 1, 2, 3, 7, 1)
    assert topics[0] == topics[1] is not None and set(topics[2:8]) == {None}
    assert not uses_python_worker(annotated_df)
