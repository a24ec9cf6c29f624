"""Tests for the corpus pipeline stages on a corpus with injected data quality issues."""

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from basketworks.llm.bpe import decode
from basketworks.llm.queries import load_standard_vocabulary
from basketworks.sources.literals import create_local_df
from basketworks.sources.scratch import written
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support.running import collect_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SHARED_PASSAGE = generate_text(-1000, 60)
CLEAN_TEXTS = {doc_id: generate_text(doc_id) for doc_id in range(200)}
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id).upper().replace(" ", "!! ")
    for doc_id in range(200, 230)
}
NEAR_DUPLICATE_TEXTS = {
    doc_id: CLEAN_TEXTS[0].replace(" ", "  ") for doc_id in range(230, 240)
}
SHARED_PASSAGE_TEXTS = {
    doc_id: f"{generate_text(doc_id)}\n{SHARED_PASSAGE}" for doc_id in range(240, 245)
}
TEXTS = (
    CLEAN_TEXTS
    | LOW_QUALITY_TEXTS
    | NEAR_DUPLICATE_TEXTS
    | SHARED_PASSAGE_TEXTS
    | {245: SHARED_PASSAGE, 246: None, 247: ""}
)


def make_corpus_df(spark, id_text_pairs):
    rows = [
        (
            doc_id,
            text,
            ("en", "de", None)[i % 3],
            "web" if i % 5 else None,
            len(text or ""),
        )
        for i, (doc_id, text) in enumerate(id_text_pairs)
    ]
    return create_local_df(spark, rows, SCHEMA)


def test_chained_stages_produce_expected_outputs(spark):
    stage_dfs = [with_conflicting_columns(make_corpus_df(spark, TEXTS.items()))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(written(stage(spark, stage_dfs[-1], "")))
    input_df, *filtered_dfs, encoded_df = stage_dfs
    assert all(df.dtypes == input_df.dtypes for df in filtered_dfs)
    after_quality, after_near_dedup, after_substring_dedup, after_mixing = (
        dict(collect_tuples(df, "doc_id", "text")) for df in filtered_dfs
    )
    assert (
        after_quality
        == CLEAN_TEXTS
        | NEAR_DUPLICATE_TEXTS
        | SHARED_PASSAGE_TEXTS
        | {245: SHARED_PASSAGE}
    )
    assert after_near_dedup == CLEAN_TEXTS | SHARED_PASSAGE_TEXTS | {
        245: SHARED_PASSAGE
    }
    assert after_substring_dedup == CLEAN_TEXTS | {
        doc_id: text.removesuffix(SHARED_PASSAGE)
        for doc_id, text in SHARED_PASSAGE_TEXTS.items()
    }
    assert filtered_dfs[2].where(length("text") != col("n_chars")).isEmpty()
    assert (
        after_mixing.items() < after_substring_dedup.items()
        and 0.4 < len(after_mixing) / len(after_substring_dedup) < 0.6
    )
    decoded_rows = collect_tuples(
        decode(encoded_df, load_standard_vocabulary()), "doc_id", "decoded"
    )
    assert {doc_id: text.decode() for doc_id, text in decoded_rows} == after_mixing


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_duplicate_rows(spark, name, stage):
    id_text_pairs = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1)),
        (None, None),
        (20, generate_text(2)),
    ] * 2
    output_ids = [
        row.doc_id
        for row in stage(
            spark, with_conflicting_columns(make_corpus_df(spark, id_text_pairs)), ""
        ).collect()
    ]
    assert set(output_ids) <= dict(id_text_pairs).keys() and 0 < len(output_ids) <= len(
        id_text_pairs
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_corpus_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "n_tokens", "token_ids"]
    assert result.isEmpty()
