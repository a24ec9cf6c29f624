"""Pipeline that turns raw documents into a clean, balanced, tokenized training corpus.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from basketworks.llm import bpe
from basketworks.llm.mixing import sample_mixture, fit_mixture
from basketworks.llm.quality import fit_quality_model, score_quality
from basketworks.llm.queries import (
    DOCUMENTS_TABLE,
    MIXTURE_MARGINS,
    load_standard_vocabulary,
)
from basketworks.llm.simhash import drop_near_duplicates
from basketworks.llm.substrings import remove_repeated_passages
from basketworks.llm.topics import with_tokens_and_topic
from basketworks.sources.dataset import read_table
from basketworks.sources.scratch import Workspace, ensure_min_partitions


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    texts = ensure_min_partitions(_pack_operator_inputs(docs, "text"))
    return (
        score_quality(texts, fit_quality_model(texts))
        .where("kept")
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID per near-duplicate cluster; blank texts form one cluster."""
    return drop_near_duplicates(ensure_min_partitions(docs), shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 35-word passages, and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified texts. Null, blank and unaffected texts are unchanged.
    """
    deduplicated_df = remove_repeated_passages(
        ensure_min_partitions(_pack_operator_inputs(docs, "doc_id", "text")), window=35
    )
    document = col("document").withField("text", col("text"))
    is_unchanged = col("n_removed") == 0
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
        document = document.withField("n_chars", n_chars)
    filtered_df = deduplicated_df.where(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    return filtered_df.select(document.alias("document")).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic; null is its own category."""
    annotated_df = with_tokens_and_topic(
        _pack_operator_inputs(docs, "doc_id", "text", "source", "lang")
    )
    return (
        sample_mixture(annotated_df, fit_mixture(annotated_df, MIXTURE_MARGINS))
        .where("sampled")
        .select("document.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, language, source and BPE tokens; null text yields no tokens."""
    encoded_df = bpe.encode(ensure_min_partitions(docs), load_standard_vocabulary())
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized to shared storage and kept until the next is fully written.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS_TABLE)
    workspace = Workspace(spark, keep=1)
    for _, stage in STAGES:
        docs = workspace.written(stage(spark, docs, sf_dir))
    return docs


def _pack_operator_inputs(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select the inputs and pack the full row in a struct so operator outputs can't replace it."""
    return docs.select(*input_columns, struct("*").alias("document"))
