"""Queries that run each corpus operator over a full input table with production settings."""

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    format_string,
    ifnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from basketworks.llm import bpe
from basketworks.llm.batches import Columns, list_rows, with_arrow_columns
from basketworks.llm.embedding_dedup import find_near_duplicate_vectors
from basketworks.llm.graph_search import search_graph
from basketworks.llm.language import fit_language_model, identify_languages
from basketworks.llm.mixing import Margin, sample_mixture, fit_mixture
from basketworks.llm.neighbour_graph import build_graph
from basketworks.llm.quality import fit_quality_model, score_quality
from basketworks.llm.sharding import shuffle_into_shards, write_shards
from basketworks.llm.simhash import find_near_duplicate_groups
from basketworks.llm.substrings import remove_repeated_passages
from basketworks.llm.topics import with_tokens_and_topic
from basketworks.llm.toxicity import fit_toxicity_model, score_toxicity
from basketworks.sources.dataset import read_table
from basketworks.sources.scratch import (
    measure,
    new_scratch_path,
    ensure_min_partitions,
    written,
)

DOCUMENTS_TABLE = "documents"
EMBEDDINGS_TABLE = "embeddings"
LABELS_TABLE = "labels"

# Large sources are downweighted the most, then large languages, then large topics.
MIXTURE_MARGINS = (
    Margin("topic", exponent=0.9),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)


def load_standard_vocabulary(directory: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level BPE vocabulary from ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_rank_file(
        os.path.join(directory, "byte_bpe_50k.tiktoken")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS_TABLE)
    queries = embeddings.where(col("vec_id") % 20 == 0)
    return search_graph(build_graph(embeddings), queries, k=20).neighbours


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a hash of each remaining text."""
    normalized_text = trim(regexp_replace(_text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_passages(_read_documents(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and outcome in a balanced 50% token sample."""
    annotated = with_tokens_and_topic(read_table(spark, data_dir, DOCUMENTS_TABLE))
    metadata = written(
        annotated.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return sample_mixture(metadata, fit_mixture(metadata, MIXTURE_MARGINS))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=4, radius=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, data_dir, LABELS_TABLE)
        .where(~held_out)
        .select("doc_id", "toxic")
    )
    model = fit_toxicity_model(documents.join(measure(labels).lookup, "doc_id"))
    scored = score_toxicity(documents, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity of at least 0.93 and mark which to keep."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS_TABLE)
    return find_near_duplicate_vectors(embeddings, threshold=0.93, within="label")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    vocabulary = load_standard_vocabulary()
    decoded = bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    )
    return with_arrow_columns(
        decoded, _hash_token_ids, ["token_ids"], "ids_sha256 string"
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle and write the documents to 16 shards balanced by row count; return a manifest."""
    size = octet_length(_text_or_empty()).cast("long") + 1
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, DOCUMENTS_TABLE), shards=16, size=size
    )
    return write_shards(sharded, new_scratch_path(spark, "shards")).select(
        "doc_id",
        size.alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using weak supervision and flag those to keep."""
    documents = _read_documents(spark, data_dir)
    return score_quality(documents, fit_quality_model(documents)).select(
        "doc_id", "score", "kept"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(2, of=4)
    model = fit_language_model(
        read_table(spark, data_dir, DOCUMENTS_TABLE).where(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, DOCUMENTS_TABLE).select("doc_id", "text")
    )


def _text_or_empty() -> Column:
    return ifnull("text", lit(""))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _hash_token_ids(ids: pa.Array) -> Columns:
    return [[sha256(row.astype("<u4")).hexdigest() for row in list_rows(ids)]]
