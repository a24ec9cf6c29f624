"""Helpers for building small test corpora and embedding sets. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from basketworks.sources.literals import create_local_df

SYLLABLES = (
    "ba",
    "ne",
    "ti",
    "ko",
    "lu",
    "mar",
    "sen",
    "dor",
    "vil",
    "pa",
    "ri",
    "ous",
)
FUNCTION_WORDS = ("the", "of", "and", "a", "to", "in")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "1234 5678 ?!",
    "no break here \x00 \x1c İstanbul ß 日本語 🙂",
    "x" * 50_000,
)

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "_key",
        "cell",
        "group",
        "count",
        "bucket",
        "record",
        "offset",
        "words",
        "factors",
    ),
    *(
        "document",
        "label",
        "score",
        "kept",
        "shard",
        "slot",
        "probability",
        "topic",
        "_rank",
    ),
)


def words(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    """Generate random words from ``syllables``, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences that mix random words with function words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice([rng.choice(FUNCTION_WORDS), word, word])
        for word in words(seed, n_words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs starting at 0."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_local_df(spark, rows, "doc_id long, text string")


def make_embeddings_df(
    spark: SparkSession, vectors: Iterable, ids: Iterable | None = None
) -> DataFrame:
    """Create an embeddings DataFrame with the given IDs, or sequential IDs starting at 0."""
    embeddings = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    rows = enumerate(embeddings) if ids is None else zip(ids, embeddings, strict=True)
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan contains a Python, pandas or Arrow operator."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
