"""Score text toxicity with logistic regression over hashed word n-grams and skip-grams."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from basketworks.llm.arrays import combine
from basketworks.llm.ftrl import (
    FeatureExtractor,
    LinearScorer,
    TrainingConfig,
    fit_scorer,
)
from basketworks.llm.words import Words

_MAX_SKIPPED_WORDS = 2


def fit_toxicity_model(
    examples: DataFrame,
    label_col: str = "toxic",
    config: TrainingConfig = TrainingConfig(),
) -> LinearScorer:
    """Train on at most ``config.sample`` rows, using only ``text`` and a 0/1 label.

    Features are binary, so an insult has the same weight regardless of document length.
    Rows with a missing text or label are dropped, and duplicate rows count once.
    """
    labelled = examples.select("text", col(label_col).alias("label"))
    return fit_scorer(
        labelled, FeatureExtractor(_extract_skip_grams, _binary_term_frequency), config
    )


def score_toxicity(
    documents: DataFrame, model: LinearScorer, threshold: float = 0.7
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Every row is scored on its full text, without a shuffle. Null and empty texts get the same
    score as a text with no known words.
    """
    is_toxic = col("score") >= threshold
    return model.score(documents).withColumn("predicted", is_toxic.cast("int"))


def _extract_skip_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes of unigrams, bigrams, and pairs that skip one or two words."""
    words = Words.terms(texts)
    text_indices = words.text_numbers()
    hashes = words.hashes()
    feature_text_indices = [text_indices]
    feature_hashes = [hashes]
    for distance in range(1, _MAX_SKIPPED_WORDS + 2):
        left_hashes = hashes if distance == 1 else ~hashes
        in_same_text = text_indices[:-distance] == text_indices[distance:]
        feature_text_indices.append(text_indices[distance:][in_same_text])
        feature_hashes.append(
            combine(left_hashes[:-distance], hashes[distance:])[in_same_text]
        )
    return np.concatenate(feature_text_indices), np.concatenate(feature_hashes)


def _binary_term_frequency(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.ones(len(counts), np.float32)
