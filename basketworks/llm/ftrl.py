"""Sparse logistic regression over hashed text features, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad click prediction: a view from the trenches" (2013).
Spark partitions the examples across learners of bounded size and averages their weights. Features
use the full 64-bit hash, because a long text would collide with every bucket of a small table.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from basketworks.llm.arrays import find_runs
from basketworks.llm.batches import prepare_workers, with_arrow_columns
from basketworks.llm.sampling import SampleLimit, sample_training_data

_BIAS_KEY = np.uint64(0)
_LEARNER_BYTES = 8 * 1024 * 1024
_TEXT_BATCH_SIZE = 256
_MIN_OCCURRENCES = 2
_LOG_COUNT_RATIO_SMOOTHING = 20.0


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts texts to sparse feature vectors.

    ``occurrences`` returns the text index and hash of every feature occurrence in a batch.
    ``value`` computes a feature's value from its count in a text and that text's total count.
    """

    occurrences: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    value: Callable[[np.ndarray, np.ndarray], np.ndarray]

    def entries(
        self, texts: pa.Array, feature_index: pd.Index
    ) -> tuple[np.ndarray, ...]:
        """Return COO arrays (text index, position in ``feature_index``, value), sorted by text."""
        text_indices, keys = self.occurrences(texts)
        indices = feature_index.get_indexer(keys)
        is_known = indices >= 0
        flat_indices = np.sort(
            text_indices[is_known] * len(feature_index) + indices[is_known]
        )
        starts, counts = find_runs(flat_indices)
        rows, indices = np.divmod(flat_indices[starts], len(feature_index))
        return rows, indices, self.value(counts, np.bincount(text_indices)[rows])


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``. A
    weight stays zero until the magnitude of its FTRL accumulator exceeds ``l1``. Each step drops
    a ``dropout`` fraction of the features, so rare features are learned even when a common one
    already predicts the label. ``sample`` limits the training data, and ``max_weights`` limits
    the size of the broadcast model.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 6
    dropout: float = 0.5
    sample: SampleLimit = SampleLimit(rows=200_000, text_bytes=64 * 1024 * 1024)
    max_weights: int = 200_000
    seed: int = 0


@dataclass(frozen=True)
class LinearScorer:
    """A fitted linear model, stored as non-zero weights keyed by feature hash."""

    features: FeatureExtractor
    keys: pd.Index
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 per text. Null or empty texts use only the bias."""
        rows, indices, values = self.features.entries(texts, self.keys)
        return logistic(
            self.bias + np.bincount(rows, self.weights[indices] * values, len(texts))
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``score`` with the predicted probability for each row's full ``text``."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return with_arrow_columns(
            documents,
            lambda texts: [broadcast_model.value.probabilities(texts)],
            ["text"],
            "score double",
        )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_scorer(
    examples: DataFrame, extractor: FeatureExtractor, config: TrainingConfig
) -> LinearScorer:
    """Fit a scorer on ``text`` and ``label`` (a probability), dropping rows where either is null.

    If there are no examples, the scorer returns 0.5 for every text.
    """
    prepare_workers(examples.sparkSession)
    labelled = examples.select("text", col("label").cast("double")).dropna()
    sample = sample_training_data(labelled, config.sample, config.seed)
    num_learners = max(1, math.ceil(sample.size_bytes / _LEARNER_BYTES))
    averaged = (
        sample.frame.groupBy(pmod(xxhash64("text"), lit(num_learners)))
        .applyInArrow(
            lambda group: _fit_weights(group, extractor, config),
            "key long, weight double",
        )
        .groupBy("key")
        .agg((F.sum("weight") / num_learners).alias("weight"))
        .orderBy(col("key") != int(_BIAS_KEY), F.abs("weight").desc(), "key")
        .limit(config.max_weights + 1)
        .toArrow()
    )
    keys = averaged["key"].to_numpy().view(np.uint64)
    weights = averaged["weight"].to_numpy()
    is_bias = keys == _BIAS_KEY
    bias = float(weights[is_bias].sum())
    return LinearScorer(extractor, pd.Index(keys[~is_bias]), weights[~is_bias], bias)


def _fit_weights(
    examples: pa.Table, extractor: FeatureExtractor, config: TrainingConfig
) -> pa.Table:
    sorted_examples = examples.sort_by([("text", "ascending"), ("label", "ascending")])
    batches = [batch["text"] for batch in sorted_examples.to_batches(_TEXT_BATCH_SIZE)]
    feature_index = _build_feature_index(batches, extractor)
    vectors = []
    for texts in batches:
        rows, indices, values = extractor.entries(texts, feature_index)
        offsets = np.searchsorted(rows, np.arange(1, len(texts)))
        vectors += zip(np.split(indices, offsets), np.split(values, offsets))
    labels = sorted_examples["label"].to_numpy()
    scale = np.append(
        _compute_log_count_ratios(vectors, labels, len(feature_index)), 1.0
    )
    with_bias = [
        (np.append(indices, len(feature_index)), np.append(values, 1))
        for indices, values in vectors
    ]
    weights = _run_ftrl_proximal(with_bias, labels, scale, config)
    keys = np.append(feature_index.to_numpy(), _BIAS_KEY).view(np.int64)
    is_nonzero = weights != 0
    return pa.table({"key": keys[is_nonzero], "weight": weights[is_nonzero]})


def _build_feature_index(
    batches: list[pa.Array], extractor: FeatureExtractor
) -> pd.Index:
    keys = np.concatenate([extractor.occurrences(texts)[1] for texts in batches])
    keys.sort()
    shifted_keys = keys[_MIN_OCCURRENCES - 1 :]
    frequent_keys = shifted_keys[shifted_keys == keys[: len(shifted_keys)]]
    return pd.Index(frequent_keys[find_runs(frequent_keys)[0]])


def _compute_log_count_ratios(
    vectors: list, labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's absolute naive Bayes log-count ratio (Wang and Manning, 2012)."""
    counts = np.zeros((2, num_features))
    for (indices, _), label in zip(vectors, labels):
        counts[0, indices] += 1 - label
        counts[1, indices] += label
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative, positive = np.log(
        counts * totals.sum() / totals + _LOG_COUNT_RATIO_SMOOTHING
    )
    return np.abs(positive - negative)


def _run_ftrl_proximal(
    vectors: list, labels: np.ndarray, scale: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train on features multiplied by ``scale`` and return weights for the unscaled features."""

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        numerator = np.clip(z, -config.l1, config.l1) - z
        return numerator / ((config.beta + sqrt_n) / config.alpha + config.l2)

    z, sqrt_n = np.zeros((2, len(scale)))  # Accumulators, named as in McMahan et al.
    rng = np.random.default_rng(config.seed)
    for _ in range(config.epochs):
        for i in rng.permutation(len(labels)):
            indices, values = vectors[i]
            keep_mask = np.append(rng.random(len(indices) - 1) >= config.dropout, True)
            indices = indices[keep_mask]
            values = values[keep_mask] * scale[indices]
            old_sqrt_n = sqrt_n[indices]
            weights = compute_weights(z[indices], old_sqrt_n)
            gradient = (logistic(weights @ values) - labels[i]) * values
            sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[indices] += gradient - (new_sqrt_n - old_sqrt_n) / config.alpha * weights
    return compute_weights(z, sqrt_n) * scale
