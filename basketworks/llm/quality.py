"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. A label model estimates their
reliability, and its posteriors train a hashed linear scorer, which also covers documents on which
the labelling functions abstain.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from basketworks.llm.arrays import combine, find_runs, mix64
from basketworks.llm.batches import with_arrow_columns
from basketworks.llm.ftrl import (
    FeatureExtractor,
    LinearScorer,
    TrainingConfig,
    fit_scorer,
)
from basketworks.llm.sampling import SampleLimit, sample_training_data
from basketworks.llm.weak_labels import LabelModel, fit_label_model
from basketworks.llm.words import Words

DEFAULT_TRAINING_CONFIG = TrainingConfig(
    alpha=4.0,
    l1=0.1,
    epochs=4,
    dropout=0.2,
    sample=SampleLimit(200_000, 40 * 1024 * 1024),
)

_LOWER, _UPPER, _DIGIT, _NON_ASCII, _STOP, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(7)
)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, 0),
    **dict.fromkeys(string.ascii_lowercase, _LOWER),
    **dict.fromkeys(string.ascii_uppercase, _UPPER),
    **dict.fromkeys(string.digits, _DIGIT),
    **dict.fromkeys(".!?", _STOP),
    **dict.fromkeys(",;:'\"()-", _PUNCTUATION),
}
_BYTE_CLASSES = bytes(
    _NON_ASCII if byte > 0x7F else _CHAR_CLASSES.get(chr(byte), _SYMBOL)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_MIN_WORDS_FOR_NEGATIVE_VOTE = 20
# Added to the term frequency denominator so that short texts provide only weak evidence.
_FEATURE_COUNT_SMOOTHING = 60


@dataclass(frozen=True)
class LabellingFunction:
    """Labels a text bad when a metric is below one threshold, and good when above another."""

    bad_below: float
    good_above: float = np.inf

    def vote(self, metric: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return 1 (good), -1 (bad) or 0 (abstain) per text. Short texts are never labelled bad."""
        is_bad = (metric < self.bad_below) & (
            word_counts >= _MIN_WORDS_FOR_NEGATIVE_VOTE
        )
        return (metric > self.good_above).astype(np.int32) - is_bad


LABELLING_FUNCTIONS = {
    "calm_case": LabellingFunction(bad_below=0.6),
    "few_symbols": LabellingFunction(bad_below=0.8),
    "no_stutter": LabellingFunction(bad_below=0.7),
    "variety": LabellingFunction(bad_below=0.7),
    "plain_words": LabellingFunction(bad_below=0.65, good_above=0.8),
    "function_words": LabellingFunction(bad_below=0.1, good_above=0.2),
    "sentences": LabellingFunction(bad_below=0.015, good_above=0.04),
}


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the scorer trained on its posteriors."""

    labels: LabelModel
    scorer: LinearScorer


def with_votes(documents: DataFrame) -> DataFrame:
    """Add or replace a column for each of ``LABELLING_FUNCTIONS``, with its vote on ``text``."""
    schema = ", ".join(f"{name} int" for name in LABELLING_FUNCTIONS)
    return with_arrow_columns(documents, _compute_votes, ["text"], schema)


def fit_quality_model(
    documents: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> QualityModel:
    """Fit the label model on all texts, and the scorer on a sample limited by ``config.sample``."""
    texts = documents.select("text").dropna()
    label_model = fit_label_model(with_votes(texts), list(LABELLING_FUNCTIONS))
    sample = sample_training_data(texts, config.sample, config.seed + 1).frame
    examples = with_votes(sample).select("text", label_model.posterior().alias("label"))
    return QualityModel(
        label_model,
        fit_scorer(
            examples,
            FeatureExtractor(_extract_word_features, _sqrt_term_frequency),
            config,
        ),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``kept`` (whether the score meets the threshold).

    Every row, including duplicates, is scored on its full text. Null and blank texts score 0.
    """
    score = when(col("text").rlike(r"\S"), col("score")).otherwise(0.0)
    return model.scorer.score(documents).withColumns(
        {"score": score, "kept": score >= threshold}
    )


@dataclass(frozen=True)
class _Looks:
    """Word shape features for a batch of texts.

    Holds the character classes of each word and of its first and last bytes, and whether it is
    short or repeats the previous word.
    """

    words: Words
    numbers: np.ndarray
    hashes: np.ndarray
    classes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    is_short: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Looks":
        words = Words.between_spaces(texts)
        text_indices = words.text_numbers()
        hashes = words.hashes()
        byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
        repeats = np.zeros(len(hashes), bool)
        repeats[1:] = (hashes[1:] == hashes[:-1]) & (
            text_indices[1:] == text_indices[:-1]
        )
        return cls(
            words,
            text_indices,
            hashes,
            classes=np.bitwise_or.reduceat(byte_classes, words.starts),
            first=byte_classes[words.starts],
            last=byte_classes[words.ends - 1],
            is_short=words.ends - words.starts <= _SHORT_WORD_BYTES,
            repeats=repeats,
        )

    def has(self, class_mask: int) -> np.ndarray:
        return self.classes & class_mask != 0

    def share(self, word_mask: np.ndarray) -> np.ndarray:
        counts = self.words.counts
        return np.bincount(self.numbers[word_mask], minlength=len(counts)) / np.maximum(
            counts, 1
        )

    def variety(self) -> np.ndarray:
        """Return each text's log type-token ratio, which is largely independent of its length."""
        counts = self.words.counts
        text_word_keys = np.sort(
            self.numbers << 32 | (self.hashes >> np.uint64(32)).view(np.int64)
        )
        distinct_counts = np.bincount(
            text_word_keys[find_runs(text_word_keys)[0]] >> 32, minlength=len(counts)
        )
        return np.log1p(distinct_counts) / np.log1p(np.maximum(counts, 1))


def _compute_votes(texts: pa.Array) -> list[np.ndarray]:
    features = _Looks.of(texts)
    is_all_caps = features.has(_UPPER) & ~features.has(_LOWER)
    is_plain = features.has(_LOWER | _NON_ASCII) & ~(
        features.has(_SYMBOL | _DIGIT) | is_all_caps | features.repeats
    )
    starts_sentence = (
        is_plain & (features.first != _LOWER) & (np.roll(features.last, 1) == _STOP)
    )
    # Short-word and sentence heuristics only apply to Latin script; a NaN metric abstains.
    latin_mask = np.where(
        features.share(features.has(_NON_ASCII) & ~features.has(_LOWER)) < 0.7,
        1,
        np.nan,
    )
    metrics = {
        "calm_case": 1 - features.share(is_all_caps),
        "few_symbols": 1 - features.share(features.has(_SYMBOL)),
        "no_stutter": 1 - features.share(features.repeats),
        "variety": features.variety(),
        "plain_words": features.share(is_plain),
        "function_words": features.share(is_plain & features.is_short) * latin_mask,
        "sentences": features.share(starts_sentence) * latin_mask,
    }
    return [
        rule.vote(metrics[name], features.words.counts)
        for name, rule in LABELLING_FUNCTIONS.items()
    ]


def _extract_word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and feature hashes for words, word shapes and shape bigrams."""
    features = _Looks.of(texts)
    shapes = np.zeros(len(features.hashes), np.uint64)
    for feature in (
        features.classes,
        features.first,
        features.last,
        features.is_short,
        features.repeats,
    ):
        shapes = shapes << np.uint64(8) | feature
    shapes = mix64(shapes)
    is_same_text = features.numbers[1:] == features.numbers[:-1]
    bigrams = combine(shapes[:-1], shapes[1:])[is_same_text]
    text_indices = [
        features.numbers,
        features.numbers,
        features.numbers[1:][is_same_text],
    ]
    return np.concatenate(text_indices), np.concatenate(
        [features.hashes, shapes, bigrams]
    )


def _sqrt_term_frequency(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / (totals + _FEATURE_COUNT_SMOOTHING))
