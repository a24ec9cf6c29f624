"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. An SVM trained on just two closely related languages can use all its weights to
distinguish them. Spark fits each SVM in a separate task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from basketworks.llm.batches import (
    list_rows,
    prepare_workers,
    text_bytes,
    with_arrow_columns,
)
from basketworks.llm.ftrl import logistic
from basketworks.llm.sampling import SampleLimit, sample_training_data
from basketworks.llm.words import normalize_texts
from basketworks.sources.literals import create_local_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Unlisted languages are grouped into one additional family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-iranian": ("bn", "fa", "gu", "hi", "mr", "ne", "pa", "ur"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}

_OTHER_FAMILY = "other"
_HAS_LETTER = r"\p{L}"
_MAX_HASH_BITS = 18
_WEIGHT_BYTES = 4
# Odd hash multipliers, keyed by n-gram length.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_LETTERS_ONLY = bytes(
    byte * (byte > 0x7F or chr(byte).isalpha()) for byte in range(256)
)
_CHUNK_BYTES = (16, 40, 100, 250)
_EPOCHS = 3
_SVM_COST = 0.3
_MARGIN_SCALE = 3.0
_SVM_SCHEMA = "match long, weights array<float>"


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of classes in ``names``; the first of each pair is positive."""

    names: list[str]
    machines: dict[tuple[str, str], np.ndarray]
    slot_bits: int

    def play(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top-voted class and a confidence from that class's minimum margin."""
        votes = np.zeros((len(self.names), len(texts)))
        min_margins = np.full(votes.shape, np.inf)
        ngrams = _Grams.of(texts, self.slot_bits) if self.machines else None
        for pair, weights in self.machines.items():
            margins = ngrams.margins(weights)
            for class_idx, class_margins in zip(
                map(self.names.index, pair), (margins, -margins)
            ):
                votes[class_idx] += class_margins > 0
                min_margins[class_idx] = np.minimum(
                    min_margins[class_idx], class_margins
                )
        confidence = logistic(_MARGIN_SCALE * min_margins)
        predictions = np.argmax(votes + confidence / 2, axis=0)
        return (
            np.array(self.names, object)[predictions],
            confidence[predictions, np.arange(len(texts))],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, plus one language classifier per family."""

    families: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and the product of the two stages' confidence scores."""
        languages = np.full(len(texts), UNDETERMINED, object)
        if not self.within:
            return languages, np.zeros(len(texts))
        normalized = text_bytes(normalize_texts(texts))
        families, scores = self.families.play(normalized)
        for family in set(families):
            rows = np.flatnonzero(families == family)
            languages[rows], confidence = self.within[family].play(
                [normalized[i] for i in rows]
            )
            scores[rows] *= confidence
        return languages, scores


def fit_language_model(
    examples: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    per_language_limit: SampleLimit = SampleLimit(rows=20_000, text_bytes=1024 * 1024),
    model_bytes: int = 64 * 1024 * 1024,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model using only ``text`` and ``lang``, sampling up to ``per_language_limit``.

    Rows with a null language or no letters are dropped, and duplicate rows count once.
    Each SVM takes 1 MiB, or uses fewer hash buckets if the total would exceed ``model_bytes``.
    """
    prepare_workers(examples.sparkSession)
    valid_examples = (
        examples.select("text", "lang").dropna().where(col("text").rlike(_HAS_LETTER))
    )
    sample = sample_training_data(
        valid_examples, per_language_limit, seed, strata=["lang"]
    ).frame
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family = defaultdict(list)
    for (code,) in sorted(sample.select("lang").distinct().collect()):
        codes_by_family[family_by_code.get(code, _OTHER_FAMILY)].append(code)

    class_maps = [
        codes_by_family,
        *({code: [code] for code in codes} for codes in codes_by_family.values()),
    ]
    family_classifier, *language_classifiers = _fit_one_vs_one_classifiers(
        sample, class_maps, model_bytes, seed
    )
    return LanguageModel(
        family_classifier, dict(zip(codes_by_family, language_classifiers))
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (0 to 1), predicted from each row's full text.

    Texts that are null or have no letters get "und" and 0, as do all texts if the model is empty.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    predictions = with_arrow_columns(
        documents, lambda texts: broadcast_model.value.predict(texts), ["text"], schema
    )
    has_letter = col("text").rlike(_HAS_LETTER)
    return predictions.withColumns(
        {
            "lang_pred": when(has_letter, col("lang_pred")).otherwise(UNDETERMINED),
            "score": when(has_letter, col("score")).otherwise(0.0),
        }
    )


@dataclass(frozen=True)
class _Grams:
    """Hashed n-grams at each byte offset of a text batch. Those without letters map to bucket 0."""

    slots: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], hash_bits: int) -> "_Grams":
        separator = b" " * max(_NGRAM_HASH_MULTIPLIERS)
        data = (b" " + separator.join([*texts, separator])).translate(_LETTERS_ONLY)
        offsets = np.cumsum([0, *(len(text) + len(separator) for text in texts)])
        windows = np.ndarray(offsets[-1], "<u4", data, strides=1).copy()
        # Zero the last n-grams of each separator, which would otherwise overlap the next text.
        windows[offsets[1:, None] - np.arange(1, len(separator))] = 0
        buckets = [
            (windows & np.uint32(256**size - 1)) * np.uint32(multiplier)
            >> 32 - hash_bits
            for size, multiplier in _NGRAM_HASH_MULTIPLIERS.items()
        ]
        return cls(np.stack(buckets), offsets[:-1])

    def norms(self) -> np.ndarray:
        """Return the square root of each text's n-gram count, so margins grow with text length."""
        return np.sqrt(
            len(self.slots) * np.diff(self.starts, append=self.slots.shape[1])
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        byte_scores = sum(weights.take(buckets) for buckets in self.slots)
        return np.add.reduceat(byte_scores, self.starts, dtype=float) / self.norms()

    def vectors(self) -> list[tuple[np.ndarray, np.ndarray]]:
        vectors = []
        for buckets, norm in zip(
            np.split(self.slots, self.starts[1:], axis=1), self.norms()
        ):
            indices, counts = np.unique(buckets[buckets != 0], return_counts=True)
            vectors.append((indices.astype(np.intp), counts / norm))
        return vectors


def _fit_one_vs_one_classifiers(
    sample: DataFrame,
    class_maps: list[dict[str, list[str]]],
    model_bytes: int,
    seed: int,
) -> list[OneVsOneClassifier]:
    """Fit one classifier per mapping of class names to language codes, all in a single job."""
    class_pairs = [
        (i, pair)
        for i, class_map in enumerate(class_maps)
        for pair in combinations(class_map, 2)
    ]
    max_buckets = model_bytes // (_WEIGHT_BYTES * max(1, len(class_pairs)))
    hash_bits = min(_MAX_HASH_BITS, max(1, max_buckets.bit_length() - 1))
    classifiers = [
        OneVsOneClassifier(list(class_map), {}, hash_bits) for class_map in class_maps
    ]
    label_rows = [
        (code, pair_id, label)
        for pair_id, (i, pair) in enumerate(class_pairs)
        for name, label in zip(pair, (1, -1))
        for code in class_maps[i][name]
    ]
    label_lookup = create_local_df(
        sample.sparkSession, label_rows, "lang string, match long, side int"
    )
    fitted = (
        sample.join(label_lookup, "lang")
        .repartition(max(1, len(class_pairs)) * 4, "match")
        .groupBy("match")
        .applyInArrow(lambda rows: _fit_svm(rows, hash_bits, seed), _SVM_SCHEMA)
        .toArrow()
        .sort_by("match")
    )
    for (i, pair), weights in zip(
        class_pairs, list_rows(fitted["weights"].combine_chunks())
    ):
        classifiers[i].machines[pair] = weights
    return classifiers


def _fit_svm(rows: pa.Table, hash_bits: int, seed: int) -> pa.Table:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    texts = text_bytes(normalize_texts(rows["text"].combine_chunks()))
    examples = sorted(zip(texts, rows["side"].to_pylist()))
    chunks, labels = zip(
        *((chunk, label) for text, label in examples for chunk in _pieces(text))
    )
    vectors = _Grams.of(chunks, hash_bits).vectors()
    weights = np.zeros(1 << hash_bits)
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            margin_violation = 1 - labels[i] * (weights[indices] @ values)
            if len(indices) and (margin_violation > 0 or duals[i]):
                new_dual = min(
                    max(duals[i] + margin_violation / (values @ values), 0.0), _SVM_COST
                )
                weights[indices] += (new_dual - duals[i]) * labels[i] * values
                duals[i] = new_dual
    return pa.table(
        {"match": rows["match"][:1], "weights": [weights.astype(np.float32)]}
    )


def _pieces(text: bytes) -> list[bytes]:
    """Split a text into chunks of varying size, so the model also trains on short inputs."""
    chunks, start, sizes = [], 0, cycle(_CHUNK_BYTES)
    while start < len(text):
        chunks.append(text[start : start + next(sizes)])
        start += len(chunks[-1])
    return chunks
