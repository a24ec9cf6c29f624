"""Vectorized tokenization and word hashing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from basketworks.llm.arrays import combine, run_ids, mix64
from basketworks.llm.batches import text_bytes

_LOAD_BYTES = 8
_LONG_WORD_BYTES = 32
_LOAD_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LOAD_BYTES + 1)], np.uint64
)
_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored as byte ranges in one buffer; ``counts`` is the word count per text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._split(texts, _NOT_SPACE)

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase runs of letters, combining marks and digits."""
        return cls._split(normalize_texts(texts), _IS_TERM_BYTE)

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        encoded_texts = text_bytes(texts)
        data = b" ".join([b"", *encoded_texts, b" " * _LOAD_BYTES])
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded_texts)])
        return cls(data, starts, ends, np.diff(np.searchsorted(starts, text_offsets)))

    def text_numbers(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return run_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = np.ndarray(
            len(self.data) - _LOAD_BYTES + 1, "<u8", self.data, strides=1
        )
        lengths = self.ends - self.starts

        def load_chunks(word_indices: np.ndarray | slice, offset: int) -> np.ndarray:
            chunk_sizes = np.minimum(lengths[word_indices] - offset, _LOAD_BYTES)
            return (
                uint64_view[self.starts[word_indices] + offset]
                & _LOAD_MASKS[chunk_sizes]
            )

        hashes = combine(lengths.view(np.uint64), load_chunks(slice(None), 0))
        pending_indices = np.flatnonzero(lengths > _LOAD_BYTES)
        for offset in range(_LOAD_BYTES, _LONG_WORD_BYTES, _LOAD_BYTES):
            hashes[pending_indices] = mix64(
                hashes[pending_indices] ^ load_chunks(pending_indices, offset)
            )
            pending_indices = pending_indices[
                lengths[pending_indices] > offset + _LOAD_BYTES
            ]
        for index in pending_indices:
            hashes[index] = xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within a single text."""
        text_indices = self.text_numbers()
        end_text_indices = text_indices[length - 1 :]
        return np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-ASCII punctuation mark or symbol with a space."""
    cleaned_texts = pc.replace_substring_regex(
        _sanitize_utf8(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return pc.utf8_lower(cleaned_texts)


def reduce_windows(
    values: np.ndarray, length: int, merge: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling; merged halves may overlap."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        values = merge(values[:-step], values[step:])
        current_length += step
    return values


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark allows in strings but Arrow's string functions reject."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in text_bytes(texts)])
    return texts
