"""Byte-level BPE encoding and decoding of a corpus with a given vocabulary.

The vocabulary is broadcast, so texts are encoded within their partitions without a shuffle.
"""

import base64
from collections.abc import Mapping
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from basketworks.llm.batches import to_list_array, text_bytes, with_arrow_columns
from basketworks.llm.merge_trees import BpeMerger

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_CACHE_ENTRIES = 1 << 18
_MAX_CACHED_PIECE_LENGTH = 32


class Vocabulary:
    """BPE tokens, their merge ranks (also used as token ids) and the pre-tokenization pattern."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a vocabulary from a local file with one base64 token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pretokenize = partial(self.pattern.findall, concurrent=False)
        return self._pieces.ids(
            [pretokenize(raw.decode(errors="replace")) for raw in text_bytes(texts)]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or null if any id is null or unknown."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0)), b""
        )

    @cached_property
    def _pieces(self) -> "_PieceMemory":
        return _PieceMemory(BpeMerger(self.ranks))

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )


def encode(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``token_ids`` with the BPE encoding of each row's full ``text``.

    Null and empty texts yield an empty array. Special tokens are treated as ordinary text.
    """
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_arrow_columns(
        documents_df,
        lambda texts: [broadcast_vocab.value.encode(texts)],
        ["text"],
        "token_ids array<int>",
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes decoded from each row's ``token_ids``.

    A null list is treated as empty. A list containing a null or unknown id yields null.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_arrow_columns(
        encoded_df,
        lambda ids: [broadcast_vocab.value.decode(ids)],
        ["token_ids"],
        "decoded binary",
    )


class _PieceMemory:
    """Encodes a batch's uncached pieces together and keeps short ones in a bounded cache."""

    def __init__(self, merger: BpeMerger) -> None:
        self._merger = merger
        self._packed_ids: dict[str, bytes] = {}

    def ids(self, texts: list[list[str]]) -> pa.ListArray:
        cache = self._packed_ids
        cache_misses = list(set().union(*texts).difference(cache))
        cache.update(zip(cache_misses, self._merge(cache_misses)))
        packed = [b"".join(map(cache.__getitem__, pieces)) for pieces in texts]
        for piece in cache_misses:
            if len(cache) > _MAX_CACHE_ENTRIES or len(piece) > _MAX_CACHED_PIECE_LENGTH:
                del cache[piece]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(ids, [len(row) // ids.itemsize for row in packed])

    def _merge(self, pieces: list[str]) -> list[bytes]:
        merged = self._merger.ids([piece.encode() for piece in pieces])
        ids = merged.values.to_numpy()
        packed = ids.tobytes()
        byte_offsets = (merged.offsets.to_numpy() * ids.itemsize).tolist()
        return [packed[start:end] for start, end in pairwise(byte_offsets)]
