"""BPE merging using segment trees over byte positions.

Leaf i of a piece's tree packs the rank of the pair starting at byte i into its high bits and i
into its low bits, so the root identifies the leftmost pair with the lowest rank. A merge updates
three leaves (the pair and its active left neighbour), so n bytes take O(n log n) steps.

Short pieces are common, so their trees are updated in vectorized numpy batches. Long pieces need
many steps and are too rare to benefit from batching, so they are merged one at a time.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from basketworks.llm.batches import to_list_array

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_TOKEN = np.iinfo(np.int32).max
_NO_PAIR = _NO_TOKEN << _POSITION_BITS
_MAX_SHARED_TREE_HEIGHT = 6
_ID_LIST_TYPE = pa.list_(pa.int32())


class BpeMerger:
    """Encodes pieces of text as token ids using the merge ranks of a byte-level vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        rank_by_pair = {
            ranks[token[:split]] << _POSITION_BITS | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(np.fromiter(rank_by_pair, np.int64))
        self._pair_ranks = np.array([*rank_by_pair.values(), _NO_TOKEN])

    def ids(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. A piece already in the vocabulary is not split."""
        piece_ids = np.array(
            [self._ranks.get(piece, _NO_TOKEN) for piece in pieces], np.int32
        )
        heights = np.frexp(np.fromiter(map(len, pieces), np.int64))[1]
        is_token = piece_ids != _NO_TOKEN
        rows = [np.flatnonzero(is_token)]
        id_arrays = [to_list_array(piece_ids[is_token], np.ones_like(rows[0]))]
        for height in np.unique(heights[~is_token]).tolist():
            rows.append(np.flatnonzero(~is_token & (heights == height)))
            batch = [pieces[row] for row in rows[-1].tolist()]
            if height <= _MAX_SHARED_TREE_HEIGHT:
                id_arrays.append(self._merge_together(batch, height))
            else:
                id_arrays.append(pa.array(map(self._merge_alone, batch), _ID_LIST_TYPE))
        return pa.concat_arrays(id_arrays).take(
            np.argsort(np.concatenate(rows), kind="stable")
        )

    def _merge_together(self, pieces: list[bytes], height: int) -> pa.ListArray:
        """Merge a batch of pieces using one array per tree level, with padding between pieces."""
        sizes = np.fromiter(map(len, pieces), np.int64)
        byte_positions = np.flatnonzero(np.arange(1 << height) < sizes[:, None])
        positions = np.arange(len(pieces) << height)
        next_pos = np.roll(positions, -1)
        prev_pos = np.roll(positions, 1)
        tokens = np.full(len(positions), _NO_TOKEN, np.int64)
        tokens[byte_positions] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        levels = [np.full(len(positions), _NO_PAIR)]

        def update_leaves(starts: np.ndarray) -> None:
            pairs = tokens[starts] << _POSITION_BITS | tokens[next_pos[starts]]
            ranks = self._pair_ranks[self._pairs.get_indexer(pairs)]
            levels[0][starts] = ranks << _POSITION_BITS | starts

        update_leaves(byte_positions)
        for _ in range(height):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        while len(roots := levels[-1][levels[-1] < _NO_PAIR]):
            left = roots & _POSITION_MASK
            before, right = prev_pos[left], next_pos[left]
            next_pos[left] = after = next_pos[right]
            prev_pos[after] = left
            tokens[left], tokens[right] = roots >> _POSITION_BITS, _NO_TOKEN
            levels[0][right] = _NO_PAIR
            update_leaves(np.concatenate([before, left]))
            nodes = np.concatenate([before, left, right])
            for child_level, parent_level in pairwise(levels):
                min_keys = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = min_keys
        is_active = tokens != _NO_TOKEN
        return to_list_array(
            tokens[is_active].astype(np.int32),
            is_active.reshape(len(pieces), -1).sum(1),
        )

    def _merge_alone(self, piece: bytes) -> list[int]:
        size, get_rank = len(piece), self._ranks.get
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))

        def encode_leaf(start: int, end: int) -> int:
            return get_rank(piece[start:end], _NO_TOKEN) << _POSITION_BITS | start

        tree = (
            [_NO_PAIR] * size
            + [encode_leaf(i, i + 2) for i in range(size - 1)]
            + [_NO_PAIR]
        )
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update_leaf(start: int, key: int) -> None:
            node = size + start
            while node and tree[node] != key:
                tree[node] = key
                if tree[node ^ 1] < key:
                    key = tree[node ^ 1]
                node >>= 1

        while tree[1] < _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            before, right = prev_pos[left], next_pos[left]
            next_pos[left] = after = next_pos[right]
            prev_pos[after] = left
            update_leaf(right, _NO_PAIR)
            if left:
                update_leaf(before, encode_leaf(before, after))
            # Update the merged leaf last, so only this update has to propagate to the root.
            update_leaf(
                left, encode_leaf(left, next_pos[after]) if after < size else _NO_PAIR
            )

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids
