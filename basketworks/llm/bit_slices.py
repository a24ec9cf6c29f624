"""Bit-sliced Hamming distance search over 64-bit fingerprints.

A block stores 64 fingerprints, one per lane, across 64 machine words (bit planes). Word p holds
bit p of every fingerprint, so a single XOR compares one probe bit against the whole block.
"""

import numpy as np

from basketworks.llm.arrays import run_ids, positions_in_runs

LANES = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant first."""
    byte_view = values.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(byte_view, bitorder="little").reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits along the last axis into 64-bit values; the inverse of ``unpack_bits``."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )[..., 0]


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into 64-bit words indexed by bit plane and block."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return pack_bits(bits.reshape(-1, LANES, 64).transpose(2, 0, 1))


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, j) with i < j < ends[i] and Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    probes, blocks, excluded_lanes = _blocks_to_search(ends)
    # Initialize the counters so that they overflow as soon as the distance exceeds the radius.
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES * (bias >> bit & 1))
        for bit in range(counter_width)
    ]
    for first_plane in range(0, 64, _PLANES_BETWEEN_CHECKS):
        probe_values = fingerprints[probes]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            differences = (
                planes[bit, blocks] ^ -(probe_values >> bit & 1)
                for bit in (plane, plane + 1)
            )
            excluded_lanes |= _carry_save_add(counters, *differences)
        active = excluded_lanes != _ALL_LANES
        probes, blocks, excluded_lanes = (
            probes[active],
            blocks[active],
            excluded_lanes[active],
        )
        counters = [counter_plane[active] for counter_plane in counters]
    match_indices, lanes = np.nonzero(unpack_bits(~excluded_lanes))
    return probes[match_indices], blocks[match_indices] * LANES + lanes


def _blocks_to_search(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (probe, block) pairs to search, each with a mask of its out-of-range lanes."""
    starts = np.arange(1, len(ends) + 1)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    probes = run_ids(block_counts)
    blocks = starts[probes] // LANES + positions_in_runs(block_counts)
    prefix_masks = np.array([(1 << lane) - 1 for lane in range(LANES + 1)], np.uint64)
    low, high = (
        np.clip(limit[probes] - blocks * LANES, 0, LANES) for limit in (starts, ends)
    )
    return probes, blocks, prefix_masks[low] | ~prefix_masks[high]


def _carry_save_add(
    counters: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add two bits to each lane's counter in place with a carry-save adder; return the overflow."""
    partial_sum = left ^ right
    carry = left & right | counters[0] & partial_sum
    counters[0] ^= partial_sum
    for bit in range(1, len(counters)):
        counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
    return carry
