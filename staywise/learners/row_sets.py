"""Bitsets over the rows of a block, so that trees can split and count 64 rows at a time."""

from __future__ import annotations

import math

import numpy as np

# Number of values or words processed per chunk; small enough to fit in the CPU cache.
CHUNK_CELLS = 1 << 15


def pack_bitsets(mask: np.ndarray) -> np.ndarray:
    """Pack a boolean row mask into 64-bit words along the last axis."""
    packed = np.packbits(mask, axis=-1)
    words = np.zeros((*mask.shape[:-1], math.ceil(mask.shape[-1] / 64)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def unpack_bitsets(bitsets: np.ndarray, n_rows: int) -> np.ndarray:
    return np.unpackbits(bitsets.view(np.uint8), axis=-1, count=n_rows)


def sizes(bitsets: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitsets).sum(axis=-1, dtype=np.int32)


def chunk_slices(n_items: int, cells_per_item: int) -> list[slice]:
    chunk_size = max(CHUNK_CELLS // cells_per_item, 1)
    return [slice(start, start + chunk_size) for start in range(0, n_items, chunk_size)]


def encode_cuts(predictor_indices: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Encode (predictor index, threshold) pairs as complex numbers, which NumPy sorts lexicographically."""
    cuts = np.empty(thresholds.shape, complex)
    cuts.real, cuts.imag = predictor_indices, thresholds
    return cuts


def left_split_bitsets(x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Return, for each cut, the bitset of rows whose predictor is less than or equal to the threshold."""
    predictor_indices = cuts.real.astype(int)
    mask = np.empty((len(cuts), len(x)), bool)
    for chunk in chunk_slices(len(cuts), len(x)):
        np.less_equal(
            x.T[predictor_indices[chunk]], cuts.imag[chunk, None], out=mask[chunk]
        )
    return pack_bitsets(mask)


def node_bitsets_by_level(left_bitsets: np.ndarray, n_rows: int) -> list[np.ndarray]:
    """Return the row bitsets for each tree level, indexed by tree and node.

    `left_bitsets` holds the rows that each node would send to its left child. Node 1 is the root.
    """
    levels = [pack_bitsets(np.ones((len(left_bitsets), 1, n_rows), bool))]
    while (n_nodes := levels[-1].shape[1]) < left_bitsets.shape[1]:
        left = levels[-1] & left_bitsets[:, n_nodes : 2 * n_nodes]
        levels.append(
            np.stack([left, levels[-1] ^ left], axis=2).reshape(
                len(left_bitsets), 2 * n_nodes, -1
            )
        )
    return levels


def to_bit_planes(y: np.ndarray, max_bits: int) -> np.ndarray | None:
    """Return one row bitset per bit of `y`, least significant first.

    Returns None unless every value is a non-negative integer that fits in `max_bits` bits (at most 32).
    """
    n_bits = max(int(y.max()).bit_length(), 1)
    if n_bits > min(max_bits, 32) or y.min() < 0 or (y != np.floor(y)).any():
        return None
    return pack_bitsets((y.astype(np.int64) >> np.arange(n_bits)[:, None]) & 1 == 1)


def bitset_counts_and_sums(bitsets: np.ndarray, bit_planes: np.ndarray) -> np.ndarray:
    """Return each bitset's row count and the sum over its rows of the values encoded by `to_bit_planes`."""
    return np.array(
        [
            sizes(bitsets),
            sum(
                2.0**bit * sizes(bitsets & plane)
                for bit, plane in enumerate(bit_planes)
            ),
        ]
    )
