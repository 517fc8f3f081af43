"""Vectorised NumPy helpers for use inside tasks: hashing, run-length encoding and ragged arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Map integers to well-distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), SPLITMIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def group_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the end offset of the last."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def group_indices(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, for consecutive groups of the given sizes."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` integers starting at `starts[i]`."""
    offsets = group_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of the given sizes. Empty groups sum to zero."""
    dtype = (
        np.int64
        if values.dtype.kind in "bi"
        else np.float64 if values.dtype.kind == "f" else np.uint64
    )
    sums = np.zeros((len(counts), *values.shape[1:]), dtype)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, group_offsets(counts)[:-1][non_empty], dtype=dtype
    )
    return sums


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def distinct_counts(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Count the distinct hashes in each consecutive group."""
    groups = group_indices(counts)
    salted_hashes = hashes ^ mix_hash(groups)
    order = np.argsort(salted_hashes)
    return np.bincount(
        groups[order[find_runs(salted_hashes[order])[0]]], minlength=len(counts)
    )


def hash_sequences(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return an order-dependent hash of each consecutive group of hashes."""
    return group_sums(
        mix_hash(values + concat_ranges(0, counts).view(np.uint64) * GOLDEN_RATIO_64),
        counts,
    )


def hash_windows(
    values: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash and start index of each sliding window of `width` hashes that lies within one group."""
    n_windows = max(len(values) - width + 1, 0)
    rolling_hashes = values[:n_windows].copy()
    for offset in range(1, width):
        rolling_hashes *= SPLITMIX_MULTIPLIERS[0]
        rolling_hashes += values[offset : offset + n_windows]
    starts = concat_ranges(
        group_offsets(counts)[:-1], np.maximum(counts - width + 1, 0)
    )
    return mix_hash(rolling_hashes[starts]), starts


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(group_offsets(counts).astype(np.int32), values)


def to_struct_array(**fields: object) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialise each consecutive group of numbers as a binary value, which Spark shuffles without per-element work."""
    offsets = pa.array(group_offsets(counts) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise the output of `to_binary_array` into the original values and group sizes."""
    blobs = packed.to_pylist()
    values = np.frombuffer(b"".join(blobs), dtype)
    return values, np.fromiter(map(len, blobs), np.int64, len(blobs)) // values.itemsize
