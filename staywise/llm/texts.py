"""Vectorized extraction of words, lines and character n-grams from Arrow batches, one block of texts at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staywise.llm.arrays import (
    group_offsets,
    hash_sequences,
    mix_hash,
    concat_ranges,
    find_runs,
)
from staywise.session import set_conf_defaults

BLOCK_BYTES = 1 << 18
ROW_BYTES = 64
# Mask n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Multiplier for 32-bit Fibonacci hashing.
FIBONACCI_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def limit_arrow_batch_size(docs: DataFrame) -> None:
    """Cap the Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    Both the JVM and the Python worker retain the memory allocated for the largest batch they have processed.
    """
    set_conf_defaults(
        docs.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}
    )


def iter_batch_slices(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most `max_bytes`, not counting each slice's first text, to bound task memory."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, dtype=np.int64
    )
    slice_starts = np.flatnonzero(
        np.diff(cumulative_bytes // max_bytes, prepend=-1)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*slice_starts, len(texts)]))


def make_batched_udf(
    func: Callable[..., pa.StructArray | list[dict]], schema_ddl: str
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that calls `func` on each block of texts and the same rows of other columns."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_batch_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic so Catalyst does not evaluate it a second time in a filter on its result.
    return apply.asNondeterministic()


@dataclass(frozen=True)
class Spans:
    """Byte ranges within a `TextBlock`, and the number of ranges per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class TextBlock:
    """Texts packed into one UTF-8 buffer, each terminated by a line feed so that no word or line spans two texts."""

    def __init__(self, texts: pa.Array, translation_table: bytes | None = None):
        encoded = texts.fill_null("").cast(pa.binary()).to_pylist()
        self.bounds = group_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        self._padded = b"\n".join([*encoded, bytes(8)]).translate(translation_table)
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions that fall in each text. `positions` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def words(self) -> Spans:
        """Return the spans of words, split on ASCII whitespace."""
        in_word = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return Spans(starts, ends, self.per_text(starts))

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        return Spans(np.append(0, ends + 1)[:-1], ends, self.per_text(ends))

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        lengths = spans.ends - spans.starts
        n_chunks = (lengths + 7) // 8
        offsets = 8 * concat_ranges(0, n_chunks)
        unaligned_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        chunks = unaligned_view[np.repeat(spans.starts, n_chunks) + offsets]
        chunks &= BYTE_MASKS[np.minimum(np.repeat(lengths, n_chunks) - offsets, 8)]
        return hash_sequences(mix_hash(chunks), n_chunks) + lengths.view(np.uint64)


def hash_char_ngrams(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all character n-grams (one row per order) and the number of columns per text.

    Texts are padded with enough spaces that no n-gram spans two texts.
    """
    padding = " " * max(orders)
    strings = texts.fill_null("").to_pylist()
    code_points = np.frombuffer(
        padding.join(["", *strings, ""]).encode("utf-32-le"), np.uint32
    )
    length = len(code_points) - len(padding)
    hashes = np.ones(length, np.uint32)
    buckets = []
    for order in range(1, max(orders) + 1):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[order - 1 : order - 1 + length]
        ) * FIBONACCI_HASH_MULTIPLIER
        if order in orders:
            buckets.append(hashes >> (32 - bits))
    return np.stack(buckets), np.fromiter(
        map(len, strings), np.int64, len(strings)
    ) + len(padding)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with one row per text. Row i holds `counts[i]` consecutive entries of `buckets` and `values`."""

    buckets: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls, ngrams: Sequence[tuple[np.ndarray, np.ndarray]], bits: int
    ) -> SparseRows:
        """Count the occurrences of each hash bucket per text, given (buckets, n-grams per text) pairs."""
        n_texts = len(ngrams[0][1])
        key_dtype = np.promote_types(np.min_scalar_type(n_texts << bits), np.uint32)
        row_prefixes = np.arange(n_texts, dtype=key_dtype) << bits
        keys = np.concatenate(
            [
                (buckets | np.repeat(row_prefixes, counts)).ravel()
                for buckets, counts in ngrams
            ]
        )
        keys.sort()
        run_starts, occurrences = find_runs(keys)
        keys = keys[run_starts]
        counts = np.diff(np.searchsorted(keys, row_prefixes), append=len(keys))
        return cls(
            (keys & ((1 << bits) - 1)).astype(np.int32),
            occurrences.astype(np.float32),
            counts,
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        split_indices = np.cumsum(self.counts)[:-1]
        return zip(
            np.split(self.buckets, split_indices), np.split(self.values, split_indices)
        )
