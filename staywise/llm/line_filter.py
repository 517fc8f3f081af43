"""Distributed seen-once and seen-twice Bloom filters, for when a filter would not fit on one machine.

These are blocked Bloom filters: each key sets a few bits in one 64-bit word. Each task builds the words for its own
keys and shuffles them to the shards that own them. Each shard merges its words and returns the seen-twice bits for
the words each task sent. The results are written to a Parquet table partitioned by source partition (`sender`), so a
task in the next scan loads only a slice of the filter proportional to its input. Nothing is collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame

from staywise.llm.arrays import (
    mix_hash,
    to_binary_array,
    concat_ranges,
    find_runs,
    unpack,
)
from staywise.llm.shared_files import resolve_filesystem
from staywise.session import scratch_folder, get_shuffle_partitions
from staywise.sources.files import qualify_path

KEYS_PER_WORD = 4
BITS_PER_KEY = 4
KEYS_IN_MEMORY = 1 << 19
FILTER_FIELDS = ("words", "once", "twice")


def bloom_filter_bits(
    keys: Iterable[bytes], n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bitmask in a blocked Bloom filter."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)
    masks = [np.uint64(1) << ((hashes >> (6 * i)) & 63) for i in range(BITS_PER_KEY)]
    return mix_hash(hashes) % n_words, np.bitwise_or.reduce(masks)


@dataclass(frozen=True)
class BloomFilterPair:
    """Both filters' bits at the sorted indices in `words`. `twice` marks the bits set more than once in `once`."""

    words: np.ndarray
    once: np.ndarray
    twice: np.ndarray

    def __len__(self) -> int:
        return len(self.words)

    @classmethod
    def of(cls, keys: Iterable[bytes], n_words: int) -> BloomFilterPair:
        words, masks = bloom_filter_bits(keys, n_words)
        return cls.merged(words, masks, np.zeros_like(masks))

    @classmethod
    def merged(
        cls, words: np.ndarray, once: np.ndarray, twice: np.ndarray
    ) -> BloomFilterPair:
        """Merge unsorted entries by word index, using a tree reduction so that a hot key adds only a few passes."""
        order = np.argsort(words)
        words = words[order]
        once = once[order]
        twice = twice[order]
        run_starts, run_lengths = find_runs(words)
        run_offsets = concat_ranges(0, run_lengths)
        stride = 1
        while stride < run_lengths.max(initial=0):
            right = np.flatnonzero(run_offsets % (2 * stride) == stride)
            twice[right - stride] |= twice[right] | (once[right - stride] & once[right])
            once[right - stride] |= once[right]
            stride *= 2
        return cls(words[run_starts], once[run_starts], twice[run_starts])


@dataclass(frozen=True)
class FilterShard:
    """A slice of a seen-twice filter of `n_words` words, covering the sorted indices in `words`."""

    n_words: int
    words: np.ndarray
    twice: np.ndarray

    def suspects(self, keys: Sequence[bytes]) -> np.ndarray:
        """Return whether each key may be a duplicate. A key whose word is not in this slice is always flagged."""
        words, masks = bloom_filter_bits(keys, self.n_words)
        if not len(self.words):
            return np.ones(len(keys), bool)
        positions = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return (self.words[positions] != words) | (
            self.twice[positions] & masks == masks
        )


@dataclass(frozen=True)
class SeenTwiceFilter:
    """A seen-twice filter of `n_words` words, stored in `folder` as one slice per partition of the source table."""

    n_words: int
    folder: str

    def excerpt(self, partition_id: int) -> FilterShard:
        """Load the filter slice for a partition.

        If the partitioning changed since the filter was built, there are more false positives but no false negatives.
        """
        filesystem, path = resolve_filesystem(f"{self.folder}/sender={partition_id}")
        files = [
            info.path
            for info in filesystem.get_file_info(
                FileSelector(path, allow_not_found=True)
            )
        ]
        tables = [
            pq.ParquetFile(file, filesystem=filesystem).read()
            for file in files
            if file.endswith(".parquet")
        ]
        columns = (
            pa.chunked_array([table[name] for table in tables], pa.binary())
            for name in ("words", "twice")
        )
        words, twice = (unpack(column, np.uint64)[0] for column in columns)
        order = np.argsort(words)
        return FilterShard(self.n_words, words[order], twice[order])


def build_seen_twice_filter(
    rows: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[bytes]],
    n_keys: int,
    keys_per_shard: int,
) -> SeenTwiceFilter:
    """Build a filter over `rows`, sized for about `n_keys` keys and merged in shards of about `keys_per_shard`.

    Keys are pre-aggregated within each chunk a task emits, so a hot key adds little load to its shard.
    """
    n_shards = max(
        math.ceil(n_keys / keys_per_shard), get_shuffle_partitions(rows.sparkSession)
    )
    words_per_shard = n_keys // (KEYS_PER_WORD * n_shards) + 1

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = itertools.chain.from_iterable(map(extract_keys, batches))
        while filters := BloomFilterPair.of(
            itertools.islice(keys, KEYS_IN_MEMORY), n_shards * words_per_shard
        ):
            shard_ids = (filters.words // words_per_shard).astype(np.int32)
            run_starts, run_lengths = find_runs(shard_ids)
            routing_columns = {
                "shard": shard_ids[run_starts],
                "sender": np.full(len(run_starts), TaskContext.get().partitionId()),
            }
            yield pa.record_batch(
                routing_columns
                | {
                    name: to_binary_array(getattr(filters, name), run_lengths)
                    for name in FILTER_FIELDS
                }
            )

    def merge_shard(partials: pa.Table) -> pa.Table:
        (words, counts), (once, _), (twice, _) = (
            unpack(partials[name], np.uint64) for name in FILTER_FIELDS
        )
        shard = BloomFilterPair.merged(words, once, twice)
        merged_twice = to_binary_array(
            shard.twice[np.searchsorted(shard.words, words)], counts
        )
        return partials.select(["sender", "words"]).append_column("twice", merged_twice)

    partial_filters = rows.mapInArrow(
        build_partial_filters,
        "shard int, sender long, words binary, once binary, twice binary",
    )
    filter_slices = partial_filters.groupBy("shard").applyInArrow(
        merge_shard, "sender long, words binary, twice binary"
    )
    folder = scratch_folder(rows.sparkSession, "line_filter")
    filter_slices.hint("rebalance", "sender").write.partitionBy("sender").parquet(
        folder
    )
    return SeenTwiceFilter(
        n_shards * words_per_shard, qualify_path(rows.sparkSession, folder)
    )
