"""Count all frequent phrases in a corpus using a word-level suffix tree that is too large for a single task.

The tree is partitioned vertically, as in ERA (Mansour et al., 2011). Each suffix is assigned to its shortest word
prefix whose subtree fits a memory budget: one scan estimates the subtree sizes for prefixes of every length, and
heavy (oversized) prefixes are extended by one word. The rest are bin-packed into groups within the budget. A single
shuffle sends each suffix, truncated to the tree's depth, to its group, where a task builds the subtrees and sums
their leaf counts. Only the nodes above the subtrees are shared between groups; Spark sums their partial counts.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    mix_hash,
    to_binary_array,
    find_runs,
    to_list_array,
    unpack,
)
from staywise.llm.texts import limit_arrow_batch_size
from staywise.session import materialize_as_parquet

# Characters that end a text segment. Phrases never span a delimiter.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + b" " + b"\n" * len(PHRASE_DELIMITERS),
)
# Sentinel symbol that pads a suffix past the end of its segment.
END = 0

BLOCK_BYTES = 2 << 20
BLOCK_SUFFIXES = 1 << 19
# Limit on the text a task buffers in incomplete blocks, across all languages.
WAITING_BYTES = 16 << 20
# Memory overhead per suffix word while building a subtree, excluding the word's characters.
WORD_BYTES = 20
# Typical size of a word plus its space. Only used to choose the number of slots; slot sizes are measured.
TEXT_BYTES_PER_WORD = 6
# Prefixes are hashed into slots, which are packed into groups. An average slot uses this fraction of the budget.
SLOT_BUDGET_FRACTION = 1 / 4
# A district is a range of this many consecutive slots. Groups never span districts.
SLOTS_PER_DISTRICT = 8
# Caps the size of the broadcast bitmap of heavy slots. A light slot whose bit collides with a heavy slot's is also
# extended, which only makes its subtrees smaller than necessary.
MAX_BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class Suffixes:
    """Truncated suffixes for one language: rows of `symbols` (indices into `vocabulary`) and their `counts`."""

    lang: str
    vocabulary: pa.Array
    symbols: np.ndarray
    counts: np.ndarray

    def prefix_hashes(self) -> Iterator[np.ndarray]:
        """Yield the hash of each suffix's first word, then of its first two words, and so on.

        The last item hashes the full suffix salted with the input partition ID, so even a single heavy leaf is split.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )
        hashes = np.uint64(xxhash.xxh3_64_intdigest(self.lang.encode()))
        for column in self.symbols.T:
            hashes = mix_hash(hashes ^ word_hashes[column]) >> 1
            yield hashes.view(np.int64)
        yield (mix_hash(hashes + TaskContext.get().partitionId()) >> 1).view(np.int64)

    def prefix_slots(self, n_slots: int) -> Iterator[np.ndarray]:
        """Map `prefix_hashes` to slots. Each prefix length has its own range of `n_slots` slots."""
        return (
            depth * n_slots + hashes % n_slots
            for depth, hashes in enumerate(self.prefix_hashes())
        )

    def weights(self) -> np.ndarray:
        return (pc.binary_length(self.vocabulary).to_numpy() + WORD_BYTES)[
            self.symbols
        ].sum(axis=1)

    def spelled(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode consecutive groups of `symbols`, sized by `lengths`, into space-separated text."""
        return pc.binary_join(
            to_list_array(self.vocabulary.take(symbols.ravel()), lengths), b" "
        )


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one tree depth, each with the index of a representative suffix and the sum of its leaf counts."""

    examples: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class HeavyPrefixBitmap:
    """A bitmap over slots that marks the prefixes whose subtrees are too large for one group."""

    n_slots: int
    bitmap: Broadcast

    def exits(self, suffixes: Suffixes) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot and length of the prefix each suffix is assigned to: its shortest non-heavy prefix."""
        heavy_bitmap = self.bitmap.value
        slots_by_depth = suffixes.prefix_slots(self.n_slots)
        slots = next(slots_by_depth)
        lengths = np.ones(len(suffixes.counts), np.int64)
        for next_slots in slots_by_depth:
            heavy_rows = np.flatnonzero(
                heavy_bitmap[(slots >> 6) % len(heavy_bitmap)] >> (slots & 63) & 1
            )
            if not len(heavy_rows):
                break
            slots[heavy_rows] = next_slots[heavy_rows]
            lengths[heavy_rows] += 1
        return slots, lengths


def build_tree(suffixes: Suffixes) -> list[TreeLevel]:
    """Build the tree levels from root to leaves. Nodes branch on the next word, and counts are summed bottom-up."""
    node_ids = np.zeros(len(suffixes.counts), np.int64)
    examples = [np.zeros(1, np.int64)]
    parents = []
    for column in suffixes.symbols.T:
        edges, node_ids = np.unique(
            node_ids * len(suffixes.vocabulary) + column, return_inverse=True
        )
        parents.append(edges // len(suffixes.vocabulary))
        examples.append(np.empty(len(edges), np.int64))
        examples[-1][node_ids] = np.arange(len(node_ids))
    totals = [np.bincount(node_ids, suffixes.counts)]
    for parent_ids in reversed(parents):
        totals.append(np.bincount(parent_ids, totals[-1]))
    return [
        TreeLevel(level_examples, level_totals.astype(np.int64))
        for level_examples, level_totals in zip(examples, reversed(totals))
    ]


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int, memory_bytes: int
) -> DataFrame:
    """Count the phrases of up to `max_words` words that occur at least `min_count` times.

    `texts` must have non-null `lang` and `text` columns. The result has `lang`, `phrase`, `n_words` and `count`.
    The empty phrase (the root node) holds the total word count for its language.
    """
    limit_arrow_batch_size(texts)
    heavy_prefixes, groups = partition_vertically(texts, max_words, memory_bytes)

    def count_group_phrases(key: tuple[pa.Scalar, ...], bundles: pa.Table) -> pa.Table:
        vocabulary, symbols = _dictionary_encode_words(
            b" ".join(bundles["suffixes"].to_pylist())
        )
        counts = unpack(bundles["counts"], np.int32)[0]
        suffixes = Suffixes(
            key[1].as_py(), vocabulary, symbols.reshape(-1, max_words), counts
        )
        prefix_lengths = heavy_prefixes.exits(suffixes)[1]
        level_tables = []
        for depth, level in enumerate(build_tree(suffixes)):
            keep_mask = (level.totals >= min_count) | (
                depth < prefix_lengths[level.examples]
            )
            paths = suffixes.symbols[level.examples[keep_mask], :depth]
            totals = level.totals[keep_mask]
            phrases = suffixes.spelled(
                paths, lengths := np.full(len(paths), depth, np.int32)
            )
            columns = {
                "lang": pa.repeat(key[1], len(paths)),
                "phrase": phrases,
                "n_words": lengths,
                "count": totals,
            }
            level_tables.append(pa.table(columns).filter((paths != END).all(axis=1)))
        return pa.concat_tables(level_tables)

    return (
        assign_groups(bundle_suffixes(texts, max_words, heavy_prefixes), groups)
        .groupBy("group", "lang", "district")
        .applyInArrow(
            count_group_phrases, "lang string, phrase binary, n_words int, count long"
        )
        .groupBy("lang", F.col("phrase").cast("string"), "n_words")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def partition_vertically(
    texts: DataFrame, max_words: int, memory_bytes: int
) -> tuple[HeavyPrefixBitmap, DataFrame]:
    """Return the heavy-prefix bitmap and a mapping from every other `slot` to its `group`.

    A group is identified by its first slot. Slots are added until it reaches half the memory budget, which leaves
    room for any one more slot. A slot's weight includes suffixes assigned to shorter prefixes, so it is an upper bound.
    """
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_slots = math.ceil(
        n_bytes
        * max_words
        * (1 + WORD_BYTES / TEXT_BYTES_PER_WORD)
        / (SLOT_BUDGET_FRACTION * memory_bytes)
    )
    slot_sizes = _compute_slot_sizes(texts, max_words, n_slots)
    is_heavy = (F.col("weight") > memory_bytes / 2) & (
        F.col("slot") < max_words * n_slots
    )

    bitmap = np.zeros(min(max_words * n_slots // 64 + 1, MAX_BITMAP_WORDS), np.int64)
    by_bitmap_word = slot_sizes.filter(is_heavy).groupBy(
        (F.shiftright("slot", 6) % len(bitmap)).alias("word")
    )
    heavy_bits = by_bitmap_word.agg(
        F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS int))) AS bits")
    ).toArrow()
    bitmap[heavy_bits["word"].to_numpy()] = heavy_bits["bits"].to_numpy()

    preceding_bytes = F.sum("weight").over(
        Window.partitionBy("district").orderBy("slot")
    ) - F.col("weight")
    binned = (
        slot_sizes.filter(~is_heavy)
        .select("*", _district_column())
        .withColumn("filled", F.floor(2 * preceding_bytes / memory_bytes))
    )
    groups = binned.select(
        "slot",
        F.min("slot").over(Window.partitionBy("district", "filled")).alias("group"),
    )
    return HeavyPrefixBitmap(
        n_slots, texts.sparkSession.sparkContext.broadcast(bitmap)
    ), materialize_as_parquet(groups, "prefix_groups")


def assign_groups(bundles: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `district` and `group` columns to each bundle.

    The join key is `district`, so if `groups` is too large to broadcast, the join's shuffle co-locates each group in
    one partition and the suffixes need no second shuffle. A slot missing from `groups` becomes its own group: salted
    slots depend on the input partitioning, which can change after an executor is lost.
    """
    group_lookup = groups.groupBy(_district_column()).agg(
        F.expr("map_from_entries(collect_list((slot, group))) AS groups")
    )
    joined = bundles.select("*", _district_column()).join(
        group_lookup, "district", "left"
    )
    return joined.withColumn("group", F.expr("coalesce(groups[slot], slot)")).drop(
        "groups"
    )


def _district_column() -> Column:
    return F.expr(f"slot DIV {SLOTS_PER_DISTRICT} AS district")


def _compute_slot_sizes(texts: DataFrame, max_words: int, n_slots: int) -> DataFrame:
    """Sum the suffix bytes under each slot's prefixes. Tasks pre-aggregate their blocks in a bounded buffer."""

    def sum_by_slot(
        slots: np.ndarray | pa.Array, weights: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        encoded = pa.array(slots).dictionary_encode()
        totals = np.bincount(encoded.indices, weights).astype(np.int64)
        return pa.record_batch({"slot": encoded.dictionary, "weight": totals})

    def compute_partial_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for suffixes in _scan(batches, max_words):
            weights = suffixes.weights()
            buffered += [
                sum_by_slot(slots, weights) for slots in suffixes.prefix_slots(n_slots)
            ]
            buffered = [sum_by_slot(*pa.concat_batches(buffered).columns)]
            if len(buffered[0]) > BLOCK_SUFFIXES:
                yield buffered.pop()
        yield from buffered

    partial_sizes = texts.mapInArrow(compute_partial_sizes, "slot long, weight long")
    return materialize_as_parquet(
        partial_sizes.groupBy("slot").agg(F.sum("weight").alias("weight")),
        "prefix_slots",
    )


def bundle_suffixes(
    texts: DataFrame, max_words: int, heavy_prefixes: HeavyPrefixBitmap
) -> DataFrame:
    """Return one row per text block, language and slot, holding its distinct suffixes as text and their counts."""

    def build_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _scan(batches, max_words):
            leaves = build_tree(suffixes)[-1]
            distinct = replace(
                suffixes,
                symbols=suffixes.symbols[leaves.examples],
                counts=leaves.totals,
            )
            slots = heavy_prefixes.exits(distinct)[0]
            order = np.argsort(slots, kind="stable")
            run_starts, run_lengths = find_runs(slots[order])
            yield pa.record_batch(
                {
                    "slot": slots[order[run_starts]],
                    "lang": pa.repeat(distinct.lang, len(run_lengths)),
                    "suffixes": distinct.spelled(
                        distinct.symbols[order], run_lengths * max_words
                    ),
                    "counts": to_binary_array(
                        distinct.counts[order].astype(np.int32), run_lengths
                    ),
                }
            )

    return texts.mapInArrow(
        build_bundles, "slot long, lang string, suffixes binary, counts binary"
    )


def _scan(batches: Iterator[pa.RecordBatch], max_words: int) -> Iterator[Suffixes]:
    """Yield the suffix starting at each word, in single-language chunks of bounded size."""
    for lang, text in _iter_text_blocks(batches):
        vocabulary, symbols = _dictionary_encode_words(
            text.translate(NORMALISATION_TABLE).replace(b"\n", b" \n ")
            + b" \n" * max_words
        )
        windows = sliding_window_view(symbols, max_words)
        starts = np.flatnonzero(symbols != END)
        for offset in range(0, len(starts), BLOCK_SUFFIXES):
            rows = windows[starts[offset : offset + BLOCK_SUFFIXES]]
            for depth in range(1, max_words):
                rows[rows[:, depth - 1] == END, depth] = END
            yield Suffixes(lang, vocabulary, rows, np.ones(len(rows), np.int32))


def _iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Buffer texts by language into blocks of about `BLOCK_BYTES`, so small batches don't create many small bundles."""
    buffers = defaultdict(bytearray)
    for batch in batches:
        for lang, text in zip(
            batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
        ):
            buffers[lang] += text + b"\n"
            if len(buffers[lang]) >= BLOCK_BYTES:
                yield lang, bytes(buffers.pop(lang))
        while sum(map(len, buffers.values())) > WAITING_BYTES:
            largest_lang = max(buffers, key=lambda lang: len(buffers[lang]))
            yield largest_lang, bytes(buffers.pop(largest_lang))
    yield from ((lang, bytes(text)) for lang, text in buffers.items())


def _dictionary_encode_words(text: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split `text` on spaces and return the vocabulary and each word's index in it. A line feed maps to `END`."""
    words = pc.split_pattern(pa.array([b"\n", text]), b" ").flatten()
    encoded = words.filter(pc.not_equal(words, b"")).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()[1:]
