"""An exact Jaccard self-join of weighted sets using dual-tree traversal of a signature tree.

Each node stores the bitwise OR of its sets' token bitmaps, the minimum set size (`smallest`) and the maximum
total weight of a set's shared tokens (`largest`). These bound the overlap between any set under one node and any
set under another. The traversal starts with the root paired with itself and prunes node pairs whose maximum
possible overlap cannot meet the similarity threshold.

The sets are partitioned into pages of bounded size. Above the page level, nodes are DataFrame rows and each level
is expanded with joins. Each remaining candidate page pair is sent to a task, which continues the traversal down to
individual sets. Within a task the bitmaps are collision-free, so the bound for two leaves is their exact overlap.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import group_sums, group_indices, concat_ranges
from staywise.llm.components import label_local_components
from staywise.operators.ordered import SkewAwareWindow
from staywise.session import materialize

NODE_FANOUT = 16
LEAF_FANOUT = 4
BITMAP_WORDS = 256
ALL_BITS = ~np.uint64(0)
# Fixed storage overhead per set, measured in tokens. This also limits the number of sets per page.
SET_OVERHEAD_TOKENS = 64
FRONTIER_WORDS = 1 << 19
NODE_SCHEMA = """node long, first_family long, last_family long, first_component long, last_component long,
    smallest long, largest long, hidden long, bitmap array<long>"""


def reaches(percent: int, overlap, size, other_size):
    """Check if sets of at least these sizes can meet the Jaccard threshold with `overlap`. Accepts columns or arrays."""
    passes_size_filter = (100 * overlap >= percent * size) & (
        100 * overlap >= percent * other_size
    )
    return passes_size_filter & (
        100 * overlap >= percent * (size + other_size - overlap)
    )


def set_storage_cost() -> Column:
    return F.size("tokens") + SET_OVERHEAD_TOKENS


def link_sets(
    sets: DataFrame, percent: int, page_tokens: int, max_distance: int | None = None
) -> DataFrame:
    """Self-join rows of `set_id`, `family`, `component`, `size`, `shared`, `copies`, `tokens` and `weights` by similarity.

    Only sets in the same family can be similar. Links within a known `component` are omitted, so node pairs that
    lie entirely in one component are pruned. If `max_distance` is given, pages further apart than that are pruned
    too. Matching pairs are aggregated within each task rather than emitted: a set gets one row per page pair in
    which it has links, with `n_links` (the total `copies` of its matches) and `root` (a set connected to it).
    """
    # Sorting by minimum token clusters similar sets, which keeps node bitmaps sparse. Also sorting by size narrows
    # the size ranges, but with `max_distance` it would restrict each set's candidates to sets of similar size.
    order = [
        "family",
        "component",
        "min_hash",
        *(["shared"] if max_distance is None else []),
        "set_id",
    ]
    pages = materialize(
        _build_pages(
            sets.withColumn("min_hash", F.array_min("tokens")), order, page_tokens
        )
    )
    pairs = page_pairs(pages, percent, max_distance)
    for side in ("left", "right"):
        pairs = pairs.join(pages.toDF(side, f"{side}_sets"), side)
    return pairs.mapInArrow(
        functools.partial(_link_pages, percent=percent),
        "set_id long, root long, n_links long",
    )


def _build_pages(sets: DataFrame, order: list[str], page_tokens: int) -> DataFrame:
    sets_with_offsets = (
        SkewAwareWindow.sliced(sets, [], order)
        .sum_before(before=set_storage_cost())
        .result()
    )
    component = F.coalesce("component", "set_id").alias("component")
    set_struct = F.struct(
        "before", "set_id", "family", component, "size", "copies", "tokens", "weights"
    )
    page = F.expr(f"before DIV {page_tokens}").alias("page")
    return sets_with_offsets.groupBy(page).agg(
        F.sort_array(F.collect_list(set_struct)).alias("sets")
    )


@dataclass(frozen=True)
class Page:
    """A page of sets stored as flat arrays. `rows` maps each token and weight to the index of its set."""

    ids: np.ndarray
    families: np.ndarray
    components: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    weights: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, sets: pa.ListScalar) -> Page:
        _, *scalars, tokens, weights = sets.values.flatten()
        columns = [*scalars, tokens.flatten(), weights.flatten()]
        return cls(
            *(column.to_numpy() for column in columns),
            group_indices(tokens.value_lengths().to_numpy()),
        )

    def bitmaps(
        self, token_indices: np.ndarray, bits: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Build one bitmap per set, in which each token in `token_indices` sets the corresponding bit in `bits`."""
        bitmaps = np.zeros((len(self.ids), n_words), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (self.rows[token_indices], bits // 64),
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        return bitmaps

    def hashed_bitmaps(self, n_words: int) -> np.ndarray:
        """Build one bitmap per set, in which a token of weight w sets w consecutive bits from a hashed offset."""
        lengths = np.minimum(self.weights, 64 * n_words).astype(np.int64)
        first_bits = self.tokens % (64 * n_words - lengths + 1)
        last_bits = first_bits + lengths - 1
        words_per_token = last_bits // 64 - first_bits // 64 + 1
        token_indices = group_indices(words_per_token)
        word_indices = concat_ranges(first_bits // 64, words_per_token)
        low, high = (
            np.clip(bounds[token_indices] - 64 * word_indices, 0, 63).astype(np.uint64)
            for bounds in (first_bits, last_bits)
        )
        bitmaps = np.zeros((len(self.ids), n_words), np.uint64)
        np.bitwise_or.at(
            bitmaps,
            (self.rows[token_indices], word_indices),
            (ALL_BITS << low) & (ALL_BITS >> (63 - high)),
        )
        return bitmaps


def _compute_page_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one node per page. Token bits can collide, so `hidden` is the maximum of a set's weight minus its popcount."""
    for batch in batches:
        for page_id, page in zip(
            batch["page"].to_pylist(), map(Page.of, batch["sets"])
        ):
            bitmaps = page.hashed_bitmaps(BITMAP_WORDS)
            shared_weights = group_sums(
                page.weights, np.bincount(page.rows, minlength=len(page.ids))
            )
            node = {
                "node": page_id,
                "first_family": page.families.min(),
                "last_family": page.families.max(),
                "first_component": page.components.min(),
                "last_component": page.components.max(),
                "smallest": page.sizes.min(),
                "largest": shared_weights.max(),
                "hidden": (
                    shared_weights
                    - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
                ).max(),
                "bitmap": np.bitwise_or.reduce(bitmaps).view(np.int64),
            }
            yield pa.RecordBatch.from_pylist([node])


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    def union_bitmaps(bitmap: Column, other: Column) -> Column:
        return F.zip_with(
            bitmap, other, lambda word, other_word: word.bitwiseOR(other_word)
        )

    empty_bitmap = F.array_repeat(F.lit(0).cast("long"), BITMAP_WORDS)
    return nodes.groupBy(F.expr(f"node DIV {NODE_FANOUT}").alias("node")).agg(
        *(
            F.min(name).alias(name)
            for name in ("first_family", "first_component", "smallest")
        ),
        *(
            F.max(name).alias(name)
            for name in ("last_family", "last_component", "largest", "hidden")
        ),
        F.aggregate(F.collect_list("bitmap"), empty_bitmap, union_bitmaps).alias(
            "bitmap"
        ),
    )


def page_pairs(pages: DataFrame, percent: int, max_distance: int | None) -> DataFrame:
    """Return the candidate page pairs (`left` <= `right`) that remain after pruning the upper tree levels."""
    levels = [materialize(pages.mapInArrow(_compute_page_signatures, NODE_SCHEMA))]
    last_page = levels[0].agg(F.max("node")).first()[0] or 0
    while NODE_FANOUT ** len(levels) <= last_page:
        levels.append(materialize(_build_parent_nodes(levels[-1])))

    left = F.col("left_node")
    right = F.col("right_node")
    common_bit_counts = F.zip_with(
        left.bitmap,
        right.bitmap,
        lambda word, other: F.bit_count(word.bitwiseAND(other)),
    )
    bitmap_bound = F.aggregate(
        common_bit_counts,
        F.least(left.hidden, right.hidden),
        lambda acc, n_bits: acc + n_bits,
    )
    overlap = F.least(bitmap_bound, left.largest, right.largest)
    same_component = (left.first_component == right.last_component) & (
        left.last_component == right.first_component
    )
    families_overlap = right.first_family <= left.last_family
    is_candidate = (
        families_overlap
        & ~same_component
        & reaches(percent, overlap, left.smallest, right.smallest)
    )

    pairs = pages.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right"
    )
    for height, nodes in reversed(list(enumerate(levels))):
        for side in ("left", "right"):
            children = F.sequence(
                F.col(side) * NODE_FANOUT, (F.col(side) + 1) * NODE_FANOUT - 1
            )
            signatures = nodes.select(
                F.col("node").alias(side), F.struct("*").alias(f"{side}_node")
            )
            pairs = pairs.withColumn(side, F.explode(children)).join(signatures, side)
        max_node_distance = math.ceil(
            (last_page if max_distance is None else max_distance) / NODE_FANOUT**height
        )
        pairs = pairs.filter(
            (F.col("right") - F.col("left")).between(0, max_node_distance)
            & is_candidate
        ).select("left", "right")
    return pairs


@dataclass(frozen=True)
class TreeLevel:
    """The nodes at one level of a page's in-memory subtree."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def __len__(self) -> int:
        return len(self.smallest)

    def parents(self) -> TreeLevel:
        starts = np.arange(0, len(self), LEAF_FANOUT)
        return TreeLevel(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


def _build_leaf_bitmaps(left: Page, right: Page) -> tuple[list[TreeLevel], np.ndarray]:
    """Encode both pages' sets as exact bitmaps of their common tokens, and return each word's weight per bit.

    Weights are bit-sliced: a token gets one bit for each nonzero binary digit of its weight, and each digit
    position uses separate bitmap words.
    """
    tokens, first_indices = np.unique(left.tokens, return_index=True)
    is_common = np.isin(
        tokens, np.unique(right.tokens, return_index=True)[0], assume_unique=True
    )
    tokens, weights = tokens[is_common], left.weights[first_indices[is_common]]
    digit_values = 1 << np.arange(int(weights.max(initial=0)).bit_length())
    has_digit = weights[:, None] & digit_values > 0
    n_words = (has_digit.sum(axis=0) + 63) // 64
    bit_positions = (
        64 * (np.cumsum(n_words) - n_words) + np.cumsum(has_digit, axis=0) - 1
    )
    word_weights = np.repeat(digit_values, n_words)

    def build_leaves(page: Page) -> TreeLevel:
        positions = np.searchsorted(tokens, page.tokens)
        token_indices = np.flatnonzero(
            np.searchsorted(tokens, page.tokens, side="right") > positions
        )
        match_indices, digits = np.nonzero(has_digit[positions[token_indices]])
        bitmaps = page.bitmaps(
            token_indices[match_indices],
            bit_positions[positions[token_indices[match_indices]], digits],
            len(word_weights),
        )
        return TreeLevel(bitmaps, page.sizes, np.bitwise_count(bitmaps) @ word_weights)

    return [build_leaves(left), build_leaves(right)], word_weights


def find_similar_pairs(left: Page, right: Page, percent: int) -> np.ndarray:
    """Return the `left` and `right` row indices of all similar pairs. A page joined to itself yields each pair once."""
    leaves, word_weights = _build_leaf_bitmaps(left, right)
    levels = [leaves]
    while max(map(len, levels[-1])) > 1:
        levels.append([level.parents() for level in levels[-1]])
    child_offsets = np.stack(np.divmod(np.arange(LEAF_FANOUT**2), LEAF_FANOUT))
    batch_size = max(FRONTIER_WORDS // (len(word_weights) + LEAF_FANOUT**2), 1)

    matches = [np.zeros((2, 0), np.int64)]
    frontier = [(len(levels) - 1, np.zeros((2, 1), np.int64))]
    while frontier:
        height, pairs = frontier.pop()
        (left_level, right_level), (a, b) = levels[height], pairs
        bitmap_bound = (
            np.bitwise_count(left_level.bitmaps[a] & right_level.bitmaps[b])
            @ word_weights
        )
        overlap = np.minimum(
            bitmap_bound, np.minimum(left_level.largest[a], right_level.largest[b])
        )
        pairs = pairs[
            :,
            reaches(percent, overlap, left_level.smallest[a], right_level.smallest[b]),
        ]
        if height == 0:
            matches.append(pairs[:, pairs[0] < pairs[1]] if left is right else pairs)
            continue
        a, b = children = (
            LEAF_FANOUT * pairs[:, :, None] + child_offsets[:, None, :]
        ).reshape(2, -1)
        left_level, right_level = levels[height - 1]
        children = children[
            :,
            (a < len(left_level))
            & (b < len(right_level))
            & ((a <= b) | (left is not right)),
        ]
        frontier += [
            (height - 1, children[:, start : start + batch_size])
            for start in range(0, children.shape[1], batch_size)
        ]
    return np.concatenate(matches, axis=1)


def _link_pages(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            left = Page.of(batch["left_sets"][row])
            right = (
                left
                if batch["left"][row] == batch["right"][row]
                else Page.of(batch["right_sets"][row])
            )
            pairs = find_similar_pairs(left, right, percent)
            a, b = pairs[:, left.components[pairs[0]] != right.components[pairs[1]]]
            ids, vertex_indices = np.unique(
                np.concatenate([left.ids, right.ids]), return_inverse=True
            )
            left_vertices = vertex_indices[a]
            right_vertices = vertex_indices[len(left.ids) + b]
            n_links = np.zeros(len(ids), np.int64)
            np.add.at(n_links, left_vertices, right.copies[b])
            np.add.at(n_links, right_vertices, left.copies[a])
            roots = label_local_components(len(ids), left_vertices, right_vertices)
            has_links = n_links > 0
            yield pa.record_batch(
                {
                    "set_id": ids[has_links],
                    "root": ids[roots[has_links]],
                    "n_links": n_links[has_links],
                }
            )
