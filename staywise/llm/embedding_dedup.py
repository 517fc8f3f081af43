"""Group near-duplicate embeddings using sorted random-projection LSH (Charikar, 2002).

Each pass hashes every vector against `KEY_BITS` random hyperplanes, one sign bit each, and sorts by the resulting
key. Similar vectors share a long key prefix, so each is compared only with a sliding window of the vectors that
follow it. The sorted order is split into overlapping, equal-sized blocks, regardless of skew from large labels or
duplicate groups. Tasks verify candidate pairs by cosine similarity and return a spanning forest, and the forests
from all passes are merged into connected components.

Embeddings often cluster in narrow cones, where a window only covers vectors that share a long prefix. Each pass
therefore measures how many prefix bits guarantee that a neighbour falls within a vector's window, which bounds the
false-negative probability (following Aumüller et al., 2019). Later passes process only the vectors for which that
bound is still too high.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import find_runs
from staywise.llm.components import connected_components, label_local_components
from staywise.llm.cosine_links import count_links_within
from staywise.llm.vectors import is_finite_vector, to_list_array, l2_normalize
from staywise.operators.ordered import SkewAwareWindow
from staywise.operators.reshape import union_all
from staywise.operators.skew import lookup_join
from staywise.session import materialize_as_parquet

KEY_BITS = 63
BIT_VALUES = 1 << np.arange(KEY_BITS)
WINDOWS_PER_BLOCK = 16
CHUNK_ROWS = 256


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    window: int = 1_024,
    miss_chance: float = 0.001,
    count_links: bool = False,
    tile_rows: int = 16_384,
    seed: int = 0,
) -> DataFrame:
    """Return `vec_id`, `component_id` and `kept` for each input row of `vec_id`, `embedding` and `label`.

    Two rows can be linked if their labels are equal and their cosine similarity, in double precision, is at least
    `min_cosine`. Pairs below the threshold are never linked. `component_id` is the smallest `vec_id` in the connected
    component, and rows with that ID are marked `kept`. Passes continue until the false-negative probability for a
    pair exactly at the threshold is at most about `miss_chance`, however large or dense its label is. A vector exits
    earlier only if its own group fills its window. `count_links` adds `n_links`, each row's neighbour count. The
    count is exact within a component, even for groups larger than `window`.

    A row is never linked if its label is null, or if its vector is null, empty, zero or contains a null or
    non-finite element. Vectors of different dimensions are never linked. Repeated rows are treated as ordinary
    duplicates, and `component_id` is null only if every `vec_id` in the component is null. Other columns are dropped,
    and empty input returns no rows. The result depends on `seed`, but not on `tile_rows` or the input row order.
    """
    if not (0 < min_cosine < 1 and 0 < miss_chance < 1) or min(window, tile_rows) < 1:
        raise ValueError(
            "min_cosine and miss_chance must lie between 0 and 1, and window and tile_rows be positive"
        )
    vector = F.col("embedding")
    is_linkable = (
        F.col("label").isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    with_node_ids = embeddings.select(
        F.monotonically_increasing_id().alias("node"),
        "vec_id",
        F.when(is_linkable, F.xxhash64("label", F.size(vector))).alias("scope"),
        vector.alias("vector"),
    )
    nodes = materialize_as_parquet(with_node_ids, "vectors")
    vectors = nodes.filter("scope IS NOT NULL").drop("vec_id")
    edges = union_all(
        list(_search_similar_pairs(vectors, min_cosine, window, miss_chance, seed))
    )
    components = materialize_as_parquet(connected_components(edges), "components")

    members = nodes.join(components, "node")
    representatives = members.groupBy("component").agg(F.min("vec_id").alias("leader"))
    assignments = nodes.join(
        lookup_join(components, representatives, ["component"], spread=F.col("node")),
        "node",
        "left",
    )
    if count_links:
        assignments = assignments.join(
            count_links_within(vectors, components, min_cosine, tile_rows),
            "node",
            "left",
        )
    component_id = F.coalesce("leader", "vec_id")
    return assignments.select(
        "vec_id",
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def count_required_passes(
    n_vectors: int, min_cosine: float, window: int, miss_chance: float
) -> int:
    """Estimate the number of passes needed to reduce the false-negative probability to `miss_chance`.

    A pass finds a pair whose keys share a prefix of log2(`n_vectors` / `window`) bits. This assumes the vectors are
    evenly distributed around the origin, so the estimate is only used to size one round of passes.
    """
    if n_vectors <= window + 1:
        return 1
    recall_per_pass = _collision_probability(min_cosine) ** max(
        math.log2(n_vectors / window), 1
    )
    return math.ceil(math.log(miss_chance) / math.log1p(-recall_per_pass))


def generate_hyperplanes(dimension: int, n_passes: int, seed: int) -> np.ndarray:
    """Return random hyperplane normals with shape (`n_passes`, `dimension`, `KEY_BITS`)."""
    return np.random.default_rng(seed).standard_normal((n_passes, dimension, KEY_BITS))


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors fall on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def _search_similar_pairs(
    vectors: DataFrame, min_cosine: float, window: int, miss_chance: float, seed: int
) -> Iterator[DataFrame]:
    """Yield the edges `a`, `b` found in each round of passes.

    A vector's `risk` bounds the probability that all passes so far missed a given neighbour. A pair meets the bound
    once either endpoint does, so low-risk vectors are dropped, which widens the effective window for the rest.
    """
    pending = vectors.withColumn("risk", F.lit(1.0))
    passes_done = 0
    while not passes_done or not pending.isEmpty():
        scope_stats = pending.groupBy("scope").agg(
            F.count("*").alias("n"), F.max("risk").alias("risk")
        )
        max_scope_size, max_risk = scope_stats.agg(F.max("n"), F.max("risk")).first()
        n_passes = (
            count_required_passes(
                max_scope_size, min_cosine, window, miss_chance / max_risk
            )
            if max_scope_size
            else 1
        )
        ranks = _rank_by_lsh_key(pending.drop("risk"), n_passes, seed + passes_done)
        window_results = materialize_as_parquet(
            _compare_windows(pending.drop("risk"), ranks, min_cosine, window), "windows"
        )
        yield window_results.filter("node != root").selectExpr("node AS a", "root AS b")

        bits_per_pass = (
            window_results.repartition("node")
            .groupBy("node", "pass")
            .agg(F.max("bits").alias("bits"))
        )
        miss_probs = bits_per_pass.groupBy("node").agg(
            F.product(1 - _collision_probability(min_cosine) ** F.col("bits")).alias(
                "missed"
            )
        )
        risks = pending.join(miss_probs.filter(F.col("missed") > miss_chance), "node")
        risks = risks.withColumn("risk", F.col("risk") * F.col("missed")).drop("missed")
        pending = materialize_as_parquet(
            risks.filter(F.col("risk") > miss_chance), "pending_vectors"
        )
        passes_done = passes_done + n_passes


def _rank_by_lsh_key(vectors: DataFrame, n_passes: int, seed: int) -> DataFrame:
    """Return each `node`'s LSH `key` and `rank` per `pass`. Only keys are sorted, with vector hashes breaking ties."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["vector"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                sub_batch = batch.filter(dimensions == dimension)
                unit_vectors = l2_normalize(sub_batch["vector"])
                keys = [
                    (unit_vectors @ normals > 0) @ BIT_VALUES[::-1]
                    for normals in generate_hyperplanes(dimension, n_passes, seed)
                ]
                yield sub_batch.drop_columns("vector").append_column(
                    "keys", to_list_array(np.column_stack(keys))
                )

    with_tiebreaker = vectors.withColumn("tie", F.xxhash64("vector"))
    keys = materialize_as_parquet(
        with_tiebreaker.mapInArrow(
            hash_vectors, "node long, scope long, tie long, keys array<long>"
        ),
        "keys",
    )
    exploded_keys = keys.select(
        "node", "scope", "tie", F.posexplode("keys").alias("pass", "key")
    )
    ranked = SkewAwareWindow.sliced(
        exploded_keys, ["pass"], ["scope", "key", "tie", "node"]
    ).sum_before(rank=F.lit(1))
    return ranked.result().select("node", "pass", "key", "rank")


def _compare_windows(
    vectors: DataFrame, ranks: DataFrame, min_cosine: float, window: int
) -> DataFrame:
    """Compare vectors within sliding windows and return a `root` and `bits` per `pass`, block and `node`.

    The roots connect all similar pairs at most `window` ranks apart. `bits` is the shared prefix length that
    guarantees a neighbour falls within the node's window.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        keys = block["key"].to_numpy()
        block_vectors = block["vector"].combine_chunks()
        roots = np.arange(len(block))
        bits = np.zeros(len(block), np.int8)
        for start, size in zip(
            *find_runs(
                block["scope"].to_numpy(), block_vectors.value_lengths().to_numpy()
            )
        ):
            if size > 1:
                rows = slice(start, start + size)
                roots[rows] = start + _find_window_roots(
                    l2_normalize(block_vectors[rows]), min_cosine, window
                )
                bits[rows] = _guaranteed_prefix_bits(keys[rows], roots[rows], window)
        return pa.table(
            {
                "pass": block["pass"],
                "node": block["node"],
                "root": block["node"].take(roots),
                "bits": bits,
            }
        )

    block_rows = WINDOWS_PER_BLOCK * window
    block_ids = F.expr(
        f"explode(sequence(rank DIV {block_rows}, (rank + {window}) DIV {block_rows}))"
    )
    with_blocks = vectors.join(ranks.withColumn("block", block_ids), "node")
    return with_blocks.groupBy("pass", "block").applyInArrow(
        compare_block, "pass int, node long, root long, bits byte"
    )


def _guaranteed_prefix_bits(
    keys: np.ndarray, roots: np.ndarray, window: int
) -> np.ndarray:
    """For each sorted key, return one more than the longest prefix it shares with either window boundary.

    A boundary is ignored if it falls outside the label, or in the vector's own group, since no hyperplane can
    separate duplicates.
    """
    xor_bit_lengths = np.searchsorted(
        BIT_VALUES, keys[window:] ^ keys[:-window], side="right"
    )
    required_bits = np.where(
        roots[window:] == roots[:-window], 0, KEY_BITS + 1 - xor_bit_lengths
    )
    pad_width = len(keys) - len(required_bits)
    return np.maximum(
        np.pad(required_bits, (0, pad_width)), np.pad(required_bits, (pad_width, 0))
    )


def _find_window_roots(
    unit_vectors: np.ndarray, min_cosine: float, window: int
) -> np.ndarray:
    """Link similar vectors at most `window` positions apart, and return the lowest index in each one's component."""
    roots = np.arange(len(unit_vectors))
    for start in range(0, len(unit_vectors), CHUNK_ROWS):
        is_similar = (
            unit_vectors[start : start + CHUNK_ROWS]
            @ unit_vectors[start : start + CHUNK_ROWS + window].T
            >= min_cosine
        )
        src, dst = (
            start + offsets
            for offsets in np.divmod(np.flatnonzero(is_similar), is_similar.shape[1])
        )
        is_new_edge = (src < dst) & (dst - src <= window) & (roots[src] != roots[dst])
        roots = label_local_components(
            len(unit_vectors), roots[src[is_new_edge]], roots[dst[is_new_edge]]
        )[roots]
    return roots
