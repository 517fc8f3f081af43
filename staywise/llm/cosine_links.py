"""Compute each vector's exact neighbour count within its component, without materializing the pairs.

A component that fits in one tile is compared in a single step. In a larger one, the vectors within half the
threshold angle of the centroid (the core) are all neighbours by the triangle inequality, so they are counted without
pairwise comparison. Duplicates and near-duplicates therefore take linear time. Only the remaining vectors (the rim)
are compared with the rest. Tile pairs are distributed across tasks, which emit only a count per vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.vectors import l2_normalize
from staywise.operators.reshape import union_all
from staywise.operators.skew import lookup_join
from staywise.session import materialize_as_parquet

CHUNK_CELLS = 1 << 20
# Prevents floating-point error from wrongly assigning a vector to the core.
CORE_MARGIN = 1e-9


def count_links_within(
    vectors: DataFrame, components: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return each `node` with `n_links`, its number of neighbours within its component.

    Expects materialized inputs: `vectors` with `node` and `vector`, and `components` with `node` and `component`.
    """
    large_components = materialize_as_parquet(
        components.groupBy("component").count().filter(F.col("count") > tile_rows),
        "large_components",
    )
    members = vectors.select("node", "vector").join(
        lookup_join(
            components,
            large_components,
            ["component"],
            spread=F.col("node"),
            how="left",
        ),
        "node",
    )
    single_tile = members.filter("count IS NULL").withColumns(
        dict.fromkeys(["tile", "other_tile"], F.lit(0))
    )
    partial_counts = [_compare_tiles(single_tile, min_cosine)]
    if not large_components.isEmpty():
        tiled = _assign_tiles(
            materialize_as_parquet(
                members.filter("count IS NOT NULL").drop("count"), "members"
            ),
            min_cosine,
            tile_rows,
        )
        partial_counts.append(
            tiled.filter("in_core").selectExpr("node", "n_core - 1 AS n_links")
        )
        partial_counts.append(
            _compare_tiles(
                tiled.withColumn("other_tile", F.explode("other_tiles")), min_cosine
            )
        )
    return (
        union_all(partial_counts).groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )


def _assign_tiles(members: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Add each vector's `tile` (negative if `in_core`) and the `other_tiles` that it must be compared with."""

    def l2_norm(col_name: str) -> Column:
        return F.aggregate(col_name, F.lit(0.0), lambda acc, x: F.hypot(acc, x))

    members = members.withColumn("length", l2_norm("vector"))
    centroids = (
        members.select(
            "component", "length", F.posexplode("vector").alias("place", "entry")
        )
        .groupBy("component", "place")
        .agg(F.avg(F.col("entry") / F.col("length")).alias("mean"))
        .groupBy("component")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "mean")))["mean"].alias(
                "centre"
            )
        )
        .withColumn(
            "core_from",
            l2_norm("centre") * math.cos(math.acos(min_cosine) / 2) + CORE_MARGIN,
        )
    )
    projection = F.expr(
        "aggregate(zip_with(vector, centre, (x, y) -> x * y), 0D, (total, term) -> total + term) / length"
    )
    with_centroids = lookup_join(
        members,
        materialize_as_parquet(centroids, "centres"),
        ["component"],
        spread=F.col("node"),
    )
    is_near_centroid = (projection > F.col("core_from")).alias("in_core")
    classified = materialize_as_parquet(
        with_centroids.select("component", "node", "vector", is_near_centroid), "cores"
    )
    sizes = classified.groupBy("component").agg(
        F.expr("count_if(in_core) n_core"), F.expr("count_if(NOT in_core) n_rim")
    )

    n_core_tiles, n_rim_tiles = (
        F.ceil(F.col(name) / tile_rows) for name in ("n_core", "n_rim")
    )
    node_hash = F.xxhash64("node")
    in_core = F.col("in_core")
    tile = F.when(in_core, -1 - F.pmod(node_hash, n_core_tiles)).otherwise(
        F.pmod(node_hash, n_rim_tiles)
    )
    other_tiles = F.when(
        n_rim_tiles > 0,
        F.sequence(F.when(in_core, 0).otherwise(-n_core_tiles), n_rim_tiles - 1),
    )
    return lookup_join(classified, sizes, ["component"], F.col("node")).withColumns(
        {"tile": tile, "other_tiles": other_tiles}
    )


def _compare_tiles(members: DataFrame, min_cosine: float) -> DataFrame:
    """For each row of `members`, count its neighbours in `other_tile` of the same component."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            nodes, tiles, vectors = batch["members"].flatten().flatten()
            group_slices = (
                slice(end - size, end) for end, size in zip(sizes.cumsum(), sizes)
            )
            counts = [
                _count_neighbours(
                    l2_normalize(vectors[group]), tiles[group].to_numpy(), min_cosine
                )
                for group in group_slices
            ]
            yield pa.record_batch({"node": nodes, "n_links": np.concatenate(counts)})

    by_tile_pair = members.groupBy(
        "component", F.least("tile", "other_tile"), F.greatest("tile", "other_tile")
    )
    tile_pairs = by_tile_pair.agg(
        F.collect_list(F.struct("node", "tile", "vector")).alias("members")
    )
    return tile_pairs.select("members").mapInArrow(
        count_links, "node long, n_links long"
    )


def _count_neighbours(
    unit_vectors: np.ndarray, tiles: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Count each vector's neighbours in the other tile of a pair, or in its own tile if there is only one."""
    left_rows = np.flatnonzero(tiles == tiles.min())
    right_rows = np.flatnonzero(tiles == tiles.max())
    counts = np.zeros(len(unit_vectors), np.int64)
    right_matrix = unit_vectors[right_rows].T
    chunk_size = max(CHUNK_CELLS // len(right_rows), 1)
    for start in range(0, len(left_rows), chunk_size):
        chunk_rows = left_rows[start : start + chunk_size]
        is_similar = unit_vectors[chunk_rows] @ right_matrix >= min_cosine
        if len(left_rows) == len(unit_vectors):
            np.fill_diagonal(is_similar[:, start:], False)
        else:
            counts[right_rows] += is_similar.sum(axis=0)
        counts[chunk_rows] = is_similar.sum(axis=1)
    return counts
