"""Compute the connected components of an arbitrarily large graph by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.operators.skew import lookup_join
from staywise.session import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return each `node` of the edge list `a`, `b` (long) with its `component`, the smallest reachable node ID.

    Each task contracts its local components to their smallest nodes. A node assigned different roots in different
    tasks adds edges between those roots, and this smaller graph is solved recursively. Edges are partitioned by a
    pseudorandomly chosen endpoint, so that even a long path shrinks by a constant factor per round. No task needs
    all edges of a node, so Spark is free to split the skewed partitions of high-degree nodes.
    """
    partition_key = F.least(
        F.xxhash64("a", F.lit(depth)), F.xxhash64("b", F.lit(depth))
    )
    partitioned = (
        edges.withColumn("favoured", partition_key)
        .hint("rebalance", "favoured")
        .select("a", "b")
    )
    # Sort for determinism: a retried task must produce the same roots that downstream tasks have already read.
    local_roots = partitioned.sortWithinPartitions("a", "b").mapInArrow(
        _contract_edges, "node long, root long"
    )
    local_roots = materialize(
        local_roots.withColumn(
            "parent", F.min("root").over(Window.partitionBy("node"))
        ).distinct()
    )
    parents = local_roots.filter("root = parent").select("node", "parent")
    contracted_edges = local_roots.filter("root != parent").selectExpr(
        "root AS a", "parent AS b"
    )
    if contracted_edges.isEmpty():
        return parents.withColumnRenamed("parent", "component")
    parent_components = connected_components(
        contracted_edges, depth + 1
    ).withColumnRenamed("node", "parent")
    joined = lookup_join(
        parents, parent_components, ["parent"], spread=F.col("node"), how="left"
    )
    return materialize(
        joined.select("node", F.coalesce("component", "parent").alias("component"))
    )


def label_local_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the smallest node in their component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in _chunk_edges(batches):
        nodes, endpoints = np.unique(
            np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    label_local_components(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )


def _chunk_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        n_edges += len(batch)
        if n_edges >= MAX_EDGES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, n_edges = [], 0
    if n_edges:
        yield pa.Table.from_batches(buffer)
