"""Resample a corpus to target mixture weights with hierarchical token budgets, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.columns import join_findings, document_key, text_or_empty, word_count
from staywise.operators.ordered import SkewAwareWindow
from staywise.operators.skew import get_hot_key_threshold, lookup_join
from staywise.session import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Data mixture settings. `levels` lists the hierarchy's columns from the root down, e.g. domain, language, source.

    `weights` gives, per level, the weight of a value relative to its siblings. A key may also be a tuple holding the
    full path to a node, which takes precedence. Unlisted values, including null, default to 1. `total_tokens` is the
    target size and defaults to the size of the corpus. No leaf is sampled for more than `max_epochs` epochs.
    """

    levels: tuple[str, ...]
    weights: Mapping[str, Mapping[Hashable, float]] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or not set(self.weights) <= set(self.levels):
            raise ValueError(
                "a recipe needs at least one level, and weights only for its levels"
            )
        weights = [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        if self.max_epochs < 1 or min([self.total_tokens or 0, *weights]) < 0:
            raise ValueError(
                "max_epochs must be positive, and weights and total_tokens not negative"
            )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each document once per zero-based `epoch` in which it is sampled, along with `n_tokens`.

    `tokens` is the document size and defaults to the word count. Each leaf orders its documents by a new seeded
    permutation in every epoch and takes them until its budget is reached. The document that crosses the budget is
    included in full, so a leaf exceeds its budget by less than one document.

    Documents without tokens, such as null and empty texts, are never sampled. Null is treated as a regular value at
    every level. Duplicate rows all count towards the budget, and are included or excluded together.
    """
    n_tokens = F.zeroifnull(
        word_count(text_or_empty()) if tokens is None else tokens.cast("long")
    )
    leaf = F.array(*(F.col(level).cast("string") for level in config.levels))
    join_key = F.struct(leaf.alias("leaf"), document_key().alias("identity"), "doc_id")
    by_document = docs.select(
        join_key.alias("document"), n_tokens.alias("n_tokens")
    ).groupBy("document")
    doc_sizes = materialize(
        by_document.agg(
            F.max("n_tokens").alias("n_tokens"), F.count("*").alias("n_rows")
        )
    )
    doc_sizes = doc_sizes.filter("n_tokens > 0").selectExpr(
        "*", "document.leaf", "n_tokens * n_rows AS mass"
    )
    budgets = allocate_leaf_budgets(
        materialize(doc_sizes.groupBy("leaf").agg(F.sum("mass").alias("supply"))),
        config,
    )

    # Full epochs include every document regardless of order, so only the final partial epoch needs sorting.
    with_budget = lookup_join(doc_sizes, budgets, ["leaf"], spread=F.col("document"))
    with_budget = with_budget.withColumn("whole_epochs", F.expr("budget DIV supply"))
    with_sort_key = with_budget.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "whole_epochs", "document.identity")
    )
    with_offset = (
        SkewAwareWindow.sliced(with_sort_key, ["leaf"], ["draw", "document"])
        .sum_before(before=F.col("mass"))
        .result()
    )
    n_epochs = F.col("whole_epochs") + (
        F.col("before") < F.col("budget") % F.col("supply")
    ).cast("long")
    sampled_docs = with_offset.select(
        "document", "n_tokens", n_epochs.cast("int").alias("n_epochs")
    ).filter("n_epochs > 0")

    def build_output_columns(finding: Column) -> dict[str, Column]:
        return {
            "n_tokens": finding.n_tokens,
            "epoch": F.sequence(F.lit(0), finding.n_epochs - 1),
        }

    return join_findings(docs, sampled_docs, build_output_columns, join_key).withColumn(
        "epoch", F.explode("epoch")
    )


def allocate_leaf_budgets(leaf_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add `budget` to a materialized table of `leaf` (an array of level values) and `supply` (its token count).

    A node's budget is capped at the tokens its leaves provide in `max_epochs` epochs. Any excess is redistributed
    to its siblings by weight, and the shortfall propagates to the parent only once they are at capacity too. If the
    whole tree lacks capacity, the mixture is smaller than requested.
    """
    depths = range(1, len(config.levels) + 1)
    has_positive_weight = (
        F.array_min(
            F.array(
                *(
                    _node_weight(F.slice("leaf", 1, depth), depth, config)
                    for depth in depths
                )
            )
        )
        > 0
    )
    capacity = F.when(
        has_positive_weight, F.col("supply") * config.max_epochs
    ).otherwise(0)

    def aggregate_nodes(depth: int) -> DataFrame:
        aggregations = F.sum("supply").alias("supply"), F.sum(capacity).alias(
            "capacity"
        )
        return leaf_totals.groupBy(F.slice("leaf", 1, depth).alias("node")).agg(
            *aggregations
        )

    total_budget = (
        F.col("supply") if config.total_tokens is None else F.lit(config.total_tokens)
    )
    budgets = aggregate_nodes(0).withColumn("budget", total_budget.cast("double"))
    n_slices = math.ceil(
        leaf_totals.count() / get_hot_key_threshold(leaf_totals.sparkSession)
    )
    for depth in depths:
        node_columns = {
            "parent": F.slice("node", 1, depth - 1),
            "weight": _node_weight(F.col("node"), depth, config),
        }
        children = (
            aggregate_nodes(depth).filter("capacity > 0").withColumns(node_columns)
        )
        budgets = _allocate_child_budgets(
            children,
            budgets.selectExpr("node AS parent", "budget AS available"),
            n_slices,
        )
    return budgets.select(
        F.col("node").alias("leaf"),
        "supply",
        F.round("budget").cast("long").alias("budget"),
    )


def _node_weight(node: Column, depth: int, config: MixtureConfig) -> Column:
    """Look up a node's weight. Config keys of any type are cast to string in the same way as the level values."""

    def matches_key(key: object) -> Column:
        if isinstance(key, tuple):
            return node == F.array(*(F.lit(value).cast("string") for value in key))
        return node[depth - 1].eqNullSafe(F.lit(key).cast("string"))

    level_weights = config.weights.get(config.levels[depth - 1], {})
    keys_by_precedence = sorted(
        level_weights, key=lambda key: not isinstance(key, tuple)
    )
    return F.coalesce(
        *(
            F.when(matches_key(key), float(level_weights[key]))
            for key in keys_by_precedence
        ),
        F.lit(1.0),
    )


def _allocate_child_budgets(
    children: DataFrame, parents: DataFrame, n_slices: int
) -> DataFrame:
    """Split each parent's budget by water-filling: siblings share one rate per unit weight, capped at capacity.

    Each sibling yields a candidate rate that would exhaust the budget if exactly the siblings that saturate before
    it were at capacity. An incorrect candidate can only underestimate the rate, so the maximum is the true rate.

    When sources are hosts, one language can have millions of children. If the tree has too many leaves for one
    task, the window sums are split into `n_slices` slices and the joins are salted.
    """

    def join_on_parent(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, lookup_df, ["parent"], spread=F.col("node"))
            if n_slices > 1
            else df.join(lookup_df, "parent")
        )

    window_args = (
        children.withColumn("fills_at", F.col("capacity") / F.col("weight")),
        ("parent",),
        ("fills_at", "node"),
    )
    sibling_window = (
        SkewAwareWindow.sliced(*window_args, n_slices)
        if n_slices > 1
        else SkewAwareWindow(*window_args)
    )
    running_totals = (
        sibling_window.sum_before(full=F.col("capacity"))
        .sum_after(later_weight=F.col("weight"))
        .result()
    )
    candidate_rate = (F.col("available") - F.col("full")) / (
        F.col("weight") + F.col("later_weight")
    )
    rates = (
        join_on_parent(running_totals, parents)
        .groupBy("parent")
        .agg(F.max(candidate_rate).alias("rate"))
    )
    return join_on_parent(children, rates).withColumn(
        "budget", F.least("capacity", F.col("weight") * F.col("rate"))
    )
