"""Exact rank statistics for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.stats import max_where
from staywise.operators.ordered import SkewAwareWindow
from staywise.session import materialize

SKETCH_ACCURACY = 2_000
BRACKET_MARGIN = 3 / SKETCH_ACCURACY
MAX_BROADCAST_GROUPS = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    aggregates: dict[str, Column] | None = None,
    interpolate: bool = True,
) -> DataFrame:
    """Compute exact quantiles of each group's non-null values, plus any extra `aggregates`. A quantile that falls
    between two values is linearly interpolated, or takes the lower value if `interpolate` is false.

    Spark's `percentile` collects all distinct values of a group in one task. Instead, the first pass brackets each
    quantile using a bounded-error sketch, and the second counts each distinct value inside the brackets and buckets
    the values outside them. `df` is scanned twice, so it should be materialized or cheap. `keys` must not be null.
    """
    values_df = df.withColumn("_value", F.col(value_col).cast("double"))
    first_pass_aggs = (aggregates or {}) | {
        "_n": F.count("_value"),
        "_brackets": _brackets(list(quantiles.values())),
    }
    group_stats_df = materialize(
        values_df.groupBy(*keys).agg(*alias_columns(first_pass_aggs))
    )
    brackets_df = group_stats_df.select(*keys, "_n", "_brackets")
    if group_stats_df.count() <= MAX_BROADCAST_GROUPS:
        brackets_df = F.broadcast(brackets_df)

    n_lower_reached, n_upper_exceeded = (
        " + ".join(
            f"int(_value {op} _brackets[{2 * i + offset}])"
            for i in range(len(quantiles))
        )
        for offset, op in enumerate([">=", ">"])
    )
    # Keep the min and max of each bucket between brackets, since a quantile at a bracket boundary may need them.
    buckets_df = (
        values_df.filter("_value IS NOT NULL")
        .join(brackets_df, list(keys))
        .groupBy(
            *keys,
            "_n",
            F.expr(f"{n_upper_exceeded} AS _stretch"),
            F.expr(f"if({n_lower_reached} > {n_upper_exceeded}, _value, NULL) _inside"),
        )
        .agg(
            F.count("*").alias("_count"),
            F.min("_value").alias("_first"),
            F.max("_value").alias("_last"),
        )
    )
    ranked_df = (
        SkewAwareWindow.of(buckets_df, keys, ["_first"])
        .sum_before(_before=F.col("_count"))
        .result()
    )
    quantiles_df = ranked_df.groupBy(*keys).agg(
        *alias_columns(
            {name: _quantile(p, interpolate) for name, p in quantiles.items()}
        )
    )
    return group_stats_df.drop("_n", "_brackets").join(quantiles_df, list(keys), "left")


def _brackets(probabilities: list[float]) -> Column:
    """Return an aggregate with each quantile's bracket, as a flat array of alternating lower and upper bounds."""
    bounds = [
        min(max(p + sign * BRACKET_MARGIN, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    return F.percentile_approx("_value", bounds, SKETCH_ACCURACY)


def _quantile(p: float, interpolate: bool) -> Column:
    position = f"(_n - 1) * {float(p)!r}D"
    lower, upper = (
        max_where(f"_before <= {rank}", f"if(_before = {rank}, _first, _last)")
        for rank in (f"floor({position})", f"ceil({position})")
    )
    return (
        lower + (upper - lower) * F.expr(f"max({position} - floor({position}))")
        if interpolate
        else lower
    )


def count_by_score(
    df: DataFrame, keys: Sequence[str], score_col: str, event_col: str
) -> DataFrame:
    """Count rows (`n`), `events` and lower-scoring non-events (`lower_non_events`) per group and distinct score."""
    counts_df = df.groupBy(*keys, score_col).agg(
        F.count("*").alias("n"), F.sum(event_col).alias("events")
    )
    window = SkewAwareWindow.of(counts_df, keys, [score_col])
    return window.sum_before(lower_non_events=F.col("n") - F.col("events")).result()


def roc_auc() -> Column:
    """Return the ROC AUC aggregate over `count_by_score` output: the fraction of concordant pairs, counting ties as half."""
    non_events = F.col("n") - F.col("events")
    concordant_pairs = F.sum(
        F.col("events") * (F.col("lower_non_events") + non_events / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("events").cast("double") * F.sum(non_events)
    )
