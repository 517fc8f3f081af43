"""Ordered window operations that scale to groups of any size."""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staywise.functions import alias_columns, struct_of
from staywise.operators.skew import (
    MAX_BROADCAST_ROWS,
    HotKeys,
    get_hot_key_threshold,
    is_broadcastable,
)
from staywise.session import materialize, get_shuffle_partitions

UNSPLIT_BUCKET = -1


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `rank_col`.

    Spark applies the rank limit map-side, so skewed groups are already reduced before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


@dataclass(frozen=True)
class SkewAwareWindow:
    """Running sum, min and max over the preceding or following rows of each group.

    A standard window sends an entire group to one task. Groups too large for that are range-partitioned into
    evenly sized slices. Each slice is aggregated independently and then combined with the carry-over from the
    group's other slices. All other groups go through the same window unsplit.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slices: int = 0

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        measure: DataFrame | None = None,
    ) -> SkewAwareWindow:
        """Detect hot keys and split their groups into slices. `order_by` must be unique within each group.

        `measure` is an optional, cheaper DataFrame for hot key detection, such as the input of an aggregation. It holds
        a subset of the keys and its groups must be at least as large. Only the hot groups' rows are then materialized.
        """
        window = cls(df, tuple(keys), tuple(order_by))
        if is_broadcastable(df):
            return window
        if measure is None:
            df = materialize(df)
            measure = df.select(*keys)
        hot_keys = HotKeys.of(measure, measure.columns)
        if not hot_keys.n_keys:
            return replace(window, rows=df)
        if not hot_keys.fits_broadcast:
            return cls.sliced(
                df,
                keys,
                order_by,
                math.ceil(measure.count() / get_hot_key_threshold(df.sparkSession)),
            )
        window = cls.sliced(
            hot_keys.join(df, "left_semi"), keys, order_by, hot_keys.n_salts
        )
        unsplit_df = hot_keys.join(df, "left_anti").withColumn(
            "_slice", F.lit(UNSPLIT_BUCKET)
        )
        return replace(window, rows=window.rows.unionByName(unsplit_df))

    @classmethod
    def sliced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        n_slices: int = 0,
    ) -> SkewAwareWindow:
        """Range-partition all groups without hot key detection. Use for data with one or a few large groups."""
        n_slices = n_slices or get_shuffle_partitions(df.sparkSession)
        partitioned_df = df.repartitionByRange(n_slices, *keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
        return cls(materialize(partitioned_df), tuple(keys), tuple(order_by), n_slices)

    def sum_before(self, **values: Column) -> SkewAwareWindow:
        """Add a column per keyword with the sum over the group's preceding rows (0 for the first row)."""
        return self._scan(values, F.sum, _null_safe_sum, F.asc)

    def sum_after(self, **values: Column) -> SkewAwareWindow:
        """Add a column per keyword with the sum over the group's following rows (0 for the last row)."""
        return self._scan(values, F.sum, _null_safe_sum, F.desc)

    def max_before(self, **values: Column) -> SkewAwareWindow:
        """Add a column per keyword with the maximum over the group's preceding rows (null for the first row)."""
        return self._scan(
            values, F.max, lambda *parts: functools.reduce(F.greatest, parts), F.asc
        )

    def min_after(self, **values: Column) -> SkewAwareWindow:
        """Add a column per keyword with the minimum over the group's following rows (null for the last row)."""
        return self._scan(
            values, F.min, lambda *parts: functools.reduce(F.least, parts), F.desc
        )

    def result(self) -> DataFrame:
        return self.rows.drop("_slice")

    def _scan(
        self,
        values: dict[str, Column],
        agg_fn: Callable,
        combine_fn: Callable,
        sort_fn: Callable,
    ) -> SkewAwareWindow:
        """Add running aggregates. `combine_fn` gets the within-slice aggregate and, if sliced, that of the prior slices."""

        def preceding_window(
            keys: Sequence[str], order_by: Sequence[str]
        ) -> WindowSpec:
            return (
                Window.partitionBy(*keys)
                .orderBy(*map(sort_fn, order_by))
                .rowsBetween(Window.unboundedPreceding, -1)
            )

        partition_cols = (*self.keys, "_slice") if self.slices else self.keys
        local_aggs = {
            name: agg_fn(value).over(preceding_window(partition_cols, self.order))
            for name, value in values.items()
        }
        if not self.slices:
            return replace(
                self,
                rows=self.rows.withColumns(
                    {name: combine_fn(local_aggs[name]) for name in values}
                ),
            )

        sliced_df = self.rows.filter(F.col("_slice") != UNSPLIT_BUCKET)
        totals_df = sliced_df.groupBy(*partition_cols).agg(
            *alias_columns({name: agg_fn(value) for name, value in values.items()})
        )
        preceding_slices = preceding_window(self.keys, ["_slice"])
        carry_df = totals_df.select(
            F.struct(*partition_cols).alias("_part"),
            struct_of(
                {name: agg_fn(name).over(preceding_slices) for name in values}
            ).alias("_carried"),
            F.count("*").over(preceding_slices).alias("_continues"),
        ).filter("_continues > 0")
        # Only the group at a slice boundary can continue from another slice, so there is at most one row per slice.
        carry_df = (
            F.broadcast(carry_df) if self.slices <= MAX_BROADCAST_ROWS else carry_df
        )
        result_df = (
            self.rows.withColumns(local_aggs)
            .join(carry_df, F.struct(*partition_cols) == F.col("_part"), "left")
            .withColumns(
                {
                    name: combine_fn(F.col(name), F.col("_carried")[name])
                    for name in values
                }
            )
            .drop("_part", "_carried", "_continues")
        )
        return replace(self, rows=result_df)


def _null_safe_sum(*parts: Column) -> Column:
    return functools.reduce(operator.add, map(F.zeroifnull, parts))
