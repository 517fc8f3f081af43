"""Build frequency tables and pivot them to one column per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import alias_columns, struct_of
from staywise.functions.stats import max_where
from staywise.functions.text import format_count_percent


def count_levels(
    df: DataFrame,
    group_cols: Sequence[str],
    levels: Mapping[str, Mapping[object, object]],
) -> DataFrame:
    """Count each declared level per non-empty group in a single aggregation, including levels with zero rows.

    `levels` maps each variable to a value-to-label mapping. Returns `group_cols`, `variable`, `level`, `n`,
    `group_n`, the formatted `cell`, and `line`, the level's index in declaration order.
    """
    level_specs = [
        (variable, value, label)
        for variable, labels in levels.items()
        for value, label in labels.items()
    ]
    count_exprs = [
        struct_of(
            {
                "line": index,
                "variable": variable,
                "level": label,
                "n": F.count_if(F.col(variable) == value),
            }
        )
        for index, (variable, value, label) in enumerate(level_specs)
    ]
    counts_df = df.groupBy(*group_cols).agg(
        F.array(*count_exprs).alias("_counts"), F.count("*").alias("group_n")
    )
    return counts_df.select(*group_cols, F.inline("_counts"), "group_n").withColumn(
        "cell", format_count_percent("n", "group_n")
    )


def pivot_cells(
    cells_df: DataFrame,
    index_cols: Sequence[str],
    column_filters: Mapping[str, Column],
    blank: str | None = None,
) -> DataFrame:
    """Pivot to one row per `index_cols` key and one column per filter, holding the matching row's `cell` or `blank`."""
    pivot_exprs = {
        name: F.coalesce(max_where(condition, "cell"), F.lit(blank))
        for name, condition in column_filters.items()
    }
    return (
        cells_df.groupBy(*index_cols).agg(*alias_columns(pivot_exprs))
        if pivot_exprs
        else cells_df.select(*index_cols).distinct()
    )
