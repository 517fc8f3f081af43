"""Feature encoding and imputation based on table-wide statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.text import string_array
from staywise.operators.ordered import SkewAwareWindow
from staywise.operators.skew import skew_join

MAX_INLINE_LABELS = 200


def ordinal_encode(
    df: DataFrame, columns: Sequence[str], max_inline: int = MAX_INLINE_LABELS
) -> DataFrame:
    """Replace each label with its 1-based index among the column's distinct labels, sorted by code point.

    A small vocabulary is inlined in the plan as a literal, so the table is not shuffled. A large one is ranked
    in Spark and joined back. Nulls are preserved. `df` is scanned more than once.
    """
    labels_df = (
        df.unpivot([], list(columns), "_column", "_label")
        .filter("_label IS NOT NULL")
        .distinct()
    )
    label_rows = labels_df.take(max_inline + 1)
    if len(label_rows) <= max_inline:
        vocabularies = {
            name: sorted(label for column, label in label_rows if column == name)
            for name in columns
        }
        index_exprs = {
            name: F.array_position(string_array(vocabularies[name]), F.col(name)).cast(
                "int"
            )
            for name in columns
        }
        return df.withColumns(index_exprs)
    ranked_df = (
        SkewAwareWindow.of(labels_df, ["_column"], ["_label"])
        .sum_before(_before=F.lit(1))
        .result()
    )
    encoded_df = df
    for name in columns:
        lookup_df = ranked_df.filter(F.col("_column") == name).select(
            F.col("_label").alias(name), "_before"
        )
        encoded_df = skew_join(encoded_df, lookup_df, name, "left")
        encoded_df = encoded_df.withColumn(
            name, (F.col("_before") + 1).cast("int")
        ).drop("_before")
    return encoded_df.select(*df.columns)


def compute_column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each nullable column in `columns`, or 0 for a column that is entirely null."""
    nullable_cols = [name for name in columns if df.schema[name].nullable]
    if not nullable_cols:
        return {}
    # Clamp the mean to [min, max] so floating-point error cannot add variance to a constant column.
    mean_expr = F.expr(
        "coalesce(least(greatest(avg(value), min(value)), max(value)), 0)"
    )
    return dict(
        df.unpivot([], nullable_cols, "name", "value")
        .groupBy("name")
        .agg(mean_expr)
        .collect()
    )


def fill_with_means(
    df: DataFrame, columns: Sequence[str], means: Mapping[str, float] | None = None
) -> DataFrame:
    """Cast `columns` to double and fill their nulls with `means`, which are computed from `df` by default."""
    select_exprs = (
        f"double(`{name}`) AS `{name}`" if name in columns else f"`{name}`"
        for name in df.columns
    )
    means = compute_column_means(df, columns) if means is None else dict(means)
    return (
        df.selectExpr(*select_exprs).fillna(means)
        if means
        else df.selectExpr(*select_exprs)
    )
