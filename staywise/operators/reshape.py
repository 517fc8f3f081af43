"""Helpers for reshaping between wide and long formats."""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import Expression, as_column, struct_of


def explode_variants(variants: Iterable[dict[str, object]]) -> Column:
    """Return a generator expression that emits one row per variant for each input row. Values are columns or literals."""
    return F.inline(F.array(*map(struct_of, variants)))


def explode_with_total(group_col: Expression, total_label: str) -> Column:
    """Return a generator expression that emits each row twice: once with its own group and once with `total_label`."""
    return F.explode(F.array(as_column(group_col), F.lit(total_label)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
