"""Skew-aware joins of fact tables to dimension tables, for data where a few hot keys account for many of the rows."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.session import materialize, get_shuffle_partitions

logger = logging.getLogger(__name__)

HOT_KEY_THRESHOLD_CONF = "spark.staywise.hotKeyRows"
DEFAULT_HOT_KEY_THRESHOLD = 100_000
# Narrow tables up to this many rows are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000
# Approximate upper limit on fact rows per join task.
EVENTS_PER_TASK = 500_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))


@dataclass(frozen=True)
class HotKeys:
    """The values of `keys` with too many rows for one task. `table` holds each key's `_hash` and salt count (`_salts`).

    `n_rows` is the total row count across all keys, hot or not.
    """

    keys: tuple[str, ...]
    table: DataFrame
    n_keys: int
    n_salts: int
    n_rows: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys, reading only the key columns and counting them with map-side aggregation."""
        threshold = get_hot_key_threshold(rows.sparkSession)
        counts_df = rows.groupBy(F.xxhash64(*keys).alias("_hash")).count()
        hot_key_hash = F.when(F.col("count") > threshold, F.col("_hash")).alias("_hash")
        sizes_df = materialize(
            counts_df.groupBy(hot_key_hash).agg(F.sum("count").alias("_rows"))
        )
        sizes_df = sizes_df.withColumn(
            "_salts", F.when(F.isnotnull("_hash"), F.ceil(F.col("_rows") / threshold))
        )
        totals = sizes_df.agg(
            F.count("_hash"),
            F.zeroifnull(F.sum("_salts")),
            F.zeroifnull(F.sum("_rows")),
        ).first()
        return cls(
            tuple(keys), sizes_df.filter("_hash IS NOT NULL").drop("_rows"), *totals
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.n_keys <= MAX_BROADCAST_ROWS

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        table = F.broadcast(self.table) if self.fits_broadcast else self.table
        return rows.join(table, F.xxhash64(*self.keys) == F.col("_hash"), how).drop(
            "_hash"
        )


def skew_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    measure: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or semi join `fact_df` to a table with few rows per key, salting only the hot keys.

    Pass `measure` to detect hot keys on a proxy DataFrame when `fact_df` is streaming or expensive to compute.
    The salt hashes the row contents and the input partition ID. The contents split a key regardless of input
    partitioning, the partition ID also separates exact duplicates, and both are stable across task retries.
    """
    keys = [on] if isinstance(on, str) else list(on)
    measure = fact_df if measure is None else measure
    # A small fact table cannot overload a task, and Spark broadcasts a small dimension table, avoiding the shuffle.
    if is_broadcastable(measure) or is_broadcastable(dim_df):
        return fact_df.join(dim_df, keys, how)
    if not (hot_keys := HotKeys.of(measure, keys)).n_keys:
        return _join_with_sized_partitions(fact_df, dim_df, keys, how, hot_keys.n_rows)
    return _salted_join(fact_df, dim_df, hot_keys, how, split_copies=True).drop("_salt")


def count_duplicates_and_join(
    fact_df: DataFrame, dim_df: DataFrame, key: str
) -> DataFrame:
    """Deduplicate `fact_df`, counting occurrences in `copies`, and left join it to a table with one row per key.

    Duplicate rows share a salt, so the join co-locates them and counting them needs no second shuffle.
    Duplicates are split, and their counts shuffled, only if a single row has too many of them for one task.
    """
    if is_broadcastable(fact_df):
        joined_df = fact_df.join(dim_df, key, "left")
    elif not (hot_keys := HotKeys.of(fact_df, [key])).n_keys:
        joined_df = _join_with_sized_partitions(
            fact_df, dim_df, [key], "left", hot_keys.n_rows
        )
    elif HotKeys.of(
        hot_keys.join(fact_df, "left_semi") if hot_keys.fits_broadcast else fact_df,
        fact_df.columns,
    ).n_keys:
        joined_df = _salted_join(
            fact_df, dim_df, hot_keys, "left", split_copies=True
        ).drop("_salt")
    else:
        joined_df = _salted_join(fact_df, dim_df, hot_keys, "left", split_copies=False)
    return (
        joined_df.groupBy(*joined_df.columns)
        .agg(F.count("*").alias("copies"))
        .drop("_salt")
    )


def _salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    hot_keys: HotKeys,
    how: str,
    split_copies: bool,
) -> DataFrame:
    keys = list(hot_keys.keys)
    if fact_df.select(*keys).dtypes != dim_df.select(*keys).dtypes:
        raise TypeError(
            f"{keys} must have the same types on both sides to be salted alike"
        )
    logger.info(
        "splitting %d hot values of %s into %d parts",
        hot_keys.n_keys,
        keys,
        hot_keys.n_salts,
    )
    partition_id_cols = [F.spark_partition_id()] if split_copies else []
    fact_df = fact_df.withColumn(
        "_spread", F.xxhash64(*partition_id_cols, F.struct("*"))
    )
    if not (hot_keys.fits_broadcast or fact_df.isStreaming):
        return lookup_join(
            materialize(fact_df), dim_df, keys, F.col("_spread"), how
        ).drop("_spread")
    n_salts = F.coalesce("_salts", F.lit(1))
    salted_df = (
        hot_keys.join(fact_df, "left")
        .withColumn("_salt", F.pmod("_spread", n_salts))
        .drop("_spread", "_salts")
    )
    replicated_df = (
        hot_keys.join(dim_df, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .drop("_salts")
    )
    return _join_with_sized_partitions(
        salted_df, replicated_df, [*keys, "_salt"], how, hot_keys.n_rows
    )


def _join_with_sized_partitions(
    fact_df: DataFrame, dim_df: DataFrame, keys: list[str], how: str, n_fact_rows: int
) -> DataFrame:
    """Join with a partition count based on the fact row count, when that calls for more than one task per core.

    Spark sizes partitions by compressed bytes, which can leave each task millions of narrow rows to sort and aggregate.
    """
    spark = fact_df.sparkSession
    n_partitions = math.ceil(n_fact_rows / EVENTS_PER_TASK)
    if fact_df.isStreaming or n_partitions <= spark.sparkContext.defaultParallelism:
        return fact_df.join(dim_df, keys, how)
    n_partitions = max(n_partitions, get_shuffle_partitions(spark))
    return fact_df.repartition(n_partitions, *keys).join(
        dim_df.repartition(n_partitions, *keys).hint("merge"), keys, how
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner, left or semi join to a table with few rows per key, handling skew without hot key detection.

    Every key is salted with a hash of `spread`, and each `table` row is replicated only to the salts that occur
    for its key. `rows` is scanned twice, so it should be materialized or cheap to compute.
    """
    salted_df = rows.withColumn(
        "_salt",
        F.pmod(F.xxhash64(spread), F.lit(get_shuffle_partitions(rows.sparkSession))),
    )
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
