"""Interval merging, validity periods and time-window aggregation over event histories."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.flags import flag
from staywise.functions.time import epoch_micros, add_hours
from staywise.operators.ordered import SkewAwareWindow
from staywise.operators.reshape import explode_variants

MICROSECOND = timedelta(microseconds=1)


def merge_intervals(
    intervals_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    count_col: str,
    max_gap_hours: int = 0,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap_hours` apart.

    Returns one row per episode: `key`, `episode_no` (1-based), `start_col`, `end_col`, the summed `count_col` and
    `previous_end`, the end of the previous episode.
    """
    by_start_df = intervals_df.groupBy(key, start_col).agg(
        F.max(end_col).alias(end_col), F.sum(count_col).alias(count_col)
    )
    is_new_episode = F.col("_reach").isNull() | (
        F.col(start_col) > add_hours("_reach", max_gap_hours)
    )
    window = SkewAwareWindow.of(by_start_df, [key], [start_col]).max_before(
        _reach=F.col(end_col)
    )
    numbered_df = window.sum_before(_opened=flag(is_new_episode)).result()
    return numbered_df.groupBy(
        key, (F.col("_opened") + flag(is_new_episode)).cast("int").alias("episode_no")
    ).agg(
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        F.sum(count_col).alias(count_col),
        F.max(F.when(is_new_episode, F.col("_reach"))).alias("previous_end"),
    )


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's distinct records, ordered by time and value, into periods of constant value (SCD Type 2).

    Returns `key`, `period_no` (1-based), `value_col`, `valid_from`, `valid_to` (null while open) and `n_entries`.
    """
    deduplicated_df = (
        df.select(key, time_col, value_col)
        .filter(F.col(value_col).isNotNull())
        .distinct()
    )
    is_new_period = ~F.col("_previous")[value_col].eqNullSafe(F.col(value_col))
    window = SkewAwareWindow.of(
        deduplicated_df, [key], [time_col, value_col]
    ).max_before(_previous=F.struct(time_col, value_col))
    numbered_df = window.sum_before(_opened=flag(is_new_period)).result()
    # A record that starts a period also ends the previous one, so explode it into both.
    period_numbers = F.sequence(
        F.greatest("_opened", F.lit(1)), F.col("_opened") + flag(is_new_period)
    )
    is_period_end = is_new_period & (F.col("period_no") == F.col("_opened"))
    return (
        numbered_df.withColumn(
            "period_no", F.explode(period_numbers.cast("array<int>"))
        )
        .groupBy(key, "period_no")
        .agg(
            F.min(F.when(~is_period_end, F.col(value_col))).alias(value_col),
            F.min(time_col).alias("valid_from"),
            F.max(F.when(is_period_end, F.col(time_col))).alias("valid_to"),
            F.count_if(~is_period_end).alias("n_entries"),
        )
    )


def sum_events_in_window(
    events_df: DataFrame,
    anchors_df: DataFrame,
    key: str,
    event_time_col: str,
    anchor_time_col: str,
    window: tuple[timedelta, timedelta],
    measures: dict[str, Column],
) -> DataFrame:
    """Sum `measures` over each key's events within `window` (exclusive bounds), relative to each anchor time.

    Returns one row per distinct (`key`, `anchor_time_col`). Windows with no events sum to 0.

    A range join would pair every anchor with every event of the same key. Instead, time is bucketed into blocks of
    the window's length, so each window is the tail of one block plus the head of the next. Suffix and prefix sums
    within each block give those two parts, keeping the work linear in the number of anchors plus events.
    """
    start_offset = window[0] // MICROSECOND + 1
    window_length = window[1] // MICROSECOND - start_offset

    def floor_to_block(micros: Column) -> Column:
        return micros - F.pmod(micros, F.lit(window_length))

    event_micros = epoch_micros(event_time_col)
    window_start = epoch_micros(anchor_time_col) + start_offset
    measures_df = events_df.select(
        key,
        *alias_columns(
            {"_block": floor_to_block(event_micros), "_at": event_micros, **measures}
        ),
    )
    tail_boundary = {
        "_block": floor_to_block(window_start),
        "_at": window_start,
        "_tail": True,
    }
    head_boundary = {
        "_block": floor_to_block(window_start) + window_length,
        "_at": window_start + (window_length - 1),
        "_tail": False,
    }
    boundaries_df = anchors_df.select(
        key, anchor_time_col, explode_variants([tail_boundary, head_boundary])
    )

    timeline_df = (
        measures_df.unionByName(boundaries_df, allowMissingColumns=True)
        .groupBy(key, "_block", "_at", "_tail", anchor_time_col)
        .agg(*alias_columns({name: F.sum(name) for name in measures}))
        .withColumn(
            "_turn", F.when(F.col("_tail"), -1).when(~F.col("_tail"), 1).otherwise(0)
        )
    )
    # On timestamp ties, tail boundaries sort first and head boundaries last, so both include events at that timestamp.
    keys_df = events_df.select(key).union(anchors_df.select(key))
    running_sums = (
        SkewAwareWindow.of(
            timeline_df, [key, "_block"], ["_at", "_turn"], measure=keys_df
        )
        .sum_before(**{f"_{name}_until": F.col(name) for name in measures})
        .sum_after(**{f"_{name}_from": F.col(name) for name in measures})
    )
    total_exprs = {
        name: F.expr(f"sum(if(_tail, `_{name}_from`, `_{name}_until`))")
        for name in measures
    }
    return (
        running_sums.result()
        .filter("_tail IS NOT NULL")
        .groupBy(key, anchor_time_col)
        .agg(*alias_columns(total_exprs))
    )
