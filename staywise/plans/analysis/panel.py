"""Daily panel of the cohort's care, complementing the per-stay totals in the analysis table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.time import fractional_hours, add_hours, whole_days
from staywise.operators.reshape import union_all
from staywise.operators.skew import skew_join
from staywise.operators.timeline import merge_intervals
from staywise.plans.cohort.selection import build_cohort_stays
from staywise.plans.features.infusions import FLUID_ITEMS, is_administered
from staywise.plans.features.timelines import CHART_STATE_ITEMS, get_chart_state_entries
from staywise.plans.features.treatments import (
    MECHANICAL_VENTILATION_TYPES,
    is_haemodialysis,
    is_vasopressor_dose,
    is_ventilation,
)
from staywise.session import materialize, scratch_folder
from staywise.sources.tables import Source, TableMap, replace_table

DAY = ["stay_id", "icu_day"]


def _to_icu_day(time_column: str) -> Column:
    """Convert a timestamp to its 1-based ICU day. Timestamps before ICU admission map to day 1."""
    return F.greatest(whole_days("icu_intime", time_column) + 1, F.lit(1)).cast("int")


def _day_start() -> Column:
    return F.col("icu_intime") + (F.col("icu_day") - 1) * F.expr("INTERVAL 24 HOURS")


def _aggregate_daily_hours(
    records: DataFrame, stays: DataFrame, output_column: str
) -> DataFrame:
    """Split intervals into hours per ICU day, merging them first so that overlaps are not double-counted."""
    intervals = records.filter("endtime > starttime").withColumn(
        "n_intervals", F.lit(1)
    )
    episodes = merge_intervals(
        intervals, "stay_id", "starttime", "endtime", "n_intervals"
    )
    icu_days = F.sequence(
        _to_icu_day("starttime"), F.least(_to_icu_day("endtime"), "n_days")
    )
    overlap_hours = fractional_hours(
        F.greatest("starttime", _day_start()),
        F.least("endtime", add_hours(_day_start(), 24)),
    )
    return (
        skew_join(episodes, stays, "stay_id", measure=intervals)
        .filter(
            (F.col("endtime") > F.col("icu_intime"))
            & (_to_icu_day("starttime") <= F.col("n_days"))
        )
        .withColumn("icu_day", F.explode(icu_days))
        .select(*DAY, overlap_hours.alias(output_column))
    )


def _aggregate_daily_events(tables: TableMap, stays: DataFrame) -> DataFrame:
    """Assign dialysis, fluid and chart events to ICU days. Before ICU admission, only chart entries are kept."""
    dialysis = (
        tables["rrt_events"]
        .filter(is_haemodialysis())
        .selectExpr("stay_id", "charttime", "1 AS haemodialysis")
    )
    fluids = tables["inputevents"].filter(is_administered(FLUID_ITEMS))
    fluids = fluids.selectExpr(
        "stay_id", "starttime AS charttime", "amount AS fluids_volume"
    )
    events = union_all(
        [
            dialysis,
            fluids,
            get_chart_state_entries(tables).withColumn("lasts", F.lit(True)),
        ]
    )
    events_with_day = skew_join(events, stays, "stay_id").withColumn(
        "icu_day", _to_icu_day("charttime")
    )
    events_in_range = events_with_day.filter(
        "icu_day <= n_days AND (lasts OR charttime >= icu_intime)"
    )
    return events_in_range.select(
        *DAY, "charttime", "haemodialysis", "fluids_volume", *CHART_STATE_ITEMS
    )


def icu_day_panel(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the panel table of treatments, fluids and latest charted state per cohort stay and ICU day.

    Days are 24-hour periods counted from ICU admission. Events are aggregated by day first, so the window that
    forward-fills the charted state runs over a few daily rows per stay rather than over raw events.
    """
    tables = Source(spark, source_dir)
    stays = materialize(
        build_cohort_stays(tables).selectExpr(
            "stay_id", "icu_intime", "int(ceil(los_icu)) AS n_days"
        )
    )
    day_spine = stays.withColumn("icu_day", F.explode(F.sequence(F.lit(1), "n_days")))
    daily_dfs = [
        day_spine.select(*DAY, _day_start().alias("day_start")),
        _aggregate_daily_hours(
            tables["therapy_intervals"].filter(
                is_ventilation(MECHANICAL_VENTILATION_TYPES)
            ),
            stays,
            "mv_hours",
        ),
        _aggregate_daily_hours(
            tables["therapy_intervals"].filter(is_vasopressor_dose()), stays, "vp_hours"
        ),
        _aggregate_daily_events(tables, stays),
    ]
    daily_aggs = {
        "day_start": F.max("day_start"),
        "mv_hours": F.zeroifnull(F.sum("mv_hours")),
        "vp_hours": F.zeroifnull(F.sum("vp_hours")),
        "haemodialysis": F.zeroifnull(F.max("haemodialysis")),
        "fluids_volume": F.zeroifnull(F.sum("fluids_volume")),
    }
    latest_state_aggs = {
        name: F.max(F.when(F.isnotnull(name), F.struct("charttime", name)))[name]
        for name in CHART_STATE_ITEMS
    }
    fill_window = Window.partitionBy("stay_id").orderBy("icu_day")
    stay_days = (
        union_all(daily_dfs)
        .groupBy(*DAY)
        .agg(*alias_columns(daily_aggs | latest_state_aggs))
    )
    panel = stay_days.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(fill_window)
            for name in CHART_STATE_ITEMS
        }
    )
    return replace_table(panel, destination or scratch_folder(spark, "day_panel"))
