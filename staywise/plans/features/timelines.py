"""Treatment timelines: in-stay exposure, merged episodes and as-of lookups of chart values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.time import fractional_hours, add_hours, whole_hours
from staywise.operators.reshape import explode_variants
from staywise.operators.skew import skew_join
from staywise.operators.timeline import merge_intervals
from staywise.plans.features.code_status import CODE_STATUS_ITEM
from staywise.plans.features.treatments import (
    MECHANICAL_VENTILATION_TYPES,
    THERAPIES,
    is_haemodialysis,
    is_vasopressor_dose,
    is_ventilation,
    aggregate_treatments,
)
from staywise.plans.features.vitals import VITAL_ITEMS
from staywise.sources.tables import Source, TableMap

# Chart values to look up as of treatment start: output name -> (item ID, value column).
CHART_STATE_ITEMS = {
    "code_status": (CODE_STATUS_ITEM, "value"),
    "mbp": (VITAL_ITEMS["mbp"], "valuenum"),
    "spo2": (VITAL_ITEMS["spo2"], "valuenum"),
}


def _build_treatment_intervals(tables: TableMap) -> DataFrame:
    """Return the records of all three treatments as intervals; dialysis observations have zero length."""
    treatment = F.when(is_ventilation(MECHANICAL_VENTILATION_TYPES), "mv").when(
        is_vasopressor_dose(), "vp"
    )
    intervals = tables["therapy_intervals"].select(
        "stay_id", treatment.alias("treatment"), "starttime", "endtime"
    )
    dialysis_intervals = (
        tables["rrt_events"]
        .filter(is_haemodialysis())
        .selectExpr(
            "stay_id",
            "'rrt' AS treatment",
            "charttime AS starttime",
            "charttime AS endtime",
        )
    )
    return intervals.filter("treatment IS NOT NULL").unionByName(dialysis_intervals)


def in_stay_treatment_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute treatment starts and hours from records at least an hour inside the stay, and count those excluded."""
    tables = Source(spark, source_dir)
    bounds = tables["icustay_detail"].select(
        "stay_id",
        add_hours("icu_intime", 1).alias("earliest"),
        add_hours("icu_outtime", -1).alias("latest"),
    )
    in_bounds = (F.col("starttime") >= F.col("earliest")) & (
        F.col("endtime") <= F.col("latest")
    )
    valid_start = F.when(in_bounds, F.col("starttime"))
    span_hours = whole_hours(F.min(valid_start), F.max(valid_start))
    total_hours = F.sum(whole_hours(valid_start, "endtime"))
    return (
        skew_join(_build_treatment_intervals(tables), bounds, "stay_id")
        .groupBy("stay_id", "treatment")
        .agg(
            F.count(valid_start).alias("n_inside"),
            (F.count("*") - F.count(valid_start)).alias("n_outside"),
            F.min(valid_start).alias("first_start"),
            F.when(F.col("treatment") == "rrt", span_hours)
            .otherwise(total_hours)
            .alias("treated_hours"),
        )
    )


def ventilation_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge mechanical ventilation intervals into continuous episodes, with their durations and preceding gaps."""
    records = Source(spark, source_dir)["therapy_intervals"].filter(
        is_ventilation(MECHANICAL_VENTILATION_TYPES)
    )
    intervals = (
        records.filter("endtime > starttime")
        .distinct()
        .withColumn("n_intervals", F.lit(1))
    )
    return merge_intervals(
        intervals, "stay_id", "starttime", "endtime", "n_intervals"
    ).select(
        "stay_id",
        "episode_no",
        F.col("starttime").alias("episode_start"),
        F.col("endtime").alias("episode_end"),
        "n_intervals",
        fractional_hours("starttime", "endtime").alias("episode_hours"),
        fractional_hours("previous_end", "starttime").alias("gap_hours"),
    )


def get_chart_state_entries(tables: TableMap) -> DataFrame:
    """Return the chart events for `CHART_STATE_ITEMS`, with one value column per item."""
    item_id = F.col("itemid")
    value_cols = {
        name: F.when(item_id == code, F.col(column))
        for name, (code, column) in CHART_STATE_ITEMS.items()
    }
    events = tables["chartevents"].filter(
        item_id.isin([code for code, _ in CHART_STATE_ITEMS.values()])
    )
    return events.select("stay_id", "charttime", *alias_columns(value_cols))


def chart_state_at_treatment_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the last code status, blood pressure and oxygen saturation charted before each treatment started.

    This as-of join avoids sorting by time: each chart event is joined to its stay's three start times, and the
    maximum (time, value) struct per treatment is computed with map-side partial aggregation.
    """
    tables = Source(spark, source_dir)
    start_columns = [f"{therapy}_start" for therapy in THERAPIES]
    totals = aggregate_treatments(tables["therapy_intervals"], tables["rrt_events"])
    starts = totals.select("stay_id", *start_columns).dropna(
        how="all", subset=start_columns
    )

    aggs = {}
    for therapy in THERAPIES:
        for name in CHART_STATE_ITEMS:
            is_prior_value = (F.col("charttime") < F.col(f"{therapy}_start")) & F.col(
                name
            ).isNotNull()
            aggs[f"{therapy}_{name}"] = F.max(
                F.when(is_prior_value, F.struct("charttime", name))
            )[name]
    entries = skew_join(get_chart_state_entries(tables), starts, "stay_id")
    states = (
        entries.filter(F.col("charttime") < F.greatest(*start_columns))
        .groupBy("stay_id")
        .agg(*alias_columns(aggs))
    )

    per_treatment = explode_variants(
        {"treatment": therapy, "start_time": F.col(f"{therapy}_start")}
        | {name: F.col(f"{therapy}_{name}") for name in CHART_STATE_ITEMS}
        for therapy in THERAPIES
    )
    return (
        starts.join(states, "stay_id", "left")
        .select("stay_id", per_treatment)
        .filter("start_time IS NOT NULL")
    )
