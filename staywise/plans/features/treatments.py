"""Exposure to mechanical ventilation (mv), renal replacement therapy (rrt) and vasopressors (vp).

Following the study definition, all records of a stay count, including duplicate, overlapping and out-of-stay
ones, and each interval is truncated to whole hours before summing. See `timelines` for stricter definitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.flags import like_any, flag_or_null, is_in
from staywise.functions.stats import clip_lower
from staywise.functions.time import whole_hours
from staywise.operators.reshape import union_all
from staywise.sources.tables import Source, TableMap

THERAPIES = ("mv", "rrt", "vp")

# Therapy and dialysis type labels used in the source tables.
RESPIRATORY_SUPPORT_TYPES = [
    "InvasiveVent",
    "Oxygen",
    "HighFlow",
    "NonInvasiveVent",
    "Trach",
]
MECHANICAL_VENTILATION_TYPES = ["InvasiveVent", "Trach"]
VASOPRESSORS = ["epinephrine", "norepinephrine", "phenylephrine", "vasopressin"]
EQUIVALENT_DOSE_THERAPY = "equivalent_dose"
HAEMODIALYSIS_TYPES = ["C%", "IHD"]

SUPPORT_HOURS_COLUMNS = {
    f"{status.lower()}_hr": status for status in RESPIRATORY_SUPPORT_TYPES
}


def is_ventilation(statuses: list[str]) -> Column:
    return F.expr("therapy = 'ventilation'") & is_in("ventilation_status", statuses)


def is_vasopressor_dose() -> Column:
    return F.col("therapy") == EQUIVALENT_DOSE_THERAPY


def is_haemodialysis() -> Column:
    return like_any("dialysis_type", HAEMODIALYSIS_TYPES)


def _with_duration_hours(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("hours", whole_hours("starttime", "endtime"))


def _duration_and_start_aggs(therapy: str, condition: Column) -> dict[str, Column]:
    return {
        f"{therapy}_time_hr": F.sum(F.when(condition, F.col("hours"))),
        f"{therapy}_start": F.min(F.when(condition, F.col("starttime"))),
    }


def _ventilation_aggs() -> dict[str, Column]:
    hours = F.col("hours")
    aggs = {
        name: F.sum(F.when(is_ventilation([status]), hours))
        for name, status in SUPPORT_HOURS_COLUMNS.items()
    }
    return aggs | _duration_and_start_aggs(
        "mv", is_ventilation(MECHANICAL_VENTILATION_TYPES)
    )


def _vasopressor_aggs() -> dict[str, Column]:
    has_vasopressor = F.max(F.when(is_in("therapy", VASOPRESSORS), True))
    return {"pressor": has_vasopressor} | _duration_and_start_aggs(
        "vp", is_vasopressor_dose()
    )


def _dialysis_aggs() -> dict[str, Column]:
    dialysis_time = F.when(is_haemodialysis(), F.col("charttime"))
    return {
        "rrt": F.max(flag_or_null("dialysis_present = 1")),
        "rrt_start": F.min(dialysis_time),
        "rrt_time_hr": whole_hours(F.min(dialysis_time), F.max(dialysis_time)),
    }


def aggregate_treatments(
    therapy_intervals: DataFrame, rrt_events: DataFrame
) -> DataFrame:
    """Compute hours and start times of all three treatments per stay in one aggregation. Supports streaming inputs."""
    aggs = _ventilation_aggs() | _vasopressor_aggs() | _dialysis_aggs()
    return (
        union_all([_with_duration_hours(therapy_intervals), rrt_events])
        .groupBy("stay_id")
        .agg(*alias_columns(aggs))
    )


def with_treatment_timing(stays: DataFrame) -> DataFrame:
    """Convert the joined `aggregate_treatments` columns to days and stay fractions; clip negative offsets to 0."""
    timing_cols = {}
    for therapy in THERAPIES:
        duration_days = F.col(f"{therapy}_time_hr") / 24
        offset_days = clip_lower(whole_hours("icu_intime", f"{therapy}_start"), 0) / 24
        timing_cols |= {
            f"{therapy}_time_d": duration_days,
            f"{therapy}_time_perc_of_stay": F.try_divide(duration_days, "los_icu"),
            f"{therapy}_init_offset_d_abs": offset_days,
            f"{therapy}_init_offset_perc": F.try_divide(offset_days, "los_icu"),
        }
    return stays.withColumns(timing_cols)


def with_treatments(stays: DataFrame, tables: TableMap) -> DataFrame:
    totals = aggregate_treatments(tables["therapy_intervals"], tables["rrt_events"])
    return with_treatment_timing(stays.join(totals, "stay_id", "left"))


def ventilation_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stay's hours on five types of respiratory support and its mechanical ventilation start time."""
    records = Source(spark, source_dir)["therapy_intervals"].filter(
        "therapy = 'ventilation'"
    )
    return (
        _with_duration_hours(records)
        .groupBy("stay_id")
        .agg(*alias_columns(_ventilation_aggs()))
    )


def vasopressor_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dosing hours and start time for stays with a vasopressor or equivalent-dose record."""
    records = Source(spark, source_dir)["therapy_intervals"].filter(
        is_in("therapy", [*VASOPRESSORS, EQUIVALENT_DOSE_THERAPY])
    )
    return (
        _with_duration_hours(records)
        .groupBy("stay_id")
        .agg(*alias_columns(_vasopressor_aggs()))
    )


def dialysis_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the haemodialysis start time and span in hours for stays with dialysis observations."""
    return (
        Source(spark, source_dir)["rrt_events"]
        .groupBy("stay_id")
        .agg(*alias_columns(_dialysis_aggs()))
    )


def treatment_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each treatment's duration and start offset, in days and as fractions of the stay."""
    tables = Source(spark, source_dir)
    return with_treatments(
        tables["icustay_detail"].filter("los_icu > 0"), tables
    ).select(
        "stay_id",
        "mv_time_d",
        "vp_time_d",
        "rrt_time_d",
        "mv_time_perc_of_stay",
        "vp_time_perc_of_stay",
        *(
            f"{therapy}_init_offset_{unit}"
            for therapy in THERAPIES
            for unit in ("perc", "d_abs")
        ),
    )
