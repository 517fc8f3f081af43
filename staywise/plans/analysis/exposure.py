"""The study's treatment arms and free-day outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, MAIN_COHORT
from staywise.functions import alias_columns
from staywise.functions.clinical import started_within_period, free_days
from staywise.functions.flags import flag, present
from staywise.plans.cohort.selection import build_cohort_stays
from staywise.plans.features.demographics import with_admission
from staywise.plans.features.treatments import with_treatments
from staywise.sources.tables import Source

# A stay is in the treated arm if the treatment started within this many days of ICU admission. These are the
# analysis table's defaults; a configured cohort can override them.
ELIGIBILITY_DAYS = DEFAULT_CONFIG.cohorts()[MAIN_COHORT].periods
# Maps each therapy to the 0/1 column indicating whether it was given at any time.
TREATMENT_FLAG_COLUMNS = {"mv": "mech_vent", "vp": "pressor", "rrt": "rrt"}
# Maps each free-day outcome to the duration column, in days, that is subtracted from the horizon.
FREE_DAY_OUTCOMES = {
    "free_days_rrt_28": "rrt_time_d",
    "free_days_mv_28": "mv_time_d",
    "free_days_vp_28": "vp_time_d",
    "free_days_hosp_28": "los_icu",
}


def treatment_arm_columns() -> dict[str, Column]:
    """Return two 0/1 flags per therapy: given at any time, and started within the eligibility period."""
    treatment_flags = {
        "mech_vent": flag(F.greatest("invasivevent_hr", "trach_hr") > 0),
        "pressor": flag(F.col("pressor")),
        "rrt": present("rrt"),
    }
    return treatment_flags | {
        f"{therapy}_elig": started_within_period(
            treatment_flags[column],
            f"{therapy}_init_offset_d_abs",
            ELIGIBILITY_DAYS[therapy],
        )
        for therapy, column in TREATMENT_FLAG_COLUMNS.items()
    }


def free_day_outcome_columns(untreated: int = 0) -> dict[str, Column]:
    """Return the free-day outcomes. Survivors who never had a therapy get `untreated` days (0 in the study)."""
    return {
        outcome: free_days(duration_column, "mortality_in", untreated)
        for outcome, duration_column in FREE_DAY_OUTCOMES.items()
    }


def treatment_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each cohort stay received each treatment, and whether it started within the eligibility period."""
    tables = Source(spark, source_dir)
    return with_treatments(build_cohort_stays(tables), tables).select(
        "stay_id", *alias_columns(treatment_arm_columns())
    )


def free_days_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cohort stay's days alive and free of dialysis, ventilation, vasopressors and ICU care, out of 28."""
    tables = Source(spark, source_dir)
    stays = with_admission(with_treatments(build_cohort_stays(tables), tables), tables)
    return stays.select("stay_id", *alias_columns(free_day_outcome_columns()))
