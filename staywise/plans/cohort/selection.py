"""The four cohort selection steps. Order matters: the index stay is selected from stays that pass the first two."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.time import fractional_days
from staywise.operators.ordered import first_per_group
from staywise.plans.features.demographics import UNKNOWN_RACE
from staywise.plans.features.table import icu_stays
from staywise.sources.tables import Source, TableMap

STEP_LABELS = ["icu_stays", "sepsis", "length_of_stay", "first_stay", "race_known"]
LOS_RANGE_DAYS = (1, 30)
# The study's sort order for a patient's stays. IDs are not chronological, so the first stay may not be the earliest.
STAY_SORT_KEYS = ["hadm_id", "hospstay_seq", "icustay_seq", "stay_id"]


def _is_candidate() -> Column:
    return F.col("sepsis3") & F.col("los_icu").between(*LOS_RANGE_DAYS)


def is_race_known() -> Column:
    return F.col("race_group") != UNKNOWN_RACE


def select_index_stays(stays: DataFrame) -> DataFrame:
    """Select each patient's first qualifying stay by `STAY_SORT_KEYS`, before the known-race filter is applied."""
    return first_per_group(
        stays.filter(_is_candidate()), ["subject_id"], STAY_SORT_KEYS
    )


def select_cohort(stays: DataFrame) -> DataFrame:
    """Select one sepsis stay of 1 to 30 days per patient, then filter to known race. All columns are preserved."""
    return select_index_stays(stays).filter(is_race_known())


def build_cohort_stays(tables: TableMap) -> DataFrame:
    """Select the cohort directly from the source tables, so that downstream joins process only cohort stays."""
    return select_cohort(icu_stays(tables))


def explode_selection_steps(
    stays: DataFrame, index_stays: DataFrame | None = None
) -> DataFrame:
    """Return one row per stay and `step` it passes (an index into `STEP_LABELS`), reusing `index_stays` if given."""

    def explode_steps(df: DataFrame, first_step: int, last_step: Column) -> DataFrame:
        return df.withColumn(
            "step", F.explode(F.sequence(F.lit(first_step), last_step))
        )

    early_steps = explode_steps(
        stays, 0, F.when(_is_candidate(), 2).when(F.col("sepsis3"), 1).otherwise(0)
    )
    index_stays = select_index_stays(stays) if index_stays is None else index_stays
    return early_steps.unionByName(
        explode_steps(index_stays, 3, F.when(is_race_known(), 4).otherwise(3))
    )


def first_stay_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find patients whose index stay, which is selected by ID order, is not their earliest qualifying stay."""
    index_stay = F.min(F.struct(*STAY_SORT_KEYS, "icu_intime"))
    earliest_stay = F.min(F.struct("icu_intime", *STAY_SORT_KEYS))
    return (
        icu_stays(Source(spark, source_dir))
        .filter(_is_candidate())
        .groupBy("subject_id")
        .agg(
            index_stay["stay_id"].alias("study_stay_id"),
            earliest_stay["stay_id"].alias("earliest_stay_id"),
            F.count("*").alias("n_candidates"),
            fractional_days(
                earliest_stay["icu_intime"], index_stay["icu_intime"]
            ).alias("days_apart"),
        )
        .filter("study_stay_id != earliest_stay_id")
    )
