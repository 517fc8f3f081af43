"""File exports of the cohort and its diagnoses for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staywise.operators.skew import skew_join
from staywise.plans.cohort.attrition import write_selection_report
from staywise.plans.cohort.selection import select_index_stays, is_race_known
from staywise.plans.features.demographics import with_admission
from staywise.plans.features.table import build_features, export_features
from staywise.session import materialize, scratch_folder
from staywise.sources.csv import write_csv
from staywise.sources.tables import Source

# Race labels that do not identify a specific group.
UNSPECIFIED_RACES = [
    "UNKNOWN",
    "UNABLE TO OBTAIN",
    "PATIENT DECLINED TO ANSWER",
    "OTHER",
]
# If the discharge record is missing, a death fewer than this many days after ICU discharge counts as a known outcome.
KNOWN_DEATH_DAYS = 4

COHORT_OVERVIEW_COLUMNS = [
    "stay_id",
    "subject_id",
    "hadm_id",
    "hospstay_seq",
    "icustay_seq",
    "icu_intime",
    "los_icu",
    "race_group",
    "sex_female",
    "eng_prof",
    "private_insurance",
    "oasis_prob",
    "mortality_in",
]


def export_cohort(
    features: DataFrame,
    destination: str,
    report_dir: str,
    written: Observation | None = None,
) -> DataFrame:
    """Select the cohort from the feature table, write the selection report, and export all cohort columns as CSV.

    The parsed features and the index stays are materialized so that both outputs reuse them.
    """
    parsed_features = materialize(features)
    index_stays = materialize(select_index_stays(parsed_features))
    write_selection_report(parsed_features, report_dir, index_stays)
    return export_features(index_stays.filter(is_race_known()), destination, written)


def sepsis_cohort(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the feature table, select the cohort from that export, and return the cohort's overview columns."""
    base_dir = output_dir or scratch_folder(spark, "cohort")
    features = export_features(
        materialize(build_features(Source(spark, source_dir))), f"{base_dir}/features"
    )
    return export_cohort(
        features, f"{base_dir}/cohort", f"{base_dir}/selection_report"
    ).select(*COHORT_OVERVIEW_COLUMNS)


def sepsis_diagnosis_extract(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Export distinct diagnoses of patients whose first-ever ICU stay had sepsis, a stated race and a known outcome."""
    tables = Source(spark, source_dir)
    first_stays = (
        tables["icustay_detail"]
        .filter("first_icu_stay AND first_hosp_stay")
        .filter(~F.col("race").isin(UNSPECIFIED_RACES))
    )
    sepsis_stays = with_admission(
        first_stays.join(
            tables["stay_first_day"].filter("sepsis3"), "stay_id", "left_semi"
        ),
        tables,
    )
    outcome_known = F.col("discharge_location").isNotNull() | (
        F.col("dod_icuout_offset") < KNOWN_DEATH_DAYS
    )
    patients = sepsis_stays.filter(outcome_known).select("subject_id").distinct()
    diagnoses = tables["diagnoses_icd"].select("subject_id", "icd_code", "icd_version")
    extract = materialize(
        skew_join(diagnoses, patients, "subject_id", "left_semi").distinct()
    )
    write_csv(extract, destination or scratch_folder(spark, "sepsis_diagnoses"))
    return extract
