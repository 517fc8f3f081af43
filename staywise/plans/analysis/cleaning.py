"""Impute missing and out-of-range values, and encode conditions as 0/1 indicators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.clinical import PlausibleRange
from staywise.functions.flags import first_match, flag, is_in, present
from staywise.plans.cohort.selection import build_cohort_stays
from staywise.plans.features.demographics import join_by_admission
from staywise.plans.features.diagnoses import (
    ADMISSION_INFECTIONS,
    CHRONIC_CONDITIONS,
    HOSPITAL_INFECTIONS,
    build_comorbidities,
)
from staywise.plans.features.infusions import with_infusions
from staywise.plans.features.labs import with_fio2, with_lab_minima
from staywise.plans.features.surgery import (
    get_first_surgical_transfers,
    surgery_flag_columns,
)
from staywise.plans.features.treatments import SUPPORT_HOURS_COLUMNS, with_treatments
from staywise.sources.tables import Source

# Physiological range and normal value of each laboratory result and vital sign.
PLAUSIBLE_RANGES = {
    "po2_min": PlausibleRange(0, 1000, 90),
    "pco2_max": PlausibleRange(0, 200, 40),
    "ph_min": PlausibleRange(5, 10, 7.35),
    "lactate_max": PlausibleRange(0, 30, 1.05),
    "glucose_max": PlausibleRange(0, 2000, 95),
    "sodium_min": PlausibleRange(0, 160, 140),
    "potassium_max": PlausibleRange(0, 9.9, 3.5),
    "cortisol_min": PlausibleRange(0, 70, 20),
    "hemoglobin_min": PlausibleRange(3, 30),
    "fibrinogen_min": PlausibleRange(0, 1000, 200, default_above=400),
    "inr_max": PlausibleRange(0, 10, 1.1),
    "resp_rate_mean": PlausibleRange(0, 50, 15),
    "mbp_mean": PlausibleRange(0, 200, 85),
    "heart_rate_mean": PlausibleRange(0, 250, 90),
    "temperature_mean": PlausibleRange(32, 45, 36.5),
    "spo2_mean": PlausibleRange(0, 100, 95),
}
# Normal male and female hemoglobin levels, each mapped to its gender labels.
NORMAL_HEMOGLOBIN = {13.5: ["M", "Male", "0"], 12.0: ["F", "Female", "1"]}

ORGAN_SCORES = [
    "sofa",
    "respiration",
    "coagulation",
    "liver",
    "cardiovascular",
    "cns",
    "renal",
]
MIN_CKD_STAGE = 3
ROOM_AIR_FIO2 = 21.0
UNKNOWN_FIO2 = -1.0


def _clean_hemoglobin() -> Column:
    """Impute hemoglobin by gender. If gender is unknown, keep the raw value but set values above the range to 0."""
    value = F.col("hemoglobin_min")
    valid_range = PLAUSIBLE_RANGES["hemoglobin_min"]
    normal_value = first_match(
        (is_in("gender", labels), level) for level, labels in NORMAL_HEMOGLOBIN.items()
    )
    return F.coalesce(
        valid_range.impute("hemoglobin_min"),
        normal_value,
        F.when(value > valid_range.high, 0.0),
        value,
    )


def cleaned_measurement_columns() -> dict[str, Column]:
    imputed_cols = {
        name: valid_range.impute(name) for name, valid_range in PLAUSIBLE_RANGES.items()
    }
    return imputed_cols | {"hemoglobin_min": _clean_hemoglobin()}


def cleaned_score_columns() -> dict[str, Column]:
    """Fill null organ scores with 0, assuming that an unscored organ is healthy."""
    return {name: F.zeroifnull(name) for name in ORGAN_SCORES}


def any_hospital_infection() -> Column:
    return present(F.coalesce(*HOSPITAL_INFECTIONS))


def event_outcome_columns() -> dict[str, Column]:
    infection_flags = {name: present(name) for name in HOSPITAL_INFECTIONS} | {
        "comb_noso": any_hospital_infection()
    }
    return infection_flags | {
        "blood_yes": present("transfusion_yes"),
        "insulin_yes": present("insulin_yes"),
    }


def condition_columns() -> dict[str, Column]:
    condition_flags = {
        name: present(name)
        for name in [*CHRONIC_CONDITIONS, *ADMISSION_INFECTIONS, "major_surgery"]
    }
    return (
        condition_flags
        | {"ckd_stages": flag(F.col("ckd_stages") >= MIN_CKD_STAGE)}
        | event_outcome_columns()
    )


def clean_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cohort's labs, vital signs and organ scores, imputing normal values where missing or out of range."""
    tables = Source(spark, source_dir)
    stays_df = with_lab_minima(build_cohort_stays(tables), tables)
    return stays_df.select(
        "stay_id",
        *alias_columns(cleaned_measurement_columns() | cleaned_score_columns()),
    )


def condition_dummies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cohort's conditions and procedures as 0/1 indicators, with a composite hospital infection outcome."""
    tables = Source(spark, source_dir)
    admission_features_df = build_comorbidities(tables).join(
        get_first_surgical_transfers(tables), "hadm_id", "left"
    )
    stays_df = join_by_admission(
        with_infusions(build_cohort_stays(tables), tables),
        admission_features_df,
        tables,
    ).withColumns(surgery_flag_columns())
    condition_cols = [
        *CHRONIC_CONDITIONS,
        *ADMISSION_INFECTIONS,
        *HOSPITAL_INFECTIONS,
        "comb_noso",
    ]
    return stays_df.withColumns(condition_columns()).select(
        "stay_id", *condition_cols, "major_surgery", "blood_yes", "insulin_yes"
    )


def fio2_room_air_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impute missing FiO2 as room air for stays with no recorded respiratory support. This rule is optional."""
    tables = Source(spark, source_dir)
    measured_fio2 = F.col("fio2_mean_24h")
    has_no_support = F.coalesce(*SUPPORT_HOURS_COLUMNS).isNull()
    return with_fio2(
        with_treatments(build_cohort_stays(tables), tables), tables
    ).select(
        "stay_id",
        F.coalesce(
            measured_fio2, F.when(has_no_support, ROOM_AIR_FIO2).otherwise(UNKNOWN_FIO2)
        ).alias("fio2_filled"),
        F.when(measured_fio2.isNotNull(), "measured")
        .when(has_no_support, "room_air")
        .otherwise("unknown")
        .alias("basis"),
    )
