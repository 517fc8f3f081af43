"""Patient demographics, admission details and discharge outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.flags import classify_keywords, flag, like_any, is_in
from staywise.functions.time import fractional_days, whole_days
from staywise.operators.skew import skew_join
from staywise.sources.tables import Source, TableMap

# Keywords that map the free-text race field to a group. The first matching group takes precedence.
RACE_KEYWORDS = {
    "White": ["white", "portuguese", "caucasian"],
    "Black": ["black", "african american"],
    "Hispanic": ["hispanic", "south american"],
    "Asian": ["asian"],
}
UNKNOWN_RACE = "Other"

# Exact race labels for the White group in the effect analyses, which is narrower than the keyword-based group.
WHITE_LABELS = [
    "WHITE",
    "WHITE - BRAZILIAN",
    "WHITE - EASTERN EUROPEAN",
    "WHITE - OTHER EUROPEAN",
    "WHITE - RUSSIAN",
    "PORTUGUESE",
]

# LIKE patterns for elective admission types, and discharge locations counted as in-hospital mortality.
ELECTIVE_TYPES = ["%ELECTIVE%", "%SURGICAL SAME DAY ADMISSION%"]
FATAL_DISCHARGES = ["DIED", "HOSPICE"]
MORTALITY_HORIZON_DAYS = 90


def with_demographic_flags(stays: DataFrame) -> DataFrame:
    race_group = classify_keywords("race", RACE_KEYWORDS, UNKNOWN_RACE)
    return stays.withColumns(
        {"race_group": race_group, "sex_female": flag("gender = 'F'")}
    )


def ethnicity_white() -> Column:
    return flag(is_in("race", WHITE_LABELS))


def join_by_admission(
    stays: DataFrame, admission_features: DataFrame, tables: TableMap
) -> DataFrame:
    """Left-join features with one row per admission, handling skew from admissions with many stays."""
    return skew_join(
        stays, admission_features, "hadm_id", "left", measure=tables["icustay_detail"]
    )


def build_admission_records(tables: TableMap) -> DataFrame:
    admissions = (
        tables["admissions"]
        .drop("subject_id")
        .withColumnRenamed("admission_type", "adm_type")
    )
    return admissions.withColumn(
        "adm_elective", flag(like_any("adm_type", ELECTIVE_TYPES))
    )


def admission_flag_columns() -> dict[str, Column]:
    """Return flag expressions for stays joined to the output of `build_admission_records`.

    The offset between ICU discharge and death is absolute, so deaths both before and after discharge count.
    """
    died_in_hospital = is_in("discharge_location", FATAL_DISCHARGES)
    death_offset_days = F.abs(whole_days("icu_outtime", "CAST(dod AS timestamp_ntz)"))
    return {
        "eng_prof": flag("language = 'ENGLISH'"),
        "private_insurance": flag("insurance = 'Other'"),
        "dod_icuout_offset": death_offset_days,
        "mortality_in": flag(died_in_hospital),
        "mortality_90": flag(
            died_in_hospital | (death_offset_days <= MORTALITY_HORIZON_DAYS)
        ),
    }


def with_admission(stays: DataFrame, tables: TableMap) -> DataFrame:
    return join_by_admission(
        stays, build_admission_records(tables), tables
    ).withColumns(admission_flag_columns())


def with_discharge_details(stays: DataFrame) -> DataFrame:
    """Add hospice discharge, hospital length of stay and discharge hour parity (a negative control outcome)."""
    return stays.withColumns(
        {
            "discharge_hosp": flag("discharge_location = 'HOSPICE'"),
            "los": fractional_days("admittime", "dischtime"),
            "odd_hour": F.hour("dischtime") % 2,
        }
    )


def stay_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stay's race group and its sex, language, insurance and elective admission flags."""
    tables = Source(spark, source_dir)
    stays = with_admission(with_demographic_flags(tables["icustay_detail"]), tables)
    return stays.withColumn("ethnicity_white", ethnicity_white()).select(
        "stay_id",
        "race_group",
        "sex_female",
        "ethnicity_white",
        "eng_prof",
        "private_insurance",
        "adm_type",
        "adm_elective",
    )


def discharge_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hospital and 90-day mortality, hospice discharge, length of stay and the odd-hour control per stay."""
    tables = Source(spark, source_dir)
    stays = with_discharge_details(with_admission(tables["icustay_detail"], tables))
    return stays.select(
        "stay_id",
        "mortality_in",
        "discharge_hosp",
        "dod_icuout_offset",
        "mortality_90",
        "los",
        "odd_hour",
    )
