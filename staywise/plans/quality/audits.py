"""Audits of how missing data and the rules for handling it could affect the study's results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.clinical import FREE_DAYS_HORIZON
from staywise.functions.flags import first_match, present, map_labels
from staywise.functions.time import add_hours
from staywise.operators.reshape import explode_variants
from staywise.operators.skew import skew_join
from staywise.plans.analysis.cleaning import (
    PLAUSIBLE_RANGES,
    any_hospital_infection,
    cleaned_measurement_columns,
)
from staywise.plans.analysis.exposure import free_day_outcome_columns
from staywise.plans.analysis.table import build_stays_with_treatments
from staywise.plans.cohort.selection import build_cohort_stays
from staywise.plans.features.demographics import join_by_admission
from staywise.plans.features.diagnoses import (
    ADMISSION_INFECTIONS,
    aggregate_admission_infections,
    get_crosswalk_pairs,
)
from staywise.plans.features.labs import with_lab_minima
from staywise.plans.features.treatments import THERAPIES
from staywise.plans.features.vitals import READING_COLUMNS, VITAL_ITEMS, vital_entries
from staywise.sources.tables import Source, TableMap


def measurement_cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing and implausible values by race and measurement, and compare means before and after imputation."""
    tables = Source(spark, source_dir)
    cleaned = cleaned_measurement_columns()
    raw = F.col("raw")
    measurements = explode_variants(
        {
            "variable": name,
            "raw": F.col(name),
            "clean": cleaned[name],
            "low": float(rule.low),
            "high": float(rule.high),
        }
        for name, rule in PLAUSIBLE_RANGES.items()
    )
    checks = {
        "n_null": raw.isNull(),
        "n_zero": raw == 0,
        "n_low": raw < F.col("low"),
        "n_high": raw > F.col("high"),
    }
    return (
        with_lab_minima(build_cohort_stays(tables), tables)
        .select("race_group", measurements)
        .withColumn(
            "tally",
            first_match(
                [(condition, name) for name, condition in checks.items()], "n_valid"
            ),
        )
        .groupBy("race_group", "variable")
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(F.col("tally") == name).alias(name)
                for name in [*checks, "n_valid"]
            ),
            F.avg(F.when(F.col("tally") == "n_valid", raw)).alias("mean_valid"),
            F.avg("clean").alias("mean_clean"),
        )
    )


def icd_translation_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ICD-9 codes that are unmapped or ambiguous in the crosswalk, with row and admission counts."""
    tables = Source(spark, source_dir)
    targets = (
        get_crosswalk_pairs(tables)
        .groupBy(F.col("icd9_code").alias("icd_code"))
        .agg(F.count("*").alias("n_targets"))
    )
    problem = F.when(F.col("n_targets") == 0, "unmapped").otherwise("ambiguous")
    diagnoses = tables["diagnoses_icd"].filter(
        "icd_version = 9 AND icd_code IS NOT NULL"
    )
    return (
        skew_join(diagnoses, targets, "icd_code", "left")
        .fillna({"n_targets": 0})
        .filter("n_targets != 1")
        .groupBy("icd_code", problem.alias("problem"), "n_targets")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("hadm_id").alias("n_admissions"),
        )
    )


def unit_and_year_keys() -> list[Column]:
    return [F.col("first_careunit"), F.year("icu_intime").alias("admit_year")]


def compute_infusion_coverage(tables: TableMap) -> DataFrame:
    infusion_counts = (
        tables["inputevents"]
        .filter("amount > 0")
        .groupBy("stay_id")
        .agg(F.count("*").alias("infusions"))
    )
    return (
        tables["icustay_detail"]
        .join(infusion_counts, "stay_id", "left")
        .groupBy(*unit_and_year_keys())
        .agg(
            F.count("*").alias("n_stays"),
            F.count("infusions").alias("n_reporting"),
            F.zeroifnull(F.sum("infusions")).alias("n_infusions"),
            (F.count("infusions") / F.count("*")).alias("coverage"),
        )
    )


def infusion_reporting_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the fraction of stays with an infusion per care unit and year; low coverage indicates missing data."""
    return compute_infusion_coverage(Source(spark, source_dir))


def charted_vitals_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare first-day vital sign statistics from raw chart events with the supplied means used as covariates."""
    tables = Source(spark, source_dir)
    entries = vital_entries(tables["chartevents"]).select(*READING_COLUMNS)
    joined = skew_join(
        entries, tables["icustay_detail"].select("stay_id", "icu_intime"), "stay_id"
    )
    is_first_day = (F.col("charttime") >= F.col("icu_intime")) & (
        F.col("charttime") < add_hours("icu_intime", 24)
    )
    is_plausible = map_labels(
        "itemid",
        {
            item: PLAUSIBLE_RANGES[f"{vital}_mean"].holds("valuenum")
            for vital, item in VITAL_ITEMS.items()
        },
    )
    valid_value = F.when(is_plausible, F.col("valuenum"))
    aggs = {
        "n_valid": F.count(valid_value),
        "n_invalid": F.count("*") - F.count(valid_value),
        "charted_min": F.min(valid_value),
        "charted_mean": F.avg(valid_value),
        "charted_max": F.max(valid_value),
    }
    stats = (
        joined.filter(is_first_day)
        .select(*READING_COLUMNS)
        .distinct()
        .groupBy("stay_id", "itemid")
        .agg(*alias_columns(aggs))
    )
    return stats.join(tables["stay_first_day"], "stay_id", "left").select(
        "stay_id",
        map_labels(
            "itemid", {item: vital for vital, item in VITAL_ITEMS.items()}
        ).alias("vital"),
        *aggs,
        map_labels(
            "itemid",
            {item: F.col(f"{vital}_mean") for vital, item in VITAL_ITEMS.items()},
        ).alias("supplied_mean"),
    )


def outcome_rule_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare outcomes if untreated survivors get all free days and any admission can have a nosocomial infection."""
    tables = Source(spark, source_dir)
    alternatives = free_day_outcome_columns(untreated=FREE_DAYS_HORIZON)
    infections = aggregate_admission_infections(
        tables["diagnoses_icd"], infected_on_admission_only=False
    )
    nosocomial = any_hospital_infection()
    infected_on_admission = present(F.coalesce(*ADMISSION_INFECTIONS))
    free_day_cols = [f"free_days_{therapy}_28" for therapy in THERAPIES]
    outcomes = explode_variants(
        [
            *(
                {
                    "outcome": name,
                    "study": F.col(name),
                    "alternative": alternatives[name],
                }
                for name in free_day_cols
            ),
            {
                "outcome": "comb_noso",
                "study": nosocomial * infected_on_admission,
                "alternative": nosocomial,
            },
        ]
    )
    return (
        join_by_admission(build_stays_with_treatments(tables), infections, tables)
        .select("race_group", outcomes)
        .groupBy("outcome", "race_group")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("study") != F.col("alternative")).alias("n_changed"),
            F.avg("study").alias("mean_study"),
            F.avg("alternative").alias("mean_alternative"),
        )
    )
