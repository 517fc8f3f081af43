"""Patterns of care, diagnoses and predicted risk in each race group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions import alias_columns
from staywise.functions.stats import sum_where
from staywise.operators.ordered import top_n_per_group
from staywise.operators.ranks import roc_auc, count_by_score
from staywise.operators.reshape import explode_with_total, explode_variants
from staywise.plans.analysis.exposure import (
    TREATMENT_FLAG_COLUMNS,
    treatment_arm_columns,
)
from staywise.plans.analysis.strata import STRATUM_COLUMNS, explode_strata
from staywise.plans.analysis.table import (
    build_stays_with_admission,
    build_stays_with_treatments,
)
from staywise.plans.cohort.selection import LOS_RANGE_DAYS, build_cohort_stays
from staywise.plans.features.diagnoses import build_icd10_codes
from staywise.plans.features.treatments import with_treatments
from staywise.sources.tables import Source

N_TOP_DIAGNOSES = 25


def treatment_combinations(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the frequency, mortality and free days of each treatment combination, by race group and overall."""
    treatments = config.treatments()
    means = {
        "mortality_in_rate": F.avg("mortality_in"),
        "mortality_90_rate": F.avg("mortality_90"),
        "mean_prob_mort": F.avg("prob_mort"),
        "mean_free_days": F.avg("free_days_hosp_28"),
    }
    share = F.col("n") / F.sum("n").over(Window.partitionBy("race_group"))
    return (
        build_stays_with_treatments(Source(spark, source_dir))
        .withColumn("race_group", explode_with_total("race_group", "All"))
        .groupBy("race_group", *treatments)
        .agg(F.count("*").alias("n"), *alias_columns(means))
        .select("race_group", *treatments, "n", share.alias("share"), *means)
    )


def treatment_initiation_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cumulative share of each race group started on each treatment by ICU day, to show delays in care."""
    tables = Source(spark, source_dir)
    last_day = LOS_RANGE_DAYS[1]
    start_days = explode_variants(
        {
            "treatment": therapy,
            "start_day": F.when(
                F.col(flag_column) == 1,
                F.ceil(F.zeroifnull(f"{therapy}_init_offset_d_abs")),
            ),
        }
        for therapy, flag_column in TREATMENT_FLAG_COLUMNS.items()
    )
    n_started = sum_where("start_day <= icu_day", "stays")
    return (
        with_treatments(build_cohort_stays(tables), tables)
        .withColumns(treatment_arm_columns())
        .select("race_group", start_days)
        .groupBy("treatment", "race_group", "start_day")
        .agg(F.count("*").alias("stays"))
        .withColumn("icu_day", F.explode(F.sequence(F.lit(0), F.lit(last_day))))
        .groupBy("treatment", "race_group", "icu_day")
        .agg(
            F.sum("stays").alias("n"),
            n_started.alias("n_started"),
            (n_started / F.sum("stays")).alias("share"),
        )
    )


def top_sepsis_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 25 most common ICD-10 diagnoses of the cohort's admissions in each race group."""
    tables = Source(spark, source_dir)
    admissions_df = (
        build_cohort_stays(tables)
        .groupBy("hadm_id", "race_group")
        .agg(F.count("*").alias("stays"))
    )
    codes_df = (
        build_icd10_codes(tables)
        .selectExpr("hadm_id", "icd_codes AS icd_code")
        .distinct()
    )
    code_counts_df = (
        codes_df.join(admissions_df, "hadm_id")
        .groupBy("race_group", "icd_code")
        .agg(F.sum("stays").alias("n_stays"))
    )
    group_sizes_df = admissions_df.groupBy("race_group").agg(
        F.sum("stays").alias("size")
    )
    top_codes_df = top_n_per_group(
        code_counts_df,
        ["race_group"],
        [F.desc("n_stays"), "icd_code"],
        N_TOP_DIAGNOSES,
        "place",
    )
    return top_codes_df.join(group_sizes_df, "race_group").selectExpr(
        "race_group", "place", "icd_code", "n_stays", "n_stays / size AS share"
    )


def risk_score_calibration(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute calibration and AUC of the stratifying risk score for in-hospital mortality in each stratum."""
    stays_df = explode_strata(
        build_stays_with_admission(Source(spark, source_dir)), config.risk_ranges()
    )
    n = F.col("n")
    deaths = F.col("events")
    risk = F.col("prob_mort")
    return (
        count_by_score(stays_df, STRATUM_COLUMNS, "prob_mort", "mortality_in")
        .groupBy(*STRATUM_COLUMNS)
        .agg(
            F.sum(n).alias("n"),
            F.sum(deaths).alias("deaths"),
            F.sum(n * risk).alias("expected_deaths"),
            F.try_divide(F.sum(deaths), F.sum(n * risk)).alias("mortality_ratio"),
            (
                F.sum(deaths * (1 - risk) ** 2 + (n - deaths) * risk**2) / F.sum(n)
            ).alias("brier"),
            roc_auc().alias("auc"),
        )
    )
