"""Follow-up outcomes for cohort patients, derived from the later stays that the study excludes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.flags import first_match
from staywise.functions.time import fractional_days
from staywise.operators.skew import skew_join
from staywise.plans.cohort.selection import build_cohort_stays
from staywise.plans.features.demographics import with_admission
from staywise.session import materialize_as_parquet
from staywise.sources.tables import Source

FOLLOW_UP_DAYS = 365


def readmission_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cohort stay's days to ICU return (same admission), days to readmission and first follow-up event.

    `first_event` covers one year from discharge. Stays are ordered by timestamp only. Each patient has one cohort
    stay, so the join is many-to-one and does not fan out, however many other stays they have.
    """
    tables = Source(spark, source_dir)
    stay_columns = ["stay_id", "subject_id", "hadm_id", "icu_outtime", "dischtime"]
    enriched_stays = with_admission(build_cohort_stays(tables), tables).select(
        *stay_columns, "race_group", "dod", "mortality_in"
    )
    cohort = materialize_as_parquet(enriched_stays, "followed_stays")
    other_stays = tables["icustay_detail"].selectExpr(
        "subject_id",
        "stay_id AS other_stay",
        "hadm_id AS other_admission",
        "icu_intime",
        "admittime",
    )
    same_admission = F.col("other_admission") == F.col("hadm_id")
    icu_return_days = F.when(
        same_admission & F.expr("icu_intime > icu_outtime"),
        fractional_days("icu_outtime", "icu_intime"),
    )
    readmission_days = F.when(
        ~same_admission & F.expr("admittime > dischtime"),
        fractional_days("dischtime", "admittime"),
    )
    next_stays = (
        skew_join(other_stays, cohort.select(*stay_columns), "subject_id")
        .filter("other_stay != stay_id")
        .groupBy("stay_id")
        .agg(
            F.min(icu_return_days).alias("days_to_icu_return"),
            F.min(readmission_days).alias("days_to_readmission"),
        )
    )
    event_rules = [
        (F.col("mortality_in") == 1, "died_in_hospital"),
        (F.col("dischtime").isNull(), "unknown"),
        (F.col("days_to_readmission") <= FOLLOW_UP_DAYS, "readmitted"),
        (F.datediff("dod", F.col("dischtime").cast("date")) <= FOLLOW_UP_DAYS, "died"),
    ]
    outcomes = cohort.join(next_stays, "stay_id", "left").withColumn(
        "first_event", first_match(event_rules, "none")
    )
    return outcomes.select(
        "stay_id",
        "race_group",
        "days_to_icu_return",
        "days_to_readmission",
        "first_event",
    )
