"""Single-pass profiling of the largest tables using fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.sources.tables import Source

# A theta sketch of 2**14 entries is exact up to that many values and has a standard error of 0.8% beyond.
SKETCH_SIZE_LOG2 = 14
PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
PERCENTILE_ACCURACY = 2_000


def _approx_count_distinct(column: str) -> Column:
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, SKETCH_SIZE_LOG2))


def approx_chart_item_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row counts and approximate stay counts and percentiles per chart item, to help choose items and ranges."""
    percentiles = F.percentile_approx(
        "valuenum", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        Source(spark, source_dir)["chartevents"]
        .groupBy("itemid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("valuenum").alias("n_numeric"),
            _approx_count_distinct("stay_id").alias("n_stays"),
            *(percentiles[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def approx_diagnosis_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct patients and admissions per three-character ICD category, to size candidate cohorts."""
    return (
        Source(spark, source_dir)["diagnoses_icd"]
        .dropna(subset=["icd_code", "icd_version"])
        .groupBy("icd_version", F.substring("icd_code", 1, 3).alias("category"))
        .agg(
            F.count("*").alias("n_rows"),
            _approx_count_distinct("subject_id").alias("n_patients"),
            _approx_count_distinct("hadm_id").alias("n_admissions"),
        )
    )
