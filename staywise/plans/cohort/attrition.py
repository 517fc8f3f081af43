"""Stay counts and patient demographics after each cohort selection step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.stats import sum_where
from staywise.functions.text import format_percent
from staywise.operators.reshape import explode_variants
from staywise.plans.cohort.selection import STEP_LABELS, explode_selection_steps
from staywise.plans.features.demographics import RACE_KEYWORDS, with_admission
from staywise.plans.features.table import icu_stays
from staywise.session import materialize, scratch_folder
from staywise.sources.files import create_overwrite_writer
from staywise.sources.tables import Source

# Maps each dimension to its source column and value labels.
DEMOGRAPHIC_DIMENSIONS = {
    "race": ("race_group", {group: group for group in RACE_KEYWORDS}),
    "sex": ("sex_female", {0: "Male", 1: "Female"}),
    "eng_prof": ("eng_prof", {0: "Limited Proficiency", 1: "Proficient"}),
    "private_insurance": ("private_insurance", {0: "Medicare/Medicaid", 1: "Other"}),
}


def _count_stays_by_step(
    stays: DataFrame, group_columns: list[str], index_stays: DataFrame | None = None
) -> DataFrame:
    return (
        explode_selection_steps(stays, index_stays)
        .groupBy("step", *group_columns)
        .agg(F.count("*").alias("stays"))
    )


def _compute_attrition(step_counts: DataFrame) -> DataFrame:
    step_totals = [
        sum_where(f"step = {step}", "stays") for step in range(len(STEP_LABELS))
    ]
    remaining = F.col("left")
    return step_counts.agg(F.array(*step_totals).alias("left")).select(
        explode_variants(
            {
                "step": step,
                "label": label,
                "n": remaining[step],
                "removed": remaining[max(step - 1, 0)] - remaining[step],
            }
            for step, label in enumerate(STEP_LABELS)
        )
    )


def _compute_demographics(step_counts: DataFrame) -> DataFrame:
    levels = explode_variants(
        {
            "dimension": dimension,
            "level": label,
            "n": F.when(F.col(column) == value, F.col("stays")).otherwise(0),
        }
        for dimension, (column, labels) in DEMOGRAPHIC_DIMENSIONS.items()
        for value, label in labels.items()
    )
    return (
        step_counts.filter("step > 0")
        .select("step", "stays", levels)
        .groupBy("step", "dimension", "level")
        .agg(F.sum("n").alias("n"), F.sum("stays").alias("stays"))
        .filter("n > 0 OR dimension != 'race'")
    )


def _format_step_summaries(attrition: DataFrame, demographics: DataFrame) -> DataFrame:
    """Format a one-line text summary for each selection step."""

    def concat_sorted(text: Column, separator: str) -> Column:
        return F.array_join(F.sort_array(F.collect_list(text)), separator)

    shares = (
        demographics.groupBy("step", "dimension")
        .agg(
            concat_sorted(
                F.concat_ws(" ", "level", format_percent("n", "stays")), ", "
            ).alias("levels")
        )
        .groupBy("step")
        .agg(
            concat_sorted(F.concat_ws(": ", "dimension", "levels"), "; ").alias(
                "shares"
            )
        )
    )
    counts_text = F.format_string(
        "Step %d (%s): %,d stays kept, %,d removed", "step", "label", "n", "removed"
    )
    return (
        attrition.filter("step > 0")
        .join(shares, "step", "left")
        .select("step", F.concat_ws(". ", counts_text, "shares").alias("text"))
    )


def write_selection_report(
    stays: DataFrame, destination: str, index_stays: DataFrame | None = None
) -> DataFrame:
    """Write a text summary of each step under `destination/step=N`, and return the underlying demographic shares."""
    # One row per step and combination of levels: a few hundred at most, so one partition avoids further shuffles.
    step_counts = materialize(
        _count_stays_by_step(
            stays,
            [column for column, _ in DEMOGRAPHIC_DIMENSIONS.values()],
            index_stays,
        )
    ).coalesce(1)
    demographics = _compute_demographics(step_counts)
    create_overwrite_writer(
        _format_step_summaries(_compute_attrition(step_counts), demographics),
        destination,
    ).partitionBy("step").text(destination)
    return demographics.select(
        "step", "dimension", "level", "n", (F.col("n") / F.col("stays")).alias("share")
    )


def cohort_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the stays retained and removed at each selection step."""
    return _compute_attrition(
        _count_stays_by_step(icu_stays(Source(spark, source_dir)), [])
    )


def cohort_demography(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Report race, sex, language and insurance shares after each step, to show which groups are excluded."""
    tables = Source(spark, source_dir)
    stays = with_admission(icu_stays(tables), tables)
    return write_selection_report(
        stays, destination or scratch_folder(spark, "demography")
    )
