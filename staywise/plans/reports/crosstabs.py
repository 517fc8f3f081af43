"""Crosstabs of treatments by predicted risk and hospital outcome: the positivity and sanity check tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions.flags import map_labels
from staywise.functions.text import format_sample_size
from staywise.operators.crosstab import count_levels, pivot_cells
from staywise.operators.reshape import explode_with_total, union_all
from staywise.plans.analysis.strata import risk_bin, risk_label
from staywise.plans.analysis.table import analysis_table
from staywise.plans.reports.labels import (
    MORTALITY_LABELS,
    OVERALL_LABEL,
    RACE_GROUP_LABELS,
    VARIABLE_TITLES,
)
from staywise.session import materialize, scratch_folder
from staywise.sources.csv import write_report


def _with_mortality_and_risk_bin(analysis: DataFrame, config: StudyConfig) -> DataFrame:
    return analysis.withColumns(
        {
            "mortality": map_labels("mortality_in", MORTALITY_LABELS),
            "risk_bin": risk_bin(config.separate_risk_ranges()),
        }
    )


def _is_in_group(mortality: str, risk: str) -> Column:
    return (F.col("mortality") == mortality) & (F.col("risk_bin") == risk)


def write_positivity_report(
    analysis: DataFrame, destination: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write one column per outcome and risk bin, with sample sizes in the header; return the table in long format."""
    levels = dict.fromkeys(config.treatments(), {0: "absent", 1: "present"}) | {
        "ethnicity_white": RACE_GROUP_LABELS
    }
    stays = (
        _with_mortality_and_risk_bin(analysis, config)
        .filter("risk_bin IS NOT NULL")
        .withColumn("mortality", explode_with_total("mortality", OVERALL_LABEL))
    )
    table = materialize(count_levels(stays, ["mortality", "risk_bin"], levels))

    sizes = {
        (row.mortality, row.risk_bin): row.group_n
        for row in table.filter("line = 0").collect()
    }
    groups = [
        (outcome, risk_label(risk))
        for outcome in [*MORTALITY_LABELS.values(), OVERALL_LABEL]
        for risk in config.separate_risk_ranges()
    ]
    pivot_columns = {
        f"{', '.join(group)} {format_sample_size(sizes[group])}": _is_in_group(*group)
        for group in groups
        if group in sizes
    }
    cells = table.withColumn(
        "variable", map_labels("variable", VARIABLE_TITLES, F.col("variable"))
    )
    write_report(
        pivot_cells(cells, ["line", "variable", "level"], pivot_columns),
        destination,
        ["line"],
        hidden=("line",),
    )
    return table.drop("line")


def write_sanity_report(
    analysis: DataFrame, destination: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write Survived and Died columns per risk bin and overall, with a sample size row; return the long format."""
    stays = (
        _with_mortality_and_risk_bin(analysis, config)
        .withColumn("risk_bin", explode_with_total("risk_bin", OVERALL_LABEL))
        .filter("risk_bin IS NOT NULL")
    )
    counts = count_levels(
        stays,
        ["risk_bin", "mortality"],
        dict.fromkeys(config.treatments(), {0: 0, 1: 1}),
    )
    table = materialize(counts.withColumnRenamed("variable", "treatment"))

    size_cells = table.selectExpr(
        "risk_bin",
        "mortality",
        "-1 AS line",
        "format_string('(N=%d)', group_n) AS cell",
    )
    bins = [*map(risk_label, config.separate_risk_ranges()), OVERALL_LABEL]
    pivot_columns = {
        f"{risk}: {outcome}": _is_in_group(outcome, risk)
        for risk in bins
        for outcome in MORTALITY_LABELS.values()
    }
    wide = pivot_cells(
        union_all([table, size_cells]), ["line", "treatment", "level"], pivot_columns
    )
    write_report(wide, destination, ["line"], hidden=("line",))
    return table.drop("line")


def positivity_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count stays per treatment arm and race group in every outcome and predicted risk stratum, to check positivity."""
    base_dir = output_dir or scratch_folder(spark, "positivity")
    analysis = analysis_table(spark, source_dir, f"{base_dir}/analysis")
    return write_positivity_report(analysis, f"{base_dir}/positivity_table", config)


def sanity_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Count each treatment by predicted risk and hospital outcome, to sanity-check the estimates against raw counts."""
    base_dir = output_dir or scratch_folder(spark, "sanity")
    analysis = analysis_table(spark, source_dir, f"{base_dir}/analysis")
    return write_sanity_report(analysis, f"{base_dir}/sanity_table", config)
