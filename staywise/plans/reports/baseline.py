"""Baseline characteristics ("Table 1") of the cohort, for White and non-White patients and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.flags import map_labels
from staywise.functions.stats import clip_lower
from staywise.functions.text import (
    format_count_percent,
    number_text,
    format_sample_size,
    string_array,
)
from staywise.operators.crosstab import pivot_cells
from staywise.operators.ranks import exact_quantiles
from staywise.operators.reshape import explode_with_total, explode_variants, union_all
from staywise.plans.analysis.exposure import free_day_outcome_columns
from staywise.plans.analysis.strata import age_and_comorbidity_bins
from staywise.plans.analysis.table import build_stays_with_admission, analysis_table
from staywise.plans.features.demographics import with_discharge_details
from staywise.plans.features.infusions import capped_fluids, with_infusions
from staywise.plans.reports.labels import (
    BASELINE_TITLES,
    LEVEL_LABELS,
    MISSING_LABEL,
    OVERALL_LABEL,
    RACE_STRATUM_LABELS,
)
from staywise.session import materialize, scratch_folder
from staywise.sources.csv import write_report
from staywise.sources.tables import Source

CONTINUOUS_VARIABLES = [
    "admission_age",
    "oasis_n",
    "sofa",
    "charlson_cont",
    "los",
    "los_s",
    "los_d",
    "free_days_hosp_28",
    "free_days_mv_28",
    "free_days_rrt_28",
    "free_days_vp_28",
]
CATEGORICAL_VARIABLES = [
    name for name in BASELINE_TITLES if name not in CONTINUOUS_VARIABLES
]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1_000


def _unpivot_by_stratum(
    stays: DataFrame, variables: Sequence[str], dtype: str
) -> DataFrame:
    """Unpivot to one row per stay, `stratum` (its race group and overall) and `variable`; cast `value` to `dtype`."""
    values = stays.selectExpr(
        "ethnicity_white", *(f"{dtype}({name}) AS {name}" for name in variables)
    )
    strata = values.withColumn(
        "stratum",
        explode_with_total(
            map_labels("ethnicity_white", RACE_STRATUM_LABELS), OVERALL_LABEL
        ),
    )
    return strata.unpivot("stratum", list(variables), "variable", "value")


def describe_cohort(analysis: DataFrame) -> DataFrame:
    """Return the baseline table in long format, including each stratum's `size`."""
    los = clip_lower("los", 0.0)
    died = F.col("mortality_in") == 1
    derived = age_and_comorbidity_bins() | {
        "los": los,
        "los_s": F.when(~died, los),
        "los_d": F.when(died, los),
    }
    stays = materialize(
        analysis.withColumns(derived).select("ethnicity_white", *BASELINE_TITLES)
    )

    level_counts = (
        _unpivot_by_stratum(stays, CATEGORICAL_VARIABLES, "string")
        .groupBy(
            "stratum",
            "variable",
            F.coalesce("value", F.lit(MISSING_LABEL)).alias("level"),
        )
        .agg(F.count("*").alias("n"))
        .withColumn("size", F.expr("sum(n) OVER (PARTITION BY stratum, variable)"))
    )
    aggs = {
        "n": F.count("value"),
        "size": F.count("*"),
        "mean": F.avg("value"),
        "sd": F.stddev_samp("value"),
    }
    continuous_stats = exact_quantiles(
        _unpivot_by_stratum(stays, CONTINUOUS_VARIABLES, "double"),
        ["stratum", "variable"],
        "value",
        QUARTILES,
        aggs,
    )
    continuous_stats = continuous_stats.withColumns(
        {"level": F.lit("all"), "n_missing": F.col("size") - F.col("n")}
    )
    percent = (100 * F.col("n") / F.col("size")).alias("pct")
    return union_all([level_counts, continuous_stats]).select(
        "stratum",
        "variable",
        "level",
        "n",
        percent,
        "n_missing",
        "mean",
        "sd",
        *QUARTILES,
        "size",
    )


def _level_label() -> Column:
    binary_labels = map_labels(
        "variable",
        {name: string_array(pair) for name, pair in LEVEL_LABELS.items()},
        string_array(["No", "Yes"]),
    )
    return map_labels(
        "level", {"0": binary_labels[0], "1": binary_labels[1]}, F.col("level")
    )


def _format_report_cells(table: DataFrame) -> DataFrame:
    """Format one `cell` per stratum and report row. Levels are ranked by their leading number, with missing last."""
    leading_number = F.regexp_extract("level", r"^\d+", 0).try_cast("int")
    rank = F.when(F.col("level") == MISSING_LABEL, float("inf")).otherwise(
        F.zeroifnull(leading_number)
    )
    categorical_cells = table.filter("level != 'all'").select(
        "stratum",
        "variable",
        *alias_columns(
            {
                "rank": rank,
                "label": _level_label(),
                "cell": format_count_percent("n", "size"),
            }
        ),
    )
    mean, sd, q1, median, q3 = map(number_text, ["mean", "sd", *QUARTILES])
    stat_cells = {
        "Mean (SD)": F.format_string("%s (%s)", mean, sd),
        "Median (Q1, Q3)": F.format_string("%s (%s, %s)", median, q1, q3),
        MISSING_LABEL: F.when(
            F.col("n_missing") > 0, format_count_percent("n_missing", "size")
        ),
    }
    continuous_cells = table.filter("level = 'all'").select(
        "stratum",
        "variable",
        explode_variants(
            {"rank": i, "label": label, "cell": cell}
            for i, (label, cell) in enumerate(stat_cells.items())
        ),
    )
    return union_all([categorical_cells, continuous_cells]).filter("cell IS NOT NULL")


def write_baseline_report(analysis: DataFrame, destination: str) -> DataFrame:
    """Write the baseline table with one column per stratum and sample sizes in the header; return it in long format."""
    table = materialize(describe_cohort(analysis))
    sizes = dict(
        table.filter(F.col("variable") == CONTINUOUS_VARIABLES[0])
        .select("stratum", "size")
        .collect()
    )
    strata = [
        name for name in [*RACE_STRATUM_LABELS.values(), OVERALL_LABEL] if name in sizes
    ]
    pivot_columns = {
        f"{name} {format_sample_size(sizes[name])}": F.col("stratum") == name
        for name in strata
    }
    position = F.array_position(string_array(BASELINE_TITLES), F.col("variable")).cast(
        "int"
    )
    cells = _format_report_cells(table).withColumns(
        {
            "place": position,
            "variable": F.element_at(string_array(BASELINE_TITLES.values()), position),
        }
    )
    wide = pivot_cells(
        cells, ["place", "rank", "variable", "label"], pivot_columns, blank="0 (0.0%)"
    )
    write_report(
        wide, destination, ["place", "rank", "label"], hidden=("place", "rank")
    )
    return table.drop("size")


def table_one(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise 32 baseline variables of the analysis cohort, for White and non-White patients and overall."""
    base_dir = output_dir or scratch_folder(spark, "baseline")
    return write_baseline_report(
        analysis_table(spark, source_dir, f"{base_dir}/analysis"),
        f"{base_dir}/table_one",
    )


def approx_table_one_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quartiles of the main continuous variables by race, as a single-pass preview of the baseline table."""
    tables = Source(spark, source_dir)
    derived = {
        "free_days_hosp_28": free_day_outcome_columns()["free_days_hosp_28"],
        "fluids_volume": F.zeroifnull(capped_fluids()),
        "los": clip_lower("los", 0.0),
    }
    stays = with_infusions(
        with_discharge_details(build_stays_with_admission(tables)), tables
    ).withColumns(derived)
    quartiles = F.percentile_approx(
        "value", list(QUARTILES.values()), QUARTILE_ACCURACY
    )
    return (
        _unpivot_by_stratum(
            stays,
            ["admission_age", "oasis_n", "sofa", "charlson_cont", *derived],
            "double",
        )
        .groupBy("stratum", "variable")
        .agg(
            F.count("value").alias("n"),
            *(quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
        )
    )
