"""Plot-ready DataFrames for the study's error-bar and bar charts. Rendering is left to any plotting tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, MAIN_COHORT, StudyConfig
from staywise.functions import alias_columns
from staywise.functions.flags import map_labels
from staywise.operators.reshape import explode_variants
from staywise.plans.analysis.strata import (
    RACES_WITH_POOLED,
    STRATUM_COLUMNS,
    STRATUM_SCHEMA,
    risk_range_index,
    risk_label,
    build_strata,
    explode_strata,
)
from staywise.plans.analysis.table import build_stays_with_treatments
from staywise.plans.effects.analyses import estimate_main_effects
from staywise.plans.effects.effect_files import read_effect_files, write_effect_files
from staywise.plans.reports.labels import (
    MORTALITY_LABELS,
    RACE_SERIES_LABELS,
    TREATMENT_LABELS,
)
from staywise.session import literal_table, scratch_folder
from staywise.sources.tables import Source

PLOTTED_OUTCOMES = ["mortality_in", "comb_noso", "odd_hour", "free_days_hosp_28"]


def build_errorbar_series(
    effects_df: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one point per effect in a disjoint risk range. Effects on binary outcomes are in percentage points."""
    risk_ranges = config.separate_risk_ranges()
    scale = F.when(
        F.col("outcome").isin(config.outcome_names("binary")), 100
    ).otherwise(1)
    psi = F.col("psi")
    point_columns = {
        "x_label": map_labels(
            "x",
            {
                index: risk_label(risk).replace(" ", "")
                for index, risk in enumerate(risk_ranges)
            },
        ),
        "treatment_name": map_labels("treatment", TREATMENT_LABELS, F.col("treatment")),
        "series": map_labels("race", RACE_SERIES_LABELS),
        "y": psi * scale,
        "err_low": (psi - F.col("i_ci")) * scale,
        "err_high": (F.col("s_ci") - psi) * scale,
    }
    indexed_df = effects_df.withColumn("x", risk_range_index(risk_ranges)).filter(
        "x IS NOT NULL"
    )
    return indexed_df.select(
        "outcome", "treatment", "race", "x", *alias_columns(point_columns)
    )


def effect_errorbars(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the effect files for the four plotted outcomes and build error-bar series from them."""
    effects_dir = output_dir or scratch_folder(spark, "plotted_effects")
    write_effect_files(
        estimate_main_effects(
            Source(spark, source_dir), PLOTTED_OUTCOMES, "regression", config
        ),
        effects_dir,
    )
    return build_errorbar_series(
        read_effect_files(spark, effects_dir, MAIN_COHORT, PLOTTED_OUTCOMES), config
    )


def build_treatment_bars(
    analysis_df: DataFrame, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the percentage treated by stratum and mortality outcome. Empty groups are kept with a null `pct`."""
    treatments = config.treatments()
    risk_ranges = config.separate_risk_ranges()
    counts_df = (
        explode_strata(analysis_df, risk_ranges)
        .groupBy(
            *STRATUM_COLUMNS,
            map_labels("mortality_in", MORTALITY_LABELS).alias("mortality"),
        )
        .agg(F.count("*").alias("n"), *(F.sum(name).alias(name) for name in treatments))
    )
    bar_keys = [
        (*stratum, outcome)
        for stratum in build_strata(RACES_WITH_POOLED, risk_ranges)
        for outcome in MORTALITY_LABELS.values()
    ]
    treatment_variants = explode_variants(
        {
            "treatment": name,
            "treatment_name": TREATMENT_LABELS.get(name, name),
            "n_treated": F.zeroifnull(name),
        }
        for name in treatments
    )
    return (
        literal_table(
            analysis_df.sparkSession, bar_keys, f"{STRATUM_SCHEMA}, mortality string"
        )
        .join(counts_df, [*STRATUM_COLUMNS, "mortality"], "left")
        .select(
            *STRATUM_COLUMNS,
            "mortality",
            F.zeroifnull("n").alias("n"),
            treatment_variants,
        )
        .withColumn("pct", F.try_divide(100 * F.col("n_treated"), "n"))
        .select(
            "treatment",
            *STRATUM_COLUMNS,
            "mortality",
            "treatment_name",
            "n",
            "n_treated",
            "pct",
        )
    )


def treatment_probability_bars(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the probability of each treatment by predicted risk and mortality outcome, overall and by race."""
    return build_treatment_bars(
        build_stays_with_treatments(Source(spark, source_dir)), config
    )
