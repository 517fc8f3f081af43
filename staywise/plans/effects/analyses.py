"""Deterministic effect estimates (no randomized learners), and the comparisons and checks built on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions.flags import map_labels
from staywise.functions.stats import Z_95, confidence_interval, max_where, sum_where
from staywise.operators.reshape import union_all
from staywise.plans.analysis.cohorts import Cohort
from staywise.plans.analysis.strata import RACE_SPLIT, STRATUM_COLUMNS, risk_range_index
from staywise.plans.effects.effect_files import write_effect_files
from staywise.plans.effects.estimation import (
    estimate_effects,
    build_estimand_grid,
    build_model_stays,
    build_model_stays_by_cohort,
)
from staywise.session import scratch_folder
from staywise.sources.tables import Source, TableMap

NEGATIVE_CONTROLS = ["odd_hour", "insulin_yes"]
RRT_PERIODS_DAYS = (1, 3, 5)


def estimate_main_effects(
    tables: TableMap,
    outcomes: Sequence[str],
    library: str,
    config: StudyConfig,
    cross_fitted: bool = False,
) -> DataFrame:
    """Estimate the main cohort's effect grid for `outcomes` directly from the source tables."""
    cohort = Cohort.configured(config)
    estimands = build_estimand_grid(config, cohort, outcomes)
    stays = build_model_stays(tables, cohort, outcomes)
    return estimate_effects(stays, estimands, config.learners(library), cross_fitted)


def regression_targeted_effects(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate effects for every outcome, treatment and stratum, with regression as the only learner."""
    effects = estimate_main_effects(
        Source(spark, source_dir), config.outcome_names(), "regression", config
    )
    return effects.select(
        "outcome",
        "treatment",
        *STRATUM_COLUMNS,
        "n",
        "psi",
        "se",
        "i_ci",
        "s_ci",
        "pvalue",
    )


def base_ensemble_effects(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate mortality effects by race and risk with the two-learner ensemble, and report the GLM's weights."""
    glm_index = config.learners("base").index("glm")
    glm_weights = (
        F.col(f"{model}_weights")[glm_index].alias(f"{model}_glm_weight")
        for model in "qg"
    )
    effects = estimate_main_effects(
        Source(spark, source_dir), ["mortality_in"], "base", config
    )
    return effects.select(
        "treatment", *STRATUM_COLUMNS, "n", "psi", "se", "i_ci", "s_ci", *glm_weights
    )


def cross_fitted_effects(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate mortality effects using out-of-fold regression predictions.

    In a small stratum, a regression on dozens of confounders overfits and the confidence intervals are too
    narrow. Comparing these estimates with `regression_targeted_effects` shows where that happens.
    """
    effects = estimate_main_effects(
        Source(spark, source_dir),
        ["mortality_in"],
        "regression",
        config,
        cross_fitted=True,
    )
    return effects.select(
        "treatment", *STRATUM_COLUMNS, "n", "psi", "se", "i_ci", "s_ci", "pvalue"
    )


def contrast_races(effects: DataFrame) -> DataFrame:
    """Compute the non-White effect minus the White effect. The groups are disjoint, so their variances add."""
    psi_white, psi_non_white = (
        max_where(F.col("race") == race, "psi") for race in RACE_SPLIT
    )
    gap = psi_non_white - psi_white
    contrasts = effects.groupBy(
        "outcome", "treatment", "prob_mort_start", "prob_mort_end"
    ).agg(
        psi_white.alias("psi_white"),
        psi_non_white.alias("psi_non_white"),
        gap.alias("gap"),
        F.when(
            gap.isNotNull(),
            F.sqrt(sum_where(F.col("race").isin(*RACE_SPLIT), "se * se")),
        ).alias("se"),
    )
    return contrasts.withColumns(confidence_interval("gap", "se"))


def race_effect_contrasts(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare treatment effects between non-White and White patients at similar risk (the primary analysis)."""
    outcomes = [
        outcome.name
        for outcome in config.grid_outcomes()
        if set(RACE_SPLIT) <= set(outcome.races)
    ]
    return contrast_races(
        estimate_main_effects(Source(spark, source_dir), outcomes, "regression", config)
    )


def negative_control_check(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pool the effects on negative control outcomes. A significant pooled effect suggests unmeasured confounding."""
    effects = estimate_main_effects(
        Source(spark, source_dir), NEGATIVE_CONTROLS, "regression", config
    )
    is_included = risk_range_index(config.separate_risk_ranges()).isNotNull() & (
        F.col("se") > 0
    )
    precision = F.when(is_included, F.try_divide(F.lit(1), F.col("se") ** 2))
    pooled = effects.groupBy("outcome", "treatment").agg(
        F.count_if(is_included).alias("n_estimates"),
        F.count_if(is_included & ((F.col("i_ci") > 0) | (F.col("s_ci") < 0))).alias(
            "n_alarms"
        ),
        (F.sum(precision * F.col("psi")) / F.sum(precision)).alias("pooled_psi"),
        (1 / F.sqrt(F.sum(precision))).alias("pooled_se"),
    )
    return pooled.withColumn("passed", F.abs("pooled_psi") <= Z_95 * F.col("pooled_se"))


def _estimate_mortality_effects(
    tables: TableMap,
    cohorts: Sequence[Cohort],
    folder: str,
    library: str,
    config: StudyConfig,
) -> DataFrame:
    """Estimate the mortality grids of several cohorts in shared passes, and write each to its own folder."""
    cohort_stays = build_model_stays_by_cohort(tables, cohorts, ["mortality_in"])
    all_stays = union_all(
        stays.withColumn("cohort_no", F.lit(cohort_no))
        for cohort_no, stays in enumerate(cohort_stays)
    )
    estimands = [
        estimand
        for cohort_no, cohort in enumerate(cohorts)
        for estimand in build_estimand_grid(
            config, cohort._replace(where=f"cohort_no = {cohort_no}"), ["mortality_in"]
        )
    ]
    return write_effect_files(
        estimate_effects(all_stays, estimands, config.learners(library)), folder
    )


def rrt_window_sensitivity(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    library: str = "regression",
) -> DataFrame:
    """Repeat the mortality analysis with dialysis eligibility periods of one, three and five days."""
    main_cohort = Cohort.configured(config)
    days_by_cohort = {f"rrt_{days}d": days for days in RRT_PERIODS_DAYS}
    cohorts = [
        main_cohort.with_periods(rrt=days)._replace(name=name)
        for name, days in days_by_cohort.items()
    ]
    folder = output_dir or scratch_folder(spark, "rrt_periods")
    effects = _estimate_mortality_effects(
        Source(spark, source_dir), cohorts, folder, library, config
    )
    window_days = map_labels("cohort", days_by_cohort).alias("window_days")
    return effects.select(
        window_days,
        "treatment",
        *STRATUM_COLUMNS,
        "n",
        "n_treated",
        "psi",
        "i_ci",
        "s_ci",
        "pvalue",
    )


def multi_cohort_effects(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
    library: str = "regression",
) -> DataFrame:
    """Estimate mortality effects per configured cohort: the main one, and care units with reliable infusion data."""
    cohorts = [Cohort.configured(config, name) for name in config.cohorts()]
    folder = output_dir or scratch_folder(spark, "cohort_effects")
    effects = _estimate_mortality_effects(
        Source(spark, source_dir), cohorts, folder, library, config
    )
    return effects.select(
        "cohort", "treatment", *STRATUM_COLUMNS, "n", "psi", "i_ci", "s_ci", "pvalue"
    )
