"""Diagnostics for individual learners and ensembles, showing how each contributes to the effect estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.learners.design import Design, Sample, Target
from staywise.learners.ensemble import Effect, fit_ensembles
from staywise.learners.mllib import fit_lasso_cv
from staywise.plans.analysis.cohorts import Cohort
from staywise.plans.analysis.strata import (
    RACES_WITH_POOLED,
    STRATUM_SCHEMA,
    build_strata,
)
from staywise.plans.effects.estimation import build_model_stays, treatment_targets
from staywise.session import literal_table
from staywise.sources.tables import Source

MORTALITY_TARGET = Target("mortality_in")
ICU_FREE_DAYS_TARGET = Target("free_days_hosp_28", binary=False)


def _build_design(
    spark: SparkSession, source_dir: str, config: StudyConfig, *samples: Sample
) -> Design:
    stays = build_model_stays(
        Source(spark, source_dir),
        Cohort.configured(config),
        [MORTALITY_TARGET.name, ICU_FREE_DAYS_TARGET.name],
    )
    return Design(stays, "stay_id", samples)


def counterfactual_predictions(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict each stay's mortality risk and ICU-free days with (`q1`) and without (`q0`) each treatment."""
    cohort = Cohort.configured(config)
    design = _build_design(
        spark,
        source_dir,
        config,
        Sample(cohort.predictors, (MORTALITY_TARGET, ICU_FREE_DAYS_TARGET)),
    )
    effects = [
        Effect(0, name, outcome.name)
        for outcome in (MORTALITY_TARGET, ICU_FREE_DAYS_TARGET)
        for name in cohort.treatments
    ]
    _, treatment, outcome = (
        F.lit(list(values))[F.col("effect")] for values in zip(*effects)
    )
    predictions = (
        fit_ensembles(design, ["glm"])
        .potential_outcomes(effects)
        .withColumnRenamed("id", "stay_id")
    )
    return predictions.select(
        outcome.alias("outcome"), treatment.alias("treatment"), "stay_id", "q1", "q0"
    )


def hinge_spline_free_days(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return out-of-fold predictions of each stay's ICU-free days from adaptive hinge splines."""
    design = _build_design(
        spark,
        source_dir,
        config,
        Sample(Cohort.configured(config).predictors, (ICU_FREE_DAYS_TARGET,)),
    )
    predictions = fit_ensembles(design, ["hinge"], held_out=True).predictions(
        held_out=True
    )
    return predictions.selectExpr(
        "id AS stay_id", "fold", "int(observed) AS observed", "hinge AS predicted"
    )


def lasso_mortality_model(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return standardised lasso coefficients for hospital mortality at the penalty with the best held-out log loss."""
    sample = Sample(Cohort.configured(config).predictors, (MORTALITY_TARGET,))
    terms = ["intercept", *sample.predictors]
    rows = [(term, None, None) for term in terms]
    if model := fit_lasso_cv(_build_design(spark, source_dir, config, sample)):
        rows = [
            (term, coefficient, model.penalty)
            for term, coefficient in zip(terms, [model.intercept, *model.slopes])
        ]
    return literal_table(spark, rows, "term string, coefficient double, penalty double")


def base_ensemble_weights(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the CV risk and weight of the GLM and mean learners per stratum, for mortality and each treatment."""
    cohort = Cohort.configured(config)
    strata = build_strata(RACES_WITH_POOLED, config.risk_ranges())
    samples = [
        Sample(
            cohort.predictors,
            (MORTALITY_TARGET, *treatment_targets(cohort)),
            stratum.predicate,
        )
        for stratum in strata
    ]
    design = _build_design(spark, source_dir, config, *samples)
    rows = [
        (
            target,
            *strata[sample_idx],
            design.size(sample_idx),
            *(blend.risks or (None, None)),
            *blend.weights,
        )
        for (sample_idx, target), blend in fit_ensembles(
            design, ["glm", "mean"]
        ).blends.items()
        if design.size(sample_idx)
    ]
    metrics_schema = (
        "n bigint, risk_glm double, risk_mean double, w_glm double, w_mean double"
    )
    return literal_table(
        spark, rows, f"target string, {STRATUM_SCHEMA}, {metrics_schema}"
    )


def full_ensemble_weights(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the CV risk and ensemble weight of each configured learner, for both outcomes and each treatment."""
    cohort = Cohort.configured(config)
    learners = config.learners("full")
    sample = Sample(
        cohort.predictors,
        (MORTALITY_TARGET, ICU_FREE_DAYS_TARGET, *treatment_targets(cohort)),
    )
    design = _build_design(spark, source_dir, config, sample)
    rows = [
        (
            target,
            learner,
            design.size(sample_idx),
            blend.risks and blend.risks[learner_idx],
            blend.weights[learner_idx],
            blend.risk,
        )
        for (sample_idx, target), blend in fit_ensembles(
            design, learners
        ).blends.items()
        for learner_idx, learner in enumerate(learners)
    ]
    return literal_table(
        spark,
        rows,
        "target string, learner string, n bigint, cv_risk double, weight double, ensemble_risk double",
    )
