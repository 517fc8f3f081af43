"""Targeted maximum likelihood estimation (TMLE) for any list of cohorts, outcomes, treatments and strata."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.config import GridOutcome, StudyConfig
from staywise.learners.design import ROWS_PER_TASK, Design, Sample, Target
from staywise.learners.effects import (
    ESTIMATE_SCHEMA,
    effect_estimates,
    fit_effect_models,
)
from staywise.learners.ensemble import Effect, Hyperparameters
from staywise.learners.targeting import PROPENSITY_BOUNDS
from staywise.operators.encoding import fill_with_means
from staywise.plans.analysis.cohorts import Cohort, build_analysis_for_cohorts
from staywise.plans.analysis.strata import (
    POOLED_RACE,
    STRATUM_COLUMNS,
    STRATUM_SCHEMA,
    Stratum,
    build_strata,
)
from staywise.plans.analysis.table import check_numeric_columns
from staywise.sources.tables import TableMap

EFFECT_KEY_COLUMNS = ["cohort", "outcome", "treatment", *STRATUM_COLUMNS]
EFFECT_KEY_SCHEMA = f"cohort string, outcome string, treatment string, {STRATUM_SCHEMA}"
EFFECT_SCHEMA = f"{EFFECT_KEY_SCHEMA}, {ESTIMATE_SCHEMA}"


class Estimand(NamedTuple):
    """The average effect of one treatment on one outcome in one stratum of a cohort."""

    cohort: Cohort
    outcome: Target
    treatment: str
    stratum: Stratum

    @property
    def key(self) -> tuple:
        return self.cohort.name, self.outcome.name, self.treatment, *self.stratum


def build_estimand_grid(
    config: StudyConfig, cohort: Cohort, outcomes: Sequence[str]
) -> list[Estimand]:
    """Build an estimand for every combination of outcome, treatment and configured stratum.

    Any numeric analysis column can be an outcome. A column not listed in the config must be binary, and is
    estimated with all races pooled.
    """
    check_numeric_columns(outcomes)
    configured = {outcome.name: outcome for outcome in config.grid_outcomes()}
    selected = [
        configured.get(name, GridOutcome(name, "binary", (POOLED_RACE,)))
        for name in dict.fromkeys(outcomes)
    ]
    risk_ranges = config.risk_ranges()
    return [
        Estimand(
            cohort, Target(outcome.name, outcome.kind == "binary"), treatment, stratum
        )
        for outcome in selected
        for treatment in cohort.treatments
        for stratum in build_strata(outcome.races, risk_ranges)
    ]


def treatment_targets(cohort: Cohort) -> tuple[Target, ...]:
    return tuple(map(Target, cohort.treatments))


def get_model_columns(
    predictors: Sequence[str], extra_columns: Sequence[str] = ()
) -> list[str]:
    return list(
        dict.fromkeys(
            ["stay_id", "prob_mort", "ethnicity_white", *predictors, *extra_columns]
        )
    )


def build_model_stays_by_cohort(
    tables: TableMap, cohorts: Sequence[Cohort], extra_columns: Sequence[str] = ()
) -> list[DataFrame]:
    """Return each cohort's stays with mean-imputed predictors, stratification columns and unchanged `extra_columns`."""
    predictors = list(
        dict.fromkeys(name for cohort in cohorts for name in cohort.predictors)
    )
    stays = fill_with_means(
        build_analysis_for_cohorts(
            tables, cohorts, get_model_columns(predictors, extra_columns)
        ),
        predictors,
    )
    return [cohort.select(stays) for cohort in cohorts]


def build_model_stays(
    tables: TableMap, cohort: Cohort, extra_columns: Sequence[str] = ()
) -> DataFrame:
    return build_model_stays_by_cohort(tables, [cohort], extra_columns)[0]


class GridDesign(NamedTuple):
    """The materialized training table for a list of estimands, and a mapping from each estimand to its `Effect`."""

    design: Design
    effects: dict[Estimand, Effect]

    @classmethod
    def of(cls, stays: DataFrame, estimands: Sequence[Estimand]) -> GridDesign:
        estimands_by_sample = _group_estimands_by_sample(
            estimands, _find_outcomes_with_nulls(stays, estimands)
        )
        effects = {
            estimand: Effect(sample_index, estimand.treatment, estimand.outcome.name)
            for sample_index, sample_estimands in enumerate(
                estimands_by_sample.values()
            )
            for estimand in sample_estimands
        }
        return cls(Design(stays, "stay_id", list(estimands_by_sample)), effects)

    def batch_of(self, estimand: Estimand) -> Stratum | str:
        """Return the estimand's batch key: its stratum, or its race if the sample is too small to fill one task."""
        is_small = self.design.size(self.effects[estimand].sample) < max(ROWS_PER_TASK)
        return estimand.stratum.race if is_small else estimand.stratum


def estimate_effects(
    stays: DataFrame,
    estimands: Sequence[Estimand],
    learners: Sequence[str],
    cross_fitted: bool = False,
    tuning: Hyperparameters = Hyperparameters(),
    bounds: tuple[float, float] = PROPENSITY_BOUNDS,
    grid: GridDesign | None = None,
) -> DataFrame:
    """Return one `EFFECT_SCHEMA` row per estimand, computed by `effect_estimates`. Predictors must be non-null.

    Stays with a null outcome are excluded. Pass `grid` to reuse its materialized stays across calls that each
    estimate a subset of it.
    """
    design, effects_by_estimand = grid or GridDesign.of(stays, estimands)
    effects = {estimand.key: effects_by_estimand[estimand] for estimand in estimands}
    models = fit_effect_models(design, effects.values(), learners, cross_fitted, tuning)
    return effect_estimates(models, effects, EFFECT_KEY_SCHEMA, cross_fitted, bounds)


def _find_outcomes_with_nulls(
    stays: DataFrame, estimands: Sequence[Estimand]
) -> set[str]:
    nullable = sorted(
        {
            estimand.outcome.name
            for estimand in estimands
            if stays.schema[estimand.outcome.name].nullable
        }
    )
    if not nullable:
        return set()
    null_flags = stays.agg(*(F.bool_or(F.isnull(name)) for name in nullable)).first()
    return {name for name, has_nulls in zip(nullable, null_flags) if has_nulls}


def _group_estimands_by_sample(
    estimands: Sequence[Estimand], outcomes_with_nulls: set[str]
) -> dict[Sample, list[Estimand]]:
    """Group the estimands that are fitted on the same stays.

    Within a group, each outcome model is shared across treatments and each propensity model across outcomes.
    """
    groups = defaultdict(list)
    for estimand in estimands:
        cohort, outcome, _, stratum = estimand
        not_null_clause = (
            f" AND `{outcome.name}` IS NOT NULL"
            if outcome.name in outcomes_with_nulls
            else ""
        )
        groups[
            cohort.predictors,
            f"({cohort.where}) AND {stratum.predicate}{not_null_clause}",
        ].append(estimand)

    def get_targets(group: list[Estimand]) -> tuple[Target, ...]:
        return tuple(
            dict.fromkeys(
                target for e in group for target in (e.outcome, Target(e.treatment))
            )
        )

    return {
        Sample(predictors, get_targets(group), predicate): group
        for (predictors, predicate), group in groups.items()
    }
