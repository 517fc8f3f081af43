"""Estimate average treatment effects per sample: fit outcome and propensity models, predict, then apply TMLE."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.functions.stats import confidence_interval, normal_p_value
from staywise.learners.design import NO_HOLDOUT_FOLD, Design
from staywise.learners.ensemble import Effect, Ensembles, Hyperparameters, fit_ensembles
from staywise.learners.targeting import PROPENSITY_BOUNDS, estimate_targeted_effects
from staywise.session import literal_table
from staywise.sources.schemas import parse_schema_fields

_MODEL_SCHEMA = (
    "learners array<string>, q_weights array<double>, g_weights array<double>"
)
ESTIMATE_SCHEMA = f"""psi double, se double, i_ci double, s_ci double, pvalue double,
    n bigint, n_treated bigint, outcome_total double, {_MODEL_SCHEMA}"""


def fit_effect_models(
    design: Design,
    effects: Collection[Effect],
    learners: Sequence[str],
    cross_fitted: bool = False,
    tuning: Hyperparameters = Hyperparameters(),
) -> Ensembles:
    """Fit only the models `effects` need. Effects in a sample share their outcome and propensity models."""
    targets = [(sample, name) for sample, *names in effects for name in names]
    return fit_ensembles(design.only(targets), learners, cross_fitted, tuning)


def compute_outcome_ranges(design: Design, effects: Iterable[Effect]) -> DataFrame:
    """Return the outcome's minimum (`y_low`) and range (`y_span`) within its sample, for each `effect` index."""
    indices = [
        (effect.sample, NO_HOLDOUT_FOLD, design.columns.index(effect.outcome))
        for effect in effects
    ]
    rows = [
        (effect_id, design.low[idx], design.high[idx] - design.low[idx])
        for effect_id, idx in enumerate(indices)
    ]
    return literal_table(design.spark, rows, "effect long, y_low double, y_span double")


def effect_estimates(
    models: Ensembles,
    effects: Mapping[tuple, Effect],
    key_schema: str,
    cross_fitted: bool = False,
    bounds: tuple[float, float] = PROPENSITY_BOUNDS,
) -> DataFrame:
    """Return one row per effect, with the key columns of `key_schema` followed by those of `ESTIMATE_SCHEMA`.

    The outcome is min-max scaled to [0, 1] within the sample, and the estimate is scaled back. Propensity scores are
    clipped to `bounds`. Estimates and weights are null if a treatment arm is empty or the outcome is constant. If
    `cross_fitted` is set, all predictions are out-of-fold, which requires at least two folds.
    """
    scaling_exprs = (
        f"if(y_span > 0, ({name} - y_low) / y_span, 0D) AS {name}"
        for name in ("y", "q1", "q0")
    )
    scaled_df = (
        models.potential_outcomes(list(effects.values()), cross_fitted)
        .join(
            F.broadcast(compute_outcome_ranges(models.design, effects.values())),
            "effect",
        )
        .selectExpr(
            "effect", "a", "g", *scaling_exprs, "1L AS copies", "y_low", "y_span"
        )
    )
    agg_exprs = [
        "count_if(a = 1) AS n_treated",
        "round(sum(y_low + y * y_span), 6) outcome_total",
        "max(y_span) y_span",
    ]
    targeted_df = estimate_targeted_effects(
        scaled_df, len(effects), bounds, list(map(F.expr, agg_exprs))
    )
    rows = [
        (
            effect_id,
            *key,
            models.learners,
            *(models.blends[sample, name].weights for name in (outcome, treatment)),
        )
        for effect_id, (key, (sample, treatment, outcome)) in enumerate(effects.items())
    ]
    output_exprs = {name: f"{name} * y_span" for name in ("psi", "se")}
    output_exprs |= {
        name: f"zeroifnull({name})" for name in ("n", "n_treated", "outcome_total")
    }
    output_exprs |= {
        name: f"nvl2(psi, {name}, NULL)" for name in ("q_weights", "g_weights")
    }
    return (
        literal_table(
            models.design.spark, rows, f"effect int, {key_schema}, {_MODEL_SCHEMA}"
        )
        .join(F.broadcast(targeted_df), "effect", "left")
        .withColumns({name: F.expr(expr) for name, expr in output_exprs.items()})
        .withColumns(
            confidence_interval("psi", "se") | {"pvalue": normal_p_value("psi", "se")}
        )
        .selectExpr(*parse_schema_fields(f"{key_schema}, {ESTIMATE_SCHEMA}"))
    )
