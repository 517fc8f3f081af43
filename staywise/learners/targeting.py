"""The targeting step of targeted maximum likelihood estimation (van der Laan and Rubin, 2006), in Spark SQL.

The input is a DataFrame of initial predictions. Each row has a zero-based `effect` index, the treatment arm `a` (0 or
1), the outcome `y`, the propensity score `g`, the predicted outcomes `q1` and `q0` with and without treatment, and a
frequency weight `copies`. Each arm of each effect has one fluctuation parameter, and a single aggregation computes
the next Newton step for all of them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions.stats import clip, double_array
from staywise.session import materialize

PROPENSITY_BOUNDS = (0.05, 0.95)
OUTCOME_BOUNDS = (0.0005, 0.9995)

# Newton's method converges quadratically, so the error remaining after a step this small is about its square.
STEP_TOLERANCE = 1e-6
MAX_STEP_SIZE = 4.0
MAX_NEWTON_STEPS = 100


@dataclass
class _BracketedNewtonSearch:
    """Newton search for one arm's fluctuation parameter, safeguarded by the bracket that earlier steps established."""

    epsilon: float = 0.0
    low: float = -math.inf
    high: float = math.inf
    done: bool = False

    def advance(self, step: float | None) -> None:
        if step is None or math.isinf(step):
            self.epsilon, self.done = step or 0.0, True
            return
        step = max(-MAX_STEP_SIZE, min(step, MAX_STEP_SIZE))
        self.low, self.high = (
            (self.epsilon, self.high) if step > 0 else (self.low, self.epsilon)
        )
        self.done = (
            abs(step) < STEP_TOLERANCE or self.high - self.low < STEP_TOLERANCE**2
        )
        in_bracket = self.low <= self.epsilon + step <= self.high and abs(
            step
        ) < 0.9 * (self.high - self.low)
        self.epsilon = self.epsilon + step if in_bracket else (self.low + self.high) / 2


def validate_propensity_bounds(bounds: tuple[float, float]) -> None:
    if not 0 < bounds[0] <= bounds[1] < 1:
        raise ValueError(
            f"propensity bounds must be in order and strictly between 0 and 1, not {bounds}"
        )


def estimate_targeted_effects(
    predictions_df: DataFrame,
    n_effects: int,
    bounds: tuple[float, float] = PROPENSITY_BOUNDS,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Estimate the average treatment effect `psi` and its influence-curve standard error `se` for each `effect`.

    `y` must lie in [0, 1], and `g` is clipped to `bounds`. Both estimates are null if an arm is empty, the outcome
    is constant or a prediction is null. The result also has each effect's unit count `n` and any extra `aggregates`.
    """
    validate_propensity_bounds(bounds)
    clip_bounds = {"g": bounds, "q1": OUTCOME_BOUNDS, "q0": OUTCOME_BOUNDS}
    df = materialize(
        predictions_df.withColumns(
            {name: clip(name, limits) for name, limits in clip_bounds.items()}
        )
    )
    searches = [_BracketedNewtonSearch() for _ in range(2 * n_effects)]
    for _ in range(MAX_NEWTON_STEPS):
        steps = dict(
            _compute_newton_steps(df, [search.epsilon for search in searches]).collect()
        )
        for arm, step in steps.items():
            if not searches[arm].done:
                searches[arm].advance(step)
        if all(searches[arm].done for arm in steps):
            return _compute_estimates(
                df, [search.epsilon for search in searches], aggregates
            )
    raise ArithmeticError(
        f"the targeting step did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _fluctuation_sql(q: str, shift: str) -> str:
    """Return the SQL expression for expit(logit(`q`) + `shift`), where `shift` may be infinite."""
    return f"{q} / ({q} + (1D - {q}) * exp(-{shift}))"


def _compute_newton_steps(df: DataFrame, epsilons: list[float]) -> DataFrame:
    """Return the Newton `step` for each `arm`, indexed as 2 * effect + a.

    The step is infinite if the arm's outcomes are all 0 or all 1. The score equation is solved in a nearly linear
    form, by matching the log odds of the weighted means of `y` and of the fitted values.
    """
    arms_df = df.selectExpr(
        "2 * effect + int(a) AS arm",
        "1D / if(a = 1, g, 1D - g) AS h",
        "if(a = 1, q1, q0) q",
        "*",
    )
    epsilon_df = arms_df.withColumn("epsilon", double_array(epsilons)[F.col("arm")])
    fitted_df = epsilon_df.selectExpr(
        "arm",
        "h",
        "y",
        "copies * h AS weight",
        f"{_fluctuation_sql('q', 'epsilon * h')} AS p",
    )
    pos_weight, neg_weight = (
        f"greatest(sum(weight * {prob}), 1e-100)" for prob in ("p", "(1D - p)")
    )
    logit_diff = f"ln(sum(weight * y) / sum(weight * (1D - y))) - ln({pos_weight} / {neg_weight})"
    slope = f"greatest(sum(weight * h * p * (1D - p)) * (1D / {pos_weight} + 1D / {neg_weight}), 1e-100)"
    step = f"CASE WHEN max(y) = 0 THEN double('-inf') WHEN min(y) = 1 THEN double('inf') ELSE ({logit_diff}) / {slope} END"
    return fitted_df.groupBy("arm").agg(
        F.expr(f"if(count(p) = count(*), {step}, NULL) AS step")
    )


def _compute_estimates(
    df: DataFrame, epsilons: list[float], aggregates: Sequence[Column]
) -> DataFrame:
    targeted_df = df.withColumn("epsilons", double_array(epsilons)).selectExpr(
        "*",
        f"{_fluctuation_sql('q1', 'epsilons[2 * effect + 1] / g')} AS t1",
        f"{_fluctuation_sql('q0', 'epsilons[2 * effect] / (1D - g)')} AS t0",
    )
    influence = F.expr("if(a = 1, (y - t1) / g, (t0 - y) / (1D - g)) + (t1 - t0)")
    is_estimable = "min(a) < max(a) AND min(y) < max(y) AND count(influence) = count(*)"
    variance = "sum(copies * influence * influence) / sum(copies) - pow(sum(copies * influence) / sum(copies), 2)"
    return (
        targeted_df.withColumn("influence", influence)
        .groupBy("effect")
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr(
                f"if({is_estimable}, sum(copies * (t1 - t0)) / sum(copies), NULL) AS psi"
            ),
            F.expr(
                f"if({is_estimable}, sqrt(greatest({variance}, 0) / (sum(copies) - 1)), NULL) AS se"
            ),
            *aggregates,
        )
    )
