"""In-memory NumPy reference implementations of the study's estimators, fitted per stratum without any library code."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

from tests.support import defined, run_sql

TREATMENTS = ["mv_elig", "rrt_elig", "vp_elig"]
MORTALITY_RANGES = [(0.0, 0.06), (0.06, 0.11), (0.11, 0.21), (0.21, 1.0), (0.0, 1.0)]
RACE_GROUPS = ["white", "non-white"]
FREE_DAYS_OUTCOMES = [
    "free_days_hosp_28",
    "free_days_mv_28",
    "free_days_rrt_28",
    "free_days_vp_28",
]
RACE_GROUPS_BY_OUTCOME = dict.fromkeys(
    ["mortality_in", *FREE_DAYS_OUTCOMES], RACE_GROUPS
)
RACE_GROUPS_BY_OUTCOME |= dict.fromkeys(
    ["odd_hour", "insulin_yes", "blood_yes", "comb_noso"], ["all"]
)


@functools.cache
def study_frame(source_dir: str) -> tuple[pd.DataFrame, list[str]]:
    """Return the analysis table with raw columns replaced by the model inputs, and the predictor names."""
    inputs = defined(source_dir, "model_inputs").to_pandas()
    predictors = [name for name in inputs if name != "stay_id"]
    analysis = defined(source_dir, "analysis_table").to_pandas()
    return analysis.drop(columns=predictors).merge(inputs, on="stay_id"), predictors


def load_reliable_cohort(source_dir: str) -> tuple[pd.DataFrame, list[str]]:
    """Return the stays from care units and years with reliable infusion reporting, and that cohort's predictors."""
    stays, predictors = study_frame(source_dir)
    units = run_sql(
        source_dir,
        "SELECT stay_id, first_careunit, year(icu_intime) AS admit_year FROM icustay_detail",
    )
    coverage = units.to_pandas().merge(
        defined(source_dir, "infusion_reporting_coverage").to_pandas()
    )
    cohort_predictors = [
        name for name in predictors if name not in ("insurance", "fluids_volume")
    ] + ["prob_mort"]
    return (
        stays[stays.stay_id.isin(coverage.stay_id[coverage.coverage >= 0.8])],
        cohort_predictors,
    )


def with_dialysis_eligibility(
    source_dir: str, stays: pd.DataFrame, days: int
) -> pd.DataFrame:
    exposure = (
        defined(source_dir, "stay_exposures")
        .to_pandas()
        .set_index("stay_id")
        .loc[stays.stay_id]
    )
    is_late = exposure.rrt_start >= exposure.icu_intime + np.timedelta64(
        24 * days + 1, "h"
    )
    return stays.assign(rrt_elig=((exposure.rrt == 1) & ~is_late).to_numpy(float))


def iter_strata(
    stays: pd.DataFrame, races: list[str]
) -> Iterator[tuple[dict, pd.DataFrame]]:
    for race in races:
        group = (
            stays
            if race == "all"
            else stays[stays.ethnicity_white == (race == "white")]
        )
        for start, end in MORTALITY_RANGES:
            key = {"race": race, "prob_mort_start": start, "prob_mort_end": end}
            yield key, group[(group.prob_mort >= start) & (group.prob_mort < end)]


def expit(score: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -score))


class StandardizedRidge:
    """Ridge regression with predictors standardised on the training rows."""

    def __init__(
        self,
        rows: pd.DataFrame,
        predictors: list[str],
        target: str,
        binary: bool = True,
    ):
        value_ranges = np.ptp(rows[list(predictors)].to_numpy(float), axis=0)
        self.names = [
            name
            for name, value_range in zip(predictors, value_ranges)
            if name != target and value_range > 0
        ]
        self.binary = binary
        y = rows[target].to_numpy(float)
        values = rows[self.names].to_numpy(float)
        self.centre = values.mean(0)
        self.scale = values.std(0)
        self.constant = y[0] if y.min() == y.max() else None
        x = self.design(rows)
        penalty = np.diag([0.0] + [1.0] * len(self.names))
        self.beta = np.zeros(x.shape[1])
        while self.constant is None:
            fitted = self(rows)
            weights = fitted * (1 - fitted) if binary else np.ones(len(y))
            self.hessian = (x.T * weights) @ x + penalty
            step = np.linalg.solve(
                self.hessian, x.T @ (y - fitted) - penalty @ self.beta
            )
            self.beta = self.beta + step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-11:
                break

    def design(self, rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(rows)),
                (rows[self.names].to_numpy(float) - self.centre) / self.scale,
            ]
        )

    def __call__(self, rows: pd.DataFrame) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(rows), self.constant)
        score = self.design(rows) @ self.beta
        return expit(score) if self.binary else score


class CrossFit:
    """Out-of-fold predictor that scores each row with a `StandardizedRidge` trained on the other folds."""

    def __init__(
        self,
        rows: pd.DataFrame,
        predictors: list[str],
        target: str,
        binary: bool = True,
    ):
        fold = rows.stay_id % 10
        self.fits = {
            fold_id: StandardizedRidge(
                rows[fold != fold_id], predictors, target, binary
            )
            for fold_id in set(fold)
        }

    def __call__(self, rows: pd.DataFrame) -> np.ndarray:
        fold = rows.stay_id.to_numpy() % 10
        return sum(
            np.where(fold == fold_id, model(rows), 0)
            for fold_id, model in self.fits.items()
        )


class BaseEnsemble:
    """Ensemble of ridge regression and the target mean, with weights chosen by ten-fold cross-validation."""

    def __init__(
        self,
        rows: pd.DataFrame,
        predictors: list[str],
        target: str,
        binary: bool = True,
    ):
        y = rows[target].to_numpy(float)
        fold = rows.stay_id.to_numpy() % 10
        self.glm = StandardizedRidge(rows, predictors, target, binary)
        self.mean = y.mean()
        self.risks = [None, None]
        self.w_glm = 0.0
        if len(set(fold)) == 1:
            return
        z = np.zeros((len(y), 2))
        for holdout in (fold == fold_id for fold_id in set(fold)):
            z[holdout, 0], z[holdout, 1] = (
                StandardizedRidge(rows[~holdout], predictors, target, binary)(
                    rows[holdout]
                ),
                y[~holdout].mean(),
            )
        self.risks = ((z - y[:, None]) ** 2).mean(0).tolist()
        if np.linalg.matrix_rank(z, rtol=1e-7) == 2:
            single_learner_weights = np.diag(np.maximum(z.T @ y, 0) / (z**2).sum(0))
            feasible = [
                weights
                for weights in [*single_learner_weights, np.linalg.lstsq(z, y)[0]]
                if weights.min() >= 0
            ]
            best_weights = min(
                feasible, key=lambda weights: ((z @ weights - y) ** 2).sum()
            )
            self.w_glm = (
                best_weights[0] / best_weights.sum() if best_weights.any() else 0.0
            )

    def __call__(self, rows: pd.DataFrame) -> np.ndarray:
        return self.w_glm * self.glm(rows) + (1 - self.w_glm) * self.mean


def compute_tmle(
    a: np.ndarray,
    y: np.ndarray,
    g: np.ndarray,
    q1: np.ndarray,
    q0: np.ndarray,
    bounds: tuple = (0.05, 0.95),
) -> tuple[float, float]:
    """Return the TMLE effect estimate and its standard error, solving for each fluctuation parameter by bisection."""

    def update_predictions(
        q: np.ndarray, h: np.ndarray, in_arm: np.ndarray
    ) -> np.ndarray:
        if set(y[in_arm]) in ({0}, {1}):
            return np.full(len(y), y[in_arm][0])
        clipped = q.clip(0.0005, 0.9995)
        offset = np.log(clipped / (1 - clipped))
        low = -100.0
        high = 100.0
        for _ in range(70):
            epsilon = (low + high) / 2
            fitted = expit(offset + epsilon * h)
            low, high = (
                (epsilon, high)
                if (h * (y - fitted))[in_arm].sum() > 0
                else (low, epsilon)
            )
        return fitted

    g = g.clip(*bounds)
    q1_star = update_predictions(q1, 1 / g, a == 1)
    q0_star = update_predictions(q0, 1 / (1 - g), a == 0)
    influence = (
        a * (y - q1_star) / g - (1 - a) * (y - q0_star) / (1 - g) + q1_star - q0_star
    )
    return float((q1_star - q0_star).mean()), float(
        influence.std(ddof=1) / math.sqrt(len(y))
    )


def effect_grid(
    stays: pd.DataFrame,
    predictors: list[str],
    outcomes: list[str],
    learner: type = StandardizedRidge,
) -> list[dict]:
    """Return one estimate per outcome, treatment and stratum; `models` holds the outcome and propensity models."""
    results = []
    for outcome in outcomes:
        for key, rows in iter_strata(
            stays.dropna(subset=outcome), RACE_GROUPS_BY_OUTCOME.get(outcome, ["all"])
        ):
            for treatment in TREATMENTS:
                counts = {"n": len(rows), "n_treated": int(rows[treatment].sum())}
                estimate = _estimate_effect(
                    rows, predictors, outcome, treatment, learner
                )
                results.append(
                    {"outcome": outcome, "treatment": treatment}
                    | key
                    | counts
                    | estimate
                )
    return results


def _estimate_effect(
    rows: pd.DataFrame,
    predictors: list[str],
    outcome: str,
    treatment: str,
    learner: type,
) -> dict:
    if rows[outcome].nunique() < 2 or rows[treatment].nunique() < 2:
        return dict.fromkeys(["psi", "se", "i_ci", "s_ci", "pvalue", "models"])
    outcome_range = float(rows[outcome].max() - rows[outcome].min())
    rows = rows.assign(y=(rows[outcome] - rows[outcome].min()) / outcome_range)
    q = learner(rows, predictors, "y", outcome not in FREE_DAYS_OUTCOMES)
    g = learner(rows, predictors, treatment)
    counterfactuals = (q(rows.assign(**{treatment: arm})) for arm in (1.0, 0.0))
    psi, se = (
        outcome_range * value
        for value in compute_tmle(
            rows[treatment].to_numpy(), rows.y.to_numpy(), g(rows), *counterfactuals
        )
    )
    pvalue = max(math.erfc(abs(psi / se) / math.sqrt(2)), 1e-12) if se else None
    return {
        "psi": psi,
        "se": se,
        "i_ci": psi - 1.96 * se,
        "s_ci": psi + 1.96 * se,
        "pvalue": pvalue,
        "models": (q, g),
    }


@functools.cache
def regression_grid(source_dir: str) -> list[dict]:
    return effect_grid(*study_frame(source_dir), list(RACE_GROUPS_BY_OUTCOME))
