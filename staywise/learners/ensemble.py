"""Super Learner ensembles (van der Laan, Polley and Hubbard, 2007), fitted for many samples and targets at once."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.learners import forest, hinge, regression
from staywise.learners.design import NO_HOLDOUT_FOLD, Block, Design, FitSpec, Target
from staywise.learners.lasso import Lasso
from staywise.learners.sums import unpack_symmetric
from staywise.session import run_concurrently

# Maps each learner to its prediction function, which takes a feature matrix and the fitted parameters.
PREDICT_FUNCTIONS = {
    "glm": regression.predict,
    "mean": lambda x, mean: mean,
    "lasso": regression.predict,
    "forest": forest.predict,
    "hinge": hinge.predict,
}
LEARNERS = tuple(PREDICT_FUNCTIONS)
# Predictions are treated as collinear when the determinant of their normalised Gram matrix is below this value.
COLLINEARITY_TOLERANCE = 1e-12


class Hyperparameters(NamedTuple):
    """Random forest tree depth and an optional limit on spline terms. Neither scales with the size of the data."""

    tree_depth: int = 6
    max_hinge_terms: int | None = None


class EnsembleWeights(NamedTuple):
    """Learner `weights`, with the cross-validated MSE of each learner (`risks`) and of the ensemble (`risk`).

    `risks` and `risk` are None when there is only one learner or one fold.
    """

    weights: list[float]
    risks: list[float] | None = None
    risk: float | None = None


class Effect(NamedTuple):
    """The effect of a binary predictor (`treatment`) on a target (`outcome`) in the sample with the given ID."""

    sample: int
    treatment: str
    outcome: str


@dataclass(frozen=True)
class Ensembles:
    """Ensemble weights and each learner's `parameters` per holdout fold, keyed by sample ID and target name."""

    design: Design
    learners: tuple[str, ...]
    parameters: dict[tuple[int, str], dict[str, dict[int, dict | None]]]
    blends: dict[tuple[int, str], EnsembleWeights]

    def predictions(self, held_out: bool = False) -> DataFrame:
        """Return `sample`, `target`, `id`, `fold`, the `observed` value, and one prediction column per learner.

        Models are trained on all rows or, if `held_out`, on the other folds. Predictions are null if those are empty.
        """
        parameters = self.parameters
        samples = self.design.samples
        columns = self.design.columns

        def score_partition(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            for sample, fold, ids, x in blocks:
                key_columns = {
                    "sample": np.int32(sample).repeat(len(x)),
                    "id": ids,
                    "fold": np.int32(fold).repeat(len(x)),
                }
                keys = pa.record_batch(key_columns)
                for target, _ in samples[sample].targets:
                    members = parameters[sample, target].items()
                    preds = {
                        name: _predict(name, params_by_fold, x, fold, held_out)
                        for name, params_by_fold in members
                    }
                    yield _append_columns(
                        keys,
                        target=pa.repeat(target, len(x)),
                        observed=x[:, columns.index(target)],
                        **preds,
                    )

        value_schema = ", ".join(
            f"{name} double" for name in ("observed", *self.learners)
        )
        return self.design.map_blocks(
            score_partition,
            f"sample int, id long, fold int, target string, {value_schema}",
            per_row=True,
        )

    def potential_outcomes(
        self, effects: Sequence[Effect], held_out: bool = False
    ) -> DataFrame:
        """Return the treatment `a`, outcome `y` and ensemble predictions for each row `id` and `effect` index.

        `q1` and `q0` are the predicted outcomes with the treatment set to 1 and 0 and all other predictors as
        observed. `g` is the propensity score, which is null unless the treatment is also a target.
        """
        parameters = self.parameters
        blends = self.blends
        columns = self.design.columns

        def score_partition(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
            for sample, fold, ids, x in blocks:
                yield from score_block(sample, pa.record_batch({"id": ids}), x, fold)

        def score_block(
            sample: int, ids: pa.RecordBatch, x: np.ndarray, fold: int
        ) -> Iterator[pa.RecordBatch]:
            @functools.cache
            def predict_ensemble(
                target: str, flip_column: str | None = None
            ) -> np.ndarray:
                if (sample, target) not in blends:
                    return np.full(len(x), np.nan)
                features = (
                    x
                    if flip_column is None
                    else _flip_treatment(x, columns.index(flip_column))
                )
                members = zip(
                    blends[sample, target].weights, parameters[sample, target].items()
                )
                return sum(
                    weight * _predict(*member, features, fold, held_out)
                    for weight, member in members
                    if weight
                )

            for effect_id, (effect_sample, treatment, outcome) in enumerate(effects):
                if effect_sample == sample:
                    a, y = x[:, columns.index(treatment)], x[:, columns.index(outcome)]
                    q1, q0 = (
                        np.where(
                            a == arm,
                            predict_ensemble(outcome),
                            predict_ensemble(outcome, treatment),
                        )
                        for arm in (1, 0)
                    )
                    yield _append_columns(
                        ids,
                        effect=np.full(len(x), effect_id),
                        a=a,
                        y=y,
                        g=predict_ensemble(treatment),
                        q1=q1,
                        q0=q0,
                    )

        schema = (
            "id long, effect long, a double, y double, g double, q1 double, q0 double"
        )
        return self.design.map_blocks(score_partition, schema, per_row=True)


def fit_ensembles(
    design: Design,
    learners: Sequence[str],
    held_out: bool = False,
    tuning: Hyperparameters = Hyperparameters(),
) -> Ensembles:
    """Fit `learners` to every target of every sample, and weight them by their out-of-fold predictions.

    A single learner needs no cross-validation; set `held_out` to fit its per-fold models anyway.
    """
    validate_learners(learners)
    needs_fold_fits = held_out or len(learners) > 1 or "forest" in learners
    fits = design.fits(
        range(NO_HOLDOUT_FOLD + 1) if needs_fold_fits else [NO_HOLDOUT_FOLD]
    )
    params_by_learner = _fit_learners(design, fits, learners, tuning)
    parameters = {
        (fit.sample, fit.target.name): {name: {} for name in learners}
        for fit in design.fits()
    }
    for name in learners:
        for fit, fit_params in zip(fits, params_by_learner[name]):
            parameters[fit.sample, fit.target.name][name][fit.left_out] = fit_params
    fallback = [
        float(name == ("mean" if "mean" in learners else learners[0]))
        for name in learners
    ]
    unweighted = Ensembles(
        design,
        tuple(learners),
        parameters,
        dict.fromkeys(parameters, EnsembleWeights(fallback)),
    )
    if len(learners) == 1:
        return unweighted
    gram_rows = compute_mean_cross_products(
        unweighted.predictions(held_out=True), [*learners, "observed"]
    ).collect()
    blends = {
        (sample, target): _fit_ensemble_weights(products, fallback)
        for sample, target, products in gram_rows
        if None not in products
    }
    return replace(unweighted, blends=unweighted.blends | blends)


def validate_learners(learners: Sequence[str]) -> None:
    if not learners or len(set(learners) & set(LEARNERS)) < len(learners):
        raise ValueError(
            f"learners must be some of {LEARNERS}, each once, not {list(learners)}"
        )


def compute_mean_cross_products(
    predictions_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the mean pairwise `products` of `columns` per `sample` and `target`, as a packed upper triangle."""
    avg_exprs = ", ".join(
        f"avg({left} * {right})"
        for left, right in itertools.combinations_with_replacement(columns, 2)
    )
    return predictions_df.groupBy("sample", "target").agg(
        F.expr(f"array({avg_exprs}) AS products")
    )


def non_negative_least_squares(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Return the best non-negative OLS solution over all column subsets. Exact, but only practical for few columns."""
    best = np.zeros(len(gram))
    for size in range(1, len(gram) + 1):
        for subset in map(list, itertools.combinations(range(len(gram)), size)):
            if _is_linearly_independent(gram, subset):
                candidate = np.zeros(len(gram))
                candidate[subset] = np.linalg.solve(
                    gram[np.ix_(subset, subset)], xty[subset]
                )
                if candidate.min() >= 0 and candidate @ xty > best @ xty:
                    best = candidate
    return best


def _predict(
    learner: str, params_by_fold: dict, x: np.ndarray, fold: int, held_out: bool
) -> np.ndarray:
    """Return one learner's predictions, or NaN if it had no training rows.

    The forest always predicts out-of-fold. Trees overfit their training rows, so in-sample predictions would shrink
    the residuals and understate the standard errors of the effects.
    """
    parameters = params_by_fold[
        fold if held_out or learner == "forest" else NO_HOLDOUT_FOLD
    ]
    return np.full(
        len(x), PREDICT_FUNCTIONS[learner](x, **parameters) if parameters else np.nan
    )


def _flip_treatment(x: np.ndarray, treatment_idx: int) -> np.ndarray:
    flipped = x.copy(order="F")
    flipped[:, treatment_idx] = 1 - x[:, treatment_idx]
    return flipped


def _append_columns(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return `batch` with `columns` appended, converting their NaN values to null."""
    arrays = [pa.array(values, from_pandas=True) for values in columns.values()]
    return pa.record_batch([*batch.columns, *arrays], [*batch.column_names, *columns])


def _fit_learners(
    design: Design,
    fits: Sequence[FitSpec],
    learners: Sequence[str],
    tuning: Hyperparameters,
) -> dict[str, list]:
    """Fit the learners concurrently and return their parameters in the order of `fits`. Regressions share scans."""
    regression_classes = {"glm": regression.Ridge, "lasso": Lasso}
    regressions = {
        name: cls(design, fits)
        for name, cls in regression_classes.items()
        if name in learners
    }
    jobs = {
        "regressions": lambda: regression.minimise(design, list(regressions.values())),
        "forest": lambda: forest.fit_forests(design, fits, tuning.tree_depth),
        "hinge": lambda: hinge.fit_splines(design, fits, tuning.max_hinge_terms),
        "mean": lambda: [_mean(design, *fit) for fit in fits],
    }
    selected_jobs = [name for name in jobs if name in ("regressions", *learners)]
    results = dict(
        zip(
            selected_jobs,
            run_concurrently(design.spark, lambda name: jobs[name](), selected_jobs),
        )
    )
    return {
        name: regressions[name].parameters() if name in regressions else results[name]
        for name in learners
    }


def _mean(
    design: Design, sample: int, target: Target, holdout_fold: int
) -> dict | None:
    return (
        {"mean": design.mean[sample, holdout_fold, design.place(target)]}
        if design.count[sample, holdout_fold]
        else None
    )


def _fit_ensemble_weights(
    upper_triangle: list[float], fallback: list[float]
) -> EnsembleWeights:
    """Fit non-negative least squares weights, normalised to sum to 1. Use `fallback` if they are undetermined."""
    gram = unpack_symmetric(np.array(upper_triangle))
    coefficients = non_negative_least_squares(gram[:-1, :-1], gram[-1, :-1])
    has_independent_pair = any(
        _is_linearly_independent(gram, pair)
        for pair in itertools.combinations(range(len(coefficients)), 2)
    )
    weights = (
        (coefficients / coefficients.sum()).tolist()
        if has_independent_pair and coefficients.any()
        else fallback
    )

    def compute_risk(learner_weights: Sequence[float]) -> float:
        contrast = np.append(learner_weights, -1)
        return max(float(contrast @ gram @ contrast), 0.0)

    return EnsembleWeights(
        weights, list(map(compute_risk, np.eye(len(weights)))), compute_risk(weights)
    )


def _is_linearly_independent(gram: np.ndarray, subset: Sequence[int]) -> bool:
    submatrix = gram[np.ix_(subset, subset)]
    return (
        np.linalg.det(submatrix) > COLLINEARITY_TOLERANCE * submatrix.diagonal().prod()
    )
