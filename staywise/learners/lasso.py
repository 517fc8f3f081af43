"""Lasso regression: an L1 penalty shrinks the coefficients of weak predictors to exactly zero."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from staywise.learners.design import NO_HOLDOUT_FOLD, Block, Design, FitSpec
from staywise.learners.regression import Regression, minimise, predict

# Candidate penalties, in standard errors of the gradient of a pure-noise predictor.
PENALTY_GRID = np.geomspace(6.0, 0.1, 12)

# These affect the ADMM solver's convergence rate, not its solution.
ADMM_RHO = 0.25
OVER_RELAXATION = 1.7
# ADMM has converged when no coefficient changes by more than this fraction of the soft threshold.
ADMM_TOLERANCE = 1e-4
MAX_SHRINKAGE_STEPS = 100_000
# Minimum decrease in the penalised mean loss required to take a step.
MIN_IMPROVEMENT = 1e-9
# Adjacent penalties have similar losses, so cross-validation fits use tighter tolerances.
CV_TOLERANCE = 1e-9
CV_MIN_IMPROVEMENT = 1e-12
# Lower bound on the predicted probability of a held-out outcome, to keep the log loss finite.
MIN_PROBABILITY = 1e-15


class Lasso(Regression):
    """L1-regularised regression: minimises the mean loss plus a penalty times the sum of absolute slopes.

    `penalties` has one row of candidates per fit. The first step selects one by generalised cross-validation, which
    needs only the fit's own training rows. Alternatively, `fixed_penalties` sets each fit's penalty. It then applies
    to slopes scaled by the full sample's standard deviations, so it is comparable across holdout folds.
    """

    tolerance = 1e-6
    least_gain = MIN_IMPROVEMENT

    def __init__(
        self,
        design: Design,
        fits: Sequence[FitSpec],
        fixed_penalties: Sequence[float] | None = None,
    ):
        super().__init__(design, fits)
        self.penalties = np.outer(
            design.spread[self.targets] / np.sqrt(np.maximum(self.n, 1)), PENALTY_GRID
        )
        self.units = np.ones((len(fits), design.width))
        if fixed_penalties is not None:
            self.penalties = np.array(fixed_penalties)[:, None]
            self.tolerance = CV_TOLERANCE
            self.least_gain = CV_MIN_IMPROVEMENT
            full_sample_std = design.spread[
                self.targets[0], NO_HOLDOUT_FOLD, : design.width
            ]
            self.units = full_sample_std * self.per_unit(np.ones(self.beta.shape))

    def penalty(self, fit_indices: np.ndarray) -> np.ndarray:
        return (
            self._thresholds(fit_indices)[:, :, 0] * np.abs(self.beta[fit_indices])
        ).sum(1)

    def step(
        self, fit_indices: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Return each fit's proximal Newton step, or zero if the improvement is negligible.

        With more predictors than rows the optimum is not unique, so a step may only move between equivalent solutions.
        """
        beta = self.beta[fit_indices, :, None]
        thresholds = self._thresholds(fit_indices)
        step = solve_admm_steps(self.beta[fit_indices], gradient, hessian, thresholds)
        change = step * (gradient[:, :, None] + hessian @ step / 2) + thresholds * (
            np.abs(beta + step) - np.abs(beta)
        )
        return step[:, :, 0] * (
            -change.sum(1) > self.least_gain * self.n[fit_indices, None]
        )

    def advance(
        self, loss: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        if self.penalties.shape[1] > 1:
            best_indices = np.zeros(len(self.fits), int)
            best_indices[self.open] = self._best_candidates(loss, gradient, hessian)
            self.penalties = np.take_along_axis(
                self.penalties, best_indices[:, None], axis=1
            )
        super().advance(loss, gradient, hessian)

    def _thresholds(self, fit_indices: np.ndarray) -> np.ndarray:
        penalty_factors = np.insert(self.units[fit_indices], 0, 0, axis=1)
        return (
            penalty_factors[:, :, None]
            * (self.n[fit_indices, None] * self.penalties[fit_indices])[:, None, :]
        )

    def _best_candidates(
        self, loss: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Return the index of the penalty with the lowest generalised cross-validation score for each active fit.

        Around the intercept-only model, both losses reduce to least squares with a known total sum of squares.
        """
        steps = solve_admm_steps(
            self.beta[self.open], gradient, hessian, self._thresholds(self.open)
        )
        n = self.n[self.open, None]
        null_loss = np.where(self.binary[self.open, None], n / 2, loss[:, None])
        residual_loss = null_loss + (
            steps * (gradient[:, :, None] + hessian @ steps / 2)
        ).sum(1)
        n_params = 1 + np.count_nonzero(steps[:, 1:], axis=1)
        return np.argmin(
            np.abs(residual_loss) / np.maximum(1 - n_params / n, 1e-9) ** 2, axis=1
        )


def compute_cv_losses(design: Design, penalties: Sequence[float]) -> list[float]:
    """Return each penalty's cross-validated log loss, averaged over folds, for the design's single binary target.

    All folds and penalties are fitted in shared scans. At least two folds must be non-empty.
    """
    (full_fit,) = design.fits()
    folds = np.flatnonzero(design.filled_folds(full_fit.sample)).tolist()
    lasso = Lasso(
        design,
        [fit for fit in design.fits(folds) for _ in penalties],
        np.tile(penalties, len(folds)),
    )
    minimise(design, [lasso])
    models = dict(zip(folds, np.reshape(lasso.parameters(), (len(folds), -1)).tolist()))

    def score_blocks(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
        for _, fold, _, x in blocks:
            predicted = np.array([predict(x, **model) for model in models[fold]])
            probs = np.where(x[:, target_idx] == 1, predicted, 1 - predicted).clip(
                MIN_PROBABILITY, 1 - MIN_PROBABILITY
            )
            fold_cols = {
                "fold": np.full(len(probs), fold),
                "n": np.full(len(probs), len(x)),
            }
            yield pa.record_batch(
                fold_cols
                | {"penalty": np.arange(len(probs)), "loss": -np.log(probs).sum(axis=1)}
            )

    target_idx = design.place(full_fit.target)
    partials_df = design.map_blocks(
        score_blocks, "fold long, n long, penalty long, loss double"
    )
    fold_losses = (
        partials_df.groupBy("penalty", "fold")
        .agg((F.sum("loss") / F.sum("n")).alias("loss"))
        .collect()
    )
    return (
        np.reshape([row.loss for row in sorted(fold_losses)], (len(penalties), -1))
        .mean(axis=1)
        .tolist()
    )


def solve_admm_steps(
    beta: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Solve L1-penalised quadratics by alternating a ridge solution with soft thresholding (ADMM; Boyd et al., 2011).

    The result has the same shape as `thresholds`: one step per fit, coefficient and candidate penalty. Convergence
    is checked per fit, so no fit's result depends on another fit's data.
    """
    diagonal = np.einsum("fii->fi", hessian)
    rho = ADMM_RHO * np.where(diagonal > 0, diagonal, 1)[:, :, None]
    inverse = np.linalg.inv(hessian + rho * np.eye(beta.shape[1]))
    initial_beta = beta[:, :, None]
    shrinkage = thresholds / rho
    ridge_beta = inverse @ (hessian @ initial_beta - gradient[:, :, None])
    coupling = inverse * rho.transpose(0, 2, 1)
    sparse_beta = initial_beta
    dual = (-gradient[:, :, None] / rho).clip(-shrinkage, shrinkage)
    tol = (
        ADMM_TOLERANCE * (np.sqrt(rho) * shrinkage).max(1, keepdims=True) / np.sqrt(rho)
    )
    solutions = np.empty(thresholds.shape)
    active = np.arange(len(beta))
    for _ in range(MAX_SHRINKAGE_STEPS):
        residual = ridge_beta + coupling @ (sparse_beta - dual) - sparse_beta
        relaxed = sparse_beta + dual + OVER_RELAXATION * residual
        dual = np.minimum(np.maximum(relaxed, -shrinkage), shrinkage)
        sparse_beta = relaxed - dual
        if (converged := (np.abs(residual) <= tol).all(axis=(1, 2))).any():
            solutions[active[converged]] = sparse_beta[converged]
            state = active, ridge_beta, coupling, sparse_beta, dual, shrinkage, tol
            active, ridge_beta, coupling, sparse_beta, dual, shrinkage, tol = (
                array[~converged] for array in state
            )
        if not len(active):
            return solutions - initial_beta
    raise ArithmeticError(
        f"a lasso step did not converge in {MAX_SHRINKAGE_STEPS} iterations"
    )
