"""Penalised linear and logistic regression by Newton's method, with one aggregation per step for all fits."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.learners.design import NO_HOLDOUT_FOLD, Block, Design, FitSpec
from staywise.learners.sums import array_sum, unpack_symmetric, to_list_array, to_matrix

MAX_NEWTON_STEPS = 100
# Number of pairwise predictor products a task holds in memory at a time.
CHUNK_CELLS = 1 << 19
# Rows summed per chunk. Small enough that a product of this many probabilities >= 0.5 cannot underflow.
CHUNK_ROWS = 1_000
# In samples of at least this size, a target's fits share a row's Hessian weight if their weights are within this ratio.
SHARED_HESSIAN_MIN_ROWS = 20_000
SHARED_HESSIAN_MAX_RATIO = 1.25


def compute_loss_derivatives(
    design: Design, fits: Sequence[FitSpec], beta: np.ndarray, exact: bool = True
) -> DataFrame:
    """Return the summed `loss`, `gradient` and `hessian` (upper triangle) per `fit`, an index into `fits`.

    `beta` holds each fit's intercept and its slopes on the predictors, standardised over its own training set. Tasks
    only centre the rows on a per-sample offset, so that all fits share one set of pairwise predictor products,
    and standardise the sums afterwards.

    If `exact` is False, logistic Hessians of large samples are accurate only to a factor of `SHARED_HESSIAN_MAX_RATIO`
    in every direction. This affects the Newton step but not the optimum: losses and gradients are always exact.
    """
    fit_metadata = [
        (fit.sample, fit.left_out, design.place(fit.target), fit.target.binary)
        for fit in fits
    ]
    samples, holdout_folds, target_indices, binary = np.array(fit_metadata).T
    width = design.width
    offsets = _compute_centering_offsets(design)
    shifts = offsets[samples] - design.mean[samples, holdout_folds, :width]
    scales = np.where(design.spread > 0, design.spread, np.inf)[
        samples, holdout_folds, :width
    ]
    ratios = np.where(
        exact | (design.count[:, NO_HOLDOUT_FOLD] < SHARED_HESSIAN_MIN_ROWS),
        1.0,
        SHARED_HESSIAN_MAX_RATIO,
    )

    def compute_partials(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
        transforms = _standardising_matrices(shifts, scales)
        upper_indices = np.triu_indices(1 + width)
        coefficients = np.einsum("fi,fij->fj", beta, transforms)
        seen_samples = set()
        loss = np.zeros(len(beta))
        gradient = np.zeros(beta.shape)
        hessian = np.zeros((len(beta), len(upper_indices[0])))
        for sample, fold, _, x in blocks:
            seen_samples.add(sample)
            is_training = (samples == sample) & (holdout_folds != fold)
            chunks = [
                x[start : start + CHUNK_ROWS].T
                for start in range(0, len(x), CHUNK_ROWS)
            ]
            centred = [
                np.insert(chunk[:width] - offsets[sample, :, None], 0, 1, axis=0)
                for chunk in chunks
            ]
            for target_idx, is_binary in set(
                zip(target_indices[is_training], binary[is_training])
            ):
                fit_indices = np.flatnonzero(
                    is_training & (target_indices == target_idx) & (binary == is_binary)
                )
                loss_fn = (
                    functools.partial(_logistic_loss_derivatives, ratio=ratios[sample])
                    if is_binary
                    else _linear_loss_derivatives
                )
                partials = [
                    loss_fn(z, chunk[target_idx], coefficients[fit_indices])
                    for z, chunk in zip(centred, chunks)
                ]
                for total, terms in zip((loss, gradient, hessian), zip(*partials)):
                    total[fit_indices] += sum(terms)
        for sample in seen_samples:
            fit_transforms = transforms[
                fit_indices := np.flatnonzero(samples == sample)
            ]
            triangles = (
                fit_transforms
                @ unpack_symmetric(hessian[fit_indices])
                @ fit_transforms.mT
            )[:, *upper_indices]
            gradients = np.einsum("fij,fj->fi", fit_transforms, gradient[fit_indices])
            array_cols = {
                "gradient": to_list_array(gradients),
                "hessian": to_list_array(triangles),
            }
            yield pa.record_batch(
                {"fit": fit_indices, "loss": loss[fit_indices]} | array_cols
            )

    subset = design.only((fit.sample, fit.target.name) for fit in fits)
    partials_df = subset.map_blocks(
        compute_partials,
        "fit long, loss double, gradient array<double>, hessian array<double>",
    )
    return partials_df.groupBy("fit").agg(
        F.sum("loss").alias("loss"), array_sum("gradient"), array_sum("hessian")
    )


def _compute_centering_offsets(design: Design) -> np.ndarray:
    """Return, per sample and predictor, the mean of the training set with the smallest standard deviation.

    Training sets share most of their rows, so this is within a few standard deviations of every other training mean,
    even if one fold contains outliers. That limits floating-point cancellation when the centred sums are standardised.
    """
    min_std_folds = np.where(
        design.count[:, :, None] > 0, design.spread, np.inf
    ).argmin(axis=1, keepdims=True)
    return np.take_along_axis(design.mean, min_std_folds, axis=1)[:, 0, : design.width]


def _standardising_matrices(shifts: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return, per fit, the matrix that maps the column vector [1, x] to [1, (x + shift) / scale]."""
    matrices = np.tile(np.eye(1 + shifts.shape[1]), (len(shifts), 1, 1))
    matrices[:, 1:, 0] = shifts
    matrices[:, 1:] /= scales[:, :, None]
    return matrices


def _linear_loss_derivatives(
    z: np.ndarray, y: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return half the sum of squared errors and the gradient for each of a target's fits, and their shared Hessian.

    `z` has one row per predictor, and `coefficients` has one row per fit.
    """
    residuals = coefficients @ z - y
    return (residuals**2).sum(axis=1) / 2, residuals @ z.T, _sum_pair_products(z)


def _logistic_loss_derivatives(
    z: np.ndarray, y: np.ndarray, coefficients: np.ndarray, ratio: float
) -> tuple[np.ndarray, ...]:
    """Return the log losses, gradients and Hessians of a binary target's fits.

    If a row's Hessian weights across all fits are within `ratio`, its contribution is computed once, using the
    midpoint of those weights.
    """
    signed_z = z * (1 - 2 * y)
    neg_margin = coefficients @ signed_z
    odds = np.exp(-np.abs(neg_margin))
    p_max = 1 / (1 + odds)
    p_min = odds * p_max
    loss = np.maximum(neg_margin, 0).sum(axis=1) - np.log(p_max.prod(axis=1))
    gradient = np.where(neg_margin > 0, p_max, p_min) @ signed_z.T
    weights = p_max * p_min
    # An intercept-only fit has the same weight in every row. The lasso selects its penalty from this exact Hessian.
    if not coefficients[:, 1:].any():
        return loss, gradient, weights[:, :1] * _sum_pair_products(z)

    min_weight = weights.min(axis=0)
    max_weight = weights.max(axis=0)
    is_shared = max_weight <= ratio * min_weight
    hessian = _sum_pair_products(z * np.sqrt(is_shared * (min_weight + max_weight) / 2))
    unshared_rows = np.flatnonzero(~is_shared)
    chunk_size = max(2 * CHUNK_CELLS // len(z) ** 2, 1)
    for rows in (
        unshared_rows[start : start + chunk_size]
        for start in range(0, len(unshared_rows), chunk_size)
    ):
        hessian = (
            hessian
            + weights.take(rows, axis=1) @ _pair_products(z.take(rows, axis=1)).T
        )
    return loss, gradient, hessian


def _sum_pair_products(z: np.ndarray) -> np.ndarray:
    """Return the row sums of `_pair_products`, i.e. the upper triangle of the Gram matrix."""
    return (z @ z.T)[np.tri(len(z), dtype=bool).T]


def _pair_products(z: np.ndarray) -> np.ndarray:
    """Return the pairwise products of the rows of `z` in upper-triangle order, without intermediate copies."""
    products = np.empty((len(z) * (len(z) + 1) // 2, z.shape[1]))
    for i, out_view in enumerate(np.split(products, np.arange(len(z), 1, -1).cumsum())):
        np.multiply(z[i], z[i:], out=out_view)
    return products


class Regression:
    """Optimiser state for a batch of regression fits. Subclasses define the penalty.

    A predictor that a fit cannot use keeps slope 0, and a constant target is predicted as that constant. `open`
    holds the indices of the active fits, i.e. those that have not converged yet.
    """

    # A fit has converged when the weighted mean squared change in its linear predictor falls below this.
    tolerance: float

    def __init__(self, design: Design, fits: Sequence[FitSpec]):
        self.design = design
        self.fits = fits
        self.targets = tuple(
            np.array(
                [(fit.sample, fit.left_out, design.place(fit.target)) for fit in fits]
            ).T
        )
        self.n = design.count[self.targets[:2]]
        self.binary = np.array([fit.target.binary for fit in fits])
        self.free = np.insert(list(map(design.usable, fits)), 0, True, axis=1)
        self.open = np.flatnonzero(
            (design.spread[self.targets] > 0) & self.free[:, 1:].any(axis=1)
        )

        mean = design.mean[self.targets]
        self.beta = np.zeros(self.free.shape)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.beta[:, 0] = np.where(self.binary, np.log(mean / (1 - mean)), mean)
        self.accepted = self.beta.copy()
        self.objective = np.full(len(fits), np.inf)

    def penalty(self, fit_indices: np.ndarray) -> np.ndarray:
        """Return the penalty of the given fits at their current coefficients."""
        raise NotImplementedError

    def step(
        self, fit_indices: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Return the coefficient update that minimises the penalty plus the quadratic approximation of the loss."""
        raise NotImplementedError

    def advance(
        self, loss: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Take a Newton step for fits whose objective decreased, and backtrack by halving the step for the others."""
        new_objective = loss + self.penalty(self.open)
        is_improved = new_objective <= self.objective[self.open] * (1 + 1e-10)
        improved = self.open[is_improved]
        overshot = self.open[~is_improved]
        self.beta[overshot] = (self.beta[overshot] + self.accepted[overshot]) / 2
        self.accepted[improved], self.objective[improved] = (
            self.beta[improved],
            new_objective[is_improved],
        )
        step = self.step(improved, gradient[is_improved], hessian[is_improved])
        self.beta[improved] += step

        squared_norm = np.einsum("fi,fij,fj->f", step, hessian[is_improved], step) + (
            step[:, 1:] ** 2
        ).sum(axis=1)
        # Squared error is exactly quadratic, so a linear fit converges in a single step.
        is_active = self.binary[improved] & (
            squared_norm > self.tolerance * self.n[improved]
        )
        self.open = np.union1d(overshot, improved[is_active])

    def unpack(
        self, derivatives: pa.Table, fit_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Convert the given fits' `compute_loss_derivatives` output to arrays, with zeros for unusable predictors."""
        is_usable = self.free[fit_indices]
        hessian = unpack_symmetric(to_matrix(derivatives["hessian"])) * (
            is_usable[:, :, None] & is_usable[:, None, :]
        )
        return (
            derivatives["loss"].to_numpy(),
            to_matrix(derivatives["gradient"]) * is_usable,
            hessian,
        )

    def per_unit(self, values: np.ndarray) -> np.ndarray:
        """Rescale standardised slopes, or their standard errors, to the predictors' original units."""
        std = self.design.spread[self.targets[:2]][:, : self.design.width]
        return values[:, 1:] / np.where(self.free[:, 1:], std, np.inf)

    def parameters(self) -> list[dict | None]:
        """Return each fit's keyword arguments for `predict`, or None if it had no training rows."""
        centres = self.design.mean[self.targets[:2]][:, : self.design.width]
        models = zip(
            self.n, self.beta[:, 0], self.per_unit(self.beta), centres, self.binary
        )
        return [
            (
                dict(zip(["intercept", "slopes", "centres", "binary"], params))
                if n
                else None
            )
            for n, *params in models
        ]


def predict(
    x: np.ndarray,
    intercept: float,
    slopes: np.ndarray,
    centres: np.ndarray,
    binary: bool,
) -> np.ndarray:
    score = intercept + (x[:, : len(slopes)] - centres) @ slopes
    return _expit(score) if binary else score


def _expit(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score.clip(min=-700)))


def minimise(design: Design, regressions: Sequence[Regression]) -> None:
    """Take Newton steps until every fit has converged. Later scans skip converged fits and samples."""
    for _ in range(MAX_NEWTON_STEPS):
        if not (
            pending := [
                regression for regression in regressions if len(regression.open)
            ]
        ):
            return
        fits = [regression.fits[i] for regression in pending for i in regression.open]
        beta = np.vstack([regression.beta[regression.open] for regression in pending])
        derivatives = (
            compute_loss_derivatives(design, fits, beta, exact=False)
            .toArrow()
            .sort_by("fit")
        )
        for regression in pending:
            batch = derivatives[: len(regression.open)]
            derivatives = derivatives[len(regression.open) :]
            regression.advance(*regression.unpack(batch, regression.open))
    raise ArithmeticError(
        f"{len(fits)} regressions did not converge in {MAX_NEWTON_STEPS} steps"
    )


class Ridge(Regression):
    """The default, L2-regularised regression: minimises the summed loss plus half the sum of squared slopes.

    The penalty is negligible relative to the loss of a large sample, but keeps the optimum unique and finite when
    predictors are collinear or a small stratum is separable.
    """

    tolerance = 1e-12

    def penalty(self, fit_indices: np.ndarray) -> np.ndarray:
        return (self.beta[fit_indices, 1:] ** 2).sum(axis=1) / 2

    def step(
        self, fit_indices: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        penalised_gradient = gradient + self.beta[fit_indices] @ self._ridge()
        return -np.linalg.solve(
            hessian + self._ridge(), penalised_gradient[:, :, None]
        )[:, :, 0]

    def slopes_with_errors(self) -> list[dict[str, tuple[float, float]]]:
        """Return the slope and its standard error, in original units, for each converged fit and usable predictor.

        Standard errors come from the inverse Hessian of the objective. A constant target has no slopes.
        """
        std_errors = np.zeros(self.beta.shape)
        if len(indices := np.flatnonzero(self.design.spread[self.targets] > 0)):
            derivatives = compute_loss_derivatives(
                self.design, [self.fits[i] for i in indices], self.beta[indices]
            ).toArrow()
            hessian = self.unpack(derivatives.sort_by("fit"), indices)[2]
            std_errors[indices] = np.sqrt(
                np.einsum("fii->fi", np.linalg.inv(hessian + self._ridge()))
            )
        return [
            {
                name: (slope, std_error)
                for name, slope, std_error in zip(self.design.columns, *estimates)
                if std_error
            }
            for estimates in zip(self.per_unit(self.beta), self.per_unit(std_errors))
        ]

    def _ridge(self) -> np.ndarray:
        return np.diag([0.0] + [1.0] * self.design.width)
