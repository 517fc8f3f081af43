"""Additive piecewise-linear adaptive splines (based on MARS; Friedman, 1991), fitted from a single aggregation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from staywise.learners.design import NUM_FOLDS, QUANTILE_LEVELS, Block, Design, FitSpec
from staywise.learners.sums import (
    GRAM_SCHEMA,
    compute_partial_grams,
    merge_partial_grams,
)

# Quantile levels of the candidate knots for each predictor.
KNOT_QUANTILES = np.array([1, 2, 4, 6, 7]) / 8
# Each term is max(direction * (x - knot), lower bound). The first term type is linear; the others are hinge
# functions, each non-zero between its knot and the nearer tail of the distribution.
HINGE_DIRECTIONS = np.append(1.0, np.where(KNOT_QUANTILES < 0.5, -1.0, 1.0))
TERM_LOWER_BOUNDS = np.append(-np.inf, np.zeros(len(KNOT_QUANTILES)))
# Predictor index, knot, direction and lower bound of the intercept, which always evaluates to 1.
INTERCEPT_TERM = (0, 0.0, 0.0, 1.0)
# Each term costs one degree of freedom for its coefficient and one for being selected from the data.
GCV_COST_PER_TERM = 2
# Number of rows for which a task holds all candidate terms in memory at once.
CHUNK_ROWS = 1_000


def fit_splines(
    design: Design, fits: Sequence[FitSpec], max_terms: int | None
) -> list[dict | None]:
    """Return each fit's `predict` arguments, or None if it has no training rows.

    Tasks evaluate all candidate terms, and Spark aggregates a Gram matrix of the terms and targets per fold. This is
    sufficient for least squares, so forward selection never rescans the data. A fit that holds out an even fold
    takes its knots from the odd folds, and vice versa, so two bases cover all fits of a sample without leakage from
    the holdout fold. Selection stops when another term no longer improves generalised cross-validation (GCV), or
    earlier at `max_terms` if given.
    """
    bases = np.array(
        [
            compute_candidate_knots(design, sample, parity)
            for sample, parity in np.ndindex(len(design.count), 2)
        ]
    )
    term_types, predictor_indices = np.nonzero(~np.isnan(bases).all(axis=0))
    knots = bases[:, term_types, predictor_indices]
    n_terms = 1 + len(predictor_indices)
    target_indices = sorted(
        {
            *range(design.width, len(design.columns)),
            *(design.place(fit.target) for fit in fits),
        }
    )
    grams = merge_partial_grams(
        compute_term_cross_products(
            design, term_types, predictor_indices, knots, target_indices
        )
    )

    def fit_spline(fit: FitSpec) -> dict:
        basis = 2 * fit.sample + fit.left_out % 2
        y_idx = n_terms + target_indices.index(design.place(fit.target))
        gram = sum(
            grams.get(basis * NUM_FOLDS + fold, 0)
            for fold in range(NUM_FOLDS)
            if fold != fit.left_out
        )
        is_candidate = np.append(False, design.usable(fit)[predictor_indices])
        weights = _forward_selection(
            gram[:n_terms, :n_terms],
            gram[y_idx, :n_terms],
            gram[y_idx, y_idx],
            is_candidate,
            max_terms,
        )
        terms = np.vstack(
            [
                INTERCEPT_TERM,
                np.column_stack(
                    [
                        predictor_indices,
                        knots[basis],
                        HINGE_DIRECTIONS[term_types],
                        TERM_LOWER_BOUNDS[term_types],
                    ]
                ),
            ]
        )
        return {
            "terms": terms[weights != 0],
            "weights": weights[weights != 0],
            "binary": fit.target.binary,
        }

    return [
        fit_spline(fit) if design.count[fit.sample, fit.left_out] else None
        for fit in fits
    ]


def compute_term_cross_products(
    design: Design,
    term_types: np.ndarray,
    predictor_indices: np.ndarray,
    knots: np.ndarray,
    target_indices: Sequence[int],
) -> DataFrame:
    """Return per-task Gram matrices of the intercept, candidate terms and targets, for both bases of each sample.

    `knots` has one row per basis, indexed by 2 * sample + fold parity, and `key` identifies the basis and fold. Terms
    outnumber the input columns several times over, so they are evaluated in the task that multiplies them. A hinge
    without a knot evaluates to 0 and is never selected.
    """
    directions = HINGE_DIRECTIONS[term_types, None]
    lower_bounds = TERM_LOWER_BOUNDS[term_types, None]

    def evaluate_terms(blocks: Iterable[Block]) -> Iterator[tuple[int, np.ndarray]]:
        for sample, fold, _, x in blocks:
            for chunk in (
                x[start : start + CHUNK_ROWS].T
                for start in range(0, len(x), CHUNK_ROWS)
            ):
                values = chunk[predictor_indices]
                targets = np.where(
                    np.isnan(chunk[target_indices]), 0, chunk[target_indices]
                )
                for basis in (2 * sample, 2 * sample + 1):
                    candidates = np.fmax(
                        directions * (values - knots[basis, :, None]), lower_bounds
                    )
                    yield basis * NUM_FOLDS + fold, np.vstack(
                        [np.ones(chunk.shape[1]), candidates, targets]
                    ).T

    return design.map_blocks(
        lambda blocks: compute_partial_grams(evaluate_terms(blocks)), GRAM_SCHEMA
    )


def predict(
    x: np.ndarray, terms: np.ndarray, weights: np.ndarray, binary: bool
) -> np.ndarray:
    """Return the weighted sum of the selected terms, clipped to [0, 1] for a binary target."""
    predictor_idx, knot, direction, lower_bound = terms.T
    predictions = (
        np.maximum(direction * (x[:, predictor_idx.astype(int)] - knot), lower_bound)
        @ weights
    )
    return predictions.clip(0, 1) if binary else predictions


def compute_candidate_knots(
    design: Design, sample: int, fold_parity: int
) -> np.ndarray:
    """Return knots by term type and predictor: median quantiles of the opposite-parity folds, or NaN if redundant."""
    fold_quantiles = design.quantiles()[
        sample, design.filled_folds(sample) & (np.arange(NUM_FOLDS) % 2 != fold_parity)
    ]
    quantiles = (
        np.quantile(fold_quantiles, 0.5, axis=0, method="lower")
        if len(fold_quantiles)
        else np.zeros(fold_quantiles.shape[1:])
    )
    knots = quantiles[np.isin(QUANTILE_LEVELS, KNOT_QUANTILES)]
    is_distinct = np.diff(knots, axis=0, prepend=-np.inf) > 0
    # A predictor with only two values needs no hinges, since the linear term already fits it.
    needs_hinge = is_distinct & (is_distinct.sum(axis=0) > 2)
    return np.vstack(
        [quantiles[QUANTILE_LEVELS == 0.5], np.where(needs_hinge, knots, np.nan)]
    )


def _forward_selection(
    gram: np.ndarray,
    xty: np.ndarray,
    yty: float,
    is_candidate: np.ndarray,
    max_terms: int | None,
) -> np.ndarray:
    """Start from the intercept and greedily add the best term while GCV improves. Return the coefficients."""
    n = gram[0, 0]
    selected = []
    term = 0
    factors = np.empty((max_terms or len(gram), len(gram)))
    norms = gram.diagonal().copy()
    covariances = xty.copy()
    rss = yty
    min_norms = 1e-8 * gram.diagonal()
    for step in range(len(factors)):
        # Project the new term out of the target and all remaining candidates.
        factors[step] = (gram[term] - factors[:step, term] @ factors[:step]) / np.sqrt(
            norms[term]
        )
        projection = covariances[term] / np.sqrt(norms[term])
        norms = norms - factors[step] ** 2
        covariances = covariances - projection * factors[step]
        rss = rss - projection**2
        selected.append(term)
        gains = np.divide(
            covariances**2,
            norms,
            out=np.zeros(len(gram)),
            where=is_candidate & (norms > min_norms),
        )
        term = gains.argmax()
        residual_dof = n - 1 - GCV_COST_PER_TERM * step
        if residual_dof <= GCV_COST_PER_TERM or gains[term] <= 1e-12 * yty:
            break
        if (rss - gains[term]) / (
            residual_dof - GCV_COST_PER_TERM
        ) ** 2 >= rss / residual_dof**2:
            break
    coefficients = np.zeros(len(gram))
    coefficients[selected] = np.linalg.solve(
        gram[np.ix_(selected, selected)], xty[selected]
    )
    return coefficients
