"""Compute the singular values and right singular vectors of a small square matrix without forming its Gram matrix.

Householder reflections reduce the matrix to bidiagonal form (Golub and Kahan, 1965). The differential
quotient-difference algorithm with shifts (dqds) computes even the smallest singular values to high relative accuracy
(Fernando and Parlett, 1994), and a twisted factorisation yields each singular vector (Dhillon and Parlett, 2004).
"""

from __future__ import annotations

import math

import numpy as np

EPSILON = float(np.finfo(float).eps)


def truncated_svd(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values in descending order, and up to `n_components` right singular vectors as rows.

    Vectors are omitted for singular values that are numerically zero.
    """
    scale = np.abs(matrix).max() or 1.0
    diagonal, superdiagonal, rotation = bidiagonalise(matrix / scale)
    values = singular_values(diagonal, superdiagonal)
    vectors = np.zeros((0, len(matrix)))
    for value in values[values > 16 * len(matrix) * EPSILON * values[0]][:n_components]:
        vectors = np.vstack(
            [vectors, twisted_singular_vector(diagonal, superdiagonal, value, vectors)]
        )
    return scale * values, vectors @ rotation.T


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor `matrix` as U B V' with orthogonal U and V, and return B's diagonal, B's superdiagonal and V."""
    work = matrix.copy()
    rotation = np.eye(len(matrix))
    for step in range(len(work)):
        reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(reflector, reflector @ work[step:, step:])
        reflector = _householder_vector(work[step, step + 1 :])
        for submatrix in (work[step:, step + 1 :], rotation[:, step + 1 :]):
            submatrix -= np.outer(submatrix @ reflector, reflector)
    return np.diagonal(work), np.diagonal(work, 1), rotation


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return u such that I - u u' maps `vector` to a multiple of the first basis vector."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    reflector = vector / np.abs(vector).max()
    reflector[0] += math.copysign(np.linalg.norm(reflector), reflector[0])
    return reflector * math.sqrt(2) / np.linalg.norm(reflector)


def singular_values(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """Return the singular values of a bidiagonal matrix in descending order, using dqds.

    `q` and `e` hold the squared diagonal and superdiagonal. Each sweep reduces all squared singular values by a
    shift below the smallest one, until an entry of `e` is negligible and the matrix splits into two blocks. The
    pivots of an unshifted sweep give lower and upper bounds on the smallest value.
    """
    squared_values = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        pivots = q[:1]
        while len(pivots) < len(q) and (
            off_diag := e[len(pivots) - 1]
        ) > EPSILON**2 * (total_shift + pivots[-1]):
            pivots.append(q[len(pivots)] * (pivots[-1] / (pivots[-1] + off_diag)))
        if len(q) == 1:
            squared_values.append(total_shift + q[0])
        elif (split := len(pivots)) < len(q):
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
        else:
            safe_shift = (
                (1 - 4 * len(q) * EPSILON) / sum(1 / pivot for pivot in pivots)
                if min(pivots)
                else 0.0
            )
            attempts = (
                (shift, _dqds_transform(q, e, shift))
                for shift in (max(safe_shift, min(pivots) / 2), safe_shift, 0.0)
            )
            blocks.append(
                next(
                    (*result, total_shift + shift)
                    for shift, result in attempts
                    if result
                )
            )
    return np.sqrt(sorted(squared_values, reverse=True))


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform, or return None if the shift is too large. Only the shift is ever subtracted."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for off_diag, next_q in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + off_diag)
        new_e.append(next_q * (off_diag / new_q[-1]))
        pivot = next_q * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None


def twisted_singular_vector(
    diagonal: np.ndarray, superdiagonal: np.ndarray, value: float, basis: np.ndarray
) -> np.ndarray:
    """Return the unit right singular vector for a positive singular `value`, orthogonal to the rows of `basis`.

    B'B - value^2 I is factored both top-down and bottom-up. The factorisations are joined at the twist index with
    the smallest pivot, from which the vector is computed using only products. Repeated singular values share that
    index, so further indices are tried until one yields a linearly independent vector.
    """
    shift = value**2 * (1 + 4 * EPSILON)
    q, e = diagonal**2, superdiagonal**2
    top_down = np.full(len(q), -shift)
    bottom_up = q - shift
    up_ratios = -diagonal[:-1] * superdiagonal
    down_ratios = -diagonal[:-1] * superdiagonal
    for top, bottom in zip(range(len(e)), reversed(range(len(e)))):
        pivot = q[top] + top_down[top] or EPSILON * shift
        up_ratios[top] /= pivot
        top_down[top + 1] = e[top] * (top_down[top] / pivot) - shift
        pivot = e[bottom] + bottom_up[bottom + 1] or EPSILON * shift
        down_ratios[bottom] /= pivot
        bottom_up[bottom] = q[bottom] * (bottom_up[bottom + 1] / pivot) - shift

    matrix = np.diag(diagonal) + np.diag(superdiagonal, 1)
    candidates = []
    for twist in np.argsort(np.abs(top_down + bottom_up + shift)):
        vector = np.concatenate(
            [
                np.cumprod(up_ratios[:twist][::-1])[::-1],
                [1.0],
                np.cumprod(down_ratios[twist:]),
            ]
        )
        for _ in range(2):
            vector -= (basis @ vector) @ basis
            vector /= (norm := np.linalg.norm(vector)) or 1.0
        residual = (
            np.linalg.norm(matrix @ vector @ matrix - value**2 * vector)
            if norm > 0.5
            else math.inf
        )
        if residual <= len(q) * EPSILON * value * np.abs(matrix).max():
            return vector
        candidates.append((residual, vector))
    return min(candidates, key=lambda candidate: candidate[0])[1]
