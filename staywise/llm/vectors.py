"""Shared vector helpers for the embedding operators."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Check that the vector is non-empty and all its elements are finite. Never returns null.

    Spark orders NaN above infinity, and `array_contains` returns null rather than false if the array has a null.
    """
    is_finite = (F.array_max(vector) < math.inf) & ~F.array_contains(vector, -math.inf)
    return F.coalesce(is_finite, F.lit(False))


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert one or more vectors of the same dimension to a float64 matrix with one row per vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Scale non-zero vectors of the same dimension to unit L2 norm, avoiding overflow and underflow."""
    matrix = to_matrix(vectors)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
