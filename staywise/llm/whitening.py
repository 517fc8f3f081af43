"""PCA whitening for embeddings: project onto the principal components and scale each to unit variance.

The covariance matrix is never formed, since that would square the condition number. Instead, this uses tall-skinny
QR (TSQR): each task reduces its centered rows block by block to one triangular R factor, and a tree reduction merges
the factors the same way. The final d x d factor has the same singular values and right singular vectors as the full data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.bidiagonal import truncated_svd
from staywise.llm.vectors import is_finite_vector, to_matrix, to_list_array

BLOCK_ROWS = 1_024


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `n` vectors: their `mean` and principal components (`directions`, as unit rows).

    Per component, `deviations` is the population standard deviation and `explained` is the explained variance ratio.
    """

    n: int
    mean: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def accepts(self, vector: Column) -> Column:
        return is_finite_vector(vector) & (F.size(vector) == len(self.mean))


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    n_components: int | None = None,
    merge_bytes: int = 16 << 20,
) -> WhiteningModel:
    """Fit the top `n_components` principal components (all by default) on the valid vectors in `column`.

    A vector is invalid if it is null, empty, contains null or non-finite values, or does not have the most common
    length (ties go to the longest). Rows are not deduplicated. Zero-variance components are dropped, so empty or
    constant input yields none. Signs are normalized so that each component's largest-magnitude entry is positive;
    components with tied variance get an arbitrary orthonormal basis of their subspace. Each task merges at most
    `merge_bytes` of R factors, or two factors if that is larger.
    """
    if n_components is not None and n_components < 1:
        raise ValueError("n_components must be positive")
    vectors_df = df.select(F.col(column).cast("array<double>").alias("vector")).filter(
        is_finite_vector(F.col("vector"))
    )
    n, center = _compute_count_and_mean(vectors_df)
    if not n:
        return WhiteningModel(0, center, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    mean, r_factor = _compute_mean_and_covariance_factor(
        vectors_df.filter(F.size("vector") == len(center)), center, merge_bytes
    )
    singular_values, components = truncated_svd(r_factor, min(n_components or n, n - 1))
    signs = np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1, keepdims=True), axis=1
        )
    )
    std_devs = singular_values[: len(components)]
    return WhiteningModel(
        n,
        mean,
        signs * components,
        std_devs,
        (std_devs / math.hypot(*singular_values)) ** 2,
    )


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the `whitened` column: one value per component, or null for invalid vectors. Does not shuffle."""
    mean = model.mean
    projection = model.directions.T / model.deviations

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        centered = (
            vectors.flatten().to_numpy().reshape(valid_mask.sum(), len(mean)) - mean
        )
        return to_list_array(centered @ projection).take(
            pa.array(valid_mask.cumsum() - 1, mask=~valid_mask)
        )

    vector = F.col(column).cast("array<double>")
    # Mark the UDF nondeterministic so Catalyst does not evaluate it a second time in a filter on its result.
    return df.withColumn(
        "whitened", project.asNondeterministic()(F.when(model.accepts(vector), vector))
    )


def identity_error(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    merge_bytes: int = 16 << 20,
) -> float:
    """Return the max absolute difference between the valid rows' whitened covariance and the identity; 0 if no components."""
    if not (n_components := len(model.directions)):
        return 0.0
    whitened_df = (
        whiten(df, model, column)
        .selectExpr("whitened AS vector")
        .filter("vector IS NOT NULL")
    )
    r_factor = _compute_mean_and_covariance_factor(
        whitened_df, np.zeros(n_components), merge_bytes
    )[1]
    return float(np.abs(r_factor.T @ r_factor - np.eye(n_components)).max())


def _compute_count_and_mean(vectors_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the count and mean of the vectors with the most common length. The mean of a constant dimension is exact."""
    stats = (
        vectors_df.select(
            F.size("vector").alias("length"),
            F.posexplode("vector").alias("place", "entry"),
        )
        .groupBy("length", "place")
        .agg(
            F.count("*").alias("n"),
            F.expr("least(greatest(avg(entry), min(entry)), max(entry)) AS mean"),
        )
        .groupBy("n", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "mean")))["mean"].alias(
                "means"
            )
        )
        .orderBy(F.desc("n"), F.desc("length"))
        .first()
    )
    return (stats.n, np.array(stats.means)) if stats else (0, np.zeros(0))


def _compute_mean_and_covariance_factor(
    vectors_df: DataFrame, center: np.ndarray, merge_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of the vectors and the triangular factor R such that R'R is their covariance matrix.

    An intercept column of ones is prepended to the centered rows to absorb any residual mean left by rounding.
    """
    n_cols = 1 + len(center)

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _compute_r_factor(
            np.insert(to_matrix(batch["vector"]) - center, 0, 1.0, axis=1)
            for batch in batches
        )

    def merge_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compute_r_factor(to_matrix(batch["vector"]) for batch in batches)

    factors_df, n_factors = (
        vectors_df.mapInArrow(factorize_partition, vectors_df.schema),
        vectors_df.rdd.getNumPartitions(),
    )
    fan_in = max(merge_bytes // (8 * n_cols**2), 2)
    while n_factors > fan_in:
        n_factors = math.ceil(n_factors / fan_in)
        # Keep each factor's rows in one partition, since a retried task may return a different but equivalent factor.
        repartitioned_df = factors_df.withColumn(
            "part", F.spark_partition_id() % n_factors
        ).repartitionById(n_factors, "part")
        factors_df = repartitioned_df.mapInArrow(merge_factors, vectors_df.schema)
    partial_factors = [
        to_matrix(batch["vector"])
        for batch in factors_df.toArrow().to_batches()
        if len(batch)
    ]
    r_factor = np.linalg.qr(
        np.vstack([*partial_factors, np.zeros((n_cols, n_cols))]), mode="r"
    )
    r_factor /= r_factor[0, 0] or 1.0
    return center + r_factor[0, 1:], r_factor[1:, 1:]


def _compute_r_factor(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the R factor of the stacked matrices, processing one block at a time. Yield nothing for empty input."""
    acc = []
    for matrix in matrices:
        block_size = max(BLOCK_ROWS, 2 * matrix.shape[1])
        for start in range(0, len(matrix), block_size):
            acc = [
                np.linalg.qr(
                    np.vstack([*acc, matrix[start : start + block_size]]), mode="r"
                )
            ]
    yield from (
        pa.record_batch({"vector": to_list_array(r_factor)}) for r_factor in acc
    )
