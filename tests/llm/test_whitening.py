from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from staywise.llm.bidiagonal import bidiagonalise, truncated_svd, singular_values
from staywise.llm.queries import whitened_components
from staywise.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import create_df, read_parquet_rows

SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [math.inf, 0.0, 0.0],
    [0.0, 0.0, -math.inf],
    [1.0, 2.0],
]


def make_matrix_with_spectrum(values: list[float], seed: int = 0) -> np.ndarray:
    left, right = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(2, len(values), len(values)))
    ).Q
    return left * values @ right


def assert_valid_decomposition(matrix: np.ndarray) -> int:
    values, vectors = truncated_svd(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)
    scale = expected[0] or 1
    assert values / scale == pytest.approx(expected / scale, abs=1e-13)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(vectors)), abs=1e-12)
    projections = matrix @ vectors.T / scale
    assert projections.T @ projections == pytest.approx(
        np.diag(values[: len(vectors)] / scale) ** 2, abs=1e-12
    )
    return len(vectors)


@pytest.mark.parametrize(
    ("matrix", "rank"),
    [
        (np.random.default_rng(0).normal(size=(128, 128)), 128),
        (make_matrix_with_spectrum([1.0] * 40), 40),
        (
            make_matrix_with_spectrum(
                [3, 3, 3, 2 + 1e-15, 2, 2 - 1e-13, 1 + 1e-9, 1, 0, 0]
            ),
            8,
        ),
        (make_matrix_with_spectrum(np.geomspace(1, 1e-11, 30)) * 1e200, 30),
        (np.diag(np.abs(np.arange(-10, 11)) + 1.0) + np.eye(21, k=1), 21),
        (np.eye(6, k=1), 5),
        (np.eye(5), 5),
        (np.array([[-2.0]]), 1),
        (np.zeros((3, 3)), 0),
    ],
)
def test_svd_matches_numpy_on_edge_case_spectra(matrix, rank):
    assert assert_valid_decomposition(matrix) == rank


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.integers(1, 8).flatmap(
        lambda size: arrays(float, (size, size), elements=st.integers(-2, 2))
    )
)
def test_svd_handles_small_matrices_with_ties_and_zeros(matrix):
    assert_valid_decomposition(matrix)


def test_bidiagonalisation_preserves_gram_matrix():
    matrix = np.triu(np.random.default_rng(1).normal(size=(12, 12)))
    diagonal, superdiagonal, rotation = bidiagonalise(matrix)
    reconstructed = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ rotation.T
    assert reconstructed.T @ reconstructed == pytest.approx(
        matrix.T @ matrix, abs=1e-12
    )


def test_tiny_singular_values_retain_relative_accuracy():
    """The singular values span about 100 orders of magnitude, and their product must equal the determinant."""
    diagonal = np.random.default_rng(2).permutation(np.geomspace(1, 1e-10, 20))
    values = singular_values(diagonal, np.ones(19))
    assert values[-1] < 1e-90 and values.prod() / diagonal.prod() == pytest.approx(
        1, abs=1e-13
    )


def assert_query_matches_covariance_reference(
    spark, source_dir: str, rows: list[tuple]
) -> None:
    points = {
        vec_id: tuple(math.floor(64 * entry) + 1_000_000 for entry in vector)
        for vec_id, vector in rows
    }
    distinct_points = np.array(list(set(points.values())))
    n = len(distinct_points)
    sums = distinct_points.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(
        np.cov((n * distinct_points - sums).T / n, bias=True)
    )
    actual = whitened_components(spark, source_dir).toPandas()
    assert (
        len(actual) == len(rows) * min(16, len(sums))
        and set(actual.n) == {n}
        and actual.identity_error.max() < 1e-12
    )
    for component, group in actual.groupby("component"):
        scaled_deviations = (
            n * np.array([points[vec_id] for vec_id in group.vec_id]) - sums
        )
        expected = (
            scaled_deviations
            / n
            @ eigenvectors[:, -component]
            / math.sqrt(variances[-component])
        )
        assert group.whitened.to_numpy() == pytest.approx(
            expected * np.sign(expected @ group.whitened), abs=1e-9
        )
        assert group.deviation.tolist() == (scaled_deviations**2).sum(axis=1).tolist()
        assert group.explained.to_numpy() == pytest.approx(
            variances[-component] / variances.sum(), rel=1e-12
        )


def test_query_matches_covariance_reference(spark, medium):
    assert_query_matches_covariance_reference(
        spark, medium, read_parquet_rows(medium, "embeddings", "vec_id", "embedding")
    )


def test_query_counts_duplicates_once_and_drops_invalid_vectors(spark, tmp_path):
    rows = list(
        enumerate(
            [
                *np.random.default_rng(3).normal(size=(40, 3)).tolist(),
                *[[5.0, 5.0, 5.001]] * 30,
            ]
        )
    )
    invalid_rows = [
        (-1, vector)
        for vector in [*INVALID_EMBEDDINGS, [1e300, 0.0, 0.0], [0.0, -1e300, 0.0]]
    ]
    create_df(spark, [*rows, *invalid_rows], SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert_query_matches_covariance_reference(spark, str(tmp_path), rows)


@pytest.mark.parametrize("merge_bytes", [16 << 20, 1])
def test_recovers_low_variance_components_of_ill_conditioned_data(spark, merge_bytes):
    """Variances go down to 1e-20 of the largest, far below what a double-precision covariance matrix can resolve."""
    stddevs = np.geomspace(1, 1e-10, 6)
    scores = np.linalg.qr(
        np.insert(np.random.default_rng(4).normal(size=(9000, 6)), 0, 1, axis=1)
    ).Q[:, 1:]
    vectors = 3 + math.sqrt(len(scores)) * scores * stddevs @ make_matrix_with_spectrum(
        [1.0] * 6
    )
    df = create_df(spark, list(enumerate(vectors.tolist())), SCHEMA).repartition(7)
    model = fit_whitening(df, merge_bytes=merge_bytes)
    assert model.n == 9000 and model.deviations / stddevs == pytest.approx(1, rel=1e-5)
    assert identity_error(df, model, merge_bytes=merge_bytes) < 1e-4


def test_handles_tied_variances_invalid_rows_and_column_name_collisions(spark):
    valid_vectors = [
        [1.0, 0.0, 7.1],
        [-1.0, 0.0, 7.1],
        [0.0, 1.0, 7.1],
        [0.0, -1.0, 7.1],
    ] * 2
    df = create_df(
        spark,
        [(None, vector) for vector in [*valid_vectors, *INVALID_EMBEDDINGS]],
        SCHEMA,
    )
    df = df.withColumns(dict.fromkeys(["vector", "part", "whitened"], F.lit("mine")))
    model = fit_whitening(df)
    actual = whiten(df, model).collect()
    whitened = np.array([row.whitened for row in actual if row.whitened is not None])
    assert len(actual) == 15 and {(row.vector, row.part) for row in actual} == {
        ("mine", "mine")
    }
    assert whitened.shape == (8, 2) and whitened.T @ whitened / 8 == pytest.approx(
        np.eye(2)
    )
    assert model.explained == pytest.approx([0.5, 0.5])
    assert identity_error(df.where("get(embedding, 0) = 0"), model) == pytest.approx(
        1, abs=0.3
    )


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 5])
def test_zero_variance_produces_no_components(spark, tmp_path, vectors):
    df = create_df(spark, list(enumerate(vectors)), SCHEMA)
    model = fit_whitening(df)
    assert [row.whitened for row in whiten(df, model).collect()] == [
        vector and [] for vector in vectors
    ]
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_components(spark, str(tmp_path)).collect() == []
