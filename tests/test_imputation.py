"""Test imputation against a reference expectation-maximisation (EM) implementation run to a tight tolerance."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staywise.learners.imputation import impute_normal
from staywise.plans.analysis.imputation import measurement_imputation
from staywise.session import literal_table
from tests.support import defined

ORGANS = ["respiration", "coagulation", "liver", "cardiovascular", "cns", "renal"]


def reference_imputation(table: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return imputed values and standard deviations, conditioning each row on its observed values via the covariance."""
    centre, scale = table.mean(), table.std(ddof=0)
    z = ((table - centre) / scale).to_numpy()
    identity = np.eye(table.shape[1])
    both_observed = ~np.isnan(z)[:, :, None] & ~np.isnan(z)[:, None, :]
    mean = np.zeros(len(identity))
    covariance = identity
    delta = 1.0
    while delta > 1e-8:
        slopes = covariance @ (
            np.linalg.inv(np.where(both_observed, covariance, identity)) * both_observed
        )
        imputed = mean + np.einsum("rij,rj->ri", slopes, np.nan_to_num(z - mean))
        residual_cov = covariance - slopes @ covariance
        mean = imputed.mean(axis=0)
        previous_cov = covariance
        covariance = (
            (imputed - mean).T @ (imputed - mean) + residual_cov.sum(axis=0) + identity
        ) / (len(z) + 1)
        delta = np.abs(covariance - previous_cov).max()
    values, variances = (
        pd.DataFrame(array, *table.axes)
        for array in (imputed, residual_cov.diagonal(0, 1, 2))
    )
    return (centre + scale * values).clip(
        table.min(), table.max(), axis=1
    ), scale * variances.clip(0) ** 0.5


def assert_imputation_matches(
    actual: pd.DataFrame, table: pd.DataFrame, columns: list[str]
) -> None:
    wide = actual.pivot(index="stay_id", columns="variable").loc[table.index]
    missing = table[columns].isna()
    assert wide["imputed"][columns].eq(missing).all(axis=None)
    assert (
        wide["value"][columns].eq(table[columns]) & wide["sd"][columns].eq(0) | missing
    ).all(axis=None)
    for name, expected in zip(["value", "sd"], reference_imputation(table)):
        assert ((wide[name] - expected) / table.std())[
            columns
        ].to_numpy() == pytest.approx(0, abs=1e-3)


def test_imputes_and_writes_cohort_measurements(spark, small, tmp_path):
    values = defined(small, "measurement_values").to_pandas()
    valid = values.assign(
        raw=values.raw.where(
            (values.raw != 0) & values.raw.between(values.low, values.high)
        )
    )
    table = valid.pivot(index="stay_id", columns="variable", values="raw")
    organ_scores = (
        defined(small, "clean_measurements").to_pandas().set_index("stay_id")[ORGANS]
    )
    actual = measurement_imputation(spark, small, str(tmp_path / "table")).toPandas()
    assert len(actual) == 16 * len(table) == len(pd.read_parquet(tmp_path / "table"))
    assert_imputation_matches(actual, table.join(organ_scores), list(table))


def test_handles_collinear_sparse_constant_and_all_null_columns(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=200)
    table = pd.DataFrame(
        {
            "base": base,
            "twin": 1e6 + 2 * base,
            "rare": base + rng.normal(size=200),
            "flat": 4.0,
        }
    )
    table = table.mask(rng.random(table.shape) < [0.2, 0.2, 0.95, 0.5]).assign(
        absent=np.nan
    )
    rows = [
        (stay_id, *(None if np.isnan(value) else value for value in row))
        for stay_id, *row in table.itertuples()
    ]
    df = literal_table(
        spark, rows, "stay_id long, " + ", ".join(f"{name} double" for name in table)
    )
    actual = impute_normal(df.coalesce(2), "stay_id", list(table)).toPandas()
    assert table.isna().all(axis=1).any()
    assert_imputation_matches(
        actual, table[["base", "twin", "rare"]], ["base", "twin", "rare"]
    )
    unmodelled = actual[actual.variable.isin(["flat", "absent"])]
    assert (unmodelled.value.isna() == unmodelled.imputed).all() and (
        unmodelled.sd.isna() == unmodelled.imputed
    ).all()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(1, 2.0), (2, None)],
            [(1, "x", 2.0, 0.0, False), (2, "x", None, None, True)],
        ),
    ],
)
def test_handles_empty_or_single_observation_input(spark, rows, expected):
    assert (
        sorted(
            impute_normal(
                literal_table(spark, rows, "id int, x double"), "id", ["x"]
            ).collect()
        )
        == expected
    )
