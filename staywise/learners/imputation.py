"""Impute missing values from a multivariate normal model fitted by expectation-maximisation (Dempster et al., 1977).

Each EM step is one aggregation: tasks impute their rows under the current model, and Spark sums the cross products.
Plain EM converges slowly when many values are missing, so each pair of steps is extrapolated using SQUAREM
(Varadhan and Roland, 2008).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.learners.sums import array_sum, to_list_array, to_matrix
from staywise.session import literal_table, materialize

MAX_EM_CYCLES = 300
# The fit has converged when a full cycle changes every standardised mean and covariance by less than this.
TOLERANCE = 1e-6


class MultivariateNormal(NamedTuple):
    mean: np.ndarray
    covariance: np.ndarray


def impute_normal(df: DataFrame, id_column: str, columns: Sequence[str]) -> DataFrame:
    """Impute `columns` and return one row per input row and `variable`, with its `value`, `sd` and `imputed` flag.

    Observed values are kept, with `sd` 0. Nulls get their conditional mean and standard deviation given the row's
    observed values, and the mean is clipped to the column's observed range. Columns with fewer than two distinct
    values are excluded from the model, and their nulls stay null. `df` is scanned twice.
    """
    values_df = df.select(
        id_column,
        F.array(*(F.col(name).cast("double") for name in columns)).alias("values"),
    )
    agg_exprs = [
        "avg(value) AS centre",
        "stddev_pop(value) AS scale",
        "min(value) AS low",
        "max(value) AS high",
    ]
    stats_df = (
        values_df.selectExpr("posexplode(values) AS (place, value)")
        .groupBy("place")
        .agg(*map(F.expr, agg_exprs))
    )
    modelled_stats = sorted(stats_df.filter("low < high").collect())
    stats_by_index = {
        row.place: (position, *row[1:]) for position, row in enumerate(modelled_stats)
    }
    variables_df = literal_table(
        df.sparkSession,
        [
            (column_idx, name, *stats_by_index.get(column_idx, [None] * 5))
            for column_idx, name in enumerate(columns)
        ],
        "place int, variable string, position int, centre double, scale double, low double, high double",
    )

    if modelled_stats:
        z_scores = (
            (F.col("values")[row.place] - row.centre) / row.scale
            for row in modelled_stats
        )
        # Rows with the same missingness pattern share a regression, so sort them into the same batch.
        standardised_df = values_df.withColumn(
            "z", F.array(*z_scores)
        ).sortWithinPartitions(F.transform("z", F.isnull))
        standardised_df = materialize(standardised_df)
        moments_df = _add_conditional_moments(
            standardised_df,
            fit_multivariate_normal(standardised_df.select("z"), len(modelled_stats)),
        )
    else:
        moments_df = values_df.withColumns(
            dict.fromkeys(["means", "sds"], F.lit(None).cast("array<double>"))
        )
    imputed_value_expr = "least(greatest(centre + scale * means[position], low), high)"
    return (
        moments_df.selectExpr("*", "posexplode(values) AS (place, known)")
        .join(F.broadcast(variables_df), "place")
        .selectExpr(
            f"`{id_column}`",
            "variable",
            f"coalesce(known, {imputed_value_expr}) AS value",
            "nvl2(known, 0D, scale * sds[position]) AS sd",
            "known IS NULL AS imputed",
        )
    )


def fit_multivariate_normal(df: DataFrame, n_variables: int) -> MultivariateNormal:
    """Fit a multivariate normal to the array column `z`, which holds standardised values and nulls for missing ones.

    Maximises the observed-data log likelihood minus the penalty (ln det S + trace of the inverse of S) / 2. The
    penalty is equivalent to one uncorrelated pseudo-observation and keeps the covariance S invertible at any row count.
    """
    params = np.vstack([np.zeros(n_variables), np.eye(n_variables)])
    max_step_size = 4.0
    for _ in range(MAX_EM_CYCLES):
        _, params_1 = _em_step(df, params)
        baseline_objective, params_2 = _em_step(df, params_1)
        first_diff = params_1 - params
        second_diff = params_2 - 2 * params_1 + params
        step_size = np.clip(
            np.linalg.norm(first_diff) / (np.linalg.norm(second_diff) or np.inf),
            1,
            max_step_size,
        )
        extrapolated = params + 2 * step_size * first_diff + step_size**2 * second_diff
        objective, next_params = (
            _em_step(df, extrapolated)
            if np.linalg.eigvalsh(extrapolated[1:])[0] > 0
            else (-np.inf, None)
        )
        if objective < baseline_objective - 1e-12 * abs(baseline_objective):
            params = params_2
            max_step_size = max(step_size / 4, 1.0)
        elif (
            step_size < max_step_size and np.abs(next_params - params).max() < TOLERANCE
        ):
            return MultivariateNormal(next_params[0], next_params[1:])
        else:
            params = next_params
            max_step_size = max(max_step_size, 4 * step_size)
    raise ArithmeticError(
        f"the normal model did not converge in {MAX_EM_CYCLES} cycles"
    )


def _em_step(df: DataFrame, params: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the objective at `params` (the mean stacked above the covariance) and the parameters after one EM step."""
    n_variables = params.shape[1]

    def compute_sufficient_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            imputed, _, covariance_sum, log_likelihood = _condition(
                to_matrix(batch["z"]), MultivariateNormal(params[0], params[1:])
            )
            sums = {
                "totals": [imputed.sum(axis=0)],
                "products": [(imputed.T @ imputed + covariance_sum).ravel()],
            }
            yield pa.record_batch(
                {"n": [len(batch)], "likelihood": [log_likelihood]} | sums
            )

    partial_sums_df = df.mapInArrow(
        compute_sufficient_stats,
        "n long, likelihood double, totals array<double>, products array<double>",
    )
    sums_df = partial_sums_df.agg(
        F.sum("n"), F.sum("likelihood"), array_sum("totals"), array_sum("products")
    )
    ((n, log_likelihood, totals, products),) = sums_df.collect()
    mean = np.array(totals) / n
    covariance = (
        np.reshape(products, (n_variables, n_variables))
        - n * np.outer(mean, mean)
        + np.eye(n_variables)
    ) / (n + 1)
    penalty = (
        np.linalg.slogdet(params[1:])[1] + np.trace(np.linalg.inv(params[1:]))
    ) / 2
    return log_likelihood - penalty, np.vstack([mean, (covariance + covariance.T) / 2])


def _add_conditional_moments(df: DataFrame, model: MultivariateNormal) -> DataFrame:
    def append_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, sds, _, _ = _condition(to_matrix(batch["z"]), model)
            yield batch.append_column("means", to_list_array(means)).append_column(
                "sds", to_list_array(sds)
            )

    return df.mapInArrow(
        append_moments, f"{df.schema.toDDL()}, means array<double>, sds array<double>"
    )


def _condition(
    z: np.ndarray, model: MultivariateNormal
) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Return each row's means and standard deviations conditional on its observed values, plus the conditional
    covariance and log likelihood summed over all rows. Inverts one matrix per distinct missingness pattern.
    """
    missing = np.isnan(z)
    precision = np.linalg.inv(model.covariance)
    patterns, pattern_indices, counts = np.unique(
        missing, axis=0, return_inverse=True, return_counts=True
    )
    both_missing = patterns[:, :, None] & patterns[:, None, :]
    padded_precisions = np.where(both_missing, precision, np.eye(z.shape[1]))
    covariances = np.linalg.inv(padded_precisions) * both_missing
    deviations = np.where(missing, 0, z - model.mean)
    deviations -= np.einsum(
        "rij,rj->ri", covariances[pattern_indices], deviations @ precision
    )
    log_determinants = counts @ (
        np.linalg.slogdet(model.covariance)[1] + np.linalg.slogdet(padded_precisions)[1]
    )
    log_likelihood = (
        -(log_determinants + np.sum(deviations @ precision * deviations)) / 2
    )
    sds = np.sqrt(np.einsum("pii->pi", covariances))[pattern_indices]
    return (
        model.mean + deviations,
        sds,
        np.tensordot(counts, covariances, axes=1),
        log_likelihood,
    )
