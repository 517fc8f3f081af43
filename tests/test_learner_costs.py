"""Test that large-sample optimisations are applied and produce the same models. All data is simulated."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pytest

from staywise.learners import design as designs
from staywise.learners import forest, hinge, mllib, regression
from staywise.learners.design import NO_HOLDOUT_FOLD, NUM_FOLDS, QUANTILE_LEVELS, Design
from staywise.learners.ensemble import fit_ensembles
from tests.brute_force import StandardizedRidge, expit
from tests.test_learners import PREDICTORS, SAMPLE, get_executed_plan, simulate_cohort


def test_scoring_task_consumes_all_input_batches_before_yielding(spark, monkeypatch):
    design = Design(spark.createDataFrame(simulate_cohort(300)), "stay_id", [SAMPLE])
    models = fit_ensembles(design, ["mean"])
    batches = iter(design.table.toArrow().to_batches(50))
    monkeypatch.setattr(type(design.table), "mapInArrow", lambda df, func, schema: func)
    assert len(next(models.predictions()(batches))) and next(batches, None) is None


def test_similar_fits_compute_pair_products_only_for_rows_where_they_differ(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    z = np.vstack([np.ones(900), rng.normal(size=(3, 900))])
    y = rng.integers(2, size=900)
    z[1, :5] = 300
    coefficients = 0.02 + rng.normal(scale=0.003, size=(11, 4))
    monkeypatch.setattr(
        regression,
        "_pair_products",
        products_spy := Mock(wraps=regression._pair_products),
    )
    loss, gradient, hessian = regression._logistic_loss_derivatives(
        z, y, coefficients, regression.SHARED_HESSIAN_MAX_RATIO
    )
    assert sum(call.args[0].shape[1] for call in products_spy.call_args_list) == 5

    probs = expit(coefficients @ z)
    assert loss == pytest.approx(
        -np.log(np.where(y, probs, 1 - probs)).sum(axis=1), rel=1e-12
    )
    assert gradient == pytest.approx((probs - y) @ z.T, rel=1e-10)
    for actual, weights in zip(
        regression.unpack_symmetric(hessian), probs * (1 - probs), strict=True
    ):
        assert np.linalg.eigvals(
            np.linalg.solve((z * weights) @ z.T, actual)
        ) == pytest.approx(1, abs=1e-3)


def test_fits_with_shared_hessian_converge_to_their_own_optima(spark):
    rows = simulate_cohort(regression.SHARED_HESSIAN_MIN_ROWS + 1)
    design = Design(spark.createDataFrame(rows), "stay_id", [SAMPLE])
    models = fit_ensembles(design, ["glm"], held_out=True).parameters
    x = rows[list(PREDICTORS)].to_numpy()
    for name, binary in SAMPLE.targets:
        for fold in (4, 8, NO_HOLDOUT_FOLD):
            expected = StandardizedRidge(
                rows[rows.stay_id % NUM_FOLDS != fold], PREDICTORS, name, binary
            )(rows)
            assert (
                np.abs(
                    regression.predict(x, **models[0, name]["glm"][fold]) - expected
                ).max()
                < 1e-6
            )


def test_set_based_and_row_wise_forests_give_same_trees_and_predictions(
    spark, monkeypatch
):
    rows = simulate_cohort(3001).assign(days=lambda df: df.days.round().clip(0, 28))
    design = Design(spark.createDataFrame(rows), "stay_id", [SAMPLE])

    def fit_and_predict() -> list[dict]:
        forests = forest.fit_forests(design, design.fits([4]), depth=6)
        return [
            trees
            | {"votes": forest.predict(rows[list(PREDICTORS)].to_numpy(), **trees)}
            for trees in forests
        ]

    with monkeypatch.context() as patch:
        patch.setattr(forest, "_descend", None)
        set_based = fit_and_predict()
    monkeypatch.setattr(forest, "MAX_SETS", 0)
    np.testing.assert_equal(set_based, fit_and_predict())


def test_quantiles_of_oversized_fold_are_computed_in_column_batches(spark, monkeypatch):
    monkeypatch.setattr(designs, "ROWS_PER_TASK", (1, 70))
    monkeypatch.setattr(
        designs, "exact_quantiles", Mock(side_effect=AssertionError("bracketed"))
    )
    rows = simulate_cohort(2003)
    (actual,) = Design(spark.createDataFrame(rows), "stay_id", [SAMPLE]).quantiles()
    for fold, fold_rows in rows.groupby(rows.stay_id % NUM_FOLDS):
        assert (
            actual[fold]
            == np.quantile(
                fold_rows[list(PREDICTORS)], QUANTILE_LEVELS, axis=0, method="lower"
            )
        ).all()


def test_large_mllib_forests_train_sequentially_on_cached_vectors(spark, monkeypatch):
    original_fit = mllib.RandomForestRegressor.fit
    active_fits = []
    calls = []

    def spy_fit(estimator, df):
        active_fits.append(estimator)
        calls.append((len(active_fits), "InMemoryTableScan" in get_executed_plan(df)))
        model = original_fit(estimator, df)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(mllib.RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(mllib, "ROWS_PER_TASK", (1, 1))
    design = Design(
        spark.createDataFrame(simulate_cohort(600)),
        "stay_id",
        [SAMPLE._replace(targets=SAMPLE.targets[:1])],
    )
    assert (
        mllib.predict_out_of_fold_forests(design, mllib.Hyperparameters(tree_depth=1))
        .filter("predicted IS NOT NULL")
        .count()
        == 600
    )
    assert calls == [(1, True)] * NUM_FOLDS


def test_spline_terms_are_computed_inside_cross_product_task(spark):
    rows = simulate_cohort(300)
    design = Design(spark.createDataFrame(rows), "stay_id", [SAMPLE])
    knots = np.array([[0.0, -1.0, 1.0], [0.5, -0.5, np.nan]])
    partial_grams = hinge.compute_term_cross_products(
        design,
        np.array([0, 1, 5]),
        np.zeros(3, int),
        knots,
        [design.columns.index("days")],
    )
    assert "Join" not in get_executed_plan(
        partial_grams
    ) and "greatest" not in get_executed_plan(partial_grams)

    fold_rows = rows[rows.stay_id % NUM_FOLDS == 4]
    x = fold_rows.severity.to_numpy()
    terms = np.array(
        [
            np.ones(len(x)),
            x - 0.5,
            np.maximum(-0.5 - x, 0),
            np.zeros(len(x)),
            fold_rows.days,
        ]
    )
    assert hinge.merge_partial_grams(partial_grams)[NUM_FOLDS + 4] == pytest.approx(
        terms @ terms.T
    )
