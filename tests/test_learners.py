"""Tests for the distributed learners on simulated data with known ground truth."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from staywise.learners import design as designs
from staywise.learners import forest, hinge, lasso
from staywise.learners.design import (
    NO_HOLDOUT_FOLD,
    NUM_FOLDS,
    QUANTILE_LEVELS,
    Design,
    Sample,
    Target,
)
from staywise.learners.ensemble import (
    LEARNERS,
    Effect,
    Hyperparameters,
    fit_ensembles,
    non_negative_least_squares,
)
from staywise.learners.forest import MIN_LEAF_ROWS, assign_tree_folds
from staywise.learners.mllib import fit_lasso_cv, predict_out_of_fold_forests
from staywise.learners.regression import compute_loss_derivatives
from staywise.plans.analysis.cohorts import Cohort
from staywise.plans.analysis.strata import Stratum
from staywise.plans.effects.estimation import Estimand, estimate_effects
from tests.brute_force import MORTALITY_RANGES, BaseEnsemble, StandardizedRidge, expit
from tests.brute_force import iter_strata as brute_strata

PREDICTORS = ("severity", "copy", "constant", "rare", "noise", "treated")
SAMPLE = Sample(
    PREDICTORS, (Target("died"), Target("days", binary=False), Target("treated"))
)


def simulate_cohort(n: int) -> pd.DataFrame:
    """Simulate stays with severity as a nonlinear confounder and a treatment effect of exactly two days."""
    rng = np.random.default_rng(n)
    severity = rng.normal(size=n)
    treated = rng.random(n) < expit(np.abs(severity) + severity / 2 - 1)
    columns = {
        "severity": severity,
        "copy": 1e6 + severity,
        "constant": 0.1,
        "rare": np.arange(n) == 3,
        "noise": rng.normal(size=n),
        "treated": treated,
        "died": rng.random(n) < expit(2 * np.abs(severity) - 2),
        "days": 20 - 5 * np.abs(severity) + 2 * treated + rng.normal(size=n),
    }
    return (
        pd.DataFrame(columns)
        .astype(float)
        .assign(stay_id=np.arange(n) - 25, prob_mort=0.1)
    )


def collect_held_out_predictions(spark, pdf: pd.DataFrame) -> pd.DataFrame:
    design = Design(
        spark.createDataFrame(pdf),
        "stay_id",
        [SAMPLE._replace(targets=SAMPLE.targets[:2])],
    )
    predictions = fit_ensembles(design, LEARNERS).predictions(held_out=True).toPandas()
    pivoted = predictions.pivot(
        index="id", columns="target", values=list(LEARNERS)
    ).loc[pdf.stay_id]
    return pivoted.set_axis(
        [f"{target} {learner}" for learner, target in pivoted.columns], axis=1
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("rows_per_task", [(3_500, 250_000), (1, 40)])
def test_regression_is_independent_of_partitioning(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(designs, "ROWS_PER_TASK", rows_per_task)
    pdf = simulate_cohort(300).assign(died=lambda df: (df.severity > 1) * 1.0)
    subsets_by_filter = {
        "true": pdf,
        "noise > 1": pdf[pdf.noise > 1],
        "severity < 0": pdf[pdf.severity < 0],
        "rare = 1": pdf[pdf.rare == 1],
    }
    design = Design(
        spark.createDataFrame(pdf),
        "stay_id",
        [SAMPLE._replace(where=where) for where in [*subsets_by_filter, "false"]],
    )
    predictions = fit_ensembles(design, ["glm"]).predictions().orderBy("id").toPandas()
    for sample_idx, subset in enumerate(subsets_by_filter.values()):
        for target, binary in SAMPLE.targets:
            expected = StandardizedRidge(subset, PREDICTORS, target, binary)(subset)
            actual = predictions.glm[
                (predictions["sample"] == sample_idx) & (predictions.target == target)
            ]
            assert actual.to_numpy() == pytest.approx(expected, abs=1e-8)


def test_loss_derivatives_are_aggregated_in_spark_as_typed_columns(spark, monkeypatch):
    monkeypatch.setattr(designs, "ROWS_PER_TASK", (1, 40))
    pdf = simulate_cohort(300)
    beta = np.array([0.2, -0.5, 0.1])
    design = Design(
        spark.createDataFrame(pdf),
        "stay_id",
        [Sample(("severity", "noise"), (Target("died"),))],
    )
    sums_df = compute_loss_derivatives(design, design.fits([4]), beta[None])
    assert re.search(
        r"(?s)Aggregate.*Exchange hashpartitioning\(fit.*partial_sum.*MapInArrow",
        get_executed_plan(sums_df),
    )
    assert {dtype for _, dtype in sums_df.dtypes} == {
        "bigint",
        "double",
        "array<double>",
    }

    train_pdf = pdf[pdf.stay_id % NUM_FOLDS != 4]
    z = StandardizedRidge(train_pdf, ["severity", "noise"], "died").design(train_pdf)
    y = train_pdf.died.to_numpy()
    fitted, actual = expit(z @ beta), sums_df.first()
    assert actual.loss == pytest.approx(
        -np.log(np.where(y == 1, fitted, 1 - fitted)).sum()
    )
    assert actual.gradient == pytest.approx(z.T @ (fitted - y))
    assert actual.hessian == pytest.approx(
        ((z.T * fitted * (1 - fitted)) @ z)[np.triu_indices(3)]
    )


def test_outliers_in_one_fold_do_not_cause_precision_loss(spark):
    pdf = simulate_cohort(300)
    beta = np.array([0.2, -0.5, 0.1])
    pdf["noise"] += 1e12 * (pdf.stay_id % NUM_FOLDS == 4)
    design = Design(
        spark.createDataFrame(pdf),
        "stay_id",
        [Sample(("copy", "noise"), (Target("days", False),))],
    )
    sums = (
        compute_loss_derivatives(design, design.fits([4, 5]), np.stack([beta, beta]))
        .orderBy("fit")
        .collect()
    )
    for holdout_fold, actual in zip([4, 5], sums, strict=True):
        train_pdf = pdf[pdf.stay_id % NUM_FOLDS != holdout_fold]
        z = StandardizedRidge(train_pdf, ["copy", "noise"], "days", False).design(
            train_pdf
        )
        assert actual.gradient == pytest.approx(
            z.T @ (z @ beta - train_pdf.days.to_numpy()), abs=1e-4
        )
        assert actual.hessian == pytest.approx((z.T @ z)[np.triu_indices(3)], abs=1e-5)


def test_scoring_a_sample_prunes_partitions_and_avoids_shuffle(spark):
    pdf = simulate_cohort(300)
    filters = ["true", "noise > 1", "severity < 0"]
    design = Design(
        spark.createDataFrame(pdf),
        "stay_id",
        [SAMPLE._replace(where=where) for where in filters],
    )
    design_subset = design.only([(1, "died")])
    models = fit_ensembles(
        design_subset, LEARNERS, tuning=Hyperparameters(tree_depth=2)
    )
    for predictions_df in (
        models.predictions(),
        models.potential_outcomes([Effect(1, "treated", "died")]),
    ):
        assert not re.search("Exchange", get_executed_plan(predictions_df))
        assert re.search(
            r"PartitionFilters: \[[^\]]*cell", get_executed_plan(predictions_df)
        )
        assert predictions_df.count() == (pdf.noise > 1).sum()
    partition_dirs = {Path(path).parent.name for path in design.table.inputFiles()}
    assert design.table.count() == 300 and partition_dirs == {
        "cell=0",
        "cell=0_1",
        "cell=0_2",
        "cell=0_1_2",
    }


def test_tree_splits_minimize_squared_error_over_candidates(spark, monkeypatch):
    monkeypatch.setattr(forest, "CANDIDATE_SHARE", 1.0)
    monkeypatch.setattr(designs, "ROWS_PER_TASK", (1, 100))
    pdf = simulate_cohort(400)
    days_target = SAMPLE.targets[1]
    design = Design(
        spark.createDataFrame(pdf), "stay_id", [SAMPLE._replace(targets=(days_target,))]
    )
    (trees,) = forest.fit_forests(design, design.fits(), depth=3)

    def sse(*groups: np.ndarray) -> float:
        return sum(
            ((group - group.mean()) ** 2).sum() for group in groups if len(group)
        )

    def check_subtree(
        tree: int, edges: np.ndarray, node: int, x: np.ndarray, y: np.ndarray
    ) -> None:
        if node >= 8:
            assert not len(y) or trees["leaves"][tree, node - 8] == pytest.approx(
                y.mean()
            )
            return
        candidates = [
            x[:, col_idx] > edge for (_, col_idx), edge in np.ndenumerate(edges)
        ]
        errors = [
            sse(y[mask], y[~mask])
            for mask in candidates
            if MIN_LEAF_ROWS <= mask.sum() <= len(y) - MIN_LEAF_ROWS
        ]
        right_mask = (
            x[:, trees["predictors"][tree, node]] > trees["thresholds"][tree, node]
        )
        assert sse(y[right_mask], y[~right_mask]) == pytest.approx(
            min(errors, default=sse(y))
        )
        for child, mask in enumerate([~right_mask, right_mask], start=2 * node):
            check_subtree(tree, edges, child, x[mask], y[mask])

    for tree, (edges, folds) in enumerate(
        zip(forest._compute_bin_edges(design, 0), assign_tree_folds(), strict=True)
    ):
        train_pdf = pdf[folds[pdf.stay_id % NUM_FOLDS]]
        check_subtree(
            tree,
            edges,
            1,
            train_pdf[list(PREDICTORS)].to_numpy(),
            train_pdf.days.to_numpy(),
        )


def test_spline_matches_least_squares_regardless_of_other_samples(spark):
    pdf = simulate_cohort(600)
    days_target = SAMPLE.targets[1]
    pdf["noise"] = np.where(pdf.treated == 1, pdf.noise, pdf.noise > 0)
    pdf["died"] = pdf.died.where(pdf.treated == 1)
    untreated = Sample(("severity", "noise"), (days_target,), "treated = 0")
    treated = Sample(
        ("severity", "noise"), (days_target, Target("died")), "treated = 1"
    )
    variants = (
        Design(spark.createDataFrame(pdf), "stay_id", samples)
        for samples in ([untreated], [untreated, treated])
    )
    single_fit, joint_fit = (
        hinge.fit_splines(design, design.fits([4]), None)[0] for design in variants
    )
    assert (single_fit["terms"] == joint_fit["terms"]).all()

    train_pdf = pdf[(pdf.treated == 0) & (pdf.stay_id % NUM_FOLDS != 4)]
    x = train_pdf[["severity", "noise"]].to_numpy()
    basis = [
        np.maximum(sign * (x[:, int(col_idx)] - knot), floor)
        for col_idx, knot, sign, floor in joint_fit["terms"]
    ]
    assert joint_fit["weights"] == pytest.approx(
        np.linalg.lstsq(np.column_stack(basis), train_pdf.days)[0]
    )


def test_cross_validation_handles_extreme_outlier(spark):
    pdf = simulate_cohort(3000)
    pdf.loc[7, "noise"] = 1e12
    blends = fit_ensembles(
        Design(spark.createDataFrame(pdf), "stay_id", [SAMPLE]), ["glm", "mean"]
    ).blends
    for target, binary in SAMPLE.targets:
        assert blends[0, target].risks == pytest.approx(
            BaseEnsemble(pdf, PREDICTORS, target, binary).risks, rel=1e-7
        )


def test_flexible_learners_capture_nonlinearity_without_label_leakage(spark):
    pdf = simulate_cohort(2000)
    before = collect_held_out_predictions(spark, pdf)
    in_fold = (pdf.stay_id % NUM_FOLDS == 4).to_numpy()
    for target, max_mse_ratio in {"days": 0.4, "died": 0.9}.items():
        mse = {
            learner: (
                (before[f"{target} {learner}"].to_numpy() - pdf[target]) ** 2
            ).mean()
            for learner in LEARNERS
        }
        assert max(mse["hinge"], mse["forest"]) < max_mse_ratio * min(
            mse["glm"], mse["lasso"], mse["mean"]
        )

    after = collect_held_out_predictions(
        spark,
        pdf.assign(
            died=np.where(in_fold, 1 - pdf.died, pdf.died), days=pdf.days + 50 * in_fold
        ),
    )
    assert after[in_fold].to_numpy() == pytest.approx(
        before[in_fold].to_numpy(), abs=1e-3
    )
    assert ((after[~in_fold] - before[~in_fold]).abs().max() > 0.01).all()


@pytest.mark.parametrize("absurd", [3.0, 1e9])
def test_held_out_row_does_not_affect_other_predictions_in_its_fold(spark, absurd):
    pdf = simulate_cohort(2000)
    perturbed_pdf = pdf.copy()
    perturbed_pdf.loc[pdf.stay_id == 4, ["severity", "constant", "noise", "days"]] = (
        absurd
    )
    perturbed_pdf.loc[pdf.stay_id == 4, ["rare", "treated", "died"]] = (
        1 - pdf[["rare", "treated", "died"]]
    )
    rest_of_fold = ((pdf.stay_id % NUM_FOLDS == 4) & (pdf.stay_id != 4)).to_numpy()
    before, after = (
        collect_held_out_predictions(spark, data)[rest_of_fold]
        for data in (pdf, perturbed_pdf)
    )
    for model in before:
        is_iterative = model.endswith(("glm", "lasso"))
        assert after[model].to_numpy() == pytest.approx(
            before[model].to_numpy(), abs=1e-5 if is_iterative else 1e-10
        )


def test_predictions_are_independent_of_task_count(spark, monkeypatch):
    pdf = simulate_cohort(6000).assign(copy=0.0)
    baseline = collect_held_out_predictions(spark, pdf)
    monkeypatch.setattr(designs, "ROWS_PER_TASK", (1, 700))
    abs_diff = (collect_held_out_predictions(spark, pdf) - baseline).abs()
    # Rounding breaks ties between equivalent splits unless sums are integers, so "days forest" has a looser tolerance.
    assert (
        abs_diff.drop(columns="days forest").max().max() < 1e-6
        and abs_diff["days forest"].mean() < 1e-3
    )


def test_bins_and_knots_use_exact_per_fold_quantiles(spark, monkeypatch, both_plans):
    monkeypatch.setattr(designs, "ROWS_PER_TASK", (1, 2000))
    pdf = simulate_cohort(8003)
    subsets_by_filter = {
        "true": pdf,
        "noise > 1": pdf[pdf.noise > 1],
        "rare = 1": pdf[pdf.rare == 1],
        "false": pdf[:0],
    }
    design = Design(
        spark.createDataFrame(pdf),
        "stay_id",
        [SAMPLE._replace(where=where) for where in subsets_by_filter],
    )
    for sample_idx, subset in enumerate(subsets_by_filter.values()):
        actual = design.quantiles()[sample_idx]
        assert set(np.flatnonzero(design.filled_folds(sample_idx))) == set(
            subset.stay_id % NUM_FOLDS
        )
        for fold, fold_pdf in subset.groupby(subset.stay_id % NUM_FOLDS):
            assert (
                actual[fold]
                == np.quantile(
                    fold_pdf[list(PREDICTORS)], QUANTILE_LEVELS, axis=0, method="lower"
                )
            ).all()


def test_lasso_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(lasso, "MAX_SHRINKAGE_STEPS", 2)
    hessian = np.array([[[1, 0.99], [0.99, 1]]])
    with pytest.raises(ArithmeticError, match="did not converge"):
        lasso.solve_admm_steps(
            np.zeros((1, 2)), np.array([[1.0, -1.0]]), hessian, np.full((1, 2, 1), 0.01)
        )


def test_hyperparameters_control_tree_depth_and_hinge_terms(spark):
    design = Design(spark.createDataFrame(simulate_cohort(400)), "stay_id", [SAMPLE])
    for hyperparams, depth in (
        (Hyperparameters(), 6),
        (Hyperparameters(tree_depth=2, max_hinge_terms=2), 2),
    ):
        models = fit_ensembles(
            design, ["forest", "hinge"], tuning=hyperparams
        ).parameters[0, "days"]
        split_nodes = np.isfinite(models["forest"][NO_HOLDOUT_FOLD]["thresholds"]).any(
            axis=0
        )
        assert int(np.flatnonzero(split_nodes).max()).bit_length() == depth
        assert (len(models["hinge"][NO_HOLDOUT_FOLD]["terms"]) == 2) == (depth == 2)


def test_single_fold_yields_null_held_out_predictions_and_falls_back_to_mean(spark):
    pdf = simulate_cohort(40).assign(stay_id=lambda df: 10 * df.stay_id)
    assert collect_held_out_predictions(spark, pdf).isna().all(axis=None)
    blends = fit_ensembles(
        Design(spark.createDataFrame(pdf), "stay_id", [SAMPLE]), ["glm", "mean"]
    ).blends
    assert all(
        blend.risks is None and blend.weights == [0, 1] for blend in blends.values()
    )


def test_two_rows_in_two_folds_predict_each_other(spark):
    pdf = simulate_cohort(2).assign(died=[0.0, 1.0])
    for model, predicted in collect_held_out_predictions(spark, pdf).items():
        assert predicted.to_numpy() == pytest.approx(
            pdf[model.split()[0]].to_numpy()[::-1]
        )


def test_mllib_forest_excludes_scored_fold_from_training(spark):
    def predict(pdf: pd.DataFrame) -> pd.Series:
        design = Design(
            spark.createDataFrame(pdf),
            "stay_id",
            [Sample(PREDICTORS, (Target("died"),))],
        )
        return (
            predict_out_of_fold_forests(design)
            .toPandas()
            .set_index("id")
            .predicted[pdf.stay_id]
        )

    pdf = simulate_cohort(60).assign(
        stay_id=lambda df: 10 * df.stay_id + df.died.astype(int)
    )
    assert predict(pdf).tolist() == (1 - pdf.died).tolist()
    assert predict(pdf[pdf.died == 1]).isna().all()


def test_mllib_lasso_handles_single_event_and_constant_label(spark):
    def fit(died: list[float]):
        df = spark.createDataFrame(simulate_cohort(2).assign(died=died))
        return fit_lasso_cv(
            Design(df, "stay_id", [Sample(PREDICTORS, (Target("died"),))])
        )

    model = fit([0.0, 1.0])
    assert (
        model.penalty > 0
        and model.intercept == pytest.approx(0)
        and not any(model.slopes)
    )
    assert fit([1.0, 1.0]) is None


def test_out_of_fold_trees_cover_all_other_folds():
    folds = assign_tree_folds()
    tree_counts = (~folds).T.astype(int) @ folds
    assert (tree_counts[~np.eye(NUM_FOLDS, dtype=bool)] >= 3).all()


def test_rejects_missing_values(spark):
    df = spark.createDataFrame(simulate_cohort(20)).replace(1.0, None, "rare")
    with pytest.raises(Exception, match="missing values in .*rare"):
        fit_ensembles(Design(df, "stay_id", [SAMPLE]), ["glm"])


def test_rejects_continuous_target_declared_as_binary(spark):
    df = spark.createDataFrame(simulate_cohort(20))
    with pytest.raises(ValueError, match="days is modelled as yes/no"):
        fit_ensembles(
            Design(df, "stay_id", [Sample(PREDICTORS, (Target("days"),))]), ["glm"]
        )


def test_rejects_unknown_learners():
    with pytest.raises(ValueError, match="boosting"):
        fit_ensembles(None, ["glm", "boosting"])


@pytest.mark.parametrize("seed", range(10))
def test_nnls_weights_satisfy_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    z = rng.normal(size=(30, 5))
    y = rng.normal(size=30)
    z[:, 4] = z[:, 0]
    weights = non_negative_least_squares(z.T @ z, z.T @ y)
    gradient = z.T @ (z @ weights - y)
    assert (
        weights.min() >= 0
        and gradient.min() > -1e-9
        and gradient @ weights == pytest.approx(0, abs=1e-9)
    )


def test_estimate_recovers_true_effect_and_scales_with_outcome(spark):
    pdf = simulate_cohort(4000).assign(
        hours=lambda df: 24 * df.days + 7, spared=lambda df: 1 - df.treated
    )
    cases = [("days", "treated"), ("hours", "treated"), ("days", "spared")]
    estimands = [
        Estimand(
            Cohort("simulated", (treatment,), ("severity", "noise")),
            Target(outcome, False),
            treatment,
            Stratum("all", 0.0, 1.0),
        )
        for outcome, treatment in cases
    ]
    estimates = {
        (row.outcome, row.treatment): row
        for row in estimate_effects(
            spark.createDataFrame(pdf), estimands, LEARNERS
        ).collect()
    }
    days, hours, swapped = (estimates[case] for case in cases)
    assert pdf.days[pdf.treated == 1].mean() - pdf.days[pdf.treated == 0].mean() < 1
    assert days.psi == pytest.approx(2, abs=3 * days.se) and days.se < 0.05
    assert (hours.psi, hours.se) == pytest.approx(
        (24 * days.psi, 24 * days.se), rel=1e-3
    )
    assert (swapped.psi, swapped.se) == pytest.approx((-days.psi, days.se), rel=1e-3)


def test_full_ensemble_recovers_known_effects_in_every_stratum(spark):
    """Use synthetic stays where the treatment effect on mortality and free days varies by race and risk range."""
    pdf = simulate_cohort(24_000)
    rng = np.random.default_rng(0)
    pdf["ethnicity_white"] = rng.integers(2, size=len(pdf))
    pdf["prob_mort"] = rng.choice([0.03, 0.08, 0.15, 0.5], len(pdf))
    pdf["gain"] = np.where(pdf.ethnicity_white, -1, 1) * (0.05 + pdf.prob_mort / 4)
    baseline_risk = 0.2 + 0.6 * expit(3 * np.abs(pdf.severity) - 3)
    pdf["died"] = (rng.random(len(pdf)) < baseline_risk + pdf.gain * pdf.treated) * 1.0
    pdf["days"] += (20 * pdf.gain - 2) * pdf.treated
    cohort = Cohort("simulated", ("treated",), ("severity", "noise", "prob_mort"))
    strata = [
        Stratum(race, *bounds)
        for race in ("white", "non-white", "all")
        for bounds in MORTALITY_RANGES
    ]
    estimands = [
        Estimand(cohort, outcome, "treated", stratum)
        for outcome in SAMPLE.targets[:2]
        for stratum in strata
    ]
    effects = estimate_effects(
        spark.createDataFrame(pdf), estimands, LEARNERS
    ).toPandas()
    for key, stratum_pdf in brute_strata(pdf, ["white", "non-white", "all"]):
        stratum_effects = effects[
            (effects[list(key)] == pd.Series(key)).all(axis=1)
        ].set_index("outcome")
        for outcome, scale, max_se in (("died", 1, 0.02), ("days", 20, 0.1)):
            true_effect = scale * stratum_pdf.gain.mean()
            estimate = stratum_effects.loc[outcome]
            crude = stratum_pdf.groupby("treated")[outcome].mean().diff().iloc[-1]
            assert (
                abs(estimate.psi - true_effect)
                < 3 * estimate.se
                < abs(crude - true_effect)
                and estimate.se < max_se
            )
