"""Test effect estimates against a brute-force reference implementation."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from staywise.plans.effects import analyses, grid, model_free
from staywise.plans.effects.effect_files import read_effect_files
from staywise.plans.reports.figures import effect_errorbars
from tests import brute_force
from tests.brute_force import (
    RACE_GROUPS,
    MORTALITY_RANGES,
    TREATMENTS,
    effect_grid,
    regression_grid,
    load_reliable_cohort,
    iter_strata,
    study_frame,
    with_dialysis_eligibility,
)
from tests.support import assert_same_rows, defined

KEY_COLUMNS = ["outcome", "treatment", "race", "prob_mort_start", "prob_mort_end"]


def assert_estimates_match(actual: pa.Table, expected: list[dict]) -> None:
    assert_same_rows(
        actual,
        [{name: row[name] for name in actual.column_names} for row in expected],
        tolerance=1e-7,
    )


def index_by_key(rows: list[dict]) -> dict[tuple, dict]:
    return {tuple(row[name] for name in KEY_COLUMNS): row for row in rows}


@pytest.mark.parametrize("size", ["small", "medium"])
def test_regression_grid(run, request, size):
    source = request.getfixturevalue(size)
    effects = run(analyses.regression_targeted_effects, source)
    assert effects.num_rows == 210
    assert_estimates_match(effects, regression_grid(source))


def test_base_ensemble_effects(run, small):
    expected = effect_grid(
        *study_frame(small), ["mortality_in"], brute_force.BaseEnsemble
    )
    for row in expected:
        weights = (
            [model.w_glm for model in row["models"]] if row["models"] else [None, None]
        )
        row["q_glm_weight"], row["g_glm_weight"] = weights
    assert_estimates_match(run(analyses.base_ensemble_effects, small), expected)


def test_cross_fitted_effects(run, medium):
    expected = effect_grid(*study_frame(medium), ["mortality_in"], brute_force.CrossFit)
    assert_estimates_match(run(analyses.cross_fitted_effects, medium), expected)


def test_stratum_counts_sum_to_totals(run, medium):
    """Counts for the disjoint risk ranges sum to the full range, and the two race groups sum to the whole cohort."""
    effects = index_by_key(
        run(analyses.regression_targeted_effects, medium).to_pylist()
    )
    white, non_white, all_races = (
        np.array(
            [
                effects[(outcome, "mv_elig", race, *risk)]["n"]
                for risk in MORTALITY_RANGES
            ]
        )
        for outcome, race in [
            ("mortality_in", "white"),
            ("mortality_in", "non-white"),
            ("blood_yes", "all"),
        ]
    )
    assert (white + non_white == all_races).all() and all_races[:4].sum() == all_races[
        4
    ]


def test_race_contrasts(run, small):
    effects = index_by_key(regression_grid(small))
    expected = []
    for (outcome, treatment, race, *risk), white in effects.items():
        if race == "white":
            non_white = effects[(outcome, treatment, "non-white", *risk)]
            row = white | dict.fromkeys(["gap", "se", "i_ci", "s_ci"])
            row |= {"psi_white": white["psi"], "psi_non_white": non_white["psi"]}
            if None not in (white["psi"], non_white["psi"]):
                gap = non_white["psi"] - white["psi"]
                se = math.hypot(white["se"], non_white["se"])
                row |= {
                    "gap": gap,
                    "se": se,
                    "i_ci": gap - 1.96 * se,
                    "s_ci": gap + 1.96 * se,
                }
            expected.append(row)
    assert_estimates_match(run(analyses.race_effect_contrasts, small), expected)


def test_negative_controls(run, small):
    effects = index_by_key(regression_grid(small))
    expected = []
    for outcome in ("odd_hour", "insulin_yes"):
        for treatment in TREATMENTS:
            rows = [
                row
                for risk in MORTALITY_RANGES[:4]
                if (row := effects[(outcome, treatment, "all", *risk)])["se"]
            ]
            weights = [row["se"] ** -2 for row in rows]
            psi = np.average([row["psi"] for row in rows], weights=weights)
            se = sum(weights) ** -0.5
            n_alarms = sum(not row["i_ci"] <= 0 <= row["s_ci"] for row in rows)
            pooled = {
                "pooled_psi": psi,
                "pooled_se": se,
                "passed": bool(abs(psi) <= 1.96 * se),
            }
            expected.append(
                {
                    "outcome": outcome,
                    "treatment": treatment,
                    "n_estimates": len(rows),
                    "n_alarms": n_alarms,
                }
                | pooled
            )
    assert_estimates_match(run(analyses.negative_control_check, small), expected)


def assert_effect_file_matches(
    spark, output_dir, cohort: str, expected: list[dict]
) -> None:
    saved_df = read_effect_files(spark, str(output_dir), cohort, ["mortality_in"])
    assert_estimates_match(
        saved_df.select(*KEY_COLUMNS, "n", "n_treated", "psi", "se").toArrow(), expected
    )


def test_rrt_window_sensitivity(spark, small, tmp_path):
    stays, predictors = study_frame(small)
    effects = analyses.rrt_window_sensitivity(spark, small, str(tmp_path)).toArrow()
    expected = []
    for days in (1, 3, 5):
        window_effects = effect_grid(
            with_dialysis_eligibility(small, stays, days), predictors, ["mortality_in"]
        )
        assert_effect_file_matches(spark, tmp_path, f"rrt_{days}d", window_effects)
        expected += [row | {"window_days": days} for row in window_effects]
    assert_estimates_match(effects, expected)


def test_cohorts_use_their_own_stays_and_confounders(spark, small, tmp_path):
    effects = analyses.multi_cohort_effects(spark, small, str(tmp_path)).toArrow()
    expected = []
    for name, cohort in {
        "main": study_frame(small),
        "reliable_units": load_reliable_cohort(small),
    }.items():
        cohort_effects = effect_grid(*cohort, ["mortality_in"])
        assert_effect_file_matches(spark, tmp_path, name, cohort_effects)
        expected += [row | {"cohort": name} for row in cohort_effects]
    assert_estimates_match(effects, expected)


def test_resumed_grid_matches_uninterrupted_run(run, small):
    rows = [row for row in regression_grid(small) if row["outcome"] == "mortality_in"]
    expected = [
        row | {"saved_in_run": 1 if row["treatment"] == "mv_elig" else 2}
        for row in rows
    ]
    assert_estimates_match(run(grid.effect_grid_resume, small), expected)


def test_errorbars(run, small):
    scales = {
        "mortality_in": 100,
        "comb_noso": 100,
        "odd_hour": 100,
        "free_days_hosp_28": 1,
    }
    treatment_names = dict(
        zip(TREATMENTS, ["Mechanical Ventilation", "RRT", "Vasopressor(s)"])
    )
    series = {
        "white": "White group",
        "non-white": "Racial-ethnic group",
        "all": "All races",
    }
    expected = []
    for row in regression_grid(small):
        x = MORTALITY_RANGES.index((row["prob_mort_start"], row["prob_mort_end"]))
        psi = row["psi"]
        if row["outcome"] in scales and x < 4:
            bar = [None] * 3
            if psi is not None:
                bar = (
                    np.array([psi, psi - row["i_ci"], row["s_ci"] - psi])
                    * scales[row["outcome"]]
                )
            labels = {
                "x_label": ["0-6", "7-11", "12-21", ">21"][x],
                "treatment_name": treatment_names[row["treatment"]],
            }
            expected.append(
                row
                | labels
                | {"x": x, "series": series[row["race"]]}
                | dict(zip(["y", "err_low", "err_high"], bar))
            )
    assert_estimates_match(run(effect_errorbars, small), expected)


@pytest.mark.parametrize("size", ["small", "medium"])
def test_risk_score_tmle(run, request, size):
    source = request.getfixturevalue(size)
    expected = []
    for key, rows in iter_strata(study_frame(source)[0], [*RACE_GROUPS, "all"]):
        for treatment in TREATMENTS if len(rows) else []:
            psi = se = None
            if rows[treatment].nunique() == rows.mortality_in.nunique() == 2:
                g = rows.groupby("sofa")[treatment].transform("mean").to_numpy()
                risk = rows.prob_mort.to_numpy()
                psi, se = brute_force.compute_tmle(
                    rows[treatment].to_numpy(),
                    rows.mortality_in.to_numpy(float),
                    g,
                    risk,
                    risk,
                )
            expected.append(
                key | {"treatment": treatment, "n": len(rows), "psi": psi, "se": se}
            )
    assert_estimates_match(
        run(model_free.risk_score_targeted_effects, source), expected
    )


def test_risk_score_tmle_runs_without_python_workers(spark, small, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert (
        model_free.risk_score_targeted_effects(spark, small).where("se > 0").collect()
    )


def test_bootstrap_matches_row_level_resampling(run, medium):
    intervals = run(model_free.bootstrap_effect_intervals, medium)
    expected = [
        row
        for row in defined(medium, "cell_adjusted_effects").to_pylist()
        if row["outcome"] == "mortality_in"
    ]
    assert_estimates_match(
        intervals.drop_columns(["boot_se", "boot_low", "boot_high"]), expected
    )

    intervals_by_key = index_by_key(
        [row | {"outcome": "mortality_in"} for row in intervals.to_pylist()]
    )
    rng = np.random.default_rng(1)
    for key, rows in iter_strata(
        defined(medium, "analysis_table").to_pandas().sort_values("stay_id"), ["all"]
    ):
        if min(rows.mv_elig.sum(), len(rows) - rows.mv_elig.sum()) < 100:
            continue
        flags = np.column_stack(
            [
                rows.rrt_elig,
                rows.vp_elig,
                rows.sofa >= 6,
                rows.admission_age >= 65,
                rows.mv_elig,
            ]
        )
        bin_index = flags @ [16, 8, 4, 2, 1]
        died = rows.mortality_in.to_numpy()
        estimates = []
        for indices in rng.integers(len(rows), size=(4000, len(rows))):
            n, deaths = (
                np.bincount(bin_index[indices], weights, 32).reshape(16, 2)
                for weights in (None, died[indices])
            )
            risk = np.where(n > 0, deaths / np.maximum(n, 1), deaths.sum(0) / n.sum(0))
            estimates.append(np.average(risk[:, 1] - risk[:, 0], weights=n.sum(1)))
        row = intervals_by_key[("mortality_in", "mv_elig", *key.values())]
        assert row["boot_se"] == pytest.approx(np.std(estimates), rel=0.12)
        assert [row["boot_low"], row["boot_high"]] == pytest.approx(
            np.quantile(estimates, [0.025, 0.975]), abs=row["boot_se"] / 2
        )


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [(grid.binary_effect_grid, 90), (grid.continuous_effect_grid, 120)],
)
def test_five_learner_grids_are_close_to_regression_baseline(run, medium, job, n_rows):
    effects = index_by_key(run(job, medium).to_pylist())
    regression_effects = index_by_key(regression_grid(medium))
    assert len(effects) == n_rows
    for key, row in effects.items():
        baseline = regression_effects[key]
        assert row["n"] == baseline["n"] and row["learners"] == [
            "glm",
            "mean",
            "lasso",
            "forest",
            "hinge",
        ]
        if baseline["psi"] is None:
            assert all(
                row[name] is None
                for name in ["psi", "i_ci", "s_ci", "pvalue", "q_weights", "g_weights"]
            )
            continue
        for weights in (row["q_weights"], row["g_weights"]):
            assert (
                len(weights) == 5
                and min(weights) >= 0
                and sum(weights) == pytest.approx(1)
            )
        se = (row["s_ci"] - row["i_ci"]) / 3.92
        assert row["psi"] == pytest.approx((row["i_ci"] + row["s_ci"]) / 2)
        assert row["pvalue"] == pytest.approx(
            max(math.erfc(abs(row["psi"] / se) / math.sqrt(2)), 1e-12)
        )
        if min(baseline["n_treated"], baseline["n"] - baseline["n_treated"]) >= 500:
            tolerance = (
                0.04
                if job is grid.binary_effect_grid
                else 1 + abs(baseline["psi"]) / 10
            )
            assert row["psi"] == pytest.approx(baseline["psi"], abs=tolerance)
