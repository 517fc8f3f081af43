"""Tests for propensity and outcome models, against a brute-force reference if the fit is unique, else on accuracy."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from staywise.plans.effects import matching, outcome_models, propensity
from tests.brute_force import (
    RACE_GROUPS,
    TREATMENTS,
    BaseEnsemble,
    StandardizedRidge,
    expit,
    iter_strata,
    study_frame,
)
from tests.support import assert_same_rows, read_csv_rows, defined

ALL_RACE_GROUPS = [*RACE_GROUPS, "all"]


def reference_propensities(source: str, races: list[str]):
    stays, predictors = study_frame(source)
    for key, rows in iter_strata(stays, races):
        for treatment in TREATMENTS if len(rows) else []:
            g_raw = StandardizedRidge(rows, predictors, treatment)(rows)
            g = g_raw.clip(0.05, 0.95)
            weight = 1 / np.where(rows[treatment] == 1, g, 1 - g)
            scored = rows.assign(
                treated=rows[treatment].astype(int), g_raw=g_raw, g=g, weight=weight
            )
            yield key | {"treatment": treatment}, scored


def test_propensity_scores(run, small):
    expected = [
        key | row
        for key, rows in reference_propensities(small, ALL_RACE_GROUPS)
        for row in rows[["stay_id", "g_raw", "g"]].to_dict("records")
    ]
    assert_same_rows(run(propensity.propensity_scores, small), expected, tolerance=1e-8)


def test_propensity_overlap(run, small):
    expected = []
    for key, rows in reference_propensities(small, ALL_RACE_GROUPS):
        for treated, arm in rows.groupby("treated"):
            score_stats = {
                "g_min": arm.g_raw.min(),
                "g_median": arm.g_raw.median(),
                "g_max": arm.g_raw.max(),
            }
            weight_stats = {
                "share_clipped": (arm.g != arm.g_raw).mean(),
                "effective_n": arm.weight.sum() ** 2 / (arm.weight**2).sum(),
            }
            expected.append(
                key | {"treated": treated, "n": len(arm)} | score_stats | weight_stats
            )
    assert_same_rows(
        run(propensity.propensity_overlap, small), expected, tolerance=1e-8
    )


def test_follow_up_curves(run, small):
    death_offsets = (
        defined(small, "discharge_outcomes")
        .to_pandas()
        .set_index("stay_id")
        .dod_icuout_offset
    )
    expected = []
    for key, rows in reference_propensities(small, ALL_RACE_GROUPS):
        for treated, arm in rows.groupby("treated"):
            death_day = np.where(arm.mortality_in == 1, 0, death_offsets[arm.stay_id])
            for day in range(91):
                is_dead = death_day <= day
                rates = {
                    "mortality": is_dead.mean(),
                    "weighted_mortality": np.average(is_dead, weights=arm.weight),
                }
                counts = {
                    "treated": treated,
                    "follow_up_day": day,
                    "n": len(arm),
                    "n_dead": int(is_dead.sum()),
                }
                expected.append(key | counts | rates)
            assert is_dead.sum() == arm.mortality_90.sum()
    assert_same_rows(
        run(propensity.mortality_follow_up_curves, small), expected, tolerance=1e-8
    )


@pytest.mark.parametrize("size", ["small", "medium"])
def test_matches_treated_stays_to_nearest_control_within_caliper(
    spark, request, tmp_path, size
):
    source = request.getfixturevalue(size)
    pairs = matching.matched_cohort(spark, source, str(tmp_path)).collect()
    pairs_by_key = {(pair.treatment, pair.stay_id): pair for pair in pairs}
    use_counts = Counter(
        (pair.treatment, pair.control_stay_id)
        for pair in pairs
        if pair.control_stay_id is not None
    )
    report = {
        tuple(report_row.values())[:4]: report_row
        for report_row in read_csv_rows(tmp_path / "report")
    }
    assert len(pairs_by_key) == len(pairs) == len(read_csv_rows(tmp_path / "pairs"))
    for key, rows in reference_propensities(source, RACE_GROUPS):
        if key["prob_mort_end"] - key["prob_mort_start"] == 1 or not rows.treated.any():
            continue
        stays = rows.assign(
            score=np.log(
                rows.g_raw.clip(upper=1 - 1e-15) / (1 - rows.g_raw).clip(1e-15)
            )
        )
        controls = stays[stays.treated == 0].set_index("stay_id")
        differences = []
        for stay in stays[stays.treated == 1].itertuples():
            pair, distances = (
                pairs_by_key.pop((key["treatment"], stay.stay_id)),
                (controls.score - stay.score).abs(),
            )
            assert (pair.g_raw, pair.treated_died) == pytest.approx(
                (stay.g_raw, stay.mortality_in)
            )
            assert pair.caliper == (
                pytest.approx(0.2 * stays.score.std()) if len(controls) else None
            )
            assert pair.control_uses == use_counts.get(
                (pair.treatment, pair.control_stay_id)
            )
            if len(controls) and distances.min() <= pair.caliper:
                assert distances[pair.control_stay_id] == pytest.approx(
                    distances.min(), abs=1e-7
                )
                assert pair.control_died == controls.mortality_in[pair.control_stay_id]
                differences.append(pair.treated_died - pair.control_died)
            else:
                assert (pair.control_stay_id, pair.control_died) == (None, None)
        report_row = report[
            key["treatment"],
            key["race"],
            str(key["prob_mort_start"]),
            str(key["prob_mort_end"]),
        ]
        assert float(report_row["share_matched"]) == pytest.approx(
            len(differences) / stays.treated.sum()
        )
        assert float(report_row["mortality_difference"] or 0) == pytest.approx(
            np.mean(differences or [0])
        )
    assert not pairs_by_key


def test_covariate_balance(run, small):
    expected = []
    for key, rows in reference_propensities(small, ["all"]):
        if key["prob_mort_end"] - key["prob_mort_start"] < 1:
            continue
        arms = {
            "treated": rows[rows.treated == 1],
            "untreated": rows[rows.treated == 0],
        }
        for confounder in set(study_frame(small)[1]) - set(TREATMENTS):
            row = {"treatment": key["treatment"], "confounder": confounder}
            row |= {
                f"mean_{label}": arm[confounder].mean() for label, arm in arms.items()
            }
            row |= {
                f"weighted_{label}": np.average(arm[confounder], weights=arm.weight)
                for label, arm in arms.items()
            }
            pooled_sd = np.sqrt(
                np.mean([arm[confounder].var() for arm in arms.values()])
            )
            for smd_col, prefix in {
                "smd_crude": "mean",
                "smd_weighted": "weighted",
            }.items():
                row[smd_col] = (
                    (row[f"{prefix}_treated"] - row[f"{prefix}_untreated"]) / pooled_sd
                    if pooled_sd > 0
                    else None
                )
            expected.append(row)
    assert_same_rows(run(propensity.covariate_balance, small), expected, tolerance=1e-8)


def test_counterfactual_predictions(run, small):
    stays, predictors = study_frame(small)
    expected = []
    for outcome, binary in {"mortality_in": True, "free_days_hosp_28": False}.items():
        model = StandardizedRidge(stays, predictors, outcome, binary)
        for treatment in TREATMENTS:
            q1, q0 = (model(stays.assign(**{treatment: arm})) for arm in (1.0, 0.0))
            expected += (
                stays[["stay_id"]]
                .assign(outcome=outcome, treatment=treatment, q1=q1, q0=q0)
                .to_dict("records")
            )
    assert_same_rows(
        run(outcome_models.counterfactual_predictions, small), expected, tolerance=1e-8
    )


def test_disparity_odds(run, small):
    stays, predictors = study_frame(small)
    races = ["Black", "Hispanic", "Asian"]
    expected = []
    stays = stays.assign(**{race: stays.race_group == race for race in races})
    for treatment in TREATMENTS:
        model = StandardizedRidge(
            stays,
            [name for name in predictors if name != "ethnicity_white"] + races,
            treatment,
        )
        for race in races:
            col_idx = model.names.index(race)
            coef = model.beta[1 + col_idx]
            std_error = np.sqrt(np.linalg.inv(model.hessian)[1 + col_idx, 1 + col_idx])
            odds_ratios = np.exp(
                (coef + np.array([0, -1.96, 1.96]) * std_error) / model.scale[col_idx]
            )
            counts = {
                "n": int(stays[race].sum()),
                "n_treated": int(stays[treatment][stays[race]].sum()),
            }
            expected.append(
                {"treatment": treatment, "race_group": race}
                | counts
                | dict(zip(["odds_ratio", "or_low", "or_high"], odds_ratios))
            )
    assert_same_rows(
        run(propensity.treatment_disparity_odds, small), expected, tolerance=1e-8
    )


def test_base_ensemble_weights(run, small):
    stays, predictors = study_frame(small)
    expected = []
    for key, rows in iter_strata(stays, ALL_RACE_GROUPS):
        for target in ["mortality_in", *TREATMENTS] if len(rows) else []:
            model = BaseEnsemble(rows, predictors, target)
            weights = {"w_glm": model.w_glm, "w_mean": 1 - model.w_glm}
            expected.append(
                key
                | {"target": target, "n": len(rows)}
                | dict(zip(["risk_glm", "risk_mean"], model.risks))
                | weights
            )
    assert_same_rows(
        run(outcome_models.base_ensemble_weights, small), expected, tolerance=1e-7
    )


def test_lasso_minimizes_penalized_log_loss(run, medium):
    stays, predictors = study_frame(medium)
    model = run(outcome_models.lasso_mortality_model, medium).to_pandas()
    (penalty,) = set(model.penalty)
    beta = model.set_index("term").coefficient[["intercept", *predictors]].to_numpy()
    features = stays[predictors].to_numpy()
    y = stays.mortality_in.to_numpy()
    x = np.column_stack(
        [np.ones(len(y)), (features - features.mean(0)) / features.std(0)]
    )

    def log_loss(coefficients: np.ndarray) -> float:
        return np.mean(np.logaddexp(0, x @ coefficients) - y * (x @ coefficients))

    ref_beta = np.zeros(len(beta))
    step_size = 4 * len(y) / np.linalg.norm(x, 2) ** 2
    for _ in range(3000):
        ref_beta -= step_size * x.T @ (expit(x @ ref_beta) - y) / len(y)
        ref_beta[1:] = np.sign(ref_beta[1:]) * np.maximum(
            np.abs(ref_beta[1:]) - step_size * penalty, 0
        )
    assert penalty > 0 and len(model) == 50 and (beta == 0).any()
    assert (
        log_loss(beta) + penalty * np.abs(beta[1:]).sum()
        < log_loss(ref_beta) + penalty * np.abs(ref_beta[1:]).sum() + 1e-6
    )
    assert log_loss(beta) < 0.95 * log_loss(
        np.eye(len(beta))[0] * np.log(y.mean() / (1 - y.mean()))
    )


def test_forest_ranks_held_out_stays(run, medium):
    stays = study_frame(medium)[0].set_index("stay_id")
    scores = run(propensity.forest_propensity_scores, medium).to_pandas()
    assert len(scores) == 3 * len(stays)
    assert (
        scores.g.between(0.05, 0.95).all()
        and (scores.fold == scores.stay_id % 10).all()
    )
    for treatment, rows in scores.groupby("treatment"):
        assert (
            rows.treated.to_numpy() == stays[treatment][rows.stay_id].to_numpy()
        ).all()
        ranks = rows.g.rank()[rows.treated == 1]
        assert (ranks.mean() - (len(ranks) + 1) / 2) / (len(rows) - len(ranks)) >= 0.6
        assert rows.g.mean() == pytest.approx(rows.treated.mean(), abs=0.04)


def test_hinge_splines_predict_held_out_stays(run, medium):
    stays = study_frame(medium)[0].set_index("stay_id")
    predictions = run(outcome_models.hinge_spline_free_days, medium).to_pandas()
    assert len(predictions) == len(stays)
    assert (
        predictions.observed.to_numpy()
        == stays.free_days_hosp_28[predictions.stay_id].to_numpy()
    ).all()
    assert (
        (predictions.predicted - predictions.observed) ** 2
    ).mean() <= 0.95 * predictions.observed.var(ddof=0)
    assert predictions.predicted.mean() == pytest.approx(
        predictions.observed.mean(), abs=0.5
    )


def test_full_ensemble_is_as_good_as_its_best_learner(run, medium):
    stays = study_frame(medium)[0]
    weights = run(outcome_models.full_ensemble_weights, medium).to_pandas()
    assert len(weights) == 25 and set(weights.n) == {len(stays)}
    for _, rows in weights.groupby("target"):
        (ensemble_risk,) = set(rows.ensemble_risk)
        learner_risks = rows.set_index("learner").cv_risk
        assert rows.weight.min() >= 0 and rows.weight.sum() == pytest.approx(1)
        assert (
            ensemble_risk <= 1.02 * learner_risks.min()
            and ensemble_risk <= 0.97 * learner_risks["mean"]
        )
