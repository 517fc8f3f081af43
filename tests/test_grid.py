"""Test effect grid checkpointing and the configuration of cohorts and outcomes."""

from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from staywise import session
from staywise.config import StudyConfig
from staywise.plans.effects import analyses, estimation, grid
from staywise.plans.effects.effect_files import read_effect_files
from tests.brute_force import (
    TREATMENTS,
    effect_grid,
    load_reliable_cohort,
    iter_strata,
    study_frame,
    with_dialysis_eligibility,
)
from tests.support import assert_same_rows, read_csv_rows, defined

INFECTIONS = ["clabsi", "cauti", "ssi", "vap"]


@pytest.fixture
def analysis(spark, small):
    return spark.createDataFrame(defined(small, "analysis_table"))


@pytest.fixture
def estimate(tmp_path):
    """Return a function that runs and collects the mortality grid for two risk ranges, reusing one output directory."""
    (tmp_path / "risk_ranges.csv").write_text("min,max\n0,0.11\n0,1\n")

    def run_grid(analysis_df, library: str = "regression") -> list[dict]:
        options = {"library": library, "config": StudyConfig(str(tmp_path))}
        effects = grid.run_effect_grid(
            analysis_df, str(tmp_path / "effects"), ["mortality_in"], **options
        )
        return effects.toArrow().to_pylist()

    return run_grid


@pytest.fixture
def fitted(monkeypatch) -> list:
    """Spy on ``grid.estimate_effects`` and record the strata for which models are fitted."""
    strata = []
    estimate_effects = grid.estimate_effects

    def spy_estimate_effects(stays, estimands, *args, **kwargs):
        strata.extend({estimand.stratum for estimand in estimands})
        return estimate_effects(stays, estimands, *args, **kwargs)

    monkeypatch.setattr(grid, "estimate_effects", spy_estimate_effects)
    return strata


def test_checkpoint_is_reused_only_for_same_data_and_settings(
    analysis, estimate, fitted
):
    def count_stays(effects: list[dict]) -> int:
        return sum(
            row["n"]
            for row in effects
            if (row["treatment"], row["prob_mort_end"]) == ("mv_elig", 1)
        )

    subset_df = analysis.where("stay_id % 2 = 0")
    assert count_stays(estimate(subset_df)) == subset_df.count()
    full_effects = estimate(analysis)
    assert count_stays(full_effects) == analysis.count() and len(fitted) == 8
    assert_same_rows(estimate(analysis.repartition(3)), full_effects)
    assert len(fitted) == 8
    flipped_effects = estimate(
        analysis.withColumn("mortality_in", 1 - F.col("mortality_in"))
    )
    assert sum(row["psi"] or 0 for row in flipped_effects) == pytest.approx(
        -sum(row["psi"] or 0 for row in full_effects)
    )
    assert {tuple(row["learners"]) for row in estimate(analysis, "base")} == {
        ("glm", "mean")
    }


def test_shared_strata_are_fitted_once_across_output_dirs(
    spark, analysis, fitted, tmp_path
):
    (tmp_path / "risk_ranges.csv").write_text("min,max\n0,1\n")
    options = {"library": "regression", "config": StudyConfig(str(tmp_path))}
    cols_with_nulls = {
        name: F.when(F.col("stay_id") % 7 > 0, F.col(name))
        for name in ("sofa", "free_days_rrt_28")
    }
    stays = analysis.withColumns(cols_with_nulls).union(
        analysis.where("stay_id % 5 = 0")
    )
    outcomes_by_dir = {
        "deaths": ["mortality_in"],
        "days": ["free_days_mv_28", "free_days_rrt_28"],
    }
    output_dirs = {
        outcome: str(tmp_path / name)
        for name, outcomes in outcomes_by_dir.items()
        for outcome in outcomes
    }
    combined = (
        grid.run_effect_grid(stays, output_dirs, list(output_dirs), **options)
        .toArrow()
        .to_pylist()
    )
    assert len(fitted) == len(set(fitted)) == 2

    for name, outcomes in outcomes_by_dir.items():
        assert (
            sorted(path.name for path in (tmp_path / name / "main").glob("[!.]*"))
            == outcomes
        )
        fitted.clear()
        saved = grid.run_effect_grid(
            stays, str(tmp_path / name), outcomes, **options
        ).toArrow()
        assert not fitted
        assert_same_rows(saved, [row for row in combined if row["outcome"] in outcomes])
        assert_same_rows(
            saved,
            grid.run_effect_grid(
                stays, str(tmp_path / f"{name}-alone"), outcomes, **options
            ).toArrow(),
        )


def test_interrupted_grid_resumes_without_refitting_completed_strata(
    analysis, estimate, fitted, monkeypatch
):
    estimate_effects = grid.estimate_effects

    def fail_on_third_stratum(*args, **kwargs):
        if len(fitted) == 2:
            raise ConnectionError("lost")
        return estimate_effects(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(session, "MAX_CONCURRENT_JOBS", 1)
        patch.setattr(grid, "estimate_effects", fail_on_third_stratum)
        estimate(analysis)
    assert len(estimate(analysis)) == 12
    assert len(fitted) == len(set(fitted)) == 4


def test_grid_builds_design_once_and_checkpoints_each_stratum(
    analysis, estimate, tmp_path, monkeypatch
):
    """``ROWS_PER_TASK`` is lowered so that every stratum counts as large and runs in its own batch."""
    design_spy = Mock(wraps=estimation.Design)
    estimate_spy = Mock(wraps=grid.estimate_effects)
    monkeypatch.setattr(estimation, "Design", design_spy)
    monkeypatch.setattr(grid, "estimate_effects", estimate_spy)
    monkeypatch.setattr(estimation, "ROWS_PER_TASK", (1, 1))
    assert len(estimate(analysis)) == 12 and (
        design_spy.call_count,
        estimate_spy.call_count,
    ) == (1, 4)
    checkpoint = pq.read_table(tmp_path / "effects" / "progress" / "main").to_pandas()
    assert (
        checkpoint.groupby(["batch", "race", "prob_mort_end"], observed=True)
        .size()
        .tolist()
        == [3] * 4
    )
    assert checkpoint.batch.nunique() == 4


def test_rejects_table_missing_cohort_filter_column(analysis, tmp_path):
    with pytest.raises(ValueError, match="reliable_units needs unit_coverage"):
        grid.run_effect_grid(
            analysis, str(tmp_path), ["mortality_in"], "reliable_units"
        )


def test_cohort_stay_counts_are_consistent_across_jobs(spark, run, small):
    columns = ["treatment", "race", "prob_mort_start", "prob_mort_end", "n"]
    single_cohort = grid.binary_effect_grid(
        spark, small, outcomes=["mortality_in"], cohort="reliable_units"
    ).select(*columns)
    multi_cohort = run(analyses.multi_cohort_effects, small).to_pandas()
    assert_same_rows(
        single_cohort.toArrow(),
        multi_cohort[multi_cohort.cohort == "reliable_units"][columns].to_dict(
            "records"
        ),
    )
    assert multi_cohort.groupby("cohort").n.sum().nunique() == 2


@pytest.mark.parametrize(
    ("outcome", "complaint"), [("shoe_size", "not numeric columns"), ("los", "yes/no")]
)
def test_custom_outcome_must_be_binary_column(analysis, tmp_path, outcome, complaint):
    with pytest.raises(ValueError, match=complaint):
        grid.run_effect_grid(analysis, str(tmp_path), [outcome], library="regression")


def test_estimates_infection_as_custom_outcome(analysis, small, tmp_path):
    effects = grid.run_effect_grid(
        analysis, str(tmp_path), ["clabsi"], library="regression"
    )
    columns = [
        "treatment",
        "race",
        "prob_mort_start",
        "prob_mort_end",
        "n",
        "psi",
        "se",
    ]
    expected = [
        {name: row[name] for name in columns}
        for row in effect_grid(*study_frame(small), ["clabsi"])
    ]
    assert_same_rows(effects.select(*columns).toArrow(), expected, tolerance=1e-7)
    assert any(row["psi"] for row in expected)


def test_infection_study_uses_per_cohort_stays_and_eligibility_windows(
    spark, medium, tmp_path
):
    effects = grid.configured_infection_study(spark, medium, str(tmp_path)).toPandas()
    reliable_stays, reliable_predictors = load_reliable_cohort(medium)
    stays_rrt_5d = with_dialysis_eligibility(medium, reliable_stays, 5)
    cohorts = {
        "main": study_frame(medium),
        "reliable_units": (stays_rrt_5d, reliable_predictors),
    }
    assert (
        len(effects) == 120
        and stays_rrt_5d.rrt_elig.sum() > reliable_stays.rrt_elig.sum()
    )
    key_cols = ["cohort", "outcome", "treatment", "prob_mort_start", "prob_mort_end"]
    effects_by_key = effects.set_index(key_cols).to_dict("index")
    for name, (stays, predictors) in cohorts.items():
        exported = {
            int(row["stay_id"]): int(row["rrt_elig"])
            for row in read_csv_rows(tmp_path / "analysis" / name)
        }
        assert exported == dict(zip(stays.stay_id, stays.rrt_elig))
        assert (
            read_effect_files(
                spark, str(tmp_path / "effects"), name, INFECTIONS
            ).count()
            == 60
        )
        for baseline in effect_grid(stays, predictors, INFECTIONS):
            row = effects_by_key[name, *(baseline[column] for column in key_cols[1:])]
            assert (row["n"], row["n_treated"]) == (
                baseline["n"],
                baseline["n_treated"],
            )
            assert np.isnan(row["psi"]) == (baseline["psi"] is None)
            if min(row["n_treated"], row["n"] - row["n_treated"]) >= 500:
                assert row["psi"] == pytest.approx(baseline["psi"], abs=0.025)
        for stratum, rows in iter_strata(stays, ["all"]):
            risk = stratum["prob_mort_start"], stratum["prob_mort_end"]
            event_counts = [
                effects_by_key[name, outcome, TREATMENTS[0], *risk]["n_events"]
                for outcome in INFECTIONS
            ]
            assert event_counts == rows[INFECTIONS].sum().tolist()
