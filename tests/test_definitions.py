"""Compare each job that can be expressed in SQL with its reference definition, executed in DuckDB."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from staywise.cli import discover_jobs
from staywise.definitions import list_definitions
from tests.support import assert_same_rows, defined

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_definitions()
}
SKEW_AWARE_JOBS = [
    "analysis_table",
    "chart_state_at_treatment_start",
    "charted_vitals_audit",
    "code_status_changes",
    "feature_table_refresh",
    "first_day_fio2",
    "icd_translation_gaps",
    "icu_day_panel",
    "in_stay_treatment_exposure",
    "monitoring_disparities",
    "readmission_outcomes",
    "risk_score_calibration",
    "sepsis_diagnosis_extract",
    "source_validation",
    "stream_dialysis_sessions",
    "stream_first_day_insulin",
    "stream_fluid_alerts",
    "stream_lab_minima",
    "ventilation_episodes",
]


@pytest.fixture(scope="module")
def outputs(spark, medium, request) -> dict[str, Future]:
    """Return a future for each selected job. Jobs run concurrently because each mostly waits on small Spark stages."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "outputs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, medium).toArrow(), JOBS[name])
            for name in selected
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(outputs, medium, name):
    assert_same_rows(outputs[name].result(), defined(medium, name))


@pytest.mark.parametrize("name", SKEW_AWARE_JOBS)
def test_skew_aware_plan_matches_sql_definition(spark, messy, as_if_large, name):
    assert_same_rows(JOBS[name](spark, messy).toArrow(), defined(messy, name))
