"""Tests that the approximate reports stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staywise.plans.quality.profiles import (
    approx_chart_item_profile,
    approx_diagnosis_prevalence,
)
from staywise.plans.reports.baseline import approx_table_one_quartiles
from tests.support import time_after_entry, defined, run_sql, write_source


def assert_within_rank_error(
    estimate: float | None, values: pd.Series, quantile: float, relative_error: float
) -> None:
    sorted_values = np.sort(values.dropna())
    if len(sorted_values) == 0:
        assert estimate is None
    else:
        ranks = 1 + np.flatnonzero(
            np.isclose(sorted_values, estimate, rtol=1e-12, atol=0)
        )
        assert (
            np.abs(ranks - quantile * len(sorted_values)).min()
            <= relative_error * len(sorted_values) + 1
        )


def assert_chart_profile_matches(rows: list[dict], source: str) -> None:
    events_by_item = (
        run_sql(source, "SELECT itemid, stay_id, valuenum FROM chartevents")
        .to_pandas()
        .groupby("itemid")
    )
    assert len(rows) == events_by_item.ngroups
    for row in rows:
        events = events_by_item.get_group(row["itemid"])
        assert (row["n_rows"], row["n_numeric"]) == (
            len(events),
            events.valuenum.count(),
        )
        assert row["n_stays"] == pytest.approx(events.stay_id.nunique(), rel=0.05)
        for column, quantile in {"p01": 0.01, "p50": 0.5, "p99": 0.99}.items():
            assert_within_rank_error(row[column], events.valuenum, quantile, 0.002)


def test_chart_item_profile(run, medium):
    assert_chart_profile_matches(
        run(approx_chart_item_profile, medium).to_pylist(), medium
    )


def test_chart_item_profile_when_input_exceeds_sketch_capacity(run, tmp_path):
    events = [
        {"stay_id": i, "charttime": time_after_entry(), "itemid": 1, "valuenum": i**0.5}
        for i in range(100_000)
    ]
    source = write_source(tmp_path, chartevents=events)
    assert_chart_profile_matches(
        run(approx_chart_item_profile, source).to_pylist(), source
    )


def test_diagnosis_prevalence(run, medium):
    diagnoses = run_sql(
        medium, "SELECT *, left(icd_code, 3) AS category FROM diagnoses_icd"
    ).to_pandas()
    diagnoses_by_category = diagnoses.groupby(["icd_version", "category"])
    rows = run(approx_diagnosis_prevalence, medium).to_pylist()
    assert len(rows) == diagnoses_by_category.ngroups
    for row in rows:
        group = diagnoses_by_category.get_group((row["icd_version"], row["category"]))
        assert row["n_rows"] == len(group)
        assert row["n_patients"] == pytest.approx(group.subject_id.nunique(), rel=0.05)
        assert row["n_admissions"] == pytest.approx(group.hadm_id.nunique(), rel=0.05)


def test_baseline_quartiles(run, medium):
    stays = (
        defined(medium, "analysis_table")
        .to_pandas()
        .assign(los=lambda df: df.los.clip(lower=0))
    )
    strata = {
        "Overall": stays,
        "White": stays[stays.ethnicity_white == 1],
        "Non-White": stays[stays.ethnicity_white == 0],
    }
    rows = run(approx_table_one_quartiles, medium).to_pylist()
    assert len(rows) == 21
    for row in rows:
        values = strata[row["stratum"]][row["variable"]]
        assert row["n"] == values.count()
        for column, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_within_rank_error(row[column], values, quantile, 0.005)
