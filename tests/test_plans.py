"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from staywise.operators.skew import count_duplicates_and_join
from staywise.plans.features.labs import build_stay_fio2
from staywise.plans.features.table import build_features
from staywise.session import literal_table
from staywise.sources.tables import Source


@pytest.fixture
def explain(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.search(rf"Location: .*/{table}\.parquet", node)
    ]


@pytest.mark.parametrize("table", ["chartevents", "inputevents", "labevents"])
def test_event_tables_are_scanned_once_with_filter_pushdown_and_column_pruning(
    spark, small, explain, table
):
    (scan,) = find_scan_nodes(explain(build_features(Source(spark, small))), table)
    assert re.search(r"PushedFilters: .*(In|EqualTo)\(itemid", scan)
    assert "storetime" not in scan and "comments" not in scan


def test_feature_plan_avoids_python_udfs_and_nested_loop_joins(
    spark, small, both_plans, explain
):
    plan = explain(build_features(Source(spark, small)))
    assert not re.search("Python|Arrow|NestedLoop|Cartesian|SinglePartition", plan)


def test_blood_gases_are_aggregated_before_joining_to_stays(spark, small, explain):
    """The only join in the plan attaches the aggregated sums to the stays."""
    (join_keys,) = re.findall(
        r"Left keys .*", explain(build_stay_fio2(Source(spark, small)))
    )
    assert "admittime" in join_keys


@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(2, 1), (50, 2)])
def test_events_are_reshuffled_only_when_duplicates_are_skewed(
    spark, as_if_large, explain, n_copies, n_shuffles
):
    rows = (
        [(1, f"note {i}") for i in range(30)]
        + [(1, None)] * n_copies
        + [(2, "x"), (None, "x")] * 2
    )
    events = literal_table(spark, rows, "stay_id long, note string")
    counted = count_duplicates_and_join(
        events,
        literal_table(spark, [(1, "ICU")], "stay_id long, unit string"),
        "stay_id",
    )
    shuffles = [
        node
        for node in explain(counted).split("\n\n")
        if re.match(r"\(\d+\) Exchange\n.*note", node)
    ]
    assert len(shuffles) == n_shuffles
    expected = [
        (key, note, {1: "ICU"}.get(key), count)
        for (key, note), count in Counter(rows).items()
    ]
    assert Counter(map(tuple, counted.collect())) == Counter(expected)
