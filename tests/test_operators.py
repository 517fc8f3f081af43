"""Tests for the generic operators against brute force, on random data with ties, duplicates, nulls and a hot key."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.learners.targeting import estimate_targeted_effects
from staywise.operators import skew
from staywise.operators.encoding import fill_with_means, ordinal_encode
from staywise.operators.nearest import match_nearest_candidates
from staywise.operators.ordered import UNSPLIT_BUCKET, SkewAwareWindow, top_n_per_group
from staywise.operators.ranks import roc_auc, exact_quantiles, count_by_score
from staywise.operators.skew import (
    HOT_KEY_THRESHOLD_CONF,
    HotKeys,
    skew_join,
    lookup_join,
)
from staywise.operators.timeline import (
    merge_intervals,
    build_validity_periods,
    sum_events_in_window,
)
from staywise.session import literal_table
from staywise.sources.sql_file import LAB_EXTRACT, PLACEHOLDERS, substitute_catalogs
from tests.brute_force import compute_tmle
from tests.support import assert_same_rows, time_after_entry

SKEWED_KEYS = [1] * 60 + [2] * 20 + [3] * 3 + [4]


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def unaided(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so Spark does not mitigate skew itself."""
    session = spark.newSession()
    conf = {
        HOT_KEY_THRESHOLD_CONF: 50,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    for name, value in (conf | {"spark.sql.shuffle.partitions": 16}).items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=[10_000, 0], ids=["few hot keys", "too many to broadcast"])
def broadcast_limit(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", request.param)


def get_max_partition_size(df) -> int:
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join(spark, as_if_large, broadcast_limit, how):
    events = literal_table(
        spark,
        [(key, "same") for key in SKEWED_KEYS + [None] * 9],
        "owner int, note string",
    ).repartition(5)
    lookup = literal_table(
        spark,
        [(1, "hot"), (1, "twice"), (3, "cold"), (9, "unused")],
        "owner int, name string",
    )
    assert collect_sorted_rows(
        HotKeys.of(events, ["owner"]).table.select("_salts")
    ) == [(20,), (3,), (7,)]
    assert collect_sorted_rows(
        skew_join(events, lookup, "owner", how)
    ) == collect_sorted_rows(events.join(lookup, "owner", how))


def test_skew_join_spreads_duplicate_rows_across_partitions(unaided):
    duplicates = unaided.range(800, numPartitions=16).selectExpr("id DIV 1000 AS id")
    assert get_max_partition_size(skew_join(duplicates, unaided.range(5), "id")) <= 300


def test_hot_key_from_single_input_partition_is_redistributed(unaided, broadcast_limit):
    events = unaided.range(30_000, numPartitions=3).selectExpr(
        "if(id < 10000, 0, id) AS id", "id AS event"
    )
    assert get_max_partition_size(events.join(unaided.range(30_000), "id")) > 10_000
    assert (
        get_max_partition_size(skew_join(events, unaided.range(30_000), "id")) < 4_000
    )
    assert (
        get_max_partition_size(
            lookup_join(events, unaided.range(30_000), ["id"], F.col("event"))
        )
        < 4_000
    )


def test_skew_join_salts_all_of_many_hot_keys(unaided):
    events = unaided.range(1_500 * 400).selectExpr("id DIV 400 AS id", "id AS event")
    joined = skew_join(events, unaided.range(1_500), "id").withColumn(
        "task", F.spark_partition_id()
    )
    assert (
        joined.groupBy("id")
        .agg(F.count_distinct("task").alias("tasks"))
        .filter("tasks > 1")
        .count()
        == 1_500
    )


def test_lab_extract_spreads_hot_admission_across_partitions(unaided):
    columns = (
        "50909 AS itemid",
        "id AS charttime",
        "id AS valuenum",
        "id AS comments",
        "id AS labevent_id",
    )
    lab_events = unaided.range(30_000, numPartitions=3).selectExpr(
        "if(id < 10000, 0, id) AS hadm_id", *columns
    )
    lab_events.createOrReplaceGlobalTempView("labevents")
    unaided.range(30_000).selectExpr(
        "id AS hadm_id", "id AS language"
    ).createOrReplaceGlobalTempView("admissions")
    extract = unaided.sql(
        substitute_catalogs(
            LAB_EXTRACT.read_text(), dict.fromkeys(PLACEHOLDERS, "global_temp")
        )
    )
    assert extract.count() == 30_000 and get_max_partition_size(extract) < 4_000


def test_skew_aware_window_splits_only_hot_groups(spark, as_if_large, broadcast_limit):
    df = spark.range(120).selectExpr("if(id < 100, NULL, id DIV 2) AS owner", "id")
    window = SkewAwareWindow.of(df, ["owner"], ["id"])
    bucket_sizes = dict(window.rows.groupBy("_slice").count().collect())
    assert (
        bucket_sizes.pop(UNSPLIT_BUCKET, 0) == (20 if skew.MAX_BROADCAST_ROWS else 0)
        and max(bucket_sizes.values()) < 10
    )
    value = F.col("id")
    for row in (
        window.sum_before(total=value)
        .max_before(last=value)
        .sum_after(rest=value)
        .result()
        .collect()
    ):
        start, end = (2 * row.owner, 2 * row.owner + 2) if row.owner else (0, 100)
        preceding = range(start, row.id)
        following = range(row.id + 1, end)
        assert (row.total, row.last, row.rest) == (
            sum(preceding),
            max(preceding, default=None),
            sum(following),
        )


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS parity", "id"),
        ["parity"],
        [F.desc("id")],
        2,
        "place",
    )
    top_df.explain()
    assert "Partial" in capsys.readouterr().out
    assert collect_sorted_rows(top_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


@pytest.mark.parametrize("gap", [0, 3])
def test_merge_intervals(spark, both_plans, gap):
    rng = random.Random(gap)
    spans = sorted(
        (key, start := rng.randrange(300), start + rng.choice([0, 1, 2, 3, 40]))
        for key in SKEWED_KEYS
    )
    expected = []
    for key, start, end in spans:
        prev = expected[-1] if expected and expected[-1]["owner"] == key else None
        if prev and time_after_entry(hours=start - gap) <= prev["ends"]:
            prev.update(
                ends=max(prev["ends"], time_after_entry(hours=end)), n=prev["n"] + 1
            )
        else:
            episode = {
                "episode_no": prev["episode_no"] + 1 if prev else 1,
                "previous_end": prev and prev["ends"],
            }
            expected.append(
                {
                    "owner": key,
                    "begins": time_after_entry(hours=start),
                    "ends": time_after_entry(hours=end),
                    "n": 1,
                }
                | episode
            )
    rows = [
        (key, time_after_entry(hours=start), time_after_entry(hours=end), 1)
        for key, start, end in spans
    ]
    intervals = literal_table(
        spark, rows, "owner int, begins timestamp_ntz, ends timestamp_ntz, n int"
    )
    assert_same_rows(
        merge_intervals(intervals, "owner", "begins", "ends", "n", gap).toArrow(),
        expected,
    )


def test_build_validity_periods(spark, both_plans):
    rng = random.Random(1)
    events = [
        (
            key,
            time_after_entry(hours=rng.randrange(30)),
            rng.choice(["a", "a", "a", "a", "", "B", None]),
        )
        for key in SKEWED_KEYS
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        sorted_events = sorted(
            {event for event in events if event[0] == key and event[2] is not None}
        )
        runs = [
            list(run)
            for _, run in itertools.groupby(sorted_events, key=lambda event: event[2])
        ]
        for period_no, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], None]), start=1
        ):
            expected.append(
                (
                    key,
                    period_no,
                    run[0][2],
                    run[0][1],
                    next_run and next_run[0][1],
                    len(run),
                )
            )
    df = literal_table(spark, events, "owner int, seen timestamp_ntz, status string")
    assert collect_sorted_rows(
        build_validity_periods(df, "owner", "seen", "status")
    ) == sorted(expected, key=repr)


def test_sum_events_in_window(spark, both_plans):
    """Use a window of a few microseconds so events hit every window and bucket boundary, including before 1970."""
    rng = random.Random(2)
    window = (timedelta(microseconds=-2), timedelta(microseconds=6))

    def random_timestamp():
        return time_after_entry(
            days=rng.choice([0, -30_000]), microseconds=rng.randrange(40)
        )

    events = [
        (key, random_timestamp(), rng.randrange(1, 99)) for key in SKEWED_KEYS * 2
    ]
    anchors = [(key, random_timestamp()) for key in [*SKEWED_KEYS, 5]]

    def expected_sum(key, anchor) -> int:
        return sum(
            value
            for event_key, time, value in events
            if event_key == key and window[0] < time - anchor < window[1]
        )

    expected = [(*anchor, expected_sum(*anchor)) for anchor in set(anchors)]
    sums = sum_events_in_window(
        literal_table(spark, events, "owner int, seen timestamp_ntz, value int"),
        literal_table(spark, anchors, "owner int, anchor timestamp_ntz"),
        "owner",
        "seen",
        "anchor",
        window,
        {"total": F.col("value")},
    )
    assert collect_sorted_rows(sums) == sorted(expected, key=repr)


def test_exact_quantiles(spark, both_plans):
    rng = np.random.default_rng(3)
    levels = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    groups = {
        size: rng.lognormal(size=size) for size in (1, 2, 3, 4, 5, 10, 101, 700, 20_000)
    }
    groups[-1] = rng.integers(3, size=5_000).astype(float)
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        (0, None),
        (2, None),
    ]
    actual = exact_quantiles(
        literal_table(spark, rows, "size int, x double"), ["size"], "x", levels
    )
    expected = [
        {"size": key} | dict(zip(levels, np.quantile(values, list(levels.values()))))
        for key, values in groups.items()
    ]
    assert_same_rows(
        actual.toArrow(),
        [*expected, {"size": 0} | dict.fromkeys(levels)],
        tolerance=1e-12,
    )


def test_matches_nearest_candidates_across_buckets(spark):
    """Key 0 has so few candidates that most buckets contain none, and key 2 has no candidates at all."""
    rng = random.Random(7)
    candidate_rates = [(0, 0.02)] * 300 + [(1, 0.5)] * 100 + [(2, 0)] * 5
    rows = [
        (key, row_id, rng.randrange(150) / 2, rng.random() < rate)
        for row_id, (key, rate) in enumerate(candidate_rates)
    ]
    df = literal_table(spark, rows, "owner int, id int, score double, free boolean")
    matches = match_nearest_candidates(
        df, ["owner"], "score", "id", F.col("free")
    ).collect()
    assert sorted(row.id for row in matches) == [
        row_id for _, row_id, _, is_candidate in rows if not is_candidate
    ]
    for row in matches:
        distances = {
            row_id: abs(score - row.score)
            for key, row_id, score, is_candidate in rows
            if is_candidate and key == row.owner
        }
        assert (
            row.distance
            == distances.get(row.nearest_id)
            == min(distances.values(), default=None)
        )


def test_roc_auc_matches_pairwise_comparison(spark, both_plans):
    rng = random.Random(4)
    rows = [(key, rng.randrange(12) / 12, rng.randrange(2)) for key in SKEWED_KEYS]
    score_counts = count_by_score(
        literal_table(spark, rows, "owner int, score double, died int"),
        ["owner"],
        "score",
        "died",
    )
    for key, auc in score_counts.groupBy("owner").agg(roc_auc()).collect():
        positives, negatives = (
            [score for row_key, score, died in rows if (row_key, died) == (key, label)]
            for label in (1, 0)
        )
        concordance = [
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        ]
        assert auc == (pytest.approx(np.mean(concordance)) if concordance else None)


@pytest.mark.parametrize("max_inline", [100, 2])
def test_ordinal_encode_orders_by_code_point(spark, both_plans, max_inline):
    labels = ["", " a", 'B"\\', "a", "é", "￮", "😀"]
    rows = [(label, label, "only") for label in [*labels * 4, None]]
    df = literal_table(spark, rows, "label string, code string, other string")
    expected = [
        (label, None if label is None else labels.index(label) + 1, 1)
        for label, _, _ in rows
    ]
    assert collect_sorted_rows(
        ordinal_encode(df, ["code", "other"], max_inline)
    ) == sorted(expected, key=repr)


def test_mean_imputation_preserves_constant_column(spark):
    rows = [(0.1, 1, None), (0.1, 2, None), (0.1, None, None), (None, None, None)]
    df = literal_table(spark, rows, "same double, whole int, empty int")
    assert collect_sorted_rows(fill_with_means(df, df.columns)) == [
        (0.1, 1, 0),
        (0.1, 1.5, 0),
        (0.1, 1.5, 0),
        (0.1, 2, 0),
    ]


def test_tmle_converges_from_poor_initial_predictions(spark):
    rng = np.random.default_rng(5)
    n = 12
    rows = []
    expected = []
    for effect in range(60):
        a = np.arange(n) % 2
        counts = rng.integers(1, 4, n)
        y = [rng.random(n), (rng.random(n) < 0.15) * 1.0, a * 1.0][effect % 3]
        g, q1, q0 = rng.choice([-1, 0.001, 0.3, 0.999, 2], (3, n))
        rows += zip([effect] * n, a, y, g, q1, q0, counts)
        psi, se = (
            compute_tmle(*(np.repeat(column, counts) for column in (a, y, g, q1, q0)))
            if np.ptp(y)
            else (None, None)
        )
        expected.append(
            {"effect": effect, "n": int(counts.sum()), "psi": psi, "se": se}
        )
    rows += [(60, 1, y, 0.5, 0.5, 0.5, 1) for y in (0.0, 1.0)]
    expected.append({"effect": 60, "n": 2, "psi": None, "se": None})
    predictions = literal_table(
        spark,
        rows,
        "effect int, a int, y double, g double, q1 double, q0 double, copies bigint",
    )
    assert_same_rows(
        estimate_targeted_effects(predictions, 62).toArrow(), expected, tolerance=1e-8
    )


@pytest.fixture(
    params=["id DIV 8", "if(id < 2000, 0, id DIV 8)"], ids=["no hot key", "a hot key"]
)
def many_events(request, spark, monkeypatch):
    """Return 10,000 events, each appearing twice, and their lookup table, in a session with two shuffle partitions."""
    session = spark.newSession()
    conf = {
        HOT_KEY_THRESHOLD_CONF: 100,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 2,
    }
    for name, value in conf.items():
        session.conf.set(name, value)
    monkeypatch.setattr(
        skew,
        "EVENTS_PER_TASK",
        min(500, 10_000 // spark.sparkContext.defaultParallelism),
    )
    return session.range(20_000).selectExpr(
        f"{request.param} AS id", "id DIV 2 AS event"
    ), session.range(2_500)


def test_duplicate_counting_scales_partitions_with_input_size(many_events):
    counted = skew.count_duplicates_and_join(*many_events, "id")
    assert collect_sorted_rows(counted.groupBy("copies").count()) == [(2, 10_000)]
    assert get_max_partition_size(counted) < 1_000


def test_skew_join_scales_partitions_with_input_size(many_events):
    events, lookup = many_events
    joined = skew_join(events, lookup, "id")
    assert collect_sorted_rows(joined) == collect_sorted_rows(events)
    assert get_max_partition_size(joined) < 2_000
