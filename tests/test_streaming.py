"""Streaming jobs under late, repeated and reordered deliveries. All patients here are made up for the tests."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest

from staywise.sources.batches import BatchTable
from staywise.streaming.chart import CodeStatus, DailyVitals, stream_daily_vitals
from staywise.streaming.infusions import FirstDayInsulin, FluidAlerts
from staywise.streaming.labs import LabMinima
from staywise.streaming.treatments import DialysisSessions, TreatmentEligibility
from tests.support import time_after_entry, stay, write_rows, write_source


@pytest.fixture
def deliver(spark, tmp_path):
    """Delivers rows, starts a new instance of the job on its saved progress, and returns the sorted result.

    No micro-batch may read the rows that earlier ones saved.
    """
    source = write_source(tmp_path / "source", icustay_detail=[stay(1)])

    def run(job_type: type, **tables: list[dict]) -> list[tuple]:
        for name, rows in tables.items():
            write_rows(
                Path(tmp_path, "inbox", name, f"{uuid.uuid4().hex}.parquet"), name, rows
            )
        job = job_type(spark, source, str(tmp_path / "inbox"), str(tmp_path / "output"))
        with pytest.MonkeyPatch.context() as patch:
            patch.delattr(BatchTable, "history")
            job.catch_up()
        return sorted(job.result().collect())

    return run


def status(hour: int, value: str | None) -> dict:
    return {
        "stay_id": 1,
        "itemid": 223758,
        "charttime": time_after_entry(hours=hour),
        "value": value,
    }


def make_heart_rate_row(value: float, delay: float | None) -> dict:
    times = {
        "charttime": time_after_entry(),
        "storetime": delay and time_after_entry(hours=delay),
    }
    return {"stay_id": 1, "itemid": 230101, "valuenum": value} | times


def cortisol(number: int, value: float) -> dict:
    return {
        "labevent_id": number,
        "hadm_id": 1,
        "itemid": 50909,
        "charttime": time_after_entry(days=-number),
        "valuenum": value,
    }


def make_dialysis_rows(*hours: float) -> list[dict]:
    return [
        {
            "stay_id": 1,
            "charttime": time_after_entry(hours=hour),
            "dialysis_type": "CRRT",
        }
        for hour in hours
    ]


def test_a_late_entry_becomes_the_first_status(deliver):
    deliver(CodeStatus, chartevents=[status(5, "Full code"), status(5, "DNR")])
    assert deliver(CodeStatus, chartevents=[status(-900, None)]) == [
        (
            1,
            None,
            time_after_entry(hours=-900),
            "Full code",
            time_after_entry(hours=5),
            3,
        )
    ]


@pytest.mark.parametrize("saved_first", [True, False])
@pytest.mark.parametrize(
    ("job_type", "table", "first", "second"),
    [
        (CodeStatus, "chartevents", status(0, "DNR"), status(0, "DNR")),
        (
            DailyVitals,
            "chartevents",
            make_heart_rate_row(80, 1),
            make_heart_rate_row(90, 1),
        ),
        (LabMinima, "labevents", cortisol(1, 4), cortisol(2, 9)),
        (DialysisSessions, "rrt_events", *make_dialysis_rows(0, 0)),
    ],
)
def test_a_crash_inside_a_batch_neither_loses_nor_repeats_it(
    deliver, monkeypatch, job_type, table, first, second, saved_first
):
    append = BatchTable.append

    def crash(*arguments):
        if saved_first:
            append(*arguments)
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(BatchTable, "append", crash)
        deliver(job_type, **{table: [first]})
    (row,) = deliver(job_type, **{table: [second]})
    assert [count for name, count in row.asDict().items() if name.startswith("n_")] == [
        2
    ]


@pytest.mark.parametrize("saved_first", [True, False])
def test_a_crash_neither_loses_nor_repeats_a_match(deliver, monkeypatch, saved_first):
    append = BatchTable.append
    dose = {
        "stay_id": 1,
        "itemid": 223258,
        "starttime": time_after_entry(),
        "amount": 2.0,
    }

    def crash(*arguments):
        if saved_first:
            append(*arguments)
        raise ConnectionError("lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(BatchTable, "append", crash)
        deliver(FirstDayInsulin, icustay_detail=[stay(1)], inputevents=[dose])
    assert deliver(FirstDayInsulin, inputevents=[dose]) == [
        (1, 2, time_after_entry(), 4)
    ]


def test_resent_vitals_count_once_and_late_ones_are_set_aside(spark, deliver, tmp_path):
    assert deliver(DailyVitals, chartevents=[make_heart_rate_row(200, 24.01)]) == []
    deliver(DailyVitals, chartevents=[make_heart_rate_row(80, 1)])
    found = deliver(
        DailyVitals,
        chartevents=[
            make_heart_rate_row(80, 2),
            make_heart_rate_row(90, 24),
            make_heart_rate_row(100, None),
        ],
    )
    assert found == [(1, 230101, time_after_entry().date(), 3, 80, 90, 100)]
    assert [
        row.valuenum
        for row in spark.read.parquet(str(tmp_path / "output" / "late_rows")).collect()
    ] == [200]


def test_a_replay_leaves_its_late_rows_in_a_new_output_folder(spark, tmp_path):
    source = write_source(
        tmp_path / "source",
        chartevents=[make_heart_rate_row(80, 1), make_heart_rate_row(200, 30)],
    )
    assert stream_daily_vitals(spark, source, str(tmp_path / "output")).count() == 1
    assert spark.read.parquet(str(tmp_path / "output" / "late_rows")).count() == 1
    with pytest.raises(FileExistsError):
        stream_daily_vitals(spark, source, str(tmp_path / "output"))


def test_a_small_late_batch_opens_only_its_own_months(deliver, monkeypatch):
    def pulses(*days: int) -> list[dict]:
        return [
            make_heart_rate_row(70 + len(days), None)
            | {"charttime": time_after_entry(days=day)}
            for day in days
        ]

    deliver(DailyVitals, chartevents=pulses(*range(-3000, 1, 100)))
    opened, log = set(), DailyVitals.log

    def watched(job, arrived):
        logged = log(job, arrived)
        opened.update(Path(path).parent.name for path in logged.inputFiles())
        return logged

    monkeypatch.setattr(DailyVitals, "log", watched)
    found = deliver(DailyVitals, chartevents=pulses(-3000, 0))
    assert opened == {"month=2012-12", "month=2021-03"}
    assert [row.n_readings for row in found] == [2, *[1] * 29, 2]


def test_a_redelivered_result_counts_once(deliver):
    deliver(LabMinima, labevents=[cortisol(1, 4), cortisol(2, 9), cortisol(2, 9)])
    assert deliver(LabMinima, labevents=[cortisol(1, 4), cortisol(3, 4)]) == [
        (1, "cortisol", 3, 4, time_after_entry(days=-3))
    ]


def test_an_alert_appears_when_a_day_passes_the_cap(deliver):
    def fluid(hour: float, amount: float, number: int = 1) -> dict:
        return {
            "stay_id": number,
            "itemid": 225158,
            "starttime": time_after_entry(hours=hour),
            "amount": amount,
        }

    below_the_cap = [
        fluid(24, 4000),
        fluid(23.9, 50),
        fluid(-1, 5000),
        fluid(1, 5000, number=2),
    ]
    assert deliver(FluidAlerts, inputevents=below_the_cap) == []
    assert deliver(FluidAlerts, inputevents=[fluid(47, 0.5)]) == [(1, 2, 4000.5, 2)]


def test_a_dose_waits_for_its_stay(deliver):
    def doses(*hours: float, number: int = 7) -> list[dict]:
        return [
            {
                "stay_id": number,
                "itemid": 223258,
                "starttime": time_after_entry(hours=hour),
                "amount": 2.0,
            }
            for hour in hours
        ]

    assert (
        deliver(FirstDayInsulin, inputevents=doses(3, 3, 25) + doses(1, number=8)) == []
    )
    assert deliver(
        FirstDayInsulin, icustay_detail=[stay(7), stay(8, icu_outtime=None)]
    ) == [(7, 2, time_after_entry(hours=3), 4)]
    assert deliver(FirstDayInsulin, inputevents=doses(-70, 30)) == [
        (7, 3, time_after_entry(hours=-70), 6)
    ]


def test_a_late_dose_record_withdraws_eligibility(deliver):
    drug = {
        "stay_id": 1,
        "therapy": "norepinephrine",
        "starttime": time_after_entry(days=3),
    }
    assert deliver(
        TreatmentEligibility, therapy_intervals=[drug, drug | {"stay_id": 2}]
    ) == [(1, 0, 1, 0, 0, 1, 0)]
    dose = drug | {"therapy": "equivalent_dose"}
    assert deliver(TreatmentEligibility, therapy_intervals=[dose]) == [
        (1, 0, 1, 0, 0, 0, 0)
    ]


def test_a_late_observation_joins_two_sessions(deliver):
    assert deliver(DialysisSessions, rrt_events=make_dialysis_rows(0, 0, 24)) == [
        (1, time_after_entry(), time_after_entry(), 2),
        (1, time_after_entry(days=1), time_after_entry(days=1), 1),
    ]
    assert deliver(DialysisSessions, rrt_events=make_dialysis_rows(12)) == [
        (1, time_after_entry(), time_after_entry(days=1), 4)
    ]
