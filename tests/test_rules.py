"""Boundary tests for the study's business rules. All patient data is synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

import pytest

from staywise.cli import discover_jobs
from staywise.functions.text import format_count_percent
from staywise.session import literal_table
from tests.support import (
    assert_same_rows,
    time_after_entry,
    defined,
    septic,
    stay,
    write_source,
)

JOBS = discover_jobs()


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a job on the given rows and validates the output against its SQL definition.
    The function returns a dict of `columns` values keyed by the `by` columns (the first column by default).
    """

    def run_job(
        job_name: str, *columns: str, by: tuple = (0,), **tables: list[dict]
    ) -> dict:
        source = write_source(tmp_path / job_name, **tables)
        table = JOBS[job_name](spark, source).toArrow()
        assert_same_rows(table, defined(source, job_name))

        def get_values(column_names: tuple) -> Iterable:
            column_values = [table[column].to_pylist() for column in column_names]
            return zip(*column_values) if len(column_values) > 1 else column_values[0]

        return dict(zip(get_values(by), get_values(columns)))

    return run_job


def make_ventilation_row(
    stay_id: int,
    start_hour: float,
    duration_hours: float | None,
    status: str = "InvasiveVent",
) -> dict:
    times = {
        "starttime": time_after_entry(hours=start_hour),
        "endtime": (
            None
            if duration_hours is None
            else time_after_entry(hours=start_hour + duration_hours)
        ),
    }
    return {
        "stay_id": stay_id,
        "therapy": "ventilation",
        "ventilation_status": status,
    } | times


def make_infusion_row(
    stay_id: int,
    start_hour: float,
    duration_hours: float | None,
    therapy: str = "equivalent_dose",
) -> dict:
    return make_ventilation_row(stay_id, start_hour, duration_hours) | {
        "therapy": therapy,
        "ventilation_status": None,
    }


def dialysed(
    stay_id: int, hour: float, dialysis_type: str | None = "CRRT", present: int = 1
) -> dict:
    return {
        "stay_id": stay_id,
        "charttime": time_after_entry(hours=hour),
        "dialysis_type": dialysis_type,
        "dialysis_present": present,
    }


def make_chart_row(
    stay_id: int, item: int, hour: float, value: str | float | None
) -> dict:
    column = "value" if isinstance(value, str) else "valuenum"
    return {
        "stay_id": stay_id,
        "itemid": item,
        "charttime": time_after_entry(hours=hour),
        column: value,
    }


def make_fluid_row(
    stay_id: int, hour: float, amount: float | None, item: int = 225158
) -> dict:
    return {
        "stay_id": stay_id,
        "itemid": item,
        "starttime": time_after_entry(hours=hour),
        "amount": amount,
    }


def make_diagnosis_rows(
    hadm_id: int, *codes: str | None, version: int = 10
) -> list[dict]:
    base_row = {"hadm_id": hadm_id, "subject_id": hadm_id, "icd_version": version}
    return [
        base_row | {"seq_num": seq_num, "icd_code": code}
        for seq_num, code in enumerate(codes, start=1)
    ]


def test_race_group_uses_first_matching_keyword(result):
    races = [
        "WHITE",
        " white",
        "Black/White",
        "SOUTH AMERICAN",
        "CAUCASIAN",
        "ASIAN - CHINESE",
        "",
        None,
    ]
    stays = [stay(stay_id, race=race) for stay_id, race in enumerate(races)]
    actual = result(
        "stay_demographics",
        "race_group",
        "ethnicity_white",
        "adm_elective",
        icustay_detail=stays,
    )
    expected_groups = [
        "White",
        "White",
        "White",
        "Hispanic",
        "White",
        "Asian",
        "Other",
        "Other",
    ]
    assert actual == {
        stay_id: (group, int(stay_id == 0), None)
        for stay_id, group in enumerate(expected_groups)
    }


def test_90_day_mortality_uses_absolute_offset_from_icu_discharge(result):
    death_dates = [
        date(2021, 6, 17),
        date(2021, 6, 18),
        date(2020, 12, 18),
        date(2020, 12, 17),
        None,
    ]
    stays = [stay(stay_id, dod=dod) for stay_id, dod in enumerate(death_dates)]
    actual = result(
        "discharge_outcomes",
        "dod_icuout_offset",
        "mortality_90",
        "los",
        icustay_detail=stays,
    )
    assert actual == {
        0: (90, 1, 6),
        1: (91, 0, 6),
        2: (90, 1, 6),
        3: (91, 0, 6),
        4: (None, 0, 6),
    }


def test_ventilation_hours_are_truncated_before_summing(result):
    intervals = [
        make_ventilation_row(1, 0, 11 / 6),
        make_ventilation_row(1, 0, 11 / 6),
        make_ventilation_row(2, 5, -1.5),
        make_ventilation_row(3, 2, None),
    ]
    intervals += [
        make_ventilation_row(4, 0, 24, "Trach"),
        make_ventilation_row(5, 0, 9, "invasivevent"),
    ]
    actual = result(
        "ventilation_hours", "mv_time_hr", "mv_start", therapy_intervals=intervals
    )
    assert actual == {
        1: (2, time_after_entry()),
        2: (-1, time_after_entry(hours=5)),
        3: (None, time_after_entry(hours=2)),
        4: (24, time_after_entry()),
        5: (None, None),
    }


def test_first_day_window_truncates_offsets_to_whole_minutes(result):
    offset_seconds = [-60, -59.999999, 0, 1441 * 60 - 0.000001, 1441 * 60]
    blood_gases = [
        {
            "subject_id": subject_id,
            "charttime": time_after_entry(seconds=offset),
            "fio2": 40.0,
        }
        for subject_id, offset in enumerate(offset_seconds)
    ]
    blood_gases += [
        {"subject_id": 2, "charttime": time_after_entry(), "fio2_chartevents": 60.0},
        {"subject_id": 5, "charttime": time_after_entry()},
    ]
    stays = [
        *map(stay, range(6)),
        stay(6, subject_id=2),
        stay(7, subject_id=2, admittime=time_after_entry(days=9)),
    ]
    actual = result(
        "first_day_fio2",
        "n_readings",
        "fio2_mean_24h",
        icustay_detail=stays,
        blood_gas=blood_gases,
    )
    assert actual == {1: (1, 40), 2: (2, 50), 3: (1, 40), 5: (0, None), 6: (2, 50)}


def test_early_insulin_window_has_two_upper_bounds_and_no_lower_bound(result):
    stays = [
        stay(0),
        stay(1),
        stay(2),
        stay(3, icu_outtime=time_after_entry(hours=2)),
        stay(4, icu_outtime=None),
    ]
    dose_hours = [-500, 24.99, 25, 3, 1]
    doses = [
        {
            "stay_id": stay_id,
            "itemid": 223258,
            "amount": 2.0,
            "starttime": time_after_entry(hours=hour),
        }
        for stay_id, hour in enumerate(dose_hours)
    ]
    actual = result(
        "transfusion_insulin_flags",
        "insulin_yes",
        icustay_detail=stays,
        inputevents=doses,
    )
    assert actual == {0: 1, 1: 1, 2: None, 3: None, 4: None}


def test_eligibility_periods(result):
    intervals = [
        make_ventilation_row(0, 24.99, 2),
        make_ventilation_row(1, 25, 2),
        make_ventilation_row(2, -9, 2),
        make_ventilation_row(3, 0, 0.9),
    ]
    intervals.append(
        {"stay_id": 3, "therapy": "vasopressin", "starttime": time_after_entry(days=4)}
    )
    dialysis_events = [
        {
            "stay_id": stay_id,
            "charttime": time_after_entry(hours=hour),
            "dialysis_present": 1,
            "dialysis_type": dialysis_type,
        }
        for stay_id, hour, dialysis_type in [
            (0, 72.99, "CRRT"),
            (1, 73, "IHD"),
            (2, 99, "Peritoneal"),
        ]
    ]
    cohort = {
        "icustay_detail": list(map(stay, range(4))),
        "stay_first_day": list(map(septic, range(4))),
    }
    actual = result(
        "treatment_eligibility",
        "mv_elig",
        "vp_elig",
        "rrt_elig",
        therapy_intervals=intervals,
        rrt_events=dialysis_events,
        **cohort,
    )
    assert actual == {0: (1, 0, 1), 1: (0, 0, 0), 2: (1, 0, 1), 3: (0, 1, 0)}


def test_free_days_round_half_to_even(result):
    intervals = [
        make_ventilation_row(stay_id, 0, hours)
        for stay_id, hours in enumerate([12, 36, 60, 700, -48, 24])
    ]
    cohort = {
        "icustay_detail": list(map(stay, range(7))),
        "stay_first_day": list(map(septic, range(7))),
    }
    hospice_discharges = [
        {"hadm_id": 5, "subject_id": 5, "discharge_location": "HOSPICE"}
    ]
    actual = result(
        "free_days_outcomes",
        "free_days_mv_28",
        therapy_intervals=intervals,
        admissions=hospice_discharges,
        **cohort,
    )
    assert actual == dict(enumerate([28, 26, 26, 0, 30, 0, 0]))


def test_fluids_are_capped_at_4000_ml_per_day(result):
    stays = [
        stay(stay_id, los_icu=days)
        for stay_id, days in enumerate([2.0, 2.0, 0.5, 2.0, 0.0])
    ]
    fluids = [
        make_fluid_row(0, -99, 4000),
        make_fluid_row(0, -99, 4000),
        make_fluid_row(1, 0, 8001),
        make_fluid_row(1, 0, -500),
        make_fluid_row(2, 0, 1999),
    ]
    fluids += [
        make_fluid_row(3, 0, 0),
        make_fluid_row(3, 0, None),
        make_fluid_row(3, 0, 300, item=226368),
        make_fluid_row(4, 0, 100),
    ]
    columns = "fluids_volume", "fluids_volume_norm_by_los_icu", "fluids_volume_capped"
    actual = result("fluid_volumes", *columns, icustay_detail=stays, inputevents=fluids)
    assert actual == {
        0: (8000, 4000, 8000),
        1: (8001, 4000.5, 8000),
        2: (1999, 3998, 1999),
    }


def test_surgery_48_hour_cutoff_is_exclusive(result):
    services = [
        (47.9999, "CSURG"),
        (48, "SURG"),
        (-900, "neurosurgery"),
        (0, "ORTHO"),
        (0, "ortho"),
        (0, None),
    ]
    transfers = [
        {
            "hadm_id": hadm_id,
            "transfertime": time_after_entry(hours=hour),
            "curr_service": service,
        }
        for hadm_id, (hour, service) in enumerate(services)
    ]
    care_unit_stays = [
        stay(6 + i, first_careunit=unit)
        for i, unit in enumerate(["TSICU", "MICU/SICU", "sicu"])
    ]
    tables = {
        "icustay_detail": [*map(stay, range(6)), *care_unit_stays],
        "service_transfers": transfers,
    }
    actual = result("surgery_flags", "major_surgery", "surgical_icu", **tables)
    assert actual == {0: (1, None), 2: (1, None), 3: (1, None), 6: (None, 1)}


def test_treatment_timing_truncates_hours_and_clamps_negative_offsets_to_zero(result):
    intervals = [
        make_ventilation_row(0, 12.99, 6.5),
        make_ventilation_row(1, -30, 240),
        make_ventilation_row(2, 48, None),
        make_infusion_row(3, 24, 12),
    ]
    columns = (
        "mv_time_d",
        "mv_time_perc_of_stay",
        "mv_init_offset_d_abs",
        "mv_init_offset_perc",
        "vp_init_offset_perc",
    )
    actual = result(
        "treatment_timing",
        *columns,
        icustay_detail=list(map(stay, range(4))),
        therapy_intervals=intervals,
    )
    assert actual == {
        0: (0.25, 0.05, 0.5, 0.1, None),
        1: (10, 2, 0, 0, None),
        2: (None, None, 2, 0.4, None),
        3: (None, None, None, None, 0.2),
    }


def test_dialysis_flag_and_duration_use_different_filters(result):
    rows = [
        dialysed(0, 1),
        dialysed(0, 3.99, "IHD"),
        dialysed(0, 90, "Peritoneal"),
        dialysed(1, 5, "CVVHD", present=0),
    ]
    rows += [dialysed(2, 0, "crrt"), dialysed(2, 1, "IHD "), dialysed(2, 2, None)]
    actual = result(
        "dialysis_exposure", "rrt", "rrt_start", "rrt_time_hr", rrt_events=rows
    )
    assert actual == {
        0: (1, time_after_entry(hours=1), 2),
        1: (None, time_after_entry(hours=5), 0),
        2: (1, None, None),
    }


def test_vasopressor_flag_and_hours_use_different_therapy_types(result):
    intervals = [
        make_infusion_row(0, 0, 9, "vasopressin"),
        make_infusion_row(1, 4, 1.9),
        make_infusion_row(1, 4, 1.9),
        make_infusion_row(1, 2, -3.5),
    ]
    intervals += [
        make_infusion_row(2, 7, None),
        make_infusion_row(2, 0, 1, "epinephrine"),
        make_infusion_row(3, 0, 5, "dopamine"),
    ]
    actual = result(
        "vasopressor_exposure",
        "pressor",
        "vp_time_hr",
        "vp_start",
        therapy_intervals=intervals,
    )
    assert actual == {
        0: (True, None, None),
        1: (None, -1, time_after_entry(hours=2)),
        2: (True, None, time_after_entry(hours=7)),
    }


def test_death_within_96_hours_substitutes_for_missing_discharge_location(result):
    """ICU entry is at noon, so midnight on the date of death is 252 hours after entry."""
    stays = [
        stay(
            stay_id,
            dod=date(2021, 3, 24),
            icu_outtime=time_after_entry(hours=252 + hours),
        )
        for stay_id, hours in enumerate([-96, -95.999, 95.999, 96])
    ]
    stays += [
        stay(4),
        stay(5, race="OTHER"),
        stay(6, race="other"),
        stay(7, first_hosp_stay=False),
        stay(8, race=None),
    ]
    actual = result(
        "sepsis_diagnosis_extract",
        "icd_code",
        icustay_detail=stays,
        stay_first_day=list(map(septic, range(9))),
        admissions=[
            {"hadm_id": hadm_id, "subject_id": hadm_id, "discharge_location": ""}
            for hadm_id in range(4, 9)
        ],
        diagnoses_icd=[
            row
            for hadm_id in range(9)
            for row in make_diagnosis_rows(
                hadm_id, *[None if hadm_id == 4 else "A41"] * 2
            )
        ],
    )
    assert actual == {1: "A41", 2: "A41", 4: None, 6: "A41"}


def test_room_air_is_imputed_only_when_support_hours_are_missing(result):
    actual = result(
        "fio2_room_air_fill",
        "fio2_filled",
        "basis",
        icustay_detail=list(map(stay, range(4))),
        stay_first_day=list(map(septic, range(4))),
        therapy_intervals=[
            make_ventilation_row(0, 0, 9),
            make_ventilation_row(1, 0, 0.5, "Oxygen"),
            make_ventilation_row(2, 0, None),
        ],
        blood_gas=[
            {"subject_id": 0, "charttime": time_after_entry(), "fio2": 35.0},
            {"subject_id": 3, "charttime": time_after_entry()},
        ],
    )
    assert actual == {
        0: (35, "measured"),
        1: (-1, "unknown"),
        2: (21, "room_air"),
        3: (21, "room_air"),
    }


def test_in_stay_records_must_be_at_least_one_hour_from_entry_and_discharge(result):
    intervals = [
        make_ventilation_row(0, 1, 2.5),
        make_ventilation_row(0, 0.999, 2),
        make_ventilation_row(0, 110, 9),
        make_ventilation_row(0, 110, 9.001),
    ]
    intervals += [
        make_infusion_row(0, 5, None),
        make_ventilation_row(1, 5, 5),
        make_ventilation_row(9, 5, 5),
    ]
    actual = result(
        "in_stay_treatment_exposure",
        *("n_inside", "n_outside", "first_start", "treated_hours"),
        by=("stay_id", "treatment"),
        icustay_detail=[stay(0), stay(1, icu_outtime=None)],
        therapy_intervals=intervals,
        rrt_events=[dialysed(0, hour) for hour in (0.5, 1.5, 119, 119.5)],
    )
    assert actual == {
        (0, "mv"): (2, 2, time_after_entry(hours=1), 11),
        (0, "vp"): (0, 1, None, None),
        (0, "rrt"): (2, 2, time_after_entry(hours=1.5), 117),
        (1, "mv"): (0, 1, None, None),
    }


def test_pre_treatment_state_uses_latest_value_and_breaks_ties_by_max(result):
    chart_events = [
        make_chart_row(0, 223758, 9, value) for value in ("Full code", "dnr", None)
    ] + [make_chart_row(0, 223758, 10, "DNI")]
    chart_events += [
        make_chart_row(0, 230102, -500, 99),
        *(make_chart_row(0, 230102, 9.999, value) for value in (60, 70)),
    ]
    chart_events += [
        make_chart_row(0, 230104, 10, 91),
        make_chart_row(0, 230104, 10.5, None),
    ]
    tables = {
        "chartevents": chart_events,
        "therapy_intervals": [
            make_ventilation_row(0, 10, 1),
            make_infusion_row(0, 11, 1),
        ],
    }
    tables["rrt_events"] = [dialysed(0, 9)]
    actual = result(
        "chart_state_at_treatment_start",
        "code_status",
        "mbp",
        "spo2",
        by=("treatment",),
        **tables,
    )
    assert actual == {
        "rrt": (None, 99, None),
        "mv": ("dnr", 70, None),
        "vp": ("DNI", 70, 91),
    }


def test_first_day_readings_are_deduplicated_and_validated_against_inclusive_ranges(
    result,
):
    heart_rates = [
        (-0.001, 70),
        (0, 50),
        (0, 50),
        (0, 60),
        (5, 250),
        (6, 250.1),
        (7, 0),
        (8, None),
        (23.999, 40),
        (24, 70),
    ]
    chart_events = [make_chart_row(0, 230101, *reading) for reading in heart_rates] + [
        make_chart_row(0, 230105, 1, 31.9),
        make_chart_row(9, 230101, 1, 80),
    ]
    actual = result(
        "charted_vitals_audit",
        *(
            "n_valid",
            "n_invalid",
            "charted_min",
            "charted_mean",
            "charted_max",
            "supplied_mean",
        ),
        by=("vital",),
        icustay_detail=[stay(0)],
        stay_first_day=[septic(0, heart_rate_mean=-5.0)],
        chartevents=chart_events,
    )
    assert actual == {
        "heart_rate": (4, 2, 40, 100, 250, -5),
        "temperature": (0, 1, None, None, None, None),
    }


def test_crude_and_cell_adjusted_effects_on_two_cells(result):
    """Each case is (SOFA score, ventilated, died). The risk difference is 1 at SOFA 5 and -1/2 at SOFA 6."""
    cases = [
        (5, 1, 1),
        (5, 0, 0),
        (5, 0, 0),
        (5, 0, 0),
        (6, 1, 1),
        (6, 1, 0),
        (6, 0, 1),
        (6, 0, 1),
    ]
    tables = {
        "icustay_detail": list(map(stay, range(8))),
        "stay_first_day": [
            septic(stay_id, sofa=case[0]) for stay_id, case in enumerate(cases)
        ],
        "therapy_intervals": [
            make_ventilation_row(stay_id, 0, 2)
            for stay_id, case in enumerate(cases)
            if case[1]
        ],
        "admissions": [
            {
                "hadm_id": hadm_id,
                "subject_id": hadm_id,
                "discharge_location": "DIED" if case[2] else "HOME",
            }
            for hadm_id, case in enumerate(cases)
        ],
    }
    key_columns = "outcome", "treatment", "race", "prob_mort_end"
    crude = result(
        "crude_effects",
        "n_treated",
        "n_untreated",
        "difference",
        "se",
        by=key_columns,
        **tables,
    )
    assert crude["mortality_in", "mv_elig", "white", 0.11] == pytest.approx(
        (3, 5, 4 / 15, math.sqrt(1 / 9 + 0.06))
    )
    assert crude["mortality_in", "vp_elig", "all", 1] == (0, 8, None, None)
    adjusted = result(
        "cell_adjusted_effects", "n", "psi", "se", by=key_columns, **tables
    )
    # The influence values are 1, 1, 1, 1, 1/2, -3/2, -1/2 and -1/2, whose squared deviations sum to 6.5.
    assert adjusted["mortality_in", "mv_elig", "all", 1] == pytest.approx(
        (8, 1 / 4, math.sqrt(6.5 / 7 / 8))
    )
    assert adjusted["mortality_in", "vp_elig", "all", 1] == (8, None, None)


def test_icu_day_panel_uses_24_hour_windows_from_entry(result):
    actual = result(
        "icu_day_panel",
        *(
            "mv_hours",
            "vp_hours",
            "haemodialysis",
            "fluids_volume",
            "code_status",
            "mbp",
        ),
        by=("icu_day",),
        icustay_detail=[stay(0, los_icu=2.01)],
        stay_first_day=[septic(0)],
        therapy_intervals=[
            make_ventilation_row(0, -5, 20),
            make_ventilation_row(0, 10, 14),
            make_ventilation_row(0, 71.5, 99),
            make_infusion_row(0, -9, 9),
        ],
        rrt_events=[dialysed(0, -0.5), dialysed(0, 24), dialysed(0, 72)],
        inputevents=[
            make_fluid_row(0, -0.5, 7),
            make_fluid_row(0, 47.999, 100),
            make_fluid_row(0, 47.999, 100),
        ],
        chartevents=[
            make_chart_row(0, 223758, -99, "DNR"),
            make_chart_row(0, 230102, 24, 60),
            make_chart_row(0, 230102, 24, 65),
        ],
    )
    assert actual == {
        1: (24, 0, 0, 0, "DNR", None),
        2: (0, 0, 1, 200, "DNR", 65),
        3: (0.5, 0, 0, 0, "DNR", 65),
    }


def test_chronic_condition_icd_code_rules(result):
    diagnoses = [
        *make_diagnosis_rows(1, "M120", "N185", "N181", "E13", "E11"),
        *make_diagnosis_rows(2, "L940X", "E11", "E10", "n183", None),
    ]
    diagnoses += [
        *make_diagnosis_rows(3, "5856", version=9),
        *make_diagnosis_rows(4, "E10", version=9),
    ]
    crosswalk = [
        {"icd9_code": "5856", "icd10_code": code}
        for code in ("N186", "N186", "E13", None)
    ]
    columns = ["connective_disease", "ckd_stages", "diabetes_types"]
    actual = result(
        "chronic_conditions", *columns, diagnoses_icd=diagnoses, icd_crosswalk=crosswalk
    )
    assert actual == {1: (1, 1, 2), 2: (None, None, 1), 3: (None, 5, 1)}


def test_hospital_infection_flags_require_infection_on_admission(result):
    diagnoses = [
        *make_diagnosis_rows(1, "T814"),
        *make_diagnosis_rows(2, "T814", "A", "B", "J189"),
        *make_diagnosis_rows(3, "A", "B", "J189", "T8141"),
    ]
    assert result("infection_flags", "pneumonia", "ssi", diagnoses_icd=diagnoses) == {
        3: (1, 1)
    }


def test_cohort_keeps_first_stay_per_patient_after_filtering(result):
    stays = [
        stay(1, los_icu=0.99),
        stay(2, subject_id=1, los_icu=30.0),
        stay(3, subject_id=1, icu_intime=time_after_entry(days=-9)),
    ]
    stays += [
        stay(4, race="UNKNOWN"),
        stay(5, subject_id=4),
        stay(6),
        stay(7, los_icu=1.0),
        stay(8, los_icu=None),
    ]
    scores = [septic(stay_id) for stay_id in (1, 2, 3, 4, 5, 8)] + [
        septic(6, sepsis3=None),
        septic(7, oasis_prob=None),
    ]
    assert result(
        "sepsis_cohort", "subject_id", icustay_detail=stays, stay_first_day=scores
    ) == {2: 1, 7: 7}
    attrition = result(
        "cohort_attrition", "n", icustay_detail=stays, stay_first_day=scores
    )
    assert attrition == dict(enumerate([7, 6, 5, 3, 2]))


def test_out_of_range_measurements_are_replaced_with_normal_values(result):
    cases = [
        ("M", 2.0, 1000.0),
        ("Female", 40.0, 1000.1),
        ("f", 40.0, 0.0),
        (None, 2.0, -1.0),
        ("U", None, None),
        ("F", 3.0, 0.1),
    ]
    base_lab_row = {"subject_id": 0, "itemid": 51222, "charttime": time_after_entry()}
    actual = result(
        "clean_measurements",
        "hemoglobin_min",
        "fibrinogen_min",
        icustay_detail=[
            stay(stay_id, gender=case[0]) for stay_id, case in enumerate(cases)
        ],
        labevents=[
            base_lab_row | {"labevent_id": i, "hadm_id": i, "valuenum": case[1]}
            for i, case in enumerate(cases)
        ],
        stay_first_day=[
            septic(stay_id, fibrinogen_min=case[2])
            for stay_id, case in enumerate(cases)
        ],
    )
    assert actual == dict(
        enumerate([(13.5, 1000), (12, 400), (0, 200), (2, 200), (None, 200), (3, 0.1)])
    )


def test_upper_bound_is_exclusive_for_strata_and_inclusive_for_bins(result):
    risks = [0.0, 0.06, 0.21, 1.0, -0.1]
    ages = [17.9, 44.5, 45.0, 101.0, None]
    cohort = {
        "icustay_detail": [
            stay(stay_id, admission_age=age) for stay_id, age in enumerate(ages)
        ],
        "stay_first_day": [
            septic(stay_id, oasis_prob=risk) for stay_id, risk in enumerate(risks)
        ],
    }
    expected_groups = [
        ("0 - 6", None),
        ("0 - 6", "18 - 44"),
        ("12 - 21", "45 - 64"),
        ("> 21", "85 and higher"),
        (None, None),
    ]
    assert result("severity_groups", "risk_bin", "age_cat", **cohort) == dict(
        enumerate(expected_groups)
    )
    assert result("risk_strata", "prob_mort", **cohort) == dict(enumerate(risks[:3]))


@pytest.mark.parametrize(
    "name",
    [
        "cohort_attrition",
        "crude_effects",
        "treatment_probability_bars",
        "source_validation",
        "stream_first_day_insulin",
        "study_run",
    ],
)
def test_empty_sources_still_produce_fixed_rows(spark, tmp_path, name):
    source = write_source(tmp_path)
    assert_same_rows(JOBS[name](spark, source).toArrow(), defined(source, name))


def test_format_count_percent_rounds_half_up(spark):
    counts_df = literal_table(
        spark,
        [(1250, 2000), (0, 7), (1, 16), (1001, 2000), (2, 3)],
        "n bigint, total bigint",
    )
    formatted = [
        row[0] for row in counts_df.select(format_count_percent("n", "total")).collect()
    ]
    assert formatted == [
        "1,250 (62.5%)",
        "0 (0.0%)",
        "1 (6.3%)",
        "1,001 (50.1%)",
        "2 (66.7%)",
    ]
