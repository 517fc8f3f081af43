"""Source table schemas. All timestamps are wall-clock times without a time zone."""

from __future__ import annotations

SOURCE_SCHEMAS = {
    "icustay_detail": """
        stay_id bigint, subject_id bigint, hadm_id bigint, gender string, race string, admission_age double,
        anchor_age int, anchor_year_group string, dod date, admittime timestamp_ntz, dischtime timestamp_ntz,
        hospstay_seq int, first_hosp_stay boolean, icu_intime timestamp_ntz, icu_outtime timestamp_ntz,
        los_icu double, icustay_seq int, first_icu_stay boolean, first_careunit string""",
    "admissions": """
        hadm_id bigint, subject_id bigint, admission_type string, language string, insurance string,
        discharge_location string, charlson_comorbidity_index int""",
    "stay_first_day": """
        stay_id bigint, sepsis3 boolean, sofa int, respiration int, coagulation int, liver int,
        cardiovascular int, cns int, renal int, oasis int, oasis_prob double, weight_admit double,
        urineoutput double, heart_rate_mean double, mbp_mean double, resp_rate_mean double, spo2_mean double,
        temperature_mean double, po2_min double, pco2_max double, ph_min double, lactate_max double,
        glucose_max double, sodium_min double, potassium_max double, fibrinogen_min double, inr_max double""",
    "chartevents": """
        stay_id bigint, charttime timestamp_ntz, storetime timestamp_ntz, itemid int, value string,
        valuenum double""",
    "inputevents": "stay_id bigint, starttime timestamp_ntz, storetime timestamp_ntz, itemid int, amount double",
    "labevents": """
        labevent_id bigint, subject_id bigint, hadm_id bigint, itemid int, charttime timestamp_ntz,
        storetime timestamp_ntz, valuenum double, comments string""",
    "blood_gas": "subject_id bigint, charttime timestamp_ntz, fio2 double, fio2_chartevents double",
    "therapy_intervals": """
        stay_id bigint, therapy string, starttime timestamp_ntz, endtime timestamp_ntz,
        ventilation_status string""",
    "rrt_events": "stay_id bigint, charttime timestamp_ntz, dialysis_present int, dialysis_type string",
    "service_transfers": "hadm_id bigint, transfertime timestamp_ntz, curr_service string",
    "diagnoses_icd": "hadm_id bigint, subject_id bigint, seq_num int, icd_code string, icd_version int",
    "icd_crosswalk": "icd9_code string, icd10_code string",
}


def parse_schema_fields(*schemas: str) -> dict[str, str]:
    """Parse flat DDL schemas like those above into an ordered mapping of column name to type."""
    return dict(field.split() for schema in schemas for field in schema.split(","))
