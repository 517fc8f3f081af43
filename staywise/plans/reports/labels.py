"""Display labels for the study's tables and figures."""

from __future__ import annotations

OVERALL_LABEL = "Overall"
MISSING_LABEL = "Missing"

MORTALITY_LABELS = {0: "Survived", 1: "Died"}
RACE_STRATUM_LABELS = {0: "Non-White", 1: "White"}
RACE_GROUP_LABELS = {0: "Racial-ethnic group", 1: "White group"}
RACE_SERIES_LABELS = {
    "non-white": RACE_GROUP_LABELS[0],
    "white": RACE_GROUP_LABELS[1],
    "all": "All races",
}
TREATMENT_LABELS = {
    "mv_elig": "Mechanical Ventilation",
    "rrt_elig": "RRT",
    "vp_elig": "Vasopressor(s)",
}

# Baseline table variables, in display order.
BASELINE_TITLES = {
    "admission_age": "Age (years)",
    "age_cat": "Age group",
    "gender": "Sex",
    "race_group": "Race group",
    "adm_elective": "Admission type",
    "oasis_n": "OASIS severity score",
    "sofa": "SOFA organ failure score",
    "charlson_cont": "Charlson index",
    "charlson_cat": "Charlson group",
    "hypertension_present": "Hypertension",
    "heart_failure_present": "Heart failure",
    "copd_present": "Chronic obstructive pulmonary disease",
    "asthma_present": "Asthma",
    "ckd_stages": "Chronic kidney disease, stage 3 or higher",
    "mv_elig": "Mechanical ventilation",
    "rrt_elig": "Renal replacement therapy",
    "vp_elig": "Vasopressors",
    "blood_yes": "Red cell transfusion",
    "mortality_in": "Hospital outcome",
    "discharge_hosp": "Discharged to a hospice",
    "los": "Days in hospital",
    "los_s": "Days in hospital, survivors",
    "los_d": "Days in hospital, deceased",
    "free_days_hosp_28": "Days free of intensive care",
    "free_days_mv_28": "Days free of ventilation",
    "free_days_rrt_28": "Days free of dialysis",
    "free_days_vp_28": "Days free of vasopressors",
    "clabsi": "Bloodstream infection from a central line",
    "cauti": "Urinary infection from a catheter",
    "ssi": "Surgical site infection",
    "vap": "Ventilator-associated pneumonia",
    "comb_noso": "Any hospital-acquired infection",
}
VARIABLE_TITLES = BASELINE_TITLES | {"ethnicity_white": "Race"}

# Labels for binary variables whose values 0 and 1 do not mean no and yes.
LEVEL_LABELS = {
    "gender": ("Male", "Female"),
    "adm_elective": ("Emergency", "Elective"),
    "mortality_in": tuple(MORTALITY_LABELS.values()),
}
