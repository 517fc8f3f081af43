"""The wide feature table, with one row per ICU stay."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from staywise.plans.features.code_status import (
    get_first_and_last_status,
    with_code_status,
)
from staywise.plans.features.demographics import (
    admission_flag_columns,
    build_admission_records,
    join_by_admission,
    with_demographic_flags,
)
from staywise.plans.features.diagnoses import build_comorbidities
from staywise.plans.features.infusions import with_infusions
from staywise.plans.features.labs import lab_minima, with_fio2
from staywise.plans.features.surgery import (
    get_first_surgical_transfers,
    surgery_flag_columns,
)
from staywise.plans.features.treatments import with_treatments
from staywise.session import observe_row_count, materialize, scratch_folder
from staywise.sources.csv import read_csv, write_csv
from staywise.sources.schemas import SOURCE_SCHEMAS, parse_schema_fields
from staywise.sources.tables import Source, TableMap

_DERIVED_SCHEMA = """
    race_group string, sex_female int, adm_type string, adm_elective int, language string, eng_prof int,
    insurance string, private_insurance int, charlson_comorbidity_index int, discharge_location string,
    dod_icuout_offset bigint, mortality_in int, mortality_90 int,

    rrt int, pressor boolean, invasivevent_hr bigint, oxygen_hr bigint, highflow_hr bigint,
    noninvasivevent_hr bigint, trach_hr bigint, mv_time_d double, vp_time_d double, rrt_time_d double,
    mv_time_perc_of_stay double, vp_time_perc_of_stay double,
    mv_init_offset_perc double, mv_init_offset_d_abs double, rrt_init_offset_perc double,
    rrt_init_offset_d_abs double, vp_init_offset_perc double, vp_init_offset_d_abs double,

    fluids_volume double, fluids_volume_norm_by_los_icu double, transfusion_yes int, insulin_yes int,
    fio2_mean_24h double, cortisol_min double, hemoglobin_min double, major_surgery int,
    first_code string, last_code string, is_full_code_admission int, is_full_code_discharge int,

    hypertension_present int, heart_failure_present int, copd_present int, asthma_present int, cad_present int,
    ckd_stages int, diabetes_types int, connective_disease int,
    pneumonia int, uti int, biliary int, skin int, clabsi int, cauti int, ssi int, vap int"""

FEATURE_COLUMNS = parse_schema_fields(
    SOURCE_SCHEMAS["icustay_detail"], SOURCE_SCHEMAS["stay_first_day"], _DERIVED_SCHEMA
)
FEATURE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FEATURE_COLUMNS.items())
FEATURE_SORT_KEYS = ["subject_id", "hadm_id", "stay_id"]


class HelperTables(NamedTuple):
    """Intermediate tables worth persisting between builds, since they aggregate the two largest sources."""

    code_status: DataFrame
    comorbidities: DataFrame


def icu_stays(tables: TableMap) -> DataFrame:
    """Return stays with a positive length of stay, with their first-day summaries and demographic flags."""
    stays = with_demographic_flags(tables["icustay_detail"].filter("los_icu > 0"))
    return stays.join(tables["stay_first_day"], "stay_id", "left")


def with_clinical_features(
    stays: DataFrame, tables: TableMap, helpers: HelperTables | None = None
) -> DataFrame:
    """Add all model features, reusing the precomputed `helpers` if provided.

    The narrow per-admission tables are joined to each other first, so the wide rows are shuffled once per join key.
    """
    statuses, comorbidities = helpers or (
        get_first_and_last_status(tables["chartevents"]),
        build_comorbidities(tables),
    )
    by_stay = with_code_status(
        with_infusions(with_treatments(stays, tables), tables), statuses
    )
    by_admission = (
        comorbidities.join(lab_minima(tables["labevents"]), "hadm_id", "left")
        .join(get_first_surgical_transfers(tables), "hadm_id", "left")
        .join(build_admission_records(tables), "hadm_id", "left")
    )
    return join_by_admission(by_stay, by_admission, tables).withColumns(
        admission_flag_columns() | surgery_flag_columns()
    )


def build_features(tables: TableMap, helpers: HelperTables | None = None) -> DataFrame:
    return with_clinical_features(
        with_fio2(icu_stays(tables), tables), tables, helpers
    ).select(*FEATURE_COLUMNS)


def export_features(
    features: DataFrame, destination: str, observation: Observation | None = None
) -> DataFrame:
    """Write the features as CSV, globally sorted by `FEATURE_SORT_KEYS`, and return the export as read back."""
    write_csv(
        observe_row_count(features.orderBy(*FEATURE_SORT_KEYS), observation),
        destination,
    )
    return read_csv(features.sparkSession, destination, FEATURE_SCHEMA)


def stay_feature_table(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Build one row of features per stay of positive length, and export the table as CSV."""
    features = materialize(build_features(Source(spark, source_dir)))
    export_features(features, destination or scratch_folder(spark, "features"))
    return features
