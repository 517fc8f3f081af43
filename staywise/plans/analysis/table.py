"""The analysis table: one cleaned row per cohort stay that has a predicted risk."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions import alias_columns
from staywise.operators.encoding import fill_with_means, ordinal_encode
from staywise.plans.analysis.cleaning import (
    UNKNOWN_FIO2,
    cleaned_measurement_columns,
    cleaned_score_columns,
    condition_columns,
    event_outcome_columns,
)
from staywise.plans.analysis.exposure import (
    free_day_outcome_columns,
    treatment_arm_columns,
)
from staywise.plans.cohort.selection import build_cohort_stays
from staywise.plans.features.demographics import (
    ethnicity_white,
    join_by_admission,
    with_admission,
    with_discharge_details,
)
from staywise.plans.features.diagnoses import aggregate_admission_infections
from staywise.plans.features.infusions import capped_fluids, with_infusions
from staywise.plans.features.labs import with_fio2
from staywise.plans.features.table import with_clinical_features
from staywise.plans.features.treatments import with_treatments
from staywise.session import materialize, scratch_folder
from staywise.sources.csv import read_csv, write_csv
from staywise.sources.schemas import parse_schema_fields
from staywise.sources.tables import Source, TableMap

ANALYSIS_SCHEMA = """
    stay_id bigint, admission_age double, gender int, ethnicity_white int, race_group string, insurance int,
    anchor_year_group int, adm_elective int, major_surgery int, is_full_code_admission int,
    is_full_code_discharge int, prob_mort double, oasis_n int, charlson_cont int,
    sofa int, respiration int, coagulation int, liver int, cardiovascular int, cns int, renal int,

    fio2_mean_24h double, fluids_volume double, resp_rate_mean double, mbp_mean double, heart_rate_mean double,
    temperature_mean double, spo2_mean double, po2_min double, pco2_max double, ph_min double, lactate_max double,
    glucose_max double, sodium_min double, potassium_max double, cortisol_min double, hemoglobin_min double,
    fibrinogen_min double, inr_max double,

    hypertension_present int, heart_failure_present int, copd_present int, asthma_present int, cad_present int,
    ckd_stages int, diabetes_types int, connective_disease int, pneumonia int, uti int, biliary int, skin int,

    mech_vent int, rrt int, pressor int, mv_elig int, rrt_elig int, vp_elig int,
    mv_time_perc_of_stay double, vp_time_perc_of_stay double,
    mv_init_offset_perc double, rrt_init_offset_perc double, vp_init_offset_perc double,

    mortality_in int, mortality_90 int, discharge_hosp int, los double, odd_hour int, blood_yes int,
    insulin_yes int, comb_noso int, clabsi int, cauti int, ssi int, vap int,
    free_days_rrt_28 int, free_days_mv_28 int, free_days_vp_28 int, free_days_hosp_28 int"""
ANALYSIS_COLUMNS = parse_schema_fields(ANALYSIS_SCHEMA)

CATEGORICAL_COLUMNS = ["insurance", "anchor_year_group"]
STAY_FRACTION_COLUMNS = [name for name in ANALYSIS_COLUMNS if "_perc" in name]


def _category_label_columns() -> dict[str, Column]:
    """Replace null labels with an empty string so that they get their own ordinal code."""
    return {name: F.coalesce(name, F.lit("")) for name in CATEGORICAL_COLUMNS}


def _baseline_columns() -> dict[str, Column]:
    return cleaned_score_columns() | {
        "ethnicity_white": ethnicity_white(),
        "prob_mort": F.col("oasis_prob"),
        "oasis_n": F.col("oasis"),
    }


def _derived_analysis_columns() -> dict[str, Column]:
    """Return expressions for the analysis columns that are not passed through from the features unchanged."""
    return {
        **_baseline_columns(),
        **_category_label_columns(),
        **cleaned_measurement_columns(),
        **condition_columns(),
        **treatment_arm_columns(),
        **free_day_outcome_columns(),
        **{name: F.zeroifnull(name) for name in STAY_FRACTION_COLUMNS},
        "gender": F.col("sex_female"),
        "charlson_cont": F.col("charlson_comorbidity_index"),
        "fluids_volume": F.zeroifnull(capped_fluids()),
        "fio2_mean_24h": F.coalesce("fio2_mean_24h", F.lit(UNKNOWN_FIO2)),
    }


def prepare_analysis(
    cohort: DataFrame, columns: Sequence[str] = tuple(ANALYSIS_COLUMNS)
) -> DataFrame:
    """Derive analysis `columns` from the cohort's features; other requested columns are passed through unchanged.

    The result is backed by a checkpoint, so repeated reads are cheap. Categorical columns are encoded over the
    whole cohort, before stays without a predicted risk are dropped.
    """
    required_columns = dict.fromkeys([*columns, "prob_mort"])
    expressions = {
        name: column
        for name, column in _derived_analysis_columns().items()
        if name in required_columns
    }
    derived = materialize(
        with_discharge_details(cohort)
        .withColumns(expressions)
        .select(*required_columns)
    )
    if categorical_columns := [
        name for name in CATEGORICAL_COLUMNS if name in required_columns
    ]:
        derived = ordinal_encode(derived, categorical_columns)
    return derived.filter("prob_mort IS NOT NULL").drop(
        *(required_columns.keys() - set(columns))
    )


def build_analysis(
    tables: TableMap, columns: Sequence[str] = tuple(ANALYSIS_COLUMNS)
) -> DataFrame:
    """Build the analysis table from the source tables, joining features to cohort stays only."""
    cohort = build_cohort_stays(tables)
    cohort = with_fio2(cohort, tables) if "fio2_mean_24h" in columns else cohort
    return prepare_analysis(with_clinical_features(cohort, tables), columns)


def build_analysis_stays(tables: TableMap) -> DataFrame:
    """Return the analysis stays with the baseline columns, which require no event tables."""
    return (
        build_cohort_stays(tables)
        .withColumns(_baseline_columns())
        .filter("prob_mort IS NOT NULL")
    )


def build_stays_with_admission(tables: TableMap) -> DataFrame:
    """Extend `build_analysis_stays` with the comorbidity index and mortality."""
    stays = with_admission(build_analysis_stays(tables), tables)
    return stays.withColumnRenamed("charlson_comorbidity_index", "charlson_cont")


def build_stays_with_treatments(tables: TableMap) -> DataFrame:
    """Extend `build_stays_with_admission` with treatment arms and free-day outcomes."""
    return with_treatments(build_stays_with_admission(tables), tables).withColumns(
        treatment_arm_columns() | free_day_outcome_columns()
    )


def build_stays_with_outcomes(tables: TableMap) -> DataFrame:
    """Extend `build_stays_with_treatments` with the remaining outcomes of the analysis table."""
    stays = with_infusions(
        with_discharge_details(build_stays_with_treatments(tables)), tables
    )
    return join_by_admission(
        stays, aggregate_admission_infections(tables["diagnoses_icd"]), tables
    ).withColumns(event_outcome_columns())


def check_numeric_columns(columns: Sequence[str]) -> None:
    if invalid_columns := [
        name for name in columns if ANALYSIS_COLUMNS.get(name) not in ("int", "double")
    ]:
        raise ValueError(
            f"not numeric columns of the analysis table: {', '.join(invalid_columns)}"
        )


def analysis_table(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Write the analysis table as CSV and return a DataFrame read back from the export."""
    destination = destination or scratch_folder(spark, "analysis")
    write_csv(build_analysis(Source(spark, source_dir)), destination)
    return read_csv(spark, destination, ANALYSIS_SCHEMA)


def cohort_category_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each cohort stay's insurance and admission period labels with the ordinal codes used by the models."""
    tables = Source(spark, source_dir)
    labels = _category_label_columns()
    stays = with_admission(build_cohort_stays(tables), tables).select(
        "stay_id",
        labels["insurance"].alias("insurance_label"),
        labels["anchor_year_group"].alias("year_group_label"),
        *alias_columns(labels),
    )
    encoded = ordinal_encode(materialize(stays), CATEGORICAL_COLUMNS)
    return encoded.select(
        "stay_id",
        "insurance_label",
        "insurance",
        "year_group_label",
        "anchor_year_group",
    )


def model_inputs(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the configured treatments and confounders as doubles, with nulls imputed by the column mean."""
    columns = config.treatments() + config.confounders()
    check_numeric_columns(columns)
    return fill_with_means(
        build_analysis(Source(spark, source_dir), ["stay_id", *columns]), columns
    )
