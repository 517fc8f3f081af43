"""Chronic conditions and infections per admission, derived from diagnosis codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staywise.operators.codes import CodeRule, condition_grades, matches_code_prefilter
from staywise.operators.skew import skew_join
from staywise.session import observe_row_count, scratch_folder
from staywise.sources.tables import Source, TableMap, replace_table

# The study's ICD-10 code lists: chronic conditions, infections present on admission, hospital-acquired infections.
CHRONIC_CONDITIONS = {
    "hypertension_present": [CodeRule("I10 I11 I12 I13 I14 I15 I16 I70")],
    "heart_failure_present": [CodeRule("I50 I110 I27 I42 I43 I517")],
    "copd_present": [CodeRule("J41 J42 J43 J44 J45 J46 J47")],
    "asthma_present": [CodeRule("J841")],
    "cad_present": [CodeRule("I20 I21 I22 I23 I24 I25")],
    "ckd_stages": [
        CodeRule("N181", 1),
        CodeRule("N182", 2),
        CodeRule("N183", 3),
        CodeRule("N184", 4),
        CodeRule("N185 N186", 5),
    ],
    "diabetes_types": [
        CodeRule("E08 E09 E10", 1),
        CodeRule("E11", 2),
        CodeRule("E13", 1),
    ],
    "connective_disease": [
        CodeRule(
            "L943 M05 M06 M08 M30 M310 M311 M312 M313 M32 M33 M34 M35 M45 M461 M468 M469",
            ends_with="L940 L941 M120 M123",
        )
    ],
}
ADMISSION_INFECTIONS = {
    "pneumonia": [CodeRule("J09 J1 J85 J86")],
    "uti": [CodeRule("N300 N390")],
    "biliary": [CodeRule("K81 K830 K851")],
    "skin": [CodeRule("L0")],
}
HOSPITAL_INFECTIONS = {
    "clabsi": [CodeRule("T80211")],
    "cauti": [CodeRule("T83511")],
    "ssi": [CodeRule("T814")],
    "vap": [CodeRule("J95851")],
}

# An infection counts as a reason for admission only if its diagnosis rank (`seq_num`) is at most this value.
N_LEADING_DIAGNOSES = 3


def get_crosswalk_pairs(tables: TableMap) -> DataFrame:
    return tables["icd_crosswalk"].filter("icd10_code IS NOT NULL").distinct()


def build_icd10_codes(tables: TableMap) -> DataFrame:
    """Map diagnoses to ICD-10 without deduplicating, returning `hadm_id`, `icd_codes` and `translated`."""
    is_icd9 = F.col("icd_version") == 9
    diagnoses = tables["diagnoses_icd"].filter(F.col("icd_version").isin(9, 10))
    keyed = diagnoses.withColumn("icd9_code", F.when(is_icd9, F.col("icd_code")))
    joined = skew_join(keyed, get_crosswalk_pairs(tables), "icd9_code", "left")
    icd10_code = F.when(is_icd9, F.col("icd10_code")).otherwise(F.col("icd_code"))
    return joined.select(
        "hadm_id", icd10_code.alias("icd_codes"), is_icd9.alias("translated")
    ).filter("icd_codes IS NOT NULL")


def aggregate_admission_conditions(codes: DataFrame) -> DataFrame:
    return codes.groupBy("hadm_id").agg(
        *condition_grades("icd_codes", CHRONIC_CONDITIONS)
    )


def aggregate_admission_infections(
    diagnoses: DataFrame, infected_on_admission_only: bool = True
) -> DataFrame:
    """Derive infection flags from the untranslated diagnosis codes, for admissions with at least one infection.

    The study only counts hospital-acquired infections for admissions that also had an infection on admission.
    """
    infections = ADMISSION_INFECTIONS | HOSPITAL_INFECTIONS
    flag_columns = condition_grades(
        "leading_code", ADMISSION_INFECTIONS
    ) + condition_grades("icd_code", HOSPITAL_INFECTIONS)
    return (
        diagnoses.filter(matches_code_prefilter("icd_code", infections))
        .withColumn(
            "leading_code",
            F.when(F.col("seq_num") <= N_LEADING_DIAGNOSES, F.col("icd_code")),
        )
        .groupBy("hadm_id")
        .agg(*flag_columns)
        .dropna(
            how="all",
            subset=list(
                ADMISSION_INFECTIONS if infected_on_admission_only else infections
            ),
        )
    )


def build_comorbidities(tables: TableMap, codes: DataFrame | None = None) -> DataFrame:
    """Build infections and chronic conditions per ICU admission, reusing precomputed ICD-10 `codes` if given."""
    codes = build_icd10_codes(tables) if codes is None else codes
    return (
        tables["icustay_detail"]
        .select("hadm_id")
        .distinct()
        .join(
            aggregate_admission_infections(tables["diagnoses_icd"]), "hadm_id", "left"
        )
        .join(
            aggregate_admission_conditions(
                codes.filter(matches_code_prefilter("icd_codes", CHRONIC_CONDITIONS))
            ),
            "hadm_id",
            "left",
        )
    )


def build_distinct_icd10_codes(tables: TableMap) -> DataFrame:
    return (
        build_icd10_codes(tables)
        .groupBy("hadm_id", "icd_codes")
        .agg(F.bool_and("translated").alias("translated"))
    )


def write_icd10_codes(
    tables: TableMap, destination: str, observation: Observation | None = None
) -> DataFrame:
    return replace_table(
        observe_row_count(build_distinct_icd10_codes(tables), observation), destination
    )


def icd10_code_table(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the persisted table of each admission's distinct ICD-10 codes, including those mapped from ICD-9."""
    return write_icd10_codes(
        Source(spark, source_dir), destination or scratch_folder(spark, "icd10_codes")
    )


def comorbidity_table(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ICD-10 code table, then use it to rebuild the conditions and infections table for ICU admissions."""
    tables = Source(spark, source_dir)
    output_root = output_dir or scratch_folder(spark, "comorbidities")
    codes = write_icd10_codes(tables, f"{output_root}/icd10_codes")
    return replace_table(
        build_comorbidities(tables, codes), f"{output_root}/comorbidities"
    )


def chronic_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return six chronic condition flags, CKD stage and diabetes type for each admission with diagnosis codes."""
    return aggregate_admission_conditions(build_icd10_codes(Source(spark, source_dir)))


def infection_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return infection source and hospital-acquired infection flags for admissions with an infection on admission."""
    return aggregate_admission_infections(Source(spark, source_dir)["diagnoses_icd"])


def admission_code_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each admission's distinct ICD-10 codes as a sorted, comma-separated list.

    The list length is bounded by the size of the code system, regardless of the input row count.
    """
    codes = F.sort_array(F.collect_set("icd_codes"))
    return (
        build_icd10_codes(Source(spark, source_dir))
        .groupBy("hadm_id")
        .agg(
            F.array_join(codes, ",").alias("code_list"),
            F.size(codes).cast("bigint").alias("n_codes"),
        )
    )
