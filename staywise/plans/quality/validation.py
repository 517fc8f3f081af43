"""Source data validation before the study runs. Sources are not modified; invalid rows are copied to quarantine."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.operators.reshape import explode_variants
from staywise.operators.skew import count_duplicates_and_join, skew_join
from staywise.session import run_concurrently, literal_table, scratch_folder
from staywise.sources.tables import Source, TableMap, replace_table

DUPLICATE_ROW_RULE = "repeated_row"


class TableChecks(NamedTuple):
    """Data quality checks to run on a table.

    `repeats` enables the duplicate check, `owner` is a foreign key that must exist in the parent table, `time` is
    a timestamp column that must fall within the stay, and `interval` names start and end columns that must be in order.
    """

    repeats: bool = True
    owner: str | None = None
    time: str | None = None
    interval: tuple[str, str] | None = None


TABLE_CHECKS = {
    "icustay_detail": TableChecks(
        repeats=False, owner="hadm_id", interval=("icu_intime", "icu_outtime")
    ),
    "stay_first_day": TableChecks(repeats=False, owner="stay_id"),
    "chartevents": TableChecks(owner="stay_id", time="charttime"),
    "inputevents": TableChecks(owner="stay_id", time="starttime"),
    "labevents": TableChecks(owner="hadm_id"),
    "blood_gas": TableChecks(),
    "therapy_intervals": TableChecks(
        owner="stay_id", time="starttime", interval=("starttime", "endtime")
    ),
    "rrt_events": TableChecks(owner="stay_id", time="charttime"),
    "service_transfers": TableChecks(owner="hadm_id"),
    "diagnoses_icd": TableChecks(owner="hadm_id"),
    "icd_crosswalk": TableChecks(),
}


def _get_parent_rows(tables: TableMap, key: str) -> DataFrame:
    if key == "hadm_id":
        return tables["admissions"].selectExpr(key, "true AS known")
    return tables["icustay_detail"].selectExpr(
        key, "true AS known", "icu_intime AS entered", "icu_outtime AS exited"
    )


def _build_row_rules(checks: TableChecks) -> dict[str, Column]:
    """Return each row-level rule's violation condition, evaluated on rows joined to `_get_parent_rows`."""
    rules = {}
    if checks.owner:
        rule_name = {"stay_id": "unknown_stay", "hadm_id": "unknown_admission"}[
            checks.owner
        ]
        rules[rule_name] = F.isnotnull(checks.owner) & F.isnull("known")
    if checks.time:
        rules["outside_stay"] = (F.col(checks.time) < F.col("entered")) | (
            F.col(checks.time) > F.col("exited")
        )
    if checks.interval:
        start, end = map(F.col, checks.interval)
        rules["bad_interval"] = end.isNull() | (end < start)
    return rules


def _load_with_duplicate_counts(tables: TableMap, table_name: str) -> DataFrame:
    """Load a table with its parent's columns, if any, and a `copies` count (1 if duplicates are not checked)."""
    df = tables[table_name]
    checks = TABLE_CHECKS[table_name]
    if not checks.owner:
        return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    parent_df = _get_parent_rows(tables, checks.owner)
    if checks.repeats:
        return count_duplicates_and_join(df, parent_df, checks.owner)
    return skew_join(df, parent_df, checks.owner, "left").withColumn("copies", F.lit(1))


def find_invalid_rows(tables: TableMap, name: str) -> DataFrame:
    """Return each distinct invalid row once per violated `rule`, with the number of violations in `n_bad`."""
    copies = F.col("copies")
    counts = {
        rule: F.when(is_violated, copies)
        for rule, is_violated in _build_row_rules(TABLE_CHECKS[name]).items()
    }
    counts[DUPLICATE_ROW_RULE] = copies - 1
    violations = explode_variants(
        {"rule": rule, "n_bad": count.cast("bigint")} for rule, count in counts.items()
    )
    invalid_df = _load_with_duplicate_counts(tables, name).filter(
        F.greatest(F.lit(0), *counts.values()) > 0
    )
    return invalid_df.select(*tables[name].columns, violations).filter("n_bad > 0")


def source_validation(
    spark: SparkSession, source_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Validate schemas, copy invalid rows to a quarantine table per source, and count violations per table and rule."""
    tables = Source(spark, source_dir)
    base_dir = quarantine_dir or scratch_folder(spark, "quarantine")
    tables.check_schemas()

    def validate_table(name: str) -> list[tuple]:
        quarantined_df = replace_table(
            find_invalid_rows(tables, name), f"{base_dir}/{name}"
        )
        violation_counts = dict(quarantined_df.groupBy("rule").sum("n_bad").collect())
        n_rows = tables[name].count()
        rules = list(_build_row_rules(TABLE_CHECKS[name])) + (
            [DUPLICATE_ROW_RULE] if TABLE_CHECKS[name].repeats else []
        )
        return [(name, rule, n_rows, violation_counts.get(rule, 0)) for rule in rules]

    summary_rows = [
        row
        for rows in run_concurrently(spark, validate_table, TABLE_CHECKS)
        for row in rows
    ]
    return literal_table(
        spark,
        summary_rows,
        "source_table string, rule string, n_rows bigint, n_bad bigint",
    )
