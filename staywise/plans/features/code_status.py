"""Code status features: whether a patient is to be fully resuscitated or has limits on care."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staywise.functions.flags import flag
from staywise.operators.timeline import build_validity_periods
from staywise.session import observe_row_count, scratch_folder
from staywise.sources.tables import Source, TableMap, replace_table

CODE_STATUS_ITEM = 223758
FULL_CODE = "Full code"


def status_entries(chartevents: DataFrame) -> DataFrame:
    return chartevents.filter(F.col("itemid") == CODE_STATUS_ITEM)


def get_first_and_last_status(chartevents: DataFrame) -> DataFrame:
    """Return each stay's first and last code status, ordered by time and then value, including nulls.

    Accepts a streaming DataFrame. Uses min/max because, unlike `row_number`, they allow map-side partial aggregation.
    """
    entry = F.struct("charttime", "value")
    first = F.min(entry)
    last = F.max(entry)
    return (
        status_entries(chartevents)
        .groupBy("stay_id")
        .agg(
            first["value"].alias("first_code"),
            first["charttime"].alias("first_time"),
            last["value"].alias("last_code"),
            last["charttime"].alias("last_time"),
            F.count("*").alias("n_rows"),
        )
    )


def with_code_status(stays: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the first and last code status and their full-code flags. A missing status is treated as full code."""
    flag_to_status_col = {
        "is_full_code_admission": "first_code",
        "is_full_code_discharge": "last_code",
    }
    return stays.join(
        statuses.select("stay_id", *flag_to_status_col.values()), "stay_id", "left"
    ).withColumns(
        {
            name: flag(F.coalesce(status_col, F.lit(FULL_CODE)) == FULL_CODE)
            for name, status_col in flag_to_status_col.items()
        }
    )


def build_stay_code_status(tables: TableMap) -> DataFrame:
    stays = with_code_status(
        tables["icustay_detail"], get_first_and_last_status(tables["chartevents"])
    )
    return stays.select("stay_id", "first_code", "last_code")


def write_code_status(
    tables: TableMap, destination: str, observation: Observation | None = None
) -> DataFrame:
    return replace_table(
        observe_row_count(build_stay_code_status(tables), observation), destination
    )


def code_status_table(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Rebuild the persisted table of each stay's first and last charted code status."""
    return write_code_status(
        Source(spark, source_dir), destination or scratch_folder(spark, "code_status")
    )


def code_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each stay's code status history as consecutive validity periods."""
    entries = status_entries(
        Source(spark, source_dir)["chartevents"]
    ).withColumnRenamed("value", "code_status")
    return build_validity_periods(entries, "stay_id", "charttime", "code_status")
