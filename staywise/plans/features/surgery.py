"""Surgery flags for ICU stays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.flags import flag_or_null
from staywise.plans.features.demographics import join_by_admission
from staywise.sources.tables import Source, TableMap

SURGERY_WINDOW_HOURS = 48


def get_first_surgical_transfers(tables: TableMap) -> DataFrame:
    """Return each admission's first surgical transfer, which suffices as the surgery window has no lower bound."""
    transfers = tables["service_transfers"].filter(
        "curr_service ILIKE '%surg%' OR curr_service = 'ORTHO'"
    )
    return transfers.groupBy("hadm_id").agg(
        F.min("transfertime").alias("first_surgical_transfer")
    )


def surgery_flag_columns() -> dict[str, Column]:
    return {
        "major_surgery": flag_or_null(
            f"first_surgical_transfer < icu_intime + INTERVAL {SURGERY_WINDOW_HOURS} HOURS"
        ),
        "surgical_icu": flag_or_null(
            "contains(first_careunit, 'SICU') AND NOT contains(first_careunit, 'MICU/SICU')"
        ),
    }


def surgery_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return stays transferred to a surgical service by their second day, or first admitted to a surgical ICU."""
    tables = Source(spark, source_dir)
    flags = surgery_flag_columns()
    stays = join_by_admission(
        tables["icustay_detail"], get_first_surgical_transfers(tables), tables
    )
    return stays.select("stay_id", *alias_columns(flags)).dropna(
        how="all", subset=list(flags)
    )
