"""Incremental refresh of the stored feature table from batches of chart, infusion and laboratory events."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.time import timestamp_ntz_literal
from staywise.operators.reshape import union_all
from staywise.operators.skew import is_broadcastable, skew_join
from staywise.plans.features.code_status import (
    get_first_and_last_status,
    status_entries,
    with_code_status,
)
from staywise.plans.features.infusions import (
    INFUSION_ITEMS,
    is_administered,
    with_infusions,
)
from staywise.plans.features.labs import filter_inpatient_labs, with_lab_minima
from staywise.plans.features.table import FEATURE_SCHEMA, build_features
from staywise.session import materialize, scratch_folder, materialize_as_parquet
from staywise.sources.batches import BatchTable
from staywise.sources.tables import Source, TableMap

INCREMENTAL_TABLES = ("chartevents", "inputevents", "labevents")
EVENT_FEATURE_COLUMNS = [
    "first_code",
    "last_code",
    "is_full_code_admission",
    "is_full_code_discharge",
    "fluids_volume",
    "fluids_volume_norm_by_los_icu",
    "transfusion_yes",
    "insulin_yes",
    "cortisol_min",
    "hemoglobin_min",
]


def feature_store(spark: SparkSession, path: str) -> BatchTable:
    """Return the stored feature table; `refreshed` marks stays recomputed since the initial load."""
    return BatchTable(spark, path, ["stay_id"], f"{FEATURE_SCHEMA}, refreshed boolean")


def run_initial_load(store: BatchTable, tables: TableMap) -> None:
    store.append(
        build_features(tables).withColumn("refreshed", F.lit(False)), "first-load"
    )


def apply_incremental_batch(
    store: BatchTable, tables: TableMap, batch: TableMap, batch_id: str
) -> bool:
    """Recompute and upsert the stays affected by `batch`; return False if `batch_id` was already applied.

    `tables` holds the full history, including the batch. Recomputing from it instead of incrementing stored
    totals keeps the update idempotent even if the same rows are redelivered under another batch ID.
    """
    if store.has(batch_id):
        return False
    current = store.read()
    stays = materialize(
        _find_affected_stays(current, batch).drop(*EVENT_FEATURE_COLUMNS)
    )
    # Write to Parquet because Spark has size statistics for a stored table, but not for a checkpoint.
    affected_ids = materialize_as_parquet(
        stays.select("stay_id", "hadm_id"), "touched_stays"
    )

    def prefilter_events(events: DataFrame, key: str) -> DataFrame:
        """Filter events to the affected keys during the scan, if the keys can be broadcast. Otherwise the semi join
        would need per-key counts and a full shuffle, so events are only joined after aggregation, which avoids skew.
        """
        affected_keys = affected_ids.select(key).distinct()
        return (
            skew_join(events, affected_keys, key, "left_semi")
            if is_broadcastable(affected_keys)
            else events
        )

    events = {
        "inputevents": prefilter_events(
            tables["inputevents"].filter(is_administered(INFUSION_ITEMS)), "stay_id"
        ),
        "labevents": prefilter_events(
            filter_inpatient_labs(tables["labevents"]), "hadm_id"
        ),
        "icustay_detail": affected_ids,
    }
    statuses = get_first_and_last_status(
        prefilter_events(status_entries(tables["chartevents"]), "stay_id")
    )
    updates = with_lab_minima(
        with_infusions(with_code_status(stays, statuses), events), events
    )
    return store.append(
        updates.withColumn("refreshed", F.lit(True)).select(*current.columns), batch_id
    )


def _find_affected_stays(stays: DataFrame, batch: TableMap) -> DataFrame:
    """Return the stays that match an event in the batch by stay ID or, for labs, by admission ID."""
    admissions = batch["labevents"].select("hadm_id").distinct()
    stays_with_labs = skew_join(
        stays.select("stay_id", "hadm_id"), admissions, "hadm_id", "left_semi"
    )
    sources = [batch["chartevents"], batch["inputevents"], stays_with_labs]
    return stays.join(
        union_all(df.select("stay_id") for df in sources).distinct(),
        "stay_id",
        "left_semi",
    )


def feature_table_refresh(
    spark: SparkSession,
    source_dir: str,
    destination: str | None = None,
    delivered_from: str = "2022-01-01",
) -> DataFrame:
    """Load features from the events stored before the date `delivered_from`, then apply the rest as one batch.

    The batch is applied twice to simulate at-least-once delivery; the second attempt is a no-op.
    """
    tables = Source(spark, source_dir)
    store = feature_store(spark, destination or scratch_folder(spark, "feature_store"))
    is_new = F.col("storetime") >= timestamp_ntz_literal(delivered_from)
    initial_events = {
        name: tables[name].filter(F.col("storetime").isNull() | ~is_new)
        for name in INCREMENTAL_TABLES
    }
    batch = {name: tables[name].filter(is_new) for name in INCREMENTAL_TABLES}
    run_initial_load(store, ChainMap(initial_events, tables))
    for _ in range(2):
        apply_incremental_batch(store, tables, batch, f"delivery-{delivered_from}")
    return store.read().select("stay_id", *EVENT_FEATURE_COLUMNS, "refreshed")
