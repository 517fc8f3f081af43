"""Incrementally merge a new data release into a stored cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.time import timestamp_ntz_literal
from staywise.plans.cohort.selection import select_cohort
from staywise.plans.features.table import icu_stays
from staywise.session import scratch_folder
from staywise.sources.batches import BatchTable
from staywise.sources.tables import Source, replace_table

CHANGE_SCHEMA = (
    "subject_id bigint, old_stay_id bigint, new_stay_id bigint, change_type string"
)


def open_cohort_store(spark: SparkSession, path: str) -> BatchTable:
    """Open the table of past and current cohort members and their index stays. A null `stay_id` is a tombstone."""
    return BatchTable(spark, path, ["subject_id"], "subject_id bigint, stay_id bigint")


def get_current_members(store: BatchTable) -> DataFrame:
    """Return the `subject_id` and `stay_id` of the patients currently in the stored cohort."""
    return store.read().filter("stay_id IS NOT NULL")


def merge_release(
    store: BatchTable, stays: DataFrame, release_id: str, report_dir: str
) -> DataFrame:
    """Sync the store with the cohort selected from `stays`, and return the release's change report.

    Only inserted, deleted and updated patients are written. The merge is idempotent: replaying a release
    returns its existing report unchanged.
    """
    report_path = f"{report_dir}/{release_id}"
    if not store.has(release_id):
        changes = replace_table(
            _diff_cohorts(get_current_members(store), select_cohort(stays)), report_path
        )
        changed_rows = changes.filter("change_type != 'unchanged'")
        store.append(
            changed_rows.selectExpr("subject_id", "new_stay_id AS stay_id"), release_id
        )
    return store.spark.read.schema(CHANGE_SCHEMA).parquet(report_path)


def _diff_cohorts(before: DataFrame, after: DataFrame) -> DataFrame:
    old = F.col("old_stay_id")
    new = F.col("new_stay_id")
    change_type = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("unchanged")
    )
    return (
        before.selectExpr("subject_id", "stay_id AS old_stay_id")
        .join(
            after.selectExpr("subject_id", "stay_id AS new_stay_id"),
            "subject_id",
            "full",
        )
        .withColumn("change_type", change_type)
    )


def cohort_release_merge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    released_from: str = "2021-01-01",
) -> DataFrame:
    """Load the cohort of stays that started before the date `released_from`, then merge in the later stays.

    Returns each patient's change type: insert, delete, update or unchanged. The release is merged twice to
    simulate at-least-once delivery; the second merge is a no-op.
    """
    base_dir = output_dir or scratch_folder(spark, "cohort_register")
    stays = icu_stays(Source(spark, source_dir))
    store = open_cohort_store(spark, f"{base_dir}/cohort")
    initial_stays = stays.filter(
        F.col("icu_intime") < timestamp_ntz_literal(released_from)
    )
    store.append(
        select_cohort(initial_stays).select("subject_id", "stay_id"), "first-load"
    )
    merge_release(store, stays, f"release-{released_from}", f"{base_dir}/changes")
    return merge_release(
        store, stays, f"release-{released_from}", f"{base_dir}/changes"
    )
