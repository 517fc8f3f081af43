"""Minimum lab values per admission and mean FiO2 on the first day of admission."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.flags import is_in, present
from staywise.operators.skew import skew_join
from staywise.operators.timeline import sum_events_in_window
from staywise.plans.features.demographics import join_by_admission
from staywise.sources.tables import Source, TableMap

# Item IDs for analytes missing from the first-day summary tables.
ANALYTE_ITEMS = {"cortisol": [50909], "hemoglobin": [50811, 51222]}
LAB_ITEMS = [item for items in ANALYTE_ITEMS.values() for item in items]

# Exclusive bounds of the first day, which covers minutes 0 through 1440 after truncation to whole minutes.
FIRST_DAY_WINDOW = (timedelta(minutes=-1), timedelta(minutes=1441))


def filter_inpatient_labs(labevents: DataFrame) -> DataFrame:
    return labevents.filter(is_in("itemid", LAB_ITEMS)).filter("hadm_id IS NOT NULL")


def lab_minima(labevents: DataFrame) -> DataFrame:
    minima = {
        f"{analyte}_min": F.min(F.when(is_in("itemid", item_ids), F.col("valuenum")))
        for analyte, item_ids in ANALYTE_ITEMS.items()
    }
    return (
        filter_inpatient_labs(labevents).groupBy("hadm_id").agg(*alias_columns(minima))
    )


def with_lab_minima(stays: DataFrame, tables: TableMap) -> DataFrame:
    return join_by_admission(stays, lab_minima(tables["labevents"]), tables)


def build_stay_fio2(tables: TableMap) -> DataFrame:
    """Compute first-day mean FiO2 per stay.

    Blood gases are keyed only by patient, so they are matched to stays using a time window from hospital admission.
    """
    stays = tables["icustay_detail"]
    fio2 = F.coalesce("fio2", "fio2_chartevents")
    measures = {"n_samples": F.lit(1), "n_readings": present(fio2), "total": fio2}
    window_sums = sum_events_in_window(
        tables["blood_gas"],
        stays,
        "subject_id",
        "charttime",
        "admittime",
        FIRST_DAY_WINDOW,
        measures,
    )
    stays_with_samples = skew_join(
        stays, window_sums.filter("n_samples > 0"), ["subject_id", "admittime"]
    )
    return stays_with_samples.select(
        "stay_id",
        "n_readings",
        F.try_divide("total", "n_readings").alias("fio2_mean_24h"),
    )


def with_fio2(stays: DataFrame, tables: TableMap) -> DataFrame:
    return stays.join(build_stay_fio2(tables).drop("n_readings"), "stay_id", "left")


def admission_lab_minima(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the minimum cortisol and haemoglobin results for each admission."""
    return lab_minima(Source(spark, source_dir)["labevents"])


def first_day_fio2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean FiO2 over the first 24 hours of the admission, for stays with a blood gas in that window."""
    return build_stay_fio2(Source(spark, source_dir))
