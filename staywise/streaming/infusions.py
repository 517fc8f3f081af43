"""Streaming jobs for infusion records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.functions.time import whole_days
from staywise.operators.skew import skew_join
from staywise.plans.features.infusions import (
    FLUID_ITEMS,
    INSULIN_ITEMS,
    MAX_FLUIDS_ML_PER_DAY,
    early_insulin_cutoff,
    is_administered,
)
from staywise.sources.tables import TableMap
from staywise.streaming.job import StreamJob
from staywise.streaming.sinks import create_change_writer

# Number of salt buckets per stay. The salt is part of the state key, so this cannot change for an existing checkpoint.
DOSE_SALT_BUCKETS = 8


class FluidAlerts(StreamJob):
    """Flag ICU days on which a stay's fluids exceed the study's cap. Totals only grow, so alerts are never retracted."""

    feeds = {"inputevents": lambda df: df.filter(is_administered(FLUID_ITEMS))}
    key = ["stay_id", "icu_day"]
    schema = "stay_id bigint, icu_day int, fluids_volume double, n_rows bigint"

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        stays_df = self.fixed["icustay_detail"].select("stay_id", "icu_intime")
        daily_totals_df = (
            skew_join(
                streams["inputevents"],
                stays_df,
                "stay_id",
                measure=self.delivered("inputevents"),
            )
            .filter("starttime >= icu_intime")
            .groupBy(
                "stay_id",
                (1 + whole_days("icu_intime", "starttime"))
                .cast("int")
                .alias("icu_day"),
            )
            .agg(
                F.round(F.sum("amount"), 3).alias("fluids_volume"),
                F.count("*").alias("n_rows"),
            )
        )
        return [
            create_change_writer(
                daily_totals_df.filter(F.col("fluids_volume") > MAX_FLUIDS_ML_PER_DAY),
                self.table,
            )
        ]


class FirstDayInsulin(StreamJob):
    """Match insulin doses to their stays with a salted stream-stream join, so either side can arrive first.

    Each joined row is emitted in exactly one micro-batch. Every micro-batch writes partial aggregates of its own
    rows, and `result` combines them.
    """

    feeds = {
        "icustay_detail": lambda df: df,
        "inputevents": lambda df: df.filter(is_administered(INSULIN_ITEMS)),
    }
    key = ["stay_id"]
    schema = (
        "stay_id bigint, n_doses bigint, first_dose timestamp_ntz, total_amount double"
    )

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        salts = F.explode(F.sequence(F.lit(0), F.lit(DOSE_SALT_BUCKETS - 1))).alias(
            "salt"
        )
        stays_df = streams["icustay_detail"].select(
            "stay_id", salts, early_insulin_cutoff().alias("deadline")
        )
        doses_df = streams["inputevents"].selectExpr(
            "stay_id",
            f"pmod(hash(starttime, storetime, amount), {DOSE_SALT_BUCKETS}) AS salt",
            "1L AS n_doses",
            "starttime AS first_dose",
            "amount AS total_amount",
        )
        matched_df = doses_df.join(stays_df, ["stay_id", "salt"]).filter(
            "first_dose < deadline"
        )
        return [
            create_change_writer(matched_df, self.table, self._totals, mode="append")
        ]

    def result(self) -> DataFrame:
        return self._totals(self.table.history())

    @staticmethod
    def _totals(doses_df: DataFrame) -> DataFrame:
        return doses_df.groupBy("stay_id").agg(
            F.sum("n_doses").alias("n_doses"),
            F.min("first_dose").alias("first_dose"),
            F.sum("total_amount").alias("total_amount"),
        )


def stream_fluid_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the infusion records through `FluidAlerts` and return the alerts."""
    return FluidAlerts.replay(spark, source_dir, output_dir)


def stream_first_day_insulin(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay stays and infusion records through `FirstDayInsulin` and return the dose totals for each stay."""
    return FirstDayInsulin.replay(spark, source_dir, output_dir)
