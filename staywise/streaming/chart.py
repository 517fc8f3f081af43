"""Streaming jobs for bedside chart events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.functions.time import add_hours
from staywise.plans.features.code_status import (
    get_first_and_last_status,
    status_entries,
)
from staywise.plans.features.vitals import READING_COLUMNS, vital_entries
from staywise.session import materialize
from staywise.sources.tables import TableMap
from staywise.streaming.job import StreamJob
from staywise.streaming.sinks import create_change_writer

LATE_THRESHOLD_HOURS = 24


class CodeStatus(StreamJob):
    """Track the first and latest code status of each stay. The state store holds one row per stay."""

    feeds = {"chartevents": status_entries}
    key = ["stay_id"]
    schema = """
        stay_id bigint, first_code string, first_time timestamp_ntz,
        last_code string, last_time timestamp_ntz, n_rows bigint"""

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        return [
            create_change_writer(
                get_first_and_last_status(streams["chartevents"]), self.table
            )
        ]


class DailyVitals(StreamJob):
    """Aggregate vital signs by day. Records stored over a day late are routed to `late_rows` for review instead.

    Deduplicating resent records requires all earlier readings, which is too much data for a state store. Readings
    are appended to a Parquet log instead, partitioned by chart month. Each micro-batch recomputes the days that it
    affects, reading only their month partitions and skipping files that contain none of those dates.
    """

    feeds = {"chartevents": vital_entries}
    key = ["stay_id", "itemid", "chart_date"]
    schema = """
        stay_id bigint, itemid int, chart_date date, n_readings bigint,
        value_min double, value_mean double, value_max double"""

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        vitals_df = streams["chartevents"]
        is_late = F.col("storetime") > add_hours("charttime", LATE_THRESHOLD_HOURS)
        on_time_df = vitals_df.filter(F.col("storetime").isNull() | ~is_late).select(
            *READING_COLUMNS
        )
        late_writer = vitals_df.filter(is_late).writeStream.options(
            path=f"{self.folder}/late_rows",
            checkpointLocation=f"{self.folder}/late_rows_checkpoint",
        )
        return [
            create_change_writer(on_time_df, self.table, self._summarise),
            late_writer.format("parquet"),
        ]

    def log(self, new_df: DataFrame) -> DataFrame:
        """Append new readings to the log and return all logged readings for the affected dates."""
        log_dir = f"{self.folder}/readings"
        with_month_df = new_df.withColumn(
            "month", F.date_format("chart_date", "yyyy-MM")
        )
        days = (
            with_month_df.select("month", F.col("chart_date").cast("string"))
            .distinct()
            .collect()
        )
        if not days:
            return new_df
        # Range partitioning by time keeps the file count per month low, yet spreads a large month over many tasks.
        sorted_df = with_month_df.repartitionByRange(
            "charttime", *READING_COLUMNS
        ).sortWithinPartitions("month", "charttime")
        sorted_df.write.mode("append").partitionBy("month").parquet(log_dir)
        partition_paths = {f"{log_dir}/month={day.month}" for day in days}
        date_literals = ", ".join(f"DATE '{day.chart_date}'" for day in days)
        return (
            self.spark.read.schema(new_df.schema)
            .parquet(*partition_paths)
            .filter(f"chart_date IN ({date_literals})")
        )

    def _summarise(self, batch_df: DataFrame) -> DataFrame:
        """Recompute the daily aggregates. A retried batch is logged twice, but readings are deduplicated on read."""
        new_df = materialize(
            batch_df.distinct().withColumn(
                "chart_date", F.col("charttime").cast("date")
            )
        )
        readings_df = (
            self.log(new_df)
            .join(new_df.select(*self.key).distinct(), self.key, "left_semi")
            .distinct()
        )
        return readings_df.groupBy(*self.key).agg(
            F.count("*").alias("n_readings"),
            F.min("valuenum").alias("value_min"),
            F.avg("valuenum").alias("value_mean"),
            F.max("valuenum").alias("value_max"),
        )


def stream_code_status(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the chart events through `CodeStatus` and return the output table."""
    return CodeStatus.replay(spark, source_dir, output_dir)


def stream_daily_vitals(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the chart events through `DailyVitals` and return the output table."""
    return DailyVitals.replay(spark, source_dir, output_dir)
