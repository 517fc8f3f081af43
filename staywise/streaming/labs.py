"""Streaming job for laboratory results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.functions.flags import first_match, is_in
from staywise.plans.features.labs import ANALYTE_ITEMS, filter_inpatient_labs
from staywise.sources.tables import TableMap
from staywise.streaming.job import StreamJob
from staywise.streaming.sinks import create_change_writer


class LabMinima(StreamJob):
    """Track the minimum cortisol and haemoglobin of each admission, deduplicating results by `labevent_id`."""

    feeds = {
        "labevents": lambda df: filter_inpatient_labs(df).filter("valuenum IS NOT NULL")
    }
    key = ["hadm_id", "analyte"]
    schema = "hadm_id bigint, analyte string, n_results bigint, value_min double, min_charttime timestamp_ntz"

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        analyte = first_match(
            (is_in("itemid", item_ids), name)
            for name, item_ids in ANALYTE_ITEMS.items()
        )
        labs_df = streams["labevents"].select(
            "labevent_id", "hadm_id", analyte.alias("analyte"), "valuenum", "charttime"
        )
        min_result = F.expr(
            "min(struct(valuenum AS value_min, charttime AS min_charttime)) AS lowest"
        )
        minima_df = (
            labs_df.dropDuplicates(["labevent_id"])
            .groupBy(*self.key)
            .agg(F.count("*").alias("n_results"), min_result)
        )
        return [
            create_change_writer(
                minima_df.select(*self.key, "n_results", "lowest.*"), self.table
            )
        ]


def stream_lab_minima(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the laboratory results through `LabMinima` and return the output table."""
    return LabMinima.replay(spark, source_dir, output_dir)
