"""An append-only Parquet dataset with one partition per batch, for jobs that upsert a few keys at a time.

Spark writes `_SUCCESS` to a partition once all of its tasks have committed. A partition without that marker comes from
an interrupted job and is never read. Nothing is rewritten or deleted. Only one job may write to a dataset at a time.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.session import literal_table
from staywise.sources import files
from staywise.sources.schemas import parse_schema_fields

LABEL = r"[A-Za-z0-9_-]+"


class BatchTable:
    """A table of `batch=<number>-<label>` partitions under `path`. Each batch supersedes earlier rows for its keys."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: str):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self._numbering = threading.Lock()

    def append(self, df: DataFrame, label: str) -> bool:
        """Write `df` as the latest batch unless `label` is already committed, which makes redelivery idempotent."""
        if not re.fullmatch(LABEL, label):
            raise ValueError(
                f"{label!r} cannot label a batch; use letters, digits, '_' and '-'"
            )
        if schema_diff := set(df.dtypes) ^ parse_schema_fields(self.schema).items():
            raise ValueError(
                f"the rows and the table's schema differ in {sorted(schema_diff)}"
            )
        if self.has(label):
            return False
        with self._numbering:
            batch_number = 1 + max(
                (int(match[1]) for match in self._attempts(LABEL)), default=0
            )
            files.make_folder(
                self.spark,
                partition_dir := f"{self.path}/batch={batch_number:08d}-{label}",
            )
        df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).mode(
            "append"
        ).parquet(partition_dir)
        return True

    def has(self, label: str) -> bool:
        return bool(self._finished(re.escape(label)))

    def history(self) -> DataFrame:
        """Return the rows of all committed batches, with a `batch` column that sorts in write order."""
        schema = f"{self.schema}, batch string"
        if not (partition_dirs := self._finished(LABEL)):
            return literal_table(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_dirs)
        )

    def read(self) -> DataFrame:
        """Return each key's rows from the latest batch containing it. Spark applies the rank limit map-side first."""
        batch_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return (
            self.history()
            .withColumn("batch", batch_rank)
            .filter("batch = 1")
            .drop("batch")
        )

    def _attempts(self, label_pattern: str) -> list[re.Match]:
        names = files.list_names(self.spark, self.path)
        return [
            match
            for name in names
            if (match := re.fullmatch(rf"batch=(\d+)-{label_pattern}", name))
        ]

    def _finished(self, label_pattern: str) -> list[str]:
        partition_dirs = (
            f"{self.path}/{match[0]}" for match in self._attempts(label_pattern)
        )
        return [
            partition_dir
            for partition_dir in partition_dirs
            if files.exists(self.spark, f"{partition_dir}/_SUCCESS")
        ]
