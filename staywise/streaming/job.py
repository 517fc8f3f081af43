"""Base class for streaming jobs: file sources, the output table, checkpoint recovery and historical replay."""

from __future__ import annotations

from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from staywise.session import run_concurrently, scratch_folder
from staywise.sources import files
from staywise.sources.batches import BatchTable
from staywise.sources.schemas import SOURCE_SCHEMAS
from staywise.sources.tables import Source, TableMap

FILES_PER_BATCH = 1_000
# IDs of the input batches that are moved into the inbox before each run of a replayed job.
REPLAY_BATCH_GROUPS = ((0, 1), (2,))


class StreamJob:
    """Stream Parquet files recursively from `inbox/<table>` and write the output under `folder`.

    `source_dir` holds the static lookup tables. Subclasses define `feeds` (a row filter for each streamed table),
    the `key` and `schema` of the output table, and `writers`.
    """

    feeds: ClassVar[dict[str, Callable[[DataFrame], DataFrame]]]
    key: ClassVar[list[str]]
    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, source_dir: str, inbox: str, folder: str):
        self.spark = spark
        self.fixed = Source(spark, source_dir)
        self.inbox = inbox
        self.folder = folder
        self.table = BatchTable(spark, f"{folder}/table", self.key, self.schema)

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        """Build the stream writers for the filtered input streams, without starting them."""
        raise NotImplementedError

    def result(self) -> DataFrame:
        return self.table.read()

    def delivered(self, name: str) -> DataFrame:
        """Return the filtered rows received so far for table `name`, as a batch DataFrame."""
        reader = self.spark.read.schema(SOURCE_SCHEMAS[name]).option(
            "recursiveFileLookup", True
        )
        return self.feeds[name](reader.parquet(f"{self.inbox}/{name}"))

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Resume from the checkpoint, process all available files, and stop."""
        streams = {name: self._open_feed(name, files_per_batch) for name in self.feeds}
        queries = []
        try:
            for writer in self.writers(streams):
                queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _open_feed(self, name: str, files_per_batch: int) -> DataFrame:
        input_dir = f"{self.inbox}/{name}"
        files.make_folder(self.spark, input_dir)
        # Raise maxFileAge because, by default, Spark skips files more than a week older than the newest one.
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }
        return self.feeds[name](
            self.spark.readStream.schema(SOURCE_SCHEMAS[name])
            .options(**options)
            .parquet(input_dir)
        )

    @classmethod
    def replay(
        cls, spark: SparkSession, source_dir: str, output_dir: str | None = None
    ) -> DataFrame:
        """Replay unmodified historical data through the job, for example to validate it before deployment.

        Rows are hashed by date into input batches to simulate late and out-of-order data. The job stops after
        the first group of batches, and a new instance resumes from its checkpoint. `output_dir` must be new or
        empty, since a job that had already processed the data would double-count it.
        """
        if output_dir and files.list_names(spark, output_dir):
            raise FileExistsError(
                f"{output_dir} is not empty; a replay needs a new folder"
            )
        work_dir = scratch_folder(spark, "replay")
        source = Source(spark, source_dir)
        n_batches = sum(map(len, REPLAY_BATCH_GROUPS))

        def stage_table(name: str) -> int:
            df = cls.feeds[name](source[name])
            staging_dir = f"{work_dir}/staged/{name}"
            batched_df = df.withColumn(
                "delivery", F.pmod(F.xxhash64(_record_date(df)), F.lit(n_batches))
            )
            batched_df.write.partitionBy("delivery").parquet(staging_dir)
            files.make_folder(spark, f"{work_dir}/inbox/{name}")
            return max(
                len(files.list_names(spark, f"{staging_dir}/delivery={batch_id}"))
                for batch_id in range(n_batches)
            )

        files_per_batch = max(*run_concurrently(spark, stage_table, cls.feeds), 1)
        for batch_ids in REPLAY_BATCH_GROUPS:
            for name in cls.feeds:
                for batch_id in batch_ids:
                    if files.exists(
                        spark,
                        batch_dir := f"{work_dir}/staged/{name}/delivery={batch_id}",
                    ):
                        files.move(
                            spark,
                            batch_dir,
                            f"{work_dir}/inbox/{name}/delivery-{batch_id}",
                        )
            job = cls(
                spark,
                source_dir,
                f"{work_dir}/inbox",
                output_dir or f"{work_dir}/output",
            )
            job.catch_up(files_per_batch)
        return job.result()


def _record_date(df: DataFrame) -> Column:
    """Return the ingestion date (`storetime`), falling back to the event date for tables without that column."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return F.col(
        "storetime" if "storetime" in timestamp_columns else timestamp_columns[0]
    ).cast("date")
