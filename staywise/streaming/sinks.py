"""An exactly-once sink that makes writes idempotent by keying each micro-batch on its batch ID."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from staywise.sources.batches import BatchTable


def create_change_writer(
    changes_df: DataFrame,
    table: BatchTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    mode: str = "update",
) -> DataStreamWriter:
    """Return a writer that applies `transform` to each micro-batch and appends it without reading existing rows.

    The checkpoint is stored in the table's directory, since batch IDs are only meaningful for that checkpoint.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"micro-batch-{batch_id}"
        if table.has(label):
            # A retried batch must still be executed, or the state store would be missing this version.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(transform(batch_df), label)

    writer = changes_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    return writer.foreachBatch(write_batch)
