"""Store corpus stages as tables bucketed by `doc_id`, so that later stages avoid reshuffling the document text."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import DataFrame

from staywise.operators.skew import estimate_size_bytes
from staywise.session import get_shuffle_partitions
from staywise.sources import files

BUCKET_BYTES = 128 << 20


def bucket_count(docs: DataFrame) -> int:
    """Choose the number of buckets for `docs` from its estimated size, capped at Spark's maximum.

    Spark only avoids shuffling a table if it has at least as many buckets as there are shuffle partitions.
    """
    target_buckets = max(
        estimate_size_bytes(docs) // BUCKET_BYTES,
        get_shuffle_partitions(docs.sparkSession),
    )
    return min(
        target_buckets,
        int(docs.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


@contextlib.contextmanager
def bucketed(docs: DataFrame, folder: str, n_buckets: int) -> Iterator[DataFrame]:
    """Write `docs` to a new Parquet folder, bucketed by `doc_id`, and yield the bucketed table.

    Input that already has the same bucketing is not shuffled. Spark keeps bucketing metadata only in its catalog,
    so the folder is registered as an external table. On exit, the table is dropped and its files are retained.
    """
    spark = docs.sparkSession
    table_name = f"corpus_stage_{uuid.uuid4().hex}"
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; a stage goes into a new folder")
    writer = (
        docs.repartition(n_buckets, "doc_id")
        .write.format("parquet")
        .bucketBy(n_buckets, "doc_id")
    )
    writer.option("path", unquote(files.qualify_path(spark, folder))).saveAsTable(
        table_name
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
