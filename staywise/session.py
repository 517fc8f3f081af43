"""Spark session setup, shared scratch storage and job execution helpers."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only if the cluster has not already set them. They do not affect results.
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen for the widest projections would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The streaming queries never drop late rows, so keep their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session tuned for the library. If `master` is omitted, spark-submit determines the cluster."""
    builder = SparkSession.builder.appName("staywise").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_conf_defaults(spark, SQL_DEFAULTS)
    return spark


def set_conf_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="staywise-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return _get_local_scratch_dir().name


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Compute `frame` once into a reliable checkpoint, which survives executor loss."""
    sc = frame.sparkSession.sparkContext
    scratch_root = get_scratch_root(frame.sparkSession)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlsplit(scratch_root).path not in checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return frame.checkpoint()


def materialize_as_parquet(
    frame: DataFrame,
    purpose: str,
    *partition_by: str,
    options: dict[str, object] | None = None,
) -> DataFrame:
    """Write `frame` to a new scratch Parquet table and read it back. Unlike a checkpoint, this supports column
    pruning and predicate pushdown, and gives Spark size statistics."""
    path = scratch_folder(frame.sparkSession, purpose)
    frame.write.options(**(options or {})).partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def observe_row_count(frame: DataFrame, observation: Observation | None) -> DataFrame:
    """Attach `observation`, if given, to record the row count as the `rows` metric when `frame` is written.

    Do not sort downstream: Spark samples the input of a sort, so rows would be counted twice.
    """
    return (
        frame
        if observation is None
        else frame.observe(observation, F.count("*").alias("rows"))
    )


@contextlib.contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block. Partitions on a lost executor are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame embedded in the query plan, for data bounded by the config, such as a list of strata."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int | None = None,
) -> list[Result]:
    """Run independent Spark jobs concurrently so the cluster does not sit idle between stages.

    Jobs start in the given order, with at most `at_once` running. A failure cancels those that have not started.
    """
    with ThreadPoolExecutor(
        min(at_once or MAX_CONCURRENT_JOBS, MAX_CONCURRENT_JOBS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
        return [future.result() for future in futures]
