"""File utilities for any Hadoop-compatible file system that Spark can write to."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the encoded URI, with scheme and authority, that Spark resolves `path` to."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _locate(spark, source)
    if not fs.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer for `path` that only replaces output previously written by this library.

    The first write creates a hidden marker file next to the output. A non-empty path without a marker raises
    `FileExistsError`, so a mistyped destination is never overwritten. Nothing is deleted: previous output is
    moved to the sibling directory `.<name>.earlier`, so a failed rerun loses no results.
    """
    spark = df.sparkSession
    parent, separator, name = path.rstrip("/").rpartition("/")
    marker_path = f"{parent}{separator}.{name}.staywise"
    if not list_names(spark, path):
        touch(spark, marker_path)
    elif exists(spark, marker_path):
        backup_dir = f"{parent}{separator}.{name}.earlier"
        make_folder(spark, backup_dir)
        move(spark, path, f"{backup_dir}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}")
    else:
        raise FileExistsError(
            f"{path} holds data that staywise did not write; choose another destination"
        )
    # The path is now missing or empty, and only append mode handles both without deleting anything.
    return df.write.mode("append")
