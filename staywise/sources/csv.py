"""CSV exports that round-trip losslessly, except that empty strings are read back as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from staywise.operators.ordered import SkewAwareWindow
from staywise.sources.files import create_overwrite_writer

# Use RFC 4180 quoting, keep whitespace, and pin the line separator so line breaks inside values are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Multiline CSV files are not splittable and each is read by a single task, so cap their size.
ROWS_PER_FILE = 500_000


def write_csv(frame: DataFrame, path: str) -> None:
    """Write a directory of CSV files with headers, replacing any previous export."""
    create_overwrite_writer(frame, path).options(
        **CSV_OPTIONS,
        timestampNTZFormat=TIME_FORMAT,
        timestampFormat=f"{TIME_FORMAT}XXX",
        maxRecordsPerFile=ROWS_PER_FILE,
        # Without quotes, a null in a single-column row would be written as a blank line, which readers skip.
        quoteAll=len(frame.columns) == 1,
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: str | StructType
) -> DataFrame:
    """Read a CSV export. Headers or values that do not match `schema` raise an error rather than producing nulls."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path)


def replace_csv(frame: DataFrame, path: str) -> DataFrame:
    """Export `frame` as CSV and read it back with its original column types."""
    write_csv(frame, path)
    return read_csv(frame.sparkSession, path, frame.schema.toNullable())


def with_row_numbers(csv_df: DataFrame) -> DataFrame:
    """Prepend a zero-based `row_no` column to a `read_csv` result, ordered by file and position within the file."""
    file_indices = (
        F.regexp_extract("_metadata.file_name", r"part-(\d+)-.*c(\d+)\.csv", group)
        for group in (1, 2)
    )
    sort_key = F.array(
        *(index.cast("long") for index in file_indices), F.monotonically_increasing_id()
    )
    window = SkewAwareWindow.sliced(
        csv_df.withColumn("_place", sort_key), [], ["_place"]
    ).sum_before(row_no=F.lit(1))
    return window.result().select("row_no", *csv_df.columns)


def write_report(
    frame: DataFrame, path: str, order_by: list[str], hidden: tuple[str, ...] = ()
) -> None:
    """Write a summary as a single CSV file sorted by `order_by`, dropping the `hidden` columns.

    Intended for summaries whose size is bounded by the config.
    """
    write_csv(frame.repartition(1).sortWithinPartitions(*order_by).drop(*hidden), path)
