"""Write web pages to WARC archives, deduplicating large payloads, and read archives as a DataFrame.

WARC is a sequential format, so work is parallelized by file. Tasks stream their files through Arrow filesystems
(local or mounted directories, HDFS, S3, Google Cloud Storage) and keep one batch in memory at a time.
"""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywise.llm.shared_files import resolve_filesystem
from staywise.llm.texts import iter_batch_slices, limit_arrow_batch_size
from staywise.llm.warc_records import (
    CorruptArchiveError,
    WarcRecord,
    compress_record,
    format_sha1_digest,
    read_records,
)
from staywise.operators.skew import lookup_join
from staywise.session import materialize
from staywise.sources import files

RECORD_SCHEMA = """file string, offset long, stored_bytes long, record_type string, record_id string, refers_to string,
    page_id long, url string, captured_at string, payload binary"""
# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BATCH_BYTES = 4 << 20
ROW_BYTES = 512
BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return `file` and `n_records` per file.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with an identical payload of at least
    `min_revisit_bytes`, the one with the largest `page_id` is written as a response record and the rest as revisit
    records that refer to it. Rows tied on that ID are all responses, and null IDs rank last. A null URL is stored
    as `about:blank`, and whitespace in URLs is percent-encoded. Other columns are ignored, and empty input produces
    an empty folder.

    Each task writes to a hidden temporary file and renames it on completion, so a retried task overwrites its own
    output and a failed task leaves no partial file visible to readers.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty; archives go into a new folder")
    files.make_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row_slice in iter_batch_slices(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        filesystem, path = resolve_filesystem(folder_uri)
        file_name = f"pages-{TaskContext.get().partitionId():05}.warc.gz"
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        n_records = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            for row in itertools.chain([first_row], rows):
                stream.write(_serialize_page_record(row, warc_date, compression_level))
                n_records += 1
        filesystem.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{unquote(folder_uri)}/{file_name}"], "n_records": [n_records]}
        )

    limit_arrow_batch_size(pages)
    return materialize(
        _plan_records(pages, min_revisit_bytes).mapInArrow(
            write_partition, "file string, n_records long"
        )
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `*.warc.gz` files at `path` into a DataFrame with one row per record, following `RECORD_SCHEMA`.

    `payload` is the message body for HTTP records (empty for revisits) and the entire block for other records.
    Missing headers are null. A corrupt record fails the job with an error that reports its file and offset.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            for row in _read_archive_rows(file):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + ROW_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Spark lists the files and assigns them to tasks by size. The content column is pruned, so it is never loaded.
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return listing.select(F.col("_metadata.file_path").alias("file")).mapInArrow(
        read_partition, schema
    )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID, so revisits can derive their response's ID and retried tasks write the same IDs."""
    md5_hex = F.md5(F.concat_ws(":", page_id, F.hex("digest")))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Mark pages as responses or revisits using only digests, then join back to payloads by page to avoid skew."""
    content = F.coalesce("html", F.lit("")).cast("binary")
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", content.alias("payload")
    ).withColumns(
        {"digest": F.unhex(F.sha1("payload")), "n_bytes": F.length("payload")}
    )
    dedup_keys = ["digest", "n_bytes"]
    page_key = F.struct("page_id", *dedup_keys).alias("page")
    large_pages = materialize(
        payloads.where(F.col("n_bytes") >= min_revisit_bytes).drop("payload")
    )
    originals = (
        large_pages.groupBy(*dedup_keys)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    original = F.col("original")
    revisits = (
        lookup_join(large_pages, originals, dedup_keys, spread=F.col("page_id"))
        .where(~F.col("page_id").eqNullSafe(original.page_id))
        .select(
            page_key,
            _record_id(original.page_id).alias("refers_to"),
            original.url.alias("first_url"),
        )
        .distinct()
    )
    records = (
        payloads.withColumn("page", page_key)
        .join(revisits, "page", "left")
        .drop("page")
    )
    return records.withColumn("record_id", _record_id(F.col("page_id")))


def _serialize_page_record(row: dict, warc_date: str, compression_level: int) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": format_sha1_digest(row["digest"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if row["refers_to"] is None:
        return compress_record(
            headers,
            HTTP_HEADER_TEMPLATE % row["n_bytes"] + row["payload"],
            compression_level,
        )
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": row["refers_to"],
        "WARC-Refers-To-Target-URI": _escape_header_uri(row["first_url"]),
        "WARC-Refers-To-Date": warc_date,
    }
    return compress_record(
        headers | revisit_headers,
        HTTP_HEADER_TEMPLATE % row["n_bytes"],
        compression_level,
    )


def _escape_header_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_archive_rows(uri: str) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(uri)
    file = unquote(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        try:
            yield from (_record_to_row(file, record) for record in read_records(stream))
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{file}: {error}") from error


def _record_to_row(file: str, record: WarcRecord) -> dict:
    get_header = record.headers.get
    page_id = get_header("warc-page-id", "")
    return {
        "file": file,
        "offset": record.offset,
        "stored_bytes": record.stored_bytes,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": get_header("warc-target-uri"),
        "captured_at": get_header("warc-date"),
        "payload": record.payload,
    }
