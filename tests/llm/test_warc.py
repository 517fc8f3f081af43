"""All pages are synthetic, and some archives are deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from staywise.llm.queries import archived_pages
from staywise.llm.warc import read_archives, write_archives
from staywise.llm.warc_records import CorruptArchiveError, compress_record, read_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_records(pages: list[tuple]) -> list[tuple]:
    results = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            {other_id for other_id, _, other_html in pages if other_html == html}
            - {None},
            default=None,
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        results.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return sort_rows(results)


def test_query_round_trips_every_page(spark, small, tmp_path):
    large_html = "é" * 500
    htmls = [
        *[large_html] * 30,
        *["x" * 999] * 2,
        *EDGE_CASE_TEXTS * 2,
        generate_text(0, 200_000),
    ]
    pages = read_parquet_rows(small, "pages", "page_id", "url", "html")
    pages += [(1000 + i, f"http://site.test/{i}", html) for i, html in enumerate(htmls)]
    pages += [
        (None, None, large_html),
        (1029, None, large_html),
        (1000, None, large_html),
    ]
    pages += [(1000, None, "other"), (None, "", "y" * 2000)]
    create_df(spark, pages, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS page"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = archived_pages(spark, str(tmp_path))
    assert result_df.columns == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert collect_sorted_rows(result_df, *result_df.columns) == expected_records(pages)


def test_empty_input_produces_no_records(spark, tmp_path):
    create_df(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_every_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    archive_dir = tmp_path / "odd name 100%é"
    warc_like_html = "a\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    pages = [
        (1, "http://site.test/a b\r\nX: é", warc_like_html),
        (2, None, "two"),
        (-3, "http://site.test/", None),
    ]
    assert collect_sorted_rows(
        write_archives(
            create_df(spark, pages, PAGE_SCHEMA).coalesce(1), str(archive_dir)
        ),
        "n_records",
    ) == [(3,)]
    records_df = read_archives(spark, str(archive_dir))
    assert collect_sorted_rows(records_df, "page_id", "url", "payload") == [
        (-3, "http://site.test/", b""),
        (1, "http://site.test/a%20b%0D%0AX:%20é", warc_like_html.encode()),
        (2, "about:blank", b"two"),
    ]
    for record in records_df.collect():
        content = (archive_dir / Path(record.file).name).read_bytes()
        member = gzip.decompress(
            content[record.offset : record.offset + record.stored_bytes]
        )
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            record.payload + b"\r\n\r\n"
        )
    with pytest.raises(FileExistsError):
        write_archives(create_df(spark, pages, PAGE_SCHEMA), str(archive_dir))


def test_reads_gzip_members_across_chunk_boundaries():
    payloads = [
        random.Random(size).randbytes(size)
        for size in (0, 1, 16_200, 16_384, 100_000, 5)
    ]
    archive = b"".join(
        compress_record({"WARC-Type": "resource"}, payload, 1) for payload in payloads
    )
    assert [record.payload for record in read_records(io.BytesIO(archive))] == payloads


def test_parses_headers_and_digests_from_other_writers():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\nwarc-type: a\r\n\tb\r\nWARC-Block-Digest: sha256:{digest}\r\nCONTENT-LENGTH:2"
    record = f"{header}\r\n\r\nhi\r\n\r\n"
    [parsed] = read_records(io.BytesIO(gzip.compress(record.encode())))
    assert (parsed.headers["warc-type"], parsed.payload) == ("a b", b"hi")


VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"hello", 1)


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (VALID_RECORD[:-5], "ends inside"),
        (VALID_RECORD[:-8] + bytes(8), "incorrect data check"),
        (
            gzip.compress(gzip.decompress(VALID_RECORD).replace(b"hello", b"jello")),
            "does not match sha1",
        ),
        (
            gzip.compress(
                gzip.decompress(VALID_RECORD).replace(b"Length: 5", b"Length: 4")
            ),
            "Content-Length",
        ),
        (gzip.compress(gzip.decompress(VALID_RECORD) * 2), "Content-Length"),
        (
            compress_record({"WARC-Payload-Digest": "sha1:00"}, b"hello", 1),
            "does not match sha1:00",
        ),
        (gzip.compress(b"plain text"), "no WARC record"),
    ],
    ids=["cut", "checksum", "block", "length", "two records", "payload", "no record"],
)
def test_corruption_is_reported_with_byte_offset(damaged, message):
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(VALID_RECORD)}: .*{message}"
    ):
        list(read_records(io.BytesIO(VALID_RECORD + damaged)))
