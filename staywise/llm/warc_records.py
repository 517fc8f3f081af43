"""Serialize and parse WARC 1.1 records, with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = zlib.MAX_WBITS | 16
READ_CHUNK_BYTES = 1 << 14


class CorruptArchiveError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


@dataclass(frozen=True)
class WarcRecord:
    """A verified record: the offset and size of its gzip member, its headers (lowercase keys) and its payload."""

    offset: int
    stored_bytes: int
    headers: dict[str, str]
    payload: bytes


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def compress_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    block_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"\r\n{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    return zlib.compress(
        BLANK_LINE.join([f"WARC/1.1{header_lines}".encode(), block, b""]),
        compression_level,
        GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream an archive's records in order, one at a time. Raises `CorruptArchiveError` at the first corrupt record."""
    offset, pending = 0, b""
    while pending := pending or stream.read(READ_CHUNK_BYTES):
        try:
            content, stored_bytes, pending = _inflate_member(stream, pending)
            yield WarcRecord(offset, stored_bytes, *_parse_record(content))
        except (zlib.error, CorruptArchiveError) as error:
            raise CorruptArchiveError(f"record at byte {offset}: {error}") from error
        offset += stored_bytes


def _inflate_member(stream: BinaryIO, first_chunk: bytes) -> tuple[bytes, int, bytes]:
    """Decompress one gzip member and return its content, its compressed size and any bytes read past its end."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    parts = [decompressor.decompress(first_chunk)]
    bytes_read = len(first_chunk)
    while not decompressor.eof:
        if not (chunk := stream.read(READ_CHUNK_BYTES)):
            raise CorruptArchiveError("the file ends inside a gzip member")
        parts.append(decompressor.decompress(chunk))
        bytes_read += len(chunk)
    return (
        b"".join(parts),
        bytes_read - len(decompressor.unused_data),
        decompressor.unused_data,
    )


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = content.partition(BLANK_LINE)
    version, *header_lines = re.sub(
        "\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if not version.startswith("WARC/"):
        raise CorruptArchiveError("the member is no WARC record")
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or body[int(content_length) :] != BLANK_LINE:
        raise CorruptArchiveError(
            "Content-Length does not frame the member's one record"
        )
    block = body[: int(content_length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    _verify_digest(block, headers.get("warc-block-digest"))
    # A revisit's payload digest refers to a payload stored in another record, so it cannot be verified here.
    if headers.get("warc-type") != "revisit":
        _verify_digest(payload, headers.get("warc-payload-digest"))
    return headers, payload


def _verify_digest(content: bytes, labelled_digest: str | None) -> None:
    if labelled_digest is None:
        return
    label, _, expected = labelled_digest.upper().partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in hashlib.algorithms_guaranteed:
        raise CorruptArchiveError(f"unknown digest algorithm in {labelled_digest}")
    digest = hashlib.new(algorithm, content).digest()
    if expected.rstrip("=") not in (
        digest.hex().upper(),
        base64.b32encode(digest).decode().rstrip("="),
    ):
        raise CorruptArchiveError(f"the content does not match {labelled_digest}")
