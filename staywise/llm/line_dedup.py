"""Deduplicate lines across documents, using a pair of Bloom filters to reduce the shuffle.

The first scan adds each line to a seen-once filter, and to a seen-twice filter if it was already present. The
second scan shuffles only the lines that match the seen-twice filter. Their SHA-256 digests are counted exactly,
so a false positive costs an extra shuffled row but never changes the result.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.columns import join_findings, document_key, drop_lines, text_or_empty
from staywise.llm.line_filter import build_seen_twice_filter
from staywise.llm.texts import iter_batch_slices, limit_arrow_batch_size
from staywise.operators.skew import lookup_join
from staywise.session import materialize


def deduplicate_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    shard_lines: int = 1 << 20,
) -> DataFrame:
    """Remove duplicate lines from `text`, and add `n_lines` (the original line count) and `n_dropped`.

    Lines are compared by key: the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key has at
    least `min_length` code points and appears in at least `min_documents` distinct `doc_id`s, it is kept only in
    the newest of them, the one with the largest `doc_id`. All its occurrences in that document are kept.

    A null or empty text counts as one empty line and is returned unchanged. Duplicate rows count as one document.
    A row with a null `doc_id` is never counted or chosen as the newest, but still has its duplicate lines removed.
    The filters scale with the corpus and are merged in shards of about `shard_lines` lines, which does not affect
    the result.
    """
    candidates = materialize(
        find_candidate_duplicate_lines(docs, min_length, shard_lines)
    )
    doc_id = F.col("document.doc_id")
    duplicate_digests = (
        candidates.groupBy("digest")
        .agg(
            F.count_distinct(doc_id).alias("n_documents"), F.max(doc_id).alias("keeper")
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    lines_to_drop = (
        lookup_join(candidates, duplicate_digests, ["digest"], spread=F.col("document"))
        .filter(~doc_id.eqNullSafe(F.col("keeper")))
        .groupBy("document")
        .agg(F.flatten(F.collect_set("line_numbers")).alias("line_numbers"))
    )
    return join_findings(
        docs, lines_to_drop, lambda finding: _line_removal_columns(finding.line_numbers)
    )


def _line_removal_columns(line_numbers: Column) -> dict[str, Column]:
    n_dropped = F.coalesce(F.array_size(line_numbers), F.lit(0)).cast("long")
    return {
        "text": drop_lines(line_numbers),
        "n_lines": _line_count(),
        "n_dropped": n_dropped,
    }


def _line_count() -> Column:
    return (
        F.octet_length(text_or_empty())
        - F.octet_length(F.replace(text_or_empty(), F.lit("\n")))
        + 1
    ).cast("long")


def _index_lines_by_key(
    texts: pa.Array, min_length: int
) -> dict[tuple[int, bytes], list[int]]:
    """Map each (row index, key) pair to its line numbers, skipping keys shorter than `min_length` code points."""
    line_index = defaultdict(list)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        for line_number, key in enumerate(map(bytes.strip, text.lower().split(b"\n"))):
            # A UTF-8 code point is at most four bytes, so most keys pass the length check without decoding.
            if (
                len(key) >= 4 * min_length
                or len(key.decode(errors="replace")) >= min_length
            ):
                line_index[row, key].append(line_number)
    return line_index


def find_candidate_duplicate_lines(
    docs: DataFrame, min_length: int, shard_lines: int
) -> DataFrame:
    """Return `document`, `digest` and `line_numbers` for every key found in multiple rows, plus false positives."""

    def extract_keys(batch: pa.RecordBatch) -> Iterator[bytes]:
        return (
            key
            for batch_slice in iter_batch_slices(batch["text"])
            for _, key in _index_lines_by_key(batch["text"][batch_slice], min_length)
        )

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_filter = seen_twice.excerpt(TaskContext.get().partitionId())
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                line_index = _index_lines_by_key(batch["text"][batch_slice], min_length)
                candidates = list(
                    itertools.compress(
                        line_index,
                        partition_filter.suspects([key for _, key in line_index]),
                    )
                )
                yield pa.record_batch(
                    {
                        "document": batch["document"][batch_slice].take(
                            pa.array([row for row, _ in candidates], pa.int64())
                        ),
                        "digest": pa.array(
                            [hashlib.sha256(key).digest() for _, key in candidates],
                            pa.binary(),
                        ),
                        "line_numbers": pa.array(
                            [line_index[candidate] for candidate in candidates],
                            pa.list_(pa.int32()),
                        ),
                    }
                )

    limit_arrow_batch_size(docs)
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    seen_twice = build_seen_twice_filter(
        texts,
        extract_keys,
        texts.agg(F.sum(_line_count())).first()[0] or 0,
        shard_lines,
    )
    return texts.mapInArrow(
        probe_filter,
        f"document {dict(texts.dtypes)['document']}, digest binary, line_numbers array<int>",
    )
