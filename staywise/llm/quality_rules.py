"""Rule-based quality filtering using per-document statistics and per-host boilerplate detection."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    distinct_counts,
    group_sums,
    hash_sequences,
    hash_windows,
    mix_hash,
    group_indices,
    concat_ranges,
    find_runs,
    to_list_array,
    to_struct_array,
)
from staywise.llm.columns import join_findings, document_key, drop_lines
from staywise.llm.texts import (
    Spans,
    TextBlock,
    make_batched_udf,
    limit_arrow_batch_size,
)
from staywise.operators.skew import lookup_join
from staywise.session import materialize

SYMBOLS = b"#*$%&|<>"
IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
REPEAT_WINDOW = 8
# Lowercase and map every digit to 0, so that lines differing only in dates or counters compare equal.
NORMALISATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits).encode(),
    (string.ascii_lowercase + "0" * 10).encode(),
)
STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
PROFILE_SCHEMA = f"{' long, '.join(STATISTIC_COLUMNS)} long, lines array<struct<line: long, number: int, line_words: int>>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for `apply_quality_rules`.

    A document fails the base checks if it has fewer than `min_words` words, or if more than `max_repeat_percent`
    of them are in repeated n-grams. A line is boilerplate for a host if it appears in more than
    `max_line_documents` of that host's documents, regardless of host size. A document is also rejected if
    boilerplate accounts for more than `max_removed_percent` of its words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_line_documents: int = 4
    max_removed_percent: int = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from `text`, and add text statistics and a `kept` flag.

    Statistics are computed on the original text: `n_words`, `word_chars`, `n_symbols` (characters in `SYMBOLS`),
    `n_dup_lines` (lines that contain a word and duplicate an earlier line) and `n_repeat_words` (words in n-grams of
    length `REPEAT_WINDOW` that occur at least twice). `base_failed` depends only on these statistics.
    `n_removed_lines` and `n_removed_words` measure the removed boilerplate. `kept` is false if the document fails
    the base checks or contains too much boilerplate.

    Lines are compared by their words after applying `NORMALISATION_TABLE`, and lines without words are never
    removed. Null or empty text has all counts set to 0 and fails. Null is treated as a regular host value, and
    duplicate rows count as one document.
    """
    limit_arrow_batch_size(docs)
    profile = make_batched_udf(_profile_texts, PROFILE_SCHEMA)("text").alias("profile")
    profiles = materialize(
        docs.select(document_key(host).alias("document"), profile).select(
            "document", "profile.*"
        )
    )
    removed_lines = (
        _find_boilerplate_lines(profiles, limits)
        .groupBy("document")
        .agg(F.collect_set(F.struct("number", "line_words")).alias("removed"))
    )
    findings = (
        profiles.select("document", *STATISTIC_COLUMNS)
        .dropDuplicates(["document"])
        .join(removed_lines, "document", "left")
    )

    def build_output_columns(finding: Column) -> dict[str, Column]:
        lines = F.coalesce(finding.removed, F.array())
        n_removed_words = F.aggregate(
            lines, F.lit(0).cast("long"), lambda acc, line: acc + line.line_words
        )
        too_repetitive = (
            100 * finding.n_repeat_words > limits.max_repeat_percent * finding.n_words
        )
        base_failed = (finding.n_words < limits.min_words) | too_repetitive
        too_much_boilerplate = (
            100 * n_removed_words > limits.max_removed_percent * finding.n_words
        )
        result_columns = {
            "base_failed": base_failed,
            "kept": ~base_failed & ~too_much_boilerplate,
            "n_removed_lines": F.size(lines).cast("long"),
            "n_removed_words": n_removed_words,
            "text": drop_lines(lines.number),
        }
        return {name: finding[name] for name in STATISTIC_COLUMNS} | result_columns

    return join_findings(docs, findings, build_output_columns, key=document_key(host))


def _find_boilerplate_lines(
    profiles: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the lines to remove. Counts are partially aggregated before each shuffle, and both joins are salted."""
    host = F.col("document.scope").alias("host")
    lines = profiles.select("document", host, F.inline("lines"))
    frequent_lines = materialize(
        lines.groupBy("host", "line")
        .agg(F.count_distinct(F.xxhash64("document")).alias("line_documents"))
        .filter(F.col("line_documents") > limits.max_line_documents)
    )
    return lookup_join(
        lines,
        frequent_lines.select("host", "line"),
        ["host", "line"],
        spread=F.col("document"),
    )


def _profile_texts(texts: pa.Array) -> pa.StructArray:
    block = TextBlock(texts)
    words, lines = block.words(), block.lines()
    line_words = np.diff(np.searchsorted(words.starts, lines.ends), prepend=0)
    has_words = line_words > 0
    n_lines = group_sums(has_words, lines.counts)
    continuation_bytes = block.per_text(np.flatnonzero(block.data & 0xC0 == 0x80))
    normalised_line_hashes = hash_sequences(
        TextBlock(texts, NORMALISATION_TABLE).hashes(words), line_words
    )
    line_records = to_struct_array(
        line=normalised_line_hashes[has_words].view(np.int64),
        number=concat_ranges(0, lines.counts)[has_words].astype(np.int32),
        line_words=line_words[has_words].astype(np.int32),
    )
    return to_struct_array(
        n_words=words.counts,
        word_chars=group_sums(words.ends - words.starts, words.counts)
        - continuation_bytes,
        n_symbols=block.per_text(np.flatnonzero(IS_SYMBOL[block.data])),
        n_dup_lines=n_lines - distinct_counts(block.hashes(lines)[has_words], n_lines),
        n_repeat_words=_count_repeated_words(block.hashes(words), words),
        lines=to_list_array(line_records, n_lines),
    )


def _count_repeated_words(hashes: np.ndarray, words: Spans) -> np.ndarray:
    ngram_hashes, starts = hash_windows(hashes, words.counts, REPEAT_WINDOW)
    ngram_hashes ^= mix_hash(group_indices(words.counts)[starts])
    sorted_hashes = np.sort(ngram_hashes)
    run_starts, n_occurrences = find_runs(sorted_hashes)
    repeated_hashes = sorted_hashes[run_starts[n_occurrences > 1]]
    is_repeat = np.searchsorted(
        repeated_hashes, ngram_hashes, side="right"
    ) > np.searchsorted(repeated_hashes, ngram_hashes)
    is_covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts[is_repeat] + offset] = True
    return group_sums(is_covered, words.counts)
