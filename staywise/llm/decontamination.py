"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of word shingles. A document that contains the window contains all of its
shingles, so with shingles ordered by corpus frequency, the prefix filter only needs to join on the rarest one. A
match on that shingle determines the window's start position. Candidates are pruned by length and position filters,
and the rest are verified word by word.

The corpus tokens are never shuffled. They are scanned twice against a broadcast index, once to count shingles and
once to match them. A benchmark too large for one broadcast is split into blocks that are joined sequentially.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.columns import join_findings, document_key, lower_ascii, text_or_empty
from staywise.operators.reshape import union_all
from staywise.session import materialize

# All non-alphanumeric ASCII. Java regexes use a lookup table for listed characters, but test ranges one by one.
SEPARATORS = "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
PIECE_WORDS = 1_024
SHINGLE_WORDS = 3
# Overhead per word or item ID in a broadcast row, excluding its characters.
ENTRY_BYTES = 24


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    max_broadcast_bytes: int = 256 << 20,
) -> DataFrame:
    """Add `n_words`, `hit_words` (0-based positions), `n_hit`, `item_ids` (sorted) and `contaminated` to `docs`.

    `benchmark` has the columns `item_id` and `text`. Texts are tokenized on `SEPARATORS`, with ASCII letters
    lowercased. A window is `window_words` consecutive words of an item, or the whole item if it is shorter. A
    document word is a hit if it falls within any occurrence of a window. A document is contaminated if it has at
    least one hit and hits make up at least `min_hit_percent` of its words.

    Null and empty texts in either table have no words. Rows with the same `item_id` are treated as one item. An
    item with a null ID still produces hits, but is not listed in `item_ids`.
    """
    windows = materialize(build_benchmark_windows(benchmark, window_words))
    n_entries = F.size("window") + F.size("item_ids")
    row_bytes = (
        F.octet_length(F.concat_ws("", "window", F.col("item_ids").cast("string")))
        + ENTRY_BYTES * n_entries
    )
    index_bytes, widths = windows.agg(F.sum(row_bytes), F.collect_set("width")).first()
    n_blocks = math.ceil((index_bytes or 1) / max_broadcast_bytes)

    shingles = build_corpus_shingles(
        docs, sorted(widths) or [SHINGLE_WORDS], window_words
    )
    block_id = F.pmod(F.xxhash64("window"), F.lit(n_blocks))
    block_hits = [
        materialize(
            _aggregate_hits(
                find_window_matches(shingles, windows.filter(block_id == i))
            )
        )
        for i in range(n_blocks)
    ]

    def build_output_columns(hits: Column) -> dict[str, Column]:
        n_hit = F.size(hits.hit_words).cast("long")
        return {
            "n_words": hits.n_words,
            "hit_words": hits.hit_words,
            "n_hit": n_hit,
            "item_ids": hits.item_ids,
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= min_hit_percent * hits.n_words),
        }

    return join_findings(
        docs, _aggregate_hits(union_all(block_hits)), build_output_columns
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        lower_ascii(text_or_empty()), F.lit(f"[^{SEPARATORS}]+"), 0
    )


def _shingle_hash(words: Column, start: Column, width: Column) -> Column:
    """Hash `width` words beginning at `start`. Unused positions are null, which `xxhash64` skips."""
    return F.xxhash64(
        width,
        *(
            F.when(width > offset, F.get(words, start + offset))
            for offset in range(SHINGLE_WORDS)
        ),
    )


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct window with its shingle width and the IDs of the items that contain it."""
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return (
        items.select("item_id", F.explode(windows).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.least(F.size("window"), F.lit(SHINGLE_WORDS)))
    )


def build_corpus_shingles(
    docs: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Split texts into chunks and return one row per chunk, shingle width and `position`, with the chunk's `words`.

    Positions include a sentinel one past the end of the chunk. Chunking keeps rows small for long texts, and chunks
    overlap so that every window fits entirely within one.
    """
    return (
        docs.select(document_key().alias("document"), _tokenize().alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.size("words"), F.lit(PIECE_WORDS))),
        )
        .withColumn(
            "words",
            F.slice("words", F.col("first") + 1, PIECE_WORDS + window_words - 1),
        )
        .withColumn("shingle_width", F.explode(F.lit(widths)))
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.size("words"))))
        .withColumn(
            "shingle",
            _shingle_hash(F.col("words"), F.col("position"), F.col("shingle_width")),
        )
    )


def _build_prefix_index(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Index each window by its rarest shingle, dropping windows with a shingle that is absent from the corpus."""
    window_shingles = windows.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.size("window") - F.col("width")))
    )
    window_shingles = window_shingles.withColumn(
        "shingle", _shingle_hash(F.col("window"), F.col("offset"), F.col("width"))
    )
    distinct_shingles = F.broadcast(window_shingles.select("shingle").distinct())
    frequencies = materialize(
        shingles.join(distinct_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(F.zeroifnull("count").alias("frequency"), "shingle", "offset")
    return (
        window_shingles.join(F.broadcast(frequencies), "shingle", "left")
        .groupBy("window", "item_ids")
        .agg(F.min(sort_key).alias("rarest"))
        .filter("rarest.frequency > 0")
        .select("window", "item_ids", "rarest.shingle", "rarest.offset")
    )


def find_window_matches(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per window occurrence, plus each chunk's sentinel, which has no hits and carries `n_words`."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    within_bounds = (length <= F.size("words")) & start.between(
        0, F.size("words") - length
    )
    is_match = F.when(
        within_bounds, F.slice("words", start + 1, length) == F.col("window")
    )
    is_sentinel = F.col("position") == F.size("words")
    hit_words = F.when(
        ~is_sentinel,
        F.sequence(F.col("first") + start, F.col("first") + start + length - 1),
    )
    return (
        shingles.join(
            F.broadcast(materialize(_build_prefix_index(shingles, windows))),
            "shingle",
            "left",
        )
        .filter(is_sentinel | is_match)
        .withColumns(
            {
                "hit_words": hit_words,
                "item_ids": F.when(~is_sentinel, F.col("item_ids")),
            }
        )
        .select("document", "n_words", "hit_words", "item_ids")
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Aggregate matches into one row per document, with a size bounded by the document and the benchmark."""

    def merge_arrays(col_name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(col_name)))).alias(
            col_name
        )

    return matches.groupBy("document").agg(
        F.max("n_words").alias("n_words"),
        merge_arrays("hit_words"),
        merge_arrays("item_ids"),
    )
