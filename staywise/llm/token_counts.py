"""Count tokens per document and attribute them to fields or sections by character offset.

Tokenizing each section separately gives wrong counts, because tokens merge across section boundaries. Instead, each
document is tokenized once, as it would be for training, and the token spans are joined to the section spans, one
block of documents at a time.
"""

from __future__ import annotations

import base64
import itertools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.functions import struct_of
from staywise.llm.arrays import (
    group_offsets,
    group_sums,
    group_indices,
    concat_ranges,
    find_runs,
    to_list_array,
    to_struct_array,
)
from staywise.llm.columns import text_or_empty, expand_struct
from staywise.llm.texts import make_batched_udf, limit_arrow_batch_size

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that the public byte-level BPE vocabularies use to split text before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PLAIN_SECTIONS = ("title", "lead", "body")
TITLE_PATTERN = r"\A[^\n]*+\n?"
SENTENCE_PATTERN = r"(?s:.*?)(?:[.!?]\s|\n|\z)"
ATTRIBUTION_RULES = ("largest_overlap", "first", "last")

SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
TOKEN_COUNTS_SCHEMA = """n_tokens long, n_crossing long, n_unattributed long,
    sections array<struct<name: string, start: long, end: long, n_tokens: long>>"""


def load_encoding(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a byte-level BPE rank file. Defaults to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass a vocabulary file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_VOCABULARY}"
        )
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        file.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def plain_text_sections() -> Column:
    """Return the section spans of plain text: `title` (first line), `lead` (next sentence) and `body` (the rest).

    The title and lead each include their terminating whitespace character.
    """
    ends = [
        F.length(F.regexp_extract(text_or_empty(), pattern, 0))
        for pattern in (TITLE_PATTERN, TITLE_PATTERN + SENTENCE_PATTERN)
    ]
    spans = itertools.pairwise([0, *ends, F.length(text_or_empty())])
    named_spans = zip(PLAIN_SECTIONS, spans)
    return F.array(
        *(
            struct_of({"name": name, "start": start, "end": end})
            for name, (start, end) in named_spans
        )
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: str | None = None,
    pattern: str = SPLIT_PATTERN,
    rule: str = "largest_overlap",
) -> DataFrame:
    """Add `n_tokens`, `n_crossing`, `n_unattributed` and a `sections` array with per-section `n_tokens`.

    `sections` is an array of (name, start, end) structs, with zero-based, end-exclusive offsets in code points.
    Each token is attributed to at most one section. Among the sections it overlaps, `rule` selects the one with
    the `largest_overlap` (ties go to the first listed), the `first` or the `last`. `n_crossing` counts tokens that
    overlap multiple sections and `n_unattributed` counts those that overlap none, so `n_unattributed` and the
    section counts sum to `n_tokens`. A token containing only part of a multi-byte character spans that character.

    Null or empty texts have no tokens, and special-token strings are encoded as ordinary text. Null sections and
    sections with a null or reversed range get no tokens. Rows are processed independently, so IDs are not used.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    encoding = load_encoding(vocabulary, pattern)
    token_byte_lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        token_byte_lengths[encoding.encode_single_token(token)] = len(token)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        (encoding, token_byte_lengths)
    )
    fallback_bc = docs.sparkSession.sparkContext.broadcast(
        load_encoding(vocabulary, "(?s).+")
    )

    def encode(text: str) -> np.ndarray:
        try:
            return tokenizer_bc.value[0].encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # The tokenizer's regex engine overflows its stack on a million consecutive whitespace characters.
            return np.concatenate(
                [
                    fallback_bc.value.encode_to_numpy(piece)
                    for piece in regex.findall(pattern, text)
                ]
            )

    def count_block_tokens(texts: pa.Array, section_lists: pa.Array) -> pa.StructArray:
        strings = texts.to_pylist()
        token_ids = list(map(encode, strings))
        text_lengths, n_tokens = (
            np.fromiter(map(len, items), np.int64, len(items))
            for items in (strings, token_ids)
        )
        n_sections = section_lists.value_lengths().fill_null(0).to_numpy()
        name, start, end = section_lists.flatten().flatten()
        token_spans = _token_spans(
            "".join(strings), tokenizer_bc.value[1][np.concatenate(token_ids)]
        )
        tokens_per_section, n_overlaps = _assign_tokens_to_sections(
            *token_spans, *_section_spans(start, end, n_sections, text_lengths), rule
        )
        return to_struct_array(
            n_tokens=n_tokens,
            n_crossing=group_sums(n_overlaps > 1, n_tokens),
            n_unattributed=group_sums(n_overlaps == 0, n_tokens),
            sections=to_list_array(
                to_struct_array(
                    name=name, start=start, end=end, n_tokens=tokens_per_section
                ),
                n_sections,
            ),
        )

    limit_arrow_batch_size(docs)
    return expand_struct(
        docs,
        make_batched_udf(count_block_tokens, TOKEN_COUNTS_SCHEMA)(
            text_or_empty(), F.array_compact(sections.cast(SECTIONS_SCHEMA))
        ),
    )


def _token_spans(
    text: str, token_byte_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's start (inclusive) and end (exclusive) offsets in code points."""
    byte_offsets = group_offsets(token_byte_lengths)
    if text.isascii():
        return byte_offsets[:-1], byte_offsets[1:]
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _section_spans(
    start: pa.Array, end: pa.Array, n_sections: np.ndarray, text_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return section start and end offsets in the concatenated texts, clipping each section to its own text."""
    text_indices = group_indices(n_sections)
    is_valid_range = pc.less(start, end).fill_null(False)
    clipped = (
        pc.if_else(is_valid_range, offsets, 0)
        .to_numpy()
        .clip(0, text_lengths[text_indices])
        for offsets in (start, end)
    )
    return [group_offsets(text_lengths)[text_indices] + offsets for offsets in clipped]


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of tokens assigned to each section and the number of sections each token overlaps.

    This is an interval join: tokens are sorted, so the tokens overlapping a section form a contiguous range.
    """
    first_tokens = np.searchsorted(token_ends, section_starts, side="right")
    counts = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends) - first_tokens,
        0,
    )
    token_idx = concat_ranges(first_tokens, counts)
    section_idx = group_indices(counts)
    overlaps = np.minimum(
        token_ends[token_idx], section_ends[section_idx]
    ) - np.maximum(token_starts[token_idx], section_starts[section_idx])
    order = np.lexsort(
        (
            {"largest_overlap": -overlaps, "first": section_idx, "last": -section_idx}[
                rule
            ],
            token_idx,
        )
    )
    best_matches = order[find_runs(token_idx[order])[0]]
    return np.bincount(
        section_idx[best_matches], minlength=len(section_starts)
    ), np.bincount(token_idx, minlength=len(token_starts))
