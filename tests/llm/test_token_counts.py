from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staywise.llm.queries import section_token_counts
from staywise.llm.token_counts import (
    ATTRIBUTION_RULES,
    SECTIONS_SCHEMA,
    count_tokens,
    plain_text_sections,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
)

SCHEMA = f"doc_id long, text string, sections {SECTIONS_SCHEMA}"


@pytest.fixture(scope="module")
def offsets():
    """Return a function mapping text to token character spans, using an independent tokenizer with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_token_counts(
    spans: list[tuple], sections: list[tuple], rule: str
) -> tuple:
    section_counts = [0] * len(sections)
    n_crossing = 0
    for start, end in spans:
        overlaps = [
            min(end, section_end) - max(start, section_start)
            for _, section_start, section_end in sections
        ]
        if overlapping := [
            index for index, overlap in enumerate(overlaps) if overlap > 0
        ]:
            largest = max(overlapping, key=overlaps.__getitem__)
            section_counts[
                {
                    "first": overlapping[0],
                    "last": overlapping[-1],
                    "largest_overlap": largest,
                }[rule]
            ] += 1
            n_crossing += len(overlapping) > 1
    return len(spans), n_crossing, len(spans) - sum(section_counts), section_counts


def test_query_attributes_every_token_to_a_section(spark, small, offsets):
    expected = []
    for doc_id, text in read_parquet_rows(small, "documents", "doc_id", "text"):
        lead_start = text.find("\n") + 1 or len(text)
        sentence_ends = (
            pos + 1
            for pos in range(lead_start, len(text))
            if re.fullmatch(r"(?s).\n|[.!?] ", text[pos - 1 : pos + 1])
        )
        body_start = next(sentence_ends, len(text))
        sections = [
            ("", 0, lead_start),
            ("", lead_start, body_start),
            ("", body_start, len(text)),
        ]
        total, n_crossing, _, section_counts = reference_token_counts(
            offsets(text), sections, "largest_overlap"
        )
        expected.append((doc_id, total, *section_counts, n_crossing))
    counts_df = section_token_counts(spark, small)
    assert collect_sorted_rows(counts_df, *counts_df.columns) == sort_rows(
        expected
    ) and any(row[-1] for row in expected)


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_sections_with_gaps_overlaps_and_mid_token_boundaries(spark, offsets, rule):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *(
            f"{generate_text(seed, 5)} 日本語 déjà 😀 international"
            for seed in range(40)
        ),
    ]
    rows = [
        (
            doc_id,
            text,
            [
                ("part", rng.randint(-2, 50), rng.randint(0, 70))
                for _ in range(rng.randint(0, 4))
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    counts_df = count_tokens(
        create_df(spark, rows, SCHEMA), F.col("sections"), rule=rule
    )
    expected = [
        (doc_id, *reference_token_counts(offsets(text), sections, rule))
        for doc_id, text, sections in rows
    ]
    columns = "doc_id", "n_tokens", "n_crossing", "n_unattributed", "sections.n_tokens"
    assert collect_sorted_rows(counts_df, *columns) == sort_rows(expected)


def test_null_sections_get_no_tokens_and_ties_go_to_first_section(spark):
    rows = [
        (1, "word", None),
        (2, "word", [None, ("a", None, 4)]),
        *[(None, "word", [("a", 0, 2), (None, 2, 4)])] * 2,
    ]
    counts_df = count_tokens(create_df(spark, rows, SCHEMA), F.col("sections"))
    expected = [(1, 1, []), (2, 1, [0]), (None, 0, [1, 0]), (None, 0, [1, 0])]
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_unattributed", "sections.n_tokens")
        == expected
    )


def test_sections_exclude_tokens_from_other_texts_in_batch(spark, offsets):
    texts = ["one two", "", "trois déjà 😀", None, "four five six"]
    rows = [
        (doc_id, text, [("all", -(2**63), 2**63 - 1), ("beyond", 20, 30)])
        for doc_id, text in enumerate(texts)
    ]
    counts_df = count_tokens(
        create_df(spark, rows, SCHEMA).coalesce(1), F.col("sections")
    )
    expected = [
        (doc_id, 0, [len(offsets(text)), 0]) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(counts_df, "doc_id", "n_crossing", "sections.n_tokens")
        == expected
    )


def test_very_long_runs_are_encoded_without_splitting(spark, offsets):
    rows = [(1, "start" + " " * 1_100_000 + "end"), (2, "ab" * 100_000)]
    counts_df = count_tokens(create_df(spark, rows), plain_text_sections())
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(offsets(text))) for doc_id, text in rows
    ]
