from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staywise.llm import suffix_trees
from staywise.llm.collocations import (
    mine_collocations,
    score_phrases,
    strongest_collocations,
)
from staywise.session import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    lower_ascii,
    collect_sorted_rows,
)

SCHEMA = "lang string, text string"
COLUMNS = ["lang", "phrase", "a", "l", "r", "n", "score"]


def reference_collocations(
    rows: list[tuple], min_count: int, max_words: int = 5, absorb_percent: int = 100
) -> list[tuple]:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words, lang_key = tuple(re.findall(r"[^\x20\x09]+", segment)), (
                "und" if lang is None else lang
            )
            counts[lang_key, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang_key, words[start : start + size])
                    for start in range(len(words) - size + 1)
                )
    candidates = [
        (*key, f" {' '.join(key[1])} ", a)
        for key, a in counts.items()
        if len(key[1]) > 1 and a >= min_count
    ]
    results = []
    for lang, words, padded, a in candidates:
        superphrase_counts = [
            count
            for other_lang, _, other_padded, count in candidates
            if other_lang == lang and padded in other_padded != padded
        ]
        if 100 * max(superphrase_counts, default=0) < absorb_percent * a:
            n = counts[lang, ()]
            split_counts = [
                (counts[lang, words[:cut]], counts[lang, words[cut:]])
                for cut in range(1, len(words))
            ]
            scores = [1000 * a * n // (left * right) for left, right in split_counts]
            results.append(
                (
                    lang,
                    " ".join(words),
                    a,
                    *split_counts[scores.index(min(scores))],
                    n,
                    min(scores),
                )
            )
    return sort_rows(results)


def generate_skewed_text(seed: int, n_words: int) -> str:
    """Generate text from a small Zipf-distributed vocabulary, drawing on every separator type."""
    rng = random.Random(seed)
    vocabulary = [
        "the",
        "The",
        "OF",
        "a",
        "é",
        "É",
        "😀",
        "￮",
        "x\x00y",
        "n\xa0b",
        *map(str, range(30)),
    ]
    words = rng.choices(
        vocabulary, [1 / rank for rank in range(1, len(vocabulary) + 1)], k=n_words
    )
    return "".join(
        word + rng.choice([*" " * 40, "\t", "  ", *".,;:!?\n\v\f\r"]) for word in words
    )


def generate_skewed_rows() -> list[tuple]:
    rows = [
        (["en", "de", None, "und", ""][seed % 5], generate_skewed_text(seed, 150))
        for seed in range(100)
    ]
    return [
        *rows,
        *((None, text) for text in EDGE_CASE_TEXTS * 6),
        *[("en", "go " * 30 + "far away from here now")] * 150,
    ]


@pytest.mark.parametrize(
    ("memory_bytes", "bitmap_words"),
    [(128 << 20, 1 << 21), (60_000, 1 << 21), (60_000, 1)],
)
def test_skewed_and_edge_case_rows_match_reference_across_memory_budgets(
    spark, monkeypatch, memory_bytes, bitmap_words
):
    monkeypatch.setattr(suffix_trees, "MAX_BITMAP_WORDS", bitmap_words)
    result_df = mine_collocations(
        create_df(spark, generate_skewed_rows(), SCHEMA),
        min_count=5,
        memory_bytes=memory_bytes,
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_collocations(
        generate_skewed_rows(), 5
    )


def test_custom_max_words_and_absorb_percent(spark):
    result_df = mine_collocations(
        create_df(spark, generate_skewed_rows(), SCHEMA),
        max_words=3,
        min_count=4,
        absorb_percent=40,
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_collocations(
        generate_skewed_rows(), 4, 3, 40
    )


def test_long_texts_and_words_are_not_truncated(spark, monkeypatch):
    monkeypatch.setattr(suffix_trees, "BLOCK_SUFFIXES", 50_001)
    rows = [("en", "one two three " * 70_000), ("en", f"{'w' * 20_000} end. " * 100)]
    assert collect_sorted_rows(
        mine_collocations(create_df(spark, rows, SCHEMA)), *COLUMNS
    ) == reference_collocations(rows, 100)


def test_groups_stay_within_memory_budget_under_suffix_skew(spark):
    rows = [
        ("en", generate_skewed_text(seed, 100) + ". go" + " go" * 50)
        for seed in range(200)
    ]
    texts_df = create_df(spark, rows, SCHEMA).repartition(16, "text")
    memory_bytes = 300_000
    trunk, groups = suffix_trees.partition_vertically(texts_df, 5, memory_bytes)
    bytes_by_group = Counter()
    n_suffixes = 0
    hot_suffix_groups = set()
    for bundle in suffix_trees.assign_groups(
        suffix_trees.bundle_suffixes(texts_df, 5, trunk), groups
    ).collect():
        bytes_by_group[bundle.group] += sum(
            len(word) + suffix_trees.WORD_BYTES for word in bundle.suffixes.split(b" ")
        )
        n_suffixes += np.frombuffer(bundle.counts, np.int32).sum()
        hot_suffix_groups |= (
            {bundle.group} if b"go go go go go" in bundle.suffixes else set()
        )
    assert (
        max(bytes_by_group.values()) <= memory_bytes
        and n_suffixes == 200 * 151
        and len(hot_suffix_groups) > 3
    )


def test_suffixes_are_shuffled_once_without_broadcast_join(spark, as_if_large):
    rows = [("en", generate_skewed_text(seed, 100)) for seed in range(40)]
    counts_df = suffix_trees.count_phrases(create_df(spark, rows, SCHEMA), 5, 5, 60_000)
    plan = counts_df._jdf.queryExecution().executedPlan().toString()
    suffix_subplan = re.search(r"(?s)FlatMapGroupsInArrow.*?MapInArrow", plan)[0]
    assert "SortMergeJoin" in suffix_subplan and suffix_subplan.count("Exchange") == 1
    assert collect_sorted_rows(
        score_phrases(materialize_as_parquet(counts_df, "counts"), 100), *COLUMNS
    ) == reference_collocations(rows, 5)


def test_no_suffixes_are_lost_when_partitioning_changes_between_scans(
    spark, monkeypatch
):
    original_partition = suffix_trees.partition_vertically
    monkeypatch.setattr(
        suffix_trees,
        "partition_vertically",
        lambda df, *args: original_partition(df.coalesce(1), *args),
    )
    rows = [("en", "go " * (50 + i)) for i in range(80)]
    result_df = mine_collocations(
        create_df(spark, rows, SCHEMA).repartition(8, "text"), memory_bytes=20_000
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_collocations(rows, 100)


def test_text_blocks_span_batches_and_flush_at_buffer_limit(monkeypatch):
    monkeypatch.setattr(suffix_trees, "BLOCK_BYTES", 100)
    monkeypatch.setattr(suffix_trees, "WAITING_BYTES", 200)

    def iter_single_row_batches(langs: list[str]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"lang": [lang], "text": ["two words"]}) for lang in langs
        )

    assert [
        len(text)
        for _, text in suffix_trees._iter_text_blocks(
            iter_single_row_batches(["en", "de"] * 30)
        )
    ] == [100] * 6
    batches = iter_single_row_batches(list(map(str, range(60))))
    assert (
        next(suffix_trees._iter_text_blocks(batches)) == ("0", b"two words\n")
        and len(list(batches)) == 60 - 21
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_cut(spark):
    n = 10**17 + 3
    a = 10**15 + 7
    part_count = 3 * 10**15 + 1
    counts = {
        "": n,
        "x": part_count,
        "y": part_count,
        "z": part_count,
        "x y": part_count + 1,
        "y z": part_count,
        "x y z": a,
    }
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    scored_df = score_phrases(
        create_df(spark, rows, "lang string, phrase string, n_words int, count long"),
        100,
    )
    assert collect_sorted_rows(
        scored_df.filter("phrase = 'x y z'"), "cut", "l", "r", "score"
    ) == [(1, part_count, part_count, 1000 * a * n // part_count**2)]


def test_ranking_breaks_ties_by_count_then_byte_order(spark):
    rows = [
        ("en", "😀 a", 5, 9),
        ("en", "￮ a", 5, 9),
        ("en", "z z", 6, 9),
        ("en", "a a", 7, 8),
        ("de", "a a", 1, 1),
    ]
    ranked_df = strongest_collocations(
        create_df(spark, rows, "lang string, phrase string, a long, score long"), 3
    )
    expected = [("de", 1, "a a"), ("en", 1, "z z"), ("en", 2, "￮ a"), ("en", 3, "😀 a")]
    assert collect_sorted_rows(ranked_df, "lang", "rank", "phrase") == expected


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " ... ")], [("en", "new york")] * 3]
)
def test_handles_empty_input_and_column_name_collisions(spark, rows):
    docs_df = create_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys([*COLUMNS[1:], "count", "slot"], F.lit("mine"))
    )
    assert collect_sorted_rows(
        mine_collocations(docs_df, min_count=3), *COLUMNS
    ) == reference_collocations(rows, 3)
