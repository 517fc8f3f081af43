from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from staywise.llm import decontamination
from staywise.llm.decontamination import (
    build_benchmark_windows,
    build_corpus_shingles,
    find_contamination,
    find_window_matches,
)
from staywise.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    lower_ascii,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    collect_sorted_rows,
)

ITEM_SCHEMA = "item_id long, text string"
COLUMNS = ("doc_id", "n_words", "hit_words", "item_ids", "contaminated")


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_window[words[start : start + 13]].add(item_id)
    window_lengths = set(map(len, item_ids_by_window))
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in window_lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[words[start : start + length]] - {
                        None
                    }
        results.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(matched_ids),
                bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            )
        )
    return sort_rows(results)


def test_query_matches_brute_force_reference(spark, medium):
    docs = read_parquet_rows(medium, "documents", "doc_id", "text")
    items = read_parquet_rows(medium, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, hit_positions, item_ids, contaminated in reference_contamination(
            docs, items
        )
    ]
    result_df = benchmark_overlap(spark, medium)
    assert collect_sorted_rows(result_df, *result_df.columns) == expected
    assert any(row[-1] for row in expected) and not uses_python_udf(result_df)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 5_000])
def test_short_items_and_edge_cases_match_reference_across_broadcast_limits(
    spark, max_broadcast_bytes
):
    passage = generate_text(0, 30).split()
    window = " ".join(passage[5:18])
    items = [
        (10, " ".join(passage)),
        (9, window),
        (9, window),
        (2, "École"),
        (3, "two Words"),
        (3, "a b c d"),
    ]
    items += [
        (4, "la " * 20),
        (None, "no id here"),
        (5, None),
        (6, "?!"),
        (7, "never in the corpus"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            window.upper().replace(" ", "_[ "),
            " ".join(passage[:12]),
            " ".join(passage[-13:]),
            " ".join(passage[::-1]),
        ],
        *(f"{window} {generate_text(1, n_words)}" for n_words in (247, 248)),
        *[
            "école",
            "two",
            "words two words",
            "a b c",
            "b c d a b c x",
            "a b c d",
            "no id here",
        ],
        *["la " * 12, "la " * 500, f"{generate_text(2, 100_000)} {window}"],
    ]
    docs = [*enumerate(texts), (None, window), (None, "clean"), (8, texts[8])]
    result_df = find_contamination(
        create_df(spark, docs),
        create_df(spark, items, ITEM_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_contamination(
        docs, items
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_df(spark, [(1, "some text")]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == [(1, 2, [], [], False)]


def test_windows_match_at_every_offset_from_chunk_boundary(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 16)
    items = [(1, generate_text(0, 14)), (2, "two words")]
    docs = [
        (
            offset,
            f"{generate_text(1, offset)} {generate_text(0, 14)} two words {generate_text(2, offset % 3)}",
        )
        for offset in range(35)
    ]
    result_df = find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEM_SCHEMA)
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_contamination(
        docs, items
    )


def test_tokenize_explode_and_join_run_in_one_codegen_stage(spark):
    docs_df = create_df(spark, [(1, generate_text(0, 50))])
    items_df = create_df(spark, [(1, generate_text(0, 20))], ITEM_SCHEMA)
    matches_df = find_window_matches(
        build_corpus_shingles(docs_df, [3], 13), build_benchmark_windows(items_df, 13)
    )
    matches_df.collect()
    plan = (
        matches_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    plan_nodes = [
        line
        for line in plan.splitlines()
        if re.search("regexp_extract_all|Generate|BroadcastHashJoin", line)
    ]
    assert (
        len(plan_nodes) == 5
        and len({re.search(r"\*\((\d+)\)", line)[1] for line in plan_nodes}) == 1
    )
    assert plan.count("regexp_") == 1
    assert (
        "regexp_"
        not in find_contamination(docs_df, items_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
