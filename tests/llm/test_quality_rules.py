from __future__ import annotations

import re
from collections import Counter

from staywise.llm.quality_rules import (
    STATISTIC_COLUMNS,
    QualityThresholds,
    apply_quality_rules,
)
from staywise.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    lower_ascii,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"
COLUMNS = (
    "doc_id",
    *STATISTIC_COLUMNS,
    "base_failed",
    "kept",
    "n_removed_lines",
    "n_removed_words",
)


def compute_text_statistics(text: str) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_results(
    rows: list[tuple], thresholds: QualityThresholds = QualityThresholds()
) -> list[tuple]:
    def get_line_keys(text: str | None) -> list[tuple]:
        return [
            tuple(split_words(line))
            for line in re.sub("[0-9]", "0", lower_ascii(text)).split("\n")
            if split_words(line)
        ]

    doc_frequency = Counter(
        (host, key) for _, text, host in set(rows) for key in set(get_line_keys(text))
    )
    results = []
    for doc_id, text, host in rows:
        n_words, *_, n_repeat_words = stats = compute_text_statistics(text or "")
        removed_word_counts = [
            len(key)
            for key in get_line_keys(text)
            if doc_frequency[host, key] > thresholds.max_line_documents
        ]
        base_failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        is_kept = not base_failed and 2 * sum(removed_word_counts) <= n_words
        results.append(
            (
                doc_id,
                *stats,
                base_failed,
                is_kept,
                len(removed_word_counts),
                sum(removed_word_counts),
            )
        )
    return sort_rows(results)


def test_query_matches_python_reference(spark, medium):
    expected = reference_quality_results(
        read_parquet_rows(medium, "documents", "doc_id", "text", "source")
    )
    assert collect_sorted_rows(quality_verdicts(spark, medium), *COLUMNS) == expected


def test_edge_case_rows_and_base_rule_boundaries(spark):
    repeated_text = generate_text(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(0, n_words) for n_words in (7, 8, 19, 20, 80_000)),
        *(
            f"{repeated_text} {generate_text(2, n_words)} {repeated_text}"
            for n_words in (69, 70)
        ),
        *[
            "a " * 8,
            "a " * 9,
            f"{repeated_text} {repeated_text.upper()}",
            "a <b>\na <b>\na <b> \n \n \nA <b>",
            "x\n" * 30_000,
        ],
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)] + [
        (None, generate_text(3, 30), "a")
    ] * 9
    assert collect_sorted_rows(
        apply_quality_rules(create_df(spark, rows, SCHEMA)), *COLUMNS
    ) == reference_quality_results(rows)


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    footer = generate_text(0, 19)
    rows = [
        (
            100 * host_index + i,
            f"{generate_text(100 * host_index + i + 1, 19 + i)}\n {footer.title()}  200{i}",
            host,
        )
        for host_index, (host, n_documents) in enumerate(
            [("a", 5), ("b", 4), (None, 5)]
        )
        for i in range(n_documents)
    ]
    results_by_id = {
        row.doc_id: row
        for row in apply_quality_rules(create_df(spark, rows, SCHEMA)).collect()
    }
    assert [
        doc_id for doc_id in sorted(results_by_id) if not results_by_id[doc_id].kept
    ] == [0, 200]
    for doc_id, text, host in rows:
        assert results_by_id[doc_id].text == (
            text if host == "b" else text.split("\n")[0]
        )


def test_results_are_identical_for_small_and_skewed_hosts(spark):
    shared_texts = [
        f"{generate_text(10 + i, 25)}\n{generate_text(int(i < 5), 60)}"
        for i in range(9)
    ]
    rows = [
        (doc_id, text, host)
        for host in ("small", "hot")
        for doc_id, text in enumerate(shared_texts)
    ]
    rows += [(doc_id, generate_text(doc_id, 25), "hot") for doc_id in range(100, 2100)]
    result_df = apply_quality_rules(create_df(spark, rows, SCHEMA)).filter(
        "doc_id < 100"
    )
    assert collect_sorted_rows(
        result_df, "source", "doc_id", "kept", "n_removed_words"
    ) == sort_rows(
        (host, doc_id, doc_id >= 5, 60 * (doc_id < 5))
        for host in ("small", "hot")
        for doc_id in range(9)
    )
