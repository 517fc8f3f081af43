from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np

from staywise.llm import line_filter
from staywise.llm.line_dedup import deduplicate_lines, find_candidate_duplicate_lines
from staywise.llm.line_filter import (
    FILTER_FIELDS,
    BloomFilterPair,
    build_seen_twice_filter,
    bloom_filter_bits,
)
from staywise.llm.queries import repeated_line_removal
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    lower_ascii,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
)


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line).strip(" \t\n\v\f\r")

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        key: max(doc_ids)
        for key, doc_ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(doc_ids) >= 3
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return sort_rows(results)


def test_query_matches_in_memory_reference(spark, medium):
    reference_rows = reference_line_dedup(
        read_parquet_rows(medium, "documents", "doc_id", "text")
    )
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in reference_rows
    ]
    assert (
        collect_sorted_rows(
            repeated_line_removal(spark, medium),
            "doc_id",
            "n_lines",
            "n_dropped",
            "kept_sha256",
        )
        == expected
    )


def test_edge_cases_match_reference_when_filter_is_built_in_batches(spark, monkeypatch):
    monkeypatch.setattr(line_filter, "KEYS_IN_MEMORY", 7_000)
    min_length_line = "é" * 10 + "abcdefghij"
    short_line = "é" * 19
    two_doc_line = generate_text(0, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            min_length_line,
            f"\t{min_length_line[:10]}ABCDEFGHIJ \r\n{short_line}\n",
            f"{min_length_line.upper()}\n{short_line}",
            f" {min_length_line}",
        ],
        *[
            f"{two_doc_line}\n{two_doc_line}\n{two_doc_line}",
            f"{short_line}\n{two_doc_line}",
        ],
        "\n".join(f"{generate_text(i, 5)}\n{min_length_line}" for i in range(40_000)),
        f"{min_length_line}\n\n{min_length_line}",
    ]
    rows = [
        *enumerate(texts),
        *[(1, generate_text(1, 9))] * 3,
        (None, f"{min_length_line}\n{two_doc_line}"),
        *[(2, f"{min_length_line}\nrest")] * 2,
    ]
    result_df = deduplicate_lines(create_df(spark, rows), shard_lines=2_000)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_lines", "n_dropped", "text"
    ) == reference_line_dedup(rows)


def test_sharded_filter_has_no_false_negatives_and_few_false_positives(spark):
    lines = [f"a line that has the number {i}" for i in range(60_000)]
    texts = [
        "\n".join(lines[start : start + 1010]) for start in range(0, len(lines), 1000)
    ]
    digest_counts = Counter(
        row.digest
        for row in find_candidate_duplicate_lines(
            create_df(spark, list(enumerate(texts))), 20, 1_000
        ).collect()
    )
    candidate_counts = np.array(
        [digest_counts[hashlib.sha256(line.encode()).digest()] for line in lines]
    ).reshape(-1, 1000)
    assert (candidate_counts[1:, :10] == 2).all() and candidate_counts[
        :, 10:
    ].mean() < 0.02


def test_task_loads_filter_subset_without_missing_duplicates_from_other_tasks(spark):
    def extract_keys(batch):
        return [b"%d" % (row_id % 39_000) for row_id in batch["id"].to_pylist()]

    seen_twice_filter = build_seen_twice_filter(
        spark.range(40_000, numPartitions=40), extract_keys, 40_000, 1_000
    )
    task_filter = seen_twice_filter.excerpt(5)
    duplicate_keys = [b"%d" % i for i in range(1_000)]
    assert len(task_filter.words) <= 1_000 and seen_twice_filter.n_words >= 10_000
    assert task_filter.suspects([b"%d" % i for i in range(5_000, 6_000)]).mean() < 0.02
    assert (
        task_filter.suspects(duplicate_keys).all()
        and seen_twice_filter.excerpt(40).suspects(duplicate_keys).all()
    )


def test_merged_partial_filters_match_sequential_build():
    keys = [b"%d" % (i % 700) for i in range(1000)] + [b"common"] * 333
    seen_once = defaultdict(int)
    seen_twice = defaultdict(int)
    for word_index, mask in zip(
        *(array.tolist() for array in bloom_filter_bits(keys, 256))
    ):
        seen_twice[word_index] |= seen_once[word_index] & mask
        seen_once[word_index] |= mask
    partial_filters = BloomFilterPair.of(keys[:500], 256), BloomFilterPair.of(
        keys[500:], 256
    )
    merged = BloomFilterPair.merged(
        *(
            np.concatenate([getattr(partial, field) for partial in partial_filters])
            for field in FILTER_FIELDS
        )
    )
    assert list(zip(merged.words, merged.once, merged.twice)) == [
        (index, seen_once[index], seen_twice[index]) for index in sorted(seen_once)
    ]
