from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from staywise.llm import signature_tree
from staywise.llm.components import connected_components
from staywise.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from staywise.llm.queries import near_duplicate_groups
from staywise.llm.signature_tree import Page, find_similar_pairs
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

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def reference_jaccard_groups(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = split_words(lower_ascii(text))
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
                if words
            }
        )
    groups = [{row} for row in range(len(rows))]
    n_links = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            for row in (merged := groups[a] | groups[b]):
                groups[row] = merged
    component_ids = [
        min({rows[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        zip(
            [doc_id for doc_id, _ in rows],
            map(len, shingle_sets),
            component_ids,
            n_links,
        )
    )


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(["x", "y", ""])
    return " ".join(words)


def test_query_matches_brute_force_reference(spark, small):
    expected = reference_jaccard_groups(
        read_parquet_rows(small, "documents", "doc_id", "text")
    )
    assert (
        collect_sorted_rows(near_duplicate_groups(spark, small), *COLUMNS) == expected
    )


def test_query_counts_all_links_within_group(spark, tmp_path):
    chain_words = generate_text(0, 116).split()
    rows = [
        *enumerate(
            " ".join(chain_words[start : start + 100]) for start in (0, 0, 8, 16)
        ),
        (4, generate_text(1, 100)),
        (5, None),
    ]
    create_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(
        near_duplicate_groups(spark, str(tmp_path)), "doc_id", "component_id", "n_links"
    )
    assert actual == [(0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0), (5, 5, 0)]


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_chains_templates_and_edge_cases_match_reference_across_pages(
    spark, count_links
):
    rng = random.Random(0)
    chain_words = generate_text(1, 900).split()
    boundary_words = generate_text(2, 200).split()
    texts = [
        *(
            apply_random_edits(generate_text(3, 150), rng.randint(0, 5), rng)
            for _ in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 800, 8)),
        *(f"{generate_text(4, 60)} ticket{i}" for i in range(30)),
        *(f"{generate_text(5, 84)} {generate_text(100 + i, 15)}" for i in range(3)),
        *(f"{generate_text(6, 40)}\n{generate_text(200 + i, 30)}" for i in range(40)),
        *(" ".join(boundary_words[:length]) for length in (84, 104, 130)),
        *[
            "Two words",
            "two\tWORDS",
            "two words more",
            "a " * 50,
            "A a a a a",
            "a a a a",
        ],
        *[generate_text(7, 60_000), generate_text(7, 55_000)],
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (6, generate_text(8, 30)),
        (None, texts[9]),
        *[(None, generate_text(9, 20))] * 2,
    ]
    grouped_df = group_near_duplicates(
        create_df(spark, rows),
        count_links=count_links,
        slot_bytes=60_000,
        page_tokens=500,
    )
    columns = COLUMNS if count_links else COLUMNS[:3]
    assert collect_sorted_rows(grouped_df, *columns) == [
        row[: len(columns)] for row in reference_jaccard_groups(rows)
    ]


def test_large_near_duplicate_group_avoids_quadratic_page_comparisons(
    spark, monkeypatch
):
    pair_dfs = []
    original_page_pairs = signature_tree.page_pairs
    monkeypatch.setattr(
        signature_tree,
        "page_pairs",
        lambda *args: pair_dfs.append(original_page_pairs(*args)) or pair_dfs[-1],
    )
    rng = random.Random(0)
    rows = [(i, apply_random_edits(generate_text(0, 200), 2, rng)) for i in range(2000)]
    grouped_df = group_near_duplicates(create_df(spark, rows), page_tokens=2500)
    assert set(collect_sorted_rows(grouped_df, "component_id")) == {(0,)}
    n_pages = pair_dfs[0].select("left").distinct().count()
    assert (
        n_pages > 200 and sum(pairs_df.count() for pairs_df in pair_dfs) < 10 * n_pages
    )


@pytest.fixture
def opened(monkeypatch) -> list[int]:
    """Spy on `page_pairs`, recording the page count and the number of candidate page pairs from the upper tree."""
    counts = []
    original_page_pairs = signature_tree.page_pairs

    def spy_page_pairs(pages_df, *args):
        counts.extend(
            [
                pages_df.count(),
                (pairs_df := original_page_pairs(pages_df, *args)).count(),
            ]
        )
        return pairs_df

    monkeypatch.setattr(signature_tree, "page_pairs", spy_page_pairs)
    return counts


def test_upper_tree_prunes_page_pairs_for_texts_with_shared_paragraphs(spark, opened):
    paragraphs = [generate_text(i, 40) for i in range(212)]
    rows = [(i, "\n".join(paragraphs[i : i + 12])) for i in range(200)]
    grouped_df = group_near_duplicates(
        create_df(spark, rows), count_links=True, page_tokens=300
    )
    expected = reference_jaccard_groups(rows)
    assert collect_sorted_rows(grouped_df, *COLUMNS) == expected and {
        row[2] for row in expected
    } == {0}
    n_pages, n_pairs = opened
    assert n_pages > 40 and n_pairs < n_pages**2 / 10


def test_counts_links_in_tight_cluster_with_few_page_comparisons(spark, opened):
    rng = random.Random(0)
    rows = [
        (i, apply_random_edits(generate_text(0, 300), 6 if i < 3 else 2, rng))
        for i in range(700)
    ]
    grouped_df = group_near_duplicates(
        create_df(spark, rows), count_links=True, page_tokens=2500
    )
    assert collect_sorted_rows(grouped_df, *COLUMNS) == reference_jaccard_groups(rows)
    n_pages, n_pairs = opened
    assert n_pages > 80 and n_pairs <= 2 * n_pages


def test_custom_shingle_width_and_threshold(spark):
    rng = random.Random(1)
    rows = [
        (i, " ".join(rng.choices("abcde", k=rng.randint(1, 14)))) for i in range(200)
    ]
    grouped_df = group_near_duplicates(
        create_df(spark, rows), width=2, percent=55, count_links=True
    )
    assert collect_sorted_rows(grouped_df, *COLUMNS) == reference_jaccard_groups(
        rows, 2, 55
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 100)
    rows = [
        (3, text, "a"),
        (3, text, "a"),
        (None, text, "b"),
        (7, f"{text} end", "c"),
        (8, None, "d"),
        (9, None, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, "doc_id long, text string, _document string")
    )
    assert collect_sorted_rows(deduplicated_df, *deduplicated_df.columns) == [
        rows[0],
        rows[4],
        rows[5],
    ]


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(50)),
        *((9000, node) for node in range(5000, 7000)),
        (-1, -1),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        component_by_node = dict(
            connected_components(create_df(spark, edges, "a long, b long")).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert component_by_node == {-1: -1} | dict.fromkeys(range(51), 0) | dict.fromkeys(
        [9000, *range(5000, 7000)], 5000
    )


def build_page(token_sets: list[frozenset[int]]) -> Page:
    """Build a page where each token's weight equals its value and each set has one extra unique shingle."""
    rows, tokens = np.array(
        [
            (row, token)
            for row, token_set in enumerate(token_sets)
            for token in token_set
        ]
    ).T
    set_ids = np.arange(len(token_sets))
    sizes = np.array([sum(token_set) + 1 for token_set in token_sets])
    return Page(
        set_ids, set_ids * 0, set_ids, sizes, set_ids * 0 + 1, tokens, tokens, rows
    )


TOKEN_SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(1, 9), min_size=1), min_size=1, max_size=40
)


@settings(deadline=None, database=None)
@given(TOKEN_SETS_STRATEGY, TOKEN_SETS_STRATEGY, st.integers(1, 100))
def test_traversal_never_prunes_similar_pairs(left_sets, right_sets, percent):
    expected = [
        [a, b]
        for (a, left), (b, right) in itertools.product(
            enumerate(left_sets), enumerate(right_sets)
        )
        if 100 * sum(left & right) >= percent * (sum(left | right) + 2)
    ]
    assert (
        sorted(
            find_similar_pairs(
                build_page(left_sets), build_page(right_sets), percent
            ).T.tolist()
        )
        == expected
    )


WEIGHTED_SET_STRATEGY = st.frozensets(
    st.integers(1, 12) | st.integers(60, 70) | st.integers(125, 131), min_size=1
)


@settings(deadline=None, database=None)
@given(WEIGHTED_SET_STRATEGY, WEIGHTED_SET_STRATEGY)
def test_hashed_bitmaps_never_underestimate_overlap(left, right):
    bitmaps = build_page([left, right, frozenset([max(left)])]).hashed_bitmaps(2)
    left_bits, right_bits, singleton_bits = (
        np.bitwise_count(bitmaps).sum(axis=1).tolist()
    )
    collision_slack = min(sum(left) - left_bits, sum(right) - right_bits)
    assert np.bitwise_count(bitmaps[0] & bitmaps[1]).sum() + collision_slack >= sum(
        left & right
    )
    assert singleton_bits == min(max(left), 128)


def test_traversal_prunes_most_disjoint_pairs(monkeypatch):
    checked_pair_counts = []
    original_reaches = signature_tree.reaches
    monkeypatch.setattr(
        signature_tree,
        "reaches",
        lambda *args: checked_pair_counts.append(len(args[1]))
        or original_reaches(*args),
    )
    page = build_page([frozenset([1000 + row // 2]) for row in range(1024)])
    assert find_similar_pairs(page, page, 80).shape == (2, 512)
    assert sum(checked_pair_counts) < 1024 * 1023 / 2 / 100


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        group_near_duplicates(create_df(spark, []), percent=0)
