"""Test embedding deduplication against a brute-force all-pairs reference. All vectors are synthetic."""

from __future__ import annotations

import math
from os.path import commonprefix

import numpy as np
from pyspark.sql import functions as F

from staywise.llm import cosine_links
from staywise.llm.embedding_dedup import (
    group_similar_vectors,
    generate_hyperplanes,
    count_required_passes,
)
from staywise.llm.queries import similar_vector_groups
from tests.llm.support import create_df, sort_rows, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"
COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def components(n_rows: int, links: list[tuple[int, int]]) -> list[set[int]]:
    groups = [{row} for row in range(n_rows)]
    for a, b in links:
        if groups[a] is not groups[b]:
            for row in (merged := groups[a] | groups[b]):
                groups[row] = merged
    return groups


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {
        index: ((label, len(vector)), np.array(vector) / math.hypot(*vector))
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and 0 < math.hypot(*vector) < math.inf
    }
    links = [
        (a, b)
        for a, (scope_a, unit_a) in unit_vectors.items()
        for b, (scope_b, unit_b) in unit_vectors.items()
        if a != b and scope_a == scope_b and unit_a @ unit_b >= 0.98
    ]
    n_links = np.bincount([a for a, _ in links], minlength=len(rows)).tolist()
    component_ids = [
        min({rows[row][0] for row in group} - {None}, default=None)
        for group in components(len(rows), links)
    ]
    return sort_rows(
        (row[0], count, component_id, row[0] == component_id)
        for row, count, component_id in zip(rows, n_links, component_ids)
    )


def generate_clusters(
    sizes: list[int], noise: float, seed: int = 0, dimension: int = 24
) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    centres = np.repeat(rng.normal(size=(len(sizes), dimension)), sizes, axis=0)
    return rng.permutation(centres + noise * rng.normal(size=centres.shape)).tolist()


def test_query_matches_brute_force_reference(spark, tmp_path):
    vectors = np.float32(
        generate_clusters([150, 20, 3, 2, 2, *[1] * 100], 0.13)
    ).tolist()
    rows = [(i, vector, i % 2) for i, vector in enumerate(vectors)]
    create_df(spark, rows, SCHEMA.replace("double", "float")).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(
        similar_vector_groups(spark, str(tmp_path)), *COLUMNS
    ) == reference_duplicate_groups(rows)


def test_handles_threshold_boundaries_edge_cases_and_column_name_collisions(spark):
    def vector_with_cosine(cosine: float, sign: int = 1) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [1.0, -math.inf],
    ]
    boundary_vectors = [
        [1.0, 0.0],
        vector_with_cosine(0.98 + 1e-12),
        vector_with_cosine(0.98 - 1e-12, -1),
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    chain = [[math.cos(step / 6), math.sin(step / 6)] for step in range(12)]
    vectors_by_label = {
        0: invalid_vectors * 2,
        1: boundary_vectors,
        2: chain,
        3: [[1e-300, 1e-300], [1e300, 1e300]],
        None: [[1.0, 0.0]] * 2,
    }
    labelled_vectors = [
        (vector, label)
        for label, vectors in vectors_by_label.items()
        for vector in vectors
    ]
    rows = [(-i, *row) for i, row in enumerate(labelled_vectors)]
    rows += [
        *[(7, [2.0], 4)] * 3,
        (None, [3.0], 4),
        *[(None, [3.0], 5)] * 2,
        (7, [-2.0], 4),
    ]
    vectors_df = create_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["node", "scope", "vector", "kept"], F.lit("mine"))
    )
    assert collect_sorted_rows(
        group_similar_vectors(vectors_df, count_links=True), *COLUMNS
    ) == reference_duplicate_groups(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_similar_vectors(create_df(spark, [], SCHEMA), count_links=True).collect()
        == []
    )


def test_finds_all_links_in_groups_larger_than_window_and_tile(spark, as_if_large):
    vectors = [
        *generate_clusters([200, 70, 9, *[1] * 150], 0.09),
        *generate_clusters([120], 0, seed=1),
    ]
    rows = [(i, vector, 0) for i, vector in enumerate(vectors)]
    result_df = group_similar_vectors(
        create_df(spark, rows, SCHEMA), window=8, count_links=True, tile_rows=25
    )
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_duplicate_groups(rows)


def test_counts_links_in_tight_cluster_without_tile_comparisons(spark, monkeypatch):
    compared_counts = []
    original_compare_tiles = cosine_links._compare_tiles

    def spy_compare_tiles(members, min_cosine):
        compared_counts.append(members.count())
        return original_compare_tiles(members, min_cosine)

    monkeypatch.setattr(cosine_links, "_compare_tiles", spy_compare_tiles)
    rows = [
        (i, vector, 0) for i, vector in enumerate(generate_clusters([1500], 0.02) * 2)
    ]
    result_df = group_similar_vectors(
        create_df(spark, rows, SCHEMA), window=64, count_links=True, tile_rows=100
    )
    assert (
        set(collect_sorted_rows(result_df, "n_links", "component_id")) == {(2999, 0)}
        and sum(compared_counts) == 0
    )


def test_lsh_passes_match_sorted_neighbourhood_reference(spark):
    """A window this narrow misses many pairs; Spark and the reference must miss the same ones."""
    vectors = np.array(generate_clusters([2] * 400, 0.11))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = []
    vectors_df = create_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    tiebreakers = dict(vectors_df.select("vec_id", F.xxhash64("embedding")).collect())
    miss_probs, n_completed_passes, n_rounds = dict.fromkeys(range(800), 1.0), 0, 0
    while miss_probs:
        n_passes = count_required_passes(
            len(miss_probs), 0.98, 2, 0.3 / max(miss_probs.values())
        )
        for normals in generate_hyperplanes(24, n_passes, seed=5 + n_completed_passes):
            signatures = (unit_vectors @ normals > 0).tolist()
            order, prefix_bits = sorted(
                miss_probs, key=lambda row: (signatures[row], tiebreakers[row])
            ), dict.fromkeys(miss_probs, 0)
            links += [
                (a, b)
                for step in (1, 2)
                for a, b in zip(order, order[step:])
                if unit_vectors[a] @ unit_vectors[b] >= 0.98
            ]
            for a, b in zip(order, order[2:]):
                required_bits = (
                    0
                    if unit_vectors[a] @ unit_vectors[b] >= 0.98
                    else len(commonprefix([signatures[a], signatures[b]])) + 1
                )
                prefix_bits[a], prefix_bits[b] = max(
                    prefix_bits[a], required_bits
                ), max(prefix_bits[b], required_bits)
            miss_probs = {
                row: prob * (1 - (1 - math.acos(0.98) / math.pi) ** prefix_bits[row])
                for row, prob in miss_probs.items()
            }
        miss_probs = {row: prob for row, prob in miss_probs.items() if prob > 0.3}
        n_completed_passes = n_completed_passes + n_passes
        n_rounds = n_rounds + 1
    assert n_rounds > 1
    actual = collect_sorted_rows(
        group_similar_vectors(vectors_df, window=2, miss_chance=0.3, seed=5),
        "vec_id",
        "component_id",
    )
    assert actual == sort_rows(enumerate(map(min, components(800, links))))
    assert (
        0
        < len(set(map(frozenset, links)))
        < np.triu(unit_vectors @ unit_vectors.T >= 0.98, 1).sum()
    )


def test_recall_at_threshold_when_label_is_much_larger_than_window(spark):
    base, orthogonal = np.linalg.qr(
        np.random.default_rng(6).normal(size=(8000, 64, 2))
    ).Q.transpose(2, 0, 1)
    vectors = np.vstack([base, 0.9801 * base + math.sqrt(1 - 0.9801**2) * orthogonal])
    vectors_df = create_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    duplicates = collect_sorted_rows(
        group_similar_vectors(vectors_df, window=8).filter("NOT kept"),
        "vec_id",
        "component_id",
    )
    assert (
        all(vec_id == component_id + 8000 for vec_id, component_id in duplicates)
        and len(duplicates) >= 0.995 * 8000
    )


def test_recall_at_threshold_with_anisotropic_embeddings(spark):
    """Unrelated vectors have a cosine similarity of about 0.8 here, so one round of passes is not enough."""
    rng = np.random.default_rng(7)
    planes = np.stack(
        [2 + rng.normal(size=(1500, 96)), rng.normal(size=(1500, 96))], axis=2
    )
    base, orthogonal = np.linalg.qr(planes).Q.transpose(2, 0, 1)
    base *= np.sign(base.sum(axis=1, keepdims=True))
    vectors = np.vstack([base, 0.9801 * base + math.sqrt(1 - 0.9801**2) * orthogonal])
    found_in_first_round = np.zeros(1500, bool)
    for normals in generate_hyperplanes(
        96, count_required_passes(3000, 0.98, 8, 0.001), seed=0
    ):
        ranks = np.lexsort((vectors @ normals > 0).T[::-1]).argsort()
        found_in_first_round |= np.abs(ranks[:1500] - ranks[1500:]) <= 8
    vectors_df = create_df(
        spark, [(i, vector, 0) for i, vector in enumerate(vectors.tolist())], SCHEMA
    )
    duplicates = collect_sorted_rows(
        group_similar_vectors(vectors_df, window=8).filter("NOT kept"),
        "vec_id",
        "component_id",
    )
    assert all(vec_id == component_id + 1500 for vec_id, component_id in duplicates)
    assert found_in_first_round.mean() < 0.95 and len(duplicates) >= 0.995 * 1500
