from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staywise.llm.columns import document_key
from staywise.llm.mixing import MixtureConfig, allocate_leaf_budgets, mix_sources
from staywise.llm.queries import DOMAINS, MIXTURE_CONFIG, training_mixture
from tests.llm.support import (
    create_df,
    sort_rows,
    uses_python_udf,
    read_parquet_rows,
    collect_sorted_rows,
    split_words,
)


def reference_budgets(
    supply: dict[tuple, int], config: MixtureConfig, budget: float, node: tuple = ()
) -> dict[tuple, float]:
    if len(node) == len(config.levels):
        return {node: budget}
    capacity = Counter()
    for leaf in (leaf for leaf in supply if leaf[: len(node)] == node):
        capacity[leaf[: len(node) + 1]] += supply[leaf] * config.max_epochs
    weights = {
        child: config.weights[config.levels[len(node)]].get(child[-1], 1)
        for child in capacity
    }
    shares = {}
    while weights:
        proposed = {
            child: (budget - sum(shares.values()))
            * weights[child]
            / sum(weights.values())
            for child in weights
        }
        shares |= {
            child: capacity[child]
            for child in proposed
            if proposed[child] > capacity[child]
        } or proposed
        weights = {
            child: weight for child, weight in weights.items() if child not in shares
        }
    subtree_budgets = [
        reference_budgets(supply, config, share, child)
        for child, share in shares.items()
    ]
    return {
        leaf: share for subtree in subtree_budgets for leaf, share in subtree.items()
    }


def test_query_meets_each_leaf_budget_within_one_document(spark, medium):
    domain_by_source = {
        source: name for name, sources in DOMAINS.items() for source in sources
    }
    supply, max_doc_tokens = Counter(), Counter()
    for text, lang, source in read_parquet_rows(
        medium, "documents", "text", "lang", "source"
    ):
        leaf = domain_by_source.get(source, "web"), lang, source
        supply[leaf] += len(split_words(text))
        max_doc_tokens[leaf] = max(max_doc_tokens[leaf], len(split_words(text)))
    mixture_df = training_mixture(spark, medium)
    sampled_tokens = Counter()
    for row in mixture_df.collect():
        sampled_tokens[(row.domain, row.lang, row.source), row.epoch] += row.n_tokens
    for leaf, budget in reference_budgets(
        supply, MIXTURE_CONFIG, supply.total()
    ).items():
        assert (
            -1
            < sampled_tokens[leaf, 0] + sampled_tokens[leaf, 1] - budget
            < max_doc_tokens[leaf]
        )
        assert sampled_tokens[leaf, 1] == 0 or sampled_tokens[leaf, 0] == supply[leaf]
    assert {epoch for _, epoch in +sampled_tokens} == {0, 1}
    assert not uses_python_udf(mixture_df)


@pytest.mark.parametrize(
    ("total", "weights", "expected"),
    [
        (40, {}, [10, 10, 20]),
        (200, {}, [10, 90, 100]),
        (400, {}, [10, 100, 290]),
        (5000, {}, [10, 100, 1000]),
        (40, {"lang": {"en": 3}, "source": {"a": 9, ("de", "a"): 4}}, [8, 2, 30]),
        (200, {"source": {"b": 0}}, [10, 0, 190]),
    ],
)
def test_unused_budget_is_redistributed_to_siblings_first(
    spark, total, weights, expected
):
    leaves = [(["de", "a"], 10), (["de", "b"], 100), (["en", None], 1000)]
    config = MixtureConfig(
        ("lang", "source"), weights, total_tokens=total, max_epochs=1
    )
    actual = allocate_leaf_budgets(
        create_df(spark, leaves, "leaf array<string>, supply long"), config
    ).collect()
    assert [
        sum(row.budget for row in actual if row.leaf == leaf) for leaf, _ in leaves
    ] == expected


def test_budgets_match_reference_when_siblings_span_multiple_tasks(spark, as_if_large):
    supply = {("en", f"host{i}"): 1 + i * 37 % 90 for i in range(40)}
    supply |= {("de", "host0"): 700, ("de", None): 5, (None, "host1"): 5}
    config = MixtureConfig(
        ("lang", "source"),
        {"lang": {"en": 4}, "source": {"host3": 6, "host7": 0.5}},
        total_tokens=3000,
    )
    leaves_df = create_df(
        spark,
        [(list(leaf), n_tokens) for leaf, n_tokens in supply.items()],
        "leaf array<string>, supply long",
    )
    actual = {
        tuple(row.leaf): row.budget
        for row in allocate_leaf_budgets(leaves_df, config).collect()
    }
    assert actual == pytest.approx(reference_budgets(supply, config, 3000), abs=0.5)


def test_larger_budget_extends_sample_with_same_seed(spark):
    docs_df = create_df(
        spark,
        [(doc_id, "word", "a") for doc_id in range(100)],
        "doc_id long, text string, source string",
    )

    def collect_sample(df, **settings):
        mixture_df = mix_sources(
            df, MixtureConfig(("source",), max_epochs=3, **settings), tokens=F.lit(2)
        )
        return set(collect_sorted_rows(mixture_df, "doc_id", "epoch"))

    small_sample = collect_sample(docs_df, total_tokens=59)
    large_sample = collect_sample(docs_df.repartition(7), total_tokens=100)
    second_epoch_ids = {
        doc_id
        for doc_id, epoch in collect_sample(docs_df, total_tokens=260)
        if epoch == 1
    }
    assert (len(small_sample), len(large_sample), len(second_epoch_ids)) == (30, 50, 30)
    assert small_sample < large_sample
    assert second_epoch_ids != {doc_id for doc_id, _ in small_sample}
    assert collect_sample(docs_df, total_tokens=59, seed=1) != small_sample


def test_null_source_is_a_leaf_and_duplicate_rows_are_kept(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "c " * 50_000, "x"),
        (2, None, "x"),
        (3, " ", "y"),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, source string")
    mixture_df = mix_sources(docs_df, MixtureConfig(("source",), total_tokens=10**9))
    expected = [
        (1, 0, 2),
        (1, 0, 2),
        (1, 1, 2),
        (1, 1, 2),
        (None, 0, 50_000),
        (None, 1, 50_000),
    ]
    assert collect_sorted_rows(mixture_df, "doc_id", "epoch", "n_tokens") == expected


@pytest.mark.parametrize(
    "settings",
    [{"max_epochs": 0}, {"weights": {"other": {}}}, {"weights": {"lang": {"en": -1}}}],
)
def test_invalid_config_is_rejected(settings):
    with pytest.raises(ValueError):
        MixtureConfig(("lang",), **settings)


def test_sample_is_prefix_of_each_leaf_sorted_by_epoch_and_hash(spark):
    """Also covers non-string level columns and weight keys."""
    rows = [
        (i, "w " * (i * 7 % 23), i % 4 == 0, [0, 1, None][i % 3]) for i in range(240)
    ]
    docs_df = create_df(
        spark, rows, "doc_id long, text string, vetted boolean, source int"
    )
    config = MixtureConfig(
        ("vetted", "source"),
        {"vetted": {True: 2}, "source": {0: 9, None: 3}},
        2000,
        max_epochs=3,
        seed=5,
    )
    epoch_hashes = F.array(
        *(
            F.xxhash64(F.lit(5), F.lit(epoch).cast("long"), document_key())
            for epoch in range(3)
        )
    )
    docs_by_leaf = defaultdict(list)
    for row in docs_df.withColumn("draws", epoch_hashes).filter("text != ''").collect():
        docs_by_leaf[row.vetted, row.source].append(
            (row.doc_id, len(split_words(row.text)), row.draws)
        )

    expected, supply = [], {
        leaf: sum(n_tokens for _, n_tokens, _ in leaf_docs)
        for leaf, leaf_docs in docs_by_leaf.items()
    }
    for leaf, budget in reference_budgets(supply, config, 2000).items():
        candidates = sorted(
            (epoch, hashes[epoch], doc_id, n_tokens)
            for doc_id, n_tokens, hashes in docs_by_leaf[leaf]
            for epoch in range(3)
        )
        remaining_budget = round(budget)
        for epoch, _, doc_id, n_tokens in candidates:
            expected += [(doc_id, epoch)] * (remaining_budget > 0)
            remaining_budget -= n_tokens
    assert collect_sorted_rows(
        mix_sources(docs_df, config), "doc_id", "epoch"
    ) == sort_rows(expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
