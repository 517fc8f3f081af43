"""Test the language and quality classifiers against loop-based reference features, weight updates and scores."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from staywise.llm.language_id import (
    TEMPERATURE_GRID,
    FtrlParams,
    fit_language_model,
    identify_languages,
)
from staywise.llm.quality_classifier import SgdParams, fit_quality_model, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    collect_sorted_rows,
    split_words,
)

GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


def mix_hash(value: int) -> int:
    value = (value + GOLDEN) % 2**64
    value = (value ^ value >> 30) * FIRST_MIXER % 2**64
    value = (value ^ value >> 27) * SECOND_MIXER % 2**64
    return value ^ value >> 31


def count_char_buckets(text: str, bits: int) -> Counter:
    padded, buckets = f"   {text}   ", Counter()
    for start in range(len(text) + 3):
        ngram_hash = 1
        for character in padded[start : start + 3]:
            ngram_hash = (
                ((ngram_hash ^ ngram_hash >> 15) + ord(character)) * 0x9E3779B1 % 2**32
            )
            buckets[ngram_hash >> 32 - bits] += 1
    return buckets


def count_word_buckets(text: str, bits: int) -> Counter:
    word_hashes = []
    for word in map(str.encode, split_words(text)):
        chunk_hashes = [
            mix_hash(int.from_bytes(word[offset : offset + 8], "little"))
            for offset in range(0, len(word), 8)
        ]
        word_hashes.append(
            len(word)
            + sum(
                mix_hash(chunk_hash + i * GOLDEN)
                for i, chunk_hash in enumerate(chunk_hashes)
            )
        )
    bigram_hashes = [
        first * FIRST_MIXER + second
        for first, second in itertools.pairwise(word_hashes)
    ]
    repeated_bigrams = Counter({0: len(bigram_hashes) - len(set(bigram_hashes))})
    return (
        Counter(mix_hash(value) >> 64 - bits for value in word_hashes + bigram_hashes)
        + repeated_bigrams
    )


def softmax(logits) -> list[float]:
    exp_logits = [math.exp(logit - max(logits)) for logit in logits]
    return [value / sum(exp_logits) for value in exp_logits]


def collect_in_hash_order(docs_df, label_column: str) -> list[tuple]:
    return (
        docs_df.orderBy(F.xxhash64(F.lit(0), "text"))
        .select("text", label_column)
        .collect()
    )


def test_language_scores_match_reference_tf_idf_and_ftrl(spark):
    suffixes = {"de": "ß ", "en": "TH ", "fr": "é "}
    rows = [
        (generate_text(seed, 6).replace(" ", suffixes[lang], seed % 4), lang)
        for seed, lang in enumerate([*suffixes] * 11)
    ]
    docs_df = create_df(spark, rows, schema := "text string, lang string")
    doc_freq = Counter(
        bucket for text, _ in rows for bucket in count_char_buckets(text.lower(), 18)
    )
    ftrl = FtrlParams()
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def extract_features(text: str) -> dict:
        tf_idf = {
            bucket: (1 + math.log(count))
            * (1 + math.log((1 + len(rows)) / (1 + doc_freq[bucket])))
            for bucket, count in count_char_buckets(text.lower(), 18).items()
        }
        return {
            bucket: value / math.hypot(*tf_idf.values())
            for bucket, value in tf_idf.items()
        } | {"intercept": 1}

    def compute_weight(key: tuple) -> float:
        thresholded = math.copysign(max(abs(z[key]) - ftrl.l1, 0), z[key])
        return -thresholded / (
            (ftrl.beta + math.sqrt(grad_sq_sums[key])) / ftrl.alpha + ftrl.l2
        )

    def predict(text: str, temperature: float = 1.0) -> dict[str, float]:
        features = extract_features(text).items()
        logits = [
            sum(value * compute_weight((bucket, lang)) for bucket, value in features)
            / temperature
            for lang in suffixes
        ]
        return dict(zip(suffixes, softmax(logits)))

    sample = collect_in_hash_order(docs_df, "lang")
    holdout_rows = [
        row
        for lang in suffixes
        for row in [row for row in sample if row.lang == lang][4::5]
    ]
    train_rows = [row for row in sample if row not in holdout_rows]
    rng = np.random.default_rng(0)
    for text, label in (
        train_rows[i]
        for _ in range(ftrl.epochs)
        for i in rng.permutation(len(train_rows))
    ):
        for (lang, prob), (bucket, value) in itertools.product(
            predict(text).items(), extract_features(text).items()
        ):
            key, gradient = (bucket, lang), (prob - (lang == label)) * value
            sigma = (
                math.sqrt(grad_sq_sums[key] + gradient**2)
                - math.sqrt(grad_sq_sums[key])
            ) / ftrl.alpha
            z[key] += gradient - sigma * compute_weight(key)
            grad_sq_sums[key] += gradient**2

    def compute_loss(temperature: float) -> float:
        return math.log(temperature) ** 2 / 2 - sum(
            math.log(predict(text, temperature)[lang]) for text, lang in holdout_rows
        )

    model = fit_language_model(docs_df)
    best_temperature = min(TEMPERATURE_GRID, key=compute_loss)
    assert model.temperature == best_temperature and model.values.all()
    for row in identify_languages(
        create_df(spark, [*rows, ("ÉCOLE 😀 école", None)], schema), model
    ).collect():
        lang, prob = max(
            predict(row.text, best_temperature).items(), key=lambda item: item[1]
        )
        assert (row.lang_pred, row.score) == (lang, pytest.approx(prob, abs=1e-4))

    zero_weight_model = replace(model, cells=model.cells[:0], values=model.values[:0])
    assert set(
        collect_sorted_rows(
            identify_languages(docs_df, zero_weight_model), "lang_pred", "score"
        )
    ) == {("de", 1 / 3)}


def test_quality_scores_match_reference_sgd(spark):
    rows = [
        (seed, generate_text(seed, 8) + " BUY now" * (seed % 3), int(seed % 3 == 0))
        for seed in range(14)
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, label int")
    sgd = SgdParams(dimensions=4, steps=50)
    rng = np.random.default_rng(0)
    output_weights, intercepts = rng.normal(0, 0.5, (4, 2)), np.zeros(2)
    embeddings = defaultdict(lambda: np.zeros(4))
    grad_sq_sums = defaultdict(lambda: sgd.damping)

    def forward(text: str) -> tuple[dict, np.ndarray, list[float]]:
        counts = count_char_buckets(text, 19) + count_word_buckets(text, 19)
        frequencies = {
            bucket: count / counts.total() for bucket, count in counts.items()
        }
        hidden = sum(
            frequency * embeddings[bucket] for bucket, frequency in frequencies.items()
        )
        return frequencies, hidden, softmax(hidden @ output_weights + intercepts)

    sample = collect_in_hash_order(docs_df, "label")
    for step, i in zip(
        range(sgd.steps), (i for _ in range(4) for i in rng.permutation(14))
    ):
        frequencies, hidden, probs = forward(sample[i].text)
        errors = probs - np.eye(2)[sample[i].label]
        lr_scale = 1 - step / sgd.steps
        for bucket, frequency in frequencies.items():
            gradient = frequency * output_weights @ errors
            grad_sq_sums[bucket] += gradient @ gradient
            embeddings[bucket] -= (
                lr_scale
                * sgd.embedding_rate
                * gradient
                / math.sqrt(grad_sq_sums[bucket])
            )
        output_weights -= (
            lr_scale
            * sgd.output_rate
            * np.outer(hidden, errors)
            / (1 + hidden @ hidden)
        )
        intercepts -= lr_scale * sgd.output_rate * errors

    texts_df = create_df(
        spark, [*(row[:2] for row in rows), *enumerate(EDGE_CASE_TEXTS)]
    )
    scores = dict(
        collect_sorted_rows(
            score_quality(texts_df, fit_quality_model(docs_df, docs_df, sgd=sgd)),
            "text",
            "score",
        )
    )
    assert scores == pytest.approx(
        {text: forward(text or "")[2][1] for text in scores}, abs=1e-4
    )
    assert max(scores.values()) - min(scores.values()) > 0.5
