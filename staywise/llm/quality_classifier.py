"""A quality classifier on supervised subword embeddings (Joulin et al., 2017).

Words, word pairs and character n-grams are hashed to rows of an embedding table. A document is the mean of its
rows, and a softmax layer turns that into the chances of the two labels. Case and punctuation are kept, since
they tell much of what is junk, and every repeat of a word pair also hits one common row, since a mean cannot
otherwise see that a text loops. Both layers are fitted by stochastic gradient descent on a bounded sample.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    distinct_counts,
    group_sums,
    hash_windows,
    mix_hash,
    to_struct_array,
)
from staywise.llm.columns import text_or_empty, expand_struct
from staywise.llm.texts import (
    SparseRows,
    TextBlock,
    iter_batch_slices,
    make_batched_udf,
    hash_char_ngrams,
    limit_arrow_batch_size,
)
from staywise.llm.training import SampleLimits, softmax, collect_training_sample

CHAR_NGRAM_ORDERS = (1, 2, 3)
BUCKET_BITS = 19


@dataclass(frozen=True)
class SgdParams:
    """Embedding size and SGD hyperparameters. Learning rates decay linearly to zero. Training processes `steps`
    examples regardless of the sample size, and the sample is reshuffled for each epoch.
    """

    dimensions: int = 8
    steps: int = 15_000
    embedding_rate: float = 50.0
    output_rate: float = 0.05
    damping: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    embeddings: np.ndarray
    output: np.ndarray
    intercepts: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    sgd: SgdParams = SgdParams(),
) -> QualityModel:
    """Train the classifier on `text` from `docs` and `label` from `labels`, joined on `doc_id`.

    Null IDs and labels other than 0 and 1 are ignored. Null text is treated as empty, and duplicates count once.
    """
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .select("doc_id", F.col("label").cast("int"))
        .distinct()
    )
    sample = collect_training_sample(
        docs.select("doc_id", text_or_empty().alias("text")),
        sample_limits,
        valid_labels,
    )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    ngram_counts = (
        row
        for rows in iter_batch_slices(texts)
        for row in SparseRows.count(_hash_ngrams(texts[rows]), BUCKET_BITS)
    )
    return _descend(
        [(buckets, counts / counts.sum()) for buckets, counts in ngram_counts],
        targets,
        sgd,
        sample_limits.seed,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`, which is 1 when the score is at least 0.5.

    Reads only `text` and requires no shuffle. Null text is scored as empty. A model trained on an empty sample
    scores every text as 0.5.
    """
    # Mean pooling and the output layer are both linear, so tasks only need each bucket's log-odds contribution.
    bucket_log_odds = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    base_log_odds = model.intercepts[1] - model.intercepts[0]

    def score_batch(texts: pa.Array) -> pa.StructArray:
        ngrams = _hash_ngrams(texts)
        totals = sum(
            group_sums(bucket_log_odds.take(buckets).sum(axis=0), counts)
            for buckets, counts in ngrams
        )
        log_odds = base_log_odds + totals / sum(
            len(buckets) * counts for buckets, counts in ngrams
        )
        scores = (1 + np.tanh(log_odds / 2)) / 2
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))

    limit_arrow_batch_size(docs)
    return expand_struct(
        docs, make_batched_udf(score_batch, "score double, predicted int")("text")
    )


def _hash_ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return, for each feature type, a 2D array of hash buckets and the number of its columns per text."""
    block = TextBlock(texts)
    words = block.words()
    hashes = block.hashes(words)
    bigrams = hash_windows(hashes, words.counts, 2)[0]
    n_bigrams = np.maximum(words.counts - 1, 0)
    n_repeats = n_bigrams - distinct_counts(bigrams, n_bigrams)
    word_ngrams = [
        (mix_hash(hashes), words.counts),
        (bigrams, n_bigrams),
        (np.zeros(n_repeats.sum(), np.uint64), n_repeats),
    ]
    return [
        hash_char_ngrams(texts, CHAR_NGRAM_ORDERS, BUCKET_BITS),
        *(
            ((values >> (64 - BUCKET_BITS)).astype(np.uint32)[None], counts)
            for values, counts in word_ngrams
        ),
    ]


def _descend(
    features: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    sgd: SgdParams,
    seed: int,
) -> QualityModel:
    """Run SGD with a batch size of 1. Per-embedding AdaGrad rates prevent frequent n-grams from dominating."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, sgd.dimensions), np.float32)
    squared_gradients = np.full(1 << BUCKET_BITS, sgd.damping, np.float32)
    output = rng.normal(0, sgd.dimensions**-0.5, (sgd.dimensions, 2)).astype(np.float32)
    intercepts = np.zeros(2, np.float32)
    n_epochs = math.ceil(sgd.steps / max(len(labels), 1))
    example_order = [
        example for _ in range(n_epochs) for example in rng.permutation(len(labels))
    ][: sgd.steps]
    for step, example in enumerate(example_order):
        buckets, frequencies = features[example]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        errors = softmax(hidden @ output + intercepts)
        errors[labels[example]] -= 1
        hidden_grad = output @ errors
        squared_gradients[buckets] = accumulated = squared_gradients.take(
            buckets
        ) + frequencies**2 * (hidden_grad @ hidden_grad)
        decay = 1 - step / len(example_order)
        embeddings[buckets] = vectors - np.outer(
            frequencies / np.sqrt(accumulated), decay * sgd.embedding_rate * hidden_grad
        )
        output -= (
            decay * sgd.output_rate * np.outer(hidden, errors) / (1 + hidden @ hidden)
        )
        intercepts -= decay * sgd.output_rate * errors
    return QualityModel(embeddings, output, intercepts)
