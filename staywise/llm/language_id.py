"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample by
follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., 2013), and the softmax
temperature is calibrated on a held-out split of that sample (Guo et al., 2017).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import group_sums, to_struct_array
from staywise.llm.columns import expand_struct
from staywise.llm.texts import (
    SparseRows,
    iter_batch_slices,
    make_batched_udf,
    hash_char_ngrams,
    limit_arrow_batch_size,
)
from staywise.llm.training import SAMPLE_SORT_KEYS, SampleLimits, draw_sample, softmax

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
NGRAM_ORDERS = (1, 2, 3)
BUCKET_BITS = 18
CALIBRATION_STRIDE = 5
TEMPERATURE_GRID = np.geomspace(0.02, 20, 301)


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. The per-coordinate learning rate is `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.05
    epochs: int = 2


@dataclass(frozen=True)
class LanguageModel:
    """A sparse language classifier. `values` holds the non-zero weights and `cells` their flat indices in `weights`."""

    languages: list[str]
    idf: np.ndarray
    cells: np.ndarray
    values: np.ndarray
    temperature: float = 1.0

    @functools.cached_property
    def weights(self) -> np.ndarray:
        """The dense weight matrix: one column per language, one row per hash bucket and a final row of intercepts."""
        matrix = np.zeros((len(self.idf) + 1, len(self.languages)), np.float32)
        matrix.put(self.cells, self.values)
        return matrix

    def logits(self, texts: pa.Array) -> np.ndarray:
        features = _tf_idf(texts, self.idf)
        weighted_features = (
            self.weights.take(features.buckets, axis=0) * features.values[:, None]
        )
        return group_sums(weighted_features, features.counts) + self.weights[-1]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = (
                pc.match_substring_regex(texts, LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            probs = softmax(self.logits(texts)[has_letter] / self.temperature)
            predictions[has_letter], scores[has_letter] = np.array(
                self.languages, object
            )[probs.argmax(axis=1)], probs.max(axis=1)
        return to_struct_array(lang_pred=predictions, score=scores)


def fit_language_model(
    labelled_docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    params: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows with a null `lang` or no letters.

    Training on the bounded sample runs on an executor, so the driver receives the weights but no texts or features.
    """
    limit_arrow_batch_size(labelled_docs)
    examples = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    idf = _inverse_document_frequencies(examples.select("text"))
    sample = draw_sample(examples.selectExpr("text", "lang AS label"), limits)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample_batches := list(batches):
            model = _fit_sample(
                pa.Table.from_batches(sample_batches).sort_by(SAMPLE_SORT_KEYS),
                idf,
                params,
                limits.seed,
            )
            languages = pa.array(
                [model.languages], pa.list_(sample_batches[0]["label"].type)
            )
            weights = {
                "cells": [model.cells.tobytes()],
                "values": [model.values.tobytes()],
            }
            yield pa.record_batch(
                {"languages": languages, **weights, "temperature": [model.temperature]}
            )

    schema = f"languages array<{dict(sample.dtypes)['label']}>, cells binary, values binary, temperature double"
    model_rows = sample.repartition(1).mapInArrow(fit_partition, schema).collect()
    languages, cells, values, temperature = (
        model_rows[0] if model_rows else ([], b"", b"", 1.0)
    )
    weights = np.frombuffer(cells, np.uint32), np.frombuffer(values, np.float32)
    return LanguageModel(languages, idf, *weights, temperature)


def _fit_sample(
    sample: pa.Table, idf: np.ndarray, params: FtrlParams, seed: int
) -> LanguageModel:
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    texts = sample["text"].combine_chunks()

    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label)[
                CALIBRATION_STRIDE - 1 :: CALIBRATION_STRIDE
            ]
        ] = True
    train_texts = texts.filter(~is_holdout)
    holdout_texts = texts.filter(is_holdout)
    features = [
        row
        for batch_slice in iter_batch_slices(train_texts)
        for row in _tf_idf(train_texts[batch_slice], idf)
    ]
    weights = _fit_ftrl(features, labels[~is_holdout], len(languages), params, seed)
    model = LanguageModel(
        languages.tolist(),
        idf,
        np.flatnonzero(weights).astype(np.uint32),
        weights[weights != 0],
    )
    if not len(holdout_texts):
        return model
    logits = np.concatenate(
        [
            model.logits(holdout_texts[batch_slice])
            for batch_slice in iter_batch_slices(holdout_texts)
        ]
    )
    return replace(model, temperature=fit_temperature(logits, labels[is_holdout]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its calibrated probability `score`, using only `text` and without a shuffle.

    A text that is null or has no letters gets `UNDETERMINED` with score 0, as does every text if the model
    had no training data. Ties between languages are broken alphabetically.
    """
    limit_arrow_batch_size(docs)
    # Copy the model to leave out the cached dense matrix. Spark broadcasts it once, as with any closure of this size.
    return expand_struct(
        docs,
        make_batched_udf(replace(model).predict, "lang_pred string, score double")(
            "text"
        ),
    )


def _term_counts(texts: pa.Array) -> SparseRows:
    return SparseRows.count(
        [hash_char_ngrams(pc.utf8_lower(texts), NGRAM_ORDERS, BUCKET_BITS)], BUCKET_BITS
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors with sublinear term frequencies."""
    term_counts = _term_counts(texts)
    values = (1 + np.log(term_counts.values)) * idf[term_counts.buckets]
    norms = np.sqrt(group_sums(values**2, term_counts.counts)).astype(np.float32)
    return replace(term_counts, values=values / np.repeat(norms, term_counts.counts))


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-partition bucket counts. An extra final bucket holds the document count."""
    n_buckets = 1 << BUCKET_BITS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for batch_slice in iter_batch_slices(batch["text"]):
                np.add.at(counts, _term_counts(batch["text"][batch_slice]).buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    totals = (
        texts.mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(n_buckets + 1)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_ftrl(
    features: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_labels: int,
    params: FtrlParams,
    seed: int,
) -> np.ndarray:
    """Fit weights with FTRL-Proximal, deriving each in closed form from the paper's accumulators z and sqrt(n)."""
    intercept_index = 1 << BUCKET_BITS
    z_state, sqrt_n_state = np.zeros((2, intercept_index + 1, n_labels), np.float32)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -params.l1, params.l1) - z) / (
            (params.beta + sqrt_n) / params.alpha + params.l2
        )

    rng = np.random.default_rng(seed)
    for _ in range(params.epochs):
        for index in rng.permutation(len(labels)):
            buckets, values = features[index]
            buckets = np.append(buckets, intercept_index)
            values = np.append(values, np.float32(1))
            z, sqrt_n = z_state.take(buckets, axis=0), sqrt_n_state.take(
                buckets, axis=0
            )
            weights = compute_weights(z, sqrt_n)
            errors = softmax(values @ weights)
            errors[labels[index]] -= 1
            gradient = np.outer(values, errors)
            sqrt_n_state[buckets] = new_sqrt_n = np.sqrt(sqrt_n**2 + gradient**2)
            z_state[buckets] = (
                z + gradient - (new_sqrt_n - sqrt_n) / params.alpha * weights
            )
    return compute_weights(z_state, sqrt_n_state)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    A log-normal prior centred on 1 keeps the optimum finite when every example is classified correctly.
    """

    def loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        log_loss = np.sum(
            np.logaddexp.reduce(scaled_logits, axis=1)
            - scaled_logits[np.arange(len(labels)), labels]
        )
        return log_loss + np.log(temperature) ** 2 / 2

    return float(min(TEMPERATURE_GRID, key=loss))
