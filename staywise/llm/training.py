"""Shared helpers for the two text classifiers: size-limited training samples and softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.ordered import SkewAwareWindow
from staywise.session import literal_table

SAMPLE_SORT_KEYS = [("draw", "ascending"), ("label", "ascending")]


@dataclass(frozen=True)
class SampleLimits:
    """Limits for a training sample: at most `max_rows` distinct, untruncated texts totalling at most `max_bytes`."""

    max_rows: int = 5_000
    max_bytes: int = 24 << 20
    seed: int = 0


def collect_training_sample(
    docs: DataFrame, limits: SampleLimits, labels: DataFrame | None = None
) -> pa.Table:
    """Collect the result of `draw_sample` to the driver, sorted by sampling hash (`draw`) and `label`."""
    return draw_sample(docs, limits, labels).toArrow().sort_by(SAMPLE_SORT_KEYS)


def draw_sample(
    docs: DataFrame, limits: SampleLimits, labels: DataFrame | None = None
) -> DataFrame:
    """Sample `text` and `label` rows by a seeded hash of the text, so the result is independent of IDs and row order.

    The label comes from `labels`, joined on `doc_id`, if given, and otherwise from `docs`. Labels are sampled
    round-robin, so all examples of a rare label are taken before a common label gets more. Selection uses only
    hashes and sizes, and only the selected texts are fetched.
    """
    hashed = docs.withColumn("draw", F.xxhash64(F.lit(limits.seed), "text"))
    sizes = hashed.withColumn("n_bytes", F.octet_length("text")).drop("text")
    candidates = (
        (sizes if labels is None else sizes.join(labels, "doc_id"))
        .select("draw", "label", "n_bytes")
        .distinct()
    )
    ranked = (
        SkewAwareWindow.sliced(candidates, ["label"], ["draw"])
        .sum_before(turn=F.lit(1))
        .result()
    )
    selected_rows = []
    remaining_bytes = limits.max_bytes
    for row in ranked.orderBy("turn", "draw", "label").take(limits.max_rows):
        if row.n_bytes <= remaining_bytes:
            selected_rows.append((row.draw, row.label))
            remaining_bytes -= row.n_bytes
    sample_keys = literal_table(
        docs.sparkSession,
        selected_rows,
        f"draw long, label {dict(candidates.dtypes)['label']}",
    )
    return (
        hashed.select("draw", "text").join(F.broadcast(sample_keys), "draw").distinct()
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
