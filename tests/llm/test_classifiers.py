from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staywise.llm.language_id import (
    fit_temperature,
    fit_language_model,
    identify_languages,
)
from staywise.llm.quality_classifier import fit_quality_model, score_quality
from staywise.llm.queries import (
    held_out,
    predicted_languages,
    quality_scores,
    read_table,
)
from staywise.llm.training import SampleLimits, softmax, collect_training_sample
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    read_parquet_rows,
    collect_sorted_rows,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def language_model(spark, small):
    return fit_language_model(read_table(spark, small, "documents"))


def test_held_out_language_predictions_are_accurate_and_calibrated(run, medium):
    true_labels = dict(read_parquet_rows(medium, "documents", "doc_id", "lang"))
    rows = run(predicted_languages, medium).to_pylist()
    expected = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    assert {row["doc_id"]: row["held_out"] for row in rows} == expected
    held_out_rows = [row for row in rows if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out_rows]
    )
    assert accuracy > 0.98
    assert abs(np.mean([row["score"] for row in held_out_rows]) - accuracy) < 0.03


def test_quality_classifier_meets_per_class_recall_on_held_out_documents(run, medium):
    true_labels = dict(read_parquet_rows(medium, "labels", "doc_id", "quality"))
    held_out_rows = [
        row for row in run(quality_scores, medium).to_pylist() if row["held_out"]
    ]
    for label, min_recall in ((0, 0.75), (1, 0.97)):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in held_out_rows
                    if true_labels.get(row["doc_id"]) == label
                ]
            )
            > min_recall
        )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in held_out_rows
    )


@pytest.mark.parametrize("query", [predicted_languages, quality_scores])
def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, small, tmp_path, query
):
    overrides = {
        "documents": {
            "lang": F.when(held_out(), "xx").otherwise(F.col("lang")),
            "source": F.lit("other"),
        },
        "labels": {
            "quality": F.when(held_out(), 1 - F.col("quality")).otherwise(
                F.col("quality")
            )
        },
    }
    for table, columns in overrides.items():
        read_table(spark, small, table).withColumns(columns).repartition(
            3
        ).write.parquet(f"{tmp_path}/{table}.parquet")
    assert_same_rows(
        query(spark, str(tmp_path)).toArrow(),
        query(spark, small).toArrow(),
        tolerance=1e-6,
    )


def test_texts_without_letters_are_undetermined(spark, language_model):
    texts = [*EDGE_CASE_TEXTS, "日本語", "²Ⅷ_", "der die und " * 100_000, "x"]
    predictions = identify_languages(
        create_df(spark, [(None, text) for text in texts]), language_model
    ).collect()
    assert len(predictions) == len(texts)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in language_model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_batched_logits_match_single_text_logits(language_model):
    texts = ["the", "", "und der", "é"]
    unbatched_logits = np.concatenate(
        [language_model.logits(pa.array([text])) for text in texts]
    )
    np.testing.assert_allclose(
        language_model.logits(pa.array(texts)), unbatched_logits, rtol=1e-6
    )


def test_regularization_produces_sparse_weights(language_model):
    seen_features = language_model.idf < language_model.idf.max()
    assert 0 < np.mean(language_model.weights[:-1][seen_features] != 0) < 0.8
    assert not language_model.weights[:-1][~seen_features].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_training_sample_respects_limits_and_keeps_rare_label(spark):
    rows = [(generate_text(i, 10), "rare" if i < 3 else "common") for i in range(100)]
    examples_df = create_df(
        spark,
        [*rows, *rows, (generate_text(0, 10_000), "rare")],
        "text string, label string",
    )
    sample = collect_training_sample(
        examples_df, SampleLimits(max_rows=20, max_bytes=1000)
    ).to_pydict()
    assert sample["label"].count("rare") == 3
    assert len(set(sample["text"])) == len(sample["text"]) <= 20
    assert 900 < sum(map(len, sample["text"])) <= 1000


def test_models_handle_unlabelled_and_single_class_data(spark):
    schema = "doc_id long, text string, lang string, label int"
    unlabelled_df = create_df(
        spark, [(1, "some text", None, None), (None, None, None, 7)], schema
    )
    assert (
        collect_sorted_rows(
            identify_languages(unlabelled_df, fit_language_model(unlabelled_df)),
            "lang_pred",
        )
        == [("und",)] * 2
    )
    scored_df = score_quality(
        unlabelled_df, fit_quality_model(unlabelled_df, unlabelled_df)
    )
    assert collect_sorted_rows(scored_df, "score", "predicted") == [(0.5, 1)] * 2
    single_class_df = create_df(
        spark,
        [
            (*row, "en", 0)
            for row in enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)])
        ],
        schema,
    )
    predictions_df = identify_languages(
        single_class_df, fit_language_model(single_class_df)
    )
    assert set(collect_sorted_rows(predictions_df, "lang_pred", "score")) == {
        ("en", 1),
        ("und", 0),
    }
    scores = dict(
        collect_sorted_rows(
            score_quality(
                single_class_df, fit_quality_model(single_class_df, single_class_df)
            ),
            "text",
            "score",
        )
    )
    assert max(scores.values()) < 0.1 and scores[None] == scores[""]


def test_fit_language_model_does_not_collect_text_to_driver(spark, small, monkeypatch):
    docs_df = read_table(spark, small, "documents")
    collected_columns = set()

    def spy_on(action):
        return lambda df: collected_columns.update(df.columns) or action(df)

    for name in ("toArrow", "toPandas", "collect"):
        monkeypatch.setattr(type(docs_df), name, spy_on(getattr(type(docs_df), name)))
    assert fit_language_model(docs_df).languages
    assert collected_columns and "text" not in collected_columns
