from __future__ import annotations

import re
from collections import Counter

import pytest

import corpus_pipeline
from staywise.llm.buckets import bucketed
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    collect_sorted_rows,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "all rights reserved by the made-up publisher"
BENCHMARK_ITEM = generate_text(1000, 40)


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    rows_with_length = [(*row, row[1] and len(row[1]) or 0) for row in rows]
    extra_columns = [
        f"'mine' AS {name}"
        for name in ("score", "rest", "n_dropped", "contaminated", "document", "epoch")
    ]
    create_df(spark, rows_with_length, SCHEMA).selectExpr(
        "*", *extra_columns
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline on a corpus with a test case for each stage and return each stage's stored output."""
    rows = [(doc_id, generate_text(doc_id, 100), "en", "src1") for doc_id in range(20)]
    rows += [
        (20, None, "en", "src1"),
        (21, "1 2 3", "en", "src1"),
        (22, generate_text(22, 50_000), None, None),
    ]
    rows += [
        (30, FOOTER, "en", "a"),
        *(
            (doc_id, f"{generate_text(doc_id, 50)}\n{FOOTER}", "en", "a")
            for doc_id in (31, 32)
        ),
    ]
    rows += [
        rows[0],
        (40, generate_text(1, 98), "en", "b"),
        (None, generate_text(41, 60), "en", "b"),
    ]
    rows += [(50, f"{generate_text(50, 60)} {BENCHMARK_ITEM}", "en", "b")]
    corpus_dir = tmp_path_factory.mktemp("pipeline")
    corpus_pipeline.run(
        spark, write_corpus(spark, corpus_dir, rows), f"{corpus_dir}/out"
    )
    paths = {"documents": "documents.parquet"} | {
        name: f"out/{name}" for name, _ in corpus_pipeline.STAGES
    }
    return {
        name: spark.read.parquet(f"{corpus_dir}/{path}") for name, path in paths.items()
    }


@pytest.mark.parametrize(
    ("before", "after", "removed"),
    [
        ("documents", "language_id", [20, 21]),
        ("language_id", "line_dedup", [30]),
        ("line_dedup", "near_duplicates", [0, 40]),
        ("near_duplicates", "decontamination", [50]),
    ],
)
def test_each_filter_removes_expected_rows_and_preserves_columns(
    stages, before, after, removed
):
    removed_df = (
        stages[before].select("doc_id").exceptAll(stages[after].select("doc_id"))
    )
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(removed_df, "doc_id")
    ] == removed
    assert stages[after].dtypes == stages["documents"].dtypes
    assert set(
        collect_sorted_rows(
            stages[after], "score", "rest", "n_dropped", "contaminated", "document"
        )
    ) == {("mine",) * 5}


def test_edits_propagate_to_downstream_stages(stages):
    docs_by_id = {row.doc_id: row for row in stages["decontamination"].collect()}
    assert docs_by_id[31].text == generate_text(31, 50) and docs_by_id[
        32
    ].text.endswith(FOOTER)
    assert all(
        row.n_chars == len(row.text) and row.lang == "en" for row in docs_by_id.values()
    )
    mixture_rows = stages["mixing"].collect()
    assert {row.epoch for row in mixture_rows} == {0, 1}
    assert all(row.text == docs_by_id[row.doc_id].text for row in mixture_rows)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    ("stage", "removed"),
    [
        ("line_dedup", [10]),
        ("near_duplicates", [4, 21]),
        ("decontamination", [30]),
        ("mixing", [0, 1, 2, 3]),
    ],
)
def test_downstream_stages_handle_edge_case_rows_in_isolation(
    spark, tmp_path, stage, removed
):
    texts = (
        dict(enumerate(EDGE_CASE_TEXTS))
        | {10: FOOTER}
        | {doc_id: f"{generate_text(doc_id, 9)}\n{FOOTER}" for doc_id in (11, 12)}
    )
    texts |= {
        20: generate_text(20, 50_000),
        21: generate_text(20, 49_000),
        30: BENCHMARK_ITEM,
        None: "no id",
    }
    rows = [
        (doc_id, text, None, None) for doc_id, text in [*texts.items(), (4, texts[4])]
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    output_rows = dict(corpus_pipeline.STAGES)[stage](
        spark, docs_df, corpus_dir
    ).collect()
    assert (
        sorted(
            (
                Counter(row[0] for row in rows)
                - Counter(row.doc_id for row in output_rows)
            ).elements()
        )
        == removed
    )
    edited_texts = {11: generate_text(11, 9)} if stage == "line_dedup" else {}
    assert all(
        row.text == (texts | edited_texts)[row.doc_id] and row.rest == "mine"
        for row in output_rows
    )


def test_text_with_uncertain_language_is_rejected(spark):
    """Each synthetic language has its own alphabet, and the uncertain text uses none of them."""
    alphabets = {
        "en": "abcdefghijklmnop",
        "el": "αβγδεζηθικλμνξοπ",
        "ru": "абвгдежзийклмноп",
    }
    translation_tables = {
        lang: str.maketrans(alphabets["en"], letters)
        for lang, letters in alphabets.items()
    }
    rows = [
        (doc_id, generate_text(doc_id, 60).translate(translation_tables[lang]), lang)
        for doc_id, lang in enumerate([*translation_tables] * 20)
    ]
    rows += [
        (100, generate_text(100, 60).translate(translation_tables["el"]), None),
        (101, "日本語の文章" * 20, None),
        (102, None, "en"),
    ]
    docs_df = create_df(spark, rows, "doc_id long, text string, lang string")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, "")
    assert dict(collect_sorted_rows(filtered_df, "doc_id", "lang")) == {
        row[0]: row[2] for row in rows[:60]
    } | {100: "el"}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_do_not_shuffle_text_of_bucketed_table(
    spark, tmp_path, capsys, as_if_large, stage
):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [
            (seed, f"{generate_text(seed, 30)}\n{FOOTER}", "en", "a")
            for seed in range(9)
        ],
    )
    with bucketed(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        f"{corpus_dir}/first stage",
        8,
    ) as docs_df:
        stage(spark, docs_df, corpus_dir).repartition(8, "doc_id").explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert (
        "Bucketed: true" in plan
        and shuffle_inputs
        and not any("text#" in columns for columns in shuffle_inputs)
    )
    assert spark.read.parquet(f"{corpus_dir}/first stage").count() == 9
    assert not spark.catalog.listTables(pattern="corpus_stage_*")


def test_bucketed_write_does_not_overwrite_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError), bucketed(
        create_df(spark, [(1, "text")]), str(tmp_path), 2
    ):
        pass
    assert (tmp_path / "notes.txt").read_text() == "mine"
