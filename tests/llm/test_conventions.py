"""Contract tests for how every operator handles empty input and extra input columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staywise.llm.decontamination import find_contamination
from staywise.llm.jaccard_join import group_near_duplicates
from staywise.llm.language_id import fit_language_model, identify_languages
from staywise.llm.line_dedup import deduplicate_lines
from staywise.llm.mixing import MixtureConfig, mix_sources
from staywise.llm.personal_data import find_personal_data
from staywise.llm.quality_classifier import fit_quality_model, score_quality
from staywise.llm.quality_rules import apply_quality_rules
from staywise.llm.token_counts import count_tokens, plain_text_sections
from tests.llm.support import create_df, generate_text, collect_sorted_rows

SCHEMA = "doc_id long, text string, lang string, source string, label int"
OPERATORS = {
    "near duplicates": group_near_duplicates,
    "token counts": lambda df: count_tokens(df, plain_text_sections()),
    "quality rules": apply_quality_rules,
    "mixing": lambda df: mix_sources(df, MixtureConfig(("lang", "source"))),
    "language": lambda df: identify_languages(df, fit_language_model(df)),
    "personal data": find_personal_data,
    "line dedup": deduplicate_lines,
    "decontamination": lambda df: find_contamination(
        df, df.withColumn("item_id", F.col("doc_id"))
    ),
    "quality classifier": lambda df: score_quality(df, fit_quality_model(df, df)),
}
INTERNAL_COLUMN_NAMES = """document _document _Found _findings _salt _slice size count words window shingle position digest
    line host leaf draw tokens profile""".split()


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_column_name_collisions(spark, name):
    operator = OPERATORS[name]
    empty_result_df = operator(create_df(spark, [], SCHEMA))
    assert empty_result_df.collect() == []

    docs_df = create_df(
        spark, [(i, generate_text(i % 2, 25), "en", "a", 1) for i in range(6)], SCHEMA
    )
    added_columns = [
        column for column in empty_result_df.columns if column not in docs_df.columns
    ]
    result_df = operator(
        docs_df.withColumns(
            dict.fromkeys([*INTERNAL_COLUMN_NAMES, *added_columns], F.lit("mine"))
        )
    )
    assert collect_sorted_rows(
        result_df, *empty_result_df.columns
    ) == collect_sorted_rows(operator(docs_df), *empty_result_df.columns)
    if passthrough_columns := [
        column for column in result_df.columns if column not in empty_result_df.columns
    ]:
        assert passthrough_columns == INTERNAL_COLUMN_NAMES and set(
            result_df.select(*passthrough_columns).first()
        ) == {"mine"}
