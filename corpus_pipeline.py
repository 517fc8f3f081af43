"""Build a training mixture from raw documents in five stages, each written to Parquet and read by the next.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder must contain `documents.parquet` and `benchmark.parquet`. Every stage except the last preserves
its input columns exactly, regardless of their names. All stages accept an empty table and process texts of any
length without truncation.
"""

from __future__ import annotations

import argparse
import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.buckets import bucket_count, bucketed
from staywise.llm.columns import WORD_PATTERN
from staywise.llm.decontamination import find_contamination
from staywise.llm.jaccard_join import drop_near_duplicates
from staywise.llm.language_id import (
    LETTER_PATTERN,
    fit_language_model,
    identify_languages,
)
from staywise.llm.line_dedup import deduplicate_lines
from staywise.llm.mixing import mix_sources
from staywise.llm.queries import MIXTURE_CONFIG, domain, read_documents, read_table
from staywise.session import build_session, scratch_folder

MIN_LANGUAGE_SCORE = 0.5


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a `rest` struct, which keeps a stage's output from overwriting input columns."""
    return docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))


def _unwrap_rows(
    wrapped_df: DataFrame, template_df: DataFrame, **overrides: Column
) -> DataFrame:
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")} | overrides
    return wrapped_df.select(
        *(
            columns.get(name, F.col("rest")[name]).alias(name)
            for name in template_df.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with no letters or a low language score, and fill a null `lang` with the prediction.

    If no document has a `lang` label to train on, only texts with no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER_PATTERN))
    accepted_df = identify_languages(_wrap_rows(docs), model).filter(
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unwrap_rows(accepted_df, docs, lang=F.coalesce("rest.lang", "lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and update `n_chars`. A document is dropped only if the removal leaves it with no words.

    Null and empty texts pass through unchanged.
    """
    has_dropped_lines = F.col("n_dropped") > 0
    deduped_df = deduplicate_lines(_wrap_rows(docs)).filter(
        ~has_dropped_lines | F.col("text").rlike(WORD_PATTERN)
    )
    return _unwrap_rows(
        deduped_df,
        docs,
        n_chars=F.when(has_dropped_lines, F.length("text")).otherwise(
            F.col("rest.n_chars")
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of any repeated rows.

    Null and empty texts are near nothing, and stay.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_rows(flagged_df.filter(~F.col("contaminated")), docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample per `MIXTURE_CONFIG`, adding or replacing `domain`, `n_tokens` and `epoch`. Drops texts with no words."""
    return mix_sources(docs.withColumn("domain", domain()), MIXTURE_CONFIG)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each under its name in a new folder, and return the final output.

    Stage outputs are bucketed by `doc_id`. If the ids are unique, the texts are therefore shuffled only once, when
    the first stage is written. Later stages shuffle only derived results.
    """
    output_dir = destination or scratch_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    n_buckets = bucket_count(docs)
    with contextlib.ExitStack() as stack:
        for name, stage in STAGES:
            docs = stack.enter_context(
                bucketed(stage(spark, docs, sf_dir), f"{output_dir}/{name}", n_buckets)
            )
    return spark.read.schema(docs.schema).parquet(f"{output_dir}/{STAGES[-1][0]}")


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the stages' results")
    options = parser.parse_args()
    run(build_session(), options.corpus, options.output).groupBy("domain", "lang").sum(
        "n_tokens"
    ).show()


if __name__ == "__main__":
    main()
