"""Queries that run each operator on a full corpus with production settings and return a compact audit table.

The corpus directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each as `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm.collocations import mine_collocations, strongest_collocations
from staywise.llm.columns import text_or_empty
from staywise.llm.decontamination import find_contamination
from staywise.llm.embedding_dedup import group_similar_vectors
from staywise.llm.jaccard_join import group_near_duplicates
from staywise.llm.language_id import fit_language_model, identify_languages
from staywise.llm.line_dedup import deduplicate_lines
from staywise.llm.mixing import MixtureConfig, mix_sources
from staywise.llm.personal_data import PII_DETECTORS, find_personal_data
from staywise.llm.quality_classifier import fit_quality_model, score_quality
from staywise.llm.quality_rules import STATISTIC_COLUMNS, apply_quality_rules
from staywise.llm.token_counts import PLAIN_SECTIONS, count_tokens, plain_text_sections
from staywise.llm.vectors import is_finite_vector
from staywise.llm.warc import read_archives, write_archives
from staywise.llm.whitening import fit_whitening, identity_error, whiten
from staywise.operators.skew import estimate_size_bytes, lookup_join
from staywise.session import materialize, scratch_folder, materialize_as_parquet

TASK_BYTES = 2 << 20
COLLOCATIONS_PER_LANGUAGE = 2_000
# Embeddings are quantised to an integer grid before whitening. These are its scale (steps per unit) and zero point.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000

# Corpus sources by domain. Unlisted sources are treated as general web text.
DOMAINS = {
    "books": ["src1", "src2", "src3"],
    "science": ["src4", "src5", "src6", "src7"],
    "forums": ["src8", "src9", "src10"],
}
MIXTURE_CONFIG = MixtureConfig(
    levels=("domain", "lang", "source"),
    weights={
        "domain": {"web": 45, "books": 20, "science": 25, "forums": 10},
        "lang": {"en": 50, "de": 18, "fr": 18, "es": 14},
        "source": {"src0": 3},
    },
    max_epochs=2,
)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents, repartitioning small corpora because a single Parquet row group would use only one core."""
    docs = read_table(spark, corpus_dir, "documents")
    n_partitions = estimate_size_bytes(docs) // TASK_BYTES
    return (
        docs.repartition(n_partitions, "doc_id")
        if 1 < n_partitions <= 2 * spark.sparkContext.defaultParallelism
        else docs
    )


def held_out() -> Column:
    """Return a predicate for the holdout set: the third of the documents excluded from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def domain() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("source").isin(sources), name)
            for name, sources in DOMAINS.items()
        ),
        F.lit("web"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Give each document its number of distinct shingles, its group of near duplicates and its number of links."""
    groups = group_near_duplicates(read_documents(spark, corpus_dir), count_links=True)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def section_token_counts(
    spark: SparkSession, corpus_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count each document's tokens, in total and by section (title, lead sentence and body)."""
    token_counts = count_tokens(
        read_documents(spark, corpus_dir), plain_text_sections(), vocabulary
    )
    section_columns = (
        F.col("sections")[index].n_tokens.alias(f"{name}_tokens")
        for index, name in enumerate(PLAIN_SECTIONS)
    )
    return token_counts.select("doc_id", "n_tokens", *section_columns, "n_crossing")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate each document on its text statistics and its proportion of per-source boilerplate."""
    results = apply_quality_rules(read_documents(spark, corpus_dir))
    return results.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def training_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """List the documents, by epoch, in the training mixture defined by `MIXTURE_CONFIG`."""
    mixture = mix_sources(
        read_documents(spark, corpus_dir).withColumn("domain", domain()), MIXTURE_CONFIG
    )
    return mixture.select("doc_id", *MIXTURE_CONFIG.levels, "epoch", "n_tokens")


def predicted_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the documents that are not held out."""
    docs = read_documents(spark, corpus_dir).withColumn("held_out", held_out())
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the labelled documents that are not held out."""
    docs = read_documents(spark, corpus_dir).select(
        "doc_id", "text", held_out().alias("held_out")
    )
    labels = (
        read_table(spark, corpus_dir, "labels")
        .filter(~held_out())
        .selectExpr("doc_id", "quality AS label")
    )
    model = fit_quality_model(docs.filter(~F.col("held_out")), labels)
    return score_quality(docs, model).select("doc_id", "held_out", "score", "predicted")


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phone numbers, and list all its personal data."""
    base_kinds = [detector.kind for detector in PII_DETECTORS if detector.certain]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, corpus_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how many lines deduplication removes from each document, with a digest of the remaining text."""
    deduplicated = deduplicate_lines(read_documents(spark, corpus_dir))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report how much of each document overlaps with the benchmark, and which items it matches."""
    contamination = find_contamination(
        read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, destination: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and report each page's payload with revisits resolved."""
    archive_dir = destination or scratch_folder(spark, "archives")
    write_archives(read_table(spark, corpus_dir, "pages"), archive_dir)
    records = materialize(
        read_archives(spark, archive_dir).select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
        )
    )
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "response_id"
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = lookup_join(
        revisits, originals, ["response_id"], spread=F.col("page_id"), how="left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Rank each language's strongest collocations of two to five words."""
    ranked = strongest_collocations(
        mine_collocations(read_documents(spark, corpus_dir)), COLLOCATIONS_PER_LANGUAGE
    )
    return ranked.select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def whitened_components(
    spark: SparkSession, corpus_dir: str, n_components: int = 16
) -> DataFrame:
    """Quantise and whiten the embeddings, returning one row per vector and component with fit diagnostics.

    The model is fitted on the `n` distinct grid points, so that duplicates do not bias it. `deviation` is the exact
    squared distance between `n` times a point and the sum of those points, or null on 64-bit overflow.
    `identity_error` is measured on the same points. Vectors that `fit_whitening` cannot use, or that fall outside
    the grid's range, are dropped.
    """
    vector = F.col("embedding").cast("array<double>")
    is_in_range = is_finite_vector(vector) & (
        F.greatest(F.array_max(vector), -F.array_min(vector)) < 2.0**62 / GRID_STEPS
    )
    point = F.transform(vector, lambda x: F.floor(GRID_STEPS * x) + GRID_ORIGIN).alias(
        "point"
    )
    points = materialize_as_parquet(
        read_table(spark, corpus_dir, "embeddings")
        .filter(is_in_range)
        .select("vec_id", point),
        "points",
    )
    distinct_points = materialize_as_parquet(
        points.select("point").distinct(), "distinct_points"
    )
    model = fit_whitening(distinct_points, "point", n_components)

    is_valid = model.accepts(F.col("point"))
    coordinates = distinct_points.filter(is_valid).select(
        F.posexplode("point").alias("place", "entry")
    )
    sums = [
        total
        for _, total in sorted(
            coordinates.groupBy("place").agg(F.try_sum("entry")).collect()
        )
    ]
    diffs = F.zip_with(
        "point",
        F.lit(sums),
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(model.n)), total),
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened = whiten(
        points.filter(is_valid).withColumn("deviation", deviation), model, "point"
    )
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.lit(model.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(identity_error(distinct_points, model, "point")).alias("identity_error"),
    )


def similar_vector_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Give each embedding its group of near duplicates within its label, and its number of links."""
    return group_similar_vectors(
        read_table(spark, corpus_dir, "embeddings"), count_links=True
    )
