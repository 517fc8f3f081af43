"""Mine collocations: phrases that occur far more often than their parts would co-occur by chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.columns import text_or_empty
from staywise.llm.language_id import UNDETERMINED
from staywise.llm.suffix_trees import count_phrases
from staywise.operators.ordered import top_n_per_group
from staywise.operators.skew import lookup_join
from staywise.session import get_shuffle_partitions, materialize_as_parquet

# Selects a phrase's lowest-scoring split. Products of counts can overflow 64 bits, so they use exact decimals.
WEAKEST_SPLIT_SQL = """
    array_min(transform(sequence(1, n_words - 1), cut -> struct(
        CAST(a AS decimal(38)) * n * 1000 DIV (CAST(parts[cut] AS decimal(38)) * parts[cut - n_words]) AS score,
        cut AS cut,
        parts[cut] AS l,
        parts[cut - n_words] AS r)))"""


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorb_percent: int = 100,
    memory_bytes: int = 128 << 20,
) -> DataFrame:
    """Return one row per `lang` and `phrase` of 2 to `max_words` words with at least `min_count` occurrences.

    ASCII letters are lowercased. Texts are split into segments at `.,;:!?` and line breaks, then tokenized on spaces
    and tabs. `a` is the phrase's count within segments, including overlaps, and `n` is the total word count of its
    language. Splitting the phrase after `cut` words gives a prefix and a suffix with counts `l` and `r`, and a
    `score` of floor(1000 a n / (l r)). The lowest-scoring split is reported, with ties going to the first. A phrase
    is dropped if a longer phrase containing it accounts for at least `absorb_percent` of its occurrences.

    Only `text` and `lang` are read, and a null `lang` is treated as `und`. Null and empty texts have no words, long
    texts are not truncated, and duplicate rows are each counted. Empty input returns no rows. Counts are exact and
    independent of `memory_bytes`, the memory budget for each task's partition of the suffix tree.
    """
    if max_words < 2 or min(min_count, absorb_percent, memory_bytes) < 1:
        raise ValueError(
            "max_words must be at least 2, and the other settings positive"
        )
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)), text_or_empty()
    )
    phrase_counts = count_phrases(
        texts.toDF("lang", "text"), max_words, min_count, memory_bytes
    )
    return score_phrases(
        materialize_as_parquet(phrase_counts, "phrase_counts"), absorb_percent
    )


def score_phrases(phrase_counts: DataFrame, absorb_percent: int) -> DataFrame:
    """Score the materialized output of `count_phrases`.

    Every subphrase of a frequent phrase is also frequent, so its count is in the same table. Part k of a phrase is
    its k-word prefix, part -k its k-word suffix, and part 0 the empty phrase at the suffix tree's root. If any
    longer phrase subsumes a phrase, so does a one-word extension, so checking prefixes and suffixes is sufficient.
    """
    parts = (
        phrase_counts.filter("n_words > 1")
        .selectExpr(
            "lang",
            "phrase",
            "n_words",
            "count AS a",
            "explode(sequence(1 - n_words, n_words - 1)) AS k",
        )
        .withColumn("part", F.expr("substring_index(phrase, ' ', k)"))
    )
    part_counts = lookup_join(
        parts,
        phrase_counts.selectExpr("lang", "phrase AS part", "count"),
        ["lang", "part"],
        F.col("phrase"),
    )
    subsumed = part_counts.filter(
        100 * F.col("a") >= absorb_percent * F.col("count")
    ).selectExpr("lang", "part AS phrase")
    return (
        part_counts.groupBy("lang", "phrase", "n_words", "a")
        .agg(F.map_from_entries(F.collect_list(F.struct("k", "count"))).alias("parts"))
        .join(subsumed.distinct(), ["lang", "phrase"], "left_anti")
        .withColumn("n", F.col("parts")[0])
        .select(
            "lang", "phrase", "a", "n", F.inline(F.array(F.expr(WEAKEST_SPLIT_SQL)))
        )
    )


def strongest_collocations(collocations: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` collocations per language, with a 1-based `rank`.

    Rows are ordered by `score` descending, `a` descending, then `phrase` in byte order. Ranking runs in two stages,
    first within salted groups, so that no single task has to rank an entire language.
    """
    order_by = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salt = F.pmod(
        F.xxhash64("phrase"), F.lit(get_shuffle_partitions(collocations.sparkSession))
    )
    candidates = top_n_per_group(
        collocations.withColumn("salt", salt), ["lang", "salt"], order_by, top_n, "rank"
    )
    return top_n_per_group(candidates, ["lang"], order_by, top_n, "rank").drop("salt")
