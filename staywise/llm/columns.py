"""Column expressions for documents, and helpers that join per-document findings back to the corpus."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.session import materialize

WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
CUMSUM_BLOCK_SIZE = 256


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key(scope_col: str | None = None) -> Column:
    """Build a composite key that identifies a document even if `doc_id` is null or duplicated.

    The key is null-safe because null struct fields compare equal. `scope_col` names an additional column that the
    document's findings depend on.
    """
    scope_fields = [F.xxhash64(scope_col).alias("scope")] if scope_col else []
    return F.struct(
        F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"), *scope_fields
    )


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses `lower`, which is equivalent there and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once instead of letting Catalyst inline it into each array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def drop_lines(line_numbers: Column) -> Column:
    """Return `text` with the given 0-based lines removed."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return F.when(
        F.array_size(line_numbers) > 0, let(F.split("text", "\n"), join_remaining_lines)
    ).otherwise(F.col("text"))


def cumulative_sums(increments: Column) -> Column:
    """Return the prefix sums of an integer array. Works in blocks because every append copies the array."""

    def last(sums: Column) -> Column:
        return F.element_at(sums, -1)

    def append_block(acc: Column, block: Column) -> Column:
        block_sums = F.aggregate(
            block,
            F.array(last(acc)),
            lambda sums, x: F.array_append(sums, last(sums) + x),
        )
        return F.concat(acc, F.slice(block_sums, 2, CUMSUM_BLOCK_SIZE))

    def compute_prefix_sums(values: Column) -> Column:
        offsets = F.sequence(F.lit(0), F.size(values), F.lit(CUMSUM_BLOCK_SIZE))
        blocks = F.transform(
            offsets, lambda offset: F.slice(values, offset + 1, CUMSUM_BLOCK_SIZE)
        )
        return F.slice(
            F.aggregate(blocks, F.array(F.lit(0).cast("long")), append_block),
            2,
            F.size(values),
        )

    return let(increments, compute_prefix_sums)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col = unique_column_name(docs, "_findings")
    with_struct = docs.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left-join `findings` to `docs` and add the columns returned by `build_columns(row)`.

    `findings` must have at most one row per `document` key. `row` is null for a document without findings. Texts
    are shuffled only if they are used downstream. If `doc_id` is unique and non-null in `findings`, it is used as
    the join key, which avoids shuffling a table bucketed by it.
    """
    key_col = unique_column_name(docs, "_document")
    findings_col = unique_column_name(docs, "_found")
    findings = materialize(findings)
    n_findings, n_ids = findings.agg(
        F.count("*"), F.count_distinct("document.doc_id")
    ).first()
    key_matches = F.col(key_col) == F.col(findings_col).document
    join_condition = (
        F.col("doc_id") == F.col(findings_col).document.doc_id
        if n_findings == n_ids
        else key_matches
    )
    keyed = docs.withColumn(key_col, document_key() if key is None else key)
    joined = keyed.join(
        findings.select(F.struct("*").alias(findings_col)), join_condition, "left"
    )
    return (
        joined.withColumn(findings_col, F.when(key_matches, F.col(findings_col)))
        .withColumns(build_columns(F.col(findings_col)))
        .drop(key_col, findings_col)
    )
