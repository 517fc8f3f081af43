"""Column expressions for indicator flags, keyword classification and binning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import Expression, as_column


def flag(condition: Expression) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return flag_or_null(condition).otherwise(0)


def flag_or_null(condition: Expression) -> Column:
    """Return 1 if the condition is true, else null, since a missing record is not evidence of absence."""
    return F.when(as_column(condition), 1)


def present(value: Expression) -> Column:
    """Return 1 if `value` is not null, else 0."""
    return F.isnotnull(as_column(value)).cast("int")


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching (condition, result) rule."""
    first_rule, *remaining_rules = rules
    case_expr = F.when(*first_rule)
    for condition, result in remaining_rules:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def _sql_list(values: Iterable[str | int]) -> str:
    def to_literal(value: str | int) -> str:
        return (
            "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
            if isinstance(value, str)
            else f"{value:d}"
        )

    return f"({', '.join(map(to_literal, values))})"


def is_in(name: str, values: Iterable[str | int]) -> Column:
    """Like `isin`, but sends the whole list to the JVM in a single call."""
    return F.expr(f"`{name}` IN {_sql_list(values)}")


def like_any(name: str, patterns: Iterable[str]) -> Column:
    """Check whether the column matches any of the LIKE patterns. Catalyst simplifies these to substring checks."""
    return F.expr(f"`{name}` LIKE ANY {_sql_list(patterns)}")


def classify_keywords(
    text: Expression, keywords_by_label: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Return the first label with a keyword that occurs in the lowercased text."""
    lower_text = F.lower(as_column(text))
    patterns = {
        label: "|".join(rf"\Q{word}\E" for word in words)
        for label, words in keywords_by_label.items()
    }
    return first_match(
        [(lower_text.rlike(pattern), label) for label, pattern in patterns.items()],
        default,
    )


def map_labels(
    value: Expression, labels: Mapping[object, object], default: object = None
) -> Column:
    """Map `value` to its label using a small lookup table."""
    column = as_column(value)
    return first_match(
        [(column == code, label) for code, label in labels.items()], default
    )


def bin_label(value: Expression, lower_edges: Mapping[str, float]) -> Column:
    """Return the label of the bin with the highest lower edge <= `value`, or null if `value` is below all bins."""
    column = as_column(value)
    bins_desc = sorted(lower_edges.items(), key=lambda item: -item[1])
    return first_match([(column >= edge, label) for label, edge in bins_desc])
