"""String literal helpers and formatters for report cells."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import Expression, as_column


def string_array(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal that is sent to the JVM in a single call, regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def format_percent(count: Expression, total: Expression) -> Column:
    """Format as `62.5%`. Integer arithmetic guarantees half-up rounding, which floating point does not."""
    tenths = F.call_function(
        "div", 2000 * as_column(count) + as_column(total), 2 * as_column(total)
    )
    return F.format_string("%.1f%%", tenths / 10)


def format_count_percent(count: Expression, total: Expression) -> Column:
    """`1,250 (62.5%)`."""
    return F.format_string("%,d (%s)", as_column(count), format_percent(count, total))


def number_text(value: Expression) -> Column:
    """Format a number as `1,250.4`, or `NA` if null."""
    return F.coalesce(F.format_number(value, 1), F.lit("NA"))


def format_sample_size(size: int) -> str:
    """Format a sample size as `(N=1,250)` for column headers."""
    return f"(N={size:,})"
