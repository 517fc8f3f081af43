"""Timestamp arithmetic on wall-clock (`timestamp_ntz`) values.

Subtracting these timestamps does not depend on the session time zone, so every day has 24 hours wherever
the job runs. Whole units are truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import Expression, as_column

MICROS_PER_HOUR = 3_600_000_000


def _whole(unit: str, start: Expression, end: Expression) -> Column:
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(f"INTERVAL 1 {unit}")
    )


def whole_hours(start: Expression, end: Expression) -> Column:
    return _whole("HOUR", start, end)


def whole_days(start: Expression, end: Expression) -> Column:
    return _whole("DAY", start, end)


def fractional_hours(start: Expression, end: Expression) -> Column:
    return _whole("MICROSECOND", start, end) / MICROS_PER_HOUR


def fractional_days(start: Expression, end: Expression) -> Column:
    return _whole("MICROSECOND", start, end) / (24 * MICROS_PER_HOUR)


def epoch_micros(timestamp: Expression) -> Column:
    return _whole("MICROSECOND", timestamp_ntz_literal("1970-01-01"), timestamp)


def from_epoch_micros(micros: Expression) -> Column:
    return timestamp_ntz_literal("1970-01-01") + as_column(micros) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def add_hours(timestamp: Expression, hours: int) -> Column:
    return as_column(timestamp) + F.expr(f"INTERVAL {hours:d} HOURS")


def timestamp_ntz_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")
