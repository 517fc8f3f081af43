"""Cleaning rules and outcome definitions that apply to any intensive care study."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import Expression, as_column
from staywise.functions.flags import flag

FREE_DAYS_HORIZON = 28


class PlausibleRange(NamedTuple):
    """The inclusive valid range of a measurement, and the normal value imputed for invalid or missing readings.

    Zero is always invalid because devices use it to report a missing reading.
    """

    low: float
    high: float
    default: float | None = None
    default_above: float | None = None

    def holds(self, name: str) -> Column:
        return F.expr(self._condition(name))

    def impute(self, name: str) -> Column:
        above_clause = (
            ""
            if self.default_above is None
            else f"WHEN `{name}` > {self.high}D THEN {self.default_above}D"
        )
        default_sql = "NULL" if self.default is None else f"{self.default}D"
        return F.expr(
            f"coalesce(CASE WHEN {self._condition(name)} THEN `{name}` {above_clause} END, {default_sql})"
        )

    def _condition(self, name: str) -> str:
        return f"`{name}` >= {self.low}D AND `{name}` <= {self.high}D AND `{name}` != 0"


def free_days(
    days: Expression,
    died: Expression,
    untreated_value: int = 0,
    horizon: int = FREE_DAYS_HORIZON,
) -> Column:
    """Return the number of days alive and therapy-free within the horizon, rounded half to even.

    Returns 0 for patients who died, and `untreated_value` for survivors with no recorded therapy time.
    """
    therapy_days = as_column(days)
    remaining_days = F.greatest(F.rint(horizon - therapy_days), F.lit(0)).cast("int")
    return (
        F.when(as_column(died) == 1, 0)
        .when(therapy_days.isNull(), untreated_value)
        .otherwise(remaining_days)
    )


def started_within_period(
    treated: Expression, offset_days: Expression, period_days: int | Column
) -> Column:
    """Return 1 if the treatment was given and started within the period, else 0. A null offset is treated as 0."""
    return flag(
        (as_column(treated) == 1)
        & (F.zeroifnull(as_column(offset_days)) <= period_days)
    )
