"""Numeric helpers and normal-theory inference."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staywise.functions import Expression, as_column

Z_95 = 1.96
MIN_P_VALUE = 1e-12


def clip_lower(value: Expression, lower_bound: float) -> Column:
    """Clip `value` at `lower_bound`. Unlike `greatest`, this preserves nulls."""
    column = as_column(value)
    return F.when(column < lower_bound, lower_bound).otherwise(column)


def clip_upper(value: Expression, upper_bound: float) -> Column:
    """Clip `value` at `upper_bound`. Unlike `least`, this preserves nulls."""
    column = as_column(value)
    return F.when(column > upper_bound, upper_bound).otherwise(column)


def clip(value: Expression, bounds: tuple[float, float]) -> Column:
    column = as_column(value)
    low, high = bounds
    return F.when(column < low, low).when(column > high, high).otherwise(column)


def sum_where(condition: Expression, value: Expression) -> Column:
    """Aggregate: return the sum of `value` over matching rows, or 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(as_column(condition), as_column(value))))


def max_where(condition: Expression, value: Expression) -> Column:
    """Aggregate: return the maximum (or only) `value` among matching rows, or null if there are none."""
    return F.max(F.when(as_column(condition), as_column(value)))


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def expit(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def double_array(values: Iterable[float]) -> Column:
    """Build an `array<double>` literal that is sent to the JVM in a single call, regardless of length."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def confidence_interval(estimate: Expression, se: Expression) -> dict[str, Column]:
    """Return the lower (`i_ci`) and upper (`s_ci`) bounds of the 95% confidence interval."""
    point_estimate = as_column(estimate)
    margin = Z_95 * as_column(se)
    return {"i_ci": point_estimate - margin, "s_ci": point_estimate + margin}


def normal_p_value(estimate: Expression, se: Expression) -> Column:
    """Return the two-sided z-test p-value, or null if the standard error is zero or null.

    Spark SQL has no error function, so this calls the one in Commons Math, which ships with Spark.
    """
    scaled_z = F.abs(F.try_divide(as_column(estimate), as_column(se))) / math.sqrt(2)
    p_value = F.java_method(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), scaled_z
    )
    return F.when(
        scaled_z.isNotNull(), F.greatest(p_value.cast("double"), F.lit(MIN_P_VALUE))
    )
