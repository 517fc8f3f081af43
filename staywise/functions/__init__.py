"""Column expressions based on Spark's built-in functions. Arguments are Columns or SQL strings, e.g. column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(value: Expression) -> Column:
    return F.expr(value) if isinstance(value, str) else value


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in `select` or `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def struct_of(fields: dict[str, object]) -> Column:
    """Build a named struct from columns or literals."""
    return F.named_struct(*(F.lit(arg) for field in fields.items() for arg in field))
