"""Read and write effect estimates as CSV, with learner names and weights serialized as space-separated strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.plans.effects.estimation import EFFECT_KEY_COLUMNS, EFFECT_SCHEMA
from staywise.session import run_concurrently, materialize
from staywise.sources.csv import read_csv, write_report
from staywise.sources.schemas import parse_schema_fields

EFFECT_FILE_SCHEMA = re.sub(r"array<\w+>", "string", EFFECT_SCHEMA)
_ARRAY_COLUMNS = {
    name: dtype
    for name, dtype in parse_schema_fields(EFFECT_SCHEMA).items()
    if dtype.startswith("array")
}


def serialize_array_columns(effects: DataFrame) -> DataFrame:
    return effects.withColumns(
        {
            name: F.array_join(F.col(name).cast("array<string>"), " ")
            for name in _ARRAY_COLUMNS
        }
    )


def write_effect_files(effects: DataFrame, folder: str) -> DataFrame:
    """Write one CSV per cohort and outcome to `folder/<cohort>/<outcome>`, and return the materialized effects."""
    effects = materialize(effects).coalesce(1)
    serialized = serialize_array_columns(effects)

    def write_file(key: tuple[str, str]) -> None:
        cohort, outcome = key
        rows = serialized.filter(
            (F.col("cohort") == cohort) & (F.col("outcome") == outcome)
        )
        write_report(rows, f"{folder}/{cohort}/{outcome}", EFFECT_KEY_COLUMNS)

    run_concurrently(
        effects.sparkSession,
        write_file,
        set(effects.select("cohort", "outcome").collect()),
    )
    return effects


def read_effect_files(
    spark: SparkSession, folder: str, cohort: str, outcomes: Sequence[str]
) -> DataFrame:
    serialized = read_csv(
        spark,
        [f"{folder}/{cohort}/{outcome}" for outcome in outcomes],
        EFFECT_FILE_SCHEMA,
    )
    return serialized.withColumns(
        {name: F.split(name, " ").cast(dtype) for name, dtype in _ARRAY_COLUMNS.items()}
    )
