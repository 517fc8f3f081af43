"""Shared test helpers for querying a source directory with DuckDB, comparing tables and building synthetic sources."""

from __future__ import annotations

import csv
import functools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from staywise.definitions import build_definition_query
from staywise.sources.schemas import SOURCE_SCHEMAS, parse_schema_fields

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
NON_NULLABLE_COLUMNS = """
    stay_id subject_id hadm_id labevent_id itemid seq_num therapy icd9_code anchor_year_group hospstay_seq icustay_seq
    first_hosp_stay first_icu_stay admittime icu_intime charttime starttime transfertime""".split()
UNIQUE_KEY_BY_TABLE = {
    "icustay_detail": "stay_id",
    "stay_first_day": "stay_id",
    "admissions": "hadm_id",
}
ICU_ENTRY_TIME = datetime(2021, 3, 13, 12)


def time_after_entry(**offset: float) -> datetime:
    """Return the timestamp at the given offset from the ICU entry time of a synthetic stay."""
    return ICU_ENTRY_TIME + timedelta(**offset)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{source_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


@functools.cache
def defined(source_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition against a source directory and return the result."""
    return run_sql(source_dir, build_definition_query(name))


def _column_type(field: pa.Field) -> tuple[str, str]:
    return field.name, str(field.type)


def assert_same_rows(
    actual: pa.Table | list[dict],
    expected: pa.Table | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs are equal as multisets of rows, comparing floats within `tolerance`."""
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert sorted(map(_column_type, actual.schema)) == sorted(
            map(_column_type, expected.schema)
        )
    actual_rows, expected_rows = (
        table.to_pylist() if isinstance(table, pa.Table) else table
        for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    approx_columns = {
        name
        for row in actual_rows + expected_rows
        for name, value in row.items()
        if isinstance(value, float)
    }
    approx_columns -= {"prob_mort_start", "prob_mort_end"}

    def sort_key(row: dict) -> list:
        exact_values = [repr(row[name]) for name in sorted(row.keys() - approx_columns)]
        return exact_values + [
            -math.inf if row[name] is None else row[name]
            for name in sorted(approx_columns)
        ]

    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected_rows, key=sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if name in approx_columns and None not in (value, actual_row[name]):
                assert math.isclose(
                    actual_row[name], value, rel_tol=tolerance, abs_tol=tolerance
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)


def read_csv_rows(export_dir: Path) -> list[dict[str, str]]:
    """Read a CSV export as an external tool would: one file at a time, in filename order."""
    rows = []
    for path in sorted(export_dir.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file with the source table's schema, filling missing columns with null."""
    schema = pa.schema(
        {
            name: ARROW_TYPES[data_type]
            for name, data_type in parse_schema_fields(SOURCE_SCHEMAS[table]).items()
        }
    )
    assert all(row.keys() <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_source(output_dir: Path, **tables: list[dict]) -> str:
    """Write a source directory with the given rows, leaving all other tables empty."""
    for name in SOURCE_SCHEMAS:
        write_rows(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Write a deliberately dirty copy with extra nulls, duplicate rows and key skew (one patient has a third of all rows)."""
    rng = random.Random(0)
    hot_stay = max(
        defined(source_dir, "sepsis_cohort").to_pylist(),
        key=lambda row: (row["los_icu"], row["stay_id"]),
    )
    tables = {}
    for name in SOURCE_SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for row in rows:
            row |= {
                column: None
                for column in row
                if column not in NON_NULLABLE_COLUMNS and rng.random() < 0.05
            }
        non_unique_keys = {"stay_id", "hadm_id", "subject_id"} - {
            UNIQUE_KEY_BY_TABLE.get(name)
        }
        for row in rows[::3]:
            row |= {key: hot_stay[key] for key in row.keys() & non_unique_keys}
        if name == "labevents":
            rows = list({row["labevent_id"]: row for row in rows}.values())
        tables[name] = (
            rows if name in UNIQUE_KEY_BY_TABLE else rows + rows[::7] + rows[:1] * 50
        )
    return write_source(output_dir, **tables)


def stay(number: int, **changes: object) -> dict:
    """Build a synthetic five-day ICU stay that uses `number` as its stay, patient and admission ID."""
    ids = dict.fromkeys(["stay_id", "subject_id", "hadm_id"], number)
    times = {
        "admittime": time_after_entry(),
        "icu_intime": time_after_entry(),
        "icu_outtime": time_after_entry(days=5),
        "dischtime": time_after_entry(days=6),
        "los_icu": 5.0,
    }
    sequence_fields = {
        "hospstay_seq": 1,
        "icustay_seq": 1,
        "first_hosp_stay": True,
        "first_icu_stay": True,
    }
    demographics = {
        "gender": "F",
        "race": "WHITE",
        "admission_age": 60.0,
        "anchor_year_group": "2021 - 2023",
    }
    return ids | times | sequence_fields | demographics | changes


def septic(number: int, **changes: object) -> dict:
    return {"stay_id": number, "sepsis3": True, "oasis_prob": 0.1} | changes
