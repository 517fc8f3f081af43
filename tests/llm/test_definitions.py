"""Compare the queries that can be expressed in SQL with their reference definitions run in DuckDB."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pytest

from staywise.definitions import build_definition_query
from staywise.llm import queries
from tests.support import assert_same_rows

DEFINED_JOB_NAMES = [
    "near_duplicate_groups",
    "repeated_line_removal",
    "benchmark_overlap",
    "archived_pages",
    "top_collocations",
]


@pytest.mark.parametrize("name", DEFINED_JOB_NAMES)
def test_query_matches_sql_definition(spark, medium, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{medium}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(build_definition_query(name)))
    assert_same_rows(getattr(queries, name)(spark, medium).toArrow(), expected)
