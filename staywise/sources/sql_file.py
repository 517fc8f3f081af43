"""Run a shared SQL file against the user's own catalog and export its result."""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from staywise.session import scratch_folder
from staywise.sources import files
from staywise.sources.csv import replace_csv
from staywise.sources.tables import Source

EXTRACTS = resources.files(__package__) / "extracts"
LAB_EXTRACT = EXTRACTS / "study_labs.sql"
PLACEHOLDERS = ("hospital_catalog", "study_catalog")

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_LITERAL_OR_COMMENT = rf"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|{_COMMENT}"""


def substitute_catalogs(sql: str, catalogs: Mapping[str, str]) -> str:
    """Replace catalog placeholders at the start of qualified names, leaving literals and comments unchanged."""
    if not catalogs:
        return sql
    placeholder_pattern = "|".join(map(re.escape, catalogs))
    pattern = (
        rf"{_LITERAL_OR_COMMENT}|(?<![\w.])(`?)(?P<name>{placeholder_pattern})\1(?=\.)"
    )
    return re.sub(
        pattern,
        lambda match: catalogs.get(match["name"], match[0]),
        sql,
        flags=re.DOTALL,
    )


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside literals, quoted identifiers and comments, dropping empty statements."""
    tokens = re.finditer(rf"{_LITERAL_OR_COMMENT}|`[^`]*`|;", script, flags=re.DOTALL)
    boundaries = [
        -1,
        *(token.start() for token in tokens if token[0] == ";"),
        len(script),
    ]
    statements = (
        script[start + 1 : end] for start, end in itertools.pairwise(boundaries)
    )
    return [
        statement
        for statement in statements
        if re.sub(_COMMENT, "", statement, flags=re.DOTALL).strip()
    ]


def register_views(spark: SparkSession, tables: Source) -> str:
    """Register the existing tables as global temp views, which need no metastore, and return their database name."""
    for name in tables:
        if files.exists(spark, tables.path(name)):
            tables[name].createOrReplaceGlobalTempView(name)
    return spark.conf.get("spark.sql.globalTempDatabase")


def export_sql_file(
    spark: SparkSession,
    sql_path: str | Traversable,
    destination: str,
    catalogs: Mapping[str, str],
) -> DataFrame:
    """Run the statements in `sql_path` in order, export the last result as CSV and read it back."""
    script = (Path(sql_path) if isinstance(sql_path, str) else sql_path).read_text(
        encoding="utf-8"
    )
    results = [
        spark.sql(statement)
        for statement in split_statements(substitute_catalogs(script, catalogs))
    ]
    if not results:
        raise ValueError(f"{sql_path} holds no statement")
    return replace_csv(results[-1], destination)


def sql_file_export(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Export the study's laboratory results, with each admission's language, using the bundled SQL file."""
    catalog = register_views(spark, Source(spark, source_dir))
    destination = destination or scratch_folder(spark, "study_labs")
    return export_sql_file(
        spark, LAB_EXTRACT, destination, dict.fromkeys(PLACEHOLDERS, catalog)
    )
