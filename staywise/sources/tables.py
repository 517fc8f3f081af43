"""Read the study's source tables and write derived Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staywise.operators.fingerprint import digest, rows_fingerprint
from staywise.session import run_concurrently
from staywise.sources.files import create_overwrite_writer
from staywise.sources.schemas import SOURCE_SCHEMAS, parse_schema_fields

TableMap = Mapping[str, DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a source table or column is missing, or a column's type differs from the declared schema."""


class Source(Mapping[str, DataFrame]):
    """Lazy mapping from table name to DataFrame, backed by one `<table>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def fingerprint(self) -> str:
        """Return a hash that changes when any table file is added, removed or rewritten. Reads only file metadata."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.path(name) for name in self])
        return digest(
            files_df.agg(
                rows_fingerprint(files_df, ["path", "length", "modificationTime"])
            ).first()[0]
        )

    def check_schemas(self) -> None:
        """Validate the stored schemas against the declared ones, raising `SchemaMismatchError` with all mismatches."""
        errors = [
            error
            for mismatches in run_concurrently(self.spark, self._differences, self)
            for error in mismatches
        ]
        if errors:
            raise SchemaMismatchError("; ".join(errors))

    def _differences(self, name: str) -> list[str]:
        try:
            return find_schema_mismatches(
                name, self.spark.read.parquet(self.path(name))
            )
        except AnalysisException as error:
            return [f"{name} cannot be read ({error.getCondition()})"]


def find_schema_mismatches(name: str, df: DataFrame) -> list[str]:
    """Return a message for each declared column of table `name` that is missing from `df` or has the wrong type."""
    actual_types = dict(df.dtypes)
    return [
        f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
        for column, expected_type in parse_schema_fields(SOURCE_SCHEMAS[name]).items()
        if actual_types.get(column) != expected_type
    ]


def replace_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return a DataFrame that reads it back."""
    create_overwrite_writer(frame, path).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
