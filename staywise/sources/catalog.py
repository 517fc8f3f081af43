"""Source and derived tables registered in a Spark catalog."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from staywise.sources.schemas import SOURCE_SCHEMAS, parse_schema_fields
from staywise.sources.tables import SchemaMismatchError, find_schema_mismatches

OWNER_PROPERTY = "staywise.managed"


class CatalogSource(Mapping[str, DataFrame]):
    """Source tables in a catalog namespace such as `lake.hospital`, validated against their schemas on access."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def __getitem__(self, name: str) -> DataFrame:
        columns = parse_schema_fields(SOURCE_SCHEMAS[name])
        df = self.spark.table(f"{self.namespace}.{name}")
        if mismatches := find_schema_mismatches(name, df):
            raise SchemaMismatchError("; ".join(mismatches))
        return df.select(*columns)

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)


def replace_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Drop and recreate a catalog table. Raise `FileExistsError` if this library did not create the existing table.

    Each build is an external table in a new directory under its namespace, so dropping it leaves its files intact.
    """
    spark = df.sparkSession
    namespace, _, table_name = name.rpartition(".")
    namespace_location = spark.catalog.getDatabase(
        namespace
    ).locationUri or spark.conf.get("spark.sql.warehouse.dir")
    if spark.catalog.tableExists(name):
        if OWNER_PROPERTY not in dict(
            spark.sql("SHOW TBLPROPERTIES IDENTIFIER(?)", [name]).collect()
        ):
            raise FileExistsError(
                f"{name} is a table that staywise did not write; choose another namespace"
            )
        spark.sql("DROP TABLE IDENTIFIER(?)", [name])
    table_location = (
        f"{unquote(namespace_location).rstrip('/')}/{table_name}-{uuid.uuid4().hex}"
    )
    df.writeTo(name).tableProperty(OWNER_PROPERTY, "true").option(
        "path", table_location
    ).create()
    return spark.table(name)
