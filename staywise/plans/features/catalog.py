"""Persist the helper tables to the user's catalog so analysts can query them from their own SQL scripts."""

from __future__ import annotations

import uuid
from importlib.resources.abc import Traversable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from staywise.plans.features.code_status import build_stay_code_status
from staywise.plans.features.diagnoses import (
    build_comorbidities,
    build_distinct_icd10_codes,
)
from staywise.session import scratch_folder
from staywise.sources import files
from staywise.sources.catalog import CatalogSource, replace_catalog_table
from staywise.sources.csv import with_row_numbers
from staywise.sources.sql_file import (
    EXTRACTS,
    PLACEHOLDERS,
    export_sql_file,
    register_views,
)
from staywise.sources.tables import Source, TableMap

CONDITIONS_SCRIPT = EXTRACTS / "stay_conditions.sql"


def write_helper_tables(tables: TableMap, namespace: str) -> None:
    """Recreate `icd10_code_table`, `code_status_table` and `comorbidity_table` in a catalog namespace."""
    codes = replace_catalog_table(
        build_distinct_icd10_codes(tables), f"{namespace}.icd10_code_table"
    )
    replace_catalog_table(
        build_stay_code_status(tables), f"{namespace}.code_status_table"
    )
    replace_catalog_table(
        build_comorbidities(tables, codes), f"{namespace}.comorbidity_table"
    )


def build_in_catalog(
    spark: SparkSession,
    source_namespace: str,
    study_namespace: str,
    script: str | Traversable,
    destination: str,
) -> DataFrame:
    """Build the helper tables in `study_namespace` from `source_namespace`, then run a SQL script against both.

    Returns the result of the script's last statement, read back from its CSV export, with row numbers in `row_no`.
    """
    write_helper_tables(CatalogSource(spark, source_namespace), study_namespace)
    return with_row_numbers(
        export_sql_file(
            spark,
            script,
            destination,
            dict(zip(PLACEHOLDERS, (source_namespace, study_namespace))),
        )
    )


def catalog_table_build(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the helper tables to the catalog and export each stay's code status and conditions with a SQL script.

    A source directory has no catalog of its own, so its tables are registered as views. Each Spark application gets
    its own database under the output directory.
    """
    output_root = output_dir or scratch_folder(spark, "catalog")
    location = files.qualify_path(
        spark, f"{output_root}/tables/{spark.sparkContext.applicationId}"
    )
    study_namespace = f"staywise_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {study_namespace} LOCATION {{location}}",
        location=unquote(location),
    )
    source_namespace = register_views(spark, Source(spark, source_dir))
    return build_in_catalog(
        spark,
        source_namespace,
        study_namespace,
        CONDITIONS_SCRIPT,
        f"{output_root}/stay_conditions",
    )
