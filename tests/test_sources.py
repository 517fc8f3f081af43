"""Tests for file I/O, table storage, configuration and scratch directories."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staywise.config import StudyConfig
from staywise.plans.analysis.table import model_inputs
from staywise.session import (
    SQL_DEFAULTS,
    build_session,
    run_concurrently,
    literal_table,
    materialize,
    scratch_folder,
    get_scratch_root,
)
from staywise.sources.batches import BatchTable
from staywise.sources.catalog import replace_catalog_table
from staywise.sources.csv import read_csv, replace_csv, write_csv
from staywise.sources.sql_file import (
    substitute_catalogs,
    split_statements,
    sql_file_export,
)
from staywise.sources.tables import SchemaMismatchError, Source, replace_table
from tests.support import write_source

# Synthetic strings covering edge cases that commonly break CSV parsing.
EDGE_CASE_STRINGS = [
    "NULL",
    "null",
    " ",
    ' a,"b" ',
    '"',
    '""',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\r",
    "#",
    "\t",
    "中文",
    None,
]
EDGE_CASE_STRINGS += [
    "\x00",
    "a\x00b",
    "\x00 a",
    "\ufeffa",
    "\x1a",
    "\u2028",
    "\x85",
    "x" * 100_000,
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.text(' ,"\\\n\r\t#aé', min_size=1, max_size=8), min_size=150, max_size=200
    )
)
@example(texts=EDGE_CASE_STRINGS)
def test_csv_round_trip_preserves_strings(spark, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    df = literal_table(spark, rows, "first string, number int, last string")
    assert [
        tuple(row)
        for row in replace_csv(df, scratch_folder(spark, "text"))
        .orderBy("number")
        .collect()
    ] == rows


def test_csv_round_trip_preserves_numeric_and_temporal_values(spark, tmp_path):
    rows = [
        (
            2**63 - 1,
            0.1 + 0.2,
            datetime(2021, 3, 14, 2, 30, 0, 1),
            date(1900, 2, 28),
            True,
        ),
        (
            -1,
            5e-324,
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
            date(2200, 1, 1),
            False,
        ),
        (None,) * 5,
    ]
    df = literal_table(
        spark, rows, "a bigint, b double, c timestamp_ntz, d date, e boolean"
    )
    assert set(replace_csv(df, str(tmp_path / "values")).collect()) == set(rows)


def test_single_column_csv_keeps_null_and_blank_rows(spark, tmp_path):
    df = literal_table(
        spark, [(text,) for text in [*EDGE_CASE_STRINGS, ""]], "note string"
    )
    actual = [row.note for row in replace_csv(df, str(tmp_path / "notes")).collect()]
    assert sorted(actual, key=repr) == sorted([*EDGE_CASE_STRINGS, None], key=repr)


@pytest.mark.parametrize("schema", ["other string", "note int"])
def test_read_csv_raises_on_schema_mismatch(spark, tmp_path, schema):
    write_csv(literal_table(spark, [("text",)], "note string"), str(tmp_path / "notes"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "notes"), schema).collect()


@pytest.mark.parametrize("replace", [replace_csv, replace_table])
def test_replace_overwrites_only_its_own_output(spark, tmp_path, replace):
    replace(spark.range(5), str(tmp_path / "own"))
    assert replace(spark.range(2), str(tmp_path / "own")).count() == 2
    (tmp_path / "theirs").mkdir()
    (tmp_path / "theirs" / "notes.txt").write_text("keep")
    for path in (tmp_path / "theirs", tmp_path / "theirs" / "notes.txt"):
        with pytest.raises(FileExistsError):
            replace(spark.range(2), str(path))
    assert (tmp_path / "theirs" / "notes.txt").read_text() == "keep"


def test_replace_table_retains_previous_versions_even_on_failure(spark, tmp_path):
    path = str(tmp_path / "table")
    for n_rows in (2, 3):
        assert replace_table(spark.range(n_rows), path).count() == n_rows
    with pytest.raises(Exception, match="lost"):
        replace_table(
            spark.range(1).select(F.raise_error("lost").cast("long").alias("id")), path
        )
    assert replace_table(spark.range(4), path).count() == 4
    versions = sorted((tmp_path / ".table.earlier").iterdir())
    assert [spark.read.parquet(str(version)).count() for version in versions[:2]] == [
        2,
        3,
    ]


def test_replace_catalog_table_retains_previous_data_files(spark, tmp_path):
    database_dir = tmp_path / "our tables"
    spark.sql("CREATE DATABASE rebuilt LOCATION {home}", home=str(database_dir))
    for n_rows in (2, 3):
        assert (
            replace_catalog_table(spark.range(n_rows), "rebuilt.numbers").count()
            == n_rows
        )
    assert sorted(
        pq.read_table(table_dir).num_rows for table_dir in database_dir.iterdir()
    ) == [2, 3]


def test_substitute_catalogs_replaces_only_catalog_qualifiers():
    sql = "SELECT 'site.x', site, my_site.y FROM site.a JOIN `work-space`.b -- site.c"
    expected = "SELECT 'site.x', site, my_site.y FROM lake.raw.a JOIN site.b -- site.c"
    assert (
        substitute_catalogs(sql, {"site": "lake.raw", "work-space": "site"}) == expected
    )


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = (
        "-- it's; a note\nSELECT ';', `a;b`;; /* ; */ SELECT \"\\\";\";\n-- the end;"
    )
    assert split_statements(script) == [
        "-- it's; a note\nSELECT ';', `a;b`",
        ' /* ; */ SELECT "\\";"',
    ]


def test_schema_check_reports_all_mismatches(spark, tmp_path):
    source = write_source(tmp_path)
    Source(spark, source).check_schemas()
    pq.write_table(pa.table({"icd9_code": [1]}), tmp_path / "icd_crosswalk.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="icd9_code is bigint, expected string; icd_crosswalk.icd10_code is missing",
    ):
        Source(spark, source).check_schemas()


@pytest.fixture
def table(spark, tmp_path) -> BatchTable:
    return BatchTable(spark, str(tmp_path / "table"), ["id"], "id int, value string")


def save(table: BatchTable, label: str, rows: list[tuple]) -> bool:
    return table.append(literal_table(table.spark, rows, table.schema), label)


def test_batch_replaces_all_previous_rows_for_its_keys(table, both_plans):
    assert table.read().collect() == []
    batches = {
        "z": (
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
            [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        ),
        "y-z": ([(1, "e")], [(1, "e"), (2, "c"), (3, "d")]),
        "x": ([], [(1, "e"), (2, "c"), (3, "d")]),
        "y": ([(2, "f"), (2, "g")], [(1, "e"), (2, "f"), (2, "g"), (3, "d")]),
        "1": ([(2, None)], [(1, "e"), (2, None), (3, "d")]),
    }
    for label, (rows, expected) in batches.items():
        assert save(table, label, rows)
        assert sorted(table.read().collect()) == expected
    assert (
        not any(save(table, label, [(9, "again")]) for label in batches)
        and table.read().count() == 3
    )


def test_failed_batch_leaves_table_unchanged(spark, table):
    save(table, "first", [(1, "a")])
    failing_df = spark.range(4).select(
        F.col("id").cast("int"),
        F.when(F.col("id") < 3, "b").otherwise(F.raise_error("lost")).alias("value"),
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, "second")
    assert table.read().collect() == [(1, "a")]
    assert save(table, "second", [(1, "c")]) and table.read().collect() == [(1, "c")]


def test_uncommitted_batch_is_ignored_and_can_be_retried(table):
    save(table, "first", [(1, "a")])
    save(table, "second", [(1, "b"), (2, "b")])
    max(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert table.read().collect() == [(1, "a")] and not table.has("second")
    assert save(table, "second", [(1, "c")]) and table.read().collect() == [(1, "c")]


def test_concurrent_appends_produce_standard_parquet_dataset(spark, table):
    assert all(
        run_concurrently(
            spark, lambda key: save(table, f"part-{key}", [(key, "a")]), range(12)
        )
    )
    arrow_table = pq.read_table(table.path)
    assert sorted(arrow_table["id"].to_pylist()) == list(range(12))
    assert sorted(
        int(name.split("-")[0]) for name in arrow_table["batch"].to_pylist()
    ) == list(range(1, 13))


def test_checkpoints_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints and df.count() == 3
    )
    assert scratch_folder(spark, "report").startswith(str(checkpoint_dir))


def test_sql_defaults_apply_only_to_unset_configs(spark):
    config_key = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.set(config_key, "9000")
    assert build_session().conf.get(config_key) == "9000"
    spark.conf.unset(config_key)
    assert build_session().conf.get(config_key) == SQL_DEFAULTS[config_key]


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_custom_config_files_override_bundled_defaults(spark, small, tmp_path):
    (tmp_path / "confounders_main.csv").write_text("confounder\nsofa\nprob_mort\n")
    (tmp_path / "risk_ranges.csv").write_text("min,max\n0,1\n0.5,1\n0,0.5\n")
    config = StudyConfig(str(tmp_path))
    assert config.separate_risk_ranges() == [(0, 0.5), (0.5, 1)]
    assert model_inputs(spark, small, config).columns == [
        "stay_id",
        "mv_elig",
        "rrt_elig",
        "vp_elig",
        "sofa",
        "prob_mort",
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("confounder\nshoe_size\n", "shoe_size"),
        ("sofa\nliver\n", "header"),
        ("confounder\nsofa\nsofa\n", "twice"),
    ],
)
def test_invalid_confounder_lists_are_rejected(spark, small, tmp_path, text, complaint):
    (tmp_path / "confounders_main.csv").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        model_inputs(spark, small, StudyConfig(str(tmp_path)))


def test_lab_export_runs_with_default_session_settings(spark, small):
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.shuffle.partitions")
    actual, expected = (
        sorted(map(repr, sql_file_export(session, small).collect()))
        for session in (default_session, spark)
    )
    assert actual and actual == expected
