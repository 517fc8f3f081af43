"""End-to-end tests for multi-step jobs: output files, recovery after failure and idempotent reruns."""

from __future__ import annotations

import csv
import inspect
import shutil
from collections import ChainMap
from pathlib import Path

import pytest

from staywise.cli import OUTPUT_PARAMS, discover_jobs, main
from staywise.config import StudyConfig
from staywise.operators.skew import HotKeys
from staywise.plans import study
from staywise.plans.cohort.exports import sepsis_cohort
from staywise.plans.cohort.release import (
    cohort_release_merge,
    open_cohort_store,
    get_current_members,
    merge_release,
)
from staywise.plans.effects import grid
from staywise.plans.effects.effect_files import read_effect_files
from staywise.plans.features.catalog import catalog_table_build
from staywise.plans.features.refresh import (
    INCREMENTAL_TABLES,
    apply_incremental_batch,
    feature_store,
    run_initial_load,
)
from staywise.plans.features.table import (
    FEATURE_SORT_KEYS,
    FEATURE_SCHEMA,
    icu_stays,
    stay_feature_table,
)
from staywise.plans.quality.validation import source_validation
from staywise.sources.csv import read_csv
from staywise.sources.tables import SchemaMismatchError, Source
from tests.brute_force import BaseEnsemble, effect_grid, study_frame
from tests.support import (
    assert_same_rows,
    time_after_entry,
    read_csv_rows,
    defined,
    septic,
    stay,
    write_source,
)


def report(folder: Path) -> list[list[str]]:
    (path,) = folder.glob("*.csv")
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def command(*args: str, **options: object) -> None:
    main(
        [
            *args,
            *(
                token
                for name, value in options.items()
                for token in (f"--{name}", str(value))
            ),
        ]
    )


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


@pytest.fixture(scope="module")
def finished(spark, small, tmp_path_factory) -> Path:
    """Return the output directory of a study resumed after failing between the cohort write and its checkpoint."""
    output = tmp_path_factory.mktemp("study")
    export_cohort = study.export_cohort

    def export_then_fail(*args):
        export_cohort(*args)
        raise ConnectionError("lost")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(study, "export_cohort", export_then_fail)
        command("study", source=small, output=output, learners="base")
    feature_mtimes = get_file_mtimes(output / "stay_feature_table")
    command("study", source=small, output=output, learners="base")
    assert get_file_mtimes(output / "stay_feature_table") == feature_mtimes
    return output


def test_restart_skips_completed_stages(spark, small, finished):
    mtimes_before = get_file_mtimes(finished)
    manifest = study.StudyPipeline(spark, small, str(finished), library="base").run()
    expected = [
        row | {"finished_in_run": 1 + (row["stage_no"] > 4)}
        for row in defined(small, "study_run").to_pylist()
    ]
    assert_same_rows(manifest.toArrow(), expected)
    assert get_file_mtimes(finished) == mtimes_before


def test_source_change_invalidates_completed_stages(spark, tmp_path):
    def run_pipeline(n_stays: int, stop_after: str) -> dict:
        source = write_source(
            tmp_path / "source", icustay_detail=list(map(stay, range(n_stays)))
        )
        manifest = study.StudyPipeline(spark, source, str(tmp_path / "output")).run(
            stop_after
        )
        return {
            row.stage: (row.row_count, row.finished_in_run)
            for row in manifest.collect()
        }

    assert run_pipeline(1, "comorbidity_table")["comorbidity_table"] == (1, 1)
    assert run_pipeline(2, "code_status_table") == {
        "icd10_code_table": (0, 2),
        "code_status_table": (2, 2),
    }


@pytest.mark.parametrize(("n_septic", "n_analysed"), [(3, 2), (0, 0)])
def test_stage_row_counts_need_no_count_action(
    spark, many_files, monkeypatch, tmp_path, n_septic, n_analysed
):
    stays = [
        stay(1),
        stay(1),
        stay(2, first_careunit="two\nlines"),
        stay(3),
        stay(4, los_icu=None),
    ]
    first_days = [septic(1), septic(2), septic(3, oasis_prob=None)][:n_septic]
    codes = [
        {"hadm_id": 1, "icd_code": code, "icd_version": 10}
        for code in ("I10", "I10", None)
    ]
    source = write_source(
        tmp_path / "source",
        icustay_detail=stays,
        stay_first_day=first_days,
        diagnoses_icd=codes,
    )
    monkeypatch.setattr(type(spark.range(0)), "count", None)
    manifest = study.StudyPipeline(spark, source, str(tmp_path / "output")).run(
        "analysis_table"
    )
    counts = [row.row_count for row in manifest.orderBy("stage_no").collect()]
    # The join fans out: each copy of the duplicated stay matches both of its rows in the code status table.
    assert counts == [1, 5, 4, 6, n_septic, n_analysed]
    exports = ["stay_feature_table", "sepsis_cohort", "analysis_table"]
    assert counts[3:] == [
        len(read_csv_rows(tmp_path / "output" / name)) for name in exports
    ]


def test_config_change_reruns_only_dependent_stages(spark, small, finished, tmp_path):
    (tmp_path / "risk_ranges.csv").write_text("min,max\n0,1\n")
    output = shutil.copytree(finished, tmp_path / "output")
    manifest = (
        study.StudyPipeline(
            spark, small, str(output), StudyConfig(str(tmp_path)), "base"
        )
        .run()
        .collect()
    )
    assert {row.stage_no for row in manifest if row.finished_in_run == 3} == set(
        range(7, 12)
    )
    assert {row.stage: row.row_count for row in manifest}["binary_effect_grid"] == 18


def test_schema_mismatch_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(SchemaMismatchError):
        study.StudyPipeline(
            spark, str(tmp_path / "absent"), str(tmp_path / "output")
        ).run()
    assert not (tmp_path / "output").exists()


@pytest.mark.parametrize(
    ("stage", "outcome"),
    [("binary_effect_grid", "odd_hour"), ("continuous_effect_grid", "free_days_mv_28")],
)
def test_effect_files_match_reference_estimates(spark, small, finished, stage, outcome):
    effects_df = read_effect_files(spark, str(finished / stage), "main", [outcome])
    assert effects_df.select("learners").distinct().collect() == [(["glm", "mean"],)]
    estimates_df = effects_df.drop(
        "cohort", "outcome_total", "learners", "q_weights", "g_weights"
    )
    expected = effect_grid(*study_frame(small), [outcome], BaseEnsemble)
    assert_same_rows(
        estimates_df.toArrow(),
        [{name: row[name] for name in estimates_df.columns} for row in expected],
        tolerance=1e-7,
    )


def test_completed_grid_is_not_recomputed(finished, monkeypatch):
    monkeypatch.setattr(grid, "estimate_effects", None)
    folder = finished / "binary_effect_grid"
    rows_before = report(folder / "main" / "blood_yes")
    command(
        "effects",
        analysis=finished / "analysis_table",
        outcomes="blood_yes",
        learners="base",
        output=folder,
    )
    assert (
        report(folder / "main" / "blood_yes") == rows_before and len(rows_before) == 16
    )


def test_baseline_report(small, finished):
    stays = defined(small, "analysis_table").to_pandas()
    header, *lines = report(finished / "table_one")
    n_white = stays.ethnicity_white.sum()
    overall = {(line[0], line[1]): line[-1] for line in lines}
    assert header[2:] == [
        f"Non-White (N={len(stays) - n_white})",
        f"White (N={n_white})",
        f"Overall (N={len(stays)})",
    ]
    assert len({line[0] for line in lines}) == 32
    assert (
        overall["Sex", "Female"]
        == f"{stays.gender.sum()} ({100 * stays.gender.mean():.1f}%)"
    )
    assert (
        overall["Age (years)", "Mean (SD)"]
        == f"{stays.admission_age.mean():.1f} ({stays.admission_age.std():.1f})"
    )
    assert overall[
        "SOFA organ failure score", "Median (Q1, Q3)"
    ] == "{:.1f} ({:.1f}, {:.1f})".format(*stays.sofa.quantile([0.5, 0.25, 0.75]))
    assert [line[1] for line in lines if line[0] == "Charlson group"][:4] == [
        "0 - 3",
        "4 - 6",
        "7 - 10",
        "11 and above",
    ]


def test_sanity_report(small, finished):
    header, group_sizes, *lines = report(finished / "sanity_table")
    assert header[2:4] + header[-2:] == [
        "0 - 6: Survived",
        "0 - 6: Died",
        "Overall: Survived",
        "Overall: Died",
    ]
    cells = {
        (*line[:2], column): cell
        for line in lines
        for column, cell in zip(header, line)
    }
    for row in defined(small, "sanity_table").to_pylist():
        column = f"{row['risk_bin']}: {row['mortality']}"
        assert cells[row["treatment"], str(row["level"]), column] == row["cell"]
        assert group_sizes[header.index(column)] == f"(N={row['group_n']})"


def test_positivity_report(small, finished):
    header, *lines = report(finished / "positivity_table")
    rows = defined(small, "positivity_table").to_pylist()
    expected = {
        f"{row['mortality']}, {row['risk_bin']} (N={row['group_n']})": row["cell"]
        for row in rows
        if row["level"] == "White group"
    }
    assert (
        len(lines) == 8
        and dict(zip(header, lines[-1]))
        == {"variable": "Race", "level": "White group"} | expected
    )


def test_selection_report(small, finished):
    (path,) = (finished / "selection_report" / "step=4").glob("*.txt")
    cohort = defined(small, "sepsis_cohort").to_pandas()
    assert path.read_text().startswith(f"Step 4 (race_known): {len(cohort)} stays kept")
    assert f"Female {100 * cohort.sex_female.mean():.1f}%" in path.read_text()


def test_list_command(capsys):
    command("list")
    assert len(capsys.readouterr().out.splitlines()) == len(discover_jobs())


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in discover_jobs() if f"| `{name}` |" not in job_docs] == []


def test_job_command_writes_result_and_exports_to_output_dir(spark, small, tmp_path):
    command("job", "sepsis_diagnosis_extract", source=small, output=tmp_path)
    expected = defined(small, "sepsis_diagnosis_extract")
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_same_rows(result_df.toArrow(), expected)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "files"), result_df.schema).toArrow(), expected
    )


def test_jobs_that_write_files_accept_an_output_path():
    writer_jobs = {
        name: job
        for name, job in discover_jobs().items()
        if "scratch_folder(" in inspect.getsource(job)
    }
    assert len(writer_jobs) > 15
    assert all(
        set(OUTPUT_PARAMS) & set(inspect.signature(job).parameters)
        for job in writer_jobs.values()
    )


@pytest.fixture
def many_files(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def read_exported_ids(folder: Path) -> list[tuple[int, ...]]:
    return [
        tuple(int(row[name]) for name in FEATURE_SORT_KEYS)
        for row in read_csv_rows(folder)
    ]


def test_feature_exports_are_globally_sorted_across_part_files(
    spark, small, finished, many_files, tmp_path
):
    stay_feature_table(spark, small, str(tmp_path / "alone"))
    sepsis_cohort(spark, small, str(tmp_path))
    expected = defined(small, "stay_feature_table").to_pylist()
    exported = read_csv(spark, str(tmp_path / "alone"), FEATURE_SCHEMA).toArrow()
    assert_same_rows(
        exported,
        [
            {name: None if row[name] == "" else row[name] for name in row}
            for row in expected
        ],
    )
    assert len(list((tmp_path / "alone").glob("*.csv"))) > 1
    for name, subdirs in {
        "stay_feature_table": ["alone", "features"],
        "sepsis_cohort": ["cohort"],
    }.items():
        sorted_ids = sorted(
            zip(*defined(small, name).select(FEATURE_SORT_KEYS).to_pydict().values())
        )
        for folder in [finished / name, *(tmp_path / subdir for subdir in subdirs)]:
            assert read_exported_ids(folder) == sorted_ids


def test_sql_script_builds_from_persisted_helper_tables(
    spark, small, many_files, tmp_path
):
    for _ in range(2):
        result_df = catalog_table_build(spark, small, str(tmp_path))
    assert_same_rows(result_df.toArrow(), defined(small, "catalog_table_build"))
    assert (
        read_exported_ids(tmp_path / "stay_conditions")
        == result_df.orderBy("row_no").select(*FEATURE_SORT_KEYS).collect()
    )


def test_catalog_command(spark, small, tmp_path):
    spark.sql("CREATE DATABASE ward")
    spark.sql("CREATE DATABASE desk")
    for name in ("icustay_detail", "chartevents", "diagnoses_icd", "icd_crosswalk"):
        Source(spark, small)[name].write.saveAsTable(f"ward.{name}")
    sql_path = tmp_path / "codes.sql"
    sql_path.write_text(
        "CREATE VIEW desk.codes AS TABLE study_catalog.icd10_code_table; SELECT count(*) n FROM desk.codes"
    )
    command(
        "catalog",
        hospital="ward",
        study="desk",
        sql=sql_path,
        output=tmp_path / "count",
    )
    assert report(tmp_path / "count") == [
        ["n"],
        [str(defined(small, "icd10_code_table").num_rows)],
    ]

    spark.range(3).write.saveAsTable("ward.icd10_code_table")
    with pytest.raises(FileExistsError):
        command(
            "catalog",
            hospital="ward",
            study="ward",
            sql=sql_path,
            output=tmp_path / "count",
        )
    assert spark.table("ward.icd10_code_table").count() == 3


def test_export_command(spark, small, tmp_path):
    sql_path = tmp_path / "count.sql"
    sql_path.write_text("SELECT count(*) AS n FROM ward.icustay_detail;")
    command(
        "export",
        "--catalog",
        "ward",
        "global_temp",
        sql=sql_path,
        source=small,
        output=tmp_path / "count",
    )
    assert report(tmp_path / "count") == [
        ["n"],
        [str(defined(small, "stay_demographics").num_rows)],
    ]


def test_errorbars_command(finished, tmp_path):
    command(
        "errorbars",
        effects=finished / "binary_effect_grid",
        outcomes="odd_hour",
        output=tmp_path / "bars",
    )
    assert len(report(tmp_path / "bars")) == 13


def test_refresh_and_release_commands(spark, tmp_path):
    stay_tables = {"icustay_detail": [stay(1), stay(2)], "stay_first_day": [septic(1)]}
    chart_events = [
        {
            "stay_id": 2,
            "itemid": 223758,
            "charttime": time_after_entry(),
            "value": "DNR",
        }
    ]
    command(
        "refresh",
        source=write_source(tmp_path / "before", **stay_tables),
        output=tmp_path / "features",
    )
    batch_path = write_source(tmp_path / "delivery", chartevents=chart_events)
    source = write_source(tmp_path / "after", chartevents=chart_events, **stay_tables)
    command(
        "refresh",
        "--delivery",
        "week-2",
        batch_path,
        source=source,
        output=tmp_path / "features",
    )
    features_df = feature_store(spark, str(tmp_path / "features")).read()
    assert sorted(
        features_df.select("stay_id", "last_code", "refreshed").collect()
    ) == [(1, None, False), (2, "DNR", True)]

    command("release", source=source, label="spring", output=tmp_path)
    assert get_current_members(
        open_cohort_store(spark, str(tmp_path / "cohort"))
    ).collect() == [(1, 1)]


def test_incremental_batch_rewrites_only_affected_stays(spark, small, tmp_path):
    tables = Source(spark, small)
    store = feature_store(spark, str(tmp_path / "features"))
    batch = {
        name: tables[name].where("year(storetime) = 2018")
        for name in INCREMENTAL_TABLES
    }
    initial_tables = {
        name: tables[name].where("year(storetime) IS DISTINCT FROM 2018")
        for name in INCREMENTAL_TABLES
    }
    run_initial_load(store, ChainMap(initial_tables, tables))
    assert apply_incremental_batch(
        store, tables, batch, "first"
    ) and not apply_incremental_batch(store, tables, batch, "first")
    assert apply_incremental_batch(store, tables, batch, "resent")
    features_df = store.read()
    assert_same_rows(
        features_df.drop("refreshed").toArrow(), defined(small, "stay_feature_table")
    )
    n_rewritten = store.history().where("batch LIKE '%-resent'").count()
    assert (
        0
        < n_rewritten
        == features_df.where("refreshed").count()
        < features_df.count() / 4
    )


def test_incremental_batch_does_not_scan_history_for_hot_keys(
    spark, both_plans, monkeypatch, tmp_path
):
    stays = [
        stay(1),
        stay(1),
        stay(2, hadm_id=None),
        stay(3),
        stay(4, hadm_id=3),
        stay(5),
    ]
    doses = [
        {"stay_id": stay_id, "itemid": 225158, "amount": 10.0}
        for stay_id in [1] * 9 + [2, None]
    ]
    lab_results = [
        {"hadm_id": hadm_id, "itemid": 50909, "valuenum": 4.0}
        for hadm_id in (3, 3, None)
    ]
    chart_events = [
        {
            "stay_id": 2,
            "itemid": 223758,
            "charttime": time_after_entry(hours=1),
            "value": "DNR",
        }
    ]
    chart_events += [{"stay_id": 2, "itemid": 223758, "charttime": time_after_entry()}]
    events = {
        "inputevents": doses,
        "labevents": lab_results,
        "chartevents": chart_events,
    }
    store = feature_store(spark, str(tmp_path / "features"))
    run_initial_load(
        store, Source(spark, write_source(tmp_path / "before", icustay_detail=stays))
    )
    # The dose for stay 5 is not in any incremental batch, so it must not be written to the store.
    history = events | {"inputevents": [*doses, doses[0] | {"stay_id": 5}]}
    tables = Source(
        spark, write_source(tmp_path / "after", icustay_detail=stays, **history)
    )
    scanned_files, detect_hot_keys = [], HotKeys.of
    monkeypatch.setattr(
        HotKeys,
        "of",
        lambda df, keys: scanned_files.extend(df.inputFiles())
        or detect_hot_keys(df, keys),
    )

    assert apply_incremental_batch(
        store,
        tables,
        Source(spark, write_source(tmp_path / "delivery", **events)),
        "week-2",
    )
    assert [
        path for path in scanned_files if Path(path).stem in INCREMENTAL_TABLES
    ] == []
    features_df = store.read().select(
        "stay_id",
        "fluids_volume",
        "cortisol_min",
        "first_code",
        "last_code",
        "refreshed",
    )
    assert features_df.orderBy("stay_id").collect() == [
        *[(1, 90, None, None, None, True)] * 2,
        (2, 10, None, None, "DNR", True),
        (3, None, 4, None, None, True),
        (4, None, 4, None, None, True),
        (5, None, None, None, None, False),
    ]


def test_release_merge_inserts_updates_and_deletes_patients(spark, tmp_path):
    stays = [
        stay(stay_id, icu_intime=time_after_entry(days=-400))
        for stay_id in (11, 12, 13)
    ]
    stays += [
        stay(1, subject_id=11),
        stay(2, subject_id=12, race="OTHER"),
        stay(23, subject_id=13),
        stay(14),
    ]
    source = write_source(
        tmp_path / "source",
        icustay_detail=stays,
        stay_first_day=[septic(row["stay_id"]) for row in stays],
    )
    changes_df = cohort_release_merge(spark, source, str(tmp_path))
    assert sorted(changes_df.collect()) == [
        (11, 11, 1, "update"),
        (12, 12, None, "delete"),
        (13, 13, 13, "unchanged"),
        (14, None, 14, "insert"),
    ]
    store = open_cohort_store(spark, str(tmp_path / "cohort"))
    rerun_changes_df = merge_release(
        store, icu_stays(Source(spark, source)), "resent", str(tmp_path / "changes")
    )
    assert {row.change_type for row in rerun_changes_df.collect()} == {"unchanged"}
    assert sorted(get_current_members(store).collect()) == [(11, 1), (13, 13), (14, 14)]


def test_invalid_rows_are_quarantined_with_violated_rule(spark, tmp_path):
    rows = [
        {"stay_id": stay_id, "charttime": time_after_entry(days=day)}
        for stay_id, day in [(1, 0), (1, 6), (1, 6), (2, 0)]
    ]
    source = write_source(
        tmp_path / "source", icustay_detail=[stay(1)], rrt_events=rows
    )
    mtimes_before = get_file_mtimes(tmp_path / "source")
    source_validation(spark, source, str(tmp_path / "quarantine"))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "rrt_events")
    ).select("stay_id", "rule", "n_bad")
    assert sorted(quarantined_df.collect()) == [
        (1, "outside_stay", 2),
        (1, "repeated_row", 1),
        (2, "unknown_stay", 1),
    ]
    assert get_file_mtimes(tmp_path / "source") == mtimes_before
