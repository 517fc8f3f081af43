"""Command-line interface. See `python -m staywise --help`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import staywise
from staywise import plans, sources, streaming
from staywise.config import MAIN_COHORT, StudyConfig
from staywise.learners.design import Target
from staywise.learners.ensemble import LEARNERS
from staywise.learners.targeting import PROPENSITY_BOUNDS
from staywise.plans.analysis.cohorts import Cohort
from staywise.plans.cohort.release import open_cohort_store, merge_release
from staywise.plans.effects.any_table import (
    EffectQuestion,
    estimate_on_table,
    export_table_effects,
)
from staywise.plans.effects.effect_files import read_effect_files
from staywise.plans.effects.grid import run_effect_grid
from staywise.plans.features.catalog import build_in_catalog
from staywise.plans.features.refresh import (
    apply_incremental_batch,
    feature_store,
    run_initial_load,
)
from staywise.plans.features.table import icu_stays
from staywise.plans.reports.figures import PLOTTED_OUTCOMES, build_errorbar_series
from staywise.plans.study import StudyPipeline
from staywise.session import build_session
from staywise.sources.csv import read_csv, replace_csv
from staywise.sources.sql_file import PLACEHOLDERS, export_sql_file, register_views
from staywise.sources.tables import Source, replace_table
from staywise.streaming.chart import CodeStatus, DailyVitals
from staywise.streaming.infusions import FirstDayInsulin, FluidAlerts
from staywise.streaming.labs import LabMinima
from staywise.streaming.treatments import DialysisSessions, TreatmentEligibility

STREAMS = {
    "code_status": CodeStatus,
    "daily_vitals": DailyVitals,
    "lab_minima": LabMinima,
    "fluid_alerts": FluidAlerts,
    "first_day_insulin": FirstDayInsulin,
    "treatment_eligibility": TreatmentEligibility,
    "dialysis_sessions": DialysisSessions,
}
# Parameter names that jobs use for their output directories.
OUTPUT_PARAMS = ("destination", "output_dir", "quarantine_dir")
BOUNDS_OPTION = {
    "nargs": 2,
    "type": float,
    "metavar": ("LOW", "HIGH"),
    "help": "propensity limits; default 0.05 0.95",
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the study's public functions whose first parameters are `(spark, source_dir)`, keyed by name."""
    module_names = [
        module_info.name
        for package in (plans, sources, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: func
        for module in map(importlib.import_module, module_names)
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "source_dir"]
    }


def run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the whole study, or what an earlier run left unfinished."""
    pipeline = StudyPipeline(
        spark, options.source, options.output, options.config, options.learners
    )
    return pipeline.run(options.stop_after).orderBy("stage_no")


def run_effects(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate an effect grid from a cohort's exported analysis table."""
    analysis_df = read_csv(
        spark,
        options.analysis,
        Cohort.configured(options.config, options.cohort).schema,
    )
    grid_kwargs = {
        "cohort": options.cohort,
        "library": options.learners,
        "bounds": tuple(options.bounds),
    }
    return run_effect_grid(
        analysis_df,
        options.output,
        options.outcomes,
        config=options.config,
        **grid_kwargs,
    )


def run_estimate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Estimate a treatment's effect in each group of any Parquet table, and write one CSV per outcome."""
    outcomes = [
        *map(Target, options.binary),
        *(Target(name, binary=False) for name in options.continuous),
    ]
    spec = EffectQuestion(
        options.treatment, outcomes, options.confounders, options.groups
    )
    bounds = options.bounds or [PROPENSITY_BOUNDS]
    effects_df = estimate_on_table(
        spark.read.parquet(options.table), spec, options.learners, bounds
    )
    return export_table_effects(effects_df, spec, options.output)


def run_errorbars(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn saved effect files into error-bar series."""
    effects_df = read_effect_files(
        spark, options.effects, options.cohort, options.outcomes
    )
    return replace_csv(
        build_errorbar_series(effects_df, options.config), options.output
    )


def run_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL file and export the result of its last statement as CSV."""
    catalogs = {}
    if options.source:
        catalogs = dict.fromkeys(
            PLACEHOLDERS, register_views(spark, Source(spark, options.source))
        )
    return export_sql_file(
        spark, options.sql, options.output, catalogs | dict(options.catalog)
    )


def run_catalog(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store the helper tables in your catalog, run a SQL script that builds on them and export its result."""
    return build_in_catalog(
        spark, options.hospital, options.study, options.sql, options.output
    )


def run_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring a streaming job up to date with the files delivered so far."""
    job = STREAMS[options.name](spark, options.source, options.inbox, options.output)
    job.catch_up()
    return job.result()


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load the stored feature table if it is new, and merge a delivery of events into it."""
    store = feature_store(spark, options.output)
    source = Source(spark, options.source)
    run_initial_load(store, source)
    for label, batch_dir in options.delivery:
        apply_incremental_batch(store, source, Source(spark, batch_dir), label)
    return store.read()


def run_release(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Bring the stored cohort up to a data release and report the changes."""
    store = open_cohort_store(spark, f"{options.output}/cohort")
    return merge_release(
        store,
        icu_stays(Source(spark, options.source)),
        options.label,
        f"{options.output}/changes",
    )


def run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one job. Its table goes to OUTPUT/result as Parquet, and its reports and exports to OUTPUT/files."""
    job = discover_jobs()[options.name]
    candidate_kwargs = dict.fromkeys(OUTPUT_PARAMS, f"{options.output}/files")
    candidate_kwargs |= {"config": options.config} if options.config.folder else {}
    job_kwargs = {
        name: value
        for name, value in candidate_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    return replace_table(
        job(spark, options.source, **job_kwargs), f"{options.output}/result"
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staywise", description=staywise.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs.")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--config",
            type=StudyConfig,
            default=StudyConfig(),
            help="folder with your own lists",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.set_defaults(action=handler)
        return subparser

    study = add_command("study", run_study)
    study.add_argument("--stop-after", metavar="STAGE", help="last stage to run")

    effects = add_command("effects", run_effects)
    effects.add_argument("--analysis", required=True, help="folder of the analysis CSV")
    effects.add_argument("--outcomes", nargs="+", required=True)
    effects.add_argument("--bounds", default=PROPENSITY_BOUNDS, **BOUNDS_OPTION)

    estimate = add_command("estimate", run_estimate)
    estimate.add_argument(
        "--table", required=True, help="Parquet file or folder with one row per unit"
    )
    estimate.add_argument("--treatment", required=True, help="column with 0 or 1")
    column_help = {
        "binary": "yes/no outcomes",
        "continuous": "numeric outcomes",
        "confounders": "to adjust for",
    }
    for name, help_text in (
        column_help | {"groups": "whose values form the groups"}
    ).items():
        estimate.add_argument(
            f"--{name}", nargs="+", default=[], metavar="COLUMN", help=help_text
        )
    estimate.add_argument("--learners", nargs="+", choices=LEARNERS, default=["glm"])
    estimate.add_argument("--bounds", action="append", **BOUNDS_OPTION)

    errorbars = add_command("errorbars", run_errorbars)
    errorbars.add_argument(
        "--effects", required=True, help="output folder of an effect grid"
    )
    errorbars.add_argument("--outcomes", nargs="+", default=PLOTTED_OUTCOMES)

    export = add_command("export", run_export)
    export.add_argument("--sql", required=True, help="file with one or more statements")
    export.add_argument(
        "--catalog",
        nargs=2,
        action="append",
        default=[],
        metavar=("PLACEHOLDER", "NAME"),
    )

    catalog = add_command("catalog", run_catalog)
    catalog.add_argument(
        "--hospital",
        required=True,
        help="catalog namespace that holds the source tables",
    )
    catalog.add_argument(
        "--study", required=True, help="catalog namespace for the tables that are built"
    )
    catalog.add_argument(
        "--sql", required=True, help="script over hospital_catalog and study_catalog"
    )

    stream = add_command("stream", run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of delivered files per table",
    )

    refresh = add_command("refresh", run_refresh)
    refresh.add_argument(
        "--delivery", nargs=2, action="append", default=[], metavar=("LABEL", "FOLDER")
    )

    release = add_command("release", run_release)
    release.add_argument("--label", required=True, help="name of the release")

    job = add_command("job", run_job)
    job.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="one of the jobs that `list` shows",
    )

    for subparser in (study, export, stream, refresh, release, job):
        subparser.add_argument(
            "--source",
            required=subparser is not export,
            help="folder of the source tables",
        )
    for subparser in (study, effects):
        subparser.add_argument(
            "--learners",
            default="full",
            help="learner list: full, base, regression or your own",
        )
    for subparser in (effects, errorbars):
        subparser.add_argument(
            "--cohort", default=MAIN_COHORT, help="one of the configured cohorts"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {job.__doc__.splitlines()[0]}")
    else:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger(staywise.__name__).setLevel(logging.INFO)
        spark = SparkSession.getActiveSession() or build_session(options.master)
        options.action(spark, options).show(truncate=40)
