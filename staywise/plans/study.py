"""Resumable end-to-end study pipeline, from source tables to effect files and report tables."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.operators.fingerprint import digest
from staywise.plans.analysis.cohorts import Cohort, build_analysis_for_cohorts
from staywise.plans.analysis.table import ANALYSIS_COLUMNS
from staywise.plans.cohort.exports import export_cohort
from staywise.plans.effects.grid import run_effect_grid
from staywise.plans.features.code_status import write_code_status
from staywise.plans.features.diagnoses import build_comorbidities, write_icd10_codes
from staywise.plans.features.table import (
    FEATURE_SCHEMA,
    HelperTables,
    build_features,
    export_features,
)
from staywise.plans.reports.baseline import write_baseline_report
from staywise.plans.reports.crosstabs import (
    write_positivity_report,
    write_sanity_report,
)
from staywise.session import (
    run_concurrently,
    observe_row_count,
    literal_table,
    scratch_folder,
)
from staywise.sources.batches import BatchTable
from staywise.sources.csv import read_csv, replace_csv
from staywise.sources.tables import Source, replace_table

logger = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "stage string, stage_no int, row_count bigint, finished_in_run int, inputs string"
)
GRID_KINDS = {"binary_effect_grid": "binary", "continuous_effect_grid": "continuous"}


class Step(NamedTuple):
    """Stages that are built together. `build` takes the pending stages, writes them and returns their row counts."""

    stages: list[str]
    build: Callable[[list[str]], dict[str, int]]


class StudyPipeline:
    """Resumable pipeline whose stages write to `output_dir/<stage>` and read upstream outputs from there.

    A stage is recorded in the manifest only after its output is complete, and later runs skip recorded stages.
    Each entry holds a digest of the source files and the settings its stage uses, and the stage is rerun if that
    digest changes. Until the rerun finishes, a tombstone entry with a null digest invalidates the old one.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str,
        config: StudyConfig = DEFAULT_CONFIG,
        library: str = "full",
    ):
        self.spark = spark
        self.tables = Source(spark, source_dir)
        self.output_dir = output_dir
        self.config, self.library = config, library
        self.cohort = Cohort.configured(config)
        self.manifest = BatchTable(
            spark, self.path("manifest"), ["stage"], MANIFEST_SCHEMA
        )

    def path(self, stage: str) -> str:
        return f"{self.output_dir}/{stage}"

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the pending stages, up to and including `stop_after`, and return the manifest."""
        phases = self._phases()
        stage_names = [
            name for phase in phases for step in phase for name in step.stages
        ]
        if stop_after not in (None, *stage_names):
            raise ValueError(
                f"{stop_after!r} is not one of the stages {', '.join(stage_names)}"
            )
        self.tables.check_schemas()
        input_digests = self._inputs(stage_names)
        entries = self.manifest.read().collect()
        completed = {
            entry.stage
            for entry in entries
            if entry.inputs == input_digests[entry.stage]
        }
        pending = (
            set(
                stage_names[: stage_names.index(stop_after) + 1]
                if stop_after
                else stage_names
            )
            - completed
        )
        run_number = 1 + max((entry.finished_in_run for entry in entries), default=0)
        if stale_entries := [
            entry for entry in entries if entry.inputs and entry.stage not in completed
        ]:
            logger.warning(
                "the inputs of %s have changed",
                ", ".join(sorted(entry.stage for entry in stale_entries)),
            )
            self._record(
                [
                    (entry.stage, entry.stage_no, None, entry.finished_in_run, None)
                    for entry in stale_entries
                ]
            )

        def run_step(step: Step) -> None:
            stages = [name for name in step.stages if name in pending]
            logger.info("starting stage %s", " and ".join(stages))
            row_counts = step.build(stages)
            self._record(
                [
                    (
                        name,
                        stage_names.index(name) + 1,
                        row_counts[name],
                        run_number,
                        input_digests[name],
                    )
                    for name in stages
                ]
            )
            for name in stages:
                logger.info("finished stage %s with %d rows", name, row_counts[name])

        for phase in phases:
            run_concurrently(
                self.spark,
                run_step,
                [step for step in phase if pending.intersection(step.stages)],
            )
        return self.manifest.read().filter("inputs IS NOT NULL").drop("inputs")

    def _inputs(self, stages: list[str]) -> dict[str, str]:
        config = self.config
        source_fingerprint = self.tables.fingerprint()
        report_settings = self.cohort, config.risk_ranges()
        grid_settings = (
            *report_settings,
            config.grid_outcomes(),
            config.learners(self.library),
        )
        settings_by_stage = {
            "analysis_table": self.cohort.schema,
            "binary_effect_grid": grid_settings,
            "continuous_effect_grid": grid_settings,
            "table_one": report_settings,
            "positivity_table": report_settings,
            "sanity_table": report_settings,
        }
        return {
            stage: digest(source_fingerprint, settings_by_stage.get(stage))
            for stage in stages
        }

    def _record(self, entries: list[tuple]) -> None:
        self.manifest.append(
            literal_table(self.spark, entries, MANIFEST_SCHEMA).coalesce(1),
            uuid.uuid4().hex,
        )

    def _phases(self) -> list[list[Step]]:
        """Return the steps grouped into phases, in execution order. Steps within a phase are independent."""
        tables, config = self.tables, self.config
        return [
            [
                self._table_step(
                    "icd10_code_table", lambda *args: write_icd10_codes(tables, *args)
                ),
                self._table_step(
                    "code_status_table", lambda *args: write_code_status(tables, *args)
                ),
            ],
            [self._table_step("comorbidity_table", self._comorbidities)],
            [self._table_step("stay_feature_table", self._features)],
            [self._table_step("sepsis_cohort", self._cohort)],
            [self._table_step("analysis_table", self._prepare_analysis)],
            [
                Step(list(GRID_KINDS), self._grids),
                self._report_step(
                    "table_one",
                    lambda path: write_baseline_report(self._members(), path),
                ),
                self._report_step(
                    "positivity_table",
                    lambda path: write_positivity_report(self._members(), path, config),
                ),
                self._report_step(
                    "sanity_table",
                    lambda path: write_sanity_report(self._members(), path, config),
                ),
            ],
        ]

    def _table_step(
        self, stage: str, write_fn: Callable[[str, Observation], DataFrame]
    ) -> Step:
        """Create a step that writes a table. Tables grow with the sources, so count rows on write to avoid a rescan."""

        def build(_: list[str]) -> dict[str, int]:
            write_fn(self.path(stage), observation := Observation())
            return {stage: observation.get["rows"]}

        return Step([stage], build)

    def _report_step(self, stage: str, write_fn: Callable[[str], DataFrame]) -> Step:
        return Step([stage], lambda _: {stage: write_fn(self.path(stage)).count()})

    def _table(self, stage: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage))

    def _export(self, stage: str) -> DataFrame:
        return read_csv(self.spark, self.path(stage), FEATURE_SCHEMA)

    def _analysis(self) -> DataFrame:
        return read_csv(self.spark, self.path("analysis_table"), self.cohort.schema)

    def _members(self) -> DataFrame:
        return self.cohort.select(self._analysis())

    def _comorbidities(self, path: str, observation: Observation) -> DataFrame:
        return replace_table(
            observe_row_count(
                build_comorbidities(self.tables, self._table("icd10_code_table")),
                observation,
            ),
            path,
        )

    def _features(self, path: str, observation: Observation) -> DataFrame:
        helper_tables = HelperTables(
            self._table("code_status_table"), self._table("comorbidity_table")
        )
        return export_features(
            build_features(self.tables, helper_tables), path, observation
        )

    def _cohort(self, path: str, observation: Observation) -> DataFrame:
        return export_cohort(
            self._export("stay_feature_table"),
            path,
            self.path("selection_report"),
            observation,
        )

    def _prepare_analysis(self, path: str, observation: Observation) -> DataFrame:
        analysis_df = build_analysis_for_cohorts(
            self.tables,
            [self.cohort],
            list(ANALYSIS_COLUMNS),
            self._export("sepsis_cohort"),
        )
        return replace_csv(observe_row_count(analysis_df, observation), path)

    def _grids(self, stages: list[str]) -> dict[str, int]:
        """Estimate the grids together, since they share stays and propensity models, and write them separately."""
        stage_by_outcome = {
            outcome: stage
            for stage in stages
            for outcome in self.config.outcome_names(GRID_KINDS[stage])
        }
        path_by_outcome = {
            outcome: self.path(stage) for outcome, stage in stage_by_outcome.items()
        }
        effects_df = run_effect_grid(
            self._analysis(),
            path_by_outcome,
            list(path_by_outcome),
            library=self.library,
            config=self.config,
        )
        return Counter(
            stage_by_outcome[row.outcome]
            for row in effects_df.select("outcome").collect()
        )


def study_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run the study with the two fast learners, stopping after the cohort and then resuming. Return the manifest."""
    study_dir = output_dir or scratch_folder(spark, "study")
    StudyPipeline(spark, source_dir, study_dir, config, "base").run(
        stop_after="sepsis_cohort"
    )
    return StudyPipeline(spark, source_dir, study_dir, config, "base").run()
