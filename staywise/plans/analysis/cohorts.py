"""Configured cohorts: row filters, model columns and treatment eligibility periods."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.config import MAIN_COHORT, StudyConfig
from staywise.functions.clinical import started_within_period
from staywise.operators.skew import skew_join
from staywise.plans.analysis.exposure import ELIGIBILITY_DAYS, TREATMENT_FLAG_COLUMNS
from staywise.plans.analysis.table import (
    ANALYSIS_COLUMNS,
    build_analysis,
    check_numeric_columns,
    prepare_analysis,
)
from staywise.plans.quality.audits import compute_infusion_coverage, unit_and_year_keys
from staywise.session import materialize
from staywise.sources.tables import TableMap

COVERAGE = "unit_coverage"


class Cohort(NamedTuple):
    """A cohort definition: the SQL predicate `where` that filters stays, and the columns used by its models.

    Each treatment effect is adjusted for the confounders and the other treatments. `periods` lists the
    therapies whose eligibility period, in days, overrides the analysis table's default.
    """

    name: str
    treatments: tuple[str, ...]
    confounders: tuple[str, ...]
    where: str = "true"
    periods: tuple[tuple[str, int], ...] = ()

    @classmethod
    def configured(cls, config: StudyConfig, name: str = MAIN_COHORT) -> Cohort:
        if name not in (settings := config.cohorts()):
            raise ValueError(f"cohorts.csv does not list {name}")
        cohort = cls(
            name,
            tuple(config.treatments()),
            tuple(config.confounders(name)),
            settings[name].stays,
        )
        check_numeric_columns(cohort.predictors)
        return cohort.with_periods(**settings[name].periods)

    def with_periods(self, **days: int) -> Cohort:
        return self._replace(
            periods=tuple(
                sorted((dict(self.periods) | days).items() - ELIGIBILITY_DAYS.items())
            )
        )

    @property
    def predictors(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.confounders + self.treatments))

    @property
    def defining_columns(self) -> list[str]:
        """The input columns required by `select`."""
        filter_columns = [
            token
            for token in re.findall(r"\w+", self.where.lower())
            if token in (*ANALYSIS_COLUMNS, COVERAGE)
        ]
        period_columns = [
            name
            for therapy, _ in self.periods
            for name in (TREATMENT_FLAG_COLUMNS[therapy], _start_offset_column(therapy))
        ]
        return list(dict.fromkeys(filter_columns + period_columns))

    @property
    def schema(self) -> str:
        """The schema of the cohort's analysis CSV: the analysis columns plus any extra defining columns."""
        extra_fields = {
            name: "double"
            for name in self.defining_columns
            if name not in ANALYSIS_COLUMNS
        }
        return ", ".join(
            f"{name} {dtype}"
            for name, dtype in (ANALYSIS_COLUMNS | extra_fields).items()
        )

    def select(self, analysis: DataFrame) -> DataFrame:
        """Filter to the cohort's stays and recompute treatment arms for its overridden periods. Idempotent."""
        if missing := [
            name for name in self.defining_columns if name not in analysis.columns
        ]:
            raise ValueError(
                f"cohort {self.name} needs {', '.join(missing)}; use its own analysis table"
            )
        arm_columns = {
            f"{name}_elig": started_within_period(
                TREATMENT_FLAG_COLUMNS[name], _start_offset_column(name), days
            )
            for name, days in self.periods
        }
        return analysis.filter(self.where).withColumns(arm_columns)


def _start_offset_column(therapy: str) -> str:
    return f"{therapy}_init_offset_d_abs"


def build_analysis_for_cohorts(
    tables: TableMap,
    cohorts: Sequence[Cohort],
    columns: Sequence[str],
    features: DataFrame | None = None,
) -> DataFrame:
    """Return all analysis stays with `columns` and the defining columns of `cohorts`, reusing `features` if given."""
    output_columns = list(
        dict.fromkeys(
            [
                *columns,
                *(name for cohort in cohorts for name in cohort.defining_columns),
            ]
        )
    )
    base_columns = [name for name in output_columns if name != COVERAGE] + [
        "first_careunit",
        "icu_intime",
    ] * (COVERAGE in output_columns)
    stays = (
        build_analysis(tables, base_columns)
        if features is None
        else prepare_analysis(features, base_columns)
    )
    if COVERAGE not in output_columns:
        return stays
    coverage = compute_infusion_coverage(tables).select(
        F.struct("first_careunit", "admit_year").alias("unit_year"),
        F.col("coverage").alias(COVERAGE),
    )
    keyed_stays = stays.withColumn("unit_year", F.struct(*unit_and_year_keys()))
    return materialize(
        skew_join(keyed_stays, coverage, "unit_year", "left").select(*output_columns)
    )
