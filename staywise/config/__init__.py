"""Study configuration, stored as small CSV files with headers. Each bundled file can be overridden individually."""

from __future__ import annotations

import csv
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import NamedTuple

MAIN_COHORT = "main"


class RiskRange(NamedTuple):
    """A range of predicted mortality."""

    start: float
    end: float


class GridOutcome(NamedTuple):
    """An effect grid outcome, with its kind (`binary` or `continuous`) and the race groups to estimate it for."""

    name: str
    kind: str
    races: tuple[str, ...]


class CohortSettings(NamedTuple):
    """A cohort's SQL filter on stays, and its eligibility period in days for each therapy."""

    stays: str
    periods: dict[str, int]


@dataclass(frozen=True)
class StudyConfig:
    """Loads each config file from `folder` if present, falling back to the bundled default."""

    folder: str | None = None

    def treatments(self) -> list[str]:
        return self._names("treatments.csv", "treatment")

    def cohorts(self) -> dict[str, CohortSettings]:
        therapies = ["mv", "rrt", "vp"]
        rows = self._rows(
            "cohorts.csv",
            ["cohort", "stays", *(f"{therapy}_days" for therapy in therapies)],
        )
        cohorts = {
            name: CohortSettings(stay_filter, dict(zip(therapies, map(int, days))))
            for name, stay_filter, *days in rows
        }
        if len(cohorts) < len(rows):
            raise ValueError("cohorts.csv lists a name twice")
        return cohorts

    def confounders(self, cohort: str = MAIN_COHORT) -> list[str]:
        return self._names(f"confounders_{cohort}.csv", "confounder")

    def learners(self, library: str) -> list[str]:
        return self._names(f"learners_{library}.csv", "learner")

    def crude_outcomes(self) -> list[str]:
        return self._names("crude_outcomes.csv", "outcome")

    def grid_outcomes(self) -> list[GridOutcome]:
        rows = self._rows("grid_outcomes.csv", ["outcome", "kind", "races"])
        outcomes = [
            GridOutcome(name, kind, tuple(races.split())) for name, kind, races in rows
        ]
        if unknown_kinds := {outcome.kind for outcome in outcomes} - {
            "binary",
            "continuous",
        }:
            raise ValueError(
                f"grid_outcomes.csv: unknown kinds {sorted(unknown_kinds)}"
            )
        return outcomes

    def outcome_names(self, kind: str | None = None) -> list[str]:
        """Return the grid outcome names, optionally filtered by `kind`."""
        return [
            outcome.name
            for outcome in self.grid_outcomes()
            if kind in (None, outcome.kind)
        ]

    def risk_ranges(self) -> list[RiskRange]:
        return [
            RiskRange(float(start), float(end))
            for start, end in self._rows("risk_ranges.csv", ["min", "max"])
        ]

    def separate_risk_ranges(self) -> list[RiskRange]:
        """Return the risk ranges that do not contain another range, in ascending order."""
        ranges = set(self.risk_ranges())
        return sorted(
            outer
            for outer in ranges
            if not any(
                outer.start <= start and end <= outer.end
                for start, end in ranges - {outer}
            )
        )

    def _names(self, file_name: str, column_name: str) -> list[str]:
        names = [name for (name,) in self._rows(file_name, [column_name])]
        if len(set(names)) < len(names):
            raise ValueError(f"{file_name} lists a name twice")
        return names

    def _rows(self, file_name: str, header: list[str]) -> list[list[str]]:
        lines = self._locate(file_name).read_text(encoding="utf-8-sig").splitlines()
        csv_lines = [
            line for line in lines if line.strip() and not line.startswith("#")
        ]
        rows = [[cell.strip() for cell in row] for row in csv.reader(csv_lines)]
        if (
            len(rows) < 2
            or rows[0] != header
            or any(len(row) != len(header) for row in rows)
        ):
            raise ValueError(
                f"{file_name} needs the header {','.join(header)} and at least one matching row"
            )
        return rows[1:]

    def _locate(self, file_name: str):
        if self.folder is not None:
            if not Path(self.folder).is_dir():
                raise FileNotFoundError(f"no configuration folder {self.folder}")
            if (override_path := Path(self.folder, file_name)).is_file():
                return override_path
        return resources.files(__package__) / file_name


DEFAULT_CONFIG = StudyConfig()
INFECTION_STUDY = StudyConfig(str(resources.files(__package__) / "infection_study"))
