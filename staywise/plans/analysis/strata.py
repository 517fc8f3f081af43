"""Overlapping strata for effect estimation, and labelled bins for the report tables."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, RiskRange, StudyConfig
from staywise.functions import alias_columns
from staywise.functions.flags import bin_label, first_match, map_labels
from staywise.operators.reshape import explode_with_total, explode_variants
from staywise.plans.analysis.table import (
    build_stays_with_admission,
    build_analysis_stays,
)
from staywise.sources.tables import Source

POOLED_RACE = "all"
RACE_BY_ETHNICITY = {1: "white", 0: "non-white"}
RACE_SPLIT = tuple(RACE_BY_ETHNICITY.values())
RACES_WITH_POOLED = (*RACE_SPLIT, POOLED_RACE)

STRATUM_COLUMNS = ["race", "prob_mort_start", "prob_mort_end"]
STRATUM_SCHEMA = "race string, prob_mort_start double, prob_mort_end double"

# Bin labels for the report tables, mapped to their inclusive lower bounds.
AGE_GROUPS = {
    "18 - 44": 18,
    "45 - 64": 45,
    "65 - 74": 65,
    "75 - 84": 75,
    "85 and higher": 85,
}
CHARLSON_GROUPS = {"0 - 3": 0, "4 - 6": 4, "7 - 10": 7, "11 and above": 11}
CHARLSON_BANDS = {"0 - 5": 0, "6 - 10": 6, "11 - 15": 11, "16 and above": 16}


class Stratum(NamedTuple):
    """A race group and a half-open range [start, end) of predicted mortality."""

    race: str
    start: float
    end: float

    @property
    def predicate(self) -> str:
        """The SQL predicate that filters the analysis table to this stratum."""
        race_predicates = {
            race: f"ethnicity_white = {value}"
            for value, race in RACE_BY_ETHNICITY.items()
        } | {POOLED_RACE: "true"}
        if self.race not in race_predicates:
            raise ValueError(
                f"race must be one of {RACES_WITH_POOLED}, not {self.race!r}"
            )
        return f"{race_predicates[self.race]} AND prob_mort >= {self.start!r}D AND prob_mort < {self.end!r}D"


def build_strata(races: Sequence[str], ranges: Sequence[RiskRange]) -> list[Stratum]:
    return [Stratum(race, *risk) for race in races for risk in ranges]


def explode_strata(stays: DataFrame, ranges: Sequence[RiskRange]) -> DataFrame:
    """Explode stays to one row per matching stratum, without a join or a shuffle."""
    exploded = stays.select(
        "*",
        explode_variants(
            {"prob_mort_start": start, "prob_mort_end": end} for start, end in ranges
        ),
    )
    in_range = exploded.filter(
        "prob_mort >= prob_mort_start AND prob_mort < prob_mort_end"
    )
    return in_range.withColumn(
        "race",
        explode_with_total(
            map_labels("ethnicity_white", RACE_BY_ETHNICITY), POOLED_RACE
        ),
    )


def risk_range_index(ranges: Sequence[RiskRange]) -> Column:
    """Return the 0-based index of a stratum row's risk range in `ranges`, or null if it is not listed."""
    start = F.col("prob_mort_start")
    end = F.col("prob_mort_end")
    return first_match(
        ((start == risk.start) & (end == risk.end), index)
        for index, risk in enumerate(ranges)
    )


def risk_label(risk: RiskRange) -> str:
    """Format a risk range in whole percentages: `0 - 6`, `7 - 11`, or `> 21` for an open-ended top range."""
    start = round(100 * risk.start)
    end = round(100 * risk.end)
    return (
        f"> {start}" if start and end >= 100 else f"{start + 1 if start else 0} - {end}"
    )


def risk_bin(ranges: Sequence[RiskRange]) -> Column:
    """Label the risk with the first match in the ascending `ranges`. Unlike strata, bins include their upper bound."""
    return first_match(
        (F.col("prob_mort").between(*risk), risk_label(risk)) for risk in ranges
    )


def age_and_comorbidity_bins() -> dict[str, Column]:
    return {
        "age_cat": bin_label("admission_age", AGE_GROUPS),
        "charlson_cat": bin_label("charlson_cont", CHARLSON_GROUPS),
        "charlson_band": bin_label("charlson_cont", CHARLSON_BANDS),
    }


def risk_strata(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per analysis stay and matching race and risk stratum."""
    stays = build_analysis_stays(Source(spark, source_dir))
    return explode_strata(stays, config.risk_ranges()).select(
        "stay_id", *STRATUM_COLUMNS, "prob_mort"
    )


def severity_groups(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the age, comorbidity and predicted-risk bins of each analysis stay."""
    bin_columns = age_and_comorbidity_bins() | {
        "risk_bin": risk_bin(config.separate_risk_ranges())
    }
    return build_stays_with_admission(Source(spark, source_dir)).select(
        "stay_id", *alias_columns(bin_columns)
    )
