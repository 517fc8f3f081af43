"""Patient monitoring frequency by race and predicted risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions import alias_columns
from staywise.functions.stats import max_where
from staywise.functions.time import fractional_days, fractional_hours
from staywise.operators.ordered import SkewAwareWindow
from staywise.operators.ranks import exact_quantiles
from staywise.operators.reshape import explode_variants, union_all
from staywise.operators.skew import skew_join
from staywise.plans.analysis.strata import STRATUM_COLUMNS, explode_strata
from staywise.plans.analysis.table import build_analysis_stays
from staywise.plans.features.vitals import VITAL_ITEMS
from staywise.session import run_concurrently, materialize_as_parquet
from staywise.sources.tables import Source, TableMap

MEDIAN_COLUMNS = ["rate", "longest_gap"]


def with_monitoring_cadence(
    stays_df: DataFrame, events_df: DataFrame, join_key: str
) -> DataFrame:
    """Add `checks`, the number of distinct event times during each stay, and the `longest_gap` in hours.

    Events are matched to stays on `join_key`. `stays_df` must be materialized and have few rows per key, as a cohort
    does. The first gap starts at ICU admission and the last ends at ICU discharge.
    """
    keyed_events_df = events_df.selectExpr(f"{join_key} AS owner", "charttime")
    check_times_df = (
        skew_join(
            keyed_events_df,
            stays_df.selectExpr(
                f"{join_key} AS owner", "stay_id", "icu_intime", "icu_outtime"
            ),
            "owner",
        )
        .filter("charttime >= icu_intime AND charttime < icu_outtime")
        .drop("icu_outtime")
        .distinct()
    )
    window = SkewAwareWindow.of(
        check_times_df,
        ["owner", "stay_id"],
        ["charttime"],
        measure=keyed_events_df.select("owner"),
    )
    cadence_df = (
        window.max_before(previous=F.col("charttime"))
        .result()
        .groupBy("stay_id")
        .agg(
            F.count("*").alias("checks"),
            F.max(
                fractional_hours("coalesce(previous, icu_intime)", "charttime")
            ).alias("longest_gap"),
            F.max("charttime").alias("last_check"),
        )
    )
    last_gap = fractional_hours("coalesce(last_check, icu_intime)", "icu_outtime")
    cadence_columns = {
        "checks": F.zeroifnull("checks"),
        "longest_gap": F.greatest("longest_gap", last_gap),
    }
    return (
        stays_df.join(cadence_df, "stay_id", "left")
        .withColumns(cadence_columns)
        .drop("last_check")
    )


def build_stay_monitoring(tables: TableMap) -> DataFrame:
    """Return one row per analysis stay and `kind` of check, with `days` and the `with_monitoring_cadence` columns.

    Only stays with a positive duration are included.
    """
    columns = [
        "stay_id",
        "hadm_id",
        "subject_id",
        "icu_intime",
        "icu_outtime",
        "ethnicity_white",
        "prob_mort",
    ]
    days = fractional_days("icu_intime", "icu_outtime").alias("days")
    stays_df = materialize_as_parquet(
        build_analysis_stays(tables)
        .filter("icu_outtime > icu_intime")
        .select(*columns, days),
        "watched_stays",
    )
    sources_by_kind = {
        "vitals": (
            tables["chartevents"].filter(F.col("itemid").isin(*VITAL_ITEMS.values())),
            "stay_id",
        ),
        "laboratory": (tables["labevents"].filter("hadm_id IS NOT NULL"), "hadm_id"),
        "blood_gas": (tables["blood_gas"], "subject_id"),
    }
    cadence_dfs = run_concurrently(
        stays_df.sparkSession,
        lambda source: with_monitoring_cadence(stays_df, *source),
        sources_by_kind.values(),
    )
    return union_all(
        df.withColumn("kind", F.lit(kind))
        for kind, df in zip(sources_by_kind, cadence_dfs)
    )


def monitoring_disparities(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize vital sign, laboratory and blood gas checks per day, and the longest gap without one, by stratum."""
    stays_df = materialize_as_parquet(
        build_stay_monitoring(Source(spark, source_dir)).withColumn(
            "rate", F.expr("checks / days")
        ),
        "cadences",
    )
    measure_variants = explode_variants(
        {"measure": name, "value": F.col(name)} for name in MEDIAN_COLUMNS
    )
    aggregates = {
        "n": F.count("*"),
        "n_unchecked": F.count_if(F.col("checks") == 0),
        "n_checks": F.sum("checks"),
        "checks_per_day": F.sum("checks") / F.sum("days"),
    }
    measures_df = explode_strata(stays_df, config.risk_ranges()).select(
        "*", measure_variants
    )
    summary_df = exact_quantiles(
        measures_df,
        ["kind", *STRATUM_COLUMNS, "measure"],
        "value",
        {"median": 0.5},
        aggregates,
    )
    medians = {
        f"median_{name}": max_where(F.col("measure") == name, "median")
        for name in MEDIAN_COLUMNS
    }
    return summary_df.groupBy("kind", *STRATUM_COLUMNS).agg(
        *alias_columns({name: F.max(name) for name in aggregates} | medians)
    )
