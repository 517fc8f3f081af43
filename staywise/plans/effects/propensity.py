"""Propensity score models, with overlap, covariate balance and treatment disparity diagnostics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions import alias_columns
from staywise.functions.flags import flag
from staywise.functions.stats import clip, confidence_interval, max_where
from staywise.learners.design import Design, Sample
from staywise.learners.ensemble import fit_ensembles
from staywise.learners.mllib import predict_out_of_fold_forests
from staywise.learners.regression import Ridge, minimise
from staywise.learners.targeting import PROPENSITY_BOUNDS
from staywise.operators.ranks import exact_quantiles
from staywise.plans.analysis.cohorts import Cohort
from staywise.plans.analysis.strata import (
    RACES_WITH_POOLED,
    POOLED_RACE,
    STRATUM_COLUMNS,
    STRATUM_SCHEMA,
    Stratum,
    build_strata,
)
from staywise.plans.effects.estimation import build_model_stays, treatment_targets
from staywise.plans.features.demographics import MORTALITY_HORIZON_DAYS
from staywise.session import literal_table
from staywise.sources.tables import Source

REFERENCE_RACE = "White"
COMPARED_RACES = ["Black", "Hispanic", "Asian"]


def score_propensities(
    stays: DataFrame, cohort: Cohort, strata: Sequence[Stratum]
) -> DataFrame:
    """Fit a propensity model per treatment and stratum, returning `treated`, `g_raw` and the clipped `g` per stay."""
    samples = [
        Sample(cohort.predictors, treatment_targets(cohort), stratum.predicate)
        for stratum in strata
    ]
    design = Design(stays, "stay_id", samples)
    stratum_rows = [(sample_idx, *stratum) for sample_idx, stratum in enumerate(strata)]
    scores = (
        fit_ensembles(design, ["glm"])
        .predictions()
        .join(
            F.broadcast(
                literal_table(
                    design.spark, stratum_rows, f"sample int, {STRATUM_SCHEMA}"
                )
            ),
            "sample",
        )
        .selectExpr(
            "target AS treatment",
            *STRATUM_COLUMNS,
            "id AS stay_id",
            "int(observed) AS treated",
            "glm AS g_raw",
        )
    )
    return scores.withColumn("g", clip("g_raw", PROPENSITY_BOUNDS))


def _score_all_strata(
    spark: SparkSession, source_dir: str, config: StudyConfig
) -> DataFrame:
    cohort = Cohort.configured(config)
    stays = build_model_stays(Source(spark, source_dir), cohort)
    return score_propensities(
        stays, cohort, build_strata(RACES_WITH_POOLED, config.risk_ranges())
    )


def _inverse_propensity_weight() -> Column:
    return 1 / F.when(F.col("treated") == 1, F.col("g")).otherwise(1 - F.col("g"))


def propensity_scores(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return raw and clipped propensity scores per stay and treatment, from per-stratum logistic regressions."""
    return _score_all_strata(spark, source_dir, config).drop("treated")


def propensity_overlap(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute positivity diagnostics per arm: propensity range and median, share clipped and effective sample size."""
    scores = _score_all_strata(spark, source_dir, config)
    arm_keys = ["treatment", *STRATUM_COLUMNS, "treated"]
    weight = _inverse_propensity_weight()
    aggregations = {
        "n": F.count("*"),
        "g_min": F.min("g_raw"),
        "g_max": F.max("g_raw"),
        "share_clipped": F.avg(flag(F.col("g") != F.col("g_raw"))),
        "effective_n": F.least(
            F.sum(weight) ** 2 / F.sum(weight * weight), F.count("*")
        ),
    }
    arm_stats = exact_quantiles(
        scores, arm_keys, "g_raw", {"g_median": 0.5}, aggregations
    )
    return arm_stats.select(
        *arm_keys, "n", "g_min", "g_median", "g_max", "share_clipped", "effective_n"
    )


def mortality_follow_up_curves(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute crude and inverse-propensity-weighted cumulative mortality per arm, for days 0-90 after ICU discharge.

    In-hospital deaths count on day 0. Stays are aggregated by day of death before the cumulative sum is taken.
    """
    cohort = Cohort.configured(config)
    stays = build_model_stays(
        Source(spark, source_dir), cohort, ["mortality_in", "dod_icuout_offset"]
    )
    scores = score_propensities(
        stays, cohort, build_strata(RACES_WITH_POOLED, config.risk_ranges())
    )
    arm_keys = ["treatment", *STRATUM_COLUMNS, "treated"]
    day = F.col("follow_up_day")
    censoring_day = MORTALITY_HORIZON_DAYS + 1
    death_day = F.when(F.col("mortality_in") == 1, 0).otherwise(
        F.least("dod_icuout_offset", F.lit(censoring_day))
    )
    grouped_by_day = scores.join(
        stays.select("stay_id", death_day.cast("int").alias("day")), "stay_id"
    ).groupBy(*arm_keys, "day")
    totals_by_day = F.map_from_entries(
        F.collect_list(F.struct("day", F.struct("stays", "weight")))
    ).alias("by_day")
    follow_up_days = (
        grouped_by_day.agg(
            F.count("*").alias("stays"),
            F.sum(_inverse_propensity_weight()).alias("weight"),
        )
        .groupBy(*arm_keys)
        .agg(totals_by_day)
        .withColumn(
            "follow_up_day", F.explode(F.sequence(F.lit(0), F.lit(censoring_day)))
        )
    )
    arm_window = Window.partitionBy(*arm_keys)
    running_totals = {
        name: F.sum(F.col("by_day")[day][name]).over(arm_window.orderBy(day))
        for name in ("stays", "weight")
    }
    curves = follow_up_days.withColumns(
        {name: F.zeroifnull(total) for name, total in running_totals.items()}
    )
    return curves.select(
        *arm_keys,
        day,
        F.max("stays").over(arm_window).alias("n"),
        F.col("stays").alias("n_dead"),
        (F.col("stays") / F.max("stays").over(arm_window)).alias("mortality"),
        (F.col("weight") / F.max("weight").over(arm_window)).alias(
            "weighted_mortality"
        ),
    ).filter(day < censoring_day)


def _describe_arms(weighted_stays: DataFrame, confounders: Sequence[str]) -> DataFrame:
    """Compute the `mean`, `weighted` mean and `variance` per treatment, arm and confounder index (`place`)."""
    value, weight = F.col("value"), F.col("weight")
    unpivoted = weighted_stays.select(
        "*", F.posexplode(F.array(*confounders)).alias("place", "value")
    )
    return unpivoted.groupBy("treatment", "treated", "place").agg(
        F.avg(value).alias("mean"),
        (F.sum(weight * value) / F.sum(weight)).alias("weighted"),
        # Force zero variance for constants, so floating-point error cannot produce a spurious nonzero divisor.
        (F.var_samp(value) * flag(F.min(value) < F.max(value))).alias("variance"),
    )


def covariate_balance(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each confounder's standardised mean difference between arms, before and after propensity weighting."""
    cohort = Cohort.configured(config)
    stays = build_model_stays(Source(spark, source_dir), cohort)
    scores = score_propensities(stays, cohort, [Stratum(POOLED_RACE, 0.0, 1.0)])
    weights = scores.select(
        "stay_id", "treatment", "treated", _inverse_propensity_weight().alias("weight")
    )
    arm_columns = {
        f"{statistic}_{arm_label}": max_where(f"treated = {arm}", statistic)
        for statistic in ("mean", "weighted", "variance")
        for arm_label, arm in (("treated", 1), ("untreated", 0))
    }
    pooled_sd = F.sqrt(
        (arm_columns.pop("variance_treated") + arm_columns.pop("variance_untreated"))
        / 2
    )
    arm_stats = _describe_arms(weights.join(stays, "stay_id"), cohort.confounders)
    balance = arm_stats.groupBy("treatment", "place").agg(
        *alias_columns(arm_columns),
        F.try_divide(
            arm_columns["mean_treated"] - arm_columns["mean_untreated"], pooled_sd
        ).alias("smd_crude"),
        F.try_divide(
            arm_columns["weighted_treated"] - arm_columns["weighted_untreated"],
            pooled_sd,
        ).alias("smd_weighted"),
    )
    report_rows = [
        (treatment, *confounder)
        for treatment in cohort.treatments
        for confounder in enumerate(cohort.confounders)
    ]
    report = literal_table(
        spark, report_rows, "treatment string, place int, confounder string"
    )
    return report.join(balance, ["treatment", "place"], "left").drop("place")


def forest_propensity_scores(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return clipped out-of-fold random forest propensity scores per stay and treatment."""
    cohort = Cohort.configured(config)
    sample = Sample(cohort.predictors, treatment_targets(cohort))
    return predict_out_of_fold_forests(
        Design(
            build_model_stays(Source(spark, source_dir), cohort), "stay_id", [sample]
        )
    ).select(
        F.col("target").alias("treatment"),
        F.col("id").alias("stay_id"),
        "fold",
        F.col("observed").cast("int").alias("treated"),
        clip("predicted", PROPENSITY_BOUNDS).alias("g"),
    )


def _fit_race_coefficients(
    stays: DataFrame, cohort: Cohort
) -> dict[str, dict[str, tuple[float, float]]]:
    """Fit a model per treatment, replacing the White/non-White flag with one indicator per compared race."""
    indicators = {race: flag(F.col("race_group") == race) for race in COMPARED_RACES}
    predictors = (
        *(name for name in cohort.predictors if name != "ethnicity_white"),
        *indicators,
    )
    design = Design(
        stays.withColumns(indicators),
        "stay_id",
        [Sample(predictors, treatment_targets(cohort))],
    )
    regression = Ridge(design, design.fits())
    minimise(design, [regression])
    return dict(zip(cohort.treatments, regression.slopes_with_errors()))


def treatment_disparity_odds(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate adjusted odds ratios of each treatment for Black, Hispanic and Asian versus White patients."""
    cohort = Cohort.configured(config)
    stays = build_model_stays(Source(spark, source_dir), cohort, ["race_group"])
    count_columns = {"n": F.count("*")} | {
        name: F.count_if(F.col(name) == 1) for name in cohort.treatments
    }
    counts_by_race = {
        row.race_group: row
        for row in stays.groupBy("race_group")
        .agg(*alias_columns(count_columns))
        .collect()
    }
    rows = []
    for treatment, coefficients in _fit_race_coefficients(stays, cohort).items():
        estimates = coefficients if REFERENCE_RACE in counts_by_race else {}
        for race in COMPARED_RACES:
            counts = (
                (counts_by_race[race].n, counts_by_race[race][treatment])
                if race in counts_by_race
                else (0, 0)
            )
            rows.append((treatment, race, *counts, *estimates.get(race, (None, None))))
    schema = "treatment string, race_group string, n bigint, n_treated bigint, log_odds double, se double"
    interval = confidence_interval("log_odds", "se")
    odds_ratio_columns = {
        "odds_ratio": F.exp("log_odds"),
        "or_low": F.exp(interval["i_ci"]),
        "or_high": F.exp(interval["s_ci"]),
    }
    return (
        literal_table(spark, rows, schema)
        .withColumns(odds_ratio_columns)
        .drop("log_odds", "se")
    )
