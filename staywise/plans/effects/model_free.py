"""Treatment effect estimates computed from aggregates, without regression, to cross-check the main analysis."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions import alias_columns, struct_of
from staywise.functions.flags import flag
from staywise.functions.stats import clip, sum_where
from staywise.learners.targeting import PROPENSITY_BOUNDS, estimate_targeted_effects
from staywise.operators.reshape import explode_variants
from staywise.plans.analysis.strata import (
    RACES_WITH_POOLED,
    STRATUM_COLUMNS,
    STRATUM_SCHEMA,
    build_strata,
    explode_strata,
)
from staywise.plans.analysis.table import (
    check_numeric_columns,
    build_stays_with_outcomes,
    build_stays_with_treatments,
)
from staywise.session import literal_table, materialize
from staywise.sources.tables import Source, TableMap

COMPARISON_KEYS = ["outcome", "treatment", *STRATUM_COLUMNS]
ARMS = (1, 0)

# Stays are grouped into adjustment cells by these binary covariates and by the other treatments.
CELL_PREDICATES = ("sofa >= 6", "admission_age >= 65")
N_RESAMPLES = 1_000


def _aggregate_by_arm(
    stays: DataFrame,
    outcomes: Sequence[str],
    config: StudyConfig,
    cell_predicates: Sequence[str] = (),
) -> DataFrame:
    """Compute the outcome's non-null count (`n`), sum (`total`) and sum of squares (`squares`) by arm (`a`).

    Results are per comparison and cell, where `cell` holds the `cell_predicates` flags and the other treatments.
    Stays are aggregated first, so only the aggregates are exploded by outcome and treatment.
    """
    treatments = config.treatments()
    moments = {
        outcome: struct_of(
            {
                "n": F.count(outcome),
                "total": F.sum(outcome),
                "squares": F.sum(F.pow(outcome, 2)),
            }
        )
        for outcome in outcomes
    }
    aggregates = (
        explode_strata(stays, config.risk_ranges())
        .groupBy(
            *STRATUM_COLUMNS,
            *treatments,
            F.array(*map(flag, cell_predicates)).cast("array<int>").alias("traits"),
        )
        .agg(*alias_columns(moments))
    )

    def cell_key(treatment: str) -> Column:
        return F.concat(
            "traits", F.array(*(other for other in treatments if other != treatment))
        )

    by_treatment = explode_variants(
        {"treatment": name, "a": F.col(name), "cell": cell_key(name)}
        for name in treatments
    )
    by_outcome = explode_variants(
        {"outcome": name, "moments": F.col(name)} for name in outcomes
    )
    return (
        aggregates.select("*", by_treatment)
        .select("*", by_outcome)
        .select(*COMPARISON_KEYS, "cell", "a", "moments.*")
    )


def _compare_arms(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot by arm (suffix 1 or 0) into `n`, `total`, `mean` and `scatter` (sum of squared deviations) per key."""
    columns = {}
    for arm in ARMS:
        n, total, sum_squares = (
            sum_where(f"a = {arm}", name) for name in ("n", "total", "squares")
        )
        mean = F.try_divide(total, n)
        sum_squared_deviations = F.greatest(sum_squares - mean * total, F.lit(0.0))
        columns |= {
            f"n{arm}": n,
            f"total{arm}": total,
            f"mean{arm}": mean,
            f"scatter{arm}": sum_squared_deviations,
        }
    return aggregates.groupBy(*keys).agg(*alias_columns(columns))


def crude_effects(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute unadjusted mean differences between treated and untreated stays per configured outcome and stratum."""
    outcomes = config.crude_outcomes()
    check_numeric_columns(outcomes)
    aggregates = _aggregate_by_arm(
        build_stays_with_outcomes(Source(spark, source_dir)), outcomes, config
    )
    return _compare_arms(aggregates, COMPARISON_KEYS).selectExpr(
        *COMPARISON_KEYS,
        "n1 AS n_treated",
        "n0 AS n_untreated",
        "mean1 AS mean_treated",
        "mean0 AS mean_untreated",
        "mean1 - mean0 AS difference",
        "if(least(n1, n0) > 1, sqrt(scatter1 / (n1 - 1) / n1 + scatter0 / (n0 - 1) / n0), NULL) AS se",
    )


def _cells(tables: TableMap, outcomes: Sequence[str], config: StudyConfig) -> DataFrame:
    """Compute arm statistics per adjustment cell. The binary covariates bound the cell count at any input size."""
    return _compare_arms(
        _aggregate_by_arm(
            build_stays_with_treatments(tables), outcomes, config, CELL_PREDICATES
        ),
        [*COMPARISON_KEYS, "cell"],
    )


def _standardise(cells: DataFrame) -> DataFrame:
    """Average the per-cell mean differences, weighted by cell size.

    With cell means as the outcome model the targeting update is zero, so this equals the targeted (TMLE) estimate.
    """

    def sum_over_comparison(value: Column | str) -> Column:
        return F.sum(value).over(Window.partitionBy(*COMPARISON_KEYS))

    cell_size = F.col("n1") + F.col("n0")
    q1, q0 = (
        F.coalesce(
            f"mean{arm}",
            F.try_divide(
                sum_over_comparison(f"total{arm}"), sum_over_comparison(f"n{arm}")
            ),
        )
        for arm in ARMS
    )
    cell_effects = cells.withColumn("gap", q1 - q0).withColumn(
        "mean_gap",
        sum_over_comparison(cell_size * F.col("gap")) / sum_over_comparison(cell_size),
    )

    # Decompose the influence function's sum of squares into within-cell (per arm) and between-cell terms.
    g = clip(F.col("n1") / cell_size, PROPENSITY_BOUNDS)
    ss_within = F.col("scatter1") / g**2 + F.col("scatter0") / (1 - g) ** 2
    ss_between = cell_size * (F.col("gap") - F.col("mean_gap")) ** 2
    outcome_varies = F.expr(
        "sum(scatter1 + scatter0) > 0 OR min(least(mean1, mean0)) < max(greatest(mean1, mean0))"
    )
    n = F.sum(cell_size)
    return cell_effects.groupBy(*COMPARISON_KEYS).agg(
        n.alias("n"),
        F.when(outcome_varies, F.max("mean_gap")).alias("psi"),
        F.when(
            outcome_varies,
            F.sqrt(F.try_divide(F.sum(ss_within + ss_between), n - 1) / n),
        ).alias("se"),
    )


def cell_adjusted_effects(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate effects on mortality and ICU-free days by comparing arms within adjustment cells."""
    return _standardise(
        _cells(Source(spark, source_dir), ["mortality_in", "free_days_hosp_28"], config)
    )


def bootstrap_effect_intervals(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute bootstrap standard errors and confidence intervals for the cell-adjusted mortality effects.

    A Poisson bootstrap gives each stay a Poisson(1) weight. The total weight of the k stays that share a cell, arm
    and outcome is therefore Poisson(k), so resampling needs only aggregated counts rather than individual rows.
    """

    def bootstrap_group(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        """Bootstrap one comparison, using arrays indexed by (resample, cell, arm).

        The seed and row order are fixed so that task retries are deterministic.
        """
        rng = np.random.default_rng(zlib.crc32(" ".join(map(str, key)).encode()))
        cells = cells.sort_values(["n1", "n0", "total1", "total0"])
        deaths = cells[["total1", "total0"]].to_numpy()
        survivors = cells[["n1", "n0"]].to_numpy() - deaths
        boot_deaths, boot_survivors = (
            rng.poisson(count, (N_RESAMPLES, *count.shape))
            for count in (deaths, survivors)
        )

        is_estimable = (
            (boot_deaths + boot_survivors).sum(1).all(1)
            & boot_deaths.any((1, 2))
            & boot_survivors.any((1, 2))
        )
        n = (boot_deaths + boot_survivors)[is_estimable]
        boot_deaths = boot_deaths[is_estimable]
        risk = np.where(
            n > 0,
            boot_deaths / np.maximum(n, 1),
            boot_deaths.sum(1, keepdims=True) / n.sum(1, keepdims=True),
        )
        psi = ((risk[:, :, 0] - risk[:, :, 1]) * n.sum(2)).sum(1) / n.sum((1, 2))
        boot_stats = (
            [psi.std(ddof=1), *np.quantile(psi, [0.025, 0.975])]
            if len(psi) > 1
            else [None] * 3
        )
        return pd.DataFrame([[*key, *boot_stats]])

    cells = materialize(_cells(Source(spark, source_dir), ["mortality_in"], config))
    schema = f"outcome string, treatment string, {STRATUM_SCHEMA}, boot_se double, boot_low double, boot_high double"
    intervals = cells.groupBy(*COMPARISON_KEYS).applyInPandas(bootstrap_group, schema)
    return _standardise(cells).join(intervals, COMPARISON_KEYS).drop("outcome", "se")


def risk_score_targeted_effects(
    spark: SparkSession, source_dir: str, config: StudyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate mortality effects by TMLE, with the supplied risk score as outcome model and propensities by SOFA."""
    treatments = config.treatments()
    risk_ranges = config.risk_ranges()
    keys = [
        (treatment, *stratum)
        for treatment in treatments
        for stratum in build_strata(RACES_WITH_POOLED, risk_ranges)
    ]
    indexed_keys = [(effect_id, *key) for effect_id, key in enumerate(keys)]
    effects = literal_table(
        spark, indexed_keys, f"effect int, treatment string, {STRATUM_SCHEMA}"
    )
    observations = materialize(
        explode_strata(
            build_stays_with_treatments(Source(spark, source_dir)), risk_ranges
        )
        .groupBy(*STRATUM_COLUMNS, *treatments, "sofa", "prob_mort", "mortality_in")
        .agg(F.count("*").alias("copies"))
        .select(
            "*",
            explode_variants(
                {"treatment": name, "a": F.col(name)} for name in treatments
            ),
        )
        .join(effects, ["treatment", *STRATUM_COLUMNS])
        .selectExpr(
            "effect",
            "sofa",
            "a",
            "copies",
            "mortality_in AS y",
            "prob_mort AS q1",
            "prob_mort AS q0",
        )
    )
    propensities = observations.groupBy("effect", "sofa").agg(
        F.expr("sum(a * copies) / sum(copies) AS g")
    )
    estimates = estimate_targeted_effects(
        observations.join(propensities, ["effect", "sofa"]), len(keys)
    )
    return effects.join(estimates, "effect").drop("effect")
