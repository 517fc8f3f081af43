"""Propensity score matching of treated and untreated stays, to check the effects without an outcome model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.config import DEFAULT_CONFIG, StudyConfig
from staywise.functions.stats import clip, logit
from staywise.operators.nearest import match_nearest_candidates
from staywise.operators.skew import lookup_join
from staywise.plans.analysis.cohorts import Cohort
from staywise.plans.analysis.strata import RACE_SPLIT, STRATUM_COLUMNS, build_strata
from staywise.plans.effects.estimation import build_model_stays
from staywise.plans.effects.propensity import score_propensities
from staywise.session import scratch_folder, materialize_as_parquet
from staywise.sources.csv import replace_csv, write_report
from staywise.sources.tables import Source

# Maximum distance to a matched control, in standard deviations of the log odds of treatment (Austin, 2011).
CALIPER_WIDTH = 0.2
# The probabilities nearest to 0 and 1 whose log odds are finite.
LOGIT_CLIP_BOUNDS = (5e-324, 1 - 2**-53)
COMPARISON_KEYS = ["treatment", *STRATUM_COLUMNS]


def match_on_propensity(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `treated` rows of `scores`, each with its `caliper` and matched `control_stay_id`.

    `scores` must be a materialized table with `stay_id` and `g_raw`. The control is the untreated stay with the same
    `keys` and the nearest log odds, or null if it is outside the caliper. Matching is with replacement. The calipers
    are broadcast, so the number of distinct keys must be bounded by the config.
    """
    scored = scores.withColumn("score", logit(clip("g_raw", LOGIT_CLIP_BOUNDS)))
    is_untreated = F.col("treated") == 0
    caliper = F.when(F.bool_or(is_untreated), CALIPER_WIDTH * F.stddev_samp("score"))
    return (
        match_nearest_candidates(scored, keys, "score", "stay_id", is_untreated)
        .join(
            F.broadcast(scored.groupBy(*keys).agg(caliper.alias("caliper"))), list(keys)
        )
        .withColumn(
            "control_stay_id",
            F.when(F.col("distance") <= F.col("caliper"), F.col("nearest_id")),
        )
        .drop("score", "nearest_id", "distance")
    )


def summarise_pairs(pairs: DataFrame) -> DataFrame:
    """Compute the match rate of treated stays and the mean paired mortality difference per treatment and stratum."""
    return pairs.groupBy(*COMPARISON_KEYS).agg(
        F.count("*").alias("n_treated"),
        (F.count("control_stay_id") / F.count("*")).alias("share_matched"),
        F.avg(F.col("treated_died") - F.col("control_died")).alias(
            "mortality_difference"
        ),
    )


def matched_cohort(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    config: StudyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Match each treated stay to the untreated stay with the nearest propensity in the same race and risk range.

    Writes the pairs to `pairs` and their mortality differences to `report`. Returns the pairs read back from CSV.
    """
    cohort = Cohort.configured(config)
    stays = build_model_stays(Source(spark, source_dir), cohort, ["mortality_in"])
    scores = score_propensities(
        stays, cohort, build_strata(RACE_SPLIT, config.separate_risk_ranges())
    )
    matches = materialize_as_parquet(
        match_on_propensity(
            materialize_as_parquet(scores, "propensities"), COMPARISON_KEYS
        ),
        "matches",
    )

    # The join key can be skewed: one control may be the nearest match for a large share of the treated stays.
    control_keys = ["treatment", "control_stay_id"]
    match_counts = matches.groupBy(*control_keys).agg(
        F.count("*").alias("control_uses")
    )
    controls = match_counts.join(
        stays.selectExpr("stay_id AS control_stay_id", "mortality_in AS control_died"),
        control_keys[1],
    )
    pairs = (
        lookup_join(
            matches, controls, control_keys, spread=F.col("stay_id"), how="left"
        )
        .join(stays.selectExpr("stay_id", "mortality_in AS treated_died"), "stay_id")
        .select(
            *["treatment", "stay_id", *STRATUM_COLUMNS, "g_raw", "caliper"],
            *["control_stay_id", "control_uses", "treated_died", "control_died"],
        )
    )
    folder = output_dir or scratch_folder(spark, "matched_cohort")
    exported = replace_csv(pairs, f"{folder}/pairs")
    write_report(summarise_pairs(exported), f"{folder}/report", COMPARISON_KEYS)
    return exported
