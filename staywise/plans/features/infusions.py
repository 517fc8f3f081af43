"""Fluid, transfusion and insulin features, computed in a single scan of `inputevents`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions.flags import flag_or_null, is_in
from staywise.functions.stats import clip_upper
from staywise.functions.time import add_hours
from staywise.sources.tables import Source, TableMap

# Item IDs for intravenous fluids, red cell transfusions and insulins.
FLUID_ITEMS = [
    220952,
    225158,
    220954,
    220955,
    220958,
    220960,
    220961,
    220962,
    221212,
    221213,
    220861,
    220863,
]
TRANSFUSION_ITEMS = [226368, 227070, 220996, 221013, 226370]
INSULIN_ITEMS = [223257, 223258, 223259, 223260, 223261, 223262, 229299, 229619]
INFUSION_ITEMS = FLUID_ITEMS + TRANSFUSION_ITEMS + INSULIN_ITEMS

MAX_FLUIDS_ML_PER_DAY = 4000


def is_administered(item_ids: list[int]) -> Column:
    return is_in("itemid", item_ids) & F.expr("amount > 0")


def early_insulin_cutoff() -> Column:
    """Return the exclusive upper bound on the start time of early insulin.

    With elapsed time truncated to whole hours, it must start at most 24 hours after ICU admission and at most
    0 hours after ICU discharge.
    """
    cutoff = F.least(add_hours("icu_intime", 25), add_hours("icu_outtime", 1))
    return F.when(F.col("icu_outtime").isNotNull(), cutoff)


def capped_fluids() -> Column:
    """Return the stay's total fluid volume with the daily rate capped at a plausible maximum."""
    return clip_upper("fluids_volume_norm_by_los_icu", MAX_FLUIDS_ML_PER_DAY) * F.col(
        "los_icu"
    )


def with_infusions(stays: DataFrame, tables: TableMap) -> DataFrame:
    """Add fluid volumes and the transfusion and insulin flags. The early insulin flag uses only the first dose."""
    infusions_by_stay = (
        tables["inputevents"]
        .filter(is_administered(INFUSION_ITEMS))
        .groupBy("stay_id")
        .agg(
            F.sum(F.when(is_in("itemid", FLUID_ITEMS), F.col("amount"))).alias(
                "fluids_volume"
            ),
            F.max(flag_or_null(is_in("itemid", TRANSFUSION_ITEMS))).alias(
                "transfusion_yes"
            ),
            F.min(F.when(is_in("itemid", INSULIN_ITEMS), F.col("starttime"))).alias(
                "first_insulin"
            ),
        )
    )
    return stays.join(infusions_by_stay, "stay_id", "left").withColumns(
        {
            "fluids_volume_norm_by_los_icu": F.try_divide("fluids_volume", "los_icu"),
            "insulin_yes": flag_or_null(
                F.col("first_insulin") < early_insulin_cutoff()
            ),
        }
    )


def fluid_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total, per-day and rate-capped fluid volumes for each stay that received fluids."""
    tables = Source(spark, source_dir)
    stays = with_infusions(
        tables["icustay_detail"].filter("los_icu > 0"), tables
    ).filter("fluids_volume IS NOT NULL")
    return stays.select(
        "stay_id",
        "fluids_volume",
        "fluids_volume_norm_by_los_icu",
        capped_fluids().alias("fluids_volume_capped"),
    )


def transfusion_insulin_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return per-stay flags for any transfusion and for insulin started by the end of the first ICU day."""
    tables = Source(spark, source_dir)
    return with_infusions(tables["icustay_detail"], tables).select(
        "stay_id", "transfusion_yes", "insulin_yes"
    )
