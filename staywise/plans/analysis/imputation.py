"""Impute missing measurements from a stay's other measurements, as an alternative to clinically normal defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import alias_columns
from staywise.functions.flags import is_in
from staywise.learners.imputation import impute_normal
from staywise.plans.analysis.cleaning import PLAUSIBLE_RANGES, cleaned_score_columns
from staywise.plans.cohort.selection import build_cohort_stays
from staywise.plans.features.labs import with_lab_minima
from staywise.session import materialize, scratch_folder
from staywise.sources.tables import Source, replace_table


def measurement_imputation(
    spark: SparkSession, source_dir: str, destination: str | None = None
) -> DataFrame:
    """Overwrite the cohort's measurement table, imputing missing and implausible values.

    Values are imputed from the stay's other measurements and its six organ scores, and include a standard deviation.
    The total SOFA score is excluded because it is the sum of those six.
    """
    tables = Source(spark, source_dir)
    variables = {
        name: F.when(rule.holds(name), F.col(name))
        for name, rule in PLAUSIBLE_RANGES.items()
    }
    variables |= {
        name: score for name, score in cleaned_score_columns().items() if name != "sofa"
    }
    stays = materialize(
        with_lab_minima(build_cohort_stays(tables), tables).select(
            "stay_id", *alias_columns(variables)
        )
    )
    imputed = impute_normal(stays, "stay_id", list(variables)).filter(
        is_in("variable", PLAUSIBLE_RANGES)
    )
    return replace_table(
        imputed, destination or scratch_folder(spark, "imputed_measurements")
    )
