"""Nearest-neighbor matching on a single score, using a sort instead of a pairwise join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.operators.ordered import SkewAwareWindow


def match_nearest_candidates(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    id_col: str,
    is_candidate: Column,
) -> DataFrame:
    """Return the non-candidate rows with the `nearest_id` and score `distance` of the closest candidate in their group.

    When sorted by score, the nearest candidate is either the previous or the next one. A running max and min find
    both, over evenly sized range partitions regardless of the number and size of the groups. Ties go to the
    previous candidate. Both columns are null for groups with no candidates.
    """
    candidate = F.when(
        is_candidate,
        F.struct(F.col(score_col).alias("score"), F.col(id_col).alias("id")),
    )
    window = (
        SkewAwareWindow.sliced(df, keys, [score_col, id_col])
        .max_before(_below=candidate)
        .min_after(_above=candidate)
    )
    distance_below = F.col(score_col) - F.col("_below.score")
    distance_above = F.col("_above.score") - F.col(score_col)
    distance = F.least(distance_below, distance_above)
    nearest_id = F.when(distance_below == distance, F.col("_below.id")).otherwise(
        F.col("_above.id")
    )
    non_candidates_df = window.result().filter(~is_candidate)
    return non_candidates_df.withColumns(
        {"nearest_id": nearest_id, "distance": distance}
    ).drop("_below", "_above")
