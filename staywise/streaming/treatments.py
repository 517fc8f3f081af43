"""Streaming jobs for ventilation, vasopressor and dialysis records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staywise.functions import alias_columns
from staywise.functions.time import MICROS_PER_HOUR, epoch_micros, from_epoch_micros
from staywise.plans.analysis.exposure import treatment_arm_columns
from staywise.plans.features.treatments import (
    is_haemodialysis,
    aggregate_treatments,
    with_treatment_timing,
)
from staywise.sources.schemas import parse_schema_fields
from staywise.sources.tables import TableMap
from staywise.streaming.job import StreamJob
from staywise.streaming.sinks import create_change_writer

SESSION_GAP_HOURS = 12
# Session schema for the pandas UDFs. Times are epoch microseconds to avoid time zone conversion.
_SESSION_SCHEMA = "stay_id long, start long, end long, n_rows long"
_SESSION_COLUMNS = list(parse_schema_fields(_SESSION_SCHEMA))
_STATE_SCHEMA = "sessions array<array<long>>"


class TreatmentEligibility(StreamJob):
    """Track the treatment arms of each stay. A late record can move a stay into or out of an arm."""

    feeds = {"therapy_intervals": lambda df: df, "rrt_events": lambda df: df}
    key = ["stay_id"]
    schema = "stay_id bigint, mech_vent int, pressor int, rrt int, mv_elig int, vp_elig int, rrt_elig int"

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        totals_df = aggregate_treatments(
            streams["therapy_intervals"], streams["rrt_events"]
        )
        return [create_change_writer(totals_df, self.table, self._arms)]

    def _arms(self, totals_df: DataFrame) -> DataFrame:
        stays_df = with_treatment_timing(
            totals_df.join(self.fixed["icustay_detail"], "stay_id")
        )
        return stays_df.select("stay_id", *alias_columns(treatment_arm_columns()))


class DialysisSessions(StreamJob):
    """Sessionise haemodialysis observations. The state store holds each stay's sessions, not its observations.

    A late row can merge two sessions, so all sessions of a stay are written together and replace its earlier ones.
    Observations are also pre-aggregated before the shuffle, which reduces a skewed stay to a few session rows.
    """

    feeds = {"rrt_events": lambda df: df.where(is_haemodialysis())}
    key = ["stay_id"]
    schema = "stay_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_rows bigint"

    def writers(self, streams: TableMap) -> list[DataStreamWriter]:
        event_micros = epoch_micros("charttime")
        sessions_df = (
            streams["rrt_events"]
            .select(
                "stay_id",
                event_micros.alias("start"),
                event_micros.alias("end"),
                F.lit(1).alias("n_rows"),
            )
            .mapInPandas(
                lambda batches: (
                    _merge_sessions(batch.to_numpy()) for batch in batches
                ),
                _SESSION_SCHEMA,
            )
            .groupBy("stay_id")
            .applyInPandasWithState(
                _update_session_state,
                _SESSION_SCHEMA,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        time_columns = (
            from_epoch_micros(name).alias(f"session_{name}")
            for name in ("start", "end")
        )
        return [
            create_change_writer(
                sessions_df.select("stay_id", *time_columns, "n_rows"), self.table
            )
        ]


def _update_session_state(
    stay: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    sessions = np.array(state.get[0] if state.exists else [], np.int64).reshape(-1, 4)
    for new_sessions in arrivals:
        sessions = _merge_sessions(np.vstack([sessions, new_sessions]))
    state.update((sessions.to_numpy().tolist(),))
    yield sessions


def _merge_sessions(intervals: np.ndarray) -> pd.DataFrame:
    """Merge intervals into sessions by sorting each stay's starts and ends and splitting at gaps over the threshold."""
    stay_ids, starts, _, counts = intervals[
        np.lexsort((intervals[:, 1], intervals[:, 0]))
    ].T
    ends = intervals[np.lexsort((intervals[:, 2], intervals[:, 0])), 2]
    is_new_session = (stay_ids[1:] != stay_ids[:-1]) | (
        starts[1:] - ends[:-1] > SESSION_GAP_HOURS * MICROS_PER_HOUR
    )
    offsets = np.flatnonzero(np.append(True, is_new_session))
    columns = (
        stay_ids[offsets],
        starts[offsets],
        np.maximum.reduceat(ends, offsets),
        np.add.reduceat(counts, offsets),
    )
    return pd.DataFrame(np.column_stack(columns), columns=_SESSION_COLUMNS)


def stream_treatment_eligibility(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the therapy and dialysis records through `TreatmentEligibility` and return each stay's treatment arms."""
    return TreatmentEligibility.replay(spark, source_dir, output_dir)


def stream_dialysis_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the dialysis observations through `DialysisSessions` and return the sessions."""
    return DialysisSessions.replay(spark, source_dir, output_dir)
