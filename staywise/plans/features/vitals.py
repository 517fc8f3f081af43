"""Vital sign readings from chart events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chart item IDs of the vital signs.
VITAL_ITEMS = {
    "heart_rate": 230101,
    "mbp": 230102,
    "resp_rate": 230103,
    "spo2": 230104,
    "temperature": 230105,
}

# Deduplication key: rows that match on these columns are duplicates of the same reading.
READING_COLUMNS = ["stay_id", "itemid", "charttime", "valuenum"]


def vital_entries(chartevents: DataFrame) -> DataFrame:
    return chartevents.filter(
        F.col("itemid").isin(*VITAL_ITEMS.values()) & F.col("valuenum").isNotNull()
    )
