"""Ingest stamps: the date and time of day at which a message was landed.

Both come from the record's own timestamp, shown in the ingest zone
(Europe/Moscow by default), so a replay stamps exactly as the first load did
and date and time never straddle midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.calendar import INGEST_ZONE, ingest_date, ingest_time


def stamp_ingest_time(records: DataFrame, zone: str = INGEST_ZONE, ts: str = "timestamp") -> DataFrame:
    return records.withColumn("date_downloads", ingest_date(records[ts], zone)).withColumn(
        "time_downloads", ingest_time(records[ts], zone)
    )
