"""Clock and calendar expressions for the ingest stamp and the date and time dimensions.

All of them are independent of ``spark.sql.session.timeZone``: instants are
turned into UTC wall-clock ``TIMESTAMP_NTZ`` values by epoch arithmetic, and
zone conversion uses ``convert_timezone`` on those values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INGEST_ZONE = "Europe/Moscow"

# English names are padded with spaces to nine characters, the width of the
# longest month ("september") and weekday ("wednesday").
NAME_WIDTH = 9

# Parts of the day by hour, inclusive: (column and label, first hour, last hour).
DAY_PARTS = (
    ("night", 0, 5),
    ("morning", 6, 11),
    ("afternoon", 12, 17),
    ("evening", 18, 23),
)



def _epoch_ntz() -> Column:
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))


def utc_wall_clock(instant: Column) -> Column:
    """A TIMESTAMP (instant) as the UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock TIMESTAMP_NTZ (1735451940 -> 2024-12-29 05:59:00)."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def local_wall_clock(instant: Column, zone: str = INGEST_ZONE) -> Column:
    """The instant as wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(instant))


def ingest_date(instant: Column, zone: str = INGEST_ZONE) -> Column:
    return F.to_date(local_wall_clock(instant, zone))


def ingest_time(instant: Column, zone: str = INGEST_ZONE) -> Column:
    """Time of day as ``HH:mm:ss``, truncated to the second."""
    return F.date_format(local_wall_clock(instant, zone), "HH:mm:ss")


def date_key(d: Column) -> Column:
    """2024-12-30 -> 20241230."""
    return F.date_format(d, "yyyyMMdd").cast("int")


def padded_name(d: Column, pattern: str) -> Column:
    return F.rpad(F.lower(F.date_format(d, pattern)), NAME_WIDTH, " ")


def iso_weekday(d: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def time_key(t: Column) -> Column:
    """'00:02:03' -> 203."""
    return F.regexp_replace(t, ":", "").cast("int")


def time_part(t: Column, position: int) -> Column:
    """Hour (position 1), minute (4) or second (7) of an 'HH:mm:ss' text."""
    return F.substring(t, position, 2).cast("int")


def day_part_columns(hour: Column) -> list[Column]:
    """One column per part of the day, holding its label during its hours and NULL otherwise."""
    return [F.when(hour.between(first, last), F.lit(name)).alias(name) for name, first, last in DAY_PARTS]



def epoch_hour(seconds: Column) -> Column:
    """Whole hours since 1970 of an epoch in seconds, rounded down also before 1970."""
    return ((seconds - F.pmod(seconds, F.lit(3600))) / 3600).cast("bigint")
