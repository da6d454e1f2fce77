"""Builders of made-up topic records for the tests (all values are invented)."""

from __future__ import annotations

import copy
import json
from datetime import datetime, timezone

# Message 1 of the golden sequence: an invented observation with no defects.
BASE = {
    "coord": {"lon": 37.5, "lat": 55.75},
    "weather": [{"id": 600, "main": "Snow", "description": "light snow"}],
    "base": "stations",
    "main": {"temp": -3.5, "feels_like": -7.25, "temp_min": -4.0, "temp_max": -2.5, "pressure": 1012, "humidity": 86},
    "visibility": 8000,
    "wind": {"speed": 3, "deg": 200},
    "clouds": {"all": 75},
    "dt": 1735462800,
    "sys": {"type": 1, "id": 9000, "country": "RU", "sunrise": 1735451940, "sunset": 1735477440},
    "timezone": 10800,
    "name": "Alpha",
}


def payload(**changes):
    """A copy of BASE with dotted-path changes, e.g. payload(**{"wind.speed": 3.6})."""
    doc = copy.deepcopy(BASE)
    for path, value in changes.items():
        parts = path.split(".")
        target = doc
        for p in parts[:-1]:
            target = target[p]
        if value is _DROP:
            del target[parts[-1]]
        else:
            target[parts[-1]] = value
    return doc


class _Drop:
    pass


_DROP = _Drop()
DROP = _DROP


def encode(doc) -> bytes:
    return json.dumps(doc).encode("utf-8")


def utc(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def records(spark, bodies, start="2024-12-29 09:02:01", partition=0, first_offset=0):
    """A topic DataFrame: one record per body (bytes or None), one second apart."""
    t0 = utc(start).timestamp()
    rows = [
        (body, partition, first_offset + i, datetime.fromtimestamp(t0 + i, tz=timezone.utc))
        for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")


def golden(spark):
    """The four-message golden sequence."""
    docs = [
        payload(),
        payload(dt=1735506000, **{"clouds.all": 20}),
        payload(
            dt=1735527600,
            weather=[{"id": 800, "main": "Clear", "description": "clear sky"}],
            **{"clouds.all": 20, "sys.sunrise": 1735538340, "sys.sunset": 1735563840, "wind.speed": 5, "wind.deg": 90},
        ),
        payload(
            dt=1735549200,
            weather=[{"id": 800, "main": "Clear", "description": "clear sky"}],
            **{"clouds.all": 75, "sys.sunrise": 1735538340, "sys.sunset": 1735563840, "wind.speed": 5, "wind.deg": 90},
        ),
    ]
    stamps = ["2024-12-29 09:02:01", "2024-12-29 21:02:03", "2024-12-30 03:02:00", "2024-12-30 09:02:01"]
    rows = [(encode(d), 0, i, utc(s)) for i, (d, s) in enumerate(zip(docs, stamps))]
    return spark.createDataFrame(rows, "value binary, partition int, offset bigint, timestamp timestamp")
