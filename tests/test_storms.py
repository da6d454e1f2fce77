"""Storm warnings from a stream, on made-up pressures worked out by hand."""

import uuid

import pytest

from messages import encode
from skyledger.streaming.storms import pressure_falls

HOUR = 3600
#: Site, hour and pressure.
SEEN = [
    (1, 10, 1010), (1, 11, 1005), (1, 12, 1004), (1, 13, 1004), (1, 14, 999), (1, 20, 980),
    (2, 10, 1000), (2, 13, 994), (2, 17, 900), (2, 13, 1001), (3, 10, 1000), (3, 10, 900),
]
#: Site 1: 1010 to 1004 twice, and 1005 to 999. Site 2: exactly three hours apart. Four are too many.
EXPECTED = {(1.0, 12, 1004, 6), (1.0, 13, 1004, 6), (1.0, 14, 999, 6), (2.0, 13, 994, 6)}


def test_falls_within_three_hours(spark):
    rows = spark.createDataFrame([(float(s), 0.0, h * HOUR + 5, p) for s, h, p in SEEN], "longitude double, latitude double, dt bigint, pressure int")
    assert {(r.longitude, r.epoch_hour, r.pressure, r.fall) for r in pressure_falls(rows).collect()} == EXPECTED
    assert pressure_falls(rows.limit(0)).count() == 0
