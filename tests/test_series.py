"""Outages, hourly series, neighbours and batches on rows worked out by hand. All values are made up for the tests."""

import uuid
from datetime import datetime, timedelta

import pytest

from messages import encode, payload, records, utc
from skyledger.operators.series import configured_places, hourly_series, neighbour_check
from skyledger.plans.batches import batch_numbers, consecutive_runs, dimension_growth, stored_batches
from skyledger.plans.jobs import typed_records
from skyledger.schemas import FETCH_LOG, LOCATIONS
from skyledger.sources.outages import fetch_outages

DAY = utc("2025-05-01 22:00:00")


def test_outages(spark):
    def asked(i, place, hours, status):
        return i, place, DAY + timedelta(hours=hours, minutes=i), status, 1

    log = [
        asked(1, 1, 0, 200), asked(2, 1, 1, 500), asked(3, 1, 1, None), asked(3, 1, 1, None), asked(4, 1, 4, 200), asked(5, 1, 5, 404), asked(6, 1, 5, 200),
        asked(7, 2, 1, None), asked(8, 2, 2, 429), asked(9, 3, 0, 500), asked(10, 4, 5, 200), asked(11, 5, 0, 200),
    ]
    places = spark.createDataFrame([(i, 0.0, 0.0, None, i != 3, DAY) for i in range(1, 7)], LOCATIONS)
    found = fetch_outages(places, spark.createDataFrame(log, FETCH_LOG))
    first = DAY.replace(tzinfo=None)
    rows = {(r.location_id, r.started_at): tuple(r)[2:] for r in found.selectExpr(
        "location_id", "to_timestamp_ntz(convert_timezone(current_timezone(), 'UTC', started_at::timestamp_ntz)) started_at", "hours", "requests", "last_status", "ongoing").collect()}
    assert rows == {
        (1, first + timedelta(hours=1)): (3, 2, None, False),  # over midnight, two hours without requests
        (2, first + timedelta(hours=1)): (5, 2, 429, True),
        (5, first + timedelta(hours=1)): (5, 0, None, True),
    }
    assert fetch_outages(places, spark.createDataFrame([], FETCH_LOG)).count() == 0


def test_hourly_series_fills_short_gaps_only(spark):
    readings = [(0, 10, 1.0), (0, 20, 3.0), (0, 20, 3.0), (3, 0, 8.0), (6, 0, 8.0), (-2, 3599, 0.0)]
    facts = spark.createDataFrame([(1.0, 2.0, h * 3600 + s, t) for h, s, t in readings], "longitude double, latitude double, time_calculation bigint, temperature double")
    rows = [tuple(r)[2:] for r in hourly_series(facts, 2).orderBy("epoch_hour").collect()]
    assert rows == [(-2, 0.0, 1), (-1, 1.0, 0), (0, 2.0, 2), (1, 4.0, 0), (2, 6.0, 0), (3, 8.0, 1), (4, 8.0, 0), (5, 8.0, 0), (6, 8.0, 1)]
    assert [r.epoch_hour for r in hourly_series(facts, 1).orderBy("epoch_hour").collect()] == [-2, -1, 0, 3, 6]


def test_neighbours_across_the_date_line_and_the_pole(spark):
    seen = [
        (179.5, 0.0, 10, 1.0), (179.5, 0.0, 20, 3.0), (-179.5, 0.0, 0, 10.0), (-179.5, 0.0, 3600, 99.0),  # 111 km apart
        (0.0, 89.0, 0, 5.0), (180.0, 89.0, 0, 7.0), (90.0, 89.0, 0, 9.0),  # around the pole
        (50.0, 0.0, 0, 1.0), (55.0, 0.0, 0, 1.0), (181.0, 0.0, 0, 1.0), (None, 0.0, 0, 1.0),  # 556 km apart, and impossible
    ]
    found = neighbour_check(spark.createDataFrame(seen, "longitude double, latitude double, dt bigint, temperature double"))
    assert {tuple(r) for r in found.collect()} == {
        (179.5, 0.0, 0, 2.0, 1, 10.0), (-179.5, 0.0, 0, 10.0, 1, 2.0),
        (0.0, 89.0, 0, 5.0, 2, 8.0), (180.0, 89.0, 0, 7.0, 2, 7.0), (90.0, 89.0, 0, 9.0, 2, 6.0),
    }


def test_sites_get_the_nearest_configured_place(spark):
    seen = [(179.9999, 0.0, 5), (179.9999, 0.0, 9), (10.0, 90.0, 1), (20.0, 20.0, 1), (30.0, 30.0, 1), (200.0, 0.0, 1)]
    facts = spark.createDataFrame(seen, "longitude double, latitude double, time_calculation bigint")
    places = [  # id, latitude, longitude, label, enabled
        (1, 0.0, -179.9999, "over the line", False), (2, 0.0, 179.991, "farther", True), (3, 90.0, -120.0, None, True),
        (9, 20.0, 20.001, "east", True), (8, 20.0, 19.999, "west", True), (7, 20.0, 20.002, "far east", True), (8, 20.0, 19.999, "west", True),
        (4, 30.0, 30.02, "2 km off", True), (5, None, 30.0, "nowhere", True), (6, 0.0, 200.0, "impossible", True),
    ]
    locations = spark.createDataFrame([(*p, DAY) for p in places], LOCATIONS)
    assert {tuple(r) for r in configured_places(facts, locations).collect()} == {
        (179.9999, 0.0, 1, "over the line", False, 2, 9), (10.0, 90.0, 3, None, True, 1, 1), (20.0, 20.0, 8, "west", True, 1, 1),
        (30.0, 30.0, None, None, None, 1, 1), (200.0, 0.0, None, None, None, 1, 1),
    }
    assert configured_places(facts, locations.limit(0)).where("location_id IS NULL").count() == 5


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """Two partitions of five and one records; one record is delivered twice, one broken."""
    bodies = [encode(payload(**{"clouds.all": c})) for c in (1, 1, 2)] + [b"[]", encode(payload(**{"clouds.all": 3}))]
    first = records(spark, bodies, first_offset=10)
    rows = first.union(first.limit(1)).union(records(spark, [encode(payload(**{"clouds.all": 1}))], partition=1))
    folder = str(tmp_path_factory.mktemp("cut"))
    rows.coalesce(1).write.parquet(f"{folder}/topic_messages.parquet")
    return folder, spark.read.parquet(f"{folder}/topic_messages.parquet")


def test_batches_take_the_next_part_of_every_partition(spark, topic):
    numbers = {(r.partition, r.offset): r.batch for r in batch_numbers(topic[1], 2).collect()}
    assert numbers == {(0, 10): 1, (0, 11): 1, (0, 12): 1, (0, 13): 2, (0, 14): 2, (1, 0): 1}
    seen = typed_records(spark, topic[0]).join(batch_numbers(topic[1], 2), ["partition", "offset"])
    growth = {(r.batch, r.dimension): tuple(r)[2:] for r in dimension_growth(seen, 3).collect()}
    assert len(growth) == 27
    assert [growth[b, "dim_clouds"] for b in (1, 2, 3)] == [(4, 2, 2), (1, 1, 3), (0, 0, 3)]
    assert growth[2, "dim_coordinates"] == (1, 0, 1)


def test_messages_are_cut_without_being_joined_to_their_numbers(spark, tmp_path):
    keys = [(p, o) for p, n in ((0, 5), (1, 1), (3, 7)) for o in range(10, 10 + 3 * n, 3)]
    topic = spark.createDataFrame([*keys, keys[4]], "partition int, offset bigint")  # one comes twice
    for k in (1, 4, 20):
        runs, n = consecutive_runs(topic, k)
        assert n == len(keys)
        assert sorted(tuple(r) for r in runs.distinct().collect()) == [(*key, i * k // n) for i, key in enumerate(keys)]
        assert "Join" not in runs._jdf.queryExecution().optimizedPlan().toString()
        stored = stored_batches(topic, k, f"{tmp_path}/{k}")
        assert stored.count() == len(keys) + 1
        assert {tuple(r) for r in stored.select("partition", "offset", "batch").collect()} == {
            (r.partition, r.offset, r.batch) for r in batch_numbers(topic, k).collect()
        }
