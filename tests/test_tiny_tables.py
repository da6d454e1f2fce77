"""Jobs over tiny tables whose answers are worked out by hand (see ``tiny.py``; all values are made up)."""

from datetime import date, datetime

import pytest

from messages import encode, payload, records
from skyledger.plans import jobs
from tiny import write_tables

DEC = [date(2024, 12, d) for d in range(1, 32)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tiny"))


EXPECTED = {
    "quarantine_messages": ("offset, reason", [(5, "malformed_json")]),
    "project_raw": ("offset, visibility, dt", [(0, "8000", 1735462800), (1, "8000", 1735506000), (2, "8000", 1735527600), (3, "8000", 1735549200), (4, "8000", 1735549300)]),
    "land_raw": ("id, time_downloads", [(1, "12:02:01"), (2, "00:02:03"), (3, "06:02:00"), (4, "12:02:01"), (5, "13:00:00")]),
    "load_counts": ("table_name, rows_inserted", [
        ("dim_clouds", 2), ("dim_coordinates", 1), ("dim_date", 3), ("dim_sun_light", 2), ("dim_time", 4), ("dim_timezone", 1),
        ("dim_timezone_name", 1), ("dim_weather_descr", 2), ("dim_wind", 3), ("rejects", 1), ("stage_fact_weather", 5), ("weather", 5)]),
    "raw_reject_reconciliation": ("records_read, redelivered, raw_rows, rejected, fact_rows", [(6, 0, 5, 1, 5)]),
    "referential_integrity_check": ("distinct violations", [(0,)]),
    "hash_collisions": ("hash", []),
    "fact_with_dimensions": ("weather_id, full_date, week_txt, day_part, condition, wind_speed", [
        (1, 20241229, "sunday", "afternoon", "light snow", 3), (2, 20241230, "monday", "night", "light snow", 3),
        (3, 20241230, "monday", "morning", "clear sky", 5), (4, 20241230, "monday", "afternoon", "clear sky", 5),
        (5, 20241231, "tuesday", "afternoon", "light snow", None)]),
    "daily_temperature_by_place": ("date_downloads, observations, avg_temp, min_temp, max_temp", [
        (DEC[28], 1, -3.5, -4.0, -2.5), (DEC[29], 3, -3.5, -4.0, -2.5), (DEC[30], 1, 1.5, -4.0, -2.5)]),
    "condition_share_by_country": ("sun_l_country, month, weather_main, observations, share", [("RU", "2024-12", "Clear", 2, 0.4), ("RU", "2024-12", "Snow", 3, 0.6)]),
    "day_part_temperature": ("number_week, day_part, observations, avg_temp", [(1, "afternoon", 2, -1.0), (1, "morning", 1, -3.5), (1, "night", 1, -3.5), (52, "afternoon", 1, -3.5)]),
    "wind_rose": ("sector, band, observations", [(2, "light", 2), (4, "light", 2), (4, "strong", 1)]),
    "daylight_by_place": ("day, daylight_seconds, observations", [(DEC[28], 25500, 3), (DEC[29], 25500, 2)]),
    "monthly_extremes_by_country": ("max_temp, max_weather_id, min_temp, min_weather_id", [(-2.5, 1, -4.0, 1)]),
    "latest_observation_per_place": ("name, id, temperature", [("Alpha", 5, 1.5)]),
    "schema_drift_fields": ("path, messages", [("extra", 1), ("wind.gust", 1)]),
    "wind_rounding_audit": ("speed, messages", [(None, 1), (3, 2), (5, 2)]),
    "dim_wind": ("wind_id, speed, degree", [(1, 3, 200), (2, 5, 90), (3, None, 200)]),
    "flatten_objects": ("id, wind_speed, clouds_all", [(3, 3.0, 75), (5, 3.0, 75), (8, 3.0, None)]),
    "explode_conditions": ("id, pos, condition_id", [(3, 0, 600), (5, 0, 701), (5, 1, 600), (8, 0, 600)]),
    "first_condition_per_observation": ("id, condition_id, n_conditions", [(3, 600, 1), (5, 701, 2), (8, 600, 1)]),
    "history_validation": ("id", [(8,)]),
    "refresh_star_from_raw": ("stage_fact_weather_id, weather_id, timezone_name", [(1, 3, "Alpha"), (2, 5, "Beta")]),
    "incremental_load_after_history": ("stage_fact_weather_id, weather_id, dim_wind_id", [(1, 3, 1), (2, 5, 1), (3, 9, 1), (4, 10, 1), (5, 11, 2), (6, 12, 2), (7, 13, 3)]),
    "place_history_union": ("timezone_name, history_facts, topic_facts", [("Alpha", 1, 5), ("Beta", 1, 0)]),
    "pending_raw_rows": ("id", [(8,)]),
    "fetch_error_summary": ("location_id, outcome, requests, p50_elapsed_ms", [
        (1, "ok", 2, 30), (1, "timeout", 1, None), (2, "bad_body", 1, 20), (2, "http_500", 1, 10), (9, "ok", 1, 5)]),
    "stale_locations": ("location_id, attempts", [(2, 2), (3, 0)]),
    "produce_observations": ("location_id", [(1,)]),
    "fetch_failure_report": ("location_id, error, requests", [(2, "bad_body", 2)]),
    "delivery_report": ("response_id, outcome, attempts, deliveries, partition, offset, error", [
        (10, "delivered", 3, 2, 0, 7, "queue full"), (14, "unconfirmed", 1, 0, None, None, None), (15, "not_sent", 0, 0, None, None, None)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_answer(spark, folder, name):
    columns, expected = EXPECTED[name]
    df = getattr(jobs, name)(spark, folder)
    if columns.startswith("distinct "):
        df, columns = df.select(columns.removeprefix("distinct ")).distinct(), columns.removeprefix("distinct ")
    assert sorted((tuple(r) for r in df.selectExpr(*columns.split(", ")).collect()), key=repr) == sorted(expected, key=repr)


def test_new_members_and_small_numbers(spark, folder):
    found = {(r.dimension, r.natural_key): r.surrogate for r in jobs.new_dimension_members(spark, folder).collect()}
    assert found[("dim_wind", "5|90")] == 2 and found[("dim_date", "2024-12-29")] == 3 and len(found) == 12
    pairs = [(0.0005, 12.5), (1.5e25, -1.5e-20), (12345678.9, 1e7), (-1.25e-4, 0.0)]
    text = jobs.natural_key_text(jobs.BY_TABLE["dim_coordinates"])
    assert [r[0] for r in spark.createDataFrame(pairs, "longitude double, latitude double").coalesce(1).select(text).collect()] == [
        "0.0005|12.5", "15" + "0" * 24 + ".0|-0." + "0" * 19 + "15", "12345678.9|10000000.0", "-0.000125|0.0"]


def test_second_snapshot_replaces_the_first(spark, folder):
    first, second = (jobs.json_snapshot(spark, folder) for _ in range(2))
    assert second.count() == 1 and first.first().fetched_at == second.first().fetched_at == datetime(2025, 1, 1, 2, 2)


def test_reports_follow_their_input(spark, folder):
    assert jobs.fact_weather(spark, folder).count() == 5
    more = records(spark, [encode(payload(dt=1735549400))], start="2024-12-31 11:00:00", first_offset=6)
    more.write.mode("append").parquet(f"{folder}/topic_messages.parquet")
    assert jobs.fact_weather(spark, folder).count() == 6
