"""A folder of tiny input tables, small enough to work out every answer by hand. All values are made up."""

import json
from datetime import date

from messages import encode, golden, payload, records, utc
from skyledger.schemas import API_RESPONSES, LOCATIONS, RAW, RAW_COLUMNS


def history_row(i, day, clock, doc):
    text = {k: json.dumps(doc[k]) for k in ("coord", "weather", "main", "wind", "clouds", "sys")}
    return {"id": i, "date_downloads": day, "time_downloads": clock, **text, "base": doc["base"],
            "visibility": str(doc["visibility"]), "dt": doc["dt"], "timezone": doc["timezone"], "name": doc["name"]}


def write_tables(spark, folder):
    """Topic: the golden four, one with extra keys and an extreme wind, and one broken record."""
    odd = payload(dt=1735549300, extra=1, **{"wind.speed": 1e10, "wind.gust": 7.5, "main.temp": 1.5})
    bodies = records(spark, [encode(odd), b"{broken"], start="2024-12-31 10:00:00", first_offset=4)
    golden(spark).unionByName(bodies).coalesce(1).write.parquet(f"{folder}/topic_messages.parquet")

    two = [{"id": 701, "main": "Mist", "description": "mist"}, {"id": 600, "main": "Snow", "description": "light snow"}]
    history = [
        history_row(3, date(2024, 12, 1), "10:00:00", payload(dt=1733036400)),
        history_row(5, date(2024, 12, 2), "23:00:00", payload(dt=1733166000, weather=two, name="Beta")),
        {**history_row(8, date(2024, 12, 3), "01:00:00", payload(dt=1733173200)), "clouds": "null"},
    ]
    rows = [tuple(r[c] for c in RAW_COLUMNS) for r in history]
    spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(f"{folder}/weather_history.parquet")

    at = [utc(f"2025-01-01 0{i}:02:00") for i in range(5)]
    places = [(1, 55.75, 37.5, "one", True, at[0]), (2, 1.0, 2.0, None, True, at[0]), (3, None, 3.0, None, True, at[0])]
    spark.createDataFrame(places, LOCATIONS).coalesce(1).write.parquet(f"{folder}/locations.parquet")
    good = json.dumps(payload(id=1))
    answers = [
        (10, 1, at[0], 200, good, 30),
        (11, 1, at[1], None, None, None),
        (12, 2, at[0], 500, "<html>", 10),
        (13, 2, at[2], 200, good[:40], 20),
        (13, 2, at[2], 200, good[:40], 20),
        (14, 1, at[2], 200, good, 50),
        (15, 9, at[3], 200, good, 5),
    ]
    spark.createDataFrame(answers, API_RESPONSES).coalesce(1).write.parquet(f"{folder}/api_responses.parquet")
    sent = [
        (100, 10, at[1], None, None, "queue full"),
        (101, 10, at[2], 0, 7, None),
        (101, 10, at[2], 0, 7, None),
        (102, 10, at[3], 1, 3, None),
        (103, 14, at[3], None, None, None),
        (104, 12, at[3], 0, 9, None),
    ]
    spark.createDataFrame(
        sent, "delivery_id bigint, response_id bigint, attempted_at timestamp, partition int, offset bigint, error string"
    ).coalesce(1).write.parquet(f"{folder}/delivery_attempts.parquet")
    return str(folder)
