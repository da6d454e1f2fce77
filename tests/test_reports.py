"""Reports without a reference SQL, checked against brute force or held-out data."""

import json
import math

from pyspark.sql import functions as F

from skyledger.plans import jobs


def test_sample_is_reproducible_and_near_fraction(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = sorted(r["id"] for r in jobs.sample_messages(spark, folder, 0.05, 3).collect())
    b = sorted(r["id"] for r in jobs.sample_messages(spark, folder, 0.05, 3).collect())
    n = jobs.accepted(spark, folder).count()
    assert a == b
    assert abs(len(a) - 0.05 * n) <= 4 * math.sqrt(n * 0.05 * 0.95)


def test_distinct_places_within_five_percent(spark, small):
    est = {r["date_downloads"]: r["places"] for r in jobs.approx_distinct_places_per_day(spark, small).collect()}
    exact = {
        r["date_downloads"]: r["n"]
        for r in jobs.accepted(spark, small).groupBy("date_downloads")
        .agg(F.count_distinct("name", "sys_country").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_rank_error(spark, small):
    temps = {}
    for r in jobs.accepted(spark, small).select("sys_country", "main_temp").collect():
        temps.setdefault(r["sys_country"], []).append(r["main_temp"])
    for row in jobs.approx_temperature_quantiles_by_country(spark, small).collect():
        values = sorted(temps[row["country"]])
        n = len(values)
        assert row["messages"] == n
        for q, col in ((0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n) + 1


def test_top_conditions_exact_counts(spark, small):
    got = jobs.approx_top_conditions(spark, small).collect()
    counts = {}
    for r in jobs.accepted(spark, small).select("sys_country", F.explode("conditions").alias("c")).collect():
        key = (r["sys_country"], r["c"]["id"], r["c"]["main"], r["c"]["description"])
        counts[key] = counts.get(key, 0) + 1
    for r in got:
        assert counts[(r["country"], r["condition_id"], r["main"], r["description"])] == r["est_count"]
    for country in {r["country"] for r in got}:
        ranked = sorted((r for r in got if r["country"] == country), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a["est_count"] >= b["est_count"] for a, b in zip(ranked, ranked[1:]))


def test_forecast_beats_or_matches_persistence(spark, data_root):
    rows = jobs.temperature_forecast(spark, f"{data_root}/sf0.01").collect()
    assert rows
    assert rows[0]["holdout_mae"] <= rows[0]["persistence_mae"] * 1.05
    assert all(math.isfinite(r["forecast_temp"]) for r in rows)


def _expected_encoding(body: str) -> dict:
    doc = json.loads(body)

    def num(v):
        return float(v)

    def integer(v):
        return int(v)

    out = {
        "coord": {"lon": num(doc["coord"]["lon"]), "lat": num(doc["coord"]["lat"])},
        "weather": [{"id": integer(w["id"]), "main": w["main"], "description": w["description"]} for w in doc["weather"]],
        "base": doc["base"] if doc["base"] is None else str(doc["base"]),
        "main": {k: num(doc["main"][k]) for k in ("temp", "feels_like", "temp_min", "temp_max")}
        | {k: integer(doc["main"][k]) for k in ("pressure", "humidity")},
        "visibility": integer(doc["visibility"]),
        "wind": {"speed": num(doc["wind"]["speed"]), "deg": integer(doc["wind"]["deg"])},
        "clouds": {"all": integer(doc["clouds"]["all"])},
        "dt": integer(doc["dt"]),
        "sys": {"type": integer(doc["sys"]["type"]), "id": integer(doc["sys"]["id"]), "country": doc["sys"]["country"],
                "sunrise": integer(doc["sys"]["sunrise"]), "sunset": integer(doc["sys"]["sunset"])},
        "timezone": integer(doc["timezone"]),
        "name": doc["name"],
    }
    return out


def test_encode_observations_round_trip(spark, small):
    bodies = {r["id"]: r["body"] for r in jobs.accepted(spark, small).select("id", "body").collect()}
    encoded = {r["id"]: json.loads(r["json"]) for r in jobs.encode_observations(spark, small).collect()}
    assert encoded.keys() == bodies.keys()
    for i, body in bodies.items():
        got = encoded[i]
        want = _expected_encoding(body)
        assert set(got) == set(want)
        for k in want:
            if k in ("coord", "main", "wind"):
                assert {f: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and f in
                        ("lon", "lat", "temp", "feels_like", "temp_min", "temp_max", "speed") else v
                        for f, v in got[k].items()} == want[k], (i, k)
            else:
                assert got[k] == want[k], (i, k)
