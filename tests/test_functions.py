import datetime as dt

from pyspark.sql import functions as F

from skyledger.functions import calendar as C
from skyledger.functions.scalars import round_half_even_int, row_hash
from skyledger.operators.dimensions import BY_TABLE, with_attributes


def test_calendar_attributes(spark):
    dates = [dt.date(2024, 12, 29), dt.date(2024, 12, 30), dt.date(2024, 2, 29), dt.date(2024, 5, 1), dt.date(2021, 1, 3)]
    df = spark.createDataFrame([(d, i) for i, d in enumerate(dates)], "initial_date date, date_id long")
    got = {r["initial_date"]: r for r in with_attributes(BY_TABLE["dim_date"], df).collect()}
    expected = {
        dt.date(2024, 12, 29): (20241229, "december ", 4, 52, 7, "sunday   ", 364),
        dt.date(2024, 12, 30): (20241230, "december ", 4, 1, 1, "monday   ", 365),
        dt.date(2024, 2, 29): (20240229, "february ", 1, 9, 4, "thursday ", 60),
        dt.date(2024, 5, 1): (20240501, "may      ", 2, 18, 3, "wednesday", 122),
        dt.date(2021, 1, 3): (20210103, "january  ", 1, 53, 7, "sunday   ", 3),
    }
    for d, want in expected.items():
        r = got[d]
        assert (r["full_date"], r["month_text"], r["quarter"], r["number_week"], r["day_week"], r["week_txt"], r["day_year"]) == want
        assert r["year"] == d.year and r["month"] == d.month and r["day"] == d.day


def test_time_attributes_and_day_part_boundaries(spark):
    times = ["00:02:03", "05:59:59", "06:00:00", "11:59:59", "12:00:00", "17:59:59", "18:00:00", "23:59:59", "00:00:00"]
    df = spark.createDataFrame([(t, i) for i, t in enumerate(times)], "initial_time string, time_id long")
    got = {r["initial_time"]: r for r in with_attributes(BY_TABLE["dim_time"], df).collect()}
    assert got["00:02:03"]["full_time"] == 203
    assert (got["00:02:03"]["hour"], got["00:02:03"]["minute"], got["00:02:03"]["second"]) == (0, 2, 3)
    parts = {t: [p for p in ("night", "morning", "afternoon", "evening") if got[t][p] is not None] for t in times}
    assert parts == {
        "00:02:03": ["night"], "05:59:59": ["night"], "06:00:00": ["morning"], "11:59:59": ["morning"],
        "12:00:00": ["afternoon"], "17:59:59": ["afternoon"], "18:00:00": ["evening"], "23:59:59": ["evening"],
        "00:00:00": ["night"],
    }
    assert all(got[t][p] in (None, p) for t in times for p in ("night", "morning", "afternoon", "evening"))


def test_epoch_and_stamp_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1735451940, 1735477440)], "a long, b long")
        r = df.select(C.epoch_to_timestamp(F.col("a")).alias("a"), C.epoch_to_timestamp(F.col("b")).alias("b")).first()
        assert r["a"] == dt.datetime(2024, 12, 29, 5, 59) and r["b"] == dt.datetime(2024, 12, 29, 13, 4)
        ts = spark.createDataFrame([(dt.datetime(2024, 12, 29, 20, 59, 59, 999000, tzinfo=dt.timezone.utc),)], "ts timestamp")
        s = ts.select(C.ingest_date(F.col("ts")).alias("d"), C.ingest_time(F.col("ts")).alias("t")).first()
        assert (s["d"], s["t"]) == (dt.date(2024, 12, 29), "23:59:59")
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_wind_rounds_half_to_even(spark):
    df = spark.createDataFrame([(2.5,), (3.5,), (3.6,), (4.0,), (0.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even_int(F.col("x"))).collect()] == [2, 4, 4, 4, 0]


def test_row_hash_format_and_ambiguity(spark):
    df = spark.createDataFrame([(1, 1, 1), (11, 1, 11), (111, 1, 1)], "a long, b long, c long")
    got = [r[0] for r in df.select(row_hash(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got[0] == "698d51a1-9d8a-121c-e581-499d7b701668"
    assert got[1] == got[2]
