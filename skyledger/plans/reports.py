"""Reports over a loaded warehouse: analyst views and integrity checks.

All are aggregations or equi-joins on the fact table and its dimensions;
dimension joins are on surrogate keys, and ties in "arg max" style questions
are broken with ``max_by``/``min_by`` over a struct so no window or sort of the
whole fact table is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.dimensions import DIMENSIONS
from skyledger.plans.warehouse import FACT_TABLE, RAW_TABLE, REJECTS_TABLE, Warehouse


def _facts(wh: Warehouse) -> DataFrame:
    return wh.table(FACT_TABLE)


def _day_part(t: DataFrame) -> F.Column:
    return F.coalesce(t["night"], t["morning"], t["afternoon"], t["evening"])


def fact_with_dimensions(wh: Warehouse) -> DataFrame:
    """One wide row per fact with its date, time, place, condition and daylight attributes."""
    f = _facts(wh).alias("f")
    d = wh.table("dim_date").alias("d")
    t = wh.table("dim_time").alias("t")
    p = wh.table("dim_timezone_name").alias("p")
    c = wh.table("dim_weather_descr").alias("c")
    s = wh.table("dim_sun_light").alias("s")
    return (
        f.join(d, F.col("f.dim_date_id") == F.col("d.date_id"), "left")
        .join(t, F.col("f.dim_time_id") == F.col("t.time_id"), "left")
        .join(p, F.col("f.dim_timezone_name_id") == F.col("p.timezone_name_id"), "left")
        .join(c, F.col("f.dim_weather_descr_id") == F.col("c.weather_descr_id"), "left")
        .join(s, F.col("f.dim_sun_light_id") == F.col("s.sun_light_id"), "left")
        .select(
            F.col("f.weather_id").alias("weather_id"),
            F.col("d.full_date").alias("full_date"),
            F.rtrim(F.col("d.week_txt")).alias("week_txt"),
            F.col("d.number_week").alias("number_week"),
            F.col("t.hour").alias("hour"),
            F.coalesce("t.night", "t.morning", "t.afternoon", "t.evening").alias("day_part"),
            F.col("p.name").alias("place_name"),
            F.col("p.country").alias("country"),
            F.col("c.group_main_params").alias("condition_group"),
            F.col("c.weather_condition_groups").alias("condition"),
            F.col("s.sunrise_unix").alias("sunrise_unix"),
            F.col("f.temperature").alias("temperature"),
            F.col("f.wind_speed").alias("wind_speed"),
        )
    )


def referential_integrity_check(wh: Warehouse) -> DataFrame:
    """Twenty-one counts that are all zero for a correct load."""
    f = _facts(wh)
    raw = wh.table(RAW_TABLE).select("id")
    checks = [
        ("raw_without_fact", raw.join(f, raw["id"] == f["weather_id"], "left_anti")),
        ("fact_without_raw", f.join(raw, f["weather_id"] == raw["id"], "left_anti")),
        ("duplicate_fact", f.groupBy("weather_id").count().where("count > 1")
         .select((F.col("count") - 1).alias("n"))),
    ]
    rows = [(name, df) for name, df in checks]
    for dim in DIMENSIONS:
        members = wh.table(dim.table)
        dup = members.groupBy(*dim.key_columns).count().where("count > 1").select(F.col("count").alias("n"))
        rows.append((f"duplicate_key_{dim.table}", dup))
    parts = []
    for name, df in rows:
        if "n" in df.columns:
            parts.append(df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
                F.lit(name).alias("check_name"), "violations"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
                F.lit(name).alias("check_name"), "violations"))
    out = _unresolved_keys(wh, f)
    for p in parts:
        out = out.unionByName(p)
    return out


def _unresolved_keys(wh: Warehouse, facts: DataFrame) -> DataFrame:
    """For each dimension, how many facts have a key that no member has; all counted in one pass over the facts."""
    found = facts.select(*[dim.fact_key for dim in DIMENSIONS])
    for dim in DIMENSIONS:
        members = wh.table(dim.table).select(F.col(dim.surrogate).alias(f"_{dim.table}")).distinct()
        found = found.join(members, F.col(dim.fact_key) == F.col(f"_{dim.table}"), "left")
    counts = found.agg(*[F.count_if(F.col(f"_{dim.table}").isNull()).alias(dim.table) for dim in DIMENSIONS])
    checks = [F.struct(F.lit(f"unresolved_{dim.table}").alias("check_name"), F.col(dim.table).alias("violations")) for dim in DIMENSIONS]
    return counts.select(F.inline(F.array(*checks)))


def raw_reject_reconciliation(wh: Warehouse, topic: DataFrame) -> DataFrame:
    """Records read against rows landed, rejected and redelivered, in one row."""
    read = topic.agg(
        F.count(F.lit(1)).alias("records_read"),
        F.count_distinct("partition", "offset").alias("distinct_messages"),
    )
    landed = wh.table(RAW_TABLE).agg(F.count(F.lit(1)).alias("raw_rows"))
    rejected = wh.table(REJECTS_TABLE).agg(F.count(F.lit(1)).alias("rejected"))
    fact_rows = _facts(wh).agg(F.count(F.lit(1)).alias("fact_rows"))
    return read.crossJoin(landed).crossJoin(rejected).crossJoin(fact_rows).select(
        "records_read",
        (F.col("records_read") - F.col("distinct_messages")).alias("redelivered"),
        "distinct_messages", "raw_rows", "rejected", "fact_rows",
    )


def hash_collisions(wh: Warehouse) -> DataFrame:
    """Hash values shared by two or more facts, with their weather ids ascending."""
    f = _facts(wh).select("hash", "weather_id")
    shared = f.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    return (
        f.join(shared, "hash", "left_semi")
        .groupBy("hash")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("weather_id")).alias("weather_ids"))
    )


def daily_temperature_by_place(wh: Warehouse) -> DataFrame:
    return _facts(wh).groupBy("timezone_name", "sun_l_country", "date_downloads").agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg("temperature").alias("avg_temp"),
        F.min("temp_min").alias("min_temp"),
        F.max("temp_max").alias("max_temp"),
    )


def condition_share_by_country(wh: Warehouse) -> DataFrame:
    counts = (
        _facts(wh)
        .withColumn("month", F.date_format("date_downloads", "yyyy-MM"))
        .groupBy("sun_l_country", "month", "weather_main")
        .agg(F.count(F.lit(1)).alias("observations"))
    )
    totals = counts.groupBy("sun_l_country", "month").agg(F.sum("observations").alias("_total"))
    return counts.join(totals, ["sun_l_country", "month"]).select(
        "sun_l_country", "month", "weather_main", "observations",
        (F.col("observations") / F.col("_total")).alias("share"),
    )


def day_part_temperature(wh: Warehouse) -> DataFrame:
    f = _facts(wh)
    t = wh.table("dim_time")
    d = wh.table("dim_date")
    joined = f.join(t, f["dim_time_id"] == t["time_id"]).join(d, f["dim_date_id"] == d["date_id"])
    return joined.groupBy(d["year"], d["number_week"], _day_part(t).alias("day_part")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.avg(f["temperature"]).cast("double").alias("avg_temp"),
        F.avg(f["humidity"]).cast("double").alias("avg_humidity"),
    )


def wind_rose(wh: Warehouse) -> DataFrame:
    f = _facts(wh)
    sector = F.floor(F.pmod(F.col("wind_direction") + F.lit(22.5), F.lit(360.0)) / 45).cast("int")
    band = (
        F.when(F.col("wind_speed") <= 1, "calm")
        .when(F.col("wind_speed") <= 5, "light")
        .when(F.col("wind_speed") <= 10, "moderate")
        .otherwise("strong")
    )
    return f.groupBy("sun_l_country", sector.alias("sector"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("observations")
    )


def daylight_by_place(wh: Warehouse) -> DataFrame:
    f = _facts(wh)
    s = wh.table("dim_sun_light")
    joined = f.join(s, f["dim_sun_light_id"] == s["sun_light_id"]).select(
        "timezone_name", "sun_l_country", F.to_date(s["sunrise_unix"]).alias("day"),
        "sun_light_id", (s["sunset"] - s["sunrise"]).alias("daylight"),
    )
    return joined.groupBy("timezone_name", "sun_l_country", "day").agg(
        F.min_by("daylight", "sun_light_id").cast("bigint").alias("daylight_seconds"),
        F.count(F.lit(1)).alias("observations"),
    )


def monthly_extremes_by_country(wh: Warehouse) -> DataFrame:
    f = _facts(wh).withColumn("month", F.date_format("date_downloads", "yyyy-MM"))
    hi = F.max(F.struct(F.col("temp_max"), -F.col("weather_id"), F.col("timezone_name"), F.col("weather_id")))
    lo = F.min(F.struct(F.col("temp_min"), F.col("weather_id"), F.col("timezone_name")))
    return f.groupBy("sun_l_country", "month").agg(hi.alias("hi"), lo.alias("lo")).select(
        "sun_l_country", "month",
        F.col("hi.temp_max").alias("max_temp"), F.col("hi.timezone_name").alias("max_place"),
        F.col("hi.weather_id").alias("max_weather_id"),
        F.col("lo.temp_min").alias("min_temp"), F.col("lo.timezone_name").alias("min_place"),
        F.col("lo.weather_id").alias("min_weather_id"),
    )


def place_history_union(wh: Warehouse, history_max_id: int) -> DataFrame:
    """Per place: facts from landed history and from the topic, and their dt range."""
    from_history = F.col("weather_id") <= F.lit(history_max_id)
    return _facts(wh).groupBy("timezone_name", "sun_l_country").agg(
        F.count(F.when(from_history, 1)).alias("history_facts"),
        F.count(F.when(~from_history, 1)).alias("topic_facts"),
        F.min("time_calculation").alias("first_dt"),
        F.max("time_calculation").alias("last_dt"),
    )
