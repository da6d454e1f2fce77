"""Operational reports over the message topic and the landed history.

They answer questions about delivery (redeliveries, gaps, lateness), payload
quality (reasons, unused keys) and the places reporting, without loading a
warehouse. Inputs are records (one row per ``(partition, offset)``) or the raw
topic rows; accepted messages come with typed values from validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import json_values as J
from skyledger.functions.scalars import round_half_even_int
from skyledger.operators.raw import with_raw_checks
from skyledger.operators.validate import inspect, parse

# Payload paths the loader reads; every other key is reported as drift.
USED_PATHS = (
    "coord", "weather", "base", "main", "visibility", "wind", "clouds", "dt", "sys", "timezone", "name",
    "coord.lon", "coord.lat",
    "weather[].id", "weather[].main", "weather[].description",
    "main.temp", "main.feels_like", "main.temp_min", "main.temp_max", "main.pressure", "main.humidity",
    "wind.speed", "wind.deg",
    "clouds.all",
    "sys.type", "sys.id", "sys.country", "sys.sunrise", "sys.sunset",
)


def redelivered_messages(topic: DataFrame) -> DataFrame:
    """Records present in more than one topic row, and whether the copies agree."""
    return (
        topic.groupBy("partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(F.coalesce(F.col("value"), F.lit(b"")), F.col("value").isNull(),
                                      F.col("timestamp"))).alias("_variants"),
        )
        .where(F.col("copies") > 1)
        .select("partition", "offset", "copies", (F.col("_variants") == 1).alias("identical"))
    )


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Bodies (byte for byte) carried by two or more records."""
    return (
        records.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("partition", "offset")).alias("_first"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .where(F.col("copies") > 1)
        .select(
            F.col("_first.partition").alias("first_partition"),
            F.col("_first.offset").alias("first_offset"),
            "copies", "last_timestamp",
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Holes between consecutive offsets of each partition.

    Offsets are windowed per (partition, offset bucket) so a hot partition is
    spread over many tasks; a gap that spans a bucket edge is found by carrying
    each bucket's first offset back to the previous bucket's last.
    """
    width = 1 << 20
    offsets = records.select("partition", "offset").distinct().withColumn("_b", F.floor(F.col("offset") / width))
    w = Window.partitionBy("partition", "_b").orderBy("offset")
    inner = offsets.withColumn("_next", F.lead("offset").over(w))
    edges = offsets.groupBy("partition", "_b").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = edges.withColumn(
        "_next", F.lead("_lo").over(Window.partitionBy("partition").orderBy("_b"))
    ).select("partition", F.col("_hi").alias("offset"), "_next")
    pairs = inner.where(F.col("_next").isNotNull()).select("partition", "offset", "_next").unionByName(
        across.where(F.col("_next").isNotNull())
    )
    return pairs.where(F.col("_next") - F.col("offset") > 1).select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def partition_offset_summary(topic: DataFrame, bucket_width: int = 1 << 20) -> DataFrame:
    """Offset range, record and row counts, time range and out-of-order records per partition.

    A record is out of order when its timestamp is earlier than that of the
    record at the next lower offset. Neighbours are compared inside offset
    buckets, and each bucket's first record against the previous bucket's
    last, so no task holds a whole partition.
    """
    per_record = (
        topic.groupBy("partition", "offset")
        .agg(F.min("timestamp").alias("ts"))
        .withColumn("_b", F.floor(F.col("offset") / bucket_width))
    )
    inner = per_record.withColumn("_prev_ts", F.lag("ts").over(Window.partitionBy("partition", "_b").orderBy("offset")))
    inner_flags = inner.where(F.col("_prev_ts").isNotNull()).select(
        "partition", (F.col("ts") < F.col("_prev_ts")).cast("int").alias("ooo")
    )
    edges = per_record.groupBy("partition", "_b").agg(
        F.min(F.struct("offset", "ts")).alias("_head"), F.max(F.struct("offset", "ts")).alias("_tail")
    )
    edge_flags = (
        edges.withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy("partition").orderBy("_b")))
        .where(F.col("_prev_tail").isNotNull())
        .select("partition", (F.col("_head.ts") < F.col("_prev_tail.ts")).cast("int").alias("ooo"))
    )
    ooo = inner_flags.unionByName(edge_flags).groupBy("partition").agg(F.sum("ooo").alias("out_of_order"))
    base = topic.groupBy("partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("records"),
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    return base.join(ooo, "partition", "left").select(
        "partition", "min_offset", "max_offset", "records", "rows", "min_timestamp", "max_timestamp",
        F.coalesce(F.col("out_of_order"), F.lit(0)).cast("bigint").alias("out_of_order"),
    )


def reject_reason_counts(records: DataFrame) -> DataFrame:
    checked = inspect(records).select("reason")
    total = checked.agg(F.count(F.lit(1)).alias("_total"))
    return (
        checked.where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("messages"))
        .crossJoin(F.broadcast(total))
        .select("reason", "messages", (F.col("messages") / F.col("_total")).alias("share"))
    )


def _delay() -> F.Column:
    return F.unix_seconds("timestamp") - F.col("dt")


def late_messages(accepted: DataFrame, threshold: int = 3600) -> DataFrame:
    return accepted.select("id", "partition", "offset", "dt", _delay().alias("delay")).where(
        F.col("delay") > threshold
    )


def observation_delay_stats(accepted: DataFrame) -> DataFrame:
    day = F.to_date(F.timestamp_add("MICROSECOND", F.unix_micros("timestamp"),
                                    F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))))
    d = accepted.select(day.alias("day"), _delay().alias("delay"))
    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").cast("double").alias("avg_delay"),
        F.count(F.when(F.col("delay") > 3600, 1)).alias("late"),
    )


def _keys(value: F.Column) -> F.Column:
    """Keys of a JSON object held in a VARIANT (empty for anything else)."""
    return F.coalesce(F.map_keys(F.try_variant_get(value, "$", "map<string,variant>")), F.array().cast("array<string>"))


def schema_drift_fields(records: DataFrame) -> DataFrame:
    """Payload keys outside the loader's used set, with the number of records carrying each."""
    as_map = F.try_variant_get(F.col("payload"), "$", "map<string,variant>")
    none = F.array().cast("array<variant>")

    def paths(entry: F.Column) -> F.Column:
        key, value = entry["key"], entry["value"]
        own = F.transform(_keys(value), lambda k: F.concat(key, F.lit("."), k))
        elements = F.when(key == "weather", F.coalesce(F.try_variant_get(value, "$", "array<variant>"), none)).otherwise(none)
        listed = F.transform(F.flatten(F.transform(elements, _keys)), lambda k: F.concat(F.lit("weather[]."), k))
        return F.concat(F.array(key), own, listed)

    found = F.array_distinct(F.flatten(F.transform(F.map_entries(as_map), paths)))
    return (
        parse(records)
        .where(F.col("is_object"))
        .select(F.explode(found).alias("path"))
        .where(~F.col("path").isin(*USED_PATHS))
        .groupBy("path")
        .agg(F.count("*").alias("messages"))
    )


def place_name_conflicts(accepted: DataFrame) -> DataFrame:
    return (
        accepted.groupBy("name")
        .agg(
            F.count_distinct("sys_country").alias("countries"),
            F.count_distinct("coord_lon", "coord_lat").alias("coordinates"),
            F.count(F.lit(1)).alias("messages"),
        )
        .where((F.col("countries") > 1) | (F.col("coordinates") > 1))
    )


def multi_condition_messages(accepted: DataFrame) -> DataFrame:
    return accepted.where(F.size("conditions") >= 2).select(
        "id", F.size("conditions").cast("int").alias("n_conditions"),
        F.transform("conditions", lambda c: c["id"]).alias("codes"),
    )


def timezone_changes(accepted: DataFrame) -> DataFrame:
    per_offset = accepted.groupBy("name", "sys_country", "timezone").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count(F.lit(1)).alias("messages")
    )
    # Counting beside the rows, not in a join with them, reads the messages once.
    offsets = F.count(F.lit(1)).over(Window.partitionBy("name", "sys_country"))
    return per_offset.withColumn("_n", offsets).where("_n > 1").select(
        "name", F.col("sys_country").alias("country"), "timezone", "first_dt", "last_dt", "messages"
    )


def wind_rounding_audit(accepted: DataFrame) -> DataFrame:
    speed = F.col("wind_speed")
    return accepted.groupBy(round_half_even_int(speed).alias("speed")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(speed != F.floor(speed), 1)).alias("fractional"),
        F.count(F.when(speed - F.floor(speed) == 0.5, 1)).alias("halves"),
        F.count_distinct(speed).alias("distinct_raw"),
    )


def hourly_completeness(accepted: DataFrame) -> DataFrame:
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    per_hour = accepted.groupBy("name", "sys_country", hour.alias("h")).agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("name", F.col("sys_country").alias("country")).agg(
        (F.max("h") - F.min("h") + 1).cast("bigint").alias("span_hours"),
        F.count(F.lit(1)).alias("hours_with_data"),
        F.sum(F.col("n") - 1).cast("bigint").alias("extra_messages"),
    ).select("name", "country", "span_hours", "hours_with_data",
             (F.col("span_hours") - F.col("hours_with_data")).alias("missing_hours"), "extra_messages")


def latest_observation_per_place(accepted: DataFrame) -> DataFrame:
    latest = F.max(F.struct("dt", "id", "main_temp", "main_humidity", F.col("conditions")[0]["description"].alias("c")))
    return accepted.groupBy("name", "sys_country").agg(latest.alias("l")).select(
        "name", F.col("sys_country").alias("country"), F.col("l.id").alias("id"), F.col("l.dt").alias("dt"),
        F.col("l.main_temp").alias("temperature"), F.col("l.main_humidity").alias("humidity"),
        F.col("l.c").alias("condition"),
    )


def history_validation(history: DataFrame) -> DataFrame:
    return with_raw_checks(history).where(~F.col("usable")).select("id", "problems")


# Reference SQL (DuckDB, over a view ``topic_messages``) for delivery reports.
OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM topic_messages),
n AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM o)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

REDELIVERED_MESSAGES_SQL = """
SELECT "partition", "offset", count(*) AS copies,
    (count(value) = 0 OR (count(value) = count(*) AND min(value) = max(value)))
        AND min("timestamp") = max("timestamp") AS identical
FROM topic_messages GROUP BY "partition", "offset" HAVING count(*) > 1
"""

DUPLICATE_PAYLOADS_SQL = """
WITH r AS (
    SELECT "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
    FROM topic_messages GROUP BY "partition", "offset"
), g AS (
    SELECT value, count(*) AS copies, max(ts) AS last_timestamp FROM r
    WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
), f AS (
    SELECT value, "partition", "offset",
        row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn
    FROM r WHERE value IS NOT NULL
)
SELECT f."partition" AS first_partition, f."offset" AS first_offset, g.copies, g.last_timestamp
FROM g JOIN f ON g.value = f.value WHERE f.rn = 1
"""


PARTITION_OFFSET_SUMMARY_SQL = """
WITH r AS (SELECT "partition", "offset", min("timestamp") AS ts FROM topic_messages GROUP BY "partition", "offset"),
o AS (SELECT "partition", ts < lag(ts) OVER (PARTITION BY "partition" ORDER BY "offset") AS late FROM r),
f AS (SELECT "partition", count(*) FILTER (WHERE late) AS out_of_order FROM o GROUP BY "partition")
SELECT t."partition", min("offset") AS min_offset, max("offset") AS max_offset, count(DISTINCT "offset") AS records,
    count(*) AS "rows", min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
    any_value(f.out_of_order) AS out_of_order
FROM topic_messages t JOIN f ON t."partition" = f."partition" GROUP BY t."partition"
"""


def _accepted_docs_sql() -> str:
    from skyledger.operators.validate import ACCEPTED_DOCS_SQL

    return ACCEPTED_DOCS_SQL


HOURLY_COMPLETENESS_SQL = f"""
WITH acc AS ({_accepted_docs_sql()}),
h AS (SELECT json_extract_string(doc, '$.name') AS name, json_extract_string(doc, '$.sys.country') AS country,
             floor(epoch(ts) / 3600) AS hour, count(*) AS n FROM acc GROUP BY ALL)
SELECT name, country, CAST(max(hour) - min(hour) + 1 AS BIGINT) AS span_hours, count(*) AS hours_with_data,
    CAST(max(hour) - min(hour) + 1 - count(*) AS BIGINT) AS missing_hours, CAST(sum(n - 1) AS BIGINT) AS extra_messages
FROM h GROUP BY name, country
"""

WIND_ROUNDING_AUDIT_SQL = f"""
WITH acc AS ({_accepted_docs_sql()}),
w AS (SELECT CAST(json_extract_string(doc, '$.wind.speed') AS DOUBLE) AS v FROM acc)
SELECT CAST(round_even(v, 0) AS INTEGER) AS speed, count(*) AS messages,
    count(*) FILTER (WHERE v <> floor(v)) AS fractional, count(*) FILTER (WHERE v - floor(v) = 0.5) AS halves,
    count(DISTINCT v) AS distinct_raw
FROM w GROUP BY 1
"""

_DT = "CAST(json_extract_string(doc, '$.dt') AS BIGINT)"
_DELAY = f"(CAST(floor(epoch(ts)) AS BIGINT) - {_DT})"

LATE_MESSAGES_SQL = f"""
WITH acc AS ({_accepted_docs_sql()})
SELECT id, "partition", "offset", {_DT} AS dt, {_DELAY} AS delay FROM acc WHERE {_DELAY} > 3600
"""

OBSERVATION_DELAY_STATS_SQL = f"""
WITH acc AS ({_accepted_docs_sql()}),
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day, {_DELAY} AS delay FROM acc)
SELECT day, count(*) AS messages, min(delay) AS min_delay, max(delay) AS max_delay,
    avg(delay) AS avg_delay, count(*) FILTER (WHERE delay > 3600) AS late
FROM d GROUP BY day
"""

PLACE_NAME_CONFLICTS_SQL = f"""
WITH acc AS ({_accepted_docs_sql()}),
p AS (SELECT json_extract_string(doc, '$.name') AS name, json_extract_string(doc, '$.sys.country') AS country,
             CAST(json_extract_string(doc, '$.coord.lon') AS DOUBLE) AS lon,
             CAST(json_extract_string(doc, '$.coord.lat') AS DOUBLE) AS lat FROM acc)
SELECT name, count(DISTINCT country) AS countries, count(DISTINCT (lon, lat)) AS coordinates, count(*) AS messages
FROM p GROUP BY name HAVING count(DISTINCT country) > 1 OR count(DISTINCT (lon, lat)) > 1
"""

TIMEZONE_CHANGES_SQL = f"""
WITH acc AS ({_accepted_docs_sql()}),
p AS (SELECT json_extract_string(doc, '$.name') AS name, json_extract_string(doc, '$.sys.country') AS country,
             CAST(json_extract_string(doc, '$.timezone') AS INTEGER) AS timezone, {_DT} AS dt FROM acc),
g AS (SELECT name, country, timezone, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS messages
      FROM p GROUP BY name, country, timezone)
SELECT * FROM g WHERE (name, country) IN (
    SELECT (name, country) FROM g GROUP BY name, country HAVING count(*) > 1)
"""

MULTI_CONDITION_MESSAGES_SQL = f"""
WITH acc AS ({_accepted_docs_sql()})
SELECT id, CAST(json_array_length(doc, '$.weather') AS INTEGER) AS n_conditions,
    list_transform(json_extract(doc, '$.weather[*].id'), lambda x: CAST(json_extract_string(x, '$') AS INTEGER)) AS codes
FROM acc WHERE json_array_length(doc, '$.weather') >= 2
"""
