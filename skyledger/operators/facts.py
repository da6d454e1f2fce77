"""The observation fact table: one row per usable raw row.

Each fact carries the keys of its nine dimension members, copies of their
source values, the measures and a row hash. Dimension keys are resolved by
equi-joins on natural keys against *lookups*: the dimension restricted to the
keys the batch actually uses. A lookup is at most as large as the batch's
distinct keys, so adaptive execution broadcasts it whenever its measured size
allows and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.scalars import round_half_even_int, row_hash
from skyledger.operators.dimensions import DIMENSIONS, Dimension, candidates, match_members
from skyledger.schemas import FACT, FACT_COLUMNS


def lookup(dim: Dimension, members: DataFrame, obs: DataFrame) -> DataFrame:
    """The members whose natural keys occur in ``obs``: natural key columns plus the surrogate."""
    used = candidates(dim, obs).select(*dim.key_columns)
    return match_members(dim, members.select(*dim.key_columns, dim.surrogate), used, "left_semi")


def _fact_side_keys(dim: Dimension) -> list[Column]:
    """The natural key of a fact row, named like the dimension's key columns."""
    if dim.per_condition:
        first = F.col("conditions")[0]
        return [first["id"].alias("condition_id"), first["main"].alias("group_main_params"),
                first["description"].alias("weather_condition_groups")]
    return [expr().alias(name) for name, expr in dim.natural]


def resolve_keys(obs: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``<fact_key>`` for every dimension by an inner join on its natural key; NULL matches NULL."""
    keys = {dim.table: _fact_side_keys(dim) for dim in DIMENSIONS}
    out = obs.select("*", *[k.alias(f"_k_{table}_{i}") for table, found in keys.items() for i, k in enumerate(found)])
    for dim in DIMENSIONS:
        own = [f"_k_{dim.table}_{i}" for i in range(len(keys[dim.table]))]
        members = [f"_m_{dim.table}_{i}" for i in range(len(own))]
        table = lookups[dim.table].select(
            *[F.col(c).alias(m) for c, m in zip(dim.key_columns, members)], F.col(dim.surrogate).alias(dim.fact_key)
        )
        out = out.join(table, reduce(and_, [F.col(t).eqNullSafe(F.col(m)) for t, m in zip(own, members)]), "inner")
    return out.select(*obs.columns, *[dim.fact_key for dim in DIMENSIONS])


def fact_rows(resolved: DataFrame, fact_id: Column) -> DataFrame:
    """Project resolved observations to the fact table's columns, in table order."""
    first = F.col("conditions")[0]
    values = {
        "stage_fact_weather_id": fact_id,
        "weather_id": F.col("id"),
        "hash": row_hash(F.col("id"), F.col("dim_date_id"), F.col("dim_time_id")),
        "dim_date_id": F.col("dim_date_id"),
        "date_downloads": F.col("date_downloads"),
        "dim_time_id": F.col("dim_time_id"),
        "time_downloads": F.col("time_downloads"),
        "dim_coordinates_id": F.col("dim_coordinates_id"),
        "longitude": F.col("coord_lon"),
        "latitude": F.col("coord_lat"),
        "dim_sun_light_id": F.col("dim_sun_light_id"),
        "sun_light_type": F.col("sys_type"),
        "sun_l_id": F.col("sys_id"),
        "sun_l_country": F.col("sys_country"),
        "sun_l_sunrise": F.col("sys_sunrise"),
        "sun_l_sunset": F.col("sys_sunset"),
        "dim_timezone_id": F.col("dim_timezone_id"),
        "timezone": F.col("timezone"),
        "dim_timezone_name_id": F.col("dim_timezone_name_id"),
        "timezone_name": F.col("name"),
        "dim_weather_descr_id": F.col("dim_weather_descr_id"),
        "weather_descr_id": first["id"],
        "weather_main": first["main"],
        "weather_description": first["description"],
        "dim_clouds_id": F.col("dim_clouds_id"),
        "cloudiness": F.col("clouds_all"),
        "dim_wind_id": F.col("dim_wind_id"),
        "wind_speed": round_half_even_int(F.col("wind_speed")),
        "wind_direction": F.col("wind_deg"),
        "temperature": F.col("main_temp"),
        "feels_like": F.col("main_feels_like"),
        "temp_min": F.col("main_temp_min"),
        "temp_max": F.col("main_temp_max"),
        "pressure": F.col("main_pressure"),
        "humidity": F.col("main_humidity"),
        "visibility": F.col("visibility"),
        "time_calculation": F.col("dt"),
    }
    return resolved.select(*[values[c].cast(_FACT_TYPES[c]).alias(c) for c in FACT_COLUMNS])


def high_water_mark(facts: DataFrame) -> DataFrame:
    """One row: the largest raw id already turned into a fact, 0 when there is none."""
    return facts.agg(F.coalesce(F.max("weather_id"), F.lit(0)).cast("bigint").alias("mark"))


def rows_after_mark(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Raw rows above the high-water mark, whether usable or not."""
    return raw.join(F.broadcast(high_water_mark(facts)), F.col("id") > F.col("mark")).drop("mark")


_FACT_TYPES = dict(part.strip().split(" ") for part in FACT.split(","))


def _fact_sql() -> str:
    from skyledger.operators.validate import ACCEPTED_DOCS_SQL

    def j(path: str, typ: str) -> str:
        return f"TRY_CAST(json_extract_string(doc, '$.{path}') AS {typ})"

    dims = {
        "date": (["date_downloads"], "date_id"),
        "time": (["time_downloads"], "time_id"),
        "coord": (["longitude", "latitude"], "coord_id"),
        "sun": (["sun_l_sunrise", "sun_l_sunset"], "sun_id"),
        "tz": (["timezone"], "tz_id"),
        "place": (["timezone_name", "sun_l_country"], "place_id"),
        "clouds": (["cloudiness"], "clouds_id"),
        "wind": (["wind_speed", "wind_direction"], "wind_id"),
    }
    keyed = []
    for alias, (cols, key) in dims.items():
        c = ", ".join(cols)
        keyed.append(
            f"{alias} AS (SELECT {c}, row_number() OVER (ORDER BY min(weather_id)) AS {key} FROM obs GROUP BY {c})"
        )
    joins = " ".join(
        f"JOIN {alias} USING ({', '.join(cols)})" for alias, (cols, _) in dims.items()
    )
    return f"""
WITH acc AS ({ACCEPTED_DOCS_SQL}),
obs AS (
    SELECT id AS weather_id, doc,
        CAST(timezone('UTC', ts) + INTERVAL 3 HOUR AS DATE) AS date_downloads,
        strftime(timezone('UTC', ts) + INTERVAL 3 HOUR, '%H:%M:%S') AS time_downloads,
        {j('coord.lon', 'DOUBLE')} AS longitude, {j('coord.lat', 'DOUBLE')} AS latitude,
        {j('sys.type', 'INTEGER')} AS sun_light_type, {j('sys.id', 'INTEGER')} AS sun_l_id,
        json_extract_string(doc, '$.sys.country') AS sun_l_country,
        {j('sys.sunrise', 'BIGINT')} AS sun_l_sunrise, {j('sys.sunset', 'BIGINT')} AS sun_l_sunset,
        {j('timezone', 'INTEGER')} AS timezone, json_extract_string(doc, '$.name') AS timezone_name,
        {j('weather[0].id', 'INTEGER')} AS weather_descr_id,
        json_extract_string(doc, '$.weather[0].main') AS weather_main,
        json_extract_string(doc, '$.weather[0].description') AS weather_description,
        {j('clouds.all', 'INTEGER')} AS cloudiness,
        CAST(round_even({j('wind.speed', 'DOUBLE')}, 0) AS INTEGER) AS wind_speed,
        {j('wind.deg', 'INTEGER')} AS wind_direction,
        {j('main.temp', 'DOUBLE')} AS temperature, {j('main.feels_like', 'DOUBLE')} AS feels_like,
        {j('main.temp_min', 'DOUBLE')} AS temp_min, {j('main.temp_max', 'DOUBLE')} AS temp_max,
        {j('main.pressure', 'INTEGER')} AS pressure, {j('main.humidity', 'INTEGER')} AS humidity,
        {j('visibility', 'INTEGER')} AS visibility, {j('dt', 'BIGINT')} AS time_calculation
    FROM acc
),
elements AS (
    SELECT weather_id, pos, TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) AS condition_id,
        json_extract_string(e, '$.main') AS c_main, json_extract_string(e, '$.description') AS c_description
    FROM (SELECT weather_id, unnest(json_extract(doc, '$.weather[*]')) AS e,
                 unnest(range(CAST(json_array_length(doc, '$.weather') AS BIGINT))) AS pos FROM obs)
),
cond AS (
    SELECT condition_id, c_main, c_description,
        row_number() OVER (ORDER BY min(weather_id * 1000000 + pos)) AS cond_id
    FROM elements GROUP BY condition_id, c_main, c_description
),
{", ".join(keyed)}
SELECT weather_id AS stage_fact_weather_id, weather_id,
    CAST(CAST(md5(CAST(weather_id AS VARCHAR) || CAST(date_id AS VARCHAR) || CAST(time_id AS VARCHAR)) AS UUID) AS VARCHAR) AS hash,
    date_id AS dim_date_id, date_downloads, time_id AS dim_time_id, time_downloads,
    coord_id AS dim_coordinates_id, longitude, latitude, sun_id AS dim_sun_light_id,
    sun_light_type, sun_l_id, sun_l_country, sun_l_sunrise, sun_l_sunset, tz_id AS dim_timezone_id, timezone,
    place_id AS dim_timezone_name_id, timezone_name, cond_id AS dim_weather_descr_id, weather_descr_id,
    weather_main, weather_description, clouds_id AS dim_clouds_id, cloudiness, wind_id AS dim_wind_id,
    wind_speed, wind_direction, temperature, feels_like, temp_min, temp_max, pressure, humidity, visibility,
    time_calculation
FROM obs {joins}
JOIN cond ON cond.condition_id = obs.weather_descr_id AND cond.c_main = obs.weather_main
    AND cond.c_description = obs.weather_description
"""


# Reference SQL (DuckDB, over ``topic_messages``): the fact table of one load
# into an empty warehouse, every key numbered by first arrival.
FACT_WEATHER_SQL = _fact_sql()
