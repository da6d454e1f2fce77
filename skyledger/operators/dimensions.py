"""The nine insert-only dimensions, described as data so one operator grows them all.

Each dimension has a natural key read from observation rows, a surrogate key
numbered 1, 2, 3, ... by *first arrival* (the smallest raw id, then array
position, carrying the member), and attributes derived from the key. A load
adds only members not present yet; existing members keep their keys, and new
ones continue after the largest key.

Observation rows have ``id``, ``date_downloads``, ``time_downloads``, the
typed leaf columns of ``observations.REQUIRED_LEAVES`` and ``conditions``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import calendar as C
from skyledger.functions.scalars import round_half_even_int
from skyledger.operators.sequence import DEFAULT_BUCKET_WIDTH, number_rows


@dataclass(frozen=True)
class Dimension:
    table: str
    surrogate: str
    fact_key: str
    # (dimension column, expression over an observation row)
    natural: tuple[tuple[str, Callable[[], Column]], ...]
    # (attribute column, expression over the dimension's natural key columns)
    attributes: tuple[tuple[str, Callable[[], Column]], ...] = ()
    # full column order of the table
    columns: tuple[str, ...] = ()
    # members come from every listed weather condition, not one per row
    per_condition: bool = False

    @property
    def key_columns(self) -> list[str]:
        return [c for c, _ in self.natural]

    @property
    def types(self) -> str:
        return DIMENSION_SCHEMAS[self.table]


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


def _cond(field: str) -> Callable[[], Column]:
    return lambda: F.col("_condition")[field]


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("dim_clouds", "clouds_id", "dim_clouds_id", (("clouds", _c("clouds_all")),), columns=("clouds_id", "clouds")),
    Dimension(
        "dim_coordinates",
        "coord_id",
        "dim_coordinates_id",
        (("longitude", _c("coord_lon")), ("latitude", _c("coord_lat"))),
        columns=("coord_id", "longitude", "latitude"),
    ),
    Dimension(
        "dim_date",
        "date_id",
        "dim_date_id",
        (("initial_date", _c("date_downloads")),),
        attributes=(
            ("full_date", lambda: C.date_key(F.col("initial_date"))),
            ("year", lambda: F.year("initial_date")),
            ("month", lambda: F.month("initial_date")),
            ("month_text", lambda: C.padded_name(F.col("initial_date"), "MMMM")),
            ("day", lambda: F.dayofmonth("initial_date")),
            ("quarter", lambda: F.quarter("initial_date")),
            ("number_week", lambda: F.weekofyear("initial_date")),
            ("day_week", lambda: C.iso_weekday(F.col("initial_date"))),
            ("week_txt", lambda: C.padded_name(F.col("initial_date"), "EEEE")),
            ("day_year", lambda: F.dayofyear("initial_date")),
        ),
        columns=(
            "date_id", "full_date", "initial_date", "year", "month", "month_text", "day",
            "quarter", "number_week", "day_week", "week_txt", "day_year",
        ),
    ),
    Dimension(
        "dim_sun_light",
        "sun_light_id",
        "dim_sun_light_id",
        (("sunrise", _c("sys_sunrise")), ("sunset", _c("sys_sunset"))),
        attributes=(
            ("sunrise_unix", lambda: C.epoch_to_timestamp(F.col("sunrise"))),
            ("sunset_unix", lambda: C.epoch_to_timestamp(F.col("sunset"))),
        ),
        columns=("sun_light_id", "sunrise", "sunset", "sunrise_unix", "sunset_unix"),
    ),
    Dimension(
        "dim_time",
        "time_id",
        "dim_time_id",
        (("initial_time", _c("time_downloads")),),
        attributes=(
            ("full_time", lambda: C.time_key(F.col("initial_time"))),
            ("hour", lambda: C.time_part(F.col("initial_time"), 1)),
            ("minute", lambda: C.time_part(F.col("initial_time"), 4)),
            ("second", lambda: C.time_part(F.col("initial_time"), 7)),
        )
        + tuple(
            (name, (lambda first=first, last=last, name=name: F.when(
                C.time_part(F.col("initial_time"), 1).between(first, last), F.lit(name))))
            for name, first, last in C.DAY_PARTS
        ),
        columns=(
            "time_id", "full_time", "initial_time", "hour", "minute", "second",
            "night", "morning", "afternoon", "evening",
        ),
    ),
    Dimension("dim_timezone", "timezone_id", "dim_timezone_id", (("timezone", _c("timezone")),), columns=("timezone_id", "timezone")),
    Dimension(
        "dim_timezone_name",
        "timezone_name_id",
        "dim_timezone_name_id",
        (("name", _c("name")), ("country", _c("sys_country"))),
        columns=("timezone_name_id", "name", "country"),
    ),
    Dimension(
        "dim_weather_descr",
        "weather_descr_id",
        "dim_weather_descr_id",
        (
            ("condition_id", _cond("id")),
            ("group_main_params", _cond("main")),
            ("weather_condition_groups", _cond("description")),
        ),
        columns=("weather_descr_id", "condition_id", "group_main_params", "weather_condition_groups"),
        per_condition=True,
    ),
    Dimension(
        "dim_wind",
        "wind_id",
        "dim_wind_id",
        (("speed", lambda: round_half_even_int(F.col("wind_speed"))), ("degree", _c("wind_deg"))),
        columns=("wind_id", "speed", "degree"),
    ),
)

DIMENSION_SCHEMAS = {
    "dim_clouds": "clouds_id bigint, clouds int",
    "dim_coordinates": "coord_id bigint, longitude double, latitude double",
    "dim_date": (
        "date_id bigint, full_date int, initial_date date, year int, month int, month_text string, "
        "day int, quarter int, number_week int, day_week int, week_txt string, day_year int"
    ),
    "dim_sun_light": "sun_light_id bigint, sunrise bigint, sunset bigint, sunrise_unix timestamp_ntz, sunset_unix timestamp_ntz",
    "dim_time": (
        "time_id bigint, full_time int, initial_time string, hour int, minute int, second int, "
        "night string, morning string, afternoon string, evening string"
    ),
    "dim_timezone": "timezone_id bigint, timezone int",
    "dim_timezone_name": "timezone_name_id bigint, name string, country string",
    "dim_weather_descr": "weather_descr_id bigint, condition_id int, group_main_params string, weather_condition_groups string",
    "dim_wind": "wind_id bigint, speed int, degree int",
}

BY_TABLE = {d.table: d for d in DIMENSIONS}


def key_sources(dim: Dimension, obs: DataFrame) -> DataFrame:
    """Natural key of every occurrence, with its arrival order ``(_first_id, _first_pos)``."""
    if dim.per_condition:
        rows = obs.select("id", F.posexplode("conditions").alias("_pos", "_condition"))
        pos = F.col("_pos")
    else:
        rows = obs
        pos = F.lit(0)
    return rows.select(*[expr().alias(name) for name, expr in dim.natural], F.col("id").alias("_id"), pos.alias("_pos"))


def candidates(dim: Dimension, obs: DataFrame) -> DataFrame:
    """Distinct natural keys of the observations, each with its first arrival.

    Grouping happens before any join, with partial aggregation on the map side,
    so only distinct keys are shuffled however hot a key is. Occurrences are grouped
    by a plain smallest number, for which Spark hashes them; the smallest struct of id
    and position would make it sort them all.
    """
    sources, keys = key_sources(dim, obs), dim.key_columns
    if not dim.per_condition:
        return sources.groupBy(*keys).agg(F.min("_id").alias("_first_id")).withColumn("_first_pos", F.lit(0))
    by_position = sources.groupBy(*keys, "_pos").agg(F.min("_id").alias("_id"))
    first = by_position.groupBy(*keys).agg(F.min(F.struct("_id", "_pos")).alias("_first"))
    return first.select(*keys, F.col("_first._id").alias("_first_id"), F.col("_first._pos").alias("_first_pos"))


def with_attributes(dim: Dimension, members: DataFrame) -> DataFrame:
    out = members
    for name, expr in dim.attributes:
        out = out.withColumn(name, expr())
    return out.select(*dim.columns)


def match_members(dim: Dimension, rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    """Rows with (``left_semi``) or without (``left_anti``) a partner of the same natural key; NULL equals NULL."""
    renamed = others.select(*[F.col(c).alias(f"_other_{c}") for c in dim.key_columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_other_{c}")) for c in dim.key_columns])
    return rows.join(renamed, same, how)


def new_members(
    dim: Dimension,
    obs: DataFrame,
    existing: DataFrame,
    key_start: Column | int = 0,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Members of ``obs`` absent from ``existing``, keyed from ``key_start + 1`` by first arrival."""
    fresh = match_members(dim, candidates(dim, obs), existing, "left_anti")
    numbered = number_rows(
        fresh, ["_first_id", "_first_pos"], dim.surrogate, start=key_start, bucket_width=bucket_width
    )
    return with_attributes(dim, numbered)


def build_dimension(dim: Dimension, obs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The dimension of ``obs`` alone, as loaded into an empty warehouse."""
    numbered = number_rows(candidates(dim, obs), ["_first_id", "_first_pos"], dim.surrogate, bucket_width=bucket_width)
    return with_attributes(dim, numbered)


def plain_decimal(text: Column) -> Column:
    """A double's shortest text without an exponent: 1.5E-4 becomes 0.00015, 1.25E7 becomes 12500000.0."""
    form = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, lead, power = (F.regexp_extract(text, form, i) for i in (1, 2, 4))
    digits = F.concat(lead, F.regexp_replace(F.regexp_extract(text, form, 3), "^0$", ""))
    power = power.try_cast("int")
    whole = F.rpad(F.substr(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substr(digits, power + 2)
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    return F.when(text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def natural_key_text(dim: Dimension) -> Column:
    """The natural key as text joined by '|': integers in decimal, doubles in
    shortest round-trip form with a fractional digit, dates as yyyy-MM-dd."""
    schema = dict(part.strip().split(" ") for part in dim.types.split(","))
    parts = []
    for name in dim.key_columns:
        kind = schema[name]
        col = F.col(name)
        if kind == "double":
            parts.append(plain_decimal(col.cast("string")))
        elif kind == "date":
            parts.append(F.date_format(col, "yyyy-MM-dd"))
        else:
            parts.append(col.cast("string"))
    return F.concat_ws("|", *parts)


# Reference SQL (DuckDB, over ``topic_messages``) for three dimensions of a
# load into an empty warehouse: distinct natural keys numbered by first arrival.
def _first_arrival_sql(key_exprs: dict[str, str], surrogate: str) -> str:
    from skyledger.operators.validate import ACCEPTED_DOCS_SQL

    keys = ", ".join(f"{expr} AS {name}" for name, expr in key_exprs.items())
    names = ", ".join(key_exprs)
    return f"""
WITH acc AS ({ACCEPTED_DOCS_SQL}),
keyed AS (SELECT id, {keys} FROM acc)
SELECT row_number() OVER (ORDER BY min(id)) AS {surrogate}, {names}
FROM keyed GROUP BY {names}
"""


DIM_CLOUDS_SQL = _first_arrival_sql(
    {"clouds": "TRY_CAST(json_extract_string(doc, '$.clouds.all') AS INTEGER)"}, "clouds_id"
)
DIM_TIMEZONE_SQL = _first_arrival_sql(
    {"timezone": "TRY_CAST(json_extract_string(doc, '$.timezone') AS INTEGER)"}, "timezone_id"
)
DIM_TIMEZONE_NAME_SQL = _first_arrival_sql(
    {"name": "json_extract_string(doc, '$.name')", "country": "json_extract_string(doc, '$.sys.country')"},
    "timezone_name_id",
)
DIM_COORDINATES_SQL = _first_arrival_sql(
    {"longitude": "CAST(json_extract_string(doc, '$.coord.lon') AS DOUBLE)",
     "latitude": "CAST(json_extract_string(doc, '$.coord.lat') AS DOUBLE)"},
    "coord_id",
)
DIM_WIND_SQL = _first_arrival_sql(
    {"speed": "CAST(round_even(CAST(json_extract_string(doc, '$.wind.speed') AS DOUBLE), 0) AS INTEGER)",
     "degree": "TRY_CAST(json_extract_string(doc, '$.wind.deg') AS INTEGER)"},
    "wind_id",
)
DIM_SUN_LIGHT_SQL = f"""
SELECT sun_light_id, sunrise, sunset, make_timestamp(sunrise * 1000000) AS sunrise_unix,
    make_timestamp(sunset * 1000000) AS sunset_unix
FROM ({_first_arrival_sql(
    {"sunrise": "CAST(json_extract_string(doc, '$.sys.sunrise') AS BIGINT)",
     "sunset": "CAST(json_extract_string(doc, '$.sys.sunset') AS BIGINT)"},
    "sun_light_id",
)})
"""

_MOSCOW_TIME = "strftime(timezone('UTC', ts) + INTERVAL 3 HOUR, '%H:%M:%S')"
DIM_TIME_SQL = f"""
SELECT time_id, CAST(replace(initial_time, ':', '') AS INTEGER) AS full_time, initial_time,
    CAST(substr(initial_time, 1, 2) AS INTEGER) AS hour, CAST(substr(initial_time, 4, 2) AS INTEGER) AS minute,
    CAST(substr(initial_time, 7, 2) AS INTEGER) AS second,
    CASE WHEN CAST(substr(initial_time, 1, 2) AS INTEGER) BETWEEN 0 AND 5 THEN 'night' END AS night,
    CASE WHEN CAST(substr(initial_time, 1, 2) AS INTEGER) BETWEEN 6 AND 11 THEN 'morning' END AS morning,
    CASE WHEN CAST(substr(initial_time, 1, 2) AS INTEGER) BETWEEN 12 AND 17 THEN 'afternoon' END AS afternoon,
    CASE WHEN CAST(substr(initial_time, 1, 2) AS INTEGER) BETWEEN 18 AND 23 THEN 'evening' END AS evening
FROM ({_first_arrival_sql({"initial_time": _MOSCOW_TIME}, "time_id")})
"""


def _conditions_sql() -> str:
    from skyledger.operators.validate import ACCEPTED_DOCS_SQL

    return f"""
WITH acc AS ({ACCEPTED_DOCS_SQL}),
el AS (SELECT id, unnest(json_extract(doc, '$.weather[*]')) AS e,
              unnest(range(CAST(json_array_length(doc, '$.weather') AS BIGINT))) AS pos FROM acc),
typed AS (SELECT id, pos, TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) AS condition_id,
                 json_extract_string(e, '$.main') AS group_main_params,
                 json_extract_string(e, '$.description') AS weather_condition_groups FROM el)
SELECT row_number() OVER (ORDER BY min(id * 1000000 + pos)) AS weather_descr_id,
    condition_id, group_main_params, weather_condition_groups
FROM typed GROUP BY condition_id, group_main_params, weather_condition_groups
"""


DIM_WEATHER_DESCR_SQL = _conditions_sql()
