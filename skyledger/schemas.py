"""Schemas of the inputs and of every warehouse table.

Dimension and fact tables end with ``sys_ts``, the load's timestamp; stored
tables also carry the ``batch_id`` partition column.
"""

from __future__ import annotations

TOPIC = "value binary, partition int, offset bigint, timestamp timestamp"

# The eleven top-level payload keys a message must carry, in payload order.
REQUIRED_FIELDS = ("coord", "weather", "base", "main", "visibility", "wind", "clouds", "dt", "sys", "timezone", "name")

# Payload members the raw table keeps as JSON text.
JSON_TEXT_FIELDS = ("coord", "weather", "main", "wind", "clouds", "sys")

RAW = (
    "id bigint, date_downloads date, time_downloads string, coord string, weather string, "
    "base string, main string, visibility string, wind string, clouds string, dt bigint, "
    "sys string, timezone int, name string"
)
RAW_COLUMNS = tuple(c.strip().split(" ")[0] for c in RAW.split(","))

LOCATIONS = "location_id bigint, lat double, lon double, label string, enabled boolean, added_at timestamp"
API_RESPONSES = (
    "response_id bigint, location_id bigint, requested_at timestamp, status int, body string, elapsed_ms int"
)

FETCH_LOG = "fetch_id bigint, location_id bigint, requested_at timestamp, status int, elapsed_ms int"

FACT = (
    "stage_fact_weather_id bigint, weather_id bigint, hash string, dim_date_id bigint, "
    "date_downloads date, dim_time_id bigint, time_downloads string, dim_coordinates_id bigint, "
    "longitude double, latitude double, dim_sun_light_id bigint, sun_light_type int, sun_l_id int, "
    "sun_l_country string, sun_l_sunrise bigint, sun_l_sunset bigint, dim_timezone_id bigint, "
    "timezone int, dim_timezone_name_id bigint, timezone_name string, dim_weather_descr_id bigint, "
    "weather_descr_id int, weather_main string, weather_description string, dim_clouds_id bigint, "
    "cloudiness int, dim_wind_id bigint, wind_speed int, wind_direction int, temperature double, "
    "feels_like double, temp_min double, temp_max double, pressure int, humidity int, "
    "visibility int, time_calculation bigint"
)
# Measures that are added to facts after their load.
LATER_MEASURES = "rain_1h double, wind_gust double"
FACT_COLUMNS = tuple(c.strip().split(" ")[0] for c in FACT.split(","))

REJECTS = "value binary, partition int, offset bigint, timestamp timestamp, reason string"

LOAD_LOG = (
    "source_id string, source_batch_id bigint, batch_id bigint, table_name string, "
    "rows_inserted bigint, load_ts timestamp_ntz"
)


def columns(ddl: str) -> tuple[str, ...]:
    return tuple(c.strip().split(" ")[0] for c in ddl.split(","))
