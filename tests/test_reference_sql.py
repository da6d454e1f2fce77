"""Queries agree with independent DuckDB SQL over the same tables."""

import datetime as dt

import duckdb
import pytest

from skyledger.operators.dimensions import (
    BY_TABLE,
    DIM_CLOUDS_SQL,
    DIM_COORDINATES_SQL,
    DIM_SUN_LIGHT_SQL,
    DIM_TIMEZONE_NAME_SQL,
    DIM_TIME_SQL,
    DIM_TIMEZONE_SQL,
    DIM_WEATHER_DESCR_SQL,
    DIM_WIND_SQL,
    build_dimension,
)
from skyledger.operators.facts import FACT_WEATHER_SQL
from skyledger.operators.validate import MESSAGE_REASONS_SQL, RAW_IDS_SQL, REJECT_REASON_COUNTS_SQL
from skyledger.plans import jobs
from skyledger.plans.topic_reports import (
    DUPLICATE_PAYLOADS_SQL,
    HOURLY_COMPLETENESS_SQL,
    LATE_MESSAGES_SQL,
    MULTI_CONDITION_MESSAGES_SQL,
    OBSERVATION_DELAY_STATS_SQL,
    OFFSET_GAPS_SQL,
    PARTITION_OFFSET_SUMMARY_SQL,
    PLACE_NAME_CONFLICTS_SQL,
    REDELIVERED_MESSAGES_SQL,
    TIMEZONE_CHANGES_SQL,
    WIND_ROUNDING_AUDIT_SQL,
)

TABLES = ("topic_messages", "locations", "api_responses", "weather_history")


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.timestamp()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(iterable):
    return sorted((tuple(_norm(x) for x in r) for r in iterable), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_warehouse_dimension_equals_direct_build(spark, small):
    built = build_dimension(BY_TABLE["dim_wind"], jobs.accepted(spark, small)).collect()
    loaded = jobs.dim_wind(spark, small).collect()
    assert rows(built) == rows(loaded)
