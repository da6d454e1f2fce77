"""A folder of input tables, one Parquet file or folder per table: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import API_RESPONSES, FETCH_LOG, LOCATIONS, RAW, TOPIC

SCHEMAS = {
    "topic_messages": TOPIC,
    "weather_history": RAW,
    "locations": LOCATIONS,
    "api_responses": API_RESPONSES,
    "fetch_log": FETCH_LOG,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
