"""Delivering loaded rows to a relational database with Spark's JDBC writer.

The sink is at-least-once: a retried job may append rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], partitions: int = 8) -> None:
    """Append rows over at most ``partitions`` concurrent connections."""
    df.coalesce(partitions).write.jdbc(url, table, mode="append", properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)
