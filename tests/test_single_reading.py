"""Reports that need their messages in several places read them once (observations are made up)."""

import pytest
from pyspark.sql import functions as F

from skyledger.plans.models import temperature_forecast
from skyledger.plans.topic_reports import timezone_changes


@pytest.fixture
def counted(spark):
    """Observations of four places, and how often one of them was read."""
    reads = spark.sparkContext.accumulator(0)

    def read(name):
        reads.add(1)
        return name

    rows = spark.range(400).select(
        F.udf(read, "string")(F.concat(F.lit("Place "), F.col("id") % 4)).alias("name"), F.lit("RU").alias("sys_country"),
        F.when(F.col("id") % 4 == 0, F.floor(F.col("id") / 200) * 3600).otherwise(10800).cast("int").alias("timezone"),
        (F.floor(F.col("id") / 4) * 3600).alias("dt"), F.sin(F.col("id") / 16).alias("main_temp"),
    )
    return rows, reads


def test_timezone_changes(counted):
    rows, reads = counted
    found = timezone_changes(rows).orderBy("timezone").collect()
    assert [tuple(r) for r in found] == [("Place 0", "RU", 0, 0, 49 * 3600, 50), ("Place 0", "RU", 3600, 50 * 3600, 99 * 3600, 50)]
    assert reads.value == 400


def test_temperature_forecast(counted):
    rows, reads = counted
    found = temperature_forecast(rows).orderBy("name").collect()
    assert [(r["name"], r["forecast_dt"]) for r in found] == [(f"Place {i}", 100 * 3600) for i in range(4)]
    assert reads.value == 400
