"""Finding the members of dimensions in observations (inputs are made up)."""

import pytest
from pyspark.sql import functions as F

from messages import encode, golden, payload, records
from skyledger.operators.dimensions import BY_TABLE, DIMENSIONS, candidates
from skyledger.operators.validate import inspect


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", [d.table for d in DIMENSIONS])
def test_observations_are_not_sorted_to_find_members(spark, table):
    obs = inspect(golden(spark)).select(F.col("offset").alias("id"), F.lit("2024-12-30").cast("date").alias("date_downloads"),
                                        F.lit("10:00:00").alias("time_downloads"), "*")
    first_step = [line for line in plan(candidates(BY_TABLE[table], obs)).splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in first_step


def test_first_arrival_of_a_condition_counts_its_position(spark):
    mist, snow = {"id": 701, "main": "Mist", "description": "mist"}, {"id": 600, "main": "Snow", "description": "snow"}
    docs = [payload(weather=[mist, snow, mist]), payload(weather=[snow])]
    obs = inspect(records(spark, [encode(d) for d in docs])).withColumn("id", F.col("offset"))
    found = candidates(BY_TABLE["dim_weather_descr"], obs).select("condition_id", "_first_id", "_first_pos").collect()
    start = min(r["_first_id"] for r in found)
    assert sorted((r["condition_id"], r["_first_id"] - start, r["_first_pos"]) for r in found) == [(600, 0, 1), (701, 0, 0)]
