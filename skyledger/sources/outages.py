"""Spells of hours in which a place gave no successful answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import epoch_hour


def fetch_outages(locations: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """One row per unbroken run of hours without an answer of status 200, for enabled places.

    A place is watched from its first requested hour to the latest hour in the log; hours
    without any request are down too. ``last_status`` is that of the run's latest request.
    Requests are first summed up by place and hour. A run is then the stretch between two
    hours with an answer, so hours nobody asked in need no rows.
    """
    requests = fetch_log.dropDuplicates(["fetch_id"]).withColumn("hour", epoch_hour(F.unix_seconds("requested_at")))
    hours = requests.groupBy("location_id", "hour").agg(
        F.coalesce(F.bool_or(F.col("status") == 200), F.lit(False)).alias("up"),
        F.count(F.lit(1)).alias("requests"),
        F.max(F.struct("requested_at", "fetch_id", "status")).alias("latest"),
    )
    so_far = Window.partitionBy("location_id").orderBy("hour")
    runs = (
        hours.withColumn("run", F.count_if("up").over(so_far))
        .groupBy("location_id", "run")
        .agg(
            F.max(F.when(F.col("up"), F.col("hour"))).alias("answered"),  # the hour before the run
            F.min("hour").alias("first"),
            F.coalesce(F.sum(F.when(~F.col("up"), F.col("requests"))), F.lit(0)).alias("requests"),
            F.max(F.when(~F.col("up"), F.col("latest")))["status"].alias("last_status"),
        )
    )
    next_answer = F.lead("answered").over(Window.partitionBy("location_id").orderBy("run"))
    end = fetch_log.agg(epoch_hour(F.unix_seconds(F.max("requested_at"))).alias("latest_hour"))
    start = F.coalesce(F.col("answered") + 1, F.col("first"))
    bounded = runs.select("*", start.alias("start"), next_answer.alias("next_answer")).crossJoin(end).withColumn(
        "hours", F.coalesce(F.col("next_answer") - 1, F.col("latest_hour")) - F.col("start") + 1
    )
    enabled = locations.where("enabled").select("location_id")
    return bounded.where("hours > 0").join(enabled, "location_id", "left_semi").select(
        "location_id", F.timestamp_seconds(F.col("start") * 3600).alias("started_at"), "hours", "requests", "last_status",
        F.col("next_answer").isNull().alias("ongoing"),
    )
