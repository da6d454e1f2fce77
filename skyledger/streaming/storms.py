"""Storm warnings while observations stream in: sites whose air pressure falls sharply.

A site's lowest pressure in an hour is compared with its highest in the hours before.
Each observation therefore counts in its own hour, and as an earlier one in each of the
hours that follow. That makes a warning one row of a running minimum and maximum, which
late, repeated or reordered messages can only lower and raise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.calendar import epoch_hour
from skyledger.operators.series import SITE
from skyledger.operators.validate import inspect
from skyledger.sources.topic import shuffle_partitions

WARNINGS = "longitude double, latitude double, epoch_hour bigint, pressure int, fall bigint"
HOURS_BEFORE = 3


def pressure_falls(observations: DataFrame, least_fall: int = 6, hours_before: int = HOURS_BEFORE) -> DataFrame:
    """Site-hours with a pressure at least ``least_fall`` hPa below that of the hours before.

    ``observations`` has ``SITE``, ``dt`` and ``pressure``, as a table or a stream. A
    stream gives a row again whenever it deepens.
    """
    hour = epoch_hour(F.col("dt"))
    nothing = F.lit(None).cast("int")
    now = F.struct(hour.alias("epoch_hour"), F.col("pressure").alias("low"), nothing.alias("high"))
    later = [F.struct((hour + i).alias("epoch_hour"), nothing.alias("low"), F.col("pressure").alias("high")) for i in range(1, hours_before + 1)]
    marks = observations.select(*SITE, F.inline(F.array(now, *later)))
    extremes = marks.groupBy(*SITE, "epoch_hour").agg(F.min("low").alias("pressure"), F.max("high").alias("before"))
    fall = F.col("before").cast("bigint") - F.col("pressure")
    return extremes.select(*SITE, "epoch_hour", "pressure", fall.alias("fall")).where(F.col("fall") >= least_fall)


def start_storm_warnings(stream: DataFrame, folder: str, checkpoint: str, least_fall: int = 6, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Append the warnings of each micro-batch of topic records to ``folder``.

    Messages count however late they come, so the state keeps two numbers for each site
    and hour for good. On a large topic, keep it on disk with Spark's RocksDB state store.

    Records are dealt to all tasks before they are parsed, which takes most of the time:
    a micro-batch can come in a few files or topic partitions.
    """
    dealt = stream.repartition(shuffle_partitions(stream.sparkSession, 0), "partition", "offset")
    seen = inspect(dealt).where("reason IS NULL").select(
        F.col("coord_lon").alias("longitude"), F.col("coord_lat").alias("latitude"), "dt", F.col("main_pressure").alias("pressure")
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("append").parquet(folder)

    writer = pressure_falls(seen, least_fall).writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def storm_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Each warning written so far, at its latest values; a repeated micro-batch changes nothing."""
    written = spark.read.schema(WARNINGS).parquet(folder)
    return written.groupBy(*SITE, "epoch_hour").agg(F.min("pressure").alias("pressure"), F.max("fall").alias("fall"))
