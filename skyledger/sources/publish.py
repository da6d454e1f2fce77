"""Publishing snapshot observations to the message topic as keyless UTF-8 JSON.

With a Kafka cluster the rows go through Spark's Kafka sink; offline, a folder
of Parquet files with the sink's ``key, value`` columns stands in for the topic.
Messages are published from the snapshot, never from a new fetch, so a retry
publishes exactly what was snapshotted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import json_values as J
from skyledger.sources.fetch import with_outcome


def messages_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Keyless messages: ``key`` NULL and ``value`` the observation's UTF-8 bytes."""
    return snapshot.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))


def publish_to_kafka(snapshot: DataFrame, servers: str, topic: str) -> None:
    messages_from_snapshot(snapshot).write.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "topic", topic
    ).save()


def publish_to_folder(snapshot: DataFrame, folder: str) -> None:
    """Append the messages to a folder standing in for the topic."""
    messages_from_snapshot(snapshot).write.mode("append").parquet(folder)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Published messages with the payload's top-level ``id`` as ``location_id``."""
    df = spark.read.schema("key binary, value binary").parquet(folder)
    payload = J.parse_strict(F.col("value").cast("string"))
    return df.select(J.as_long(J.member(payload, "$.id")).alias("location_id"), "key", "value")


def delivery_report(responses: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per fetched observation: was it delivered, where first, how often, and the latest error.

    An attempt is delivered when the broker named a partition and offset. Attempts that
    are logged twice count once, and attempts for other responses are ignored.
    """
    sent = with_outcome(responses).where(F.col("value").isNotNull()).select("response_id")
    delivered = F.col("partition").isNotNull() & F.col("offset").isNotNull()
    at = F.struct("attempted_at", "delivery_id", "partition", "offset", "error")
    per_response = (
        attempts.dropDuplicates(["delivery_id"])
        .groupBy("response_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count(F.when(delivered, 1)).alias("deliveries"),
            F.min(F.when(delivered, at)).alias("first"),
            F.max(F.when(F.col("error").isNotNull(), at)).alias("last"),
        )
    )
    outcome = (
        F.when(F.col("deliveries") > 0, "delivered")
        .when(F.col("last").isNotNull(), "failed")
        .when(F.col("attempts") > 0, "unconfirmed")
        .otherwise("not_sent")
    )
    return sent.join(per_response, "response_id", "left").select(
        "response_id",
        outcome.alias("outcome"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        "first.partition",
        "first.offset",
        "last.error",
    )
