"""The message topic.

A record is identified by ``(partition, offset)``; rows equal in both are one
record delivered twice. In production the topic is read with Spark's Kafka
source; a directory of Parquet files with the same four columns stands in for
it offline, in batch and as a file stream.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TOPIC

#: Records that one task parses; at about 1 KB each, a few hundred MB.
RECORDS_PER_TASK = 250_000


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a topic table, redeliveries included."""
    return spark.read.schema(TOPIC).parquet(path)


def read_kafka(spark: SparkSession, servers: str, topic: str, streaming: bool = False) -> DataFrame:
    """The live topic from the earliest offset, with the four columns the loader uses."""
    reader = spark.readStream if streaming else spark.read
    return (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
        .selectExpr("value", "partition", "offset", "timestamp")
    )


def shuffle_partitions(spark: SparkSession, records: int) -> int:
    """Tasks for the payload shuffle: the session's number, or more where they would get too many records."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), ceil(records / RECORDS_PER_TASK))


def read_messages(topic: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per record, as delivered; nothing decoded or dropped.

    Copies are removed after an explicit hash repartition on the record key.
    An explicit partition count keeps adaptive execution from coalescing the
    (small, before parsing) shuffle into a few tasks, so the JSON work that
    follows stays spread over the cluster. Without ``partitions``, the count follows
    from the number of records, which Parquet keeps in its file footers.
    """
    n = partitions or shuffle_partitions(topic.sparkSession, topic.count())
    return (
        topic.repartition(n, "partition", "offset")
        .dropDuplicates(["partition", "offset"])
        .select("value", "partition", "offset", "timestamp")
    )
