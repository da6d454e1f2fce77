"""Continuous and catch-up loading of the message topic.

Each micro-batch goes through ``load_messages`` against the warehouse that
earlier micro-batches left, identified in the load log by the query's name and
Spark's batch id. Spark's checkpoint keeps the source position; if a
micro-batch fails or the driver dies mid-batch, Spark replays it with the same
batch id, its partial writes stay invisible, and a batch already logged is
skipped -- so every record is landed exactly once.

``availableNow`` runs load everything waiting and stop (the scheduled
catch-up run); a processing-time trigger keeps the query running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.plans.load import load_messages
from skyledger.plans.maintenance import compact, folders_in_use
from skyledger.plans.warehouse import Warehouse
from skyledger.schemas import TOPIC


def topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a file stream of Parquet record files (a stand-in for Kafka)."""
    reader = spark.readStream.schema(TOPIC)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_star_stream(
    wh: Warehouse,
    stream: DataFrame,
    checkpoint: str,
    name: str = "topic_stream",
    star: bool = True,
    available_now: bool = True,
    processing_time: str = "1 hour",
    after_write: Callable[[str], None] | None = None,
    merge_after: int = 50,
) -> StreamingQuery:
    """Start loading ``stream`` into ``wh``; progress is kept in ``checkpoint``.

    Small files are merged whenever a table consists of more than ``merge_after`` batches,
    so reads and loads don't slow down while the stream goes on.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        load_messages(wh, batch, name, batch_id, star=star, after_write=after_write)
        if folders_in_use(wh.state()) > merge_after:
            compact(wh)

    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def catch_up_run(wh: Warehouse, stream: DataFrame, checkpoint: str, name: str = "topic_stream") -> None:
    """Load everything waiting on the topic, then stop."""
    query = start_star_stream(wh, stream, checkpoint, name=name, available_now=True)
    query.awaitTermination()
