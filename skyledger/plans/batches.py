"""The topic cut into equal batches, and reports on what each batch brings."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.dimensions import DIMENSIONS, candidates
from skyledger.operators.sequence import number_rows
from skyledger.operators.validate import REASONS, inspect
from skyledger.plans.load import load_messages, run_together
from skyledger.plans.warehouse import RAW_TABLE, Warehouse
from skyledger.sources.topic import read_messages

REASON_COUNTS = "batch int, reason string, messages bigint"


def batch_numbers(topic: DataFrame, k: int) -> DataFrame:
    """``partition``, ``offset`` and ``batch`` (1 to ``k``): each batch has the next part of every partition.

    Of ``n`` different offsets in a partition, the one at position ``r`` (from 0) is in batch
    ``floor(r * k / n) + 1``. Copies of a record thus share a batch.
    """
    keys = topic.select("partition", "offset").distinct().checkpoint()  # counted and numbered
    numbered = number_rows(keys, ["offset"], "_n", leading=["partition"])
    sizes = keys.groupBy("partition").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("partition", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    batch = F.floor((F.col("_n") - 1 - F.col("_before")) * F.lit(k) / F.col("_size")) + 1
    return numbered.join(starts, "partition").select("partition", "offset", batch.cast("int").alias("batch"))


def consecutive_runs(topic: DataFrame, k: int) -> tuple[DataFrame, int]:
    """``topic`` with its ``_run`` (0 to ``k - 1``), and how many different records it has.

    Runs are equal parts of the records in (partition, offset) order. Only the first key
    of each is looked up, so the messages themselves are neither joined nor moved.
    """
    keys = topic.select("partition", "offset").dropna().distinct().checkpoint()  # counted and numbered
    n = keys.count()
    starts = [-(-i * n // k) + 1 for i in range(1, k)]
    numbered = number_rows(keys, ["offset"], "_rn", leading=["partition"]).where(F.col("_rn").isin(starts))
    first = {r["_rn"]: (r["partition"], r["offset"]) for r in numbered.collect()}
    run = F.lit(0)
    for partition, offset in [first[start] for start in starts if start in first]:
        later = (F.col("partition") > partition) | ((F.col("partition") == partition) & (F.col("offset") >= offset))
        run = run + later.cast("int")
    return topic.dropna(subset=["partition", "offset"]).withColumn("_run", run), n


def stored_batches(topic: DataFrame, k: int, folder: str) -> DataFrame:
    """``topic`` with its ``batch`` numbers, written to ``folder`` with one part for each batch.

    Messages find their batch by its first offset in their partition, so they aren't moved.
    """
    firsts = batch_numbers(topic, k).groupBy("partition", "batch").agg(F.min("offset").alias("first"))
    starts = firsts.groupBy("partition").agg(F.collect_list(F.struct("batch", "first")).alias("_starts"))
    begun = F.filter("_starts", lambda start: start["first"] <= F.col("offset"))
    numbered = topic.dropna(subset=["offset"]).join(F.broadcast(starts), "partition").withColumn("batch", F.array_max(begun)["batch"])
    numbered.drop("_starts").write.partitionBy("batch").parquet(folder)
    return topic.sparkSession.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in topic.schema)}, batch int").parquet(folder)


def load_in_batches(wh: Warehouse, topic: DataFrame, k: int, source_id: str = "topic_batches") -> None:
    """Load the topic in ``k`` batches, one after another; batches already loaded are skipped."""
    folder = wh.staging(0)
    stored = stored_batches(topic, k, folder)
    for batch in range(1, k + 1):
        load_messages(wh, stored.where(F.col("batch") == batch).drop("batch"), source_id, batch)
    wh.remove_own(folder)


def load_side_by_side(wh: Warehouse, topic: DataFrame, loaders: int, batches: int = 2) -> None:
    """Load the topic with several loaders at once, each with its own partitions and ``batches`` batches.

    Loader ``i`` logs its batches as source ``loader_i``. If one fails, the others finish;
    running this again then loads what is missing.
    """
    folder = wh.staging(0)
    stored = stored_batches(topic, batches, folder)
    partitions = sorted(r.partition for r in stored.select("partition").distinct().collect())

    def work(loader: int) -> None:
        own = stored.where(F.col("partition").isin(partitions[loader::loaders]))
        for batch in range(1, batches + 1):
            load_messages(wh, own.where(F.col("batch") == batch).drop("batch"), f"loader_{loader}", batch)

    try:
        run_together([partial(work, loader) for loader in range(min(loaders, len(partitions)))], loaders)
    finally:
        wh.remove_own(folder)


def load_latency(wh: Warehouse, source_id: str = "topic_batches") -> DataFrame:
    """How long each batch's newest record waited until the load log committed it.

    The seconds are negative where a record's timestamp lies ahead of the clock.
    """
    batches = wh.load_log().where((F.col("source_id") == source_id) & (F.col("table_name") == RAW_TABLE) & (F.col("records") > 0))
    waited = (F.unix_micros("committed_at") - F.unix_micros("newest_record_at")) / 1_000_000
    return batches.select(
        F.col("source_batch_id").cast("int").alias("batch"), "records", "newest_record_at", "committed_at", waited.alias("latency_seconds")
    )


def dimension_growth(observations: DataFrame, k: int) -> DataFrame:
    """Members that each of ``k`` batches adds to each dimension, and how many there are then.

    ``observations`` are accepted messages with their ``batch``. A member belongs to the
    first batch that has its natural key, so one pass gives what ``k`` loads would.
    """
    spark = observations.sparkSession
    by_batch = observations.withColumn("id", F.col("batch"))  # the first arrival is then a batch
    added = reduce(DataFrame.unionByName, [
        candidates(dim, by_batch).groupBy(F.col("_first_id").alias("batch")).agg(F.count(F.lit(1)).alias("added")).withColumn("dimension", F.lit(dim.table))
        for dim in DIMENSIONS
    ])
    messages = observations.groupBy("batch").agg(F.count(F.lit(1)).alias("messages"))
    names = spark.createDataFrame([(dim.table,) for dim in DIMENSIONS], "dimension string")
    every = spark.range(1, k + 1).select(F.col("id").cast("int").alias("batch")).crossJoin(names)
    so_far = Window.partitionBy("dimension").orderBy("batch")
    return every.join(messages, "batch", "left").join(added, ["batch", "dimension"], "left").na.fill(0, ["messages", "added"]).select(
        "batch", "dimension", "messages", F.col("added").alias("members_added"), F.sum("added").over(so_far).alias("members_total")
    )


def record_reason_counts(batch: DataFrame, number: int, folder: str) -> None:
    """Append the reject reasons of one micro-batch to the metrics in ``folder``.

    Each reason has a row, zeros included, and a row without a reason counts the accepted.
    """
    counted = inspect(read_messages(batch)).groupBy("reason").agg(F.count(F.lit(1)).alias("messages"))
    reasons = batch.sparkSession.createDataFrame([(r,) for r in (*REASONS, None)], "name string")
    rows = reasons.join(counted, F.col("name").eqNullSafe(F.col("reason")), "left").select(
        F.lit(number).alias("batch"), F.col("name").alias("reason"), F.coalesce("messages", F.lit(0)).alias("messages")
    )
    rows.coalesce(1).write.mode("append").parquet(folder)


def reason_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each reason's share of its micro-batch, and the rise since the one before.

    A micro-batch that was repeated after a failure counts once.
    """
    counts = spark.read.schema(REASON_COUNTS).parquet(folder).dropDuplicates(["batch", "reason"])
    records = F.sum("messages").over(Window.partitionBy("batch"))
    shares = counts.select("*", records.alias("records")).where(F.col("reason").isNotNull()).withColumn(
        "share", F.when(F.col("records") > 0, F.col("messages") / F.col("records")).otherwise(F.lit(0.0))
    )
    before = F.lag("share").over(Window.partitionBy("reason").orderBy("batch"))
    return shares.select("batch", "reason", "messages", "records", "share", (F.col("share") - before).alias("rise"))
