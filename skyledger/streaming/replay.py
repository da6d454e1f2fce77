"""Streaming queries over the topic table laid out as a stream of arriving files.

The topic table is one Parquet file; to drive a file stream it is first cut,
in (partition, offset) order, into several files written one after another,
each with a later modification time, as a topic delivers them. The library's
streaming load then reads that folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.batches import consecutive_runs, reason_shares, record_reason_counts, stored_batches
from skyledger.plans.jobs import facts
from skyledger.plans.warehouse import COUNTED_TABLES, RAW_TABLE, Warehouse, work_root
from skyledger.sources.tables import read_table
from skyledger.sources.topic import RECORDS_PER_TASK
from skyledger.streaming.star_stream import catch_up_run as run_catch_up
from skyledger.streaming.star_stream import start_star_stream, topic_stream
from skyledger.streaming.storms import start_storm_warnings, storm_warnings

ROWS_PER_FILE = RECORDS_PER_TASK

STREAM_COLUMNS = (
    "weather_id", "stage_fact_weather_id", "hash", "dim_date_id", "dim_time_id", "dim_coordinates_id",
    "dim_sun_light_id", "dim_timezone_id", "dim_timezone_name_id", "dim_weather_descr_id", "dim_clouds_id",
    "dim_wind_id", "temperature",
)


def _set_mtimes(spark: SparkSession, folder: str, seen: set[str], mtime_ms: int) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".parquet") and name not in seen:
            fs.setTimes(status.getPath(), mtime_ms, -1)
            seen.add(name)


def cut_topic(spark: SparkSession, topic: DataFrame, runs: int) -> tuple[DataFrame, int]:
    """The topic stored in ``runs`` consecutive runs, and the number of files for each: one per ``ROWS_PER_FILE`` records."""
    numbered, n = consecutive_runs(topic, runs)
    cut = _run_root(spark, "runs")
    numbered.write.partitionBy("_run").parquet(cut)
    return spark.read.parquet(cut), max(1, ceil(n / runs / ROWS_PER_FILE))


def deliver(spark: SparkSession, cut: DataFrame, per_run: int, folder: str, runs: Iterable[int], seen: set[str]) -> None:
    """Append some runs of a topic that was cut, one after another, each in ``per_run`` files."""
    for i in runs:
        chunk = cut.where(F.col("_run") == i).drop("_run")
        chunk.repartitionByRange(per_run, "partition", "offset").write.mode("append").parquet(folder)
        _set_mtimes(spark, folder, seen, 1_700_000_000_000 + i * 1000)


def write_arrivals(spark: SparkSession, topic: DataFrame, folder: str, runs: int) -> int:
    """Append the whole topic in ``runs`` runs; returns the number of files that hold one."""
    cut, per_run = cut_topic(spark, topic, runs)
    deliver(spark, cut, per_run, folder, range(runs), set())
    return per_run


def _run_root(spark: SparkSession, name: str) -> str:
    return f"{work_root(spark)}/skyledger/{name}-{uuid.uuid4().hex[:12]}"


def _stream_load(spark: SparkSession, sf_dir: str, star: bool = True, files: int = 6) -> Warehouse:
    root = _run_root(spark, "stream")
    per_run = write_arrivals(spark, read_table(spark, sf_dir, "topic_messages"), f"{root}/source", files)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.init()
    query = start_star_stream(wh, topic_stream(spark, f"{root}/source", per_run), f"{root}/checkpoint", star=star)
    query.awaitTermination()
    return wh


def stream_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts(_stream_load(spark, sf_dir)).select(*STREAM_COLUMNS)


def stream_land_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = _stream_load(spark, sf_dir, star=False)
    return wh.table(RAW_TABLE).select("id", "date_downloads", "time_downloads", "dt", "name", "timezone")


def stream_load_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    wh = _stream_load(spark, sf_dir)
    return (
        wh.load_log()
        .where(F.col("table_name").isin(*COUNTED_TABLES))
        .groupBy("table_name")
        .agg(F.sum("rows_inserted").cast("bigint").alias("rows_inserted"))
    )


class _Stop(RuntimeError):
    pass


def resume_stream(spark: SparkSession, sf_dir: str, stop_at_write: int = 25) -> DataFrame:
    """Stop the stream in the middle of a micro-batch, then restart it from its checkpoint."""
    root = _run_root(spark, "resume")
    per_run = write_arrivals(spark, read_table(spark, sf_dir, "topic_messages"), f"{root}/source", 6)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.init()
    writes: list[str] = []

    def crash(table: str) -> None:
        writes.append(table)
        if len(writes) == stop_at_write:
            raise _Stop(f"stopped at write {stop_at_write}")

    stream = topic_stream(spark, f"{root}/source", per_run)
    first = start_star_stream(wh, stream, f"{root}/checkpoint", after_write=crash)
    try:
        first.awaitTermination()
    except Exception:
        pass
    second = start_star_stream(wh, topic_stream(spark, f"{root}/source", per_run), f"{root}/checkpoint")
    second.awaitTermination()
    return facts(wh).select(*STREAM_COLUMNS)


def catch_up_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two scheduled runs: the older half of the topic, then the newer half once it has arrived."""
    root = _run_root(spark, "catchup")
    cut, per_run = cut_topic(spark, read_table(spark, sf_dir, "topic_messages"), 4)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.init()
    seen: set[str] = set()
    deliver(spark, cut, per_run, f"{root}/source", (0, 1), seen)
    run_catch_up(wh, topic_stream(spark, f"{root}/source"), f"{root}/checkpoint")
    deliver(spark, cut, per_run, f"{root}/source", (2, 3), seen)
    run_catch_up(wh, topic_stream(spark, f"{root}/source"), f"{root}/checkpoint")
    run_catch_up(wh, topic_stream(spark, f"{root}/source"), f"{root}/checkpoint")
    return facts(wh).select(*STREAM_COLUMNS)


def stream_reject_reason_counts(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Reject reasons of each micro-batch, as the topic arrives in ``k`` parts.

    Each part is one micro-batch: it is counted before the next arrives.
    """
    root = _run_root(spark, "reasons")
    stored = stored_batches(read_table(spark, sf_dir, "topic_messages"), k, f"{root}/cut")

    def count(batch: DataFrame, number: int) -> None:
        record_reason_counts(batch, number + 1, f"{root}/metrics")

    for part in range(1, k + 1):
        stored.where(F.col("batch") == part).drop("batch").write.mode("append").parquet(f"{root}/source")
        arriving = topic_stream(spark, f"{root}/source").writeStream.foreachBatch(count)
        arriving.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return reason_shares(spark, f"{root}/metrics")


def stream_storm_warnings(spark: SparkSession, sf_dir: str, least_fall: int = 6) -> DataFrame:
    """Sharp falls in air pressure, found while the topic arrives in six parts."""
    root = _run_root(spark, "storms")
    per_run = write_arrivals(spark, read_table(spark, sf_dir, "topic_messages"), f"{root}/source", 6)
    start_storm_warnings(topic_stream(spark, f"{root}/source", per_run), f"{root}/warnings", f"{root}/checkpoint", least_fall).awaitTermination()
    return storm_warnings(spark, f"{root}/warnings")
