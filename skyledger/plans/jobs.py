"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``topic_messages``, ``weather_history``, ``locations``, ``api_responses``)
and returns a DataFrame. Jobs that load a warehouse create it in the shared
work folder (``spark.checkpoint.dir``); the warehouse built by a full load of
a topic is reused by the reports over it within the same application.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import json_values as J
from skyledger.operators import raw as RAW_OPS
from skyledger.operators import series as SERIES
from skyledger.operators.observations import OBSERVATION_COLUMNS
from skyledger.plans import approx as A
from skyledger.plans import models as M
from skyledger.plans import reports as R
from skyledger.plans import topic_reports as T
from skyledger.sources import fetch as FETCH
from skyledger.sources import outages as OUTAGES
from skyledger.sources import publish as PUB
from skyledger.sources import snapshot as SNAP

from skyledger.operators import validate as V
from skyledger.operators.dimensions import BY_TABLE, DIMENSIONS, build_dimension, natural_key_text
from skyledger.operators.repair import Repair
from skyledger.operators.sequence import number_rows
from skyledger.operators.stamp import stamp_ingest_time
from skyledger.plans import maintenance as MAINTAIN
from skyledger.plans.batches import batch_numbers, consecutive_runs, dimension_growth, load_in_batches, load_latency, load_side_by_side
from skyledger.plans.load import load_messages, load_missed_answers, load_raw_rows, load_repaired_rejects
from skyledger.plans.warehouse import (
    ANSWERS_TABLE,
    COUNTED_TABLES,
    FACT_TABLE,
    RAW_TABLE,
    REJECTS_TABLE,
    Warehouse,
    fresh_warehouse,
    work_root,
)
from skyledger.schemas import FACT_COLUMNS, RAW_COLUMNS, REQUIRED_FIELDS
from skyledger.sources.tables import read_table, table_path
from skyledger.sources.topic import read_messages

_WAREHOUSES: dict[tuple, Warehouse] = {}


def _version(spark: SparkSession, folder: str, *tables: str) -> tuple:
    """What identifies the present content of input tables: their files with sizes and times."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    found = []
    for table in tables:
        path = hadoop.Path(table_path(folder, table))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path))
    return (spark.sparkContext.applicationId, *tables, *found)


def records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per topic record."""
    return read_messages(read_table(spark, folder, "topic_messages"))


def typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with typed values and stamps (no raw ids)."""
    return stamp_ingest_time(V.inspect(records(spark, folder))).where(F.col("reason").isNull())


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records with typed values, stamps and dense raw ids in (partition, offset) order.

    The validated rows are checkpointed first (written to ``spark.checkpoint.dir``),
    so numbering, which reads its input twice, does not parse the JSON twice.
    """
    checked = typed_records(spark, folder).drop("payload", "value").checkpoint(eager=True)
    return number_rows(checked, ["offset"], "id", leading=["partition"]).withColumn("id", F.col("id").cast("bigint"))


def topic_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse holding one load of the whole topic (built once per application and input)."""
    key = _version(spark, folder, "topic_messages")
    if key not in _WAREHOUSES:
        wh = fresh_warehouse(spark, "topic")
        load_messages(wh, read_table(spark, folder, "topic_messages"), "topic_messages", 0)
        _WAREHOUSES[key] = wh
    return _WAREHOUSES[key]


def history_then_topic(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse loaded from the landed history, then from the topic."""
    key = _version(spark, folder, "weather_history", "topic_messages")
    if key not in _WAREHOUSES:
        _WAREHOUSES[key] = new_history_then_topic(spark, folder, "incremental")
    return _WAREHOUSES[key]


def new_history_then_topic(spark: SparkSession, folder: str, name: str) -> Warehouse:
    """The same in a warehouse of its own, for jobs that change what is loaded."""
    wh = fresh_warehouse(spark, name)
    load_raw_rows(wh, read_table(spark, folder, "weather_history"), "weather_history", 0)
    load_messages(wh, read_table(spark, folder, "topic_messages"), "topic_messages", 0)
    return wh


def history_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    key = _version(spark, folder, "weather_history")
    if key not in _WAREHOUSES:
        wh = fresh_warehouse(spark, "history")
        load_raw_rows(wh, read_table(spark, folder, "weather_history"), "weather_history", 0)
        _WAREHOUSES[key] = wh
    return _WAREHOUSES[key]


def facts(wh: Warehouse) -> DataFrame:
    return wh.table(FACT_TABLE).select(*FACT_COLUMNS)


# -- message-level jobs ---------------------------------------------------------

def read_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder)


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return V.decode_messages(records(spark, folder))


def validate_messages(spark: SparkSession, folder: str) -> DataFrame:
    return V.validate_messages(records(spark, folder))


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    return topic_warehouse(spark, folder).table(REJECTS_TABLE)


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    return V.require_fields(records(spark, folder))


def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return V.enforce_not_null(records(spark, folder))


def assign_raw_ids(spark: SparkSession, folder: str) -> DataFrame:
    keys = typed_records(spark, folder).select("partition", "offset").checkpoint(eager=True)
    return number_rows(keys, ["offset"], "id", leading=["partition"])


def stamp_ingest_time_job(spark: SparkSession, folder: str) -> DataFrame:
    return stamp_ingest_time(records(spark, folder)).select("partition", "offset", "date_downloads", "time_downloads")


def project_raw(spark: SparkSession, folder: str) -> DataFrame:
    checked = V.inspect(records(spark, folder)).where(F.col("reason").isNull())
    texts = V.raw_texts(F.col("payload"))
    return checked.select("partition", "offset", *[texts[k].alias(k) for k in REQUIRED_FIELDS])


def land_raw(spark: SparkSession, folder: str) -> DataFrame:
    return topic_warehouse(spark, folder).table(RAW_TABLE).select(*RAW_COLUMNS)


def dimension_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A dimension after loading the whole topic into an empty warehouse."""
    return topic_warehouse(spark, folder).table(table).select(*BY_TABLE[table].columns)


def dim_clouds(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_clouds")


def dim_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_coordinates")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_date")


def dim_sun_light(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_sun_light")


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_time")


def dim_timezone(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_timezone")


def dim_timezone_name(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_timezone_name")


def dim_weather_descr(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_weather_descr")


def dim_wind(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_table(spark, folder, "dim_wind")


def dimension_from_records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A dimension computed straight from the topic, without a warehouse."""
    return build_dimension(BY_TABLE[table], accepted(spark, folder))


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    return facts(topic_warehouse(spark, folder))


def fact_weather(spark: SparkSession, folder: str) -> DataFrame:
    return facts(topic_warehouse(spark, folder))


def refresh_star_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    return facts(history_warehouse(spark, folder))


def incremental_load_after_history(spark: SparkSession, folder: str) -> DataFrame:
    return facts(history_then_topic(spark, folder))


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    """Members the topic load added to dimensions built from the history."""
    wh = history_then_topic(spark, folder)
    log = wh.load_log().where(F.col("source_id") == "weather_history").select("table_name", "last_key")
    before = {r["table_name"]: r["last_key"] for r in log.collect()}
    parts = []
    for dim in DIMENSIONS:
        added = wh.table(dim.table).where(F.col(dim.surrogate) > before[dim.table])
        parts.append(
            added.select(
                F.lit(dim.table).alias("dimension"),
                natural_key_text(dim).alias("natural_key"),
                F.col(dim.surrogate).alias("surrogate"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = topic_warehouse(spark, folder)
    return (
        wh.load_log()
        .where((F.col("source_id") == "topic_messages") & F.col("table_name").isin(*COUNTED_TABLES))
        .select("table_name", "rows_inserted")
    )


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return fresh_warehouse(spark, "empty").init()


def pending_raw_rows(spark: SparkSession, folder: str, before: str = "2025-02-01") -> DataFrame:
    """History rows above the high-water mark of facts loaded from history before ``before``."""
    history = read_table(spark, folder, "weather_history")
    wh = fresh_warehouse(spark, "pending")
    load_raw_rows(wh, history.where(F.col("date_downloads") < F.to_date(F.lit(before))), "weather_history", 0)
    return history.where(F.col("id") > wh.state().mark()).select(*RAW_COLUMNS)


def loaded_in_runs(spark: SparkSession, folder: str, k: int) -> Warehouse:
    """A warehouse that got the topic as ``k`` consecutive runs in (partition, offset) order."""
    wh = fresh_warehouse(spark, "multi")
    runs_path = wh.staging(0)
    runs, _ = consecutive_runs(read_table(spark, folder, "topic_messages"), k)
    runs.write.partitionBy("_run").parquet(runs_path)
    stored = spark.read.parquet(runs_path)
    for i in range(k):
        load_messages(wh, stored.where(F.col("_run") == i).drop("_run"), "topic_runs", i)
    wh.remove_own(runs_path)
    return wh


def multi_batch_load(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The facts after loading the topic in ``k`` consecutive runs."""
    return facts(loaded_in_runs(spark, folder, k))


def compact_warehouse(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Load the topic in ``k`` runs, then merge the small files they left; one row per table."""
    wh = loaded_in_runs(spark, folder, k)
    merged = {m.table: m for m in MAINTAIN.compact(wh)}
    rows = [(t, merged[t].rows, merged[t].files_before, merged[t].files_after) for t in COUNTED_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_kept bigint, files_before bigint, files_after bigint")


class Interrupted(RuntimeError):
    """Raised by the recovery drill to stop a load part-way."""


def replay_safe_load(spark: SparkSession, folder: str, stop_after: int = 5) -> DataFrame:
    """Recovery drill: stop a load after ``stop_after`` table writes, rerun it, then run it again.

    The first attempt's partial writes never become visible; the second
    attempt loads the batch in full; the third finds it in the load log and
    does nothing. The fact table equals a single clean load.
    """
    wh = fresh_warehouse(spark, "replay")
    topic = read_table(spark, folder, "topic_messages")
    written: list[str] = []

    def stop(table: str) -> None:
        written.append(table)
        if len(written) >= stop_after:
            raise Interrupted(f"stopped after writing {written}")

    try:
        load_messages(wh, topic, "topic_messages", 0, after_write=stop)
    except Interrupted:
        pass
    load_messages(wh, topic, "topic_messages", 0)
    load_messages(wh, topic, "topic_messages", 0)
    return facts(wh)


# -- reports over a loaded warehouse --------------------------------------------

def fact_with_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return R.fact_with_dimensions(topic_warehouse(spark, folder))


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    return R.referential_integrity_check(topic_warehouse(spark, folder))


def raw_reject_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return R.raw_reject_reconciliation(topic_warehouse(spark, folder), read_table(spark, folder, "topic_messages"))


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return R.hash_collisions(topic_warehouse(spark, folder))


def daily_temperature_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return R.daily_temperature_by_place(topic_warehouse(spark, folder))


def condition_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.condition_share_by_country(topic_warehouse(spark, folder))


def day_part_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return R.day_part_temperature(topic_warehouse(spark, folder))


def wind_rose(spark: SparkSession, folder: str) -> DataFrame:
    return R.wind_rose(topic_warehouse(spark, folder))


def daylight_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return R.daylight_by_place(topic_warehouse(spark, folder))


def monthly_extremes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_extremes_by_country(topic_warehouse(spark, folder))


def place_history_union(spark: SparkSession, folder: str) -> DataFrame:
    top = read_table(spark, folder, "weather_history").agg(F.max("id")).first()[0] or 0
    return R.place_history_union(history_then_topic(spark, folder), int(top))


# -- topic and history reports --------------------------------------------------

def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    return T.redelivered_messages(read_table(spark, folder, "topic_messages"))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return T.duplicate_payloads(records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return T.offset_gaps(read_table(spark, folder, "topic_messages"))


def partition_offset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return T.partition_offset_summary(read_table(spark, folder, "topic_messages"))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return T.reject_reason_counts(records(spark, folder))


def late_messages(spark: SparkSession, folder: str, threshold: int = 3600) -> DataFrame:
    return T.late_messages(accepted(spark, folder), threshold)


def observation_delay_stats(spark: SparkSession, folder: str) -> DataFrame:
    return T.observation_delay_stats(typed_records(spark, folder))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    return T.schema_drift_fields(records(spark, folder))


def place_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return T.place_name_conflicts(typed_records(spark, folder))


def multi_condition_messages(spark: SparkSession, folder: str) -> DataFrame:
    return T.multi_condition_messages(accepted(spark, folder))


def timezone_changes(spark: SparkSession, folder: str) -> DataFrame:
    return T.timezone_changes(typed_records(spark, folder))


def wind_rounding_audit(spark: SparkSession, folder: str) -> DataFrame:
    return T.wind_rounding_audit(typed_records(spark, folder))


def hourly_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return T.hourly_completeness(typed_records(spark, folder))


def latest_observation_per_place(spark: SparkSession, folder: str) -> DataFrame:
    return T.latest_observation_per_place(accepted(spark, folder))


def history_validation(spark: SparkSession, folder: str) -> DataFrame:
    return T.history_validation(read_table(spark, folder, "weather_history"))


def flatten_objects(spark: SparkSession, folder: str) -> DataFrame:
    return RAW_OPS.flatten_objects(read_table(spark, folder, "weather_history"))


def explode_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return RAW_OPS.explode_conditions(read_table(spark, folder, "weather_history"))


def first_condition_per_observation(spark: SparkSession, folder: str) -> DataFrame:
    return RAW_OPS.first_condition_per_observation(read_table(spark, folder, "weather_history"))


def encode_observations(spark: SparkSession, folder: str) -> DataFrame:
    checked = typed_records(spark, folder).withColumn("base_text", J.as_text(J.member(F.col("payload"), "$.base")))
    numbered = number_rows(
        checked.drop("payload", "value").checkpoint(eager=True), ["offset"], "id", leading=["partition"]
    )
    leaves = {c: F.col(c) for c in OBSERVATION_COLUMNS}
    return numbered.select(F.col("id").cast("bigint").alias("id"),
                           RAW_OPS.encode_observation(leaves, F.col("base_text")).alias("json"))


# -- approximate answers and sampling -------------------------------------------

def approx_distinct_places_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.distinct_places_per_day(typed_records(spark, folder))


def approx_temperature_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return A.temperature_quantiles_by_country(typed_records(spark, folder))


def approx_top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_conditions(typed_records(spark, folder))


def sample_messages(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    return A.sample_messages(accepted(spark, folder), fraction, seed)


# -- fetching and publishing ------------------------------------------------------

def _fetched(spark: SparkSession, folder: str) -> DataFrame:
    return FETCH.fetch_observations(read_table(spark, folder, "locations"), read_table(spark, folder, "api_responses"))


def fetch_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _fetched(spark, folder)


def fetch_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return FETCH.fetch_error_summary(read_table(spark, folder, "api_responses"))


def invalid_locations(spark: SparkSession, folder: str) -> DataFrame:
    return FETCH.invalid_locations(read_table(spark, folder, "locations"))


def stale_locations(spark: SparkSession, folder: str) -> DataFrame:
    return FETCH.stale_locations(
        read_table(spark, folder, "locations"), _fetched(spark, folder), read_table(spark, folder, "api_responses")
    )


def _snapshot_root(spark: SparkSession, folder: str) -> str:
    """One place per input folder: each run's snapshot replaces the one before for all readers."""
    return f"{work_root(spark)}/skyledger/snapshots/{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"


def json_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    root = _snapshot_root(spark, folder)
    SNAP.write_snapshot(SNAP.latest_observations(_fetched(spark, folder)), root)
    return SNAP.read_snapshot(spark, root)


def produce(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The producer run: fetch, snapshot, publish, report failures. Returns (published messages, failure report).

    Both are read back from where the run stored them. Failed fetches don't stop it.
    """
    run = f"{work_root(spark)}/skyledger/produce-{uuid.uuid4().hex[:12]}"
    fetched = _fetched(spark, folder)
    snapshot = _snapshot_root(spark, folder)
    SNAP.write_snapshot(SNAP.latest_observations(fetched), snapshot)
    PUB.publish_to_folder(SNAP.read_snapshot(spark, snapshot), f"{run}/topic")
    FETCH.failure_report(fetched).write.parquet(f"{run}/failures")
    return PUB.read_published(spark, f"{run}/topic"), spark.read.schema(FETCH.FAILURES).parquet(f"{run}/failures")


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    return produce(spark, folder)[0]


def produce_observations(spark: SparkSession, folder: str) -> DataFrame:
    return produce(spark, folder)[0]


def fetch_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Places that were requested without any success, as the producer run reports them."""
    return produce(spark, folder)[1]


def delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the topic received each fetched observation, and where or why not."""
    attempts = spark.read.parquet(table_path(folder, "delivery_attempts"))
    return PUB.delivery_report(read_table(spark, folder, "api_responses"), attempts)


# -- learned models ---------------------------------------------------------------

def condition_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return M.condition_classifier(accepted(spark, folder))


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-hour forecast per place from usable history rows and accepted topic messages."""
    from skyledger.operators.raw import with_raw_checks

    cols = ["name", "sys_country", "dt", "main_temp"]
    history = with_raw_checks(read_table(spark, folder, "weather_history")).where("usable").select(*cols)
    return M.temperature_forecast(history.unionByName(typed_records(spark, folder).select(*cols)))


# -- work on a loaded warehouse ---------------------------------------------------

def backfill_missed_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The facts that a load of answers missing from the topic adds after a load of the topic."""
    wh = fresh_warehouse(spark, "backfill")
    load_messages(wh, read_table(spark, folder, "topic_messages"), "topic_messages", 0)
    load_missed_answers(wh, read_table(spark, folder, "api_responses"), "api_responses", 0)
    added = facts(wh).join(wh.table(ANSWERS_TABLE), F.col("weather_id") == F.col("id"))
    return added.select(
        "weather_id", "response_id", "stage_fact_weather_id", "hash", "date_downloads", "time_downloads",
        *[c for c in FACT_COLUMNS if c.startswith("dim_")], "longitude", "latitude", "temperature", "time_calculation",
    )


def archive_old_months(spark: SparkSession, folder: str, before: date = date(2025, 4, 1)) -> DataFrame:
    """Load history and topic, archive the months before ``before``, and count each month's rows where they now are."""
    wh = new_history_then_topic(spark, folder, "archive")
    MAINTAIN.archive_months(wh, before)
    return MAINTAIN.rows_by_month(wh)


#: The columns that both reports on added facts begin with, after their ids.
_PLACED = [
    "hash", "date_downloads", "time_downloads", "dim_date_id", "dim_time_id", "dim_coordinates_id", "dim_sun_light_id",
    "dim_timezone_id", "dim_timezone_name_id", "dim_weather_descr_id", "dim_clouds_id", "dim_wind_id", "longitude", "latitude",
]


def _with_offsets(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Facts with the topic partition and offset of their message."""
    return rows.join(wh.table(RAW_TABLE).select(F.col("id").alias("weather_id"), "partition", "offset"), "weather_id")


def overlapping_loads(spark: SparkSession, folder: str, loaders: int = 3) -> DataFrame:
    """The facts of a topic whose partitions were shared among ``loaders`` loads running at once."""
    wh = fresh_warehouse(spark, "overlapping")
    load_side_by_side(wh, read_table(spark, folder, "topic_messages"), loaders)
    return _with_offsets(wh, facts(wh)).select(
        "partition", "offset", "weather_id", *_PLACED, "sun_l_country", "sun_l_sunrise", "sun_l_sunset", "timezone", "timezone_name",
        "weather_descr_id", "weather_main", "weather_description", "cloudiness", "wind_speed", "wind_direction", "temperature", "time_calculation",
    )


def reload_repaired_rejects(spark: SparkSession, folder: str, repair: Repair | None = None) -> DataFrame:
    """Load the topic, mend its rejects, and give the facts that mended messages add."""
    wh = fresh_warehouse(spark, "repaired")
    load_messages(wh, read_table(spark, folder, "topic_messages"), "topic_messages", 0)
    done = load_repaired_rejects(wh, "repaired_rejects", 0, repair)
    return _with_offsets(wh, wh.read(FACT_TABLE, [done.batch_id])).select(
        "weather_id", "partition", "offset", "stage_fact_weather_id", *_PLACED,
        "sun_l_country", "timezone_name", "visibility", "temperature", "time_calculation",
    )


def add_rain_and_gusts(spark: SparkSession, folder: str) -> DataFrame:
    """All facts of history and topic, extended by rainfall and wind gusts."""
    wh = history_then_topic(spark, folder)
    MAINTAIN.add_rain_and_gusts(wh, read_table(spark, folder, "topic_messages"))
    return wh.table(FACT_TABLE).select("weather_id", "stage_fact_weather_id", "hash", "temperature", "rain_1h", "wind_gust")


def roll_back_load(spark: SparkSession, folder: str, k: int = 10, b: int = 6) -> DataFrame:
    """Load the topic in ``k`` batches, undo those after the first ``b``, and count the rows of each table."""
    wh = fresh_warehouse(spark, "rollback")
    topic = read_table(spark, folder, "topic_messages")
    load_in_batches(wh, topic, k)
    before = {t: wh.table(t).count() for t in COUNTED_TABLES}
    MAINTAIN.roll_back(wh, b)  # every batch is one version
    rows = [(t, before[t], before[t] - left, left) for t in COUNTED_TABLES for left in [wh.table(t).count()]]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_left bigint")


def load_latency_by_batch(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Load the topic in ``k`` batches and tell how long each batch's newest record waited."""
    wh = fresh_warehouse(spark, "latency")
    load_in_batches(wh, read_table(spark, folder, "topic_messages"), k)
    return load_latency(wh)


def dimension_growth_by_load(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    numbers = batch_numbers(read_table(spark, folder, "topic_messages"), k)
    seen = typed_records(spark, folder).select("partition", "offset", "date_downloads", "time_downloads", *OBSERVATION_COLUMNS)
    return dimension_growth(seen.join(numbers, ["partition", "offset"]).checkpoint(), k)


# -- places over time -------------------------------------------------------------

def fetch_outages(spark: SparkSession, folder: str) -> DataFrame:
    return OUTAGES.fetch_outages(read_table(spark, folder, "locations"), read_table(spark, folder, "fetch_log"))


def hourly_temperature_series(spark: SparkSession, folder: str, longest_gap: int = 6) -> DataFrame:
    return SERIES.hourly_series(facts(history_then_topic(spark, folder)), longest_gap)


def neighbour_temperature_check(spark: SparkSession, folder: str, radius_km: float = 500.0) -> DataFrame:
    seen = typed_records(spark, folder).select(
        F.col("coord_lon").alias("longitude"), F.col("coord_lat").alias("latitude"), "dt", F.col("main_temp").alias("temperature")
    )
    return SERIES.neighbour_check(seen, radius_km)


def match_sites_to_locations(spark: SparkSession, folder: str, radius_km: float = 1.0) -> DataFrame:
    """The configured place behind each site in a warehouse of history and topic."""
    return SERIES.configured_places(facts(history_then_topic(spark, folder)), read_table(spark, folder, "locations"), radius_km)
