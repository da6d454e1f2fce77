"""The star-schema load: messages -> raw table and rejects -> nine dimensions -> facts.

One function, ``load_messages``, loads a batch of topic records; backfills,
repeated batches and streaming micro-batches all call it. ``load_raw_rows``
loads rows an earlier loader already landed in the raw table.

Plan of a message batch, with one shuffle of the message payload:

1. Redelivered records are recognised by ``(partition, offset)``: landed keys
   within this batch's offset ranges, if any, are unioned in as markers, and the rows are hash-partitioned by ``(partition, offset
   bucket)``. Inside that partitioning one window drops copies and records
   already landed, the body is parsed and validated once, and a second window
   counts accepted records within the bucket.
2. That result is written to a staging folder, which cuts the lineage: the
   raw table, rejects, the nine dimensions and the facts all read it back,
   column-pruned, instead of re-parsing JSON.
3. Raw ids are ``last raw id + bucket base + rank within bucket``; the bases come from a
   running total over one row per bucket. They are stored, and whoever reads the staged
   rows joins that small table, so the message texts are written only twice.
4. Each dimension groups its natural key (map-side partial aggregation, so a
   hot place costs nothing extra), anti-joins the existing members and numbers
   the new ones by first arrival.
5. Facts join each dimension, or a per-batch lookup of it where it has many older members;
   adaptive execution broadcasts them when their size allows.
6. The load log is written last and commits the batch. If another load committed in the
   meantime, steps 3 to 6 are done again on top of it, with the messages as staged.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import INGEST_ZONE
from skyledger.operators.dimensions import DIMENSIONS, Dimension, new_members
from skyledger.operators.facts import fact_rows, lookup, resolve_keys
from skyledger.operators.observations import OBSERVATION_COLUMNS
from skyledger.operators.raw import with_raw_checks
from skyledger.operators.sequence import DEFAULT_BUCKET_WIDTH, bucket_bases, number_rows
from skyledger.operators.stamp import stamp_ingest_time
from skyledger.operators.repair import Repair, mend
from skyledger.operators.validate import inspect, inspect_payload, parse, raw_texts
from skyledger.plans.warehouse import (
    ANSWERS_TABLE,
    COUNTED_TABLES,
    FACT_TABLE,
    ISSUES_TABLE,
    RAW_TABLE,
    REJECTS_TABLE,
    TABLES,
    ConcurrentCommit,
    State,
    Warehouse,
    _now,
)
from skyledger.schemas import RAW_COLUMNS, REQUIRED_FIELDS
from skyledger.sources.topic import shuffle_partitions

#: Dimensions with up to so many older members are joined whole, as they are a few MB at most.
FEW_MEMBERS = 50_000


@dataclass
class LoadResult:
    batch_id: int | None
    skipped: bool
    counts: dict[str, int]


def _count(df: DataFrame, name: str, key: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(key).cast("string").alias("largest")), obs


class _Batch:
    """Bookkeeping of one load attempt."""

    def __init__(self, wh: Warehouse, source_id: str, source_batch_id: int, load_ts: datetime | None,
                 after_write: Callable[[str], None] | None, state: State | None = None):
        self.wh = wh
        self.source_id = source_id
        self.source_batch_id = source_batch_id
        self.load_ts = load_ts or _now()
        self.after_write = after_write
        self.staged: list[str] = []
        self._begin(state or wh.state())

    def _begin(self, state: State) -> None:
        self.state = state
        self.batch_id = self.wh.begin(state)
        self.counts: dict[str, tuple[int, int | None, int | None]] = {}
        self.about: dict[str, object] = {}  # what the load log keeps of the batch as a whole
        self.written: list[str] = []

    def start_over(self) -> None:
        """Drop the rows written so far and go on from the latest version; staged rows stay."""
        self._remove_written()
        self._begin(self.wh.state())

    def _remove_written(self) -> None:
        for table in self.written:
            self.wh.remove_own(f"{self.wh.path(table)}/batch_id={self.batch_id}")

    def write(self, table: str, df: DataFrame, key_start: int | None = None) -> int:
        """Append the batch's rows to a table; with ``key_start``, log the largest key written.

        The key is the table's first column.
        """
        counted, obs = _count(df, table, TABLES[table].split()[0])
        self.written.append(table)
        self.wh.write(table, counted, self.batch_id)
        seen = obs.get or {}
        n, largest = int(seen.get("rows", 0)), seen.get("largest")
        self.counts[table] = (n, None if key_start is None else max(key_start, int(largest or 0)), None)
        if self.after_write:
            self.after_write(table)
        return n

    def staging(self) -> str:
        """A new folder for this attempt's working tables."""
        self.staged.append(self.wh.staging(self.batch_id))
        return self.staged[-1]

    def __enter__(self) -> _Batch:
        return self

    def __exit__(self, failed, *_) -> None:
        """Remove this attempt's working tables and, if it failed, the rows it wrote."""
        for path in self.staged:
            self.wh.remove_own(path)
        if failed:
            self._remove_written()

    def set_marks(self, table: str, last_key: int | None = None, high_water: int | None = None) -> None:
        n, k, h = self.counts.get(table, (0, None, None))
        self.counts[table] = (n, k if last_key is None else last_key, h if high_water is None else high_water)

    def visible(self, table: str) -> DataFrame:
        return self.wh.read(table, state=self.state)

    def with_current(self, table: str) -> DataFrame:
        return self.wh.read(table, [*self.state.folders.get(table, []), self.batch_id])

    def commit(self) -> LoadResult:
        for table in COUNTED_TABLES:
            self.counts.setdefault(table, (0, None, None))
        self.wh.commit(self.state, self.source_id, self.source_batch_id, self.batch_id, self.counts, self.load_ts, **self.about)
        return LoadResult(self.batch_id, False, {t: n for t, (n, _, _) in self.counts.items()})


def bucket_width_for(records: int, partitions: int, max_width: int = DEFAULT_BUCKET_WIDTH) -> int:
    """Offset bucket width giving about four buckets per shuffle partition.

    More buckets than partitions keep the hash spread even; the width is
    capped so no bucket exceeds ``max_width`` records, and the bucket table
    stays at about ``4 * partitions`` rows.
    """
    return int(max(1, min(max_width, -(-records // (4 * max(partitions, 1))))))


def stage_messages(
    messages: DataFrame,
    landed: DataFrame,
    zone: str = INGEST_ZONE,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    partitions: int | None = None,
) -> DataFrame:
    """Deduplicate, validate, stamp and rank a batch of records (lazy; see module docs).

    ``landed`` holds ``(partition, offset)`` of records loaded before. Output:
    one row per new record with ``reason``, ``_bucket`` and ``_local`` (rank of
    an accepted record among accepted records of its bucket), the raw-table
    texts, typed values and, for rejected records, the original value.
    """
    rows = messages.select("partition", "offset", "value", "timestamp", F.lit(1).alias("_src"))
    marks = landed.select(
        "partition", "offset", F.lit(None).cast("binary").alias("value"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.lit(0).alias("_src"),
    )
    both = rows.unionByName(marks).withColumn("_bucket", F.floor(F.col("offset") / F.lit(bucket_width)))
    # An explicit count: adaptive execution must not coalesce this shuffle,
    # since the JSON parsing runs after it.
    n = partitions or shuffle_partitions(messages.sparkSession, messages.count())
    clustered = both.repartition(n, "partition", "_bucket")
    per_record = Window.partitionBy("partition", "_bucket", "offset").orderBy("_src")
    fresh = clustered.withColumn("_rn", F.row_number().over(per_record)).where(
        (F.col("_rn") == 1) & (F.col("_src") == 1)
    )
    checked = stamp_ingest_time(inspect(fresh), zone)
    accepted = F.col("reason").isNull()
    running = Window.partitionBy("partition", "_bucket").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = checked.withColumn("_local", F.when(accepted, F.sum(accepted.cast("long")).over(running)))
    texts = raw_texts(F.col("payload"))
    return ranked.select(
        "partition", "offset", "timestamp", "_bucket", "_local", "reason",
        F.when(~accepted, F.col("value")).alias("value"),
        "date_downloads", "time_downloads",
        *[F.when(accepted, texts[k]).alias(f"raw_{k}") for k in REQUIRED_FIELDS],
        *OBSERVATION_COLUMNS,
    )


def staged_bases(staged: DataFrame, raw_last: int) -> DataFrame:
    """The raw id before the first accepted record of each bucket, following ``raw_last``."""
    sizes = staged.where(F.col("reason").isNull()).groupBy("partition", "_bucket").agg(F.max("_local").alias("_n"))
    return bucket_bases(sizes, ["partition", "_bucket"], "_n", raw_last)


def number_staged(staged: DataFrame, bases: DataFrame) -> DataFrame:
    """Accepted staged records with dense raw ids in (partition, offset) order."""
    accepted = staged.where(F.col("reason").isNull())
    return accepted.join(bases, ["partition", "_bucket"]).withColumn("id", F.col("_base") + F.col("_local"))


def _offset_ranges(messages: DataFrame) -> DataFrame:
    return messages.groupBy("partition").agg(
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"), F.unix_micros(F.max("timestamp")).alias("newest"),
    )


def _landed_keys(batch: _Batch, ranges: list) -> DataFrame:
    """``(partition, offset)`` of landed records that lie within the batch's offset ranges.

    The load log knows what was landed from each partition, so a batch of new records reads nothing.
    """
    overlap = F.lit(False)
    found = False
    for r in ranges:
        first, last = batch.state.offsets.get(str(r["partition"]), (1, 0))
        if max(first, r["min_offset"]) <= min(last, r["max_offset"]):
            overlap |= (F.col("partition") == r["partition"]) & F.col("offset").between(r["min_offset"], r["max_offset"])
            found = True
    if not found:
        return batch.wh.spark.createDataFrame([], "partition int, offset bigint")
    landed = batch.wh.read_all(RAW_TABLE, batch.state), batch.visible(REJECTS_TABLE)
    raw, rejects = (rows.where(overlap).select("partition", "offset") for rows in landed)
    return raw.unionByName(rejects)


def run_together(tasks: list[Callable[[], object]], parallel: int = 1) -> None:
    """Run independent writes, up to ``parallel`` as concurrent Spark jobs; re-raise the first failure.

    Small dimension writes are latency-bound (a few short stages each), so
    running several at once shortens small and streaming batches; on large
    batches they share the executors instead of queueing.
    """
    if parallel <= 1:
        for task in tasks:
            task()
        return
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for future in [pool.submit(t) for t in tasks]:
            future.result()


def _members_for(batch: _Batch, dim: Dimension, obs: DataFrame) -> DataFrame:
    """The members among which the batch's facts find theirs.

    Only where most members are older than the batch, and many, is it worth another pass
    over the observations to leave out those that they don't use.
    """
    members = batch.with_current(dim.table)
    older, added = batch.state.key(dim.table), batch.counts[dim.table][0]
    return members if older <= max(added, FEW_MEMBERS) else lookup(dim, members, obs)


def _load_star(
    batch: _Batch,
    obs: DataFrame,
    fact_id: Callable[[DataFrame, int], DataFrame],
    also: list[Callable[[], object]] | None = None,
    parallel: int = 1,
) -> None:
    """Extend the nine dimensions from ``obs`` and append their facts.

    The dimension writes (and any ``also`` writes) do not depend on each other
    and run as concurrent jobs; the fact load follows once all are written.
    """
    sys_ts = F.lit(batch.load_ts.isoformat(sep=" ")).cast("timestamp_ntz")  # text, so no time zone applies

    def extend(dim: Dimension) -> None:
        start = batch.state.key(dim.table)
        added = new_members(dim, obs, batch.visible(dim.table), start).withColumn("sys_ts", sys_ts)
        batch.write(dim.table, added, key_start=start)

    # Plans are made inside the tasks: for small batches that takes as long as running them.
    run_together([*(also or []), *[partial(extend, dim) for dim in DIMENSIONS]], parallel)
    lookups = {dim.table: _members_for(batch, dim, obs) for dim in DIMENSIONS}
    fact_start = batch.state.key(FACT_TABLE)
    facts = fact_id(resolve_keys(obs, lookups), fact_start).withColumn("sys_ts", sys_ts)
    batch.write(FACT_TABLE, facts, key_start=fact_start)


def load_messages(
    wh: Warehouse,
    messages: DataFrame,
    source_id: str,
    source_batch_id: int,
    zone: str = INGEST_ZONE,
    load_ts: datetime | None = None,
    bucket_width: int | None = None,
    after_write: Callable[[str], None] | None = None,
    star: bool = True,
    parallel_writes: int = 4,
) -> LoadResult:
    """Load one batch of topic records (``value, partition, offset, timestamp``).

    Skipped when ``(source_id, source_batch_id)`` is already in the load log.
    ``after_write(table)`` is called after each table write (progress hook).
    With ``star`` false only the raw table and rejects are written.
    ``parallel_writes`` bounds how many independent table writes run at once.

    Several loads may run at the same time, from one application or many. Whoever
    commits later numbers its rows after the others', so every key stays unique.
    """
    state = wh.state()
    if state.logged(source_id, source_batch_id):
        return LoadResult(None, True, {})
    with _Batch(wh, source_id, source_batch_id, load_ts, after_write, state) as batch:
        return _load_messages(batch, messages, zone, bucket_width, star, parallel_writes)


def _load_messages(
    batch: _Batch, messages: DataFrame, zone: str, bucket_width: int | None, star: bool, parallel_writes: int
) -> LoadResult:
    spark = batch.wh.spark
    ranges = _offset_ranges(messages).collect()
    records = sum(r["records"] for r in ranges)
    partitions = shuffle_partitions(spark, records)
    width = bucket_width or bucket_width_for(records, partitions)
    staged = landed = None
    while not batch.state.logged(batch.source_id, batch.source_batch_id):
        known = [batch.state.offsets.get(str(r["partition"])) for r in ranges]
        if staged is None or known != landed:  # others may have landed the same records
            path, landed = batch.staging(), known
            stage_messages(messages, _landed_keys(batch, ranges), zone, width, partitions).write.parquet(path)
            staged = spark.read.parquet(path)
        try:
            return _load_staged(batch, staged, ranges, star, parallel_writes)
        except ConcurrentCommit:
            batch.start_over()
    return LoadResult(None, True, {})


def _load_staged(batch: _Batch, staged: DataFrame, ranges: list, star: bool, parallel_writes: int) -> LoadResult:
    """Number staged records after the latest keys, write them to all tables and commit."""
    spark = batch.wh.spark
    bases_path = batch.staging()
    rejects = staged.where(F.col("reason").isNotNull()).select("value", "partition", "offset", "timestamp", "reason")
    raw_last = batch.state.key(RAW_TABLE)
    staged_bases(staged, raw_last).write.parquet(bases_path)
    numbered = number_staged(staged, spark.read.parquet(bases_path))
    raw = numbered.select(
        "id", "date_downloads", "time_downloads",
        *[F.col(f"raw_{k}").alias(k) for k in RAW_COLUMNS if k not in ("id", "date_downloads", "time_downloads")],
        "partition", "offset",
    )
    landing = [
        lambda: batch.write(REJECTS_TABLE, rejects),
        lambda: batch.write(RAW_TABLE, raw, key_start=raw_last),
    ]
    if star:
        obs = numbered.select("id", "date_downloads", "time_downloads", *OBSERVATION_COLUMNS)
        # Raw ids of a message batch are dense and every accepted record yields a
        # fact, so fact ids follow from raw ids without another numbering pass.
        _load_star(batch, obs, lambda resolved, start: fact_rows(
            resolved, F.lit(start) + F.col("id") - F.lit(raw_last)), also=landing, parallel=parallel_writes)
        accepted = batch.counts[RAW_TABLE][0]
        batch.set_marks(FACT_TABLE, high_water=raw_last + accepted if accepted else batch.state.mark())
    else:
        run_together(landing, parallel_writes)
    batch.about = {
        "offsets": {r["partition"]: (r["min_offset"], r["max_offset"]) for r in ranges},
        "records": staged.count(),
        "newest_record_at": max((r["newest"] for r in ranges), default=None),
    }
    return batch.commit()


def load_raw_rows(
    wh: Warehouse,
    raw_rows: DataFrame,
    source_id: str,
    source_batch_id: int,
    load_ts: datetime | None = None,
    land: bool = True,
    after_write: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load raw-table rows (``RAW`` columns, ids already given) into the star schema.

    With ``land`` the rows are also appended to the raw table. Only rows above
    the fact high-water mark are considered. Unusable rows get no fact and no
    dimension member; they are reported in ``raw_issues`` with their problems.
    """
    state = wh.state()
    if state.logged(source_id, source_batch_id):
        return LoadResult(None, True, {})
    with _Batch(wh, source_id, source_batch_id, load_ts, after_write, state) as batch:
        return _load_raw_rows(batch, raw_rows, land)


def _load_raw_rows(batch: _Batch, raw_rows: DataFrame, land: bool) -> LoadResult:
    spark = batch.wh.spark
    if land:
        landed = raw_rows.select(*RAW_COLUMNS, F.lit(None).cast("int").alias("partition"),
                                 F.lit(None).cast("bigint").alias("offset"))
        raw_max = raw_rows.agg(F.max("id")).first()[0]
        batch.write(RAW_TABLE, landed)
        batch.set_marks(RAW_TABLE, last_key=max(batch.state.key(RAW_TABLE), int(raw_max or 0)))
    mark = batch.state.mark()
    pending = raw_rows.where(F.col("id") > F.lit(mark))
    staged_path = batch.staging()
    with_raw_checks(pending).select(
        "id", "date_downloads", "time_downloads", "usable", "problems", *OBSERVATION_COLUMNS
    ).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    issues = staged.where(~F.col("usable")).select("id", "problems")
    obs = staged.where("usable").select("id", "date_downloads", "time_downloads", *OBSERVATION_COLUMNS)
    _load_star(batch, obs, lambda resolved, start: fact_rows(
        number_rows(resolved, ["id"], "_fact_id", start=start), F.col("_fact_id")),
        also=[lambda: batch.write(ISSUES_TABLE, issues)])
    top = staged.where("usable").agg(F.max("id")).first()[0]
    batch.set_marks(FACT_TABLE, high_water=max(mark, int(top or 0)))
    return batch.commit()


def load_missed_answers(
    wh: Warehouse,
    answers: DataFrame,
    source_id: str,
    source_batch_id: int,
    zone: str = INGEST_ZONE,
    load_ts: datetime | None = None,
    after_write: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load fetched observations that never reached the topic (``API_RESPONSES`` columns).

    Successful answers whose body is a valid observation are looked up in the facts by
    coordinates and time. Those not found are loaded like messages, in the order of
    ``response_id`` and stamped with the time of the request; several that agree in all
    three count once. ``raw_answers`` keeps which answer each raw row came from. Loading
    the same answers again therefore adds nothing.
    """
    state = wh.state()
    if state.logged(source_id, source_batch_id):
        return LoadResult(None, True, {})
    with _Batch(wh, source_id, source_batch_id, load_ts, after_write, state) as batch:
        return _load_missed_answers(batch, answers, zone)


def _load_missed_answers(batch: _Batch, answers: DataFrame, zone: str) -> LoadResult:
    spark = batch.wh.spark
    good = answers.where("status = 200").dropDuplicates(["response_id"]).select(
        "response_id", F.col("body").cast("binary").alias("value"), F.col("requested_at").alias("timestamp")
    )
    checked = stamp_ingest_time(inspect(good), zone).where(F.col("reason").isNull())
    texts = raw_texts(F.col("payload"))
    checked_path, missed_path = batch.staging(), batch.staging()
    checked.select(
        "response_id", "timestamp", "date_downloads", "time_downloads", *[texts[k].alias(f"raw_{k}") for k in REQUIRED_FIELDS], *OBSERVATION_COLUMNS
    ).write.parquet(checked_path)
    stored = spark.read.parquet(checked_path)

    place_and_time = ["coord_lon", "coord_lat", "dt"]
    landed = batch.wh.read_all(FACT_TABLE, batch.state).select(*[F.col(c).alias(k) for c, k in zip(("longitude", "latitude", "time_calculation"), place_and_time)])
    first = stored.groupBy(*place_and_time).agg(F.min("response_id").alias("response_id")).join(landed, place_and_time, "left_anti")
    raw_last = batch.state.key(RAW_TABLE)
    ids = number_rows(first.select("response_id").checkpoint(), ["response_id"], "id", start=raw_last)
    stored.join(ids, "response_id").write.parquet(missed_path)
    missed = spark.read.parquet(missed_path)

    _append_observations(batch, missed, also=[lambda: batch.write(ANSWERS_TABLE, missed.select("id", "response_id"))])
    return batch.commit()


def _append_observations(batch: _Batch, rows: DataFrame, also: list[Callable[[], object]] | None = None) -> int:
    """Write stored observations, whose ids follow the largest raw id, to the raw table, dimensions and facts."""
    raw_last = batch.state.key(RAW_TABLE)
    raw = rows.select(
        "id", "date_downloads", "time_downloads",
        *[F.col(f"raw_{k}").alias(k) for k in RAW_COLUMNS if k not in ("id", "date_downloads", "time_downloads")],
        *[c for c in ("partition", "offset") if c in rows.columns],
    )
    obs = rows.select("id", "date_downloads", "time_downloads", *OBSERVATION_COLUMNS)
    _load_star(
        batch, obs, lambda resolved, start: fact_rows(resolved, F.lit(start) + F.col("id") - F.lit(raw_last)),
        also=[lambda: batch.write(RAW_TABLE, raw, key_start=raw_last), *(also or [])], parallel=4,
    )
    added = batch.counts[RAW_TABLE][0]
    batch.set_marks(FACT_TABLE, high_water=raw_last + added if added else batch.state.mark())
    newest = rows.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    batch.about = {"records": added, "newest_record_at": newest}
    return added


def load_repaired_rejects(
    wh: Warehouse,
    source_id: str,
    source_batch_id: int,
    repair: Repair | None = None,
    zone: str = INGEST_ZONE,
    load_ts: datetime | None = None,
    after_write: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load rejected messages that are usable once ``repair`` has mended them.

    They leave the rejects in the same commit that adds them to the other tables, with the
    next raw ids in (partition, offset) order. All other rejects stay as they are, so
    loading again with the same repair adds nothing.
    """
    state = wh.state()
    if state.logged(source_id, source_batch_id):
        return LoadResult(None, True, {})
    with _Batch(wh, source_id, source_batch_id, load_ts, after_write, state) as batch:
        return _load_repaired_rejects(batch, repair or Repair(), zone)


def _load_repaired_rejects(batch: _Batch, repair: Repair, zone: str) -> LoadResult:
    spark = batch.wh.spark
    rejects = batch.visible(REJECTS_TABLE)
    objects = parse(rejects.drop("reason", "batch_id")).where("is_object").drop("is_object")
    usable = stamp_ingest_time(inspect_payload(mend(objects, repair)), zone).where(F.col("reason").isNull())
    texts = raw_texts(F.col("payload"))
    checked_path, mended_path = batch.staging(), batch.staging()
    key = ["partition", "offset"]
    usable.select(
        *key, "timestamp", "date_downloads", "time_downloads", *[texts[k].alias(f"raw_{k}") for k in REQUIRED_FIELDS], *OBSERVATION_COLUMNS
    ).write.parquet(checked_path)
    stored = spark.read.parquet(checked_path)
    ids = number_rows(stored.select(*key), ["offset"], "id", start=batch.state.key(RAW_TABLE), leading=["partition"])
    stored.join(ids, key).write.parquet(mended_path)
    mended = spark.read.parquet(mended_path)
    if _append_observations(batch, mended):
        batch.write(REJECTS_TABLE, rejects.join(mended.select(*key), key, "left_anti"))
        batch.counts[REJECTS_TABLE] = (0, None, None)  # rewritten, with none added
        batch.about["replaced"] = {REJECTS_TABLE: [batch.batch_id]}
    return batch.commit()
