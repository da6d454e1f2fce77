"""Work on tables that are already loaded: merging files, adding measures, archiving months, undoing batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_values as J
from skyledger.operators.validate import parse
from skyledger.plans.load import run_together
from skyledger.plans.warehouse import FACT_TABLE, RAW_TABLE, TABLES, State, Warehouse
from skyledger.sources.topic import read_messages

#: Files below this size are merged, into files of about the second size.
SMALL_FILE = 32 << 20
MERGED_FILE = 128 << 20


@dataclass(frozen=True)
class Merged:
    """One table's visible rows, and the data files that hold them before and after."""

    table: str
    rows: int
    files_before: int
    files_after: int


def folders_in_use(state: State) -> int:
    """The most batch folders that any table is read from."""
    return max(map(len, state.folders.values()), default=0)


def compact(
    wh: Warehouse, small: int = SMALL_FILE, merged: int = MERGED_FILE,
    after_write: Callable[[str], None] | None = None, parallel: int = 4,
) -> list[Merged]:
    """Merge the small files of every table, without changing what readers see.

    Folders with small files are rewritten into a new one, and one commit puts the new
    folders of all tables in the place of the old. Until then readers see the old files,
    also if the work stops part-way; running it again then completes it. The old files
    stay for readers that began before. No table gets more files, and one with two or
    more small files gets fewer. ``after_write(table)`` is called after each table.
    """
    state = wh.state()
    batch_id = wh.begin(state)
    files = {table: {b: wh.files(table, b) for b in state.folders.get(table, [])} for table in TABLES}
    folders, written = dict(state.folders), []

    def rewrite(table: str) -> None:
        chosen = {b: sizes for b, sizes in files[table].items() if min(sizes, default=0) < small}
        sizes = [size for folder in chosen.values() for size in folder]
        target = min(len(sizes) - 1, ceil(sum(sizes) / merged))
        rows = wh.read(table, list(chosen))
        expected = rows.count()
        written.append(table)
        wh.write(table, rows.coalesce(max(1, target)), batch_id)
        if wh.read(table, [batch_id]).count() != expected:
            raise RuntimeError(f"{table}: merged files don't hold {expected} rows")
        folders[table] = [b for b in state.folders[table] if b not in chosen] + [batch_id]
        if after_write:
            after_write(table)

    due = [t for t in TABLES if sum(size < small for sizes in files[t].values() for size in sizes) > 1]
    try:
        run_together([lambda table=table: rewrite(table) for table in due], parallel)
        if due:
            # Merged facts count as measured only if all of them were.
            old = set(state.folders.get(FACT_TABLE, [])) - set(folders.get(FACT_TABLE, []))
            measured = [b for b in state.measured if b not in old] + [batch_id] * bool(old and old <= set(state.measured))
            state = wh.publish(replace(state, folders=folders, measured=measured, newest_batch=batch_id))
    except BaseException:
        for table in written:
            wh.remove_own(f"{wh.path(table)}/batch_id={batch_id}")
        raise
    return [
        Merged(
            table, wh.read(table, state=state).agg(F.count(F.lit(1))).first()[0],
            sum(map(len, files[table].values())), sum(len(wh.files(table, b)) for b in state.folders.get(table, [])),
        )
        for table in TABLES
    ]


def add_rain_and_gusts(wh: Warehouse, messages: DataFrame) -> None:
    """Give the facts ``rain_1h`` and ``wind_gust``, which the load leaves out.

    Rain is in the message alone, so raw rows are joined with ``messages`` (the topic) by
    partition and offset; gusts are in the raw table's wind text. A value that is absent,
    null or not a JSON number is null. Only facts without the two measures are rewritten,
    in one commit, so running it again changes nothing. Archived facts stay as they are.
    """
    state = wh.state()
    due = [b for b in state.folders.get(FACT_TABLE, []) if b not in state.measured]
    if not due:
        return
    facts = wh.read(FACT_TABLE, due).drop("rain_1h", "wind_gust")
    raw = wh.read(RAW_TABLE, state=state).select("id", "partition", "offset", J.as_number(J.member(J.parse_strict(F.col("wind")), "$.gust")).alias("wind_gust"))
    bodies = parse(read_messages(messages))
    rain = bodies.select("partition", "offset", J.as_number(J.member(F.col("payload"), "$.rain['1h']")).alias("rain_1h")).where("rain_1h IS NOT NULL")
    measures = raw.join(rain, ["partition", "offset"], "left").select(F.col("id").alias("weather_id"), "rain_1h", "wind_gust")
    batch_id = wh.begin(state)
    try:
        wh.write(FACT_TABLE, facts.join(measures, "weather_id", "left"), batch_id)
        folders = {**state.folders, FACT_TABLE: [b for b in state.folders[FACT_TABLE] if b not in due] + [batch_id]}
        wh.publish(replace(state, folders=folders, measured=[*state.measured, batch_id], newest_batch=batch_id))
    except BaseException:
        wh.remove_own(f"{wh.path(FACT_TABLE)}/batch_id={batch_id}")
        raise


def archive_months(wh: Warehouse, before: date, after_write: Callable[[str], None] | None = None) -> None:
    """Move raw rows and facts stamped before ``before``, the first day of a month, to the archive.

    The archive keeps one folder for each month; ``Warehouse.read_all`` reads it together
    with the table. Rows without a date stay, and so do dimensions and rejects. Only
    folders that hold old rows are rewritten, and one commit moves everything, so readers
    find each row once at any time. Later loads continue the keys and recognise archived
    messages. ``after_write(table)`` is called after each table.
    """
    if before.day != 1:
        raise ValueError(f"{before} is not the first day of a month")
    state = wh.state()
    archived = wh.begin(state)
    kept = {False: archived + 1, True: archived + 2}  # facts with added measures stay apart
    old = F.coalesce(F.col("date_downloads") < F.lit(before), F.lit(False))
    folders, measured, written = dict(state.folders), state.measured, []

    def write(table: str, rows: DataFrame, batch_id: int) -> None:
        written.append(f"{wh.path(table)}/batch_id={batch_id}")
        wh.write(table, rows, batch_id)
        folders[table] = [*folders.get(table, []), batch_id]

    try:
        for table in (RAW_TABLE, FACT_TABLE):
            due = [r.batch_id for r in wh.read(table, state=state).where(old).select("batch_id").distinct().collect()]
            if not due:
                continue
            folders[table] = [b for b in folders[table] if b not in due]
            months = wh.read(table, due).where(old).withColumn("month", F.date_format("date_downloads", "yyyy-MM"))
            write(f"{table}_archive", months.hint("rebalance", "month"), archived)
            for has_measures, batch_id in kept.items():
                group = [b for b in due if (b in state.measured) == has_measures]
                if group:
                    write(table, wh.read(table, group).where(~old), batch_id)
            if after_write:
                after_write(table)
        if written:
            if kept[True] in folders.get(FACT_TABLE, []):
                measured = [*measured, kept[True]]
            wh.publish(replace(state, folders=folders, measured=measured, newest_batch=max(kept.values())))
    except BaseException:
        for path in written:
            wh.remove_own(path)
        raise


def rows_by_month(wh: Warehouse) -> DataFrame:
    """``month`` ('none' without a date), ``archived``, and how many ``raw_rows`` and ``facts`` are there."""
    state = wh.state()
    parts = [
        wh.read(f"{table}{suffix}", state=state).select(
            F.coalesce(F.date_format("date_downloads", "yyyy-MM"), F.lit("none")).alias("month"), F.lit(bool(suffix)).alias("archived"),
            F.lit(int(table == RAW_TABLE)).alias("raw_rows"), F.lit(int(table == FACT_TABLE)).alias("facts"),
        )
        for table in (RAW_TABLE, FACT_TABLE) for suffix in ("", "_archive")
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("month", "archived").agg(F.sum("raw_rows").alias("raw_rows"), F.sum("facts").alias("facts"))


def roll_back(wh: Warehouse, version: int) -> None:
    """Let every table stand as in an earlier version, keys and loaded batches included.

    It is one commit: readers see all of it or none. Batches undone can be loaded again.
    """
    latest, earlier = wh.state(), wh.state(version)
    wh.publish(replace(earlier, version=latest.version, newest_batch=latest.newest_batch))
