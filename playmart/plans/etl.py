"""Warehouse jobs: reset, load staging, build the star, and the whole run.

Each job works on a :class:`~playmart.operators.warehouse.Warehouse` and
returns a small report DataFrame (one row per table or step), built on
the driver from counts; the data itself never passes through the driver.

Loads:

* ``load_log_staging`` / ``load_song_staging`` are all or nothing: one
  rejected line fails the load and nothing is appended.
* ``load_log_quarantine`` / ``load_song_quarantine`` append the accepted
  lines and set the rejected ones aside in the ``quarantine`` table.

Every load parses each line once, materialises the parse with a reliable
written table in the shared checkpoint folder (so the reject check, the
numbering and the write see the same rows even if an executor is lost), and numbers ``event_id`` above
the table's current maximum.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.identity import stabilize, with_identity
from playmart.operators.warehouse import Warehouse
from playmart.plans import star
from playmart.schemas import (
    LOG_FIELDS,
    QUARANTINE,
    SONG_FIELDS,
    STAGING_EVENTS,
    STAGING_SONGS,
    WAREHOUSE_TABLES,
    spec,
)
from playmart.sources import json_load as jl
from playmart.sources.tables import read_json_lines

STEP_ORDER = ("staging_events", "staging_songs") + star.STAR_BUILDS


@dataclass
class StepResult:
    step: str
    status: str
    n_rows_added: int
    error: str | None = None
    elapsed_s: float = 0.0


def report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small report DataFrame from rows gathered on the driver."""
    return spark.createDataFrame(rows, schema)


# Schema management -------------------------------------------------------------


def reset_warehouse(wh: Warehouse) -> DataFrame:
    """Drop all seven tables, then create them empty; a missing table is no error.

    Returns step, action ('drop' or 'create'), table, status, n_rows_removed
    and the columns of each new table as 'name type'.
    """
    rows = []
    for s in WAREHOUSE_TABLES:
        removed = wh.count(s.name)
        wh.drop(s)
        rows.append((len(rows) + 1, "drop", s.name, "ok", removed, None))
    for s in WAREHOUSE_TABLES:
        wh.create(s)
        columns = [f"{name} {kind}" for name, kind in wh.table(s.name).dtypes]
        rows.append((len(rows) + 1, "create", s.name, "ok", 0, columns))
    return report(wh.spark, rows, "step int, action string, table string, status string, n_rows_removed bigint, columns array<string>")


def create_missing_tables(wh: Warehouse) -> DataFrame:
    """Create each missing warehouse table empty; existing tables stay untouched."""
    rows = []
    for s in WAREHOUSE_TABLES:
        created = wh.create(s)
        rows.append((s.name, created, wh.count(s.name)))
    return report(wh.spark, rows, "table string, created boolean, n_rows bigint")


# Loads ------------------------------------------------------------------------


def _append_numbered(wh: Warehouse, rows: DataFrame) -> DataFrame:
    # Numbering a stable input is deterministic, so the written rows and
    # the returned rows are the same without materialising them again.
    numbered = with_identity(rows, STAGING_EVENTS.identity, start=wh.next_id(STAGING_EVENTS))
    wh.append(numbered, STAGING_EVENTS, count=False)
    return numbered


def load_log_staging(wh: Warehouse, lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Load every log line into ``staging_events``, all or nothing.

    The mapping is checked before any line is read.  Returns the appended
    rows.  Raises :class:`~playmart.sources.json_load.LoadRejected` when
    any line is rejected; then nothing is appended.
    """
    paths = jl.mapping_paths(jsonpaths)
    wh.create(STAGING_EVENTS)
    parsed = stabilize(jl.parse_log_lines(lines, paths))
    rejects = jl.rejected(parsed, STAGING_EVENTS.name)
    if not rejects.isEmpty():
        raise jl.LoadRejected(f"staging_events: {rejects.count()} {jl.describe_rejects(rejects)}")
    return _append_numbered(wh, jl.accepted(parsed, LOG_FIELDS))


def load_song_staging(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Load every catalog line into ``staging_songs``, all or nothing."""
    wh.create(STAGING_SONGS)
    parsed = stabilize(jl.parse_song_lines(lines))
    rejects = jl.rejected(parsed, STAGING_SONGS.name)
    if not rejects.isEmpty():
        raise jl.LoadRejected(f"staging_songs: {rejects.count()} {jl.describe_rejects(rejects)}")
    rows = jl.accepted(parsed, SONG_FIELDS)
    wh.append(rows, STAGING_SONGS, count=False)
    return rows


def load_log_quarantine(wh: Warehouse, lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Append accepted log lines to staging; quarantine the rejected ones."""
    paths = jl.mapping_paths(jsonpaths)
    wh.create(STAGING_EVENTS)
    wh.create(QUARANTINE)
    parsed = stabilize(jl.parse_log_lines(lines, paths))
    wh.append(jl.rejected(parsed, STAGING_EVENTS.name), QUARANTINE, count=False)
    return _append_numbered(wh, jl.accepted(parsed, LOG_FIELDS))


def load_song_quarantine(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Append accepted catalog lines to staging; quarantine the rejected ones."""
    wh.create(STAGING_SONGS)
    wh.create(QUARANTINE)
    parsed = stabilize(jl.parse_song_lines(lines))
    wh.append(jl.rejected(parsed, STAGING_SONGS.name), QUARANTINE, count=False)
    rows = jl.accepted(parsed, SONG_FIELDS)
    wh.append(rows, STAGING_SONGS, count=False)
    return rows


def load_json_files(wh: Warehouse, log_folder: str, song_folder: str, jsonpaths: DataFrame) -> DataFrame:
    """Load every file below two folders, rejected lines set aside, and build the star tables."""
    load_log_quarantine(wh, read_json_lines(wh.spark, log_folder), jsonpaths)
    load_song_quarantine(wh, read_json_lines(wh.spark, song_folder))
    return build_star(wh)


# Star build ---------------------------------------------------------------------


def append_star_table(wh: Warehouse, name: str) -> int:
    """Append one star table built from the stored staging tables."""
    s = spec(name)
    wh.create(s)
    events, catalog = wh.table(STAGING_EVENTS.name), wh.table(STAGING_SONGS.name)
    start = wh.next_id(s) if s.identity else 0
    rows = star.build(name, events, catalog, start_id=start)
    return wh.append(rows, s)


def build_star(wh: Warehouse) -> DataFrame:
    """Append songplay, users, songs, artists and times, in that order.

    A failing step raises; the tables appended before it keep their rows.
    """
    rows = [(name, append_star_table(wh, name)) for name in star.STAR_BUILDS]
    return report(wh.spark, rows, "table string, n_rows_added bigint")


def _run_steps(wh: Warehouse, steps: list, on_error: str) -> DataFrame:
    """Run named steps in order; report step, status, rows added, error, seconds."""
    if on_error not in ("raise", "continue"):
        raise ValueError("on_error must be 'raise' or 'continue'")
    results = []
    for name, fn in steps:
        t0 = time.time()
        before = wh.count(name)
        try:
            fn()
            results.append(StepResult(name, "ok", wh.count(name) - before, None, time.time() - t0))
        except Exception as exc:
            if on_error == "raise":
                raise
            results.append(StepResult(name, "failed", 0, str(exc).splitlines()[0][:500], time.time() - t0))
    return report(
        wh.spark,
        [(r.step, r.status, r.n_rows_added, r.error, r.elapsed_s) for r in results],
        "step string, status string, n_rows_added bigint, error string, elapsed_s double",
    )


def _load_steps(wh: Warehouse, log_lines: DataFrame, jsonpaths: DataFrame, song_lines: DataFrame) -> list:
    return [
        ("staging_events", lambda: load_log_staging(wh, log_lines, jsonpaths)),
        ("staging_songs", lambda: load_song_staging(wh, song_lines)),
    ]


def load_staging(
    wh: Warehouse, log_lines: DataFrame, jsonpaths: DataFrame, song_lines: DataFrame, on_error: str = "raise"
) -> DataFrame:
    """Append the raw log, then the raw catalog, to staging; each load all or nothing."""
    wh.create(STAGING_EVENTS)
    wh.create(STAGING_SONGS)
    return _run_steps(wh, _load_steps(wh, log_lines, jsonpaths, song_lines), on_error)


def load_deliveries(wh: Warehouse, log_lines: DataFrame, song_lines: DataFrame, jsonpaths: DataFrame) -> DataFrame:
    """Append deliveries of raw lines to staging in the order of their ``delivered_at``.

    Of each delivery first the log, then the catalog is loaded, each all or
    nothing.  A load with a rejected line adds nothing, and the next ones
    still run.  Files that come again are loaded again.  Returns
    delivered_at, table, status ('ok' or 'failed'), n_rows_added and
    n_rows_after; a table that a delivery has no lines for gives no row.
    """
    loads = {
        STAGING_EVENTS.name: (log_lines, lambda lines: load_log_staging(wh, lines, jsonpaths)),
        STAGING_SONGS.name: (song_lines, lambda lines: load_song_staging(wh, lines)),
    }
    # One row per delivery and table, however many lines it has.
    times = [lines.select("delivered_at", F.lit(name).alias("table")).distinct() for name, (lines, _) in loads.items()]
    rows, counts = [], {name: wh.count(name) for name in loads}
    for delivered_at, name in reduce(DataFrame.union, times).orderBy("delivered_at", "table").collect():
        lines, load = loads[name]
        try:
            load(lines.where(F.col("delivered_at") == delivered_at))
            status = "ok"
        except jl.LoadRejected:
            status = "failed"
        before, counts[name] = counts[name], wh.count(name)
        rows.append((delivered_at, name, status, counts[name] - before, counts[name]))
    return report(wh.spark, rows, "delivered_at bigint, table string, status string, n_rows_added bigint, n_rows_after bigint")


def run_etl(
    wh: Warehouse,
    log_lines: DataFrame,
    jsonpaths: DataFrame,
    song_lines: DataFrame,
    on_error: str = "raise",
) -> DataFrame:
    """Load both staging tables, then append the five star tables; no reset.

    ``on_error="raise"`` stops at the first failed step; ``"continue"``
    records the failure and runs the next steps.  Returns step, status,
    n_rows_added (and the error text and elapsed seconds).
    """
    for s in WAREHOUSE_TABLES:
        wh.create(s)
    build_steps = [(name, (lambda n=name: append_star_table(wh, n))) for name in star.STAR_BUILDS]
    return _run_steps(wh, _load_steps(wh, log_lines, jsonpaths, song_lines) + build_steps, on_error)


def warehouse_summary(wh: Warehouse) -> DataFrame:
    """Row count of each of the seven tables (0 for an empty or missing one)."""
    rows = [(s.name, wh.count(s.name)) for s in WAREHOUSE_TABLES]
    return report(wh.spark, rows, "table string, n_rows bigint")


def preview_tables(wh: Warehouse, n: int = 5) -> DataFrame:
    """The row count and ``n`` rows, as JSON, of each of the seven stored tables.

    An empty table has one row without a record.
    """
    shown = []
    for s in WAREHOUSE_TABLES:
        rows = wh.count(s.name)
        options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
        records = wh.table(s.name).limit(n) if rows else wh.spark.range(1)
        record = F.to_json(F.struct(*s.columns), options) if rows else F.lit(None).cast("string")
        shown.append(records.select(F.lit(s.name).alias("table"), F.lit(rows).cast("bigint").alias("n_rows"), record.alias("record")))
    return reduce(DataFrame.union, shown)
