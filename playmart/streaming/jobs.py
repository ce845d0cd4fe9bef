"""Structured Streaming jobs over arriving log files.

Each job reads a folder (or file) of Parquet with a file-stream source,
keeps its progress in a streaming checkpoint, and writes every
micro-batch through :class:`~playmart.operators.ledger.Ledger` keyed by
the batch id, so a batch replayed after a restart is never counted twice.
``run_available`` processes everything that has arrived and stops
(``availableNow``); calling it again after more files arrive, or after a
crash, resumes from the checkpoint.

* ``ingest_log_stream`` parses and numbers raw log lines, staging the
  accepted ones and quarantining the rest.
* ``play_counts_stream`` and ``windowed_plays_stream`` are stateful
  streaming aggregations in update mode; the state store keeps the running
  totals, and no watermark is set, so late records still update their
  group.  The latest emitted value of each group is the answer.
* ``dedup_lines_stream`` keeps, per distinct line text, the first
  occurrence in arrival order (batch, file time, file, row).
* ``sessionize_stream`` keeps each listener's session intervals in the
  streaming state store and merges arriving events into them, so late rows
  can extend, join or bridge sessions already reported.
* ``advert_upgrades_stream`` stores adverts and upgrades as they arrive, and
  pairs new ones with the stored ones near them in time.  It needs no state
  in memory, so nothing expires and no pair is lost to a late row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.operators.identity import stabilize, with_identity
from playmart.operators.intervals import pairs_within
from playmart.operators.ledger import Ledger, latest_per_key
from playmart.schemas import LOG_FIELDS, QUARANTINE, STAGING_EVENTS
from playmart.sources import json_load as jl
from playmart.sources.tables import LINES_SCHEMA


def read_arriving(
    spark: SparkSession, path: str, schema, max_files: int | None = None, pattern: str | None = None
) -> DataFrame:
    """A file-stream source of Parquet files in folder ``path``, with arrival metadata.

    ``pattern`` keeps only file names matching a glob, e.g. one table's
    files in a folder that holds several.
    """
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(path).withColumn("_file", F.col("_metadata.file_path")).withColumn(
        "_file_time", F.col("_metadata.file_modification_time")
    )


def run_available(stream: DataFrame, checkpoint: str, handler, output_mode: str = "append") -> None:
    """Process all arrived input through ``handler(batch_df, batch_id)``, then stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Ingest -------------------------------------------------------------------------


def ingest_log_stream(
    spark: SparkSession, landing: str, jsonpaths: DataFrame, root: str, max_files: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Stage arriving raw log lines exactly once; return all staged rows."""
    paths = jl.mapping_paths(jsonpaths)
    ledger = Ledger(spark, f"{root}/ingest")

    def handle(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id:012d}"
        if ledger.is_committed(unit):
            return
        parsed = stabilize(jl.parse_log_lines(batch.select("file_path", "line_no", "line"), paths))
        # Ids go on after the rows of all earlier batches, which the commit records count.
        start = ledger.total_rows("staging_events")
        staged = with_identity(jl.accepted(parsed, LOG_FIELDS), "event_id", start=start)
        ledger.commit(
            unit,
            batch_id,
            {"staging_events": stabilize(staged), "quarantine": jl.rejected(parsed, "staging_events")},
        )

    stream = read_arriving(spark, landing, LINES_SCHEMA, max_files, pattern)
    run_available(stream, f"{root}/ingest-checkpoint", handle)
    return ledger.read("staging_events", STAGING_EVENTS.schema).select(*STAGING_EVENTS.columns)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return Ledger(spark, f"{root}/ingest").read("quarantine", QUARANTINE.schema).select(*QUARANTINE.columns)


# Stateful aggregations ----------------------------------------------------------------


def _update_sink(ledger: Ledger):
    def handle(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id:012d}"
        if ledger.is_committed(unit):
            # A restart repeats a batch whose results are stored; reading all of it lets the state store catch up.
            batch.write.format("noop").mode("overwrite").save()
        else:
            ledger.commit(unit, batch_id, {"updates": batch})

    return handle


def play_counts_stream(
    spark: SparkSession, source: str, root: str, max_files: int | None = None, pattern: str | None = None
) -> DataFrame:
    """Running play counts per artist name over an arriving log."""
    ledger = Ledger(spark, f"{root}/play-counts")
    events = read_arriving(spark, source, STAGING_EVENTS.schema, max_files, pattern)
    counts = (
        events.where((F.col("page") == "NextSong") & F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n_plays"))
    )
    run_available(counts, f"{root}/play-counts-checkpoint", _update_sink(ledger), "update")
    updates = ledger.read("updates", "artist string, n_plays bigint")
    return latest_per_key(updates, ["artist"]).select("artist", "n_plays")


def windowed_plays_stream(
    spark: SparkSession,
    source: str,
    root: str,
    minutes: int = 10,
    max_files: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Plays per location in event-time windows of ``minutes``, late records included."""
    ledger = Ledger(spark, f"{root}/windowed-plays")
    events = read_arriving(spark, source, STAGING_EVENTS.schema, max_files, pattern)
    # Window on the zone-less start time, expressed as UTC epoch so the
    # window boundaries are whole hours regardless of the session zone.
    plays = events.where((F.col("page") == "NextSong") & F.col("ts").isNotNull()).select(
        "location", F.timestamp_seconds(tf.millis_to_seconds("ts")).alias("t")
    )
    counts = plays.groupBy(F.window("t", f"{int(minutes)} minutes"), "location").agg(
        F.count(F.lit(1)).alias("n_plays")
    )
    flat = counts.select(
        F.unix_seconds(F.col("window.start")).alias("start_s"),
        F.unix_seconds(F.col("window.end")).alias("end_s"),
        "location",
        "n_plays",
    )
    run_available(flat, f"{root}/windowed-plays-checkpoint", _update_sink(ledger), "update")
    updates = ledger.read("updates", "start_s bigint, end_s bigint, location string, n_plays bigint")
    latest = latest_per_key(updates, ["start_s", "location"])
    return latest.select(
        tf.epoch_to_timestamp("start_s").alias("window_start"),
        tf.epoch_to_timestamp("end_s").alias("window_end"),
        "location",
        "n_plays",
    )


def dedup_lines_stream(
    spark: SparkSession, source: str, root: str, max_files: int | None = None, pattern: str | None = None
) -> DataFrame:
    """One row per distinct line text with the file and line of its first arrival."""
    ledger = Ledger(spark, f"{root}/dedup-lines")
    lines = read_arriving(spark, source, LINES_SCHEMA, max_files, pattern).withColumn(
        "_row", F.col("_metadata.row_index")
    )
    first = lines.groupBy("line").agg(
        F.min(F.struct("_file_time", "_file", "_row", "file_path", "line_no")).alias("first")
    )
    flat = first.select(
        "line",
        F.col("first._file_time").alias("file_time"),
        F.col("first._file").alias("source_file"),
        F.col("first._row").alias("row"),
        F.col("first.file_path").alias("file_path"),
        F.col("first.line_no").alias("line_no"),
    )
    run_available(flat, f"{root}/dedup-lines-checkpoint", _update_sink(ledger), "update")
    schema = "line string, file_time timestamp, source_file string, row bigint, file_path string, line_no bigint"
    updates = ledger.read("updates", schema)
    # A line's first arrival is its earliest emitted value over all batches.
    best = updates.groupBy("line").agg(
        F.min(F.struct(F.col("_seq"), "file_time", "source_file", "row", "file_path", "line_no")).alias("b")
    )
    return best.select("line", F.col("b.file_path").alias("file_path"), F.col("b.line_no").alias("line_no"))


# Sessions ---------------------------------------------------------------------------

_SESSION_STATE = "first_ts array<bigint>, last_ts array<bigint>, n_events array<bigint>, n_plays array<bigint>"
_SESSION_OUT = "user_id string, session_no int, first_ts bigint, last_ts bigint, n_events bigint, n_plays bigint"


def _session_merger(gap_ms: int):
    """The per-listener state update, built as a closure so executors get its code.

    State holds the listener's sessions as intervals with counts, never the
    events.  A new event joins every stored session it lies within
    ``gap_ms`` of (before its start or after its end); those sessions and
    the event become one.  Sweeping the sorted intervals once merges all
    of them, so late events can extend, join or bridge sessions exactly as
    a recomputation over all events would.
    """

    def update(key, batches, state):
        import numpy as np
        import pandas as pd

        firsts, lasts, events, plays = [], [], [], []
        if state.exists:
            f, la, e, p = state.get
            firsts, lasts, events, plays = list(f), list(la), list(e), list(p)
        for pdf in batches:
            ts = pdf["ts"].to_numpy(dtype="int64")
            is_play = (pdf["page"] == "NextSong").to_numpy(dtype="int64")
            firsts.extend(ts.tolist())
            lasts.extend(ts.tolist())
            events.extend([1] * len(ts))
            plays.extend(is_play.tolist())
        order = np.lexsort((np.asarray(lasts, dtype="int64"), np.asarray(firsts, dtype="int64")))
        merged = []
        for i in order:
            f, la, e, p = firsts[i], lasts[i], events[i], plays[i]
            if merged and f - merged[-1][1] <= gap_ms:
                m = merged[-1]
                m[1] = max(m[1], la)
                m[2] += e
                m[3] += p
            else:
                merged.append([f, la, e, p])
        state.update(tuple(list(col) for col in zip(*merged)) if merged else ([], [], [], []))
        yield pd.DataFrame(
            {
                "user_id": [key[0]] * len(merged),
                "session_no": list(range(1, len(merged) + 1)),
                "first_ts": [m[0] for m in merged],
                "last_ts": [m[1] for m in merged],
                "n_events": [m[2] for m in merged],
                "n_plays": [m[3] for m in merged],
            }
        )

    return update


def sessionize_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files: int | None = None,
    pattern: str | None = None,
    gap_ms: int = 30 * 60 * 1000,
) -> DataFrame:
    """Inactivity sessions kept correct while the log arrives, late rows included.

    A stateful streaming operator keyed by listener keeps each listener's
    session intervals in the state store (checkpointed, so restarts resume
    it) and emits the listener's renumbered sessions whenever they change.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    ledger = Ledger(spark, f"{root}/sessions")
    events = read_arriving(spark, source, STAGING_EVENTS.schema, max_files, pattern)
    rows = events.where((F.col("userId") != "") & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "page"
    )
    sessions = rows.groupBy("user_id").applyInPandasWithState(
        _session_merger(gap_ms), _SESSION_OUT, _SESSION_STATE, "update", GroupStateTimeout.NoTimeout
    )
    run_available(sessions, f"{root}/sessions-checkpoint", _update_sink(ledger), "update")
    emitted = ledger.read("updates", _SESSION_OUT)
    # Each listener's sessions are those of the latest batch that emitted them.
    newest = emitted.groupBy("user_id").agg(F.max("_seq").alias("_seq"))
    latest = emitted.join(newest, ["user_id", "_seq"])
    return latest.select(
        "user_id",
        "session_no",
        tf.start_time("first_ts").alias("session_start"),
        tf.start_time("last_ts").alias("session_end"),
        "n_events",
        "n_plays",
    )


# Adverts and upgrades -----------------------------------------------------------------

ADVERT_PAGE, UPGRADE_PAGE = "Roll Advert", "Submit Upgrade"
WEEK_MS = 7 * 24 * 60 * 60 * 1000
_SEEN = "event_id bigint, user_id string, ts bigint"
_FOLLOWED = "advert_event_id bigint, upgrade_event_id bigint, user_id string, advert_ts bigint, upgrade_ts bigint"


def advert_upgrades_stream(
    spark: SparkSession,
    source: str,
    root: str,
    max_files: int | None = None,
    pattern: str | None = None,
    within_ms: int = WEEK_MS,
) -> DataFrame:
    """Each advert with each upgrade that its listener made within ``within_ms`` after it.

    A batch commits its adverts, its upgrades and the pairs they complete
    together.  Of the stored rows it reads those near its own in time, which
    the files' statistics single out.  Either row of a pair may come first,
    however late the other is.  Rows without a listener or time are left out.
    """
    ledger = Ledger(spark, f"{root}/advert-upgrades")

    def handle(batch: DataFrame, batch_id: int) -> None:
        unit = f"batch-{batch_id:012d}"
        if ledger.is_committed(unit):
            return
        relevant = F.col("page").isin(ADVERT_PAGE, UPGRADE_PAGE) & (F.col("userId") != "") & F.col("ts").isNotNull()
        new = stabilize(batch.where(relevant).select("page", "event_id", F.col("userId").alias("user_id"), "ts"))
        first, last = new.agg(F.min("ts"), F.max("ts")).first()
        if first is None:
            return
        near = F.col("ts").between(first - within_ms, last + within_ms)
        seen = lambda table: ledger.read(table, _SEEN).where(near).select("event_id", "user_id", "ts")
        adverts, upgrades = (new.where(F.col("page") == page).drop("page") for page in (ADVERT_PAGE, UPGRADE_PAGE))
        pairs = pairs_within(adverts, upgrades.union(seen("upgrades")), "user_id", "ts", within_ms).union(
            pairs_within(seen("adverts"), upgrades, "user_id", "ts", within_ms)
        )
        followed = pairs.select(
            F.col("first.event_id").alias("advert_event_id"),
            F.col("second.event_id").alias("upgrade_event_id"),
            F.col("first.user_id").alias("user_id"),
            F.col("first.ts").alias("advert_ts"),
            F.col("second.ts").alias("upgrade_ts"),
        )
        ledger.commit(unit, batch_id, {"adverts": adverts, "upgrades": upgrades, "pairs": followed})

    events = read_arriving(spark, source, STAGING_EVENTS.schema, max_files, pattern)
    run_available(events, f"{root}/advert-upgrades-checkpoint", handle)
    return ledger.read("pairs", _FOLLOWED).select(
        "advert_event_id",
        "upgrade_event_id",
        "user_id",
        tf.start_time("advert_ts").alias("advert_at"),
        tf.start_time("upgrade_ts").alias("upgraded_at"),
    )
