"""Streaming jobs over files that arrive in several batches and restarts.

The landing files are cut from the sample tables by the tests; some
listeners' rows are held back to arrive last, as late sessions do.  Each
job runs once per arrival (a restart from its checkpoint) and its final
result must equal the batch computation over all rows.
"""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playmart import streaming
from playmart.plans import activity
from playmart.plans.etl import load_log_quarantine
from playmart.operators.warehouse import Warehouse
from playmart.sources import tables as src


def _chunks(table: pa.Table, n: int) -> list[pa.Table]:
    size = -(-table.num_rows // n)
    return [table.slice(i * size, size) for i in range(n) if i * size < table.num_rows]


def _arrive(folder: str, parts: list[pa.Table], start: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part-{start + i:05d}.parquet")
        pq.write_table(part, path)
        t = 1_700_000_000 + start + i
        os.utime(path, (t, t))


def _late_order(table: pa.Table) -> pa.Table:
    """Rows of a few listeners moved to the end, to arrive late."""
    users = table.column("userId").to_pylist()
    late = {u for u in set(users) if u and hash(u) % 4 == 0}
    keep = [i for i, u in enumerate(users) if u not in late]
    held = [i for i, u in enumerate(users) if u in late]
    return table.take(pa.array(keep + held))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def events_table(sf_tiny):
    return _late_order(pq.read_table(os.path.join(sf_tiny, "log_events.parquet")))


def _run_in_steps(folder, table, job, steps=3, per_step=2):
    parts = _chunks(table, steps * per_step)
    out = None
    for s in range(steps):
        _arrive(folder, parts[s * per_step:(s + 1) * per_step], s * per_step)
        out = job()
    return out


def test_play_counts(spark, tmp_path, events_table):
    landing, root = str(tmp_path / "in"), str(tmp_path / "state")
    got = _run_in_steps(landing, events_table, lambda: streaming.play_counts_stream(spark, landing, root, max_files=1))
    events = spark.read.parquet(landing)
    expected = events.where("page = 'NextSong' AND artist IS NOT NULL").groupBy("artist").count()
    assert _rows(got) == _rows(expected)


def test_windowed_plays_count_late_rows(spark, tmp_path, events_table):
    landing, root = str(tmp_path / "in"), str(tmp_path / "state")
    got = _run_in_steps(landing, events_table, lambda: streaming.windowed_plays_stream(spark, landing, root, max_files=1))
    events = spark.read.parquet(landing).where("page = 'NextSong' AND ts IS NOT NULL")
    expected = events.selectExpr(
        "timestampadd(SECOND, (ts div 1000) - pmod(ts div 1000, 600), TIMESTAMP_NTZ'1970-01-01 00:00:00') AS ws",
        "location",
    ).groupBy("ws", "location").count().selectExpr("ws", "ws + INTERVAL 10 MINUTES", "location", "count")
    assert _rows(got) == _rows(expected)


def test_sessions_follow_late_rows(spark, tmp_path, events_table):
    landing, root = str(tmp_path / "in"), str(tmp_path / "state")
    got = _run_in_steps(landing, events_table, lambda: streaming.sessionize_stream(spark, landing, root, max_files=2))
    expected = activity.gap_sessions(spark.read.parquet(landing))
    assert _rows(got) == _rows(expected)


def test_log_ingest_exactly_once(spark, tmp_path, sf_tiny):
    lines = pq.read_table(os.path.join(sf_tiny, "log_lines.parquet"))
    landing, root = str(tmp_path / "in"), str(tmp_path / "state")
    paths = src.jsonpaths(spark, sf_tiny)
    got = _run_in_steps(landing, lines, lambda: streaming.ingest_log_stream(spark, landing, paths, root, max_files=1))
    # Running again with nothing new changes nothing.
    again = streaming.ingest_log_stream(spark, landing, paths, root)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    expected = load_log_quarantine(wh, spark.read.parquet(landing), paths)
    cols = [c for c in expected.columns if c != "event_id"]
    assert _rows(got.select(cols)) == _rows(expected.select(cols))
    assert got.select("event_id").distinct().count() == got.count() == again.count()
    assert streaming.jobs.quarantined(spark, root).count() == wh.count("quarantine")


def test_dedup_lines_keeps_first_arrival(spark, tmp_path, sf_tiny):
    lines = pq.read_table(os.path.join(sf_tiny, "log_lines.parquet"))
    # A retried upload: the first 50 lines arrive again, under another path, last.
    retry = lines.slice(0, 50).set_column(
        0, "file_path", pa.array(["log_data/retry/" + p for p in lines.slice(0, 50).column("file_path").to_pylist()])
    )
    table = pa.concat_tables([lines, retry])
    landing, root = str(tmp_path / "in"), str(tmp_path / "state")
    got = _run_in_steps(landing, table, lambda: streaming.dedup_lines_stream(spark, landing, root, max_files=1))
    first = {}
    for fp, no, line in zip(*[table.column(c).to_pylist() for c in ("file_path", "line_no", "line")]):
        first.setdefault(line, (fp, no))
    assert _rows(got) == sorted(((line, fp, no) for line, (fp, no) in first.items()), key=repr)


def test_upgrades_after_adverts_in_any_order(spark, tmp_path):
    """A made-up log that arrives in pieces, some adverts long after their upgrade."""
    rng = random.Random(4)
    week = streaming.jobs.WEEK_MS
    rows = []
    for n in range(600):
        ts = rng.choice([None, -week, 0, 1, week - 1, week, week + 1, 2 * week, rng.randrange(-3 * week, 6 * week)])
        user = rng.choice(["heavy"] * 5 + ["a", "b", "", None])
        rows.append({"event_id": n, "userId": user, "ts": ts, "page": rng.choice(["Roll Advert", "Submit Upgrade", "submit upgrade", None])})
    fields = [("event_id", pa.int64()), ("userId", pa.string()), ("ts", pa.int64()), ("page", pa.string())]
    table = pa.Table.from_pylist(rows, pa.schema(fields))
    landing, root = str(tmp_path / "in"), str(tmp_path / "state")
    got = _run_in_steps(landing, table, lambda: streaming.advert_upgrades_stream(spark, landing, root, max_files=1))
    of_page = lambda page: [r for r in rows if r["page"] == page and r["userId"] and r["ts"] is not None]
    expected = {
        (a["event_id"], u["event_id"])
        for a in of_page("Roll Advert")
        for u in of_page("Submit Upgrade")
        if a["userId"] == u["userId"] and 0 <= u["ts"] - a["ts"] <= week
    }
    pairs = [(r.advert_event_id, r.upgrade_event_id) for r in got.collect()]
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected and len(expected) > 1000
