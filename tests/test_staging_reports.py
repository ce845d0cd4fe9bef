"""Reset and delivery reports, and artists by period from stored summaries."""

from __future__ import annotations

import json
from datetime import datetime

from playmart import entrypoints as ep
from playmart.operators.warehouse import Warehouse
from playmart.plans import approx, etl
from playmart.schemas import WAREHOUSE_TABLES
from playmart.sources import tables as src


def test_reset_reports_each_step(spark, sf_tiny):
    rows = ep.reset_warehouse(spark, sf_tiny).orderBy("step").collect()
    names = [s.name for s in WAREHOUSE_TABLES]
    assert [(r.action, r.table) for r in rows] == [(a, n) for a in ("drop", "create") for n in names]
    assert [r.n_rows_removed for r in rows[:2]] == [src.staging_events(spark, sf_tiny).count(), src.staging_songs(spark, sf_tiny).count()]
    assert all(r.n_rows_removed == 0 for r in rows[2:]) and rows[0]["columns"] is None
    assert rows[7]["columns"][0] == "event_id bigint" and "year smallint" in rows[8]["columns"]


def test_deliveries_load_whole_or_not_at_all(spark, tmp_path):
    song = {"num_songs": 1, "artist_id": "A", "artist_name": "N", "song_id": "S", "title": "T", "duration": 1.5, "year": 0}
    good, bad = json.dumps(song), json.dumps(song | {"year": "x"})
    schema = "file_path string, line_no bigint, line string, delivered_at bigint"
    songs = spark.createDataFrame([("a", 1, good, 0), ("b", 1, good, 5), ("c", 1, bad, 5), ("a", 1, good, 7), ("d", 1, good, 7)], schema)
    keys = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"]
    event = json.dumps({k: None for k in keys} | {"sessionId": 4, "userId": "9"})
    logs = spark.createDataFrame([("l", n, event, at) for n, at in ((1, 5), (2, 5), (1, 7))], schema)
    paths = spark.createDataFrame([(i, f"$['{k}']") for i, k in enumerate(keys, 1)], "position int, path string")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = [tuple(r) for r in etl.load_deliveries(wh, logs, songs, paths).collect()]
    assert got == [
        (0, "staging_songs", "ok", 1, 1), (5, "staging_events", "ok", 2, 2), (5, "staging_songs", "failed", 0, 1),
        (7, "staging_events", "ok", 1, 3), (7, "staging_songs", "ok", 2, 3),
    ]
    assert wh.table("staging_events").select("event_id").distinct().count() == 3
