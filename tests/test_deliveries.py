"""Deliveries into stored tables: in pieces, again, out of order, or with bad records."""

from __future__ import annotations

import json
import random

import pytest

from playmart import entrypoints as ep
from playmart.plans import approx, etl
from playmart.schemas import LOG_FIELDS, STAGING_EVENTS
from playmart.sources import tables as src

PATHS = [f"$['{name}']" for name, _ in LOG_FIELDS]


def play(artist, second, user="1"):
    """A made-up log record."""
    return json.dumps({"artist": artist, "page": "NextSong", "ts": second * 1000, "userId": user, "sessionId": 5, "level": "free", "length": 200.5})


def song(name, artist, title="Song"):
    """A made-up catalog record."""
    return json.dumps({"song_id": name, "artist_id": f"id of {artist}", "artist_name": artist, "title": title, "year": 2000, "duration": 200.5})


def lines(spark, files):
    rows = [(path, i, line) for path, content in files.items() for i, line in enumerate(content, 1)]
    return spark.createDataFrame(rows, src.LINES_SCHEMA)


@pytest.fixture
def mapping(spark):
    return spark.createDataFrame(list(enumerate(PATHS, 1)), "position int, path string")


def test_previews_of_stored_tables(spark, sf_tiny):
    rows = ep.preview_stored_tables(spark, sf_tiny).collect()
    events = [r for r in rows if r["table"] == "staging_events"]
    assert len(events) == 5 and events[0]["n_rows"] == src.staging_events(spark, sf_tiny).count()
    assert set(json.loads(events[0]["record"])) == set(STAGING_EVENTS.columns)
    wh = ep.scratch_warehouse(spark)
    etl.reset_warehouse(wh)
    assert {(r["n_rows"], r["record"]) for r in etl.preview_tables(wh).collect()} == {(0, None)}


def test_line_numbers_of_split_files(spark, tmp_path):
    (tmp_path / "deep" / "er").mkdir(parents=True)
    (tmp_path / "deep" / "er" / "long.txt").write_text("".join(f"{i}\r\n" for i in range(1, 5001)))
    (tmp_path / "short.json").write_text("1\n\n3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        found = src.read_json_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(found) == 5003
    assert all(r["line"] in (str(r["line_no"]), "") for r in found)


def made_up_rows(spark, rng, n):
    """Made-up plays and credits: few values, so plays and credits repeat and songs have several names."""
    events = [("NextSong", rng.randrange(3) * 1000, rng.choice("12"), rng.choice(["free", None]), 1, None, "agent", rng.choice(["A", "B", "C", None])) for _ in range(n)]
    catalog = [(rng.choice(["A", "B", "C", None]), song := rng.choice("stuvw"), f"of {song}") for _ in range(n // 4)]
    return (
        spark.createDataFrame(events, "page string, ts bigint, userId string, level string, sessionId bigint, location string, userAgent string, artist string"),
        spark.createDataFrame(catalog, "artist_name string, song_id string, artist_id string"),
    )
