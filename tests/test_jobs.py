"""Stored-table jobs: appends, failures, reruns, restarts and merges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart import entrypoints as ep
from playmart.operators.warehouse import Warehouse
from playmart.plans import etl, star
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, WAREHOUSE_TABLES
from playmart.sources import tables as src


def staged(spark, sf, root):
    wh = Warehouse(spark, root)
    wh.create(STAGING_EVENTS)
    wh.create(STAGING_SONGS)
    wh.append(src.staging_events(spark, sf), STAGING_EVENTS)
    wh.append(src.staging_songs(spark, sf), STAGING_SONGS)
    return wh


def test_build_star_twice_doubles_and_keeps_ids_unique(spark, sf_tiny, tmp_path):
    wh = staged(spark, sf_tiny, str(tmp_path / "wh"))
    first = {r.table: r.n_rows_added for r in etl.build_star(wh).collect()}
    events, catalog = wh.table("staging_events"), wh.table("staging_songs")
    assert first["songplay"] == star.songplay_rows(events, catalog).count()
    assert first["times"] == star.build_times(events).count()
    second = {r.table: r.n_rows_added for r in etl.build_star(wh).collect()}
    assert second == first
    for s in STAR_TABLES:
        assert wh.count(s.name) == 2 * first[s.name]
    ids = wh.table("songplay").select("songplay_id")
    assert ids.distinct().count() == ids.count() == 2 * first["songplay"]
    assert ids.agg(F.min("songplay_id"), F.max("songplay_id")).first() == (0, 2 * first["songplay"] - 1)


def test_failed_append_adds_nothing(spark, sf_tiny, tmp_path):
    wh = staged(spark, sf_tiny, str(tmp_path / "wh"))
    etl.build_star(wh)
    before = {s.name: wh.count(s.name) for s in STAR_TABLES}
    # A matching play without a time must fail the fact and times steps.
    play = wh.table("staging_events").where("page = 'NextSong' AND artist IS NOT NULL").limit(1)
    bad = play.withColumn("ts", F.lit(None).cast("bigint")).withColumn("event_id", F.lit(10**12))
    wh.append(bad, STAGING_EVENTS)
    with pytest.raises(Exception, match="NOT NULL"):
        etl.build_star(wh)
    assert {s.name: wh.count(s.name) for s in STAR_TABLES} == before


def test_run_etl_records_failures_and_continues(spark, sf_tiny, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    etl.reset_warehouse(wh)
    out = etl.run_etl(
        wh, src.log_lines(spark, sf_tiny), src.jsonpaths(spark, sf_tiny), src.song_lines(spark, sf_tiny),
        on_error="continue",
    )
    rows = [(r.step, r.status, r.n_rows_added) for r in out.collect()]
    assert [r[0] for r in rows] == list(etl.STEP_ORDER)
    # The raw files hold rejected lines, so both all-or-nothing loads fail.
    assert rows[0][1:] == ("failed", 0) and rows[1][1:] == ("failed", 0)
    assert all(r[1] == "ok" and r[2] == 0 for r in rows[2:])
    with pytest.raises(Exception):
        etl.run_etl(wh, src.log_lines(spark, sf_tiny), src.jsonpaths(spark, sf_tiny), src.song_lines(spark, sf_tiny))


def test_create_missing_tables_keeps_existing(spark, sf_tiny, tmp_path):
    wh = staged(spark, sf_tiny, str(tmp_path / "wh"))
    n = wh.count("staging_events")
    first = {r.table: (r.created, r.n_rows) for r in etl.create_missing_tables(wh).collect()}
    assert first["staging_events"] == (False, n) and first["songplay"] == (True, 0)
    again = {r.table: r.created for r in etl.create_missing_tables(wh).collect()}
    assert not any(again.values()) and len(again) == len(WAREHOUSE_TABLES)


def test_a_new_session_finds_the_stored_tables(spark, sf_tiny, tmp_path):
    root = str(tmp_path / "wh")
    wh = staged(spark, sf_tiny, root)
    wh.replace("notes", spark.range(3))
    wh.replace("notes", spark.range(4))
    wh.create(STAR_TABLES[0])
    wh.drop(STAR_TABLES[0])
    # Another database has none of the tables, like the catalog of a new process.
    other = Warehouse(spark, root, database="another_process")
    assert other.count("staging_events") == wh.count("staging_events") > 0
    assert other.count("notes") == 4 and not other.exists(STAR_TABLES[0].name)
    assert other.next_id(STAGING_EVENTS) == wh.next_id(STAGING_EVENTS) > 0


def test_files_under_counts_nested_files_without_reading_them(spark, tmp_path):
    from playmart.sources.inventory import files_under

    (tmp_path / "log_data" / "2018").mkdir(parents=True)
    (tmp_path / "log_data" / "2018" / "a.json").write_text("{}\n")
    (tmp_path / "log_data" / "retry").mkdir()
    (tmp_path / "log_data" / "retry" / "a.json").write_text("{}\n")
    (tmp_path / "song_data").mkdir()
    (tmp_path / "song_data" / "s.json").write_text("{}")
    got = {
        r.prefix: (r.n_files, r.n_bytes)
        for r in files_under(
            spark, {"log_data": str(tmp_path / "log_data"), "song_data": str(tmp_path / "song_data")}
        ).collect()
    }
    assert got == {"log_data": (2, 6), "song_data": (1, 2)}


def test_load_staging_reports_each_load(spark, sf_tiny, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = etl.load_staging(
        wh, src.log_lines(spark, sf_tiny), src.jsonpaths(spark, sf_tiny), src.song_lines(spark, sf_tiny),
        on_error="continue",
    )
    rows = [(r.step, r.status, r.n_rows_added) for r in out.collect()]
    # The sample's raw files hold rejected lines, so both strict loads fail and add nothing.
    assert rows == [("staging_events", "failed", 0), ("staging_songs", "failed", 0)]
    assert wh.count("staging_events") == 0 and wh.count("staging_songs") == 0


def test_command_line_query(sf_tiny, tmp_path):
    import os
    import subprocess
    import sys

    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    out = subprocess.run(
        [sys.executable, "-m", "playmart", "query", "top_songs", "--source", sf_tiny, "--show", "3", "--master", "local[2]"],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "times_listened" in out.stdout


def test_stored_tables_are_compressed_with_zstd(spark, sf_tiny):
    wh = ep.staged_warehouse(spark, sf_tiny)
    etl.build_star(wh)
    files = wh.table("songplay").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)
