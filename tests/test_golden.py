"""Golden rows that pin the warehouse rules.

The catalog and log rows are made up for these tests.  Each row exercises
one rule: the fact joins on artist name only and fans out to every song of
that name, dimensions keep distinct whole rows, times divide by 1000
truncating and carry no zone, weeks are ISO weeks and weekdays count from
Sunday = 0.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.plans import audits, star
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS

CATALOG = [
    # song_id, title, artist_id, artist_name, location, lat, lon, duration, year
    ("S1", "Dawn", "A1", "Alpha", "Oslo", 59.9, 10.7, 200.5, 2001),
    ("S2", "Dusk", "A1", "Alpha", "Oslo", 59.9, 10.7, 180.25, 0),
    ("S3", "Dawn", "A2", "Beta", "", None, None, 150.0, 1999),
    ("S3", "Dawn", "A2", "Beta", "", None, None, 150.0, 1999),
    ("S4", "Echo", "A2", "Beta Duo", "", None, None, 210.0, 2005),
    ("S5", "Fog", "A3", None, None, None, None, 99.0, 2010),
]

LOG = [
    # ts, userId, level, sessionId, page, artist, song, location
    (1541289600100, "1", "free", 10, "NextSong", "Alpha", "Dawn", "Chicago"),
    (1541289600900, "1", "free", 10, "NextSong", "Alpha", "Dawn", "Chicago"),
    (1546300799999, "1", "paid", 11, "NextSong", "Beta", "Dawn", "Chicago"),
    (1609502400000, "2", "free", 20, "NextSong", "Beta", "Unlisted", "Austin"),
    (1541829600000, "2", "free", 21, "NextSong", "alpha", "Dawn", "Austin"),
    (1710037800999, "3", "paid", 40, "NextSong", None, None, None),
    (1541289660000, "", "free", 30, "Home", None, None, None),
    (1541289720000, "4", "free", 50, "nextsong", "Alpha", "Dawn", "Austin"),
]


def _catalog(spark):
    rows = [
        (1, aid, lat, lon, loc, name, sid, title, dur, year)
        for sid, title, aid, name, loc, lat, lon, dur, year in CATALOG
    ]
    return spark.createDataFrame(rows, STAGING_SONGS.schema)


def _events(spark):
    rows = []
    for i, (ts, uid, level, sess, page, artist, song, loc) in enumerate(LOG):
        rows.append(
            (i, artist, None, None, None, None, None, None, level, loc, None, page, None, sess, song, None, ts, None, uid)
        )
    return spark.createDataFrame(rows, STAGING_EVENTS.schema)


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def frames(spark, request):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield _events(spark), _catalog(spark)
    spark.conf.set("spark.sql.session.timeZone", previous)


def T(s):
    return dt.datetime.fromisoformat(s)


def test_songplay_fans_out_by_name(frames):
    events, catalog = frames
    fact = star.build_songplay(events, catalog)
    got = sorted(tuple(r)[1:8] for r in fact.collect())
    assert got == sorted(
        [
            (T("2018-11-04 00:00:00"), "1", "free", "S1", "A1", "10", "Chicago"),
            (T("2018-11-04 00:00:00"), "1", "free", "S2", "A1", "10", "Chicago"),
            (T("2018-12-31 23:59:59"), "1", "paid", "S3", "A2", "11", "Chicago"),
            (T("2021-01-01 12:00:00"), "2", "free", "S3", "A2", "20", "Austin"),
        ]
    )
    assert sorted(r[0] for r in fact.collect()) == [0, 1, 2, 3]


def test_dimensions(frames):
    events, catalog = frames
    users = sorted((r.user_id, r.level) for r in star.build_users(events).collect())
    assert users == [("1", "free"), ("1", "paid"), ("2", "free"), ("3", "paid")]
    songs = sorted((r.song_id, r.year) for r in star.build_songs(catalog).collect())
    assert songs == [("S1", 2001), ("S2", 0), ("S3", 1999), ("S4", 2005), ("S5", 2010)]
    artists = sorted((r.artist_id, r.name or "") for r in star.build_artists(catalog).collect())
    assert artists == [("A1", "Alpha"), ("A2", "Beta"), ("A2", "Beta Duo"), ("A3", "")]


def test_times_are_zoneless_iso_weeks_sunday_zero(frames):
    events, _ = frames
    got = sorted(tuple(r) for r in star.build_times(events).collect())
    assert got == [
        (T("2018-11-04 00:00:00"), 0, 4, 44, 11, 2018, 0),
        (T("2018-11-10 06:00:00"), 6, 10, 45, 11, 2018, 6),
        (T("2018-12-31 23:59:59"), 23, 31, 1, 12, 2018, 1),
        (T("2021-01-01 12:00:00"), 12, 1, 53, 1, 2021, 5),
        (T("2024-03-10 02:30:00"), 2, 10, 10, 3, 2024, 0),
    ]


def test_key_audit_reports_repeated_keys(frames):
    events, catalog = frames
    tables = {
        "songplay": star.build_songplay(events, catalog),
        "users": star.build_users(events),
        "songs": star.build_songs(catalog),
        "artists": star.build_artists(catalog),
        "times": star.build_times(events),
    }
    got = sorted(tuple(r) for r in audits.key_audit(tables).collect())
    assert got == [("artists", "A2", 2), ("users", "1", 2)]


def test_key_audit_finds_repeated_numbers(spark):
    # Made-up ids: repeats within a block, a negative number, NULLs, and unique numbers around them.
    ids = [0, 1, 1, 1, 63, 64, 127, 128, -1, -1, -64, 10**15, None, None]
    songplay = spark.createDataFrame([(i,) for i in ids], "songplay_id bigint")
    found = audits.key_audit({"songplay": songplay}).collect()
    assert {(r.key, r.n_rows) for r in found} == {("1", 3), ("-1", 2), (None, 2)} and len(found) == 3


def test_key_audit_does_not_move_unique_numbers(spark):
    unique = audits.key_audit({"songplay": spark.range(1000).withColumnRenamed("id", "songplay_id")})
    assert unique.collect() == [] and "Range" not in unique._jdf.queryExecution().executedPlan().toString()


def test_numbering_the_fact_stores_plays_only(spark, sf_small):
    from playmart.sources import tables as src

    events, catalog = src.staging_events(spark, sf_small), src.staging_songs(spark, sf_small)
    fact = star.build_songplay(events, catalog)
    stored = [f for f in fact.inputFiles() if "/stable-" in f]
    n_rows = fact.count()
    assert stored and spark.read.parquet(*stored).count() <= star.plays(events).count() < n_rows
    assert tuple(fact.agg(F.min("songplay_id"), F.max("songplay_id"), F.countDistinct("songplay_id")).first()) == (0, n_rows - 1, n_rows)
    by_row = lambda rows: sorted(map(tuple, rows.select(*star.SONGPLAY_TUPLE).collect()), key=repr)
    assert by_row(fact) == by_row(star.songplay_rows(events, catalog))


def test_repeated_log_records_change_nothing(spark):
    events, catalog = _events(spark), _catalog(spark)
    doubled = events.unionByName(events.withColumn("event_id", events.event_id + 100))
    for build in (star.build_users, star.build_times):
        assert sorted(build(events).collect()) == sorted(build(doubled).collect())
    assert sorted(star.songplay_rows(events, catalog).collect()) == sorted(
        star.songplay_rows(doubled, catalog).collect()
    )


def test_song_under_two_names_played_at_once_gives_one_row(spark):
    # Made-up rows: one song credited under two names, both played in the same second.
    play = lambda artist: ("NextSong", 1000, "1", "free", 10, "Chicago", "agent", artist)
    events = spark.createDataFrame(
        [play("Alpha"), play("Alpha Duo"), play("Alpha")],
        "page string, ts bigint, userId string, level string, sessionId bigint, location string, userAgent string, artist string",
    )
    catalog = spark.createDataFrame(
        [("Alpha", "S1", "A1"), ("Alpha Duo", "S1", "A1"), ("Alpha", "S2", "A1")], "artist_name string, song_id string, artist_id string"
    )
    assert sorted(r.song_id for r in star.songplay_rows(events, catalog).collect()) == ["S1", "S2"]


@pytest.mark.parametrize("columns", [["song_id"], ["artist_id"], ["start_time"], ["location", "song_id"], ["artist_id", "user_id"]], ids="-".join)
def test_counted_fact_equals_counts_of_its_rows(spark, columns):
    # Made-up plays: repeated ones, NULLs that trade places, a name with most plays, and a song under two names.
    play = lambda artist, ts=1000, location="Chicago", agent="agent": ("NextSong", ts, "1", "free", 10, location, agent, artist)
    plays = [play("Alpha", 1000 * i) for i in range(40)] * 2 + [play("Beta", 1000 * i, None) for i in range(3)]
    plays += [play("Beta", location="x", agent=None), play("Beta", location=None, agent="x"), play("Alpha Duo"), play(None), play("Unknown")]
    log = "page string, ts bigint, userId string, level string, sessionId bigint, location string, userAgent string, artist string"
    events = spark.createDataFrame(plays, log)
    credits = [("Alpha", "S1", "A1"), ("Alpha Duo", "S1", "A1"), ("Alpha", "S2", "A1"), ("Alpha", "S3", "A2"), ("Beta", "S4", "A2"), (None, "S5", "A3")]
    catalog = spark.createDataFrame(credits + credits[:3], "artist_name string, song_id string, artist_id string")
    counted = star.songplay_counts(events, catalog, *columns).groupBy(*columns).agg(F.sum("n_rows"))
    expected = star.songplay_rows(events, catalog).groupBy(*columns).count()
    in_order = lambda rows: sorted(map(tuple, rows.collect()), key=repr)
    assert in_order(counted) == in_order(expected)


def test_like_artists_share_what_is_found_for_one(spark):
    # Made-up credits: A1 and A2 have one song each of Alpha, A3 has two; S5 of A4 is credited under two names.
    credits = [("Alpha", "S1", "A1"), ("Alpha", "S2", "A2"), ("Alpha", "S3", "A3"), ("Alpha", "S4", "A3"), ("Alpha", "S5", "A4"), ("Beta", "S5", "A4"), (None, "S6", "A5")]
    catalog = spark.createDataFrame(credits, "artist_name string, song_id string, artist_id string")
    assert {tuple(r) for r in star.artists_alike(catalog).collect()} == {("A1", "A1"), ("A2", "A1"), ("A3", "A3"), ("A4", "A4")}


def test_integrity_check_stores_counts_not_fact_rows(spark, sf_small):
    from playmart import entrypoints as ep
    from playmart.sources import tables as src

    checked = ep.star_integrity_check(spark, sf_small)
    stored = [f for f in checked.inputFiles() if "/stable-" in f]
    n_rows = star.songplay_rows(src.staging_events(spark, sf_small), src.staging_songs(spark, sf_small)).count()
    assert stored and sum(spark.read.parquet(f).count() for f in stored) < n_rows / 2
    assert {r.n_orphans for r in checked.collect()} == {0}


def test_null_ts_on_a_matching_play_fails(spark):
    events = _events(spark)
    bad = events.where("event_id = 0").withColumn("ts", events.ts * None).withColumn("event_id", events.event_id + 50)
    with pytest.raises(Exception, match="NOT NULL"):
        star.build_songplay(events.unionByName(bad), _catalog(spark)).collect()
    with pytest.raises(Exception, match="NOT NULL"):
        star.build_times(events.unionByName(bad)).collect()


def test_hot_name_split_join_equals_plain_join(spark, sf_small):
    from playmart.sources import tables as src

    events, catalog = src.staging_events(spark, sf_small), src.staging_songs(spark, sf_small)
    split = star.songplay_rows(events, catalog)
    played = star.plays(events).select("artist", "userId", "level", "location", "userAgent", "sessionId", "ts")
    joined = played.join(star.catalog_credits(catalog), F.col("artist") == F.col("artist_name"))
    plain = joined.select(
        tf.start_time("ts"), "userId", "level", "song_id", "artist_id", F.col("sessionId").cast("string"), "location", "userAgent"
    ).distinct()
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)


def test_hot_key_join_spreads_one_key(spark):
    from playmart.operators.joins import hot_key_join, hot_keys

    # Made-up rows: one key holds most of the left side; a NULL key joins nothing.
    left = spark.createDataFrame([("hot", i) for i in range(300)] + [("cold", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("hot", "a"), ("hot", "b"), ("cold", "c"), (None, "d")], "rk string, w string")
    assert [tuple(r) for r in hot_keys(left, right, "k", "rk", 4)] == [("hot", True)]
    got = sorted(tuple(r) for r in hot_key_join(left, right, "k", "rk", partitions=4).select("k", "v", "w").collect())
    expected = sorted(
        (k, v, w) for k, v in [("hot", i) for i in range(300)] + [("cold", 1)] for rk, w in [("hot", "a"), ("hot", "b"), ("cold", "c")] if k == rk
    )
    assert got == expected


def test_hot_key_join_spreads_a_key_of_the_smaller_table(spark):
    from playmart.operators.joins import hot_key_join

    # Made-up rows: two plays of a name with very many catalog rows.
    left = spark.createDataFrame([("hot", 1), ("hot", 2), ("cold", 3)], "k string, v int")
    right = spark.createDataFrame([("hot", i) for i in range(4000)] + [("cold", 1)], "rk string, w int")
    joined = hot_key_join(left, right, "k", "rk", partitions=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(r["count"] for r in tasks) == 8001
    assert max(r["count"] for r in tasks) < 5000
