"""Song sequences, subscription lengths and the two-filter layout against plain counts."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from playmart import entrypoints as ep
from playmart.plans.activity import paid_subscriptions, subscription_survival
from playmart.plans.sequences import frequent_song_sequences

DAY = 86_400_000


def test_sequences_equal_a_plain_count(spark):
    rng, rows, sessions = random.Random(13), [], {}
    for k in range(60):
        songs = rng.choices("abcde", weights=[5, 4, 3, 2, 1], k=rng.randrange(1, 8))
        sessions[k] = songs
        rows += [(n, "NextSong", f"u{k % 7}", k, 5 if n < 2 else n * 9, song.upper(), song) for n, song in enumerate(songs)]
    rows += [(99, "Home", "u0", 0, 3, "A", "a"), (98, "NextSong", "u0", 0, None, "A", "a"), (97, "NextSong", "u0", 0, 1, None, "a")]
    events = spark.createDataFrame(rows, "event_id bigint, page string, userId string, sessionId bigint, ts bigint, artist string, song string")
    counts = {}
    for songs in sessions.values():
        for sequence in {c for n in range(2, len(songs) + 1) for c in itertools.combinations(songs, n)}:
            counts[sequence] = counts.get(sequence, 0) + 1
    got = frequent_song_sequences(events, least_sessions=4, least_share=0.1).collect()
    assert all([s.upper() for s in r.songs] == r.artists for r in got) and len({len(r.songs) for r in got}) > 1
    assert sorted((tuple(r.songs), r.n_sessions) for r in got) == sorted((s, n) for s, n in counts.items() if n >= 6)
    assert frequent_song_sequences(events.limit(0)).count() == 0


def test_subscription_lengths_and_survival(spark):
    told = {
        "changes": [(0, "free", ""), (1, "paid", ""), (3.5, "paid", ""), (5.9, "free", ""), (8, "paid", ""), (9, "paid", "")],
        "cancels": [(0, "paid", ""), (2, "paid", "Cancellation Confirmation"), (4, "paid", "Cancellation Confirmation"), (6, "free", "")],
        "stays": [(0, "paid", ""), (4.5, "paid", ""), (None, "free", ""), (7, None, "")],
        "free": [(0, "free", ""), (9, "free", "")],
        "": [(0, "paid", ""), (3, "free", "")],
    }
    rows = [(n, user, None if day is None else int(day * DAY), level, page) for user, own in told.items() for n, (day, level, page) in enumerate(own)]
    events = spark.createDataFrame(rows, "event_id bigint, userId string, ts bigint, level string, page string")
    subscriptions = paid_subscriptions(events)
    assert sorted(map(tuple, subscriptions.collect())) == [("cancels", 2, True), ("changes", 1, False), ("changes", 4, True), ("stays", 4, False)]
    survival = [tuple(r) for r in subscription_survival(subscriptions).orderBy("days").collect()]
    assert [r[:4] for r in survival] == [(1, 4, 0, 1), (2, 3, 1, 0), (4, 2, 1, 1)]
    assert [r[4] for r in survival] == pytest.approx([1, 2 / 3, 1 / 3])


def test_filters_read_a_small_part(spark, sf_small):
    read = ep.layout_songplay_two_filters(spark, sf_small).cache()
    fact = ep.build_songplay(spark, sf_small)
    total = fact.count()
    assert total >= 50_000
    values = {"location": F.col("location"), "day": F.date_format("start_time", "yyyy-MM-dd")}
    for name, value in values.items():
        own = read.where(F.col("filter") == name)
        expected = {(r[0], r[1]) for r in fact.groupBy(value.alias("value")).count().collect()}
        assert {(r.value, r.n_rows) for r in own.collect()} == expected
        assert own.where("n_rows_read < n_rows").count() == 0
        assert own.agg(F.avg(F.col("n_rows_read") - F.col("n_rows"))).first()[0] <= total / 4
