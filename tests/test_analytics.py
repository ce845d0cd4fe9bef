"""Graph, approximate, sequence and model jobs against brute-force versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.operators.sequence import drop_prepared, with_next, with_previous, with_running_count
from playmart.plans import activity, approx, star
from playmart.sources import tables as src


@pytest.fixture(scope="module")
def events(spark, sf_small):
    return src.staging_events(spark, sf_small)


@pytest.fixture(scope="module")
def plays_py(events):
    return [r.asDict() for r in events.where("page = 'NextSong'").collect()]


def test_sequence_helpers_equal_whole_key_windows(spark):
    # Made-up rows: one hot key spread over many tiny buckets, with ties.
    rows = [("hot", t, i, i % 3) for i, t in enumerate([5, 1, 1, 9, 30, 31, 2, 77, 78, 79, 200] * 3)]
    rows += [("cold", 3, 100, 1), ("cold", 4, 101, 0), (None, 1, 102, 1)]
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    got = with_previous(df, ["k"], F.expr("t div 7"), ["t", "id"], ["v"])
    got = with_running_count(got, ["k"], F.expr("t div 7"), ["t", "id"], "v", "run")
    by_key = defaultdict(list)
    for k, t, i, v in rows:
        by_key[k].append((t, i, v))
    expected = {}
    for k, items in by_key.items():
        prev, run = None, 0
        for t, i, v in sorted(items):
            run += v
            expected[i] = (prev, run)
            prev = v
    assert {r.id: (r.prev_v, r.run) for r in got.collect()} == expected
    nxt = with_next(drop_prepared(got), ["k"], F.expr("t div 7"), ["t", "id"], ["v"])
    following = {}
    for k, items in by_key.items():
        ordered = sorted(items)
        for (t, i, v), after in zip(ordered, ordered[1:] + [None]):
            following[i] = after[2] if after else None
    assert {r.id: r.next_v for r in nxt.collect()} == following


def test_approximations_within_bounds(spark, sf_small, events, plays_py):
    daily = defaultdict(set)
    for p in plays_py:
        if p["ts"] is not None and p["userId"] != "":
            daily[p["ts"] // 1000 // 86400 if p["ts"] >= 0 else -((-p["ts"] // 1000) // 86400)].add(p["userId"])
    exact = {r.day: r.n_listeners for r in activity.daily_active_users(events).collect()}
    for r in approx.approx_daily_listeners(events).collect():
        assert abs(r.approx_listeners - exact[r.day]) <= 0.05 * exact[r.day]
    catalog = src.staging_songs(spark, sf_small)
    fact = star.songplay_rows(events, catalog)
    exact_a = {r.artist_id: r.n for r in fact.groupBy("artist_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    got_a = {r.artist_id: r.approx_listeners for r in approx.approx_listeners_per_artist(fact).collect()}
    assert set(got_a) == set(exact_a)
    assert all(abs(got_a[k] - v) <= 0.05 * v for k, v in exact_a.items())
    counts = defaultdict(int)
    for p in plays_py:
        if p["artist"] is not None:
            counts[p["artist"]] += 1
    c20 = sorted(counts.values(), reverse=True)[19]
    top = {r.artist: r.est_plays for r in approx.approx_top_artists(events).collect()}
    assert len(top) == 20
    assert all(abs(v - counts[a]) <= 0.01 * counts[a] and counts[a] >= 0.99 * c20 for a, v in top.items())
    assert all(a in top for a, c in counts.items() if c > 1.01 * c20)


def test_session_length_quantiles(events):
    durations = sorted(r.duration_s for r in activity.session_summary(events).where("duration_s IS NOT NULL").collect())
    n = len(durations)

    def exact(p):
        k = max(0, math.ceil(p * n) - 1)
        return durations[k]

    got = [(r.q, r.duration_s) for r in approx.approx_session_length_quantiles(events).collect()]
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    for q, v in got:
        assert exact(max(q - 0.01, 0)) <= v <= exact(min(q + 0.01, 1))
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_sample_is_reproducible_and_near_one_percent(events):
    a = approx.sample_plays(events, 0.01, seed=3)
    b = approx.sample_plays(events.repartition(3), 0.01, seed=3)
    rows_a = sorted(r.event_id for r in a.collect())
    assert rows_a == sorted(r.event_id for r in b.collect())
    n = events.where("page = 'NextSong'").count()
    assert abs(len(rows_a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert rows_a != sorted(r.event_id for r in approx.sample_plays(events, 0.01, seed=4).collect())


def test_rollup_has_a_total_without_plays(events):
    from playmart.plans.activity import plays_by_state_rollup

    assert [tuple(r) for r in plays_by_state_rollup(events.limit(0)).collect()] == [(None, None, 3, 0)]
