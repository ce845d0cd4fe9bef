"""Levels held at a time against a search through all intervals."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from playmart.plans.activity import levels_held


def test_equals_search_of_all_intervals(spark):
    rng = random.Random(6)
    begin = datetime(2018, 11, 1)
    history, plays = [], []
    for user in ["a", "b", "c", "heavy"]:
        at = begin + timedelta(days=rng.randrange(40))
        for k in range(30):
            # Intervals from none at all to months, one after the other.
            end = at + timedelta(seconds=rng.choice([0, 1, 3600, 86_400 * 70]))
            history.append((user, ["free", "paid"][k % 2], at, end if k < 29 or user == "b" else None, False))
            at = end
    starts = [h[2] for h in history]
    for n in range(1500):
        user = rng.choice(["a", "b", "c", "heavy", "heavy", "heavy", "unknown", ""])
        at = rng.choice([rng.choice(starts), begin + timedelta(seconds=rng.randrange(86_400 * 2000)), None])
        plays.append((n, user, at))
    got = levels_held(
        spark.createDataFrame(plays, "n int, user_id string, start_time timestamp_ntz"),
        spark.createDataFrame(history, "user_id string, level string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"),
    )
    held = lambda user, at: [h[1] for h in history if at and h[0] == user and h[2] <= at and (h[3] is None or at < h[3])]
    expected = [(n, user, at, (held(user, at) or [None])[0]) for n, user, at in plays]
    assert sorted(map(tuple, got.collect())) == expected
    assert sum(r[3] is not None for r in expected) > 300
