"""Misspelled names against a comparison of all pairs."""

from __future__ import annotations

import random

from playmart.plans.near_names import misspelled_artist_names, near_pairs


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def changed(rng, name, edits):
    for _ in range(edits):
        k = rng.randrange(len(name) + 1)
        name = rng.choice([name[:k] + rng.choice("xyé漢😀 ") + name[k:], name[:k] + name[k + 1 :], name[:k] + "q" + name[k + 1 :]])
    return name


def test_equals_all_pairs(spark):
    rng = random.Random(12)
    names = {"".join(rng.choices("abcd é", k=rng.choice([1, 3, 4, 7, 8, 20, 22, 23, 24, 25, 26, 27, 60, 300]))) for _ in range(120)}
    others = {changed(rng, n, rng.randrange(4)) for n in names for _ in range(3)} | {""}
    found = near_pairs(spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame([(n,) for n in others], "other string"))
    expected = {(a, b, d) for a in names for b in others if abs(len(a) - len(b)) < 3 and (d := distance(a, b)) <= 2 and 4 * d <= len(a)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and len(expected) > 100
    assert set(got) == expected


def test_closest_catalog_names(spark):
    played = ["Velvet Harbour", "velvet harbour", "Velvet  HARBOR", "Nobody Near", "The Kites", None, "Velvet Harbour"]
    events = spark.createDataFrame([("NextSong", a) for a in played] + [("Home", "Velvet Harbur")], "page string, artist string")
    catalog = spark.createDataFrame([("Velvet Harbor",), ("VELVET HARBOR",), ("Velvet Arbor",), ("The Mites",), ("The Bites",), (None,)], "artist_name string")
    got = {tuple(r) for r in misspelled_artist_names(events, catalog).collect()}
    assert got == {
        ("Velvet Harbour", "Velvet Harbor", 1, 2), ("Velvet Harbour", "VELVET HARBOR", 1, 2),
        ("velvet harbour", "Velvet Harbor", 1, 1), ("velvet harbour", "VELVET HARBOR", 1, 1),
        ("The Kites", "The Mites", 1, 1), ("The Kites", "The Bites", 1, 1),
    }
