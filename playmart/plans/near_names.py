"""Misspelled names: pairs of names that few edits turn into each other.

No name is compared with all others.  Two names of at most 24 characters are
candidates if deleting up to two characters from each can give the same text,
which holds for any two names within two edits.  Longer names have too many such
texts.  Two edits leave one third of a longer name untouched, so there a third
has to occur in the other name, at most two places away.
Candidates are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_name
from playmart.plans.star import plays

MOST_EDITS = 2
#: The longest played name whose candidates are found by deleting characters.
SHORT_NAME = 24


def deletions(name: str) -> Column:
    """The distinct texts that a name gives without any, one or two of its characters."""
    without = lambda text, k: F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text)))
    places = lambda text: F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    one = F.array_distinct(F.transform(places(F.col(name)), lambda k: without(F.col(name), k)))
    two = F.flatten(F.transform(one, lambda text: F.transform(places(text), lambda k: without(text, k))))
    return F.array_distinct(F.concat(F.array(F.col(name)), one, two))


def _third(length: Column, k: Column) -> tuple[Column, Column]:
    """First place and length of a third of a name."""
    begin, end = (length * k / 3).cast("int"), (length * (k + 1) / 3).cast("int")
    return begin + 1, end - begin


def thirds(name: str) -> Column:
    """The three thirds of a name, each with the name's length and its number."""
    part = lambda k: F.struct(F.length(name).alias("length"), k.alias("k"), F.substring(F.col(name), *_third(F.length(name), k)).alias("text"))
    return F.transform(F.array(*[F.lit(k) for k in range(3)]), part)


def possible_thirds(name: str) -> Column:
    """Every third that a name within two edits of this one can share with it."""
    near = range(-MOST_EDITS, MOST_EDITS + 1)
    tries = [F.struct(F.lit(more).alias("more"), F.lit(k).alias("k"), F.lit(shift).alias("shift")) for more in near for k in range(3) for shift in near]

    def part(t: Column) -> Column:
        length = F.length(name) + t["more"]
        begin, size = _third(length, t["k"])
        text = F.when(begin + t["shift"] >= 1, F.substring(F.col(name), begin + t["shift"], size))
        return F.struct(length.alias("length"), t["k"].alias("k"), text.alias("text"))

    return F.array_distinct(F.transform(F.array(*tries), part))


def near_pairs(names: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs of ``name`` and ``other`` within two edits and a quarter of the name's length, with their ``distance``.

    Both tables have one distinct column of that name.  A name gives hundreds
    of texts, so neither side's texts are ever copied to every worker, however
    small its names look.  Texts meet by their hashes, which only adds candidates.
    """
    hashed = lambda rows: rows.withColumn("text", F.xxhash64("text"))
    short = F.length("name") <= SHORT_NAME
    by_deletion = hashed(names.where(short).select("name", F.explode(deletions("name")).alias("text"))).join(
        hashed(others.where(F.length("other") <= SHORT_NAME + MOST_EDITS).select("other", F.explode(deletions("other")).alias("text"))).hint("merge"),
        "text",
    )
    by_third = hashed(names.where(~short).select("name", F.inline(possible_thirds("name"))).where("text IS NOT NULL")).join(
        hashed(others.where(F.length("other") > SHORT_NAME - MOST_EDITS).select("other", F.inline(thirds("other")))).hint("merge"),
        ["length", "k", "text"],
    )
    pairs = by_deletion.select("name", "other").union(by_third.select("name", "other")).distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "other", MOST_EDITS))
    return near.where((F.col("distance") >= 0) & (4 * F.col("distance") <= F.length("name")))


def misspelled_artist_names(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Played artist names that no catalog name equals, with the closest catalog names.

    Names are compared as in ``artist_name_near_misses``: without regard to
    case, outer and repeated blanks and Unicode composition.  A name may be at
    most two edits and a quarter of its length away; all closest ones are
    kept.  Returns artist, catalog_name, distance and n_plays.
    """
    played = plays(events).where(F.col("artist").isNotNull()).groupBy("artist").agg(F.count(F.lit(1)).alias("n_plays"))
    played = played.withColumn("name", normalize_name("artist"))
    credited = catalog.select(F.col("artist_name").alias("catalog_name")).where("catalog_name IS NOT NULL").distinct()
    credited = credited.withColumn("other", normalize_name("catalog_name"))
    known = credited.select("other").distinct()
    lost = played.join(known, F.col("name") == F.col("other"), "left_anti")
    pairs = near_pairs(lost.select("name").distinct(), known)
    closest = pairs.groupBy("name").agg(F.min("distance").alias("distance"))
    return lost.join(pairs.join(closest, ["name", "distance"]), "name").join(credited, "other").select("artist", "catalog_name", "distance", "n_plays")
