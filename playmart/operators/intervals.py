"""Looking up what held at a point in time.

Joining points with the intervals that contain them compares every point of
a key with every interval of it, and a key with many points fills one task.
``latest_start`` needs neither: points and starts are dealt into time bins,
each bin is gone through once, and what holds at a bin's begin comes from one
row for each key and bin.

``pairs_within`` pairs each row with those of the same key that follow it
within a given time.  It deals both sides into bins as wide as that time, so
only rows of the same or the next bin ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.joins import hot_key_join


def latest_start(points: DataFrame, starts: DataFrame, key: str, at: str, begin: str, bin_of) -> DataFrame:
    """Each row of ``points`` as ``point``, with the last row of ``starts`` not after it as ``found``.

    ``key`` names the key in both tables, ``at`` and ``begin`` their times.
    ``bin_of`` turns a time column into its bin, an integer that never falls as
    time goes on.  A key has at most one start at any time.  ``found`` is null
    for a point before its key's first start, and without a time or key.
    """
    point, start = F.struct(*points.columns), F.struct(*starts.columns)
    as_type = lambda rows, column: rows.select(column.alias("x")).schema["x"].dataType
    no_point, no_start = F.lit(None).cast(as_type(points, point)), F.lit(None).cast(as_type(starts, start))
    row = lambda rows, time, p, s: rows.select(F.col(key).alias("__key"), F.col(time).alias("__at"), p.alias("point"), s.alias("start"))
    rows = row(points, at, point, no_start).union(row(starts, begin, no_point, start)).withColumn("__bin", bin_of(F.col("__at")))

    # At the same time, starts come first.
    so_far = Window.partitionBy("__key", "__bin").orderBy("__at", F.col("point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("__within", F.last("start", ignorenulls=True).over(so_far)).where("point IS NOT NULL")
    bins = rows.groupBy("__key", "__bin").agg(F.max_by("start", F.when(F.col("start").isNotNull(), F.col("__at"))).alias("__last"))
    earlier = Window.partitionBy("__key").orderBy("__bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = bins.select("__key", "__bin", F.last("__last", ignorenulls=True).over(earlier).alias("__carried")).where("__carried IS NOT NULL")
    return within.join(carried, ["__key", "__bin"], "left").select("point", F.coalesce("__within", "__carried").alias("found"))


def pairs_within(first: DataFrame, second: DataFrame, key: str, at: str, longest: int) -> DataFrame:
    """Pairs of rows with the same ``key`` where ``second.at - first.at`` is from 0 to ``longest``.

    Returns the rows as the structs ``first`` and ``second``.  ``at`` is an
    integer time.  Rows without a key or time are in no pair, and repeated
    rows pair each on their own.  A key with very many rows in one bin is
    split over several tasks.
    """

    def keyed(rows: DataFrame, name: str, bins) -> DataFrame:
        rows = rows.where(F.col(key).isNotNull() & F.col(at).isNotNull())
        dealt = rows.select(F.struct(*rows.columns).alias(name), F.explode(bins).alias("__bin"))
        return dealt.select(name, F.concat_ws(":", "__bin", f"{name}.{key}").alias(f"__{name}"))

    # Whole division never falls as time goes on, and grows by at most 1 within the longest time.
    own = F.expr(f"`{at}` div {int(longest)}")
    met = hot_key_join(keyed(first, "first", F.array(own, own + 1)), keyed(second, "second", F.array(own)), "__first", "__second")
    return met.where((F.col(f"second.{at}") - F.col(f"first.{at}")).between(0, longest)).select("first", "second")
