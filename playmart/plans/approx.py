"""Estimates that stay cheap over the whole history, and reproducible samples.

* Distinct listeners use mergeable HLL sketches (``hll_sketch_agg``):
  sketches of days or log parts can be stored and unioned later
  (``hll_union_agg``) without rereading rows.  With ``lg_k = 14`` the
  relative standard error is about 0.8%, far inside a 5% bound.
* Most played artists of any period come from mergeable frequent-item
  sketches, one for each day.  A count is off by at most 3.5 / 32768 of the
  period's plays, about 0.01%.
* Quantiles use ``percentile_approx`` with a rank error of 1/accuracy.
* The top-artist counts are exact per-name counts; Spark reduces them
  partially on every partition, so one pass over the log suffices and the
  result meets any error bound.
* Samples keep a row when a hash of its content and the seed falls under
  the fraction: independent of partitioning, so the same seed and input
  give the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.plans.activity import session_summary
from playmart.plans.reports import for_each_alike
from playmart.plans.star import plays

HLL_LG_K = 14
#: Names that a frequent-item sketch has room for; its table is the next power of two above 4/3 of it.
TRACKED_ARTISTS = 24_000
_HASH_SPACE = 1 << 62


def listener_sketches(events: DataFrame, *keys, lg_k: int = HLL_LG_K) -> DataFrame:
    """One mergeable HLL sketch of non-empty userIds per group of ``keys``."""
    listener = F.when(F.col("userId") != "", F.col("userId"))
    return events.groupBy(*keys).agg(F.hll_sketch_agg(listener, lg_k).alias("sketch"))


def daily_sketches(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """One sketch of its listeners for each day with a play."""
    return listener_sketches(plays(events).where(F.col("ts").isNotNull()), tf.day_of("ts").alias("day"), lg_k=lg_k)


def approx_daily_listeners(events: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct listeners per day with a play."""
    return daily_sketches(events, lg_k).select("day", F.hll_sketch_estimate("sketch").cast("double").alias("approx_listeners"))


def merge_sketches(sketches: DataFrame, *keys) -> DataFrame:
    """Union stored sketches per group, e.g. days into weeks or parts into days."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def by_period(days: DataFrame) -> DataFrame:
    """Each day's ``sketch`` under the day, week (from Monday) and month it counts for: period, period_start, sketch."""
    periods = F.array(
        *[
            F.struct(F.lit(name).alias("period"), F.trunc("day", name).alias("period_start") if name != "day" else F.col("day").alias("period_start"))
            for name in ("day", "week", "month")
        ]
    )
    return days.select(F.inline(periods), "sketch")


def daily_artist_sketches(events: DataFrame, tracked: int = TRACKED_ARTISTS) -> DataFrame:
    """For each day with a play of a named artist, a frequent-item sketch of the names."""
    named = plays(events).where(F.col("ts").isNotNull() & F.col("artist").isNotNull())
    return named.groupBy(tf.day_of("ts").alias("day")).agg(F.expr(f"approx_top_k_accumulate(artist, {tracked})").alias("sketch"))


def merge_artist_sketches(sketches: DataFrame, *keys, tracked: int = TRACKED_ARTISTS) -> DataFrame:
    """One sketch per group from frequent-item sketches of its parts."""
    return sketches.groupBy(*keys).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))


def top_artists_by_period(day_sketches: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played artists of each day, week and month, from the days' sketches alone."""
    merged = merge_artist_sketches(by_period(day_sketches), "period", "period_start")
    top = merged.select("period", "period_start", F.expr(f"inline(approx_top_k_estimate(sketch, {n}))").alias("artist", "n"))
    return top.select("period", "period_start", "artist", F.col("n").cast("double").alias("est_plays"))


def listeners_by_period(day_sketches: DataFrame) -> DataFrame:
    """Estimated listeners of each day, week (from Monday) and month, from the days' sketches alone."""
    merged = merge_sketches(by_period(day_sketches), "period", "period_start")
    return merged.select("period", "period_start", F.hll_sketch_estimate("sketch").cast("double").alias("approx_listeners"))


def approx_listeners_per_artist(songplay: DataFrame, alike: DataFrame | None = None, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct user_id values per artist id of the fact ('' counts).

    With ``alike`` the fact needs the rows of one of several like artists only.
    """
    # The sketch skips empty strings, so every id gets a prefix and '' counts.
    listener = F.concat(F.lit("u:"), F.col("user_id"))
    found = songplay.groupBy("artist_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(listener, lg_k)).cast("double").alias("approx_listeners")
    )
    return for_each_alike(found, alike).select("artist_id", "approx_listeners")


def approx_top_artists(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played artist names with their play counts."""
    counts = (
        plays(events)
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).cast("double").alias("est_plays"))
    )
    return counts.orderBy(F.desc("est_plays"), F.asc("artist")).limit(n)


def approx_session_length_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Estimated quantiles of app-session length in seconds."""
    durations = session_summary(events).where(F.col("duration_s").isNotNull())
    est = durations.agg(F.percentile_approx("duration_s", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("d"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.d").cast("double").alias("duration_s")
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row with probability ``fraction``, reproducibly for a seed."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in df.columns])
    u = F.pmod(h, F.lit(_HASH_SPACE))
    return df.where(u < F.lit(int(fraction * _HASH_SPACE)))


def sample_plays(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of plays with all columns."""
    return sample_rows(plays(events), fraction, seed)
