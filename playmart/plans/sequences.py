"""Songs that listeners often play in the same order.

Sequences grow song by song, as in PrefixSpan.  For each sequence and session
only the place is kept at which the sequence can end first, since any longer
one can go on from there.  A sequence that is too rare can't become frequent
again, so each round only extends the frequent ones, by frequent songs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.identity import stabilize
from playmart.plans.star import plays


def frequent_song_sequences(events: DataFrame, least_sessions: int = 10, least_share: float = 0.02) -> DataFrame:
    """Sequences of two or more songs in enough sessions: artists, songs (in playing order) and n_sessions.

    A session is what one listener plays under one session number.  Other
    plays may come between the songs of a sequence.  ``events`` should hold
    each log record once.
    """
    named = plays(events).where("ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL")
    rows = stabilize(named.select("userId", "sessionId", "ts", "event_id", F.struct("artist", "song").alias("song")))
    session = ["userId", "sessionId"]
    least = max(least_sessions, math.ceil(least_share * rows.select(session).distinct().count() - 1e-9))
    known = rows.select("song", *session).distinct().groupBy("song").count().where(F.col("count") >= least).select("song")
    # A play's place is its time, so no session has to be put in order.
    at = F.struct("ts", "event_id").alias("at")
    items = stabilize(rows.join(known, "song").select(*session, at, "song"))

    ends = items.groupBy(*session, F.array("song").alias("sequence")).agg(F.min("at").alias("end"))
    found = None
    while True:
        longer = (
            ends.join(items, session)
            .where(F.col("at") > F.col("end"))
            .groupBy(*session, F.concat("sequence", F.array("song")).alias("sequence"))
            .agg(F.min("at").alias("end"))
        )
        longer = stabilize(longer)
        frequent = stabilize(longer.groupBy("sequence").agg(F.count(F.lit(1)).alias("n_sessions")).where(F.col("n_sessions") >= least))
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            return found.select(F.col("sequence.artist").alias("artists"), F.col("sequence.song").alias("songs"), "n_sessions")
        ends = longer.join(frequent.select("sequence"), "sequence", "left_semi")
