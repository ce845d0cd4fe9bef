"""The star schema: one song-play fact and four dimensions.

Every build is a pure function of the staging DataFrames.  The rules
follow the warehouse's own SQL, not a textbook star schema:

* a play is a log row whose ``page`` is exactly ``NextSong``;
* the fact joins plays to the catalog on the artist **name** only, so a
  play yields a row for every catalog song credited to that name, and
  plays whose name is NULL or unknown give nothing;
* each table keeps distinct whole rows (NULLs equal), so a listener seen
  as both free and paid, or an artist with two spellings, has two rows;
* times are zone-less: 1970-01-01 00:00:00 plus ``ts div 1000`` seconds.

Builds enforce the NOT NULL requirements of their table (a play with no
time fails the fact and the time dimension).  Audits pass
``enforce=False`` to see the rows a build would have refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.operators.constraints import enforce_not_null
from playmart.operators.identity import with_identity
from playmart.operators.joins import hot_key_join, numbered_join
from playmart.schemas import SONGPLAY, SONGS, ARTISTS, TIMES, USERS

PLAY_PAGE = "NextSong"

SONGPLAY_TUPLE = [
    "start_time",
    "user_id",
    "level",
    "song_id",
    "artist_id",
    "session_id",
    "location",
    "user_agent",
]

PLAY_COLUMNS = [c for c in SONGPLAY_TUPLE if c not in ("song_id", "artist_id")]


def plays(events: DataFrame) -> DataFrame:
    """Log rows that are plays: ``page`` exactly ``NextSong``."""
    return events.where(F.col("page") == PLAY_PAGE)


def catalog_credits(catalog: DataFrame) -> DataFrame:
    """Distinct (artist_name, song_id, artist_id) credits with a name.

    De-duplicating the catalog side before the join shrinks the join's
    fan-out without changing the distinct fact rows.
    """
    return (
        catalog.select("artist_name", "song_id", "artist_id")
        .where(F.col("artist_name").isNotNull())
        .distinct()
    )


def play_rows(events: DataFrame) -> DataFrame:
    """The plays' columns of the fact (``PLAY_COLUMNS``), and the artist name played."""
    return plays(events).select(
        tf.start_time("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("sessionId").cast("string").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
        F.col("artist"),
    )


def songplay_rows(events: DataFrame, catalog: DataFrame, enforce: bool = True) -> DataFrame:
    """Distinct fact tuples, before numbering.

    Repeated plays are dropped before they meet the catalog, so the joined
    rows, which can be many times the plays, are never moved.  Only a song
    credited under several names can give a tuple twice, when its names are
    played by one listener in the same second.  Such songs are joined apart.

    The join is an equi-join on the name.  Names that make a large share of
    the joined rows are spread over many tasks
    (:func:`~playmart.operators.joins.hot_key_join`).
    """
    return songplay_rows_of(play_rows(events), catalog, enforce)


def songplay_rows_of(p: DataFrame, catalog: DataFrame, enforce: bool = True) -> DataFrame:
    """:func:`songplay_rows` of plays in the form of :func:`play_rows`."""
    once, renamed = credits_by_names(catalog)
    joined = lambda credits: hot_key_join(p, credits, "artist", "artist_name", distinct_left=True).select(*SONGPLAY_TUPLE)
    rows = joined(once)
    if not renamed.isEmpty():
        rows = rows.union(joined(renamed).distinct())
    return enforce_not_null(rows, SONGPLAY) if enforce else rows


def songplay_counts(events: DataFrame, catalog: DataFrame, *columns: str, songs: DataFrame | None = None, enforce: bool = True) -> DataFrame:
    """The :func:`songplay_rows` counted by some of their ``columns``: these and ``n_rows``.

    A value may have several rows, whose ``n_rows`` add up to its fact rows.
    Distinct plays are counted before they meet the catalog, and so are the
    credits.  The fact rows, which grow faster than the log where many songs
    share a name, are thus never made.  Plays are told apart by a digest of 128 bits.
    With ``songs`` a fact row counts once for each row that its song has there, and
    ``title`` may be one of the columns.
    """
    p = play_rows(events)
    of_play = [c for c in columns if c in PLAY_COLUMNS]
    of_song = [c for c in columns if c not in PLAY_COLUMNS]
    once, renamed = credits_by_names(catalog)
    # A digest skips NULLs, so it also takes which columns are NULL.
    values = [*PLAY_COLUMNS, *[F.col(c).isNull() for c in PLAY_COLUMNS]]
    digests = [F.xxhash64(*values).alias("__digest"), F.xxhash64(*values[::-1]).alias("__digest2")]
    titled = lambda rows: rows if songs is None else rows.join(songs.select("song_id", "title"), "song_id")
    n_credits = titled(once).groupBy("artist_name", *of_song).agg(F.count(F.lit(1)).alias("n_right"))
    met = hot_key_join(p.select("artist", *of_play, *digests), n_credits, "artist", "artist_name", count_left_by=of_play)
    rows = met.select(*columns, (F.col("n_left") * F.col("n_right")).alias("n_rows"))
    if not renamed.isEmpty():
        again = hot_key_join(p, renamed, "artist", "artist_name", distinct_left=True).select(*SONGPLAY_TUPLE).distinct()
        rows = rows.union(titled(again).groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")))
    return enforce_not_null(rows, SONGPLAY) if enforce else rows


def artists_alike(catalog: DataFrame) -> DataFrame:
    """Every credited ``artist_id`` with the smallest one, ``like``, whose fact rows have the same plays.

    Artists are alike if they have as many songs under each of the same names.  An
    artist with a song under several names is only like itself.
    """
    once, renamed = credits_by_names(catalog)
    per_name = once.groupBy("artist_id", "artist_name").agg(F.count(F.lit(1)).alias("n"))
    own = renamed.select("artist_id", F.col("artist_id").alias("own")).distinct()
    names = per_name.groupBy("artist_id").agg(F.sort_array(F.collect_list(F.struct("artist_name", "n"))).alias("names"))
    names = names.join(own, "artist_id", "full")
    return names.select("artist_id", F.min("artist_id").over(Window.partitionBy("names", "own")).alias("like"))


def credits_of_first_names(events: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """Catalog rows of all artists with one of the first ``n`` names (NULL last) that the fact's artists have."""
    played = plays(events).select(F.col("artist").alias("artist_name")).distinct()
    heard = catalog.join(played, "artist_name", "left_semi").select("artist_id")
    names = catalog.join(heard, "artist_id", "left_semi").select(F.col("artist_name").alias("__name")).distinct()
    first = names.orderBy(F.asc_nulls_last("__name")).limit(n)
    named = catalog.join(F.broadcast(first), F.col("artist_name").eqNullSafe(F.col("__name")), "left_semi")
    return catalog.join(named.select("artist_id"), "artist_id", "left_semi")


def credits_by_names(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The :func:`catalog_credits` of songs credited under one name, and of those under several."""
    names = F.count(F.lit(1)).over(Window.partitionBy("song_id", "artist_id"))
    credits = catalog_credits(catalog).withColumn("n_names", names)
    return credits.where("n_names = 1").drop("n_names"), credits.where("n_names > 1").drop("n_names")


def build_songplay(events: DataFrame, catalog: DataFrame, start_id: int = 0, enforce: bool = True) -> DataFrame:
    """The fact table with ``songplay_id`` numbering its rows from ``start_id``.

    Its rows are those of :func:`songplay_rows`.  To number them, only the
    plays are stored (:func:`~playmart.operators.joins.numbered_join`).
    """
    p = play_rows(events)
    once, renamed = credits_by_names(catalog)
    rows, end = numbered_join(p, once, "artist", "artist_name", "songplay_id", start_id)
    rows = rows.select("songplay_id", *SONGPLAY_TUPLE)
    if not renamed.isEmpty():
        again = hot_key_join(p, renamed, "artist", "artist_name", distinct_left=True).select(*SONGPLAY_TUPLE).distinct()
        rows = rows.union(with_identity(again, "songplay_id", start=end))
    return enforce_not_null(rows, SONGPLAY) if enforce else rows


def build_users(events: DataFrame, enforce: bool = True) -> DataFrame:
    """Distinct listener tuples seen on plays, matched to the catalog or not."""
    rows = plays(events).select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        F.col("level"),
    )
    return enforce_not_null(rows.distinct(), USERS) if enforce else rows.distinct()


def build_songs(catalog: DataFrame, enforce: bool = True) -> DataFrame:
    """Distinct song tuples of the whole catalog, played or not."""
    rows = catalog.select("song_id", "title", "artist_id", F.col("year").cast("smallint"), "duration")
    return enforce_not_null(rows.distinct(), SONGS) if enforce else rows.distinct()


def build_artists(catalog: DataFrame, enforce: bool = True) -> DataFrame:
    """Distinct artist tuples: one per name and place an artist id is credited with."""
    rows = catalog.select(
        F.col("artist_id"),
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return enforce_not_null(rows.distinct(), ARTISTS) if enforce else rows.distinct()


def time_parts(start_time: DataFrame) -> DataFrame:
    """Calendar parts of a ``start_time`` column."""
    t = F.col("start_time")
    return start_time.select(
        t,
        tf.extract_hour(t).alias("hour"),
        tf.extract_day(t).alias("day"),
        tf.extract_week(t).alias("week"),
        tf.extract_month(t).alias("month"),
        tf.extract_year(t).alias("year"),
        tf.extract_weekday(t).alias("weekday"),
    )


def build_times(events: DataFrame, enforce: bool = True) -> DataFrame:
    """Each distinct second in which any play happened, with its calendar parts."""
    seconds = plays(events).select(tf.start_time("ts").alias("start_time")).distinct()
    return enforce_not_null(time_parts(seconds), TIMES) if enforce else time_parts(seconds)


STAR_BUILDS = ("songplay", "users", "songs", "artists", "times")


def build(name: str, events: DataFrame, catalog: DataFrame, start_id: int = 0) -> DataFrame:
    """The rows of one star table, by name."""
    if name == "songplay":
        return build_songplay(events, catalog, start_id)
    if name == "users":
        return build_users(events)
    if name == "songs":
        return build_songs(catalog)
    if name == "artists":
        return build_artists(catalog)
    if name == "times":
        return build_times(events)
    raise KeyError(name)
