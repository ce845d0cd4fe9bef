"""Reports on how the activity log meets the song catalog.

The fact table matches plays to the catalog by exact artist name, which
makes a few names dominate the build and loses plays whose name differs
only in case, blanks or Unicode form.  These reports measure both, check
the catalog for repeated and re-credited ids, and match plays to the one
song they actually name.  Every report aggregates each side before any
join, so joins move per-name or per-id counts rather than log rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.functions.text import normalize_name
from playmart.plans.star import plays
from playmart.schemas import SONG_FIELDS

SONG_COLUMNS = [name for name, _ in SONG_FIELDS]


def artist_fanout_report(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per name on both sides: plays, catalog rows, their product, artist ids."""
    p = plays(events).where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count(F.lit(1)).alias("n_plays")
    )
    c = catalog.where(F.col("artist_name").isNotNull()).groupBy(F.col("artist_name").alias("artist")).agg(
        F.count(F.lit(1)).alias("n_catalog_rows"), F.countDistinct("artist_id").alias("n_artist_ids")
    )
    joined = p.join(c, "artist")
    return joined.select(
        "artist",
        "n_plays",
        "n_catalog_rows",
        (F.col("n_plays") * F.col("n_catalog_rows")).alias("n_pairs"),
        "n_artist_ids",
    )


def catalog_names(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("artist_name").isNotNull()).select(F.col("artist_name").alias("artist")).distinct()


def unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays whose artist matches no catalog name, by the name sent.

    Returns artist (NULL one group), n_plays and n_users ('' counts).
    """
    per_user = plays(events).groupBy("artist", "userId").agg(F.count(F.lit(1)).alias("n"))
    lost = per_user.join(catalog_names(catalog), "artist", "left_anti")
    return lost.groupBy("artist").agg(
        F.sum("n").cast("bigint").alias("n_plays"), F.count(F.lit(1)).alias("n_users")
    )


def artist_name_near_misses(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched play names equal to a catalog name after normalisation.

    Names are normalised by NFC composition, full case folding, trimming
    and collapsing inner white space.  Only the distinct unmatched names
    and the distinct catalog names are normalised.
    """
    names = catalog_names(catalog)
    lost = (
        plays(events)
        .where(F.col("artist").isNotNull())
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("n_plays"))
        .join(names, "artist", "left_anti")
    )
    lost_norm = lost.withColumn("norm", normalize_name(F.col("artist")))
    cat_norm = names.select(F.col("artist").alias("catalog_name")).withColumn(
        "norm", normalize_name(F.col("catalog_name"))
    )
    pairs = lost_norm.join(cat_norm, "norm").where(F.col("artist") != F.col("catalog_name"))
    return pairs.select("artist", "catalog_name", F.col("n_plays").cast("bigint"))


def exact_song_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched to the song they name: artist, title and length all equal."""
    p = plays(events).select("event_id", "artist", "song", "length").where(
        F.col("artist").isNotNull() & F.col("song").isNotNull() & F.col("length").isNotNull()
    )
    c = catalog.select("artist_name", "title", "duration", "song_id", "artist_id").distinct()
    cond = (p["artist"] == c["artist_name"]) & (p["song"] == c["title"]) & (p["length"] == c["duration"])
    return p.join(c, cond).select("event_id", "song_id", "artist_id").distinct()


def monthly_artist_shares(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each artist id's share of a month's plays, the basis for paying artists.

    A play is credited to the song it names exactly (artist, title and
    length), in equal parts if several artist ids hold that song.  Plays
    without a match or a time are left out.  Plays are counted by month and
    song before they meet the catalog.
    """
    song = ["artist", "song", "length"]
    counts = plays(events).where("ts IS NOT NULL").groupBy(F.trunc(tf.day_of("ts"), "month").alias("month"), *song).agg(F.count("*").alias("n"))
    holders = catalog.groupBy(F.col("artist_name").alias("artist"), F.col("title").alias("song"), F.col("duration").alias("length")).agg(
        F.collect_set("artist_id").alias("ids")
    )
    parts = counts.join(holders, song).select("month", F.explode("ids").alias("artist_id"), (F.col("n") / F.size("ids")).alias("part"))
    credited = parts.groupBy("month", "artist_id").agg(F.sum("part").alias("credited_plays"))
    totals = credited.groupBy("month").agg(F.sum("credited_plays").alias("total"))
    return credited.join(totals, "month").select("month", "artist_id", "credited_plays", (F.col("credited_plays") / F.col("total")).alias("share"))


def catalog_duplicates(catalog: DataFrame) -> DataFrame:
    """Song ids in more than one catalog row: song_id, n_rows, n_versions."""
    return (
        catalog.groupBy("song_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*SONG_COLUMNS)).alias("n_versions"),
        )
        .where(F.col("n_rows") > 1)
    )


def artist_name_variants(catalog: DataFrame) -> DataFrame:
    """Artist ids credited under more than one name, with the sorted names."""
    names = catalog.where(F.col("artist_name").isNotNull()).select("artist_id", "artist_name").distinct()
    grouped = names.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("artist_name")).alias("names")
    )
    return grouped.where(F.col("n_names") > 1)


def catalog_corrections(catalog: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New catalog records that re-deliver a known song id with other values.

    ``new_rows`` are accepted catalog lines (file_path plus the 10 loaded
    columns).  A line qualifies when its song id is in the catalog and its
    values equal none of that id's versions; ``changed_columns`` lists the
    columns that differ from every version.
    """
    versions = catalog.select(*SONG_COLUMNS).distinct()
    v = versions.select(*[F.col(c).alias(f"v_{c}") for c in SONG_COLUMNS])
    n = new_rows.select("file_path", "line_no", *SONG_COLUMNS)
    pairs = n.join(v, n["song_id"] == v["v_song_id"])
    eq = {c: F.col(c).eqNullSafe(F.col(f"v_{c}")) for c in SONG_COLUMNS}
    all_eq = F.lit(True)
    for c in SONG_COLUMNS:
        all_eq = all_eq & eq[c]
    per_line = pairs.groupBy("file_path", "line_no", "song_id").agg(
        F.count(F.lit(1)).alias("n_catalog_versions"),
        F.max(all_eq.cast("int")).alias("exact"),
        *[F.max(eq[c].cast("int")).alias(f"same_{c}") for c in SONG_COLUMNS],
    )
    changed = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"same_{c}") == 0, F.lit(c)) for c in SONG_COLUMNS]),
            lambda x: x.isNotNull(),
        )
    )
    return per_line.where(F.col("exact") == 0).select(
        "file_path", "song_id", F.col("n_catalog_versions").cast("bigint"), changed.alias("changed_columns")
    )


def merge_song_tuples(songs: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Song tuples of ``new_rows`` not already in ``songs`` (NULLs equal)."""
    cols = ["song_id", "title", "artist_id", "year", "duration"]
    fresh = new_rows.select(*cols).distinct()
    existing = songs.select(*[F.col(c).alias(f"s_{c}") for c in cols])
    # eqNullSafe makes NULLs equal in the anti-join.
    cond = None
    for c in cols:
        e = fresh[c].eqNullSafe(existing[f"s_{c}"])
        cond = e if cond is None else cond & e
    return fresh.join(existing, cond, "left_anti")


def song_play_coverage(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog artist id: its songs, how many were ever played, and the share.

    A song counts as played when some play names it exactly (artist, title
    and length); catalog songs no play names show what listeners never
    reach.
    """
    songs = catalog.select("artist_id", "song_id").distinct()
    played = exact_song_matches(events, catalog).select("artist_id", "song_id").distinct()
    marked = songs.join(played.withColumn("played", F.lit(1)), ["artist_id", "song_id"], "left")
    per_artist = marked.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_songs"), F.count("played").alias("n_played")
    )
    return per_artist.withColumn("played_share", F.col("n_played") / F.col("n_songs"))


def song_versions(delivered: DataFrame) -> DataFrame:
    """Type-2 history of songs from their delivered lines.

    A song's lines are taken by delivery time, file and line.  One whose
    title, artist, year or duration differs from the line before it opens a
    version, which holds until the next one opens.
    """
    song = Window.partitionBy("song_id")
    order = ["delivered_at", "file_path", "line_no"]
    values = F.struct("title", "artist_id", "year", "duration")
    lines = delivered.withColumn("before", F.lag(values).over(song.orderBy(*order)))
    opening = lines.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(values))
    return opening.select(
        "song_id",
        F.row_number().over(song.orderBy(*order)).alias("version_no"),
        "title",
        "artist_id",
        "year",
        "duration",
        "file_path",
        F.col("delivered_at").alias("valid_from"),
        F.lead("delivered_at").over(song.orderBy(*order)).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())
