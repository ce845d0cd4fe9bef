"""Post-load checks on staging and star tables.

Keys and NOT NULL requirements are declared but Parquet does not enforce
them, so these reports show where the data breaks them.  Each check is
one aggregation per table; the integrity check takes the fact as row counts
of its keys, so the anti-joins against the dimensions move per-key counts
rather than fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.constraints import not_null_counts, repeated_keys, union_all
from playmart.schemas import LOG_FIELDS, SPECS


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values occurring more than once: table, key (as text), n_rows.

    ``tables`` maps a warehouse table name to its rows; each is audited by
    its declared key.
    """
    frames = [repeated_keys(df, name, SPECS[name].key) for name, df in tables.items() if SPECS[name].key]
    return union_all(frames)


def not_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column: table, column, n_null."""
    return union_all([not_null_counts(df, SPECS[name]) for name, df in tables.items()])


_INTEGRITY_CHECKS = (
    ("song_id in songs", "song_id", "songs"),
    ("artist_id in artists", "artist_id", "artists"),
    ("user_id in users", "user_id", "users"),
    ("start_time in times", "start_time", "times"),
)


def star_integrity_check(counted: list[DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose key is missing from its dimension: check, n_orphans.

    ``counted`` holds counts of the fact (:func:`playmart.plans.star.songplay_counts`)
    that together have all four keys.

    Always four rows; builds that follow their rules give 0 everywhere.
    """
    frames = []
    for label, key, dim in _INTEGRITY_CHECKS:
        songplay = next(rows for rows in counted if key in rows.columns)
        per_key = songplay.groupBy(key).agg(F.sum("n_rows").alias("n"))
        present = dims[dim].select(F.col(key).alias("__k")).distinct()
        # A NULL key counts as present when the dimension holds a NULL too.
        orphans = per_key.join(present, per_key[key].eqNullSafe(present["__k"]), "left_anti")
        frames.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_orphans")).select(
            F.lit(label).alias("check"), "n_orphans"
        ))
    return union_all(frames)


def dedupe_staging_events(events: DataFrame) -> DataFrame:
    """Keep the first loaded copy (smallest event_id) of repeated log records.

    Records are equal when all 18 columns other than ``event_id`` are
    equal (NULLs equal, strings exact).  A group-by on those columns with
    ``min(event_id)`` keeps the job a partial aggregation: copies in one
    partition collapse before the shuffle, and a heavily repeated record
    never piles up in one task.
    """
    cols = [name for name, _ in LOG_FIELDS]
    # Group-by keys compare NULLs as equal, which is what de-duplication needs.
    firsts = events.groupBy(*cols).agg(F.min("event_id").alias("event_id"))
    return firsts.select("event_id", *cols)


def duplicate_rank(events: DataFrame) -> DataFrame:
    """Each record's copy number within its group, 1 for the first loaded."""
    cols = [name for name, _ in LOG_FIELDS]
    w = Window.partitionBy(*cols).orderBy("event_id")
    return events.withColumn("copy_no", F.row_number().over(w))
