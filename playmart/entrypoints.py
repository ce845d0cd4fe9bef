"""Runnable jobs: each reads a source folder and returns its result.

Every function here takes ``(spark, source_dir)``, where ``source_dir``
holds the warehouse's source tables as Parquet datasets
(``log_events``, ``song_catalog``, ``log_lines``, ``song_lines``,
``log_jsonpaths``).  They wire stored inputs to the DataFrame functions
of the library and return a DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import streaming
from playmart.functions import time as tf
from playmart.operators import identity
from playmart.operators.ledger import Ledger
from playmart.operators.warehouse import Warehouse
from playmart.plans import (
    activity,
    approx,
    audits,
    catalog,
    deliveries,
    erasure,
    etl,
    fact_layout,
    graph,
    incremental,
    models,
    near_names,
    reports,
    sequences,
    standing_answers,
    star,
)
from playmart.schemas import SONGPLAY, SONGS, STAGING_EVENTS, STAGING_SONGS
from playmart.session import scratch_path
from playmart.sources import inventory
from playmart.sources import json_load as jl
from playmart.sources import tables as src


def _staging(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return src.staging_events(spark, source_dir), src.staging_songs(spark, source_dir)


def _fact_and_songs(spark: SparkSession, source_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The fact joined to the songs, counted by title and the given columns, and the songs."""
    events, catalog = _staging(spark, source_dir)
    songs = star.build_songs(catalog)
    return star.songplay_counts(events, catalog, *columns, "title", songs=songs), songs


def _listeners_and_alike(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fact counted by artist_id and user_id for one of each group of like artists, and these groups."""
    events, catalog = _staging(spark, source_dir)
    alike = identity.stabilize(star.artists_alike(catalog))
    one_each = catalog.join(alike.where("artist_id = like"), "artist_id", "left_semi")
    return star.songplay_counts(events, one_each, "artist_id", "user_id"), alike


# Star builds -----------------------------------------------------------------


def build_songplay(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song-play fact, numbered from 0."""
    events, catalog = _staging(spark, source_dir)
    return star.build_songplay(events, catalog)


def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_users(src.staging_events(spark, source_dir))


def build_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_songs(src.staging_songs(spark, source_dir))


def build_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_artists(src.staging_songs(spark, source_dir))


def build_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.build_times(src.staging_events(spark, source_dir))


# Business reports ------------------------------------------------------------


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten song titles by joined fact rows."""
    fact, songs = _fact_and_songs(spark, source_dir)
    return reports.top_songs(fact, songs, n=10)


def artist_listener_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per artist name and listener over the star join, first ten by name."""
    events, catalog = _staging(spark, source_dir)
    # Each of these names has a fact row, so ten of them give the first ten counts.
    first = identity.stabilize(star.credits_of_first_names(events, catalog, 10))
    names = first.select(F.col("artist_name").alias("artist")).distinct()
    fact = star.songplay_counts(events.join(names, "artist", "left_semi"), first, "artist_id", "user_id")
    return reports.artist_listener_counts(fact, star.build_artists(first), star.build_users(events), n=10)


def location_song_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most frequent (location, title) pairs."""
    fact, songs = _fact_and_songs(spark, source_dir, "location")
    return reports.location_song_counts(fact, songs, n=5)


def top_listener_per_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """The listener with the most fact rows for every artist id."""
    fact, alike = _listeners_and_alike(spark, source_dir)
    return reports.top_listener_per_artist(fact, star.build_artists(src.staging_songs(spark, source_dir)), alike)


def top_songs_per_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top five titles within each location, ranked."""
    fact, songs = _fact_and_songs(spark, source_dir, "location")
    return reports.top_songs_per_location(fact, songs, n=5)


def location_prefix_song_counts(spark: SparkSession, source_dir: str, prefix: str = "Greyport") -> DataFrame:
    """Top five titles within each location starting with ``prefix``."""
    fact, songs = _fact_and_songs(spark, source_dir, "location")
    return reports.top_songs_per_location(fact, songs, n=5, prefix=prefix)


def plays_per_song(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = _staging(spark, source_dir)
    return reports.plays_per_song(star.songplay_counts(events, catalog, "song_id"))


def top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    events, catalog = _staging(spark, source_dir)
    return reports.top_artists(star.songplay_counts(events, catalog, "artist_id"), star.build_artists(catalog), n=10)


def fact_rows_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows per weekday and hour, read through the time dimension."""
    events, catalog_rows = _staging(spark, source_dir)
    return reports.fact_rows_by_weekday_hour(star.songplay_counts(events, catalog_rows, "start_time"), star.build_times(events))


def song_play_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist id: catalog songs, songs ever played by exact match, and the share."""
    return catalog.song_play_coverage(*_staging(spark, source_dir))


def preview_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows of the loaded log, all columns."""
    return reports.preview_rows(src.staging_events(spark, source_dir), n=5)


def peak_concurrent_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the most plays at once and when; log records loaded twice count once."""
    return activity.peak_concurrent_streams(audits.dedupe_staging_events(src.staging_events(spark, source_dir)))


# Stored-warehouse helpers ------------------------------------------------------


def scratch_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    """An empty warehouse in a new folder under the shared checkpoint folder."""
    return Warehouse(spark, scratch_path(spark, purpose), database=f"playmart_{uuid.uuid4().hex[:10]}")


def staged_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A warehouse whose staging tables are the source folder's loaded tables.

    The two staging tables are registered over the stored files (no copy);
    the star tables do not exist yet.
    """
    wh = scratch_warehouse(spark)
    wh.attach(STAGING_EVENTS, src.table_path(source_dir, "log_events"))
    wh.attach(STAGING_SONGS, src.table_path(source_dir, "song_catalog"))
    return wh


def _star_frames(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five star tables as built, without refusing NULLs, for the audits."""
    events, catalog = _staging(spark, source_dir)
    return {"songplay": star.build_songplay(events, catalog, enforce=False), **_dimensions(events, catalog)}


def _dimensions(events: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    return {
        "users": star.build_users(events, enforce=False),
        "songs": star.build_songs(catalog, enforce=False),
        "artists": star.build_artists(catalog, enforce=False),
        "times": star.build_times(events, enforce=False),
    }


# Jobs on a stored warehouse ------------------------------------------------------


def load_log_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-or-nothing load of the raw log lines; fails when any line is rejected."""
    wh = scratch_warehouse(spark)
    return etl.load_log_staging(wh, src.log_lines(spark, source_dir), src.jsonpaths(spark, source_dir))


def load_song_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-or-nothing load of the raw catalog lines; fails when any line is rejected."""
    wh = scratch_warehouse(spark)
    return etl.load_song_staging(wh, src.song_lines(spark, source_dir))


def load_log_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted log lines appended to staging; rejected ones quarantined."""
    wh = scratch_warehouse(spark)
    return etl.load_log_quarantine(wh, src.log_lines(spark, source_dir), src.jsonpaths(spark, source_dir))


def load_song_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted catalog lines appended to staging; rejected ones quarantined."""
    wh = scratch_warehouse(spark)
    return etl.load_song_quarantine(wh, src.song_lines(spark, source_dir))


def reset_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop the tables of a loaded warehouse and create all seven anew, empty."""
    return etl.reset_warehouse(staged_warehouse(spark, source_dir))


def load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first and every later delivery loaded strictly into staging, with a report of each load."""
    first = F.lit(0).cast("bigint").alias("delivered_at")

    def lines(name: str) -> DataFrame:
        return src.read_table(spark, source_dir, name).select("*", first).unionByName(src.read_table(spark, source_dir, f"{name}_later"))

    return etl.load_deliveries(scratch_warehouse(spark), lines("log_lines"), lines("song_lines"), src.jsonpaths(spark, source_dir))


def forget_cancelled_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored warehouse without the listeners who cancelled, and how many rows each table lost."""
    wh, kept = scratch_warehouse(spark), scratch_warehouse(spark, "kept")
    for s, rows in zip((STAGING_EVENTS, STAGING_SONGS), _staging(spark, source_dir)):
        wh.replace(s.name, rows)
    etl.build_star(wh)
    counts = erasure.forget_cancelled_listeners(wh, kept)
    wh.delete_written()
    return counts


def load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw log or catalog line the staging loads reject, with the reason."""
    paths = jl.mapping_paths(src.jsonpaths(spark, source_dir))
    return jl.load_rejects(src.log_lines(spark, source_dir), paths, src.song_lines(spark, source_dir))


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the five star tables from the loaded staging tables."""
    return etl.build_star(staged_warehouse(spark, source_dir))


def warehouse_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the seven tables after one build from the loaded staging.

    A build step that fails leaves its table and the later ones as they
    were; the summary still reports every table.
    """
    wh = staged_warehouse(spark, source_dir)
    try:
        etl.build_star(wh)
    except Exception as exc:
        if "NOT NULL" not in str(exc):
            raise
    return etl.warehouse_summary(wh)


def preview_stored_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five rows of each warehouse table after a build, with the table's row count."""
    wh = staged_warehouse(spark, source_dir)
    etl.build_star(wh)
    return etl.preview_tables(wh)


def top_artists_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most played artists of each day, week and month from stored day summaries."""
    return approx.top_artists_by_period(incremental.merge_artist_sketches(scratch_warehouse(spark), src.staging_events(spark, source_dir)))


def layout_songplay_two_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table stored for filters by location and by day, and how much each filter value reads."""
    fact = star.build_songplay(*_staging(spark, source_dir))
    return fact_layout.rows_read_by_filter(fact_layout.store_for_two_filters(scratch_warehouse(spark), fact))


def monthly_listener_sketches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated listeners per day, week and month from stored day summaries."""
    return approx.listeners_by_period(incremental.merge_listener_sketches(scratch_warehouse(spark), src.staging_events(spark, source_dir)))


def catalog_song_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of catalog songs over the first delivery and the later ones."""
    wh = scratch_warehouse(spark)
    first = src.song_lines(spark, source_dir).withColumn("delivered_at", F.lit(0).cast("bigint"))
    later = src.read_table(spark, source_dir, "song_lines_later").select(first.columns)
    for lines in (first, later):
        incremental.merge_song_versions(wh, jl.parse_song_lines(lines, keep=("delivered_at",)).where("reason IS NULL"))
    return wh.table("song_versions")


def _take_deliveries(spark: SparkSession, source_dir: str, ledger: Ledger) -> Iterator[int]:
    """Take the first load and then each later delivery; yields 0, 1, 2, ... after each."""
    paths = src.jsonpaths(spark, source_dir)
    deliveries.take_delivery(ledger, src.log_lines(spark, source_dir), src.song_lines(spark, source_dir), paths, strict=False)
    yield 0
    logs, songs = (src.read_table(spark, source_dir, name) for name in ("log_lines_later", "song_lines_later"))
    # One row per night, however many files it brought.
    nights = logs.select("delivered_at").union(songs.select("delivered_at")).distinct().orderBy("delivered_at").collect()
    for step, night in enumerate(nights, 1):
        of_night = F.col("delivered_at") == night["delivered_at"]
        deliveries.take_delivery(ledger, logs.where(of_night), songs.where(of_night), paths)
        yield step


def nightly_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table after the first load and every later night's delivery."""
    ledger = Ledger(spark, scratch_path(spark, "nightly"))
    for _ in _take_deliveries(spark, source_dir, ledger):
        pass
    return ledger.read("songplay", SONGPLAY.schema).select(*SONGPLAY.columns)


def answers_after_each_delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three main answers after each delivery, and after those who cancelled are forgotten."""
    ledger, kept = Ledger(spark, scratch_path(spark, "nightly")), Ledger(spark, scratch_path(spark, "kept"))
    # An answer has at most ten rows; it is stored before the tables change again.
    as_it_stands = lambda step, tables: identity.stabilize(standing_answers.answers(tables).select(F.lit(step).alias("step"), "*"))
    told = []
    for step in _take_deliveries(spark, source_dir, ledger):
        standing_answers.update_counts(ledger)
        told.append(as_it_stands(step, ledger))
    cancelled = erasure.cancelled_listeners(ledger.read(STAGING_EVENTS.name, STAGING_EVENTS.schema))
    standing_answers.forget_listeners(ledger, cancelled, kept)
    ledger.delete_written()
    return reduce(DataFrame.unionByName, told + [as_it_stands(len(told), kept)])


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw files to star tables in an empty warehouse, recording failed steps."""
    wh = scratch_warehouse(spark)
    etl.reset_warehouse(wh)
    out = etl.run_etl(
        wh,
        src.log_lines(spark, source_dir),
        src.jsonpaths(spark, source_dir),
        src.song_lines(spark, source_dir),
        on_error="continue",
    )
    return out.select("step", "status", "n_rows_added")


def create_missing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the missing warehouse tables next to an existing staging_events."""
    wh = scratch_warehouse(spark)
    wh.attach(STAGING_EVENTS, src.table_path(source_dir, "log_events"))
    return etl.create_missing_tables(wh)


# Audits -----------------------------------------------------------------------


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = {"staging_events": src.staging_events(spark, source_dir), **_star_frames(spark, source_dir)}
    return audits.key_audit(frames)


def not_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    frames = {
        "staging_events": src.staging_events(spark, source_dir),
        "staging_songs": src.staging_songs(spark, source_dir),
        **_star_frames(spark, source_dir),
    }
    return audits.not_null_audit(frames)


def star_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys missing from their dimensions; two counts of the fact serve all four checks."""
    staging = _staging(spark, source_dir)
    counted = [identity.stabilize(star.songplay_counts(*staging, *keys, enforce=False)) for keys in (("song_id", "artist_id"), ("start_time", "user_id"))]
    return audits.star_integrity_check(counted, _dimensions(*staging))


def dedupe_staging_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.dedupe_staging_events(src.staging_events(spark, source_dir))


def source_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.source_inventory(src.log_lines(spark, source_dir), src.song_lines(spark, source_dir))


def json_key_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.json_key_drift(src.log_lines(spark, source_dir), src.jsonpaths(spark, source_dir))


def late_log_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return inventory.late_log_records(src.log_lines(spark, source_dir), src.jsonpaths(spark, source_dir))


# Catalog matching ----------------------------------------------------------------


def misspelled_artist_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played artist names that no catalog name equals, with the closest catalog names."""
    return near_names.misspelled_artist_names(*_staging(spark, source_dir))


def artist_fanout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.artist_fanout_report(*_staging(spark, source_dir))


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.unmatched_plays(*_staging(spark, source_dir))


def artist_name_near_misses(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.artist_name_near_misses(*_staging(spark, source_dir))


def exact_song_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.exact_song_matches(*_staging(spark, source_dir))


def monthly_artist_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artists' shares of each month's plays; log records loaded twice count once."""
    events, catalog_rows = _staging(spark, source_dir)
    return catalog.monthly_artist_shares(audits.dedupe_staging_events(events), catalog_rows)


def catalog_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_duplicates(src.staging_songs(spark, source_dir))


def artist_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.artist_name_variants(src.staging_songs(spark, source_dir))


def _accepted_song_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    parsed = jl.parse_song_lines(src.song_lines(spark, source_dir))
    return parsed.where("reason IS NULL")


def catalog_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog.catalog_corrections(src.staging_songs(spark, source_dir), _accepted_song_lines(spark, source_dir))


def merge_new_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge accepted new catalog lines into a stored songs table built from the catalog."""
    wh = scratch_warehouse(spark)
    wh.create(SONGS)
    wh.append(star.build_songs(src.staging_songs(spark, source_dir)), SONGS)
    fresh = catalog.merge_song_tuples(wh.table(SONGS.name), _accepted_song_lines(spark, source_dir))
    wh.append(identity.stabilize(fresh), SONGS)
    return wh.table(SONGS.name)


# Activity ------------------------------------------------------------------------


def _events(spark: SparkSession, source_dir: str) -> DataFrame:
    return src.staging_events(spark, source_dir)


def daily_active_users(spark, source_dir):
    return activity.daily_active_users(_events(spark, source_dir))


def hourly_plays(spark, source_dir):
    return activity.hourly_plays(_events(spark, source_dir))


def level_share_by_day(spark, source_dir):
    return activity.level_share_by_day(_events(spark, source_dir))


def user_listening_stats(spark, source_dir):
    return activity.user_listening_stats(_events(spark, source_dir))


def session_summary(spark, source_dir):
    return activity.session_summary(_events(spark, source_dir))


def gap_sessions(spark, source_dir):
    return activity.gap_sessions(_events(spark, source_dir))


def level_changes(spark, source_dir):
    return activity.level_changes(_events(spark, source_dir))


def upgrade_funnel(spark, source_dir):
    return activity.upgrade_funnel(_events(spark, source_dir))


def cancelled_users(spark, source_dir):
    return activity.cancelled_users(_events(spark, source_dir))


def error_rate_by_day(spark, source_dir):
    return activity.error_rate_by_day(_events(spark, source_dir))


def plays_by_state_rollup(spark, source_dir):
    return activity.plays_by_state_rollup(_events(spark, source_dir))


def weekly_retention_cohorts(spark, source_dir):
    return activity.weekly_retention_cohorts(_events(spark, source_dir))


def top_artists_per_month(spark, source_dir):
    return activity.top_artists_per_month(_events(spark, source_dir))


def plays_by_platform(spark, source_dir):
    return activity.plays_by_platform(_events(spark, source_dir))


def listener_moves(spark, source_dir):
    return activity.listener_moves(_events(spark, source_dir))


# Approximate reports and samples ---------------------------------------------------


def approx_daily_listeners(spark, source_dir):
    return approx.approx_daily_listeners(_events(spark, source_dir))


def approx_listeners_per_artist(spark, source_dir):
    return approx.approx_listeners_per_artist(*_listeners_and_alike(spark, source_dir))


def approx_top_artists(spark, source_dir):
    return approx.approx_top_artists(_events(spark, source_dir))


def approx_session_length_quantiles(spark, source_dir):
    return approx.approx_session_length_quantiles(_events(spark, source_dir))


def sample_plays(spark, source_dir):
    return approx.sample_plays(_events(spark, source_dir), fraction=0.01, seed=42)


# Graphs -----------------------------------------------------------------------------


def co_played_artist_pairs(spark, source_dir):
    return graph.co_played_artist_pairs(_events(spark, source_dir))


def similar_artists(spark, source_dir):
    return graph.similar_artists(_events(spark, source_dir))


def artist_co_listen_components(spark, source_dir):
    events, catalog_rows = _staging(spark, source_dir)
    return graph.artist_co_listen_components(star.songplay_rows(events, catalog_rows))


def artist_rank(spark, source_dir):
    return graph.artist_rank(_events(spark, source_dir))


# Models -----------------------------------------------------------------------------


def upgrade_propensity(spark, source_dir):
    return models.upgrade_propensity(_events(spark, source_dir))


def churn_prediction(spark, source_dir):
    return models.churn_prediction(_events(spark, source_dir))


def listener_segments(spark, source_dir):
    return models.listener_segments(_events(spark, source_dir))


def song_recommendations(spark, source_dir):
    return models.song_recommendations(*_staging(spark, source_dir))


# Stored-table updates ---------------------------------------------------------------


def users_level_history(spark, source_dir):
    """Merge listener level runs into a stored type-2 history table."""
    return incremental.merge_level_history(scratch_warehouse(spark), _events(spark, source_dir))


def paid_subscription_survival(spark, source_dir):
    """The share of paid subscriptions still running after each number of days."""
    return activity.subscription_survival(activity.paid_subscriptions(_events(spark, source_dir)))


def frequent_song_sequences(spark, source_dir):
    """Songs often played in the same order within a session; log records loaded twice count once."""
    return sequences.frequent_song_sequences(audits.dedupe_staging_events(_events(spark, source_dir)))


def level_at_play_time(spark, source_dir):
    """Newly arrived plays with the level sent and the level that the stored history holds for that time."""
    history = incremental.merge_level_history(scratch_warehouse(spark), _events(spark, source_dir))
    parsed = jl.parse_log_lines(src.log_lines(spark, source_dir), jl.mapping_paths(src.jsonpaths(spark, source_dir)))
    # Written before any filter or lookup, each of which would repeat the parse for every column it names.
    lines = identity.stabilize(parsed.select("file_path", "line_no", "userId", "ts", "level", "page", "reason"))
    new = star.plays(lines.where("reason IS NULL")).select(
        "file_path", "line_no", F.col("userId").alias("user_id"), tf.start_time("ts").alias("start_time"), F.col("level").alias("level_sent")
    )
    return activity.levels_held(new, history)


def latest_user_profile(spark, source_dir):
    """Upsert each listener's latest attributes into a stored table."""
    return incremental.merge_latest_profiles(scratch_warehouse(spark), _events(spark, source_dir))


def layout_star_tables(spark, source_dir):
    """Store the star tables bucketed and sorted; report rows and buckets."""
    events, catalog_rows = _staging(spark, source_dir)
    return incremental.layout_star_tables(scratch_warehouse(spark), events, catalog_rows)


def _warehouse_with_staging_copy(spark, source_dir) -> Warehouse:
    wh = scratch_warehouse(spark)
    wh.create(STAGING_EVENTS)
    wh.create(STAGING_SONGS)
    wh.append(src.staging_events(spark, source_dir), STAGING_EVENTS)
    wh.append(src.staging_songs(spark, source_dir), STAGING_SONGS)
    return wh


def incremental_log_load(spark, source_dir):
    """Append the raw log files not loaded before to a staging that holds the loaded log.

    New rows are numbered above its largest event_id.
    """
    wh = scratch_warehouse(spark)
    wh.create(STAGING_EVENTS)
    wh.append(src.staging_events(spark, source_dir), STAGING_EVENTS, count=False)
    ledger = Ledger(spark, f"{wh.root}/incremental")
    return incremental.incremental_log_load(wh, src.log_lines(spark, source_dir), src.jsonpaths(spark, source_dir), ledger)


def incremental_star_refresh(spark, source_dir):
    """Build the star, stage the raw log lines, then insert only the missing star rows."""
    wh = _warehouse_with_staging_copy(spark, source_dir)
    etl.build_star(wh)
    etl.load_log_quarantine(wh, src.log_lines(spark, source_dir), src.jsonpaths(spark, source_dir))
    return incremental.incremental_star_refresh(wh)


def resume_etl_after_stop(spark, source_dir):
    """The restartable full run from raw files; reports final row counts."""
    ledger = Ledger(spark, scratch_path(spark, "resume"))
    return incremental.resume_etl(
        ledger, src.log_lines(spark, source_dir), src.jsonpaths(spark, source_dir), src.song_lines(spark, source_dir)
    )


# Streaming ----------------------------------------------------------------------------


def _arriving(spark, source_dir, name):
    """The folder to stream a stored table from, and the file name to keep there.

    A table in part files has a folder of its own.  A table in one file is
    picked by name from the source folder, since a stream reads folders only.
    """
    row = spark.read.parquet(src.table_path(source_dir, name)).select("_metadata.file_path").first()
    single = row is not None and row[0].endswith(f"/{name}.parquet")
    return (source_dir, f"{name}.parquet") if single else (src.table_path(source_dir, name), None)


def stream_log_ingest(spark, source_dir):
    """Stream the raw log lines into staging exactly once; return the staged rows."""
    folder, pattern = _arriving(spark, source_dir, "log_lines")
    root = scratch_path(spark, "stream")
    return streaming.ingest_log_stream(spark, folder, src.jsonpaths(spark, source_dir), root, pattern=pattern)


def stream_play_counts(spark, source_dir):
    folder, pattern = _arriving(spark, source_dir, "log_events")
    return streaming.play_counts_stream(spark, folder, scratch_path(spark, "stream"), pattern=pattern)


def stream_windowed_plays(spark, source_dir):
    folder, pattern = _arriving(spark, source_dir, "log_events")
    return streaming.windowed_plays_stream(spark, folder, scratch_path(spark, "stream"), pattern=pattern)


def stream_sessionize(spark, source_dir):
    folder, pattern = _arriving(spark, source_dir, "log_events")
    return streaming.sessionize_stream(spark, folder, scratch_path(spark, "stream"), pattern=pattern)


def stream_dedup_lines(spark, source_dir):
    folder, pattern = _arriving(spark, source_dir, "log_lines")
    return streaming.dedup_lines_stream(spark, folder, scratch_path(spark, "stream"), pattern=pattern)


def stream_advert_upgrades(spark, source_dir):
    """Adverts that the same listener's upgrade followed within a week."""
    folder, pattern = _arriving(spark, source_dir, "log_events")
    return streaming.advert_upgrades_stream(spark, folder, scratch_path(spark, "stream"), pattern=pattern)
