"""Each job equals the SQL statement of its result, at sf0.01."""

from __future__ import annotations

import pytest

from playmart import entrypoints as ep
from playmart.plans import activity_sql, catalog_sql, star_sql

from oracle import duck, rows_of, same_rows, sql_rows

# (job, SQL statement of its result, whether row order is part of the result)
CASES = [
    (ep.build_users, star_sql.USERS_SQL, False),
    (ep.build_songs, star_sql.SONGS_SQL, False),
    (ep.build_artists, star_sql.ARTISTS_SQL, False),
    (ep.build_times, star_sql.TIMES_SQL, False),
    (ep.top_songs, star_sql.TOP_SONGS_SQL, True),
    (ep.artist_listener_counts, star_sql.ARTIST_LISTENER_COUNTS_SQL, True),
    (ep.location_song_counts, star_sql.LOCATION_SONG_COUNTS_SQL, True),
    (ep.top_listener_per_artist, star_sql.TOP_LISTENER_PER_ARTIST_SQL, False),
    (ep.top_songs_per_location, star_sql.TOP_SONGS_PER_LOCATION_SQL, False),
    (ep.location_prefix_song_counts, star_sql.LOCATION_PREFIX_SONG_COUNTS_SQL, False),
    (ep.plays_per_song, star_sql.PLAYS_PER_SONG_SQL, False),
    (ep.top_artists, star_sql.TOP_ARTISTS_SQL, True),
    (ep.fact_rows_by_weekday_hour, star_sql.FACT_ROWS_BY_WEEKDAY_HOUR_SQL, False),
    (ep.song_play_coverage, catalog_sql.SONG_PLAY_COVERAGE_SQL, False),
    (ep.daily_active_users, activity_sql.DAILY_ACTIVE_USERS_SQL, False),
    (ep.hourly_plays, activity_sql.HOURLY_PLAYS_SQL, False),
    (ep.level_share_by_day, activity_sql.LEVEL_SHARE_BY_DAY_SQL, False),
    (ep.user_listening_stats, activity_sql.USER_LISTENING_STATS_SQL, False),
    (ep.session_summary, activity_sql.SESSION_SUMMARY_SQL, False),
    (ep.gap_sessions, activity_sql.GAP_SESSIONS_SQL, False),
    (ep.peak_concurrent_streams, activity_sql.PEAK_CONCURRENT_STREAMS_SQL, False),
    (ep.level_changes, activity_sql.LEVEL_CHANGES_SQL, False),
    (ep.error_rate_by_day, activity_sql.ERROR_RATE_BY_DAY_SQL, False),
    (ep.plays_by_state_rollup, activity_sql.PLAYS_BY_STATE_ROLLUP_SQL, False),
    (ep.weekly_retention_cohorts, activity_sql.WEEKLY_RETENTION_COHORTS_SQL, False),
    (ep.top_artists_per_month, activity_sql.TOP_ARTISTS_PER_MONTH_SQL, False),
    (ep.plays_by_platform, activity_sql.PLAYS_BY_PLATFORM_SQL, False),
    (ep.listener_moves, activity_sql.LISTENER_MOVES_SQL, False),
    (ep.cancelled_users, activity_sql.CANCELLED_USERS_SQL, False),
    (ep.upgrade_funnel, activity_sql.UPGRADE_FUNNEL_SQL, True),
    (ep.artist_fanout_report, catalog_sql.ARTIST_FANOUT_REPORT_SQL, False),
    (ep.unmatched_plays, catalog_sql.UNMATCHED_PLAYS_SQL, False),
    (ep.exact_song_matches, catalog_sql.EXACT_SONG_MATCHES_SQL, False),
    (ep.monthly_artist_shares, catalog_sql.MONTHLY_ARTIST_SHARES_SQL, False),
    (ep.catalog_duplicates, catalog_sql.CATALOG_DUPLICATES_SQL, False),
    (ep.artist_name_variants, catalog_sql.ARTIST_NAME_VARIANTS_SQL, False),
    (ep.dedupe_staging_events, catalog_sql.DEDUPE_STAGING_EVENTS_SQL, False),
    (ep.key_audit, catalog_sql.KEY_AUDIT_SQL, False),
    (ep.star_integrity_check, catalog_sql.STAR_INTEGRITY_CHECK_SQL, False),
    (ep.warehouse_summary, catalog_sql.WAREHOUSE_SUMMARY_SQL, False),
    (ep.latest_user_profile, activity_sql.LATEST_USER_PROFILE_SQL, False),
    (ep.users_level_history, activity_sql.USERS_LEVEL_HISTORY_SQL, False),
    (ep.build_star, catalog_sql.BUILD_STAR_SQL, False),
    (ep.source_inventory, catalog_sql.SOURCE_INVENTORY_SQL, False),
    (ep.stream_advert_upgrades, activity_sql.ADVERT_UPGRADES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_its_sql(spark, sf_small, job, sql, ordered):
    got = rows_of(job(spark, sf_small))
    expected = sql_rows(duck(sf_small), sql)
    assert same_rows(got, expected, ordered), (got[:5], expected[:5])


# On the odd copy some plays lack a time, so builds that must refuse them fail.
REFUSED_ON_ODD = {"build_times", "build_star", "warehouse_summary", "fact_rows_by_weekday_hour"}
ODD_CASES = [c for c in CASES if c[0].__name__ not in REFUSED_ON_ODD]


@pytest.mark.parametrize("job,sql,ordered", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_rows(spark, odd_dir, job, sql, ordered):
    """Nulls, repeated rows and repeated keys give the same answers as SQL."""
    got = rows_of(job(spark, odd_dir))
    expected = sql_rows(duck(odd_dir), sql)
    assert same_rows(got, expected, ordered), (got[:5], expected[:5])


@pytest.mark.parametrize("job", [ep.build_times, ep.build_songplay], ids=["build_times", "build_songplay"])
def test_odd_null_times_are_refused(spark, odd_dir, job):
    with pytest.raises(Exception, match="NOT NULL"):
        job(spark, odd_dir).collect()
