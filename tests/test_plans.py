"""Plan shapes that keep the jobs scalable."""

from __future__ import annotations

import pytest

from playmart import entrypoints as ep
from playmart.plans import activity, star
from playmart.plans.near_names import near_pairs
from playmart.sources import tables as src

READ_ONLY_JOBS = [
    ep.top_songs,
    ep.artist_listener_counts,
    ep.location_song_counts,
    ep.top_listener_per_artist,
    ep.top_songs_per_location,
    ep.top_artists,
    ep.gap_sessions,
    ep.level_changes,
    ep.daily_active_users,
    ep.weekly_retention_cohorts,
    ep.similar_artists,
    ep.unmatched_plays,
    ep.key_audit,
    ep.star_integrity_check,
    ep.exact_song_matches,
    ep.upgrade_funnel,
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_adaptive(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", previous)


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_pairs_of_everything_no_row_python_no_single_task(no_adaptive, sf_tiny, job):
    plan = physical(job(no_adaptive, sf_tiny))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    # A window without a partition key would run in one task.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [], [" not in line, line


def test_fact_scan_is_filtered_and_pruned(no_adaptive, sf_tiny):
    events, catalog = src.staging_events(no_adaptive, sf_tiny), src.staging_songs(no_adaptive, sf_tiny)
    plan = physical(star.songplay_rows(events, catalog))
    assert "EqualTo(page,NextSong)" in plan and "IsNotNull(artist)" in plan
    log_scan = [line for line in plan.splitlines() if "log_events" in line and "ReadSchema" in line][0]
    for unused in ("firstName", "lastName", "registration", "itemInSession", "method", "status"):
        assert unused not in log_scan


def test_listener_windows_are_split_by_time_bucket(no_adaptive, sf_tiny):
    plan = physical(activity.gap_sessions(src.staging_events(no_adaptive, sf_tiny)))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert "__seq_b" in line or "__seq_k_user_id" in line
        # A window over raw rows must also partition by the bucket.
        if "row_number" in line or "lag(" in line:
            assert "__seq_b" in line


def test_joined_fact_rows_are_not_moved(no_adaptive, sf_tiny):
    events, catalog = src.staging_events(no_adaptive, sf_tiny), src.staging_songs(no_adaptive, sf_tiny)
    above_join = physical(star.songplay_rows(events, catalog)).split("Join")[0]
    assert "Exchange" not in above_join and "Aggregate" not in above_join


def test_texts_of_names_are_not_copied_to_every_worker(no_adaptive):
    names, others = (no_adaptive.range(2).selectExpr(f"'alpha' || id AS {column}") for column in ("name", "other"))
    assert "Broadcast" not in physical(near_pairs(names, others))


def test_level_at_play_time_parses_each_line_once(spark, sf_tiny):
    assert "log_lines" not in physical(ep.level_at_play_time(spark, sf_tiny))


def test_late_log_records_parses_each_line_once(spark, sf_tiny):
    assert "log_lines" not in physical(ep.late_log_records(spark, sf_tiny))


def test_load_rejects_parses_each_line_once(spark, sf_tiny):
    assert "log_lines" not in physical(ep.load_rejects(spark, sf_tiny))


@pytest.mark.parametrize("job", [ep.top_songs, ep.plays_per_song, ep.top_artists, ep.fact_rows_by_weekday_hour, ep.top_listener_per_artist, ep.artist_listener_counts], ids=lambda j: j.__name__)
def test_reports_count_plays_before_the_catalog_multiplies_them(no_adaptive, sf_tiny, job):
    plan = physical(job(no_adaptive, sf_tiny))
    below_join = plan[plan.index("n_left") :].split("Join", 1)[1]
    assert "count(1)" in below_join and "userAgent" in below_join
    # Neither browser strings nor session ids are moved with the plays.
    assert not [line for line in plan.splitlines() if "Exchange" in line and "user_agent" in line]


def test_sketches_take_a_listener_of_a_name_once(no_adaptive, sf_tiny):
    plan = physical(ep.approx_listeners_per_artist(no_adaptive, sf_tiny))
    below_join = plan.split("hll_sketch_agg")[-1].split("Join", 1)[1]
    # Plays are reduced to artist name and listener before they meet the artists.
    assert "__digest" in below_join and "HashAggregate(keys=[artist" in below_join
