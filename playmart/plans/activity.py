"""Listening-activity reports over the loaded log.

Plays are rows with ``page`` exactly ``NextSong``; times are the
zone-less wall-clock seconds of the warehouse (``ts div 1000``).  A
listener is a non-empty ``userId``.  Reports are aggregations, so Spark
reduces every group partially before the shuffle; the few that need row
order per listener (sessions, level changes) use the bucketed sequence
helpers, which never put one listener's whole history in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions import time as tf
from playmart.functions.text import platform_of_agent, state_of_location
from playmart.operators.intervals import latest_start
from playmart.operators.sequence import drop_prepared, with_next, with_previous, with_running_count
from playmart.plans.star import plays

SESSION_GAP_MS = 30 * 60 * 1000
ORDER_BUCKET_MS = 60 * 60 * 1000
DAY_S = 24 * 60 * 60


def _listener(c: str = "userId") -> F.Column:
    return F.when(F.col(c) != "", F.col(c))


def _listeners(events: DataFrame) -> DataFrame:
    return events.where(F.col("userId") != "")


def _timed_plays(events: DataFrame) -> DataFrame:
    return plays(events).where(F.col("ts").isNotNull())


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per calendar day: distinct listeners and plays."""
    return (
        _timed_plays(events)
        .groupBy(tf.day_of("ts").alias("day"))
        .agg(F.countDistinct(_listener()).alias("n_listeners"), F.count(F.lit(1)).alias("n_plays"))
    )


def hourly_plays(events: DataFrame) -> DataFrame:
    """Plays and listeners per weekday (0 = Sunday) and hour."""
    st = tf.start_time("ts")
    return (
        _timed_plays(events)
        .groupBy(tf.extract_weekday(st).alias("weekday"), tf.extract_hour(st).alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_plays"), F.countDistinct(_listener()).alias("n_listeners"))
    )


def level_share_by_day(events: DataFrame) -> DataFrame:
    """Daily plays by free and paid listeners and the paid share."""
    lvl = F.col("level")
    g = _timed_plays(events).groupBy(tf.day_of("ts").alias("day")).agg(
        F.sum(F.when(lvl == "free", 1).otherwise(0)).cast("bigint").alias("n_free"),
        F.sum(F.when(lvl == "paid", 1).otherwise(0)).cast("bigint").alias("n_paid"),
        F.sum(F.when(lvl.isin("free", "paid"), 0).otherwise(1)).cast("bigint").alias("n_other"),
    )
    known = F.col("n_free") + F.col("n_paid")
    return g.withColumn("paid_share", F.when(known > 0, F.col("n_paid") / known))


def user_listening_stats(events: DataFrame) -> DataFrame:
    """Per listener: plays, distinct (artist, song), seconds played, first and last play."""
    st = tf.start_time("ts")
    return (
        _listeners(plays(events))
        .groupBy(F.col("userId").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("n_plays"),
            # A struct is never NULL, so pairs with NULL parts still count.
            F.countDistinct(F.struct("artist", "song")).alias("n_distinct_songs"),
            F.coalesce(F.sum("length"), F.lit(0.0)).alias("listen_seconds"),
            F.min(st).alias("first_play"),
            F.max(st).alias("last_play"),
        )
    )


def session_summary(events: DataFrame) -> DataFrame:
    """One row per app session (userId, sessionId): events, plays, start, end, length."""
    sec = tf.millis_to_seconds("ts")
    g = events.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(F.col("page") == "NextSong", 1).otherwise(0)).cast("bigint").alias("n_plays"),
        F.min(sec).alias("first_s"),
        F.max(sec).alias("last_s"),
    )
    return g.select(
        "user_id",
        "session_id",
        "n_events",
        "n_plays",
        tf.epoch_to_timestamp("first_s").alias("session_start"),
        tf.epoch_to_timestamp("last_s").alias("session_end"),
        (F.col("last_s") - F.col("first_s")).cast("bigint").alias("duration_s"),
    )


def gap_sessions(events: DataFrame, gap_ms: int = SESSION_GAP_MS, bucket_ms: int = ORDER_BUCKET_MS) -> DataFrame:
    """Sessions from inactivity: a listener's events split where more than ``gap_ms`` pass.

    Events are ordered by ts, then event_id; ``sessionId`` is ignored.
    Returns user_id, session_no (1, 2, ...), session_start, session_end,
    n_events and n_plays.
    """
    rows = _listeners(events).where(F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "event_id", F.when(F.col("page") == "NextSong", 1).otherwise(0).alias("is_play")
    )
    bucket = F.expr(f"ts div {int(bucket_ms)}")
    order = ["ts", "event_id"]
    rows = with_previous(rows, ["user_id"], bucket, order, ["ts"])
    rows = rows.withColumn(
        "starts", (F.col("prev_ts").isNull() | ((F.col("ts") - F.col("prev_ts")) > gap_ms)).cast("int")
    )
    rows = with_running_count(rows, ["user_id"], bucket, order, "starts", "session_no")
    sessions = rows.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("is_play").cast("bigint").alias("n_plays"),
    )
    return sessions.select(
        "user_id",
        F.col("session_no").cast("int"),
        tf.start_time("first_ts").alias("session_start"),
        tf.start_time("last_ts").alias("session_end"),
        "n_events",
        "n_plays",
    )


def level_changes(events: DataFrame, bucket_ms: int = ORDER_BUCKET_MS) -> DataFrame:
    """Each change of a listener's level between consecutive events."""
    rows = _listeners(events).where(F.col("level").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "event_id", "level"
    )
    rows = with_previous(rows, ["user_id"], F.expr(f"ts div {int(bucket_ms)}"), ["ts", "event_id"], ["level"])
    changed = rows.where(F.col("prev_level").isNotNull() & (F.col("prev_level") != F.col("level")))
    return changed.select(
        "user_id",
        F.col("prev_level").alias("from_level"),
        F.col("level").alias("to_level"),
        tf.start_time("ts").alias("changed_at"),
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Listeners who open the upgrade page, submit an upgrade, then appear as paid.

    One row per listener carries the three stage flags; a single global
    aggregate sums them and the sums are unpivoted into the three stages.
    """
    rows = _listeners(events).where(F.col("ts").isNotNull())
    per_user = rows.groupBy("userId").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_upgrade"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"),
        F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("last_paid"),
    )
    visited = per_user.where(F.col("first_upgrade").isNotNull())
    # A submit at or after some Upgrade row exists iff the latest submit is
    # not before the earliest Upgrade row.
    submitted = F.coalesce(F.col("last_submit") >= F.col("first_upgrade"), F.lit(False))
    submits = rows.where(F.col("page") == "Submit Upgrade").select("userId", "ts")
    first_submit = (
        submits.join(visited.where(submitted).select("userId", "first_upgrade"), "userId")
        .where(F.col("ts") >= F.col("first_upgrade"))
        .groupBy("userId")
        .agg(F.min("ts").alias("first_submit"))
    )
    flags = visited.join(first_submit, "userId", "left").select(
        F.lit(1).alias("v"),
        submitted.cast("int").alias("s"),
        F.coalesce(F.col("last_paid") > F.col("first_submit"), F.lit(False)).cast("int").alias("p"),
    )
    totals = flags.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("v"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("s"),
        F.coalesce(F.sum("p"), F.lit(0)).cast("bigint").alias("p"),
    )
    stages = totals.selectExpr(
        "v AS first",
        "stack(3, 'visited_upgrade', v, 1, 'submitted_upgrade', s, 2, 'paid_after_submit', p, 3) AS (stage, n_users, o)",
    )
    return stages.select(
        "stage",
        "n_users",
        F.when(F.col("first") > 0, F.col("n_users") / F.col("first")).alias("share_of_first"),
        "o",
    ).orderBy("o").drop("o")


def cancelled_users(events: DataFrame) -> DataFrame:
    """Listeners who confirmed a cancellation: when, plays before, level then."""
    rows = _listeners(events).where(F.col("ts").isNotNull())
    cancels = rows.where(F.col("page") == "Cancellation Confirmation")
    first = cancels.groupBy("userId").agg(
        F.min_by(F.struct("ts", "level"), F.struct("ts", "event_id")).alias("c")
    ).select("userId", F.col("c.ts").alias("cancel_ts"), F.col("c.level").alias("level_at_cancel"))
    play_rows = rows.where(F.col("page") == "NextSong").select("userId", "ts")
    before = (
        play_rows.join(first.select("userId", "cancel_ts"), "userId")
        .where(F.col("ts") < F.col("cancel_ts"))
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("n_plays_before"))
    )
    out = first.join(before, "userId", "left")
    return out.select(
        F.col("userId").alias("user_id"),
        tf.start_time("cancel_ts").alias("cancelled_at"),
        F.coalesce(F.col("n_plays_before"), F.lit(0)).cast("bigint").alias("n_plays_before"),
        "level_at_cancel",
    )


def error_rate_by_day(events: DataFrame) -> DataFrame:
    """Daily share of events that returned a not-found (404) status."""
    g = events.where(F.col("ts").isNotNull()).groupBy(tf.day_of("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum(F.when(F.col("status") == 404, 1).otherwise(0)).cast("bigint").alias("n_errors"),
    )
    return g.withColumn("error_rate", F.col("n_errors") / F.col("n_events"))


def plays_by_state_rollup(events: DataFrame) -> DataFrame:
    """Plays by listener state and level, with per-state subtotals and a grand total."""
    p = plays(events).select(state_of_location("location").alias("state"), "level")
    counts = p.groupBy("state", "level").agg(F.count(F.lit(1)).alias("n_plays"))
    subtotals = counts.rollup("state", "level").agg(F.grouping_id().cast("int").alias("grouping"), F.sum("n_plays").alias("n_plays"))
    # The total also stands when there is no play at all, which a rollup leaves out.
    nothing = F.lit(None).cast("string")
    total = counts.agg(F.coalesce(F.sum("n_plays"), F.lit(0)).alias("n_plays")).select(nothing.alias("state"), nothing.alias("level"), F.lit(3).alias("grouping"), "n_plays")
    return subtotals.where("grouping < 3").select("state", "level", "grouping", "n_plays").union(total)


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Of listeners whose first play fell in a week, how many play in each later week."""
    weeks = (
        _listeners(_timed_plays(events))
        .select(F.col("userId").alias("user_id"), tf.week_start(tf.day_of("ts")).alias("week"))
        .distinct()
    )
    cohort = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = weeks.join(cohort, "user_id").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("n_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "n_users",
        "cohort_size",
    )


def top_artists_per_month(events: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most played artist names of each month, ranked."""
    counts = (
        _timed_plays(events)
        .where(F.col("artist").isNotNull())
        .groupBy(F.date_format(tf.start_time("ts"), "yyyy-MM").alias("month"), "artist")
        .agg(F.count(F.lit(1)).alias("n_plays"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("n_plays"), F.asc("artist"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def plays_by_platform(events: DataFrame) -> DataFrame:
    """Plays and listeners per device platform named in the browser string."""
    return (
        plays(events)
        .groupBy(platform_of_agent("userAgent").alias("platform"))
        .agg(F.count(F.lit(1)).alias("n_plays"), F.countDistinct(_listener()).alias("n_listeners"))
    )


def listener_moves(events: DataFrame) -> DataFrame:
    """Listeners seen at more than one location, with first and last location."""
    rows = _listeners(events).where(F.col("location").isNotNull() & F.col("ts").isNotNull())
    g = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.countDistinct("location").alias("n_locations"),
        F.min_by("location", F.struct("ts", "event_id")).alias("first_location"),
        F.max_by("location", F.struct("ts", "event_id")).alias("last_location"),
    )
    return g.where(F.col("n_locations") > 1)


def latest_profiles(events: DataFrame) -> DataFrame:
    """Each listener's most recent attributes (largest ts, then event_id), and that row's ts and event_id."""
    rows = _listeners(events).where(F.col("ts").isNotNull())
    latest = rows.groupBy(F.col("userId").alias("user_id")).agg(
        F.max_by(
            F.struct("firstName", "lastName", "gender", "level", "location", "ts", "event_id"), F.struct("ts", "event_id")
        ).alias("r")
    )
    return latest.select(
        "user_id",
        F.col("r.firstName").alias("first_name"),
        F.col("r.lastName").alias("last_name"),
        F.col("r.gender").alias("gender"),
        F.col("r.level").alias("level"),
        F.col("r.location").alias("location"),
        tf.start_time(F.col("r.ts")).alias("last_seen"),
        "r.ts",
        "r.event_id",
    )


def level_runs(events: DataFrame, bucket_ms: int = ORDER_BUCKET_MS) -> DataFrame:
    """Runs of equal level per listener: user_id, level, valid_from, valid_to, is_current."""
    rows = _listeners(events).where(F.col("level").isNotNull() & F.col("ts").isNotNull()).select(
        F.col("userId").alias("user_id"), "ts", "event_id", "level"
    )
    rows = with_previous(rows, ["user_id"], F.expr(f"ts div {int(bucket_ms)}"), ["ts", "event_id"], ["level"])
    starts = rows.where(F.col("prev_level").isNull() | (F.col("prev_level") != F.col("level")))
    starts = drop_prepared(starts).select("user_id", "ts", "event_id", "level")
    # Each run ends where the listener's next run starts.
    runs = with_next(starts, ["user_id"], F.expr(f"ts div {int(bucket_ms)}"), ["ts", "event_id"], ["ts"])
    return runs.select(
        "user_id",
        "level",
        tf.start_time("ts").alias("valid_from"),
        tf.start_time("next_ts").alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def paid_subscriptions(events: DataFrame, bucket_ms: int = ORDER_BUCKET_MS) -> DataFrame:
    """One row per run of level ``paid``: user_id, days (whole days it lasted) and ended.

    A subscription ends with its first confirmed cancellation, else when the
    listener's level changes.  One that did neither lasts until last seen.
    """
    rows = _listeners(events).where(F.col("level").isNotNull() & F.col("ts").isNotNull()).select("userId", "ts", "event_id", "level", "page")
    bucket, order = F.expr(f"ts div {int(bucket_ms)}"), ["ts", "event_id"]
    rows = with_previous(rows, ["userId"], bucket, order, ["level"])
    rows = rows.withColumn("starts", (~F.col("level").eqNullSafe(F.col("prev_level"))).cast("int"))
    rows = drop_prepared(with_running_count(rows, ["userId"], bucket, order, "starts", "run"))
    cancelled = F.when(F.col("page") == "Cancellation Confirmation", F.col("ts"))
    runs = rows.groupBy("userId", "run", "level").agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.min(cancelled).alias("cancelled"))
    after = runs.select("userId", (F.col("run") - 1).alias("run"), F.col("first").alias("changed"))
    paid = runs.where("level = 'paid'").join(after, ["userId", "run"], "left")
    end = F.coalesce("cancelled", "changed")
    lasted = tf.millis_to_seconds(F.coalesce(end, "last")) - tf.millis_to_seconds("first")
    return paid.select(F.col("userId").alias("user_id"), F.floor(lasted / DAY_S).alias("days"), end.isNotNull().alias("ended"))


def subscription_survival(subscriptions: DataFrame) -> DataFrame:
    """The share of subscriptions still running after each number of days (Kaplan-Meier).

    Those still running when last seen count as long as they were seen.
    """
    by_length = subscriptions.groupBy("days").agg(F.count_if("ended").alias("n_ended"), F.count_if(~F.col("ended")).alias("n_running"))
    # One row for each number of days from here on.
    onwards = Window.orderBy("days").rowsBetween(0, Window.unboundedFollowing)
    at_risk = by_length.withColumn("n_at_risk", F.sum(F.col("n_ended") + F.col("n_running")).over(onwards))
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return at_risk.select("days", "n_at_risk", "n_ended", "n_running", F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(so_far).alias("survival"))


def levels_held(new_plays: DataFrame, history: DataFrame) -> DataFrame:
    """Plays with the level that a stored history gives their listener at that time.

    ``new_plays`` has user_id and start_time, ``history`` the columns of
    :func:`level_runs`.  Adds ``level_held``, null where no interval of the
    listener contains the time.  Every play comes back once.
    """
    lasting = history.where("valid_to IS NULL OR valid_to > valid_from").select("user_id", "valid_from", "valid_to", "level")
    day = lambda time: F.datediff(time, F.lit("1970-01-01"))
    found = latest_start(new_plays, lasting, "user_id", "start_time", "valid_from", day)
    still = F.col("found.valid_to").isNull() | (F.col("point.start_time") < F.col("found.valid_to"))
    return found.select("point.*", F.when(still, F.col("found.level")).alias("level_held"))


def peak_concurrent_streams(events: DataFrame) -> DataFrame:
    """Per day with a play in progress: the most plays at once, and the first second with so many.

    A play lasts the whole seconds of its length, which must be at least one,
    whatever the listener does next.  Plays are counted by their first and last second, so
    a day has at most one change for each of its seconds, however many plays it has.
    """
    second = F.col("start")
    day_of_second = lambda s: s - F.pmod(s, F.lit(DAY_S))
    spans = (
        _timed_plays(events)
        .where((F.col("length") >= 1) & ~F.isnan("length"))
        .groupBy(tf.millis_to_seconds("ts").alias("start"), F.floor("length").alias("seconds"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select("start", (second + F.col("seconds")).alias("end"), "n")
    )
    days = spans.withColumn("day", F.explode(F.sequence(day_of_second(second), day_of_second(F.col("end") - 1), F.lit(DAY_S).cast("bigint"))))
    change = lambda at, n: F.struct(at.alias("at"), n.alias("n"))
    changes = (
        days.select("day", F.explode(F.array(change(F.greatest("start", "day"), F.col("n")), change(F.col("end"), -F.col("n")))).alias("c"))
        .where(F.col("c.at") < F.col("day") + DAY_S)
        .groupBy("day", "c.at")
        .agg(F.sum("c.n").alias("n"))
    )
    playing = changes.select("day", "at", F.sum("n").over(Window.partitionBy("day").orderBy("at")).alias("streams"))
    peak = playing.groupBy("day").agg(F.min(F.struct((-F.col("streams")).alias("less"), "at")).alias("p"))
    return peak.select(
        F.to_date(tf.epoch_to_timestamp("day")).alias("day"),
        (-F.col("p.less")).alias("peak_streams"),
        tf.epoch_to_timestamp(F.col("p.at")).alias("peak_at"),
    )
