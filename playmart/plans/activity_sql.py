"""SQL statements (DuckDB dialect) of the listening-activity reports.

Each constant states over ``log_events`` what the DataFrame function of
the same name in :mod:`playmart.plans.activity` returns.
"""

ST = "make_timestamp((ts // 1000) * 1000000)"
DAY = f"CAST({ST} AS DATE)"
TIMED_PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL)"

DAILY_ACTIVE_USERS_SQL = f"""
SELECT {DAY} AS day, COUNT(DISTINCT NULLIF(userId, '')) AS n_listeners, COUNT(*) AS n_plays
FROM {TIMED_PLAYS} GROUP BY 1
"""

HOURLY_PLAYS_SQL = f"""
SELECT CAST(dayofweek({ST}) AS SMALLINT) AS weekday, CAST(hour({ST}) AS SMALLINT) AS hour,
       COUNT(*) AS n_plays, COUNT(DISTINCT NULLIF(userId, '')) AS n_listeners
FROM {TIMED_PLAYS} GROUP BY 1, 2
"""

LEVEL_SHARE_BY_DAY_SQL = f"""
SELECT day, n_free, n_paid, n_other,
       CASE WHEN n_free + n_paid > 0 THEN n_paid / (n_free + n_paid) END AS paid_share
FROM (
    SELECT {DAY} AS day,
           SUM(CASE WHEN level = 'free' THEN 1 ELSE 0 END)::BIGINT AS n_free,
           SUM(CASE WHEN level = 'paid' THEN 1 ELSE 0 END)::BIGINT AS n_paid,
           SUM(CASE WHEN level IN ('free', 'paid') THEN 0 ELSE 1 END)::BIGINT AS n_other
    FROM {TIMED_PLAYS} GROUP BY 1
)
"""

USER_LISTENING_STATS_SQL = f"""
SELECT userId AS user_id, COUNT(*) AS n_plays,
       COUNT(DISTINCT (artist, song)) AS n_distinct_songs,
       COALESCE(SUM(length), 0.0) AS listen_seconds,
       MIN({ST}) AS first_play, MAX({ST}) AS last_play
FROM log_events WHERE page = 'NextSong' AND userId <> ''
GROUP BY userId
"""

SESSION_SUMMARY_SQL = f"""
SELECT userId AS user_id, sessionId AS session_id, COUNT(*) AS n_events,
       SUM(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END)::BIGINT AS n_plays,
       MIN({ST}) AS session_start, MAX({ST}) AS session_end,
       (MAX(ts // 1000) - MIN(ts // 1000))::BIGINT AS duration_s
FROM log_events GROUP BY userId, sessionId
"""

GAP_SESSIONS_SQL = f"""
WITH r AS (
    SELECT userId AS user_id, ts, event_id, page,
           LAG(ts) OVER (PARTITION BY userId ORDER BY ts, event_id) AS prev_ts
    FROM log_events WHERE userId <> '' AND ts IS NOT NULL
), s AS (
    SELECT *, SUM(CASE WHEN prev_ts IS NULL OR ts - prev_ts > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM r
)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no,
       make_timestamp((MIN(ts) // 1000) * 1000000) AS session_start,
       make_timestamp((MAX(ts) // 1000) * 1000000) AS session_end,
       COUNT(*) AS n_events, SUM(CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END)::BIGINT AS n_plays
FROM s GROUP BY user_id, session_no
"""

LEVEL_CHANGES_SQL = f"""
WITH r AS (
    SELECT userId AS user_id, ts, level,
           LAG(level) OVER (PARTITION BY userId ORDER BY ts, event_id) AS prev_level
    FROM log_events WHERE userId <> '' AND level IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, prev_level AS from_level, level AS to_level, {ST} AS changed_at
FROM r WHERE prev_level IS NOT NULL AND prev_level <> level
"""

ERROR_RATE_BY_DAY_SQL = f"""
SELECT {DAY} AS day, COUNT(*) AS n_events,
       SUM(CASE WHEN status = 404 THEN 1 ELSE 0 END)::BIGINT AS n_errors,
       SUM(CASE WHEN status = 404 THEN 1 ELSE 0 END) / COUNT(*) AS error_rate
FROM log_events WHERE ts IS NOT NULL GROUP BY 1
"""

PLAYS_BY_STATE_ROLLUP_SQL = """
WITH p AS (
    SELECT CASE WHEN strpos(location, ', ') > 0
                THEN trim(regexp_extract(location, '.*, (.*)$', 1)) END AS state, level
    FROM log_events WHERE page = 'NextSong'
)
SELECT state, level, CAST(GROUPING(state, level) AS INTEGER) AS grouping, COUNT(*) AS n_plays
FROM p GROUP BY ROLLUP (state, level)
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (
    SELECT DISTINCT userId AS user_id, CAST(date_trunc('week', {DAY}) AS DATE) AS week
    FROM {TIMED_PLAYS} WHERE userId <> ''
), c AS (SELECT user_id, MIN(week) AS cohort_week FROM w GROUP BY user_id),
sz AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS weeks_since,
       COUNT(*) AS n_users, sz.cohort_size
FROM w JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, w.week, sz.cohort_size
"""

TOP_ARTISTS_PER_MONTH_SQL = f"""
WITH c AS (
    SELECT strftime({ST}, '%Y-%m') AS month, artist, COUNT(*) AS n_plays
    FROM {TIMED_PLAYS} WHERE artist IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY n_plays DESC, artist) AS INTEGER) AS rank FROM c
)
SELECT month, artist, n_plays, rank FROM r WHERE rank <= 5
"""

PLAYS_BY_PLATFORM_SQL = """
SELECT CASE WHEN strpos(userAgent, '(') > 0
            THEN trim(regexp_extract(userAgent, '\\(([^;)]*)', 1)) END AS platform,
       COUNT(*) AS n_plays, COUNT(DISTINCT NULLIF(userId, '')) AS n_listeners
FROM log_events WHERE page = 'NextSong' GROUP BY 1
"""

LISTENER_MOVES_SQL = """
SELECT userId AS user_id, COUNT(DISTINCT location) AS n_locations,
       arg_min(location, (ts, event_id)) AS first_location,
       arg_max(location, (ts, event_id)) AS last_location
FROM log_events WHERE userId <> '' AND location IS NOT NULL AND ts IS NOT NULL
GROUP BY userId HAVING COUNT(DISTINCT location) > 1
"""

CANCELLED_USERS_SQL = f"""
WITH c AS (
    SELECT userId, ts AS cts, level AS level_at_cancel
    FROM log_events WHERE userId <> '' AND ts IS NOT NULL AND page = 'Cancellation Confirmation'
    QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts, event_id) = 1
)
SELECT c.userId AS user_id, make_timestamp((c.cts // 1000) * 1000000) AS cancelled_at,
       (SELECT COUNT(*) FROM log_events e WHERE e.userId = c.userId AND e.page = 'NextSong'
            AND e.ts IS NOT NULL AND e.ts < c.cts) AS n_plays_before,
       c.level_at_cancel
FROM c
"""

UPGRADE_FUNNEL_SQL = """
WITH r AS (SELECT * FROM log_events WHERE userId <> '' AND ts IS NOT NULL),
v AS (SELECT DISTINCT userId FROM r WHERE page = 'Upgrade'),
s AS (
    SELECT s.userId, MIN(s.ts) AS first_submit FROM r s
    WHERE s.page = 'Submit Upgrade'
      AND EXISTS (SELECT 1 FROM r u WHERE u.userId = s.userId AND u.page = 'Upgrade' AND u.ts <= s.ts)
    GROUP BY s.userId
),
p AS (
    SELECT DISTINCT s.userId FROM s JOIN r ON r.userId = s.userId
    WHERE r.level = 'paid' AND r.ts > s.first_submit
),
n AS (
    SELECT 'visited_upgrade' AS stage, (SELECT COUNT(*) FROM v) AS n_users, 1 AS o
    UNION ALL SELECT 'submitted_upgrade', (SELECT COUNT(*) FROM s), 2
    UNION ALL SELECT 'paid_after_submit', (SELECT COUNT(*) FROM p), 3
)
SELECT stage, n_users,
       CASE WHEN (SELECT COUNT(*) FROM v) > 0 THEN n_users / (SELECT COUNT(*) FROM v) END AS share_of_first
FROM n ORDER BY o
"""

LATEST_USER_PROFILE_SQL = f"""
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, location,
       {ST} AS last_seen
FROM log_events WHERE userId <> '' AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, event_id DESC) = 1
"""

USERS_LEVEL_HISTORY_SQL = f"""
WITH r AS (
    SELECT userId AS user_id, ts, event_id, level,
           LAG(level) OVER (PARTITION BY userId ORDER BY ts, event_id) AS prev_level
    FROM log_events WHERE userId <> '' AND level IS NOT NULL AND ts IS NOT NULL
), s AS (
    SELECT user_id, level, ts, event_id FROM r WHERE prev_level IS NULL OR prev_level <> level
)
SELECT user_id, level, {ST} AS valid_from,
       LEAD({ST}) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS valid_to,
       LEAD({ST}) OVER (PARTITION BY user_id ORDER BY ts, event_id) IS NULL AS is_current
FROM s
"""

PEAK_CONCURRENT_STREAMS_SQL = """
WITH plays AS (
  SELECT DISTINCT * EXCLUDE (event_id) FROM log_events
  WHERE page = 'NextSong' AND ts IS NOT NULL AND length >= 1
),
seconds AS (
  SELECT unnest(range(ts // 1000, ts // 1000 + CAST(floor(length) AS BIGINT))) AS second FROM plays
),
counts AS (SELECT make_timestamp(second * 1000000) AS moment, COUNT(*) AS n FROM seconds GROUP BY second)
SELECT CAST(moment AS DATE) AS day, MAX(n) AS peak_streams, arg_min(moment, (-n, moment)) AS peak_at
FROM counts
GROUP BY CAST(moment AS DATE)
"""

ADVERT_UPGRADES_SQL = """
SELECT a.event_id AS advert_event_id, u.event_id AS upgrade_event_id, a.userId AS user_id,
       make_timestamp((a.ts // 1000) * 1000000) AS advert_at,
       make_timestamp((u.ts // 1000) * 1000000) AS upgraded_at
FROM log_events a JOIN log_events u ON u.userId = a.userId AND u.ts - a.ts BETWEEN 0 AND 604800000
WHERE a.page = 'Roll Advert' AND u.page = 'Submit Upgrade' AND a.userId <> ''
"""
