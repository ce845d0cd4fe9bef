"""SQL statements (DuckDB dialect) of the star builds and business reports.

Each constant states, over the staging tables ``log_events`` and
``song_catalog``, what the matching DataFrame function returns.  The
tests run them in DuckDB and compare.  ``songplay`` is written without
its id, which only numbers the rows.
"""

PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"

START_TIME = "make_timestamp((ts // 1000) * 1000000)"

SONGPLAY_ROWS_CTE = f"""
songplay AS (
    SELECT DISTINCT {START_TIME} AS start_time, e.userId AS user_id, e.level,
           c.song_id, c.artist_id, CAST(e.sessionId AS VARCHAR) AS session_id,
           e.location, e.userAgent AS user_agent
    FROM {PLAYS} e JOIN song_catalog c ON e.artist = c.artist_name
),
songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
),
users AS (
    SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
    FROM {PLAYS}
)
"""

SONGPLAY_ROWS_SQL = f"WITH {SONGPLAY_ROWS_CTE} SELECT * FROM songplay"

USERS_SQL = f"WITH {SONGPLAY_ROWS_CTE} SELECT * FROM users"

SONGS_SQL = f"WITH {SONGPLAY_ROWS_CTE} SELECT * FROM songs"

ARTISTS_SQL = f"WITH {SONGPLAY_ROWS_CTE} SELECT * FROM artists"

TIMES_SQL = f"""
SELECT start_time,
       CAST(hour(start_time) AS SMALLINT) AS hour,
       CAST(day(start_time) AS SMALLINT) AS day,
       CAST(weekofyear(start_time) AS SMALLINT) AS week,
       CAST(month(start_time) AS SMALLINT) AS month,
       CAST(year(start_time) AS SMALLINT) AS year,
       CAST(dayofweek(start_time) AS SMALLINT) AS weekday
FROM (SELECT DISTINCT {START_TIME} AS start_time FROM {PLAYS})
"""

TOP_SONGS_SQL = f"""
WITH {SONGPLAY_ROWS_CTE}
SELECT s.title AS song, COUNT(*) AS times_listened
FROM songplay sp JOIN songs s ON sp.song_id = s.song_id
GROUP BY s.title
ORDER BY times_listened DESC, song ASC NULLS LAST
LIMIT 10
"""

ARTIST_LISTENER_COUNTS_SQL = f"""
WITH {SONGPLAY_ROWS_CTE}
SELECT a.name AS artist, sp.user_id, COUNT(*) AS times_listened
FROM songplay sp
JOIN artists a ON sp.artist_id = a.artist_id
JOIN users u ON sp.user_id = u.user_id
GROUP BY a.name, sp.user_id
ORDER BY artist ASC NULLS LAST, times_listened DESC, sp.user_id ASC
LIMIT 10
"""

LOCATION_SONG_COUNTS_SQL = f"""
WITH {SONGPLAY_ROWS_CTE}
SELECT sp.location, s.title AS song, COUNT(*) AS times_listened
FROM songplay sp JOIN songs s ON sp.song_id = s.song_id
GROUP BY sp.location, s.title
ORDER BY times_listened DESC, location ASC NULLS LAST, song ASC NULLS LAST
LIMIT 5
"""

TOP_LISTENER_PER_ARTIST_SQL = f"""
WITH {SONGPLAY_ROWS_CTE},
counts AS (SELECT artist_id, user_id, COUNT(*) AS n FROM songplay GROUP BY artist_id, user_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY n DESC, user_id ASC) AS r FROM counts
)
SELECT r.artist_id, (SELECT min(name) FROM artists a WHERE a.artist_id = r.artist_id) AS artist,
       r.user_id, r.n AS times_listened
FROM ranked r WHERE r = 1
"""


def _ranked_titles(where: str) -> str:
    return f"""
WITH {SONGPLAY_ROWS_CTE},
counts AS (
    SELECT sp.location, s.title AS song, COUNT(*) AS times_listened
    FROM songplay sp JOIN songs s ON sp.song_id = s.song_id
    {where}
    GROUP BY sp.location, s.title
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY times_listened DESC, song ASC NULLS LAST) AS INTEGER) AS rank
    FROM counts
)
SELECT location, song, times_listened, rank FROM ranked WHERE rank <= 5
"""


TOP_SONGS_PER_LOCATION_SQL = _ranked_titles("")

LOCATION_PREFIX_SONG_COUNTS_SQL = _ranked_titles("WHERE starts_with(sp.location, 'Greyport')")

PLAYS_PER_SONG_SQL = f"""
WITH {SONGPLAY_ROWS_CTE}
SELECT song_id, COUNT(*) AS n_rows FROM songplay GROUP BY song_id
"""

TOP_ARTISTS_SQL = f"""
WITH {SONGPLAY_ROWS_CTE},
counts AS (SELECT artist_id, COUNT(*) AS times_listened FROM songplay GROUP BY artist_id
           ORDER BY times_listened DESC, artist_id LIMIT 10)
SELECT c.artist_id, (SELECT min(name) FROM artists a WHERE a.artist_id = c.artist_id) AS artist,
       c.times_listened
FROM counts c
ORDER BY c.times_listened DESC, c.artist_id
"""

FACT_ROWS_BY_WEEKDAY_HOUR_SQL = f"""
WITH {SONGPLAY_ROWS_CTE},
times AS (
    SELECT DISTINCT {START_TIME} AS start_time FROM {PLAYS}
)
SELECT CAST(dayofweek(t.start_time) AS SMALLINT) AS weekday, CAST(hour(t.start_time) AS SMALLINT) AS hour,
       COUNT(*) AS n_rows
FROM songplay sp JOIN times t ON sp.start_time = t.start_time
GROUP BY 1, 2
"""
