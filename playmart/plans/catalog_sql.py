"""SQL statements (DuckDB dialect) of the catalog-matching reports and audits.

Each constant states over ``log_events`` and ``song_catalog`` what the
DataFrame function of the same name returns.
"""

from playmart.plans.star_sql import SONGPLAY_ROWS_CTE

PLAYS = "(SELECT * FROM log_events WHERE page = 'NextSong')"

ARTIST_FANOUT_REPORT_SQL = f"""
WITH p AS (SELECT artist, COUNT(*) AS n_plays FROM {PLAYS} WHERE artist IS NOT NULL GROUP BY artist),
c AS (SELECT artist_name AS artist, COUNT(*) AS n_catalog_rows, COUNT(DISTINCT artist_id) AS n_artist_ids
      FROM song_catalog WHERE artist_name IS NOT NULL GROUP BY artist_name)
SELECT artist, n_plays, n_catalog_rows, n_plays * n_catalog_rows AS n_pairs, n_artist_ids
FROM p JOIN c USING (artist)
"""

UNMATCHED_PLAYS_SQL = f"""
SELECT artist, COUNT(*) AS n_plays, COUNT(DISTINCT userId) AS n_users
FROM {PLAYS} p
WHERE artist IS NULL OR NOT EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = p.artist)
GROUP BY artist
"""

EXACT_SONG_MATCHES_SQL = f"""
SELECT DISTINCT p.event_id, c.song_id, c.artist_id
FROM {PLAYS} p JOIN song_catalog c
  ON p.artist = c.artist_name AND p.song = c.title AND p.length = c.duration
"""

MONTHLY_ARTIST_SHARES_SQL = """
WITH records AS (SELECT DISTINCT * EXCLUDE (event_id) FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL),
numbered AS (SELECT row_number() OVER () AS play, * FROM records),
credits AS (
  SELECT DISTINCT play, CAST(date_trunc('month', make_timestamp((ts // 1000) * 1000000)) AS DATE) AS month, c.artist_id
  FROM numbered n JOIN song_catalog c ON n.artist = c.artist_name AND n.song = c.title AND n.length = c.duration
  WHERE c.artist_id IS NOT NULL),
parts AS (SELECT month, artist_id, CAST(1 AS DOUBLE) / COUNT(*) OVER (PARTITION BY play) AS part FROM credits)
SELECT month, artist_id, SUM(part) AS credited_plays, SUM(part) / SUM(SUM(part)) OVER (PARTITION BY month) AS share
FROM parts GROUP BY month, artist_id
"""

CATALOG_DUPLICATES_SQL = """
SELECT song_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
                       artist_name, song_id, title, duration, year)) AS n_versions
FROM song_catalog GROUP BY song_id HAVING COUNT(*) > 1
"""

ARTIST_NAME_VARIANTS_SQL = """
SELECT artist_id, COUNT(DISTINCT artist_name) AS n_names,
       list_sort(list_distinct(list(artist_name))) AS names
FROM song_catalog WHERE artist_name IS NOT NULL
GROUP BY artist_id HAVING COUNT(DISTINCT artist_name) > 1
"""

DEDUPE_STAGING_EVENTS_SQL = """
SELECT MIN(event_id) AS event_id, artist, auth, firstName, gender, itemInSession, lastName, length,
       level, location, method, page, registration, sessionId, song, status, ts, userAgent, userId
FROM log_events
GROUP BY ALL
"""

KEY_AUDIT_SQL = f"""
WITH {SONGPLAY_ROWS_CTE},
times AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM {PLAYS})
SELECT 'staging_events' AS "table", CAST(event_id AS VARCHAR) AS key, COUNT(*) AS n_rows
FROM log_events GROUP BY event_id HAVING COUNT(*) > 1
UNION ALL SELECT 'users', user_id, COUNT(*) FROM users GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL SELECT 'times', strftime(start_time, '%Y-%m-%d %H:%M:%S'), COUNT(*) FROM times
          GROUP BY start_time HAVING COUNT(*) > 1
"""

STAR_INTEGRITY_CHECK_SQL = f"""
WITH {SONGPLAY_ROWS_CTE},
times AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM {PLAYS})
SELECT 'song_id in songs' AS "check", COUNT(*) FILTER (
    WHERE NOT EXISTS (SELECT 1 FROM songs d WHERE d.song_id IS NOT DISTINCT FROM sp.song_id)) AS n_orphans
FROM songplay sp
UNION ALL SELECT 'artist_id in artists', COUNT(*) FILTER (
    WHERE NOT EXISTS (SELECT 1 FROM artists d WHERE d.artist_id IS NOT DISTINCT FROM sp.artist_id)) FROM songplay sp
UNION ALL SELECT 'user_id in users', COUNT(*) FILTER (
    WHERE NOT EXISTS (SELECT 1 FROM users d WHERE d.user_id IS NOT DISTINCT FROM sp.user_id)) FROM songplay sp
UNION ALL SELECT 'start_time in times', COUNT(*) FILTER (
    WHERE NOT EXISTS (SELECT 1 FROM times d WHERE d.start_time IS NOT DISTINCT FROM sp.start_time)) FROM songplay sp
"""

WAREHOUSE_SUMMARY_SQL = f"""
WITH {SONGPLAY_ROWS_CTE},
times AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM {PLAYS})
SELECT 'staging_events' AS "table", (SELECT COUNT(*) FROM log_events) AS n_rows
UNION ALL SELECT 'staging_songs', (SELECT COUNT(*) FROM song_catalog)
UNION ALL SELECT 'songplay', (SELECT COUNT(*) FROM songplay)
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users)
UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM songs)
UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM artists)
UNION ALL SELECT 'times', (SELECT COUNT(*) FROM times)
"""

BUILD_STAR_SQL = f"""
WITH {SONGPLAY_ROWS_CTE},
times AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM {PLAYS})
SELECT 'songplay' AS "table", (SELECT COUNT(*) FROM songplay) AS n_rows_added
UNION ALL SELECT 'users', (SELECT COUNT(*) FROM users)
UNION ALL SELECT 'songs', (SELECT COUNT(*) FROM songs)
UNION ALL SELECT 'artists', (SELECT COUNT(*) FROM artists)
UNION ALL SELECT 'times', (SELECT COUNT(*) FROM times)
"""

SOURCE_INVENTORY_SQL = """
SELECT split_part(file_path, '/', 1) AS prefix, COUNT(DISTINCT file_path) AS n_files, COUNT(*) AS n_lines
FROM (SELECT file_path FROM log_lines UNION ALL SELECT file_path FROM song_lines)
GROUP BY 1
"""

SONG_PLAY_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT artist_id, song_id FROM song_catalog),
p AS (
    SELECT DISTINCT c.artist_id, c.song_id
    FROM {PLAYS} e JOIN song_catalog c
      ON e.artist = c.artist_name AND e.song = c.title AND e.length = c.duration
)
SELECT s.artist_id, COUNT(*) AS n_songs, COUNT(p.song_id) AS n_played,
       COUNT(p.song_id) / COUNT(*) AS played_share
FROM s LEFT JOIN p ON s.artist_id = p.artist_id AND s.song_id = p.song_id
GROUP BY s.artist_id
"""
