"""Reference SQL (DuckDB dialect) for the reports in ``playmart.plans.quality`` and for the
key audit, the file inventory, the level history and the co-listening networks."""

from playmart.plans.star_sql import FACT_ROWS_CTE, STAGED_CTES

# Plays of the fact's matching rule, repeated records once, with a flag for a catalogue match.
_MATCHED = "WITH " + STAGED_CTES + """,
pl AS (SELECT DISTINCT * FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL
       AND userId <> ''),
ck AS (SELECT DISTINCT title, artist_name, dur FROM so
       WHERE title IS NOT NULL AND artist_name IS NOT NULL AND dur IS NOT NULL),
m AS (SELECT pl.*, CAST(pl.length AS DECIMAL(18,5)) AS len,
             EXISTS (SELECT 1 FROM ck WHERE ck.title = pl.song AND ck.artist_name = pl.artist
                     AND ck.dur = CAST(pl.length AS DECIMAL(18,5))) AS matched
      FROM pl)
"""

DUPLICATE_EVENT_REPORT_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM log_events GROUP BY ALL)
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_distinct,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_repeats
FROM c GROUP BY 1"""

MATCH_RATE_BY_DAY_SQL = _MATCHED + """
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day, count(*) AS plays,
       count(*) FILTER (WHERE matched) AS matched,
       CAST(count(*) FILTER (WHERE matched) AS DOUBLE) / count(*) AS match_rate
FROM m GROUP BY 1"""

UNMATCHED_PLAYS_REPORT_SQL = _MATCHED + """,
u AS (SELECT * FROM m WHERE NOT matched),
r AS (SELECT u.song, u.artist,
        CASE WHEN EXISTS (SELECT 1 FROM so WHERE so.title = u.song AND so.artist_name = u.artist)
             THEN 'near_length'
             WHEN EXISTS (SELECT 1 FROM so
                          WHERE lower(trim(nfc_normalize(so.title))) = lower(trim(nfc_normalize(u.song)))
                            AND lower(trim(nfc_normalize(so.artist_name)))
                                = lower(trim(nfc_normalize(u.artist)))
                            AND so.dur = u.len)
             THEN 'text_variant' ELSE 'unknown' END AS reason
      FROM u)
SELECT reason, count(*) AS n_plays, count(DISTINCT (song, artist)) AS n_pairs
FROM r GROUP BY reason"""

SONG_ID_CONFLICTS_SQL = """
SELECT song_id, count(*) AS n_records,
       count(DISTINCT (title, artist_id, artist_name, year, duration)) AS n_variants
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id
HAVING count(DISTINCT (title, artist_id, artist_name, year, duration)) > 1"""

JOIN_KEY_CONFLICTS_SQL = """
SELECT title, artist_name, CAST(duration AS DECIMAL(18,5)) AS duration,
       count(DISTINCT song_id) AS n_song_ids, min(song_id) AS first_song_id
FROM song_records WHERE song_id IS NOT NULL GROUP BY 1, 2, 3
HAVING count(DISTINCT song_id) > 1"""

ARTIST_LOCATION_CONFLICTS_SQL = "WITH " + STAGED_CTES + """,
k AS (SELECT artist_id, artist_location FROM (
  SELECT artist_id, artist_location, row_number() OVER (PARTITION BY artist_id
    ORDER BY artist_location ASC NULLS LAST, lat ASC NULLS LAST, lon ASC NULLS LAST,
    artist_name ASC NULLS LAST) rn FROM so WHERE artist_id IS NOT NULL) WHERE rn = 1),
c AS (SELECT artist_id, count(DISTINCT (artist_name, artist_location, artist_latitude,
                                        artist_longitude)) AS n_variants
      FROM song_records WHERE artist_id IS NOT NULL GROUP BY artist_id)
SELECT c.artist_id, c.n_variants, k.artist_location AS kept_location
FROM c LEFT JOIN k ON c.artist_id = k.artist_id WHERE c.n_variants > 1"""

SCAN_JSON_TREE_SQL = """
SELECT path, 'log' AS kind, count(*) AS n_lines,
       count(*) FILTER (WHERE regexp_matches(line, '^\\s*$')) AS n_blank
FROM log_lines GROUP BY path
UNION ALL
SELECT path, 'song' AS kind, CAST(len(string_split(body, chr(10))) AS BIGINT) AS n_lines,
       CAST(0 AS BIGINT) AS n_blank
FROM song_files"""

DIM_USER_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT CAST(userId AS INTEGER) AS user_id, ts, level FROM log_events
           WHERE userId <> '' AND ts IS NOT NULL),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, level) AS prev FROM e),
s AS (SELECT user_id, level, ts FROM o WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts, level) IS NULL AS is_current
FROM s"""

LEVEL_TRANSITIONS_SQL = """
WITH h AS (""" + DIM_USER_HISTORY_SQL + """),
c AS (SELECT user_id, strftime(valid_from, '%Y-%m') AS month,
             lag(level) OVER (PARTITION BY user_id ORDER BY valid_from, level) AS prev, level
      FROM h),
d AS (SELECT user_id, month, CASE WHEN prev = 'free' AND level = 'paid' THEN 'upgrade'
                                  WHEN prev = 'paid' AND level = 'free' THEN 'downgrade' END AS direction
      FROM c WHERE prev IS NOT NULL)
SELECT month, direction, count(*) AS n_changes, count(DISTINCT user_id) AS n_users
FROM d WHERE direction IS NOT NULL GROUP BY ALL"""

ARTIST_COPLAY_PAIRS_SQL = "WITH " + STAGED_CTES + "," + FACT_ROWS_CTE + """,
sa AS (SELECT DISTINCT user_id, session_id, artist_id FROM fact WHERE artist_id IS NOT NULL)
SELECT a.artist_id AS artist_a, b.artist_id AS artist_b, count(*) AS sessions
FROM sa a JOIN sa b ON a.user_id = b.user_id AND a.session_id = b.session_id
 AND a.artist_id < b.artist_id
GROUP BY ALL HAVING count(*) >= 5"""

SONG_TRANSITIONS_SQL = "WITH " + STAGED_CTES + "," + FACT_ROWS_CTE + """,
o AS (SELECT song_id AS from_song_id,
             lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time, song_id)
               AS to_song_id
      FROM fact WHERE song_id IS NOT NULL)
SELECT from_song_id, to_song_id, count(*) AS n FROM o WHERE to_song_id IS NOT NULL GROUP BY ALL"""
