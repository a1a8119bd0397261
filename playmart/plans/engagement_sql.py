"""Reference SQL (DuckDB dialect) for the engagement metrics in ``playmart.plans.engagement``.

Each constant states over the raw source tables, registered as views under their own names,
what the matching job returns; tests compare the Spark jobs with them.
"""

from playmart.plans.star_sql import DIM_ARTIST_CTE, DIM_SONG_CTE, FACT_ROWS_CTE, STAGED_CTES

# Raw rows with derived times: second, millisecond timestamp and UTC date of ts.
TIMED = """
SELECT *, make_timestamp((ts // 1000) * 1000000) AS sec, make_timestamp(ts * 1000) AS msts,
       CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS d,
       strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m') AS mon
FROM log_events"""

PLAYS = """WITH pl AS (SELECT DISTINCT * FROM log_events
                        WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
t AS (SELECT *, make_timestamp((ts // 1000) * 1000000) AS sec,
             CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS d,
             strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m') AS mon FROM pl)
"""

ACTIVE = f"""WITH t AS ({TIMED}), a AS (SELECT * FROM t WHERE ts IS NOT NULL AND userId <> '')
"""

LISTENING_TIME_BY_LEVEL_SQL = PLAYS + """
SELECT mon AS month, level, count(*) AS plays,
       CAST(coalesce(sum(CAST(length AS DECIMAL(18,5))), 0) AS DOUBLE) / 3600.0 AS listening_hours
FROM t GROUP BY ALL"""

PLAYS_PER_DAY_BY_LEVEL_SQL = PLAYS + """
SELECT d AS day, level, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM t GROUP BY ALL"""

HOURLY_PLAY_PROFILE_SQL = PLAYS + """
SELECT CAST(dayofweek(sec) AS INTEGER) AS weekday, CAST(hour(sec) AS INTEGER) AS hour,
       count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
FROM t GROUP BY ALL"""

PLAYS_BY_USER_STATE_SQL = PLAYS + """,
s AS (SELECT userId, CASE WHEN strpos(location, ',') > 0
        THEN list_distinct(string_split(trim(split_part(location, ',', -1)), '-')) END AS codes
      FROM t),
e AS (SELECT userId, unnest(CASE WHEN codes IS NULL THEN [NULL] ELSE codes END) AS state
      FROM s)
SELECT state, count(*) AS plays, count(DISTINCT userId) AS listeners FROM e GROUP BY ALL"""

USER_AGENT_PLATFORMS_SQL = """
WITH r AS (SELECT userId, regexp_replace(userAgent, '^"(.*)"$', '\\1') AS ua
           FROM log_events WHERE userId <> '')
SELECT CASE WHEN strpos(ua, '/') > 0 THEN split_part(ua, '/', 1) END AS client,
       CASE WHEN regexp_matches(ua, '\\([^)]*\\)') THEN regexp_extract(ua, '\\(([^)]*)\\)', 1)
       END AS platform,
       count(*) AS events, count(DISTINCT userId) AS users
FROM r GROUP BY ALL"""

PAGE_ACTIVITY_DAILY_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_events WHERE ts IS NOT NULL)
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day, page, count(*) AS events,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       count(*) FILTER (WHERE status = 404) AS errors
FROM r GROUP BY ALL"""

ADVERTS_PER_FREE_USER_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_events
           WHERE ts IS NOT NULL AND userId <> '' AND level = 'free')
SELECT CAST(make_timestamp((ts // 1000) * 1000000) AS DATE) AS day,
       count(DISTINCT userId) AS free_users,
       count(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
       CAST(count(*) FILTER (WHERE page = 'Roll Advert') AS DOUBLE) / count(DISTINCT userId)
         AS adverts_per_user
FROM r GROUP BY ALL"""

DAILY_ACTIVE_USERS_SQL = ACTIVE + """
SELECT d AS day, count(DISTINCT userId) AS active_users,
       count(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_users
FROM a GROUP BY ALL"""

UPGRADE_FUNNEL_SQL = ACTIVE + """,
u AS (SELECT mon, userId, min(ts) FILTER (WHERE page = 'Upgrade') AS fv,
             max(ts) FILTER (WHERE page = 'Submit Upgrade') AS ls
      FROM a WHERE page IN ('Upgrade', 'Submit Upgrade') GROUP BY ALL)
SELECT mon AS month, count(fv) AS visitors, count(ls) AS submitters,
       count(*) FILTER (WHERE ls >= fv) AS converted,
       CASE WHEN count(fv) > 0 THEN CAST(count(*) FILTER (WHERE ls >= fv) AS DOUBLE) / count(fv)
       END AS conversion
FROM u GROUP BY ALL"""

SESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_events WHERE ts IS NOT NULL AND userId <> '')
SELECT CAST(sessionId AS BIGINT) AS session_id, CAST(userId AS INTEGER) AS user_id,
       make_timestamp(min(ts) * 1000) AS started, make_timestamp(max(ts) * 1000) AS ended,
       count(*) AS n_events, count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       (max(ts) - min(ts)) / 1000.0 AS duration_s
FROM r GROUP BY sessionId, userId"""

USER_ACTIVITY_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM log_events WHERE userId <> ''),
lv AS (SELECT userId, level FROM (
  SELECT userId, level, row_number() OVER (PARTITION BY userId ORDER BY ts DESC NULLS LAST,
    level ASC NULLS LAST, firstName ASC NULLS LAST, lastName ASC NULLS LAST,
    gender ASC NULLS LAST) rn FROM log_events WHERE userId <> '') WHERE rn = 1)
SELECT CAST(r.userId AS INTEGER) AS user_id, make_timestamp(min(ts) * 1000) AS first_seen,
       make_timestamp(max(ts) * 1000) AS last_seen, count(DISTINCT sessionId) AS n_sessions,
       count(*) FILTER (WHERE page = 'NextSong' AND ts IS NOT NULL) AS n_plays,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS n_thumbs_up,
       count(*) FILTER (WHERE page = 'Thumbs Down') AS n_thumbs_down, any_value(lv.level) AS level
FROM r JOIN lv ON r.userId = lv.userId GROUP BY r.userId"""

CHURNED_USERS_SQL = ACTIVE + """,
c AS (SELECT userId, ts AS cts, level FROM (
  SELECT userId, ts, level, row_number() OVER (PARTITION BY userId ORDER BY ts, level) rn
  FROM a WHERE page = 'Cancellation Confirmation') WHERE rn = 1),
r AS (SELECT DISTINCT * FROM a)
SELECT CAST(c.userId AS INTEGER) AS user_id, make_timestamp(c.cts * 1000) AS churned_at,
       c.level,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < c.cts) AS n_plays_before,
       count(DISTINCT r.d) FILTER (WHERE r.ts <= c.cts) AS active_days
FROM c JOIN r ON r.userId = c.userId GROUP BY c.userId, c.cts, c.level"""

WEEKLY_COHORT_RETENTION_SQL = ACTIVE + """,
w AS (SELECT DISTINCT userId, CAST(date_trunc('week', d) AS DATE) AS wk FROM a),
c AS (SELECT userId, min(wk) AS cw FROM w GROUP BY userId),
sz AS (SELECT cw, count(*) AS n FROM c GROUP BY cw)
SELECT c.cw AS cohort_week, CAST((w.wk - c.cw) / 7 AS INTEGER) AS week_offset,
       any_value(sz.n) AS cohort_size, count(*) AS active_users,
       CAST(count(*) AS DOUBLE) / any_value(sz.n) AS retention
FROM w JOIN c ON w.userId = c.userId JOIN sz ON sz.cw = c.cw GROUP BY c.cw, week_offset"""

ROLLING_7DAY_ACTIVE_USERS_SQL = ACTIVE + """,
p AS (SELECT DISTINCT userId, d FROM a), days AS (SELECT DISTINCT d FROM p)
SELECT days.d AS day, count(DISTINCT p.userId) AS active_7d
FROM days JOIN p ON p.d BETWEEN days.d - INTERVAL 6 DAY AND days.d GROUP BY days.d"""

NEW_VS_RETURNING_USERS_SQL = ACTIVE + """,
p AS (SELECT DISTINCT userId, d FROM a), f AS (SELECT userId, min(d) AS fd FROM p GROUP BY ALL)
SELECT p.d AS day, count(*) FILTER (WHERE p.d = f.fd) AS new_users,
       count(*) FILTER (WHERE p.d > f.fd) AS returning_users
FROM p JOIN f ON p.userId = f.userId GROUP BY p.d"""

ARTIST_REACH_SQL = "WITH " + STAGED_CTES + "," + FACT_ROWS_CTE + """
SELECT artist_id, count(*) AS plays, count(DISTINCT user_id) AS listeners,
       count(DISTINCT (user_id, session_id)) AS sessions
FROM fact WHERE artist_id IS NOT NULL GROUP BY artist_id"""

RELEASE_DECADE_SHARE_SQL = "WITH " + STAGED_CTES + "," + FACT_ROWS_CTE + "," + DIM_SONG_CTE + """
SELECT CASE WHEN s.year <> 0 THEN CAST(floor(s.year / 10) * 10 AS INTEGER) END AS decade,
       count(*) AS plays, count(*) / sum(count(*)) OVER () AS share
FROM fact f JOIN dim_song s ON f.song_id = s.id GROUP BY ALL"""

TOP_SONGS_PER_WEEK_SQL = "WITH " + STAGED_CTES + "," + FACT_ROWS_CTE + "," + DIM_SONG_CTE + """,
c AS (SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, song_id, count(*) AS plays
      FROM fact WHERE song_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, song_id)
                     AS INTEGER) AS rank FROM c)
SELECT r.week_start, r.rank, r.song_id, s.title, r.plays
FROM r LEFT JOIN dim_song s ON r.song_id = s.id WHERE r.rank <= 10"""

FAVOURITE_ARTIST_PER_USER_SQL = ("WITH " + STAGED_CTES + "," + FACT_ROWS_CTE + ","
                                 + DIM_ARTIST_CTE + """,
c AS (SELECT user_id, artist_id, count(*) AS plays FROM fact WHERE artist_id IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist_id) rn,
             sum(plays) OVER (PARTITION BY user_id) AS total FROM c)
SELECT r.user_id, r.artist_id, a.name AS artist_name, r.plays,
       CAST(r.plays AS DOUBLE) / r.total AS share
FROM r LEFT JOIN dim_artist a ON r.artist_id = a.id WHERE rn = 1""")
