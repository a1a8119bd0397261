"""Reference SQL (DuckDB dialect) for the star schema and its example analytics.

Each constant states, over the source tables registered as views under their own names, what
the matching job in ``playmart.plans.star`` or ``playmart.plans.analytics`` returns. Tests
compare the Spark jobs with these statements. Fact ids are left out where the id assignment is
open; tests check ids separately.
"""

# Source tables typed as staging rows, corrected profile (5-decimal measures).
STAGED_CTES = """
ev AS (
  SELECT artist, auth, firstName, gender, lastName, level, location, page, song, ts,
         sessionId, userAgent,
         TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid,
         CAST(length AS DECIMAL(18,5)) AS len
  FROM log_events),
so AS (
  SELECT artist_id, artist_name, artist_location, song_id, title, year,
         CAST(duration AS DECIMAL(18,5)) AS dur,
         CAST(artist_latitude AS DECIMAL(18,5)) AS lat,
         CAST(artist_longitude AS DECIMAL(18,5)) AS lon
  FROM song_records)"""

# Same, literal profile: measures truncated toward zero to whole numbers.
STAGED_LITERAL_CTES = """
ev AS (
  SELECT artist, auth, firstName, gender, lastName, level, location, page, song, ts,
         sessionId, userAgent,
         TRY_CAST(NULLIF(userId, '') AS INTEGER) AS uid,
         CAST(trunc(length) AS DECIMAL(18,0)) AS len
  FROM log_events),
so AS (
  SELECT artist_id, artist_name, artist_location, song_id, title, year,
         CAST(trunc(duration) AS DECIMAL(18,0)) AS dur,
         CAST(trunc(artist_latitude) AS DECIMAL(18,0)) AS lat,
         CAST(trunc(artist_longitude) AS DECIMAL(18,0)) AS lon
  FROM song_records)"""

# Distinct matched plays of the corrected fact, without ids.
FACT_ROWS_CTE = """
pl AS (SELECT * FROM ev WHERE page = 'NextSong' AND ts IS NOT NULL AND uid IS NOT NULL),
cat AS (
  SELECT title, artist_name, dur, song_id, artist_id FROM (
    SELECT *, row_number() OVER (PARTITION BY title, artist_name, dur
                                 ORDER BY song_id ASC NULLS LAST, artist_id ASC NULLS LAST) rn
    FROM so WHERE title IS NOT NULL AND artist_name IS NOT NULL AND dur IS NOT NULL) WHERE rn = 1),
fact AS (
  SELECT DISTINCT make_timestamp((pl.ts // 1000) * 1000000) AS start_time, pl.uid AS user_id,
         pl.level, cat.song_id, cat.artist_id, CAST(pl.sessionId AS INTEGER) AS session_id,
         pl.location, pl.userAgent AS user_agent
  FROM pl JOIN cat ON pl.song = cat.title AND pl.artist = cat.artist_name AND pl.len = cat.dur)"""

# Distinct matched plays of the literal fact, without ids.
FACT_ROWS_LITERAL_CTE = """
pl AS (SELECT * FROM ev WHERE page = 'NextSong' AND ts IS NOT NULL AND uid IS NOT NULL),
fact AS (
  SELECT DISTINCT make_timestamp((pl.ts // 1000) * 1000000) AS start_time, pl.uid AS user_id,
         pl.level, pl.song AS song_id, so.artist_id, CAST(pl.sessionId AS INTEGER) AS session_id,
         pl.location, pl.userAgent AS user_agent
  FROM pl JOIN so ON pl.song = so.title AND pl.artist = so.artist_name AND pl.len = so.dur)"""

DIM_ARTIST_CTE = """
dim_artist AS (
  SELECT id, name, location, latitude, longitude FROM (
    SELECT artist_id AS id, artist_name AS name, artist_location AS location, lat AS latitude,
           lon AS longitude,
           row_number() OVER (PARTITION BY artist_id ORDER BY artist_location ASC NULLS LAST,
             lat ASC NULLS LAST, lon ASC NULLS LAST, artist_name ASC NULLS LAST) rn
    FROM so WHERE artist_id IS NOT NULL) WHERE rn = 1)"""

DIM_ARTIST_LITERAL_CTE = """
dim_artist AS (
  SELECT DISTINCT artist_id AS id, artist_name AS name, artist_location AS location,
         lat AS latitude, lon AS longitude
  FROM so WHERE artist_id IS NOT NULL)"""

DIM_SONG_CTE = """
dim_song AS (
  SELECT id, title, artist_id, year, duration FROM (
    SELECT song_id AS id, title, artist_id, CAST(year AS INTEGER) AS year, dur AS duration,
           row_number() OVER (PARTITION BY song_id ORDER BY title ASC NULLS LAST,
             artist_id ASC NULLS LAST, year ASC NULLS LAST, dur ASC NULLS LAST) rn
    FROM so WHERE song_id IS NOT NULL) WHERE rn = 1)"""

DIM_SONG_LITERAL_CTE = """
dim_song AS (
  SELECT DISTINCT song_id AS id, title, artist_id, CAST(year AS INTEGER) AS year,
         dur AS duration
  FROM so WHERE song_id IS NOT NULL)"""

DIM_TIME_CTE = """
dim_time AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
         CAST(day(start_time) AS INTEGER) AS day, CAST(weekofyear(start_time) AS INTEGER) AS week,
         CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
         CAST(dayofweek(start_time) AS INTEGER) AS weekday
  FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time
        FROM ev WHERE ts IS NOT NULL))"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


FACT_SONGPLAY_ROWS_SQL = _with(STAGED_CTES, FACT_ROWS_CTE) + "SELECT * FROM fact"

FACT_SONGPLAY_LITERAL_ROWS_SQL = (_with(STAGED_LITERAL_CTES, FACT_ROWS_LITERAL_CTE)
                                  + "SELECT * FROM fact")

DIM_USER_SQL = _with(STAGED_CTES) + """
SELECT id, first_name, last_name, gender, level FROM (
  SELECT uid AS id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY uid ORDER BY ts DESC NULLS LAST, level ASC NULLS LAST,
           firstName ASC NULLS LAST, lastName ASC NULLS LAST, gender ASC NULLS LAST) rn
  FROM ev WHERE uid IS NOT NULL) WHERE rn = 1"""

DIM_USER_LITERAL_SQL = _with(STAGED_CTES) + """
SELECT DISTINCT uid AS id, firstName AS first_name, lastName AS last_name, gender, level
FROM ev WHERE uid IS NOT NULL"""

DIM_SONG_SQL = _with(STAGED_CTES, DIM_SONG_CTE) + "SELECT * FROM dim_song"

DIM_SONG_LITERAL_SQL = _with(STAGED_LITERAL_CTES, DIM_SONG_LITERAL_CTE) + "SELECT * FROM dim_song"

DIM_ARTIST_SQL = _with(STAGED_CTES, DIM_ARTIST_CTE) + "SELECT * FROM dim_artist"

DIM_ARTIST_LITERAL_SQL = (_with(STAGED_LITERAL_CTES, DIM_ARTIST_LITERAL_CTE)
                          + "SELECT * FROM dim_artist")

DIM_TIME_SQL = _with(STAGED_CTES, DIM_TIME_CTE) + "SELECT * FROM dim_time"

EVENT_SONG_MATCHES_SQL = _with(STAGED_CTES) + """,
pl AS (SELECT DISTINCT * FROM log_events
       WHERE page = 'NextSong' AND ts IS NOT NULL AND userId <> ''),
tr AS (SELECT song, artist, CAST(length AS DECIMAL(18,5)) AS length, count(*) AS plays
       FROM pl GROUP BY ALL),
rc AS (SELECT title, artist_name, dur, count(*) AS n_records,
              count(DISTINCT song_id) AS n_song_ids
       FROM so WHERE title IS NOT NULL AND artist_name IS NOT NULL AND dur IS NOT NULL
       GROUP BY ALL)
SELECT tr.song, tr.artist, tr.length, tr.plays, coalesce(rc.n_records, 0) AS n_records,
       coalesce(rc.n_song_ids, 0) AS n_song_ids
FROM tr LEFT JOIN rc ON tr.song = rc.title AND tr.artist = rc.artist_name AND tr.length = rc.dur"""

TOP_ARTISTS_SQL = _with(STAGED_CTES, FACT_ROWS_CTE, DIM_ARTIST_CTE) + """
SELECT a.name, count(*) AS plays FROM fact f JOIN dim_artist a ON f.artist_id = a.id
GROUP BY a.name ORDER BY plays DESC, a.name ASC NULLS LAST LIMIT 10"""

TOP_ARTISTS_LITERAL_SQL = (_with(STAGED_LITERAL_CTES, FACT_ROWS_LITERAL_CTE,
                                 DIM_ARTIST_LITERAL_CTE) + """
SELECT a.name, count(*) AS plays FROM fact f JOIN dim_artist a ON f.artist_id = a.id
GROUP BY a.name ORDER BY plays DESC, a.name ASC NULLS LAST LIMIT 10""")

TOP_RELEASE_YEAR_SQL = _with(STAGED_CTES, FACT_ROWS_CTE, DIM_SONG_CTE) + """
SELECT s.year, count(*) AS plays FROM fact f JOIN dim_song s ON f.song_id = s.id
GROUP BY s.year ORDER BY plays DESC, s.year ASC LIMIT 1"""

TOP_SONG_YEAR_SQL = _with(STAGED_CTES, FACT_ROWS_CTE, DIM_SONG_CTE) + """
SELECT f.song_id, s.year, count(*) AS plays FROM fact f JOIN dim_song s ON f.song_id = s.id
GROUP BY f.song_id, s.year ORDER BY plays DESC, f.song_id ASC, s.year ASC LIMIT 1"""

AVG_PLAYS_PER_WEEKDAY_SQL = _with(STAGED_CTES, FACT_ROWS_CTE) + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(start_time AS DATE)) AS avg_plays
FROM fact GROUP BY 1 ORDER BY 1"""

AVG_PLAYS_PER_WEEKDAY_LITERAL_SQL = (_with(STAGED_LITERAL_CTES, FACT_ROWS_LITERAL_CTE,
                                           DIM_TIME_CTE) + """
SELECT t.weekday, CAST(count(*) AS DOUBLE) / count(DISTINCT t.day) AS avg_plays
FROM fact f JOIN dim_time t ON f.start_time = t.start_time GROUP BY 1 ORDER BY 1""")
