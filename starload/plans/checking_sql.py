"""What each named query returns, stated as DuckDB SQL over the raw tables.

These statements are an independent second implementation used by the test-suite: DuckDB runs them
over the same Parquet tables (registered as views named ``log_events``, ``song_files``, ``bike_trips``
and ``stations``) and the rows must equal the Spark query's. They share the staging and star-table
definitions below as common table expressions.
"""

from __future__ import annotations


def _cut(col: str, width: int = 256) -> str:
    """Longest prefix of at most ``width`` UTF-8 bytes ending on a character boundary."""
    return (
        f"CASE WHEN strlen({col}) > {width} THEN left({col}, CAST(list_count(list_filter("
        f"range(1, length({col}) + 1), lambda k: strlen(left({col}, k)) <= {width})) AS INTEGER)) ELSE {col} END"
    )


_EVENT_STRINGS = ["artist", "auth", "firstname", "gender", "lastname", "level", "location", "method", "page",
                  "song", "useragent"]
_SONG_STRINGS = ["artist_id", "artist_name", "artist_location", "song_id", "title"]


def _staged_event_columns(src: str = "") -> str:
    p = f"{src}." if src else ""
    c = {name: f"{_cut(p + name)} AS {name}" for name in _EVENT_STRINGS}
    return ", ".join([
        c["artist"], c["auth"], c["firstname"], c["gender"], f"{p}iteminsession AS iteminsession", c["lastname"],
        f"CAST({p}length AS DECIMAL(18,0)) AS length", c["level"], c["location"], c["method"], c["page"],
        f"CAST({p}registration AS DECIMAL(18,0)) AS registration", f"{p}sessionid AS sessionid", c["song"],
        f"{p}status AS status", f"{p}ts AS ts", c["useragent"],
        f"CAST(NULLIF({p}userid, '') AS INTEGER) AS userid",
        f"CAST(regexp_extract({p}source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS ds",
    ])


STAGED_EVENTS = f"staged_events AS (SELECT {_staged_event_columns()} FROM log_events)"

STAGED_SONGS = "staged_songs AS (SELECT num_songs, {}, {}, CAST(artist_latitude AS DECIMAL(18,0)) AS artist_latitude, " \
    "CAST(artist_longitude AS DECIMAL(18,0)) AS artist_longitude, {}, {}, {}, " \
    "CAST(duration AS DECIMAL(18,0)) AS duration, year FROM song_files)".format(
        *[f"{_cut(c)} AS {c}" for c in _SONG_STRINGS])

LINE_COLS = ("artist, auth, firstname, gender, iteminsession, lastname, length, level, location, method, page, "
             "registration, sessionid, song, status, ts, useragent, userid")


def _fact(plays: str) -> str:
    """Songplays rows from a CTE of de-duplicated plays carrying ds."""
    return f"""SELECT md5(CAST(p.sessionid AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       p.start_time, p.userid, p.level, s.song_id AS songid, s.artist_id AS artistid, p.sessionid, p.location,
       p.useragent AS user_agent, p.ds
FROM (SELECT *, make_timestamp((ts - (ts % 1000)) // 1000 * 1000000) AS start_time FROM {plays}) p
LEFT JOIN staged_songs s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration"""


DAILY_PLAYS = "daily_plays AS (SELECT DISTINCT * FROM staged_events WHERE page = 'NextSong')"
REFRESH_PLAYS = (f"refresh_plays AS (SELECT {LINE_COLS}, min(ds) AS ds FROM staged_events WHERE page = 'NextSong' "
                 f"GROUP BY ALL)")

BASE = f"WITH {STAGED_EVENTS}, {STAGED_SONGS}, {DAILY_PLAYS}, {REFRESH_PLAYS}"
STAR = (BASE + f""",
daily_fact AS ({_fact('daily_plays')}),
songplays AS ({_fact('refresh_plays')}),
users AS (SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
          FROM staged_events WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id AS songid, title, artist_id AS artistid, year, duration FROM staged_songs),
artists AS (SELECT DISTINCT artist_id AS artistid, artist_name AS name, artist_location AS location,
            artist_latitude AS lattitude, artist_longitude AS longitude FROM staged_songs),
time AS (SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
         CAST(week(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
         CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
         FROM songplays)""")

STAGED_COLUMNS = LINE_COLS + ", ds"

STAGE_LOG_EVENTS = f"WITH {STAGED_EVENTS} SELECT * FROM staged_events"
STAGE_SONG_CATALOGUE = f"WITH {STAGED_SONGS} SELECT * FROM staged_songs"
STAGE_LOG_DAY = (f"WITH {STAGED_EVENTS} SELECT * FROM staged_events "
                 "WHERE ds = DATE '2018-11-15'")
STAGE_EVENTS_APPEND = (f"WITH {STAGED_EVENTS} SELECT * FROM staged_events "
                       "WHERE ds IN (DATE '2018-11-01', DATE '2018-11-02', DATE '2018-11-03')")

FACT_SONGPLAYS = STAR + " SELECT * FROM daily_fact"
FULL_REFRESH = STAR + " SELECT * FROM songplays"
DIM_USERS = STAR + " SELECT * FROM users"
DIM_SONGS = STAR + " SELECT * FROM songs"
DIM_ARTISTS = STAR + " SELECT * FROM artists"
DIM_TIME = STAR + " SELECT * FROM time"

_POPULARITY = """SELECT s.title, CAST(sum(round(s.duration, 2)) AS DECIMAL(29,0)) AS total_duration
FROM songplays f JOIN songs s ON f.songid = s.songid GROUP BY s.title"""
SONG_POPULARITY = STAR + f" SELECT * FROM ({_POPULARITY}) ORDER BY total_duration DESC NULLS FIRST, title LIMIT 10"

EXPORT_POPULARITY = STAR + f""" SELECT CAST(row_number() OVER (ORDER BY total_duration DESC NULLS FIRST, title) AS INTEGER)
       AS line_number, coalesce(title, '') || '|' || coalesce(CAST(total_duration AS VARCHAR), '') AS line
FROM ({_POPULARITY} ORDER BY total_duration DESC NULLS FIRST, title LIMIT 10)"""

SONG_POPULARITY_PER_DAY = STAR + """ SELECT ds, CAST(rank AS INTEGER) AS rank, r.songid, t.title, plays FROM (
  SELECT ds, songid, plays, row_number() OVER (PARTITION BY ds ORDER BY plays DESC, songid) AS rank
  FROM (SELECT ds, songid, count(*) AS plays FROM daily_fact WHERE songid IS NOT NULL GROUP BY ALL)) r
LEFT JOIN (SELECT songid, min(title) AS title FROM songs GROUP BY songid) t ON r.songid = t.songid
WHERE rank <= 10"""

PREVIEW_LIMIT = STAR + """ SELECT * FROM songplays ORDER BY songplay_id NULLS FIRST, start_time NULLS FIRST,
 userid NULLS FIRST, level NULLS FIRST, songid NULLS FIRST, artistid NULLS FIRST, sessionid NULLS FIRST,
 location NULLS FIRST, user_agent NULLS FIRST, ds NULLS FIRST LIMIT 10"""

_CHECKS = """
SELECT 'songplays' AS table_name, 'has_rows' AS check_name, (SELECT count(*) FROM songplays) AS observed
UNION ALL SELECT 'songplays', 'play_year', (SELECT count(*) FROM songplays WHERE year(start_time) <> 2018)
UNION ALL SELECT 'users', 'has_rows', (SELECT count(*) FROM users)
UNION ALL SELECT 'users', 'user_domains', (SELECT count(*) FROM users
    WHERE level NOT IN ('free', 'paid') AND gender NOT IN ('F', 'M'))
UNION ALL SELECT 'songs', 'has_rows', (SELECT count(*) FROM songs)
UNION ALL SELECT 'songs', 'song_duration', (SELECT count(*) FROM songs WHERE duration NOT BETWEEN 1 AND 3000)
UNION ALL SELECT 'artists', 'has_rows', (SELECT count(*) FROM artists)
UNION ALL SELECT 'artists', 'artist_names', (SELECT count(*) FROM artists WHERE name IS NULL)
UNION ALL SELECT 'time', 'has_rows', (SELECT count(*) FROM time)
UNION ALL SELECT 'time', 'time_week', (SELECT count(*) FROM time WHERE week < 44 AND year = 2018)"""

QUALITY_SUITE = STAR + f""" SELECT table_name, check_name, CAST(observed AS BIGINT) AS observed,
  CASE WHEN check_name = 'has_rows' THEN observed >= 1 ELSE observed = 0 END AS passed FROM ({_CHECKS})"""

CHECK_HAS_ROWS = STAR + f""" SELECT table_name, CAST(observed AS BIGINT) AS observed, observed >= 1 AS passed
FROM ({_CHECKS}) WHERE check_name = 'has_rows'"""


def _single(table: str, check: str) -> str:
    return STAR + f""" SELECT CAST(observed AS BIGINT) AS observed, observed = 0 AS passed FROM ({_CHECKS})
WHERE table_name = '{table}' AND check_name = '{check}'"""


CHECK_ARTIST_NAMES = _single("artists", "artist_names")
CHECK_PLAY_YEAR = _single("songplays", "play_year")
CHECK_SONG_DURATION = _single("songs", "song_duration")
CHECK_TIME_WEEK = _single("time", "time_week")
CHECK_USER_DOMAINS = _single("users", "user_domains")

CHECK_CUSTOM_SQL = STAR + """ SELECT 'no_null_users' AS check_name,
  CAST((SELECT count(*) FROM users WHERE userid IS NULL) AS VARCHAR) AS observed,
  (SELECT count(*) FROM users WHERE userid IS NULL) = 0 AS passed
UNION ALL SELECT 'unmatched_plays', CAST((SELECT count(*) FROM songplays WHERE songid IS NULL) AS VARCHAR),
  (SELECT count(*) FROM songplays WHERE songid IS NULL) = 0
UNION ALL SELECT 'empty_result', NULL, false"""

LOAD_FACT_APPEND = STAR + """ SELECT * FROM daily_fact WHERE ds = DATE '2018-11-05'
UNION ALL SELECT * FROM daily_fact WHERE ds = DATE '2018-11-06'
UNION ALL SELECT * FROM daily_fact WHERE ds = DATE '2018-11-05'"""
LOAD_FACT_REPLACE = STAR + " SELECT * FROM daily_fact WHERE ds = DATE '2018-11-06'"

_DAY_USERS = """SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
FROM staged_events WHERE page = 'NextSong' AND ds = DATE '{}'"""
LOAD_DIMENSION_REPLACE = STAR + " " + _DAY_USERS.format("2018-11-06")
LOAD_DIMENSION_APPEND = STAR + " " + _DAY_USERS.format("2018-11-05") + " UNION ALL " + _DAY_USERS.format("2018-11-06")

# Daily reports over 2018-11-01..D: cumulative totals per title, gated by the day's checks.
_BACKFILL = STAR + """,
days AS (SELECT CAST(d AS DATE) AS ds FROM range(DATE '2018-11-01', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
daily_titles AS (SELECT f.ds, s.title, sum(round(s.duration, 2)) AS total
                 FROM daily_fact f JOIN songs s ON f.songid = s.songid GROUP BY ALL),
cumulative AS (SELECT d.ds, t.title, CAST(sum(t.total) AS DECIMAL(29,0)) AS total_duration
               FROM days d JOIN daily_titles t ON t.ds <= d.ds GROUP BY ALL),
ranked AS (SELECT ds, CAST(row_number() OVER (PARTITION BY ds ORDER BY total_duration DESC NULLS FIRST, title) AS INTEGER)
           AS rank, title, total_duration FROM cumulative),
day_users AS (SELECT DISTINCT ds, userid, firstname, lastname, gender, level FROM staged_events WHERE page = 'NextSong'),
checks AS (
  SELECT d.ds,
    (SELECT count(*) FROM daily_fact f WHERE f.ds <= d.ds) AS fact_rows,
    (SELECT count(*) FROM daily_fact f WHERE f.ds <= d.ds AND year(f.start_time) <> 2018) AS fact_bad,
    (SELECT count(*) FROM daily_fact f WHERE f.ds <= d.ds AND week(f.start_time) < 44 AND year(f.start_time) = 2018)
      AS time_bad,
    (SELECT count(*) FROM day_users u WHERE u.ds = d.ds) AS user_rows,
    (SELECT count(*) FROM day_users u WHERE u.ds = d.ds AND level NOT IN ('free', 'paid') AND gender NOT IN ('F', 'M'))
      AS user_bad
  FROM days d),
passing AS (SELECT ds FROM checks WHERE fact_rows >= 1 AND fact_bad = 0 AND time_bad = 0 AND user_rows >= 1
            AND user_bad = 0 AND (SELECT count(*) FROM songs) >= 1 AND (SELECT count(*) FROM artists) >= 1
            AND (SELECT count(*) FROM songs WHERE duration NOT BETWEEN 1 AND 3000) = 0
            AND (SELECT count(*) FROM artists WHERE name IS NULL) = 0)"""

BACKFILL_RUNS = _BACKFILL.replace("{end}", "2018-11-30") + """ SELECT r.* FROM ranked r JOIN passing p ON r.ds = p.ds
WHERE rank <= 10"""

DAILY_RUN = _BACKFILL.replace("{end}", "2018-11-15") + """ SELECT rank AS line_number,
  coalesce(title, '') || '|' || coalesce(CAST(total_duration AS VARCHAR), '') AS line
FROM ranked r JOIN passing p ON r.ds = p.ds WHERE r.ds = DATE '2018-11-15' AND rank <= 10"""


_UTC_DATE = "CAST(make_timestamp((ts - (ts % 1000)) // 1000 * 1000000) AS DATE)"
_FILE_DATE = "CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE)"

LOCATION_TRAFFIC = """SELECT e.station_id, s.station_name, CAST(sum(dep) AS BIGINT) AS num_departures,
  CAST(sum(arr) AS BIGINT) AS num_arrivals
FROM (SELECT from_station_id AS station_id, 1 AS dep, 0 AS arr FROM bike_trips
      UNION ALL SELECT to_station_id, 0, 1 FROM bike_trips) e
LEFT JOIN stations s ON s.station_id = e.station_id WHERE e.station_id IS NOT NULL GROUP BY ALL"""

POPULAR_ROUTES = """SELECT CAST(row_number() OVER (ORDER BY trips DESC, from_station_id, to_station_id) AS INTEGER) AS rank,
  from_station_id, to_station_id, trips FROM (
  SELECT from_station_id, to_station_id, count(*) AS trips FROM bike_trips
  WHERE from_station_id IS NOT NULL AND to_station_id IS NOT NULL GROUP BY ALL)
ORDER BY trips DESC, from_station_id, to_station_id LIMIT 20"""

STATION_DAILY_BALANCE = """SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
  CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM (SELECT from_station_id AS station_id, CAST(start_time AS DATE) AS day, 1 AS dep, 0 AS arr FROM bike_trips
      UNION ALL SELECT to_station_id, CAST(end_time AS DATE), 0, 1 FROM bike_trips WHERE to_station_id IS NOT NULL)
WHERE station_id IS NOT NULL GROUP BY ALL"""

TRIP_DURATION_STATS = """SELECT user_type, count(*) AS trips, avg(trip_duration) AS mean_seconds,
  quantile_disc(trip_duration, 0.5) AS median_seconds, quantile_disc(trip_duration, 0.9) AS p90_seconds
FROM (SELECT DISTINCT ON (trip_id) * FROM bike_trips) GROUP BY user_type"""

STATION_NAME_CHANGES = """WITH uses AS (
  SELECT from_station_id AS station_id, from_station_name AS name, start_time AS t FROM bike_trips
  UNION ALL SELECT to_station_id, to_station_name, end_time FROM bike_trips WHERE to_station_id IS NOT NULL),
per AS (SELECT station_id, name, min(t) AS first_seen, max(t) AS last_seen FROM uses
        WHERE station_id IS NOT NULL GROUP BY ALL)
SELECT * FROM per WHERE station_id IN (SELECT station_id FROM per GROUP BY station_id HAVING count(*) >= 2)"""

TRIPS_DEDUP = "SELECT DISTINCT ON (trip_id) * FROM bike_trips"

LOG_FILE_MANIFEST = f"""SELECT source_file, {_FILE_DATE} AS ds, count(*) AS lines,
  count(*) FILTER (WHERE page = 'NextSong') AS plays, make_timestamp(min(ts) * 1000) AS first_event,
  make_timestamp(max(ts) * 1000) AS last_event,
  count(*) FILTER (WHERE {_UTC_DATE} < {_FILE_DATE}) AS late_lines,
  count(*) FILTER (WHERE {_UTC_DATE} > {_FILE_DATE}) AS early_lines
FROM log_events GROUP BY source_file"""

TYPE_VIOLATIONS = """SELECT source_file, count(*) AS lines,
  count(*) FILTER (WHERE NOT (userid IS NULL OR userid = '' OR (regexp_full_match(userid, '[0-9]{1,10}')
    AND TRY_CAST(userid AS HUGEINT) <= 2147483647))) AS bad_userid,
  count(*) FILTER (WHERE sessionid IS NULL) AS bad_sessionid, count(*) FILTER (WHERE ts IS NULL) AS bad_ts
FROM log_events GROUP BY source_file"""


def _trunc(table: str, col: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{col}' AS column_name, "
            f"count(*) FILTER (WHERE strlen({col}) > 256) AS truncated, CAST(max(strlen({col})) AS INTEGER) AS max_bytes "
            f"FROM {table}")


TRUNCATED_VALUES = " UNION ALL ".join(
    [_trunc("log_events", c) for c in _EVENT_STRINGS] + [_trunc("song_files", c) for c in _SONG_STRINGS])

LATE_LINES_BY_LAG = f"""SELECT CAST(datediff('day', {_UTC_DATE}, {_FILE_DATE}) AS INTEGER) AS lag_days, count(*) AS lines,
  count(*) FILTER (WHERE page = 'NextSong') AS plays FROM log_events GROUP BY 1"""

_RAW_LINE = ("artist, auth, firstname, gender, iteminsession, lastname, length, level, location, method, page, "
             "registration, sessionid, song, status, ts, useragent, userid")

DUPLICATE_LINES_PER_FILE = f"""WITH per AS (SELECT source_file, {_RAW_LINE}, count(*) AS copies, {_FILE_DATE} AS ds
  FROM log_events GROUP BY ALL),
firsts AS (SELECT *, min(ds) OVER (PARTITION BY {_RAW_LINE}) AS first_ds FROM per)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS lines, count(*) AS distinct_lines,
  count(*) FILTER (WHERE first_ds < ds) AS resent_lines FROM firsts GROUP BY source_file"""

CATALOGUE_DUPLICATES = """SELECT song_id, count(*) AS files, count(DISTINCT duration) AS distinct_durations,
  count(DISTINCT (num_songs, artist_id, artist_name, artist_latitude, artist_longitude, artist_location, title,
                  duration, year)) = 1 AS identical
FROM song_files GROUP BY song_id HAVING count(*) >= 2"""

ARTIST_VARIANTS = STAR + """ SELECT artistid, count(*) AS variants,
  count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS locations
FROM artists GROUP BY artistid HAVING count(*) >= 2"""

TITLE_COLLISIONS = STAR + """ SELECT title, count(DISTINCT song_id) AS songs, count(DISTINCT artist_id) AS artists
FROM staged_songs WHERE title IS NOT NULL GROUP BY title HAVING count(DISTINCT song_id) >= 2"""

UNMATCHED_PLAYS = STAR + """ SELECT song, artist, count(*) AS plays, count(DISTINCT userid) AS listeners
FROM refresh_plays p WHERE NOT EXISTS (SELECT 1 FROM staged_songs s
  WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length) GROUP BY ALL"""

SONGPLAY_KEY_COLLISIONS = STAR + """ SELECT songplay_id, count(*) AS rows, count(DISTINCT songid) AS distinct_songs,
  count(DISTINCT userid) AS distinct_users FROM songplays GROUP BY songplay_id HAVING count(*) > 1"""

FACT_PARTITION_COUNTS = STAR + """ SELECT ds, count(*) AS rows, count(songid) AS matched,
  count(DISTINCT songplay_id) AS distinct_keys, count(DISTINCT userid) AS listeners FROM daily_fact GROUP BY ds"""

_LEVEL_SEQ = STAR + """, lv AS (SELECT DISTINCT userid, ts, sessionid, iteminsession, level
  FROM (SELECT * EXCLUDE (ds) FROM refresh_plays WHERE false UNION ALL
        SELECT """ + LINE_COLS + """ FROM (SELECT DISTINCT """ + LINE_COLS + """ FROM staged_events))
  WHERE userid IS NOT NULL AND level IN ('free', 'paid')),
seq AS (SELECT *, lag(level) OVER (PARTITION BY userid ORDER BY ts, sessionid, iteminsession, level) AS prev FROM lv)"""

LEVEL_CHANGES = _LEVEL_SEQ + """ SELECT userid, ts AS change_ts, prev AS from_level, level AS to_level
FROM seq WHERE prev IS NOT NULL AND prev <> level"""

USERS_LEVEL_HISTORY = _LEVEL_SEQ + """, starts AS (SELECT userid, level, ts AS valid_from FROM seq
  WHERE prev IS NULL OR prev <> level)
SELECT userid, level, valid_from, lead(valid_from) OVER (PARTITION BY userid ORDER BY valid_from) AS valid_to,
  lead(valid_from) OVER (PARTITION BY userid ORDER BY valid_from) IS NULL AS is_current FROM starts"""

_ALL_LINES = "(SELECT " + LINE_COLS + ", min(ds) AS ds FROM staged_events GROUP BY ALL)"

CANCELLATION_USERS = STAR + f""", lines AS (SELECT * FROM {_ALL_LINES} WHERE userid IS NOT NULL),
c AS (SELECT userid, arg_min(ts, (ts, level)) AS cancel_ts, arg_min(level, (ts, level)) AS level
      FROM lines WHERE page = 'Cancellation Confirmation' GROUP BY userid)
SELECT c.userid, c.cancel_ts, c.level,
  count(*) FILTER (WHERE l.page = 'NextSong' AND l.ts < c.cancel_ts) AS plays_before,
  count(DISTINCT CAST(make_timestamp((l.ts - (l.ts % 1000)) // 1000 * 1000000) AS DATE)) AS active_days
FROM c JOIN lines l ON l.userid = c.userid GROUP BY ALL"""

USERS_UPSERT = STAR + """ SELECT userid, arg_max(firstname, k) AS first_name, arg_max(lastname, k) AS last_name,
  arg_max(gender, k) AS gender, arg_max(level, k) AS level FROM (
  SELECT *, row_number() OVER (PARTITION BY userid ORDER BY ts DESC, ds DESC, iteminsession DESC,
    level ASC NULLS FIRST, gender ASC NULLS FIRST) AS rn, 0 AS k FROM refresh_plays WHERE userid IS NOT NULL)
WHERE rn = 1 GROUP BY userid"""

PAGE_FUNNEL = STAR + """, l AS (SELECT userid, page, ts FROM staged_events WHERE userid IS NOT NULL),
s1 AS (SELECT userid, min(ts) AS t FROM l WHERE page = 'Home' GROUP BY userid),
s2 AS (SELECT l.userid, min(l.ts) AS t FROM l JOIN s1 ON l.userid = s1.userid AND l.ts > s1.t WHERE page = 'NextSong' GROUP BY 1),
s3 AS (SELECT l.userid, min(l.ts) AS t FROM l JOIN s2 ON l.userid = s2.userid AND l.ts > s2.t WHERE page = 'Upgrade' GROUP BY 1),
s4 AS (SELECT l.userid, min(l.ts) AS t FROM l JOIN s3 ON l.userid = s3.userid AND l.ts > s3.t
       WHERE page = 'Submit Upgrade' GROUP BY 1)
SELECT 1 AS step, 'Home' AS page, (SELECT count(*) FROM s1) AS listeners
UNION ALL SELECT 2, 'NextSong', (SELECT count(*) FROM s2) UNION ALL SELECT 3, 'Upgrade', (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'Submit Upgrade', (SELECT count(*) FROM s4)"""

RETENTION_COHORTS = STAR + """, w AS (SELECT DISTINCT userid,
    date_trunc('week', CAST(make_timestamp((ts - (ts % 1000)) // 1000 * 1000000) AS DATE)) AS monday
  FROM refresh_plays WHERE userid IS NOT NULL),
c AS (SELECT userid, min(monday) AS cm FROM w GROUP BY userid)
SELECT CAST(isoyear(c.cm) * 100 + week(c.cm) AS INTEGER) AS cohort_week,
  CAST(datediff('day', c.cm, w.monday) // 7 AS INTEGER) AS week_offset, count(*) AS listeners
FROM w JOIN c ON w.userid = c.userid GROUP BY ALL"""

DAILY_ACTIVE_USERS = STAR + """ SELECT CAST(make_timestamp((ts - (ts % 1000)) // 1000 * 1000000) AS DATE) AS event_date,
  count(*) AS lines,
  count(DISTINCT userid) FILTER (WHERE auth = 'Logged In') AS listeners,
  count(DISTINCT userid) FILTER (WHERE auth = 'Logged In' AND level = 'paid') AS paid_listeners
FROM staged_events GROUP BY 1"""

USER_LISTENING_SUMMARY = STAR + """ SELECT userid, count(*) AS plays, count(DISTINCT sessionid) AS sessions,
  CAST(sum(length) AS BIGINT) AS listening_seconds,
  min(make_timestamp((ts - (ts % 1000)) // 1000 * 1000000)) AS first_play,
  max(make_timestamp((ts - (ts % 1000)) // 1000 * 1000000)) AS last_play
FROM refresh_plays WHERE userid IS NOT NULL GROUP BY userid"""

SESSION_SUMMARY = STAR + f""" SELECT sessionid,
  CASE WHEN count(DISTINCT userid) = 1 THEN max(userid) END AS userid, count(*) AS lines,
  count(*) FILTER (WHERE page = 'NextSong') AS plays, min(ts) AS first_ts, max(ts) AS last_ts,
  (max(ts) - min(ts)) / 1000.0 AS span_seconds FROM {_ALL_LINES} GROUP BY sessionid"""

USER_RUNNING_LISTENING = STAR + """ SELECT userid, event_date, day_seconds,
  CAST(sum(day_seconds) OVER (PARTITION BY userid ORDER BY event_date) AS BIGINT) AS running_seconds FROM (
  SELECT userid, CAST(make_timestamp((ts - (ts % 1000)) // 1000 * 1000000) AS DATE) AS event_date,
    CAST(coalesce(sum(length), 0) AS BIGINT) AS day_seconds
  FROM refresh_plays WHERE userid IS NOT NULL GROUP BY ALL)"""

PLAYS_BY_HOUR_WEEKDAY = STAR + """ SELECT CAST(dayofweek(start_time) AS VARCHAR) AS weekday,
  CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS plays, count(DISTINCT userid) AS listeners,
  count(songid) AS matched FROM songplays GROUP BY ALL"""

PLAYS_ROLLUP_LEVEL_GENDER = STAR + """ SELECT level, gender, CAST(grouping(level) + grouping(gender) AS INTEGER) AS grouping,
  count(*) AS plays, count(DISTINCT userid) AS listeners FROM refresh_plays GROUP BY ROLLUP (level, gender)"""

TOP_SONGS_PER_LOCATION = STAR + """ SELECT location, CAST(rank AS INTEGER) AS rank, songid, plays FROM (
  SELECT location, songid, plays, row_number() OVER (PARTITION BY location ORDER BY plays DESC, songid) AS rank
  FROM (SELECT location, songid, count(*) AS plays FROM songplays
        WHERE songid IS NOT NULL AND location IS NOT NULL GROUP BY ALL)) WHERE rank <= 3"""

TOP_ARTISTS = STAR + """ SELECT CAST(row_number() OVER (ORDER BY plays DESC, t.artistid) AS INTEGER) AS rank,
  t.artistid, n.name, plays, listeners FROM (
  SELECT artistid, count(*) AS plays, count(DISTINCT userid) AS listeners FROM songplays
  WHERE artistid IS NOT NULL GROUP BY artistid ORDER BY plays DESC, artistid LIMIT 20) t
LEFT JOIN (SELECT artistid, min(name) AS name FROM artists GROUP BY artistid) n ON n.artistid = t.artistid"""

CO_LISTENED_PAIRS = STAR + """, sp AS (SELECT DISTINCT sessionid, songid FROM songplays WHERE songid IS NOT NULL)
SELECT a.songid AS song_a, b.songid AS song_b, count(*) AS sessions
FROM sp a JOIN sp b ON a.sessionid = b.sessionid AND a.songid < b.songid GROUP BY ALL HAVING count(*) >= 5"""

# Query name -> SQL, for the queries whose result SQL states exactly.
STATION_RIDE_TIME = """SELECT s.station_name, CAST(sum(CAST(t.trip_duration AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_trip_duration
FROM (SELECT DISTINCT ON (trip_id) * FROM bike_trips) t JOIN stations s ON s.station_id = t.from_station_id
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

EXPORT_BACKFILL_FILES = _BACKFILL.replace("{end}", "2018-11-30") + """ SELECT 'songpopularity_' || CAST(p.ds AS VARCHAR) AS folder,
  coalesce(string_agg(coalesce(title, '') || '|' || coalesce(CAST(total_duration AS VARCHAR), '') || chr(10), '' ORDER BY rank), '') AS content,
  CAST(strlen(content) AS BIGINT) AS size_bytes
FROM passing p LEFT JOIN ranked r ON r.ds = p.ds AND r.rank <= 10 GROUP BY p.ds"""

GATED_DAILY_RUNS = STAR + """, dates AS (SELECT DISTINCT ds AS day FROM staged_events),
facts AS (SELECT day, count(f.ds) AS n, count(*) FILTER (WHERE year(start_time) <> 2018) AS bad_year,
  count(*) FILTER (WHERE week(start_time) < 44 AND year(start_time) = 2018) AS bad_week
  FROM dates LEFT JOIN daily_fact f ON f.ds <= day GROUP BY day),
people AS (SELECT day, count(userid) AS n, count(*) FILTER (WHERE level NOT IN ('free', 'paid') AND gender NOT IN ('F', 'M')) AS bad
  FROM dates LEFT JOIN (SELECT DISTINCT ds, userid, firstname, lastname, gender, level FROM daily_plays) u ON u.ds = day GROUP BY day),
checks AS (SELECT day, 'songplays' AS t, 'has_rows' AS c, n AS observed FROM facts UNION ALL SELECT day, 'time', 'has_rows', n FROM facts
  UNION ALL SELECT day, 'songplays', 'play_year', bad_year FROM facts UNION ALL SELECT day, 'time', 'time_week', bad_week FROM facts
  UNION ALL SELECT day, 'users', 'has_rows', n FROM people UNION ALL SELECT day, 'users', 'user_domains', bad FROM people
  UNION ALL SELECT day, 'songs', 'has_rows', (SELECT count(*) FROM songs) FROM dates
  UNION ALL SELECT day, 'songs', 'song_duration', (SELECT count(*) FROM songs WHERE duration NOT BETWEEN 1 AND 3000) FROM dates
  UNION ALL SELECT day, 'artists', 'has_rows', (SELECT count(*) FROM artists) FROM dates
  UNION ALL SELECT day, 'artists', 'artist_names', (SELECT count(*) FROM artists WHERE name IS NULL) FROM dates)
SELECT day AS ds, t AS table_name, c AS check_name, CAST(observed AS BIGINT) AS observed,
  CASE WHEN c = 'has_rows' THEN observed >= 1 ELSE observed = 0 END AS passed,
  bool_and(CASE WHEN c = 'has_rows' THEN observed >= 1 ELSE observed = 0 END) OVER (PARTITION BY day) AS published FROM checks"""

REPAIR_UNMATCHED_PLAYS = STAR + """, missed AS (SELECT song, artist, length, count(*) AS plays
  FROM refresh_plays p WHERE NOT EXISTS (SELECT 1 FROM staged_songs s
  WHERE s.title = p.song AND s.artist_name = p.artist AND s.duration = p.length) GROUP BY ALL)
SELECT song, artist, length, song_id AS songid, artist_id AS artistid, plays FROM (
  SELECT m.*, s.song_id, s.artist_id,
    row_number() OVER (PARTITION BY song, artist, length ORDER BY abs(length - duration), song_id, artist_id) AS rn
  FROM missed m JOIN staged_songs s ON lower(trim(song, ' ')) = lower(trim(title, ' '))
    AND lower(trim(artist, ' ')) = lower(trim(artist_name, ' ')) AND abs(length - duration) <= 2) WHERE rn = 1"""

_EVERY_LINE = f"""WITH lines AS (SELECT {_staged_event_columns()} FROM log_events
  UNION ALL SELECT {_staged_event_columns()} FROM offline_events)"""

RESTATED_DAILY_PLAYS = _EVERY_LINE + f""", known AS (SELECT *, {_UTC_DATE} AS event_date FROM (
  SELECT {LINE_COLS}, min(ds) AS ds FROM lines WHERE page = 'NextSong' GROUP BY ALL))
SELECT v.event_date, v.ds, CAST(row_number() OVER (PARTITION BY v.event_date ORDER BY v.ds) AS INTEGER) AS version,
  count(*) AS plays, count(DISTINCT userid) AS listeners, CAST(sum(coalesce(length, 0)) AS DECIMAL(28,0)) AS seconds,
  lead(v.ds) OVER (PARTITION BY v.event_date ORDER BY v.ds) IS NULL AS is_current
FROM (SELECT DISTINCT event_date, ds FROM known) v JOIN known k ON k.event_date = v.event_date AND k.ds <= v.ds GROUP BY v.event_date, v.ds"""

USERS_SCD_DAILY = _EVERY_LINE + """, lv AS (SELECT userid, ts, sessionid, iteminsession, level, min(ds) AS ds FROM lines
  WHERE userid IS NOT NULL AND level IN ('free', 'paid') GROUP BY ALL),
dates AS (SELECT ds AS day, lead(ds) OVER (ORDER BY ds) AS next_day FROM (SELECT DISTINCT ds FROM lines)),
seq AS (SELECT day, next_day, lv.*, lag(level) OVER (PARTITION BY day, userid ORDER BY ts, sessionid, iteminsession, level) AS prev
  FROM dates JOIN lv ON lv.ds <= day),
h AS (SELECT day, next_day, userid, level, ts AS valid_from,
  lead(ts) OVER (PARTITION BY day, userid ORDER BY ts, sessionid, iteminsession, level) AS valid_to
  FROM seq WHERE prev IS NULL OR prev <> level),
change AS (SELECT day, userid, level, valid_from, valid_to, sum(n) AS n FROM (
  SELECT day, userid, level, valid_from, valid_to, 1 AS n FROM h UNION ALL
  SELECT next_day, userid, level, valid_from, valid_to, -1 FROM h WHERE next_day IS NOT NULL) GROUP BY ALL)
SELECT day AS ds, (SELECT count(*) FROM h WHERE h.day = c.day) AS intervals,
  (SELECT count(*) FROM h WHERE h.day = c.day AND level = 'paid' AND valid_to IS NULL) AS paid_now,
  CAST(sum(greatest(n, 0)) AS BIGINT) AS added, CAST(sum(greatest(-n, 0)) AS BIGINT) AS removed, CAST(0 AS BIGINT) AS mismatches
FROM change c GROUP BY day"""

ERASE_CANCELLED_LISTENERS = STAR + """, gone AS (SELECT DISTINCT userid FROM staged_events WHERE page = 'Cancellation Confirmation' AND userid IS NOT NULL),
held AS (SELECT 'staging_events' AS table_name, ds, userid FROM staged_events UNION ALL SELECT 'songplays', ds, userid FROM songplays
  UNION ALL SELECT 'users', NULL, userid FROM users UNION ALL SELECT 'time', NULL, userid FROM songplays)
SELECT table_name, ds, count(*) AS rows_before, count(*) FILTER (WHERE userid IN (FROM gone)) AS rows_erased,
  count(*) FILTER (WHERE userid IS NULL OR userid NOT IN (FROM gone)) AS rows_left FROM held GROUP BY ALL"""


BIKES_OUT_PEAK = """WITH t AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips), u AS (FROM t WHERE end_time > start_time),
steps AS (SELECT start_time AS m, 1 AS d FROM u UNION ALL SELECT end_time, -1 FROM u UNION ALL
  SELECT unnest(generate_series((SELECT date_trunc('day', min(start_time)) FROM u), (SELECT max(end_time) FROM u), INTERVAL 1 DAY)), 0),
counts AS (SELECT m, sum(sum(d)) OVER (ORDER BY m) AS n FROM steps GROUP BY m),
peaks AS (SELECT CAST(m AS DATE) AS day, m, n, max(n) OVER (PARTITION BY CAST(m AS DATE)) AS top FROM counts)
SELECT day, CAST(top AS BIGINT) AS peak_trips, CAST(min(m) AS TIMESTAMP) AS peak_time FROM peaks WHERE n = top AND n > 0 GROUP BY day, top"""

OFFLINE_SONGPLAYS = _LEVEL_SEQ + f""", history AS (SELECT userid, level, ts AS valid_from,
  lead(ts) OVER (PARTITION BY userid ORDER BY ts, sessionid, iteminsession, level) AS valid_to FROM seq WHERE prev IS NULL OR prev <> level),
sent AS (SELECT {LINE_COLS}, min(ds) AS ds FROM (SELECT {_staged_event_columns()} FROM offline_events) WHERE page = 'NextSong' GROUP BY ALL),
levelled AS (SELECT s.* REPLACE (coalesce(h.level, s.level) AS level) FROM sent s LEFT JOIN history h
  ON h.userid = s.userid AND valid_from <= ts AND (valid_to IS NULL OR ts < valid_to)) """ + _fact("levelled")

RELEASE_STAR_TABLES = GATED_DAILY_RUNS.rpartition("SELECT day AS ds")[0] + """, verdicts AS (SELECT day,
  bool_and(CASE WHEN c = 'has_rows' THEN observed >= 1 ELSE observed = 0 END) AS passed FROM checks GROUP BY day),
seen AS (SELECT day, max(CASE WHEN passed THEN day END) OVER (ORDER BY day) AS release_ds FROM verdicts)
SELECT s.day AS run_ds, n.t AS table_name, release_ds, CAST(coalesce(c.observed, 0) AS BIGINT) AS rows
FROM seen s CROSS JOIN (VALUES ('songplays'), ('users'), ('songs'), ('artists'), ('time')) n(t)
LEFT JOIN checks c ON c.day = release_ds AND c.t = n.t AND c.c = 'has_rows'"""

BY_QUERY: dict[str, str] = {
    "release_star_tables": RELEASE_STAR_TABLES,
    "stage_log_events": STAGE_LOG_EVENTS,
    "stage_song_catalogue": STAGE_SONG_CATALOGUE,
    "stage_log_day": STAGE_LOG_DAY,
    "stage_events_append": STAGE_EVENTS_APPEND,
    "fact_songplays": FACT_SONGPLAYS,
    "full_refresh": FULL_REFRESH,
    "dim_users": DIM_USERS,
    "dim_songs": DIM_SONGS,
    "dim_artists": DIM_ARTISTS,
    "dim_time": DIM_TIME,
    "song_popularity": SONG_POPULARITY,
    "export_popularity": EXPORT_POPULARITY,
    "song_popularity_per_day": SONG_POPULARITY_PER_DAY,
    "preview_limit": PREVIEW_LIMIT,
    "quality_suite": QUALITY_SUITE,
    "check_has_rows": CHECK_HAS_ROWS,
    "check_artist_names": CHECK_ARTIST_NAMES,
    "check_play_year": CHECK_PLAY_YEAR,
    "check_song_duration": CHECK_SONG_DURATION,
    "check_time_week": CHECK_TIME_WEEK,
    "check_user_domains": CHECK_USER_DOMAINS,
    "check_custom_sql": CHECK_CUSTOM_SQL,
    "load_fact_append": LOAD_FACT_APPEND,
    "load_fact_replace": LOAD_FACT_REPLACE,
    "load_dimension_replace": LOAD_DIMENSION_REPLACE,
    "load_dimension_append": LOAD_DIMENSION_APPEND,
    "backfill_runs": BACKFILL_RUNS,
    "daily_run": DAILY_RUN,
    "log_file_manifest": LOG_FILE_MANIFEST,
    "type_violations": TYPE_VIOLATIONS,
    "truncated_values": TRUNCATED_VALUES,
    "late_lines_by_lag": LATE_LINES_BY_LAG,
    "duplicate_lines_per_file": DUPLICATE_LINES_PER_FILE,
    "catalogue_duplicates": CATALOGUE_DUPLICATES,
    "artist_variants": ARTIST_VARIANTS,
    "title_collisions": TITLE_COLLISIONS,
    "unmatched_plays": UNMATCHED_PLAYS,
    "songplay_key_collisions": SONGPLAY_KEY_COLLISIONS,
    "fact_partition_counts": FACT_PARTITION_COUNTS,
    "level_changes": LEVEL_CHANGES,
    "users_level_history": USERS_LEVEL_HISTORY,
    "cancellation_users": CANCELLATION_USERS,
    "users_upsert": USERS_UPSERT,
    "page_funnel": PAGE_FUNNEL,
    "retention_cohorts": RETENTION_COHORTS,
    "daily_active_users": DAILY_ACTIVE_USERS,
    "user_listening_summary": USER_LISTENING_SUMMARY,
    "session_summary": SESSION_SUMMARY,
    "user_running_listening": USER_RUNNING_LISTENING,
    "plays_by_hour_weekday": PLAYS_BY_HOUR_WEEKDAY,
    "plays_rollup_level_gender": PLAYS_ROLLUP_LEVEL_GENDER,
    "top_songs_per_location": TOP_SONGS_PER_LOCATION,
    "top_artists": TOP_ARTISTS,
    "co_listened_pairs": CO_LISTENED_PAIRS,
    "export_backfill_files": EXPORT_BACKFILL_FILES,
    "gated_daily_runs": GATED_DAILY_RUNS,
    "repair_unmatched_plays": REPAIR_UNMATCHED_PLAYS,
    "restated_daily_plays": RESTATED_DAILY_PLAYS,
    "users_scd_daily": USERS_SCD_DAILY,
}
