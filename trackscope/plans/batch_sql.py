"""DuckDB statements stating what each batch job returns, used to test the jobs.

They run over views named after the tables (``gps_fixes``, ``upload_batches``)
and spell out the same rules in plain SQL, independently of the Spark plans.
"""

# Valid fixes and their fixed UTC+8 local clock.
_LOCAL = """
valid AS (
  SELECT * FROM (
    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND regexp_full_match(time_text, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S')
              END AS ts_utc
    FROM {source}) AS parsed
  WHERE ts_utc IS NOT NULL),
local AS (
  SELECT *, CAST(ts_utc + INTERVAL 8 HOUR AS DATE) AS local_date,
         strftime(ts_utc + INTERVAL 8 HOUR, '%H:%M:%S') AS local_time,
         serial_day + 8 / 24 AS local_serial_day,
         CAST(floor(date_diff('day', DATE '1900-01-01',
                              CAST(ts_utc + INTERVAL 8 HOUR AS DATE)) / 7) AS INTEGER) AS week_index
  FROM valid)"""

# Legs between consecutive fixes of a user-day, haversine distance.
_LEGS = """
pts AS (
  SELECT user_id, local_date, ts_utc, latitude, longitude FROM local
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
paired AS (
  SELECT *, row_number() OVER w - 1 AS leg_index, lag(ts_utc) OVER w AS prev_ts_utc,
         lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude
  FROM pts
  WINDOW w AS (PARTITION BY user_id, local_date ORDER BY ts_utc, latitude, longitude)),
halves AS (
  SELECT *, sin((radians(latitude) - radians(prev_latitude)) / 2) AS s_phi,
         sin((radians(longitude) - radians(prev_longitude)) / 2) AS s_lam
  FROM paired WHERE leg_index >= 1),
legs AS (
  SELECT user_id, local_date, leg_index, ts_utc, latitude, longitude, prev_latitude,
         prev_longitude, {diameter} * atan2(sqrt(a), sqrt(1 - a)) AS distance_km,
         date_diff('second', prev_ts_utc, ts_utc) AS duration_s, prev_ts_utc
  FROM (SELECT *, least(CAST(1 AS DOUBLE), s_phi * s_phi + cos(radians(prev_latitude))
                        * cos(radians(latitude)) * (s_lam * s_lam)) AS a
        FROM halves) AS h),
speeds AS (
  SELECT *, CASE WHEN duration_s <> 0 THEN distance_km / (duration_s / 3600.0) ELSE 0.0 END
              AS measured_kmh,
         CASE WHEN leg_index = 1 THEN 0.0
              WHEN duration_s <> 0 THEN distance_km / (duration_s / 3600.0) ELSE 0.0 END
              AS speed_kmh
  FROM legs)"""


def _with(*parts: str, source: str = "gps_fixes", radius_km: float = 6371.0) -> str:
    body = ",".join(p.replace("{source}", source).replace("{diameter}", repr(2 * radius_km))
                    for p in parts)
    return "WITH" + body + "\n"


LOCAL = _with(_LOCAL)
MOVES = _with(_LOCAL, _LEGS)
FEET = "CAST(0.3048 AS DOUBLE)"

LOCALIZE_FIXES_SQL = LOCAL + """
SELECT user_id, latitude, longitude, all_zero, altitude, serial_day, batch_id, received_at,
       ts_utc, local_date, local_time, local_serial_day
FROM local"""

USER_DAY_POINT_COUNTS_SQL = LOCAL + """
SELECT user_id, local_date, count(*) AS fixes FROM local GROUP BY user_id, local_date"""

USER_WEEK_POINT_COUNTS_SQL = LOCAL + """
SELECT user_id, week_index, CAST(DATE '1900-01-01' + week_index * 7 AS DATE) AS week_start,
       count(*) AS fixes
FROM local GROUP BY user_id, week_index"""

TOP_ACTIVE_USERS_SQL = LOCAL + """
SELECT user_id, count(*) AS active_days
FROM (SELECT user_id, local_date FROM local GROUP BY 1, 2 HAVING count(*) >= 5) AS d
GROUP BY user_id ORDER BY active_days DESC, user_id LIMIT 5"""

BUSY_WEEKS_SQL = LOCAL + """
SELECT user_id, count(*) AS busy_weeks
FROM (SELECT user_id, week_index FROM local GROUP BY 1, 2 HAVING count(*) > 100) AS w
GROUP BY user_id"""

LONGEST_ACTIVE_STREAK_SQL = LOCAL + """
, active AS (SELECT user_id, local_date FROM local GROUP BY 1, 2 HAVING count(*) >= 5),
islands AS (
  SELECT user_id, local_date,
         date_diff('day', DATE '1970-01-01', local_date)
           - row_number() OVER (PARTITION BY user_id ORDER BY local_date) AS island
  FROM active),
runs AS (SELECT user_id, island, count(*) AS n, min(local_date) AS start FROM islands GROUP BY 1, 2)
SELECT user_id, n AS longest_streak, start AS streak_start
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, start) AS r FROM runs) AS x
WHERE r = 1"""

LOCAL_HOUR_PROFILE_SQL = LOCAL + """
SELECT CAST(substr(local_time, 1, 2) AS INTEGER) AS local_hour, count(*) AS fixes,
       count(DISTINCT user_id) AS users
FROM local GROUP BY 1"""

SOUTHERNMOST_USERS_SQL = LOCAL + """
, m AS (SELECT user_id, min(latitude) AS min_latitude FROM local
        WHERE latitude IS NOT NULL GROUP BY user_id)
SELECT m.user_id, m.min_latitude, min(l.local_date) AS first_date
FROM m JOIN local AS l ON l.user_id = m.user_id AND l.latitude = m.min_latitude
GROUP BY m.user_id, m.min_latitude
ORDER BY min_latitude, user_id LIMIT 5"""

DAILY_MIN_LATITUDE_SQL = LOCAL + """
SELECT user_id, local_date, min(latitude) AS min_latitude
FROM local WHERE latitude IS NOT NULL GROUP BY user_id, local_date"""

DAILY_ALTITUDE_SPAN_SQL = LOCAL + f"""
SELECT user_id, local_date, min(altitude) AS min_alt_ft, max(altitude) AS max_alt_ft,
       (max(altitude) - min(altitude)) * {FEET} AS span_m
FROM local GROUP BY user_id, local_date"""

TOP_ALTITUDE_SPANS_SQL = LOCAL + f"""
SELECT user_id, max(span) * {FEET} AS max_span_m
FROM (SELECT user_id, local_date, max(altitude) - min(altitude) AS span
      FROM local GROUP BY 1, 2) AS d
GROUP BY user_id ORDER BY max_span_m DESC NULLS LAST, user_id LIMIT 5"""

USER_RANKINGS_SQL = LOCAL + f"""
, d AS (SELECT user_id, local_date, count(*) AS n, min(latitude) AS lat,
               max(altitude) - min(altitude) AS span
        FROM local GROUP BY 1, 2),
u AS (SELECT user_id, count(*) FILTER (WHERE n >= 5) AS active_days, min(lat) AS min_latitude,
             max(span) * {FEET} AS max_span_m
      FROM d GROUP BY user_id)
SELECT user_id, active_days,
       CAST(row_number() OVER (ORDER BY active_days DESC, user_id) AS INTEGER) AS active_rank,
       min_latitude,
       CAST(row_number() OVER (ORDER BY min_latitude ASC NULLS LAST, user_id) AS INTEGER)
         AS south_rank,
       max_span_m,
       CAST(row_number() OVER (ORDER BY max_span_m DESC NULLS LAST, user_id) AS INTEGER)
         AS span_rank
FROM u"""

TRAJECTORY_LEGS_SQL = MOVES + """
SELECT user_id, local_date, CAST(leg_index AS INTEGER) AS leg_index, ts_utc, latitude,
       longitude, prev_latitude, prev_longitude, distance_km, duration_s
FROM legs"""

LEG_SPEEDS_SQL = MOVES + """
SELECT user_id, local_date, CAST(leg_index AS INTEGER) AS leg_index, ts_utc, distance_km,
       duration_s, speed_kmh
FROM speeds"""

LEG_SPEEDS_MEASURED_SQL = MOVES + """
SELECT user_id, local_date, CAST(leg_index AS INTEGER) AS leg_index, ts_utc, distance_km,
       duration_s, measured_kmh AS speed_kmh
FROM speeds"""

DAILY_DISTANCE_SQL = MOVES + """
SELECT user_id, local_date, sum(distance_km) AS distance_km FROM legs GROUP BY 1, 2"""

_FARTHEST = MOVES + """
, d AS (SELECT user_id, local_date, sum(distance_km) AS distance_km FROM legs GROUP BY 1, 2)
SELECT user_id, local_date{extra}
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance_km DESC, local_date)
              AS r FROM d) AS x
WHERE r = 1"""

FARTHEST_DAY_SQL = _FARTHEST.replace("{extra}", "")
FARTHEST_DAY_WITH_DISTANCE_SQL = _FARTHEST.replace("{extra}", ", distance_km")

TOTAL_DISTANCE_SQL = MOVES + "SELECT sum(distance_km) AS total_km FROM legs"
TOTAL_DISTANCE_R6373_SQL = (_with(_LOCAL, _LEGS, radius_km=6373.0)
                            + "SELECT sum(distance_km) AS total_km FROM legs")

_FASTEST = MOVES + """
SELECT user_id, local_date, {speed} AS speed_kmh
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {speed} DESC, local_date)
              AS r FROM speeds) AS x
WHERE r = 1"""

FASTEST_DAY_SQL = _FASTEST.replace("{speed}", "speed_kmh")
FASTEST_DAY_MEASURED_SQL = _FASTEST.replace("{speed}", "measured_kmh")

FASTEST_LEG_PER_USER_DAY_SQL = MOVES + """
SELECT user_id, local_date, max(speed_kmh) AS max_speed_kmh, count(*) AS legs
FROM speeds GROUP BY 1, 2"""

USER_TOTAL_DISTANCE_SQL = MOVES + """
SELECT user_id, sum(distance_km) AS total_km, count(DISTINCT local_date) AS travel_days,
       count(*) AS legs
FROM legs GROUP BY user_id"""

TOP_USERS_BY_DISTANCE_SQL = MOVES + """
SELECT user_id, sum(distance_km) AS total_km FROM legs GROUP BY user_id
ORDER BY total_km DESC, user_id LIMIT 5"""

IMPLAUSIBLE_SPEED_LEGS_SQL = MOVES + """
SELECT user_id, local_date, ts_utc, CAST(leg_index AS INTEGER) AS leg_index, distance_km,
       duration_s, measured_kmh AS speed_kmh
FROM speeds WHERE duration_s > 0 AND measured_kmh > 1000"""

RECORDING_GAPS_SQL = MOVES + """
SELECT user_id, local_date, prev_ts_utc AS gap_start, ts_utc AS gap_end, duration_s AS gap_s,
       distance_km
FROM legs WHERE duration_s > 3600"""

USER_DAY_DISPLACEMENT_SQL = MOVES + """
, ends AS (
  SELECT user_id, local_date, sum(distance_km) AS path_km,
         arg_min(prev_latitude, leg_index) AS lat1, arg_min(prev_longitude, leg_index) AS lon1,
         arg_max(latitude, leg_index) AS lat2, arg_max(longitude, leg_index) AS lon2
  FROM legs GROUP BY 1, 2),
h AS (SELECT *, sin((radians(lat2) - radians(lat1)) / 2) AS s_phi,
             sin((radians(lon2) - radians(lon1)) / 2) AS s_lam FROM ends),
a AS (SELECT *, least(CAST(1 AS DOUBLE), s_phi * s_phi + cos(radians(lat1)) * cos(radians(lat2))
                      * (s_lam * s_lam)) AS a FROM h)
SELECT user_id, local_date, path_km, 12742.0 * atan2(sqrt(a), sqrt(1 - a)) AS direct_km,
       CASE WHEN path_km <> 0 THEN 12742.0 * atan2(sqrt(a), sqrt(1 - a)) / path_km END
         AS straightness
FROM a"""

DEDUPE_THEN_DAILY_DISTANCE_SQL = _with(
    _LOCAL, _LEGS, source="(SELECT DISTINCT * FROM gps_fixes)") + """
SELECT user_id, local_date, sum(distance_km) AS distance_km, count(*) AS legs
FROM legs GROUP BY 1, 2"""

_DAYS = MOVES + """
, fd AS (SELECT user_id, local_date, count(*) AS fixes, min(local_time) AS first_time,
                max(local_time) AS last_time, min(latitude) AS min_latitude,
                min(altitude) AS min_alt, max(altitude) AS max_alt, any_value(week_index) AS week_index
         FROM local GROUP BY 1, 2),
md AS (SELECT user_id, local_date, sum(distance_km) AS km, max(speed_kmh) AS top_speed
       FROM speeds GROUP BY 1, 2),
days AS (SELECT fd.*, md.km, md.top_speed FROM fd LEFT JOIN md USING (user_id, local_date))
"""

DAILY_USER_SUMMARY_SQL = _DAYS + f"""
SELECT user_id, local_date, fixes, first_time, last_time, coalesce(km, 0.0) AS distance_km,
       (max_alt - min_alt) * {FEET} AS span_m, top_speed AS top_speed_kmh
FROM days"""

WEEKLY_USER_SUMMARY_SQL = _DAYS + """
SELECT user_id, week_index, CAST(DATE '1900-01-01' + week_index * 7 AS DATE) AS week_start,
       sum(fixes) AS fixes, count(*) AS local_days, coalesce(sum(km), 0.0) AS distance_km,
       sum(fixes) > 100 AS busy
FROM days GROUP BY user_id, week_index"""

USER_ACTIVITY_PROFILE_SQL = _DAYS + f"""
, busy AS (SELECT user_id, count(*) FILTER (WHERE n > 100) AS busy_weeks
           FROM (SELECT user_id, week_index, sum(fixes) AS n FROM days GROUP BY 1, 2) AS w
           GROUP BY user_id)
SELECT d.user_id, sum(fixes) AS fixes, count(*) AS local_days,
       count(*) FILTER (WHERE fixes >= 5) AS active_days, any_value(b.busy_weeks) AS busy_weeks,
       min(min_latitude) AS min_latitude, max(max_alt - min_alt) * {FEET} AS max_span_m,
       coalesce(sum(km), 0.0) AS total_km, max(top_speed) AS top_speed_kmh
FROM days AS d JOIN busy AS b USING (user_id) GROUP BY d.user_id"""

DAILY_GLOBAL_TOTALS_SQL = _DAYS + """
SELECT local_date, count(*) AS users, sum(fixes) AS fixes, coalesce(sum(km), 0.0) AS distance_km
FROM days GROUP BY local_date"""

_BAD_TIME = """NOT coalesce(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(time_text, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)"""

QUARANTINE_BAD_FIXES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN {_BAD_TIME} THEN 'bad_time'
                 WHEN latitude IS NULL OR longitude IS NULL THEN 'null_position'
                 WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
                   THEN 'out_of_range' END AS reason
  FROM gps_fixes) AS c
WHERE reason IS NOT NULL"""

DEDUPE_FIXES_SQL = "SELECT DISTINCT * FROM gps_fixes"

BATCH_RECONCILIATION_SQL = """
WITH f AS (SELECT batch_id, count(*) AS received_rows FROM gps_fixes GROUP BY 1),
d AS (SELECT batch_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM gps_fixes) AS x
      GROUP BY 1),
ids AS (SELECT batch_id FROM upload_batches UNION SELECT batch_id FROM gps_fixes)
SELECT ids.batch_id, u.declared_rows, coalesce(f.received_rows, 0) AS received_rows,
       coalesce(d.distinct_rows, 0) AS distinct_rows,
       CASE WHEN u.batch_id IS NULL THEN 'no_manifest'
            WHEN coalesce(f.received_rows, 0) = 0 THEN 'no_rows'
            WHEN u.declared_rows IS NULL THEN 'undeclared'
            WHEN u.declared_rows = f.received_rows THEN 'match'
            WHEN u.declared_rows = d.distinct_rows THEN 'repeats_only'
            ELSE 'mismatch' END AS status
FROM ids LEFT JOIN upload_batches AS u USING (batch_id) LEFT JOIN f USING (batch_id)
LEFT JOIN d USING (batch_id)"""

SERIAL_TIME_MISMATCH_SQL = LOCAL + """
SELECT user_id, batch_id, date_text, time_text, serial_day, diff_s
FROM (SELECT *, (serial_day - (epoch(ts_utc) + 2209161600) / 86400.0) * 86400.0 AS diff_s
      FROM valid WHERE serial_day IS NOT NULL) AS x
WHERE abs(diff_s) > 1"""

LATE_UPLOAD_REPORT_SQL = LOCAL + """
SELECT batch_id, user_id, last_fix_utc, received_at, delay_h
FROM (SELECT v.batch_id, min(g.user_id) AS user_id, max(v.ts_utc) AS last_fix_utc,
             min(g.received_at) AS received_at,
             (epoch_us(min(g.received_at)) - epoch_us(max(v.ts_utc))) / 3.6e9 AS delay_h
      FROM (SELECT DISTINCT batch_id FROM valid) AS b
      JOIN valid AS v USING (batch_id)
      JOIN (SELECT batch_id, min(user_id) AS user_id, min(received_at) AS received_at
            FROM gps_fixes GROUP BY 1) AS g USING (batch_id)
      GROUP BY v.batch_id) AS x
WHERE delay_h > 720"""

CLIENT_QUALITY_SUMMARY_SQL = f"""
WITH keyed AS (
  SELECT batch_id, CASE WHEN coalesce(regexp_replace(client, '^\\s+|\\s+$', '', 'g'), '') = ''
                        THEN 'unknown' ELSE lower(regexp_replace(client, '^\\s+|\\s+$', '', 'g'))
                   END AS client
  FROM upload_batches),
f AS (SELECT batch_id, count(*) AS fixes,
             count(*) FILTER (WHERE {_BAD_TIME}) AS bad_time,
             count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS null_position
      FROM gps_fixes GROUP BY 1),
ids AS (SELECT batch_id FROM upload_batches UNION SELECT batch_id FROM gps_fixes)
SELECT coalesce(k.client, 'unknown') AS client, count(*) AS batches,
       coalesce(sum(f.fixes), 0) AS fixes, coalesce(sum(f.bad_time), 0) AS bad_time,
       coalesce(sum(f.null_position), 0) AS null_position
FROM ids LEFT JOIN keyed AS k USING (batch_id) LEFT JOIN f USING (batch_id)
GROUP BY 1"""

USER_UPLOAD_SUMMARY_SQL = LOCAL + """
, pairs AS (SELECT user_id, batch_id FROM upload_batches
            UNION SELECT user_id, batch_id FROM gps_fixes),
b AS (SELECT user_id, count(*) AS batches FROM pairs GROUP BY 1),
f AS (SELECT user_id, count(*) AS fixes FROM gps_fixes GROUP BY 1),
d AS (SELECT user_id, min(local_date) AS first_date, max(local_date) AS last_date
      FROM local GROUP BY 1),
u AS (SELECT user_id, max(uploaded_at) AS last_upload FROM upload_batches GROUP BY 1)
SELECT b.user_id, b.batches, coalesce(f.fixes, 0) AS fixes, d.first_date, d.last_date,
       u.last_upload
FROM b LEFT JOIN f USING (user_id) LEFT JOIN d USING (user_id) LEFT JOIN u USING (user_id)"""

EXPORT_LOCALIZED_CSV_SQL = LOCAL + """
SELECT user_id AS UserID, latitude AS Latitude, longitude AS Longitude, all_zero AS AllZero,
       altitude AS Altitude, local_serial_day AS "Timestamp", CAST(local_date AS VARCHAR) AS "Date",
       local_time AS "Time"
FROM local"""

PARTITIONED_FIX_STORE_SQL = LOCAL + """
SELECT user_id, latitude, longitude, altitude, serial_day, batch_id, ts_utc, local_time, local_date
FROM local"""

INCREMENTAL_LOCALIZED_LOAD_SQL = LOCAL + """
SELECT user_id, batch_id, latitude, longitude, altitude, ts_utc, local_date, local_time
FROM local"""

USER_DAY_BOUNDING_BOX_SQL = LOCAL + """
SELECT user_id, local_date, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude, count(*) AS fixes
FROM local WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY user_id, local_date"""

CELL_STAYS_SQL = LOCAL + """
, cells AS (SELECT user_id, local_date, ts_utc, latitude, longitude,
                 CAST(floor(latitude / 0.005) AS BIGINT) AS cell_lat,
                 CAST(floor(longitude / 0.005) AS BIGINT) AS cell_lon
          FROM local WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(cell_lat) OVER w IS NULL OR lag(cell_lat) OVER w <> cell_lat
                      OR lag(cell_lon) OVER w <> cell_lon THEN 1 ELSE 0 END AS moved
  FROM cells WINDOW w AS (PARTITION BY user_id, local_date ORDER BY ts_utc, latitude, longitude)),
visits AS (
  SELECT *, sum(moved) OVER (PARTITION BY user_id, local_date ORDER BY ts_utc, latitude,
                             longitude ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit
  FROM marked)
SELECT user_id, local_date, any_value(cell_lat) AS cell_lat, any_value(cell_lon) AS cell_lon,
       min(ts_utc) AS arrived_utc, max(ts_utc) AS left_utc,
       date_diff('second', min(ts_utc), max(ts_utc)) AS stay_s, count(*) AS fixes
FROM visits GROUP BY user_id, local_date, visit
HAVING date_diff('second', min(ts_utc), max(ts_utc)) >= 600"""
