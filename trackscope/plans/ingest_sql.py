"""DuckDB statements stating what the raw-line jobs return, used to test them."""

from trackscope.plans.batch_sql import _LEGS, _LOCAL, _with

# Every line cleaned, split, typed and given its outcome.
_CLASSIFIED = r"""
cleaned AS (
  SELECT file_name, line_no, line,
         CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS text
  FROM (SELECT *, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1)
                       ELSE line END AS t
        FROM fix_lines) AS r),
split AS (
  SELECT *, list_transform(string_split(text, ','), lambda x:
              CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"')
                        AND ends_with(trim(x), '"')
                   THEN trim(substr(trim(x), 2, length(trim(x)) - 2)) ELSE trim(x) END) AS f
  FROM cleaned),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[2] AS DOUBLE) END AS lat0,
    CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[3] AS DOUBLE) END AS lon0,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS all_zero,
    CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[5] AS DOUBLE) END AS alt0,
    CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(f[6] AS DOUBLE) END AS serial0,
    CASE WHEN regexp_full_match(f[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(f[8], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[7] || ' ' || f[8], '%Y-%m-%d %H:%M:%S') END AS ts_utc,
    len(f) = 8 AND lower(f[1]) = 'userid' AND lower(f[2]) = 'latitude'
      AND lower(f[3]) = 'longitude' AND lower(f[4]) = 'allzero' AND lower(f[5]) = 'altitude'
      AND lower(f[6]) = 'timestamp' AND lower(f[7]) = 'date' AND lower(f[8]) = 'time' AS header
  FROM split),
finite AS (
  SELECT *, CASE WHEN isfinite(lat0) THEN lat0 END AS latitude,
         CASE WHEN isfinite(lon0) THEN lon0 END AS longitude,
         CASE WHEN isfinite(alt0) THEN alt0 END AS altitude,
         CASE WHEN isfinite(serial0) THEN serial0 END AS serial_day
  FROM typed),
classified AS (
  SELECT *, CASE
      WHEN text = '' OR header THEN 'skip'
      WHEN len(f) <> 8 THEN 'field_count'
      WHEN user_id IS NULL OR latitude IS NULL OR longitude IS NULL OR all_zero IS NULL
           OR altitude IS NULL OR serial_day IS NULL THEN 'bad_number'
      WHEN ts_utc IS NULL THEN 'bad_time'
      WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
        THEN 'out_of_range'
      ELSE 'good' END AS status
  FROM finite),
good_lines AS (
  SELECT file_name, line_no, user_id, latitude, longitude, all_zero, altitude, serial_day, ts_utc
  FROM classified WHERE status = 'good')"""

INGEST_FIX_LINES_SQL = "WITH" + _CLASSIFIED + "\nSELECT * FROM good_lines"

QUARANTINE_BAD_LINES_SQL = "WITH" + _CLASSIFIED + """
SELECT file_name, line_no, line, status AS reason FROM classified
WHERE status NOT IN ('good', 'skip')"""

# Good lines stand in for gps_fixes rows from here on.
_GOOD_AS_FIXES = _LOCAL.replace(
    "FROM {source}) AS parsed", "FROM good_lines) AS parsed").replace(
    """    SELECT *, CASE WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND regexp_full_match(time_text, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(date_text || ' ' || time_text, '%Y-%m-%d %H:%M:%S')
              END AS ts_utc
""", "    SELECT *\n")

LINES_TO_DAILY_DISTANCE_SQL = (
    "WITH" + _CLASSIFIED + "," + _with(_GOOD_AS_FIXES, _LEGS)[len("WITH"):] + """
SELECT user_id, local_date, sum(distance_km) AS distance_km FROM legs GROUP BY 1, 2""")

UPSERT_PARSED_LINES_SQL = "WITH" + _CLASSIFIED + """
SELECT file_name, line_no, user_id, latitude, longitude, altitude, serial_day, ts_utc
FROM good_lines"""
