"""Raw track-file lines: parser rules on hand-made lines, and jobs against DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir
from trackscope.plans import ingest, ingest_sql
from trackscope.sources.lines import classify_lines

GOOD = "7,39.990411,116.309895,0,576.9,40439.08820601848,2010-09-18,02:07:01"

# Made-up lines covering each rule; none comes from a real upload.
LINES = [
    ("a.csv", 1, "UserID,Latitude,Longitude,AllZero,Altitude,Timestamp,Date,Time", "skip"),
    ("b.csv", 1, "\ufeffUserID,Latitude,Longitude,AllZero,Altitude,Timestamp,Date,Time", "skip"),
    ("c.csv", 1, "userid, latitude, longitude, allzero, altitude, timestamp, date, time", "skip"),
    ("a.csv", 2, "", "skip"),
    ("a.csv", 3, GOOD, "good"),
    ("a.csv", 4, GOOD + "\r", "good"),
    ("a.csv", 5, GOOD + ",", "field_count"),
    ("a.csv", 6, "7,39.99,116.30,0,576.9", "field_count"),
    ("a.csv", 7, "7,,116.30,0,576.9,40439.08,2010-09-18,02:07:01", "bad_number"),
    ("a.csv", 8, "7,39.99,NaN,0,576.9,40439.08,2010-09-18,02:07:01", "bad_number"),
    ("a.csv", 9, "7,39.99,116.30,0, 576.9 ,40439.08,2010-09-18,02:07:01", "good"),
    ("a.csv", 10, '"7","39.99","116.30","0","576.9","40439.08","2010-09-18","02:07:01"', "good"),
    ("a.csv", 11, "7,39.99,116.30,0,576.9,40439.08,06/07/2009,02:07:01", "bad_time"),
    ("a.csv", 12, "7,95.5,116.30,0,576.9,40439.08,2010-09-18,02:07:01", "out_of_range"),
    ("a.csv", 13, "7,39.99,116.30,0,576.9,40439.08,2010-02-30,02:07:01", "bad_time"),
    ("a.csv", 14, "#ÿ-Ω~ÿ-Ω~", "field_count"),
    ("a.csv", 15, "7.5,39.99,116.30,0,576.9,40439.08,2010-09-18,02:07:01", "bad_number"),
    ("a.csv", 16, "7,39.99,116.30,0,576.9,1e999,2010-09-18,02:07:01", "bad_number"),
    ("a.csv", 17, GOOD + "\r\r", "bad_time"),
    ("a.csv", 18, GOOD[:-1] + "1\n", "bad_time"),
]


def test_classify_lines_rules(spark):
    df = spark.createDataFrame([r[:3] for r in LINES], "file_name string, line_no int, line string")
    got = {(r.file_name, r.line_no): r.status for r in classify_lines(df).collect()}
    assert got == {(r[0], r[1]): r[3] for r in LINES}


def test_good_line_values(spark):
    df = spark.createDataFrame([r[:3] for r in LINES], "file_name string, line_no int, line string")
    classified = classify_lines(df).collect()
    fixes = {r.line_no: r for r in classified if r.status == "good"}
    assert fixes[9].altitude == 576.9 and fixes[10].user_id == 7
    assert str(fixes[3].ts_utc) == "2010-09-18 02:07:01"
    assert {r.status for r in classified} - {"good", "skip"} == {
        "field_count", "bad_number", "bad_time", "out_of_range"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("ingest_fix_lines", ingest_sql.INGEST_FIX_LINES_SQL),
    ("quarantine_bad_lines", ingest_sql.QUARANTINE_BAD_LINES_SQL),
    ("lines_to_daily_distance", ingest_sql.LINES_TO_DAILY_DISTANCE_SQL),
])
def test_line_jobs_match_sql(spark, name, sql, tables):
    folder = data_dir(tables)
    actual = spark_rows(getattr(ingest, name)(spark, folder))
    assert_same_rows(actual, duckdb_rows(folder, sql))
