"""Operators on small hand-built fix tables: edge cases, thresholds and properties."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trackscope.functions.geo import haversine_km
from trackscope.operators import activity, extremes, movement, quality
from trackscope.operators.localize import localize, localized_fixes
from trackscope.plans.workspace import stage
from trackscope.sources.tables import GPS_FIXES_SCHEMA

D = dt.date

# Twelve made-up fixes (UTC): midnight and New Year crossings, ties, zero duration.
EDGE = [
    (1, 1, 0.0, 0.0, 100.0, "2009-07-06 01:00:00"),
    (2, 1, 1.0, 0.0, 400.0, "2009-07-06 02:00:00"),
    (3, 1, 1.5, 0.0, 250.0, "2009-07-06 03:00:00"),
    (4, 2, 10.0, 0.0, 0.0, "2009-07-05 15:59:59"),
    (5, 2, 11.0, 0.0, 5000.0, "2009-07-05 16:00:00"),
    (6, 3, -5.0, 0.0, 0.0, "2009-07-06 01:00:00"),
    (7, 3, -4.0, 0.0, 0.0, "2009-07-06 02:00:00"),
    (8, 3, -2.0, 0.0, 300.0, "2009-07-06 02:00:00"),
    (9, 4, 0.0, 0.0, -777.0, "2008-12-31 01:00:00"),
    (10, 4, 0.0, 1.0, 223.0, "2008-12-31 03:00:00"),
    (11, 4, 0.0, 0.0, 0.0, "2009-01-01 01:00:00"),
    (12, 4, 0.0, 1.0, 0.0, "2009-01-01 03:00:00"),
]


@pytest.fixture(scope="module")
def edge(spark):
    df = spark.createDataFrame(
        EDGE, "point_id bigint, user_id bigint, latitude double, longitude double, "
              "altitude double, ts string")
    return localize(df.withColumn("ts_utc", F.col("ts").cast("timestamp_ntz")).drop("ts"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx_rows(actual, expected, places=6):
    assert len(actual) == len(expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(y, float):
                assert round(x, places) == pytest.approx(y, abs=10 ** -places), (a, e)
            else:
                assert x == y, (a, e)


def test_local_dates_roll_at_16_utc(edge):
    got = {r.point_id: (r.local_date, r.local_time) for r in edge.collect()}
    assert got[4] == (D(2009, 7, 5), "23:59:59")
    assert got[5] == (D(2009, 7, 6), "00:00:00")


def test_top_active_users(edge):
    got = [tuple(r) for r in activity.top_active_users(edge, min_points=2).collect()]
    assert got == [(4, 2), (1, 1), (3, 1)]


def test_busy_weeks_span_new_year(edge):
    assert rows(activity.busy_weeks(edge, more_than=2), "user_id", "busy_weeks") == [
        (1, 1), (3, 1), (4, 1)]
    weeks = rows(activity.user_week_counts(edge), "user_id", "week_index", "week_start")
    assert (2, 5713, D(2009, 6, 29)) in weeks and (2, 5714, D(2009, 7, 6)) in weeks
    assert [w for w in weeks if w[0] == 4] == [(4, 5687, D(2008, 12, 29))]


def test_southernmost_users(edge):
    got = [tuple(r) for r in extremes.southernmost_users(edge).collect()]
    assert got == [(3, -5.0, D(2009, 7, 6)), (1, 0.0, D(2009, 7, 6)),
                   (4, 0.0, D(2008, 12, 31)), (2, 10.0, D(2009, 7, 5))]


def test_top_altitude_spans(edge):
    got = [tuple(r) for r in extremes.top_altitude_spans(edge).collect()]
    approx_rows(got, [(4, 304.8), (1, 91.44), (3, 91.44), (2, 0.0)])


def test_legs_distances_durations_and_speeds(edge):
    legs = movement.trajectory_legs(edge)
    assert legs.count() == 6
    zero = movement.leg_speeds(legs, "zero")
    measured = movement.leg_speeds(legs, "measured")
    got = sorted((r.ts_utc, r.user_id, r.distance_km, r.duration_s, r.speed_kmh)
                 for r in zero.collect())
    by_user_speed = {(r[1], r[0]): r for r in got}
    assert by_user_speed[(3, dt.datetime(2009, 7, 6, 2))][3] in (0, 0)
    approx_rows(sorted((r.user_id, r.leg_index, r.distance_km, r.duration_s, r.speed_kmh)
                       for r in zero.collect()),
                [(1, 1, 111.194927, 3600, 0.0), (1, 2, 55.597463, 3600, 55.597463),
                 (3, 1, 111.194927, 3600, 0.0), (3, 2, 222.389853, 0, 0.0),
                 (4, 1, 111.194927, 7200, 0.0), (4, 1, 111.194927, 7200, 0.0)])
    approx_rows(sorted((r.user_id, r.leg_index, r.speed_kmh) for r in measured.collect()),
                [(1, 1, 111.194927), (1, 2, 55.597463), (3, 1, 111.194927), (3, 2, 0.0),
                 (4, 1, 55.597463), (4, 1, 55.597463)])


def test_daily_farthest_total(edge):
    legs = movement.trajectory_legs(edge)
    daily = movement.daily_distance(legs)
    approx_rows(rows(daily, "user_id", "local_date", "distance_km"),
                [(1, D(2009, 7, 6), 166.79239), (3, D(2009, 7, 6), 333.58478),
                 (4, D(2008, 12, 31), 111.194927), (4, D(2009, 1, 1), 111.194927)])
    assert rows(movement.farthest_day(daily), "user_id", "local_date") == [
        (1, D(2009, 7, 6)), (3, D(2009, 7, 6)), (4, D(2008, 12, 31))]
    assert round(movement.total_distance(legs).first().total_km, 3) == 722.767


def test_fastest_day_both_modes(edge):
    legs = movement.trajectory_legs(edge)
    approx_rows(rows(movement.fastest_day(movement.leg_speeds(legs, "zero")),
                     "user_id", "local_date", "speed_kmh"),
                [(1, D(2009, 7, 6), 55.597463), (3, D(2009, 7, 6), 0.0),
                 (4, D(2008, 12, 31), 0.0)])
    approx_rows(rows(movement.fastest_day(movement.leg_speeds(legs, "measured")),
                     "user_id", "local_date", "speed_kmh"),
                [(1, D(2009, 7, 6), 111.194927), (3, D(2009, 7, 6), 111.194927),
                 (4, D(2008, 12, 31), 55.597463)])


def test_total_scales_with_radius(edge):
    t1 = movement.total_distance(movement.trajectory_legs(edge, 6371.0)).first().total_km
    t2 = movement.total_distance(movement.trajectory_legs(edge, 6373.0)).first().total_km
    assert t2 / t1 == pytest.approx(6373.0 / 6371.0, rel=1e-14)


def test_haversine_wraps_and_never_nan(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 0.0, 180.0),
                                (45.0, 10.0, -45.0, -170.0), (10.0, 20.0, 10.0, 20.0)],
                               "a double, b double, c double, d double")
    got = [r.km for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"),
                                                F.col("d")).alias("km")).collect()]
    assert round(got[0], 6) == 111.194927
    assert round(got[1], 3) == 20015.087 and round(got[2], 3) == 20015.087
    assert got[3] == 0.0 and not any(math.isnan(x) for x in got)
    back = [r.km for r in df.select(haversine_km(F.col("c"), F.col("d"), F.col("a"),
                                                 F.col("b")).alias("km")).collect()]
    assert back == pytest.approx(got, rel=1e-12)


def raw_rows(spark, rows_):
    return spark.createDataFrame(rows_, GPS_FIXES_SCHEMA)


def fix(user, lat, lon, alt, date, time, batch=1):
    return (user, lat, lon, 0, alt, 40000.0, date, time, batch,
            dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc))


def test_thresholds_are_inclusive_for_days_and_strict_for_weeks(spark):
    four = [fix(1, 1.0, 1.0, 1.0, "2009-07-06", f"01:00:0{i}") for i in range(4)]
    five = [fix(2, 1.0, 1.0, 1.0, "2009-07-06", f"01:00:0{i}") for i in range(5)]
    local = localized_fixes(raw_rows(spark, four + five))
    assert rows(activity.top_active_users(local), "user_id", "active_days") == [(2, 1)]
    hundred = [fix(3, 1.0, 1.0, 1.0, "2009-07-07", f"01:{i // 60:02d}:{i % 60:02d}")
               for i in range(100)]
    hundred_one = [fix(4, 1.0, 1.0, 1.0, "2009-07-07", f"01:{i // 60:02d}:{i % 60:02d}")
                   for i in range(101)]
    local = localized_fixes(raw_rows(spark, hundred + hundred_one))
    assert rows(activity.busy_weeks(local), "user_id", "busy_weeks") == [(4, 1)]


def test_dirty_rows(spark):
    data = [
        fix(1, 1.0, 1.0, 10.0, "2009-07-06", "01:00:00"),
        fix(1, 1.0, 1.0, 10.0, "2009-07-06", "01:00:00"),
        fix(1, None, 1.0, 10.0, "2009-07-06", "01:30:00"),
        fix(1, 2.0, 1.0, 10.0, "2009-07-06", "02:00:00"),
        fix(2, None, None, None, "2009-07-06", "01:00:00"),
        fix(2, None, 5.0, None, "2009-07-06", "02:00:00"),
        fix(3, 1.0, 1.0, 5.0, "2009-02-30", "01:00:00"),
        fix(3, 1.0, 1.0, 5.0, " 2009-07-06", "01:00:00"),
        fix(3, 1.0, 1.0, 5.0, "2009-07-06", "24:00:01"),
    ]
    local = localized_fixes(raw_rows(spark, data))
    assert local.count() == 6
    legs = movement.trajectory_legs(local)
    got = rows(legs, "user_id", "leg_index", "duration_s")
    assert got == [(1, 1, 0), (1, 2, 3600)]
    speeds = rows(movement.leg_speeds(legs, "measured"), "leg_index", "speed_kmh")
    assert speeds[0] == (1, 0.0)
    assert rows(extremes.southernmost(local), "user_id") == [(1,)]
    spans = [tuple(r) for r in extremes.top_altitude_spans(local).collect()]
    assert spans == [(1, 0.0), (2, None)]


def test_empty_input(spark):
    local = localized_fixes(raw_rows(spark, []))
    legs = movement.trajectory_legs(local)
    assert legs.count() == 0 and activity.top_active_users(local).count() == 0
    assert [tuple(r) for r in movement.total_distance(legs).collect()] == [(None,)]


def test_results_do_not_depend_on_session_time_zone(spark):
    data = [fix(1, 50.0 + i / 100, -0.1, 1.0, "2009-03-29", f"0{i}:30:00") for i in range(4)]
    data += [fix(1, 51.0, -0.1, 1.0, "2009-03-28", "16:30:00")]
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        london = rows(movement.leg_speeds(movement.trajectory_legs(
            localized_fixes(raw_rows(spark, data))), "measured"),
            "local_date", "leg_index", "duration_s", "speed_kmh")
        times = rows(localized_fixes(raw_rows(spark, data)), "local_time")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = rows(movement.leg_speeds(movement.trajectory_legs(
        localized_fixes(raw_rows(spark, data))), "measured"),
        "local_date", "leg_index", "duration_s", "speed_kmh")
    assert london == utc
    assert [d for _, _, d, _ in utc] == [28800, 3600, 3600, 3600]
    assert ("09:30:00",) in times and ("00:30:00",) in times


def test_row_order_and_partitioning_do_not_matter(spark, edge):
    base = rows(movement.leg_speeds(movement.trajectory_legs(edge), "zero"),
                "user_id", "local_date", "leg_index", "distance_km", "speed_kmh")
    shuffled = edge.repartition(7).orderBy(F.rand(3))
    again = rows(movement.leg_speeds(movement.trajectory_legs(shuffled), "zero"),
                 "user_id", "local_date", "leg_index", "distance_km", "speed_kmh")
    assert base == again


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_windows_have_keys(edge):
    legs = movement.trajectory_legs(edge)
    for df in (legs, movement.fastest_day(movement.leg_speeds(legs)),
               movement.daily_distance(legs), extremes.southernmost_users(edge)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
    window_plan = _plan(movement.point_legs(edge))
    assert window_plan.count("Window [") == 1
    assert "SinglePartition" not in window_plan


def _brute_force_legs(rows):
    """Legs of (user, day, ts, lat, lon) rows by sorting and pairing in Python."""
    by_day = {}
    for r in rows:
        by_day.setdefault((r[0], r[1]), []).append(r)
    legs = []
    for (user, day), pts in by_day.items():
        pts.sort(key=lambda r: (r[2], r[3], r[4]))
        for i in range(1, len(pts)):
            a, b = pts[i - 1], pts[i]
            legs.append((user, day, i, b[2], b[3], b[4], a[3], a[4],
                         int((b[2] - a[2]).total_seconds())))
    return sorted(legs)


def test_legs_with_hot_copy_groups_match_brute_force(spark, monkeypatch):
    import random

    monkeypatch.setattr(movement, "COPY_CHUNK_ROWS", 3)
    rng = random.Random(11)
    base = dt.datetime(2009, 7, 6, 0, 0, 0)
    rows = []
    for _ in range(300):
        user = rng.choice([1, 2])
        ts = base + dt.timedelta(seconds=rng.choice([0, 5, 60, 3600, 50000]))
        rows.append((user, ts, float(rng.choice([1, 2])), float(rng.choice([3, 4]))))
    rows += [(1, base, 1.0, 3.0)] * 40
    df = spark.createDataFrame(rows, "user_id bigint, ts_utc timestamp_ntz, latitude double, "
                                     "longitude double")
    local = localize(df)
    got = sorted((r.user_id, r.local_date, r.leg_index, r.ts_utc, r.latitude, r.longitude,
                  r.prev_latitude, r.prev_longitude, r.duration_s)
                 for r in movement.trajectory_legs(local).collect())
    days = [(r.user_id, r.local_date, r.ts_utc, r.latitude, r.longitude) for r in local.collect()]
    assert got == _brute_force_legs(days)


@pytest.mark.parametrize("job", ["daily_distance", "fastest_day", "farthest_day_with_distance",
                                 "user_rankings", "top_active_users", "southernmost_users",
                                 "local_hour_profile", "user_total_distance",
                                 "daily_user_summary", "user_activity_profile",
                                 "weekly_user_summary", "daily_global_totals"])
def test_jobs_scan_their_input_once(spark, job):
    import os

    from trackscope.plans import batch

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    df = getattr(batch, job)(spark, folder)
    df.collect()
    # After execution the adaptive plan is final and shows reused exchanges.
    plan = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = plan.count("FileScan parquet")
    assert scans <= 1, plan
    assert "EvalPython" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_client_names_that_differ_in_case_only_are_one_client(spark):
    # Made-up client names.
    names = spark.createDataFrame([("Straße 1",), ("STRASSE 1 ",), ("ΟΔΟΣ",), ("οδος",), (None,)], "c string")
    found = [r[0] for r in names.select(quality.client_key(F.col("c"))).collect()]
    assert found[0] == found[1] and found[2] == found[3] and found[4] == "unknown"


@pytest.mark.parametrize("job", ["trajectory_legs", "leg_speeds", "leg_speeds_measured"])
def test_leg_listings_run_their_window_once(spark, monkeypatch, job):
    import os

    from trackscope.plans import batch

    plans = []

    def recorded(df, name):
        plans.append(_plan(df))
        return stage(df, name)

    monkeypatch.setattr(movement, "stage", recorded)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plans.append(_plan(getattr(batch, job)(spark, folder)))
    assert sum(plan.count("Window [") for plan in plans) == 1


def test_report_reads_the_localized_fixes_once(spark, monkeypatch, edge, scratch_dir):
    from trackscope.operators import summaries
    from trackscope.plans import report

    calls = []
    table = summaries.user_day_table
    monkeypatch.setattr(summaries, "user_day_table", lambda local: calls.append(_plan(local)) or table(local))
    plan = _plan(report.report_from_local(spark, edge, f"{scratch_dir}/report"))
    assert len(calls) == 1 and calls[0].count("FileScan") == 1 and "localized_fixes" not in plan.replace(
        "localized_fixes AS section", "")
