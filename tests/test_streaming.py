"""Streaming jobs on small landing folders built by the tests."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from trackscope.operators import movement
from trackscope.operators.localize import localized_fixes
from trackscope.sources.streams import read_fix_stream
from trackscope.sources.tables import GPS_FIXES_SCHEMA
from trackscope.streaming import jobs

UTC = dt.timezone.utc


def fix(user, lat, lon, date, time, batch, arrived):
    return (user, lat, lon, 0, 1.0, 40000.0, date, time, batch,
            dt.datetime(2010, 1, arrived, tzinfo=UTC))


# Made-up fixes: a day whose middle fix arrives in a later file, a repeat and a bad time.
FIRST = [fix(1, 0.0, 0.0, "2009-07-06", "01:00:00", 1, 1),
         fix(1, 2.0, 0.0, "2009-07-06", "03:00:00", 1, 1),
         fix(2, 5.0, 5.0, "2009-07-06", "01:00:00", 2, 1),
         fix(2, 5.0, 5.1, "2009-07-06", "01:10:00", 2, 1)]
SECOND = [fix(1, 1.0, 0.0, "2009-07-06", "02:00:00", 3, 2),
          fix(2, 5.0, 5.1, "2009-07-06", "01:10:00", 2, 1),
          fix(3, 1.0, 1.0, "2009-02-30", "01:00:00", 4, 2)]


def _land(spark, rows, path):
    spark.createDataFrame(rows, GPS_FIXES_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def test_late_fix_reforms_legs_across_restart(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, FIRST, landing)
    jobs.trajectory_stream(spark, read_fix_stream(spark, landing), out)
    first = {(r.user_id, r.local_date): r.distance_km
             for r in jobs.read_daily_distance(spark, out).collect()}
    _land(spark, SECOND, landing)
    jobs.trajectory_stream(spark, read_fix_stream(spark, landing), out)
    jobs.trajectory_stream(spark, read_fix_stream(spark, landing), out)
    got = {(r.user_id, r.local_date): r.distance_km
           for r in jobs.read_daily_distance(spark, out).collect()}
    every = spark.createDataFrame(FIRST + SECOND, GPS_FIXES_SCHEMA)
    expected = {(r.user_id, r.local_date): r.distance_km for r in movement.daily_distance(
        movement.trajectory_legs(localized_fixes(every))).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-12) for k in expected)
    key = (1, dt.date(2009, 7, 6))
    assert first[key] == pytest.approx(got[key], rel=1e-12)
    fastest = {r.user_id: r.speed_kmh for r in jobs.read_fastest_day(spark, out).collect()}
    assert fastest[1] == pytest.approx(expected[key] / 2, rel=1e-9)


def test_counts_dedupe_and_quarantine_streams(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"
    _land(spark, FIRST, landing)
    _land(spark, SECOND, landing)
    counts_out, dedupe_out, quarantine_out = (f"{scratch_dir}/{n}" for n in ("c", "d", "q"))
    jobs.user_day_counts_stream(spark, read_fix_stream(spark, landing), counts_out)
    counts = sorted(tuple(r) for r in jobs.read_user_day_counts(spark, counts_out).collect())
    assert counts == [(1, dt.date(2009, 7, 6), 3, False), (2, dt.date(2009, 7, 6), 3, False)]
    jobs.dedupe_stream(spark, read_fix_stream(spark, landing), dedupe_out)
    assert spark.read.parquet(f"{dedupe_out}/table").count() == 6
    jobs.quarantine_stream(spark, read_fix_stream(spark, landing), quarantine_out)
    bad = spark.read.parquet(f"{quarantine_out}/quarantine").collect()
    assert [(r.user_id, r.reason) for r in bad] == [(3, "bad_time")]
    assert spark.read.parquet(f"{quarantine_out}/clean").count() == 6


def test_micro_batch_failing_midway_is_replayed_without_double_counting(spark, scratch_dir,
                                                                       monkeypatch):
    landing = f"{scratch_dir}/landing"
    _land(spark, FIRST, landing)
    _land(spark, SECOND, landing)
    _land(spark, [fix(5, 1.0 + i / 100, 1.0, "2009-07-07", f"01:0{i}:00", 5, 3)
                  for i in range(6)], landing)
    real_merge = jobs.merge_by_key
    calls = {"n": 0}

    def failing_merge(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure inside a micro-batch")
        return real_merge(*args, **kwargs)

    for job, read, out in [
        (jobs.trajectory_stream, jobs.read_daily_distance, f"{scratch_dir}/t"),
        (jobs.active_users_stream, jobs.read_top_active_users, f"{scratch_dir}/a"),
    ]:
        calls["n"] = 0
        monkeypatch.setattr(jobs, "merge_by_key", failing_merge)
        with pytest.raises(Exception):
            job(spark, read_fix_stream(spark, landing), out)
        monkeypatch.setattr(jobs, "merge_by_key", real_merge)
        job(spark, read_fix_stream(spark, landing), out)
        job(spark, read_fix_stream(spark, landing), out)
        clean = f"{out}-clean"
        job(spark, read_fix_stream(spark, landing), clean)
        assert sorted(tuple(r) for r in read(spark, out).collect()) == \
            sorted(tuple(r) for r in read(spark, clean).collect())
    counts = [tuple(r) for r in jobs.read_top_active_users(spark, f"{scratch_dir}/a").collect()]
    assert counts == [(5, 1)]


def test_watermarked_counts_drop_fixes_later_than_the_delay(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    # Made-up fixes: a day, a day two weeks on, then a fix a month older than both.
    # Files are read in modification-time order, so the landings are spaced out;
    # Spark judges lateness against the watermark of the micro-batch before.
    _land(spark, [fix(1, 1.0, 1.0, "2009-07-06", f"0{i}:00:00", 1, 1) for i in range(3)], landing)
    time.sleep(1.1)
    _land(spark, [fix(1, 1.0, 1.0, "2009-07-20", "01:00:00", 3, 3)], landing)
    time.sleep(1.1)
    _land(spark, [fix(1, 1.0, 1.0, "2009-06-01", "01:00:00", 2, 2)], landing)
    jobs.watermarked_daily_counts_stream(spark, read_fix_stream(spark, landing), out, "2 days")
    got = sorted(tuple(r) for r in jobs.read_watermarked_daily_counts(spark, out).collect())
    assert got == [(dt.date(2009, 7, 6), 3, False), (dt.date(2009, 7, 20), 1, True)]


def test_trajectory_reads_only_touched_months(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    _land(spark, [fix(1, 1.0, 1.0, "2009-07-06", "01:00:00", 1, 1),
                  fix(1, 1.0, 1.0, "2009-09-06", "01:00:00", 1, 1)], landing)
    jobs.trajectory_stream(spark, read_fix_stream(spark, landing), out)
    points = spark.read.schema(jobs.POINTS_SCHEMA).parquet(f"{out}/points")
    files = {row[0] for row in jobs.touched_months(points, ["2009-07"])
             .select(F.input_file_name()).distinct().collect()}
    assert files and all("local_month=2009-07" in name for name in files)
