"""Distributed row numbers, approximate answers and the combined report."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from trackscope.operators.ranking import global_row_number
from trackscope.plans import batch, batch_sql, report


def test_global_row_number_matches_brute_force(spark):
    rng = random.Random(7)
    data = [(i, rng.choice([None, 1.0, 2.0, 2.0, 3.5]), rng.randint(0, 5)) for i in range(500)]
    df = spark.createDataFrame(data, "id bigint, x double, y int")
    got = {r.id: r.rank for r in global_row_number(
        df, [F.desc_nulls_last("x"), F.asc("y"), F.asc("id")], "rank", 6).collect()}
    expected_order = sorted(data, key=lambda r: (r[1] is None, -(r[1] or 0), r[2], r[0]))
    assert got == {row[0]: i + 1 for i, row in enumerate(expected_order)}


def _exact(folder, sql):
    return duckdb_rows(folder, sql)[1]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_counts_within_bounds(spark, tables):
    folder = data_dir(tables)
    exact_days = dict(_exact(folder, batch_sql.LOCAL + """
        SELECT user_id, count(DISTINCT local_date) FROM local GROUP BY 1"""))
    got = {r.user_id: r.days_approx for r in batch.approx_active_days_per_user(spark, folder).collect()}
    assert got.keys() == exact_days.keys()
    assert all(abs(got[u] - n) <= max(2, 0.05 * n) for u, n in exact_days.items())
    exact_users = dict(_exact(folder, batch_sql.LOCAL + """
        SELECT local_date, count(DISTINCT user_id) FROM local GROUP BY 1"""))
    got = {r.local_date: r.users_approx for r in batch.approx_daily_active_users(spark, folder).collect()}
    assert got.keys() == exact_users.keys()
    assert all(abs(got[d] - n) <= max(2, 0.05 * n) for d, n in exact_users.items())


def _rank_ok(values, value, p):
    n = len(values)
    ordered = sorted(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if math.isclose(v, value, rel_tol=1e-9)]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n + 1e-9 for r in ranks)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_bounds(spark, tables):
    folder = data_dir(tables)
    speeds = {}
    for user, v in _exact(folder, batch_sql.MOVES + """
            SELECT user_id, measured_kmh FROM speeds WHERE duration_s > 0"""):
        speeds.setdefault(user, []).append(v)
    for r in batch.approx_leg_speed_quantiles(spark, folder).collect():
        assert r.legs == len(speeds[r.user_id])
        assert _rank_ok(speeds[r.user_id], r.p50_kmh, 0.5)
        assert _rank_ok(speeds[r.user_id], r.p95_kmh, 0.95)
    days = [v for (v,) in _exact(folder, batch_sql.MOVES + """
            SELECT sum(distance_km) FROM legs GROUP BY user_id, local_date""")]
    got = batch.approx_daily_distance_quantiles(spark, folder).collect()
    assert [r.p for r in got] == [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
    assert all(_rank_ok(days, r.distance_km, r.p) for r in got)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_users(spark, tables):
    folder = data_dir(tables)
    counts = dict(_exact(folder, batch_sql.LOCAL + "SELECT user_id, count(*) FROM local GROUP BY 1"))
    total = sum(counts.values())
    got = {r.user_id: r.fixes_approx for r in batch.approx_heavy_users(spark, folder).collect()}
    assert {u for u, n in counts.items() if n >= 0.01 * total} <= got.keys()
    assert all(counts[u] >= 0.005 * total and abs(n - counts[u]) <= 0.005 * total
               for u, n in got.items())


def test_report_sections_match_jobs(spark):
    folder = data_dir("sf0.01")
    rep = report.trajectory_report(spark, folder)

    def section(name):
        return [(r.user_id, r.local_date, r.value) for r in
                rep.where(F.col("section") == name).orderBy("position", "user_id").collect()]

    assert section("localized_fixes")[0][2] == batch.localize_fixes(spark, folder).count()
    assert [(u, v) for u, _, v in section("active_users")] == [
        (r.user_id, float(r.active_days)) for r in batch.top_active_users(spark, folder).collect()]
    assert [(u, d) for u, d, _ in section("fastest_day")] == sorted(
        (r.user_id, r.local_date) for r in batch.fastest_day(spark, folder).collect())
    total = batch.total_distance(spark, folder).first().total_km
    assert section("total_distance")[0][2] == pytest.approx(total, rel=1e-12)


def test_global_row_number_restarts_per_group(spark):
    rng = random.Random(5)
    data = [(i, rng.randint(0, 2), rng.random()) for i in range(400)]
    df = spark.createDataFrame(data, "id bigint, g int, x double")
    got = {r.id: r.rank for r in global_row_number(
        df, [F.asc("g"), F.desc("x"), F.asc("id")], "rank", 5, restart_by="g").collect()}
    expected = {}
    for g in range(3):
        rows = sorted((r for r in data if r[1] == g), key=lambda r: (-r[2], r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(rows)})
    assert got == expected
