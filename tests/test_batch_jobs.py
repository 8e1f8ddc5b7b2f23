"""Every batch job against its DuckDB statement, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir
from trackscope.plans import batch, batch_sql, quarantine

JOBS = {
    "localize_fixes": batch_sql.LOCALIZE_FIXES_SQL,
    "user_day_point_counts": batch_sql.USER_DAY_POINT_COUNTS_SQL,
    "user_week_point_counts": batch_sql.USER_WEEK_POINT_COUNTS_SQL,
    "top_active_users": batch_sql.TOP_ACTIVE_USERS_SQL,
    "busy_weeks": batch_sql.BUSY_WEEKS_SQL,
    "longest_active_streak": batch_sql.LONGEST_ACTIVE_STREAK_SQL,
    "local_hour_profile": batch_sql.LOCAL_HOUR_PROFILE_SQL,
    "southernmost_users": batch_sql.SOUTHERNMOST_USERS_SQL,
    "daily_min_latitude": batch_sql.DAILY_MIN_LATITUDE_SQL,
    "daily_altitude_span": batch_sql.DAILY_ALTITUDE_SPAN_SQL,
    "top_altitude_spans": batch_sql.TOP_ALTITUDE_SPANS_SQL,
    "user_rankings": batch_sql.USER_RANKINGS_SQL,
    "trajectory_legs": batch_sql.TRAJECTORY_LEGS_SQL,
    "leg_speeds": batch_sql.LEG_SPEEDS_SQL,
    "leg_speeds_measured": batch_sql.LEG_SPEEDS_MEASURED_SQL,
    "daily_distance": batch_sql.DAILY_DISTANCE_SQL,
    "farthest_day": batch_sql.FARTHEST_DAY_SQL,
    "farthest_day_with_distance": batch_sql.FARTHEST_DAY_WITH_DISTANCE_SQL,
    "total_distance": batch_sql.TOTAL_DISTANCE_SQL,
    "total_distance_r6373": batch_sql.TOTAL_DISTANCE_R6373_SQL,
    "fastest_day": batch_sql.FASTEST_DAY_SQL,
    "fastest_day_measured": batch_sql.FASTEST_DAY_MEASURED_SQL,
    "fastest_leg_per_user_day": batch_sql.FASTEST_LEG_PER_USER_DAY_SQL,
    "user_total_distance": batch_sql.USER_TOTAL_DISTANCE_SQL,
    "top_users_by_distance": batch_sql.TOP_USERS_BY_DISTANCE_SQL,
    "implausible_speed_legs": batch_sql.IMPLAUSIBLE_SPEED_LEGS_SQL,
    "recording_gaps": batch_sql.RECORDING_GAPS_SQL,
    "user_day_displacement": batch_sql.USER_DAY_DISPLACEMENT_SQL,
    "dedupe_then_daily_distance": batch_sql.DEDUPE_THEN_DAILY_DISTANCE_SQL,
    "daily_user_summary": batch_sql.DAILY_USER_SUMMARY_SQL,
    "weekly_user_summary": batch_sql.WEEKLY_USER_SUMMARY_SQL,
    "user_activity_profile": batch_sql.USER_ACTIVITY_PROFILE_SQL,
    "daily_global_totals": batch_sql.DAILY_GLOBAL_TOTALS_SQL,
    "dedupe_fixes": batch_sql.DEDUPE_FIXES_SQL,
    "batch_reconciliation": batch_sql.BATCH_RECONCILIATION_SQL,
    "serial_time_mismatch": batch_sql.SERIAL_TIME_MISMATCH_SQL,
    "late_upload_report": batch_sql.LATE_UPLOAD_REPORT_SQL,
    "client_quality_summary": batch_sql.CLIENT_QUALITY_SUMMARY_SQL,
    "user_upload_summary": batch_sql.USER_UPLOAD_SUMMARY_SQL,
    "user_day_bounding_box": batch_sql.USER_DAY_BOUNDING_BOX_SQL,
    "cell_stays": batch_sql.CELL_STAYS_SQL,
}

# Top-k results are compared in order; the rest as multisets.
ORDERED = {"top_active_users", "southernmost_users", "top_altitude_spans",
           "top_users_by_distance"}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, tables):
    folder = data_dir(tables)
    actual = spark_rows(getattr(batch, name)(spark, folder))
    expected = duckdb_rows(folder, JOBS[name])
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quarantine_and_usable_rows_partition_the_input(spark, tables, scratch_dir):
    folder = data_dir(tables)
    assert_same_rows(spark_rows(quarantine.quarantine_bad_fixes(spark, folder)),
                     duckdb_rows(folder, batch_sql.QUARANTINE_BAD_FIXES_SQL))
    from trackscope.sources.tables import read_gps_fixes

    outcomes = quarantine.split_fixes(read_gps_fixes(spark, folder), f"{scratch_dir}/split")
    usable = outcomes.usable(spark)
    assert usable.columns == [f.name for f in read_gps_fixes(spark, folder).schema.fields]
    expected_usable = duckdb_rows(folder, "SELECT * FROM gps_fixes EXCEPT ALL ("
                                  "SELECT * EXCLUDE (reason) FROM ("
                                  + batch_sql.QUARANTINE_BAD_FIXES_SQL + "))")
    assert_same_rows(spark_rows(usable), expected_usable)
