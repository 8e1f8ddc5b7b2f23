"""Batch jobs over the raw fix tables.

Each job takes a Spark session and the folder holding the tables
(``gps_fixes.parquet``, ``upload_batches.parquet``, ``fix_lines.parquet``)
and returns a DataFrame with the job's answer.  Only jobs that write a table run
an action: ``localize_fixes`` and the row-level leg listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.functions.geo import EARTH_RADIUS_KM
from trackscope.operators import activity, approx, extremes, movement, quality, summaries
from trackscope.operators.localize import LOCALIZED_COLUMNS, localized_fixes
from trackscope.plans.workspace import new_run_dir
from trackscope.sources.tables import read_gps_fixes, read_upload_batches

SPEED_COLUMNS = ["user_id", "local_date", "leg_index", "ts_utc", "distance_km",
                 "duration_s", "speed_kmh"]


def local_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Valid fixes of ``folder`` with UTC and local time columns."""
    return localized_fixes(read_gps_fixes(spark, folder))


def legs_of(spark: SparkSession, folder: str, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Row-level trajectory legs of ``folder``'s fixes (repeated fixes expanded)."""
    return movement.trajectory_legs(local_fixes(spark, folder), radius_km)


def point_legs_of(spark: SparkSession, folder: str,
                  radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Legs between the distinct fixes of ``folder``, with copy counts."""
    return movement.point_legs(local_fixes(spark, folder), radius_km)


def day_moves(spark: SparkSession, folder: str, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Per user-day legs, km and top speeds, without expanding repeated fixes."""
    return movement.day_leg_summary(point_legs_of(spark, folder, radius_km))


def user_days(spark: SparkSession, folder: str) -> DataFrame:
    """The user-day table that the summaries aggregate further."""
    return summaries.user_day_table(local_fixes(spark, folder))


# Localization and counting -------------------------------------------------

LOCALIZED_SCHEMA = ("user_id bigint, latitude double, longitude double, all_zero int, "
                    "altitude double, serial_day double, batch_id bigint, "
                    "received_at timestamp, ts_utc timestamp_ntz, local_date date, "
                    "local_time string, local_serial_day double")


def localize_fixes(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the valid fixes shifted to fixed UTC+8 local time and read the table back.

    ``path`` (default: a new folder under the checkpoint root) must not exist yet.
    """
    out = path or new_run_dir(spark, "localize_fixes")
    local_fixes(spark, folder).select(*LOCALIZED_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.schema(LOCALIZED_SCHEMA).parquet(out)


def user_day_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid fixes per user and local date."""
    return activity.user_day_counts(local_fixes(spark, folder))


def user_week_point_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid fixes per user and Monday-to-Sunday local week."""
    return activity.user_week_counts(local_fixes(spark, folder))


def top_active_users(spark: SparkSession, folder: str, min_points: int = 5,
                     k: int = 5) -> DataFrame:
    """Top users by local days with at least ``min_points`` fixes."""
    return activity.top_active_users(local_fixes(spark, folder), min_points, k)


def busy_weeks(spark: SparkSession, folder: str, more_than: int = 100) -> DataFrame:
    """Per user, local weeks with more than ``more_than`` fixes."""
    return activity.busy_weeks(local_fixes(spark, folder), more_than)


def longest_active_streak(spark: SparkSession, folder: str, min_points: int = 5) -> DataFrame:
    """Per user, the longest run of consecutive active local dates."""
    return activity.longest_active_streak(local_fixes(spark, folder), min_points)


def local_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes and distinct users per local hour."""
    return activity.local_hour_profile(local_fixes(spark, folder))


# Extremes -------------------------------------------------------------------

def southernmost_users(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top users by most southern latitude, with the first local date there."""
    return extremes.southernmost_users(local_fixes(spark, folder), k)


def daily_min_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Most southern latitude per user and local date."""
    return extremes.daily_min_latitude(local_fixes(spark, folder))


def daily_altitude_span(spark: SparkSession, folder: str) -> DataFrame:
    """Altitude range per user and local date, in feet and metres."""
    return extremes.daily_altitude_span(local_fixes(spark, folder))


def top_altitude_spans(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top users by largest one-day altitude range in metres."""
    return extremes.top_altitude_spans(local_fixes(spark, folder), k)


def user_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """All users ranked by active days, southernmost latitude and altitude range."""
    return extremes.user_rankings(local_fixes(spark, folder))


# Movement -------------------------------------------------------------------

def trajectory_legs(spark: SparkSession, folder: str,
                    radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Every leg between consecutive fixes of a user-day, with km and seconds."""
    return legs_of(spark, folder, radius_km).select(*movement.LEG_COLUMNS)


def leg_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Leg speeds with each day's first leg at 0 km/h."""
    return movement.leg_speeds(legs_of(spark, folder), "zero").select(*SPEED_COLUMNS)


def leg_speeds_measured(spark: SparkSession, folder: str) -> DataFrame:
    """Leg speeds with every leg measured."""
    return movement.leg_speeds(legs_of(spark, folder), "measured").select(*SPEED_COLUMNS)


def daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres of path per user and local date."""
    return day_moves(spark, folder).select("user_id", "local_date", "distance_km")


def farthest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the local date of greatest path length."""
    return farthest_day_with_distance(spark, folder).select("user_id", "local_date")


def farthest_day_with_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the local date of greatest path length and that length."""
    return movement.farthest_day(day_moves(spark, folder))


def total_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres over all legs of all users (Earth radius 6371 km)."""
    return movement.total_distance(day_moves(spark, folder))


def total_distance_r6373(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres over all legs with an Earth radius of 6373 km."""
    return movement.total_distance(day_moves(spark, folder, 6373.0))


def fastest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the top leg speed (first legs at 0) and its earliest local date."""
    return movement.fastest_day_of(day_moves(spark, folder))


def fastest_day_measured(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the top leg speed (all legs measured) and its earliest local date."""
    return movement.fastest_day_of(day_moves(spark, folder), measured=True)


def fastest_leg_per_user_day(spark: SparkSession, folder: str) -> DataFrame:
    """Top leg speed (first legs at 0) and leg count per user-day."""
    return day_moves(spark, folder).select(
        "user_id", "local_date", F.col("top_speed_kmh").alias("max_speed_kmh"), "legs")


def user_total_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: total km, days with a leg and number of legs."""
    return movement.user_totals(day_moves(spark, folder))


def top_users_by_distance(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Top users by total kilometres."""
    return movement.top_users_by_distance(day_moves(spark, folder), k)


def implausible_speed_legs(spark: SparkSession, folder: str, max_kmh: float = 1000.0) -> DataFrame:
    """Legs faster than ``max_kmh``, such as receiver glitches, for review."""
    legs = movement.real_legs(point_legs_of(spark, folder))
    return movement.implausible_speed_legs(legs, max_kmh).select(
        "user_id", "local_date", "ts_utc", "leg_index", "distance_km", "duration_s", "speed_kmh")


def recording_gaps(spark: SparkSession, folder: str, min_gap_s: int = 3600) -> DataFrame:
    """Pauses within a local day longer than ``min_gap_s`` seconds."""
    return movement.recording_gaps(movement.real_legs(point_legs_of(spark, folder)), min_gap_s)


def user_day_displacement(spark: SparkSession, folder: str) -> DataFrame:
    """Per user-day: path length against straight-line distance first to last fix."""
    return movement.user_day_displacement(movement.real_legs(point_legs_of(spark, folder)))


def dedupe_then_daily_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Kilometres and legs per user-day after removing exact repeated rows."""
    raw = quality.dedupe_fixes(read_gps_fixes(spark, folder))
    days = movement.day_leg_summary(movement.point_legs(localized_fixes(raw)))
    return days.select("user_id", "local_date", "distance_km", "legs")


# Summaries ------------------------------------------------------------------

def daily_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user-day: fixes, local time covered, km, altitude range, top speed."""
    return summaries.daily_user_summary(user_days(spark, folder))


def weekly_user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per user and local week: fixes, days, km and busy flag."""
    return summaries.weekly_user_summary(user_days(spark, folder))


def user_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per user combining activity, extremes and movement."""
    return summaries.user_activity_profile(user_days(spark, folder))


def daily_global_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per local date: users, fixes and kilometres over all users."""
    return summaries.daily_global_totals(user_days(spark, folder))


# Approximate answers ----------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per local date."""
    return approx.approx_daily_active_users(local_fixes(spark, folder))


def approx_active_days_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct local dates per user."""
    return approx.approx_active_days_per_user(local_fixes(spark, folder))


def approx_leg_speed_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of measured leg speed per user."""
    return approx.approx_leg_speed_quantiles(movement.real_legs(point_legs_of(spark, folder)))


def approx_daily_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of kilometres per user-day."""
    return approx.approx_daily_distance_quantiles(day_moves(spark, folder))


def approx_heavy_users(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all valid fixes."""
    return approx.approx_heavy_users(local_fixes(spark, folder), share)


# Data quality -----------------------------------------------------------------

def dedupe_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw fixes without exact repeats."""
    return quality.dedupe_fixes(read_gps_fixes(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against landed rows per upload batch."""
    return quality.batch_reconciliation(read_upload_batches(spark, folder),
                                        read_gps_fixes(spark, folder))


def serial_time_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Fixes whose serial day and text time disagree by more than a second."""
    return quality.serial_time_mismatch(read_gps_fixes(spark, folder))


def late_upload_report(spark: SparkSession, folder: str, min_delay_h: float = 720.0) -> DataFrame:
    """Batches that arrived more than ``min_delay_h`` hours after their last fix."""
    return quality.late_upload_report(read_gps_fixes(spark, folder), min_delay_h)


def client_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Data quality of fixes per uploading client software."""
    return quality.client_quality_summary(read_upload_batches(spark, folder),
                                          read_gps_fixes(spark, folder))


def user_upload_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: batches, landed fixes, local date span and last upload."""
    raw = read_gps_fixes(spark, folder)
    return quality.user_upload_summary(read_upload_batches(spark, folder), raw,
                                       localized_fixes(raw))


# Places ---------------------------------------------------------------------

def user_day_bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    """Per user-day, the latitude and longitude extent of usable fixes."""
    return movement.day_bounding_box(local_fixes(spark, folder))


def cell_stays(spark: SparkSession, folder: str, cell_deg: float = 0.005,
               min_stay_s: int = 600) -> DataFrame:
    """Stays of at least ``min_stay_s`` seconds in one ``cell_deg`` grid cell."""
    return movement.cell_stays(point_legs_of(spark, folder), cell_deg, min_stay_s)
