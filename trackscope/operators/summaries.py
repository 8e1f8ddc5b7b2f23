"""Combined per-day, per-week and per-user summaries.

Each summary is built from one user-day table computed in a single pass:
fix statistics and legs come from the same distinct-point aggregate and the
same user-day window.  Weekly and per-user rows are further aggregates of
that table, which is at most one row per user and day however many fixes a
day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.functions.geo import EARTH_RADIUS_KM, FEET_TO_METRES, haversine_km
from trackscope.functions.timecols import (
    LOCAL_OFFSET_HOURS,
    epoch_seconds,
    local_clock_text,
    shift_hours,
    week_index,
    week_start,
)
from trackscope.operators.activity import DAY_KEY


def user_day_table(local: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """One row per user-day with a valid fix, from a single pass over the fixes.

    Columns: fixes, first_time, last_time, min_latitude, min_alt_ft,
    max_alt_ft, and distance_km, legs and top_speed_kmh (first leg of the day
    at speed 0), which are null when the day has no leg.

    Fixes are collapsed into distinct points (copies counted, altitude range
    kept) by a hash aggregate with a map-side step; points without both
    coordinates stay in the table for the fix statistics.  One window per
    user-day then pairs each point that has coordinates with the last earlier
    point that has them, so fix statistics and legs come from one scan and one
    shuffle.
    """
    points = local.groupBy(*DAY_KEY, "ts_utc", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("altitude").alias("min_alt"), F.max("altitude").alias("max_alt"))
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order = Window.partitionBy(*DAY_KEY).orderBy("ts_utc", "latitude", "longitude")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(placed, F.struct("ts_utc", "latitude", "longitude")),
                  ignorenulls=True).over(earlier)
    paired = points.select(
        "*", placed.alias("placed"), prev.alias("prev"),
        F.coalesce(F.sum(F.when(placed, F.col("copies"))).over(earlier), F.lit(0))
        .alias("position"))
    leg = F.col("placed") & F.col("prev").isNotNull()
    km = F.when(leg, haversine_km(F.col("prev.latitude"), F.col("prev.longitude"),
                                  F.col("latitude"), F.col("longitude"), radius_km))
    seconds = epoch_seconds(F.col("ts_utc")) - epoch_seconds(F.col("prev.ts_utc"))
    speed = F.when(leg & (seconds != 0) & (F.col("position") != 1),
                   km / (seconds / 3600.0))
    days = paired.groupBy(*DAY_KEY).agg(
        F.sum("copies").alias("fixes"),
        F.min("ts_utc").alias("first_ts"), F.max("ts_utc").alias("last_ts"),
        F.min("latitude").alias("min_latitude"),
        F.min("min_alt").alias("min_alt_ft"), F.max("max_alt").alias("max_alt_ft"),
        F.sum(F.when(F.col("placed"), F.col("copies"))).alias("placed_fixes"),
        F.sum(km).alias("km"), F.max(speed).alias("speed"))
    has_legs = F.col("placed_fixes") >= 2
    return days.select(
        *DAY_KEY, "fixes",
        local_clock_text(shift_hours(F.col("first_ts"), LOCAL_OFFSET_HOURS)).alias("first_time"),
        local_clock_text(shift_hours(F.col("last_ts"), LOCAL_OFFSET_HOURS)).alias("last_time"),
        "min_latitude", "min_alt_ft", "max_alt_ft",
        F.when(has_legs, F.coalesce(F.col("km"), F.lit(0.0))).alias("distance_km"),
        F.when(has_legs, F.col("placed_fixes") - 1).alias("legs"),
        F.when(has_legs, F.coalesce(F.col("speed"), F.lit(0.0))).alias("top_speed_kmh"))


def _span_m(max_col: str = "max_alt_ft", min_col: str = "min_alt_ft"):
    return (F.col(max_col) - F.col(min_col)) * F.lit(FEET_TO_METRES)


def daily_user_summary(days: DataFrame) -> DataFrame:
    """Per user-day: fixes, first and last local time, km (0.0 without legs),
    altitude range in metres and top leg speed (null without legs)."""
    return days.select(
        *DAY_KEY, "fixes", "first_time", "last_time",
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
        _span_m().alias("span_m"), "top_speed_kmh")


def weekly_user_summary(days: DataFrame, more_than: int = 100) -> DataFrame:
    """Per user and Monday week: fixes, local days, km and whether it is busy."""
    weeks = (days.withColumn("week_index", week_index(F.col("local_date")))
             .groupBy("user_id", "week_index").agg(
                 F.sum("fixes").alias("fixes"),
                 F.count(F.lit(1)).alias("local_days"),
                 F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km")))
    return weeks.select(
        "user_id", "week_index", week_start(F.col("week_index")).alias("week_start"),
        "fixes", "local_days", "distance_km", (F.col("fixes") > more_than).alias("busy"))


def user_activity_profile(days: DataFrame, min_points: int = 5,
                          more_than: int = 100) -> DataFrame:
    """One row per user: fixes, local days, active days, busy weeks, southernmost
    latitude, largest daily altitude range, total km and top leg speed."""
    weeks = (days.withColumn("week_index", week_index(F.col("local_date")))
             .groupBy("user_id", "week_index").agg(
                 F.sum("fixes").alias("fixes"),
                 F.count(F.lit(1)).alias("local_days"),
                 F.count(F.when(F.col("fixes") >= min_points, True)).alias("active_days"),
                 F.min("min_latitude").alias("min_latitude"),
                 F.max(F.col("max_alt_ft") - F.col("min_alt_ft")).alias("span_ft"),
                 F.sum("distance_km").alias("distance_km"),
                 F.max("top_speed_kmh").alias("top_speed_kmh")))
    return weeks.groupBy("user_id").agg(
        F.sum("fixes").alias("fixes"),
        F.sum("local_days").alias("local_days"),
        F.sum("active_days").alias("active_days"),
        F.count(F.when(F.col("fixes") > more_than, True)).alias("busy_weeks"),
        F.min("min_latitude").alias("min_latitude"),
        (F.max("span_ft") * F.lit(FEET_TO_METRES)).alias("max_span_m"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"),
        F.max("top_speed_kmh").alias("top_speed_kmh"))


def daily_global_totals(days: DataFrame) -> DataFrame:
    """Per local date over all users: users with a fix, fixes and km (0.0 if none)."""
    return days.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("fixes").alias("fixes"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"))
