"""How often users record: fixes per day, week and hour, and active streaks.

All counts are two-level aggregations.  The first level runs a partial
(map-side) aggregate, so a heavy user or a heavy day is collapsed to one row
per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.functions.timecols import week_index, week_start

DAY_KEY = ["user_id", "local_date"]


def user_day_counts(local: DataFrame) -> DataFrame:
    """Fixes per user and local date, repeats and any coordinates included."""
    return local.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("fixes"))


def user_week_counts(local: DataFrame) -> DataFrame:
    """Fixes per user and Monday-to-Sunday local week, with the week's Monday."""
    weeks = (local.withColumn("week_index", week_index(F.col("local_date")))
             .groupBy("user_id", "week_index").agg(F.count(F.lit(1)).alias("fixes")))
    return weeks.select("user_id", "week_index",
                        week_start(F.col("week_index")).alias("week_start"), "fixes")


def most_active(day_counts: DataFrame, min_points: int = 5, k: int = 5) -> DataFrame:
    """The ``k`` users with the most days of at least ``min_points`` fixes, ties by smaller user id.

    ``orderBy`` next to ``limit`` plans a per-partition top-k
    (``TakeOrderedAndProject``) instead of a full sort.
    """
    active = (day_counts.where(F.col("fixes") >= min_points)
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("active_days")))
    return active.orderBy(F.desc("active_days"), F.asc("user_id")).limit(k)


def top_active_users(local: DataFrame, min_points: int = 5, k: int = 5) -> DataFrame:
    """:func:`most_active` of localized fixes."""
    return most_active(user_day_counts(local), min_points, k)


def busy_weeks(local: DataFrame, more_than: int = 100) -> DataFrame:
    """Per user, the number of local weeks with strictly more than ``more_than`` fixes."""
    return (user_week_counts(local).where(F.col("fixes") > more_than)
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("busy_weeks")))


def longest_active_streak(local: DataFrame, min_points: int = 5) -> DataFrame:
    """Per user, the longest run of consecutive active local dates.

    Gaps and islands: consecutive dates share ``day_number - row_number``.  The
    window sees one row per active user-day, so its partitions are bounded by
    the calendar, not by how many fixes a heavy user records.
    """
    active = user_day_counts(local).where(F.col("fixes") >= min_points).select(*DAY_KEY)
    by_user = Window.partitionBy("user_id").orderBy("local_date")
    islands = active.withColumn(
        "island", F.unix_date("local_date") - F.row_number().over(by_user))
    runs = islands.groupBy("user_id", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("local_date").alias("start"))
    best = runs.groupBy("user_id").agg(
        F.max(F.struct(F.col("length"), (-F.unix_date("start")).alias("neg_start"))).alias("best"))
    return best.select(
        "user_id",
        F.col("best.length").alias("longest_streak"),
        F.date_from_unix_date(-F.col("best.neg_start")).alias("streak_start"))


def local_hour_profile(local: DataFrame) -> DataFrame:
    """Fixes and distinct users per local hour of the day (0-23)."""
    per_user = (local.withColumn("local_hour", F.substring("local_time", 1, 2).cast("int"))
                .groupBy("local_hour", "user_id").agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("local_hour").agg(
        F.sum("n").alias("fixes"), F.count(F.lit(1)).alias("users"))
