"""Approximate distinct counts, quantiles and heavy users.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
percentile digest), which are partially aggregated per task, so a heavy user
or a busy day costs one small sketch per task rather than all of its rows.
Where a group's distinct values are bounded (a user's dates), an exact
two-level count is cheaper than a sketch per group and is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.operators.movement import measured_speed_kmh

# Relative standard deviation for HyperLogLog++ counts.
DISTINCT_RSD = 0.01
# Percentile digest accuracy: rank error is about n / accuracy.
QUANTILE_ACCURACY = 10000
# Deciles reported for daily distances.
DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def approx_daily_active_users(local: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per local date."""
    return local.groupBy("local_date").agg(
        F.approx_count_distinct("user_id", rsd).alias("users_approx"))


def approx_active_days_per_user(local: DataFrame) -> DataFrame:
    """Distinct local dates per user, counted exactly in two levels.

    A HyperLogLog buffer costs about 12 KB per group at 1% error whatever the
    group's size, which across many users outweighs the user-day rows of an
    exact count: a user's distinct dates are bounded by the calendar.  The
    first level is a hash aggregate with a map-side step, so a heavy user's
    fixes collapse to one row per day and task before the shuffle.
    """
    return (local.groupBy("user_id", "local_date").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("days_approx")))


def approx_leg_speed_quantiles(legs: DataFrame,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per user: legs with elapsed time, and approximate median and 95th
    percentile of their measured speed."""
    timed = legs.where(F.col("duration_s") > 0).withColumn("speed_kmh", measured_speed_kmh())
    q = timed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("legs"),
        F.percentile_approx("speed_kmh", [0.5, 0.95], accuracy).alias("q"))
    return q.select("user_id", "legs", F.col("q")[0].alias("p50_kmh"),
                    F.col("q")[1].alias("p95_kmh"))


def approx_daily_distance_quantiles(daily: DataFrame, probabilities=None,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of km per user-day, one row per probability."""
    probs = list(probabilities or DECILES)
    q = daily.agg(F.percentile_approx("distance_km", probs, accuracy).alias("q"))
    p_values = F.array(*[F.lit(float(p)) for p in probs])
    return (q.select(F.posexplode("q").alias("i", "distance_km"))
            .select(F.element_at(p_values, F.col("i") + 1).alias("p"), "distance_km"))


def approx_heavy_users(local: DataFrame, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all fixes, with their fix counts.

    Per-user counts are partially aggregated per task and the total is a
    scalar subquery, so nothing is broadcast or cross-joined.  The counts are
    exact, which is within any approximation bound.
    """
    per_user = local.groupBy("user_id").agg(F.count(F.lit(1)).alias("fixes_approx"))
    total = per_user.select(F.sum("fixes_approx")).scalar()
    return per_user.where(F.col("fixes_approx") >= F.lit(share) * total)
