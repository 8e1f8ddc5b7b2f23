"""Extreme positions and altitudes: southernmost points and altitude ranges.

"Earliest date at the minimum" is a single aggregate over
``struct(latitude, date)``, which replaces a self-join of daily minima with
user minima and keeps partial aggregation for heavy users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackscope.functions.geo import FEET_TO_METRES
from trackscope.operators.activity import DAY_KEY
from trackscope.operators.ranking import global_row_number


def daily_min_latitude(local: DataFrame) -> DataFrame:
    """Most southern non-null latitude per user and local date."""
    return (local.where(F.col("latitude").isNotNull())
            .groupBy(*DAY_KEY).agg(F.min("latitude").alias("min_latitude")))


def southernmost(local: DataFrame) -> DataFrame:
    """Per user, the smallest latitude and the earliest local date it occurs on.

    Daily minima come first with a hash aggregate over the fixes; the
    struct-valued minimum then only sees one row per user-day.
    """
    best = (daily_min_latitude(local)
            .groupBy("user_id")
            .agg(F.min(F.struct(F.col("min_latitude").alias("latitude"), "local_date"))
                 .alias("best")))
    return best.select("user_id", F.col("best.latitude").alias("min_latitude"),
                       F.col("best.local_date").alias("first_date"))


def southernmost_users(local: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users reaching furthest south, ties by smaller user id."""
    return southernmost(local).orderBy(F.asc("min_latitude"), F.asc("user_id")).limit(k)


def daily_altitude_span(local: DataFrame) -> DataFrame:
    """Lowest and highest non-null altitude (feet) per user-day, and the range in metres.

    Sentinel altitudes such as -777 are kept as recorded.
    """
    days = local.groupBy(*DAY_KEY).agg(
        F.min("altitude").alias("min_alt_ft"), F.max("altitude").alias("max_alt_ft"))
    return days.withColumn(
        "span_m", (F.col("max_alt_ft") - F.col("min_alt_ft")) * F.lit(FEET_TO_METRES))


def max_altitude_span(local: DataFrame) -> DataFrame:
    """Per user, the largest one-day altitude range in metres (null if no altitude)."""
    spans = (local.groupBy(*DAY_KEY)
             .agg((F.max("altitude") - F.min("altitude")).alias("span_ft")))
    return spans.groupBy("user_id").agg(
        (F.max("span_ft") * F.lit(FEET_TO_METRES)).alias("max_span_m"))


def top_altitude_spans(local: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the largest one-day altitude range, nulls last."""
    return (max_altitude_span(local)
            .orderBy(F.desc_nulls_last("max_span_m"), F.asc("user_id")).limit(k))


def user_rankings(local: DataFrame, min_points: int = 5) -> DataFrame:
    """Every user ranked 1..n by active days, southernmost latitude and altitude range.

    Ranks have no gaps and no ties (ties go to the smaller user id); missing
    latitudes and spans rank last.  The per-user table is computed once and
    exploded into three keyed rows per user, ``(kind, missing, value)`` with
    every ordering written ascending, so a single :func:`global_row_number`
    pass ranks all three without any task seeing every user.
    """
    per_day = local.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.min("latitude").alias("day_min_lat"),
        (F.max("altitude") - F.min("altitude")).alias("span_ft"))
    per_user = per_day.groupBy("user_id").agg(
        F.count(F.when(F.col("fixes") >= min_points, True)).alias("active_days"),
        F.min("day_min_lat").alias("min_latitude"),
        (F.max("span_ft") * F.lit(FEET_TO_METRES)).alias("max_span_m"))

    def key(kind: int, missing, value):
        return F.struct(F.lit(kind).alias("kind"), missing.alias("missing"),
                        value.cast("double").alias("value"))

    keys = F.array(
        key(0, F.lit(False), -F.col("active_days")),
        key(1, F.col("min_latitude").isNull(), F.col("min_latitude")),
        key(2, F.col("max_span_m").isNull(), -F.col("max_span_m")))
    long = per_user.select("user_id", "active_days", "min_latitude", "max_span_m",
                           F.explode(keys).alias("k")).select("*", "k.*").drop("k")
    ranked = global_row_number(
        long, [F.asc("kind"), F.asc("missing"), F.asc("value"), F.asc("user_id")], "rank",
        restart_by="kind")

    def rank_of(kind: int, name: str):
        return F.max(F.when(F.col("kind") == kind, F.col("rank"))).alias(name)

    return ranked.groupBy("user_id").agg(
        F.first("active_days").alias("active_days"), rank_of(0, "active_rank"),
        F.first("min_latitude").alias("min_latitude"), rank_of(1, "south_rank"),
        F.first("max_span_m").alias("max_span_m"), rank_of(2, "span_rank"))
