"""Trips: a user's fixes split at recording pauses instead of at midnight.

Each user-day is split on its own, so a heavy user is spread over as many tasks as
there are days.  Only the first and last piece of a day can go on in another one;
those few are put together per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.functions.geo import haversine_km
from trackscope.functions.timecols import epoch_seconds
from trackscope.operators.localize import positioned
from trackscope.plans.workspace import stage

POINT = ["ts_utc", "latitude", "longitude"]


def seconds_between(start: Column, end: Column) -> Column:
    return epoch_seconds(end["ts_utc"]) - epoch_seconds(start["ts_utc"])


def km_between(start: Column, end: Column) -> Column:
    return haversine_km(start["latitude"], start["longitude"], end["latitude"], end["longitude"])


def _joined(pieces: DataFrame, keys: list[str], max_pause_s: float) -> DataFrame:
    """Put pieces of a group together where the pause between them is short enough.

    A piece has its first and last point, its fixes and kilometres; ``piece`` counts
    what is left in the group.
    """
    order = Window.partitionBy(*keys).orderBy("first")
    before = F.lag("last").over(order)
    follows = seconds_between(F.col("before"), F.col("first")) <= max_pause_s
    # Kilometres of the step that leads to a piece belong to the trip if it follows.
    linked = pieces.withColumn("before", before).withColumn("follows", F.coalesce(follows, F.lit(False)))
    km = F.when(F.col("follows"), km_between(F.col("before"), F.col("first"))).otherwise(0.0)
    starts = F.sum((~F.col("follows")).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (linked.withColumn("piece", starts).groupBy(*keys, "piece")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("fixes").alias("fixes"),
                 F.sum(F.col("distance_km") + km).alias("distance_km")))


def user_trips(fixes: DataFrame, max_pause_min: float) -> DataFrame:
    """One row per trip: a fix more than ``max_pause_min`` after the one before starts a new one.

    ``fixes`` are valid fixes; those without a position are left out, repeated rows
    count each time.  A trip's distance runs over its consecutive fixes by time,
    latitude and longitude; a trip without duration has no mean speed.
    """
    day = ["user_id", "day"]
    point = F.struct(*POINT)
    points = (positioned(fixes).groupBy("user_id", F.to_date("ts_utc").alias("day"), *POINT)
              .agg(F.count("*").alias("fixes"))
              .select(*day, point.alias("first"), point.alias("last"), "fixes", F.lit(0.0).alias("distance_km")))
    # Written once, as both the inner pieces and those at the ends of days come from them.
    pieces = stage(_joined(points, day, 60 * max_pause_min).withColumn(
        "pieces", F.max("piece").over(Window.partitionBy(*day))), "trip_pieces")
    inner = (F.col("piece") > 1) & (F.col("piece") < F.col("pieces"))
    columns = ["user_id", "first", "last", "fixes", "distance_km"]
    trips = (pieces.where(inner).select(*columns)
             .union(_joined(pieces.where(~inner), ["user_id"], 60 * max_pause_min).select(*columns)))
    duration = seconds_between(F.col("first"), F.col("last"))
    return trips.select(
        "user_id", F.col("first.ts_utc").alias("start_utc"), F.col("last.ts_utc").alias("end_utc"), "fixes",
        duration.alias("duration_s"), "distance_km",
        F.when(duration > 0, F.col("distance_km") / (duration / 3600)).alias("mean_kmh"),
        F.col("first.latitude").alias("start_latitude"), F.col("first.longitude").alias("start_longitude"),
        F.col("last.latitude").alias("end_latitude"), F.col("last.longitude").alias("end_longitude"))
