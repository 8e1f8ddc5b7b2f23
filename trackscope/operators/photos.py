"""Where photos without a position were taken, from their users' tracks around that time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackscope.functions.timecols import epoch_seconds
from trackscope.operators.heatmap import on_map

USER_DAY = ["user_id", "day"]


def longitude_between(start: Column, end: Column, share: Column) -> Column:
    """The longitude at ``share`` of the short way from ``start`` to ``end``."""
    way = end - start
    way = F.when(way > 180, way - 360).when(way < -180, way + 360).otherwise(way)
    found = start + share * way
    return F.when(found > 180, found - 360).when(found < -180, found + 360).otherwise(found)


def geotag_photos(photos: DataFrame, fixes: DataFrame, max_gap_s: int) -> DataFrame:
    """Add latitude, longitude and ``gap_s`` to ``photos`` (user_id, taken_utc and other columns).

    A photo lies between its user's last fix before it and first fix after it,
    evenly in time, if these are at most ``max_gap_s`` apart; otherwise its position
    is null.  Of fixes at one time the smallest latitude, then longitude counts.

    Fixes are searched within the photo's own day.  Where that has none before (or
    after) it, the last (or first) fix of the nearest other day is the one, so a
    user's whole history never has to be sorted by one task.
    """
    points = (on_map(fixes).groupBy("user_id", "ts_utc").agg(F.min(F.struct("latitude", "longitude")).alias("at"))
              .select("user_id", F.col("ts_utc").cast("date").alias("day"), F.col("ts_utc").alias("now"),
                      F.struct("ts_utc", "at.latitude", "at.longitude").alias("fix")))
    taken = photos.select("user_id", F.col("taken_utc").cast("date").alias("day"), F.col("taken_utc").alias("now"),
                          F.struct(*photos.columns).alias("photo"))
    # Fixes come before photos of the same time.  The next fix is looked up with ``lead``, as
    # a frame up to the last row is gone through again for every row.
    in_day = Window.partitionBy(*USER_DAY).orderBy("now", F.col("photo").isNotNull())
    next_fix = F.expr("lead(fix) ignore nulls over (partition by user_id, day order by `now`, photo is not null)")
    found = (points.unionByName(taken, allowMissingColumns=True)
             .withColumn("before", F.last("fix", True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("next", next_fix).where(F.col("photo").isNotNull())
             .withColumn("after", F.when(F.col("before.ts_utc") == F.col("now"), F.col("before")).otherwise(F.col("next"))))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = (points.select(*USER_DAY, "fix").unionByName(taken.select(*USER_DAY), allowMissingColumns=True)
            .groupBy(*USER_DAY).agg(F.min("fix").alias("first"), F.max("fix").alias("last"))
            .select(*USER_DAY,
                    F.last("last", True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                    F.expr("lead(first) ignore nulls over (partition by user_id order by day)").alias("later")))
    placed = found.join(days, USER_DAY, "left").select(
        "photo", "now", F.coalesce("before", "earlier").alias("a"), F.coalesce("after", "later").alias("b"))
    gap = epoch_seconds(F.col("b.ts_utc")) - epoch_seconds(F.col("a.ts_utc"))
    share = F.when(F.col("gap_s") > 0, (epoch_seconds(F.col("now")) - epoch_seconds(F.col("a.ts_utc"))) / F.col("gap_s")
                   ).otherwise(0.0)
    near = F.col("gap_s") <= max_gap_s
    latitude = F.col("a.latitude") + share * (F.col("b.latitude") - F.col("a.latitude"))
    return placed.withColumn("gap_s", gap.cast("long")).select(
        "photo.*", F.when(near, latitude).alias("latitude"),
        F.when(near, longitude_between(F.col("a.longitude"), F.col("b.longitude"), share)).alias("longitude"), "gap_s")
