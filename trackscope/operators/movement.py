"""Trajectories: legs between consecutive fixes, distances and speeds.

A trajectory is one user's fixes on one local date in time order.  Identical
fixes are first collapsed into distinct points with a copy count (a hash
aggregate that combines map-side), then a single window partitioned by
``(user_id, local_date)`` pairs consecutive points: a partition holds at most
one day of one user, so even the heaviest user is spread over as many tasks
as it has days, and a group of repeated rows never travels as rows.  Daily
aggregates key on the same columns, which lets Spark reuse the window's
shuffle; per-user answers are struct-valued max/min aggregates over per-day
rows.  Only the row-level leg listing regenerates the zero-length legs
between copies, in bounded chunks spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.functions.geo import EARTH_RADIUS_KM, haversine_km
from trackscope.functions.timecols import epoch_seconds
from trackscope.operators.activity import DAY_KEY
from trackscope.operators.ranking import shuffle_partitions
from trackscope.plans.workspace import stage

LEG_COLUMNS = [
    "user_id", "local_date", "leg_index", "ts_utc", "latitude", "longitude",
    "prev_latitude", "prev_longitude", "distance_km", "duration_s",
]

FIRST_LEG_MODES = ("zero", "measured")


# Zero-length legs between copies of one fix are generated in chunks of at most
# this many rows, each chunk in its own task.
COPY_CHUNK_ROWS = 1 << 20


def distinct_points(local: DataFrame) -> DataFrame:
    """Distinct fixes with both coordinates per user-day, with a ``copies`` count.

    A hash aggregate with a map-side step: a group of repeated rows collapses
    inside each task before the shuffle.
    """
    return (local.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(*DAY_KEY, "ts_utc", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("copies")))


def legs_between_points(points: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Each distinct point with the leg that reaches its first copy.

    ``points`` has the day key, ``ts_utc``, ``latitude``, ``longitude`` and
    ``copies``, one row per distinct fix.  The window orders the points of
    each user-day by time, latitude and longitude and adds ``position``
    (0-based index of the point's first copy in leg order) and ``prev_*``,
    ``distance_km``, ``duration_s`` of the leg ending there (null for the
    day's first point).
    """
    order = Window.partitionBy(*DAY_KEY).orderBy("ts_utc", "latitude", "longitude")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    paired = points.select(
        "*",
        (F.sum("copies").over(running) - F.col("copies")).alias("position"),
        F.lag("ts_utc").over(order).alias("prev_ts_utc"),
        F.lag("latitude").over(order).alias("prev_latitude"),
        F.lag("longitude").over(order).alias("prev_longitude"))
    # The clamp inside the haversine would turn a missing predecessor into half
    # the globe, so the first point of a day gets no distance at all.
    return paired.withColumns({
        "distance_km": F.when(F.col("prev_ts_utc").isNotNull(), haversine_km(
            F.col("prev_latitude"), F.col("prev_longitude"),
            F.col("latitude"), F.col("longitude"), radius_km)),
        "duration_s": epoch_seconds(F.col("ts_utc")) - epoch_seconds(F.col("prev_ts_utc")),
    })


def point_legs(local: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """:func:`legs_between_points` of :func:`distinct_points`."""
    return legs_between_points(distinct_points(local), radius_km)


def day_leg_summary(points: DataFrame) -> DataFrame:
    """Per user-day with a leg: legs, km, top speed (first leg 0) and top measured speed.

    Computed from :func:`legs_between_points` rows without expanding repeated
    fixes: their legs add to the count but have no length, no duration and
    speed 0.
    """
    measured = F.when(F.col("duration_s") != 0,
                      F.col("distance_km") / (F.col("duration_s") / 3600.0))
    zero_first = F.when(F.col("position") != 1, measured)
    days = points.groupBy(*DAY_KEY).agg(
        (F.sum("copies") - 1).alias("legs"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.coalesce(F.max(zero_first), F.lit(0.0)).alias("top_speed_kmh"),
        F.coalesce(F.max(measured), F.lit(0.0)).alias("top_speed_measured_kmh"))
    return days.where(F.col("legs") >= 1)


def _copy_legs(points: DataFrame) -> DataFrame:
    """The zero-length legs from each repeated fix to its next copy.

    A point with ``copies`` = m yields m - 1 legs.  They are first described as
    chunks of at most :data:`COPY_CHUNK_ROWS` legs, the chunks are spread over
    tasks by a shuffle of the (few) chunk rows, and only then expanded, so no
    task generates more than one chunk's worth of a hot group.
    """
    parts = shuffle_partitions(points.sparkSession)
    repeated = points.where(F.col("copies") > 1)
    chunks = repeated.select(
        *DAY_KEY, "ts_utc", "latitude", "longitude", "position", "copies",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 2) / COPY_CHUNK_ROWS)
                             .cast("int"))).alias("chunk"))
    spread = chunks.repartition(parts, *DAY_KEY, "ts_utc", "chunk")
    first = (F.col("position") + 1 + F.col("chunk") * COPY_CHUNK_ROWS).cast("int")
    last = F.least(F.col("position") + F.col("copies") - 1,
                   first + (COPY_CHUNK_ROWS - 1)).cast("int")
    return spread.select(
        *DAY_KEY, F.explode(F.sequence(first, last)).alias("leg_index"),
        "ts_utc", "latitude", "longitude",
        F.col("latitude").alias("prev_latitude"), F.col("longitude").alias("prev_longitude"),
        F.lit(0.0).alias("distance_km"), F.lit(0).cast("bigint").alias("duration_s"),
        F.col("ts_utc").alias("prev_ts_utc"))


def trajectory_legs(local: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """One row per leg, described by its end fix.

    Fixes without both coordinates are dropped first; the rest are ordered by
    ``ts_utc``, latitude and longitude within each user-day, and every fix
    after the first pairs with its predecessor.  Legs never cross local
    midnight and bridge any gap within a day.  Columns: :data:`LEG_COLUMNS`
    plus ``prev_ts_utc``.  ``leg_index`` counts 1, 2, ... within the user-day;
    ``duration_s`` is whole seconds and never negative.  Repeated fixes give
    zero-length, zero-duration legs (see :func:`point_legs`).

    The legs between distinct points are written once, as both the real legs and
    those between copies come from them.
    """
    points = stage(point_legs(local, radius_km), "point_legs")
    moves = points.where(F.col("position") >= 1).select(
        *DAY_KEY, F.col("position").cast("int").alias("leg_index"), "ts_utc", "latitude",
        "longitude", "prev_latitude", "prev_longitude", "distance_km", "duration_s",
        "prev_ts_utc")
    return moves.unionByName(_copy_legs(points))


def real_legs(points: DataFrame) -> DataFrame:
    """Legs between distinct points (from :func:`legs_between_points`), with ``leg_index``.

    Legs between copies of one fix are left out: they have no length, no
    duration and speed 0, so row-level answers that only concern moving or
    timed legs need not generate them.
    """
    return points.where(F.col("position") >= 1).withColumn(
        "leg_index", F.col("position").cast("int"))


def fastest_day_of(days: DataFrame, measured: bool = False) -> DataFrame:
    """Per user, the top leg speed and its earliest date from :func:`day_leg_summary` rows."""
    column = "top_speed_measured_kmh" if measured else "top_speed_kmh"
    return _earliest_day_of_max(days.select("user_id", "local_date",
                                            F.col(column).alias("speed_kmh")), "speed_kmh")


def user_totals(days: DataFrame) -> DataFrame:
    """Per user with a leg: total km, days with a leg and legs, from per-day rows."""
    return days.groupBy("user_id").agg(
        F.sum("distance_km").alias("total_km"),
        F.count(F.lit(1)).alias("travel_days"),
        F.sum("legs").alias("legs"))


def measured_speed_kmh(distance_km: str = "distance_km", duration_s: str = "duration_s"):
    """Kilometres per hour of a leg, 0 when no time elapsed."""
    return F.when(F.col(duration_s) != 0,
                  F.col(distance_km) / (F.col(duration_s) / 3600.0)).otherwise(F.lit(0.0))


def leg_speeds(legs: DataFrame, first_leg: str = "zero") -> DataFrame:
    """Add ``speed_kmh`` to legs.

    ``first_leg="zero"`` gives the first leg of every user-day a speed of 0,
    the report's long-standing convention; ``"measured"`` measures it like
    any other leg.
    A zero-duration leg always has speed 0 and still counts as distance.
    """
    if first_leg not in FIRST_LEG_MODES:
        raise ValueError(f"first_leg must be one of {FIRST_LEG_MODES}, got {first_leg!r}")
    speed = measured_speed_kmh()
    if first_leg == "zero":
        speed = F.when(F.col("leg_index") == 1, F.lit(0.0)).otherwise(speed)
    return legs.withColumn("speed_kmh", speed)


def daily_distance(legs: DataFrame) -> DataFrame:
    """Path length in km per user-day that has a leg, with its leg count."""
    return legs.groupBy(*DAY_KEY).agg(
        F.sum("distance_km").alias("distance_km"), F.count(F.lit(1)).alias("legs"))


def _earliest_day_of_max(per_day: DataFrame, value: str) -> DataFrame:
    """Per user, the largest ``value`` and the earliest date holding it."""
    best = per_day.groupBy("user_id").agg(
        F.max(F.struct(F.col(value), (-F.unix_date("local_date")).alias("neg_day"))).alias("best"))
    return best.select(
        "user_id", F.date_from_unix_date(-F.col("best.neg_day")).alias("local_date"),
        F.col(f"best.{value}").alias(value))


def farthest_day(daily: DataFrame) -> DataFrame:
    """Per user, the local date of greatest path length (ties: earliest) and that distance."""
    return _earliest_day_of_max(daily, "distance_km")


def total_distance(legs: DataFrame) -> DataFrame:
    """One row, ``total_km``: the sum of ``distance_km`` over legs or per-day rows; null if none."""
    return legs.agg(F.sum("distance_km").alias("total_km"))


def fastest_leg_per_day(speeds: DataFrame) -> DataFrame:
    """Top leg speed and number of legs per user-day."""
    return speeds.groupBy(*DAY_KEY).agg(
        F.max("speed_kmh").alias("max_speed_kmh"), F.count(F.lit(1)).alias("legs"))


def fastest_day(speeds: DataFrame) -> DataFrame:
    """Per user, the top single-leg speed and the earliest local date it occurred on."""
    per_day = fastest_leg_per_day(speeds).withColumnRenamed("max_speed_kmh", "speed_kmh")
    return _earliest_day_of_max(per_day, "speed_kmh")


def user_total_distance(legs: DataFrame) -> DataFrame:
    """Per user with a leg: total km, days with a leg, and number of legs."""
    return user_totals(daily_distance(legs))


def top_users_by_distance(days: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` users with the most kilometres, ties by smaller user id.

    ``days`` holds ``distance_km`` per user-day (:func:`daily_distance` or
    :func:`day_leg_summary`).
    """
    return (days.groupBy("user_id").agg(F.sum("distance_km").alias("total_km"))
            .orderBy(F.desc("total_km"), F.asc("user_id")).limit(k))


def implausible_speed_legs(legs: DataFrame, max_kmh: float) -> DataFrame:
    """Legs with elapsed time whose measured speed is strictly above ``max_kmh``."""
    timed = legs.where(F.col("duration_s") > 0).withColumn("speed_kmh", measured_speed_kmh())
    return timed.where(F.col("speed_kmh") > max_kmh)


def recording_gaps(legs: DataFrame, min_gap_s: int) -> DataFrame:
    """Legs whose elapsed time is strictly above ``min_gap_s`` seconds."""
    return legs.where(F.col("duration_s") > min_gap_s).select(
        *DAY_KEY, F.col("prev_ts_utc").alias("gap_start"), F.col("ts_utc").alias("gap_end"),
        F.col("duration_s").alias("gap_s"), "distance_km")


def user_day_displacement(legs: DataFrame, radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """Per user-day: path length, straight-line distance first-to-last fix, and their ratio.

    ``legs`` may be row-level legs or :func:`real_legs`; zero-length legs
    between copies change neither end nor length.
    """
    days = legs.groupBy(*DAY_KEY).agg(
        F.sum("distance_km").alias("path_km"),
        F.min_by(F.struct(F.col("prev_latitude").alias("lat"),
                          F.col("prev_longitude").alias("lon")), "leg_index").alias("first"),
        F.max_by(F.struct(F.col("latitude").alias("lat"),
                          F.col("longitude").alias("lon")), "leg_index").alias("last"))
    direct = haversine_km(F.col("first.lat"), F.col("first.lon"),
                          F.col("last.lat"), F.col("last.lon"), radius_km)
    return days.select(
        *DAY_KEY, "path_km", direct.alias("direct_km"),
        F.when(F.col("path_km") != 0, direct / F.col("path_km")).alias("straightness"))


def day_bounding_box(local: DataFrame) -> DataFrame:
    """Per user-day with a usable fix: latitude and longitude extent and fix count."""
    usable = local.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return usable.groupBy(*DAY_KEY).agg(
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
        F.count(F.lit(1)).alias("fixes"))


def cell_stays(points: DataFrame, cell_deg: float = 0.005, min_stay_s: int = 600) -> DataFrame:
    """Stays: runs of consecutive fixes of a user-day inside one grid cell.

    ``points`` comes from :func:`legs_between_points`.  Cells are
    ``cell_deg`` degrees square, numbered ``floor(latitude / cell_deg)`` and
    ``floor(longitude / cell_deg)``.  A visit starts at a day's first fix and
    whenever a fix is in another cell than the fix before it; a visit lasting
    at least ``min_stay_s`` seconds from its first to its last fix is a stay.
    The visit numbering reuses the legs window's partitioning and order, so it
    adds no shuffle.
    """
    def cell(col: str):
        return F.floor(F.col(col) / cell_deg)

    order = Window.partitionBy(*DAY_KEY).orderBy("ts_utc", "latitude", "longitude")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = (F.col("prev_ts_utc").isNull() | (cell("latitude") != cell("prev_latitude"))
             | (cell("longitude") != cell("prev_longitude")))
    visits = points.withColumn("visit", F.sum(moved.cast("int")).over(running))
    stays = visits.groupBy(*DAY_KEY, "visit").agg(
        F.first(cell("latitude")).alias("cell_lat"),
        F.first(cell("longitude")).alias("cell_lon"),
        F.min("ts_utc").alias("arrived_utc"), F.max("ts_utc").alias("left_utc"),
        F.sum("copies").alias("fixes"))
    stay_s = epoch_seconds(F.col("left_utc")) - epoch_seconds(F.col("arrived_utc"))
    return (stays.withColumn("stay_s", stay_s).where(F.col("stay_s") >= min_stay_s)
            .select(*DAY_KEY, F.col("cell_lat").cast("bigint").alias("cell_lat"),
                    F.col("cell_lon").cast("bigint").alias("cell_lon"), "arrived_utc",
                    "left_utc", "stay_s", "fixes"))
