"""Jobs that follow users between places: stays, places, trips, areas and the tracks behind them.

Each job takes a Spark session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackscope.operators import areas, glitches, heatmap, places, trips, uploads
from trackscope.operators.localize import localized_fixes, valid_fixes
from trackscope.plans.workspace import new_run_dir
from trackscope.sources.tables import read_gps_fixes, read_logger_fixes

CLEAN_COLUMNS = ["user_id", "batch_id", "latitude", "longitude", "altitude", "ts_utc"]
CLEAN_SCHEMA = ("user_id bigint, batch_id bigint, latitude double, longitude double, altitude double, "
                "ts_utc timestamp_ntz, glitch boolean")


def stay_points(spark: SparkSession, folder: str, radius_m: float = 200, min_minutes: float = 20) -> DataFrame:
    """Per user and local date, stays of ``min_minutes`` or more within ``radius_m`` of one spot."""
    return places.stay_points(localized_fixes(read_logger_fixes(spark, folder)), radius_m, min_minutes)


def user_places(spark: SparkSession, folder: str, within_m: float = 250) -> DataFrame:
    """The places that each user's stays form, such as home and work."""
    return places.user_places(stay_points(spark, folder), within_m)


def place_journeys(spark: SparkSession, folder: str, within_m: float = 250, max_hours: float = 6) -> DataFrame:
    """How each user moves between their places, such as commutes: how often and how long."""
    return places.place_journeys(stay_points(spark, folder), within_m, max_hours)


def heatmap_tiles(spark: SparkSession, folder: str, max_zoom: int = 14) -> DataFrame:
    """Fixes and users per map tile at every zoom level up to ``max_zoom``."""
    return heatmap.heatmap_tiles(valid_fixes(read_gps_fixes(spark, folder)), max_zoom)


def user_trips(spark: SparkSession, folder: str, max_pause_min: float = 20) -> DataFrame:
    """Each user's fixes as trips between recording pauses of more than ``max_pause_min``."""
    return trips.user_trips(valid_fixes(read_gps_fixes(spark, folder)), max_pause_min)


def activity_areas(spark: SparkSession, folder: str, min_fixes: int = 100) -> DataFrame:
    """Connected areas of grid cells that hold at least ``min_fixes`` fixes."""
    return areas.activity_areas(valid_fixes(read_gps_fixes(spark, folder)), min_fixes)


def overlapping_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of one user's uploads that recorded at the same time."""
    return uploads.overlapping_uploads(valid_fixes(read_gps_fixes(spark, folder)))


def write_clean_tracks(fixes: DataFrame, path: str, max_kmh: float) -> None:
    """Write clean fixes and glitches to ``path``, partitioned by ``glitch``, in one pass."""
    (glitches.mark_glitches(fixes, max_kmh).select(*CLEAN_COLUMNS, "glitch")
     .write.mode("errorifexists").partitionBy("glitch").parquet(path))


def read_tracks_written(spark: SparkSession, path: str, glitch: bool = False) -> DataFrame:
    """The clean fixes written to ``path``, or the glitches that were set aside."""
    return (spark.read.schema(CLEAN_SCHEMA).parquet(path).where(F.col("glitch") == glitch)
            .select(*CLEAN_COLUMNS))


def clean_tracks(spark: SparkSession, folder: str, max_kmh: float = 1000, path: str | None = None) -> DataFrame:
    """Split all fixes into believable ones, which are returned, and receiver glitches."""
    out = path or new_run_dir(spark, "clean_tracks")
    write_clean_tracks(valid_fixes(read_gps_fixes(spark, folder)), out, max_kmh)
    return read_tracks_written(spark, out)
