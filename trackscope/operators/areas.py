"""Connected areas of the map where users record, such as cities.

Fixes are counted per grid cell; cells with enough fixes that touch at a side or
corner, also across the 180th meridian, belong to one area.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackscope.operators.components import connected_components
from trackscope.plans.workspace import stage

CELLS_PER_DEGREE = 10
ROUND = 360 * CELLS_PER_DEGREE  # cells around the globe
WEST = -180 * CELLS_PER_DEGREE

# A cell's neighbours to the east and north; the others have it as theirs.
AHEAD = [(0, 1), (1, -1), (1, 0), (1, 1)]


def cell_number(lat_cell: Column, lon_cell: Column) -> Column:
    """One whole number per cell; longitudes go round the globe."""
    return (lat_cell.cast("long") + 90 * CELLS_PER_DEGREE) * ROUND + F.pmod(lon_cell - WEST, F.lit(ROUND))


def users_per_cell(fixes: DataFrame) -> DataFrame:
    """Fixes of every user and cell, from fixes with a position on the map."""
    on_map = fixes.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    return (on_map.groupBy(F.floor(F.col("latitude") * CELLS_PER_DEGREE).cast("int").alias("lat_cell"),
                           F.floor(longitude * CELLS_PER_DEGREE).cast("int").alias("lon_cell"), "user_id")
            .agg(F.count("*").alias("fixes")))


def activity_areas(fixes: DataFrame, min_fixes: int) -> DataFrame:
    """One row per area: its southernmost cell (ties: westernmost), cells, fixes and users."""
    visits = stage(users_per_cell(fixes).withColumn("cell", cell_number(F.col("lat_cell"), F.col("lon_cell"))),
                   "cell_visits")
    dense = (visits.groupBy("cell", "lat_cell", "lon_cell").agg(F.sum("fixes").alias("fixes"))
             .where(F.col("fixes") >= min_fixes))
    beside = F.array(*[cell_number(F.col("lat_cell") + up, F.col("lon_cell") + right) for up, right in AHEAD])
    links = (dense.select(F.col("cell").alias("a"), F.explode(beside).alias("b"))
             .join(dense.select(F.col("cell").alias("b")), "b", "left_semi"))
    area = F.coalesce("component", "cell").alias("area")
    placed = stage(dense.join(connected_components(links).withColumnRenamed("node", "cell"), "cell", "left")
                   .select("cell", "lat_cell", "lon_cell", "fixes", area), "dense_cells")
    users = (visits.select("cell", "user_id").join(placed.select("cell", "area"), "cell")
             .select("area", "user_id").distinct().groupBy("area").agg(F.count("*").alias("users")))
    return (placed.groupBy("area").agg(F.min(F.struct("lat_cell", "lon_cell")).alias("south"),
                                       F.count("*").alias("cells"), F.sum("fixes").alias("fixes"))
            .join(users, "area").select("south.lat_cell", "south.lon_cell", "cells", "fixes", "users"))
