"""Counts per map tile at every zoom level, the data behind a zoomable heat map."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def on_map(fixes: DataFrame) -> DataFrame:
    """Fixes with a latitude and longitude that a map has."""
    return fixes.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def heatmap_tiles(fixes: DataFrame, max_zoom: int) -> DataFrame:
    """Fixes and distinct users per tile of the web Mercator map, for zooms 0 to ``max_zoom``.

    Zoom z has 2^z by 2^z tiles; what lies beyond the map's edge counts for the
    outermost ones.  Fixes are counted once, per user and finest tile; a coarser
    tile is found by halving the numbers, so each is the sum of its four parts.
    """
    side = 1 << max_zoom
    phi = F.radians("latitude")
    # The logarithm of 0, which Spark reads as null, is the south pole.
    south = (1 - F.ln(F.tan(phi) + 1 / F.cos(phi)) / math.pi) / 2

    def tile(share: Column) -> Column:
        return F.least(F.greatest(F.floor(F.coalesce(share, F.lit(1.0)) * side), F.lit(0)), F.lit(side - 1)).cast("int")

    finest = (on_map(fixes).groupBy(tile((F.col("longitude") + 180) / 360).alias("x"), tile(south).alias("y"), "user_id")
              .agg(F.count("*").alias("fixes")))
    coarser = F.pow(F.lit(2), max_zoom - F.col("zoom"))
    return (finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
            .groupBy("zoom", F.floor(F.col("x") / coarser).cast("int").alias("x"),
                     F.floor(F.col("y") / coarser).cast("int").alias("y"), "user_id")
            .agg(F.sum("fixes").alias("fixes"))
            .groupBy("zoom", "x", "y").agg(F.sum("fixes").alias("fixes"), F.count("*").alias("users")))
