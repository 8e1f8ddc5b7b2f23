"""Receiver glitches: single fixes of a track that jump away and back.

A track is one uploaded file.  Its points are judged by both neighbours on the
unchanged track, so removing one glitch never makes another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trackscope.operators.localize import positioned
from trackscope.operators.trips import POINT, km_between, seconds_between

TRACK_POINT = ["batch_id", *POINT]


def glitch_points(fixes: DataFrame, max_kmh: float) -> DataFrame:
    """The distinct points (batch_id, time, position) that are glitches.

    Two points are far apart when reaching one from the other takes more than
    ``max_kmh``, with a second at least.  An inner point is a glitch when it is far
    from both neighbours and these aren't far from each other; the first or last of
    three or more when it is far from its neighbour, which isn't far from the next.
    """
    order = Window.partitionBy("batch_id").orderBy(*POINT)
    around = {name: F.lag("point", back).over(order) for name, back in (("p2", 2), ("p1", 1), ("n1", -1), ("n2", -2))}

    def far(a: Column, b: Column) -> Column:
        return km_between(a, b) * 3600 > max_kmh * F.greatest(seconds_between(a, b), F.lit(1))

    track = (positioned(fixes).select(*TRACK_POINT).distinct().withColumn("point", F.struct(*POINT))
             .withColumns(around))
    p2, p1, own, n1, n2 = (F.col(c) for c in ("p2", "p1", "point", "n1", "n2"))
    return track.where(
        F.when(p1.isNotNull() & n1.isNotNull(), far(p1, own) & far(own, n1) & ~far(p1, n1))
        .when(n2.isNotNull(), far(own, n1) & ~far(n1, n2))
        .when(p2.isNotNull(), far(p1, own) & ~far(p2, p1))
        .otherwise(False)).select(*TRACK_POINT)


def mark_glitches(fixes: DataFrame, max_kmh: float) -> DataFrame:
    """Every fix with a position, repeated rows included, with whether it is a ``glitch``."""
    found = glitch_points(fixes, max_kmh).withColumn("glitch", F.lit(True))
    return positioned(fixes).join(found, TRACK_POINT, "left").withColumn("glitch", F.coalesce("glitch", F.lit(False)))
