"""Stays, where a user remained near one spot, and the places that users return to.

Finding stays is a scan in time order: where one search starts depends on how
the last one ended, which window functions cannot express.  Each user-day is
scanned by one task, in Arrow batches; it never holds more than one batch and the
fixes of the last ``min_minutes`` minutes, however many a day has.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackscope.functions.geo import EARTH_RADIUS_KM
from trackscope.functions.timecols import epoch_seconds
from trackscope.operators.activity import DAY_KEY
from trackscope.operators.localize import positioned
from trackscope.operators.movement import distinct_points
from trackscope.operators.ranking import shuffle_partitions

STAYS = ("user_id long, local_date date, arrival_utc timestamp_ntz, departure_utc timestamp_ntz, "
         "stay_s long, fixes long, latitude double, longitude double")


def metres(lat1, lon1, lat2, lon2) -> np.ndarray:
    """Great-circle distance of positions in degrees."""
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    a = np.minimum(a, 1.0)
    return 2000 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


class DayScan:
    """Finds the stays of one user-day, whose fixes arrive in time order and in parts."""

    def __init__(self, radius_m: float, min_us: int):
        self.radius_m, self.min_us = radius_m, min_us
        self.waiting = np.empty((3, 0))  # latitude, longitude and copies of the fixes at `times`
        self.times = np.empty(0, np.int64)
        self.stay: list | None = None  # arrival, departure, fixes, latitude, longitude
        self.found: list[list] = []

    def leaves(self, spot: tuple, start: int) -> int:
        """The first fix from ``start`` on that is too far from the spot, or the number of fixes."""
        step, n = 64, len(self.times)
        while start < n:
            far = metres(*spot, *self.waiting[:2, start:start + step]) > self.radius_m
            if far.any():
                return start + int(far.argmax())
            start, step = start + step, step * 2
        return n

    def extend(self, start: int) -> int:
        """Add fixes to the open stay until one is too far from its anchor."""
        end = self.leaves(tuple(self.stay[3:]), start)
        if end > start:
            self.stay[1] = self.times[end - 1]
            self.stay[2] += self.waiting[2, start:end].sum()
        return end

    def add(self, times: np.ndarray, values: np.ndarray, last: bool) -> None:
        """Take more fixes; ``last`` says that the day ends with them."""
        self.times = np.append(self.times, times)
        self.waiting = np.hstack([self.waiting, values])
        n, at = len(self.times), 0
        if self.stay:
            at = self.extend(0)
        # A fix can only be an anchor if the first one min_minutes later is still near.
        later = np.searchsorted(self.times, self.times + self.min_us)
        decided = int(np.searchsorted(later, n))
        lat, lon = self.waiting[:2]
        anchors = np.flatnonzero(metres(lat[:decided], lon[:decided], lat[later[:decided]],
                                        lon[later[:decided]]) <= self.radius_m)
        while at < n:
            if self.stay:
                self.close()
            nearest = np.searchsorted(anchors, at)
            if nearest == len(anchors):
                at = max(at, decided)
                break
            at = int(anchors[nearest])
            if self.leaves((lat[at], lon[at]), at) <= later[at]:
                at += 1
                continue
            self.stay = [self.times[at], self.times[at], 0, lat[at], lon[at]]
            at = self.extend(at)
        self.times, self.waiting = self.times[at:], self.waiting[:, at:]
        if last and self.stay:
            self.close()

    def close(self) -> None:
        self.found.append(self.stay)
        self.stay = None


def stay_points(local: DataFrame, radius_m: float, min_minutes: float) -> DataFrame:
    """Periods of at least ``min_minutes`` that a user spent within ``radius_m`` of one fix.

    A user-day's fixes are taken by time, latitude and longitude.  The first is the
    anchor; its run ends before the first fix too far from it.  A run that lasts
    long enough is a stay, and the fix after it is the next anchor; otherwise the
    fix after the anchor is.  ``local`` are localized fixes; those without a
    position are left out.
    """
    min_us = round(min_minutes * 60_000_000)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, day, rows = None, None, []

        def finish() -> None:
            day.add(np.empty(0, np.int64), np.empty((3, 0)), last=True)
            rows.extend((*key, *stay) for stay in day.found)

        for batch in batches:
            users = batch.column(0).to_numpy()
            dates = batch.column(1).cast(pa.int32()).to_numpy()
            times = batch.column(2).cast(pa.int64()).to_numpy()
            values = np.vstack([batch.column(i).to_numpy() for i in (3, 4, 5)]).astype(float)
            changes = np.flatnonzero((users[1:] != users[:-1]) | (dates[1:] != dates[:-1])) + 1
            for start, end in zip([0, *changes], [*changes, len(users)]):
                if end > start and key != (users[start], dates[start]):
                    if key:
                        finish()
                    key, day = (users[start], dates[start]), DayScan(radius_m, min_us)
                if end > start:
                    day.add(times[start:end], values[:, start:end], last=False)
            yield as_batch(rows)
            rows.clear()
        if key:
            finish()
        yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        user, date, arrival, departure, fixes, lat, lon = zip(*rows) if rows else [()] * 7
        stay_s = [(end - start) // 1_000_000 for start, end in zip(arrival, departure)]
        times = [pa.array(t, pa.int64()).cast(pa.timestamp("us")) for t in (arrival, departure)]
        return pa.RecordBatch.from_arrays(
            [pa.array(user, pa.int64()), pa.array(date, pa.int32()).cast(pa.date32()), *times,
             pa.array(stay_s, pa.int64()), pa.array([int(n) for n in fixes], pa.int64()),
             pa.array(lat, pa.float64()), pa.array(lon, pa.float64())],
            [f.split()[0] for f in STAYS.split(", ")])

    points = distinct_points(positioned(local)).select(*DAY_KEY, "ts_utc", "latitude", "longitude", "copies")
    return (points.repartition(shuffle_partitions(local.sparkSession), *DAY_KEY)
            .sortWithinPartitions(*DAY_KEY, "ts_utc", "latitude", "longitude").mapInArrow(scan, STAYS))


def linked_spots(lat: np.ndarray, lon: np.ndarray, radius_m: float) -> np.ndarray:
    """A number per position, equal for those linked by a chain of steps of at most ``radius_m``.

    Positions lie in cubes so small that all in one are linked.  Cubes that may
    have links are compared as a whole, unless others have linked them already.
    """
    phi, lam = np.radians(lat), np.radians(lon)
    space = 1000 * EARTH_RADIUS_KM * np.column_stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)])
    cubes, cube = np.unique(np.floor(space / (0.999 * radius_m / 3 ** 0.5)).astype(np.int64), axis=0, return_inverse=True)
    cube = cube.reshape(-1)
    members = np.split(np.argsort(cube, kind="stable"), np.cumsum(np.bincount(cube))[:-1])
    number = {tuple(c): i for i, c in enumerate(cubes.tolist())}
    parent = list(range(len(cubes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    ahead = [step for step in product(range(-2, 3), repeat=3) if step > (0, 0, 0)]
    for here, i in number.items():
        for step in ahead:
            j = number.get(tuple(a + b for a, b in zip(here, step)))
            if j is not None and root(i) != root(j):
                a, b = members[i], members[j]
                if any((metres(lat[k], lon[k], lat[b], lon[b]) <= radius_m).any() for k in a):
                    parent[root(j)] = root(i)
    return np.array([root(i) for i in range(len(cubes))], np.int64)[cube]


def stays_with_place(stays: DataFrame, within_m: float) -> DataFrame:
    """Stays with a number, ``place``, that the stays of a user at one place share.

    Stays at most ``within_m`` apart, or linked by a chain of such stays, share a
    place.  One task compares the stays of a user; their number is bounded by the
    calendar, as stays never overlap and each takes its minimum time.
    """

    def number(own: pd.DataFrame) -> pd.DataFrame:
        return own.assign(place=linked_spots(own["latitude"].to_numpy(), own["longitude"].to_numpy(), within_m))

    columns = ("user_id long, local_date date, arrival_utc timestamp_ntz, departure_utc timestamp_ntz, "
               "stay_s long, latitude double, longitude double")
    return (stays.select(*[c.split()[0] for c in columns.split(", ")])
            .groupBy("user_id").applyInPandas(number, f"{columns}, place long"))


def user_places(stays: DataFrame, within_m: float) -> DataFrame:
    """The places that each user's stays form, with the earliest stay's position."""
    return (stays_with_place(stays, within_m).groupBy("user_id", "place").agg(
        F.min(F.struct("arrival_utc", "latitude", "longitude")).alias("first"), F.count("*").alias("stays"),
        F.countDistinct("local_date").alias("local_days"), F.sum("stay_s").alias("stay_s"))
        .select("user_id", F.col("first.arrival_utc").alias("first_arrival_utc"), "first.latitude", "first.longitude",
                "stays", "local_days", "stay_s"))


def place_journeys(stays: DataFrame, within_m: float, max_hours: float) -> DataFrame:
    """How often each user goes from one of their places to another, and the median seconds it takes.

    A journey leads from the end of a stay to the start of the user's next one, if
    that is at another place and begins within ``max_hours``.  A place has the
    position of its earliest stay.
    """
    visits = Window.partitionBy("user_id").orderBy("arrival_utc", "latitude", "longitude")
    at_place = Window.partitionBy("user_id", "place")
    spot = F.min(F.struct("arrival_utc", "latitude", "longitude")).over(at_place)
    stops = (stays_with_place(stays, within_m).withColumn("spot", spot)
             .withColumn("next", F.lead(F.struct("place", "arrival_utc", "spot")).over(visits))
             .withColumn("seconds", epoch_seconds(F.col("next.arrival_utc")) - epoch_seconds(F.col("departure_utc"))))
    return (stops.where((F.col("place") != F.col("next.place")) & (F.col("seconds") <= max_hours * 3600))
            .groupBy("user_id", F.col("spot.latitude").alias("from_latitude"),
                     F.col("spot.longitude").alias("from_longitude"),
                     F.col("next.spot.latitude").alias("to_latitude"), F.col("next.spot.longitude").alias("to_longitude"))
            .agg(F.count("*").alias("journeys"), F.median("seconds").alias("median_s")))
