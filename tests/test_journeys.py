"""Stays, places, trips, glitches, overlaps and areas against plain versions of their rules.

All tracks are random and made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest

from tests.compare import assert_same_rows, spark_rows
from trackscope.operators import areas, glitches, heatmap, photos, places, trips, uploads
from trackscope.operators.localize import localized_fixes, valid_fixes
from trackscope.plans import journeys
from trackscope.sources.tables import GPS_FIXES_SCHEMA

START = dt.datetime(2010, 5, 1, 13)


def km(a: tuple, b: tuple) -> float:
    """Great-circle distance of (time, latitude, longitude) points."""
    (p, m), (q, n) = ((math.radians(x[1]), math.radians(x[2])) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((n - m) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def random_tracks(seed: int) -> list[tuple]:
    """Raw fixes of walks with rests, pauses, jumps, repeated rows and unusable ones."""
    rng, rows = random.Random(seed), []
    homes = [(40 + rng.random() / 100, 179.999 + rng.random() / 500) for _ in range(3)]
    for batch in range(24):
        user, now = rng.choice([1, 1, 2]), START + dt.timedelta(minutes=rng.randrange(3 * 1440))
        if batch % 4 == 0:
            now = now.replace(hour=23, minute=58)
        lat, lon = rng.choice(homes)
        for _ in range(rng.choice([1, 2, 3, 30, 150])):
            step = 0.00002 if rng.random() < 0.9 else rng.choice([0.001, 0.003])
            lat, lon = lat + rng.gauss(0, step), lon + rng.gauss(0, step)
            now += dt.timedelta(seconds=rng.choice([0, 1, 30, 60, 60, 60, 1200, 1201] if rng.random() < 0.3 else [30]))
            jump = rng.choice([1, -2]) if rng.random() < 0.04 else 0
            east = (round(lon, 6) + 180) % 360 - 180
            row = (user, round(lat, 6) + jump, east, 0, None, 0.0, f"{now:%Y-%m-%d}", f"{now:%H:%M:%S}", batch, now)
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    rows += [(1, None, 1.0, 0, 1.0, 0.0, "2010-05-01", "13:00:00", 0, START),
             (1, 1.0, math.nan, 0, 1.0, 0.0, "2010-05-01", "13:00:00", 0, START),
             (1, 1.0, 1.0, 0, 1.0, 0.0, "2010-05-01", "24:00:00", 0, START)]
    return rng.sample(rows, len(rows))


def points_of(rows: list[tuple], *keys: int) -> dict:
    """Usable (time, latitude, longitude) points by key, in order, repeats included."""
    found = defaultdict(list)
    for r in rows:
        if r[1] is not None and not math.isnan(r[2]) and r[7] != "24:00:00":
            found[tuple(r[k] for k in keys)].append((dt.datetime.fromisoformat(f"{r[6]} {r[7]}"), r[1], r[2]))
    return {k: sorted(v) for k, v in found.items()}


@pytest.fixture(scope="module", params=[1, 2, 3])
def tracks(request, spark):
    rows = random_tracks(request.param)
    return rows, spark.createDataFrame(rows, GPS_FIXES_SCHEMA)


def plain_stays(rows: list[tuple], radius_m: float, minutes: float) -> list[tuple]:
    found = []
    for (user,), points in points_of(rows, 0).items():
        for day, own in groupby(points, key=lambda p: (p[0] + dt.timedelta(hours=8)).date()):
            own, at = list(own), 0
            while at < len(own):
                end = next((j for j in range(at, len(own)) if 1000 * km(own[at], own[j]) > radius_m), len(own))
                lasts = (own[end - 1][0] - own[at][0]).total_seconds()
                if lasts >= 60 * minutes:
                    found.append((user, day, own[at][0], own[end - 1][0], int(lasts), end - at, *own[at][1:]))
                at = end if lasts >= 60 * minutes else at + 1
    return found


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_stays_equal_a_plain_scan(spark, tracks, batch_rows):
    rows, fixes = tracks
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = spark_rows(places.stay_points(localized_fixes(fixes), 50, 10))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain_stays(rows, 50, 10)
    assert_same_rows(found, (found[0], want))
    assert len(want) > 5 and places.stay_points(localized_fixes(fixes.limit(0)), 50, 10).count() == 0


def groups_of(items: list, linked) -> list[list]:
    """Items linked directly or by a chain."""
    group = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if linked(items[i], items[j]):
            group = [group[i] if g == group[j] else g for g in group]
    return [[x for x, g in zip(items, group) if g == k] for k in sorted(set(group))]


def test_places_equal_a_comparison_of_all_stays(tracks):
    rows, fixes = tracks
    stays = plain_stays(rows, 50, 5)
    want = []
    for user in {s[0] for s in stays}:
        own = sorted((s for s in stays if s[0] == user), key=lambda s: s[2])
        for place in groups_of(own, lambda a, b: 1000 * km((0, *a[6:]), (0, *b[6:])) <= 250):
            want.append((user, place[0][2], *place[0][6:], len(place), len({s[1] for s in place}), sum(s[4] for s in place)))
    found = spark_rows(places.user_places(places.stay_points(localized_fixes(fixes), 50, 5), 250))
    assert_same_rows(found, (found[0], want))
    assert any(p[4] > 1 for p in want)


def test_trips_equal_a_plain_split(tracks):
    rows, fixes = tracks
    want = []
    for (user,), points in points_of(rows, 0).items():
        parts = [[points[0]]]
        for a, b in zip(points, points[1:]):
            parts.append([b]) if (b[0] - a[0]).total_seconds() > 1200 else parts[-1].append(b)
        for part in parts:
            seconds, way = int((part[-1][0] - part[0][0]).total_seconds()), sum(map(km, part, part[1:]))
            want.append((user, part[0][0], part[-1][0], len(part), seconds, way,
                         way / (seconds / 3600) if seconds else None, *part[0][1:], *part[-1][1:]))
    found = spark_rows(trips.user_trips(valid_fixes(fixes), 20))
    assert_same_rows(found, (found[0], want))
    assert any(t[1].date() != t[2].date() for t in want)  # a trip goes on past midnight


def test_glitches_equal_a_plain_judgement(tracks, spark, scratch_dir):
    rows, fixes = tracks

    def far(a: tuple, b: tuple) -> bool:
        return km(a, b) * 3600 > 1000 * max(1, abs((b[0] - a[0]).total_seconds()))

    want = set()
    for (batch,), points in points_of(rows, 8).items():
        track = sorted(set(points))
        for i, p in enumerate(track if len(track) > 2 else []):
            near, beyond = ((track[1], track[2]) if i == 0 else (track[-2], track[-3]) if i == len(track) - 1
                            else (track[i - 1], track[i + 1]))
            inner = 0 < i < len(track) - 1
            if far(near, p) and not far(near, beyond) and (not inner or far(p, beyond)):
                want.add((batch, *p))
    found = {tuple(r) for r in glitches.glitch_points(valid_fixes(fixes), 1000).collect()}
    assert found == want and want
    journeys.write_clean_tracks(valid_fixes(fixes), f"{scratch_dir}/tracks", 1000)
    usable = Counter((b, *p) for (b,), points in points_of(rows, 8).items() for p in points)
    for glitch in (False, True):
        kept = journeys.read_tracks_written(spark, f"{scratch_dir}/tracks", glitch)
        assert Counter((r.batch_id, r.ts_utc, r.latitude, r.longitude) for r in kept.collect()) == \
            {p: n for p, n in usable.items() if (p in want) == glitch}


def test_overlaps_equal_a_comparison_of_all_uploads(tracks, spark):
    rows = tracks[0]
    rows = rows + [(1, None, None, 0, None, 0.0, date, "00:00:00", 99, START) for date in ("1999-01-01", "2020-01-01")]
    times = defaultdict(list)
    for r in rows:
        if r[7] != "24:00:00":
            times[r[0], r[8]].append(dt.datetime.fromisoformat(f"{r[6]} {r[7]}"))
    want = []
    for (a, own), (b, other) in combinations(sorted(times.items()), 2):
        start, end = max(min(own), min(other)), min(max(own), max(other))
        if a[0] == b[0] and start <= end:
            want.append((*a, b[1], start, end, int((end - start).total_seconds()),
                         *(sum(start <= t <= end for t in part) for part in (own, other))))
    found = spark_rows(uploads.overlapping_uploads(valid_fixes(spark.createDataFrame(rows, GPS_FIXES_SCHEMA))))
    assert_same_rows(found, (found[0], want))
    assert len(want) > 10


def test_areas_join_across_the_meridian_and_along_chains(spark):
    rng = random.Random(4)
    cells = [(400, -1800), (401, 1799), (402, 1798), (-900, 5), (-900, 7), (899, -3)]
    cells += [(i, 100 + i % 2) for i in range(40)] + [(rng.randrange(200, 215), rng.randrange(15)) for _ in range(80)]
    spots = [(rng.randrange(4), (lat + 0.5) / 10, (lon + 0.5) / 10) for lat, lon in cells for _ in range(rng.choice([1, 2, 3]))]
    spots += [(9, 40.05, 180.0), (9, 40.05, -180.0), (9, 91.0, 0.0), (9, None, 0.0)]
    fixes = spark.createDataFrame([(u, a, o) for u, a, o in spots], "user_id long, latitude double, longitude double")
    seen = defaultdict(list)
    for user, lat, lon in spots:
        if lat is not None and lat <= 90:
            seen[math.floor(lat * 10), math.floor((-180 if lon == 180 else lon) * 10)].append(user)
    dense = sorted(c for c, users in seen.items() if len(users) >= 2)
    want = [(*min(g), len(g), sum(len(seen[c]) for c in g), len({u for c in g for u in seen[c]})) for g in groups_of(
        dense, lambda a, b: abs(a[0] - b[0]) <= 1 and (a[1] - b[1] + 1) % 3600 <= 2)]
    found = spark_rows(areas.activity_areas(fixes, 2))
    assert_same_rows(found, (found[0], want))
    assert areas.activity_areas(fixes, 1000).count() == 0


def test_heatmap_tiles_equal_a_count_of_all_fixes(spark, tracks):
    rows, fixes = tracks
    edges = [(9, lat, lon, 0, None, 0.0, "2010-05-01", "13:00:00", 99, START)
             for lat in (-90.0, -89.9, 0.0, 90.0) for lon in (-180.0, 0.0, 180.0)]
    counted, users = Counter(), defaultdict(set)
    for (user,), points in points_of([*rows, *edges], 0).items():
        for _, lat, lon in points:
            phi = math.radians(lat)
            height = math.tan(phi) + 1 / math.cos(phi)
            south = (1 - math.log(height) / math.pi) / 2 if height > 0 else math.inf
            for zoom in range(8):
                n = 2 ** zoom
                tile = (zoom, *(int(max(0, min(n - 1, share * n))) for share in ((lon + 180) / 360, south)))
                counted[tile] += 1
                users[tile].add(user)
    all_fixes = valid_fixes(fixes.union(spark.createDataFrame(edges, GPS_FIXES_SCHEMA)))
    found = {(r.zoom, r.x, r.y): (r.fixes, r.users) for r in heatmap.heatmap_tiles(all_fixes, 7).collect()}
    assert found == {tile: (n, len(users[tile])) for tile, n in counted.items()}


def test_photos_lie_between_the_fixes_around_them(spark, tracks):
    rows, fixes = tracks
    rng, by_user = random.Random(8), points_of(rows, 0)
    taken = [(i, rng.choice([1, 2, 3]), START + dt.timedelta(seconds=rng.randrange(-9000, 4 * 86400))) for i in range(300)]
    taken += [(300 + i, 1, p[0]) for i, p in enumerate(by_user[1,][:20])]
    photo_rows = spark.createDataFrame(taken, "batch_id long, user_id long, taken_utc timestamp_ntz")
    tagged = photos.geotag_photos(photo_rows, valid_fixes(fixes), 300)
    # Such frames take time in the square of a day's fixes.
    assert "unboundedfollowing" not in tagged._jdf.queryExecution().optimizedPlan().toString().lower()
    found = {r.batch_id: r for r in tagged.collect()}
    assert len(found) == len(taken)
    for key, user, now in taken:
        r, own = found[key], by_user.get((user,), [])
        before = max((p[0] for p in own if p[0] <= now), default=None)
        after = min((p[0] for p in own if p[0] >= now), default=None)
        if before is None or after is None:
            assert (r.gap_s, r.latitude, r.longitude) == (None, None, None)
            continue
        a, b = (min(p for p in own if p[0] == t) for t in (before, after))
        gap = (after - before).total_seconds()
        assert r.gap_s == gap
        if gap > 300:
            assert r.latitude is None and r.longitude is None
            continue
        share = (now - before).total_seconds() / gap if gap else 0
        assert r.latitude == pytest.approx(a[1] + share * (b[1] - a[1]))
        way = (b[2] - a[2] + 180) % 360 - 180
        assert (r.longitude - a[2] - share * way + 180) % 360 == pytest.approx(180) and abs(r.longitude) <= 180


def test_journeys_between_places_equal_a_walk_through_all_stays(tracks):
    rows, fixes = tracks
    stays = places.stay_points(localized_fixes(fixes), 50, 5)
    all_stays = sorted((r.user_id, r.arrival_utc, r.departure_utc, r.latitude, r.longitude) for r in stays.collect())
    want = defaultdict(list)
    for _, own in groupby(all_stays, key=lambda s: s[0]):
        own = list(own)
        spots = groups_of(own, lambda a, b: km((0, *a[3:]), (0, *b[3:])) <= 0.1)
        place = {s: min(g)[3:] for g in spots for s in g}
        for a, b in zip(own, own[1:]):
            seconds = (b[1] - a[2]).total_seconds()
            if place[a] != place[b] and seconds <= 6 * 3600:
                want[a[0], *place[a], *place[b]].append(seconds)
    found = {tuple(r)[:5]: tuple(r)[5:] for r in places.place_journeys(stays, 100, 6).collect()}
    assert found == {k: (len(v), statistics.median(v)) for k, v in want.items()} and found
