"""Polygon overlay against slab measures and point tests, on polygons that the tests make up."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floodmesh.operators import extents, overlay
from tests import planar

GEOMETRY = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
AREA = [
    [(-97.018, 33.001), (-97.001, 33.001), (-97.001, 33.017), (-97.009, 33.017), (-97.009, 33.012), (-97.018, 33.012), (-97.018, 33.001)],
    [(-97.012, 33.008), (-97.012, 33.010), (-97.010, 33.010), (-97.010, 33.008), (-97.012, 33.008)],
]


def box(x, y, w, h):
    x, y = float(x), float(y)
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def made_up_ring(rng):
    x, y = round(rng.uniform(-97.02, -97.0), 3), round(rng.uniform(33.0, 33.02), 3)
    if rng.random() < 0.5:
        ring = box(x, y, rng.choice([0.001, 0.002, 0.004]), rng.choice([0.001, 0.002, 0.005]))
    else:
        angles = sorted(rng.uniform(0, 2 * math.pi) for _ in range(rng.randint(3, 7)))
        ring = [(round(x + 0.003 * math.cos(t), 7), round(y + 0.003 * math.sin(t), 7)) for t in angles]
        ring.append(ring[0])
    return ring[:: rng.choice([1, -1])]


def edges(rings):
    return np.array([(*p, *q) for ring in rings for p, q in zip(ring, ring[1:], strict=False)], float)


def inside(rings, x, y):
    e = edges(rings)
    across = (e[:, 1] > y) != (e[:, 3] > y)
    e = e[across]
    return np.count_nonzero(x < e[:, 0] + (y - e[:, 1]) * (e[:, 2] - e[:, 0]) / (e[:, 3] - e[:, 1])) % 2 == 1


def table(spark, rows):
    return spark.createDataFrame([(k, ("Polygon", [rings])) for k, rings in rows], f"k int, geometry {GEOMETRY}")


def region(spark, groups, area=None):
    """Boundary of the union of each group's polygons, cut to ``area``."""
    found = overlay.shapes(table(spark, [(k, p) for k, ps in groups.items() for p in ps]), ["k"], "geometry")
    if area:
        found = found.unionByName(overlay.shapes(table(spark, [(k, area) for k in groups]), ["k"], "geometry", clip=True))
    return overlay.boundary(found, ["k"], clipped=area is not None)


def test_areas_pieces_and_points(spark):
    rng = random.Random(1)
    groups = {k: [[made_up_ring(rng)] for _ in range(rng.choice([1, 3, 12, 30]))] for k in range(10)}
    groups[99] = [[box(-98.0, 33.0, 0.001, 0.001)]]  # outside
    border = region(spark, groups, AREA).persist()
    areas = {r.k: r for r in overlay.measures(border, ["k"]).collect()}
    found = overlay.polygons(border, ["k"]).collect()
    for k, polygons in groups.items():
        want = planar.measure([edges(p) for p in polygons], [edges(AREA)])
        mine = [r for r in found if r.k == k]
        if not want["area"]:
            assert k not in areas and not mine
            continue
        assert areas[k].area == pytest.approx(want["area"], abs=3e-14)
        assert [areas[k][c] for c in ("west", "east", "south", "north")] == pytest.approx([want[c] for c in ("west", "east", "south", "north")], abs=1e-12)
        assert len(mine) == want["n_pieces"] and sum(r.area for r in mine) == pytest.approx(want["area"], abs=3e-14)
        rings = [[[(p.x, p.y) for p in ring] for ring in r.geometry.parts[0]] for r in mine]
        assert all(ring[0] == ring[-1] for r in rings for ring in r) and [len(r) - 1 for r in rings] == [r.n_holes for r in mine]
        for _ in range(200):
            x, y = rng.uniform(-97.02, -97.0), rng.uniform(33.0, 33.02)
            assert sum(inside(r, x, y) for r in rings) == (inside(AREA, x, y) and any(inside(p, x, y) for p in polygons))


def test_pieces_and_gaps_that_meet_at_points(spark):
    s = 0.001
    corner = [[box(0, 0, s, s)], [box(s, s, s, s)]]
    frame = [[box(0, 0, 4 * s, s)], [box(0, 3 * s, 4 * s, s)], [box(0, 0, s, 4 * s)], [box(3 * s, 0, s, 4 * s)]]
    groups = {
        1: corner,
        2: [*frame, [box(s, s, s, s)], [box(2 * s, 2 * s, s, s)]],  # two gaps that meet at the middle
        3: [*frame, [box(1.4 * s, 1.4 * s, 0.3 * s, 0.3 * s)]],  # an island in the gap
        4: [[box(0, 0, s, s)], [box(0, 0, s, s)], [box(s, 0, s, s)]],  # a repeated square and a neighbour
    }
    got = {}
    for r in overlay.polygons(region(spark, groups), ["k"]).collect():
        got.setdefault(r.k, []).append((round(r.area / s**2, 6), r.n_holes))
    assert {k: sorted(v) for k, v in got.items()} == {1: [(1, 0), (1, 0)], 2: [(14, 2)], 3: [(0.09, 0), (12, 1)], 4: [(2, 0)]}


def test_dissolved_extents_add_up(spark, tables):
    """Clipped features and dissolved snapshots of the test tables, against the slab measure."""
    good, _ = extents.split_features(spark.read.parquet(f"{tables}/flood_extents.parquet").where("product = 'analysis_extent'"))
    watersheds = spark.read.parquet(f"{tables}/watersheds.parquet")
    rings = lambda part: [[(p.x, p.y) for p in ring] for ring in part]
    features = [(r.snapshot_time, r.objectid, [edges(rings(p)) for p in r.geometry.parts]) for r in good.collect()]
    areas = {r.huc: [edges(rings(p)) for p in r.boundary.parts] for r in watersheds.collect()}
    cut = {(r.snapshot_time, r.objectid, r.huc): r.area_in for r in extents.clip(good, watersheds).collect()}
    want = {(t, i, h): planar.measure(parts, a)["area"] for t, i, parts in features for h, a in areas.items()}
    assert cut == pytest.approx({k: v for k, v in want.items() if v > 1e-14}, abs=1e-13)
    whole = {(r.snapshot_time, r.huc): (r.area, r.n_pieces, r.features) for r in extents.dissolve(good, watersheds).collect()}
    for (t, h), (area, n_pieces, n) in whole.items():
        m = planar.measure([p for u, _, parts in features if u == t for p in parts], areas[h])
        assert area == pytest.approx(m["area"], abs=1e-13) and n_pieces == m["n_pieces"]
        assert n == sum(key[0] == t and key[2] == h for key in cut)
    assert len(whole) == len({(t, h) for t, _, h in cut})


def test_empty_table(spark):
    assert overlay.polygons(region(spark, {1: [[AREA[0]]]}).where(F.lit(False)), ["k"]).count() == 0


def test_large_areas_stay_near_their_polygons(spark):
    """An area far larger than the polygons is met on the tiles of each polygon only."""
    polygons = table(spark, [(1, [box(-97.01, 33.0, 0.004, 0.004)]), (2, [box(-97.002, 33.4, 0.004, 0.002)])])
    areas = table(spark, [(9, [box(-98.0, 32.0, 1.0, 2.0)])]).withColumnsRenamed({"k": "area_id", "geometry": "area_geom"})
    pairs = overlay.with_envelope(polygons, "geometry").withColumn("area_id", F.lit(9))
    around = overlay.surroundings(pairs, ["k", "area_id"], areas, ["area_id"], "area_geom")
    sizes = {r["k"]: (r["w"], r["h"]) for r in around.select("k", (F.col("max_x") - F.col("min_x")).alias("w"), (F.col("max_y") - F.col("min_y")).alias("h")).collect()}
    assert sizes == {1: pytest.approx((0.004, 0.004)), 2: pytest.approx((0.002, 0.002))}
    inside = overlay.measures(overlay.cut(polygons, ["k"], "geometry", areas, ["area_id"], "area_geom"), ["k"])
    assert {r["k"]: r["area"] for r in inside.collect()} == {1: pytest.approx(1.6e-5), 2: pytest.approx(4e-6)}
