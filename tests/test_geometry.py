"""Rasterisation, touching pairs and exact planar measures against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import planar
from floodmesh.operators import vector
from floodmesh.sources.tables import GEOMETRY

X0, Y0, D, N = 10.0, 20.0, 0.5, 12
GRID = dict(huc="h", epsg=4269, x0=X0, y0=Y0, dx=D, dy=D, n_rows=N, n_cols=N)


def _geom(*parts):
    return {"kind": "MultiPolygon" if len(parts) > 1 else "Polygon",
            "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]}


def _on_edge(px, py, rings, eps=1e-9):
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            dx, dy = x2 - x1, y2 - y1
            t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / (dx * dx + dy * dy)))
            if np.hypot(px - x1 - t * dx, py - y1 - t * dy) <= eps:
                return True
    return False


def _inside(px, py, rings):
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


SQUARE_WITH_HOLE = [[(11.25, 19.75), (14.75, 19.75), (14.75, 16.25), (11.25, 16.25), (11.25, 19.75)],
                    [(12.2, 18.8), (13.3, 18.8), (13.3, 17.7), (12.2, 17.7), (12.2, 18.8)]]
DIAMOND = [[(12.3, 15.9), (14.1, 14.2), (12.3, 12.6), (10.7, 14.2), (12.3, 15.9)]]


@pytest.fixture(scope="module")
def segs(spark):
    rows = [(1, _geom(SQUARE_WITH_HOLE)), (2, _geom(DIAMOND))]
    df = spark.createDataFrame(rows, f"fid long, geometry {GEOMETRY.simpleString()}")
    for k, v in GRID.items():
        df = df.withColumn(k, F.lit(v))
    return vector.segments(df, "geometry", ["fid", *GRID])


def test_centre_cells(spark, segs):
    got = {(r.fid, r.row, r.col) for r in vector.centre_cells(segs, ["fid", "part", "x0", "y0", "dx", "dy", "n_rows", "n_cols"]).collect()}
    want = set()
    for fid, rings in ((1, SQUARE_WITH_HOLE), (2, DIAMOND)):
        for r in range(N):
            for c in range(N):
                px, py = X0 + (c + 0.5) * D, Y0 - (r + 0.5) * D
                if _inside(px, py, rings) or _on_edge(px, py, rings):
                    want.add((fid, r, c))
    assert got == want


def test_overlap_cells_match_sampling(spark, segs):
    got = {(r.fid, r.row, r.col) for r in vector.overlap_cells(segs, ["fid", "part", "x0", "y0", "dx", "dy", "n_rows", "n_cols"], ["fid"]).collect()}
    want = set()
    sub = (np.arange(40) + 0.5) / 40
    for fid, rings in ((1, SQUARE_WITH_HOLE), (2, DIAMOND)):
        for r in range(N):
            for c in range(N):
                if any(_inside(X0 + (c + a) * D, Y0 - (r + b) * D, rings) for a in sub for b in sub):
                    want.add((fid, r, c))
    assert got == want


def test_halfopen_touch_cells(spark):
    # A rectangle whose edges lie exactly on cell edges (made up for the test).
    ring = [(11.0, 19.0), (12.0, 19.0), (12.0, 18.0), (11.0, 18.0), (11.0, 19.0)]
    df = spark.createDataFrame([(1, _geom([ring]))], f"fid long, geometry {GEOMETRY.simpleString()}")
    for k, v in GRID.items():
        df = df.withColumn(k, F.lit(v))
    got = {(r.row, r.col) for r in vector.halfopen_touch_cells(vector.segments(df, "geometry", ["fid", *GRID]), ["fid"]).collect()}
    want = set()
    for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
        for t in np.linspace(0, 1, 401):
            x, y = x1 + t * (x2 - x1), y1 + t * (y2 - y1)
            want.add((int(np.floor(round((Y0 - y) / D, 9))), int(np.floor(round((x - X0) / D, 9)))))
    assert got == want


def test_touching_pairs_on_a_block_with_t_junction(spark):
    squares = {}
    fid = 0
    for i in range(3):
        for j in range(3):
            squares[fid] = _geom([[(j, -i), (j + 1, -i), (j + 1, -i - 1), (j, -i - 1), (j, -i)]])
            fid += 1
    # A wide tract under the block meets all three bottom squares (T-junctions).
    squares[9] = _geom([[(0, -3), (3, -3), (3, -4), (0, -4), (0, -3)]])
    # Overlaps square 0: interiors meet, so never a neighbour of it.
    squares[10] = _geom([[(0.5, 0.5), (1.5, 0.5), (1.5, -0.5), (0.5, -0.5), (0.5, 0.5)]])
    df = spark.createDataFrame(list(squares.items()), f"fid long, geometry {GEOMETRY.simpleString()}")
    pairs = {(r.fid, r.neighbor) for r in vector.touching_pairs(df, "fid", "geometry", tile=1.0).collect()}
    deg = {k: sum(1 for a, _ in pairs if a == k) for k in range(9)}
    assert deg[4] == 8
    assert deg[1] == 5 - (1 if (1, 10) in pairs else 0) + (0 if (1, 10) in pairs else 0)
    assert (0, 10) not in pairs and (1, 10) not in pairs and (3, 10) not in pairs
    assert {(6, 9), (7, 9), (8, 9)} <= pairs and (3, 9) not in pairs
    assert deg[0] == 3 and deg[2] == 3
    assert all((b, a) in pairs for a, b in pairs)


def _box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


# Pairs of polygons (lists of rings), and whether they touch without sharing area.
CONTACTS = {
    "equal": ([_box(0, 0, 4, 4)], [_box(0, 0, 4, 4)[::-1]], False),
    "inside, sharing part of an edge": ([_box(0, 0, 4, 4)], [_box(1, 0, 1, 1)], False),
    "inside, touching with one corner": ([_box(0, 0, 4, 4)], [[(0, 2), (1, 1), (1, 3), (0, 2)]], False),
    "inside, without contact": ([_box(0, 0, 4, 4)], [_box(1, 1, 1, 1)], False),
    "filling the hole": ([_box(0, 0, 4, 4), _box(1, 1, 2, 2)], [_box(1, 1, 2, 2)], True),
    "in the hole, at one corner": ([_box(0, 0, 4, 4), _box(1, 1, 2, 2)], [[(1, 1), (2, 1.5), (1.5, 2), (1, 1)]], True),
    "across the hole's edge": ([_box(0, 0, 4, 4), _box(1, 1, 2, 2)], [_box(0.5, 1, 1, 1)], False),
    "crossing through corners": ([[(0, 0), (2, 2), (0, 4), (-2, 2), (0, 0)]], [_box(0, 0, 4, 4)], False),
    "one shared corner": ([_box(0, 0, 1, 1)], [_box(1, 1, 1, 1)], True),
    "corner on an edge": ([_box(0, 0, 4, 4)], [[(4, 2), (5, 1), (5, 3), (4, 2)]], True),
    "notch filled exactly": ([[(0, 0), (4, 0), (4, 4), (2, 2), (0, 4), (0, 0)]], [[(0, 4), (2, 2), (4, 4), (0, 4)]], True),
    "notch overfilled": ([[(0, 0), (4, 0), (4, 4), (2, 2), (0, 4), (0, 0)]], [[(0, 4), (2, 1), (4, 4), (0, 4)]], False),
}


def test_touching_needs_contact_without_common_area(spark):
    rows = []
    for k, (a, b, _) in enumerate(CONTACTS.values()):
        shift = 100.0 * k
        for fid, rings in ((2 * k, a), (2 * k + 1, b)):
            rows.append((fid, _geom([[(float(x) + shift, float(y)) for x, y in ring] for ring in rings])))
    df = spark.createDataFrame(rows, f"fid long, geometry {GEOMETRY.simpleString()}")
    pairs = {(r.fid, r.neighbor) for r in vector.touching_pairs(df, "fid", "geometry", tile=1.0).collect()}
    got = {name: (2 * k, 2 * k + 1) in pairs for k, name in enumerate(CONTACTS)}
    assert got == {name: touch for name, (_, _, touch) in CONTACTS.items()}
    assert all((b, a) in pairs for a, b in pairs)


def _edges(*rings):
    out = []
    for ring in rings:
        r = np.array(ring, float)
        out.append(np.hstack([r[:-1], r[1:]]))
    return np.vstack(out)


def test_planar_union_and_intersection():
    a = _edges([(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)])
    b = _edges([(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)])
    assert planar.measure([a, b])["area"] == pytest.approx(7.0)
    assert planar.measure([a], [b])["area"] == pytest.approx(1.0)
    corner = _edges([(2, 2), (3, 2), (3, 3), (2, 3), (2, 2)])
    m = planar.measure([a, corner])
    assert m["n_pieces"] == 2 and m["area"] == pytest.approx(5.0)
    holed = _edges([(0, 0), (3, 0), (3, 3), (0, 3), (0, 0)], [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)])
    m = planar.measure([holed])
    assert m["area"] == pytest.approx(8.0) and m["n_pieces"] == 1
    assert (m["west"], m["east"], m["south"], m["north"]) == (0, 3, 0, 3)


def test_few_envelopes_are_compared_in_many_tasks(spark, tmp_path):
    """Rows that would all fit in one task by their size."""
    boxes = spark.range(500).selectExpr("id as a", "id * 0.01 as min_x", "id * 0.01 + 0.02 as max_x", "0D as min_y", "0.001D as max_y")
    boxes.write.parquet(f"{tmp_path}/boxes")
    stored = spark.read.parquet(f"{tmp_path}/boxes").groupBy("a").agg(*[F.max(c).alias(c) for c in ("min_x", "max_x", "min_y", "max_y")])
    pairs = vector.envelope_pairs(stored, stored.withColumnRenamed("a", "b"))
    tasks = pairs.select("a", F.spark_partition_id().alias("task"))
    assert tasks.select("task").distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
