"""Region polygons traced along cell edges, against brute-force boundaries."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from floodmesh.operators import polygons, regions


def _frame(spark, cls):
    rows = [("w", int(r), int(c), int(cls[r, c])) for r, c in zip(*np.nonzero(cls >= 0))]
    return spark.createDataFrame(rows, "huc string, row int, col int, cls int")


def _boundary_brute(cls):
    """Boundary unit edges per class, directed with the cell on the right."""
    n_r, n_c = cls.shape
    out = defaultdict(Counter)

    def other(r, c, k):
        return not (0 <= r < n_r and 0 <= c < n_c) or cls[r, c] != k

    for r, c in zip(*np.nonzero(cls >= 0)):
        k = cls[r, c]
        if other(r - 1, c, k):
            out[k][((r, c), (r, c + 1))] += 1
        if other(r, c + 1, k):
            out[k][((r, c + 1), (r + 1, c + 1))] += 1
        if other(r + 1, c, k):
            out[k][((r + 1, c + 1), (r + 1, c))] += 1
        if other(r, c - 1, k):
            out[k][((r + 1, c), (r, c))] += 1
    return out


def _unit_edges(corners):
    """Expand a closed corner sequence into unit edges."""
    edges = []
    pts = corners + corners[:1]
    for (r0, c0), (r1, c1) in zip(pts, pts[1:]):
        assert r0 == r1 or c0 == c1, "corners must be joined by grid lines"
        steps = abs(r1 - r0) + abs(c1 - c0)
        dr, dc = (r1 - r0) // steps, (c1 - c0) // steps
        for i in range(steps):
            edges.append(((r0 + i * dr, c0 + i * dc), (r0 + (i + 1) * dr, c0 + (i + 1) * dc)))
    return edges


def _check(spark, cls):
    df = _frame(spark, cls)
    rings, corners = polygons.region_rings(df, ["huc"], "cls")
    rings_p = rings.toPandas()
    corners_p = corners.toPandas().sort_values(["ring", "seq"])
    measures = regions.region_measures(df, ["huc"], "cls").toPandas()
    got = defaultdict(Counter)
    for ring, grp in corners_p.groupby("ring"):
        k = int(rings_p.loc[rings_p.ring == ring, "cls"].iloc[0])
        edges = _unit_edges(list(zip(grp["row"], grp["col"])))
        assert len(edges) == int(rings_p.loc[rings_p.ring == ring, "n_edges"].iloc[0])
        got[k].update(edges)
    want = _boundary_brute(cls)
    assert {k: dict(v) for k, v in got.items()} == {int(k): dict(v) for k, v in want.items()}
    for _, m in measures.iterrows():
        mine = rings_p[(rings_p.first_row == m.first_row) & (rings_p.first_col == m.first_col)]
        assert len(mine) == m.n_rings
        assert (~mine.hole).sum() == 1
        area = mine.loc[~mine.hole, "ring_cells"].sum() - mine.loc[mine.hole, "ring_cells"].sum()
        assert area == m.n_cells
        assert mine.n_edges.sum() == m.sides


def test_corner_pair_is_one_ring(spark):
    # Two cells meeting at one corner: one 8-connected region, one ring through the shared corner twice.
    cls = -np.ones((2, 2), int)
    cls[0, 0] = cls[1, 1] = 1
    _, corners = polygons.region_rings(_frame(spark, cls), ["huc"], "cls")
    seq = [(r.row, r.col) for r in corners.orderBy("seq").collect()]
    assert seq == [(0, 1), (1, 1), (1, 2), (2, 2), (2, 1), (1, 1), (1, 0), (0, 0)]
    _check(spark, cls)


def test_ring_with_hole_and_island(spark):
    # A 5x5 frame of class 1 around a hole holding an island of class 2.
    cls = -np.ones((7, 7), int)
    cls[1:6, 1:6] = 1
    cls[2:5, 2:5] = -1
    cls[3, 3] = 2
    _check(spark, cls)


@pytest.mark.parametrize("seed", [3, 11])
def test_random_rasters(spark, seed):
    rng = np.random.default_rng(seed)
    cls = rng.integers(-1, 3, size=(14, 17))
    _check(spark, cls)


def test_numbers_of_rings_and_corners(spark):
    """A hole with an island, and a corner where the outer ring passes twice."""
    cls = -np.ones((7, 8), int)
    cls[1:6, 1:6] = 1
    cls[2:5, 2:5] = cls[1, 6] = -1
    cls[3, 3] = 2
    cls[6, 6] = 1
    cls[5, 5] = 1
    rings, corners = polygons.region_rings(_frame(spark, cls), ["huc"], "cls")
    got = defaultdict(list)
    for r in polygons.numbered_corners(rings, corners, ["huc"]).orderBy("corner").collect():
        assert r.corner == len(got[r.first_row, r.first_col, r.ring]) and r.hole == (r.ring > 0)
        got[r.first_row, r.first_col, r.ring].append((r.row, r.col))
    assert got == {
        (1, 1, 0): [(1, 1), (1, 6), (6, 6), (6, 7), (7, 7), (7, 6), (6, 6), (6, 1)],
        (1, 1, 1): [(2, 2), (5, 2), (5, 5), (2, 5)],
        (3, 3, 0): [(3, 3), (3, 4), (4, 4), (4, 3)],
    }


def test_long_rings_are_linked_by_tile(spark, monkeypatch):
    """A winding river over four tiles of the grid: the rounds see its chains, not its edges."""
    cls = -np.ones((21, 30), int)
    cls[::2] = 1
    cls[1::4, -1] = cls[3::4, 0] = 1
    sizes = []

    def counted(df, name, write=polygons.write_round):
        sizes.append(df.count())
        return write(df, name)

    monkeypatch.setattr(polygons, "write_round", counted)
    cells = _frame(spark, cls).selectExpr("huc", "row + 246 as row", "col + 1010 as col", "cls")
    rings, corners = polygons.region_rings(cells, ["huc"], "cls")
    (ring,) = rings.collect()
    assert 0 < max(sizes) < ring.n_edges / 5
    path = [(r.row - 246, r.col - 1010) for r in corners.orderBy("seq").collect()]
    assert dict(Counter(_unit_edges(path))) == dict(_boundary_brute(cls)[1])
