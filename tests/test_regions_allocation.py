"""Connected regions and allocation against brute-force versions."""

import heapq
import math

import numpy as np
import pytest

from floodmesh.operators import regions


def _labels_brute(cls, conn):
    n_r, n_c = cls.shape
    lab = -np.ones(cls.shape, int)
    nb = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if (a or b) and (conn == 8 or a == 0 or b == 0)]
    comps = []
    for r in range(n_r):
        for c in range(n_c):
            if cls[r, c] < 0 or lab[r, c] >= 0:
                continue
            stack, mem = [(r, c)], []
            lab[r, c] = len(comps)
            while stack:
                y, x = stack.pop()
                mem.append((y, x))
                for a, b in nb:
                    yy, xx = y + a, x + b
                    if 0 <= yy < n_r and 0 <= xx < n_c and lab[yy, xx] < 0 and cls[yy, xx] == cls[y, x]:
                        lab[yy, xx] = len(comps)
                        stack.append((yy, xx))
            comps.append(mem)
    return comps


def _holes(mem, shape):
    s = set(mem)
    n_r, n_c = shape
    seen = set()
    holes = 0
    for r in range(-1, n_r + 1):
        for c in range(-1, n_c + 1):
            if (r, c) in s or (r, c) in seen:
                continue
            stack, outside = [(r, c)], False
            seen.add((r, c))
            while stack:
                y, x = stack.pop()
                if y in (-1, n_r) or x in (-1, n_c):
                    outside = True
                for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1)):
                    yy, xx = y + a, x + b
                    if -1 <= yy <= n_r and -1 <= xx <= n_c and (yy, xx) not in s and (yy, xx) not in seen:
                        seen.add((yy, xx))
                        stack.append((yy, xx))
            holes += 0 if outside else 1
    return holes


@pytest.fixture(scope="module")
def classes():
    rng = np.random.default_rng(3)
    cls = rng.integers(0, 3, (14, 17))
    cls[rng.random(cls.shape) < 0.2] = -1
    cls[5:10, 5] = 1
    cls[5:10, 9] = 1
    cls[5, 5:10] = 1
    cls[9, 5:10] = 1
    cls[6:9, 6:9] = 2
    return cls


def _cells(spark, cls):
    rows = [("h", r, c, int(cls[r, c])) for r in range(cls.shape[0]) for c in range(cls.shape[1]) if cls[r, c] >= 0]
    return spark.createDataFrame(rows, "huc string, row int, col int, cls int")


@pytest.mark.parametrize("conn", [8, 4])
def test_cell_regions(spark, classes, conn):
    got = {(r.row, r.col): (r.first_row, r.first_col, r.size) for r in regions.cell_regions(_cells(spark, classes), ["huc"], "cls", conn).collect()}
    want = {}
    for mem in _labels_brute(classes, conn):
        f = min(mem)
        for cell in mem:
            want[cell] = (f[0], f[1], len(mem))
    assert got == want


def test_region_measures(spark, classes):
    got = {(r.first_row, r.first_col): (r.n_cells, r.sides, r.n_rings) for r in regions.region_measures(_cells(spark, classes), ["huc"], "cls").collect()}
    want = {}
    for mem in _labels_brute(classes, 8):
        s = set(mem)
        sides = sum(1 for (y, x) in mem for a, b in ((1, 0), (-1, 0), (0, 1), (0, -1)) if (y + a, x + b) not in s)
        want[min(mem)] = (len(mem), sides, 1 + _holes(mem, classes.shape))
    assert got == want
    assert any(v[2] > 1 for v in want.values())


def test_ring_of_eight_cells(spark):
    cls = np.ones((3, 3), int)
    cls[1, 1] = -1
    m = regions.region_measures(_cells(spark, cls), ["huc"], "cls").first()
    assert (m.n_cells, m.sides, m.n_rings) == (8, 16, 2)


def test_only_links_between_bands_of_rows_go_through_the_rounds(spark, monkeypatch):
    # Two columns of 600 rows that meet in the last row: one region over three bands.
    cells = [("h", r, c, 1) for r in range(600) for c in (0, 2)] + [("h", 599, 1, 1)]
    sent, components = [], regions.components

    def counted(nodes, edges, keys):
        sent.append(edges.count())
        return components(nodes, edges, keys)

    monkeypatch.setattr(regions, "components", counted)
    got = regions.cell_regions(spark.createDataFrame(cells, "huc string, row int, col int, cls int"), ["huc"], "cls", 8).collect()
    assert {(r.first_row, r.first_col, r["size"]) for r in got} == {(0, 0, len(cells))}
    assert len(got) == len(cells)
    assert sent == [4]
