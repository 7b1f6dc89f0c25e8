"""Stencils against brute-force NumPy versions, at edges and holes."""

import re

import numpy as np
import pytest

from floodmesh.operators import resample


def _grid(spark, n_rows, n_cols):
    return spark.createDataFrame([("h", n_rows, n_cols, 0.0, 33.0, 0.0001, 0.0001)], "huc string, n_rows int, n_cols int, x0 double, y0 double, dx double, dy double")


def _cells(spark, a):
    rows = [("h", r, c, None if np.isnan(a[r, c]) else float(a[r, c])) for r in range(a.shape[0]) for c in range(a.shape[1])]
    # Some nodata cells have no row at all.
    rows = [x for x in rows if not (x[3] is None and (x[1] + x[2]) % 2 == 0)]
    return spark.createDataFrame(rows, "huc string, row int, col int, value double")


@pytest.fixture(scope="module")
def surface():
    rng = np.random.default_rng(7)
    a = rng.normal(5, 2, (9, 11))
    a[rng.random(a.shape) < 0.15] = np.nan
    return a


def test_bilinear_quarter_shift(spark, surface):
    cells = _cells(spark, surface).withColumnRenamed("value", "elevation")
    got = {(r.row, r.col): r.value for r in resample.warp_bilinear(cells, _grid(spark, 9, 11)).collect()}
    wts = [(0, 0, 9 / 16), (0, 1, 3 / 16), (1, 0, 3 / 16), (1, 1, 1 / 16)]
    for i in range(8):
        for j in range(10):
            if np.isnan(surface[i, j]):
                assert (i, j) not in got
                continue
            taps = [(w, surface[i + a, j + b]) for a, b, w in wts if not np.isnan(surface[i + a, j + b])]
            assert got[(i, j)] == pytest.approx(sum(w * v for w, v in taps) / sum(w for w, _ in taps))


def _ships_cells_once(df):
    """Whether cells travel by tile, and no sums travel to their cells after that."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "FlatMapGroupsInArrow" in plan and not re.search(r"hashpartitioning\(huc#\d+, row", plan)
