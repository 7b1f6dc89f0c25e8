"""The vulnerability raster against a plain version on squares; tracts and flags are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from floodmesh.config import PRESETS
from floodmesh.operators import vector, vulnerability

GEOMETRY = "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
FLAGS = PRESETS["notebook_2016"].flags
UNIT, CELL, SIZE = 0.0005, 0.001, 24  # squares of half a cell; the map is SIZE squares wide


def ring(c0, r0, c1, r1):
    """Outline of the squares in columns c0 to c1 and rows r0 to r1 (both ends excluded on the right)."""
    at = lambda c, r: (round(-97 + c * UNIT, 6), round(33 - r * UNIT, 6))
    return [at(c0, r0), at(c1, r0), at(c1, r1), at(c0, r1), at(c0, r0)]


def squares(c0, r0, c1, r1):
    return {(r, c) for r in range(r0, r1) for c in range(c0, c1)}


def touch(a, b):
    near = {(r + i, c + j) for r, c in a for i in (-1, 0, 1) for j in (-1, 0, 1)}
    return not a & b and bool(near & b)


def plain_grid(tracts, areas, flags):
    """{(huc, row, col): (fid, svi)}"""
    grid = {}
    for huc, area in areas.items():
        parts = {f: s & area for f, s in tracts.items() if s & area}
        for f, own in sorted(parts.items()):
            svi = 0
            for k, v in enumerate(flags[f]):
                if v == -999:
                    known = [flags[g][k] for g, other in parts.items() if flags[g][k] != -999 and touch(own, other)]
                    v = round(sum(known) / len(known)) if known else 0
                svi += v
            grid |= {(huc, r // 2, c // 2): (f, svi) for r, c in own}
    return grid


@pytest.fixture(scope="module")
def layers():
    rng = random.Random(4)
    boxes = {f: [(rng.randrange(SIZE - 6), rng.randrange(7))] for f in range(1, 9)}
    tracts = {f: [(c, r, c + rng.randint(1, 6), r + rng.randint(1, 6)) for c, r in b] for f, b in boxes.items()}
    # 20 and 21 have a part each in both watersheds, but touch only in 'b'; 24 lies in neither.
    tracts |= {20: [(8, 14, 10, 16), (14, 14, 16, 16)], 21: [(8, 18, 10, 20), (14, 16, 16, 18)]}
    tracts |= {22: [(0, 20, 2, 22), (4, 20, 6, 22)], 23: [(2, 20, 4, 22)], 24: [(30, 30, 32, 32)]}
    areas = {"a": [(0, 0, 12, 24), (3, 9, 7, 13)], "b": [(11, 2, 24, 24), (15, 9, 16, 12)]}
    flags = {f: [rng.choice([0, 1, 1, -999]) for _ in FLAGS] for f in tracts}
    flags[20], flags[21] = [-999] * len(FLAGS), [1] * len(FLAGS)
    return tracts, areas, flags


def test_grid_of_tract_parts(spark, layers):
    tracts, areas, flags = layers
    table = spark.createDataFrame(
        [(f, ("MultiPolygon", [[ring(*b)] for b in boxes]), *flags[f]) for f, boxes in tracts.items()],
        f"fid long, geometry {GEOMETRY}, " + ", ".join(f"{f} int" for f in FLAGS),
    )
    watersheds = spark.createDataFrame(
        [(h, 4269, -97.0, 33.0, CELL, CELL, SIZE // 2, SIZE // 2, ("Polygon", [[ring(*outer), ring(*hole)]])) for h, (outer, hole) in areas.items()],
        f"huc string, epsg int, x0 double, y0 double, dx double, dy double, n_rows int, n_cols int, boundary {GEOMETRY}",
    )
    got = {(r.huc, r.row, r.col): (r.fid, r.svi) for r in vulnerability.vulnerability_grid(table, watersheds, PRESETS["notebook_2016"]).collect()}
    whole = {f: set().union(*(squares(*b) for b in boxes)) for f, boxes in tracts.items()}
    want = plain_grid(whole, {h: squares(*outer) - squares(*hole) for h, (outer, hole) in areas.items()}, flags)
    assert got == want
    assert {h: svi for (h, _, _), (f, svi) in got.items() if f == 20} == {"a": 0, "b": len(FLAGS)}


def test_a_part_inside_another_tract_while_another_part_touches_it(spark):
    rows = [(1, [[ring(0, 0, 9, 9)]]), (2, [[ring(9, 0, 12, 3)], [ring(3, 3, 5, 5)]]), (3, [[ring(9, 3, 12, 6)], [ring(14, 3, 15, 5)]])]
    df = spark.createDataFrame([(f, ("MultiPolygon", parts)) for f, parts in rows], f"fid long, geometry {GEOMETRY}")
    pairs = {(r.fid, r.neighbor) for r in vector.touching_pairs(df.withColumn("other", F.lit(1)), "fid", "geometry").collect()}
    assert pairs == {(1, 3), (3, 1), (2, 3), (3, 2)}
