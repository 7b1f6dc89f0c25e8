"""Confidence, timing, alerts and resampling against plain loops, on a small map that the tests make up."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from floodmesh.operators import forecast, resample
from floodmesh.plans import impact
from floodmesh.sources.tables import SCHEMAS

N = 8
START = dt.datetime(2026, 5, 14)
HOUR = dt.timedelta(hours=1)


def name(run, lead):
    return f"nwm.{run:%Y%m%d}/short_range/nwm.t{run:%H}z.short_range.channel_rt.f{lead:03d}.conus.nc"


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    rng = random.Random(8)
    box = lambda c0, r0, c1, r1: [(-97 + c * 0.001, 33 - r * 0.001) for c, r in ((c0, r0), (c1, r0), (c1, r1), (c0, r1), (c0, r0))]
    catchments = {(b, h): 100 + h % 3 for b in (0, 1) for h in range(10 * b, 10 * b + 5)}  # to their reaches
    curves = {k: sorted(rng.sample(range(2, 90), 3)) for k in catchments}
    cells = {(b, r, c): (10 * b + (r + c) % 5, rng.choice([None, round(rng.uniform(0, 4), 2)])) for b in (0, 1) for r in range(N) for c in range(N) if b == 0 or r < 4}
    flows = {}
    for k in range(5):
        for lead in (0, 1, 2, 3, 18, 19, 25):
            if rng.random() < 0.9:
                flows |= {(START + k * HOUR, lead, f): rng.choice([None, float("nan"), *[round(rng.uniform(0, 100), 1)] * 4]) for f in (100, 101, 102, 999)}
    rows = [(name(run, lead), f, q, run + HOUR) for (run, lead, f), q in flows.items()]
    flags = [("fid1", 1, [1] * 12 + [0], box(0, 0, 5, N)), ("fid2", 2, [1] * 3 + [0] * 10, box(5, 0, 7, N))]
    tables = {
        "watersheds": [("00010001", "made up", 4269, -97.0, 33.0, 0.001, 0.001, N, N, ("Polygon", [[box(0, 0, N, N)]]))],
        "terrain_cells": [("00010001", b, h, r, c, 5.0, hand) for (b, r, c), (h, hand) in cells.items()],
        "rating_curves": [("00010001", b, h, f, 1.5 * i, float(q)) for (b, h), f in catchments.items() for i, q in enumerate([0, *curves[b, h]])],
        "flow_forecast": rows + rows[:7],
        "tracts": [(fid, g, ("Polygon", [[ring]]), *f) for g, fid, f, ring in flags],
    }
    root = str(tmp_path_factory.mktemp("world"))
    for table, data in tables.items():
        spark.createDataFrame(data, SCHEMAS[table]).write.parquet(f"{root}/{table}.parquet")

    def stage(key, q):
        points = [(0, 0.0), *((x, 1.5 * (i + 1)) for i, x in enumerate(curves[key]))]
        for (a, s), (b, t) in zip(points, points[1:], strict=False):
            if a <= q < b:
                return s + (q - a) / (b - a) * (t - s)
        return points[-1][1]

    good = {k: q for k, q in flows.items() if q is not None and q == q}
    return root, catchments, cells, flows, good, stage


def wet_depths(world, run, lead):
    """{(row, col): depth} of one lead file."""
    _, catchments, cells, _, good, stage = world
    found = defaultdict(float)
    for (b, r, c), (h, hand) in cells.items():
        q = good.get((run, lead, catchments[b, h]))
        if hand is not None and q is not None and stage((b, h), q) > hand:
            found[r, c] = max(found[r, c], stage((b, h), q) - hand)
    return found


def plain_alerts(world, threshold):
    _, catchments, cells, flows, good, stage = world
    highest = lambda f, q: max(stage(k, q) for k, reach in catchments.items() if reach == f)
    found = {}
    for run in {r for r, _, _ in flows}:
        for f in set(catchments.values()):
            leads = {lead: q for (r, lead, reach), q in good.items() if (r, reach) == (run, f)}
            if leads and highest(f, max(leads.values())) >= threshold:
                peak = max(leads.values())
                first = min(lead for lead, q in leads.items() if highest(f, q) >= threshold)
                # Columns 0 to 4 lie in the tract with a score of 13.
                wet = {(r, c) for (b, r, c), (h, hand) in cells.items() if catchments[b, h] == f and hand is not None and stage((b, h), peak) > hand}
                found[run, f] = [peak, pytest.approx(highest(f, peak)), run + first * HOUR, sum(c < 5 for _, c in wet)]
    for (run, _), row in found.items():
        row.append(1 + sum(other[3] > row[3] for (r, _), other in found.items() if r == run))
    return found


def test_alerts(spark, world):
    got = {t: {(r.run_time, r.feature_id): list(r)[3:] for r in impact.reach_forecast_alerts(spark, world[0], threshold=t).collect()} for t in (1.8, 4.2)}
    assert all(got[t] == plain_alerts(world, t) for t in got)
    assert set(got[4.2]) < set(got[1.8])


def test_sampling_another_grid(spark):
    rng = random.Random(2)
    grid = {(r, c): float(rng.randint(0, 9)) for r in range(6) for c in range(6) if rng.random() < 0.7}
    x0, y0, d = 10.0, 50.0, 0.5
    points = [(i, x0 + rng.uniform(-0.2, 3.2), y0 - rng.uniform(-0.2, 3.2)) for i in range(300)] + [(300 + i, x0 + i * 0.25, y0 - i * 0.25) for i in range(12)]
    want = {}
    for i, x, y in points:
        u, v = (x - x0) / d, (y0 - y) / d
        if (math.floor(v), math.floor(u)) not in grid:
            continue
        r, c = math.floor(v - 0.5), math.floor(u - 0.5)
        near = {(r + a, c + b): abs(1 - a - (v - 0.5 - r)) * abs(1 - b - (u - 0.5 - c)) for a in (0, 1) for b in (0, 1)}
        weights = {k: w for k, w in near.items() if k in grid}
        want[i] = sum(grid[k] * w for k, w in weights.items()) / sum(weights.values())
    cells = spark.createDataFrame([("a", *k, v) for k, v in grid.items()], "huc string, row int, col int, svi double")
    rows = spark.createDataFrame([("a", x0, y0, d, d, *p) for p in points], "huc string, x0 double, y0 double, dx double, dy double, id int, x double, y double")
    got = {r.id: r.svi for r in resample.sample_bilinear(rows, cells, "svi", ["id"]).collect()}
    assert got == pytest.approx(want) and len(want) > 100


def test_paths_are_parsed_per_file(spark, tmp_path):
    """The newest cycle is found from the files' arrivals, not from every row."""
    rows = [(path, f, 1.0, START + HOUR) for path in (name(START, 1), name(START, 2), "notes.txt") for f in range(50)]
    spark.createDataFrame(rows, SCHEMAS["flow_forecast"]).write.parquet(str(tmp_path / "flows"))
    landed = forecast.arrivals(spark.read.parquet(str(tmp_path / "flows")))
    assert sorted(landed.collect()) == [(START, lead, START + HOUR) for lead in (1, 2)]
    plan = landed._jdf.queryExecution().optimizedPlan().toString()
    assert "RLIKE" in plan and "RLIKE" not in plan[plan.index("Aggregate [source_file"):]


def test_rows_look_up_the_times_of_their_file(spark, tmp_path):
    names = [f"nwm.20260514/short_range/nwm.t{h:02d}z.short_range.channel_rt.f001.conus.nc" for h in (3, 24)]
    raw = spark.createDataFrame([(n, k, 1.0, None) for n in [*names, "other.nc"] for k in (1, 2)], SCHEMAS["flow_forecast"])
    raw.write.parquet(f"{tmp_path}/rows")
    rows = forecast.forecast_rows(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted((r.source_file, r.run_time.hour, r.lead_hour, r.feature_id) for r in rows.collect()) == [(names[0], 3, 1, 1), (names[0], 3, 1, 2)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    parsed, counted = plan.index("make_timestamp"), plan.index("Aggregate [source_file")
    assert parsed < counted and "make_timestamp" not in plan[counted:]
