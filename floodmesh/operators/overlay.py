"""Unions and intersections of polygons as directed boundaries.

Every part of every polygon is a shape. The edges of all shapes of a region are
cut where they meet, and each piece is asked which shapes lie on its left and on
its right. The pieces with the region on one side only are its boundary, turned
so that the region is on the left. Areas and envelopes are sums over them.

Edges meet in a join by tile, and so do pieces and the shapes around them: the
work is spread over the map, and no region is held in one task. Only
``polygons`` gathers, and then one ring at a time, because a polygon is one value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmesh.functions.geometry import EPS, close_ring, crosses_ray, ring_edges, ring_signed_area
from floodmesh.operators.polygons import ring_labels
from floodmesh.operators.vector import envelope_pairs, with_envelope

TILE = 0.005
# Points closer than this (degrees) are one; a piece is judged this far beside its middle.
SAME, BESIDE = 2e-12, 1e-12
# Areas below this (square degrees) come from rounding and don't count.
SMALLEST_AREA = 1e-14
ENDS = ["x1", "y1", "x2", "y2"]
BOX = ["min_x", "max_x", "min_y", "max_y"]
BOUNDS = ["west", "east", "south", "north"]

# Tasks get this module by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shapes(polygons: DataFrame, keys: list[str], geom: str, clip: bool = False, scale: float = 1.0) -> DataFrame:
    """One row per part of each polygon: keys, clip, edges and their envelope. NULL geometries give none.

    ``scale`` multiplies the coordinates; the tolerances of this module are made for degrees.
    """
    parts = polygons.select(*keys, F.explode(F.col(geom)["parts"]).alias("_p"))
    if scale != 1:
        scaled = lambda p: F.struct((p["x"] * scale).alias("x"), (p["y"] * scale).alias("y"))
        parts = parts.withColumn("_p", F.transform("_p", lambda r: F.transform(r, scaled)))
    edges = F.filter(F.flatten(F.transform("_p", lambda r: ring_edges(close_ring(r)))), lambda e: (e["x1"] != e["x2"]) | (e["y1"] != e["y2"]))
    rows = parts.select(*keys, F.lit(clip).alias("clip"), edges.alias("edges")).where(F.size("edges") > 0)
    low = lambda c: F.array_min(F.transform("edges", lambda e: e[c]))
    high = lambda c: F.array_max(F.transform("edges", lambda e: e[c]))
    return rows.select("*", low("x1").alias("min_x"), high("x1").alias("max_x"), low("y1").alias("min_y"), high("y1").alias("max_y"))


def _cut_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Points inside edge (x1, y1, x2, y2) where edge (u1, v1, u2, v2) meets it, with their place t along it."""
    for batch in batches:
        e = [batch[c].to_numpy() for c in ENDS]
        f = [batch[c].to_numpy() for c in ("u1", "v1", "u2", "v2")]
        # Both edges of a crossing get the same point: it is worked out from the first of the two.
        swap = np.zeros(len(e[0]), bool)
        for a, b in zip(reversed(e), reversed(f), strict=True):
            swap = np.where(a == b, swap, a > b)
        p, q = ([np.where(swap, b, a) for a, b in zip(e, f, strict=True)], [np.where(swap, a, b) for a, b in zip(e, f, strict=True)])
        px, py, qx, qy = p[2] - p[0], p[3] - p[1], q[2] - q[0], q[3] - q[1]
        d = px * qy - py * qx
        with np.errstate(divide="ignore", invalid="ignore"):
            s = ((q[0] - p[0]) * qy - (q[1] - p[1]) * qx) / d
            r = ((q[0] - p[0]) * py - (q[1] - p[1]) * px) / d
        crossing = (d != 0) & (s > 0) & (s < 1) & (r > 0) & (r < 1)
        s = np.where(crossing, s, 0)
        dx, dy = e[2] - e[0], e[3] - e[1]
        length = np.hypot(dx, dy)
        found = []
        # On an upright or level edge the crossing keeps that edge's coordinate to the last bit.
        x = np.select([px == 0, qx == 0], [p[0], q[0]], p[0] + s * px)
        y = np.select([py == 0, qy == 0], [p[1], q[1]], p[1] + s * py)
        ends = [(f[0], f[1], np.full(len(dx), True)), (f[2], f[3], np.full(len(dx), True)), (x, y, crossing)]
        for x, y, there in ends:
            t = ((x - e[0]) * dx + (y - e[1]) * dy) / length
            near = np.abs((x - e[0]) * dy - (y - e[1]) * dx) / length <= SAME
            i = np.flatnonzero(there & near & (t > SAME) & (t < length - SAME))
            found.append((i, t[i], x[i], y[i]))
        i, t, x, y = (np.concatenate(c) for c in zip(*found, strict=True))
        keep = batch.select([c for c in batch.schema.names if c not in ("u1", "v1", "u2", "v2")]).take(pa.array(i))
        yield pa.RecordBatch.from_arrays([*keep.columns, pa.array(t), pa.array(x), pa.array(y)], [*keep.schema.names, "t", "px", "py"])


def _spot(x: Column, y: Column) -> Column:
    """The same value for all points that count as one."""
    return F.struct(F.round(x / SAME).cast("long").alias("x"), F.round(y / SAME).cast("long").alias("y"))


def _within(rows: DataFrame) -> DataFrame:
    """Rows with their envelope cut to the bounds west, east, south, north; those outside are dropped."""
    cut = {c: (F.greatest if c.startswith("min") else F.least)(c, b) for c, b in zip(BOX, BOUNDS, strict=True)}
    near = (F.col("min_x") <= F.col("max_x") + 2 * EPS) & (F.col("min_y") <= F.col("max_y") + 2 * EPS)
    return rows.withColumns(cut).drop(*BOUNDS).where(near)


def pieces(shape_rows: DataFrame, keys: list[str], tile: float = TILE) -> DataFrame:
    """Edges of all shapes cut where they meet: keys, x1, y1, x2, y2, each piece once.

    An edge is looked at inside the envelope of its shape only; one that lies outside is left out.
    """
    a, b = F.struct(F.col("e.x1").alias("x"), F.col("e.y1").alias("y")), F.struct(F.col("e.x2").alias("x"), F.col("e.y2").alias("y"))
    lines = shape_rows.select(*keys, *BOX, F.explode("edges").alias("e")).select(*keys, *BOX, F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    lines = lines.select(*keys, F.col("a.x").alias("x1"), F.col("a.y").alias("y1"), F.col("b.x").alias("x2"), F.col("b.y").alias("y2"), *BOX)
    lines = _within(lines.withColumnsRenamed(dict(zip(BOX, BOUNDS, strict=True))).select(
        "*", F.least("x1", "x2").alias("min_x"), F.greatest("x1", "x2").alias("max_x"), F.least("y1", "y2").alias("min_y"), F.greatest("y1", "y2").alias("max_y")
    ))
    boxed = lines.groupBy(*keys, *ENDS).agg(*[(F.min if c.startswith("min") else F.max)(c).alias(c) for c in BOX])
    lines = boxed.select(*keys, *ENDS)
    other = boxed.withColumnsRenamed({"x1": "u1", "y1": "v1", "x2": "u2", "y2": "v2"})
    met = envelope_pairs(boxed, other, tile, keys).select(*keys, *ENDS, "u1", "v1", "u2", "v2")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
    cuts = met.mapInArrow(_cut_points, f"{types}, t double, px double, py double")
    point = lambda t, x, y: F.struct(t.alias("t"), x.alias("x"), y.alias("y"))
    start = lines.select("*", F.lit(0.0).alias("t"), F.col("x1").alias("px"), F.col("y1").alias("py"))
    chains = start.unionByName(cuts).groupBy(*keys, *ENDS).agg(F.array_sort(F.collect_set(point(F.col("t"), F.col("px"), F.col("py")))).alias("c"))
    chain = F.concat("c", F.array(point(F.lit(float("inf")), F.col("x2"), F.col("y2"))))
    cut = chains.select(*keys, chain.alias("c")).select(*keys, F.inline(ring_edges(F.col("c"))))
    ends = F.struct(_spot(F.col("x1"), F.col("y1")).alias("a"), _spot(F.col("x2"), F.col("y2")).alias("b"))
    once = cut.withColumn("at", ends).where("at.a != at.b").groupBy(*keys, "at").agg(F.min(F.struct(*ENDS)).alias("p"))
    return once.select(*keys, "p.*")


def boundary(shape_rows: DataFrame, keys: list[str], clipped: bool = True, tile: float = TILE) -> DataFrame:
    """Boundary of each region: keys, x1, y1, x2, y2 with the region on the left.

    The region of a key is the union of its shapes, if ``clipped`` cut to the
    union of those marked ``clip``. A key without area has no rows.
    """
    dx, dy = F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")
    found = pieces(shape_rows, keys, tile).select(
        "*", ((F.col("x1") + F.col("x2")) / 2).alias("mx"), ((F.col("y1") + F.col("y2")) / 2).alias("my"),
        (-dy / F.hypot(dx, dy) * BESIDE).alias("nx"), (dx / F.hypot(dx, dy) * BESIDE).alias("ny"),
    )
    found = found.select("*", F.col("mx").alias("min_x"), F.col("mx").alias("max_x"), F.col("my").alias("min_y"), F.col("my").alias("max_y"))
    around = envelope_pairs(found, shape_rows, tile, keys)

    def inside(sign: int) -> Column:
        x, y = F.col("mx") + sign * F.col("nx"), F.col("my") + sign * F.col("ny")
        return F.size(F.filter("edges", lambda e: crosses_ray(x, y, e))) % 2 == 1

    sides = around.select(*keys, *ENDS, "clip", inside(1).alias("left"), inside(-1).alias("right"))
    has = lambda side, clip: F.bool_or(F.col(side) & (F.col("clip") == clip))
    judged = sides.groupBy(*keys, *ENDS).agg(
        *[has(side, clip).alias(f"{side}_{clip}") for side in ("left", "right") for clip in (False, True)]
    )
    left, right = F.col("left_False"), F.col("right_False")
    if clipped:
        left, right = left & F.col("left_True"), right & F.col("right_True")
    turned = [F.when(left, F.col(c)).otherwise(F.col(o)).alias(c) for c, o in zip(ENDS, ["x2", "y2", "x1", "y1"], strict=True)]
    return judged.where(left != right).select(*keys, *turned)


def cut(polygons: DataFrame, keys: list[str], geom: str, areas: DataFrame, area_keys: list[str], area_geom: str) -> DataFrame:
    """Boundary of every polygon inside every area that it has a share of: keys, area_keys, x1, y1, x2, y2."""
    both = [*keys, *area_keys]
    boxed = with_envelope(areas.select(*area_keys, area_geom), area_geom).drop(area_geom)
    pairs = envelope_pairs(with_envelope(polygons.select(*keys, geom), geom), boxed).select(*both, geom, *BOX)
    return boundary(shapes(pairs, both, geom).unionByName(surroundings(pairs, both, areas, area_keys, area_geom)), both)


def surroundings(pairs: DataFrame, both: list[str], areas: DataFrame, area_keys: list[str], area_geom: str) -> DataFrame:
    """Shapes of the areas that polygons are cut to, each with the envelope that it shares with its polygon.

    A large area is thus spread over the tiles of the polygon, not over all of its own for every polygon.
    """
    near = pairs.select(*both, *[F.col(c).alias(b) for c, b in zip(BOX, BOUNDS, strict=True)])
    around = shapes(areas, area_keys, area_geom, clip=True).join(near, area_keys)
    # Whether a point of the polygon is inside depends only on edges level with it, to its right.
    level = F.filter("edges", lambda e: (
        (F.greatest(e["y1"], e["y2"]) >= F.col("south") - EPS)
        & (F.least(e["y1"], e["y2"]) <= F.col("north") + EPS)
        & (F.greatest(e["x1"], e["x2"]) >= F.col("west") - EPS)
    ))
    return _within(around.withColumn("edges", level))


def area() -> Column:
    """Aggregate: the area that boundary rows enclose, measured from the lowest of them."""
    width = F.col("x1") - F.col("x2")
    return F.sum(width * (F.col("y1") + F.col("y2")) / 2) - F.sum(width) * F.min("y1")


def measures(edges: DataFrame, keys: list[str]) -> DataFrame:
    """keys, area and envelope (west, east, south, north) of regions with an area."""
    return edges.groupBy(*keys).agg(
        area().alias("area"), F.min("x1").alias("west"), F.max("x1").alias("east"), F.min("y1").alias("south"), F.max("y1").alias("north")
    ).where(F.col("area") > SMALLEST_AREA)


def with_next(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Boundary edges with the end (x3, y3) of the edge that follows them around the same corner of the region."""
    after = edges.select(*keys, _spot(F.col("x1"), F.col("y1")).alias("at"), F.struct(*ENDS).alias("next"))
    met = edges.withColumn("at", _spot(F.col("x2"), F.col("y2"))).join(after, [*keys, "at"])
    bx, by = F.col("x1") - F.col("x2"), F.col("y1") - F.col("y2")
    ax, ay = F.col("next.x2") - F.col("next.x1"), F.col("next.y2") - F.col("next.y1")
    # Clockwise from the way back; the region fills the angle up to the first edge that leaves.
    angle = F.atan2(bx * ay - by * ax, bx * ax + by * ay)
    clockwise = F.when(angle < 0, -angle).otherwise(2 * F.pi() - angle)
    first = met.groupBy(*keys, *ENDS).agg(F.min_by("next", clockwise).alias("next"))
    return first.select(*keys, *ENDS, F.col("next.x2").alias("x3"), F.col("next.y2").alias("y3"), "next")


def _simple_rings(ring):
    """A closed walk (points without the repeated last one) cut where it passes a point twice."""
    found, path, seen = [], [], {}
    for p in [*ring, ring[0]]:
        at = round(p["x"] / SAME), round(p["y"] / SAME)
        if at in seen:
            start = seen[at]
            found.append([*path[start:], path[start]])
            for q in path[start:]:
                seen.pop((round(q["x"] / SAME), round(q["y"] / SAME)))
            path = path[:start]
        seen[at] = len(path)
        path.append(p)
    return [r for r in found if len(r) > 3]


def rings(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Closed rings of each region, none touching itself: keys, ring, area (below zero for gaps) and envelope."""
    number = lambda points: F.xxhash64(*keys, *points)
    linked = with_next(edges, keys).select(
        *keys, F.lit(0).alias("label"), number(ENDS).alias("id"), number([f"next.{c}" for c in ENDS]).alias("nxt"), F.struct(F.col("x1").alias("x"), F.col("y1").alias("y")).alias("p")
    )
    placed = ring_labels(linked, keys).select(*keys, "id", "ring", "seq")
    walks = placed.join(linked.select(*keys, "id", "p"), [*keys, "id"]).groupBy(*keys, "ring").agg(F.array_sort(F.collect_list(F.struct("seq", "p"))).alias("w"))
    point = "struct<x:double,y:double>"
    cut = F.udf(_simple_rings, f"array<array<{point}>>")
    each = walks.select(*keys, F.explode(cut(F.transform("w", lambda w: w["p"]))).alias("ring"))
    of = lambda agg, c: agg(F.transform("ring", lambda p: p[c]))
    return each.select(
        *keys, "ring", ring_signed_area(F.col("ring")).alias("area"),
        of(F.array_min, "x").alias("min_x"), of(F.array_max, "x").alias("max_x"), of(F.array_min, "y").alias("min_y"), of(F.array_max, "y").alias("max_y"),
    ).where(F.abs("area") >= SMALLEST_AREA)


def polygons(edges: DataFrame, keys: list[str], tile: float = TILE) -> DataFrame:
    """The polygons of each region: keys, geometry, area, n_holes, west, east, south, north.

    Pieces that meet only at points are separate polygons, and so are gaps.
    """
    found = rings(edges, keys)
    outer = found.where("area > 0").withColumn("id", F.xxhash64(*keys, "ring"))
    a, b = F.element_at("ring", 1), F.element_at("ring", 2)
    dx, dy = b["x"] - a["x"], b["y"] - a["y"]
    # A point of the region beside the gap; of the outer rings around it the smallest is the gap's own.
    x, y = (a["x"] + b["x"]) / 2 - dy / F.hypot(dx, dy) * BESIDE, (a["y"] + b["y"]) / 2 + dx / F.hypot(dx, dy) * BESIDE
    gaps = found.where("area < 0").select(*keys, F.col("ring").alias("gap"), F.col("area").alias("gap_area"), x.alias("x"), y.alias("y"))
    gaps = gaps.select("*", F.col("x").alias("min_x"), F.col("x").alias("max_x"), F.col("y").alias("min_y"), F.col("y").alias("max_y"))
    around = envelope_pairs(gaps, outer, tile, keys).where(F.size(F.filter(ring_edges(F.col("ring")), lambda e: crosses_ray(F.col("x"), F.col("y"), e))) % 2 == 1)
    own = around.groupBy(*keys, "gap", "gap_area").agg(F.min_by("id", "area").alias("id"))
    held = own.groupBy(*keys, "id").agg(F.sort_array(F.collect_list("gap")).alias("gaps"), F.sum("gap_area").alias("gap_area"))
    whole = outer.join(held, [*keys, "id"], "left")
    all_rings = F.concat(F.array("ring"), F.coalesce("gaps", F.array().cast(found.select(F.array("ring")).schema[0].dataType)))
    return whole.select(
        *keys, F.struct(F.lit("Polygon").alias("kind"), F.array(all_rings).alias("parts")).alias("geometry"),
        (F.col("area") + F.coalesce("gap_area", F.lit(0.0))).alias("area"), (F.size(all_rings) - 1).alias("n_holes"),
        F.col("min_x").alias("west"), F.col("max_x").alias("east"), F.col("min_y").alias("south"), F.col("max_y").alias("north"),
    )
