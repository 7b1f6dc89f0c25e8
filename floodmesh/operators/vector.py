"""Vector operators: polygon edges, spatial bucket joins and rasterisation.

Polygons are exploded into their edges, and every spatial join gets an
equi-key: the coarse tiles an envelope covers. A pair that shares several
tiles is kept only in the tile holding the lower-left corner of the overlap
of the two envelopes, so no distinct pass is needed. Rasterisation works per
edge and per grid row, so a polygon is never handled whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodmesh.functions.geometry import EPS, close_ring, crosses_ray, point_on_edge, ring_edges, ring_signed_area
from floodmesh.session import spread

# Default tile size (degrees) of the spatial bucket join.
DEFAULT_TILE = 0.01


def segments(df: DataFrame, geom: str, ids: list[str]) -> DataFrame:
    """One row per edge: ids, part, ring, x1, y1, x2, y2 (rings closed first)."""
    parts = df.select(*ids, F.posexplode(F.col(geom)["parts"]).alias("part", "_p"))
    rings = parts.select(*ids, "part", F.posexplode("_p").alias("ring", "_r"))
    return rings.select(*ids, "part", "ring", F.inline(ring_edges(close_ring(F.col("_r")))))


def with_envelope(df: DataFrame, geom: str) -> DataFrame:
    """Adds min_x, max_x, min_y, max_y of all vertices."""
    v = F.flatten(F.flatten(F.col(geom)["parts"]))
    return df.withColumn("_xs", F.transform(v, lambda p: p["x"])).withColumn("_ys", F.transform(v, lambda p: p["y"])).select(
        "*",
        F.array_min("_xs").alias("min_x"),
        F.array_max("_xs").alias("max_x"),
        F.array_min("_ys").alias("min_y"),
        F.array_max("_ys").alias("max_y"),
    ).drop("_xs", "_ys")


def _tiles(min_x: Column, max_x: Column, min_y: Column, max_y: Column, tile: float) -> Column:
    """All (tx, ty) tiles an envelope (widened by EPS) covers."""
    tx0 = F.floor((min_x - EPS) / tile).cast("long")
    tx1 = F.floor((max_x + EPS) / tile).cast("long")
    ty0 = F.floor((min_y - EPS) / tile).cast("long")
    ty1 = F.floor((max_y + EPS) / tile).cast("long")
    return F.flatten(
        F.transform(
            F.sequence(tx0, tx1),
            lambda tx: F.transform(F.sequence(ty0, ty1), lambda ty: F.struct(tx.alias("tx"), ty.alias("ty"))),
        )
    )


def envelope_pairs(left: DataFrame, right: DataFrame, tile: float = DEFAULT_TILE, on: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows whose envelopes (min_x, max_x, min_y, max_y, widened by EPS) meet.

    Both sides carry envelope columns named min_x, max_x, min_y, max_y; the
    right side's are renamed r_min_x and so on in the result. Rows pair only
    if they agree in the columns ``on``.
    """
    rcols = {c: f"r_{c}" for c in ("min_x", "max_x", "min_y", "max_y")}
    r = right
    for a, b in rcols.items():
        r = r.withColumnRenamed(a, b)
    lt = left.withColumn("_t", F.explode(_tiles(F.col("min_x"), F.col("max_x"), F.col("min_y"), F.col("max_y"), tile)))
    rt = r.withColumn("_t", F.explode(_tiles(F.col("r_min_x"), F.col("r_max_x"), F.col("r_min_y"), F.col("r_max_y"), tile)))
    # Envelopes are small, but every pair is compared in full.
    joined = spread(lt, "_t", *on).join(rt, ["_t", *on])
    ox = F.greatest(F.col("min_x"), F.col("r_min_x")) - EPS
    oy = F.greatest(F.col("min_y"), F.col("r_min_y")) - EPS
    meets = (
        (F.col("min_x") <= F.col("r_max_x") + EPS)
        & (F.col("r_min_x") <= F.col("max_x") + EPS)
        & (F.col("min_y") <= F.col("r_max_y") + EPS)
        & (F.col("r_min_y") <= F.col("max_y") + EPS)
    )
    home = (F.col("_t.tx") == F.floor(ox / tile)) & (F.col("_t.ty") == F.floor(oy / tile))
    return joined.filter(meets & home).drop("_t")


def _snap(t: Column, scale: Column) -> Column:
    """A cell coordinate within EPS (in degrees) of a whole number becomes that number."""
    r = F.round(t)
    return F.when(F.abs(t - r) * scale <= F.lit(EPS), r).otherwise(t)


def centre_cells(segs: DataFrame, group: list[str]) -> DataFrame:
    """Cells whose centre is inside or on the polygon, by the even-odd rule per ``group``.

    ``segs`` holds edges (x1, y1, x2, y2) with the grid columns x0, y0, dx,
    dy, n_rows, n_cols. Each edge yields its crossings with the centre lines of
    the rows it spans (half-open in y, so a vertex counts once); crossings of
    a row are sorted and paired into spans, and the spans are cut into cells.
    Result: group + row, col (a cell may repeat when it lies on an edge).
    """
    ymin = F.least("y1", "y2")
    ymax = F.greatest("y1", "y2")
    r_lo = F.greatest(F.floor((F.col("y0") - ymax) / F.col("dy") - 0.5) + 1, F.lit(0)).cast("int")
    r_hi = F.least(F.floor((F.col("y0") - ymin) / F.col("dy") - 0.5), F.col("n_rows") - 1).cast("int")
    sloped = segs.filter(F.col("y1") != F.col("y2")).select(
        *group, "x0", "y0", "dx", "dy", "n_rows", "n_cols", "x1", "y1", "x2", "y2", r_lo.alias("r_lo"), r_hi.alias("r_hi")
    ).filter(F.col("r_lo") <= F.col("r_hi"))
    rows = sloped.select("*", F.explode(F.sequence("r_lo", "r_hi")).alias("row"))
    yc = F.col("y0") - (F.col("row") + 0.5) * F.col("dy")
    xc = F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    # Crossings are few, the cells between them many.
    crossings = spread(rows.select(*group, "x0", "dx", "n_cols", "row", xc.alias("x")), *dict.fromkeys([*group, "x0", "dx", "n_cols", "row"]))
    per_row = crossings.groupBy(*group, "x0", "dx", "n_cols", "row").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    spans = per_row.select(
        *group, "x0", "dx", "n_cols", "row",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.floor(F.size("xs") / 2).cast("int") - 1),
                lambda k: F.struct(F.element_at("xs", 2 * k + 1).alias("a"), F.element_at("xs", 2 * k + 2).alias("b")),
            )
        ).alias("s"),
    ).filter(F.size("xs") >= 2)
    tol = F.lit(EPS) / F.col("dx")
    c_lo = F.greatest(F.ceil((F.col("s.a") - F.col("x0")) / F.col("dx") - 0.5 - tol), F.lit(0)).cast("int")
    c_hi = F.least(F.floor((F.col("s.b") - F.col("x0")) / F.col("dx") - 0.5 + tol), F.col("n_cols") - 1).cast("int")
    filled = (
        spans.select(*group, "row", c_lo.alias("c_lo"), c_hi.alias("c_hi"))
        .filter(F.col("c_lo") <= F.col("c_hi"))
        .select(*group, "row", F.explode(F.sequence("c_lo", "c_hi")).alias("col"))
    )
    # Centres lying on a horizontal edge are on the boundary, which counts as inside.
    ytol = F.lit(EPS) / F.col("dy")
    t = (F.col("y0") - F.col("y1")) / F.col("dy") - 0.5
    flat = segs.filter(F.abs(F.col("y1") - F.col("y2")) <= F.lit(EPS)).select(
        *group, F.round(t).cast("int").alias("row"), F.abs(t - F.round(t)).alias("_off"),
        F.greatest(F.ceil((F.least("x1", "x2") - F.col("x0")) / F.col("dx") - 0.5 - tol), F.lit(0)).cast("int").alias("c_lo"),
        F.least(F.floor((F.greatest("x1", "x2") - F.col("x0")) / F.col("dx") - 0.5 + tol), F.col("n_cols") - 1).cast("int").alias("c_hi"),
        "n_rows", ytol.alias("_ytol"),
    )
    on_edge = flat.filter(
        (F.col("_off") <= F.col("_ytol")) & (F.col("row") >= 0) & (F.col("row") < F.col("n_rows")) & (F.col("c_lo") <= F.col("c_hi"))
    ).select(*group, "row", F.explode(F.sequence("c_lo", "c_hi")).alias("col"))
    return filled.unionByName(on_edge)


def _clip_x(y_lo: Column, y_hi: Column) -> tuple[Column, Column]:
    """x range of the edge restricted to y in [y_lo, y_hi] (the whole range if horizontal)."""
    horizontal = F.col("y1") == F.col("y2")
    slope = (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))
    xa = F.col("x1") + (y_lo - F.col("y1")) * slope
    xb = F.col("x1") + (y_hi - F.col("y1")) * slope
    lo = F.when(horizontal, F.least("x1", "x2")).otherwise(F.least(xa, xb))
    hi = F.when(horizontal, F.greatest("x1", "x2")).otherwise(F.greatest(xa, xb))
    return lo, hi


def interior_touch_cells(segs: DataFrame, keep: list[str]) -> DataFrame:
    """Cells whose open interior holds a point of an edge (EPS from an edge counts as on it).

    Together with centre_cells this gives the cells a polygon overlaps with
    positive area: such a cell either contains boundary in its interior or lies
    wholly inside. Result: keep + row, col.
    """
    ymin = F.least("y1", "y2")
    ymax = F.greatest("y1", "y2")
    r_lo = F.greatest(F.floor((F.col("y0") - ymax + EPS) / F.col("dy") - 1) + 1, F.lit(0)).cast("int")
    r_hi = F.least(F.ceil((F.col("y0") - ymin - EPS) / F.col("dy")) - 1, F.col("n_rows") - 1).cast("int")
    rows = segs.select("*", r_lo.alias("r_lo"), r_hi.alias("r_hi")).filter(F.col("r_lo") <= F.col("r_hi")).select(
        "*", F.explode(F.sequence("r_lo", "r_hi")).alias("row")
    )
    ytop = F.col("y0") - F.col("row") * F.col("dy")
    ybot = ytop - F.col("dy")
    xa, xb = _clip_x(F.greatest(ymin, ybot), F.least(ymax, ytop))
    c_lo = F.greatest(F.floor((xa + EPS - F.col("x0")) / F.col("dx")), F.lit(0)).cast("int")
    c_hi = F.least(F.ceil((xb - EPS - F.col("x0")) / F.col("dx")) - 1, F.col("n_cols") - 1).cast("int")
    return (
        rows.select(*keep, "row", c_lo.alias("c_lo"), c_hi.alias("c_hi"))
        .filter(F.col("c_lo") <= F.col("c_hi"))
        .select(*keep, "row", F.explode(F.sequence("c_lo", "c_hi")).alias("col"))
    )


def halfopen_touch_cells(segs: DataFrame, keep: list[str]) -> DataFrame:
    """Cells holding a point of an edge, cells being half-open.

    Cell (r, c) holds x0 + c*dx <= x < x0 + (c+1)*dx and
    y0 - (r+1)*dy < y <= y0 - r*dy; coordinates within EPS of a cell edge
    count as on it. Result: keep + row, col (inside the grid).
    """
    ymin = F.least("y1", "y2")
    ymax = F.greatest("y1", "y2")
    yscale = F.col("dy")
    xscale = F.col("dx")

    def row_of(y: Column) -> Column:
        return F.floor(_snap((F.col("y0") - y) / F.col("dy"), yscale))

    def col_of(x: Column) -> Column:
        return F.floor(_snap((x - F.col("x0")) / F.col("dx"), xscale))

    r_lo = F.greatest(row_of(ymax), F.lit(0)).cast("int")
    r_hi = F.least(row_of(ymin), F.col("n_rows") - 1).cast("int")
    rows = segs.select("*", r_lo.alias("r_lo"), r_hi.alias("r_hi")).filter(F.col("r_lo") <= F.col("r_hi")).select(
        "*", F.explode(F.sequence("r_lo", "r_hi")).alias("row")
    )
    ytop = F.col("y0") - F.col("row") * F.col("dy")
    ybot = ytop - F.col("dy")
    xa, xb = _clip_x(F.greatest(ymin, ybot), F.least(ymax, ytop))
    c_lo = F.greatest(col_of(xa), F.lit(0)).cast("int")
    c_hi = F.least(col_of(xb), F.col("n_cols") - 1).cast("int")
    return (
        rows.select(*keep, "row", c_lo.alias("c_lo"), c_hi.alias("c_hi"))
        .filter(F.col("c_lo") <= F.col("c_hi"))
        .select(*keep, "row", F.explode(F.sequence("c_lo", "c_hi")).alias("col"))
    )


def overlap_cells(segs: DataFrame, group: list[str], keep: list[str]) -> DataFrame:
    """Cells a polygon overlaps with positive area (the all-touched burn).

    ``group`` identifies one polygon part for the even-odd fill; ``keep`` are
    the columns that identify the burned feature in the result.
    """
    return overlap_hits(segs, group, keep).distinct()


def overlap_hits(segs: DataFrame, group: list[str], keep: list[str]) -> DataFrame:
    """The cells of overlap_cells, those on an edge several times: for aggregates that repeats don't change."""
    inside = centre_cells(segs, group).select(*keep, "row", "col")
    return inside.unionByName(interior_touch_cells(segs, keep))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)


def _point_segment_dist(px, py, ax, ay, bx, by) -> Column:
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - ax) * dx + (py - ay) * dy) / len2))).otherwise(0.0)
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _directed_edges(polygons: DataFrame, geom: str, id_col: str) -> DataFrame:
    """Edges (x1, y1, x2, y2) with the interior on their left, and the vertex after each (x3, y3).

    The first ring of a part runs counter-clockwise and its holes clockwise;
    repeated vertices are dropped. ``many`` tells polygons of several parts.
    """
    parts = polygons.select(F.col(id_col).alias("a"), (F.size(F.col(geom)["parts"]) > 1).alias("many"), F.explode(F.col(geom)["parts"]).alias("_p"))
    rings = parts.select("a", "many", F.posexplode("_p").alias("ring", "_r")).select("a", "many", "ring", close_ring(F.col("_r")).alias("_r"))
    rings = rings.withColumn("_r", F.filter("_r", lambda p, i: (i == 0) | (p != F.get("_r", i - 1))))
    forward = (ring_signed_area(F.col("_r")) > 0) == (F.col("ring") == 0)
    edges = rings.select("a", "many", ring_edges(F.when(forward, F.col("_r")).otherwise(F.reverse("_r"))).alias("_e")).filter(F.size("_e") > 0)
    following = F.concat(F.slice("_e", 2, F.size("_e")), F.slice("_e", 1, 1))
    return edges.select("a", "many", F.inline(F.zip_with("_e", following, lambda e, n: F.struct(
        e["x1"].alias("x1"), e["y1"].alias("y1"), e["x2"].alias("x2"), e["y2"].alias("y2"),
        n["x2"].alias("x3"), n["y2"].alias("y3"),
    ))))


def _left_of(ux, uy, vx, vy) -> Column:
    """Direction v turns left from u, by more than rounding of the coordinates explains."""
    return ux * vy - uy * vx > 2 * EPS * F.greatest(F.hypot(ux, uy), F.hypot(vx, vy))


def _enters(edge, other) -> Column:
    """From a contact with ``other``, ``edge`` runs into the interior of the other polygon.

    ``edge``: x1, y1, x2, y2. ``other``: the same with the following vertex,
    interior on the left. A contact inside the other edge asks for its left
    side; one at its end asks for the angle between it and the following edge.
    """
    u1, v1, u2, v2, u3, v3 = other
    found = F.lit(False)
    for px, py, qx, qy in (edge, (*edge[2:], *edge[:2])):
        dx, dy = qx - px, qy - py
        ax, ay, bx, by = u3 - u2, v3 - v2, u1 - u2, v1 - v2
        after, before = _left_of(ax, ay, dx, dy), _left_of(dx, dy, bx, by)
        in_angle = F.when(_left_of(ax, ay, bx, by), after & before).otherwise(after | before)
        at_end = F.hypot(px - u2, py - v2) <= EPS
        at_start = F.hypot(px - u1, py - v1) <= EPS
        on_edge = _point_segment_dist(px, py, u1, v1, u2, v2) <= EPS
        found = found | (at_end & in_angle) | (on_edge & ~at_end & ~at_start & _left_of(u2 - u1, v2 - v1, dx, dy))
    return found


def _run_together(edge, other) -> Column:
    """Two edges that touch share a stretch and have their interiors on the same side of it."""
    x1, y1, x2, y2 = edge
    u1, v1, u2, v2 = other
    ex, ey, fx, fy = x2 - x1, y2 - y1, u2 - u1, v2 - v1
    length = F.hypot(fx, fy)
    start = ((x1 - u1) * fx + (y1 - v1) * fy) / length
    end = ((x2 - u1) * fx + (y2 - v1) * fy) / length
    parallel = ~_left_of(ex, ey, fx, fy) & ~_left_of(fx, fy, ex, ey)
    return parallel & (F.least(end, length) - F.greatest(start, F.lit(0.0)) > 2 * EPS)


def touching_pairs(polygons: DataFrame, id_col: str, geom: str, tile: float = DEFAULT_TILE) -> DataFrame:
    """Ordered pairs (id, neighbor) of polygons whose boundaries meet while their interiors do not."""
    return touching(_directed_edges(polygons, geom, id_col), id_col, tile)


def touching(segs: DataFrame, id_col: str, tile: float = DEFAULT_TILE, on: Sequence[str] = ()) -> DataFrame:
    """The same for regions given by their directed edges; only those that agree in ``on`` are compared.

    ``segs``: on, a (the id), many (whether the region may have several parts),
    x1, y1, x2, y2 with the interior on the left, and x3, y3, the end of the
    edge that follows. Edges are bucketed by tile and joined within tiles; two
    edges meet when they come within EPS, so a shared corner is enough to touch.
    Interiors overlap when two edges cross, when an edge runs from a contact into
    the other polygon, when both polygons lie on the same side of a shared
    stretch (a polygon inside another, or equal to it), or when one part lies
    inside the other polygon without contact while another part touches it.
    """
    boxed = segs.select(
        *on, "a", "x1", "y1", "x2", "y2", "x3", "y3",
        F.least("x1", "x2").alias("min_x"), F.greatest("x1", "x2").alias("max_x"),
        F.least("y1", "y2").alias("min_y"), F.greatest("y1", "y2").alias("max_y"),
    )
    other = boxed.withColumnsRenamed({"a": "b", "x1": "u1", "y1": "v1", "x2": "u2", "y2": "v2", "x3": "u3", "y3": "v3"})
    pairs = envelope_pairs(boxed, other, tile, on).filter(F.col("a") < F.col("b"))
    e = x1, y1, x2, y2 = [F.col(c) for c in ("x1", "y1", "x2", "y2")]
    f = u1, v1, u2, v2 = [F.col(c) for c in ("u1", "v1", "u2", "v2")]
    dist = F.least(
        _point_segment_dist(x1, y1, u1, v1, u2, v2),
        _point_segment_dist(x2, y2, u1, v1, u2, v2),
        _point_segment_dist(u1, v1, x1, y1, x2, y2),
        _point_segment_dist(u2, v2, x1, y1, x2, y2),
    )
    o1 = _orient(x1, y1, x2, y2, u1, v1)
    o2 = _orient(x1, y1, x2, y2, u2, v2)
    o3 = _orient(u1, v1, u2, v2, x1, y1)
    o4 = _orient(u1, v1, u2, v2, x2, y2)
    crossing = (o1 * o2 < 0) & (o3 * o4 < 0)
    met = pairs.withColumn("near", dist <= EPS).withColumn("crossing", crossing).filter("near or crossing")
    inside = _enters(e, [*f, F.col("u3"), F.col("v3")]) | _enters(f, [*e, F.col("x3"), F.col("y3")]) | _run_together(e, f)
    overlap = F.when(F.col("near"), inside).otherwise(F.lit(True))
    one_way = met.select(*on, "a", "b", overlap.alias("overlap")).groupBy(*on, "a", "b").agg(F.bool_or("overlap").alias("overlap")).filter("not overlap")
    both = one_way.select(*on, F.explode(F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
    )).alias("p")).select(*on, "p.*")
    # Each ring has a westernmost vertex, so these show every part that lies inside the other polygon.
    here, before, after = [F.struct(F.col(f"x{k}").alias("x"), F.col(f"y{k}").alias("y")) for k in (2, 1, 3)]
    west = segs.filter(F.col("many") & (here < before) & (here < after)).select(*on, "a", F.col("x2").alias("px"), F.col("y2").alias("py"))
    outlines = segs.groupBy(*on, F.col("a").alias("b")).agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    px, py = F.col("px"), F.col("py")
    strictly = (F.size(F.filter("edges", lambda e: crosses_ray(px, py, e))) % 2 == 1) & ~F.exists("edges", lambda e: point_on_edge(px, py, e))
    nested = both.join(west, [*on, "a"]).join(outlines, [*on, "b"]).filter(strictly).select(*on, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    apart = both.withColumns({"low": F.least("a", "b"), "high": F.greatest("a", "b")}).join(
        nested.withColumnsRenamed({"a": "low", "b": "high"}), [*on, "low", "high"], "left_anti"
    )
    return apart.select(*on, F.col("a").alias(id_col), F.col("b").alias("neighbor"))
