"""Column expressions over polygon geometry.

A geometry is struct<kind, parts: array<array<array<struct<x, y>>>>> (part,
ring, vertex). All measures are planar in the coordinates given.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinates this close (degrees) count as equal, and as on a cell edge.
EPS = 1e-9


def close_ring(ring: Column) -> Column:
    """Append the first vertex when the ring is open."""
    first = F.element_at(ring, 1)
    last = F.element_at(ring, -1)
    is_open = (first["x"] != last["x"]) | (first["y"] != last["y"])
    return F.when(F.size(ring) > 0, F.when(is_open, F.concat(ring, F.array(first))).otherwise(ring)).otherwise(ring)


def ring_edges(ring: Column) -> Column:
    """Consecutive vertex pairs as struct(x1, y1, x2, y2); empty for fewer than 2 vertices."""
    k = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.zip_with(
        F.slice(ring, 1, k),
        F.slice(ring, 2, k),
        lambda a, b: F.named_struct(
            F.lit("x1"), a["x"], F.lit("y1"), a["y"], F.lit("x2"), b["x"], F.lit("y2"), b["y"]
        ),
    )


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring (positive when counter-clockwise).

    Vertices are taken relative to the first one, which avoids cancellation
    between large coordinates.
    """
    ox = F.element_at(ring, 1)["x"]
    oy = F.element_at(ring, 1)["y"]
    return F.aggregate(
        ring_edges(ring),
        F.lit(0.0),
        lambda acc, e: acc + ((e["x1"] - ox) * (e["y2"] - oy) - (e["x2"] - ox) * (e["y1"] - oy)),
    ) / F.lit(2.0)


def ring_length(ring: Column) -> Column:
    return F.aggregate(
        ring_edges(ring), F.lit(0.0), lambda acc, e: acc + F.hypot(e["x2"] - e["x1"], e["y2"] - e["y1"])
    )


def part_area(part: Column) -> Column:
    """Outer ring area minus its holes (absolute values)."""
    outer = F.abs(ring_signed_area(close_ring(F.element_at(part, 1))))
    holes = F.aggregate(
        F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))),
        F.lit(0.0),
        lambda acc, r: acc + F.abs(ring_signed_area(close_ring(r))),
    )
    return outer - holes


def all_vertices(geom: Column) -> Column:
    return F.flatten(F.flatten(geom["parts"]))


def point_on_edge(px: Column, py: Column, e: Column, eps: float = EPS) -> Column:
    """Distance from the point to the edge is at most eps."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len2))).otherwise(0.0)
    qx = e["x1"] + t * dx
    qy = e["y1"] + t * dy
    return F.hypot(px - qx, py - qy) <= F.lit(eps)


def crosses_ray(px: Column, py: Column, e: Column) -> Column:
    """Edge crosses the horizontal ray from the point towards +x (even-odd rule)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    xcross = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
    return straddles & (px < xcross)


def point_in_edges(px: Column, py: Column, edges: Column, eps: float = EPS) -> Column:
    """Inside by the even-odd rule over all edges, or on one of them."""
    on = F.exists(edges, lambda e: point_on_edge(px, py, e, eps))
    crossings = F.size(F.filter(edges, lambda e: crosses_ray(px, py, e)))
    return on | (F.pmod(crossings, F.lit(2)) == 1)


def polygon_edges(geom: Column) -> Column:
    """All edges of all closed rings of all parts."""
    return F.flatten(F.transform(F.flatten(geom["parts"]), lambda r: ring_edges(close_ring(r))))


# GRS80 ellipsoid and the conus Albers equal-area parameters (EPSG:5070):
# standard parallels 29.5 and 45.5 N, origin 23 N, 96 W, no false origin.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
ALBERS_LAT1 = 29.5
ALBERS_LAT2 = 45.5
ALBERS_LAT0 = 23.0
ALBERS_LON0 = -96.0


def _albers_constants():
    e2 = 2 * GRS80_F - GRS80_F**2
    e = math.sqrt(e2)

    def m(phi):
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - e2 * s * s)

    def q(phi):
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    p1, p2, p0 = (math.radians(v) for v in (ALBERS_LAT1, ALBERS_LAT2, ALBERS_LAT0))
    m1, m2 = m(p1), m(p2)
    q1, q2, q0 = q(p1), q(p2), q(p0)
    n = (m1 * m1 - m2 * m2) / (q2 - q1)
    c = m1 * m1 + n * q1
    rho0 = GRS80_A * math.sqrt(c - n * q0) / n
    return e, e2, n, c, rho0


def albers_xy(lon: Column, lat: Column) -> Column:
    """Project degrees (NAD83) to conus Albers metres: struct(x, y)."""
    e, e2, n, c, rho0 = _albers_constants()
    s = F.sin(F.radians(lat))
    q = F.lit(1 - e2) * (s / (1 - F.lit(e2) * s * s) - F.lit(1 / (2 * e)) * F.log((1 - F.lit(e) * s) / (1 + F.lit(e) * s)))
    rho = F.lit(GRS80_A) * F.sqrt(F.lit(c) - F.lit(n) * q) / F.lit(n)
    theta = F.lit(n) * F.radians(lon - F.lit(ALBERS_LON0))
    return F.struct((rho * F.sin(theta)).alias("x"), (F.lit(rho0) - rho * F.cos(theta)).alias("y"))


def project_geometry_albers(geom: Column) -> Column:
    """Every vertex projected to conus Albers metres."""
    return F.struct(
        geom["kind"].alias("kind"),
        F.transform(
            geom["parts"],
            lambda part: F.transform(part, lambda ring: F.transform(ring, lambda p: albers_xy(p["x"], p["y"]))),
        ).alias("parts"),
    )
