"""Planar measures of unions and intersections of polygons, for small inputs.

A plain version of what the overlay does, by another method. The plane is cut into
horizontal slabs at every vertex and every edge crossing; inside a slab no
two edges cross, so each region's cross-section is a set of trapezoids whose
widths vary linearly: area is exact, and trapezoids of adjacent slabs that
share a boundary stretch of positive length belong to the same piece.
"""

from __future__ import annotations

import numpy as np


def _crossing_ys(e: np.ndarray) -> np.ndarray:
    """y of every proper crossing between two edges (rows x1, y1, x2, y2)."""
    if len(e) < 2:
        return np.zeros(0)
    x1, y1, x2, y2 = (e[:, i][:, None] for i in range(4))
    x3, y3, x4, y4 = (e[:, i][None, :] for i in range(4))
    d = (x2 - x1) * (y4 - y3) - (y2 - y1) * (x4 - x3)
    with np.errstate(divide="ignore", invalid="ignore"):
        t = ((x3 - x1) * (y4 - y3) - (y3 - y1) * (x4 - x3)) / d
        u = ((x3 - x1) * (y2 - y1) - (y3 - y1) * (x2 - x1)) / d
        ok = (d != 0) & (t > 0) & (t < 1) & (u > 0) & (u < 1)
        return (y1 + t * (y2 - y1))[ok]


def _x_at(e: np.ndarray, y: float) -> np.ndarray:
    return e[:, 0] + (y - e[:, 1]) * (e[:, 2] - e[:, 0]) / (e[:, 3] - e[:, 1])


def _part_intervals(e: np.ndarray, y: float) -> list[tuple[float, float, int, int]]:
    """Even-odd intervals of one part at y: (x_left, x_right, left edge, right edge)."""
    lo = np.minimum(e[:, 1], e[:, 3])
    hi = np.maximum(e[:, 1], e[:, 3])
    idx = np.nonzero((lo < y) & (hi > y))[0]
    if len(idx) < 2:
        return []
    xs = _x_at(e[idx], y)
    order = np.argsort(xs, kind="stable")
    xs, idx = xs[order], idx[order]
    return [(xs[k], xs[k + 1], idx[k], idx[k + 1]) for k in range(0, len(xs) - 1, 2)]


def _union(iv: list) -> list:
    out: list = []
    for a in sorted(iv):
        if out and a[0] <= out[-1][1]:
            if a[1] > out[-1][1]:
                out[-1] = (out[-1][0], a[1], out[-1][2], a[3])
        else:
            out.append(a)
    return out


def _intersect(a: list, b: list) -> list:
    out, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        lo = a[i] if a[i][0] >= b[j][0] else b[j]
        hi = a[i] if a[i][1] <= b[j][1] else b[j]
        if lo[0] < hi[1]:
            out.append((lo[0], hi[1], lo[2], hi[3]))
        if a[i][1] <= b[j][1]:
            i += 1
        else:
            j += 1
    return out


def measure(parts: list[np.ndarray], clip_parts: list[np.ndarray] | None = None) -> dict:
    """Area, piece count and envelope of union(parts), optionally intersected with union(clip_parts).

    Each part is an array of edges (x1, y1, x2, y2) filled by the even-odd
    rule (an outer ring and its holes). Pieces meeting only at points count
    separately.
    """
    clip_parts = clip_parts or []
    n_a = len(parts)
    groups = [p for p in parts + clip_parts if len(p)]
    empty = {"area": 0.0, "n_pieces": 0, "west": None, "east": None, "south": None, "north": None}
    if not parts or not groups:
        return empty
    allv = np.vstack(groups)
    offsets = np.cumsum([0] + [len(p) for p in parts + clip_parts])
    ys = np.unique(np.concatenate([allv[:, 1], allv[:, 3], _crossing_ys(allv)]))
    area = 0.0
    west = east = south = north = None
    parent: dict = {}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    prev_top: list = []
    prev_slab = -2
    for s in range(len(ys) - 1):
        y0, y1 = ys[s], ys[s + 1]
        h = y1 - y0
        if h <= 0:
            continue
        ym = 0.5 * (y0 + y1)
        iv_a: list = []
        for k in range(n_a):
            e = allv[offsets[k]:offsets[k + 1]]
            iv_a += [(a, b, offsets[k] + l, offsets[k] + r) for a, b, l, r in _part_intervals(e, ym)]
        res = _union(iv_a)
        if clip_parts:
            iv_b: list = []
            for k in range(n_a, len(parts) + len(clip_parts)):
                e = allv[offsets[k]:offsets[k + 1]]
                iv_b += [(a, b, offsets[k] + l, offsets[k] + r) for a, b, l, r in _part_intervals(e, ym)]
            res = _intersect(res, _union(iv_b))
        if not res:
            prev_top, prev_slab = [], s
            continue
        area += sum(b - a for a, b, _, _ in res) * h
        bottoms, tops = [], []
        for n, (_, _, l, r) in enumerate(res):
            key = (s, n)
            parent[key] = key
            le, re = allv[[l]], allv[[r]]
            xl0, xr0 = _x_at(le, y0)[0], _x_at(re, y0)[0]
            xl1, xr1 = _x_at(le, y1)[0], _x_at(re, y1)[0]
            bottoms.append((xl0, xr0, key))
            tops.append((xl1, xr1, key))
            lo_x, hi_x = min(xl0, xl1), max(xr0, xr1)
            west = lo_x if west is None else min(west, lo_x)
            east = hi_x if east is None else max(east, hi_x)
        south = y0 if south is None else min(south, y0)
        north = y1 if north is None else max(north, y1)
        if prev_slab == s - 1:
            for a0, a1, ka in prev_top:
                for b0, b1, kb in bottoms:
                    if min(a1, b1) - max(a0, b0) > 1e-12:
                        ra, rb = find(ka), find(kb)
                        if ra != rb:
                            parent[rb] = ra
        prev_top, prev_slab = tops, s
    if not parent:
        return empty
    pieces = len({find(k) for k in list(parent)})
    return {"area": area, "n_pieces": pieces, "west": west, "east": east, "south": south, "north": north}
