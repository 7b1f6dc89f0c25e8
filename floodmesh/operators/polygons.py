"""Polygon layers of connected regions, traced along cell edges.

Every side of a region cell that faces a cell outside the region is a
boundary edge. Edges are directed so that the region lies on their right:
rows run south, so on the map outer rings run clockwise and holes
counter-clockwise, the ring order of shapefile polygons.

An edge's successor is the boundary edge of the same region that leaves its
end vertex. Where two leave (two region cells meet only at that corner) the
ring crosses to the other cell, so one ring encloses corner-connected cells
and holes stay side-connected, as 8-connected regions require.

Rings are the cycles of the successor map. Edges that follow each other inside
a tile of the grid are linked into chains first, in one task per tile. The chains
are labelled by pointer doubling: every round joins their table with itself, so
after k rounds each chain knows the smallest edge id among the next 2^k chains; a
second doubling gives its distance along the ring from that edge. Both take log2
rounds of joins in the chains of the longest ring, each written as a table in the
checkpoint folder, and no ring is gathered into one task.
Vertices where the ring turns are the polygon's corners, in ring order.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodmesh.operators.regions import first_cell, label_runs
from floodmesh.session import cut_lineage, write_round

# Tasks get this module by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VERTEX_SHIFT = 4294967296  # 2**32: edge id = from_row * 2**32 + from_col * 4 + side

# Sides of cell (r, c), in ring order with the cell on the right (grid order):
# side, from vertex offset, to vertex offset, neighbour across the side.
SIDES = [
    (0, (0, 0), (0, 1), (-1, 0)),  # top, running east
    (1, (0, 1), (1, 1), (0, 1)),  # right, running south
    (2, (1, 1), (1, 0), (1, 0)),  # bottom, running west
    (3, (1, 0), (0, 0), (0, -1)),  # left, running north
]


def _edge_id(row: F.Column, col: F.Column, side: F.Column) -> F.Column:
    return row.cast("long") * VERTEX_SHIFT + col.cast("long") * 4 + side


def boundary_edges(cells: DataFrame, keys: list[str], cls: str) -> DataFrame:
    """Directed boundary edges of labelled cells.

    ``cells`` has keys, row, col, cls and label (the region). A side is on
    the boundary when the cell across it is missing or of another class: a
    side neighbour of equal class always belongs to the same region.
    Result: keys, label, cls, id, r, c (owner cell), side, tr, tc (end vertex).
    """
    sides = F.array(
        *[
            F.struct(
                F.lit(s).alias("side"),
                F.lit(f[0]).alias("fr"), F.lit(f[1]).alias("fc"),
                F.lit(t[0]).alias("tr"), F.lit(t[1]).alias("tc"),
                F.lit(n[0]).alias("nr"), F.lit(n[1]).alias("nc"),
            )
            for s, f, t, n in SIDES
        ]
    )
    cand = cells.select(*keys, "label", cls, F.col("row").alias("r"), F.col("col").alias("c"), F.explode(sides).alias("s"))
    cand = cand.select(
        *keys, "label", cls, "r", "c",
        F.col("s.side").alias("side"),
        (F.col("r") + F.col("s.fr")).alias("fr"), (F.col("c") + F.col("s.fc")).alias("fc"),
        (F.col("r") + F.col("s.tr")).alias("tr"), (F.col("c") + F.col("s.tc")).alias("tc"),
        (F.col("r") + F.col("s.nr")).alias("row"), (F.col("c") + F.col("s.nc")).alias("col"),
    )
    same = cells.select(*keys, cls, "row", "col")
    return cand.join(same, [*keys, cls, "row", "col"], "left_anti").select(
        *keys, "label", cls, _edge_id(F.col("fr"), F.col("fc"), F.col("side")).alias("id"),
        "r", "c", "side", "fr", "fc", "tr", "tc",
    )


def _tile(edge: str) -> F.Column:
    """Squares of 256 by 256 grid corners."""
    row, col = F.shiftright(edge, 32 + 8), F.shiftright(F.pmod(F.col(edge), F.lit(VERTEX_SHIFT)), 2 + 8)
    return row * VERTEX_SHIFT + col


def successors(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Each edge with its successor ``nxt``: the edge of its region leaving its end vertex.

    At most two candidates exist; the one owned by another cell wins.
    """
    out = edges.select(
        *keys, "label", F.col("fr").alias("tr"), F.col("fc").alias("tc"),
        F.col("id").alias("nxt"), F.col("r").alias("nr"), F.col("c").alias("nc"),
    )
    same_owner = ((F.col("nr") == F.col("r")) & (F.col("nc") == F.col("c"))).cast("int")
    return (
        edges.join(out, [*keys, "label", "tr", "tc"])
        .groupBy(*keys, "label", "id")
        .agg(F.min_by("nxt", F.struct(same_owner, F.col("nxt"))).alias("nxt"))
    )


def _rounds(longest: int) -> int:
    return max(0, math.ceil(math.log2(max(longest, 1))))


def _chains(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
    """Edges of one tile with the first edge of their chain inside the tile (a ring's smallest, if it never leaves) and the steps from it."""
    edges = edges.sort_values("id")
    ids, nxt = edges["id"].to_numpy(), edges["nxt"].to_numpy()
    at = np.minimum(np.searchsorted(ids, nxt), len(ids) - 1)
    inside = ids[at] == nxt
    entry = np.ones(len(ids), bool)
    entry[at[inside]] = False
    after, first, step = np.where(inside, at, -1).tolist(), [-1] * len(ids), [0] * len(ids)
    for start in [*np.flatnonzero(entry).tolist(), *range(len(ids))]:
        i, k = start, 0
        while i >= 0 and first[i] < 0:
            first[i], step[i] = start, k
            i, k = after[i], k + 1
    return edges.assign(head=ids[first], step=step).drop(columns="tile")


def ring_labels(succ: DataFrame, keys: list[str]) -> DataFrame:
    """Ring id (smallest edge id of its cycle) and position from that edge.

    If ``succ`` has a column ``tile``, edges that follow each other inside a tile
    are linked up there, and only these chains go through the rounds.
    Result: keys, label, id, nxt, ring, seq, n_edges.
    """
    base = succ.select(*keys, "label", "id", "nxt")
    if "tile" in succ.columns:
        schema = T.StructType([*base.schema, T.StructField("head", T.LongType()), T.StructField("step", T.LongType())])
        base = succ.select(*base.columns, "tile").groupBy(*keys, "tile").applyInPandas(_chains, schema)
    else:
        base = base.withColumns({"head": F.col("id"), "step": F.lit(0).cast("long")})
    base = cut_lineage(base)
    chains = cut_lineage(base.groupBy(*keys, "head").agg(
        F.first("label").alias("label"), F.count("*").alias("n"), F.min("id").alias("m"),
        F.min_by("step", "id").alias("at_m"), F.max_by("nxt", "step").alias("ptr"),
    ).withColumnRenamed("head", "id"))
    closed, open_ = chains.filter("ptr = id"), chains.filter("ptr != id")
    longest = open_.groupBy(*keys, "label").count().agg(F.max("count").alias("m")).first()["m"] or 0
    rounds = _rounds(longest)

    # Smallest edge id over the next 2^k chains; once 2^k covers the ring it is the ring's minimum.
    state = open_.select(*keys, "id", "ptr", "m")
    for _ in range(rounds):
        t = state.select(*keys, F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("m").alias("m2"))
        state = write_round(
            state.join(t, [*keys, "ptr"]).select(*keys, "id", F.col("ptr2").alias("ptr"), F.least("m", "m2").alias("m")),
            "ring-min",
        )
    rings = open_.join(state.select(*keys, "id", F.col("m").alias("ring")), [*keys, "id"])

    # Steps from each chain's first edge to its ring's smallest edge, by doubling
    # on the cycle itself: h is known once that edge lies within the next 2^k
    # chains, which have n edges. Pointers stay a permutation, so no key gathers many rows.
    lst = rings.select(*keys, "id", "ptr", "n", F.when(F.col("m") == F.col("ring"), F.col("at_m")).alias("h"))
    for _ in range(rounds):
        t = lst.select(*keys, F.col("id").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("n").alias("n2"), F.col("h").alias("h2"))
        lst = write_round(
            lst.join(t, [*keys, "ptr"]).select(
                *keys, "id", F.col("ptr2").alias("ptr"), (F.col("n") + F.col("n2")).alias("n"),
                F.coalesce(F.col("h"), F.col("n") + F.col("h2")).alias("h"),
            ),
            "ring-rank",
        )
    sizes = rings.groupBy(*keys, "ring").agg(F.sum("n").alias("n_edges"))
    placed = rings.select(*keys, "id", "ring").join(lst.select(*keys, "id", "h"), [*keys, "id"]).join(sizes, [*keys, "ring"])
    placed = placed.select(*keys, F.col("id").alias("head"), "ring", "h", "n_edges").unionByName(
        closed.select(*keys, F.col("id").alias("head"), F.col("m").alias("ring"), F.col("at_m").alias("h"), F.col("n").alias("n_edges"))
    )
    return base.join(placed, [*keys, "head"]).select(
        *keys, "label", "id", "nxt", "ring", F.pmod(F.col("step") - F.col("h"), F.col("n_edges")).alias("seq"), "n_edges"
    )


def region_rings(cells: DataFrame, keys: list[str], cls: str) -> tuple[DataFrame, DataFrame]:
    """Rings of the 8-connected regions of equal class, following cell edges.

    Returns (rings, corners):
    rings: keys, first_row, first_col, cls, ring, hole, n_edges, n_corners, ring_cells
      (the area a ring encloses in cells; holes are counted positive).
    corners: keys, first_row, first_col, ring, seq, row, col - the ring's
      turning vertices in grid corner coordinates (vertex (row, col) is the
      top-left corner of cell (row, col)), ordered by seq; the ring closes
      back to its first corner.
    """
    runs_l, _ = label_runs(cells, keys, cls, 8)
    labelled = runs_l.select(*keys, cls, "label", "row", F.explode(F.sequence("c0", "c1")).alias("col"))
    edges = cut_lineage(boundary_edges(labelled, keys, cls))
    ranked = ring_labels(successors(edges, keys).withColumn("tile", _tile("id")), keys)
    e = edges.join(ranked.select(*keys, "id", "nxt", "ring", "seq", "n_edges"), [*keys, "id"])
    # Shoelace terms on the map (x = col, y = -row): clockwise outer rings sum negative.
    cross = F.col("fc") * (-F.col("tr")) - F.col("tc") * (-F.col("fr"))
    turn = F.pmod(F.col("nxt"), F.lit(4)) != F.col("side")
    rings = e.groupBy(*keys, "label", "ring").agg(
        F.first(cls).alias(cls),
        F.first("n_edges").alias("n_edges"),
        F.sum(turn.cast("int")).alias("n_corners"),
        (F.sum(cross.cast("long")) / 2).alias("_area"),
    )
    rings = rings.select(
        *keys, *first_cell(), cls, "ring", (F.col("_area") > 0).alias("hole"),
        F.col("n_edges").cast("long").alias("n_edges"), F.col("n_corners").cast("long").alias("n_corners"),
        F.abs(F.col("_area")).cast("long").alias("ring_cells"),
    )
    corners = e.filter(turn).select(
        *keys, *first_cell(), "ring", F.col("seq").cast("long").alias("seq"), F.col("tr").alias("row"), F.col("tc").alias("col")
    )
    return rings, corners


def numbered_corners(rings: DataFrame, corners: DataFrame, keys: list[str]) -> DataFrame:
    """The corners of region_rings with stable numbers: keys, first_row, first_col, ring, hole, corner, row, col.

    Ring 0 is the outer ring; holes follow in the order of their first corner.
    Corners count from 0 along the ring, from its smallest (row, col).
    """
    region = [*keys, "first_row", "first_col"]
    first = corners.groupBy(*region, "ring").agg(F.min(F.struct("row", "col", "seq")).alias("first"))
    order = Window.partitionBy(*region).orderBy("hole", "first.row", "first.col")
    numbers = rings.select(*region, "ring", "hole").join(first, [*region, "ring"]).withColumn("number", F.row_number().over(order) - 1)
    along = Window.partitionBy(*region, "ring").orderBy(F.col("seq") < F.col("first.seq"), "seq")
    return corners.join(numbers, [*region, "ring"]).select(
        *region, F.col("number").alias("ring"), "hole", (F.row_number().over(along) - 1).alias("corner"), "row", "col"
    )


def corners_on_map(corners: DataFrame, grids: DataFrame, keys: list[str]) -> DataFrame:
    """Corner vertices in map units: x = x0 + col * dx, y = y0 - row * dy."""
    g = grids.select("huc", "x0", "y0", "dx", "dy")
    return corners.join(g, "huc").select(
        *keys, "first_row", "first_col", "ring", "seq",
        (F.col("x0") + F.col("col") * F.col("dx")).alias("x"),
        (F.col("y0") - F.col("row") * F.col("dy")).alias("y"),
    )
