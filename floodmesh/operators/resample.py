"""Resampling a raster onto another grid of the same watershed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.functions.geometry import EPS
from floodmesh.operators.raster import on_grid


def resample_nearest(cells: DataFrame, grid: DataFrame, factor: int = 3, value: str = "elevation") -> DataFrame:
    """Coarsen by ``factor``: target (i, j) takes the source cell under its centre.

    The target grid keeps x0, y0, has cells factor times larger and
    floor(n / factor) rows and columns; the centre of (i, j) lies in source
    cell (factor*i + factor//2, factor*j + factor//2). Only those source cells
    are read, so no shuffle is needed beyond the small grid join.
    """
    mid = factor // 2
    src = cells.filter(
        F.col(value).isNotNull() & (F.pmod(F.col("row"), F.lit(factor)) == mid) & (F.pmod(F.col("col"), F.lit(factor)) == mid)
    )
    g = grid.select("huc", "n_rows", "n_cols")
    i = ((F.col("row") - mid) / factor).cast("int")
    j = ((F.col("col") - mid) / factor).cast("int")
    return (
        on_grid(src, g)
        .select("huc", i.alias("row"), j.alias("col"), F.col(value).alias(value), "n_rows", "n_cols")
        .filter(
            (F.col("row") >= 0) & (F.col("row") < F.floor(F.col("n_rows") / factor))
            & (F.col("col") >= 0) & (F.col("col") < F.floor(F.col("n_cols") / factor))
        )
        .select("huc", "row", "col", value)
    )


# Bilinear weights of the four taps for a target centre a quarter cell from
# source (i, j) towards (i+1, j+1): (d_row, d_col, weight).
QUARTER_SHIFT_TAPS = [(0, 0, 9 / 16), (0, 1, 3 / 16), (1, 0, 3 / 16), (1, 1, 1 / 16)]


def warp_bilinear(cells: DataFrame, grid: DataFrame, value: str = "elevation") -> DataFrame:
    """Bilinear resample onto the grid shifted by a quarter cell (n_rows-1 x n_cols-1).

    Taps are renormalised over valid ones; a target whose source cell (i, j)
    is nodata gets no value.
    """
    taps = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.lit(w).alias("w")) for a, b, w in QUARTER_SHIFT_TAPS])
    valid = cells.filter(F.col(value).isNotNull())
    sent = valid.select("huc", "row", "col", F.col(value).alias("v"), F.explode(taps).alias("t")).select(
        "huc",
        (F.col("row") - F.col("t.a")).alias("row"),
        (F.col("col") - F.col("t.b")).alias("col"),
        F.col("t.w").alias("w"),
        "v",
        ((F.col("t.a") == 0) & (F.col("t.b") == 0)).alias("is_self"),
    )
    g = grid.select("huc", "n_rows", "n_cols")
    means = (
        sent.groupBy("huc", "row", "col")
        .agg((F.sum(F.col("w") * F.col("v")) / F.sum("w")).alias("value"), F.bool_or("is_self").alias("_self"))
        .filter("_self")
    )
    return on_grid(means, g).filter(
        (F.col("row") >= 0) & (F.col("row") < F.col("n_rows") - 1) & (F.col("col") >= 0) & (F.col("col") < F.col("n_cols") - 1)
    ).select("huc", "row", "col", "value")


def sample_bilinear(points: DataFrame, cells: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """``value`` of a raster at points of another grid, by bilinear interpolation: keys and value.

    ``points``: keys, huc, x, y and the raster's x0, y0, dx, dy. ``cells``: huc,
    row, col, value. The weights of the four cell centres around a point are
    rescaled over those with a value. A point has no value if the cell under it
    has none; cells are half-open, and EPS from a cell edge counts as on it.
    """
    u, v = (F.col("x") - F.col("x0")) / F.col("dx"), (F.col("y0") - F.col("y")) / F.col("dy")
    under = lambda t, size: F.floor(F.when(F.abs(t - F.round(t)) * size <= F.lit(EPS), F.round(t)).otherwise(t))
    placed = points.select(
        *keys, "huc", (u - 0.5).alias("u"), (v - 0.5).alias("v"), under(v, F.col("dy")).alias("own_row"), under(u, F.col("dx")).alias("own_col")
    )
    left, top = F.floor("u"), F.floor("v")
    right_share, low_share = F.col("u") - left, F.col("v") - top
    corners = F.array(*[
        F.struct(
            (top + i).cast("int").alias("row"), (left + j).cast("int").alias("col"),
            ((low_share if i else 1 - low_share) * (right_share if j else 1 - right_share)).alias("weight"),
        )
        for i in (0, 1) for j in (0, 1)
    ])
    around = placed.select(*keys, "huc", "own_row", "own_col", F.inline(corners)).join(cells.select("huc", "row", "col", F.col(value).alias("_v")), ["huc", "row", "col"])
    own = (F.col("row") == F.col("own_row")) & (F.col("col") == F.col("own_col"))
    return around.filter(F.col("_v").isNotNull()).groupBy(*keys).agg(
        (F.sum(F.col("_v") * F.col("weight")) / F.sum("weight")).alias(value), F.bool_or(own).alias("_own")
    ).filter("_own").drop("_own")
