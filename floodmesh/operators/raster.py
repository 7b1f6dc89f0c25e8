"""Rasters as sparse cell tables.

A raster is a DataFrame of (huc, row, col, value) rows on the grid of its
watershed; NULL and an absent row both mean nodata. The grid of a watershed
(x0, y0, dx, dy, n_rows, n_cols) comes from the watersheds table; cell (row,
col) covers x0 + col*dx .. x0 + (col+1)*dx and y0 - (row+1)*dy .. y0 - row*dy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_SLICES = 64
GRID_COLS = ["huc", "epsg", "x0", "y0", "dx", "dy", "n_rows", "n_cols"]


def grids(watersheds: DataFrame) -> DataFrame:
    """Grid descriptor per watershed (small: one row per watershed)."""
    return watersheds.select(*GRID_COLS)


def dem(terrain: DataFrame) -> DataFrame:
    """The elevation raster: branch-0 rows, NULL elevation kept as nodata."""
    return terrain.filter(F.col("branch_id") == 0).select("huc", "row", "col", "elevation")


def valid_dem(terrain: DataFrame) -> DataFrame:
    return dem(terrain).filter(F.col("elevation").isNotNull())


def on_grid(cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Cells (huc, row, ...) with the columns of their watershed; ``facts`` has one row per huc.

    The small table is repeated once per slice of rows and joined on huc and
    slice. If that join shuffles, a large watershed is spread over many tasks,
    and a later aggregate by cell cannot reuse a partitioning by huc alone.
    """
    sliced = facts.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(ROW_SLICES - 1))))
    return (
        cells.withColumn("_slice", F.pmod(F.col("row"), F.lit(ROW_SLICES)))
        .join(sliced, ["huc", "_slice"])
        .drop("_slice")
    )


def inside_grid(row: Column, col: Column) -> Column:
    return (row >= 0) & (row < F.col("n_rows")) & (col >= 0) & (col < F.col("n_cols"))


def cell_center_x(col: Column) -> Column:
    return F.col("x0") + (col + F.lit(0.5)) * F.col("dx")


def cell_center_y(row: Column) -> Column:
    return F.col("y0") - (row + F.lit(0.5)) * F.col("dy")


def raster_stats(cells: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Minimum, maximum, mean and population standard deviation of valid cells."""
    v = F.col(value)
    return cells.groupBy(*keys).agg(
        F.count(v).alias("valid_cells"),
        F.sum(F.when(v.isNull(), 1).otherwise(0)).cast("long").alias("nodata_cells"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stddev"),
    )


def histogram(cells: DataFrame, keys: list[str], value: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram per key: bins closed on the left, the last also on the right.

    When minimum and maximum are equal the range widens to +-0.5. Empty bins
    are included; mean and population standard deviation repeat on each row.
    """
    v = F.col(value).cast("double")
    stats = cells.groupBy(*keys).agg(
        F.min(v).alias("_lo"), F.max(v).alias("_hi"), F.avg(v).alias("mean"), F.stddev_pop(v).alias("stddev")
    )
    stats = stats.select(
        *keys, "mean", "stddev",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    # Bin k holds lo + k*width <= v < lo + (k+1)*width: the floor is corrected
    # by one where rounding put v on the wrong side of an edge.
    guess = F.floor((F.col("_v") - F.col("lo")) / width)
    fixed = (
        F.when(F.col("_v") < F.col("lo") + guess * width, guess - 1)
        .when(F.col("_v") >= F.col("lo") + (guess + 1) * width, guess + 1)
        .otherwise(guess)
    )
    binned = (
        cells.select(*keys, v.alias("_v"))
        .join(stats.select(*keys, "lo", "hi"), keys)
        .select(*keys, F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).cast("int").alias("bin"))
        .groupBy(*keys, "bin")
        .agg(F.count("*").alias("count"))
    )
    all_bins = stats.select(*keys, "lo", "hi", "mean", "stddev", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return all_bins.join(binned, keys + ["bin"], "left").select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
        (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        "mean",
        "stddev",
    )
