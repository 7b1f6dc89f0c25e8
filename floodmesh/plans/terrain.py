"""Jobs over the terrain rasters (elevation and HAND) of every watershed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmesh.functions.cells import cost_of_elevation
from floodmesh.operators import focal, raster, resample
from floodmesh.sources.tables import read_table


def _terrain(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "terrain_cells")


def _grid(spark: SparkSession, root: str) -> DataFrame:
    return raster.grids(read_table(spark, root, "watersheds"))


def terrain_stats(spark: SparkSession, root: str) -> DataFrame:
    """Elevation statistics of valid branch-0 cells per watershed."""
    return raster.raster_stats(raster.dem(_terrain(spark, root)), ["huc"], "elevation")


def describe_rasters(spark: SparkSession, root: str) -> DataFrame:
    """Grid properties of every watershed raster plus cell, outside and branch counts."""
    g = _grid(spark, root)
    t = raster.on_grid(_terrain(spark, root), g.select("huc", "n_rows", "n_cols"))
    counts = t.groupBy("huc").agg(
        F.countDistinct(F.struct("row", "col")).alias("cells"),
        F.sum(F.when(raster.inside_grid(F.col("row"), F.col("col")), 0).otherwise(1)).cast("long").alias("outside"),
        F.countDistinct("branch_id").cast("int").alias("branches"),
    )
    return g.join(counts, "huc", "left").select(
        "huc",
        "epsg",
        "dx",
        "dy",
        F.col("n_cols").alias("width"),
        F.col("n_rows").alias("height"),
        F.col("x0").alias("west"),
        (F.col("x0") + F.col("n_cols") * F.col("dx")).alias("east"),
        F.col("y0").alias("north"),
        (F.col("y0") - F.col("n_rows") * F.col("dy")).alias("south"),
        F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
        F.coalesce("outside", F.lit(0)).cast("long").alias("outside"),
        F.coalesce("branches", F.lit(0)).cast("int").alias("branches"),
    )


def cost_surface(spark: SparkSession, root: str) -> DataFrame:
    """Travel cost per valid cell: 1000 at or below sea level, else 1."""
    return raster.valid_dem(_terrain(spark, root)).select(
        "huc", "row", "col", cost_of_elevation(F.col("elevation")).cast("int").alias("cost")
    )


def focal_mean_5x5(spark: SparkSession, root: str) -> DataFrame:
    """Mean of valid elevations in the 5 x 5 square around each grid cell."""
    return focal.focal_mean(raster.dem(_terrain(spark, root)), _grid(spark, root), 5, "elevation")


def focal_min_circle(spark: SparkSession, root: str) -> DataFrame:
    """Minimum valid elevation within a radius of two cells, for every valid cell."""
    return focal.focal_min(raster.dem(_terrain(spark, root)), focal.CIRCLE_2, "elevation")


def slope_percent(spark: SparkSession, root: str) -> DataFrame:
    """Slope in percent rise from the 3 x 3 neighbourhood, metre spacing from latitude."""
    return focal.slope_percent(raster.dem(_terrain(spark, root)), _grid(spark, root), "elevation")


def low_pass_3x3(spark: SparkSession, root: str) -> DataFrame:
    """3 x 3 mean of branch-0 HAND that skips nodata."""
    hand = _terrain(spark, root).filter(F.col("branch_id") == 0).select("huc", "row", "col", "hand")
    return focal.low_pass(hand, _grid(spark, root), "hand")


def resample_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Each watershed's elevation on a grid three times coarser (nearest cell)."""
    return resample.resample_nearest(raster.dem(_terrain(spark, root)), _grid(spark, root), 3, "elevation")


def warp_bilinear(spark: SparkSession, root: str) -> DataFrame:
    """Each watershed's elevation resampled bilinearly onto a quarter-cell-shifted grid."""
    return resample.warp_bilinear(raster.dem(_terrain(spark, root)), _grid(spark, root), "elevation")
