"""Social vulnerability: tract flags, neighbour imputation, scores and the
vulnerability raster of each watershed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.config import MISSING_FLAG, Preset
from floodmesh.operators import overlay, raster, vector
from floodmesh.session import write_round


def flag_columns(tracts: DataFrame, prefix: str = "F_") -> list[str]:
    """Every column whose name starts with the prefix, in stored order."""
    return [c for c in tracts.columns if c.startswith(prefix)]


def select_flags(tracts: DataFrame, prefix: str = "F_") -> DataFrame:
    """fid, geometry and every flag column, with the missing sentinel as NULL."""
    flags = flag_columns(tracts, prefix)
    return tracts.select(
        "fid", "geometry", *[F.when(F.col(c) != MISSING_FLAG, F.col(c)).alias(c) for c in flags]
    )


def flags_long(tracts: DataFrame, flags: Sequence[str]) -> DataFrame:
    """One row per (fid, flag, value); value keeps the missing sentinel."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f).cast("int").alias("value")) for f in flags])
    )
    return tracts.select("fid", stacked.alias("_f")).select("fid", "_f.flag", "_f.value")


def score(tracts: DataFrame, preset: Preset) -> DataFrame:
    """svi = offset + sum of the preset's flags, missing counting 0; n_flags, n_missing."""
    def valid(c):
        return F.when((F.col(c) != MISSING_FLAG) & F.col(c).isNotNull(), F.col(c)).otherwise(0)

    total = F.lit(preset.offset)
    n_flags = F.lit(0)
    n_missing = F.lit(0)
    for f in preset.flags:
        total = total + valid(f)
        n_flags = n_flags + F.when(F.col(f) == 1, 1).otherwise(0)
        n_missing = n_missing + F.when(F.col(f) == MISSING_FLAG, 1).otherwise(0)
    return tracts.select(
        "fid", "geoid", total.cast("int").alias("svi"), n_flags.cast("int").alias("n_flags"), n_missing.cast("int").alias("n_missing")
    )


def impute(tracts: DataFrame, neighbours: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Fill each missing flag with the mean of the touching tracts' original values.

    One simultaneous pass: filled values never feed other fills. The mean is
    rounded half to even; with no valid neighbour the value stays NULL.
    Result: fid, flag, value, n_neighbors (one row per missing flag).
    """
    long = flags_long(tracts, flags)
    missing = long.filter(F.col("value") == MISSING_FLAG).select("fid", "flag")
    valid = long.filter((F.col("value") != MISSING_FLAG) & F.col("value").isNotNull()).select(
        F.col("fid").alias("neighbor"), "flag", F.col("value").alias("nv")
    )
    lent = missing.join(neighbours, "fid").join(valid, ["neighbor", "flag"])
    means = lent.groupBy("fid", "flag").agg(
        F.bround(F.avg("nv"), 0).cast("int").alias("value"), F.count("*").cast("int").alias("n_neighbors")
    )
    return missing.join(means, ["fid", "flag"], "left").select(
        "fid", "flag", "value", F.coalesce("n_neighbors", F.lit(0)).cast("int").alias("n_neighbors")
    )


def tract_watershed_edges(tracts: DataFrame, watersheds: DataFrame, tile: float) -> DataFrame:
    """Edges of every tract paired with each watershed grid its envelope meets."""
    t = vector.with_envelope(tracts.select("fid", "geometry"), "geometry")
    w = vector.with_envelope(watersheds.select(*raster.GRID_COLS, "boundary"), "boundary").drop("boundary")
    pairs = vector.envelope_pairs(t, w, tile).select("fid", "geometry", *raster.GRID_COLS)
    return vector.segments(pairs, "geometry", ["fid", *raster.GRID_COLS])


def tract_cells(tracts: DataFrame, watersheds: DataFrame, tile: float = vector.DEFAULT_TILE) -> DataFrame:
    """(huc, fid, row, col) for every watershed cell a tract overlaps with positive area."""
    segs = tract_watershed_edges(tracts, watersheds, tile)
    return vector.overlap_cells(segs, ["huc", "fid", "part", *raster.GRID_COLS[1:]], ["huc", "fid"])


def boundary_cells(watersheds: DataFrame) -> DataFrame:
    """(huc, row, col) cells that the watershed's area of interest overlaps with positive area."""
    segs = vector.segments(watersheds.select(*raster.GRID_COLS, "boundary"), "boundary", raster.GRID_COLS)
    return vector.overlap_cells(segs, ["huc", "part", *raster.GRID_COLS[1:]], ["huc"])


def rasterize_tracts(tracts: DataFrame, watersheds: DataFrame, tile: float = vector.DEFAULT_TILE) -> DataFrame:
    """Highest overlapping tract id per watershed cell, and how many tracts overlap it."""
    return tract_cells(tracts, watersheds, tile).groupBy("huc", "row", "col").agg(
        F.max("fid").alias("fid"), F.count("*").cast("int").alias("n_tracts")
    )


def watershed_parts(tracts: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Every tract cut to every watershed: huc, fid and the directed edges of what lies inside.

    Tracts without area inside a watershed have no rows there.
    """
    edges = write_round(overlay.cut(tracts, ["fid"], "geometry", watersheds, ["huc"], "boundary"), "tract-parts")
    return edges.join(overlay.measures(edges, ["huc", "fid"]).select("huc", "fid"), ["huc", "fid"], "left_semi")


def imputed_flags(tracts: DataFrame, parts: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Flags of every tract in every watershed, missing ones filled from the tracts that touch it there.

    Result: huc, fid, flag, value (NULL if no neighbour has one). Each
    watershed stands alone: only contacts inside it count.
    """
    corners = overlay.with_next(parts, ["huc", "fid"]).select("huc", F.col("fid").alias("a"), F.lit(True).alias("many"), *overlay.ENDS, "x3", "y3")
    place = lambda fid: F.struct("huc", F.col(fid).alias("fid"))
    neighbours = vector.touching(corners, "fid", on=["huc"]).select(place("fid").alias("fid"), place("neighbor").alias("neighbor"))
    here = parts.select("huc", "fid").distinct().join(tracts.select("fid", *flags), "fid").withColumn("fid", place("fid"))
    fills = impute(here, neighbours, flags).select("fid", "flag", F.col("value").alias("filled"))
    value = F.when(F.col("value") == MISSING_FLAG, F.col("filled")).otherwise(F.col("value"))
    return flags_long(here, flags).join(fills, ["fid", "flag"], "left").select("fid.huc", "fid.fid", "flag", value.alias("value"))


def vulnerability_grid(tracts: DataFrame, watersheds: DataFrame, preset: Preset) -> DataFrame:
    """SVI raster per watershed: (huc, row, col, fid, svi).

    A cell takes the tract with the highest fid among those whose part inside
    the watershed overlaps it; its svi is the offset plus the sum of the
    preset's flags after imputation in that watershed, unresolved flags counting 0.
    """
    parts = watershed_parts(tracts, watersheds)
    svi = imputed_flags(tracts, parts, preset.flags).groupBy("huc", "fid").agg(
        (F.lit(preset.offset) + F.sum(F.coalesce("value", F.lit(0)))).cast("int").alias("svi")
    )
    segs = parts.join(watersheds.select(*raster.GRID_COLS), "huc")
    cells = vector.overlap_hits(segs, ["fid", *raster.GRID_COLS], ["huc", "fid"])
    top = cells.groupBy("huc", "row", "col").agg(F.max("fid").alias("fid"))
    return top.join(svi, ["huc", "fid"]).select("huc", "row", "col", "fid", "svi")
