"""Archived flood-extent features: validation, measures, clipping and gridding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.functions.geometry import all_vertices, part_area, project_geometry_albers, ring_length
from floodmesh.operators import overlay, raster, vector
from floodmesh.session import write_round

FEATURE_KEY = ["product", "snapshot_time", "objectid"]
SNAPSHOT_KEY = ["product", "snapshot_time", "huc"]


def bad_reason(geom) -> F.Column:
    """Why a feature's geometry is unusable, or NULL when it is good."""
    rings = F.flatten(geom["parts"])
    bad_ring = F.exists(
        rings,
        lambda r: (F.size(r) < 4)
        | (F.element_at(r, 1)["x"] != F.element_at(r, -1)["x"])
        | (F.element_at(r, 1)["y"] != F.element_at(r, -1)["y"]),
    )
    return (
        F.when(geom.isNull(), F.lit("null geometry"))
        .when(~geom["kind"].isin("Polygon", "MultiPolygon") | geom["kind"].isNull(), F.lit("unknown geometry kind"))
        .when((geom["kind"] == "Polygon") & (F.size(geom["parts"]) != 1), F.lit("polygon without exactly one part"))
        .when(bad_ring, F.lit("ring open or shorter than 4 vertices"))
    )


def split_features(extents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct good features, quarantined rows with a reason)."""
    tagged = extents.withColumn("reason", bad_reason(F.col("geometry")))
    good = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates([*FEATURE_KEY, "geometry"])
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def features_load(good: DataFrame) -> DataFrame:
    """Per good feature: kind, parts, rings, vertices, huc and normalised status."""
    g = F.col("geometry")
    return good.select(
        *FEATURE_KEY,
        g["kind"].alias("kind"),
        F.size(g["parts"]).cast("int").alias("n_parts"),
        F.aggregate(g["parts"], F.lit(0), lambda acc, p: acc + F.size(p)).cast("int").alias("n_rings"),
        F.size(all_vertices(g)).cast("int").alias("n_vertices"),
        F.col("properties").getItem("huc").alias("huc"),
        F.lower(F.trim(F.col("properties").getItem("status"))).alias("status"),
    )


def rings(good: DataFrame) -> DataFrame:
    """One row per (feature, part, ring) with vertex count, length and the part's area."""
    parts = good.select(*FEATURE_KEY, F.posexplode(F.col("geometry")["parts"]).alias("part", "_p"))
    return parts.select(*FEATURE_KEY, "part", part_area(F.col("_p")).alias("part_area"), F.posexplode("_p").alias("ring", "_r")).select(
        *FEATURE_KEY,
        F.col("part").cast("int").alias("part"),
        F.col("ring").cast("int").alias("ring"),
        (F.col("ring") > 0).alias("hole"),
        F.size("_r").cast("int").alias("n_vertices"),
        ring_length(F.col("_r")).alias("length"),
        "part_area",
    )


def layer_grid(good: DataFrame, cell: float = 0.0001) -> DataFrame:
    """Envelope of each product snapshot and the grid of ``cell``-degree cells covering it."""
    env = vector.with_envelope(good.select("product", "snapshot_time", "geometry"), "geometry")
    agg = env.groupBy("product", "snapshot_time").agg(
        F.min("min_x").alias("west"), F.max("max_x").alias("east"), F.min("min_y").alias("south"), F.max("max_y").alias("north")
    )
    return agg.select(
        "product", "snapshot_time", "west", "east", "south", "north",
        F.bround((F.col("east") - F.col("west")) / cell, 0).cast("int").alias("n_cols"),
        F.bround((F.col("north") - F.col("south")) / cell, 0).cast("int").alias("n_rows"),
        F.col("west").alias("x0"), F.col("north").alias("y0"),
    )


# Projected metres are measured in units of about a degree, for which the overlay's tolerances are made.
METRES = 1e5


def area_albers(good: DataFrame) -> DataFrame:
    """Area in square metres (union of parts, holes excluded) and envelope after projecting to conus Albers."""
    proj = good.select(*FEATURE_KEY, project_geometry_albers(F.col("geometry")).alias("geometry"))
    scaled = overlay.shapes(proj, FEATURE_KEY, "geometry", scale=1 / METRES)
    m = overlay.measures(overlay.boundary(scaled, FEATURE_KEY, clipped=False), FEATURE_KEY)
    env = vector.with_envelope(proj, "geometry").select(*FEATURE_KEY, "min_x", "max_x", "min_y", "max_y")
    return m.select(*FEATURE_KEY, (F.col("area") * METRES**2).alias("area_m2")).join(env, FEATURE_KEY)


def feature_watershed_pairs(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Features and watersheds whose envelopes meet: FEATURE_KEY, huc, geometry."""
    f = vector.with_envelope(good.select(*FEATURE_KEY, "geometry"), "geometry")
    w = vector.with_envelope(watersheds.select("huc", "boundary"), "boundary").drop("boundary")
    return vector.envelope_pairs(f, w).select(*FEATURE_KEY, "huc", "geometry")


def inside_watersheds(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Area of every feature inside every watershed, where there is any: FEATURE_KEY, huc, area_in."""
    keys = [*FEATURE_KEY, "huc"]
    inside = overlay.cut(good, FEATURE_KEY, "geometry", watersheds, ["huc"], "boundary")
    return overlay.measures(inside, keys).select(*keys, F.col("area").alias("area_in"))


def clip(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Per (feature, watershed) with positive overlap: area inside, feature area and share."""
    whole = overlay.measures(overlay.boundary(overlay.shapes(good, FEATURE_KEY, "geometry"), FEATURE_KEY, clipped=False), FEATURE_KEY)
    return (
        inside_watersheds(good, watersheds)
        .join(whole.select(*FEATURE_KEY, "area"), FEATURE_KEY)
        .select(*FEATURE_KEY, "huc", "area_in", "area", (F.col("area_in") / F.col("area")).alias("share"))
    )


def snapshot_boundary(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Boundary edges of each snapshot's flooded region inside each watershed (SNAPSHOT_KEY, x1, y1, x2, y2)."""
    pairs = feature_watershed_pairs(good, watersheds).select(*SNAPSHOT_KEY, "geometry")
    around = overlay.shapes(watersheds, ["huc"], "boundary", clip=True).join(pairs.select(*SNAPSHOT_KEY).distinct(), "huc")
    return overlay.boundary(overlay.shapes(pairs, SNAPSHOT_KEY, "geometry").unionByName(around), SNAPSHOT_KEY)


def extent_polygons(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """The flooded region of each snapshot inside each watershed as polygons with holes, none overlapping another."""
    return overlay.polygons(write_round(snapshot_boundary(good, watersheds), "extent-boundary"), SNAPSHOT_KEY)


def dissolve(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Union of one snapshot's features inside each watershed: area, pieces, contributors, envelope."""
    contrib = inside_watersheds(good, watersheds).groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("features"))
    m = extent_polygons(good, watersheds).groupBy(*SNAPSHOT_KEY).agg(
        F.sum("area").alias("area"), F.count("*").cast("int").alias("n_pieces"),
        F.min("west").alias("west"), F.max("east").alias("east"), F.min("south").alias("south"), F.max("north").alias("north"),
    )
    return m.join(contrib, SNAPSHOT_KEY).select(*SNAPSHOT_KEY, "area", "n_pieces", "features", "west", "east", "south", "north")


def _grid_edges(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """Edges of every good feature paired with each watershed grid its envelope meets."""
    f = vector.with_envelope(good.select(*FEATURE_KEY, "geometry"), "geometry")
    w = vector.with_envelope(watersheds.select(*raster.GRID_COLS, "boundary"), "boundary").drop("boundary")
    pairs = vector.envelope_pairs(f, w).select(*FEATURE_KEY, "geometry", *raster.GRID_COLS)
    return vector.segments(pairs, "geometry", [*FEATURE_KEY, *raster.GRID_COLS])


def wet_cells(good: DataFrame, watersheds: DataFrame, by_part: bool = True) -> DataFrame:
    """(snapshot_time, huc, row, col) of grid cells whose centre is inside or on some feature.

    The even-odd rule runs over the rings of each part, or with ``by_part``
    false over all rings of a feature, where parts that overlap cancel out.
    """
    segs = _grid_edges(good, watersheds)
    cells = vector.centre_cells(segs, ["snapshot_time", "objectid", *(["part"] if by_part else []), *raster.GRID_COLS])
    return cells.select("snapshot_time", "huc", "row", "col").distinct()


def shoreline_cells(good: DataFrame, watersheds: DataFrame) -> DataFrame:
    """(snapshot_time, huc, row, col) of half-open grid cells holding a point of some ring."""
    segs = _grid_edges(good, watersheds)
    return vector.halfopen_touch_cells(segs, ["snapshot_time", "huc"]).distinct()
