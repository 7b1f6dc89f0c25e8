"""Jobs over archived flood-extent snapshots and gridded model points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmesh.functions.cells import nan_to_null
from floodmesh.functions.geometry import point_in_edges, polygon_edges
from floodmesh.operators import extents, forecast, hydraulics, raster, vector
from floodmesh.session import scratch_path, session_time_zone
from floodmesh.sources import extent_service, writers
from floodmesh.sources.tables import read_table

DEFAULT_PRODUCT = "analysis_extent"


def _good(spark: SparkSession, root: str) -> DataFrame:
    good, _ = extents.split_features(read_table(spark, root, "flood_extents"))
    return good


def _snapshot(good: DataFrame, product: str, snapshot: dt.datetime | None) -> tuple[DataFrame, dt.datetime | None]:
    """Good features of one product snapshot (default: its latest)."""
    g = good.filter(F.col("product") == product)
    if snapshot is None:
        snapshot = g.agg(F.max("snapshot_time").alias("m")).first()["m"]
    return g.filter(F.col("snapshot_time") == F.lit(snapshot).cast("timestamp")), snapshot


def extent_service_load(spark: SparkSession, root: str) -> DataFrame:
    """Flood-extent features from the map service's stored answers; rejected ones are left out."""
    return extent_service.read_answers(read_table(spark, root, "extent_responses"))[0]


def extent_features_load(spark: SparkSession, root: str) -> DataFrame:
    """Distinct good features with part, ring and vertex counts; bad ones are quarantined."""
    return extents.features_load(_good(spark, root))


def extent_rings(spark: SparkSession, root: str) -> DataFrame:
    """Every ring of every good feature as a closed line with its length and its part's area."""
    return extents.rings(_good(spark, root))


def extent_layer_grid(spark: SparkSession, root: str, cell: float = 0.0001) -> DataFrame:
    """Envelope of each product snapshot and the covering grid of ``cell``-degree cells."""
    return extents.layer_grid(_good(spark, root), cell)


def extent_area_albers(spark: SparkSession, root: str) -> DataFrame:
    """Flooded area in square metres per feature in the conus Albers equal-area projection."""
    return extents.area_albers(_good(spark, root))


def clip_extents(spark: SparkSession, root: str) -> DataFrame:
    """Extent features cut to each watershed's area of interest, with the area kept."""
    return extents.clip(_good(spark, root), read_table(spark, root, "watersheds"))


def dissolve_extents(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot's features unioned inside each watershed, with area, pieces and envelope."""
    return extents.dissolve(_good(spark, root), read_table(spark, root, "watersheds"))


def flood_extent_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Publishable flood-extent layer: each snapshot cut to each watershed and dissolved, as polygons with holes."""
    return extents.extent_polygons(_good(spark, root), read_table(spark, root, "watersheds"))


def extent_wet_cells(spark: SparkSession, root: str, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Watershed cells whose centre lies inside a feature of each snapshot of the product."""
    good = _good(spark, root).filter(F.col("product") == product)
    return extents.wet_cells(good, read_table(spark, root, "watersheds"))


def shoreline_cells(spark: SparkSession, root: str, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Watershed cells touched by a ring of a feature of each snapshot of the product."""
    good = _good(spark, root).filter(F.col("product") == product)
    return extents.shoreline_cells(good, read_table(spark, root, "watersheds"))


def _points_in_watersheds(points: DataFrame, watersheds: DataFrame) -> DataFrame:
    p = points.select("*", F.col("x").alias("min_x"), F.col("x").alias("max_x"), F.col("y").alias("min_y"), F.col("y").alias("max_y"))
    w = vector.with_envelope(watersheds.select(*raster.GRID_COLS, "boundary"), "boundary").withColumn(
        "_edges", polygon_edges(F.col("boundary"))
    ).drop("boundary")
    pairs = vector.envelope_pairs(p, w)
    return pairs.filter(point_in_edges(F.col("x"), F.col("y"), F.col("_edges"))).drop(
        "_edges", "min_x", "max_x", "min_y", "max_y", "r_min_x", "r_max_x", "r_min_y", "r_max_y"
    )


def points_in_watersheds(
    spark: SparkSession, root: str, box: tuple[float, float, float, float] | None = None
) -> DataFrame:
    """Model points inside (or on) each watershed boundary and outside its hole; optionally in a box."""
    pts = read_table(spark, root, "model_points")
    if box is not None:
        west, south, east, north = box
        pts = pts.filter(F.col("x").between(west, east) & F.col("y").between(south, north))
    inside = _points_in_watersheds(pts, read_table(spark, root, "watersheds"))
    return inside.select("huc", "seq", "run_time", "x", "y", "value")


def grid_point_variable(spark: SparkSession, root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """A model point variable gridded onto each watershed grid; the latest point per cell wins."""
    pts = read_table(spark, root, "model_points")
    if run_time is None:
        run_time = pts.agg(F.max("run_time").alias("m")).first()["m"]
    pts = pts.filter((F.col("run_time") == F.lit(run_time).cast("timestamp")) & nan_to_null(F.col("value")).isNotNull())
    inside = _points_in_watersheds(pts, read_table(spark, root, "watersheds"))
    cells = inside.select(
        "huc", "seq", "value", "n_rows", "n_cols",
        F.floor((F.col("y0") - F.col("y")) / F.col("dy")).cast("int").alias("row"),
        F.floor((F.col("x") - F.col("x0")) / F.col("dx")).cast("int").alias("col"),
    ).filter(raster.inside_grid(F.col("row"), F.col("col")))
    return cells.groupBy("huc", "row", "col").agg(
        F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq"), F.count("*").alias("n_points")
    )


def archive_extent_snapshots(spark: SparkSession, root: str, archive: str | None = None) -> DataFrame:
    """Archive every product snapshot (distinct rows) partitioned by product and snapshot stamp.

    Rerunning replaces a snapshot's partition. ``archive`` defaults to a new
    folder under the shared checkpoint folder. Returns one row per partition.
    """
    archive = archive or scratch_path(spark, "extent-archive")
    writers.archive_snapshots(read_table(spark, root, "flood_extents"), archive, session_time_zone(spark))
    return writers.archive_summary(spark, archive)


def extent_hand_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Forecast inundation against the latest analysis extent: hits, misses, false alarms, CSI."""
    good, snapshot = _snapshot(_good(spark, root), DEFAULT_PRODUCT, None)
    empty = spark.createDataFrame(
        [], "huc string, run_time timestamp, snapshot_time timestamp, hits bigint, misses bigint, false_alarms bigint, csi double"
    )
    if snapshot is None:
        return empty
    rows = forecast.forecast_rows(read_table(spark, root, "flow_forecast"))
    got = rows.filter(F.col("run_time") <= F.lit(snapshot).cast("timestamp")).agg(F.max("run_time").alias("m")).first()
    cycle = got["m"] if got else None
    observed = extents.wet_cells(good, read_table(spark, root, "watersheds")).select("huc", "row", "col", F.lit(1).alias("obs"))
    if cycle is not None:
        cyc = rows.filter(F.col("run_time") == F.lit(cycle).cast("timestamp"))
        stages = hydraulics.stage_from_flow(
            forecast.peak_discharge(cyc), hydraulics.curve_segments(read_table(spark, root, "rating_curves")), ["run_time"]
        )
        depths = hydraulics.inundate(stages, hydraulics.hand_cells(read_table(spark, root, "terrain_cells")), ["run_time"])
        fc = depths.select("huc", "row", "col").distinct().withColumn("fc", F.lit(1))
    else:
        fc = observed.limit(0).select("huc", "row", "col", F.lit(1).alias("fc"))
    both = observed.join(fc, ["huc", "row", "col"], "full")
    agg = both.groupBy("huc").agg(
        F.sum(F.when(F.col("obs").isNotNull() & F.col("fc").isNotNull(), 1).otherwise(0)).cast("long").alias("hits"),
        F.sum(F.when(F.col("obs").isNotNull() & F.col("fc").isNull(), 1).otherwise(0)).cast("long").alias("misses"),
        F.sum(F.when(F.col("obs").isNull() & F.col("fc").isNotNull(), 1).otherwise(0)).cast("long").alias("false_alarms"),
    )
    return agg.select(
        "huc",
        F.lit(cycle).cast("timestamp").alias("run_time"),
        F.lit(snapshot).cast("timestamp").alias("snapshot_time"),
        "hits", "misses", "false_alarms",
        (F.col("hits") / (F.col("hits") + F.col("misses") + F.col("false_alarms"))).alias("csi"),
    )
