"""The hourly impact map and exposure reports built on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodmesh.config import preset as get_preset
from floodmesh.functions.cells import count_breaks_below, label_of, nan_to_null
from floodmesh.functions.paths import add_hours
from floodmesh.operators import forecast, hydraulics, impact, resample
from floodmesh.operators import vulnerability as vuln
from floodmesh.session import write_round
from floodmesh.sources.tables import read_table

IMPACT_CELL_COLUMNS = [
    "huc", "row", "col", "run_time", "depth", "depth_class", "svi", "impact", "impact_class", "vuln_level",
]


def svi_grid(spark: SparkSession, root: str, preset: str = "operational") -> DataFrame:
    """The SVI raster (huc, row, col, fid, svi) of every watershed."""
    return vuln.vulnerability_grid(read_table(spark, root, "tracts"), read_table(spark, root, "watersheds"), get_preset(preset))


def scored_cells(
    spark: SparkSession, root: str, preset: str = "operational", svi: DataFrame | None = None, stages: DataFrame | None = None
) -> DataFrame:
    """Terrain rows with HAND, each carrying its cell's tract and svi (NULL outside every tract).

    The SVI raster is joined to the terrain once, before the cycles multiply
    the rows. It is built from the tracts unless a stored one is given. With
    ``stages``, land that none of them floods is left out.
    """
    cells = hydraulics.hand_cells(read_table(spark, root, "terrain_cells"))
    if stages is not None:
        cells = hydraulics.reached_cells(cells, stages)
    grid = (svi_grid(spark, root, preset) if svi is None else svi).select("huc", "row", "col", "fid", "svi")
    return cells.join(grid, ["huc", "row", "col"], "left")


def _empty_cells(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "huc string, row int, col int, run_time timestamp, depth double, depth_class int, svi int, "
        "impact int, impact_class int, vuln_level string",
    )


def newest_cycle(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> tuple[DataFrame, dt.datetime | None]:
    """All forecast rows and the newest cycle usable at ``as_of`` (None when there is none).

    ``as_of`` only picks the cycle; its files count whenever they landed.
    """
    raw = read_table(spark, root, "flow_forecast")
    rows, landed = forecast.forecast_rows(raw), forecast.arrivals(raw)
    if as_of is None:
        as_of = forecast.default_as_of(landed)
    if as_of is None:
        return rows, None
    return rows, forecast.pick_latest_cycle(landed, as_of)


def latest_cycle_impact_cells(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, preset: str = "operational", svi: DataFrame | None = None
) -> DataFrame:
    """Hourly job: depth, depth class, svi, impact and impact class of every wet cell of the newest cycle.

    ``svi`` is a stored SVI raster of the preset; without one it is built anew.
    """
    p = get_preset(preset)
    rows, cycle = newest_cycle(spark, root, as_of)
    if cycle is None:
        return _empty_cells(spark)
    cycle_rows = rows.filter(F.col("run_time") == F.lit(cycle).cast("timestamp"))
    peaks = forecast.peak_discharge(cycle_rows)
    stages = hydraulics.stage_from_flow(peaks, hydraulics.curve_segments(read_table(spark, root, "rating_curves")), ["run_time"])
    depths = hydraulics.deepest(stages, hydraulics.hand_cells(read_table(spark, root, "terrain_cells")))
    grid = (svi_grid(spark, root, preset) if svi is None else svi).select("huc", "row", "col", "svi")
    scored = depths.join(grid, ["huc", "row", "col"]).withColumn("run_time", F.lit(cycle).cast("timestamp"))
    return impact.impact_cells(scored, p, ["huc"]).select(*IMPACT_CELL_COLUMNS)


def impact_level_counts(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Cells per impact level of each watershed for the newest cycle."""
    return impact.level_counts(latest_cycle_impact_cells(spark, root, as_of)).select(
        "huc", "impact_class", "vuln_level", "cells", "min_impact", "max_impact", "run_time"
    )


def design_stage_impact_cells(
    spark: SparkSession, root: str, design_stage: float = 1.5, preset: str = "operational"
) -> DataFrame:
    """What-if impact map for a uniform water height above drainage."""
    p = get_preset(preset)
    depth = hydraulics.design_depths(read_table(spark, root, "terrain_cells"), design_stage)
    grid = svi_grid(spark, root, preset).select("huc", "row", "col", "svi")
    cells = depth.join(grid, ["huc", "row", "col"])
    return impact.impact_cells(cells, p, ["huc"]).select(
        "huc", "row", "col", "depth", "depth_class", "svi", "impact", "impact_class", "vuln_level"
    )


def _all_cycle_stages(spark: SparkSession, root: str) -> DataFrame:
    rows = forecast.forecast_rows(read_table(spark, root, "flow_forecast"))
    segments = hydraulics.curve_segments(read_table(spark, root, "rating_curves"))
    return write_round(hydraulics.stage_from_flow(forecast.peak_discharge(rows), segments, ["run_time"]), "stages")


def watershed_exposure_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Wet cells per watershed and cycle by vulnerability band."""
    stages = _all_cycle_stages(spark, root)
    cells = hydraulics.merged_depths(stages, scored_cells(spark, root, stages=stages), ["run_time"], ["svi"])
    s = F.col("svi")
    return cells.groupBy("run_time", "huc").agg(
        F.count("*").alias("wet_cells"),
        F.sum(F.when(s.isNull(), 1).otherwise(0)).cast("long").alias("no_svi"),
        F.sum(F.when(s.between(1, 4), 1).otherwise(0)).cast("long").alias("low"),
        F.sum(F.when(s.between(5, 8), 1).otherwise(0)).cast("long").alias("medium"),
        F.sum(F.when(s.between(9, 14), 1).otherwise(0)).cast("long").alias("high"),
        F.avg(s).alias("mean_svi"),
    )


def _reach_exposure(stages: DataFrame, cells: DataFrame, vulnerable_svi: int) -> DataFrame:
    """Wet cells, deepest depth and vulnerable cells per reach and cycle; a cell on several branches counts once."""
    per_cell = hydraulics.merged_depths(stages, cells, ["run_time", "feature_id"], ["svi"])
    return per_cell.groupBy("run_time", "huc", "feature_id").agg(
        F.count("*").alias("wet_cells"),
        F.max("depth").alias("max_depth"),
        F.sum(F.when(F.col("svi") >= vulnerable_svi, 1).otherwise(0)).cast("long").alias("vulnerable_cells"),
    )


def _ranked(rows: DataFrame) -> DataFrame:
    """Adds rank: 1 + the rows of the same cycle with more vulnerable cells."""
    hist = rows.groupBy("run_time", "vulnerable_cells").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("run_time").orderBy(F.col("vulnerable_cells").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "run_time", "vulnerable_cells", (1 + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias("rank")
    )
    return rows.join(ranks, ["run_time", "vulnerable_cells"])


def reach_forecast_alerts(spark: SparkSession, root: str, threshold: float = 1.8, vulnerable_svi: int = 10) -> DataFrame:
    """Reaches whose peak of a cycle reaches the stage threshold, when they first do, ranked by vulnerable cells flooded.

    A reach stands as high as the highest of its catchments in the watershed.
    Single leads and flooded cells are worked out for the alerted reaches only.
    """
    rows = forecast.forecast_rows(read_table(spark, root, "flow_forecast"))
    segments = hydraulics.curve_segments(read_table(spark, root, "rating_curves"))
    stages = _all_cycle_stages(spark, root)
    reach = ["run_time", "huc", "feature_id"]
    alerts = write_round(
        stages.groupBy(*reach).agg(F.max("discharge").alias("peak"), F.max("stage").alias("stage")).filter(F.col("stage") >= threshold), "alerts"
    )
    flows = forecast.lead_flows(rows.join(alerts.select("run_time", "feature_id").distinct(), ["run_time", "feature_id"], "left_semi"))
    high = hydraulics.stage_from_flow(flows, segments, ["run_time", "lead_hour"]).filter(F.col("stage") >= threshold)
    first = high.groupBy(*reach).agg(F.min("lead_hour").alias("lead_hour"))
    alerted = write_round(stages.join(alerts.select(*reach), reach, "left_semi"), "alerted")
    exposed = _reach_exposure(alerted, scored_cells(spark, root, stages=alerted), vulnerable_svi).select(*reach, "vulnerable_cells")
    full = alerts.join(first, reach).join(exposed, reach, "left").withColumn("vulnerable_cells", F.coalesce("vulnerable_cells", F.lit(0)).cast("long"))
    return _ranked(full).select(*reach, "peak", "stage", add_hours(F.col("run_time"), F.col("lead_hour")).alias("first_time"), "vulnerable_cells", "rank")


def ready_depth_impact(spark: SparkSession, root: str) -> DataFrame:
    """Impact map from ready-made depth maps: vulnerability of the 2016 census brought onto each map's grid.

    Cells without depth, without vulnerability or without impact have no row.
    """
    p = get_preset("notebook_2016")
    maps = read_table(spark, root, "depth_rasters")
    watersheds = read_table(spark, root, "watersheds").join(maps.select("huc").distinct(), "huc", "left_semi")
    svi = vuln.vulnerability_grid(read_table(spark, root, "tracts_2016"), watersheds, p)
    grid = watersheds.select("huc", "x0", "y0", "dx", "dy")
    place = maps.select("raster_id", "huc", "nodata", *[F.col(c).alias(f"map_{c}") for c in ("x0", "y0", "dx", "dy")]).join(grid, "huc")
    cells = read_table(spark, root, "depth_cells").join(place, "raster_id").withColumn("depth", nan_to_null(F.col("depth")))
    cells = cells.filter(F.col("depth").isNotNull() & (F.col("depth") != F.col("nodata")))
    cells = cells.select(
        "raster_id", "row", "col", "depth", "huc", "x0", "y0", "dx", "dy",
        (F.col("map_x0") + (F.col("col") + 0.5) * F.col("map_dx")).alias("x"),
        (F.col("map_y0") - (F.col("row") + 0.5) * F.col("map_dy")).alias("y"),
    ).withColumn("depth_class", count_breaks_below(F.col("depth"), p.depth_breaks)).filter("depth_class > 0")
    key = ["raster_id", "row", "col"]
    keyed = cells.withColumn("cell", F.struct(*key, "depth", "depth_class"))
    sampled = resample.sample_bilinear(keyed, svi, "svi", ["cell"]).select("cell.*", "svi")
    scored = sampled.withColumn("impact", F.col("svi") * F.col("depth_class")).filter("impact != 0")
    classed = impact.equal_interval_class(scored, ["raster_id"], "impact", p.impact_edges, "impact_class", tolerance=1e-9)
    return classed.select(*key, "depth", "depth_class", "svi", "impact", "impact_class", label_of(F.col("impact_class"), p.labels).alias("vuln_level"))


def reach_flood_exposure(spark: SparkSession, root: str, vulnerable_svi: int = 10) -> DataFrame:
    """Per reach and cycle: peak, wet cells, deepest depth, vulnerable cells flooded, and rank.

    The rank is 1 + the number of reaches of the cycle with more vulnerable
    cells, computed from the small per-cycle histogram of that count, so no
    window ever holds all reaches of a cycle.
    """
    stages = _all_cycle_stages(spark, root)
    per_reach = _reach_exposure(stages, scored_cells(spark, root, stages=stages), vulnerable_svi)
    peaks = stages.select("run_time", "feature_id", F.col("discharge").alias("peak")).distinct()
    return (
        _ranked(per_reach.join(peaks, ["run_time", "feature_id"]))
        .select("run_time", "huc", "feature_id", "peak", "wet_cells", "max_depth", "vulnerable_cells", "rank")
    )


def tract_flood_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per tract and cycle: wet cells, mean and max depth, and the tract's score."""
    stages = _all_cycle_stages(spark, root)
    inside = scored_cells(spark, root, stages=stages).filter(F.col("fid").isNotNull())
    cells = hydraulics.merged_depths(stages, inside, ["run_time"], ["fid", "svi"])
    per_tract = cells.groupBy("run_time", "fid").agg(
        F.count("*").alias("wet_cells"),
        F.avg("depth").alias("mean_depth"),
        F.max("depth").alias("max_depth"),
        F.max("svi").alias("svi"),
    )
    geoid = read_table(spark, root, "tracts").select("fid", "geoid")
    return per_tract.join(geoid, "fid").select("run_time", "fid", "geoid", "wet_cells", "mean_depth", "max_depth", "svi")
