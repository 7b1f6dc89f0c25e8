"""Job registry and command line.

    python -m floodmesh.jobs list
    python -m floodmesh.jobs run NAME --tables DIR [--out DIR] [--format parquet|csv]

Each job reads the source tables from DIR and returns a DataFrame; with
--out the result is written there, else a sample is shown.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from floodmesh.plans import depth, extents, forecast, impact, inundation, regions, terrain, vulnerability

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "forecast_ingest": forecast.forecast_ingest,
    "peak_discharge": forecast.peak_discharge,
    "hydrograph_wide": forecast.hydrograph_wide,
    "hydrograph_series": forecast.hydrograph_series,
    "peak_timing": forecast.peak_timing,
    "forecast_spread": forecast.forecast_spread,
    "forecast_file_inventory": forecast.forecast_file_inventory,
    "cycle_completeness": forecast.cycle_completeness,
    "latest_cycle": forecast.latest_cycle,
    "watershed_reaches": forecast.watershed_reaches,
    "watershed_flows": forecast.watershed_flows,
    "forecast_catalog": forecast.forecast_catalog,
    "variable_catalog": forecast.variable_catalog,
    "approx_flow_quantiles": forecast.approx_flow_quantiles,
    "approx_reach_counts": forecast.approx_reach_counts,
    "rating_curve_check": forecast.rating_curve_check,
    "stage_from_flow": inundation.stage_from_flow,
    "hand_inundation": inundation.hand_inundation,
    "mosaic_branch_depth": inundation.mosaic_branch_depth,
    "main_branch_inundation": inundation.main_branch_inundation,
    "inundation_summary": inundation.inundation_summary,
    "forecast_confidence": inundation.forecast_confidence,
    "classify_depth": inundation.classify_depth,
    "cycle_change": inundation.cycle_change,
    "terrain_stats": terrain.terrain_stats,
    "describe_rasters": terrain.describe_rasters,
    "cost_surface": terrain.cost_surface,
    "focal_mean_5x5": terrain.focal_mean_5x5,
    "focal_min_circle": terrain.focal_min_circle,
    "slope_percent": terrain.slope_percent,
    "low_pass_3x3": terrain.low_pass_3x3,
    "resample_nearest": terrain.resample_nearest,
    "warp_bilinear": terrain.warp_bilinear,
    "select_flags": vulnerability.select_flags,
    "vulnerability_score": vulnerability.vulnerability_score,
    "touching_tracts": vulnerability.touching_tracts,
    "impute_tract_flags": vulnerability.impute_tract_flags,
    "rasterize_tracts": vulnerability.rasterize_tracts,
    "vulnerability_grid": vulnerability.vulnerability_grid,
    "svi_distribution": vulnerability.svi_distribution,
    "latest_cycle_impact_cells": impact.latest_cycle_impact_cells,
    "impact_level_counts": impact.impact_level_counts,
    "design_stage_impact_cells": impact.design_stage_impact_cells,
    "watershed_exposure_rollup": impact.watershed_exposure_rollup,
    "reach_flood_exposure": impact.reach_flood_exposure,
    "tract_flood_exposure": impact.tract_flood_exposure,
    "valley_regions": regions.valley_regions,
    "impact_regions": regions.impact_regions,
    "valley_region_polygons": regions.valley_region_polygons,
    "depth_class_regions": regions.depth_class_regions,
    "region_polygons": regions.region_polygons,
    "extent_features_load": extents.extent_features_load,
    "extent_rings": extents.extent_rings,
    "extent_layer_grid": extents.extent_layer_grid,
    "extent_area_albers": extents.extent_area_albers,
    "clip_extents": extents.clip_extents,
    "dissolve_extents": extents.dissolve_extents,
    "extent_wet_cells": extents.extent_wet_cells,
    "shoreline_cells": extents.shoreline_cells,
    "points_in_watersheds": extents.points_in_watersheds,
    "grid_point_variable": extents.grid_point_variable,
    "archive_extent_snapshots": extents.archive_extent_snapshots,
    "extent_hand_agreement": extents.extent_hand_agreement,
    "boundary_elevation": depth.boundary_elevation,
    "drop_coastal_boundary": depth.drop_coastal_boundary,
    "filter_boundary_slope": depth.filter_boundary_slope,
    "smooth_boundary": depth.smooth_boundary,
    "nearest_allocation": depth.nearest_allocation,
    "cost_allocation": depth.cost_allocation,
    "depth_from_surface": depth.depth_from_surface,
    "depth_from_extent": depth.depth_from_extent,
    "depth_from_mask": depth.depth_from_mask,
    "medium_range_impact": depth.medium_range_impact,
    "flood_extent_polygons": extents.flood_extent_polygons,
    "extent_service_load": extents.extent_service_load,
    "hydrotable_load": forecast.hydrotable_load,
    "forecast_lead_skill": forecast.forecast_lead_skill,
    "inundation_timing": inundation.inundation_timing,
    "reach_forecast_alerts": impact.reach_forecast_alerts,
    "ready_depth_impact": impact.ready_depth_impact,
}


def main(argv: list[str] | None = None) -> None:
    from floodmesh.session import checkpoint_dir, local_session
    from floodmesh.sources.writers import write_table

    ap = argparse.ArgumentParser(prog="floodmesh.jobs")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the source tables")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = ap.parse_args(argv)
    if args.cmd == "list":
        for name in sorted(JOBS):
            print(name)
        return
    spark = local_session()
    checkpoint_dir(spark)
    df = JOBS[args.name](spark, args.tables)
    if args.out:
        write_table(df, args.out, args.format)
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
