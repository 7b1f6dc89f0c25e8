"""Jobs over the landed short-range forecast files and their catalogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodmesh.operators import catalog, forecast, hydraulics
from floodmesh.session import session_time_zone
from floodmesh.sources import hydrotables
from floodmesh.sources.tables import read_table


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_rows(read_table(spark, root, "flow_forecast"))


def forecast_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Clean long forecast table: times from paths, NaN as NULL, redeliveries merged."""
    good, _ = forecast.split_forecast(read_table(spark, root, "flow_forecast"))
    return forecast.clean_forecast(good)


def peak_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Peak forecast flow per reach and cycle."""
    return forecast.peak_discharge(_rows(spark, root))


def hydrograph_wide(spark: SparkSession, root: str) -> DataFrame:
    """Hydrograph per reach and cycle as discharge_1..discharge_18."""
    return forecast.hydrograph_wide(_rows(spark, root))


def hydrograph_series(spark: SparkSession, root: str) -> DataFrame:
    """Hydrograph per reach and cycle as an ordered list of (lead_hour, discharge)."""
    return forecast.hydrograph_series(_rows(spark, root))


def peak_timing(spark: SparkSession, root: str) -> DataFrame:
    """Lead and valid time of each reach's peak per cycle, and whether it is still rising."""
    return forecast.peak_timing(_rows(spark, root))


def forecast_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per reach and valid hour: min, max, mean and latest flow over the runs covering it."""
    return forecast.forecast_spread(_rows(spark, root))


def forecast_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed lead file with times, stamps, deliveries and lateness."""
    return forecast.file_inventory(read_table(spark, root, "flow_forecast"), session_time_zone(spark))


def cycle_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per cycle: leads landed, leads missing and completeness."""
    return forecast.cycle_completeness(_rows(spark, root))


def latest_cycle(
    spark: SparkSession, root: str, as_of: dt.datetime | None = None, min_leads: int = 1
) -> DataFrame:
    """The newest cycle available at ``as_of`` (default: the latest timely arrival) within 24 hours."""
    rows = forecast.arrivals(read_table(spark, root, "flow_forecast"))
    if as_of is None:
        as_of = forecast.default_as_of(rows)
    if as_of is None:
        return rows.select("run_time", F.lit(0).alias("n_leads")).limit(0)
    return forecast.latest_cycle(rows, as_of, min_leads)


def watershed_reaches(spark: SparkSession, root: str) -> DataFrame:
    """Reach list per watershed with a zero-based index."""
    return forecast.number_reaches(read_table(spark, root, "rating_curves"))


def watershed_flows(spark: SparkSession, root: str) -> DataFrame:
    """Forecast flows of every watershed's reaches, for all watersheds in one job."""
    return forecast.watershed_flows(_rows(spark, root), read_table(spark, root, "rating_curves"))


def forecast_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Short-range channel lead files linked from stored index pages."""
    return catalog.forecast_catalog(read_table(spark, root, "forecast_listings"))


def variable_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per file and variable, one column per known attribute."""
    return catalog.variable_catalog(read_table(spark, root, "nc_variables"))


def approx_flow_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of reach peaks per cycle."""
    return forecast.approx_flow_quantiles(forecast.peak_discharge(_rows(spark, root)))


def approx_reach_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct reaches per lead file and per cycle."""
    return forecast.approx_reach_counts(_rows(spark, root))


def rating_curve_check(spark: SparkSession, root: str) -> DataFrame:
    """Validation of every catchment rating curve."""
    return hydraulics.rating_curve_check(read_table(spark, root, "rating_curves"))


def hydrotable_load(spark: SparkSession, root: str) -> DataFrame:
    """Rating-curve points of every watershed from its headed CSV hydrotables; bad lines are left out."""
    return hydrotables.read_hydrotables(read_table(spark, root, "hydrotable_files"))[0]


def forecast_lead_skill(spark: SparkSession, root: str) -> DataFrame:
    """How far each forecast hour can be trusted: error of longer leads against the one-hour forecast."""
    flows = forecast.watershed_flows(_rows(spark, root), read_table(spark, root, "rating_curves"))
    return forecast.lead_skill(flows)
