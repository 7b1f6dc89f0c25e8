"""Catalogs built from stored index pages and from file metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodmesh.functions.paths import FORECAST_FILE_PATTERN, utc_hour_timestamp

# An href attribute with a single- or double-quoted value.
HREF_PATTERN = r"""href\s*=\s*(?:"([^"]*)"|'([^']*)')"""
# The date folder of an index page.
PAGE_DATE_PATTERN = r"nwm\.(\d{8})(?:/|$|\?)"

# Attributes kept by the variable catalog: output column -> stored attribute name.
VARIABLE_ATTRIBUTES = {
    "long_name": "long_name",
    "units": "units",
    "fill_value": "_FillValue",
    "scale_factor": "scale_factor",
    "valid_range": "valid_range",
    "comment": "comment",
}


def forecast_catalog(listings: DataFrame) -> DataFrame:
    """Short-range channel lead files linked from index pages, one row per (run_time, lead_hour)."""
    pages = listings.select(
        "url",
        "fetched_at",
        F.regexp_extract_all("html", F.lit(HREF_PATTERN), 1).alias("_dq"),
        F.regexp_extract_all("html", F.lit(HREF_PATTERN), 2).alias("_sq"),
    )
    links = pages.select(
        "url", "fetched_at", F.explode(F.array_union(F.col("_dq"), F.col("_sq"))).alias("link")
    ).filter(F.col("link") != "")
    name = F.substring_index(F.col("link"), "/", -1)
    base = F.regexp_extract(F.substring_index(F.col("url"), "?", 1), r"^(.*/)", 1)
    date8 = F.regexp_extract(F.col("url"), PAGE_DATE_PATTERN, 1)
    files = links.filter(name.rlike(FORECAST_FILE_PATTERN)).select(
        utc_hour_timestamp(date8, F.regexp_extract(name, FORECAST_FILE_PATTERN, 1)).alias("run_time"),
        F.regexp_extract(name, FORECAST_FILE_PATTERN, 2).cast("int").alias("lead_hour"),
        F.concat(base, name).alias("url"),
        "fetched_at",
    )
    return (
        files.filter(F.col("run_time").isNotNull())
        .groupBy("run_time", "lead_hour")
        .agg(F.min("url").alias("url"), F.min("fetched_at").alias("first_seen"))
    )


def variable_catalog(variables: DataFrame) -> DataFrame:
    """One row per (file, variable), one column per known attribute, NULL when absent."""
    distinct = variables.dropDuplicates(["file", "variable"])
    cols = [F.col("attrs").getItem(stored).alias(out) for out, stored in VARIABLE_ATTRIBUTES.items()]
    return distinct.select("file", "variable", *cols, F.size("attrs").cast("int").alias("n_attrs"))
