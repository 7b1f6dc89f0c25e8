"""Declared schemas of the source tables and a reader that applies them.

Every table is read with an explicit schema (no inference), so a file with a
drifted schema fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from floodmesh.config import FLAGS_2016

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
# A polygon or multipolygon: parts -> rings -> vertices. The first ring of a part
# is its outer ring, further rings are holes.
GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
    ]
)

_FLAG_FIELDS = [
    T.StructField(name, T.IntegerType())
    for name in (
        "F_POV150", "F_UNEMP", "F_HBURD", "F_UNINSUR", "F_AGE65", "F_AGE17", "F_DISABL",
        "F_LIMENG", "F_MUNIT", "F_MOBILE", "F_CROWD", "F_NOVEH", "F_GROUPQ",
    )
]

SCHEMAS: dict[str, T.StructType] = {
    "watersheds": T.StructType(
        [
            T.StructField("huc", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("epsg", T.IntegerType()),
            T.StructField("x0", T.DoubleType()),
            T.StructField("y0", T.DoubleType()),
            T.StructField("dx", T.DoubleType()),
            T.StructField("dy", T.DoubleType()),
            T.StructField("n_rows", T.IntegerType()),
            T.StructField("n_cols", T.IntegerType()),
            T.StructField("boundary", GEOMETRY),
        ]
    ),
    "terrain_cells": T.StructType(
        [
            T.StructField("huc", T.StringType()),
            T.StructField("branch_id", T.IntegerType()),
            T.StructField("hydro_id", T.LongType()),
            T.StructField("row", T.IntegerType()),
            T.StructField("col", T.IntegerType()),
            T.StructField("elevation", T.DoubleType()),
            T.StructField("hand", T.DoubleType()),
        ]
    ),
    "rating_curves": T.StructType(
        [
            T.StructField("huc", T.StringType()),
            T.StructField("branch_id", T.IntegerType()),
            T.StructField("hydro_id", T.LongType()),
            T.StructField("feature_id", T.LongType()),
            T.StructField("stage", T.DoubleType()),
            T.StructField("discharge", T.DoubleType()),
        ]
    ),
    "flow_forecast": T.StructType(
        [
            T.StructField("source_file", T.StringType()),
            T.StructField("feature_id", T.LongType()),
            T.StructField("streamflow", T.DoubleType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    "tracts": T.StructType(
        [
            T.StructField("fid", T.LongType()),
            T.StructField("geoid", T.StringType()),
            T.StructField("geometry", GEOMETRY),
        ]
        + _FLAG_FIELDS
    ),
    "flood_extents": T.StructType(
        [
            T.StructField("product", T.StringType()),
            T.StructField("snapshot_time", T.TimestampType()),
            T.StructField("objectid", T.LongType()),
            T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
            T.StructField("geometry", GEOMETRY),
        ]
    ),
    "model_points": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("run_time", T.TimestampType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "forecast_listings": T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("html", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
        ]
    ),
    "nc_variables": T.StructType(
        [
            T.StructField("file", T.StringType()),
            T.StructField("variable", T.StringType()),
            T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
        ]
    ),
    "tracts_2016": T.StructType(
        [
            T.StructField("fid", T.LongType()),
            T.StructField("geoid", T.StringType()),
            T.StructField("geometry", GEOMETRY),
        ]
        + [T.StructField(name, T.IntegerType()) for name in FLAGS_2016]
    ),
    "depth_rasters": T.StructType(
        [
            T.StructField("raster_id", T.LongType()),
            T.StructField("huc", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("epsg", T.IntegerType()),
            T.StructField("x0", T.DoubleType()),
            T.StructField("y0", T.DoubleType()),
            T.StructField("dx", T.DoubleType()),
            T.StructField("dy", T.DoubleType()),
            T.StructField("n_rows", T.IntegerType()),
            T.StructField("n_cols", T.IntegerType()),
            T.StructField("nodata", T.DoubleType()),
        ]
    ),
    "depth_cells": T.StructType(
        [
            T.StructField("raster_id", T.LongType()),
            T.StructField("row", T.IntegerType()),
            T.StructField("col", T.IntegerType()),
            T.StructField("depth", T.DoubleType()),
        ]
    ),
    "extent_responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("product", T.StringType()),
            T.StructField("snapshot_time", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "hydrotable_files": T.StructType([T.StructField("path", T.StringType()), T.StructField("content", T.StringType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table from ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
