"""Hand-worked cases for classing, quantising, costs, stage interpolation and statistics."""

import math

import pytest
from pyspark.sql import functions as F

from floodmesh.config import preset
from floodmesh.functions.cells import cost_of_elevation, count_breaks_below, quantize
from floodmesh.operators import hydraulics, raster


def test_depth_class_breaks_close_on_the_right(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (0.02,), (0.4,), (0.8,), (1.8,), (1.81,), (None,)], "d double")
    got = [r[0] for r in df.select(count_breaks_below(F.col("d"), preset().depth_breaks)).collect()]
    assert got == [0, 0, 1, 1, 2, 3, 4, None]


def test_float32_depths_just_above_breaks(spark):
    df = spark.createDataFrame([(0.01,), (0.4,), (0.8,), (1.8,)], "d float")
    got = [r[0] for r in df.select(count_breaks_below(F.col("d").cast("double"), preset().depth_breaks)).collect()]
    assert got == [0, 2, 3, 3]


def test_quantize_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1.23456,), (-1.23456,)], "v double")
    assert [r[0] for r in df.select(quantize(F.col("v"))).collect()] == [1.2345, -1.2345]


def test_cost_surface_values(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (0.1,)], "v double")
    assert [r[0] for r in df.select(cost_of_elevation(F.col("v"))).collect()] == [1000, 1000, 1]


def test_stage_interpolation_and_clamping(spark):
    rating = spark.createDataFrame(
        [("h", 0, 1, 7, 0.0, 0.0), ("h", 0, 1, 7, 1.0, 10.0), ("h", 0, 1, 7, 2.0, 30.0), ("h", 0, 1, 7, 2.0, 30.0),
         ("h", 0, 1, 7, 1.5, None)],
        "huc string, branch_id int, hydro_id long, feature_id long, stage double, discharge double",
    )
    flows = spark.createDataFrame([(1, 7, 10.0), (2, 7, 20.0), (3, 7, 99.0), (4, 7, -1.0)], "k int, feature_id long, discharge double")
    got = {r["k"]: (r["stage"], r["clamped"]) for r in hydraulics.stage_from_flow(flows, hydraulics.curve_segments(rating), ["k"]).collect()}
    assert got == {1: (1.0, 0), 2: (1.5, 0), 3: (2.0, 1), 4: (0.0, 1)}


def test_flat_step_takes_upper_stage(spark):
    rating = spark.createDataFrame(
        [("h", 0, 1, 7, 0.0, 0.0), ("h", 0, 1, 7, 1.0, 10.0), ("h", 0, 1, 7, 2.0, 10.0), ("h", 0, 1, 7, 3.0, 20.0)],
        "huc string, branch_id int, hydro_id long, feature_id long, stage double, discharge double",
    )
    flows = spark.createDataFrame([(1, 7, 10.0), (2, 7, 15.0)], "k int, feature_id long, discharge double")
    got = {r["k"]: r["stage"] for r in hydraulics.stage_from_flow(flows, hydraulics.curve_segments(rating), ["k"]).collect()}
    assert got == {1: 2.0, 2: 2.5}


def test_raster_stats_population_deviation(spark):
    cells = spark.createDataFrame([("h", float(v)) for v in [2, 4, 4, 4, 5, 5, 7, 9]] + [("h", None)], "huc string, v double")
    r = raster.raster_stats(cells, ["huc"], "v").first()
    assert (r["min"], r["max"], r["valid_cells"], r["nodata_cells"]) == (2.0, 9.0, 8, 1)
    assert (r["mean"], r["stddev"]) == pytest.approx((5.0, 2.0))


def test_histogram_last_bin_closed(spark):
    cells = spark.createDataFrame([("h", 0.0), ("h", 1.0), ("h", 2.0)], "huc string, v double")
    got = [r["count"] for r in raster.histogram(cells, ["huc"], "v", 2).orderBy("bin").collect()]
    assert got == [1, 2]


def test_histogram_constant_widens(spark):
    cells = spark.createDataFrame([("h", 5.0), ("h", 5.0)], "huc string, v double")
    rows = raster.histogram(cells, ["huc"], "v", 50).orderBy("bin").collect()
    assert len(rows) == 50 and rows[0]["bin_lo"] == 4.5 and math.isclose(rows[-1]["bin_hi"], 5.5)
    assert sum(r["count"] for r in rows) == 2 and rows[25]["count"] == 2
