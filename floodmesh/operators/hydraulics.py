"""Rating curves, stage from flow and height-above-drainage inundation.

A catchment (huc, branch_id, hydro_id) drains to one reach (feature_id). Its
rating curve maps discharge to stage; depth at a cell is stage minus the cell's
height above nearest drainage (HAND).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodmesh.functions.paths import add_hours
from floodmesh.session import write_round

CURVE_KEY = ["huc", "branch_id", "hydro_id"]
# The catchments that a cell lies in, on all its branches.
PLACE = ["huc", "branches", "catchments"]


def rating_curve_check(rating: DataFrame) -> DataFrame:
    """Per catchment curve: points, gaps, repeats, conflicts, monotonicity and flat steps."""
    per_stage = rating.groupBy(*CURVE_KEY, "stage").agg(
        F.count("*").alias("_rows"),
        F.countDistinct(F.struct("feature_id", "discharge")).alias("_distinct_rows"),
        F.min("feature_id").alias("_fid"),
        F.collect_set("feature_id").alias("_fids"),
        F.array_sort(F.collect_set("discharge")).alias("_q"),
    )
    per_curve = per_stage.groupBy(*CURVE_KEY).agg(
        F.min("_fid").alias("feature_id"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_fids")))).cast("int").alias("n_feature_ids"),
        F.count("*").cast("int").alias("points"),
        F.sum(F.when(F.size("_q") == 0, 1).otherwise(0)).cast("int").alias("null_points"),
        (F.sum("_rows") - F.sum("_distinct_rows")).cast("int").alias("repeated_rows"),
        F.sum(F.when(F.size("_q") > 1, 1).otherwise(0)).cast("int").alias("conflicting_stages"),
        F.array_sort(
            F.collect_list(F.when(F.size("_q") > 0, F.struct(F.col("stage"), F.col("_q"))))
        ).alias("_pts"),
        F.max("stage").alias("max_stage"),
    )
    # Points with a non-NULL discharge, in ascending stage (then discharge) order.
    pts = F.flatten(
        F.transform("_pts", lambda p: F.transform(p["_q"], lambda q: F.struct(p["stage"].alias("s"), q.alias("q"))))
    )
    pairs = F.arrays_zip(F.slice(pts, 1, F.greatest(F.size(pts) - 1, F.lit(0))).alias("a"),
                         F.slice(pts, 2, F.size(pts)).alias("b"))
    return per_curve.withColumn("_pts2", pts).withColumn("_pairs", F.when(F.size(pts) > 1, pairs).otherwise(F.array())).select(
        *CURVE_KEY,
        "feature_id",
        "n_feature_ids",
        "points",
        "null_points",
        "repeated_rows",
        "conflicting_stages",
        F.forall("_pairs", lambda p: p["b"]["q"] >= p["a"]["q"]).alias("rising"),
        F.size(
            F.filter("_pairs", lambda p: (p["b"]["s"] > p["a"]["s"]) & (p["b"]["q"] == p["a"]["q"]))
        ).cast("int").alias("flat_steps"),
        F.array_max(F.transform("_pts2", lambda p: p["q"])).alias("max_discharge"),
        "max_stage",
    )


def split_curves(rating: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of usable curves, checks of quarantined curves with a reason).

    A curve is quarantined when its discharge falls with stage somewhere or a
    stage carries conflicting discharges.
    """
    checks = rating_curve_check(rating)
    bad = checks.filter(~F.col("rising") | (F.col("conflicting_stages") > 0)).withColumn(
        "reason",
        F.when(F.col("conflicting_stages") > 0, F.lit("conflicting discharges at one stage")).otherwise(
            F.lit("discharge falls as stage rises")
        ),
    )
    good = rating.join(bad.select(*CURVE_KEY), CURVE_KEY, "left_anti")
    return good, bad


def curve_segments(rating: DataFrame) -> DataFrame:
    """Rating curve segments per catchment for a range join on flow.

    Points are the distinct (discharge, stage) pairs with a non-NULL discharge,
    ordered by discharge then stage. Segment i covers q_i <= q < q_(i+1); one
    open segment below the first point and one above the last clamp the flow.
    Columns: huc, branch_id, hydro_id, feature_id, q_lo, q_hi, s_lo, s_hi, clamped.
    """
    pts = (
        rating.filter(F.col("discharge").isNotNull())
        .groupBy(*CURVE_KEY, "discharge", "stage")
        .agg(F.min("feature_id").alias("feature_id"))
    )
    fid = Window.partitionBy(*CURVE_KEY)
    pts = pts.withColumn("feature_id", F.min("feature_id").over(fid))
    w = Window.partitionBy(*CURVE_KEY).orderBy("discharge", "stage")
    seq = pts.select(
        *CURVE_KEY,
        "feature_id",
        F.col("discharge").alias("q_lo"),
        F.lead("discharge").over(w).alias("q_hi"),
        F.col("stage").alias("s_lo"),
        F.lead("stage").over(w).alias("s_hi"),
        F.row_number().over(w).alias("_i"),
    )
    # Every point yields at most three segments, built in one pass over the
    # ordered points: the inner segment to the next point (flat steps, equal
    # discharge at two stages, hold no flow and are left out), the open
    # segment above the last point and the open segment below the first.
    no_q = F.lit(None).cast("double")
    inner = F.when(
        F.col("q_hi") > F.col("q_lo"),
        F.struct(F.col("q_lo").alias("lo"), F.col("q_hi").alias("hi"), F.col("s_lo").alias("a"),
                 F.col("s_hi").alias("b"), F.lit(0).alias("clamped")),
    )
    above = F.when(
        F.col("q_hi").isNull(),
        F.struct(F.col("q_lo").alias("lo"), no_q.alias("hi"), F.col("s_lo").alias("a"),
                 F.col("s_lo").alias("b"), F.lit(1).alias("clamped")),
    )
    below = F.when(
        F.col("_i") == 1,
        F.struct(no_q.alias("lo"), F.col("q_lo").alias("hi"), F.col("s_lo").alias("a"),
                 F.col("s_lo").alias("b"), F.lit(1).alias("clamped")),
    )
    segs = F.filter(F.array(inner, above, below), lambda x: x.isNotNull())
    return seq.select(*CURVE_KEY, "feature_id", F.explode(segs).alias("_g")).select(
        *CURVE_KEY,
        "feature_id",
        F.col("_g.lo").alias("q_lo"),
        F.col("_g.hi").alias("q_hi"),
        F.col("_g.a").alias("s_lo"),
        F.col("_g.b").alias("s_hi"),
        F.col("_g.clamped").alias("clamped"),
    )


def stage_from_flow(flows: DataFrame, segments: DataFrame, keys: list[str]) -> DataFrame:
    """Interpolated stage per catchment for each flow row.

    ``flows`` has ``keys`` + feature_id + discharge (non-NULL). An equi-join on
    feature_id with a range condition picks the one segment holding the flow.
    Result: keys + huc, branch_id, hydro_id, feature_id, discharge, stage, clamped.
    """
    f = flows.filter(F.col("discharge").isNotNull()).alias("f")
    s = segments.alias("s")
    q = F.col("f.discharge")
    cond = (
        (F.col("f.feature_id") == F.col("s.feature_id"))
        & (F.col("s.q_lo").isNull() | (q >= F.col("s.q_lo")))
        & (F.col("s.q_hi").isNull() | (q < F.col("s.q_hi")))
    )
    frac = F.try_divide(q - F.col("s.q_lo"), F.col("s.q_hi") - F.col("s.q_lo"))
    stage = F.when(F.col("s.clamped") == 1, F.col("s.s_lo")).otherwise(
        F.col("s.s_lo") + frac * (F.col("s.s_hi") - F.col("s.s_lo"))
    )
    return f.join(s, cond).select(
        *[F.col(f"f.{k}").alias(k) for k in keys],
        F.col("s.huc").alias("huc"),
        F.col("s.branch_id").alias("branch_id"),
        F.col("s.hydro_id").alias("hydro_id"),
        F.col("f.feature_id").alias("feature_id"),
        q.alias("discharge"),
        stage.alias("stage"),
        F.col("s.clamped").alias("clamped"),
    )


def hand_cells(terrain: DataFrame) -> DataFrame:
    """Terrain rows usable for inundation (non-NULL HAND)."""
    return terrain.filter(F.col("hand").isNotNull()).select(*CURVE_KEY, "row", "col", "hand")


def reached_cells(cells: DataFrame, stages: DataFrame) -> DataFrame:
    """Rows of ``cells`` that the highest water level of their catchment covers, spread by cell.

    Dry land leaves before anything is shuffled or sorted by cell. The highest
    levels are stored first, so that Spark knows their size when it plans the join.
    """
    top = write_round(stages.groupBy(*CURVE_KEY).agg(F.max("stage").alias("top")), "highest-stages")
    return cells.join(top, CURVE_KEY).filter(F.col("top") > F.col("hand")).drop("top").repartition("huc", "row", "col")


def design_depths(terrain: DataFrame, design_stage: float) -> DataFrame:
    """Depth per (huc, row, col) for a uniform water height above drainage, deepest branch."""
    return (
        hand_cells(terrain)
        .withColumn("depth", F.lit(float(design_stage)) - F.col("hand"))
        .filter(F.col("depth") > 0)
        .groupBy("huc", "row", "col")
        .agg(F.max("depth").alias("depth"))
    )


def deepest(stages: DataFrame, cells: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Depth per (huc, row, col) on the deepest branch for one set of water levels, keeping depth > 0.

    The levels are stored first, so that Spark knows their size when it plans the
    join; dry land then leaves before the cells are shuffled. ``carry`` names columns
    of ``cells`` that depend on the cell alone.
    """
    level = write_round(stages.groupBy(*CURVE_KEY).agg(F.max("stage").alias("stage")), "levels")
    return (
        cells.join(level, CURVE_KEY)
        .select("huc", "row", "col", (F.col("stage") - F.col("hand")).alias("depth"), *(carry or []))
        .filter(F.col("depth") > 0)
        .groupBy("huc", "row", "col")
        .agg(*[F.max(c).alias(c) for c in ("depth", *(carry or []))])
    )


def inundate(stages: DataFrame, cells: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """depth = stage - hand per branch cell, keeping depth > 0.

    Joined on the catchment key; the stage table (catchments x cycles) is far
    smaller than the cells and adaptive execution broadcasts it only when its
    measured size is under the broadcast threshold. ``carry`` names extra
    columns of ``cells`` (such as a cell's tract) kept in the result.
    """
    carry = carry or []
    st = stages.select(*keys, *CURVE_KEY, "feature_id", "stage")
    return (
        cells.join(st, CURVE_KEY)
        .withColumn("depth", F.col("stage") - F.col("hand"))
        .filter(F.col("depth") > 0)
        .select(*keys, "huc", "branch_id", "row", "col", "hydro_id", "feature_id", "depth", *carry)
    )


def gather_branches(cells: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per cell with what its branches say there.

    Result: huc, row, col, the arrays branches, catchments and hands (one entry
    per branch, in the same order) and ``carry``, columns that depend on the cell alone.
    """
    entry = F.struct("branch_id", "hydro_id", "hand", *(carry or []))
    cell = cells.groupBy("huc", "row", "col").agg(F.sort_array(F.collect_list(entry)).alias("_b"))
    return cell.select(
        "huc", "row", "col", F.col("_b.branch_id").alias("branches"), F.col("_b.hydro_id").alias("catchments"),
        F.col("_b.hand").alias("hands"), *[F.col("_b")[0][c].alias(c) for c in carry or []],
    )


def place_catchments(gathered: DataFrame) -> DataFrame:
    """The catchments of every distinct set in ``gathered``: PLACE, at (position in the set) and the catchment key."""
    entries = gathered.select(*PLACE).distinct().select(*PLACE, F.posexplode(F.arrays_zip("branches", "catchments")).alias("at", "_c"))
    return entries.select(*PLACE, "at", F.col("_c.branches").alias("branch_id"), F.col("_c.catchments").alias("hydro_id"))


def merged_depths(stages: DataFrame, cells: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """Deepest branch per cell and ``keys`` (columns of ``stages``), with the number of wet branches.

    Cells that lie in the same catchments on all their branches see the same
    water levels. Levels are gathered for each such set of catchments, so a
    cell meets all its branches in one row and is shuffled once, however many
    cycles there are. Result: keys, huc, row, col, depth, n_branches, carry.
    """
    gathered = gather_branches(cells, carry)
    levels = (
        place_catchments(gathered).join(stages.select(*keys, *CURVE_KEY, "stage"), CURVE_KEY)
        .groupBy(*PLACE, *keys)
        .agg(F.collect_list(F.struct("at", "stage")).alias("levels"))
    )
    above = F.transform("levels", lambda x: x["stage"] - F.get("hands", x["at"]))
    alone = F.size("hands") == 1
    only = F.get("levels", F.lit(0))["stage"] - F.get("hands", F.lit(0))
    return (
        gathered.join(levels, PLACE)
        .select(
            *keys, "huc", "row", "col",
            F.when(alone, only).otherwise(F.array_max(above)).alias("depth"),
            F.when(alone, F.lit(1)).otherwise(F.size(F.filter(above, lambda d: d > 0))).alias("n_branches"),
            *(carry or []),
        )
        .filter(F.col("depth") > 0)
    )


def wet_hours(stages: DataFrame, cells: DataFrame) -> DataFrame:
    """When each cell of a cycle is under water, on the deepest of its branches.

    ``stages``: run_time, lead_hour, the catchment key and stage. Result: huc,
    row, col, run_time, first_wet, last_wet, hours_wet, max_depth, peak_time (the
    earliest hour within 1e-9 m of the greatest depth). Dry cells have no row.
    A cell is shuffled with its heights only; it meets the hours of its catchments
    with all its branches in one row.
    """
    profile = stages.groupBy("run_time", *CURVE_KEY).agg(F.collect_list(F.struct("lead_hour", "stage")).alias("profile"))
    gathered = gather_branches(cells)
    levels = (
        place_catchments(gathered).join(profile, CURVE_KEY)
        .groupBy(*PLACE, "run_time").agg(F.collect_list(F.struct("at", "profile")).alias("levels"))
    )
    depths = lambda x: F.transform(
        x["profile"], lambda p: F.struct(p["lead_hour"].alias("lead"), (p["stage"] - F.get("hands", x["at"])).alias("depth"))
    )
    wet = F.filter(F.flatten(F.transform("levels", depths)), lambda p: p["depth"] > 0)
    per_cell = gathered.join(levels, PLACE).select("huc", "row", "col", "run_time", wet.alias("wet")).filter(F.size("wet") > 0)
    leads, depth = F.transform("wet", lambda p: p["lead"]), F.array_max(F.transform("wet", lambda p: p["depth"]))
    timed = per_cell.select("huc", "row", "col", "run_time", "wet", leads.alias("leads"), depth.alias("max_depth"))
    at = lambda lead: add_hours(F.col("run_time"), lead)
    deepest = F.transform(F.filter("wet", lambda p: p["depth"] >= F.col("max_depth") - 1e-9), lambda p: p["lead"])
    return timed.select(
        "huc", "row", "col", "run_time", at(F.array_min("leads")).alias("first_wet"), at(F.array_max("leads")).alias("last_wet"),
        F.size(F.array_distinct("leads")).alias("hours_wet"), "max_depth", at(F.array_min(deepest)).alias("peak_time"),
    )


def first_branch(terrain: DataFrame) -> DataFrame:
    """The first branch record of each watershed: its smallest branch_id."""
    return terrain.groupBy("huc").agg(F.min("branch_id").alias("branch_id"))
