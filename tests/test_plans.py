"""Plan checks: no Cartesian products or nested-loop joins, filters and pruning reach the scan."""

import re

import pytest

from floodmesh import jobs
from floodmesh.operators import hydraulics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_terrain_scan_prunes_columns_and_pushes_branch_filter(spark, tables):
    plan = _plan(jobs.JOBS["cost_surface"](spark, tables))
    assert "PushedFilters: [IsNotNull(branch_id), EqualTo(branch_id,0), IsNotNull(elevation)]" in plan
    assert "ReadSchema: struct<huc:string,branch_id:int,row:int,col:int,elevation:double>" in plan


@pytest.mark.parametrize("name", [ "tract_flood_exposure", "watershed_exposure_rollup"])
def test_land_above_every_water_level_leaves_before_cells_are_shuffled(spark, tables, name):
    plan = _plan(jobs.JOBS[name](spark, tables))
    by_cell = re.search(r"hashpartitioning\(huc#\d+, row#\d+, col#\d+", plan)
    assert re.search(r"top#\d+ > hand#\d+", plan[by_cell.end():])


@pytest.mark.parametrize("name", ["latest_cycle_impact_cells"])
def test_newest_cycle_shuffles_flooded_land_only(spark, tables, monkeypatch, name):
    seen = []
    monkeypatch.setattr(hydraulics, "deepest", lambda *a, deepest=hydraulics.deepest: seen.append(deepest(*a)) or seen[0])
    jobs.JOBS[name](spark, tables)
    plan = _plan(seen[0])
    by_cell = re.search(r"hashpartitioning\(huc#\d+, row#\d+, col#\d+", plan)
    assert re.search(r"stage#\d+ - hand#\d+\) > 0", plan[by_cell.end():])
