"""Every job with a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from floodmesh import jobs
from floodmesh.plans import reference_sql

from .compare import assert_same_rows
from .conftest import data_dir, duck

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    got = jobs.JOBS[name](spark, root).toPandas()
    want = duck(root).sql(SQL[name]).df()
    assert_same_rows(got, want)
