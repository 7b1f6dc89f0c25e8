"""Intermediate tables live as long as the block that writes them."""

import os

import pytest

from floodmesh.session import intermediate_tables, write_round


def _folder(df):
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_intermediate_tables_go_with_their_block(spark):
    outside = _folder(write_round(spark.range(3), "outside"))
    with intermediate_tables(spark):
        outer = _folder(write_round(spark.range(3), "outer"))
        with pytest.raises(KeyError), intermediate_tables(spark):
            inner = _folder(write_round(spark.range(3), "inner"))
            raise KeyError
        assert os.path.exists(outer) and not os.path.exists(inner)
    assert os.path.exists(outside) and not os.path.exists(outer)
