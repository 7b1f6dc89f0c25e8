"""Column expressions and batch helpers that the corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 16_000_000


def ascii_lower(text: Column) -> Column:
    """A-Z to a-z; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def same(a: DataFrame, b: DataFrame, *columns: str) -> Column:
    """Join condition: equal in all these columns, null equal to null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & a[c].eqNullSafe(b[c])
    return cond


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of text or a single row."""
    for batch in batches:
        total, start = 0, 0
        for i, n in enumerate(pc.binary_length(batch[column]).to_pylist()):
            if total and total + (n or 0) > limit:
                yield batch.slice(start, i - start)
                total, start = 0, i
            total += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def heavy_values(df: DataFrame, column: str, share: float = 0.005, fraction: float = 0.02) -> list:
    """Values that hold more than ``share`` of a sample of the rows: at most 1 / share of them.

    They only decide which way a row takes to the same result, so the sample
    has no say in what a job returns.
    """
    counts = df.sample(fraction, seed=7).groupBy(column).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = counts.where(F.col("count") > max(20, share * total)).select(column).collect()
    return [r[0] for r in found if r[0] is not None]


def sum_where(condition: Column, value: str | None = None) -> Column:
    """Sum of a column, or number of rows, where the condition holds; 0 if it never does."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1) if value is None else F.col(value)).otherwise(0)), F.lit(0)).cast("long")
