"""Cell-value expressions: nodata handling, fixed-point truncation and classing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN (and NULL) become NULL."""
    return F.when(~F.isnan(c), c)


def normalize_nodata(c: Column, sentinel: float | None = None) -> Column:
    """Map the sentinel and NaN to NULL."""
    c = nan_to_null(c)
    if sentinel is not None:
        c = F.when(c != F.lit(sentinel), c)
    return c


def quantize(c: Column, scale: int = 10000) -> Column:
    """Truncate toward zero at 1/scale: 1.23456 -> 1.2345, -1.23456 -> -1.2345."""
    return (c * F.lit(scale)).cast("long") / F.lit(float(scale))


def count_breaks_below(c: Column, breaks: Sequence[float]) -> Column:
    """Number of breaks strictly below the value, compared in double; NULL stays NULL."""
    total = F.lit(0)
    for b in breaks:
        total = total + F.when(c > F.lit(float(b)), 1).otherwise(0)
    return F.when(c.isNotNull(), total)


def label_of(c: Column, labels: dict[int, str], default: str = "Unknown") -> Column:
    """Severity text of a class, ``default`` for a class without a label."""
    out = F.lit(default)
    for k in sorted(labels, reverse=True):
        out = F.when(c == F.lit(k), F.lit(labels[k])).otherwise(out)
    return out


def cost_of_elevation(elev: Column) -> Column:
    """Travel cost for floodwater spreading: 1000 at or below sea level, else 1."""
    return F.when(elev <= 0, F.lit(1000)).when(elev > 0, F.lit(1))
