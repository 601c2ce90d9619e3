"""Aggregate expressions used by the marts.

All are declarative Spark aggregates, so they get map-side partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def pct_where(cond: Column) -> Column:
    """100 x matching rows / all rows; a NULL condition does not match."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("double") * F.lit(100.0) / F.count(F.lit(1))


def avg_where(x: Column | str, cond: Column) -> Column:
    """Mean of ``x`` over rows where ``cond`` holds; NULL when there are none."""
    return F.avg(F.when(cond, _c(x)))


def avg_speed(miles: Column | str, mins: Column | str) -> Column:
    """Mean of per-trip miles per hour; trips with zero duration are skipped."""
    return F.avg(F.try_divide(_c(miles), _c(mins) / F.lit(60.0)))
