"""Rounding used at every layer.

Spark's ``round`` on a double rounds the shortest decimal form of the value
half away from zero, so ``round(1.005, 2)`` is 1.01: a value that prints as a
tie rounds up in magnitude. All measures in the marts and queries are rounded
this way and stay doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round a double half away from zero to ``digits`` decimals."""
    return F.round(F.col(col) if isinstance(col, str) else col, digits)


def r2(col: Column | str) -> Column:
    """Two decimals, the precision of every money and percentage measure."""
    return round_half_away(col, 2)


def r1(col: Column | str) -> Column:
    """One decimal, used by index-style measures."""
    return round_half_away(col, 1)
