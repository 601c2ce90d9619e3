"""Declarative data checks evaluated in one aggregate pass per table.

A check is a failure predicate: rows where it is true fail. ``not_null``
fails NULLs; ``accepted_values`` and ``expression`` fail rows whose value is
outside the list or breaks the predicate, a NULL value passing both (a NULL
predicate does not count). All checks of a table become ``count_if``
aggregates of a single ``agg``, so the table is scanned once whatever the
number of checks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    kind: str
    column: str
    failing: Column

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.column}"


def not_null(column: str) -> Check:
    return Check("not_null", column, F.col(column).isNull())


def accepted_values(column: str, values: Sequence) -> Check:
    return Check("accepted_values", column, ~F.col(column).isin(*values))


def expression(column: str, passing: Column) -> Check:
    """Fails rows where ``passing`` is false; NULL passes."""
    return Check("expression", column, ~passing)


def run_checks(df: DataFrame, checks: Sequence[Check], model: str) -> DataFrame:
    """(model, test_name, column_name, failures, status) per check, from one scan of ``df``."""
    counts = df.agg(*[F.count_if(c.failing).alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(c.name).alias("test_name"), F.lit(c.column).alias("column_name"),
                 F.col(f"c{i}").cast("bigint").alias("failures"))
        for i, c in enumerate(checks)])
    out = counts.select(F.explode(rows).alias("r")).select("r.*")
    return out.select(
        F.lit(model).alias("model"), "test_name", "column_name", "failures",
        status(F.col("failures")).alias("status"))


def status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))
