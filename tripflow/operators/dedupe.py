"""Trip deduplication: one row per raw trip key within a source and landing period.

The survivor of a key is the copy with the highest fare (NULL lowest); the
remaining payload columns break ties, so the choice is total and repeatable.
It is computed as ``max(struct(fare, ...))`` per key: a declarative aggregate
that Spark partially aggregates before the shuffle, so a key repeated
millions of times collapses inside each map task instead of landing whole in
one reducer, as a ``row_number`` window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.bronze import TRIP_KEY, TYPED_COLUMNS

# The trip key leads the grouping so the sort-based aggregate compares on the
# pickup timestamp prefix first; source and period complete the key.
GROUP_KEY = (*TRIP_KEY, "taxi_type", "year", "month")

# Payload in survivor order: fare first, then the others as tie-breakers.
PAYLOAD = ("fare_amount", "tip_amount", "total_amount", "trip_distance",
           "passenger_count", "payment_type")


def dedupe_trips(typed: DataFrame, copies: str | None = None) -> DataFrame:
    """Keep one row per (taxi_type, year, month, pickup, dropoff, PU, DO); NULL equals NULL.

    ``copies`` names a column to add, with how many rows each kept one stands for.
    """
    found = [F.max(F.struct(*[F.col(c) for c in PAYLOAD])).alias("_best")]
    if copies:
        found.append(F.count(F.lit(1)).alias(copies))
    deduped = typed.groupBy(*GROUP_KEY).agg(*found)
    cols = [F.col(f"_best.{c}").alias(c) if c in PAYLOAD else F.col(c) for c in TYPED_COLUMNS]
    return deduped.select(*cols, *([copies] if copies else []))
