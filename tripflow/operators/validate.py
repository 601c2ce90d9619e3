"""Validation rules of the cleaning job, in the order they are applied.

Each rule is a predicate that a row must satisfy; a NULL operand fails it.
``first_failure`` names the first rule a row fails (NULL when all pass), and
``passes_all`` is the kept-row filter. Rules that read only the trip key
(missing keys, location, period, duration) are deterministic functions of the
dedup grouping columns, so Catalyst pushes them below the dedup aggregate and
they run before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trip import duration_mins
from tripflow.sources.bronze import SOURCES

# Inclusive validity ranges.
FARE_RANGE = (3.0, 500.0)
DISTANCE_RANGE = (0.1, 200.0)
LOCATION_RANGE = (1, 263)
PASSENGER_RANGE = (1, 8)
DURATION_RANGE_MINS = (1.0, 240.0)

RULE_NAMES = ("missing_keys", "fare", "distance", "location", "passengers", "period", "duration")


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _passenger_sources() -> list[str]:
    return [name for name, s in SOURCES.items() if s.passenger_rule]


def rules() -> list[tuple[str, Column]]:
    """(name, passing predicate) for each rule, in order."""
    lo_loc, hi_loc = LOCATION_RANGE
    year_ok = F.year("pickup_datetime") == F.col("year").try_cast("int")
    month_ok = F.month("pickup_datetime") == F.col("month").try_cast("int")
    dur = duration_mins("pickup_datetime", "dropoff_datetime")
    passenger_applies = F.col("taxi_type").isin(*_passenger_sources())
    return [
        ("missing_keys", F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
         & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()),
        ("fare", _ok(F.col("fare_amount").between(*FARE_RANGE))),
        ("distance", _ok(F.col("trip_distance").between(*DISTANCE_RANGE))),
        ("location", _ok(F.col("PULocationID").between(lo_loc, hi_loc)
                         & F.col("DOLocationID").between(lo_loc, hi_loc))),
        ("passengers", _ok(~passenger_applies | F.col("passenger_count").between(*PASSENGER_RANGE))),
        ("period", _ok(year_ok & month_ok)),
        ("duration", _ok(dur.between(*DURATION_RANGE_MINS))),
    ]


def first_failure() -> Column:
    """Name of the first failing rule, NULL when every rule passes."""
    expr = None
    for name, ok in rules():
        expr = F.when(~ok, F.lit(name)) if expr is None else expr.when(~ok, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def passes_all() -> Column:
    cond = None
    for _, ok in rules():
        cond = ok if cond is None else (cond & ok)
    return cond


def keep_valid(deduped: DataFrame) -> DataFrame:
    """Rows that pass every rule.

    One conjunctive filter: Catalyst splits it and pushes the conjuncts that
    read only the trip key below the dedup aggregate.
    """
    return deduped.filter(passes_all())


def label_failures(deduped: DataFrame) -> DataFrame:
    """Adds ``reason``: the first rule a row fails, NULL when kept."""
    return deduped.withColumn("reason", first_failure())
