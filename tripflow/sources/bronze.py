"""Typed Bronze: one landed trip source with harmonized names and cleaning types.

Yellow and green differ only in the names of their timestamp columns and in
whether the passenger rule applies; one ``SourceSpec`` per source drives the
whole cleaning chain instead of two copies of it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.tables import GREEN, YELLOW, Period, period_filter


@dataclass(frozen=True)
class SourceSpec:
    name: str
    table: str
    pickup_col: str
    dropoff_col: str
    passenger_rule: bool


SOURCES = {
    "yellow": SourceSpec("yellow", YELLOW, "tpep_pickup_datetime", "tpep_dropoff_datetime", True),
    "green": SourceSpec("green", GREEN, "lpep_pickup_datetime", "lpep_dropoff_datetime", False),
}

TRIP_KEY = ("pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID")

# Columns of typed Bronze, in order.
TYPED_COLUMNS = (
    "taxi_type", "pickup_datetime", "dropoff_datetime", "fare_amount", "tip_amount",
    "total_amount", "trip_distance", "passenger_count", "PULocationID", "DOLocationID",
    "payment_type", "year", "month",
)

DOUBLE_COLUMNS = ("fare_amount", "tip_amount", "total_amount", "trip_distance")
INT_COLUMNS = ("passenger_count", "PULocationID", "DOLocationID", "payment_type")


def spec(source: str) -> SourceSpec:
    try:
        return SOURCES[source]
    except KeyError:
        raise ValueError(f"unknown trip source {source!r}; expected one of {sorted(SOURCES)}") from None


def typed_bronze(raw: DataFrame, source: str,
                 periods: Iterable[Period] | None = None) -> DataFrame:
    """Select and type the cleaning columns of one raw source.

    Timestamps keep their values; money and distance become doubles; counts,
    zone ids and payment codes become ints, values that cannot convert
    (fractions aside, which truncate) becoming NULL. Rows are never dropped
    except by the optional landing-period filter, which reaches the scan.
    """
    s = spec(source)
    if periods is not None:
        raw = raw.filter(period_filter(periods))
    cols = {
        "taxi_type": F.lit(s.name),
        "pickup_datetime": F.col(s.pickup_col).try_cast("timestamp_ntz"),
        "dropoff_datetime": F.col(s.dropoff_col).try_cast("timestamp_ntz"),
    }
    for c in DOUBLE_COLUMNS:
        cols[c] = F.col(c).try_cast("double")
    for c in INT_COLUMNS:
        cols[c] = F.col(c).try_cast("int")
    cols["year"] = F.col("year").cast("string")
    cols["month"] = F.col("month").cast("string")
    return raw.select(*[cols[c].alias(c) for c in TYPED_COLUMNS])


def typed_sources(raw_by_source: dict[str, DataFrame],
                  periods: Iterable[Period] | None = None) -> DataFrame:
    """Typed Bronze of several sources as one bag (no dedup across sources)."""
    periods = list(periods) if periods is not None else None
    out = None
    for source, raw in raw_by_source.items():
        typed = typed_bronze(raw, source, periods)
        out = typed if out is None else out.unionByName(typed)
    if out is None:
        raise ValueError("no trip source given")
    return out
