"""Raw landed tables stored as ``{root}/{name}.parquet``.

The trip tables carry their landing period as ``year`` and ``month`` text
columns; reading with the stored schema keeps ``'01'`` as text (partition type
inference is never involved for these single-folder tables).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
BRONZE_OBJECTS = "bronze_objects"
INGEST_REQUESTS = "ingest_requests"
#: All tables that hold landed months of a source; older ones are stored in other layouts.
LANDED_TABLES = {
    "yellow": ("yellow_trips_2023", "yellow_trips_2024", YELLOW),
    "green": ("green_trips_2023", "green_trips_2024", GREEN),
    "fhv": (FHV,),
}

Period = tuple[str, str]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by name from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def landed_tables(spark: SparkSession, root: str, *sources: str) -> dict[str, list[DataFrame]]:
    """The landed tables of each source, as they are stored."""
    return {s: [read_table(spark, root, name) for name in LANDED_TABLES[s]] for s in sources}


def sql_text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def period_filter(periods: Iterable[Period], year: str = "year", month: str = "month") -> Column:
    """Exact text match of (year, month) against a list of periods.

    An OR of equalities on the two columns, which Parquet scans accept as a
    pushed filter. Built as one SQL expression, so a long list of months
    costs one call into the JVM rather than several per month.
    """
    terms = [f"(`{year}` = {sql_text(y)} AND `{month}` = {sql_text(m)})" for y, m in periods]
    if not terms:
        return F.lit(False)
    return F.expr(" OR ".join(terms))
