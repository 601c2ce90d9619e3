"""Bring standing Silver and Gold up to date with every landed month they lack.

Months of one source may lie in several tables whose files spell and type their
columns differently. Each table is typed on its own, so the cleaning chain sees one
table of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.marts import MART_BUILDERS, MART_TABLES
from tripflow.plans.silver import write_typed_silver
from tripflow.plans.staging import stage_trips
from tripflow.sources.bronze import typed_bronze
from tripflow.sources.silver_store import completed_periods, read_silver, record_completed
from tripflow.sources.tables import Period, period_filter

REPORT = "table_name string, year string, month string, row_count bigint, added boolean"


def typed_tables(tables: dict[str, Sequence[DataFrame]]) -> DataFrame:
    """Typed Bronze of each source's landed tables, whatever their files' types and name case."""
    parts = [typed_bronze(raw, source) for source, raws in tables.items() for raw in raws]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def complete_months(trips: DataFrame, sources: int) -> set[Period]:
    """Months in which trips of every source are found; a summary bounded by the number of months."""
    found = trips.groupBy("year", "month").agg(F.count_distinct("taxi_type").alias("found"))
    return {(r["year"], r["month"]) for r in found.where(F.col("found") == sources).collect()}


def stored_mart(spark: SparkSession, name: str, stg: DataFrame, home: str) -> DataFrame:
    """A standing mart, empty before its first write; its period columns stay text."""
    schema = MART_BUILDERS[name](stg).schema
    try:
        return spark.read.schema(schema).parquet(f"{home}/gold/{MART_TABLES[name]}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def catch_up(spark: SparkSession, tables: dict[str, Sequence[DataFrame]], zones: DataFrame, home: str) -> DataFrame:
    """Add the landed months that ``home`` lacks to its Silver and its four marts.

    ``tables`` has the landed tables of each source. A month is added once every source has
    rows of it. Months already held are not cleaned or written again. A month is
    recorded as held after its rows stand in all five tables, so a stopped run is taken up
    where it ended and leaves nothing half done or doubled. Silver of an earlier backfill
    below ``home`` counts as held; marts that lack such a month get it.

    Returns the rows of each table (``trips`` for Silver) and month, and which this run added.
    """
    silver, log = f"{home}/silver", f"{home}/months"
    typed = typed_tables(tables)
    landed = complete_months(typed, len(tables))
    held = set(completed_periods(spark, log))
    missing = sorted(landed - held)
    new = missing
    if missing:
        try:
            new = sorted(set(missing) - complete_months(read_silver(spark, silver).where(period_filter(missing)), len(tables)))
        except AnalysisException as absent:
            if absent.getCondition() != "PATH_NOT_FOUND":
                raise
    if new:
        partitions = [(y, m, s) for y, m in new for s in tables]
        write_typed_silver(spark, typed.where(period_filter(new)), zones, partitions, silver, with_audit=False)
    if not (missing or held):
        return spark.createDataFrame([], REPORT)
    stg = stage_trips(read_silver(spark, silver))
    for name, build in MART_BUILDERS.items():
        if missing:
            (build(stg.where(period_filter(missing))).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("year", "month").parquet(f"{home}/gold/{MART_TABLES[name]}"))
    if missing:
        record_completed(spark, log, missing)
    stored = {"trips": read_silver(spark, silver)} | {MART_TABLES[n]: stored_mart(spark, n, stg, home) for n in MART_BUILDERS}
    rows = []
    for table, frame in stored.items():
        for r in frame.groupBy("year", "month").count().collect():
            rows.append((table, r["year"], r["month"], r["count"], (r["year"], r["month"]) in (new if table == "trips" else missing)))
    return spark.createDataFrame(rows, REPORT)
