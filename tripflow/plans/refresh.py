"""The monthly run end to end: freshness, landing, Silver, staging, marts, checks, totals.

Stages run in order and each reports (stage, rows, status). A failing
freshness check or a failed stage stops the run; failing quality checks do
not, and are reported after the marts are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import checks, landing
from tripflow.plans import marts as marts_mod
from tripflow.plans.silver import MissingSourceError, build_silver
from tripflow.plans.staging import publish_staging_view, stage_trips
from tripflow.sources.silver_store import read_silver
from tripflow.sources.tables import Period
from tripflow.sources.zones import read_zones

STAGES = ("freshness", "landing", "silver", "staging", "marts", "quality", "gold_totals")


def monthly_refresh(spark: SparkSession, period: Period, as_of, objects: DataFrame,
                    sources: dict[str, DataFrame], raw_zones: DataFrame, base: str) -> DataFrame:
    """Run one month. ``sources`` maps yellow, green and fhv to their raw tables.

    Bronze, Silver and Gold stand below ``base``. Silver is built from the landed Bronze
    files, as the cleaning job reads them, and keeps the other months it holds; the
    marts are published from all of it.
    """
    y, m = period
    report: list[tuple[str, int, str]] = []

    def done() -> DataFrame:
        return spark.createDataFrame(report, "stage string, rows bigint, status string")

    fresh = landing.bronze_freshness(spark, objects, as_of, [period]).collect()[0]
    report.append(("freshness", int(fresh["file_count"]), fresh["status"]))
    if fresh["status"] != "pass":
        return done()

    bronze = f"{base}/bronze"
    request = spark.createDataFrame([(0, y, m)], "request_id bigint, req_year string, req_month string")
    status = landing.land_bronze(spark, request, sources, bronze).collect()
    landed_rows = sum(int(r["landed_rows"]) for r in status)
    report.append(("landing", landed_rows, "pass"))

    trip_sources = {}
    for s in ("yellow", "green"):
        if any(r["source"] == s and r["status"] == "success" for r in status):
            trip_sources[s] = landing.read_landed(spark, bronze, s, period, sources[s].schema)
        else:
            trip_sources[s] = sources[s].limit(0)
    zones = read_zones(raw_zones)
    silver_path = f"{base}/silver"
    try:
        audit = build_silver(spark, trip_sources, zones, period, silver_path)
    except MissingSourceError:
        report.append(("silver", 0, "fail"))
        return done()
    kept = audit.agg(F.sum("kept_rows")).collect()[0][0] or 0
    report.append(("silver", int(kept), "pass"))

    stg = publish_staging_view(stage_trips(read_silver(spark, silver_path)))
    in_period = (F.col("year") == y) & (F.col("month") == m)
    report.append(("staging", stg.filter(in_period).count(), "pass"))

    gold = f"{base}/gold"
    published = {}
    mart_rows = 0
    for name, build in marts_mod.MART_BUILDERS.items():
        table = marts_mod.MART_TABLES[name]
        published[name] = marts_mod.publish_mart(build(stg), table, f"{gold}/{table}")
        mart_rows += published[name].filter(in_period).count()
    report.append(("marts", mart_rows, "pass"))

    quality = checks.quality_report(stg, published)
    failing = checks.failed_checks(quality)
    report.append(("quality", failing, "pass" if failing == 0 else "fail"))

    totals = checks.gold_totals(published["zone_hourly_demand"], stg, period).collect()[0]
    report.append(("gold_totals", int(totals["total_trips"] or 0),
                   "pass" if totals["matches"] else "fail"))
    return done()
