"""Data checks catch planted faults; freshness and report accuracy on built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.plans import checks, reports
from tripflow.plans.context import TripLayers
from tripflow.plans.marts import MART_BUILDERS


@pytest.fixture(scope="module")
def lay(spark, sf001):
    return TripLayers(spark, sf001)


def test_quality_report_has_all_27_checks(spark, lay):
    stg = lay.staging()
    marts = {n: b(stg) for n, b in MART_BUILDERS.items()}
    report = checks.quality_report(stg, marts).collect()
    assert len(report) == 27
    assert len({(r["model"], r["test_name"]) for r in report}) == 27
    assert sum(1 for r in report if r["model"] == "stg_trips") == 13


def test_planted_faults_are_caught(spark, lay):
    stg = lay.staging()
    # made-up faults for the test: a NULL taxi type, a low fare, a long trip, a negative tip,
    # an unknown payment code and an out-of-range zone
    one = stg.limit(1)
    faults = one.withColumns({
        "taxi_type": F.lit(None).cast("string"), "fare_amount": F.lit(2.5),
        "trip_duration_mins": F.lit(300.0), "tip_pct": F.lit(-4.0), "payment_type": F.lit(9),
        "pickup_location_id": F.lit(300)})
    bad = stg.unionByName(faults)
    report = {r["test_name"]: r["failures"] for r in checks.staging_column_tests(bad).collect()}
    base = {r["test_name"]: r["failures"] for r in checks.staging_column_tests(stg).collect()}
    for name in ("not_null_taxi_type", "expression_fare_amount", "accepted_values_payment_type",
                 "expression_pickup_location_id"):
        assert report[name] == base[name] + 1
    assert report["accepted_values_taxi_type"] == base["accepted_values_taxi_type"]
    assert checks.duration_violations(bad).count() == checks.duration_violations(stg).count() + 1
    assert checks.tip_violations(bad).count() == checks.tip_violations(stg).count() + 1
    assert checks.min_fare_violations(bad).count() == checks.min_fare_violations(stg).count()


def test_table_freshness_levels(spark):
    latest = dt.datetime(2026, 1, 31, 12, 0)
    stg = spark.createDataFrame([(latest,)], "pickup_datetime timestamp_ntz")
    for hours, status in [(25, "pass"), (25.01, "warn"), (48, "warn"), (48.01, "error")]:
        row = checks.table_freshness(stg, latest + dt.timedelta(hours=hours)).collect()[0]
        assert row["status"] == status and abs(row["age_hours"] - hours) < 1e-9
    empty = spark.createDataFrame([], "pickup_datetime timestamp_ntz")
    assert checks.table_freshness(empty, latest).collect()[0]["status"] == "error"


def test_approx_quantiles_within_rank_error(spark, lay):
    stg = lay.staging()
    got = reports.approx_fare_quantiles(stg).collect()
    pdf = stg.select("year", "month", "taxi_type", "pickup_borough", "fare_amount",
                     "trip_duration_mins").toPandas()
    for r in got[:40]:
        grp = pdf[(pdf.year == r["year"]) & (pdf.month == r["month"]) & (pdf.taxi_type == r["taxi_type"])
                  & ((pdf.pickup_borough == r["pickup_borough"]) if r["pickup_borough"] is not None
                     else pdf.pickup_borough.isna())]
        n = len(grp)
        assert r["trips"] == n
        for col, q, val in [("fare_amount", 0.5, r["fare_p50"]), ("fare_amount", 0.9, r["fare_p90"]),
                            ("fare_amount", 0.99, r["fare_p99"]),
                            ("trip_duration_mins", 0.5, r["duration_p50"])]:
            values = sorted(grp[col])
            assert val in values
            lo = values.index(val) + 1
            hi = len(values) - values[::-1].index(val)
            slack = 0.01 * n + 1
            assert lo - slack <= q * n <= hi + slack


def test_approx_route_count_within_five_percent(spark, lay):
    stg = lay.staging()
    exact = stg.groupBy("year", "month", "taxi_type", "pickup_borough").agg(
        F.countDistinct("pickup_location_id", "dropoff_location_id").alias("exact"))
    got = reports.approx_route_count(stg).join(exact, ["year", "month", "taxi_type", "pickup_borough"],
                                               "left").collect()
    assert got
    for r in got:
        assert abs(r["distinct_routes"] - r["exact"]) <= 0.05 * r["exact"]
