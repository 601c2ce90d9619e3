"""Invariants across layers, partition counts and a hot key (built rows are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.operators.dedupe import dedupe_trips
from tripflow.plans import analytics
from tripflow.plans.context import TripLayers
from tripflow.plans.marts import MART_BUILDERS
from tripflow.sources.bronze import typed_bronze


@pytest.fixture(scope="module")
def lay(spark, sf001):
    return TripLayers(spark, sf001)


def test_mart_counts_reconcile_with_staging(spark, lay):
    stg = lay.staging()
    n = stg.count()
    for name in ("zone_hourly_demand", "fare_analysis", "payment_trends"):
        assert MART_BUILDERS[name](stg).agg(F.sum("trip_count")).collect()[0][0] == n
    known = stg.filter(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull()).count()
    assert MART_BUILDERS["borough_comparison"](stg).agg(F.sum("trip_count")).collect()[0][0] == known


def test_payment_shares_sum_to_100(spark, lay):
    m3 = MART_BUILDERS["payment_trends"](lay.staging())
    sums = m3.groupBy("year", "month", "pickup_borough").agg(
        F.sum("payment_share_pct").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    # each share is rounded to the cent, so the sum may be off by half a cent per row
    assert sums and all(abs(r["s"] - 100.0) <= 0.005 * r["n"] + 1e-9 for r in sums)
    shift = analytics.payment_method_shift(m3)
    card_cash = shift.groupBy("pickup_borough", "taxi_type", "year", "month").agg(
        F.sum("payment_share_pct").alias("s")).collect()
    assert card_cash and all(abs(r["s"] - 100.0) <= 0.010001 for r in card_cash)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = []
    try:
        for n in ("2", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            lay = TripLayers(spark, sf001)
            q = analytics.borough_revenue_matrix(lay.mart("borough_comparison"))
            out.append(sorted(map(tuple, q.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert out[0] == out[1]


def test_hot_key_collapses_to_one_survivor(spark):
    pickup = dt.datetime(2026, 1, 5, 8, 0)
    hot = [(pickup, pickup + dt.timedelta(minutes=9), 1.0, 2.0, 100, 101, 1, 10.0, 1.0, 12.0, "2026", "01")]
    others = [(pickup + dt.timedelta(minutes=i), pickup + dt.timedelta(minutes=i + 9), 1.0, 2.0, 100, 102, 1,
               10.0 + i % 7, 1.0, 12.0, "2026", "01") for i in range(1, 2001)]
    # a third of all rows are copies of one trip, one copy with a higher fare
    rows = hot * 1000 + others + [hot[0][:7] + (11.5,) + hot[0][8:]]
    schema = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double, "
              "trip_distance double, PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, "
              "tip_amount double, total_amount double, year string, month string")
    raw = spark.createDataFrame(rows, schema).repartition(8)
    out = dedupe_trips(typed_bronze(raw, "yellow"))
    assert out.count() == 2001
    survivor = out.filter(F.col("DOLocationID") == 101).collect()
    assert len(survivor) == 1 and survivor[0]["fare_amount"] == 11.5


def test_duplicate_report_tells_nulls_apart(spark):
    from tripflow.plans.reports import duplicate_trip_report

    p = dt.datetime(2026, 1, 3, 10, 0)
    d = p + dt.timedelta(minutes=5)
    schema = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, "
              "DOLocationID int, fare_amount double, tip_amount double, year string, month string")
    rows = [
        (p, d, 1, 2, 10.0, None, "2026", "01"), (p, d, 1, 2, None, 10.0, "2026", "01"),  # conflict via NULLs
        (p, d, 1, 3, 9.0, 1.0, "2026", "01"), (p, d, 1, 3, 9.0, 1.0, "2026", "01"),      # exact copies
        (p, d, 1, 4, 9.0, 1.0, "2026", "01"),                                             # single
        (None, d, 1, 5, 9.0, 1.0, "2026", "01"), (None, d, 1, 5, 9.5, 1.0, "2026", "01"),  # NULL key, conflict
    ]
    raw = spark.createDataFrame(rows, schema)
    r = duplicate_trip_report({"yellow": raw}).collect()[0]
    assert (r["total_rows"], r["distinct_keys"], r["repeated_keys"], r["extra_rows"],
            r["conflicting_keys"]) == (7, 4, 3, 3, 2)
