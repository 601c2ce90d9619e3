"""The analytical queries and the mart upkeep on small made-up rows, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripflow.plans import analytics, checks, landing, marts
from tripflow.plans.reports import row_fingerprints
from tripflow.sources.export import export_csv, read_csv_export

JAN = ("2026", "01")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_peak_demand_ranks_each_segment_by_trips(spark):
    mart = spark.createDataFrame(
        [("Queens", z, i, h, 2, False, rush, "yellow", "2026", "01", n, 10.0, 2.0, 9.0, 5.0, 100.0, 1.0, 12.0)
         for i, (z, h, rush, n) in enumerate([("A", 8, True, 5), ("B", 9, True, 7), ("C", 12, False, 3)])],
        "pickup_borough string, pickup_zone string, pickup_location_id int, pickup_hour int, pickup_day_of_week int, "
        "is_weekend boolean, is_rush_hour boolean, taxi_type string, year string, month string, trip_count bigint, "
        "avg_fare double, avg_distance_miles double, avg_duration_mins double, avg_tip_pct double, "
        "total_revenue double, avg_passengers double, avg_speed_mph double")
    got = analytics.peak_demand_zones(mart, JAN).select("rank", "pickup_zone").collect()
    assert sorted(map(tuple, got)) == [(1, "B"), (1, "C"), (2, "A")]


PAYMENTS = ("payment_type int, payment_label string, pickup_borough string, taxi_type string, is_rush_hour boolean, "
            "year string, month string, trip_count bigint, total_fare double, total_tips double, avg_tip_pct double")


def test_tips_are_indexed_to_their_borough(spark):
    mart = spark.createDataFrame([(1, "credit_card", "Bronx", "green", True, *JAN, 30, 300.0, 60.0, 20.0),
                                  (2, "cash", "Bronx", "green", True, *JAN, 10, 100.0, 0.0, 0.0)], PAYMENTS)
    got = analytics.tip_behaviour(mart, JAN).select("payment_label", "tip_index", "pct_of_total_tips").collect()
    assert [tuple(r) for r in got] == [("credit_card", 200.0, 100.0), ("cash", 0.0, 0.0)]


def test_payment_shares_by_month(spark):
    mart = spark.createDataFrame([(1, "credit_card", "Bronx", "green", True, *JAN, 30, 300.0, 60.0, 20.0),
                                  (2, "cash", "Bronx", "green", True, *JAN, 10, 50.0, 0.0, 0.0)], PAYMENTS)
    got = analytics.payment_method_shift(mart).select("payment_label", "payment_share_pct", "revenue_per_trip").collect()
    assert [tuple(r) for r in got] == [("cash", 25.0, 5.0), ("credit_card", 75.0, 10.0)]


def test_borough_pairs_without_a_borough_are_left_out(spark):
    mart = spark.createDataFrame(
        [("Bronx", b, "green", *JAN, n, 10.0, 1.0, 5.0, 50.0, 3.0, 40.0, b != "Bronx") for b, n in (("Bronx", 6), ("Queens", 2), (None, 9))],
        "pickup_borough string, dropoff_borough string, taxi_type string, year string, month string, trip_count bigint, "
        "avg_fare double, avg_distance double, avg_duration double, total_revenue double, avg_tip_pct double, "
        "rush_hour_pct double, is_cross_borough boolean")
    got = analytics.borough_revenue_matrix(mart, JAN).select("dropoff_borough", "total_trips", "pct_of_all_trips").collect()
    assert [tuple(r) for r in got] == [("Bronx", 6, 75.0), ("Queens", 2, 25.0)]


def test_one_low_zone_among_ten_is_an_anomaly(spark):
    def fares(last):
        return spark.createDataFrame([("Bronx", f"Z{i}", "green", *JAN, last if i == 9 else 100.0, 1) for i in range(10)],
                                     "pickup_borough string, pickup_zone string, taxi_type string, year string, month string, "
                                     "avg_fare double, trip_count bigint")
    assert [(r["pickup_zone"], r["z_score"]) for r in analytics.fare_anomalies(fares(3.0), JAN).collect()] == [("Z9", -3.0)]
    assert analytics.fare_anomalies(fares(100.0), JAN).isEmpty()


STAGED = ("taxi_type string, pickup_borough string, pickup_zone string, pickup_location_id int, dropoff_borough string, "
          "pickup_hour int, pickup_day_of_week int, is_weekend boolean, is_rush_hour boolean, payment_type int, fare_amount double, "
          "tip_amount double, total_amount double, tip_pct double, trip_distance_miles double, trip_duration_mins double, "
          "passenger_count int, year string, month string")


def staged(spark, months):
    return spark.createDataFrame([("green", "Bronx", "A", 3, "Bronx", 8, 2, False, True, 1, fare, 1.0, fare + 1, 10.0, 2.0, 9.0, 1, "2026", m)
                                  for m, fare in months], STAGED)


def test_refreshing_a_month_keeps_the_others_and_can_empty_it(spark, scratch):
    marts.publish_marts(spark, staged(spark, [("01", 10.0), ("02", 20.0)]), scratch)
    before = rows(spark.table("mart_fare_analysis").where("month = '01'"))
    got = marts.refresh_mart_period(spark, staged(spark, [("01", 99.0), ("02", 30.0)]), scratch, ("2026", "02"))
    assert {tuple(r)[1:] for r in got.collect()} == {(1, 1)}
    assert rows(spark.table("mart_fare_analysis").where("month = '01'")) == before
    assert spark.table("mart_fare_analysis").where("month = '02'").first()["avg_fare"] == 30.0
    marts.refresh_mart_period(spark, staged(spark, [("01", 10.0)]), scratch, ("2026", "02"))
    assert rows(spark.table("mart_fare_analysis")) == before


def test_conflict_in_a_late_null_shows_in_wide_rows(spark):
    wide = spark.range(1).select(*(F.lit(1).alias(f"c{i}") for i in range(68)))
    one = wide.select("*", F.lit(None).cast("int").alias("x"), F.lit(1).alias("y"))
    other = wide.select("*", F.lit(1).alias("x"), F.lit(None).cast("int").alias("y"))
    both = one.union(other)
    assert both.select(row_fingerprints(both)[0]).distinct().count() == 2


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_table_age_is_the_same_in_any_time_zone(spark, monkeypatch, zone):
    import time
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        trips = spark.sql("SELECT timestamp_ntz'2026-01-30 10:00:00' AS pickup_datetime")
        assert checks.table_freshness(trips, dt.datetime(2026, 1, 31, 10)).first()["age_hours"] == 24.0
    finally:
        monkeypatch.undo()
        time.tzset()


def test_export_reads_back_unchanged(spark, scratch):
    df = spark.createDataFrame([(" a ", 1), ("", 2), (None, 3), ('say "x",\nnext', 4)], "name string, n int")
    assert export_csv(df, f"{scratch}/x") == 4
    assert sorted(rows(read_csv_export(spark, f"{scratch}/x", df.schema)), key=lambda r: r[1]) == rows(df)


def test_only_a_json_object_names_a_period(spark):
    texts = ['{"year": "2025", "month": "03"}', "{'year': '2025', 'month': '03'}", '{"year": "2025", "month": "03"} x', "{}", "7"]
    asked = spark.createDataFrame([(i, dt.datetime(2026, 2, 5), t) for i, t in enumerate(texts)],
                                  "request_id long, received_at timestamp, payload string")
    got = {r["request_id"]: r["is_default"] for r in landing.request_periods(asked).collect()}
    assert got == {0: False, 1: True, 2: True, 3: True, 4: True}
