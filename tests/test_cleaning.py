"""Boundary rows for every cleaning rule, built by the test (all values made up)."""

import datetime as dt

import pytest

from tripflow.plans.silver import clean_green, clean_yellow, quarantine_labels, silver_rows
from tripflow.sources.zones import read_zones

YELLOW_SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                 "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, "
                 "payment_type bigint, fare_amount double, tip_amount double, total_amount double, "
                 "year string, month string")
GREEN_SCHEMA = ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                "PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
                "fare_amount double, tip_amount double, total_amount double, payment_type double, "
                "year string, month string")

BASE_PICKUP = dt.datetime(2026, 1, 14, 12, 0, 0)


def trip(pickup=BASE_PICKUP, seconds=600, passengers=1.0, distance=2.0, pu=10, do=20,
         payment=1, fare=12.0, tip=2.0, total=15.5, year="2026", month="01"):
    dropoff = None if seconds is None else pickup + dt.timedelta(seconds=seconds)
    return (pickup, dropoff, passengers, distance, pu, do, payment, fare, tip, total, year, month)


def green_trip(**kw):
    t = trip(**kw)
    return (t[0], t[1], t[4], t[5], t[2], t[3], t[7], t[8], t[9],
            None if t[6] is None else float(t[6]), t[10], t[11])


@pytest.fixture()
def zones(spark):
    rows = [(i, "Borough A" if i < 100 else "Borough B", f"Zone {i % 50}", "Boro Zone")
            for i in range(1, 264) if i != 77]
    rows += [(264, "Unknown", None, "N/A"), (265, "N/A", "Outside", "N/A")]
    return read_zones(spark.createDataFrame(rows, "LocationID int, Borough string, Zone string, "
                                                  "service_zone string"))


def kept(spark, zones, rows, source="yellow"):
    if source == "yellow":
        raw = spark.createDataFrame(rows, YELLOW_SCHEMA)
        return clean_yellow(raw, zones)
    raw = spark.createDataFrame(rows, GREEN_SCHEMA)
    return clean_green(raw, zones)


@pytest.mark.parametrize("value,keep", [(2.99, False), (3.0, True), (500.0, True), (500.01, False),
                                        (None, False)])
def test_fare_range(spark, zones, value, keep):
    assert kept(spark, zones, [trip(fare=value)]).count() == int(keep)


@pytest.mark.parametrize("value,keep", [(0.09, False), (0.1, True), (200.0, True), (200.01, False)])
def test_distance_range(spark, zones, value, keep):
    assert kept(spark, zones, [trip(distance=value)]).count() == int(keep)


@pytest.mark.parametrize("value,keep", [(0, False), (1, True), (263, True), (264, False)])
def test_location_range(spark, zones, value, keep):
    assert kept(spark, zones, [trip(pu=value)]).count() == int(keep)
    assert kept(spark, zones, [trip(do=value)]).count() == int(keep)


@pytest.mark.parametrize("seconds,keep", [(59, False), (60, True), (14400, True), (14401, False),
                                          (-60, False), (None, False)])
def test_duration_range(spark, zones, seconds, keep):
    assert kept(spark, zones, [trip(seconds=seconds)]).count() == int(keep)


def test_duration_truncates_each_time_to_the_second(spark, zones):
    pickup = dt.datetime(2026, 1, 14, 12, 0, 0, 900000)
    rows = kept(spark, zones, [trip(pickup=pickup, seconds=59.2)]).collect()
    assert len(rows) == 1 and rows[0]["trip_duration_mins"] == 1.0


@pytest.mark.parametrize("passengers", [0.0, 9.0, None])
def test_passenger_rule_is_yellow_only(spark, zones, passengers):
    assert kept(spark, zones, [trip(passengers=passengers)]).count() == 0
    green = kept(spark, zones, [green_trip(passengers=passengers)], "green").collect()
    assert len(green) == 1
    assert green[0]["passenger_count"] == (None if passengers is None else int(passengers))


def test_period_rule_keeps_last_second_and_late_dropoff(spark, zones):
    last = dt.datetime(2026, 1, 31, 23, 59, 59)
    assert kept(spark, zones, [trip(pickup=last, seconds=900)]).count() == 1
    outside = dt.datetime(2025, 12, 31, 23, 59, 59)
    assert kept(spark, zones, [trip(pickup=outside)]).count() == 0


def test_dedup_keeps_highest_fare_even_if_invalid(spark, zones):
    rows = [trip(fare=12.0), trip(fare=30.0), trip(fare=30.0), trip(fare=None)]
    out = kept(spark, zones, rows).collect()
    assert [r["fare_amount"] for r in out] == [30.0]
    # an invalid highest-fare copy stands for its key: the valid copy is lost
    assert kept(spark, zones, [trip(fare=12.0), trip(fare=600.0)]).count() == 0


def test_same_key_in_both_sources_stays_twice(spark, zones):
    yellow = spark.createDataFrame([trip()], YELLOW_SCHEMA)
    green = spark.createDataFrame([green_trip()], GREEN_SCHEMA)
    out = silver_rows({"yellow": yellow, "green": green}, zones)
    assert sorted(r["taxi_type"] for r in out.collect()) == ["green", "yellow"]


def test_rush_hour_boundaries(spark, zones):
    sunday = dt.datetime(2026, 1, 11)
    rows = [trip(pickup=sunday.replace(hour=h, minute=mi), pu=10 + i)
            for i, (h, mi) in enumerate([(6, 59), (7, 0), (9, 59), (10, 0)])]
    out = kept(spark, zones, rows).orderBy("PULocationID").collect()
    assert [r["is_rush_hour"] for r in out] == [False, True, True, False]
    assert all(r["is_weekend"] and r["pickup_day_of_week"] == 1 for r in out)


def test_negative_tip_is_kept_and_tip_pct_rounds(spark, zones):
    out = kept(spark, zones, [trip(tip=-1.0, fare=8.0), trip(tip=1.0, fare=8.0, pu=11)]).collect()
    assert sorted(r["tip_pct"] for r in out) == [-12.5, 12.5]


def test_missing_zone_gives_null_names(spark, zones):
    out = kept(spark, zones, [trip(pu=77)]).collect()
    assert out[0]["pickup_borough"] is None and out[0]["dropoff_borough"] == "Borough A"


def test_quarantine_reason_is_first_failing_rule(spark):
    rows = [trip(fare=1.0, distance=0.0), trip(pu=0, passengers=0.0, seconds=10, pickup=BASE_PICKUP.replace(hour=1)),
            trip(passengers=0.0, pickup=BASE_PICKUP.replace(hour=2)),
            trip(pickup=dt.datetime(2026, 2, 1, 0, 0), seconds=10),
            trip(seconds=10, pickup=BASE_PICKUP.replace(hour=3)),
            trip(seconds=None, pickup=BASE_PICKUP.replace(hour=4)),
            trip(pickup=BASE_PICKUP.replace(hour=5))]
    raw = spark.createDataFrame(rows, YELLOW_SCHEMA)
    got = [r["reason"] for r in quarantine_labels({"yellow": raw}).orderBy("pickup_datetime").collect()]
    # ordered by pickup: 01:00 location, 02:00 passengers, 03:00 duration, 04:00 missing keys,
    # 05:00 kept, 12:00 fare, 2026-02-01 period
    assert got == ["location", "passengers", "duration", "missing_keys", None, "fare", "period"]


def test_payment_codes_pass_through(spark, zones):
    out = kept(spark, zones, [trip(payment=0), trip(payment=None, pu=11)]).collect()
    assert sorted((r["payment_type"] is None, r["payment_type"]) for r in out) == [(False, 0), (True, None)]
