"""Demand forecast: full grid, history alone, and error against a plain forecast."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tripflow.plans import forecast, jobs
from tripflow.plans.context import TripLayers


def test_forecast_covers_every_zone_and_hour_and_beats_a_plain_mean(spark, sf001):
    got = jobs.forecast_zone_demand(spark, sf001).toPandas()
    trips = TripLayers(spark, sf001).staging().select("year", "month", "pickup_location_id", "pickup_datetime").toPandas()
    newest = max(zip(trips["year"], trips["month"]))
    test = (trips["year"] == newest[0]) & (trips["month"] == newest[1])
    past = trips[~test]
    days = sum(len(forecast.days_of(*m)) for m in set(zip(past["year"], past["month"])))
    zones = set(past["pickup_location_id"])
    assert len(got) == len(zones) * 24 * len(forecast.days_of(*newest))
    assert not got.duplicated(["pickup_location_id", "hour_start"]).any()
    assert got["predicted_trips"].min() >= 0 and got["predicted_trips"].notna().all()
    assert got["actual_trips"].sum() == trips[test]["pickup_location_id"].isin(zones).sum()

    plain = past.groupby(["pickup_location_id", past["pickup_datetime"].dt.hour]).size() / days
    keys = list(zip(got["pickup_location_id"], got["hour_start"].dt.hour))
    by_mean = np.array([plain.get(k, 0.0) for k in keys])
    error = np.sqrt(np.mean((got["predicted_trips"] - got["actual_trips"]) ** 2))
    assert error <= 1.02 * np.sqrt(np.mean((by_mean - got["actual_trips"]) ** 2))


def hourly(spark, rows):
    return spark.createDataFrame(rows, "year string, month string, pickup_location_id int, day date, hour int, trips bigint")


def test_forecast_learns_weekdays_from_earlier_months_alone(spark):
    # made up for the test: zone 7 is busy at nine on Mondays only
    past = [("2025", "09", 7, day, 9, 100) for day in forecast.days_of("2025", "09") if day.weekday() == 0]
    one = forecast.zone_demand(hourly(spark, past + [("2025", "10", 7, dt.date(2025, 10, 6), 9, 3)])).orderBy("hour_start")
    other = forecast.zone_demand(hourly(spark, past + [("2025", "10", 8, dt.date(2025, 10, 7), 9, 900)])).orderBy("hour_start")
    assert one.drop("actual_trips").collect() == other.drop("actual_trips").collect()
    at_nine = {r["hour_start"]: r for r in one.where(F.hour("hour_start") == 9).collect()}
    monday, tuesday = at_nine[dt.datetime(2025, 10, 6, 9)], at_nine[dt.datetime(2025, 10, 7, 9)]
    assert abs(monday["predicted_trips"] - 100) < 1 and monday["actual_trips"] == 3
    assert tuesday["predicted_trips"] < 1


def test_forecast_without_history_has_no_rows(spark):
    assert forecast.zone_demand(hourly(spark, [("2025", "10", 7, dt.date(2025, 10, 6), 9, 3)])).count() == 0
    assert forecast.zone_demand(hourly(spark, [])).count() == 0


def test_preview_reads_ten_stored_rows(spark, sf0001, scratch):
    stored = jobs.build_silver(spark, sf0001, silver=f"{scratch}/silver")
    seen = jobs.preview_silver(spark, sf0001, silver=f"{scratch}/silver")
    assert seen.count() == 10 and seen.columns == stored.columns
    assert seen.exceptAll(stored).count() == 0
