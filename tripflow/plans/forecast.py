"""Forecast of hourly pickups per zone, to plan where cabs are needed."""

from __future__ import annotations

import datetime as dt
from calendar import monthrange
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trips a zone needs before its own weekdays weigh as much as the city's.
PRIOR_TRIPS = 50.0


def hourly_pickups(staging: DataFrame) -> DataFrame:
    """Trips per pickup zone, day and hour, with the month they landed in."""
    return (staging.where("pickup_location_id is not null")
            .groupBy("year", "month", "pickup_location_id", F.to_date("pickup_datetime").alias("day"),
                     F.hour("pickup_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips")))


def days_of(year: str, month: str) -> list[dt.date]:
    y, m = int(year), int(month)
    return [dt.date(y, m, d) for d in range(1, monthrange(y, m)[1] + 1)]


def zone_demand(hourly: DataFrame) -> DataFrame:
    """Predicted and actual pickups for each zone and hour of the newest month.

    ``hourly`` is what ``hourly_pickups`` returns, best stored, since it is read several
    times. A forecast is the zone's mean for that hour of the day over all earlier months,
    times how busy the weekday is there; zones with few trips lean on the city's weekdays.
    Every zone seen in earlier months has a row for each hour, with or without trips.
    Without earlier months there are no rows. Only the list of months and seven weekday
    totals come to the driver.
    """
    months = sorted(map(tuple, hourly.select("year", "month").distinct().collect()))
    newest = months[-1] if months else ("1970", "01")
    is_newest = (F.col("year") == newest[0]) & (F.col("month") == newest[1])
    past = hourly.where(~is_newest).withColumn("weekday", F.weekday("day"))

    days = Counter(day.weekday() for month in months[:-1] for day in days_of(*month))
    all_days = max(1, sum(days.values()))
    city = {r["weekday"]: r["trips"] for r in past.groupBy("weekday").agg(F.sum("trips").alias("trips")).collect()}
    all_trips = max(1, sum(city.values()))
    share = F.create_map(*[F.lit(v) for d in range(7) for v in (d, days[d] / all_days)])
    busy = F.create_map(*[F.lit(v) for d in range(7)
                          for v in (d, city.get(d, 0) / all_trips * all_days / max(1, days[d]))])

    zones = past.groupBy("pickup_location_id").agg(F.sum("trips").alias("zone_trips"))
    by_hour = past.groupBy("pickup_location_id", "hour").agg((F.sum("trips") / all_days).alias("mean"))
    by_weekday = past.groupBy("pickup_location_id", "weekday").agg(F.sum("trips").alias("weekday_trips"))
    actual = hourly.where(is_newest).select("pickup_location_id", "day", "hour", F.col("trips").alias("actual_trips"))

    first, last = (F.lit(day) for day in (days_of(*newest)[0], days_of(*newest)[-1]))
    grid = (zones.withColumn("day", F.explode(F.sequence(first, last))).withColumn("weekday", F.weekday("day"))
            .join(by_weekday, ["pickup_location_id", "weekday"], "left")
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .join(by_hour, ["pickup_location_id", "hour"], "left")
            .join(actual, ["pickup_location_id", "day", "hour"], "left"))
    expected = F.col("zone_trips") * share[F.col("weekday")]
    factor = ((F.coalesce("weekday_trips", F.lit(0)) + PRIOR_TRIPS * busy[F.col("weekday")]) / (expected + PRIOR_TRIPS))
    return grid.select(
        "pickup_location_id",
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))).alias("hour_start"),
        F.coalesce(F.col("mean") * factor, F.lit(0.0)).alias("predicted_trips"),
        F.coalesce("actual_trips", F.lit(0)).cast("bigint").alias("actual_trips"))
