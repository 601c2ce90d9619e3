"""Staging: the renamed view over Silver that every mart reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAGING_VIEW = "stg_trips"

STAGING_COLUMNS = (
    ("taxi_type", "taxi_type"),
    ("pickup_datetime", "pickup_datetime"),
    ("dropoff_datetime", "dropoff_datetime"),
    ("pickup_hour", "pickup_hour"),
    ("pickup_day_of_week", "pickup_day_of_week"),
    ("is_weekend", "is_weekend"),
    ("is_rush_hour", "is_rush_hour"),
    ("PULocationID", "pickup_location_id"),
    ("pickup_borough", "pickup_borough"),
    ("pickup_zone", "pickup_zone"),
    ("DOLocationID", "dropoff_location_id"),
    ("dropoff_borough", "dropoff_borough"),
    ("dropoff_zone", "dropoff_zone"),
    ("trip_distance", "trip_distance_miles"),
    ("trip_duration_mins", "trip_duration_mins"),
    ("passenger_count", "passenger_count"),
    ("fare_amount", "fare_amount"),
    ("tip_amount", "tip_amount"),
    ("total_amount", "total_amount"),
    ("tip_pct", "tip_pct"),
    ("payment_type", "payment_type"),
    ("year", "year"),
    ("month", "month"),
)


def stage_trips(silver: DataFrame) -> DataFrame:
    """Rows with both times, a positive fare and a positive distance; three columns renamed."""
    kept = silver.filter(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull()
                         & (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0))
    return kept.select(*[F.col(src).alias(dst) for src, dst in STAGING_COLUMNS])


def publish_staging_view(staging: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Expose staging by name without storing it."""
    staging.createOrReplaceTempView(name)
    return staging
