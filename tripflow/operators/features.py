"""Derived trip features: duration, calendar flags and tip percentage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trip import (day_of_week, duration_mins, is_rush_hour, is_weekend,
                                     pickup_hour, tip_pct)

FEATURE_COLUMNS = ("trip_duration_mins", "pickup_hour", "pickup_day_of_week",
                   "is_weekend", "is_rush_hour", "tip_pct")


def add_trip_features(df: DataFrame) -> DataFrame:
    """Add the feature columns in one projection (times are wall-clock, no zone shift)."""
    hour = pickup_hour("pickup_datetime")
    dow = day_of_week("pickup_datetime")
    return df.withColumns({
        "trip_duration_mins": duration_mins("pickup_datetime", "dropoff_datetime"),
        "pickup_hour": hour,
        "pickup_day_of_week": dow,
        "is_weekend": is_weekend(dow),
        "is_rush_hour": is_rush_hour(hour),
        "tip_pct": tip_pct("tip_amount", "fare_amount"),
    })
