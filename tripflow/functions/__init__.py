"""Column expressions shared by the cleaning job, the marts and the queries."""

from tripflow.functions.rounding import r1, r2, round_half_away
from tripflow.functions.trip import (
    RUSH_HOURS,
    WEEKEND_DAYS,
    PAYMENT_LABELS,
    anomaly_flag,
    cashless_maturity,
    day_of_week,
    duration_mins,
    is_cross_borough,
    is_rush_hour,
    is_weekend,
    epoch_seconds_ntz,
    hour_start,
    payment_label,
    pickup_hour,
    safe_div,
    segment_label,
    tip_pct,
    z_score,
)
from tripflow.functions.aggregates import avg_speed, avg_where, pct_where

__all__ = [
    "RUSH_HOURS", "WEEKEND_DAYS", "PAYMENT_LABELS", "anomaly_flag", "avg_speed",
    "avg_where", "cashless_maturity", "day_of_week", "duration_mins",
    "is_cross_borough", "is_rush_hour", "is_weekend", "epoch_seconds_ntz",
    "hour_start", "payment_label", "pct_where", "pickup_hour", "r1", "r2",
    "round_half_away", "safe_div", "segment_label", "tip_pct", "z_score",
]
