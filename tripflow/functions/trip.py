"""Per-row trip expressions: durations, calendar features, labels and ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup hours counted as rush hour on every day of the week (7-9am, 5-7pm).
RUSH_HOURS = (7, 8, 9, 17, 18, 19)

# dayofweek values of the weekend: 1 is Sunday, 7 is Saturday.
WEEKEND_DAYS = (1, 7)

# Payment codes and their labels; any other code, NULL included, is 'other'.
PAYMENT_LABELS = {
    1: "credit_card",
    2: "cash",
    3: "no_charge",
    4: "dispute",
    5: "unknown",
    6: "voided_trip",
}
OTHER_PAYMENT = "other"

# Display texts of the analytical queries.
RUSH_SEGMENT_LONG = "Rush Hour (7-9am, 5-7pm)"
RUSH_SEGMENT_SHORT = "Rush Hour"
OFF_PEAK_SEGMENT = "Off-Peak"
CROSS_BOROUGH = "Cross-Borough"
WITHIN_BOROUGH = "Within Borough"
HIGH_FARE_FLAG = "HIGH — possible surge or long-distance zone"
LOW_FARE_FLAG = "LOW — possible short-trip or flat-rate zone"
NORMAL_FLAG = "NORMAL"
PREDOMINANTLY_CASHLESS = "Predominantly Cashless"
MAJORITY_CASHLESS = "Majority Cashless"
CASH_HEAVY = "Mixed / Cash Heavy"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock timestamp, truncated toward the past.

    Works on the wall-clock value itself: no session time zone is involved,
    so a trip over a daylight-saving change keeps its length. Integer
    arithmetic only (floor division of microseconds).
    """
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), _c(ts))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def duration_mins(pickup: Column | str, dropoff: Column | str) -> Column:
    """Minutes between two wall-clock times, each truncated to the second first.

    00:00:00.9 to 00:01:00.1 is one whole minute: the seconds are truncated
    before subtracting, as the epoch-second difference does.
    """
    seconds = epoch_seconds_ntz(dropoff) - epoch_seconds_ntz(pickup)
    return seconds.cast("double") / F.lit(60.0)


def hour_start(ts: Column | str) -> Column:
    """The wall-clock timestamp truncated to its hour, still without time zone."""
    c = _c(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def pickup_hour(ts: Column | str) -> Column:
    return F.hour(_c(ts))


def day_of_week(ts: Column | str) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(_c(ts))


def is_weekend(dow: Column | str) -> Column:
    return _c(dow).isin(*WEEKEND_DAYS)


def is_rush_hour(hour: Column | str) -> Column:
    return _c(hour).isin(*RUSH_HOURS)


def tip_pct(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the fare, two decimals; 0.0 when the fare is not positive."""
    fare_c, tip_c = _c(fare), _c(tip)
    return F.when(fare_c > 0, F.round(tip_c / fare_c * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def payment_label(code: Column | str) -> Column:
    code_c = _c(code)
    expr = None
    for value, label in PAYMENT_LABELS.items():
        expr = (F.when(code_c == value, F.lit(label)) if expr is None
                else expr.when(code_c == value, F.lit(label)))
    return expr.otherwise(F.lit(OTHER_PAYMENT))


def is_cross_borough(pickup_borough: Column | str, dropoff_borough: Column | str) -> Column:
    """True when the boroughs differ as text, otherwise (NULL included) false."""
    return F.when(_c(pickup_borough) != _c(dropoff_borough), F.lit(True)).otherwise(F.lit(False))


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def z_score(x: Column | str, mean: Column | str, sd: Column | str) -> Column:
    return safe_div(_c(x) - _c(mean), sd)


def anomaly_flag(z: Column | str) -> Column:
    """Flag an unrounded z-score: above 2 high, below -2 low, otherwise normal."""
    z_c = _c(z)
    return (F.when(z_c > 2, F.lit(HIGH_FARE_FLAG))
            .when(z_c < -2, F.lit(LOW_FARE_FLAG))
            .otherwise(F.lit(NORMAL_FLAG)))


def segment_label(flag: Column | str, yes: str, no: str) -> Column:
    return F.when(_c(flag), F.lit(yes)).otherwise(F.lit(no))


def cashless_maturity(label: Column | str, share: Column | str) -> Column:
    """Card share over 70 is predominantly cashless, over 50 majority; else cash heavy."""
    card = _c(label) == F.lit(PAYMENT_LABELS[1])
    return (F.when(card & (_c(share) > 70), F.lit(PREDOMINANTLY_CASHLESS))
            .when(card & (_c(share) > 50), F.lit(MAJORITY_CASHLESS))
            .otherwise(F.lit(CASH_HEAVY)))
