"""Column expressions on rows built by the test (made-up values), including odd ones."""

import datetime as dt

import pytest

from tripflow.functions import (anomaly_flag, cashless_maturity, duration_mins, payment_label,
                                r1, r2, tip_pct)
from tripflow.functions.trip import hour_start


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_duration_truncates_each_time_and_ignores_session_zone(spark):
    rows = [(dt.datetime(2026, 1, 1, 0, 0, 0, 900000), dt.datetime(2026, 1, 1, 0, 1, 0, 100000)),
            (dt.datetime(1969, 12, 31, 23, 59, 59, 500000), dt.datetime(1970, 1, 1, 0, 0, 0, 500000)),
            # spans the March daylight-saving change of New York wall clocks
            (dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30))]
    schema = "p timestamp_ntz, d timestamp_ntz"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert one(spark, duration_mins("p", "d"), rows, schema) == [1.0, 1.0 / 60, 120.0]
            hours = one(spark, hour_start("d"), rows, schema)
            assert hours[2] == dt.datetime(2026, 3, 8, 3, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rounding_half_away_from_zero(spark):
    vals = [(1.005,), (2.675,), (-2.675,), (0.125,), (None,)]
    assert one(spark, r2("x"), vals, "x double") == [1.01, 2.68, -2.68, 0.13, None]
    assert one(spark, r1("x"), [(0.25,), (-0.35,)], "x double") == [0.3, -0.4]


def test_tip_pct(spark):
    rows = [(1.0, 8.0), (-1.0, 8.0), (1.0, 0.0), (1.0, -5.0), (None, 8.0), (1.0, 3.0)]
    assert one(spark, tip_pct("t", "f"), rows, "t double, f double") == [12.5, -12.5, 0.0, 0.0, None, 33.33]


def test_payment_label(spark):
    rows = [(c,) for c in (1, 2, 3, 4, 5, 6, 0, 7, None)]
    assert one(spark, payment_label("c"), rows, "c int") == [
        "credit_card", "cash", "no_charge", "dispute", "unknown", "voided_trip", "other", "other", "other"]


def test_anomaly_flag_uses_unrounded_z(spark):
    rows = [(2.004,), (2.0,), (-2.0001,), (None,)]
    got = one(spark, anomaly_flag("z"), rows, "z double")
    assert got[0].startswith("HIGH") and got[1] == "NORMAL" and got[2].startswith("LOW") and got[3] == "NORMAL"


@pytest.mark.parametrize("label,share,expected", [
    ("credit_card", 50.0, "Mixed / Cash Heavy"), ("credit_card", 70.0, "Majority Cashless"),
    ("credit_card", 70.01, "Predominantly Cashless"), ("cash", 90.0, "Mixed / Cash Heavy")])
def test_cashless_maturity(spark, label, share, expected):
    assert one(spark, cashless_maturity("l", "s"), [(label, share)], "l string, s double") == [expected]
