"""The cleaning chain against a plain-Python version on random rows (all values made up).

Rows are drawn with repeats, NULLs, boundary values and out-of-period
pickups, then cleaned by Spark and by a direct transcription of the rules.
"""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tripflow.plans.silver import silver_rows
from tripflow.sources.zones import read_zones

YELLOW_SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
                 "passenger_count double, trip_distance double, PULocationID int, DOLocationID int, "
                 "payment_type bigint, fare_amount double, tip_amount double, total_amount double, "
                 "year string, month string")
GREEN_SCHEMA = ("lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
                "PULocationID int, DOLocationID int, passenger_count double, trip_distance double, "
                "fare_amount double, tip_amount double, total_amount double, payment_type double, "
                "year string, month string")


def random_rows(seed, n):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 1, 1)
    keys = []
    for _ in range(n // 3):
        p = base + dt.timedelta(seconds=rnd.randrange(-3 * 86400, 34 * 86400), microseconds=rnd.choice([0, 400000]))
        d = None if rnd.random() < 0.05 else p + dt.timedelta(
            seconds=rnd.choice([30, 59, 60, 600, 600, 900, 14400, 14401, -5]))
        keys.append((p, d, rnd.choice([None, 0, 1, 5, 5, 9, 263, 264]), rnd.choice([1, 7, 7, 263, 265])))
    rows = []
    for _ in range(n):
        p, d, pu, do = rnd.choice(keys)
        rows.append((p, d, rnd.choice([None, 0.0, 1.0, 1.0, 2.0, 9.0]),
                     rnd.choice([0.05, 0.1, 2.5, 2.5, 200.0, 250.0]),
                     pu, do, rnd.choice([None, 0, 1, 2, 4]),
                     rnd.choice([None, 2.99, 3.0, 12.5, 12.5, 17.25, 500.0, 501.0]),
                     rnd.choice([None, -1.0, 0.0, 1.25, 2.0]), rnd.choice([None, 20.0]), "2026", "01"))
    return rows


def half_up(x):
    """Two decimals, half away from zero on the shortest decimal form of ``x``."""
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def expected_silver(rows, source, zones):
    best = {}
    for r in rows:
        key = (r[0], r[1], r[4], r[5])
        payload = (r[7], r[8], r[9], r[3], None if r[2] is None else int(r[2]), r[6])
        order = tuple((v is not None, v if v is not None else 0) for v in payload)
        if key not in best or order > best[key][0]:
            best[key] = (order, payload)
    out = []
    for (p, d, pu, do), (_, (fare, tip, total, dist, pas, pay)) in best.items():
        if p is None or d is None or pu is None or do is None:
            continue
        if fare is None or not 3 <= fare <= 500 or not 0.1 <= dist <= 200:
            continue
        if not (1 <= pu <= 263 and 1 <= do <= 263):
            continue
        if source == "yellow" and (pas is None or not 1 <= pas <= 8):
            continue
        if (p.year, p.month) != (2026, 1):
            continue
        mins = (math.floor(d.timestamp()) - math.floor(p.timestamp())) / 60.0
        if not 1 <= mins <= 240:
            continue
        dow = (p.isoweekday() % 7) + 1
        tip_pct = half_up(tip / fare * 100) if tip is not None else None
        pz, dz = zones.get(pu, (None, None)), zones.get(do, (None, None))
        out.append((source, p, d, mins, dist, pu, pz[0], pz[1], do, dz[0], dz[1], pas, fare, tip, total,
                    tip_pct, pay, p.hour, dow, dow in (1, 7), p.hour in (7, 8, 9, 17, 18, 19), "2026", "01"))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_cleaning_matches_plain_python(spark, seed):
    zone_rows = [(i, f"B{i % 3}", f"Z{i % 40}", "Boro Zone") for i in range(1, 264)]
    zones = read_zones(spark.createDataFrame(zone_rows, "LocationID int, Borough string, Zone string, "
                                                        "service_zone string"))
    lookup = {i: (b, z) for i, b, z, _ in zone_rows}
    yellow = random_rows(seed, 3000)
    green = random_rows(seed + 100, 900)
    green_raw = [(r[0], r[1], r[4], r[5], r[2], r[3], r[7], r[8], r[9],
                  None if r[6] is None else float(r[6]), r[10], r[11]) for r in green]
    got = silver_rows({"yellow": spark.createDataFrame(yellow, YELLOW_SCHEMA),
                       "green": spark.createDataFrame(green_raw, GREEN_SCHEMA)}, zones).collect()
    want = expected_silver(yellow, "yellow", lookup) + expected_silver(green, "green", lookup)
    assert len(want) > 20
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
