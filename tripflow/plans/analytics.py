"""Analytical queries over the Gold marts.

They regroup already aggregated mart rows (sums of sums and unweighted means
of rounded means, as the marts are published), so their windows and top-k
cuts run over small inputs. A period filter on (year, month) is pushed by
Catalyst through the mart aggregates down to the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.rounding import r1, r2
from tripflow.functions.trip import (CROSS_BOROUGH, OFF_PEAK_SEGMENT, RUSH_SEGMENT_LONG,
                                     RUSH_SEGMENT_SHORT, WITHIN_BOROUGH, anomaly_flag,
                                     cashless_maturity, safe_div, segment_label, z_score)
from tripflow.sources.tables import Period

DEFAULT_PERIOD: Period = ("2026", "01")
CARD_OR_CASH = ("credit_card", "cash")
TOP_ZONES = 10
TOP_ANOMALIES = 25
Z_THRESHOLD = 2.0


def for_period(df: DataFrame, period: Period) -> DataFrame:
    y, m = period
    return df.filter((F.col("year") == F.lit(y)) & (F.col("month") == F.lit(m)))


def share_pct(x: str, *partition: str) -> F.Column:
    """r2 of x as a percentage of its partition's sum; NULL when that sum is 0."""
    w = Window.partitionBy(*partition)
    return r2(safe_div(F.col(x) * F.lit(100.0), F.sum(x).over(w)))


def peak_demand_zones(m1: DataFrame, period: Period = DEFAULT_PERIOD, k: int = TOP_ZONES) -> DataFrame:
    """Top ``k`` pickup zone-hours by trips, separately for rush hours and off-peak."""
    demand = for_period(m1, period).groupBy(
        "pickup_borough", "pickup_zone", "pickup_hour", "is_rush_hour", "taxi_type").agg(
        F.sum("trip_count").alias("total_trips"),
        r2(F.avg("avg_fare")).alias("avg_fare"),
        r2(F.sum("total_revenue")).alias("total_revenue"),
    )
    w = Window.partitionBy("is_rush_hour").orderBy(
        F.desc("total_trips"), F.asc_nulls_last("pickup_borough"), F.asc_nulls_last("pickup_zone"),
        F.asc("taxi_type"), F.asc("pickup_hour"))
    ranked = demand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.orderBy(F.desc("is_rush_hour"), F.asc("rank")).select(
        "rank", "pickup_borough", "pickup_zone", "taxi_type",
        segment_label("is_rush_hour", RUSH_SEGMENT_LONG, OFF_PEAK_SEGMENT).alias("time_segment"),
        "total_trips", "avg_fare", "total_revenue")


def fare_baseline(m2: DataFrame) -> DataFrame:
    """Mean and population standard deviation of the mart's avg_fare per (year, month)."""
    return m2.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.avg("avg_fare").alias("city_avg_fare"),
        F.stddev_pop("avg_fare").alias("city_stddev_fare"),
    )


def zone_fare_scores(m2: DataFrame) -> DataFrame:
    """Every (period, borough, zone, taxi type) scored against its period's baseline.

    The baseline is a window over the period's mart rows, so the mart is built once.
    """
    city = Window.partitionBy("year", "month")
    scored = m2.withColumns({
        "city_avg_fare": F.avg("avg_fare").over(city),
        "city_stddev_fare": F.stddev_pop("avg_fare").over(city),
    }).groupBy("year", "month", "pickup_borough", "pickup_zone", "taxi_type").agg(
        r2(F.avg("avg_fare")).alias("zone_avg_fare"),
        F.sum("trip_count").alias("total_trips"),
        F.max("city_avg_fare").alias("city_avg_fare"),
        F.max("city_stddev_fare").alias("city_stddev_fare"),
    )
    z = z_score("zone_avg_fare", "city_avg_fare", "city_stddev_fare")
    return scored.select(
        "year", "month", "pickup_borough", "pickup_zone", "taxi_type", "zone_avg_fare",
        "total_trips", r2("city_avg_fare").alias("city_avg_fare"),
        r2(z).alias("z_score"), anomaly_flag(z).alias("anomaly_flag"))


def zone_fare_zscores(m2: DataFrame) -> DataFrame:
    return zone_fare_scores(m2).select(
        "year", "month", "pickup_borough", "pickup_zone", "taxi_type", "zone_avg_fare",
        "total_trips", "city_avg_fare", "z_score", "anomaly_flag")


def fare_anomalies(m2: DataFrame, period: Period = DEFAULT_PERIOD,
                   k: int = TOP_ANOMALIES) -> DataFrame:
    """Zones whose mean fare is over two standard deviations from the city mean; ``k`` at most."""
    scored = zone_fare_scores(for_period(m2, period)).filter(F.col("anomaly_flag") != "NORMAL")
    top = scored.orderBy(F.desc(F.abs("z_score")), F.asc_nulls_last("pickup_borough"),
                         F.asc_nulls_last("pickup_zone"), F.asc("taxi_type")).limit(k)
    return top.select("pickup_borough", "pickup_zone", "taxi_type", "zone_avg_fare",
                      "city_avg_fare", "z_score", "total_trips", "anomaly_flag")


def borough_revenue_matrix(m4: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Borough-pair figures with each pair's share of its taxi type's trips."""
    known = for_period(m4, period).filter(
        F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    matrix = known.groupBy("pickup_borough", "dropoff_borough", "is_cross_borough", "taxi_type").agg(
        F.sum("trip_count").alias("total_trips"),
        r2(F.avg("avg_fare")).alias("avg_fare"),
        r2(F.avg("avg_distance")).alias("avg_distance_miles"),
        r2(F.avg("avg_duration")).alias("avg_duration_mins"),
        r2(F.avg("avg_tip_pct")).alias("avg_tip_pct"),
        r2(F.sum("total_revenue")).alias("total_revenue"),
    )
    return matrix.select(
        "pickup_borough", "dropoff_borough", "taxi_type",
        segment_label("is_cross_borough", CROSS_BOROUGH, WITHIN_BOROUGH).alias("trip_type"),
        "total_trips", share_pct("total_trips", "taxi_type").alias("pct_of_all_trips"),
        "avg_fare", "avg_distance_miles", "avg_duration_mins", "avg_tip_pct", "total_revenue",
    ).orderBy(F.desc("total_trips"), "pickup_borough", "dropoff_borough", "taxi_type")


def tip_behaviour(m3: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Card and cash tipping per borough, taxi type and rush hour, with a tip index and shares."""
    rows = for_period(m3, period).filter(F.col("payment_label").isin(*CARD_OR_CASH))
    tips = rows.groupBy("payment_type", "payment_label", "pickup_borough", "taxi_type",
                        "is_rush_hour").agg(
        F.sum("trip_count").alias("total_trips"),
        r2(F.avg("avg_tip_pct")).alias("avg_tip_pct"),
        r2(F.sum("total_tips")).alias("total_tips"),
    )
    peer = Window.partitionBy("taxi_type", "pickup_borough")
    tip_index = r1(safe_div(F.col("avg_tip_pct"), F.avg("avg_tip_pct").over(peer)) * F.lit(100.0))
    return tips.select(
        "payment_label", "pickup_borough", "taxi_type",
        segment_label("is_rush_hour", RUSH_SEGMENT_SHORT, OFF_PEAK_SEGMENT).alias("time_segment"),
        "total_trips", "avg_tip_pct", tip_index.alias("tip_index"), "total_tips",
        share_pct("total_tips", "taxi_type").alias("pct_of_total_tips"),
    ).orderBy(F.desc("avg_tip_pct"), "payment_label", "pickup_borough", "taxi_type", "time_segment")


def payment_method_shift(m3: DataFrame) -> DataFrame:
    """Card versus cash share, tips and revenue per trip per borough, taxi type and month."""
    rows = m3.filter(F.col("payment_label").isin(*CARD_OR_CASH))
    summary = rows.groupBy("payment_label", "pickup_borough", "taxi_type", "year", "month").agg(
        F.sum("trip_count").alias("total_trips"),
        r2(F.sum("total_fare")).alias("total_fare"),
        r2(F.avg("avg_tip_pct")).alias("avg_tip_pct"),
    )
    shared = summary.withColumn(
        "payment_share_pct", share_pct("total_trips", "pickup_borough", "taxi_type", "year", "month"))
    return shared.select(
        "payment_label", "pickup_borough", "taxi_type", "year", "month", "total_trips",
        "payment_share_pct", "avg_tip_pct",
        r2(safe_div("total_fare", "total_trips")).alias("revenue_per_trip"),
        "total_fare",
        cashless_maturity("payment_label", "payment_share_pct").alias("cashless_maturity"),
    ).orderBy(F.asc_nulls_last("pickup_borough"), "payment_label", "year", "month", "taxi_type")
