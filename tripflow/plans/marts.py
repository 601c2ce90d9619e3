"""The four Gold marts over staging, and their publication as tables.

Every mart groups by its keys with built-in aggregates (partially aggregated
before the shuffle) and keeps year and month among the keys, so each mart row
depends only on rows of its own period and a single period can be refreshed
alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.aggregates import avg_speed, avg_where, pct_where
from tripflow.functions.rounding import r2
from tripflow.functions.trip import is_cross_borough, payment_label

ZONE_HOURLY_DEMAND_KEYS = ("pickup_borough", "pickup_zone", "pickup_location_id", "pickup_hour",
                           "pickup_day_of_week", "is_weekend", "is_rush_hour", "taxi_type",
                           "year", "month")
FARE_ANALYSIS_KEYS = ("pickup_borough", "pickup_zone", "taxi_type", "payment_type",
                      "is_rush_hour", "is_weekend", "year", "month")
PAYMENT_TRENDS_KEYS = ("payment_type", "payment_label", "pickup_borough", "taxi_type",
                       "is_rush_hour", "year", "month")
BOROUGH_COMPARISON_KEYS = ("pickup_borough", "dropoff_borough", "taxi_type", "year", "month")

MART_TABLES = {
    "zone_hourly_demand": "mart_zone_hourly_demand",
    "fare_analysis": "mart_fare_analysis",
    "payment_trends": "mart_payment_trends",
    "borough_comparison": "mart_borough_comparison",
}


def _count() -> F.Column:
    return F.count(F.lit(1)).alias("trip_count")


def zone_hourly_demand(stg: DataFrame) -> DataFrame:
    """Demand per pickup zone id, hour, weekday and month; zones sharing a name stay apart."""
    return stg.groupBy(*ZONE_HOURLY_DEMAND_KEYS).agg(
        _count(),
        r2(F.avg("fare_amount")).alias("avg_fare"),
        r2(F.avg("trip_distance_miles")).alias("avg_distance_miles"),
        r2(F.avg("trip_duration_mins")).alias("avg_duration_mins"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
        r2(F.sum("fare_amount")).alias("total_revenue"),
        r2(F.avg("passenger_count")).alias("avg_passengers"),
        r2(avg_speed("trip_distance_miles", "trip_duration_mins")).alias("avg_speed_mph"),
    )


def fare_analysis(stg: DataFrame) -> DataFrame:
    """Fare range, tipping and revenue per zone name, payment code, rush hour, weekend, month."""
    tipped = F.col("tip_amount") > 0
    return stg.groupBy(*FARE_ANALYSIS_KEYS).agg(
        _count(),
        r2(F.avg("fare_amount")).alias("avg_fare"),
        r2(F.min("fare_amount")).alias("min_fare"),
        r2(F.max("fare_amount")).alias("max_fare"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
        r2(avg_where("tip_pct", tipped)).alias("avg_tip_pct_when_tipped"),
        r2(pct_where(tipped)).alias("pct_trips_with_tip"),
        r2(F.sum("fare_amount")).alias("total_fare_revenue"),
        r2(F.sum("tip_amount")).alias("total_tip_revenue"),
        r2(F.sum("total_amount")).alias("total_revenue"),
    )


def payment_trends(stg: DataFrame) -> DataFrame:
    """Trips, fares, tips and payment share per payment code, borough, type, rush hour, month.

    The share is the group's trips over all trips of its (year, month,
    pickup_borough), a window over the already aggregated rows.
    """
    grouped = stg.withColumn("payment_label", payment_label("payment_type")).groupBy(
        *PAYMENT_TRENDS_KEYS).agg(
        _count(),
        F.sum("fare_amount").alias("_fare"),
        F.sum("tip_amount").alias("_tips"),
        F.avg("tip_pct").alias("_tip_pct"),
    )
    w = Window.partitionBy("year", "month", "pickup_borough")
    return grouped.select(
        *PAYMENT_TRENDS_KEYS, "trip_count",
        r2("_fare").alias("total_fare"),
        r2("_tips").alias("total_tips"),
        r2("_tip_pct").alias("avg_tip_pct"),
        r2(F.col("trip_count") * F.lit(100.0) / F.sum("trip_count").over(w)).alias("payment_share_pct"),
    )


def borough_comparison(stg: DataFrame) -> DataFrame:
    """Borough-to-borough figures; rows with a NULL borough on either side are left out."""
    known = stg.filter(F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull())
    grouped = known.groupBy(*BOROUGH_COMPARISON_KEYS).agg(
        _count(),
        r2(F.avg("fare_amount")).alias("avg_fare"),
        r2(F.avg("trip_distance_miles")).alias("avg_distance"),
        r2(F.avg("trip_duration_mins")).alias("avg_duration"),
        r2(F.sum("fare_amount")).alias("total_revenue"),
        r2(F.avg("tip_pct")).alias("avg_tip_pct"),
        r2(pct_where(F.col("is_rush_hour"))).alias("rush_hour_pct"),
    )
    return grouped.withColumn("is_cross_borough",
                              is_cross_borough("pickup_borough", "dropoff_borough"))


MART_BUILDERS = {
    "zone_hourly_demand": zone_hourly_demand,
    "fare_analysis": fare_analysis,
    "payment_trends": payment_trends,
    "borough_comparison": borough_comparison,
}


def publish_mart(df: DataFrame, table: str, path: str) -> DataFrame:
    """Replace the table ``table`` with ``df``, stored at ``path`` by year and month."""
    spark = df.sparkSession
    df.write.mode("overwrite").option("path", path).partitionBy("year", "month").saveAsTable(table)
    return spark.table(table).select(*df.columns)


def publish_marts(spark: SparkSession, stg: DataFrame, root: str) -> DataFrame:
    """Rebuild and replace the four mart tables; returns (mart, row_count).

    Staging is read once per mart; each mart is small next to staging, so the
    four builds are independent aggregates over the same scan.
    """
    rows = []
    for name, build in MART_BUILDERS.items():
        table = MART_TABLES[name]
        written = publish_mart(build(stg), table, f"{root}/{table}")
        rows.append((table, written.count()))
    return spark.createDataFrame(rows, "mart string, row_count bigint")


def published_marts(spark: SparkSession) -> dict[str, DataFrame]:
    """The four mart tables as they are stored."""
    return {name: spark.table(table) for name, table in MART_TABLES.items()}


def refresh_mart_period(spark: SparkSession, stg: DataFrame, root: str,
                        period: tuple[str, str]) -> DataFrame:
    """Recompute the published marts for one period and replace only that period's rows.

    ``root`` is where ``publish_marts`` stored them. A period's rows have a folder of
    their own in each mart, which is written anew from staging rows of that period,
    also when none are left; other folders aren't touched. Returns (mart, period_rows,
    other_rows).
    """
    y, m = period
    in_period = (F.col("year") == y) & (F.col("month") == m)
    out = []
    for name, build in MART_BUILDERS.items():
        table = MART_TABLES[name]
        (build(stg.filter(in_period)).drop("year", "month")
         .write.mode("overwrite").parquet(f"{root}/{table}/year={y}/month={m}"))
        if spark.conf.get("spark.sql.catalogImplementation") == "hive":
            spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
        counts = spark.table(table).agg(F.count_if(in_period).alias("period_rows"),
                                        F.count_if(~in_period).alias("other_rows")).first()
        out.append((table, int(counts["period_rows"]), int(counts["other_rows"])))
    return spark.createDataFrame(out, "mart string, period_rows bigint, other_rows bigint")
