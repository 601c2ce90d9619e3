"""Reports over staging and over the raw landed tables.

Staging reports are single ``groupBy`` aggregates (partially aggregated before
the shuffle), with windows only over their aggregated rows. Raw-table reports
read every landed row of yellow and green, repeats counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.aggregates import avg_speed, avg_where, pct_where
from tripflow.functions.rounding import r2
from tripflow.sources.bronze import SOURCES

TOP_ROUTES = 10
DURATION_BIN_MINS = 5
FARE_QUANTILES = (0.5, 0.9, 0.99)
DURATION_QUANTILES = (0.5, 0.9)
QUANTILE_ACCURACY = 10_000
ROUTE_COUNT_RSD = 0.01


def _trips() -> F.Column:
    return F.count(F.lit(1)).alias("trips")


# --- staging reports -------------------------------------------------------------

def zone_pair_flows(stg: DataFrame) -> DataFrame:
    """Trips, fare revenue and mean duration per pickup-dropoff zone id pair."""
    return stg.groupBy("year", "month", "taxi_type", "pickup_location_id", "dropoff_location_id").agg(
        _trips(), r2(F.sum("fare_amount")).alias("total_fare"),
        r2(F.avg("trip_duration_mins")).alias("avg_duration_mins"))


def top_routes_per_borough(stg: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` busiest routes starting in each pickup borough per month, both taxi types.

    The rank filter sits directly on ``row_number``, so Spark keeps only the
    top ``k`` per borough in each task before the window's shuffle.
    """
    routes = (stg.filter(F.col("pickup_borough").isNotNull())
              .groupBy("year", "month", "pickup_borough", "pickup_location_id", "dropoff_location_id")
              .agg(_trips()))
    w = Window.partitionBy("year", "month", "pickup_borough").orderBy(
        F.desc("trips"), F.asc_nulls_last("pickup_location_id"), F.asc_nulls_last("dropoff_location_id"))
    return (routes.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("year", "month", "pickup_borough", "rank", "pickup_location_id",
                    "dropoff_location_id", "trips"))


def hourly_weekday_profile(stg: DataFrame) -> DataFrame:
    """Trips and mean fare per weekday (1 = Sunday) and pickup hour, per borough and type, all months."""
    return stg.groupBy("taxi_type", "pickup_borough", "pickup_day_of_week", "pickup_hour").agg(
        _trips(), r2(F.avg("fare_amount")).alias("avg_fare"))


def monthly_kpis(stg: DataFrame) -> DataFrame:
    """Headline monthly figures per taxi type: trips, money totals, mean duration and distance, card share."""
    return stg.groupBy("taxi_type", "year", "month").agg(
        _trips(),
        r2(F.sum("fare_amount")).alias("total_fare"),
        r2(F.sum("tip_amount")).alias("total_tips"),
        r2(F.sum("total_amount")).alias("total_amount"),
        r2(F.avg("trip_duration_mins")).alias("avg_duration_mins"),
        r2(F.avg("trip_distance_miles")).alias("avg_distance_miles"),
        r2(pct_where(F.col("payment_type") == 1)).alias("card_share_pct"))


def zone_revenue_rank(stg: DataFrame) -> DataFrame:
    """Pickup zones ranked within their borough by fare revenue; ties share a rank."""
    zones = (stg.filter(F.col("pickup_borough").isNotNull())
             .groupBy("year", "month", "pickup_location_id")
             .agg(F.first("pickup_borough", ignorenulls=True).alias("pickup_borough"),
                  F.first("pickup_zone", ignorenulls=True).alias("pickup_zone"),
                  _trips(), r2(F.sum("fare_amount")).alias("revenue")))
    w = Window.partitionBy("year", "month", "pickup_borough").orderBy(F.desc("revenue"))
    return zones.select("year", "month", "pickup_location_id", "pickup_borough", "pickup_zone",
                        "trips", "revenue", F.rank().over(w).alias("revenue_rank"))


def rush_hour_share_by_zone(stg: DataFrame) -> DataFrame:
    """Share of each pickup zone's trips that start in rush hours, per taxi type and month."""
    grouped = stg.groupBy("year", "month", "taxi_type", "pickup_location_id").agg(
        _trips(), F.count_if(F.col("is_rush_hour")).alias("rush_trips"))
    return grouped.select(
        "year", "month", "taxi_type", "pickup_location_id", "trips",
        F.col("rush_trips").cast("bigint").alias("rush_trips"),
        r2(F.col("rush_trips") * F.lit(100.0) / F.col("trips")).alias("rush_pct"))


def tipping_rate_by_hour(stg: DataFrame) -> DataFrame:
    """How often card trips are tipped, and the mean tip percentage when they are, by hour and type."""
    tipped = F.col("tip_amount") > 0
    return (stg.filter(F.col("payment_type") == 1).groupBy("taxi_type", "pickup_hour").agg(
        F.count(F.lit(1)).alias("card_trips"),
        r2(pct_where(tipped)).alias("tipped_pct"),
        r2(avg_where("tip_pct", tipped)).alias("avg_tip_pct_when_tipped")))


def avg_speed_by_borough_hour(stg: DataFrame) -> DataFrame:
    """Mean of per-trip speeds per pickup borough, hour, taxi type and month."""
    return stg.groupBy("year", "month", "taxi_type", "pickup_borough", "pickup_hour").agg(
        _trips(), r2(avg_speed("trip_distance_miles", "trip_duration_mins")).alias("avg_speed_mph"))


def trip_duration_histogram(stg: DataFrame, bin_mins: int = DURATION_BIN_MINS) -> DataFrame:
    """Trips per five-minute duration bin (a trip of exactly 5 minutes is in bin 5), per type and month."""
    bucket = (F.floor(F.col("trip_duration_mins") / bin_mins) * bin_mins).cast("int")
    return (stg.withColumn("bucket_start_mins", bucket)
            .groupBy("taxi_type", "year", "month", "bucket_start_mins").agg(_trips()))


def approx_fare_quantiles(stg: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate fare and duration percentiles (Greenwald-Khanna sketches, merged per group)."""
    fare_q = F.percentile_approx("fare_amount", list(FARE_QUANTILES), accuracy)
    dur_q = F.percentile_approx("trip_duration_mins", list(DURATION_QUANTILES), accuracy)
    grouped = stg.groupBy("year", "month", "taxi_type", "pickup_borough").agg(
        _trips(), fare_q.alias("fq"), dur_q.alias("dq"))
    return grouped.select(
        "year", "month", "taxi_type", "pickup_borough", "trips",
        F.col("fq")[0].alias("fare_p50"), F.col("fq")[1].alias("fare_p90"),
        F.col("fq")[2].alias("fare_p99"), F.col("dq")[0].alias("duration_p50"),
        F.col("dq")[1].alias("duration_p90"))


def approx_route_count(stg: DataFrame, rsd: float = ROUTE_COUNT_RSD) -> DataFrame:
    """Approximate distinct (pickup, dropoff) routes per group with HyperLogLog++."""
    route = F.struct("pickup_location_id", "dropoff_location_id")
    return stg.groupBy("year", "month", "taxi_type", "pickup_borough").agg(
        _trips(), F.approx_count_distinct(route, rsd).alias("distinct_routes"))


# --- raw-table reports -------------------------------------------------------------

def _raw_keyed(raw_by_source: dict[str, DataFrame]) -> DataFrame:
    """source, year, month, pickup, dropoff and zone ids of every landed row."""
    out = None
    for source, raw in raw_by_source.items():
        s = SOURCES[source]
        part = raw.select(
            F.lit(source).alias("source"), "year", "month",
            F.col(s.pickup_col).alias("pickup_datetime"),
            F.col(s.dropoff_col).alias("dropoff_datetime"),
            F.col("PULocationID").try_cast("int").alias("PULocationID"),
            F.col("DOLocationID").try_cast("int").alias("DOLocationID"))
        out = part if out is None else out.unionByName(part)
    return out


def unmatched_zone_ids(raw_by_source: dict[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Zone ids used by landed trips that the dimension lacks or that lie outside 1-263.

    Uses are counted per (source, id, role) first, so the join with the
    dimension runs on a few hundred rows per source.
    """
    keyed = _raw_keyed(raw_by_source)
    uses = keyed.select(
        "source", F.explode(F.array(
            F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
            F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
        )).alias("u")).select("source", "u.*").filter(F.col("location_id").isNotNull())
    per_id = uses.groupBy("source", "location_id").agg(
        F.sum("pu").cast("bigint").alias("pickup_rows"), F.sum("do").cast("bigint").alias("dropoff_rows"))
    dim = zones.select("location_id").distinct().withColumn("in_dimension", F.lit(True))
    joined = per_id.join(dim, "location_id", "left").withColumn(
        "in_dimension", F.coalesce(F.col("in_dimension"), F.lit(False)))
    return (joined.filter(~F.col("in_dimension") | ~F.col("location_id").between(1, 263))
            .select("source", "location_id", "pickup_rows", "dropoff_rows", "in_dimension"))


def late_trip_report(raw_by_source: dict[str, DataFrame]) -> DataFrame:
    """Landed rows whose pickup month differs from their landing month, by months off."""
    keyed = _raw_keyed(raw_by_source).filter(F.col("pickup_datetime").isNotNull())
    offset = ((F.year("pickup_datetime") * 12 + F.month("pickup_datetime"))
              - (F.col("year").try_cast("int") * 12 + F.col("month").try_cast("int")))
    return (keyed.withColumn("offset_months", offset.cast("int"))
            .filter(F.col("offset_months") != 0)
            .groupBy("source", "year", "month", "offset_months")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("pickup_datetime").alias("min_pickup"),
                 F.max("pickup_datetime").alias("max_pickup")))


def row_fingerprints(df: DataFrame) -> list[F.Column]:
    """Two independent hashes of a whole row, each with a flag per column for NULL.

    Spark's row hashes skip NULL fields, so (1, NULL) and (NULL, 1) would hash
    alike; the flags keep such rows apart, whatever the number of columns. Two copies of a
    row always share both fingerprints; two different rows share both only by
    a 64-bit and a 32-bit collision at once.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    fields = [*(c.isNull() for c in cols), *cols]
    return [F.xxhash64(*fields), F.hash(*fields)]


def duplicate_trip_report(raw_by_source: dict[str, DataFrame]) -> DataFrame:
    """Per source and landing month: rows, distinct keys, repeated keys and conflicting keys.

    Each trip key is reduced to its row count and the min and max of two
    whole-row fingerprints; a key whose copies are not all identical has
    min != max. These are fixed-width aggregates, partially aggregated before
    the shuffle, so only one small record per key and map task is shuffled,
    however many copies a key has.
    """
    out = None
    for source, raw in raw_by_source.items():
        s = SOURCES[source]
        key = ["year", "month", s.pickup_col, s.dropoff_col, "PULocationID", "DOLocationID"]
        h64, h32 = row_fingerprints(raw)
        per_key = raw.groupBy(*key).agg(
            F.count(F.lit(1)).alias("rows"),
            F.min(h64).alias("h64_min"), F.max(h64).alias("h64_max"),
            F.min(h32).alias("h32_min"), F.max(h32).alias("h32_max"))
        conflicting = (F.col("h64_min") != F.col("h64_max")) | (F.col("h32_min") != F.col("h32_max"))
        summary = per_key.groupBy("year", "month").agg(
            F.sum("rows").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("rows") >= 2).alias("repeated_keys"),
            F.count_if(conflicting).alias("conflicting_keys"))
        part = summary.select(
            F.lit(source).alias("source"), "year", "month", "total_rows", "distinct_keys",
            F.col("repeated_keys").cast("bigint"),
            (F.col("total_rows") - F.col("distinct_keys")).alias("extra_rows"),
            F.col("conflicting_keys").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def fhv_dispatch_summary(fhv: DataFrame) -> DataFrame:
    """For-hire dispatches per landing month and dispatching base.

    The for-hire source is landed but not cleaned; this summarizes it as
    landed: dispatches, the share of shared rides, of dispatches without a
    pickup zone and of dispatches credited to another (or no) affiliated
    base, and the mean duration of dispatches with both times. One base holds
    a large share of the rows; the grouping aggregates map-side first.
    """
    from tripflow.functions.trip import duration_mins

    base = F.col("dispatching_base_num")
    other_affiliate = F.col("Affiliated_base_number").isNull() | (F.col("Affiliated_base_number") != base)
    duration = duration_mins("pickup_datetime", "dropOff_datetime")
    return fhv.groupBy("year", "month", "dispatching_base_num").agg(
        F.count(F.lit(1)).alias("dispatches"),
        r2(pct_where(F.col("SR_Flag") == 1)).alias("shared_ride_pct"),
        r2(pct_where(F.col("PUlocationID").isNull())).alias("missing_pickup_zone_pct"),
        r2(pct_where(other_affiliate)).alias("other_affiliate_pct"),
        r2(F.avg(duration)).alias("avg_duration_mins"))


def taxi_fhv_share(stg: DataFrame, fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per dropoff borough, month and taxi type, with each type's share of the borough's trips.

    Yellow and green trips are the staged ones; for-hire trips count where their pickup lies
    in the month they landed in. They are counted per zone id before the zone lookup. Trips
    without a known borough are a group of their own.
    """
    keys = ("year", "month", "dropoff_borough", "taxi_type")
    landed_in_month = F.date_format("pickup_datetime", "yyyy-MM") == F.concat_ws("-", "year", "month")
    hired = (fhv.where(landed_in_month)
             .groupBy("year", "month", F.col("DOlocationID").cast("int").alias("location_id")).agg(_trips())
             .join(zones.select("location_id", F.col("borough").alias("dropoff_borough")), "location_id", "left")
             .withColumn("taxi_type", F.lit("fhv"))
             .groupBy(*keys).agg(F.sum("trips").alias("trips")))
    both = stg.groupBy(*keys).agg(_trips()).unionByName(hired)
    borough = Window.partitionBy("year", "month", "dropoff_borough")
    return both.select(*keys, "trips", r2(F.col("trips") * 100.0 / F.sum("trips").over(borough)).alias("share_pct"))
