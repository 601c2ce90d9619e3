"""Runnable jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the entry points a scheduler calls. Each builds its layers from the
raw tables of ``root`` (``yellow_trips.parquet``, ``green_trips.parquet``,
``taxi_zones.parquet`` ...), so its work grows with them. Jobs that store
something write below a fresh folder of the shared checkpoint root
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.dedupe import dedupe_trips as dedupe_op
from tripflow.operators.enrich import with_zones
from tripflow.operators.features import add_trip_features
from tripflow.operators.validate import keep_valid, label_failures
from tripflow.plans import analytics, checks, coverage, forecast, landing, marts as marts_mod, reports
from tripflow.plans import silver as silver_mod
from tripflow.plans.catch_up import catch_up
from tripflow.plans.context import TripLayers
from tripflow.plans.refresh import monthly_refresh as run_monthly_refresh
from tripflow.plans.staging import publish_staging_view
from tripflow.session import work_dir
from tripflow.sources import tables
from tripflow.sources.bronze import TRIP_KEY, typed_sources
from tripflow.sources.export import export_csv
from tripflow.sources.silver_store import (partition_counts, partition_file_sizes, read_silver,
                                           register_silver_table)
from tripflow.streaming.silver_stream import (StreamPaths, StreamSource, read_counts,
                                              start_silver_stream)

DEFAULT_PERIOD = analytics.DEFAULT_PERIOD
LINEAGE = ("taxi_type", "year", "month", *TRIP_KEY)


def layers(spark: SparkSession, root: str) -> TripLayers:
    return TripLayers(spark, root)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# --- zone dimension and typed Bronze ---------------------------------------------

def read_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone dimension with an integer key and the cleaning job's column names."""
    return layers(spark, root).zones


def typed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and green landed rows of every period, harmonized and typed."""
    return typed_sources(layers(spark, root).raw_by_source)


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw trip key within each source and landing period, highest fare kept."""
    return dedupe_op(typed_sources(layers(spark, root).raw_by_source))


def quarantine_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each deduplicated trip with the first rule it fails; rejected rows go to a quarantine folder.

    The labelled rows are written once, partitioned by outcome; the folder
    ``outcome=quarantined`` holds every rejected row with its full payload and
    reason. The result is read back from that write.
    """
    lay = layers(spark, root)
    labelled = label_failures(dedupe_op(typed_sources(lay.raw_by_source)))
    outcome = F.when(F.col("reason").isNull(), F.lit("kept")).otherwise(F.lit("quarantined"))
    path = work_dir(spark, "quarantine")
    (labelled.withColumn("outcome", outcome)
     .write.mode("overwrite").partitionBy("outcome").parquet(path))
    stored = spark.read.schema(labelled.schema).parquet(path)
    return stored.select(*LINEAGE, "reason")


def _kept_with_features(lay: TripLayers) -> DataFrame:
    return add_trip_features(keep_valid(dedupe_op(typed_sources(lay.raw_by_source))))


def trip_features(spark: SparkSession, root: str) -> DataFrame:
    """Duration, hour, weekday, weekend, rush-hour and tip percentage of kept trips."""
    return _kept_with_features(layers(spark, root)).select(
        *LINEAGE, "trip_duration_mins", "pickup_hour", "pickup_day_of_week", "is_weekend",
        "is_rush_hour", "tip_pct")


def enrich_zones(spark: SparkSession, root: str) -> DataFrame:
    """Kept trips with pickup and dropoff borough and zone names."""
    lay = layers(spark, root)
    return with_zones(_kept_with_features(lay), lay.zones).select(
        *LINEAGE, "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def clean_yellow(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of every landed yellow month."""
    lay = layers(spark, root)
    return silver_mod.clean_yellow(lay.yellow_raw, lay.zones)


def clean_green(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of every landed green month."""
    lay = layers(spark, root)
    return silver_mod.clean_green(lay.green_raw, lay.zones)


# --- writing Silver ----------------------------------------------------------------

def build_silver(spark: SparkSession, root: str, period=DEFAULT_PERIOD, silver: str | None = None) -> DataFrame:
    """Build and write one landing period's Silver; returns that period's stored rows.

    ``silver`` names a standing table, whose other periods stay. The build's row audit is
    kept beside it, in ``{silver}-audit``.
    """
    lay = layers(spark, root)
    path = silver or work_dir(spark, "silver")
    y, m = period
    audit = silver_mod.build_silver(spark, lay.raw_by_source, lay.zones, period, path)
    audit.drop("year", "month").write.mode("overwrite").parquet(f"{path}-audit/year={y}/month={m}")
    return read_silver(spark, path).filter((F.col("year") == y) & (F.col("month") == m))


def backfill_silver(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Build Silver for every landed month in one job, at ``silver`` if given; returns the stored table."""
    lay = layers(spark, root)
    path = silver or work_dir(spark, "silver")
    silver_mod.backfill_silver(spark, lay.raw_by_source, lay.zones, path)
    return read_silver(spark, path)


def row_audit(spark: SparkSession, root: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Raw, kept and dropped rows per source of one period's Silver build."""
    lay = layers(spark, root)
    audit = silver_mod.build_silver(spark, lay.raw_by_source, lay.zones, period,
                                    work_dir(spark, "silver"))
    return audit.select("taxi_type", "raw_rows", "kept_rows", "dropped_rows")


def register_silver(spark: SparkSession, root: str) -> DataFrame:
    """Backfill Silver, register it as table ``trips`` and report its partitions."""
    lay = layers(spark, root)
    path = work_dir(spark, "silver")
    silver_mod.backfill_silver(spark, lay.raw_by_source, lay.zones, path)
    trips = register_silver_table(spark, "trips", path)
    return partition_counts(trips)


def silver_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, files and bytes per Silver partition after a backfill, to watch file sizing."""
    lay = layers(spark, root)
    path = work_dir(spark, "silver")
    silver_mod.backfill_silver(spark, lay.raw_by_source, lay.zones, path)
    rows = partition_counts(read_silver(spark, path)).withColumnRenamed("trip_count", "rows")
    sizes = partition_file_sizes(spark, path)
    out = rows.join(sizes, ["year", "month", "taxi_type"], "left")
    return out.select(
        "year", "month", "taxi_type", "rows", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.round(F.col("bytes") / F.col("files") / F.lit(1024.0 * 1024.0), 3).alias("avg_file_mb"))


def preview_silver(spark: SparkSession, root: str, silver: str | None = None) -> DataFrame:
    """Ten Silver rows for a quick look, from the stored table ``silver`` if there is one."""
    return (read_silver(spark, silver) if silver else layers(spark, root).silver()).limit(10)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected trips per source, landing month and rule, with example keys, from the stored quarantine."""
    path = work_dir(spark, "rejected")
    silver_mod.store_rejected(layers(spark, root).raw_by_source, path)
    schema = "taxi_type string, reason string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int, year string, month string"
    return silver_mod.rejected_summary(spark.read.schema(schema).parquet(path))


def catch_up_months(spark: SparkSession, root: str, home: str | None = None) -> DataFrame:
    """Add every landed month that the tables below ``home`` lack, older layouts included."""
    tables_by_source = tables.landed_tables(spark, root, "yellow", "green")
    return catch_up(spark, tables_by_source, layers(spark, root).zones, home or work_dir(spark, "home"))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Each landed month's columns as its files spell and type them, and which of them drift."""
    return coverage.schema_drift(tables.landed_tables(spark, root, "yellow", "green", "fhv"))


def landing_gaps(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's month got: requested, files listed, rows landed, rows in Silver."""
    lay = layers(spark, root)
    return coverage.landing_gaps(lay.raw(tables.INGEST_REQUESTS), lay.raw(tables.BRONZE_OBJECTS),
                                 lay.raw_by_source | {"fhv": lay.fhv_raw}, lay.silver())


def drop_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows per source and period by outcome: kept, duplicate or first failing rule."""
    return silver_mod.drop_reasons(layers(spark, root).raw_by_source)


# --- staging and marts ---------------------------------------------------------------

def stage_trips(spark: SparkSession, root: str) -> DataFrame:
    """Staging over every Silver row, published as the view ``stg_trips``."""
    return publish_staging_view(layers(spark, root).staging())


def _published_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    df = layers(spark, root).mart(name)
    table = marts_mod.MART_TABLES[name]
    return marts_mod.publish_mart(df, table, f"{work_dir(spark, 'gold')}/{table}")


def zone_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand mart, written as table ``mart_zone_hourly_demand``."""
    return _published_mart(spark, root, "zone_hourly_demand")


def fare_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Fare mart, written as table ``mart_fare_analysis``."""
    return _published_mart(spark, root, "fare_analysis")


def payment_trends(spark: SparkSession, root: str) -> DataFrame:
    """Payment mart, written as table ``mart_payment_trends``."""
    return _published_mart(spark, root, "payment_trends")


def borough_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Borough-pair mart, written as table ``mart_borough_comparison``."""
    return _published_mart(spark, root, "borough_comparison")


def publish_marts(spark: SparkSession, root: str, gold: str | None = None) -> DataFrame:
    """Rebuild and replace the four mart tables (stored below ``gold``); their row counts."""
    lay = layers(spark, root)
    scratch = work_dir(spark, "gold")
    lay.materialize_silver(scratch)
    return marts_mod.publish_marts(spark, lay.staging(), gold.rstrip("/") if gold else scratch)


def refresh_mart_period(spark: SparkSession, root: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Publish all marts, then recompute and replace one period's rows in them."""
    lay = layers(spark, root)
    gold = work_dir(spark, "gold")
    lay.materialize_silver(gold)
    stg = lay.staging()
    marts_mod.publish_marts(spark, stg, gold)
    return marts_mod.refresh_mart_period(spark, stg, gold, period)


# --- analytical queries ----------------------------------------------------------------

def peak_demand_zones(spark: SparkSession, root: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Top ten pickup zone-hours by trips for rush hours and off-peak in one month."""
    return analytics.peak_demand_zones(layers(spark, root).mart("zone_hourly_demand"), period)


def fare_anomalies(spark: SparkSession, root: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Pickup zones whose mean fare is over two standard deviations from the city mean."""
    return analytics.fare_anomalies(layers(spark, root).mart("fare_analysis"), period)


def borough_revenue_matrix(spark: SparkSession, root: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Trips, shares, fares, distance, duration, tips and revenue per borough pair."""
    return analytics.borough_revenue_matrix(layers(spark, root).mart("borough_comparison"), period)


def tip_behaviour(spark: SparkSession, root: str, period=DEFAULT_PERIOD) -> DataFrame:
    """Card versus cash tipping by borough, taxi type and rush hour."""
    return analytics.tip_behaviour(layers(spark, root).mart("payment_trends"), period)


def payment_method_shift(spark: SparkSession, root: str) -> DataFrame:
    """Card versus cash share, tips and revenue per trip per borough, type and month."""
    return analytics.payment_method_shift(layers(spark, root).mart("payment_trends"))


def zone_fare_baseline(spark: SparkSession, root: str) -> DataFrame:
    """City mean and population standard deviation of the fare mart's means per month."""
    return analytics.fare_baseline(layers(spark, root).mart("fare_analysis"))


def zone_fare_zscores(spark: SparkSession, root: str) -> DataFrame:
    """Every pickup zone's mean fare scored against its month's city baseline."""
    return analytics.zone_fare_zscores(layers(spark, root).mart("fare_analysis"))


ANALYTICS_QUERIES = ("peak_demand_zones", "fare_anomalies", "borough_revenue_matrix",
                     "tip_behaviour", "payment_method_shift")


def analytics_results(lay: TripLayers, period=DEFAULT_PERIOD) -> dict[str, DataFrame]:
    return {
        "peak_demand_zones": analytics.peak_demand_zones(lay.mart("zone_hourly_demand"), period),
        "fare_anomalies": analytics.fare_anomalies(lay.mart("fare_analysis"), period),
        "borough_revenue_matrix": analytics.borough_revenue_matrix(
            lay.mart("borough_comparison"), period),
        "tip_behaviour": analytics.tip_behaviour(lay.mart("payment_trends"), period),
        "payment_method_shift": analytics.payment_method_shift(lay.mart("payment_trends")),
    }


def export_analytics(spark: SparkSession, root: str, period=DEFAULT_PERIOD,
                     out: str | None = None) -> DataFrame:
    """Write the five analytical results as header CSV folders; their row counts.

    Each result goes to ``{out}/{query}``, replacing an earlier export there;
    ``out`` defaults to a fresh folder of the shared root. Silver and the marts
    are written once first, so the five queries read the stored marts instead
    of each rebuilding them from the raw tables.
    """
    lay = layers(spark, root)
    scratch = work_dir(spark, "export")
    base = out.rstrip("/") if out else scratch
    lay.materialize(f"{scratch}/layers")
    rows = []
    for name, df in analytics_results(lay, period).items():
        rows.append((name, export_csv(df, f"{base}/{name}")))
    return spark.createDataFrame(rows, "query string, row_count bigint")


# --- checks ------------------------------------------------------------------------------

def staging_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The ten column checks on staging, failing rows per check."""
    return checks.staging_column_tests(layers(spark, root).staging())


def _marts(lay: TripLayers) -> dict[str, DataFrame]:
    return {name: lay.mart(name) for name in marts_mod.MART_BUILDERS}


def mart_column_tests(spark: SparkSession, root: str) -> DataFrame:
    """The fourteen mart checks, over marts built from Silver stored once."""
    lay = layers(spark, root)
    lay.materialize_silver(work_dir(spark, "mart_checks"))
    return checks.mart_column_tests(_marts(lay))


def min_fare_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows of yellow or green trips with a fare under three dollars."""
    return checks.min_fare_violations(layers(spark, root).staging())


def duration_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows whose duration is under one minute or over four hours."""
    return checks.duration_violations(layers(spark, root).staging())


def tip_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows with a negative tip percentage, which cleaning lets through."""
    return checks.tip_violations(layers(spark, root).staging())


def quality_report(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """Publish the four marts, then run all 27 checks over staging and the stored marts.

    With ``fail_on_error`` the run raises once the report is complete and any
    check failed, as a scheduled run should; by default the report is returned.
    """
    lay = layers(spark, root)
    base = work_dir(spark, "quality")
    lay.materialize_silver(base)
    marts_mod.publish_marts(spark, lay.staging(), base)
    report = checks.quality_report(lay.staging(), marts_mod.published_marts(spark))
    if fail_on_error:
        stored = work_dir(spark, "quality_report")
        report.write.mode("overwrite").parquet(stored)
        return checks.enforce(spark.read.schema(report.schema).parquet(stored))
    return report


def table_freshness(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Age of the newest staged pickup; ``as_of`` defaults to the current UTC wall-clock time."""
    as_of = as_of or utc_now().replace(tzinfo=None)
    return checks.table_freshness(layers(spark, root).staging(), as_of)


def gold_totals(spark: SparkSession, root: str, period=DEFAULT_PERIOD) -> DataFrame:
    """The demand mart's rows and trip total for a period, checked against staging rows."""
    lay = layers(spark, root)
    return checks.gold_totals(lay.mart("zone_hourly_demand"), lay.staging(), period)


def payment_codes(spark: SparkSession, root: str) -> DataFrame:
    """Payment codes in staging with their label, trips and whether the code is accepted."""
    return checks.payment_codes(layers(spark, root).staging())


# --- landing -------------------------------------------------------------------------------

def ingest_request_periods(spark: SparkSession, root: str) -> DataFrame:
    """The (year, month) each landing trigger event asks for."""
    return landing.request_periods(layers(spark, root).raw(tables.INGEST_REQUESTS))


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Land yellow, green and fhv rows of every requested period; status per request and source."""
    lay = layers(spark, root)
    periods = landing.request_periods(lay.raw(tables.INGEST_REQUESTS))
    sources = {"yellow": lay.yellow_raw, "green": lay.green_raw, "fhv": lay.fhv_raw}
    return landing.land_bronze(spark, periods, sources, work_dir(spark, "bronze"))


def bronze_object_inventory(spark: SparkSession, root: str) -> DataFrame:
    """The landing-store listing parsed into period and source, with keys outside the layout flagged."""
    return landing.object_inventory(layers(spark, root).raw(tables.BRONZE_OBJECTS))


def bronze_freshness(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness of every listed period; ``as_of`` defaults to now (UTC)."""
    return landing.bronze_freshness(spark, layers(spark, root).raw(tables.BRONZE_OBJECTS),
                                    as_of or utc_now())


# --- reports ---------------------------------------------------------------------------------

def _staging_report(fn):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(layers(spark, root).staging())
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


zone_pair_flows = _staging_report(reports.zone_pair_flows)
top_routes_per_borough = _staging_report(reports.top_routes_per_borough)
hourly_weekday_profile = _staging_report(reports.hourly_weekday_profile)
monthly_kpis = _staging_report(reports.monthly_kpis)
zone_revenue_rank = _staging_report(reports.zone_revenue_rank)
rush_hour_share_by_zone = _staging_report(reports.rush_hour_share_by_zone)
tipping_rate_by_hour = _staging_report(reports.tipping_rate_by_hour)
avg_speed_by_borough_hour = _staging_report(reports.avg_speed_by_borough_hour)
trip_duration_histogram = _staging_report(reports.trip_duration_histogram)
approx_fare_quantiles = _staging_report(reports.approx_fare_quantiles)
approx_route_count = _staging_report(reports.approx_route_count)


def unmatched_zone_ids(spark: SparkSession, root: str) -> DataFrame:
    """Zone ids of landed trips missing from the dimension or outside 1-263, with their uses."""
    lay = layers(spark, root)
    return reports.unmatched_zone_ids(lay.raw_by_source, lay.raw(tables.ZONES).select(
        F.col("LocationID").try_cast("int").alias("location_id")))


def fhv_dispatch_summary(spark: SparkSession, root: str) -> DataFrame:
    """For-hire dispatches per month and base, with shared-ride and data-gap shares."""
    return reports.fhv_dispatch_summary(layers(spark, root).fhv_raw)


def taxi_fhv_share(spark: SparkSession, root: str) -> DataFrame:
    """Yellow, green and for-hire trips by dropoff borough and month, with each type's share."""
    lay = layers(spark, root)
    return reports.taxi_fhv_share(lay.staging(), lay.fhv_raw, lay.zones)


def forecast_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and actual pickups per zone and hour of the newest month, from all earlier months."""
    path = work_dir(spark, "hourly-pickups")
    forecast.hourly_pickups(layers(spark, root).staging()).write.parquet(path)
    return forecast.zone_demand(spark.read.parquet(path))


def late_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows whose pickup lies outside their landing month, by months off."""
    return reports.late_trip_report(layers(spark, root).raw_by_source)


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated trip keys per source and landing month, exact copies apart from conflicting ones."""
    return reports.duplicate_trip_report(layers(spark, root).raw_by_source)


# --- streaming -------------------------------------------------------------------------------

def _stream_over_tables(spark: SparkSession, root: str):
    lay = layers(spark, root)
    base = work_dir(spark, "stream")
    # a pattern matches a single file and a folder of files alike; a stream can't start from a file's own path
    paths = StreamPaths(silver=f"{base}/silver", counts=f"{base}/hourly_counts",
                        survivors=f"{base}/survivors", checkpoint=f"{base}/checkpoint")
    sources = [StreamSource("yellow", f"{root}/{tables.YELLOW}.parque[t]", lay.yellow_raw.schema),
               StreamSource("green", f"{root}/{tables.GREEN}.parque[t]", lay.green_raw.schema)]
    start_silver_stream(spark, sources, lay.zones, paths).awaitTermination()
    return paths


def stream_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver maintained by the file stream over the landed trip tables, read after it drains."""
    return read_silver(spark, _stream_over_tables(spark, root).silver)


def stream_zone_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly pickup counts maintained alongside the streamed Silver."""
    return read_counts(spark, _stream_over_tables(spark, root))


# --- the monthly run -------------------------------------------------------------------------

def monthly_refresh(spark: SparkSession, root: str, period=DEFAULT_PERIOD,
                    as_of: dt.datetime | None = None, home: str | None = None) -> DataFrame:
    """Freshness, landing, Silver, staging, marts, checks and totals for one month.

    ``home`` holds the standing Bronze, Silver and Gold; a run adds or replaces its month
    there. Without it a new home is made, with Silver of all other landed months.
    ``as_of``, the time the freshness check compares against, defaults to when the
    month's newest file landed.
    """
    lay = layers(spark, root)
    sources = {"yellow": lay.yellow_raw, "green": lay.green_raw, "fhv": lay.fhv_raw}
    objects = lay.raw(tables.BRONZE_OBJECTS)
    if as_of is None:
        as_of = landing.bronze_freshness(spark, objects, utc_now(), [period]).select("newest").first()[0] or utc_now()
    base = home or work_dir(spark, "monthly")
    if home is None:
        others = [p for p in silver_mod.all_landed_periods(lay.raw_by_source) if p != tuple(period)]
        silver_mod.backfill_silver(spark, lay.raw_by_source, lay.zones, f"{base}/silver", others)
    return run_monthly_refresh(spark, period, as_of, objects, sources, lay.raw(tables.ZONES), base)
