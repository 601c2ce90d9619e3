"""Silver writes, reruns, missing sources, the resumable backfill and mart refresh."""

import pytest
from pyspark.sql import functions as F

from tripflow.plans import marts as marts_mod
from tripflow.plans.context import TripLayers
from tripflow.plans.silver import MissingSourceError, backfill_silver, build_silver, silver_rows
from tripflow.plans.staging import stage_trips
from tripflow.sources.silver_store import read_silver, register_silver_table


@pytest.fixture(scope="module")
def lay(spark, sf001):
    return TripLayers(spark, sf001)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rerun_of_one_month_keeps_the_others(spark, lay, scratch):
    path = f"{scratch}/silver"
    build_silver(spark, lay.raw_by_source, lay.zones, ("2025", "01"), path)
    build_silver(spark, lay.raw_by_source, lay.zones, ("2025", "02"), path)
    first = rows(read_silver(spark, path))
    build_silver(spark, lay.raw_by_source, lay.zones, ("2025", "02"), path)
    assert rows(read_silver(spark, path)) == first
    months = {r[0] for r in read_silver(spark, path).select("month").distinct().collect()}
    assert months == {"01", "02"}
    expected = silver_rows(lay.raw_by_source, lay.zones, [("2025", "01"), ("2025", "02")])
    assert rows(read_silver(spark, path)) == rows(expected)


def test_audit_counts(spark, lay, scratch):
    audit = build_silver(spark, lay.raw_by_source, lay.zones, ("2026", "01"), f"{scratch}/silver")
    got = {r["taxi_type"]: r for r in audit.collect()}
    for source, raw in lay.raw_by_source.items():
        raw_n = raw.filter((F.col("year") == "2026") & (F.col("month") == "01")).count()
        kept = silver_rows({source: raw}, lay.zones, [("2026", "01")]).count()
        assert got[source]["raw_rows"] == raw_n
        assert got[source]["kept_rows"] == kept
        assert got[source]["dropped_rows"] == raw_n - kept


def test_missing_source_fails_and_writes_nothing(spark, lay, scratch):
    path = f"{scratch}/silver"
    with pytest.raises(MissingSourceError):
        build_silver(spark, lay.raw_by_source, lay.zones, ("2030", "01"), path)
    import os
    assert not os.path.exists(path)


def test_partition_with_no_kept_rows_is_emptied(spark, lay, scratch):
    path = f"{scratch}/silver"
    build_silver(spark, lay.raw_by_source, lay.zones, ("2025", "03"), path)
    # the same month again, with every green fare made invalid (made-up change for the test)
    bad_green = lay.green_raw.withColumn("fare_amount", F.lit(-1.0))
    build_silver(spark, {"yellow": lay.yellow_raw, "green": bad_green}, lay.zones, ("2025", "03"), path)
    stored = read_silver(spark, path)
    assert stored.filter(F.col("taxi_type") == "green").count() == 0
    assert stored.filter(F.col("taxi_type") == "yellow").count() > 0


def test_backfill_resumes_after_a_stop(spark, lay, scratch):
    path, progress = f"{scratch}/silver", f"{scratch}/progress"
    periods = [("2025", "01"), ("2025", "02"), ("2025", "03"), ("2025", "04")]
    backfill_silver(spark, lay.raw_by_source, lay.zones, path, periods[:2], periods_per_job=1,
                    progress_path=progress)
    # a stopped writer left part of April behind
    partial = silver_rows(lay.raw_by_source, lay.zones, [periods[3]]).filter(F.col("pickup_hour") < 6)
    partial.write.mode("append").partitionBy("year", "month", "taxi_type").parquet(path)
    audit = backfill_silver(spark, lay.raw_by_source, lay.zones, path, periods, periods_per_job=1,
                            progress_path=progress)
    assert {(r["year"], r["month"]) for r in audit.collect()} == set(periods[2:])
    assert rows(read_silver(spark, path)) == rows(silver_rows(lay.raw_by_source, lay.zones, periods))


def test_registered_table_keeps_padded_months(spark, lay, scratch):
    path = f"{scratch}/silver"
    backfill_silver(spark, lay.raw_by_source, lay.zones, path, [("2025", "01"), ("2025", "10")])
    trips = register_silver_table(spark, "trips_test", path)
    months = sorted(r[0] for r in trips.select("month").distinct().collect())
    assert months == ["01", "10"]
    assert trips.count() == read_silver(spark, path).count()


def test_refresh_of_one_period_equals_full_rebuild(spark, lay, scratch):
    stg = stage_trips(lay.silver())
    gold = f"{scratch}/gold"
    marts_mod.publish_marts(spark, stg, gold)
    out = {r["mart"]: r for r in marts_mod.refresh_mart_period(spark, stg, gold, ("2025", "06")).collect()}
    for name, build in marts_mod.MART_BUILDERS.items():
        full = build(stg)
        in_p = (F.col("year") == "2025") & (F.col("month") == "06")
        table = marts_mod.MART_TABLES[name]
        assert out[table]["period_rows"] == full.filter(in_p).count()
        assert out[table]["other_rows"] == full.filter(~in_p).count()


def test_monthly_refresh_runs_every_stage(spark, sf001):
    import datetime as dt

    from tripflow.plans import jobs

    objects = spark.read.parquet(f"{sf001}/bronze_objects.parquet")
    newest = objects.filter(F.col("key").startswith("year=2025/month=03/")).agg(
        F.max("last_modified")).collect()[0][0]
    as_of = newest + dt.timedelta(hours=1)
    out = {r["stage"]: (r["rows"], r["status"]) for r in
           jobs.monthly_refresh(spark, sf001, ("2025", "03"), as_of).collect()}
    assert list(out) == ["freshness", "landing", "silver", "staging", "marts", "quality", "gold_totals"]
    lay = TripLayers(spark, sf001)
    kept = silver_rows(lay.raw_by_source, lay.zones, [("2025", "03")]).count()
    assert out["silver"] == (kept, "pass")
    assert out["gold_totals"][1] == "pass"
    stale = jobs.monthly_refresh(spark, sf001, ("2025", "03"), as_of + dt.timedelta(hours=30)).collect()
    assert [(r["stage"], r["status"]) for r in stale] == [("freshness", "fail")]


def test_partition_sizes_cover_every_partition(spark, sf001):
    from tripflow.plans import jobs

    out = jobs.silver_partition_sizes(spark, sf001).collect()
    lay = TripLayers(spark, sf001)
    expected = {(r["year"], r["month"], r["taxi_type"]): r["count"]
                for r in lay.silver().groupBy("year", "month", "taxi_type").count().collect()}
    assert {(r["year"], r["month"], r["taxi_type"]): r["rows"] for r in out} == expected
    assert all(r["files"] >= 1 and r["bytes"] > 0 for r in out)


def test_publishing_a_mart_again_replaces_the_table(spark, lay, scratch):
    stg = stage_trips(lay.silver())
    full = marts_mod.fare_analysis(stg)
    one_month = marts_mod.fare_analysis(stg.filter((F.col("year") == "2025") & (F.col("month") == "05")))
    marts_mod.publish_mart(full, "mart_fare_analysis_test", f"{scratch}/a")
    table = marts_mod.publish_mart(one_month, "mart_fare_analysis_test", f"{scratch}/b")
    assert table.count() == one_month.count() < full.count()
    assert spark.table("mart_fare_analysis_test").count() == one_month.count()


def test_period_that_keeps_nothing_writes_empty_partitions(spark, lay, scratch):
    path = f"{scratch}/silver"
    build_silver(spark, lay.raw_by_source, lay.zones, ("2025", "08"), path)
    # every fare made invalid in both sources (made-up change for the test)
    bad = {s: raw.withColumn("fare_amount", F.lit(0.5)) for s, raw in lay.raw_by_source.items()}
    audit = build_silver(spark, bad, lay.zones, ("2025", "08"), path).collect()
    assert all(r["kept_rows"] == 0 and r["raw_rows"] > 0 for r in audit)
    assert read_silver(spark, path).count() == 0
