"""Trigger events, landing, the listing inventory and Bronze freshness (made-up inputs)."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tripflow.plans import landing

UTC = dt.timezone.utc


def test_request_periods(spark):
    rows = [
        (1, dt.datetime(2026, 3, 5, 10, 0, tzinfo=UTC), '{"year": "2026", "month": "03"}'),
        (2, dt.datetime(2026, 1, 1, 0, 30, tzinfo=UTC), "{}"),
        (3, dt.datetime(2026, 3, 5, tzinfo=UTC), '{"year": "2025"}'),
        (4, dt.datetime(2026, 3, 5, tzinfo=UTC), '{"month": "3", "note": {"a": 1}, "year": "2025"}'),
        (5, dt.datetime(2026, 3, 5, tzinfo=UTC), "not json"),
        (6, dt.datetime(2026, 3, 5, tzinfo=UTC), '{"Year": "2025", "Month": "01"}'),
        (7, dt.datetime(2026, 3, 5, tzinfo=UTC), '[1, 2]'),
    ]
    req = spark.createDataFrame(rows, "request_id bigint, received_at timestamp, payload string")
    got = {r["request_id"]: (r["req_year"], r["req_month"], r["is_default"])
           for r in landing.request_periods(req).collect()}
    assert got[1] == ("2026", "03", False)
    assert got[2] == ("2025", "12", True)
    assert got[3] == ("2026", "02", True)
    assert got[4] == ("2025", "3", False)
    assert got[5] == ("2026", "02", True)
    assert got[6] == ("2026", "02", True)
    assert got[7] == ("2026", "02", True)


def test_many_tasks_land_the_rows_of_one_month(spark, scratch):
    spark.range(0, 4000, 1, 4).selectExpr("id", "'2026' as year", "'01' as month").write.parquet(f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw").repartition(4)
    periods = spark.createDataFrame([(1, "2026", "01")], "request_id bigint, req_year string, req_month string")
    status = landing.land_bronze(spark, periods, {"yellow": raw}, f"{scratch}/bronze").first()
    files = [f for f in os.listdir(f"{scratch}/bronze/year=2026/month=01/source=yellow") if f.endswith(".parquet")]
    assert status["landed_rows"] == 4000 and len(files) == 4


def test_land_bronze_success_and_not_found(spark, sf001, scratch):
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    green = spark.read.parquet(f"{sf001}/green_trips.parquet")
    fhv = spark.read.parquet(f"{sf001}/fhv_trips.parquet")
    periods = spark.createDataFrame([(1, "2026", "01"), (2, "2030", "01"), (3, "2025", "3")],
                                    "request_id bigint, req_year string, req_month string")
    root = f"{scratch}/bronze"
    status = landing.land_bronze(spark, periods, {"yellow": yellow, "green": green, "fhv": fhv}, root)
    got = {(r["request_id"], r["source"]): (r["status"], r["landed_rows"]) for r in status.collect()}
    jan = (F.col("year") == "2026") & (F.col("month") == "01")
    assert got[(1, "yellow")] == ("success", yellow.filter(jan).count())
    assert got[(1, "fhv")] == ("success", fhv.filter(jan).count())
    assert got[(2, "green")] == ("not_found", 0)
    assert got[(3, "yellow")] == ("not_found", 0)
    back = landing.read_landed(spark, root, "yellow", ("2026", "01"), yellow.schema)
    assert sorted(map(tuple, back.select(*yellow.columns).collect()), key=str) == \
        sorted(map(tuple, yellow.filter(jan).collect()), key=str)
    assert os.path.isdir(f"{root}/year=2026/month=01/source=green")
    totals = landing.landing_totals(status).filter("request_id = 2").collect()[0]
    assert (totals["successes"], totals["not_found"]) == (0, 3)


def test_object_inventory(spark):
    keys = ["year=2025/month=03/source=yellow/data-1.parquet", "year=2025/month=3/source=yellow/a.parquet",
            "reference/zones.csv", "year=2026/month=01/source=yellow/", "year=2025/month=13/source=green/x",
            "year=2025/month=01/source=Yellow/x", "year=2025/month=01/source=fhv/sub/x"]
    rows = [(k, 10, dt.datetime(2025, 4, 1, tzinfo=UTC), "STANDARD") for k in keys]
    objs = spark.createDataFrame(rows, "key string, size_bytes bigint, last_modified timestamp, storage_class string")
    got = {r["key"]: (r["obj_year"], r["obj_month"], r["source"], r["is_valid"])
           for r in landing.object_inventory(objs).collect()}
    assert got[keys[0]] == ("2025", "03", "yellow", True)
    for k in keys[1:]:
        assert got[k] == (None, None, None, False)


def test_bronze_freshness_boundaries(spark):
    as_of = dt.datetime(2025, 5, 2, 12, 0, 0, tzinfo=UTC)
    rows = [("year=2025/month=01/source=yellow/a", as_of - dt.timedelta(hours=26)),
            ("year=2025/month=02/source=green/a", as_of - dt.timedelta(hours=26, seconds=1)),
            ("year=2025/month=04/source=fhv/a", as_of + dt.timedelta(hours=3))]
    objs = spark.createDataFrame([(k, 1, t, "STANDARD") for k, t in rows],
                                 "key string, size_bytes bigint, last_modified timestamp, storage_class string")
    periods = [("2025", "01"), ("2025", "02"), ("2025", "03"), ("2025", "04"), ("2025", "01")]
    got = {(r["year"], r["month"]): (r["file_count"], r["status"])
           for r in landing.bronze_freshness(spark, objs, as_of, periods).collect()}
    assert got == {("2025", "01"): (1, "pass"), ("2025", "02"): (1, "fail"),
                   ("2025", "03"): (0, "fail"), ("2025", "04"): (1, "pass")}


def test_landing_again_replaces_only_that_period(spark, sf001, scratch):
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    root = f"{scratch}/bronze"
    both = spark.createDataFrame([(1, "2025", "01"), (2, "2025", "02")],
                                 "request_id bigint, req_year string, req_month string")
    landing.land_bronze(spark, both, {"yellow": yellow}, root)
    feb_before = landing.read_landed(spark, root, "yellow", ("2025", "02"), yellow.schema).count()
    # the January file shrinks before it is landed again (made-up change for the test)
    fewer = yellow.filter(F.col("fare_amount") > 10)
    jan = spark.createDataFrame([(3, "2025", "01")], "request_id bigint, req_year string, req_month string")
    status = landing.land_bronze(spark, jan, {"yellow": fewer}, root).collect()[0]
    jan_fewer = fewer.filter((F.col("year") == "2025") & (F.col("month") == "01")).count()
    assert status["landed_rows"] == jan_fewer
    assert landing.read_landed(spark, root, "yellow", ("2025", "01"), yellow.schema).count() == jan_fewer
    assert landing.read_landed(spark, root, "yellow", ("2025", "02"), yellow.schema).count() == feb_before


def test_read_landed_without_schema(spark, sf001, scratch):
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    root = f"{scratch}/bronze"
    req = spark.createDataFrame([(1, "2025", "07")], "request_id bigint, req_year string, req_month string")
    landing.land_bronze(spark, req, {"yellow": yellow}, root)
    back = landing.read_landed(spark, root, "yellow", ("2025", "07"))
    assert set(back.columns) == set(yellow.columns)
    assert {r[0] for r in back.select("month").distinct().collect()} == {"07"}
    assert back.count() == yellow.filter("year = '2025' AND month = '07'").count()
