"""Sources and sinks: zone CSV, CSV export round trip, landing-folder listing (made-up files)."""

import datetime as dt
import os

import pytest

from tripflow.plans import checks, landing
from tripflow.plans.context import TripLayers
from tripflow.plans.jobs import analytics_results
from tripflow.sources.export import export_csv, read_csv_export
from tripflow.sources.listing import landing_listing
from tripflow.sources.zones import read_zones_csv


def test_zone_csv_keeps_text(spark, scratch):
    path = f"{scratch}/zones.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n'
                '2,Queens,Jamaica Bay,Boro Zone\n3,Queens,Jamaica Bay,Boro Zone\n'
                '4,Bronx,Allerton/Pelham Gardens,Boro Zone\n5,Manhattan,Café Row,Yellow Zone\n'
                '264,Unknown,,N/A\n265,N/A,Outside of NYC,N/A\n')
    rows = {r["location_id"]: r for r in read_zones_csv(spark, path).collect()}
    assert rows[5]["zone"] == "Café Row"
    assert rows[264]["zone"] is None and rows[264]["service_zone"] == "N/A"
    assert rows[265]["borough"] == "N/A"
    assert rows[2]["zone"] == rows[3]["zone"]


def test_export_round_trip(spark, sf001, scratch):
    lay = TripLayers(spark, sf001)
    for name, df in analytics_results(lay).items():
        path = f"{scratch}/{name}"
        n = export_csv(df, path)
        with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as f:
            assert f.readline().strip().split(",") == df.columns
        back = read_csv_export(spark, path, df.schema)
        assert n == back.count() == df.count()
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
        assert export_csv(df, path) == n


def test_landing_listing_feeds_freshness(spark, sf001, scratch):
    root = f"{scratch}/bronze"
    y = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    periods = spark.createDataFrame([(1, "2026", "01")], "request_id bigint, req_year string, req_month string")
    landing.land_bronze(spark, periods, {"yellow": y}, root)
    listing = landing_listing(spark, root)
    inv = landing.object_inventory(listing).filter("is_valid").collect()
    assert inv and all(r["obj_year"] == "2026" and r["source"] == "yellow" for r in inv)
    now = dt.datetime.now(dt.timezone.utc)
    fresh = landing.bronze_freshness(spark, listing, now, [("2026", "01")]).collect()[0]
    assert fresh["status"] == "pass" and fresh["file_count"] >= 1


def test_quality_gate_raises_on_failure(spark):
    report = spark.createDataFrame([("stg_trips", "tip_violations", None, 3, "fail")],
                                   "model string, test_name string, column_name string, failures bigint, status string")
    with pytest.raises(checks.QualityCheckError):
        checks.enforce(report)
