"""Catching up, landing reports and the quarantine summary, against full rebuilds and plain SQL."""

import pytest
from pyspark.sql import functions as F

from tripflow.plans import jobs
from tripflow.plans.catch_up import catch_up, typed_tables
from tripflow.plans.marts import MART_BUILDERS, MART_TABLES
from tripflow.plans.silver import clean_typed
from tripflow.plans.staging import stage_trips
from tripflow.sources.silver_store import partition_file_sizes, read_silver
from tripflow.sources.tables import landed_tables, read_table
from tripflow.sources.zones import read_zones


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_runs_after_a_gap_equal_a_full_rebuild(spark, sf0001, scratch):
    seen = F.concat_ws("-", "year", "month")
    landed = {s: [t.where(seen.isin("2023-05", "2024-02", "2025-03", "2025-04")) for t in own]
              for s, own in landed_tables(spark, sf0001, "yellow", "green").items()}
    landed["green"] = [t.where("month <> '04'") for t in landed["green"]]
    zones = read_zones(read_table(spark, sf0001, "taxi_zones"))
    first = catch_up(spark, {s: [t.where("year < '2025'") for t in own] for s, own in landed.items()}, zones, scratch).collect()
    assert {(r["year"], r["month"], r["added"]) for r in first} == {("2023", "05", True), ("2024", "02", True)}
    before = rows(partition_file_sizes(spark, f"{scratch}/silver"))
    second = catch_up(spark, landed, zones, scratch).collect()
    assert {(r["year"], r["month"]) for r in second if r["added"]} == {("2025", "03")}
    assert set(before) < set(rows(partition_file_sizes(spark, f"{scratch}/silver")))
    assert not any(r["added"] for r in catch_up(spark, landed, zones, scratch).collect())
    whole = clean_typed(typed_tables(landed), zones).where("month <> '04'")
    assert rows(read_silver(spark, f"{scratch}/silver")) == rows(whole)
    for name, build in MART_BUILDERS.items():
        mart = build(stage_trips(whole))
        assert rows(spark.read.schema(mart.schema).parquet(f"{scratch}/gold/{MART_TABLES[name]}").select(*mart.columns)) == rows(mart)
        assert sum(r["row_count"] for r in second if r["table_name"] == MART_TABLES[name]) == mart.count()


def test_schema_drift_comes_from_stored_schemas(spark, sf0001):
    got = {(r["source"], r["year"], r["column_name"]): (r["stored_type"], r["drifts"]) for r in jobs.schema_drift_report(spark, sf0001).collect()}
    assert got["yellow", "2023", "airport_fee"] == ("double", True)
    assert got["yellow", "2024", "ratecodeid"] == ("bigint", True)
    assert got["green", "2023", "Lpep_dropoff_datetime"] == ("timestamp_ntz", True)
    assert got["yellow", "2025", "fare_amount"] == ("double", False)
    assert not any(drifts for (source, *_), (_, drifts) in got.items() if source == "fhv")


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_landing_gaps_and_quarantine_agree_with_other_reports(spark, request, folder):
    root = request.getfixturevalue(folder)
    gaps = {(r["source"], r["year"], r["month"]): r for r in jobs.landing_gaps(spark, root).collect()}
    months = {key[1:] for key in gaps}
    assert len(gaps) == 3 * len(months)
    reasons = {tuple(r)[:4]: r["rows"] for r in jobs.drop_reason_summary(spark, root).collect()}
    for (source, *month), r in gaps.items():
        own = {k[3]: n for k, n in reasons.items() if k[:3] == (source, *month)}
        assert source == "fhv" or (r["landed_rows"], r["silver_rows"]) == (sum(own.values()), own.get("kept", 0))
        assert source != "fhv" or r["silver_rows"] is None
    asked = jobs.ingest_request_periods(spark, root).groupBy("req_year", "req_month").count().collect()
    assert {tuple(r) for r in asked if None not in r} == {(y, m, gaps["fhv", y, m]["requests"]) for y, m in months if gaps["fhv", y, m]["requests"]}
    rejected = jobs.quarantine_summary(spark, root).collect()
    assert {tuple(r)[:4]: r["rows"] for r in rejected} == {k: n for k, n in reasons.items() if k[3] not in ("kept", "duplicate")}
    assert all(len({str(e) for e in r["examples"]}) == min(3, r["rows"]) for r in rejected)
