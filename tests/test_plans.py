"""Physical plans: pushed period filters, broadcast lookups, map-side top-k, no Python UDFs."""

import re

import pytest

from tripflow.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def root(sf001):
    return sf001


def test_period_filter_reaches_both_scans(spark, root):
    text = formatted(jobs.peak_demand_zones(spark, root))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    trip_scans = [line for line in pushed if "EqualTo(year,2026)" in line and "EqualTo(month,01)" in line]
    assert len(trip_scans) == 2


def test_zone_lookups_are_broadcast(spark, root):
    text = formatted(jobs.clean_yellow(spark, root))
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", text, re.M)) == 2
    assert "SortMergeJoin" not in text


def test_dedup_aggregates_before_its_shuffle(spark, root):
    text = formatted(jobs.dedupe_trips(spark, root))
    assert "partial_max(struct(" in text


def test_top_k_is_limited_before_the_window_shuffle(spark, root):
    text = formatted(jobs.peak_demand_zones(spark, root))
    assert text.count("WindowGroupLimit") >= 2


def test_scan_reads_only_needed_columns(spark, root):
    text = formatted(jobs.late_trip_report(spark, root))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and all("fare_amount" not in line for line in read)


@pytest.mark.parametrize("name", [n for n in (
    "peak_demand_zones", "fare_anomalies", "borough_revenue_matrix", "tip_behaviour",
    "payment_method_shift", "zone_fare_zscores", "dedupe_trips", "trip_features", "enrich_zones",
    "clean_green", "stage_trips", "zone_pair_flows", "top_routes_per_borough", "monthly_kpis",
    "zone_revenue_rank", "approx_fare_quantiles", "approx_route_count", "unmatched_zone_ids",
    "duplicate_trip_report", "drop_reason_summary", "ingest_request_periods", "bronze_object_inventory")])
def test_no_python_udfs(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
