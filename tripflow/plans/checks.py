"""The 27 declared data checks, the row-rule violations, freshness and Gold totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trip import OTHER_PAYMENT, PAYMENT_LABELS, payment_label
from tripflow.operators.quality import (Check, accepted_values, expression, not_null, run_checks,
                                        status)
from tripflow.plans.marts import MART_TABLES

STAGING_MODEL = "stg_trips"
TAXI_TYPES = ("yellow", "green")
ACCEPTED_PAYMENT_CODES = (1, 2, 3, 4, 5, 6)
PAYMENT_LABEL_VALUES = (*PAYMENT_LABELS.values(), OTHER_PAYMENT)

FRESHNESS_WARN_HOURS = 25.0
FRESHNESS_ERROR_HOURS = 48.0


def staging_checks() -> list[Check]:
    return [
        not_null("taxi_type"),
        accepted_values("taxi_type", TAXI_TYPES),
        not_null("pickup_datetime"),
        not_null("fare_amount"),
        expression("fare_amount", F.col("fare_amount") >= 3.0),
        not_null("trip_distance_miles"),
        expression("trip_distance_miles", F.col("trip_distance_miles") > 0),
        not_null("pickup_location_id"),
        expression("pickup_location_id", F.col("pickup_location_id").between(1, 263)),
        accepted_values("payment_type", ACCEPTED_PAYMENT_CODES),
    ]


def mart_checks() -> dict[str, list[Check]]:
    return {
        "zone_hourly_demand": [
            not_null("trip_count"), expression("trip_count", F.col("trip_count") > 0),
            not_null("avg_fare"), expression("avg_fare", F.col("avg_fare") >= 3.0),
            not_null("pickup_hour"), expression("pickup_hour", F.col("pickup_hour").between(0, 23)),
        ],
        "fare_analysis": [
            expression("avg_tip_pct", F.col("avg_tip_pct") >= 0),
            expression("pct_trips_with_tip", F.col("pct_trips_with_tip").between(0, 100)),
        ],
        "payment_trends": [
            not_null("payment_label"),
            accepted_values("payment_label", PAYMENT_LABEL_VALUES),
            expression("payment_share_pct", F.col("payment_share_pct").between(0, 100)),
        ],
        "borough_comparison": [
            not_null("trip_count"), expression("trip_count", F.col("trip_count") > 0),
            not_null("is_cross_borough"),
        ],
    }


def staging_column_tests(stg: DataFrame) -> DataFrame:
    return run_checks(stg, staging_checks(), STAGING_MODEL).select(
        "test_name", "column_name", "failures", "status")


def mart_column_tests(marts: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, checks in mart_checks().items():
        part = run_checks(marts[name], checks, MART_TABLES[name])
        out = part if out is None else out.unionByName(part)
    return out.select(F.col("model").alias("mart"), "test_name", "column_name", "failures", "status")


# Row rules: each returns the failing staging rows.

def min_fare_violations(stg: DataFrame) -> DataFrame:
    return stg.filter(F.col("taxi_type").isin(*TAXI_TYPES) & (F.col("fare_amount") < 3))


def duration_violations(stg: DataFrame) -> DataFrame:
    return stg.filter((F.col("trip_duration_mins") < 1) | (F.col("trip_duration_mins") > 240))


def tip_violations(stg: DataFrame) -> DataFrame:
    return stg.filter(F.col("tip_pct") < 0)


def _row_rule_predicates() -> dict[str, Column]:
    return {
        "min_fare_violations": F.col("taxi_type").isin(*TAXI_TYPES) & (F.col("fare_amount") < 3),
        "duration_violations": (F.col("trip_duration_mins") < 1) | (F.col("trip_duration_mins") > 240),
        "tip_violations": F.col("tip_pct") < 0,
    }


def quality_report(stg: DataFrame, marts: dict[str, DataFrame]) -> DataFrame:
    """All 27 checks: 10 on staging, 14 on the marts, 3 row rules on staging.

    Staging is scanned once for its 10 column tests and 3 row rules together.
    """
    stg_checks = staging_checks()
    rules = _row_rule_predicates()
    counts = stg.agg(*[F.count_if(c.failing).alias(f"c{i}") for i, c in enumerate(stg_checks)],
                     *[F.count_if(p).alias(f"r_{n}") for n, p in rules.items()])
    entries = [F.struct(F.lit(c.name).alias("test_name"), F.lit(c.column).alias("column_name"),
                        F.col(f"c{i}").cast("bigint").alias("failures"))
               for i, c in enumerate(stg_checks)]
    entries += [F.struct(F.lit(n).alias("test_name"), F.lit(None).cast("string").alias("column_name"),
                         F.col(f"r_{n}").cast("bigint").alias("failures")) for n in rules]
    staged = counts.select(F.explode(F.array(*entries)).alias("r")).select(
        F.lit(STAGING_MODEL).alias("model"), "r.*")
    staged = staged.withColumn("status", status(F.col("failures")))
    mart_part = mart_column_tests(marts).withColumnRenamed("mart", "model")
    return staged.unionByName(mart_part)


class QualityCheckError(RuntimeError):
    """Raised by ``enforce`` when a data check fails."""


def enforce(report: DataFrame) -> DataFrame:
    """Fail the run when any check of ``report`` failed; otherwise return it."""
    failing = [f"{r['model']}.{r['test_name']} ({r['failures']})"
               for r in report.filter(F.col("status") == "fail").collect()]
    if failing:
        raise QualityCheckError("failing checks: " + ", ".join(failing))
    return report


def failed_checks(report: DataFrame) -> int:
    """Number of failing checks of a report (a 27-row summary)."""
    return report.filter(F.col("status") == "fail").count()


def table_freshness(stg: DataFrame, as_of) -> DataFrame:
    """Age of the newest staged pickup at ``as_of``: pass, warn after 25 h, error after 48 h."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    latest = stg.agg(F.max("pickup_datetime").alias("latest"))
    age = F.timestamp_diff("MICROSECOND", F.col("latest"), as_of_col) / F.lit(3_600_000_000.0)
    return latest.select(
        "latest", age.alias("age_hours"),
        F.when(F.col("latest").isNull() | (age > FRESHNESS_ERROR_HOURS), F.lit("error"))
        .when(age > FRESHNESS_WARN_HOURS, F.lit("warn")).otherwise(F.lit("pass")).alias("status"))


def gold_totals(m1: DataFrame, stg: DataFrame, period: tuple[str, str]) -> DataFrame:
    """Demand-mart row count and trip total for a period, checked against staging rows.

    Both sides are reduced in one aggregate over their union, so no join is needed.
    """
    y, m = period
    in_period = (F.col("year") == y) & (F.col("month") == m)
    mart_rows = m1.filter(in_period).select(
        F.lit(1).alias("is_mart"), F.col("trip_count").cast("bigint").alias("trips"),
        F.lit(0).alias("is_stg"))
    stg_rows = stg.filter(in_period).select(
        F.lit(0).alias("is_mart"), F.lit(None).cast("bigint").alias("trips"), F.lit(1).alias("is_stg"))
    totals = mart_rows.unionByName(stg_rows).agg(
        F.coalesce(F.sum("is_mart"), F.lit(0)).cast("bigint").alias("row_count"),
        F.sum("trips").cast("bigint").alias("total_trips"),
        F.coalesce(F.sum("is_stg"), F.lit(0)).cast("bigint").alias("staging_rows"))
    return totals.select(
        "row_count", "total_trips", "staging_rows",
        (F.coalesce(F.col("total_trips"), F.lit(0)) == F.col("staging_rows")).alias("matches"))


def payment_codes(stg: DataFrame) -> DataFrame:
    """Payment codes in staging with label, trips and whether the code is accepted."""
    counts = stg.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trip_count"))
    code = F.col("payment_type")
    return counts.select(
        "payment_type", payment_label(code).alias("payment_label"), "trip_count",
        (code.isNull() | code.isin(*ACCEPTED_PAYMENT_CODES)).alias("accepted"))
