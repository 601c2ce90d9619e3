"""Bronze to Silver: typed, deduplicated, validated, feature-enriched, zone-named trips.

The chain per source is typed Bronze -> dedup (one shuffle) -> validation
rules -> features -> two broadcast zone lookups -> the 23 Silver columns.
Yellow and green are typed into one bag before the dedup, so both sources and
any number of landing periods share a single aggregate: the dedup key holds
the source and the period, so nothing is merged across them.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.dedupe import dedupe_trips
from tripflow.operators.enrich import with_zones
from tripflow.operators.features import add_trip_features
from tripflow.operators.validate import keep_valid, label_failures
from tripflow.session import metrics_kept
from tripflow.sources.bronze import TRIP_KEY, typed_bronze, typed_sources
from tripflow.sources.tables import Period, period_filter, sql_text

SILVER_COLUMNS = (
    "taxi_type", "pickup_datetime", "dropoff_datetime", "trip_duration_mins", "trip_distance",
    "PULocationID", "pickup_borough", "pickup_zone", "DOLocationID", "dropoff_borough",
    "dropoff_zone", "passenger_count", "fare_amount", "tip_amount", "total_amount", "tip_pct",
    "payment_type", "pickup_hour", "pickup_day_of_week", "is_weekend", "is_rush_hour",
    "year", "month",
)

PARTITION_COLUMNS = ("year", "month", "taxi_type")

LINEAGE_COLUMNS = ("taxi_type", "year", "month", *TRIP_KEY)


class MissingSourceError(RuntimeError):
    """A landing period lacks rows of a source the Silver build needs."""


def silver_columns(df: DataFrame) -> DataFrame:
    return df.select(*SILVER_COLUMNS)


def clean_typed(typed: DataFrame, zones: DataFrame) -> DataFrame:
    """Typed Bronze of any sources and periods -> Silver rows."""
    kept = keep_valid(dedupe_trips(typed))
    return silver_columns(with_zones(add_trip_features(kept), zones))


def clean_source(raw: DataFrame, source: str, zones: DataFrame,
                 periods: Iterable[Period] | None = None) -> DataFrame:
    """Silver rows of one raw source, for the given landing periods or all of them."""
    return clean_typed(typed_bronze(raw, source, periods), zones)


def clean_yellow(raw_yellow: DataFrame, zones: DataFrame,
                 periods: Iterable[Period] | None = None) -> DataFrame:
    return clean_source(raw_yellow, "yellow", zones, periods)


def clean_green(raw_green: DataFrame, zones: DataFrame,
                periods: Iterable[Period] | None = None) -> DataFrame:
    return clean_source(raw_green, "green", zones, periods)


def silver_rows(raw_by_source: dict[str, DataFrame], zones: DataFrame,
                periods: Iterable[Period] | None = None) -> DataFrame:
    """Silver rows of several sources (a bag union: a trip in two sources stays twice)."""
    return clean_typed(typed_sources(raw_by_source, periods), zones)


def quarantine_labels(raw_by_source: dict[str, DataFrame],
                      periods: Iterable[Period] | None = None) -> DataFrame:
    """Every deduplicated trip with ``reason``, the first rule it fails (NULL when kept)."""
    labelled = label_failures(dedupe_trips(typed_sources(raw_by_source, periods)))
    return labelled.select(*LINEAGE_COLUMNS, "reason")


def drop_reasons(raw_by_source: dict[str, DataFrame],
                 periods: Iterable[Period] | None = None) -> DataFrame:
    """Landed rows per (taxi_type, year, month, reason): kept, duplicate or first failing rule.

    Each deduplicated trip carries its number of copies, so the landed tables are read once.
    """
    labelled = label_failures(dedupe_trips(typed_sources(raw_by_source, periods), copies="_copies"))
    group = ("taxi_type", "year", "month")
    counts = labelled.groupBy(*group, F.coalesce("reason", F.lit("kept")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("_copies") - 1).alias("_more"))
    both = F.array(F.struct("reason", "rows"), F.struct(F.lit("duplicate").alias("reason"), F.col("_more").alias("rows")))
    return (counts.select(*group, F.explode(both).alias("_part")).groupBy(*group, "_part.reason")
            .agg(F.sum("_part.rows").alias("rows")).where("rows > 0"))


def store_rejected(raw_by_source: dict[str, DataFrame], path: str) -> None:
    """Write the trips that cleaning rejects, with all columns and ``reason``, by landing month."""
    labelled = label_failures(dedupe_trips(typed_sources(raw_by_source)))
    labelled.where("reason is not null").write.mode("overwrite").partitionBy("year", "month").parquet(path)


def rejected_summary(rejected: DataFrame, examples: int = 3) -> DataFrame:
    """Rejected trips per source, landing month and reason, with a few trip keys to look at.

    Every task passes on no more than ``examples`` trips of a group, so a rule that rejects
    most rows costs no more than a rare one.
    """
    group = ("taxi_type", "year", "month", "reason")
    turn = F.row_number().over(Window.partitionBy(*group).orderBy(*TRIP_KEY))
    shown = (rejected.select(*group, *TRIP_KEY).withColumn("_turn", turn).where(F.col("_turn") <= examples)
             .groupBy(*group).agg(F.collect_list(F.struct(*TRIP_KEY)).alias("examples")))
    return rejected.groupBy(*group).agg(F.count(F.lit(1)).alias("rows")).join(shown, list(group)).select(*group, "rows", "examples")


# ---------------------------------------------------------------------------
# Writing Silver


def landed_counts(raw_by_source: dict[str, DataFrame],
                  periods: Sequence[Period] | None = None) -> dict[tuple[str, str, str], int]:
    """Raw rows per (year, month, source), from one two-column aggregate per source.

    The result has one entry per landed period and source, a summary bounded
    by the number of months, so it is collected to the driver.
    """
    out: dict[tuple[str, str, str], int] = {}
    for source, raw in raw_by_source.items():
        rows = raw.filter(period_filter(periods)) if periods is not None else raw
        for r in rows.groupBy("year", "month").count().collect():
            out[(r["year"], r["month"], source)] = int(r["count"])
    return out


def check_sources_present(counts: dict[tuple[str, str, str], int], sources: Sequence[str],
                          periods: Sequence[Period]) -> None:
    """Fail clearly when a period has no landed rows of some source; nothing is written then."""
    missing = [f"{s} {y}-{m}" for (y, m) in sorted(set(periods)) for s in sources
               if counts.get((y, m, s), 0) == 0]
    if missing:
        raise MissingSourceError("no landed rows for: " + ", ".join(missing))


def all_landed_periods(raw_by_source: dict[str, DataFrame]) -> list[Period]:
    """Every distinct (year, month) landed in any of the sources, sorted."""
    return sorted({(y, m) for (y, m, _) in landed_counts(raw_by_source)})


def write_silver(spark: SparkSession, raw_by_source: dict[str, DataFrame], zones: DataFrame,
                 periods: Sequence[Period], path: str,
                 counts: dict[tuple[str, str, str], int] | None = None) -> DataFrame:
    """Build Silver for ``periods`` in one job and replace exactly their partitions.

    Fails before writing anything when a period lacks rows of a source.
    Returns the row audit: raw, kept and dropped rows per (period, source).
    """
    periods = sorted(set(periods))
    if counts is None:
        counts = landed_counts(raw_by_source, periods)
    check_sources_present(counts, list(raw_by_source), periods)
    combos = [(y, m, s) for (y, m) in periods for s in raw_by_source]
    raw_rows = {c: counts.get(c, 0) for c in combos}
    return write_typed_silver(spark, typed_sources(raw_by_source, periods), zones, combos, path,
                              raw_rows)


def write_typed_silver(spark: SparkSession, typed: DataFrame, zones: DataFrame,
                       partitions: Sequence[tuple[str, str, str]], path: str,
                       raw_rows: dict[tuple[str, str, str], int] | None = None,
                       with_audit: bool = True) -> DataFrame | None:
    """Clean typed Bronze rows and replace the listed (year, month, taxi_type) partitions.

    Written as Parquet partitioned by year, month, taxi_type with dynamic
    partition overwrite, so partitions of other periods stay as they were; a
    rebalance before the write splits a large month into evenly sized files.
    A listed partition that keeps no rows would leave an older partition in
    place under dynamic overwrite, so it is replaced with an empty write.

    Which partitions received rows is an observed metric of the write. Such
    metrics may be counted twice when Spark recomputes a stage after losing
    an executor, so they only decide "some rows or none"; the audit's kept
    counts are read back from the partitions this write replaced.
    """
    fields = ", ".join(
        f"'p{i}', count_if(year = {sql_text(y)} AND month = {sql_text(m)} "
        f"AND taxi_type = {sql_text(s)})" for i, (y, m, s) in enumerate(partitions))
    kept_obs = Observation()
    silver = clean_typed(typed, zones).observe(kept_obs, F.expr(f"named_struct({fields})").alias("kept"))
    with metrics_kept(spark):
        (silver.hint("rebalance", *PARTITION_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITION_COLUMNS).parquet(path))
        seen = kept_obs.get["kept"]
    written = [p for i, p in enumerate(partitions) if int(seen[f"p{i}"] or 0) > 0]
    for y, m, s in partitions:
        if (y, m, s) not in written:
            _replace_with_empty(spark, path, y, m, s)
    if not with_audit:
        return None

    from tripflow.sources.silver_store import read_silver
    kept_counts: dict[tuple[str, str, str], int] = {}
    if written:
        stored = read_silver(spark, path).filter(F.expr(" OR ".join(
            f"(year = {sql_text(y)} AND month = {sql_text(m)} AND taxi_type = {sql_text(s)})"
            for y, m, s in written)))
        for r in stored.groupBy("year", "month", "taxi_type").count().collect():
            kept_counts[(r["year"], r["month"], r["taxi_type"])] = int(r["count"])
    if raw_rows is None:
        raw_rows = {(r["year"], r["month"], r["taxi_type"]): int(r["count"]) for r in
                    typed.groupBy("year", "month", "taxi_type").count().collect()}
    audit = []
    for y, m, s in partitions:
        raw_n = int(raw_rows.get((y, m, s), 0))
        kept_n = kept_counts.get((y, m, s), 0)
        audit.append((y, m, s, raw_n, kept_n, raw_n - kept_n))
    return spark.createDataFrame(
        audit, "year string, month string, taxi_type string, raw_rows bigint, "
               "kept_rows bigint, dropped_rows bigint")


def _replace_with_empty(spark: SparkSession, path: str, y: str, m: str, s: str) -> None:
    from tripflow.sources.silver_store import silver_schema
    empty = spark.createDataFrame([], silver_schema(partitioned=True))
    empty.write.mode("overwrite").parquet(f"{path}/year={y}/month={m}/taxi_type={s}")


def build_silver(spark: SparkSession, raw_by_source: dict[str, DataFrame], zones: DataFrame,
                 period: Period, path: str) -> DataFrame:
    """Build and write one landing period; returns the row audit of that build."""
    return write_silver(spark, raw_by_source, zones, [period], path)


def backfill_silver(spark: SparkSession, raw_by_source: dict[str, DataFrame], zones: DataFrame,
                    path: str, periods: Sequence[Period] | None = None,
                    periods_per_job: int | None = None, progress_path: str | None = None) -> DataFrame:
    """Build Silver for many landing periods; by default all landed ones in one job.

    With ``periods_per_job`` the periods are written in groups, and each
    finished group is recorded under ``progress_path``. Running again with the same periods
    skips recorded groups and rebuilds the rest, replacing any partition a
    stopped run left half written. Returns the row audit of the periods built.
    """
    from tripflow.sources.silver_store import completed_periods, record_completed

    counts = landed_counts(raw_by_source)
    if periods is None:
        periods = sorted({(y, m) for (y, m, _) in counts})
    periods = sorted(set(periods))
    check_sources_present(counts, list(raw_by_source), periods)
    done = set(completed_periods(spark, progress_path)) if progress_path else set()
    todo = [p for p in periods if p not in done]
    size = periods_per_job or max(len(todo), 1)
    audits = []
    for i in range(0, len(todo), size):
        group = todo[i:i + size]
        audits.append(write_silver(spark, raw_by_source, zones, group, path, counts))
        if progress_path:
            record_completed(spark, progress_path, group)
    if not audits:
        return spark.createDataFrame(
            [], "year string, month string, taxi_type string, raw_rows bigint, "
                "kept_rows bigint, dropped_rows bigint")
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out
