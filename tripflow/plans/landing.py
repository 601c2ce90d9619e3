"""Landing: trigger events, the Bronze layout, the landing-store listing and freshness.

* ``request_periods`` resolves each trigger event to the period it asks for.
* ``land_bronze`` copies each source's rows of the requested periods unchanged
  into ``year=Y/month=M/source=S/`` and reports a status per request and source.
* ``object_inventory`` parses the listing of the landing store.
* ``bronze_freshness`` passes or fails periods by the age of their newest file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.tables import Period

LANDING_SOURCES = ("yellow", "green", "fhv")

# year=YYYY/month=MM/source=S/NAME with MM 01-12, S a known source, NAME without '/'.
LAYOUT_PATTERN = r"^year=([0-9]{4})/month=(0[1-9]|1[0-2])/source=(yellow|green|fhv)/([^/]+)$"
PERIOD_PREFIX_PATTERN = r"^year=([^/]*)/month=([^/]*)/"

FRESHNESS_MAX_AGE_HOURS = 26.0
MICROS_PER_HOUR = 3_600_000_000.0


def previous_month(instant: Column) -> tuple[Column, Column]:
    """(year 'YYYY', month 'MM') of the calendar month before an instant's UTC month.

    Computed from epoch seconds, so the session time zone does not matter.
    """
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / F.lit(86400)).cast("int"))
    prev = F.add_months(F.trunc(utc_day, "month"), -1)
    return (F.lpad(F.year(prev).cast("string"), 4, "0"),
            F.lpad(F.month(prev).cast("string"), 2, "0"))


def request_periods(requests: DataFrame) -> DataFrame:
    """(request_id, req_year, req_month, is_default) for each trigger event.

    A JSON object payload with both top-level keys ``year`` and ``month`` asks
    for those values as text; anything else asks for the month before
    ``received_at``.
    """
    # read as the only item of a list, so that text after the object makes it invalid
    items = F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), "array<map<string,string>>",
                        {"allowSingleQuotes": "false"})
    payload = F.when(F.size(items) == 1, items[0])
    explicit = F.coalesce(F.map_contains_key(payload, "year") & F.map_contains_key(payload, "month"),
                          F.lit(False))
    dy, dm = previous_month(F.col("received_at"))
    return requests.select(
        "request_id",
        F.when(explicit, payload["year"]).otherwise(dy).alias("req_year"),
        F.when(explicit, payload["month"]).otherwise(dm).alias("req_month"),
        (~explicit).alias("is_default"),
    )


def land_bronze(spark: SparkSession, periods: DataFrame, sources: dict[str, DataFrame],
                root: str) -> DataFrame:
    """Land every requested period of each source under ``root`` and report per request.

    ``periods`` has request_id, req_year, req_month. For each source the rows
    whose (year, month) text equals a requested period are written unchanged
    with dynamic partition overwrite on (year, month, source), so landing a
    period again replaces only that period's folder of that source. One
    aggregate over the same rows counts them. Returns request_id, source,
    req_year, req_month, status ('success' or 'not_found') and landed_rows.
    """
    # a few months, sent to every task: joined by a shuffle, all rows of a month would meet in one
    wanted = F.broadcast(periods.select(F.col("req_year").alias("year"), F.col("req_month").alias("month")).distinct())
    landed = None
    for source, raw in sources.items():
        rows = raw.join(wanted, ["year", "month"], "left_semi").select(*raw.columns, F.lit(source).alias("source"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "month", "source").parquet(root))
        counted = rows.groupBy("source", "year", "month").agg(F.count(F.lit(1)).alias("n"))
        landed = counted if landed is None else landed.union(counted)
    per_source = periods.select(
        "request_id", "req_year", "req_month",
        F.explode(F.array(*[F.lit(s) for s in sources])).alias("source"))
    joined = per_source.join(
        landed, (per_source.source == landed.source) & (per_source.req_year == landed.year)
        & (per_source.req_month == landed.month), "left")
    n = F.coalesce(landed.n, F.lit(0)).cast("bigint")
    return joined.select(
        "request_id", per_source.source.alias("source"), "req_year", "req_month",
        F.when(n > 0, F.lit("success")).otherwise(F.lit("not_found")).alias("status"),
        F.when(n > 0, n).otherwise(F.lit(0).cast("bigint")).alias("landed_rows"))


def read_landed(spark: SparkSession, root: str, source: str, period: Period,
                schema: T.StructType | None = None) -> DataFrame:
    """Read one landed source and period back, with (year, month) restored from the path.

    With ``schema`` (the source's raw schema, ``year`` and ``month`` included)
    the files are read with it; without, their own schema is used and the
    period columns are added as text.
    """
    y, m = period
    folder = f"{root}/year={y}/month={m}/source={source}"
    if schema is None:
        df = spark.read.parquet(folder)
        return df.withColumns({"year": F.lit(y), "month": F.lit(m)})
    fields = [f for f in schema.fields if f.name != "source"]
    full = T.StructType(fields + [T.StructField("source", T.StringType())])
    return spark.read.schema(full).option("basePath", root).parquet(folder).drop("source")


def landing_totals(status: DataFrame) -> DataFrame:
    """Per request: number of sources landed and not found, and rows landed."""
    return status.groupBy("request_id").agg(
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "not_found").alias("not_found"),
        F.sum("landed_rows").alias("landed_rows"))


def object_inventory(objects: DataFrame) -> DataFrame:
    """One row per listed key with its period and source when it fits the Bronze layout."""
    key = F.col("key")
    fits = F.coalesce(key.rlike(LAYOUT_PATTERN), F.lit(False))

    def part(i: int) -> Column:
        return F.when(fits, F.regexp_extract(key, LAYOUT_PATTERN, i))

    return objects.select(
        "key", part(1).alias("obj_year"), part(2).alias("obj_month"), part(3).alias("source"),
        fits.alias("is_valid"), "size_bytes", "last_modified")


def bronze_freshness(spark: SparkSession, objects: DataFrame, as_of,
                     periods: Sequence[Period] | None = None,
                     max_age_hours: float = FRESHNESS_MAX_AGE_HOURS) -> DataFrame:
    """Pass or fail each period by the age of its newest file at ``as_of``.

    A period's files are keys starting with ``year=Y/month=M/``; they are
    grouped by that prefix (one aggregate over the listing) and joined to the
    requested periods. ``periods`` defaults to every valid period of the listing.
    """
    if periods is None:
        wanted = (object_inventory(objects).filter("is_valid")
                  .select(F.col("obj_year").alias("year"), F.col("obj_month").alias("month"))
                  .distinct())
    else:
        wanted = spark.createDataFrame(sorted(set(periods)), "year string, month string")
    prefix_y = F.regexp_extract("key", PERIOD_PREFIX_PATTERN, 1)
    prefix_m = F.regexp_extract("key", PERIOD_PREFIX_PATTERN, 2)
    per_period = (objects.filter(F.col("key").rlike(PERIOD_PREFIX_PATTERN))
                  .groupBy(prefix_y.alias("year"), prefix_m.alias("month"))
                  .agg(F.count(F.lit(1)).alias("file_count"),
                       F.max("last_modified").alias("newest")))
    as_of_col = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    joined = wanted.join(per_period, ["year", "month"], "left")
    age = (F.unix_micros(as_of_col) - F.unix_micros(F.col("newest"))) / F.lit(MICROS_PER_HOUR)
    file_count = F.coalesce(F.col("file_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "year", "month", file_count.alias("file_count"), "newest", age.alias("age_hours"),
        F.when((file_count > 0) & F.coalesce(age <= max_age_hours, F.lit(False)), F.lit("pass"))
        .otherwise(F.lit("fail")).alias("status"))
