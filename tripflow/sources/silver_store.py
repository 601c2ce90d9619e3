"""Reading the written Silver folder, registering it by name, and backfill progress."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.tables import Period

_SILVER_FIELDS = (
    ("taxi_type", T.StringType()),
    ("pickup_datetime", T.TimestampNTZType()),
    ("dropoff_datetime", T.TimestampNTZType()),
    ("trip_duration_mins", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("PULocationID", T.IntegerType()),
    ("pickup_borough", T.StringType()),
    ("pickup_zone", T.StringType()),
    ("DOLocationID", T.IntegerType()),
    ("dropoff_borough", T.StringType()),
    ("dropoff_zone", T.StringType()),
    ("passenger_count", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("tip_pct", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("pickup_hour", T.IntegerType()),
    ("pickup_day_of_week", T.IntegerType()),
    ("is_weekend", T.BooleanType()),
    ("is_rush_hour", T.BooleanType()),
    ("year", T.StringType()),
    ("month", T.StringType()),
)
PARTITION_COLUMNS = ("year", "month", "taxi_type")


def silver_schema(partitioned: bool = False) -> T.StructType:
    """Silver's schema; ``partitioned`` gives the in-file columns (no partition columns)."""
    fields = [T.StructField(n, t) for n, t in _SILVER_FIELDS
              if not (partitioned and n in PARTITION_COLUMNS)]
    return T.StructType(fields)


def table_schema() -> T.StructType:
    """File columns followed by the partition columns, as a partitioned table stores them."""
    data = [T.StructField(n, t) for n, t in _SILVER_FIELDS if n not in PARTITION_COLUMNS]
    parts = [T.StructField(n, T.StringType()) for n in PARTITION_COLUMNS]
    return T.StructType(data + parts)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read the Silver folder with an explicit schema, so ``month=01`` stays ``'01'``."""
    df = spark.read.schema(table_schema()).option("basePath", path).parquet(path)
    return df.select(*[n for n, _ in _SILVER_FIELDS])


def register_silver_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register ``name`` over the Silver folder and discover every partition.

    Partition columns are declared as text, so discovered values keep their
    zero padding. Returns the table.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema().fields)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name)


def record_completed(spark: SparkSession, progress_path: str, periods: Iterable[Period]) -> None:
    """Append finished periods to the backfill progress log (a small JSON folder)."""
    rows = [(y, m) for y, m in periods]
    (spark.createDataFrame(rows, "year string, month string").coalesce(1)
     .write.mode("append").json(progress_path))


def completed_periods(spark: SparkSession, progress_path: str) -> list[Period]:
    """Periods recorded as finished; none when the log does not exist yet."""
    try:
        df = spark.read.schema("year string, month string").json(progress_path)
        return sorted({(r[0], r[1]) for r in df.distinct().collect()})
    except AnalysisException:
        return []


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows per (year, month, taxi_type) partition."""
    return (df.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("trip_count"))
            .select(*PARTITION_COLUMNS, "trip_count"))


def partition_file_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Files and bytes per (year, month, taxi_type) partition of a written Silver folder.

    Lists the Parquet files with Spark's ``binaryFile`` source, selecting only
    path and length so file contents are never read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path", "length"))
    pattern = r"/year=([^/]+)/month=([^/]+)/taxi_type=([^/]+)/[^/]+$"
    parts = files.select(
        F.regexp_extract("path", pattern, 1).alias("year"),
        F.regexp_extract("path", pattern, 2).alias("month"),
        F.regexp_extract("path", pattern, 3).alias("taxi_type"), "length")
    return (parts.filter(F.col("year") != "")
            .groupBy(*PARTITION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")))
