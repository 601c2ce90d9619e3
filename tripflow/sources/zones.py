"""The zone dimension: location id to borough, zone and service zone.

It has one row per id and does not grow with the trips, so Spark sends it to all
executors while it is under its broadcast threshold (see ``tripflow.operators.enrich``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")

ZONE_CSV_SCHEMA = T.StructType([
    T.StructField("LocationID", T.StringType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])


def read_zones(zones: DataFrame) -> DataFrame:
    """Name and type the raw dimension: integer ``location_id``, names unchanged."""
    return zones.select(
        F.col("LocationID").try_cast("int").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def read_zones_csv(spark: SparkSession, path: str) -> DataFrame:
    """The dimension from a header CSV; every field is read as text first.

    ``N/A`` is kept as text (no null value is configured), empty fields become NULL.
    """
    raw = (spark.read.schema(ZONE_CSV_SCHEMA).option("header", True)
           .option("nullValue", "").option("nanValue", "\u0000NaN").csv(path))
    return read_zones(raw)
