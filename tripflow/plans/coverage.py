"""What has landed: how files store each month, and how far each month got."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.plans.landing import LANDING_SOURCES, object_inventory, request_periods

STAGES = ("requests", "files", "landed_rows", "silver_rows")


def schema_drift(tables: dict[str, Sequence[DataFrame]]) -> DataFrame:
    """The columns of each source's landed months, as their files spell and type them.

    ``drifts`` tells whether any other month of the source lacks the column or stores it
    otherwise. Names and types come from the stored schemas; of the rows only the landing
    period is read.
    """
    def described(source: str, raw: DataFrame) -> DataFrame:
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("stored_type"))
                   for f in raw.schema if f.name.lower() not in ("year", "month")]
        return (raw.select("year", "month").distinct()
                .select(F.lit(source).alias("source"), "year", "month", F.explode(F.array(*columns)).alias("_column"))
                .select("source", "year", "month", "_column.*"))

    found = reduce(DataFrame.unionByName, [described(s, raw) for s, raws in tables.items() for raw in raws]).distinct()
    month, way = F.struct("year", "month"), F.struct("column_name", "stored_type")
    months = found.groupBy("source").agg(F.count_distinct(month).alias("_months"))
    columns = found.groupBy("source", F.lower("column_name").alias("_name")).agg(
        F.count_distinct(month).alias("_held"), F.count_distinct(way).alias("_ways"))
    return (found.withColumn("_name", F.lower("column_name")).join(columns, ["source", "_name"]).join(months, "source")
            .select("source", "year", "month", "column_name", "stored_type",
                    ((F.col("_ways") > 1) | (F.col("_held") < F.col("_months"))).alias("drifts")))


def landing_gaps(requests: DataFrame, objects: DataFrame, raw: dict[str, DataFrame], silver: DataFrame) -> DataFrame:
    """How far each source's month got: requests, files, landed rows and Silver rows.

    A month found at any stage has a row for every source. Requests ask for all sources
    at once; for-hire trips have no Silver, so theirs is NULL. Each stage is counted before
    the stages meet.
    """
    files = object_inventory(objects).where("is_valid").select("source", F.col("obj_year").alias("year"), F.col("obj_month").alias("month"))
    asked = request_periods(requests).select(F.lit(None).cast("string").alias("source"), F.col("req_year").alias("year"), F.col("req_month").alias("month"))
    landed = reduce(DataFrame.unionByName, [rows.select(F.lit(s).alias("source"), "year", "month") for s, rows in raw.items()])
    cleaned = silver.select(F.col("taxi_type").alias("source"), "year", "month")
    counts = reduce(DataFrame.unionByName, [
        rows.groupBy("source", "year", "month").agg(F.count("*").alias("n")).withColumn("stage", F.lit(stage))
        for stage, rows in zip(STAGES, (asked, files, landed, cleaned))])
    every = counts.where("year is not null and month is not null").withColumn("_source", F.explode(F.array(*map(F.lit, LANDING_SOURCES))))
    own = F.col("source").isNull() | (F.col("source") == F.col("_source"))
    sums = every.groupBy(F.col("_source").alias("source"), "year", "month").agg(
        *(F.sum(F.when(own & (F.col("stage") == s), F.col("n")).otherwise(0)).alias(s) for s in STAGES))
    hired = F.col("source") == "fhv"
    done = (F.col("files") > 0) & (F.col("landed_rows") > 0) & (hired | (F.col("silver_rows") > 0))
    return sums.select("source", "year", "month", "requests", "files", "landed_rows",
                       F.when(~hired, F.col("silver_rows")).alias("silver_rows"), done.alias("complete"))
