"""A listing of a landing folder in the shape of the landing-store inventory.

Uses Spark's ``binaryFile`` source with only its path, length and
modification-time columns selected, so file contents are never read. The
result has ``key`` (path relative to the root), ``size_bytes``,
``last_modified`` and ``storage_class`` and can feed the inventory and the
freshness check directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landing_listing(spark: SparkSession, root: str, storage_class: str = "STANDARD") -> DataFrame:
    base = root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(base).select("path", "length", "modificationTime"))
    rel = F.regexp_extract(F.col("path"), r"^.*?" + _escape(base.split(":", 1)[-1]) + r"/(.*)$", 1)
    return files.select(
        rel.alias("key"), F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"), F.lit(storage_class).alias("storage_class"))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?{}[]\|()" else ch)
    return "".join(out)
