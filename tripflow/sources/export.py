"""Storing query results as CSV folders with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: With these a folder reads back as it was: outer spaces, empty text, quotes and line breaks included.
CSV = {"header": True, "quote": '"', "escape": '"', "emptyValue": '""', "nullValue": "",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> int:
    """Replace ``path`` with ``df`` as header CSV and return the number of rows written.

    The analytical results are bounded by the dimensions (zones, boroughs,
    months), so they are written as a single file, in the result's order.
    The row count is read back from the written folder.
    """
    df.coalesce(1).write.mode("overwrite").options(**CSV).csv(path)
    return read_csv_export(df.sparkSession, path, df.schema).count()


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read an exported folder back with the result's schema."""
    return spark.read.schema(schema).options(**CSV | {"emptyValue": "", "nullValue": "\0", "multiLine": True}).csv(path)
