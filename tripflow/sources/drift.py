"""Reading landed months whose files disagree on physical types or column-name case.

Monthly files of the same source can store a column as int in one month and
bigint or double in another, or spell it ``PULocationID`` in one and
``pulocationid`` in another; Parquet schema merging does not reconcile int
with double. Each landed period folder is therefore read on its own, with the
schema of its own files, and every target column is located by
case-insensitive name and cast to its target type (NULL where it cannot
convert or is absent). The conformed periods are then unioned by name.
Only the list of period folders reaches the driver; the rows stay in tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.bronze import typed_bronze
from tripflow.sources.tables import Period


def conform(df: DataFrame, target: T.StructType) -> DataFrame:
    """Select ``target``'s columns from ``df`` by case-insensitive name, cast to its types."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in target.fields:
        src = by_lower.get(field.name.lower())
        value = F.col(f"`{src}`").try_cast(field.dataType) if src else F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def read_drifted_source(spark: SparkSession, root: str, source: str, periods: Iterable[Period],
                        target: T.StructType) -> DataFrame:
    """One landed source over many periods of the ``year=Y/month=M/source=S`` layout, conformed.

    ``target`` is the source's raw schema without ``year`` and ``month``,
    which come from the folder names as text.
    """
    out = None
    for y, m in sorted(set(periods)):
        folder = spark.read.parquet(f"{root}/year={y}/month={m}/source={source}")
        part = conform(folder, target).withColumns({"year": F.lit(y), "month": F.lit(m)})
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError(f"no periods given for {source}")
    return out


def reconciled_trips(spark: SparkSession, root: str, sources: dict[str, T.StructType],
                     periods_by_source: dict[str, Iterable[Period]]) -> DataFrame:
    """Typed Bronze (harmonized names, cleaning types) of drifted landed sources."""
    out = None
    for source, target in sources.items():
        target = T.StructType([f for f in target.fields if f.name not in ("year", "month")])
        raw = read_drifted_source(spark, root, source, periods_by_source[source], target)
        typed = typed_bronze(raw, source)
        out = typed if out is None else out.unionByName(typed)
    return out
