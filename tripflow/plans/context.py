"""One place that reads the raw tables of a folder and builds each layer from them.

Layers are lazy DataFrames: a query built on ``marts()`` is one Catalyst plan
from the raw scans to its result, so column pruning and period filters reach
the Parquet scans. ``materialize()`` writes Silver and the marts once to a
shared folder and rebinds the layers to the written tables, for jobs that
run several queries over the same layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import marts as marts_mod
from tripflow.plans.silver import silver_rows
from tripflow.plans.staging import stage_trips
from tripflow.sources import tables
from tripflow.sources.zones import read_zones


class TripLayers:
    """Raw tables of ``root`` and the Silver, staging and mart layers built from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._silver: DataFrame | None = None
        self._marts: dict[str, DataFrame] | None = None

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    @cached_property
    def yellow_raw(self) -> DataFrame:
        return self.raw(tables.YELLOW)

    @cached_property
    def green_raw(self) -> DataFrame:
        return self.raw(tables.GREEN)

    @cached_property
    def fhv_raw(self) -> DataFrame:
        return self.raw(tables.FHV)

    @property
    def raw_by_source(self) -> dict[str, DataFrame]:
        return {"yellow": self.yellow_raw, "green": self.green_raw}

    @cached_property
    def zones(self) -> DataFrame:
        return read_zones(self.raw(tables.ZONES))

    def silver(self) -> DataFrame:
        if self._silver is None:
            self._silver = silver_rows(self.raw_by_source, self.zones)
        return self._silver

    def staging(self) -> DataFrame:
        return stage_trips(self.silver())

    def mart(self, name: str) -> DataFrame:
        if self._marts is not None:
            return self._marts[name]
        return marts_mod.MART_BUILDERS[name](self.staging())

    def materialize_silver(self, root: str) -> None:
        """Write Silver below ``root`` once and read every later layer from the stored table.

        Jobs that build several marts or checks from staging then scan the
        stored Silver instead of re-running the cleaning chain per output.
        """
        from tripflow.plans.silver import PARTITION_COLUMNS
        from tripflow.sources.silver_store import read_silver

        silver_path = f"{root}/silver"
        (self.silver().hint("rebalance", *PARTITION_COLUMNS)
         .write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(silver_path))
        self._silver = read_silver(self.spark, silver_path)

    def materialize(self, root: str) -> None:
        """Write Silver and the four marts below ``root`` and read them back from there."""
        self.materialize_silver(root)
        stg = self.staging()
        built = {}
        for name, build in marts_mod.MART_BUILDERS.items():
            path = f"{root}/{marts_mod.MART_TABLES[name]}"
            df = build(stg)
            df.write.mode("overwrite").parquet(path)
            built[name] = self.spark.read.schema(df.schema).parquet(path)
        self._marts = built
