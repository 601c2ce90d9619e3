"""Zone enrichment: pickup and dropoff names by zone id.

No join hint is given: Spark knows the size of the zone file and broadcasts it as
long as it is under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zone_side(zones: DataFrame, role: str, id_col: str) -> DataFrame:
    """The dimension renamed for one side of the trip before joining."""
    return zones.select(
        F.col("location_id").alias(id_col),
        F.col("borough").alias(f"{role}_borough"),
        F.col("zone").alias(f"{role}_zone"),
    )


def with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join pickup and dropoff names; NULL names for ids missing from the dimension."""
    pickup = zone_side(zones, "pickup", "PULocationID")
    dropoff = zone_side(zones, "dropoff", "DOLocationID")
    return trips.join(pickup, "PULocationID", "left").join(dropoff, "DOLocationID", "left")
