"""The Silver stream ends with the batch build's table across a stop and restart."""

import pytest
from pyspark.sql import functions as F

from tripflow.plans.silver import silver_rows
from tripflow.sources.silver_store import read_silver
from tripflow.sources.zones import read_zones
from tripflow.sources.bronze import typed_bronze
from tripflow.streaming.silver_stream import (StreamPaths, StreamSource, _process_batch, hourly_counts,
                                              read_counts, start_silver_stream)

PERIODS = ("2025-11", "2025-12", "2026-01")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def inputs(spark, sf001, scratch):
    """Landed rows of three periods split into files that arrive in two waves, shuffled."""
    cond = F.concat_ws("-", "year", "month").isin(*PERIODS)
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter(cond)
    green = spark.read.parquet(f"{sf001}/green_trips.parquet").filter(cond)
    waves = {}
    for name, df in (("yellow", yellow), ("green", green)):
        wave = F.abs(F.hash(*df.columns)) % 2
        for w in (0, 1):
            waves[(name, w)] = df.filter(wave == w).orderBy(F.rand(7)).repartition(3)
    return yellow, green, waves


def test_stream_matches_batch_after_restart(spark, sf001, scratch, inputs):
    yellow, green, waves = inputs
    zones = read_zones(spark.read.parquet(f"{sf001}/taxi_zones.parquet"))
    paths = StreamPaths(silver=f"{scratch}/silver", counts=f"{scratch}/counts",
                        survivors=f"{scratch}/survivors", checkpoint=f"{scratch}/checkpoint")
    sources = [StreamSource("yellow", f"{scratch}/in/yellow", yellow.schema),
               StreamSource("green", f"{scratch}/in/green", green.schema)]
    for (name, w), df in waves.items():
        if w == 0:
            df.write.mode("append").parquet(f"{scratch}/in/{name}")
    start_silver_stream(spark, sources, zones, paths, max_files_per_trigger=2).awaitTermination()
    first = read_silver(spark, paths.silver).count()
    assert first > 0
    for (name, w), df in waves.items():
        if w == 1:
            df.write.mode("append").parquet(f"{scratch}/in/{name}")
    # restart from the saved progress: only the new files are read
    start_silver_stream(spark, sources, zones, paths, max_files_per_trigger=2).awaitTermination()
    expected = silver_rows({"yellow": yellow, "green": green}, zones)
    got = read_silver(spark, paths.silver)
    assert rows(got) == rows(expected)
    want_counts = hourly_counts(expected).select("taxi_type", "PULocationID", "window_start", "trips",
                                                 "total_fare")
    assert rows(read_counts(spark, paths)) == rows(want_counts)
    # running again with nothing new changes nothing
    start_silver_stream(spark, sources, zones, paths).awaitTermination()
    assert rows(read_silver(spark, paths.silver)) == rows(expected)


def test_stream_empties_a_month_whose_rows_all_lose(spark, sf001, scratch):
    """A later copy with an invalid, higher fare replaces every valid trip of a month (made-up rows)."""
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter("year = '2025' AND month = '04'")
    zones = read_zones(spark.read.parquet(f"{sf001}/taxi_zones.parquet"))
    paths = StreamPaths(silver=f"{scratch}/silver", counts=f"{scratch}/counts",
                        survivors=f"{scratch}/survivors", checkpoint=f"{scratch}/checkpoint")
    sources = [StreamSource("yellow", f"{scratch}/in/yellow", yellow.schema)]
    yellow.write.mode("append").parquet(f"{scratch}/in/yellow")
    start_silver_stream(spark, sources, zones, paths).awaitTermination()
    assert read_silver(spark, paths.silver).count() > 0
    assert read_counts(spark, paths).count() > 0
    yellow.withColumn("fare_amount", F.lit(9999.0)).write.mode("append").parquet(f"{scratch}/in/yellow")
    start_silver_stream(spark, sources, zones, paths).awaitTermination()
    assert read_silver(spark, paths.silver).count() == 0
    assert read_counts(spark, paths).count() == 0


def test_a_replayed_batch_starts_from_what_came_before_it(spark, sf0001, scratch):
    """Batches that ran in full are run again, as after a stop before their commit."""
    yellow = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").filter("year = '2025'")
    zones = read_zones(spark.read.parquet(f"{sf0001}/taxi_zones.parquet"))
    paths = StreamPaths(silver=f"{scratch}/silver", counts=f"{scratch}/counts",
                        survivors=f"{scratch}/survivors", checkpoint=f"{scratch}/checkpoint")
    typed = typed_bronze(yellow, "yellow")
    parts = [typed.filter(F.abs(F.hash(*typed.columns)) % 3 == i) for i in range(3)]
    for epoch, part in ((0, parts[0]), (1, parts[1]), (1, parts[1]), (2, parts[2]), (2, parts[2])):
        _process_batch(part, epoch, zones, paths)
        stored = spark.read.parquet(paths.survivors).filter("epoch = %d" % epoch).count()
        assert 0 < stored <= typed.count()
    assert rows(read_silver(spark, paths.silver)) == rows(silver_rows({"yellow": yellow}, zones))
