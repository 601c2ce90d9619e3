"""Keep Silver current from append-only streams of landed trip files.

Each source is a file stream (new Parquet files in a folder). Rows are typed
as in the batch build and unioned into one streaming query whose
``foreachBatch`` does, per micro-batch:

1. merge the batch into the survivors, the best copy of every trip so far, of
   the partitions (year, month, taxi_type) it touches;
2. rebuild those Silver partitions from their survivors with the batch job's
   rules, and replace exactly those partitions;
3. recompute the hourly pickup counts of the same partitions.

A batch thus reads its own rows and one row for each known trip of the months it
touches, never all rows ever landed. The best of a trip's copies is the best of
those so far and the new ones, so a later copy with a higher fare replaces the
earlier survivor and the final tables equal the batch build, whatever the arrival
order or batch split.

Survivors of a partition are kept in two slots. A batch reads the newest slot written
by an earlier batch and writes the other one, so a batch that is stopped and replayed
finds what it started from. Progress
(which files were read, which batches committed) lives in the checkpoint, so
a restart resumes after the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.rounding import r2
from tripflow.functions.trip import hour_start
from tripflow.operators.dedupe import dedupe_trips
from tripflow.plans.silver import write_typed_silver
from tripflow.sources.bronze import typed_bronze
from tripflow.sources.silver_store import read_silver
from tripflow.sources.tables import sql_text

TYPED_SCHEMA = T.StructType([
    T.StructField("taxi_type", T.StringType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("dropoff_datetime", T.TimestampNTZType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
])

PARTITIONS = ("taxi_type", "year", "month")
COUNT_COLUMNS = ("taxi_type", "PULocationID", "window_start", "trips", "total_fare")
COUNT_FILE_SCHEMA = T.StructType([
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("trips", T.LongType()),
    T.StructField("total_fare", T.DoubleType()),
])


@dataclass(frozen=True)
class StreamSource:
    """A folder that receives new Parquet files of one source; ``glob`` filters file names."""
    name: str
    path: str
    schema: T.StructType
    glob: str | None = None


@dataclass(frozen=True)
class StreamPaths:
    silver: str
    counts: str
    survivors: str
    checkpoint: str


def _read_stream(spark: SparkSession, src: StreamSource, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(src.schema)
    if src.glob:
        reader = reader.option("pathGlobFilter", src.glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return typed_bronze(reader.parquet(src.path), src.name)


def _survivors(spark: SparkSession, paths: StreamPaths, first: bool = False) -> DataFrame:
    """Both slots of every partition, with the batch (``epoch``) that wrote each; the ``first`` batch finds none."""
    data = [f for f in TYPED_SCHEMA.fields if f.name not in PARTITIONS] + [T.StructField("epoch", T.LongType())]
    schema = T.StructType(data + [T.StructField(n, T.StringType()) for n in (*PARTITIONS, "slot")])
    if first:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).option("basePath", paths.survivors).parquet(paths.survivors)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _merge_batch(batch: DataFrame, epoch_id: int, touched: list[tuple[str, str, str]], paths: StreamPaths) -> DataFrame:
    """Store the best copy of each trip in the touched partitions, and return them."""
    spark = batch.sparkSession
    stored = _survivors(spark, paths, first=epoch_id == 0).filter(_in_partitions(touched))
    newest: dict[tuple[str, str, str], tuple[int, str]] = {}
    for r in stored.filter(F.col("epoch") < epoch_id).groupBy("year", "month", "taxi_type", "slot").agg(F.max("epoch").alias("epoch")).collect():
        place = (r["year"], r["month"], r["taxi_type"])
        newest[place] = max(newest.get(place, (-1, "b")), (r["epoch"], r["slot"]))
    in_a = [p for p, (_, slot) in newest.items() if slot == "a"]
    in_b = [p for p, (_, slot) in newest.items() if slot == "b"]
    before = stored.filter((F.col("slot") == "a") & _in_partitions(in_a) | (F.col("slot") == "b") & _in_partitions(in_b))
    columns = TYPED_SCHEMA.fieldNames()
    target = F.when(_in_partitions(in_a), "b").otherwise("a")
    (dedupe_trips(before.select(*columns).unionByName(batch.select(*columns)))
     .withColumns({"epoch": F.lit(epoch_id).cast("bigint"), "slot": target})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS, "slot").parquet(paths.survivors))
    return _survivors(spark, paths).filter(_in_partitions(touched) & (F.col("slot") == target)).select(*columns)


def _in_partitions(partitions: list[tuple[str, str, str]]) -> Column:
    terms = [f"(year = {sql_text(y)} AND month = {sql_text(m)} AND taxi_type = {sql_text(s)})" for y, m, s in partitions]
    return F.expr(" OR ".join(terms) or "false")


def hourly_counts(silver: DataFrame) -> DataFrame:
    """Trips and fare total per (taxi_type, pickup zone, clock hour of pickup)."""
    return (silver.withColumn("window_start", hour_start("pickup_datetime"))
            .groupBy("taxi_type", "PULocationID", "window_start", "year", "month")
            .agg(F.count(F.lit(1)).alias("trips"), r2(F.sum("fare_amount")).alias("total_fare")))


def _process_batch(batch: DataFrame, epoch_id: int, zones: DataFrame, paths: StreamPaths) -> None:
    spark = batch.sparkSession
    touched = [(r["year"], r["month"], r["taxi_type"]) for r in
               batch.select("year", "month", "taxi_type").distinct().collect()]
    if not touched:
        return
    typed = _merge_batch(batch, epoch_id, touched, paths)
    write_typed_silver(spark, typed, zones, sorted(touched), paths.silver, with_audit=False)
    silver = read_silver(spark, paths.silver).filter(_in_partitions(touched))
    (hourly_counts(silver).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("taxi_type", "year", "month").parquet(paths.counts))
    # a touched partition left without Silver rows must not keep older counts
    filled = {(r["year"], r["month"], r["taxi_type"]) for r in
              silver.select("year", "month", "taxi_type").distinct().collect()}
    for y, m, s in touched:
        if (y, m, s) not in filled:
            (spark.createDataFrame([], COUNT_FILE_SCHEMA).write.mode("overwrite")
             .parquet(f"{paths.counts}/taxi_type={s}/year={y}/month={m}"))


def start_silver_stream(spark: SparkSession, sources: list[StreamSource], zones: DataFrame,
                        paths: StreamPaths, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has arrived and then stops."""
    typed = None
    for src in sources:
        part = _read_stream(spark, src, max_files_per_trigger)
        typed = part if typed is None else typed.unionByName(part)
    writer = (typed.writeStream.queryName("silver_stream")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda df, epoch: _process_batch(df, epoch, zones, paths)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    schema = T.StructType([
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("trips", T.LongType()),
        T.StructField("total_fare", T.DoubleType()),
        T.StructField("taxi_type", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
    ])
    df = spark.read.schema(schema).option("basePath", paths.counts).parquet(paths.counts)
    return df.select(*COUNT_COLUMNS)
