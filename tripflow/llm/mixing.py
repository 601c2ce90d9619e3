"""Mix sources to target shares by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SLOTS = 64


def n_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Give each source (``_key``, ``source_size``) its ``target`` of the mix.

    The whole mix is ``share`` of all sizes, dealt by weight. No source gets over
    ``most`` times its size; what it can't take goes to the others by weight.
    With sources ordered by how soon they fill up, a source is full if its limit
    is no more than its part of what the fuller ones before it leave.
    """
    everyone = Window.partitionBy()
    turn = F.row_number().over(everyone.orderBy("_key")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in WEIGHTS)), (turn % len(WEIGHTS) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    before = everyone.orderBy(F.col("_limit") / F.col("_weight"), "_key").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.sum("source_size").over(everyone) * float(share)
    left = F.col("_whole") - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weights_left = F.sum("_weight").over(everyone) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    full = F.col("_full")
    open_share = (F.col("_whole") - F.sum(F.when(full, F.col("_limit")).otherwise(0.0)).over(everyone)) \
        / F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).over(everyone)
    return (sources.withColumns({"_weight": weight, "_limit": limit, "_whole": whole})
            .withColumn("_full", F.col("_limit") * weights_left <= F.col("_weight") * left)
            .withColumn("target", F.when(full, F.col("_limit")).otherwise(F.col("_weight") * open_share))
            .select("_key", "source_size", "target"))


def mix_sources(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how often each document enters a mix of sources weighted 5, 2, 1, repeating.

    Adds ``size`` (words), ``source_size``, ``target`` (words the source should
    give), ``copies`` and ``taken`` (copies times size); columns of these names are
    replaced. Sources are ordered by code point, null last. A document's expected
    copies are its source's target over its size; their running sum within the
    source, moved by one random offset, gives a copy at every whole number it
    passes. Documents are summed in order of size, so the words taken stay near the
    target. A null text has size 0. Repeated rows count one by one; the same rows
    give the same mix at every run.

    The running sum is kept per size band and slot of a source, each continued from
    the ones before it, so a source with most of the rows isn't summed in one task.
    """
    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies", "taken")]
    part = ["_key", "_band", "_slot"]
    order = ["size", "_id", "_text"]
    # The rows' own columns go by place meanwhile, so their names can't clash with those added here.
    sized = docs.select(
        *(F.col(f"`{c}`").alias(f"row{i}") for i, c in enumerate(columns)), F.col("doc_id").alias("_id"), n_words(F.col("text")).alias("size"),
        F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source")).alias("_key"),
        F.xxhash64("text").alias("_text"),
    ).withColumns({"_band": F.floor(F.log2(F.col("size") + 1.0) * 8).cast("int"),
                   "_slot": F.pmod(F.xxhash64("_id", F.lit(seed)), F.lit(SLOTS)).cast("int")})
    parts = sized.groupBy(*part).agg(F.count("*").alias("_rows"), F.sum("size").alias("_size"))
    earlier = Window.partitionBy("_key").orderBy("_band", "_slot").rowsBetween(Window.unboundedPreceding, -1)
    sources = source_targets(parts.groupBy("_key").agg(F.sum("_size").alias("source_size")), share, most)
    starts = (parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .drop("_rows", "_size").join(sources, "_key"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_key", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*part).orderBy(*order))
    return (sized.join(starts, part)
            .withColumn("_place", place)
            .withColumn("copies", F.floor(each * F.col("_place") + offset) - F.floor(each * (F.col("_place") - 1) + offset))
            .withColumn("taken", F.col("copies") * F.col("size"))
            .select(*(F.col(f"row{i}").alias(c) for i, c in enumerate(columns)), "size", "source_size", "target", "copies", "taken"))


def mixed_documents(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: each document as many times as ``mix_sources`` takes it."""
    taken = mix_sources(docs, share, most, seed).where("copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
