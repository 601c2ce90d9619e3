"""Turn raw documents into token ids for training: filter, remove copies, mask, mix, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import bpe, mixing, near_copies, pii, toxicity
from tripflow.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below the toxicity cut, by a classifier fitted to the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.score(docs, model).where(F.col("toxicity") < toxicity.CUT).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80% alike."""
    return near_copies.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with addresses, card and phone numbers replaced by their kind."""
    found = pii.find_personal(docs)
    return found.withColumn("text", F.col("masked")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them: not at all, once or twice."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    coded = bpe.round_trip(docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")))
    return coded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                        (F.col("decoded") == F.col("text")).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the folder's documents; each one's result is stored and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
