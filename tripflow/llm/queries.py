"""Jobs over the tables ``documents``, ``pages``, ``labels`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (alignment, bpe, centroids, credentials, languages, mixing, near_copies, neighbours, pages, pii,
                          token_counts, toxicity)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kinds(spans: Column | str, kinds: tuple[str, ...]) -> list[Column]:
    """A column ``n_<kind>`` for each kind of span."""
    def of(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return [of(kind) for kind in kinds]


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all others."""
    return neighbours.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document gives to a training mix of 150% of all words.

    Sources weigh 5, 2, 1, repeating, and none gives over twice what it has.
    """
    mixed = mixing.mix_sources(read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of their decoded text."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    coded = bpe.round_trip(docs).drop("text")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias("ids_sha256"),
                        sha256(F.col("decoded")).alias("decoded_sha256"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page, without what its site repeats."""
    found = pages.extract_text(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are copies of each other, exactly or nearly, directly or over others."""
    return near_copies.near_copies(read(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers.

    Counts and the digest cover the spans that their format settles; ``spans`` has all.
    """
    found = pii.find_personal(read(spark, root, "documents").select("doc_id", "text"))
    certain = F.filter("personal", lambda s: s["certain"])
    return found.select("doc_id", *count_kinds(certain, pii.KINDS), sha256(listed(certain)).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of each document before and after its personal data is masked.

    Only the words around each mask are encoded again.
    """
    found = pii.find_personal(read(spark, root, "documents").select("doc_id", "text"))
    edits = F.transform(pii.apart("personal"), lambda s: F.struct(s["start"], s["end"], F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("new")))
    return token_counts.count_edited(found.withColumn("edits", edits))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds passwords, access keys and other credentials.

    Counts and the digest cover assignments, access keys and long hexadecimal strings;
    ``spans`` has all kinds.
    """
    found = credentials.find_secrets(read(spark, root, "documents").select("doc_id", "text"))
    kinds = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *count_kinds("secrets", kinds), sha256(listed(base)).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that never saw the held-out third's labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, read(spark, root, "labels")))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.CUT).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the embeddings, with each vector's distance and how tight its cluster is."""
    return centroids.centroid_clusters(read(spark, root, "embeddings"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out quarter's languages."""
    docs = read(spark, root, "documents")
    known = docs.where(~languages.held_out(F.col("doc_id")))
    guessed = languages.predict(docs.select("doc_id", "text"), languages.train(known))
    return guessed.select("doc_id", languages.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual its links are in all of them."""
    return alignment.align(read(spark, root, "documents"))
