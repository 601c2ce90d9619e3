"""Token counts over several rounds of edits, against encoding each text whole."""

from pyspark.sql import functions as F

from tripflow.llm import bpe, token_counts

EDITS = "array<struct<start:int,end:int,new:string>>"


def whole_counts(docs):
    return {r["doc_id"]: len(r["token_ids"]) for r in bpe.round_trip(docs.select("doc_id", "text")).collect()}


def test_a_second_round_starts_from_stored_trees(spark, scratch):
    rows = [(1, "one two  three four five", [(4, 7, "2"), (9, 14, "")]), (2, None, None), (3, "", [(0, 0, "new words")]),
            (4, "Grüße, wie geht's? " * 50, [(0, 5, "Hallo"), (300, 310, " ")]), (5, "x" * 3000, [(10, 20, " y ")])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS}")
    token_counts.count_edited(docs, tree="counted").write.parquet(scratch + "/first")
    first = spark.read.parquet(scratch + "/first")
    assert {r["doc_id"]: r["n_tokens"] for r in first.collect()} == whole_counts(docs)
    assert {r["doc_id"]: r["n_tokens_edited"] for r in first.collect()} == whole_counts(first)

    again = first.select("doc_id", "text", "counted", F.expr(f"cast(array(struct(1, 2, ' z')) as {EDITS})").alias("edits")).where("length(text) > 2")
    second = token_counts.count_edited(again, tree="counted")
    assert {r["doc_id"]: r["n_tokens_edited"] for r in second.collect()} == whole_counts(second)

    # One token too many in each stored leaf shows that the tree is read, and only for its own text.
    marked = again.withColumn("counted", F.col("counted").withField("tokens", F.transform("counted.tokens", lambda n: n + 1)))
    sizes = {r["doc_id"]: r["n"] for r in again.select("doc_id", F.size("counted.tokens").alias("n")).collect()}
    exact = whole_counts(again)
    assert {r["doc_id"]: r["n_tokens"] - exact[r["doc_id"]] for r in token_counts.count_edited(marked, tree="counted").collect()} == sizes
    other = marked.withColumn("text", F.concat("text", F.lit(" end")))
    assert {r["doc_id"]: r["n_tokens"] for r in token_counts.count_edited(other, tree="counted").collect()} == whole_counts(other)
