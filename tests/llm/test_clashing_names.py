"""Extra columns may have any name, and repeated ids don't grow a training sample."""

from pyspark.sql import functions as F

from tripflow.llm import mixing, pages, toxicity


def test_a_mix_keeps_extra_columns_of_any_name(spark):
    docs = spark.createDataFrame([(i, "a b c", "s") for i in range(20)], "doc_id long, text string, source string")
    plain = mixing.mix_sources(docs).select("doc_id", "copies").collect()
    extra = docs.withColumns({n: F.lit("x") for n in ("_key", "_text", "_place", "_id", "_band", "row0")})
    got = mixing.mix_sources(extra)
    assert sorted(got.select("doc_id", "copies").collect()) == sorted(plain)
    assert got.where("_key <> 'x' or _text <> 'x' or _place <> 'x' or _id <> 'x' or row0 <> 'x'").isEmpty()


def test_repeated_ids_do_not_grow_the_sample(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity.TextFilters, "fit", lambda self, texts, labels: seen.append(len(texts)))
    docs = spark.range(400).selectExpr("id % 2 as doc_id", "concat('text ', id) as text")
    docs = docs.union(spark.range(2, 60).selectExpr("id", "'other'"))
    labels = spark.range(60).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    toxicity.train(docs, labels, sample_rows=30)
    assert seen and seen[0] <= 30


def test_page_text_keeps_extra_columns_of_any_name(spark):
    plain = spark.createDataFrame([(i, f"http://a.example/{i}", f"<nav>x</nav><p>page {i}</p>") for i in range(6)],
                                  "page_id long, url string, html string")
    extra = plain.withColumns({n: F.lit("x") for n in ("_template", "_host", "_hash", "row0", "text")})
    got = pages.extract_text(extra)
    assert got.columns == [c for c in extra.columns if c != "text"] + ["text"]
    assert sorted(got.select("page_id", "text").collect()) == [(i, f"page {i}") for i in range(6)]
    assert got.where("_template <> 'x' or _host <> 'x' or _hash <> 'x' or row0 <> 'x'").isEmpty()
