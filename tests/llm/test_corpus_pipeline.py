"""The corpus pipeline end to end on made-up documents."""

import random

import corpus_pipeline


def test_clean_documents_come_out_as_tokens(spark, scratch):
    rng = random.Random(1)
    words, rude = [f"word{i}" for i in range(400)], ["badword", "rudeness"]  # made-up stand-ins for insults
    toxic = [i % 4 == 0 for i in range(240)]
    texts = [" ".join(rng.choices(words, k=40) + rng.choices(rude, k=3 * t)) for t in toxic]
    copies = {300: texts[1], 301: texts[1] + " end"}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in [*enumerate(texts), *copies.items(), (302, "mail ann@mail.example now")]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(t)) for i, t in enumerate(toxic)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = corpus_pipeline.run(spark, scratch).toPandas()
    assert got["exact"].all()
    kept = set(got["doc_id"])
    assert not kept & set(copies)
    assert sum(toxic[i] for i in kept if i < 240) <= 3
    assert len(kept) > 100
