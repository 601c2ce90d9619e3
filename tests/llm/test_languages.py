"""Language identification: counts against plain Python, accuracy on held-out texts, odd rows."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import languages
from tripflow.llm.text import word_hash


def made_up_texts(count, seed):
    """Texts of two made-up languages that share some words and differ in their letters."""
    rng = random.Random(seed)
    letters = {"aa": "aeiklmnou", "bb": "bdgrstéüy"}
    rows = []
    for i in range(count):
        lang = rng.choice(sorted(letters))
        own = ["".join(rng.choices(letters[lang], k=rng.randint(3, 7))) for _ in range(rng.randint(1, 30))]
        rows.append((i, " ".join(own + ["common", "12"]), lang))
    return rows


def test_counts_equal_plain_python(spark):
    texts = [("en", "The cat, the hat 12 x1"), ("de", "die Tür die"), ("en", None), (None, "the"), ("de", ""), ("en", "THE ünit é")]
    docs = spark.createDataFrame(texts, "lang string, text string").repartition(3)
    words, letters = Counter(), Counter()
    for lang, text in texts:
        for word in re.findall(r"[^\W_]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if lang else []:
            if not word.isdigit():
                words[lang, word_hash(word)] += 1
                for n in range(1, 5):
                    letters[lang, n] += max(0, len(word) - n + 1)
    got = languages.count_grams(docs).collect()
    assert {(r["lang"], r["gram"] % (1 << 64)): r["found"] for r in got if not r["length"]} == dict(words)
    sums = Counter()
    for r in got:
        sums[r["lang"], r["length"]] += r["found"]
    assert {k: n for k, n in sums.items() if k[1]} == {k: n for k, n in letters.items() if n}


def test_held_out_texts_of_unseen_words_get_their_language(spark):
    rows = made_up_texts(1500, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    out = languages.held_out(F.col("doc_id"))
    got = languages.predict(docs.where(out).drop("lang"), languages.train(docs.where(~out))).toPandas()
    assert len(got) > 300
    assert np.mean([rows[i][2] == found for i, found in zip(got["doc_id"], got["lang_pred"])]) > 0.99
    assert got["score"].between(0.5, 1).all()


def test_odd_rows_have_a_defined_language(spark):
    texts = [None, "", " 12 ...", "—", "kalimera", "日本", "a" * 100_000, "common"]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, lang_pred string, score string")
    nothing = languages.train(spark.createDataFrame([], "text string, lang string"))
    assert {(r["lang_pred"], r["score"]) for r in languages.predict(docs, nothing).collect()} == {("und", 0.0)}
    model = languages.train(spark.createDataFrame(made_up_texts(200, 2), "doc_id long, text string, lang string"))
    got = [r["lang_pred"] for r in languages.predict(docs, model).orderBy("doc_id").collect()]
    assert got[:5] == ["und", "und", "und", "und", "aa"] and set(got[5:]) <= {"aa", "bb"}
    assert languages.predict(docs.limit(0), model).count() == 0
    assert spark.createDataFrame([(None,)], "doc_id long").where(languages.held_out(F.col("doc_id"))).isEmpty()
