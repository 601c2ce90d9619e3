"""The operators on made-up rows, against plain versions of what they compute."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm import bpe, credentials, mixing, near_copies, neighbours, pages, pii, shingles, spots, token_counts, toxicity

TEXTS = ["", " ", "one", "a b c d", "the cat and the dog " * 30, "é" * 700, "<|endoftext|> it's\n\n 12 ½ 日本\x1c", None]


def documents(spark, texts, extra=""):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + extra)


def test_token_ids_match_the_tokenizers_library(spark):
    library = Tokenizer.from_file(bpe.vocabulary_file())
    for row in bpe.decode(bpe.encode(documents(spark, TEXTS))).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_counts_after_edits_equal_a_new_count():
    own = bpe.Vocabulary(open(bpe.vocabulary_file(), encoding="utf-8").read())
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "'s", "'", "re", "abc", "x", "12", "é", "...", "日本", " the"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        tree = token_counts.CountTree(text, own)
        for _ in range(3):
            start = rng.randint(0, len(text))
            end, new = rng.randint(start, len(text)), "".join(rng.choices(parts, k=rng.randint(0, 3)))
            tree.replace(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.tokens == len(own.packed(text)) // 4


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    sizes = {"a": 400, "b": 900, "c": 300, None: 200}
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).toPandas()
    whole = {s: g["size"].sum() for s, g in got.groupby("source", dropna=False)}
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    keys = {None if isinstance(k, float) else k: v for k, v in whole.items()}
    target, open_ones = {}, set(keys)
    while True:
        left = 1.5 * sum(keys.values()) - sum(target.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_ones) for s in open_ones}
        full = {s for s in open_ones if share[s] > 2 * keys[s]}
        if not full:
            break
        target |= {s: 2 * keys[s] for s in full}
        open_ones -= full
    target |= share
    for source, group in got.groupby("source", dropna=False):
        source = None if isinstance(source, float) else source
        assert group["target"].iloc[0] == pytest.approx(target[source])
        assert group["taken"].sum() == pytest.approx(target[source], rel=0.03)
    assert (got["taken"] <= 2 * got["size"]).all()
    assert mixing.mixed_documents(docs).count() == got["copies"].sum()


def words_of(text):
    found = (text or "").encode().lower().split()
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_sets_keep_a_place_in_a_bucket_only_with_a_possible_partner():
    rng = np.random.default_rng(1)
    for count in [0, 1, *rng.integers(2, 40, 500)]:
        group, size = rng.integers(0, 6, count), rng.integers(1, 60, count)
        order = np.lexsort((size, group))
        group, size = group[order], size[order]
        left = size - rng.integers(0, size // 5 + 1)
        able = (np.minimum(left[:, None], left) >= shingles.needed(size[:, None], size)) & (group[:, None] == group)
        np.fill_diagonal(able, False)
        assert (shingles.has_partner(group, size, left) == able.any(axis=1)).all()


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = ["w%d" % i for i in range(60)]
    texts = [None, "", " ", "a b", "A B", "a b c"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 120))
        for _ in range(6):
            edited = list(base)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append(" ".join(edited))
    sets = [words_of(t) for t in texts]
    part = list(range(len(texts)))
    for _ in range(len(texts)):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    part[i] = part[j] = min(part[i], part[j])
    got = near_copies.near_copies(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), part[i]) for i, s in enumerate(sets)]


def test_nearest_vectors_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 16)).astype(np.float32)
    vectors[200:220] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1001, [None] * 16)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    assert set(got["query_id"]) == {0, 50, 100, 150, 200, 250}
    for query, found in got.groupby("query_id"):
        score = (unit @ unit[query]).round(12)
        score[query] = -9
        best = np.lexsort((np.arange(300), -score))[:5]
        assert found.sort_values("rank")["vec_id"].tolist() == best.tolist()


def test_nearest_vectors_are_found_in_every_part_of_the_table(spark, monkeypatch):
    """Each query takes its best from parts of bounded size; equal vectors count with all their ids."""
    monkeypatch.setattr(neighbours, "PART", 100)
    vectors = np.random.default_rng(6).normal(size=(1000, 8))
    vectors[700:703] = vectors[50]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 50 == 0).toPandas().sort_values(["query_id", "rank"])
    unit, right = vectors / np.linalg.norm(vectors, axis=1)[:, None], 0
    for query, found in got.groupby("query_id"):
        score = (unit @ unit[query]).round(12)
        score[query] = -9
        right += len(set(found["vec_id"]) & set(np.lexsort((np.arange(1000), -score))[:5]))
    assert len(got) == 100 and right >= 95
    assert {700, 701, 702} <= set(got[got["query_id"] == 50]["vec_id"]) and 50 in set(got[got["query_id"] == 700]["vec_id"])


def test_neighbour_graph_is_right_after_a_poor_start(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    vectors = np.random.default_rng(9).normal(size=(4000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    graph = neighbours.neighbour_graph(neighbours.points(rows, 1), str(tmp_path), orders=2)
    got = graph.where("node % 20 = 0").toPandas().groupby("node")["near"].agg(set)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = [len(got[q] & set(np.argsort(-(unit @ unit[q]))[1:6])) for q in range(0, 4000, 20)]
    assert sum(found) / (5 * len(found)) >= 0.95


def test_nearest_vectors_of_a_tight_crowd(spark, monkeypatch):
    """A third of the vectors lie close together, over many blocks."""
    monkeypatch.setattr(neighbours, "BLOCK", 128)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 24))
    vectors[::3] = vectors[0] + rng.normal(scale=0.05, size=(1000, 24))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    found = [len(got[q] & set(np.argsort(-(unit @ unit[q]))[1:6])) for q in range(0, 3000, 50)]
    assert sum(found) / (5 * len(found)) >= 0.95


def test_pages_of_many_stray_and_nested_tags_take_linear_time():
    """Walking up the nesting for each tag or text would take minutes here."""
    for source, text in (("<b>" * 60_000 + "</i>" * 60_000 + "end", "end"), ("<div>x " * 60_000, "x " * 60_000),
                         ("<b>x " * 60_000, "x " * 60_000), ("<p><div>" + "<b>" * 60_000 + "<p>x</p>" * 60_000, "x " * 60_000)):
        elements, _ = pages.parse(source)
        assert len(pages.subtree_hashes(source, elements)) == len(elements)
        assert pages.main_text(source, {0}) == text.strip()


def test_equal_elements_have_equal_hashes():
    source = "<div><ul><li>a<li>b</ul></div><div><ul><li>a<li>b</ul></div><div><ul><li>a<li>c</ul></div>"
    elements, _ = pages.parse(source)
    hashes = pages.subtree_hashes(source, elements)
    for a in elements:
        for b in elements:
            assert (hashes[a] == hashes[b]) == (source[a.start:a.end] == source[b.start:b.end])


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    page = ('<html><head><title>x</title><style>p{}</style></head><body><nav><a href="/">home</a></nav><div class="ad">buy</div>'
            '<article><h1>A &amp; B</h1><p><b>one<br>two <p>three &lt; 4</p><section id="comments">me too</section></article>'
            '<aside>more</aside><footer>&copy;</footer></body></html>')
    plain = "<div>Menu of the site</div><p>text %d</p>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "x", ""), (3, "http://a.example/2", page[:230])]
    rows += [(10 + i, f"http://b.example/{i}", plain % i) for i in range(8)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "A & B one two three < 4"
    assert got[1] == got[2] == ""
    assert got[3].startswith("A & B")
    assert got[12] == "text 2"


def test_page_text_keeps_what_a_few_addresses_share(spark):
    story = "<div>Menu of the site</div><div><p>one story</p><p>served often</p></div>"
    marked = "<article><h1>title</h1><div>a list of facts</div></article>"
    shared = "<div>Menu of the site</div><div>a passage of some pages</div><p>text %d</p>"
    rows = [(i, f"http://a.example/{i}", story) for i in range(6)] + [(10 + i, f"http://b.example/{i}", marked) for i in range(6)]
    rows += [(20 + i, f"http://c.example/{i}", shared % i if i < 6 else f"<div>Menu of the site</div><p>text {i}</p>") for i in range(20)]
    rows += [(50 + i, f"http://d.example/{i}", f"{story}<i>seen {i} times</i>".replace("often", "often at many addresses")) for i in range(6)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0] == "Menu of the site one story served often"
    assert got[10] == "title a list of facts"
    assert got[20] == "a passage of some pages text 0"
    assert got[39] == "text 19"
    assert got[50] == "one story served often at many addresses seen 0 times"


def test_page_text_is_not_lost_to_comments_and_teasers_marked_as_articles(spark):
    # the comments are made up
    body = "<div><p>the story itself</p></div>"
    around = ['<article class="comment"><p>me too</p></article>', '<section id="comments"><article><p>me too</p></article></section>',
              '<article class="teaser-card"><p>read on</p></article>', "<article><p>read on</p></article>"]
    rows = [(i, f"http://{i}.example/", body + a) for i, a in enumerate(around)]
    got = {r["page_id"]: r["text"] for r in pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {0: "the story itself", 1: "the story itself", 2: "the story itself read on", 3: "the story itself read on"}


def test_personal_data_rules_match_their_patterns():
    rng, judge = random.Random(5), pii.judge()
    parts = ["a", "b.c", "@", "..", "-", "+", "com", "1", "12", "255", "300", "4111111111111111", " ", "(555)", "é", "555-1234", "x@y.z"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) < 256]
        got = [(pii.KINDS[s.kind], s.start, s.end) for s, certain in judge.find(text) if certain and s.kind < 2]
        assert got == want
    assert [c for _, c in judge.find("call (415) 555-1234 now")] == [False]


def test_credentials_match_their_patterns():
    # the keys and passwords here are made up
    rng, scanner = random.Random(6), credentials.Scanner()
    parts = ["token", "TOKEN", "api_key", "secret", "=", ":", " ", '"', "AKIA", "A1B2C3D4E5", "0123456789abcdef", "x", "é", ".", "abc"]
    rule = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        want = [(m.start(), "assign", m.end()) for m in rule.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        got = [(s["start"], s["kind"], s["end"]) for s in scanner.find(text.encode()) if s["kind"] in ("assign", "access", "hex")]
        assert sorted(got) == sorted(want)


def test_fingerprints_follow_the_text(spark):
    rng = random.Random(7)
    words = ["the", "of", "and"] + ["word%d" % i for i in range(300)]
    base = [" ".join(rng.choices(words, weights=[30] * 3 + [1] * 300, k=400)) for _ in range(6)]
    docs = documents(spark, [*base, base[0], base[1] + " the last new words here", None, ""])
    signed = spots.add_fingerprints(docs)
    pairs = {(r["a"], r["b"]) for r in spots.alike_pairs(signed).collect()}
    assert {tuple(sorted(p)) for p in pairs} == {(1, 7)}
    same = spots.compare_versions(docs.withColumn("other", F.col("text")), ("other",))
    assert same.where("near_other <> 1 or fingerprint <> other_fingerprint").isEmpty()


def test_classifier_finds_held_out_toxic_texts(spark):
    rng = random.Random(8)
    words, rude = ["w%d" % i for i in range(400)], ["badword", "rudeness"]  # made-up stand-ins for insults
    labels = [int(rng.random() < 0.3) for _ in range(900)]
    docs = documents(spark, [" ".join(rng.choices(words, k=40) + rng.choices(rude, k=2 * x)) for x in labels])
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, marks, 400)).where(toxicity.held_out(F.col("doc_id"))).toPandas()
    right = (scored["toxicity"] >= toxicity.CUT).astype(int) == [labels[i] for i in scored["doc_id"]]
    assert right.mean() > 0.97


def test_classifier_learns_from_texts_outside_its_first_sample(spark):
    """With two texts to begin with, only the other labelled ones can teach it the words."""
    rng = random.Random(5)
    words, rude = ["w%d" % i for i in range(200)], ["badword", "rudeness"]  # made-up stand-ins for insults
    labels = [int(rng.random() < 0.3) for _ in range(1500)]
    docs = documents(spark, [" ".join(rng.choices(words, k=30) + rng.choices(rude, k=2 * x)) for x in labels])
    marks = spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, marks, 2)).where(toxicity.held_out(F.col("doc_id"))).toPandas()
    right = (scored["toxicity"] >= toxicity.CUT).astype(int) == [labels[i] for i in scored["doc_id"]]
    assert right.mean() > 0.95


def test_labelled_texts_move_once_to_teach_the_classifier(spark, monkeypatch):
    rng, plans, send = random.Random(4), [], toxicity.map_batches
    docs = documents(spark, [" ".join(rng.choices(["one", "two", "three"], k=9)) for _ in range(90)])
    marks = spark.createDataFrame([(i, i % 2) for i in range(90)], "doc_id long, toxic int")

    def seen(frame, *rest):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return send(frame, *rest)

    monkeypatch.setattr(toxicity, "map_batches", seen)
    toxicity.train(docs, marks)
    assert ["SortMergeJoin" in p for p in plans] == [True, False] and "Exchange" not in plans[1]


@pytest.mark.parametrize("texts", [[], TEXTS, TEXTS[:5] * 2])
def test_odd_tables_come_through_whole(spark, texts):
    clashing = documents(spark, texts).withColumns({n: F.lit("x") for n in (
        "token_ids", "decoded", "toxicity", "secrets", "personal", "masked", "signatures", "size", "copies", "component_id")})
    model = toxicity.train(clashing, spark.createDataFrame([], "doc_id long, toxic int"))
    for made in (bpe.decode(bpe.encode(clashing)), credentials.find_secrets(clashing), pii.find_personal(clashing),
                 spots.add_fingerprints(clashing), mixing.mix_sources(clashing), near_copies.near_copies(clashing),
                 toxicity.score(clashing, model)):
        assert made.count() == len(texts)
