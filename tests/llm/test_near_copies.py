"""Near copies among rows with odd ids and among texts of very different lengths."""

import random

import numpy as np
import pyarrow as pa

from tripflow.llm import near_copies, shingles
from tripflow.llm.arrow import whole_groups


def text(seed, words=100):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(500)], k=words))


def test_rows_without_an_id_still_link_others(spark):
    base = text(1)
    rows = [(None, base), (None, base + " end"), (7, base + " the end"), (9, base + " end"), (3, text(2)), (None, text(3)), (None, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = near_copies.near_copies(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in got if r["doc_id"]) == [(3, 3), (4, 4), (7, 7), (9, 7)]
    assert sorted((r["component_id"] or 0) for r in got if r["doc_id"] is None) == [0, 0, 7, 7]
    kept = near_copies.one_of_each(docs).collect()
    assert sorted((r["doc_id"] or 0) for r in kept) == [0, 0, 3, 4, 7]


def test_one_text_of_each_group_stays_where_ids_repeat(spark):
    rows = [(1, text(1)), (1, text(1) + " end"), (1, text(2)), (2, text(2)), (2, text(2)), (5, None), (5, None), (6, " ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row_id string")
    kept = sorted((r["doc_id"], (r["text"] or "").removesuffix(" end")) for r in near_copies.one_of_each(docs).collect())
    assert kept == sorted([(1, text(1)), (1, text(2)), (5, ""), (6, " ")])


def test_very_long_texts_share_an_index_with_short_ones():
    rng = np.random.default_rng(1)
    whole = np.sort(rng.integers(0, 1 << 63, 700_000, np.uint64) * np.uint64(2))
    sets = [whole, whole[1:], whole[:12], whole[20:32]]
    index = near_copies.CountIndex(np.array([len(s) for s in sets]), [near_copies.group_counts(s) for s in sets])
    assert index.near(0).tolist() == [0, 1] and set(index.near(1)) == {0, 1}


def test_large_buckets_are_searched_in_parts_that_miss_no_pair(spark, scratch):
    rng = random.Random(5)
    rows = [(b, 1000 * b + i, rng.choice([1, 2, 3, 1000 * b + i]), rng.randint(5, 400)) for b, n in ((1, 3), (2, 90), (3, 40)) for i in range(n)]
    members = spark.createDataFrame(rows + [(4, 7, 1, 50), (4, 8, 1, 50)], "bucket long, set_id long, component long, n_shingles long")
    found = {}
    for r in near_copies.tiles(members, 10 * near_copies.LIGHT, scratch + "/tiles").collect():
        found.setdefault(r["tile"], []).append(r)
    assert max(map(len, found.values())) <= 20
    met = {(a["set_id"], b["set_id"]) for own in found.values() for a in own for b in own
           if a["side"] != b["side"] or len({r["side"] for r in own}) == 1}
    wanted = {(a[1], b[1]) for a in rows for b in rows if a[0] == b[0] and a[2] != b[2] and 80 * a[3] <= 100 * b[3] and 80 * b[3] <= 100 * a[3]}
    assert wanted and wanted <= met


def test_components_are_the_same_with_buckets_in_parts(spark):
    rng, texts = random.Random(6), []
    base = text(8, 150).split()
    for _ in range(60):
        own = list(base)
        for _ in range(rng.randint(0, 7)):
            own[rng.randrange(150)] = f"x{rng.randrange(99)}"
        texts.append(own)
    sets = [{tuple(t[i: i + 5]) for i in range(len(t) - 4)} for t in texts]
    part = list(range(60))
    for _ in texts:
        part = [min(part[j] for j in range(60) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = near_copies.near_copies(docs, tile=4 * near_copies.LIGHT).orderBy("doc_id").collect()
    assert len(set(part)) > 5 and [r["component_id"] for r in got] == part


def test_groups_stay_whole_over_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 3, 4]
    for width in range(1, 12):
        batches = [pa.RecordBatch.from_pydict({"key": pa.array(keys[i: i + width], pa.int64())}) for i in range(0, 11, width)]
        groups = [rows.slice(a, b - a).column("key").to_pylist() for rows, starts in whole_groups(iter(batches)) for a, b in zip(starts, starts[1:])]
        assert groups == [[1] * 5, [2], [3] * 4, [4]]
    assert not list(whole_groups(iter([]))) and not list(whole_groups(iter([batches[0].slice(0, 0)])))


def test_marks_find_the_same_pairs_at_once_as_one_by_one():
    rng = np.random.default_rng(3)
    whole = rng.integers(0, 1 << 63, 700, np.uint64) * np.uint64(2)
    sets = [np.sort(rng.choice(whole[:n], int(n * rng.uniform(0.8, 1)), replace=False)) for n in rng.choice([1, 9, 60, 130, 500, 530, 700], 80)]
    sizes, held = np.array(list(map(len, sets))), list(map(shingles.marks, sets))
    wanted = {(i, j) for i in range(80) for j in range(i + 1, 80)
              if 80 * sizes[i] <= 100 * sizes[j] and 80 * sizes[j] <= 100 * sizes[i]
              and shingles.most_common(held[i].tobytes(), sizes[i], held[j].tobytes(), sizes[j]) >= shingles.needed(sizes[i], sizes[j])}
    got = list(zip(*shingles.matching(sizes, held)))
    assert len(got) == len(set(got)) and 80 < len(wanted) < 3000 and set(got) == wanted


def test_pairs_of_a_bucket_do_not_grow_with_the_square_of_its_classes(spark):
    own = shingles.marks(np.arange(1, 301, dtype=np.uint64) << np.uint64(54))
    members = [(1, i, 300) for i in range(20)] + [(2, i, 300) for i in range(20, 320)]
    classes = spark.createDataFrame([(i, bytearray(own.tobytes())) for i in range(320)], "set_id long, marks binary")
    got = near_copies.compare_buckets(spark.createDataFrame(members, "bucket long, set_id long, n_shingles long"), classes).collect()
    assert {(r["a"], r["b"]) for r in got} == {(i, j) for j in range(20) for i in range(j)} | {(2, None)}


def test_short_marks_tell_sets_apart_that_are_not_quite_alike():
    rng = np.random.default_rng(4)
    for n in (300, 400, 500, 1000):
        whole = np.unique(rng.integers(0, 1 << 63, 2 * n, np.uint64) * np.uint64(2))
        first, own = np.sort(rng.permutation(whole)[:n]), shingles.marks
        for changed, alike in ((n // 10, True), (n // 4, False), (n, False)):
            other = np.sort(np.concatenate([rng.permutation(first)[changed:], np.setdiff1d(whole, first)[:changed]]))
            held = [own(first), own(other)]
            assert max(map(len, held)) <= n / 4
            common = shingles.most_common(held[0].tobytes(), n, held[1].tobytes(), len(other))
            assert common >= len(np.intersect1d(first, other)) and (common >= shingles.needed(n, len(other))) == alike


def test_texts_stay_where_they_are_if_few_are_dropped(spark):
    rows = [(i, f"text {i}") for i in range(3000)] + [(3000, text(1)), (3001, text(1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6k")
    try:
        kept = near_copies.one_of_each(docs)
        assert sorted(r["doc_id"] for r in kept.collect()) == list(range(3001))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
