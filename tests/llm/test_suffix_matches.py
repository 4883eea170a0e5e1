import random

import numpy as np
from pyspark.sql import functions as F

from weft.llm import jobs
from weft.llm import suffix_matches as m


def brute_force(text, items, window):
    words = m.words_of((text or "").encode())
    hit, found = set(), set()
    for item, item_text in items:
        wanted = m.words_of((item_text or "").encode())
        size = min(window, len(wanted))
        for i in range(len(wanted) - size + 1 if wanted else 0):
            for p in range(len(words) - size + 1):
                if words[p : p + size] == wanted[i : i + size]:
                    hit |= set(range(p, p + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = "a b c Élan d-e f 7".split()
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(1, text(12)), (2, text(9)), (10, "Rare passage"), (3, None), (4, "..."), (5, text(30)), (5, text(30))]
    docs = [(i, text(rng.randrange(60))) for i in range(60)]
    docs += [(70, "so RARE,\npassage ends"), (71, None), (72, ""), (73, items[5][1] + " x " + items[5][1]), (73, "a")]
    docs_df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, hits string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    want = sorted((i, *brute_force(t, items, 4)) for i, t in docs)
    for block in (m.BLOCK_BYTES, 50):
        monkeypatch.setattr(m.item_blocks, "__defaults__", (block,))
        got = m.find_matches(docs_df, items_df, window=4)
        got = got.withColumn("n", m.words_hit(F.col("hits"))).collect()
        assert sorted((r.doc_id, r.n_words, r.n, sorted(r.items)) for r in got) == want


def test_suffix_array_is_sorted():
    words = np.random.default_rng(1).integers(0, 4, 500).astype(np.int32)
    order = m.suffix_array(words, 2, 50)
    tail = lambda p: [int(w) for w in np.append(words[p:], 0)][: list(np.append(words[p:], 0)).index(0)]
    tails = [tail(p) for p in order]
    assert tails == sorted(tails)
    assert len(order) == sum(len(tail(p)) >= 2 for p in range(500))


def test_longest_match():
    tests = m.TestSuffixes([("i", "one two three four five")], 2)
    words = np.array([tests.numbers.get(w, 0) for w in b"zero two three four six".split()], np.int32)
    _, position, longest = tests.search(words)
    assert dict(zip(position.tolist(), longest.tolist(), strict=True)) == {1: 3, 2: 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in m.find_matches(docs, items).collect()] == [(1, 2, [], [])]
    assert m.find_matches(docs.limit(0), items).count() == 0


def test_items_without_id(spark, tmp_path):
    docs = spark.createDataFrame([(1, "so one two three"), (2, "four five one two"), (3, "clean")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two"), (7, "four five")], "item_id long, text string")
    assert [r.doc_id for r in m.without_matches(docs, items).collect()] == [3]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = jobs.benchmark_overlap(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.n_hit, r.n_items, r.contaminated) for r in found] == [(2, 0, True), (4, 1, True), (0, 0, False)]


def test_shared_window_has_one_match_at_a_place(spark):
    docs = spark.createDataFrame([(i, "x a b c d e y") for i in range(100)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"a b c {'d e' if i == 7 else i}") for i in range(500)], "item_id long, text string")
    found = m.find_matches(docs, items, window=3).collect()
    # Item 7 also has the windows "b c d" and "c d e".
    assert all([tuple(h) for h in r.hits] == [(1, 3, 5), (2, 3, 4), (3, 3, 3)] and len(r.items) == 500 for r in found)
