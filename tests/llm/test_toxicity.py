import numpy as np
from pyspark.sql import functions as F

from weft.llm import toxicity
from weft.llm.jobs import document_toxicity


def test_held_out_documents(spark, data_root):
    scores = document_toxicity(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("toxic is not null")
    rows = scores.join(labels, "doc_id").select("score", "predicted", "toxic").toPandas()
    ranks = rows["score"].rank()
    bad = rows["toxic"] == 1
    auc = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    print("AUC", auc, rows.groupby(["toxic", "predicted"]).size().to_dict())
    assert auc > 0.85
    assert rows[~bad]["predicted"].mean() < 0.05


def test_finds_the_offending_sentence(spark):
    # Invented texts: one made-up insult marks the toxic ones.
    rows = [(i, f"Number {i % 7} is fine. " + ("You blorp. " if i % 3 == 0 else "Good day. ") + "The end.", i % 3 == 0) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    odd = [(1, "A day. What a BLORP you are! Bye", 0), (2, None, 1), (3, "", 2), (3, "", 2), (4, "nice day " * 20_000, 3)]
    got = toxicity.score_documents(spark.createDataFrame(odd, "doc_id long, text string, toxicity int"), model).collect()
    assert [r.toxicity.score >= 0.5 for r in got] == [True, False, False, False, False]
    assert [s.sentence for s in got[0].toxicity.offending] == ["what a blorp you are!"]
    assert toxicity.score_documents(docs.limit(0), toxicity.fit(docs.limit(0), labels)).count() == 0


def test_word_edges():
    texts = ["ab cd", "cd", "", "x ab"]
    data, offsets = toxicity.utf8_bytes(toxicity.pa.array(texts))
    start, bucket = toxicity.words_of(data, offsets)
    assert start.tolist() == [0, 3, 5, 7, 9]
    assert bucket[1] == bucket[2]
    assert bucket[0] == bucket[4] != bucket[1]
    assert np.all(bucket < toxicity.BUCKETS)
