from pyspark.sql import functions as F

from weft.llm import language_id
from weft.llm.jobs import document_languages


def test_held_out_accuracy(spark, data_root):
    got = document_languages(spark, f"{data_root}/sf0.01")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    right = got.join(truth, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_odd_texts(spark):
    rows = [(i, t, n) for i in range(30) for t, n in (("the cat and the dog", "en"), ("der Hund und die Katze", "de"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    odd = [(1, None), (2, ""), (3, "12 ?!"), (4, "THE DOG"), (4, "THE DOG"), (5, "die Katze " * 30_000)]
    got = language_id.predict(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r.language.lang_pred for r in got] == ["und", "und", "und", "en", "en", "de"]
    assert all(0 <= r.language.score <= 1 for r in got)
    assert language_id.predict(docs, language_id.fit(docs.limit(0))).first().language.lang_pred == "und"
    assert language_id.predict(docs.limit(0), model).count() == 0
