import pytest
from pyspark.sql import functions as F

import corpus_pipeline as c


def test_stages_on_odd_rows(spark, data_root):
    folder = f"{data_root}/odd"
    docs = c.table(spark, folder, "documents").withColumn("toxicity", F.lit("x")).withColumn("hits", F.lit(1))
    left = docs.count()
    for name, step in c.STAGES[:-1]:
        kept = c.Stager(spark)(step(spark, docs, folder))
        assert kept.columns == docs.columns
        assert kept.count() < left if name != "secrets" else kept.count() == left
        docs, left = kept, kept.count()
        assert left > 500
    encoded = c.STAGES[-1][1](spark, docs, folder)
    assert encoded.count() == left


@pytest.mark.parametrize("stage", [s for _, s in c.STAGES])
def test_no_documents(spark, data_root, stage):
    docs = c.table(spark, f"{data_root}/sf0.001", "documents").limit(0)
    assert stage(spark, docs, f"{data_root}/sf0.001").count() == 0
