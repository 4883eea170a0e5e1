"""Top-k per group with one hot group and ties, against a plain sort."""

import random

from pyspark.sql import functions as F

from weft.operators.topk import top_k_per_group


def test_hot_group_and_ties(spark):
    rng = random.Random(7)
    rows = [("hot", f"k{i:05d}", rng.randrange(50)) for i in range(6000)]
    rows += [(f"g{j}", f"k{i:05d}", rng.randrange(5)) for j in range(20) for i in range(rng.randrange(1, 15))]
    df = spark.createDataFrame(rows, "grp string, key string, degree bigint")
    got = top_k_per_group(df, ["grp"], [F.col("degree").desc(), F.col("key").asc()], 10, buckets=16)
    got = sorted((r["grp"], r["rank"], r["key"], r["degree"]) for r in got.collect())
    want = []
    for grp in {g for g, _, _ in rows}:
        ranked = sorted([r for r in rows if r[0] == grp], key=lambda r: (-r[2], r[1]))[:10]
        want += [(grp, i + 1, key, deg) for i, (_, key, deg) in enumerate(ranked)]
    assert got == sorted(want)
