"""Queries without reference SQL, checked by brute force: quantile rank error, id consistency."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from weft.operators import graph
from weft.plans import graph_jobs, profile_jobs


def test_degree_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    exact = defaultdict(list)
    for r in graph_jobs.typed_degrees(spark, folder).collect():
        exact[r["rel"]].append(r["degree"])
    for row in profile_jobs.approx_degree_quantiles(spark, folder).collect():
        values = sorted(exact[row["rel"]])
        n = len(values)
        assert row["n"] == n and row["max"] == values[-1]
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (row["rel"], name)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1, (row["rel"], name)


def test_node_ids_follow_keys(spark):
    encoded = graph_jobs.encode_nodes(spark, data_dir("odd"))
    per_key = encoded.groupBy("key").agg(F.countDistinct("id").alias("ids"))
    per_id = encoded.groupBy("id").agg(F.countDistinct("key").alias("keys"))
    assert per_key.where("ids > 1").count() == 0 and per_id.where("keys > 1").count() == 0
    assert encoded.where(F.col("key").isNull() | F.col("name").isNull() | F.col("kind").isNull()).count() == 0


def test_edge_ids_match_node_ids_and_rows_are_distinct(spark):
    folder = data_dir("odd")
    edges = graph_jobs.encode_edges(spark, folder)
    nodes = graph_jobs.encode_nodes(spark, folder).select("key", "id").distinct()
    src = edges.join(nodes, edges.src_key == nodes.key).where(F.col("src") != F.col("id"))
    assert src.count() == 0
    assert edges.select("eid").distinct().count() == edges.count()


def test_two_keys_with_one_id_fail(spark, monkeypatch):
    keys = spark.createDataFrame([("a1",), ("a1",), ("b",)], "key string")
    graph.assert_no_id_collision(keys)
    monkeypatch.setattr(graph, "node_id", lambda key: F.length(key) * 0)
    with pytest.raises(ValueError, match="is shared by keys 'a1' and 'b'"):
        graph.assert_no_id_collision(keys)
