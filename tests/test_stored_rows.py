"""How rows are stored and dealt to tasks: links per type, exact types, repeated rows, split files."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from weft.operators.graph import build_vertices, with_endpoint_kinds
from weft.operators.profiles import metaedge_summary
from weft.operators.traverse import repeated
from weft.plans.context import store_rows
from weft.session import write_table
from weft.sources.tables import TableFolder


def test_links_are_built_for_the_wanted_types_only(spark):
    folder = TableFolder(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="run-")
    g = store_rows(folder.node_rows(), folder.edge_rows(), folder.vocabulary, out)
    first = g.links(["CbG", "DaG"])
    assert {r["rel"] for r in first.select("rel").distinct().collect()} == {"CbG", "DaG"}
    assert all("rel=CbG" in f or "rel=DaG" in f for f in first.inputFiles())
    long = folder.edge_rows().where("rel = 'BINDS_CbG' and src_key is not null and dst_key is not null").count()
    short = folder.edge_rows().where("rel = 'CbG' and src_key is not null and dst_key is not null").count()
    kept = first.where("rel = 'CbG'").agg(F.sum("rows")).first()[0]
    assert long and short and kept == 2 * (long + short)
    assert g.links(["CbG", "CtD"]).where("rel = 'CtD'").count() > 0


def test_partitioned_tables_keep_types_exact(spark):
    rows = [("", 1), (None, 2), ("007", 3), ("1.0", 4), ("a/b=c", 5)]
    stored = write_table(spark.createDataFrame(rows, "rel string, n int"), tempfile.mkdtemp(prefix="run-") + "/t", "rel")
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[1]) == rows


def test_repeated_rows_are_spread(spark):
    hot = spark.createDataFrame([("hot", 25_001), ("once", 1)], "k string, n bigint")
    copies = repeated(hot, "n", slice_rows=100)
    assert {r["k"]: r["count"] for r in copies.groupBy("k").count().collect()} == {"hot": 25_001, "once": 1}
    assert copies.where("k = 'hot'").select(F.spark_partition_id()).distinct().count() > 4


def test_endpoints_are_aggregated_before_they_meet_the_nodes(spark):
    nodes = spark.createDataFrame([("a", "A", "Gene")], "key string, name string, kind string")
    edges = spark.createDataFrame([("a", "GiG", "b")] * 3, "src_key string, rel string, dst_key string")
    vertices = build_vertices(nodes, edges)
    assert sorted((r["key"], r["placeholder"]) for r in vertices.collect()) == [("a", False), ("b", True)]
    plan = vertices._jdf.queryExecution().optimizedPlan().toString()
    # The plan is printed from the top: the edge rows are grouped below the join, right above their generator.
    join = plan.index("Join Left")
    assert "Aggregate" in plan[join : plan.index("Generate explode", join)]


def test_kinds_are_looked_up_without_sorting_edge_rows(spark):
    nodes = spark.createDataFrame([("a", "Gene"), ("b", "Disease")], "key string, kind string")
    rows = [("a", "DaG", "b"), ("b", "DaG", "a"), ("a", "DaG", "b"), ("a", "GiG", "a")]
    edges = spark.createDataFrame(rows, "src_key string, rel string, dst_key string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert "SortMergeJoin" not in with_endpoint_kinds(edges, nodes)._jdf.queryExecution().executedPlan().toString()
        got = sorted(tuple(r) for r in metaedge_summary(edges, nodes).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [("DaG", 3, 1, 2, 0, ["Disease>Gene", "Gene>Disease"]), ("GiG", 1, 1, 0, 1, ["Gene>Gene"])]
