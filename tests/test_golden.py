"""Scores on a 10-node graph against brute-force values, and one change at a time."""

import pytest
from pyspark.sql import functions as F

from tests.graphs import GOLDEN_EDGES, GOLDEN_NODES, GOLDEN_SCORES
from weft import Graph, Metapath
from weft.operators.graph import anchor_nodes, typed_degrees
from weft.operators.traverse import dwpc, link_table, list_paths
from weft.plans.scoring import by_name
from weft.vocabulary import STANDARD_METAPATHS


def make_graph(spark, nodes=GOLDEN_NODES, edges=GOLDEN_EDGES):
    n = spark.createDataFrame(nodes, "key string, name string, kind string")
    e = spark.createDataFrame(edges, "src_key string, rel string, dst_key string")
    return Graph.from_rows(n, e)


def scores(spark, graph, mid, mode, names=("Furosemide",), w=0.4):
    links = link_table(graph)
    anchors = anchor_nodes(graph.vertices, "Compound", list(names))
    rows = dwpc(links, anchors, Metapath.parse(STANDARD_METAPATHS[mid]), w, mode).collect()
    return {r["target"]: (r["path_count"], round(r["dwpc"], 6)) for r in rows}


@pytest.fixture(scope="module")
def golden(spark):
    g = make_graph(spark)
    return Graph(g.vertices.cache(), g.edges.cache())


@pytest.mark.parametrize("mid,mode", sorted(GOLDEN_SCORES))
def test_golden_scores(spark, golden, mid, mode):
    assert scores(spark, golden, mid, mode) == GOLDEN_SCORES[(mid, mode)]


@pytest.mark.parametrize("mode", ["walk", "trail"])
def test_listing_agrees_with_per_hop_sums(spark, golden, mode):
    links = link_table(golden)
    anchors = anchor_nodes(golden.vertices, "Compound", ["Furosemide"])
    for mid, el in STANDARD_METAPATHS.items():
        mp = Metapath.parse(el)
        listed = list_paths(links, anchors, mp, mode).groupBy(F.element_at("node_keys", -1).alias("t")).count()
        listed = {r["t"]: r["count"] for r in listed.collect()}
        summed = {t: c for t, (c, _) in scores(spark, golden, mid, mode).items()}
        assert listed == summed, mid


def test_parallel_edge(spark):
    g = make_graph(spark, edges=GOLDEN_EDGES + [("c1", "CbG", "g2")])
    assert scores(spark, g, "CbGbCtD", "walk") == {"d1": (6, 1.184215)}
    assert scores(spark, g, "CbGbCtD", "trail") == {"d1": (3, 0.641979)}


def test_reciprocal_row(spark):
    g = make_graph(spark, edges=GOLDEN_EDGES + [("c2", "CrC", "c1")])
    assert scores(spark, g, "CrCtD", "trail") == {"d1": (2, 0.740214)}


def test_self_loop(spark):
    g = make_graph(spark, edges=GOLDEN_EDGES + [("c1", "CrC", "c1")])
    assert scores(spark, g, "CrCtD", "walk") == {"d1": (3, 0.999499)}
    assert scores(spark, g, "CrCtD", "trail") == {"d1": (2, 0.870551)}


def test_unknown_endpoint_becomes_placeholder(spark):
    g = make_graph(spark, edges=GOLDEN_EDGES + [("c1", "CbG", "gX")])
    v = {r["key"]: (r["name"], r["kind"], r["placeholder"]) for r in g.vertices.collect()}
    assert len(v) == 11 and v["gX"] == ("name", "kind", True)
    assert scores(spark, g, "CbGaD", "walk") == {"d1": (1, 0.370107), "d2": (2, 0.768848)}


def test_shared_name_by_key_and_by_name(spark):
    nodes = [(k, "Furosemide" if k == "c2" else n, kind) for k, n, kind in GOLDEN_NODES]
    g = make_graph(spark, nodes=nodes)
    links = link_table(g)
    anchors = anchor_nodes(g.vertices, "Compound", ["Furosemide"])
    keyed = dwpc(links, anchors, Metapath.parse(STANDARD_METAPATHS["CbGaD"]), 0.4, "walk")
    got = {(r["source"], r["target"]): (r["path_count"], round(r["dwpc"], 6)) for r in keyed.collect()}
    assert got[("c2", "d1")] == (1, 0.574349) and got[("c2", "d2")] == (1, 0.435275)
    named = {(r["source_name"], r["target_name"]): (r["path_count"], round(r["dwpc"], 6))
             for r in by_name(keyed, g.vertices).collect()}
    assert named == {("Furosemide", "D1"): (2, 1.009624), ("Furosemide", "D2"): (3, 1.339501)}


def test_isolated_node_and_duplicate_key(spark):
    g = make_graph(spark, nodes=GOLDEN_NODES + [("c9", "Solo", "Compound"), ("c2", "Alpha", "Compound")])
    v = {r["key"]: r["name"] for r in g.vertices.collect()}
    assert len(v) == 11 and v["c2"] == "Alpha" and "c9" in v
    assert typed_degrees(g.edges).where("key = 'c9'").count() == 0
    assert scores(spark, g, "CbGaD", "trail") == GOLDEN_SCORES[("CbGaD", "trail")]


def test_unknown_anchor_gives_no_rows_and_full_schema(spark, golden):
    links = link_table(golden)
    anchors = anchor_nodes(golden.vertices, "Compound", ["furosemide"])
    out = dwpc(links, anchors, Metapath.parse(STANDARD_METAPATHS["CbGaD"]))
    assert out.count() == 0
    assert out.columns == ["source", "target", "path_count", "dwpc"]


def test_quote_in_a_name(spark):
    nodes = [(k, "O'Neil" if k == "c1" else n, kind) for k, n, kind in GOLDEN_NODES]
    g = make_graph(spark, nodes=nodes)
    assert scores(spark, g, "CbGaD", "trail", names=("O'Neil",)) == GOLDEN_SCORES[("CbGaD", "trail")]


@pytest.mark.parametrize("elements", [["Compound"], ["Compound", "CbG", "Gene", "DaG"], ["Compound", "", "Gene"]])
def test_bad_metapath_is_rejected(elements):
    with pytest.raises(ValueError):
        Metapath.parse(elements)
