"""Properties of the scores, and a brute-force differential on random multigraphs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from weft import Graph, Metapath
from weft.operators.graph import anchor_nodes, symmetrize, typed_degrees
from weft.operators.traverse import dwpc, dwpc_frontier, link_table, meeting_hops, met_dwpc, pair_dwpc
from weft.plans import scoring
from weft.plans.context import file_graph, store_graph, stored_graph
from weft.session import new_folder

KINDS = {"c": "Compound", "g": "Gene", "d": "Disease"}
TYPES = [("CbG", "c", "g"), ("CtD", "c", "d"), ("CrC", "c", "c"), ("DaG", "d", "g"), ("DrD", "d", "d")]
PATTERNS = [
    ("Compound", "CbG", "Gene", "CbG", "Compound", "CtD", "Disease"),
    ("Compound", "CrC", "Compound", "CrC", "Compound", "CrC", "Compound"),
    ("Compound", "CtD", "Disease", "DrD", "Disease", "DrD", "Disease"),
    ("Compound", "CbG", "Gene", "DaG", "Disease", "DaG", "Gene"),
]


def random_graph(seed):
    """A made-up multigraph with parallel rows, target-first rows and self-loops."""
    rng = random.Random(seed)
    nodes = [(f"{p}{i}", f"{p.upper()}{i % 2}", kind) for p, kind in KINDS.items() for i in range(4)]
    edges = []
    for _ in range(28):
        rel, a, b = rng.choice(TYPES)
        x, y = f"{a}{rng.randrange(4)}", f"{b}{rng.randrange(4)}"
        edges.append((y, rel, x) if rng.random() < 0.2 else (x, rel, y))
    return nodes, edges


def brute_force(nodes, edges, elements, mode, w):
    """Enumerates every path over mirrored edge rows and sums PDPs per (source, target)."""
    kind = {k: kd for k, _, kd in nodes}
    kinds, rels = elements[0::2], elements[1::2]
    arcs = defaultdict(list)
    for eid, (a, r, b) in enumerate(edges):
        arcs[(a, r)].append((eid, b))
        if a != b or mode == "walk":
            arcs[(b, r)].append((eid, a))
    deg = defaultdict(int)
    for (a, r), out in arcs.items():
        deg[(a, r)] += len(out)
    result = defaultdict(lambda: [0, 0.0])

    def go(start, cur, hop, used, pdp):
        if hop == len(rels):
            result[(start, cur)][0] += 1
            result[(start, cur)][1] += pdp
            return
        for eid, nxt in arcs[(cur, rels[hop])]:
            if kind.get(nxt) != kinds[hop + 1]:
                continue
            if mode == "trail" and any(e == eid for e, r in used if r == rels[hop]):
                continue
            weight = deg[(cur, rels[hop])] ** -w * deg[(nxt, rels[hop])] ** -w
            go(start, nxt, hop + 1, used + [(eid, rels[hop])], pdp * weight)

    for k, _, kd in nodes:
        if kd == kinds[0]:
            go(k, k, 0, [], 1.0)
    return {k: (c, round(s, 9)) for k, (c, s) in result.items()}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("mode", ["walk", "trail"])
def test_random_multigraphs_match_brute_force(spark, seed, mode):
    nodes, edges = random_graph(seed)
    g = Graph.from_rows(spark.createDataFrame(nodes, "key string, name string, kind string"),
                        spark.createDataFrame(edges, "src_key string, rel string, dst_key string"))
    links = link_table(g).cache()
    for elements in PATTERNS:
        anchors = anchor_nodes(g.vertices, elements[0], None)
        got = {(r["source"], r["target"]): (r["path_count"], round(r["dwpc"], 9))
               for r in dwpc(links, anchors, Metapath.parse(elements), 0.4, mode).collect()}
        assert got == brute_force(nodes, edges, elements, mode, 0.4), elements


def test_zero_damping_gives_path_counts(spark):
    out = scoring.dwpc(spark, data_dir("sf0.01"), "CbGpPWpGaD", w=0.0)
    assert out.where(F.col("dwpc") != F.col("path_count").cast("double")).count() == 0


def test_trail_never_exceeds_walk(spark):
    folder = data_dir("sf0.01")
    walk = scoring.dwpc(spark, folder, "CbGpPWpGaD", mode="walk").select(
        "source", "target", F.col("path_count").alias("w"))
    trail = scoring.dwpc(spark, folder, "CbGpPWpGaD", mode="trail").select(
        "source", "target", F.col("path_count").alias("t"))
    joined = trail.join(walk, ["source", "target"], "left")
    assert joined.where(F.col("w").isNull() | (F.col("t") > F.col("w"))).count() == 0


def test_reversed_metapath_transposes_unanchored_scores(spark):
    g = stored_graph(spark, data_dir("sf0.01"))
    mp = Metapath.parse(("Compound", "CbG", "Gene", "DaG", "Disease"))
    fwd = dwpc(g.links(mp.rels), g.anchors("Compound", None), mp)
    back = dwpc(g.links(mp.rels), g.anchors("Disease", None), mp.reversed()).select(
        F.col("target").alias("source"), F.col("source").alias("target"),
        F.col("path_count").alias("pc2"), F.col("dwpc").alias("d2"))
    joined = fwd.join(back, ["source", "target"], "full")
    bad = joined.where(F.col("pc2").isNull() | F.col("path_count").isNull() | (F.col("path_count") != F.col("pc2"))
                       | (F.abs(F.col("dwpc") - F.col("d2")) > 1e-9 * F.abs(F.col("dwpc"))))
    assert bad.count() == 0


def test_degrees_sum_to_twice_the_rows(spark):
    g = file_graph(spark, data_dir("sf0.01"))
    deg = typed_degrees(g.edges, "twice").groupBy("rel").agg(F.sum("degree").alias("d"))
    rows = g.edges.groupBy("rel").agg(F.count("*").alias("n"))
    assert deg.join(rows, "rel").where(F.col("d") != 2 * F.col("n")).count() == 0
    assert symmetrize(g.edges).count() == 2 * g.edges.count()


def test_w_sweep_carries_one_score_per_exponent(spark):
    g = stored_graph(spark, data_dir("sf0.01"))
    mp = Metapath.parse(("Compound", "CbG", "Gene", "DaG", "Disease"))
    anchors = g.anchors()
    multi = dwpc_frontier(g.links(mp.rels), anchors, mp, "trail", (0.2, 0.6)).select("source", "target", "dwpc_1")
    single = dwpc(g.links(mp.rels), anchors, mp, 0.6).select("source", "target", "dwpc")
    diff = multi.join(single, ["source", "target"]).where(F.abs(F.col("dwpc_1") - F.col("dwpc")) > 1e-12)
    assert diff.count() == 0


def test_partitioning_does_not_change_results(spark):
    folder = data_dir("sf0.01")
    a = {tuple(r) for r in scoring.dwpc_cbgbctd(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in scoring.dwpc_cbgbctd(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {(s, t, c, round(d, 9)) for s, t, c, d in a} == {(s, t, c, round(d, 9)) for s, t, c, d in b}


def test_sampling_at_rate_one_is_exact(spark):
    from weft.operators.traverse import LinkSample
    from weft.plans.scoring import estimate_dwpc

    g = stored_graph(spark, data_dir("sf0.01"))
    mp = Metapath.parse(("Compound", "CbG", "Gene", "GpPW", "Pathway", "GpPW", "Gene", "DaG", "Disease"))
    exact = {(r["source"], r["target"]): r["dwpc"] for r in dwpc(g.links(mp.rels), g.anchors(), mp).collect()}
    est = estimate_dwpc(g.links(mp.rels), g.anchors(), mp, LinkSample(rate=1.0, replicates=2)).collect()
    assert {(r["source"], r["target"]) for r in est} == set(exact)
    assert all(abs(r["dwpc_estimate"] - exact[(r["source"], r["target"])]) < 1e-9 * exact[(r["source"], r["target"])]
               for r in est)
    assert all(r["dwpc_stderr"] < 1e-6 * r["dwpc_estimate"] for r in est)


def test_sampled_total_is_within_its_standard_error(spark):
    import math

    from weft.operators.traverse import LinkSample

    g = stored_graph(spark, data_dir("sf0.01"))
    mp = Metapath.parse(("Compound", "CbG", "Gene", "GpPW", "Pathway", "GpPW", "Gene", "DaG", "Disease"))
    exact = dwpc(g.links(mp.rels), g.anchors(), mp).agg(F.sum("dwpc")).first()[0]
    reps = 24
    per = dwpc_frontier(g.links(mp.rels), g.anchors(), mp, "trail", (0.4,), sample=LinkSample(rate=0.5, replicates=reps, seed=5))
    totals = {r["replicate"]: r["t"] for r in per.groupBy("replicate").agg(F.sum("dwpc_0").alias("t")).collect()}
    values = [totals.get(i, 0.0) for i in range(reps)]
    mean = sum(values) / reps
    se = math.sqrt(sum((v - mean) ** 2 for v in values) / (reps - 1) / reps)
    assert abs(mean - exact) < 4 * se
    assert se < 0.5 * exact


def test_staged_frontiers_give_the_same_scores(spark):
    from weft.session import Stager

    g = stored_graph(spark, data_dir("sf0.01"))
    mp = Metapath.parse(("Compound", "CbG", "Gene", "GpPW", "Pathway", "GpPW", "Gene", "DaG", "Disease"))
    lazy = {(r["source"], r["target"]): (r["path_count"], round(r["dwpc"], 9))
            for r in dwpc(g.links(mp.rels), g.anchors(), mp).collect()}
    staged = {(r["source"], r["target"]): (r["path_count"], round(r["dwpc"], 9))
              for r in dwpc(g.links(mp.rels), g.anchors(), mp, stage=Stager(spark)).collect()}
    assert lazy == staged and lazy


@pytest.mark.parametrize("mode", ["walk", "trail"])
def test_scores_of_given_pairs_match_brute_force(spark, mode):
    nodes, edges = random_graph(4)
    links = link_table(Graph.from_rows(spark.createDataFrame(nodes, "key string, name string, kind string"),
                                       spark.createDataFrame(edges, "src_key string, rel string, dst_key string"))).cache()
    metapaths = [Metapath.parse(elements) for elements in PATTERNS]
    meet = meeting_hops(links, metapaths, mode)
    assert [meet[mp] > 0 for mp in metapaths] == [True, mode == "walk", True, True]
    for mp in metapaths:
        ends = [[k for k, _, kind in nodes if kind == end] for end in (mp.kinds[0], mp.kinds[-1])]
        pairs = [(a, b) for a in ends[0][1:] for b in ends[1][:-1]]
        expected = {k: v for k, v in brute_force(nodes, edges, mp.elements, mode, 0.4).items() if k in pairs}
        for hops in {meet[mp], 1 if meet[mp] else 0}:
            found = pair_dwpc(links, spark.createDataFrame(pairs, "source string, target string"), mp, hops, 0.4, mode)
            assert {(r[0], r[1]): (r[2], round(r[3], 9)) for r in found.collect()} == expected


def test_halves_meet_where_no_hub_is_expanded(spark):
    """Made-up graph: many compounds share one gene, so the paths over it must meet there."""
    nodes = [("g", "G", "Gene"), ("d", "D", "Disease")] + [(f"c{i}", "C", "Compound") for i in range(30)]
    edges = [(f"c{i}", "CbG", "g") for i in range(30)] + [("c1", "CtD", "d"), ("c2", "CtD", "d")]
    links = link_table(Graph.from_rows(spark.createDataFrame(nodes, "key string, name string, kind string"),
                                       spark.createDataFrame(edges, "src_key string, rel string, dst_key string")))
    assert list(meeting_hops(links, [Metapath.parse(PATTERNS[0])]).values()) == [1]


@pytest.mark.parametrize("mode", ["walk", "trail"])
def test_scores_met_from_both_ends_match_brute_force(spark, mode):
    nodes, edges = random_graph(6)
    links = link_table(Graph.from_rows(spark.createDataFrame(nodes, "key string, name string, kind string"),
                                       spark.createDataFrame(edges, "src_key string, rel string, dst_key string"))).cache()
    starts = ["c1", "c2"]
    anchors = spark.createDataFrame([(a,) for a in starts], "key string")
    metapaths = [Metapath.parse(elements) for elements in PATTERNS]
    for mp, hops in meeting_hops(links, metapaths, mode, 0.5).items():
        if hops:
            found = met_dwpc(links, anchors, mp, hops, lambda df: df, 0.4, mode)
            expected = {k: v for k, v in brute_force(nodes, edges, mp.elements, mode, 0.4).items() if k[0] in starts}
            assert {(r[0], r[1]): (r[2], round(r[3], 9)) for r in found.collect()} == expected


def test_anchors_do_not_expand_a_hub(spark):
    """Made-up graph: 20 anchors share a gene with 180 other compounds, of which one treats the disease."""
    nodes = [("g", "G", "Gene"), ("d", "D", "Disease")] + [(f"c{i}", "A" if i < 20 else "C", "Compound") for i in range(200)]
    edges = [(f"c{i}", "CbG", "g") for i in range(200)] + [("c99", "CtD", "d")]
    graph = Graph.from_rows(spark.createDataFrame(nodes, "key string, name string, kind string"),
                            spark.createDataFrame(edges, "src_key string, rel string, dst_key string"))
    written = []

    def stage(df):
        written.append(df.count())
        return df

    stored = store_graph(graph, new_folder(spark, "hub"))
    scores = scoring.score_metapaths(spark, stored, {"m": Metapath.parse(PATTERNS[0])}, "trail", names=["A"], stage=stage)
    assert sorted((r["source"], r["path_count"]) for r in scores.collect()) == sorted((f"c{i}", 1) for i in range(20))
    assert max(written) <= 40
