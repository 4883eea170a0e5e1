"""Matching nodes of two graphs, against a comparison of all pairs."""

import random
import re
import tempfile
import unicodedata
from collections import defaultdict

from tests.compare import data_dir
from weft.operators.graph import Graph
from weft.operators.node_matching import folded_name, match_nodes, profiles
from weft.plans.property_jobs import match_file_to_database
from weft.session import Stager


def plain_fold(name):
    return re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", name or "").lower())


def plain_profiles(nodes, edges):
    named = {key: (kind, plain_fold(name)) for key, name, kind in nodes if plain_fold(name)}
    found = defaultdict(set)
    for a, rel, b in edges:
        for own, other in ((a, b), (b, a)):
            if own in named and other in named and named[own][0] == "Compound":
                found[own].add((rel, named[other][1]))
    return found, named


def plain_matches(left, right):
    (a, a_names), (b, b_names) = plain_profiles(*left), plain_profiles(*right)
    pairs = {(x, y): len(a[x] & b[y]) / len(a[x] | b[y]) for x in a for y in b if a_names[x] == b_names[y] and a[x] & b[y]}
    best = lambda x, y, s: all(s > t for (v, w), t in pairs.items() if (v == x) != (w == y))
    return {(x, y, s) for (x, y), s in pairs.items() if best(x, y, s)}


def random_graph(rng, prefix, genes):
    nodes = [(f"{prefix}{i}", rng.choice(["Ab-C", "abc", "ÁBC", "x y", None, "--"]), "Compound") for i in range(25)]
    nodes += [(f"{prefix}g{i}", f"Gene {i % 7}", "Gene") for i in range(genes)]
    edges = [(f"{prefix}{rng.randrange(25)}", rng.choice(["CbG", "CdG"]), f"{prefix}g{rng.randrange(genes)}") for _ in range(90)]
    return nodes, edges + [(f"{prefix}1", "CrC", f"{prefix}1"), (f"{prefix}2", "CbG", "unknown")]


def test_matches_equal_all_pairs(spark):
    rng = random.Random(5)
    node, edge = "key string, name string, kind string", "src_key string, rel string, dst_key string"
    for _ in range(3):
        left, right = random_graph(rng, "a", 9), random_graph(rng, "b", 8)
        # Some nodes of the second graph are copies of those of the first, as in two exports of one source.
        right[0][:8] = [(f"b{i}", *left[0][i][1:]) for i in range(8)]
        copied = [(s.replace("a", "b"), r, d.replace("a", "b")) for s, r, d in left[1] if s[1:] in "01234567"]
        right = right[0], [e for e in right[1] if e[0][1:] not in "01234567"] + copied
        stage = Stager(spark, tempfile.mkdtemp(prefix="run-"))
        both = [profiles(Graph.from_rows(spark.createDataFrame(n, node), spark.createDataFrame(e, edge)), ["Compound"]) for n, e in (left, right)]
        got = {(r["left"], r["right"], r["similarity"]) for r in match_nodes(*both, stage).collect()}
        assert got == plain_matches(left, right)


def test_folded_names(spark):
    names = ["Éa-1", "ÅKK", "α-Beta", "", None, "İx", "ß", "é", "é"]
    rows = spark.createDataFrame([(n,) for n in names], "name string").select("name", folded_name("name").alias("folded"))
    assert all((r["folded"] or "") == plain_fold(r["name"]) for r in rows.collect())


def test_no_node_is_matched_twice(spark):
    rows = match_file_to_database(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len({r["key"] for r in rows}) == len({r["id"] for r in rows}) > 0
    assert all(0 < r["similarity"] <= 1 and r["kind"] in ("Compound", "Disease") for r in rows)
