"""Network jobs against plain computations on small random graphs with repeated rows, self-loops and odd nodes."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from weft.operators.graph import anchor_nodes
from weft.plans.change_jobs import dwpc_delta
from weft.plans.scoring import pushdown_variant_dwpc, trail_batch

TYPES = {"INTERACTS_GiG": ("Gene", "Gene"), "BINDS_CbG": ("Compound", "Gene"), "ASSOCIATES_DaG": ("Disease", "Gene"), "TREATS_CtD": ("Compound", "Disease")}


@pytest.fixture(scope="module", params=[1, 2])
def network(spark, request):
    """Made-up property tables, with their rows."""
    rng, folder = random.Random(request.param), tempfile.mkdtemp(prefix="run-")
    kinds = ["Compound"] * 8 + ["Gene"] * 25 + ["Disease"] * 5
    nodes = [(i, [k, "Extra"], "Valtorazine" if i < 3 else f"n{i}") for i, k in enumerate(kinds)] + [(90, [], None), (91, ["Compound"], "Valtorazine")]
    rels = []
    for rel, (a, b) in TYPES.items():
        for _ in range(22):
            pair = [rng.choice([i for i, k in enumerate(kinds) if k == kind]) for kind in (a, b)]
            rels += [(*rng.sample(pair, 2), rel)] * rng.choice([1, 1, 3])
    rels += [(2, 777, "BINDS_CbG"), (90, 9, "INTERACTS_GiG")]
    spark.createDataFrame(nodes, "id long, labels array<string>, name string").write.parquet(f"{folder}/db_nodes.parquet")
    spark.createDataFrame(rels, "src long, dst long, relationship string").write.parquet(f"{folder}/db_rels.parquet")
    return folder, {i: (labels or [None])[0] for i, labels, _ in nodes}, rels, [0, 1, 2, 91]


def test_changed_scores_equal_two_full_runs(spark):
    source, runs = data_dir("sf0.001"), []
    for time in ("2026-04-01", "2026-05-01"):
        folder = tempfile.mkdtemp(prefix="run-")
        for name in ("kg_nodes", "kg_edges", "rel_vocabulary", "metapath_catalog"):
            rows = spark.read.parquet(f"{source}/{name}.parquet")
            (rows.where(F.col("recorded_at") < time) if name == "kg_edges" else rows).write.parquet(f"{folder}/{name}.parquet")
        runs.append({tuple(r[:3]): (r[3], r[4]) for r in trail_batch(spark, folder).collect()})
    before, after = runs
    pairs = {k: (*before.get(k, (0, 0.0)), *after.get(k, (0, 0.0))) for k in before | after}
    changed = {k: pytest.approx(v) for k, v in pairs.items() if v[0] != v[2] or abs(v[1] - v[3]) > 1e-9 * max(v[1], v[3])}
    assert changed and {tuple(r[:3]): tuple(r[3:]) for r in dwpc_delta(spark, source, "2026-04-01T00:00:00Z", "2026-05-01T00:00:00Z").collect()} == changed
    assert dwpc_delta(spark, source, "2030-01-01T00:00:00Z", "2031-01-01T00:00:00Z").collect() == []
