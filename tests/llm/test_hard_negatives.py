import math
import random

import pytest
from pyspark.sql import functions as F

from weft.llm import hard_negatives as h

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, is_anchor, positives=5, negatives=3):
    """Every score of every anchor, sorted and cut."""
    known = {
        r[0]: ([math.floor(256 * x) for x in r[1]], r[2])
        for r in rows
        if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])
    }
    out = set()
    for anchor, (vector, label) in known.items():
        if not is_anchor(anchor):
            continue
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, (v, _) in known.items() if i != anchor)
        own = [(i, -s) for s, i in scores if known[i][1] == label][:positives]
        for positive, top in own:
            window = [(i, -s) for s, i in scores if known[i][1] != label and 50 * top <= -100 * s <= 95 * top]
            out |= {(anchor, positive, n + 1, i, top, s) for n, (i, s) in enumerate(window[:negatives])}
    return out


def vectors(seed, count, spread=1.0):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        # Small steps make many ties; a third of the rows share one vector and one label.
        common = i % 3 == 0
        v = [0.5, 0.25, -0.5, 0.125] if common else [rng.randrange(-4, 5) / 8 * spread for _ in range(4)]
        rows.append((i, v, 1 if common else rng.randrange(4), "x"))
    return rows


@pytest.mark.parametrize("spread", [1.0, 3000.0, 2.0**21])
def test_equals_all_scores_sorted(spark, monkeypatch, spread):
    monkeypatch.setattr(h, "BLOCK_ANCHORS", 10)
    rows = vectors(5, 400, spread)
    rows += [(1000, None, 1, ""), (1001, [0.5, None, 0.5, 0.5], 1, ""), (1002, [0.5, float("nan"), 0.5, 0.5], 1, "")]
    rows += [(1003, [float("inf")] * 4, 2, ""), (1004, [0.5] * 4, None, ""), (1005, [0.5, 0.5], 2, ""), (1010, [], 1, "")]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    found = h.hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(rows, lambda i: i % 10 == 0)


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert h.hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    alone = spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 2, "")], SCHEMA)
    assert h.hard_negatives(alone, F.col("vec_id") == 0).collect() == []
