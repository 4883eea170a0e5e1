"""Which nodes of two graphs are the same, judged by name and by what surrounds them.

Nodes are compared only where kind and folded name agree. A node's profile is the set of edge types and
neighbour names around it, and two profiles are as similar as the share of entries that both have.

Many nodes may carry one name, so not all of their pairs are compared. Two profiles of a similarity of
``CLEAR`` or more share one of the rarer half of their entries, which finds nearly all true matches
through few pairs. Only nodes without such a partner are compared through all of their entries.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.operators.graph import Graph

CLEAR = 0.5
GROUP = ["kind", "name"]


@functools.lru_cache(maxsize=1)
def accented_letters() -> tuple[str, str]:
    """All characters that hold an accented or special form of a-z or 0-9, and these plain forms."""
    found = []
    for point in range(0x80, sys.maxunicode + 1):
        plain = [c for c in unicodedata.normalize("NFD", chr(point)).lower() if c.isascii() and c.isalnum()]
        if len(plain) == 1:
            found.append((chr(point), plain[0]))
    return "".join(a for a, _ in found), "".join(b for _, b in found)


def folded_name(name: Column | str) -> Column:
    """A name without accents, case and anything but the letters a-z and digits."""
    return F.regexp_replace(F.lower(F.translate(name, *accented_letters())), "[^a-z0-9]", "")


def profiles(graph: Graph, kinds: Sequence[str]) -> DataFrame:
    """``node, kind, name, entry``: each edge type and folded neighbour name around the nodes of some kinds, once.

    Placeholders and nodes without a folded name count neither as nodes nor as neighbours.
    """
    named = graph.vertices.where(~F.col("placeholder")).select("key", "kind", folded_name("name").alias("name")).where("name != ''")
    ends = F.array(F.struct(F.col("src_key").alias("node"), F.col("dst_key").alias("other")),
                   F.struct(F.col("dst_key").alias("node"), F.col("src_key").alias("other")))
    own = named.where(F.col("kind").isin(list(kinds))).withColumnRenamed("key", "node")
    around = graph.edges.select("rel", F.inline(ends)).join(own, "node").distinct()
    others = named.select(F.col("key").alias("other"), F.col("name").alias("other_name"))
    entry = F.concat_ws(" ", "other_name", "rel").alias("entry")
    return around.join(others, "other").select("node", *GROUP, entry).distinct()


def _ranked(profile: DataFrame, spread: DataFrame, side: str) -> DataFrame:
    """The entries of each node, the rarest of its group first, with their number."""
    of_node = Window.partitionBy("node")
    return profile.join(spread, [*GROUP, "entry"]).select(
        F.col("node").alias(side), *GROUP, "entry", F.row_number().over(of_node.orderBy("spread", "entry")).alias("place"),
        F.count(F.lit(1)).over(of_node).alias(f"{side}_size"),
    )


def similar_pairs(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """``left, right, kind, name, similarity`` of all pairs of a group above 0 and not below ``least``."""

    def telling(rows: DataFrame, side: str) -> DataFrame:
        # Without a common entry among these, too few are left to reach the similarity.
        size = F.col(f"{side}_size")
        return rows.where(F.col("place") <= size - F.ceil(size * least) + 1).drop("place")

    pairs = telling(left, "left").join(telling(right, "right"), [*GROUP, "entry"]).drop("entry").distinct()
    common = pairs.join(left.select("left", "entry"), "left").join(right.select("right", "entry"), ["right", "entry"])
    counted = common.groupBy("left", "right", *GROUP, "left_size", "right_size").agg(F.count(F.lit(1)).alias("common"))
    similarity = F.col("common") / (F.col("left_size") + F.col("right_size") - F.col("common"))
    return counted.select("left", "right", *GROUP, similarity.alias("similarity")).where(F.col("similarity") >= least)


def _only_best(pairs: DataFrame, side: str, other: str) -> DataFrame:
    """The pairs that are better than every other pair of the node on one side."""
    equal = pairs.groupBy(side, "similarity").agg(F.count(F.lit(1)).alias("equal"), F.min(other).alias(other))
    best = equal.groupBy(side).agg(F.max(F.struct("similarity", "equal", other)).alias("best"))
    return best.where("best.equal = 1").select(side, f"best.{other}")


def match_nodes(left: DataFrame, right: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``left, right, kind, similarity`` of the nodes that are each other's best partner; ties match nothing.

    Both inputs are ``profiles``. The pairs of a name grow with the square of its nodes only where their
    profiles share common entries and neither has a clear partner.
    """
    spread = stage(left.unionByName(right).groupBy(*GROUP, "entry").agg(F.count(F.lit(1)).alias("spread")))
    left, right = stage(_ranked(left, spread, "left")), stage(_ranked(right, spread, "right"))
    clear = stage(similar_pairs(left, right, CLEAR))
    open_left = left.join(clear, "left", "left_anti").select("left", *GROUP).distinct()
    open_right = right.join(clear, "right", "left_anti").select("right", *GROUP).distinct()
    # A node can still match only where its name has open nodes on both sides, but any partner may outdo it.
    groups = open_left.select(*GROUP).distinct().join(open_right.select(*GROUP).distinct(), GROUP)
    open_left, open_right = (stage(rows.join(groups, GROUP, "left_semi")) for rows in (open_left, open_right))
    rest = similar_pairs(left.join(open_left, "left", "left_semi"), right, 0.0).unionByName(
        similar_pairs(left.join(open_left, GROUP, "left_semi"), right.join(open_right, "right", "left_semi"), 0.0)
    )
    pairs = stage(clear.unionByName(rest).distinct())
    best = _only_best(pairs, "left", "right").join(_only_best(pairs, "right", "left"), ["left", "right"])
    return pairs.join(best, ["left", "right"]).select("left", "right", "kind", "similarity")
