"""Scoring of paths matched elsewhere, against a supplied degree table.

A path table holds ``node_ids`` and ``rels`` lists. Identical rows are separate paths, so every row
gets an identity on the scan, before any shuffle. Its 2K degree lookups are exploded into one
table, joined to the degrees in a single shuffle and regrouped per path; a missing degree fails the
job instead of dropping the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions import degree_product, require_degree


def path_degrees(paths: DataFrame, degrees: DataFrame) -> DataFrame:
    """Each path with ``degrees``: deg(n0,r0), deg(n1,r0), deg(n1,r1), ..., deg(nK,r(K-1)).

    ``degrees`` has columns id, rel, degree with one row per (id, rel).
    """
    keep = [c for c in paths.columns if c not in ("node_ids", "rels")]
    with_id = paths.withColumn("_pid", F.monotonically_increasing_id())
    hops = with_id.select(
        "_pid", *keep, "node_ids", "rels", F.posexplode("rels").alias("_hop", "_rel")
    )
    ends = hops.select(
        "_pid", *keep, "node_ids", "rels", "_rel",
        F.inline(
            F.array(
                F.struct((F.col("_hop") * 2).alias("_slot"), F.get("node_ids", F.col("_hop")).alias("_node")),
                F.struct((F.col("_hop") * 2 + 1).alias("_slot"), F.get("node_ids", F.col("_hop") + 1).alias("_node")),
            )
        ),
    )
    lookup = degrees.select(F.col("id").alias("_node"), F.col("rel").alias("_rel"), F.col("degree").alias("_deg"))
    # The check is a filter, so it runs even when a later projection drops the degrees.
    looked = ends.join(lookup, ["_node", "_rel"], "left").where(
        require_degree(F.col("_deg"), "a supplied path") > 0
    )
    grouped = looked.groupBy("_pid").agg(
        *[F.first(c).alias(c) for c in keep],
        F.first("node_ids").alias("node_ids"),
        F.first("rels").alias("rels"),
        F.sort_array(F.collect_list(F.struct("_slot", "_deg"))).alias("_d"),
    )
    # Paths without hops have no degree rows; they keep an empty degree list.
    empty = with_id.where(F.size("rels") == 0).select(
        "_pid", *keep, "node_ids", "rels", F.array().cast("array<bigint>").alias("degrees")
    )
    scored = grouped.select(
        "_pid", *keep, "node_ids", "rels", F.transform("_d", lambda x: x["_deg"]).cast("array<bigint>").alias("degrees")
    )
    return scored.unionByName(empty).drop("_pid")


def path_degree_product(paths_with_degrees: DataFrame, w: float = 0.4) -> DataFrame:
    """Adds ``pdp``, the product of ``d ** -w`` over the path's degrees."""
    return paths_with_degrees.withColumn("pdp", degree_product("degrees", w))


def dwpc_from_paths(scored_paths: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Sum of PDP and number of paths per (group..., first node, last node)."""
    return (
        scored_paths.groupBy(
            *group,
            F.element_at("node_ids", 1).alias("source"),
            F.element_at("node_ids", -1).alias("target"),
        )
        .agg(F.count(F.lit(1)).alias("path_count"), F.sum("pdp").alias("dwpc"))
    )
