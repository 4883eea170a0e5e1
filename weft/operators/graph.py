"""The graph model: vertex table, clean edge rows, arcs and typed degrees.

A vertex is one distinct node key. Its name and kind come from the smallest (name, kind) pair among
its valid node rows; an edge endpoint without any node row becomes a placeholder vertex named
'name' of kind 'kind', which matches no real kind. Edges are undirected: every edge row can be
walked both ways, and repeated rows are separate edges.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions import node_id
from weft.operators.clean import normalize_rel_types, valid_edges, valid_nodes
from weft.vocabulary import PLACEHOLDER_KIND, PLACEHOLDER_NAME

SELF_LOOP_RULES = ("twice", "once")


@dataclass(frozen=True)
class Graph:
    """A typed multigraph as two DataFrames.

    ``vertices``: key, name, kind, placeholder. ``edges``: one row per valid edge row with
    src_key, rel, dst_key and any further columns of the input (source, recorded_at).
    """

    vertices: DataFrame
    edges: DataFrame

    @classmethod
    def from_rows(cls, nodes: DataFrame, edges: DataFrame, vocabulary: DataFrame | None = None) -> Graph:
        """Build the graph from raw node and edge rows: validate, normalize types, add placeholders."""
        good_edges = valid_edges(edges)
        if vocabulary is not None:
            good_edges = normalize_rel_types(good_edges, vocabulary, "short")
        return cls(build_vertices(valid_nodes(nodes), good_edges), good_edges)

    @classmethod
    def from_property_graph(cls, vertices: DataFrame, edges: DataFrame) -> Graph:
        """Graph of a property-graph export; keys are the native ids, no placeholders occur."""
        return cls(
            vertices.select("key", "name", "kind", F.lit(False).alias("placeholder")),
            edges,
        )

    def arcs(self, self_loops: str = "twice") -> DataFrame:
        return symmetrize(self.edges, self_loops)

    def degrees(self, self_loops: str = "twice") -> DataFrame:
        return typed_degrees(self.edges, self_loops)


def node_vertices(nodes: DataFrame) -> DataFrame:
    """One vertex per distinct key of the valid node rows."""
    return nodes.groupBy("key").agg(F.min(F.struct("name", "kind")).alias("_nk")).select(
        "key", F.col("_nk.name").alias("name"), F.col("_nk.kind").alias("kind"), F.lit(False).alias("placeholder")
    )


def build_vertices(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One vertex per distinct valid node key, plus placeholders for unknown edge endpoints.

    Both sides are aggregated before they meet, so a key repeated in a third of all rows costs one
    partial-aggregate row per partition, not a hot shuffle partition. An anti join would be moved below the
    aggregation of the endpoints and so sort all edge rows; a left join stays above it.
    """
    real = node_vertices(nodes)
    endpoints = edges.select(F.explode(F.array("src_key", "dst_key")).alias("key")).distinct()
    missing = endpoints.join(real.select("key", F.lit(True).alias("known")), "key", "left").where(F.col("known").isNull())
    placeholders = missing.select(
        "key", F.lit(PLACEHOLDER_NAME).alias("name"), F.lit(PLACEHOLDER_KIND).alias("kind"),
        F.lit(True).alias("placeholder"),
    )
    return real.unionByName(placeholders)


def _check_rule(self_loops: str) -> None:
    if self_loops not in SELF_LOOP_RULES:
        raise ValueError(f"self_loops must be one of {SELF_LOOP_RULES}, not {self_loops!r}")


def symmetrize(edges: DataFrame, self_loops: str = "twice") -> DataFrame:
    """Both arcs of every edge row, nothing deduplicated; ``self_loops='once'`` keeps one arc of a loop.

    The type stays outside the generated struct, so a filter on it is pushed below the mirror and
    reaches the scan.
    """
    _check_rule(self_loops)
    fwd = F.struct(F.col("src_key").alias("a"), F.col("dst_key").alias("b"))
    rev = F.struct(F.col("dst_key").alias("a"), F.col("src_key").alias("b"))
    both = F.array(fwd, rev)
    pairs = F.when(F.col("src_key") == F.col("dst_key"), F.array(fwd)).otherwise(both) if self_loops == "once" else both
    return edges.select("rel", F.inline(pairs)).select(
        F.col("a").alias("src_key"), "rel", F.col("b").alias("dst_key")
    )


def typed_degrees(edges: DataFrame, self_loops: str = "twice") -> DataFrame:
    """Undirected degree per (key, rel); no rows for degree zero.

    Partial aggregation collapses a hub's rows on the map side, so hubs do not skew the shuffle.
    """
    _check_rule(self_loops)
    ends = F.array("src_key", "dst_key")
    if self_loops == "once":
        ends = F.when(F.col("src_key") == F.col("dst_key"), F.array("src_key")).otherwise(ends)
    return (
        edges.select(F.explode(ends).alias("key"), "rel")
        .groupBy("key", "rel")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def nodes_of_kind(vertices: DataFrame, kind: str) -> DataFrame:
    """Vertices whose kind equals ``kind`` exactly; placeholders never match a real kind."""
    return vertices.where(F.col("kind") == F.lit(kind)).select("key", "name", "kind")


def edges_of_type(arcs: DataFrame, rel: str) -> DataFrame:
    """Arcs whose type equals ``rel`` exactly."""
    return arcs.where(F.col("rel") == F.lit(rel))


def anchor_nodes(vertices: DataFrame, kind: str, names: list[str] | tuple[str, ...] | None) -> DataFrame:
    """Start vertices: the given kind and an exact name match; ``names=None`` takes the whole kind."""
    out = vertices.where(F.col("kind") == F.lit(kind))
    if names is not None:
        out = out.where(F.col("name").isin(list(names))) if names else out.where(F.lit(False))
    return out.select("key", "name", "kind")


def encode_nodes(nodes: DataFrame) -> DataFrame:
    """Valid node rows with a stable 64-bit ``id`` computed from the key alone."""
    return valid_nodes(nodes).select(node_id("key").alias("id"), "key", "name", "kind")


def id_collisions(keys: DataFrame) -> DataFrame:
    """Ids shared by two different keys; the aggregation is partial, so repeated keys do not skew it."""
    return (
        keys.select(node_id("key").alias("id"), "key")
        .groupBy("id")
        .agg(F.min("key").alias("key_a"), F.max("key").alias("key_b"))
        .where(F.col("key_a") != F.col("key_b"))
    )


def assert_no_id_collision(keys: DataFrame) -> None:
    """Fail when two distinct keys hash to the same id."""
    clash = id_collisions(keys).limit(1).collect()
    if clash:
        row = clash[0]
        raise ValueError(f"node id {row['id']} is shared by keys {row['key_a']!r} and {row['key_b']!r}")


def encode_edges(edges: DataFrame) -> DataFrame:
    """One directed typed edge per valid row, with numeric endpoint ids and a per-row identity.

    ``eid`` is assigned right on the scan, before any shuffle: the scan splits and their row order
    are fixed, so a recomputed partition gets the same ids, and both arcs of a row share it.
    """
    return edges.withColumn("eid", F.monotonically_increasing_id()).select(
        node_id("src_key").alias("src"), node_id("dst_key").alias("dst"), "src_key", "dst_key", "rel", "eid"
    )


def with_end_kind(edges: DataFrame, vertices: DataFrame, end: str) -> DataFrame:
    """Attach ``src_kind`` or ``dst_kind`` to every edge row; ``end`` is ``src`` or ``dst``.

    A task holds its share of the vertices and lets the edge rows pass, so a hub's rows are never sorted in memory.
    """
    kinds = vertices.select(F.col("key").alias(f"{end}_key"), F.col("kind").alias(f"{end}_kind"))
    return edges.join(kinds.hint("shuffle_hash"), f"{end}_key", "left")


def with_endpoint_kinds(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Attach ``src_kind`` and ``dst_kind`` from the vertex table to every edge row."""
    return with_end_kind(with_end_kind(edges, vertices, "src"), vertices, "dst")
