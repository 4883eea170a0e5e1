"""Jobs that load, clean, encode and traverse the graph of a node file and an edge file."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.metapath import Metapath
from weft.operators.clean import EDGE_COLUMNS, NODE_COLUMNS, invalid_rows as invalid_rows_op
from weft.operators.clean import normalize_rel_types as normalize_op
from weft.operators.clean import quarantine, valid_edges, valid_nodes
from weft.operators.graph import (
    anchor_nodes as anchor_nodes_op,
    assert_no_id_collision,
    build_vertices,
    edges_of_type as edges_of_type_op,
    encode_edges as encode_edges_op,
    encode_nodes as encode_nodes_op,
    nodes_of_kind as nodes_of_kind_op,
    symmetrize as symmetrize_op,
    typed_degrees as typed_degrees_op,
    with_endpoint_kinds,
)
from weft.operators.traverse import expand as expand_op
from weft.operators.traverse import collapsed_arcs, list_paths, repeated
from weft.functions import damped
from weft.plans.context import ANCHOR_KIND, ANCHOR_NAMES, file_graph, stored_graph
from weft.session import new_folder, write_table
from weft.sources.tables import TableFolder
from weft.sources.text_files import read_edges, write_edges_csv, write_nodes_csv
from weft.vocabulary import DEFAULT_W, STANDARD_METAPATHS

CLEAN_EDGE_COLUMNS = ("src_key", "rel", "dst_key", "src_kind", "dst_kind", "recorded_at")



@dataclass(frozen=True)
class IngestResult:
    vertices: DataFrame
    edges: DataFrame
    quarantine: DataFrame


def ingest(nodes: DataFrame, edges: DataFrame, vocabulary: DataFrame, out: str) -> IngestResult:
    """Validate node and edge rows, quarantine bad ones, normalize types and write clean tables.

    Writes ``out/vertices`` (the vertex table), ``out/edges`` (one row per valid edge row with
    endpoint kinds, partitioned by type) and ``out/quarantine`` (rejected rows with the reason).
    """
    bad = quarantine(nodes, NODE_COLUMNS, "nodes").unionByName(quarantine(edges, EDGE_COLUMNS, "edges"))
    rejected = write_table(bad, f"{out}/quarantine")
    good_edges = normalize_op(valid_edges(edges), vocabulary, "short")
    vertices = write_table(build_vertices(valid_nodes(nodes), good_edges), f"{out}/vertices")
    clean = with_endpoint_kinds(good_edges, vertices).select(*CLEAN_EDGE_COLUMNS)
    stored = write_table(clean, f"{out}/edges", partition_by="rel").select(*CLEAN_EDGE_COLUMNS)
    return IngestResult(vertices, stored, rejected)


def graph_ingest_clean(spark: SparkSession, tables: str) -> DataFrame:
    """Read both files by position, quarantine bad rows, and write the clean vertex and edge tables."""
    folder = TableFolder(spark, tables)
    result = ingest(folder.node_rows(), folder.edge_rows(), folder.vocabulary, new_folder(spark, "ingest"))
    return result.edges


def invalid_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Every node or edge row that cannot enter the graph, with the reason."""
    folder = TableFolder(spark, tables)
    return invalid_rows_op(folder.node_rows(), folder.edge_rows())


def build_graph(spark: SparkSession, tables: str) -> DataFrame:
    """The vertex table: one row per node key, isolated nodes kept, placeholders for unknown endpoints."""
    return file_graph(spark, tables).vertices


def vertex_count(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices of the built graph, placeholders included."""
    return file_graph(spark, tables).vertices.agg(F.count(F.lit(1)).alias("n"))


def edge_count(spark: SparkSession, tables: str) -> DataFrame:
    """Stored edge rows: not mirrored, repeats included."""
    return valid_edges(TableFolder(spark, tables).edge_rows()).agg(F.count(F.lit(1)).alias("n"))


def graph_load_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Vertex and edge counts of the directed graph built from both files, in one aggregation."""
    g = file_graph(spark, tables)
    tagged = g.vertices.select(F.lit(1).alias("v"), F.lit(0).alias("e")).unionByName(
        g.edges.select(F.lit(0).alias("v"), F.lit(1).alias("e"))
    )
    return tagged.agg(F.sum("v").cast("long").alias("vertices"), F.sum("e").cast("long").alias("edges"))


def encode_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Valid node rows with a stable 64-bit id; fails when two keys share an id."""
    nodes = TableFolder(spark, tables).node_rows()
    encoded = encode_nodes_op(nodes)
    edges = valid_edges(TableFolder(spark, tables).edge_rows())
    keys = encoded.select("key").unionByName(
        edges.select(F.explode(F.array("src_key", "dst_key")).alias("key"))
    )
    assert_no_id_collision(keys)
    return encoded


def encode_edges(spark: SparkSession, tables: str) -> DataFrame:
    """One directed typed edge per valid row, between numeric ids, with a per-row identity."""
    folder = TableFolder(spark, tables)
    raw = folder.edge_rows()
    with_ids = encode_edges_op(valid_edges(raw))
    return normalize_op(with_ids, folder.vocabulary, "short").select("src", "dst", "src_key", "dst_key", "rel", "eid")


def symmetrize(spark: SparkSession, tables: str, self_loops: str = "twice") -> DataFrame:
    """Both arcs of every valid edge row, for undirected matching."""
    return symmetrize_op(file_graph(spark, tables).edges, self_loops)


def normalize_rel_types(spark: SparkSession, tables: str, style: str = "short") -> DataFrame:
    """The edge file with types converted to short (or long) names."""
    folder = TableFolder(spark, tables)
    return normalize_op(folder.edge_rows(), folder.vocabulary, style).select(
        "src_key", "rel", "dst_key", "source", "recorded_at"
    )


def nodes_of_kind(spark: SparkSession, tables: str, kind: str = "PharmacologicClass") -> DataFrame:
    """Vertices of one kind, matched exactly."""
    return nodes_of_kind_op(file_graph(spark, tables).vertices, kind)


def edges_of_type(spark: SparkSession, tables: str, rel: str = "CtD") -> DataFrame:
    """Arcs of one type after type normalization."""
    return edges_of_type_op(symmetrize_op(file_graph(spark, tables).edges, "twice"), rel)


def anchor_nodes(spark: SparkSession, tables: str, kind: str = ANCHOR_KIND, names=ANCHOR_NAMES) -> DataFrame:
    """Start vertices of a query: the kind and an exact name."""
    return anchor_nodes_op(file_graph(spark, tables).vertices, kind, names)


def typed_degrees(spark: SparkSession, tables: str, self_loops: str = "twice") -> DataFrame:
    """Undirected degree per (key, rel) over all valid edge rows."""
    return typed_degrees_op(file_graph(spark, tables).edges, self_loops)


def expand(spark: SparkSession, tables: str, rel: str = "CbG", kind: str = "Gene") -> DataFrame:
    """One typed hop from the anchors: one row per arc to a neighbour of the kind."""
    g = stored_graph(spark, tables)
    return expand_op(g.links([rel]), g.anchors(), rel, kind)


def match_walks(spark: SparkSession, tables: str, metapath: str = "CbGbCtD") -> DataFrame:
    """Every walk instance of a metapath from the anchors."""
    g = stored_graph(spark, tables)
    mp = Metapath.parse(STANDARD_METAPATHS[metapath])
    return list_paths(g.links(mp.rels), g.anchors(), mp, "walk")


def match_trails(spark: SparkSession, tables: str, metapath: str = "CbGbCtD") -> DataFrame:
    """Every trail instance of a metapath from the anchors: no edge row used twice."""
    g = stored_graph(spark, tables)
    mp = Metapath.parse(STANDARD_METAPATHS[metapath])
    return list_paths(g.links(mp.rels), g.anchors(), mp, "trail")


def arc_weights(spark: SparkSession, tables: str, w: float = DEFAULT_W) -> DataFrame:
    """Every arc with its hop weight, written for reuse across metapaths."""
    folder, out = TableFolder(spark, tables), new_folder(spark, "arc-weights")
    edges = normalize_op(valid_edges(folder.edge_rows()), folder.vocabulary, "short")
    arcs = write_table(collapsed_arcs(edges), f"{out}/arcs")
    loop = F.col("src_key") == F.col("dst_key")
    copies = (F.col("rows") * F.when(loop, 2).otherwise(1)).alias("copies")
    degrees = arcs.select("src_key", "rel", copies).groupBy("src_key", "rel").agg(F.sum("copies").alias("src_degree"))
    weights = (
        arcs.join(degrees, ["src_key", "rel"])
        .join(degrees.select(F.col("src_key").alias("dst_key"), "rel", F.col("src_degree").alias("dst_degree")), ["dst_key", "rel"])
        .select("src_key", "rel", "dst_key", (damped("src_degree", w) * damped("dst_degree", w)).alias("weight"), copies)
    )
    return repeated(write_table(weights, f"{out}/weights", partition_by="rel"), "copies")


def export_graph(vertices: DataFrame, edges: DataFrame, out: str) -> tuple[str, str]:
    """Write real vertices and edge rows as node and edge text files; returns both folders."""
    nodes_dir, edges_dir = f"{out}/nodes", f"{out}/edges"
    write_nodes_csv(vertices.where(~F.col("placeholder")), nodes_dir)
    write_edges_csv(edges, edges_dir)
    return nodes_dir, edges_dir


def export_graph_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Write the clean graph as node and edge text files and read the edge files back by position."""
    g = file_graph(spark, tables)
    _, edges_dir = export_graph(g.vertices, g.edges, new_folder(spark, "export"))
    return read_edges(spark, edges_dir)
