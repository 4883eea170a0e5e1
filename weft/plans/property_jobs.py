"""Jobs over a property-graph export and over paths matched by an outside tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.clean import normalize_rel_types
from weft.operators.graph import Graph, symmetrize, typed_degrees
from weft.operators.node_matching import match_nodes, profiles
from weft.operators.paths import dwpc_from_paths as dwpc_from_paths_op
from weft.operators.paths import path_degree_product as pdp_op
from weft.operators.paths import path_degrees as path_degrees_op
from weft.operators.profiles import label_counts
from weft.plans.context import file_graph, property_graph
from weft.session import Stager, new_folder, write_table
from weft.sources.property_graph import from_property_tables as from_property_tables_op
from weft.sources.property_graph import path_rows as path_rows_op
from weft.sources.property_graph import paths_from_rows as paths_from_rows_op
from weft.sources.property_graph import property_edges
from weft.sources.tables import TableFolder
from weft.vocabulary import DEFAULT_W


def db_degrees(db_rels: DataFrame) -> DataFrame:
    """Typed degrees of a relationship table, a self-loop counting once: id, rel, degree."""
    return typed_degrees(property_edges(db_rels), "once").select(F.col("key").alias("id"), "rel", "degree")


def from_property_tables(spark: SparkSession, tables: str) -> DataFrame:
    """The property-graph node export as the engine's vertex table."""
    return from_property_tables_op(TableFolder(spark, tables).db_nodes)


def property_graph_load(spark: SparkSession, tables: str) -> DataFrame:
    """Arcs of the property graph with endpoint kinds; the vertex table is written alongside."""
    folder = TableFolder(spark, tables)
    vertices = folder.db_nodes.select("id", F.get("labels", 0).alias("kind"), "name")
    write_table(vertices, new_folder(spark, "property-vertices"))
    arcs = symmetrize(property_edges(folder.db_rels), "twice")
    kinds = vertices.select("id", "kind")
    src = kinds.select(F.col("id").alias("src"), F.col("kind").alias("src_kind"))
    dst = kinds.select(F.col("id").alias("dst"), F.col("kind").alias("dst_kind"))
    return (
        arcs.select(F.col("src_key").alias("src"), F.col("dst_key").alias("dst"), F.col("rel").alias("relationship"))
        .join(src, "src", "left").join(dst, "dst", "left")
        .select("src", "dst", "relationship", "src_kind", "dst_kind")
    )


def db_typed_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Typed undirected degrees of the relationship export."""
    return db_degrees(TableFolder(spark, tables).db_rels).withColumnRenamed("rel", "relationship")


def db_label_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Nodes per first label, with multi-label and unnamed counts."""
    return label_counts(TableFolder(spark, tables).db_nodes)


def paths_from_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Matched path rows as node-id and type lists."""
    return paths_from_rows_op(TableFolder(spark, tables).matched_paths).select("metapath", "node_ids", "rels")


def path_rows(spark: SparkSession, tables: str, metapath: str = "CbGpPWpGaD", hops: int = 4) -> DataFrame:
    """Paths of one metapath as wide alternating rows, every node and type column copied in order."""
    paths = TableFolder(spark, tables).matched_paths.where(F.col("metapath") == metapath)
    cols = [c for i in range(hops) for c in (f"n{i}", f"r{i}")] + [f"n{hops}"]
    return paths.select(*cols)


def list_path_rows(spark: SparkSession, tables: str, metapath: str = "CbGpPWpGaD", hops: int = 4) -> DataFrame:
    """Paths of one metapath turned into lists and projected back to wide rows."""
    paths = paths_from_rows_op(TableFolder(spark, tables).matched_paths).where(F.col("metapath") == metapath)
    return path_rows_op(paths, hops)


def _scored_paths(spark: SparkSession, tables: str, w: float) -> DataFrame:
    folder = TableFolder(spark, tables)
    paths = paths_from_rows_op(folder.matched_paths).select("metapath", "node_ids", "rels")
    return pdp_op(path_degrees_op(paths, db_degrees(folder.db_rels)), w)


def path_degrees(spark: SparkSession, tables: str) -> DataFrame:
    """Each matched path with its 2K endpoint degrees; a missing degree fails the job."""
    folder = TableFolder(spark, tables)
    paths = paths_from_rows_op(folder.matched_paths).select("metapath", "node_ids", "rels")
    return path_degrees_op(paths, db_degrees(folder.db_rels))


def path_degree_product(spark: SparkSession, tables: str, w: float = DEFAULT_W) -> DataFrame:
    """Each matched path with its damped degree product."""
    return _scored_paths(spark, tables, w).select("metapath", "node_ids", "rels", "pdp")


def dwpc_from_paths(spark: SparkSession, tables: str, metapath: str = "CbGaD", w: float = DEFAULT_W) -> DataFrame:
    """Supplied CbGaD paths summed per endpoint id pair."""
    folder = TableFolder(spark, tables)
    paths = paths_from_rows_op(folder.matched_paths.where(F.col("metapath") == metapath)).select(
        "metapath", "node_ids", "rels"
    )
    return dwpc_from_paths_op(pdp_op(path_degrees_op(paths, db_degrees(folder.db_rels)), w))


def hybrid_variant_dwpc(spark: SparkSession, tables: str, w: float = DEFAULT_W) -> DataFrame:
    """Externally matched paths scored against property-graph degrees, per metapath and id pair."""
    scored = dwpc_from_paths_op(_scored_paths(spark, tables, w), ("metapath",))
    return scored.select("metapath", "source", "target", "path_count", "dwpc")


def matched_path_check(spark: SparkSession, tables: str) -> DataFrame:
    """Each matched path row checked against the catalog, the vocabulary and the property graph.

    The first failing check among 'metapath', 'type', 'node' and 'edge' is reported. Node and
    edge checks explode the path into one row per position, join once, and regroup per row.
    """
    folder = TableFolder(spark, tables)
    paths = paths_from_rows_op(folder.matched_paths).withColumn("_pid", F.monotonically_increasing_id())
    vocab = folder.vocabulary.select("short_name", "long_name")
    ref = folder.catalog.where(F.col("in_reference_set")).select(
        F.col("metapath_id").alias("metapath"), F.col("elements").alias("_el")
    )
    # Expected kinds and long type names per reference entry.
    expected = ref.select(
        "metapath", F.filter("_el", lambda x, i: i % 2 == 0).alias("_kinds"),
        F.filter("_el", lambda x, i: i % 2 == 1).alias("_types"),
    )
    long_of = vocab.select(F.col("short_name").alias("_t"), F.col("long_name").alias("_lt")).unionByName(
        vocab.select(F.col("long_name").alias("_t"), F.col("long_name").alias("_lt"))
    ).dropDuplicates(["_t"])
    types = expected.select("metapath", F.posexplode("_types").alias("_i", "_t")).join(long_of, "_t", "left")
    expected_types = types.groupBy("metapath").agg(
        F.sort_array(F.collect_list(F.struct("_i", F.coalesce("_lt", "_t").alias("_lt")))).alias("_lts")
    ).select("metapath", F.transform("_lts", lambda x: x["_lt"]).alias("_long_types"))
    spec = expected.join(expected_types, "metapath", "left")
    base = paths.join(spec, "metapath", "left").withColumn("hops", F.size("rels"))
    metapath_ok = F.col("_kinds").isNotNull() & (F.size("_long_types") == F.col("hops"))
    type_ok = metapath_ok & (F.col("rels") == F.col("_long_types"))

    # One row per path position: its node, and the hop leaving it (none at the last position).
    kinds = folder.db_nodes.select(F.col("id").alias("_node"), F.get("labels", 0).alias("_kind"))
    pairs = property_edges(folder.db_rels).select(
        F.least("src_key", "dst_key").alias("_a"), F.greatest("src_key", "dst_key").alias("_b"), F.col("rel").alias("_r")
    ).distinct().withColumn("_found", F.lit(True))
    positions = base.select(
        "_pid", "metapath", "node_ids", "rels", "hops", metapath_ok.alias("_mp_ok"), type_ok.alias("_type_ok"),
        "_kinds", F.posexplode("node_ids").alias("_pos", "_node"),
    )
    nxt = F.get(F.col("node_ids"), F.col("_pos") + 1)
    hop_cols = positions.select(
        "*", F.get(F.col("rels"), F.col("_pos")).alias("_r"),
        F.least("_node", nxt).alias("_a"), F.greatest("_node", nxt).alias("_b"),
    )
    looked = hop_cols.join(kinds, "_node", "left").join(pairs, ["_a", "_b", "_r"], "left")
    node_ok = F.coalesce(F.get("_kinds", F.col("_pos")) == F.col("_kind"), F.lit(False))
    edge_ok = (F.col("_pos") >= F.col("hops")) | F.coalesce(F.col("_found"), F.lit(False))
    checked = looked.groupBy("_pid").agg(
        F.first("metapath").alias("metapath"), F.first("node_ids").alias("node_ids"), F.first("hops").alias("hops"),
        F.first("_mp_ok").alias("_mp_ok"), F.first("_type_ok").alias("_type_ok"),
        F.min(node_ok.cast("int")).alias("_nodes_ok"), F.min(edge_ok.cast("int")).alias("_edges_ok"),
    )
    problem = (
        F.when(~F.col("_mp_ok"), F.lit("metapath"))
        .when(~F.col("_type_ok"), F.lit("type"))
        .when(F.col("_nodes_ok") == 0, F.lit("node"))
        .when(F.col("_edges_ok") == 0, F.lit("edge"))
    )
    return checked.select(
        "metapath", F.get("node_ids", 0).alias("n0"), F.col("hops").cast("int").alias("hops"),
        problem.isNull().alias("ok"), problem.alias("problem"),
    )


def match_file_to_database(spark: SparkSession, tables: str, kinds: tuple[str, ...] = ("Compound", "Disease")) -> DataFrame:
    """The database node that each compound and disease of the file graph is, found by name and surroundings.

    Scores of both sources can be compared through these pairs, although their keys differ.
    """
    folder = TableFolder(spark, tables)
    exported = property_graph(folder.db_nodes, folder.db_rels)
    exported = Graph(exported.vertices, normalize_rel_types(exported.edges, folder.vocabulary, "short"))
    stage = Stager(spark)
    found = match_nodes(stage(profiles(file_graph(spark, tables), kinds)), stage(profiles(exported, kinds)), stage)
    return found.select(F.col("left").alias("key"), F.col("right").alias("id"), "kind", "similarity")
