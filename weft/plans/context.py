"""Shared inputs of the jobs over one table folder.

The scoring jobs share a stored graph: the vertex table and the link table
(``weft.operators.traverse.link_table``), written under the session's storage root and read back by
every later job on the same folder in the same application. Links are written for an edge type when
a job first needs it, and partitioned by type, so each hop reads the files of one type only.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weft.operators.clean import normalize_rel_types, valid_edges, valid_nodes
from weft.operators.graph import Graph, anchor_nodes, node_vertices
from weft.operators.metapaths import reference_metapaths
from weft.operators.traverse import annotate_links, collapsed_arcs
from weft.metapath import Metapath
from weft.session import new_folder, new_path, write_table
from weft.sources.tables import TableFolder

#: Links of a stored file, unless it is the last of its type.
LEAST_FILE_ROWS = 10_000
ANCHOR_KIND = "Compound"
ANCHOR_NAMES = ("Valtorazine",)

_LOCK = threading.Lock()
_STORED: dict[tuple[str, ...], StoredGraph] = {}

#: The tables that each kind of graph is built from.
SOURCE_TABLES = {"files": ("kg_nodes", "kg_edges", "rel_vocabulary"), "property": ("db_nodes", "db_rels")}


class StoredGraph:
    """The written vertices of a graph, and its links, written per edge type when first asked for.

    ``edges_of`` gives the clean edge rows of some types. Only these rows are read, collapsed and
    annotated, so scoring a metapath costs what its own types hold, not what the whole graph does.
    """

    def __init__(self, folder: str, vertices: DataFrame, edges_of: Callable[[list[str]], DataFrame]):
        self.folder, self.vertices = folder, vertices
        self._edges_of = edges_of
        self._built: dict[str, str] = {}
        self._schema: StructType | None = None
        self._lock = threading.Lock()

    def anchors(self, kind: str = ANCHOR_KIND, names=ANCHOR_NAMES) -> DataFrame:
        return anchor_nodes(self.vertices, kind, names)

    def links(self, rels: Iterable[str]) -> DataFrame:
        """The link table of these edge types, partitioned by type."""
        wanted = sorted(set(rels))
        with self._lock:
            if missing := [r for r in wanted if r not in self._built]:
                # The collapsed arcs are written before their degrees are joined on: one aggregation, not three.
                arcs = write_table(collapsed_arcs(self._edges_of(missing)), new_path(self.folder, "arcs"))
                links, path = annotate_links(arcs, self.vertices), new_path(f"{self.folder}/links", "built=links")
                # Small types are spread over several files too, so that a hop is scanned by several tasks.
                file_rows = max(LEAST_FILE_ROWS, arcs.count() // (4 * arcs.sparkSession.sparkContext.defaultParallelism))
                links.hint("rebalance", "rel").write.partitionBy("rel").option("maxRecordsPerFile", file_rows).parquet(path)
                self._schema = links.schema
                self._built |= dict.fromkeys(missing, path)
            paths = sorted({self._built[r] for r in wanted})
        reader = self.vertices.sparkSession.read.schema(self._schema).option("basePath", f"{self.folder}/links")
        return reader.parquet(*paths).select(*self._schema.names)


def store_graph(graph: Graph, folder: str) -> StoredGraph:
    """Write the vertex table of ``graph`` below ``folder``; its links follow per type on first use."""
    vertices = write_table(graph.vertices, f"{folder}/vertices")
    return StoredGraph(folder, vertices, lambda rels: graph.edges.where(F.col("rel").isin(rels)))


def store_rows(nodes: DataFrame, edges: DataFrame, vocabulary: DataFrame, folder: str) -> StoredGraph:
    """The stored graph of raw node and edge rows, for scoring.

    Placeholder vertices match no kind, so they are left out, and no pass over all edges is needed.
    Types are looked up under their short and long names, so the filter reaches the scan.
    """
    vertices = write_table(node_vertices(valid_nodes(nodes)), f"{folder}/vertices")
    long = {r["short_name"]: r["long_name"] for r in vocabulary.select("short_name", "long_name").collect()}

    def edges_of(rels: list[str]) -> DataFrame:
        rows = valid_edges(edges).where(F.col("rel").isin(rels + [long[r] for r in rels if r in long]))
        return normalize_rel_types(rows, vocabulary, "short")

    return StoredGraph(folder, vertices, edges_of)


def file_graph(spark: SparkSession, tables: str) -> Graph:
    """The lazy graph of the folder's node and edge files: valid rows, short types, placeholders."""
    folder = TableFolder(spark, tables)
    return Graph.from_rows(folder.node_rows(), folder.edge_rows(), folder.vocabulary)


def stored_graph(spark: SparkSession, tables: str, source: str = "files") -> StoredGraph:
    """The stored graph of a table folder, written on first use and again once its tables have changed.

    ``source='files'`` builds it from the node and edge files (text keys); ``'property'`` from
    the property-graph export (native ids, long type names).
    """
    version = TableFolder(spark, tables).version(SOURCE_TABLES[source])
    key = (spark.sparkContext.applicationId, tables.rstrip("/"), source, version)
    with _LOCK:
        if key not in _STORED:
            folder, out = TableFolder(spark, tables), new_folder(spark, f"graph-{source}")
            if source == "files":
                _STORED[key] = store_rows(folder.node_rows(), folder.edge_rows(), folder.vocabulary, out)
            else:
                _STORED[key] = store_graph(property_graph(folder.db_nodes, folder.db_rels), out)
        return _STORED[key]


def property_graph(nodes: DataFrame, rels: DataFrame) -> Graph:
    """The property-graph export as a graph keyed by native ids, kinds from the first label."""
    vertices = nodes.select(
        F.col("id").alias("key"), "name", F.get("labels", 0).alias("kind"), F.lit(False).alias("placeholder")
    )
    edges = rels.select(
        F.col("src").alias("src_key"), F.col("relationship").alias("rel"), F.col("dst").alias("dst_key")
    )
    return Graph(vertices, edges)


def standard_metapaths(spark: SparkSession, tables: str) -> dict[str, Metapath]:
    """The standard metapaths of the folder's catalog (flagged ``in_reference_set``), with short type names."""
    folder = TableFolder(spark, tables)
    return reference_metapaths(folder.catalog, folder.vocabulary)


def long_names(spark: SparkSession, tables: str) -> dict[str, str]:
    """Short-to-long type names from the vocabulary, a small fixed table, as a driver-side parameter."""
    rows = TableFolder(spark, tables).vocabulary.select("short_name", "long_name").collect()
    return {r["short_name"]: r["long_name"] for r in rows}
