"""Data-quality, degree and time-slice reports over the node and edge files."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from weft.operators import profiles as P
from weft.operators.clean import valid_nodes
from weft.operators.graph import anchor_nodes, typed_degrees, with_endpoint_kinds
from weft.plans.context import ANCHOR_KIND, ANCHOR_NAMES, file_graph
from weft.sources.tables import TableFolder

AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)
WINDOW_START = datetime(2026, 3, 1, tzinfo=timezone.utc)
WINDOW_END = datetime(2026, 4, 1, tzinfo=timezone.utc)



def _edges_with_kinds(spark: SparkSession, tables: str) -> DataFrame:
    g = file_graph(spark, tables)
    return with_endpoint_kinds(g.edges, g.vertices)


def node_kind_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices per kind after the graph is built, placeholders and misspellings included."""
    return P.node_kind_counts(file_graph(spark, tables).vertices)


def metaedge_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per edge type: rows, distinct pairs, repeats, self-loops and endpoint kinds seen."""
    g = file_graph(spark, tables)
    return P.metaedge_summary(g.edges, g.vertices)


def kind_mismatch_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Edge rows whose kinds do not fit their type, or whose type is unknown."""
    return P.kind_mismatch_edges(_edges_with_kinds(spark, tables), TableFolder(spark, tables).vocabulary)


def dangling_endpoints(spark: SparkSession, tables: str) -> DataFrame:
    """Endpoint keys without a valid node row, with how many edge rows use them."""
    g = file_graph(spark, tables)
    return P.dangling_endpoints(valid_nodes(TableFolder(spark, tables).node_rows()), g.edges)


def duplicate_node_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Node keys with more than one valid row, exact repeats told from conflicts."""
    return P.duplicate_node_keys(valid_nodes(TableFolder(spark, tables).node_rows()))


def shared_node_names(spark: SparkSession, tables: str) -> DataFrame:
    """Names carried by several vertices of one kind."""
    return P.shared_node_names(file_graph(spark, tables).vertices)


def isolated_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Vertices without any valid edge row."""
    g = file_graph(spark, tables)
    return P.isolated_nodes(g.vertices, g.edges)


def parallel_edge_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Edges stored more than once between the same two vertices with the same type."""
    return P.parallel_edge_groups(file_graph(spark, tables).edges)


def edge_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One edge per type and unordered pair, with its multiplicity and first recording."""
    return P.edge_dedup(file_graph(spark, tables).edges)


def degree_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """How many vertices have each degree, per edge type."""
    return P.degree_histogram(typed_degrees(file_graph(spark, tables).edges, "twice"))


def top_hubs(spark: SparkSession, tables: str) -> DataFrame:
    """The ten highest-degree vertices per edge type."""
    return P.top_hubs(file_graph(spark, tables).edges, 10)


def approx_degree_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate degree quantiles per edge type."""
    return P.approx_degree_quantiles(typed_degrees(file_graph(spark, tables).edges, "twice"))


def approx_distinct_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct neighbours per key over all edge types."""
    return P.distinct_neighbours(file_graph(spark, tables).edges)


def degrees_as_of(spark: SparkSession, tables: str, cutoff: datetime = AS_OF) -> DataFrame:
    """Typed degrees from the edge rows recorded before ``cutoff``."""
    return typed_degrees(P.before(file_graph(spark, tables).edges, cutoff), "twice")


def edge_source_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Edge rows per type and provenance label."""
    return P.edge_source_counts(file_graph(spark, tables).edges)


def edges_added_between(spark: SparkSession, tables: str, start: datetime = WINDOW_START,
                        end: datetime = WINDOW_END) -> DataFrame:
    """Edge rows recorded in [start, end) per touched vertex and type, with degrees before and after."""
    return P.edges_added_between(file_graph(spark, tables).edges, start, end)


def anchor_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Degree per edge type of each anchor compound."""
    g = file_graph(spark, tables)
    return P.anchor_profile(anchor_nodes(g.vertices, ANCHOR_KIND, ANCHOR_NAMES), typed_degrees(g.edges, "twice"))


def unknown_kinds(spark: SparkSession, tables: str) -> DataFrame:
    """Kind values outside the known kinds, with a loose-match suggestion."""
    return P.unknown_kinds(TableFolder(spark, tables).node_rows())
