"""Streaming jobs over a table folder: the edge file is read as a stream of arriving rows.

Each job runs until the rows available now are processed and returns its published table. Run
again with the same ``paths``, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.plans.context import ANCHOR_KIND, ANCHOR_NAMES, standard_metapaths
from weft.sources.tables import TableFolder
from weft.streaming import jobs as S
from weft.vocabulary import DEFAULT_W


def incremental_edge_ingest(spark: SparkSession, tables: str, paths: S.StreamPaths | None = None) -> DataFrame:
    """Ingest the edge file as a stream into the clean edge table, quarantining invalid rows."""
    folder = TableFolder(spark, tables)
    paths = paths or S.StreamPaths.fresh(spark, "edge-ingest")
    S.start_edge_ingest(folder.edge_stream(), folder.node_rows(), folder.vocabulary, paths).awaitTermination()
    return S.read_ingested(spark, paths)


def streaming_typed_degrees(spark: SparkSession, tables: str, paths: S.StreamPaths | None = None) -> DataFrame:
    """Typed degrees maintained as edge rows arrive, a self-loop counting twice."""
    folder = TableFolder(spark, tables)
    paths = paths or S.StreamPaths.fresh(spark, "stream-degrees")
    S.start_typed_degrees(folder.edge_stream(), folder.vocabulary, paths).awaitTermination()
    return S.read_typed_degrees(spark, paths)


def daily_edge_counts(spark: SparkSession, tables: str, paths: S.StreamPaths | None = None) -> DataFrame:
    """Rows and distinct sources per UTC day and type, late rows counted in their own day."""
    folder = TableFolder(spark, tables)
    paths = paths or S.StreamPaths.fresh(spark, "daily-counts")
    S.start_daily_counts(folder.edge_stream(), folder.vocabulary, paths).awaitTermination()
    return S.read_daily_counts(spark, paths)


def streaming_dwpc_refresh(spark: SparkSession, tables: str, paths: S.StreamPaths | None = None) -> DataFrame:
    """Walk-mode anchor scores of the standard metapaths, republished after every arrival."""
    folder = TableFolder(spark, tables)
    paths = paths or S.StreamPaths.fresh(spark, "dwpc-refresh")
    S.start_dwpc_refresh(
        folder.edge_stream(), folder.node_rows(), folder.vocabulary, standard_metapaths(spark, tables), paths,
        ANCHOR_KIND, ANCHOR_NAMES, DEFAULT_W, "walk",
    ).awaitTermination()
    return S.read_published_scores(spark, paths)
