"""Structured Streaming jobs over edge rows arriving in file order.

Node rows are a static side input. Every job keeps its progress in a checkpoint folder and writes
through ``weft.streaming.batches``, so it can be stopped and restarted at any point without losing
or repeating rows. Late rows (old ``recorded_at``) are never dropped: no watermark is set, and the
aggregations keep their state in the checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weft.functions import utc_day
from weft.metapath import Metapath
from weft.operators.clean import EDGE_COLUMNS, normalize_rel_types, quarantine, valid_edges, valid_nodes
from weft.operators.graph import Graph, build_vertices
from weft.plans.context import store_graph
from weft.session import new_folder
from weft.streaming.batches import committed_batches, write_batch

CLEAN_COLUMNS = ("src_key", "rel", "dst_key", "src_kind", "dst_kind", "recorded_at")


@dataclass(frozen=True)
class StreamPaths:
    """Output and checkpoint folders of one streaming job."""

    out: str
    checkpoint: str

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> StreamPaths:
        base = new_folder(spark, label)
        return cls(f"{base}/out", f"{base}/checkpoint")


def node_kinds(nodes: DataFrame) -> DataFrame:
    """Kind of every key with a valid node row: the kind of its smallest (name, kind) pair."""
    return valid_nodes(nodes).groupBy("key").agg(F.min(F.struct("name", "kind")).alias("_nk")).select(
        "key", F.col("_nk.kind").alias("kind")
    )


def clean_batch(rows: DataFrame, kinds: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Valid edge rows of one batch with normalized types and endpoint kinds ('kind' if unknown)."""
    good = normalize_rel_types(valid_edges(rows), vocabulary, "short")
    src = kinds.select(F.col("key").alias("src_key"), F.col("kind").alias("src_kind"))
    dst = kinds.select(F.col("key").alias("dst_key"), F.col("kind").alias("dst_kind"))
    return good.join(src, "src_key", "left").join(dst, "dst_key", "left").select(
        "src_key", "rel", "dst_key",
        F.coalesce("src_kind", F.lit("kind")).alias("src_kind"),
        F.coalesce("dst_kind", F.lit("kind")).alias("dst_kind"),
        "recorded_at",
    )


def _start(stream_writer, paths: StreamPaths, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_edge_ingest(stream: DataFrame, nodes: DataFrame, vocabulary: DataFrame, paths: StreamPaths,
                      available_now: bool = True) -> StreamingQuery:
    """Stream edge rows into ``out/edges`` (clean rows) and ``out/quarantine`` (rejected rows)."""
    kinds = node_kinds(nodes).cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_batch(batch, kinds, vocabulary), f"{paths.out}/edges", batch_id)
        write_batch(quarantine(batch, EDGE_COLUMNS, "edges"), f"{paths.out}/quarantine", batch_id)

    return _start(stream.writeStream.foreachBatch(handle), paths, available_now)


def read_ingested(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The clean edge table accumulated by ``start_edge_ingest``."""
    return _read_batches(spark, f"{paths.out}/edges", "src_key string, rel string, dst_key string, "
                         "src_kind string, dst_kind string, recorded_at timestamp").select(*CLEAN_COLUMNS)


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    folders = committed_batches(spark, root)
    if not folders:
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", root).parquet(*folders.values()).drop("attempt")


def _endpoint_rows(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("src_key", "dst_key")).alias("key"), "rel")


def start_typed_degrees(stream: DataFrame, vocabulary: DataFrame, paths: StreamPaths,
                        available_now: bool = True) -> StreamingQuery:
    """Running degree per (key, rel); each batch's changed counts go to ``out/updates``."""
    good = normalize_rel_types(valid_edges(stream), vocabulary, "short")
    counts = _endpoint_rows(good).groupBy("key", "rel").agg(F.count(F.lit(1)).alias("degree"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{paths.out}/updates", batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(handle), paths, available_now)


def _latest(updates: DataFrame, keys: list[str], value: str) -> DataFrame:
    return updates.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def read_typed_degrees(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current degrees: the latest update of every (key, rel)."""
    updates = _read_batches(spark, f"{paths.out}/updates", "key string, rel string, degree bigint")
    return _latest(updates, ["key", "rel"], "degree")


def start_daily_counts(stream: DataFrame, vocabulary: DataFrame, paths: StreamPaths,
                       available_now: bool = True) -> StreamingQuery:
    """Running row counts per (UTC day, rel, source); a late row updates its own day."""
    good = normalize_rel_types(valid_edges(stream), vocabulary, "short")
    counts = good.groupBy(utc_day("recorded_at").alias("day"), "rel", "source").agg(F.count(F.lit(1)).alias("rows"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{paths.out}/updates", batch_id)

    return _start(counts.writeStream.outputMode("update").foreachBatch(handle), paths, available_now)


def read_daily_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Rows and distinct non-null sources per (day, rel) from the latest per-source counts."""
    updates = _read_batches(spark, f"{paths.out}/updates", "day date, rel string, source string, rows bigint")
    latest = updates.groupBy("day", "rel", "source").agg(F.max_by("rows", "batch_id").alias("rows"))
    return latest.groupBy("day", "rel").agg(
        F.sum("rows").cast("long").alias("rows"), F.count("source").alias("distinct_sources")
    )


def start_dwpc_refresh(stream: DataFrame, nodes: DataFrame, vocabulary: DataFrame,
                       metapaths: dict[str, Metapath], paths: StreamPaths, anchor_kind: str,
                       anchor_names, w: float, mode: str = "walk", available_now: bool = True) -> StreamingQuery:
    """After every arrival, append the clean rows and publish a new score table over all rows so far.

    A new edge changes degrees, so every score is recomputed from the accumulated edge table; each
    batch publishes ``out/scores/batch_id=n`` and readers take the newest committed one.
    """
    from weft.plans.scoring import score_metapaths

    spark = stream.sparkSession
    good_nodes = valid_nodes(nodes).cache()

    def handle(batch: DataFrame, batch_id: int) -> None:
        clean = normalize_rel_types(valid_edges(batch), vocabulary, "short").select(
            "src_key", "rel", "dst_key", "source", "recorded_at"
        )
        write_batch(clean, f"{paths.out}/edges", batch_id)
        if not committed_batches(spark, f"{paths.out}/scores", batch_id):
            edges = _read_batches(
                spark, f"{paths.out}/edges",
                "src_key string, rel string, dst_key string, source string, recorded_at timestamp",
            ).drop("batch_id")
            graph = Graph(build_vertices(good_nodes, edges), edges)
            stored = store_graph(graph, new_folder(spark, "stream-graph"))
            scores = score_metapaths(spark, stored, metapaths, mode, w, anchor_names)
            write_batch(scores, f"{paths.out}/scores", batch_id)

    return _start(stream.writeStream.foreachBatch(handle), paths, available_now)


def read_published_scores(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest committed score table."""
    folders = committed_batches(spark, f"{paths.out}/scores")
    if not folders:
        return spark.createDataFrame([], "metapath string, source string, target string, path_count bigint, dwpc double")
    return spark.read.parquet(folders[max(folders)])
