"""Streaming jobs stopped and restarted part-way give the batch results, with no loss or repeats."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import data_dir, same_multiset
from weft.operators.graph import Graph, typed_degrees, with_endpoint_kinds
from weft.operators.profiles import daily_edge_counts
from weft.sources.tables import EDGE_STREAM_SCHEMA, TableFolder
from weft.streaming import jobs as S


def split_edges(spark, folder, parts):
    """Copies the edge table into ``parts`` files, in recorded order, to arrive one at a time."""
    edges = spark.read.parquet(f"{folder}/kg_edges.parquet")
    ordered = edges.withColumn("_part", F.ntile(parts).over(Window.orderBy("recorded_at")))
    out = tempfile.mkdtemp(prefix="run-")
    for i in range(parts):
        ordered.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(f"{out}/in/part{i:02d}")
    return out


def stream_of(spark, root, files):
    return spark.readStream.schema(EDGE_STREAM_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in/{files}")


@pytest.fixture(scope="module")
def arrivals(spark):
    return split_edges(spark, data_dir("sf0.001"), 4)


def run_twice(spark, root, label, start):
    """Runs a job over the first two files, then again from its checkpoint over all four."""
    paths = S.StreamPaths(f"{root}/out-{label}", f"{root}/ckpt-{label}")
    start(stream_of(spark, root, "part0[01]"), paths).awaitTermination()
    start(stream_of(spark, root, "part*"), paths).awaitTermination()
    return paths


def test_ingest_restart(spark, arrivals):
    folder = TableFolder(spark, data_dir("sf0.001"))
    paths = run_twice(spark, arrivals, "ingest", lambda s, p: S.start_edge_ingest(s, folder.node_rows(), folder.vocabulary, p))
    got = S.read_ingested(spark, paths).collect()
    g = Graph.from_rows(folder.node_rows(), folder.edge_rows(), folder.vocabulary)
    want = with_endpoint_kinds(g.edges, g.vertices).select(*S.CLEAN_COLUMNS).collect()
    ok, msg = same_multiset([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, msg


def test_typed_degrees_restart(spark, arrivals):
    folder = TableFolder(spark, data_dir("sf0.001"))
    paths = run_twice(spark, arrivals, "degrees", lambda s, p: S.start_typed_degrees(s, folder.vocabulary, p))
    got = S.read_typed_degrees(spark, paths).collect()
    g = Graph.from_rows(folder.node_rows(), folder.edge_rows(), folder.vocabulary)
    want = typed_degrees(g.edges).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_daily_counts_restart(spark, arrivals):
    folder = TableFolder(spark, data_dir("sf0.001"))
    paths = run_twice(spark, arrivals, "daily", lambda s, p: S.start_daily_counts(s, folder.vocabulary, p))
    got = S.read_daily_counts(spark, paths).select("day", "rel", "rows", "distinct_sources").collect()
    g = Graph.from_rows(folder.node_rows(), folder.edge_rows(), folder.vocabulary)
    want = daily_edge_counts(g.edges).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_replayed_batch_is_written_once(spark):
    from weft.streaming.batches import committed_batches, write_batch

    root = tempfile.mkdtemp(prefix="run-") + "/t"
    df = spark.range(5)
    assert write_batch(df, root, 0) is True
    assert write_batch(df, root, 0) is False
    assert list(committed_batches(spark, root)) == [0]
    assert spark.read.parquet(f"{root}/batch_id=0").count() == 5


def test_score_refresh_restart_matches_batch(spark, arrivals):
    from weft.plans.context import standard_metapaths, store_graph
    from weft.plans.scoring import score_metapaths
    from weft.session import new_folder

    tables = data_dir("sf0.001")
    folder = TableFolder(spark, tables)
    metapaths = standard_metapaths(spark, tables)

    def start(stream, paths):
        return S.start_dwpc_refresh(stream, folder.node_rows(), folder.vocabulary, metapaths, paths,
                                    "Compound", ("Valtorazine",), 0.4, "walk")

    paths = run_twice(spark, arrivals, "refresh", start)
    got = [tuple(r) for r in S.read_published_scores(spark, paths).select(
        "metapath", "source", "target", "path_count", "dwpc").collect()]
    g = Graph.from_rows(folder.node_rows(), folder.edge_rows(), folder.vocabulary)
    stored = store_graph(g, new_folder(spark, "batch-graph"))
    want = [tuple(r) for r in score_metapaths(spark, stored, metapaths, "walk").collect()]
    ok, msg = same_multiset(got, want)
    assert ok, msg


def test_replay_after_a_stopped_commit(spark, tmp_path):
    from weft.streaming.batches import committed_batches, write_batch

    root, df = str(tmp_path / "out"), spark.range(5)
    write_batch(df, root, 0)
    (marker,) = (tmp_path / "out").glob("batch_id=0/*/_SUCCESS")
    marker.unlink()  # the files have been moved, but the commit was not completed
    assert write_batch(df, root, 0) is True
    assert spark.read.parquet(*committed_batches(spark, root).values()).count() == 5


def test_ingest_of_a_folder_of_part_files(spark, data_root, tmp_path):
    from weft.plans.stream_jobs import incremental_edge_ingest

    source, copy = f"{data_root}/sf0.001", tmp_path / "tables"
    for name in ("kg_nodes", "rel_vocabulary"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    spark.read.parquet(f"{source}/kg_edges.parquet").repartition(4).write.parquet(f"{copy}/kg_edges.parquet")
    count = incremental_edge_ingest(spark, source).count()
    assert count > 0
    assert incremental_edge_ingest(spark, str(copy)).count() == count


def test_scores_follow_changed_tables(spark, data_root, tmp_path):
    from weft.plans.scoring import dwpc_cbgad

    source, copy = f"{data_root}/sf0.001", tmp_path / "tables"
    for name in ("kg_nodes", "rel_vocabulary", "kg_edges"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{copy}/{name}.parquet")
    paths = lambda: sum(r.path_count for r in dwpc_cbgad(spark, str(copy)).collect())
    before = paths()
    spark.read.parquet(f"{source}/kg_edges.parquet").write.mode("append").parquet(f"{copy}/kg_edges.parquet")
    assert paths() > before > 0
