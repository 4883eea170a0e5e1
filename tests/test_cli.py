"""The command-line runner lists the jobs and writes a job's result."""

import tempfile

from tests.compare import data_dir
from weft.__main__ import jobs, main


def test_jobs_are_listed():
    names = jobs()
    assert {"dwpc_batch", "dwpc_cbgad", "graph_ingest_clean", "incremental_edge_ingest"} <= set(names)
    assert main(["--list"]) == 0


def test_runs_a_job(spark):
    out = tempfile.mkdtemp(prefix="run-") + "/out"
    assert main(["vertex_count", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).first()["n"] > 0


def test_scores_tables_and_text_files_for_chosen_names(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(i, [k], n) for i, k, n in ((1, "Compound", "A"), (2, "Gene", "G"), (3, "Compound", "B"))],
                          "id long, labels array<string>, name string").write.parquet(f"{folder}/nodes")
    spark.createDataFrame([(1, 2, "BINDS_CbG"), (3, 2, "BINDS_CbG")], "src long, dst long, relationship string").write.parquet(f"{folder}/rels")
    spark.createDataFrame([("BINDS_CbG", "CbG")], "long_name string, short_name string").write.parquet(f"{folder}/vocabulary")
    with open(f"{folder}/nodes.csv", "w", encoding="utf-8") as nodes, open(f"{folder}/edges.csv", "w", encoding="utf-8") as edges:
        nodes.write("key,name,kind\n1,A,Compound\n2,G,Gene\n3,B,Compound\n")
        edges.write("from,type,to\n1,BINDS_CbG,2\n3,CbG,2\n")
    chosen = ["--name", "A", "--name", "A", "--w", "0", "--metapath", "CbGbC=Compound CbG Gene CbG Compound", "--vocabulary", f"{folder}/vocabulary"]
    assert main(["score-tables", f"{folder}/nodes", f"{folder}/rels", f"{folder}/out1", *chosen]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{folder}/out1").collect()] == [("CbGbC", 1, 3, 1, 1.0)]
    for mode, targets in (("trail", {"B"}), ("walk", {"A", "B"})):
        assert main(["score-files", f"{folder}/nodes.csv", f"{folder}/edges.csv", f"{folder}/{mode}", "--mode", mode, *chosen]) == 0
        assert {r["target_name"] for r in spark.read.parquet(f"{folder}/{mode}").collect()} == targets
