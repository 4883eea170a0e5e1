"""Plan shape: no Python evaluation, no cartesian products, type filters reach the scans."""

import pytest

from tests.compare import data_dir
from weft.plans import graph_jobs, profile_jobs, scoring


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [scoring.dwpc_batch, scoring.dwpc_cbgppwpgad, scoring.all_pairs_dwpc_features,
                                 graph_jobs.match_trails, profile_jobs.top_hubs, profile_jobs.metaedge_summary])
def test_no_python_or_cartesian(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"):
        assert bad not in text


def test_hop_scans_prune_by_type(spark):
    df = scoring.dwpc_cbgad(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PartitionFilters: [isnotnull(rel" in text and "(rel#" in text
    assert "PushedFilters: [IsNotNull(dst_kind), EqualTo(dst_kind,Gene)" in text or "EqualTo(dst_kind" in text


def test_hop_scans_read_only_needed_columns(spark):
    df = scoring.dwpc_cbgad(spark, data_dir("sf0.001"))
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    link_schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "rows" in line]
    assert link_schemas
    for line in link_schemas:
        assert "src_deg_twice" not in line and "dst_deg_twice" not in line
