"""Each job against its reference SQL in DuckDB, as multisets, on the small and the odd tables."""

import pytest

import weft.plans.db_scoring_sql as D
import weft.plans.reference_sql as R
from tests.compare import data_dir, duckdb_rows, same_multiset
from weft.plans import graph_jobs as G
from weft.plans import profile_jobs as P
from weft.plans import property_jobs as Q
from weft.plans import scoring as S
from weft.plans import stream_jobs as T

TABLE_JOBS = [
    (G.build_graph, R.BUILD_GRAPH_SQL), (G.vertex_count, R.VERTEX_COUNT_SQL), (G.edge_count, R.EDGE_COUNT_SQL),
    (G.graph_load_summary, R.GRAPH_LOAD_SUMMARY_SQL), (G.typed_degrees, R.TYPED_DEGREES_SQL),
    (G.symmetrize, R.SYMMETRIZE_SQL), (G.edges_of_type, R.EDGES_OF_TYPE_SQL), (G.nodes_of_kind, R.NODES_OF_KIND_SQL),
    (G.anchor_nodes, R.ANCHOR_NODES_SQL), (G.expand, R.EXPAND_SQL), (G.arc_weights, R.ARC_WEIGHTS_SQL),
    (G.normalize_rel_types, R.NORMALIZE_REL_TYPES_SQL), (G.graph_ingest_clean, R.GRAPH_INGEST_CLEAN_SQL),
    (G.export_graph_csv, R.EXPORT_GRAPH_CSV_SQL), (G.invalid_rows, R.INVALID_ROWS_SQL),
    (P.node_kind_counts, R.NODE_KIND_COUNTS_SQL), (P.metaedge_summary, R.METAEDGE_SUMMARY_SQL),
    (P.kind_mismatch_edges, R.KIND_MISMATCH_EDGES_SQL), (P.dangling_endpoints, R.DANGLING_ENDPOINTS_SQL),
    (P.duplicate_node_keys, R.DUPLICATE_NODE_KEYS_SQL), (P.shared_node_names, R.SHARED_NODE_NAMES_SQL),
    (P.isolated_nodes, R.ISOLATED_NODES_SQL), (P.approx_distinct_neighbours, R.DISTINCT_NEIGHBOURS_SQL), (P.parallel_edge_groups, R.PARALLEL_EDGE_GROUPS_SQL),
    (P.edge_dedup, R.EDGE_DEDUP_SQL), (P.degree_histogram, R.DEGREE_HISTOGRAM_SQL), (P.top_hubs, R.TOP_HUBS_SQL),
    (P.degrees_as_of, R.DEGREES_AS_OF_SQL), (P.edge_source_counts, R.EDGE_SOURCE_COUNTS_SQL),
    (P.edges_added_between, R.EDGES_ADDED_BETWEEN_SQL), (P.anchor_profile, R.ANCHOR_PROFILE_SQL),
    (P.unknown_kinds, R.UNKNOWN_KINDS_SQL), (Q.db_label_counts, R.DB_LABEL_COUNTS_SQL),
    (Q.db_typed_degrees, R.DB_TYPED_DEGREES_SQL), (Q.from_property_tables, R.FROM_PROPERTY_TABLES_SQL),
    (Q.property_graph_load, R.PROPERTY_GRAPH_LOAD_SQL), (Q.paths_from_rows, R.PATHS_FROM_ROWS_SQL),
    (Q.path_rows, R.PATH_ROWS_SQL), (Q.list_path_rows, R.LIST_PATH_ROWS_SQL),
    (Q.matched_path_check, R.MATCHED_PATH_CHECK_SQL), (S.metapath_validation, R.METAPATH_VALIDATION_SQL),
    (T.incremental_edge_ingest, R.GRAPH_INGEST_CLEAN_SQL), (T.streaming_typed_degrees, R.TYPED_DEGREES_SQL),
    (T.daily_edge_counts, R.DAILY_EDGE_COUNTS_SQL),
]

# Supplied paths that need a degree the relationship table lacks fail by design, so these run on
# the regular tables only.
PATH_JOBS = [
    (Q.path_degrees, R.PATH_DEGREES_SQL), (Q.path_degree_product, R.PATH_DEGREE_PRODUCT_SQL),
    (Q.dwpc_from_paths, R.DWPC_FROM_PATHS_SQL), (Q.hybrid_variant_dwpc, R.HYBRID_VARIANT_DWPC_SQL),
]


def check(spark, job, sql, folder):
    cols, ref = duckdb_rows(folder, sql)
    got = [tuple(r) for r in job(spark, folder).select(*cols).collect()]
    ok, msg = same_multiset(got, ref)
    assert ok, f"{job.__name__}: {msg}"


@pytest.mark.parametrize("job,sql", TABLE_JOBS + PATH_JOBS, ids=[j.__name__ for j, _ in TABLE_JOBS + PATH_JOBS])
def test_tables_sf0001(spark, job, sql):
    check(spark, job, sql, data_dir("sf0.001"))


@pytest.mark.parametrize("job,sql", TABLE_JOBS, ids=[j.__name__ for j, _ in TABLE_JOBS])
def test_tables_odd(spark, job, sql):
    check(spark, job, sql, data_dir("odd"))


def test_supplied_path_without_degree_fails(spark):
    with pytest.raises(Exception, match="missing or zero degree"):
        Q.hybrid_variant_dwpc(spark, data_dir("odd")).collect()


def test_missing_degree_fails_even_when_only_counting(spark):
    with pytest.raises(Exception, match="missing or zero degree"):
        Q.dwpc_from_paths(spark, data_dir("odd")).count()
