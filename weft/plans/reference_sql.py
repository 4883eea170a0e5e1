"""Reference SQL (DuckDB dialect) for the jobs, over views named after the input tables.

The scoring statements list every path with plain joins over mirrored arcs, independent of the
per-hop aggregation the jobs use, and trails compare per-row edge ids. Each constant is named for
what it computes; tests compare the jobs with them.
"""

from __future__ import annotations

from weft.vocabulary import STANDARD_METAPATHS

# Valid rows, normalized types, vertices with placeholders, arcs and degrees for both rules.
GRAPH_CTES = """
node_rows AS (SELECT key, name, kind FROM kg_nodes),
valid_nodes AS (SELECT * FROM node_rows WHERE key IS NOT NULL AND name IS NOT NULL AND kind IS NOT NULL),
edges AS MATERIALIZED (
    SELECT row_number() OVER () AS eid, e.src_key, COALESCE(v.short_name, e.rel) AS rel, e.dst_key,
           e.source, e.recorded_at
    FROM kg_edges e LEFT JOIN rel_vocabulary v ON e.rel = v.long_name
    WHERE e.src_key IS NOT NULL AND e.rel IS NOT NULL AND e.dst_key IS NOT NULL),
real_vertices AS (
    SELECT key, first(name ORDER BY name, kind) AS name, first(kind ORDER BY name, kind) AS kind,
           false AS placeholder
    FROM valid_nodes GROUP BY key),
vertices AS (
    SELECT * FROM real_vertices
    UNION ALL
    SELECT k AS key, 'name' AS name, 'kind' AS kind, true AS placeholder
    FROM (SELECT src_key AS k FROM edges UNION SELECT dst_key FROM edges)
    WHERE k NOT IN (SELECT key FROM real_vertices)),
arcs_twice AS (
    SELECT eid, src_key AS a, rel, dst_key AS b FROM edges
    UNION ALL SELECT eid, dst_key, rel, src_key FROM edges),
arcs_once AS (
    SELECT eid, src_key AS a, rel, dst_key AS b FROM edges
    UNION ALL SELECT eid, dst_key, rel, src_key FROM edges WHERE src_key <> dst_key),
deg_twice AS (SELECT a AS key, rel, count(*) AS degree FROM arcs_twice GROUP BY a, rel),
deg_once AS (SELECT a AS key, rel, count(*) AS degree FROM arcs_once GROUP BY a, rel)
"""


def _paths_select(elements: tuple[str, ...], mode: str, anchor: str | None, w: float,
                  disjoint: bool = False) -> str:
    kinds, rels = elements[0::2], elements[1::2]
    arcs, deg = ("arcs_twice", "deg_twice") if mode == "walk" else ("arcs_once", "deg_once")
    joins = [f"FROM {arcs} h0", f"JOIN vertices v0 ON v0.key = h0.a AND v0.kind = '{kinds[0]}'"]
    where = [f"h0.rel = '{rels[0]}'"]
    if anchor is not None:
        joins[-1] += f" AND v0.name = '{anchor}'"
    weights = []
    for i, rel in enumerate(rels):
        if i > 0:
            joins.append(f"JOIN {arcs} h{i} ON h{i}.a = h{i - 1}.b AND h{i}.rel = '{rel}'")
            if mode == "trail":
                for j in range(i):
                    if rels[j] == rel:
                        joins[-1] += f" AND h{i}.eid <> h{j}.eid"
        joins.append(f"JOIN vertices v{i + 1} ON v{i + 1}.key = h{i}.b AND v{i + 1}.kind = '{kinds[i + 1]}'")
        if disjoint:
            joins[-1] += "".join(f" AND v{i + 1}.key <> v{j}.key" for j in range(i + 1))
        joins.append(f"JOIN {deg} da{i} ON da{i}.key = h{i}.a AND da{i}.rel = h{i}.rel")
        joins.append(f"JOIN {deg} db{i} ON db{i}.key = h{i}.b AND db{i}.rel = h{i}.rel")
        weights.append(f"pow(da{i}.degree, -{w}) * pow(db{i}.degree, -{w})")
    k = len(rels)
    return (
        f"SELECT h0.a AS source, h{k - 1}.b AS target, count(*) AS path_count, "
        f"sum({' * '.join(weights)}) AS dwpc\n" + "\n".join(joins) + "\nWHERE " + " AND ".join(where)
        + "\nGROUP BY h0.a, h" + str(k - 1) + ".b"
    )


def metapath_scores_sql(elements: tuple[str, ...], mode: str = "trail", anchor: str | None = "Valtorazine",
                        w: float = 0.4) -> str:
    """DWPC of one metapath per (source key, target key), by listing every path."""
    return "WITH " + GRAPH_CTES + _paths_select(elements, mode, anchor, w)


def _batch_sql(mode: str, anchor: str | None = "Valtorazine", disjoint: bool = False) -> str:
    parts = [
        f"SELECT '{mid}' AS metapath, * FROM ({_paths_select(el, mode, anchor, 0.4, disjoint)})"
        for mid, el in STANDARD_METAPATHS.items()
    ]
    return "WITH " + GRAPH_CTES + "\nUNION ALL\n".join(parts)


DWPC_CBGBCTD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CbGbCtD"])
DWPC_CBGAD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CbGaD"])
DWPC_CIPCICTD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CiPCiCtD"])
DWPC_CRCTD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CrCtD"])
DWPC_CTDRD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CtDrD"])
DWPC_CRCRCTD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CrCrCtD"])
DWPC_CPDPCTD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CpDpCtD"])
DWPC_CBGPPWPGAD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CbGpPWpGaD"])
DWPC_CBGEALD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CbGeAlD"])
DWPC_CRCBGAD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CrCbGaD"])
DWPC_CBGDCRCTD_SQL = metapath_scores_sql(STANDARD_METAPATHS["CbGdCrCtD"])
DWPC_ALL_PAIRS_SQL = metapath_scores_sql(STANDARD_METAPATHS["CtDrD"], anchor=None)
WALK_BATCH_SQL = _batch_sql("walk")
TRAIL_BATCH_SQL = _batch_sql("trail")
NODE_DISJOINT_SQL = _batch_sql("trail", disjoint=True)

DWPC_BY_NAME_SQL = (
    "WITH " + GRAPH_CTES + ", s AS (" + _paths_select(STANDARD_METAPATHS["CbGaD"], "walk", "Valtorazine", 0.4) + ")\n"
    "SELECT vs.name AS source_name, vt.name AS target_name, sum(path_count) AS path_count, sum(dwpc) AS dwpc\n"
    "FROM s JOIN vertices vs ON vs.key = s.source JOIN vertices vt ON vt.key = s.target GROUP BY 1, 2"
)

NAMED_WALK_BATCH_SQL = (
    "WITH " + GRAPH_CTES + ", s AS (" + WALK_BATCH_SQL.replace("WITH " + GRAPH_CTES, "") + ")\n"
    "SELECT metapath, vs.name AS source_name, vt.name AS target_name, sum(path_count) AS path_count, "
    "sum(dwpc) AS dwpc\nFROM s JOIN vertices vs ON vs.key = s.source JOIN vertices vt ON vt.key = s.target "
    "GROUP BY 1, 2, 3"
)

WALK_TRAIL_GAP_SQL = (
    "WITH " + GRAPH_CTES
    + ", wk AS (" + WALK_BATCH_SQL.replace("WITH " + GRAPH_CTES, "") + ")"
    + ", tr AS (" + TRAIL_BATCH_SQL.replace("WITH " + GRAPH_CTES, "") + ")\n"
    "SELECT wk.metapath, wk.source, wk.target, wk.path_count AS walk_count, coalesce(tr.path_count, 0) AS trail_count,\n"
    "       wk.dwpc AS walk_dwpc, coalesce(tr.dwpc, 0.0) AS trail_dwpc\n"
    "FROM wk LEFT JOIN tr USING (metapath, source, target)\n"
    "WHERE wk.path_count <> coalesce(tr.path_count, 0)"
)

METAPATH_SUMMARY_SQL = (
    "WITH " + GRAPH_CTES
    + ", wk AS (" + WALK_BATCH_SQL.replace("WITH " + GRAPH_CTES, "") + ")"
    + ", tr AS (" + TRAIL_BATCH_SQL.replace("WITH " + GRAPH_CTES, "") + ")"
    + ", tot AS (SELECT metapath, 'walk' AS mode, count(*) AS pairs, sum(path_count) AS paths, sum(dwpc) AS total_dwpc "
    "FROM wk GROUP BY 1 UNION ALL SELECT metapath, 'trail', count(*), sum(path_count), sum(dwpc) FROM tr GROUP BY 1)"
    ", grid AS (SELECT metapath_id AS metapath, unnest(['walk', 'trail']) AS mode FROM metapath_catalog "
    "WHERE in_reference_set)\n"
    "SELECT grid.metapath, grid.mode, coalesce(pairs, 0) AS pairs, coalesce(paths, 0) AS paths,\n"
    "       coalesce(total_dwpc, 0.0) AS total_dwpc FROM grid LEFT JOIN tot USING (metapath, mode)"
)

TOP_TARGETS_SQL = (
    "WITH " + GRAPH_CTES + ", tr AS (" + TRAIL_BATCH_SQL.replace("WITH " + GRAPH_CTES, "") + ")"
    ", per AS (SELECT metapath, target, sum(path_count) AS path_count, sum(dwpc) AS dwpc FROM tr GROUP BY 1, 2)"
    ", ranked AS (SELECT *, row_number() OVER (PARTITION BY metapath ORDER BY dwpc DESC, target) AS rank FROM per)\n"
    "SELECT metapath, rank, target, path_count, dwpc FROM ranked WHERE rank <= 10"
)

DWPC_W_SWEEP_SQL = "WITH " + GRAPH_CTES + "\nUNION ALL\n".join(
    f"SELECT {w} AS w, * FROM ({_paths_select(STANDARD_METAPATHS['CbGaD'], 'trail', 'Valtorazine', w)})"
    for w in (0.0, 0.2, 0.4, 0.6, 1.0)
)

_LIST_WALKS = """
SELECT [h0.a, h0.b, h1.b, h2.b] AS node_keys, ['CbG', 'CbG', 'CtD'] AS rels
FROM {arcs} h0
JOIN vertices v0 ON v0.key = h0.a AND v0.kind = 'Compound' AND v0.name = 'Valtorazine'
JOIN vertices v1 ON v1.key = h0.b AND v1.kind = 'Gene'
JOIN {arcs} h1 ON h1.a = h0.b AND h1.rel = 'CbG' {trail}
JOIN vertices v2 ON v2.key = h1.b AND v2.kind = 'Compound'
JOIN {arcs} h2 ON h2.a = h1.b AND h2.rel = 'CtD'
JOIN vertices v3 ON v3.key = h2.b AND v3.kind = 'Disease'
WHERE h0.rel = 'CbG'
"""
MATCH_WALKS_SQL = "WITH " + GRAPH_CTES + _LIST_WALKS.format(arcs="arcs_twice", trail="")
MATCH_TRAILS_SQL = "WITH " + GRAPH_CTES + _LIST_WALKS.format(arcs="arcs_once", trail="AND h1.eid <> h0.eid")

BUILD_GRAPH_SQL = "WITH " + GRAPH_CTES + "SELECT key, name, kind, placeholder FROM vertices"
VERTEX_COUNT_SQL = "WITH " + GRAPH_CTES + "SELECT count(*) AS n FROM vertices"
EDGE_COUNT_SQL = "WITH " + GRAPH_CTES + "SELECT count(*) AS n FROM edges"
GRAPH_LOAD_SUMMARY_SQL = (
    "WITH " + GRAPH_CTES + "SELECT (SELECT count(*) FROM vertices) AS vertices, (SELECT count(*) FROM edges) AS edges"
)
TYPED_DEGREES_SQL = "WITH " + GRAPH_CTES + "SELECT key, rel, degree FROM deg_twice"
SYMMETRIZE_SQL = "WITH " + GRAPH_CTES + "SELECT a AS src_key, rel, b AS dst_key FROM arcs_twice"
EDGES_OF_TYPE_SQL = "WITH " + GRAPH_CTES + "SELECT a AS src_key, rel, b AS dst_key FROM arcs_twice WHERE rel = 'CtD'"
NODES_OF_KIND_SQL = (
    "WITH " + GRAPH_CTES + "SELECT key, name, kind FROM vertices WHERE kind = 'PharmacologicClass'"
)
ANCHOR_NODES_SQL = (
    "WITH " + GRAPH_CTES + "SELECT key, name, kind FROM vertices WHERE kind = 'Compound' AND name = 'Valtorazine'"
)
EXPAND_SQL = (
    "WITH " + GRAPH_CTES + "SELECT h.a AS cur, h.rel, h.b AS nbr FROM arcs_twice h\n"
    "JOIN vertices v0 ON v0.key = h.a AND v0.kind = 'Compound' AND v0.name = 'Valtorazine'\n"
    "JOIN vertices v1 ON v1.key = h.b AND v1.kind = 'Gene' WHERE h.rel = 'CbG'"
)
ARC_WEIGHTS_SQL = (
    "WITH " + GRAPH_CTES + "SELECT h.a AS src_key, h.rel, h.b AS dst_key, pow(da.degree, -0.4) * pow(db.degree, -0.4) "
    "AS weight\nFROM arcs_twice h JOIN deg_twice da ON da.key = h.a AND da.rel = h.rel "
    "JOIN deg_twice db ON db.key = h.b AND db.rel = h.rel"
)
NORMALIZE_REL_TYPES_SQL = (
    "SELECT e.src_key, COALESCE(v.short_name, e.rel) AS rel, e.dst_key, e.source, e.recorded_at\n"
    "FROM kg_edges e LEFT JOIN rel_vocabulary v ON e.rel = v.long_name"
)
GRAPH_INGEST_CLEAN_SQL = (
    "WITH " + GRAPH_CTES + "SELECT e.src_key, e.rel, e.dst_key, vs.kind AS src_kind, vd.kind AS dst_kind, "
    "e.recorded_at\nFROM edges e JOIN vertices vs ON vs.key = e.src_key JOIN vertices vd ON vd.key = e.dst_key"
)
EXPORT_GRAPH_CSV_SQL = "WITH " + GRAPH_CTES + "SELECT src_key, rel, dst_key FROM edges"
INVALID_ROWS_SQL = """
SELECT 'nodes' AS file,
       CASE WHEN key IS NULL THEN 'null key' WHEN name IS NULL THEN 'null name' ELSE 'null kind' END AS reason,
       key AS c1, name AS c2, kind AS c3
FROM kg_nodes WHERE key IS NULL OR name IS NULL OR kind IS NULL
UNION ALL
SELECT 'edges',
       CASE WHEN src_key IS NULL THEN 'null src_key' WHEN rel IS NULL THEN 'null rel' ELSE 'null dst_key' END,
       src_key, rel, dst_key
FROM kg_edges WHERE src_key IS NULL OR rel IS NULL OR dst_key IS NULL
"""
NODE_KIND_COUNTS_SQL = "WITH " + GRAPH_CTES + "SELECT kind, count(*) AS n FROM vertices GROUP BY kind"
EDGES_WITH_KINDS = (
    ", ek AS (SELECT e.*, vs.kind AS src_kind, vd.kind AS dst_kind FROM edges e "
    "JOIN vertices vs ON vs.key = e.src_key JOIN vertices vd ON vd.key = e.dst_key)\n"
)
METAEDGE_SUMMARY_SQL = (
    "WITH " + GRAPH_CTES + EDGES_WITH_KINDS
    + "SELECT rel, count(*) AS edge_rows, count(DISTINCT (least(src_key, dst_key), greatest(src_key, dst_key))) "
    "AS distinct_pairs,\n count(*) - count(DISTINCT (least(src_key, dst_key), greatest(src_key, dst_key))) AS extra_rows,"
    "\n count(*) FILTER (WHERE src_key = dst_key) AS self_loops,\n"
    " list_sort(list_distinct(list(src_kind || '>' || dst_kind))) AS kind_pairs\nFROM ek GROUP BY rel"
)
KIND_MISMATCH_EDGES_SQL = (
    "WITH " + GRAPH_CTES + EDGES_WITH_KINDS
    + "SELECT ek.src_key, ek.rel, ek.dst_key, ek.src_kind, ek.dst_kind,\n"
    "  CASE WHEN v.short_name IS NULL THEN 'unknown type' ELSE 'kinds' END AS problem\n"
    "FROM ek LEFT JOIN rel_vocabulary v ON v.short_name = ek.rel\n"
    "WHERE v.short_name IS NULL OR NOT ((ek.src_kind = v.source_kind AND ek.dst_kind = v.target_kind)\n"
    "   OR (ek.src_kind = v.target_kind AND ek.dst_kind = v.source_kind))"
)
DANGLING_ENDPOINTS_SQL = (
    "WITH " + GRAPH_CTES + ", ends AS (SELECT eid, src_key AS key FROM edges UNION SELECT eid, dst_key FROM edges)\n"
    "SELECT key, count(*) AS rows FROM ends WHERE key NOT IN (SELECT key FROM valid_nodes) GROUP BY key"
)
DUPLICATE_NODE_KEYS_SQL = (
    "WITH " + GRAPH_CTES + "SELECT key, count(*) AS copies, count(DISTINCT (name, kind)) AS variants,\n"
    " count(DISTINCT (name, kind)) > 1 AS conflicting, first(name ORDER BY name, kind) AS kept_name,\n"
    " first(kind ORDER BY name, kind) AS kept_kind FROM valid_nodes GROUP BY key HAVING count(*) >= 2"
)
SHARED_NODE_NAMES_SQL = (
    "WITH " + GRAPH_CTES + "SELECT kind, name, count(*) AS n FROM vertices WHERE NOT placeholder "
    "GROUP BY kind, name HAVING count(*) >= 2"
)
ISOLATED_NODES_SQL = (
    "WITH " + GRAPH_CTES + "SELECT key, name, kind FROM vertices WHERE NOT placeholder AND key NOT IN "
    "(SELECT src_key FROM edges UNION SELECT dst_key FROM edges)"
)
PARALLEL_EDGE_GROUPS_SQL = (
    "WITH " + GRAPH_CTES + ", p AS (SELECT *, least(src_key, dst_key) AS key_a, greatest(src_key, dst_key) AS key_b "
    "FROM edges)\nSELECT rel, key_a, key_b, count(*) AS rows,\n"
    " count(*) FILTER (WHERE src_key = key_b AND dst_key = key_a AND key_a <> key_b) AS reversed\n"
    "FROM p GROUP BY rel, key_a, key_b HAVING count(*) >= 2"
)
EDGE_DEDUP_SQL = (
    "WITH " + GRAPH_CTES + ", p AS (SELECT *, least(src_key, dst_key) AS key_a, greatest(src_key, dst_key) AS key_b "
    "FROM edges)\nSELECT rel, key_a, key_b, count(*) AS multiplicity, min(recorded_at) AS first_recorded,\n"
    " coalesce(list_sort(list_distinct(list(source) FILTER (WHERE source IS NOT NULL))), []) AS sources\n"
    "FROM p GROUP BY rel, key_a, key_b"
)
DEGREE_HISTOGRAM_SQL = (
    "WITH " + GRAPH_CTES + "SELECT rel, degree, count(*) AS vertices FROM deg_twice GROUP BY rel, degree"
)
TOP_HUBS_SQL = (
    "WITH " + GRAPH_CTES + ", r AS (SELECT rel, count(*) AS n FROM edges GROUP BY rel),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY rel ORDER BY degree DESC, key) AS rank FROM deg_twice)\n"
    "SELECT ranked.rel, rank, key, degree, degree / (2.0 * r.n) AS share FROM ranked JOIN r USING (rel) WHERE rank <= 10"
)
DEGREES_AS_OF_SQL = (
    "WITH " + GRAPH_CTES + ", old AS (SELECT * FROM edges WHERE recorded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00')\n"
    "SELECT key, rel, count(*) AS degree FROM (SELECT src_key AS key, rel FROM old UNION ALL "
    "SELECT dst_key, rel FROM old) GROUP BY key, rel"
)
EDGE_SOURCE_COUNTS_SQL = (
    "WITH " + GRAPH_CTES + "SELECT rel, source, count(*) AS rows, min(recorded_at) AS first_recorded, "
    "max(recorded_at) AS last_recorded FROM edges GROUP BY rel, source"
)
EDGES_ADDED_BETWEEN_SQL = (
    "WITH " + GRAPH_CTES
    + ", win AS (SELECT * FROM edges WHERE recorded_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' "
    "AND recorded_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'),\n"
    "pre AS (SELECT * FROM edges WHERE recorded_at < TIMESTAMPTZ '2026-03-01 00:00:00+00'),\n"
    "added AS (SELECT key, rel, count(*) AS added FROM (SELECT src_key AS key, rel FROM win UNION ALL "
    "SELECT dst_key, rel FROM win) GROUP BY key, rel),\n"
    "before AS (SELECT key, rel, count(*) AS degree_before FROM (SELECT src_key AS key, rel FROM pre UNION ALL "
    "SELECT dst_key, rel FROM pre) GROUP BY key, rel)\n"
    "SELECT key, rel, added, coalesce(degree_before, 0) AS degree_before, coalesce(degree_before, 0) + added "
    "AS degree_after FROM added LEFT JOIN before USING (key, rel)"
)
ANCHOR_PROFILE_SQL = (
    "WITH " + GRAPH_CTES + ", a AS (SELECT key FROM vertices WHERE kind = 'Compound' AND name = 'Valtorazine')\n"
    "SELECT a.key, d.rel, coalesce(d.degree, 0) AS degree FROM a LEFT JOIN deg_twice d USING (key)"
)
UNKNOWN_KINDS_SQL = """
WITH known(k) AS (VALUES ('Anatomy'), ('BiologicalProcess'), ('CellularComponent'), ('Compound'), ('Disease'),
    ('Gene'), ('MolecularFunction'), ('Pathway'), ('PharmacologicClass'), ('SideEffect'), ('Symptom'))
SELECT kind, count(*) AS rows,
       (SELECT k FROM known WHERE lower(k) = lower(regexp_replace(kind, '\\s+', '', 'g'))) AS suggestion
FROM kg_nodes WHERE kind IS NOT NULL AND kind NOT IN (SELECT k FROM known) GROUP BY kind
"""
DB_LABEL_COUNTS_SQL = """
SELECT labels[1] AS kind, count(*) AS nodes, count(*) FILTER (WHERE len(labels) > 1) AS multi_label,
       count(*) FILTER (WHERE name IS NULL) AS unnamed
FROM db_nodes GROUP BY 1
"""
DB_DEGREES = """
db_arcs AS (SELECT src AS id, relationship FROM db_rels UNION ALL
            SELECT dst, relationship FROM db_rels WHERE src <> dst),
db_deg AS (SELECT id, relationship, count(*) AS degree FROM db_arcs GROUP BY id, relationship)
"""
DB_TYPED_DEGREES_SQL = "WITH " + DB_DEGREES + "SELECT id, relationship, degree FROM db_deg"
FROM_PROPERTY_TABLES_SQL = "SELECT id, CAST(id AS VARCHAR) AS key, name, labels[1] AS kind FROM db_nodes"
PROPERTY_GRAPH_LOAD_SQL = """
WITH a AS (SELECT src, dst, relationship FROM db_rels UNION ALL SELECT dst, src, relationship FROM db_rels)
SELECT a.src, a.dst, a.relationship, s.labels[1] AS src_kind, d.labels[1] AS dst_kind
FROM a LEFT JOIN db_nodes s ON s.id = a.src LEFT JOIN db_nodes d ON d.id = a.dst
"""
MATCHED_LISTS = """
mp AS (SELECT row_number() OVER () AS pid, *,
              (r0 IS NOT NULL)::INT + (r1 IS NOT NULL)::INT + (r2 IS NOT NULL)::INT + (r3 IS NOT NULL)::INT AS k
       FROM matched_paths),
lists AS MATERIALIZED (SELECT pid, metapath, k, [n0, n1, n2, n3, n4][1:k + 1] AS node_ids,
                 [r0, r1, r2, r3][1:k] AS rels FROM mp)
"""
PATHS_FROM_ROWS_SQL = "WITH " + MATCHED_LISTS + "SELECT metapath, node_ids, rels FROM lists"
PATH_ROWS_SQL = (
    "SELECT n0, r0, n1, r1, n2, r2, n3, r3, n4 FROM matched_paths WHERE metapath = 'CbGpPWpGaD'"
)
_PATH_DEGREES = (
    "WITH " + DB_DEGREES + "," + MATCHED_LISTS
    + """, ends AS (
    SELECT pid, 2 * (i - 1) AS slot, node_ids[i] AS id, rels[i] AS rel FROM lists, range(1, k + 1) t(i)
    UNION ALL
    SELECT pid, 2 * (i - 1) + 1, node_ids[i + 1], rels[i] FROM lists, range(1, k + 1) t(i)),
per AS (SELECT ends.pid, list(d.degree ORDER BY slot) AS degrees
        FROM ends JOIN db_deg d ON d.id = ends.id AND d.relationship = ends.rel GROUP BY ends.pid),
scored AS (SELECT lists.*, per.degrees,
                  list_reduce(list_transform(per.degrees, lambda x: pow(x, -{w})), lambda a, b: a * b) AS pdp
           FROM lists JOIN per USING (pid))
"""
)
PATH_DEGREES_SQL = _PATH_DEGREES.replace("{w}", "0.4") + "SELECT metapath, node_ids, rels, degrees FROM scored"
PATH_DEGREE_PRODUCT_SQL = _PATH_DEGREES.replace("{w}", "0.4") + "SELECT metapath, node_ids, rels, pdp FROM scored"
DWPC_FROM_PATHS_SQL = _PATH_DEGREES.replace("{w}", "0.4") + (
    "SELECT node_ids[1] AS source, node_ids[-1] AS target, count(*) AS path_count, sum(pdp) AS dwpc\n"
    "FROM scored WHERE metapath = 'CbGaD' GROUP BY 1, 2"
)
HYBRID_VARIANT_DWPC_SQL = _PATH_DEGREES.replace("{w}", "0.4") + (
    "SELECT metapath, node_ids[1] AS source, node_ids[-1] AS target, count(*) AS path_count, sum(pdp) AS dwpc\n"
    "FROM scored GROUP BY 1, 2, 3"
)
VALIDATION_CTES = """
names AS (
    SELECT short_name AS name, short_name, source_kind, target_kind FROM rel_vocabulary
    UNION SELECT long_name, short_name, source_kind, target_kind FROM rel_vocabulary),
known(k) AS (VALUES ('Anatomy'), ('BiologicalProcess'), ('CellularComponent'), ('Compound'), ('Disease'),
    ('Gene'), ('MolecularFunction'), ('Pathway'), ('PharmacologicClass'), ('SideEffect'), ('Symptom')),
els AS (SELECT metapath_id, elements, i, elements[i] AS el FROM metapath_catalog, range(1, len(elements) + 1) t(i)),
chk AS (
    SELECT metapath_id,
           bool_or(el IS NULL OR el = '') AS bad_empty,
           bool_or(i % 2 = 1 AND el NOT IN (SELECT k FROM known)) AS bad_kind,
           bool_or(i % 2 = 0 AND el <> '' AND el NOT IN (SELECT name FROM names)) AS bad_type,
           bool_or(i % 2 = 0 AND el IN (SELECT name FROM names) AND NOT EXISTS (
               SELECT 1 FROM names n WHERE n.name = el AND (
                   (elements[i - 1] = n.source_kind AND elements[i + 1] = n.target_kind) OR
                   (elements[i - 1] = n.target_kind AND elements[i + 1] = n.source_kind)))) AS bad_fit
    FROM els GROUP BY metapath_id),
validation AS (
    SELECT c.metapath_id, c.elements, reason IS NULL AS valid, reason,
           CASE WHEN len(c.elements) % 2 = 1 THEN CAST((len(c.elements) - 1) / 2 AS INTEGER) END AS hops
    FROM (SELECT m.metapath_id, m.elements,
                 CASE WHEN len(m.elements) < 3 OR len(m.elements) % 2 = 0 THEN 'length'
                      WHEN bad_empty THEN 'empty' WHEN bad_kind THEN 'kind' WHEN bad_type THEN 'type'
                      WHEN bad_fit THEN 'mismatch' END AS reason
          FROM metapath_catalog m LEFT JOIN chk USING (metapath_id)) c)
"""
METAPATH_VALIDATION_SQL = "WITH " + VALIDATION_CTES + "SELECT metapath_id, valid, reason, hops FROM validation"

# Trail-mode scores of every valid catalog entry, found by a recursive walk over the entries.
CATALOG_TRAIL_SCORES_SQL = (
    "WITH RECURSIVE " + GRAPH_CTES + "," + VALIDATION_CTES + """,
entry_types AS (
    SELECT v.metapath_id, e.i, coalesce(n.short_name, e.el) AS el
    FROM validation v JOIN els e USING (metapath_id)
    LEFT JOIN names n ON e.i % 2 = 0 AND n.name = e.el
    WHERE v.valid),
entries AS (
    SELECT metapath_id, list(el ORDER BY i) FILTER (WHERE i % 2 = 1) AS kinds,
           list(el ORDER BY i) FILTER (WHERE i % 2 = 0) AS types
    FROM entry_types GROUP BY metapath_id),
walk(metapath, hop, source, cur, used, pdp) AS (
    SELECT e.metapath_id, 0, v.key, v.key, []::BIGINT[], 1.0::DOUBLE
    FROM entries e JOIN vertices v ON v.kind = e.kinds[1] AND v.name = 'Valtorazine'
    UNION ALL
    SELECT w.metapath, w.hop + 1, w.source, h.b, list_append(w.used, h.eid),
           w.pdp * pow(da.degree, -0.4) * pow(db.degree, -0.4)
    FROM walk w JOIN entries e ON e.metapath_id = w.metapath
    JOIN arcs_once h ON h.a = w.cur AND h.rel = e.types[w.hop + 1]
    JOIN vertices v ON v.key = h.b AND v.kind = e.kinds[w.hop + 2]
    JOIN deg_once da ON da.key = h.a AND da.rel = h.rel
    JOIN deg_once db ON db.key = h.b AND db.rel = h.rel
    WHERE w.hop < len(e.types) AND NOT list_contains(w.used, h.eid))
SELECT w.metapath, w.source, w.cur AS target, count(*) AS path_count, sum(w.pdp) AS dwpc
FROM walk w JOIN entries e ON e.metapath_id = w.metapath
WHERE w.hop = len(e.types)
GROUP BY w.metapath, w.source, w.cur
"""
)

LIST_PATH_ROWS_SQL = "WITH " + MATCHED_LISTS + (
    "SELECT node_ids[1] AS n0, rels[1] AS r0, node_ids[2] AS n1, rels[2] AS r1, node_ids[3] AS n2, rels[3] AS r2,\n"
    "       node_ids[4] AS n3, rels[4] AS r3, node_ids[5] AS n4 FROM lists WHERE metapath = 'CbGpPWpGaD'"
)
DAILY_EDGE_COUNTS_SQL = (
    "WITH " + GRAPH_CTES + "SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, rel, count(*) AS rows, "
    "count(DISTINCT source) AS distinct_sources FROM edges GROUP BY 1, 2"
)

MATCHED_PATH_CHECK_SQL = "WITH " + MATCHED_LISTS + """,
ref_types AS (
    SELECT c.metapath_id AS metapath, t.i, coalesce(v.long_name, c.elements[t.i]) AS long_type
    FROM metapath_catalog c, range(2, len(c.elements) + 1, 2) t(i)
    LEFT JOIN rel_vocabulary v ON v.short_name = c.elements[t.i]
    WHERE c.in_reference_set),
spec AS (
    SELECT c.metapath_id AS metapath, list_filter(c.elements, lambda x, i: i % 2 = 1) AS kinds,
           (SELECT list(long_type ORDER BY i) FROM ref_types r WHERE r.metapath = c.metapath_id) AS long_types
    FROM metapath_catalog c WHERE c.in_reference_set),
node_chk AS (
    SELECT l.pid, bool_and(coalesce(n.labels[1] = s.kinds[t.i], false)) AS ok
    FROM lists l JOIN spec s USING (metapath), range(1, l.k + 2) t(i)
    LEFT JOIN db_nodes n ON n.id = l.node_ids[t.i]
    GROUP BY l.pid),
edge_chk AS (
    SELECT l.pid, bool_and(EXISTS (
        SELECT 1 FROM db_rels r WHERE r.relationship = l.rels[t.i]
          AND ((r.src = l.node_ids[t.i] AND r.dst = l.node_ids[t.i + 1])
            OR (r.dst = l.node_ids[t.i] AND r.src = l.node_ids[t.i + 1])))) AS ok
    FROM lists l, range(1, l.k + 1) t(i)
    GROUP BY l.pid),
judged AS (
    SELECT l.metapath, l.node_ids[1] AS n0, l.k AS hops,
           CASE WHEN s.metapath IS NULL OR len(s.long_types) <> l.k THEN 'metapath'
                WHEN l.rels <> s.long_types THEN 'type'
                WHEN NOT coalesce(nc.ok, false) THEN 'node'
                WHEN NOT coalesce(ec.ok, true) THEN 'edge' END AS problem
    FROM lists l LEFT JOIN spec s USING (metapath)
    LEFT JOIN node_chk nc USING (pid) LEFT JOIN edge_chk ec USING (pid))
SELECT metapath, n0, CAST(hops AS INTEGER) AS hops, problem IS NULL AS ok, problem FROM judged
"""

ALL_PAIRS_FEATURES_SQL = (
    "WITH " + GRAPH_CTES + ", tr AS (" + _batch_sql("trail", anchor=None).replace("WITH " + GRAPH_CTES, "") + ")\n"
    "SELECT source, target, "
    + ", ".join(
        f"coalesce(sum(dwpc) FILTER (WHERE metapath = '{mid}'), 0.0) AS dwpc_{mid.lower()}" for mid in STANDARD_METAPATHS
    )
    + "\nFROM tr GROUP BY source, target"
)

DISTINCT_NEIGHBOURS_SQL = (
    "WITH " + GRAPH_CTES + ", nb AS (SELECT src_key AS key, dst_key AS nbr FROM edges UNION ALL "
    "SELECT dst_key, src_key FROM edges)\n"
    "SELECT key, count(DISTINCT nbr) FILTER (WHERE nbr <> key) AS neighbours FROM nb GROUP BY key"
)

# The chance is summed over all overlaps from the one found on.
PATHWAY_ENRICHMENT_SQL = "WITH " + GRAPH_CTES + """,
typed AS (SELECT DISTINCT a.a, a.rel, a.b, va.kind AS a_kind, vb.kind AS b_kind
          FROM arcs_twice a JOIN vertices va ON va.key = a.a JOIN vertices vb ON vb.key = a.b),
members AS (SELECT a AS gene, b AS pathway FROM typed WHERE rel = 'GpPW' AND a_kind = 'Gene' AND b_kind = 'Pathway'),
bound AS (SELECT a AS compound, b AS gene FROM typed WHERE rel = 'CbG' AND a_kind = 'Compound' AND b_kind = 'Gene'
          AND b IN (SELECT gene FROM members)),
totals AS (SELECT count(DISTINCT gene) AS genes, count(DISTINCT pathway) AS pathways FROM members),
found AS (
    SELECT compound, pathway, count(*) AS overlap,
           (SELECT count(*) FROM bound c WHERE c.compound = b.compound) AS compound_genes,
           (SELECT count(*) FROM members p WHERE p.pathway = m.pathway) AS pathway_genes
    FROM bound b JOIN members m USING (gene) GROUP BY compound, pathway),
terms AS (SELECT *, unnest(range(overlap, least(compound_genes, pathway_genes) + 1)) AS k FROM found, totals),
chances AS (
    SELECT compound, pathway, overlap, compound_genes, pathway_genes, pathways, least(1.0, sum(exp(
               lgamma(pathway_genes + 1) - lgamma(k + 1) - lgamma(pathway_genes - k + 1)
               + lgamma(genes - pathway_genes + 1) - lgamma(compound_genes - k + 1)
               - lgamma(genes - pathway_genes - compound_genes + k + 1)
               - lgamma(genes + 1) + lgamma(compound_genes + 1) + lgamma(genes - compound_genes + 1)))) AS p_value
    FROM terms WHERE genes - pathway_genes - compound_genes + k >= 0 GROUP BY ALL),
numbered AS (SELECT *, p_value * pathways / row_number() OVER (PARTITION BY compound ORDER BY p_value, pathway) AS q FROM chances)
SELECT compound, pathway, overlap, compound_genes, pathway_genes, p_value,
       least(1.0, min(q) OVER (PARTITION BY compound ORDER BY p_value, pathway ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS q_value
FROM numbered"""
