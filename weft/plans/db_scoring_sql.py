"""Reference SQL (DuckDB dialect) for trail-mode scores over the property-graph export."""

from __future__ import annotations

from weft.vocabulary import STANDARD_METAPATHS

_DB_CTES = """
vocab AS (SELECT short_name, long_name FROM rel_vocabulary),
rels AS MATERIALIZED (SELECT row_number() OVER () AS eid, src, dst, relationship FROM db_rels),
arcs AS (SELECT eid, src AS a, relationship AS rel, dst AS b FROM rels
         UNION ALL SELECT eid, dst, relationship, src FROM rels WHERE src <> dst),
deg AS (SELECT a AS id, rel, count(*) AS degree FROM arcs GROUP BY a, rel),
v AS (SELECT id, labels[1] AS kind, name FROM db_nodes)
"""


def _db_select(mid: str, elements: tuple[str, ...]) -> str:
    kinds, rels = elements[0::2], elements[1::2]
    longs = [f"(SELECT long_name FROM vocab WHERE short_name = '{r}')" for r in rels]
    joins = ["FROM arcs h0", f"JOIN v v0 ON v0.id = h0.a AND v0.kind = '{kinds[0]}' AND v0.name = 'Valtorazine'"]
    weights = []
    for i in range(len(rels)):
        if i > 0:
            cond = f"JOIN arcs h{i} ON h{i}.a = h{i - 1}.b AND h{i}.rel = {longs[i]}"
            for j in range(i):
                if rels[j] == rels[i]:
                    cond += f" AND h{i}.eid <> h{j}.eid"
            joins.append(cond)
        joins.append(f"JOIN v v{i + 1} ON v{i + 1}.id = h{i}.b AND v{i + 1}.kind = '{kinds[i + 1]}'")
        joins.append(f"JOIN deg da{i} ON da{i}.id = h{i}.a AND da{i}.rel = h{i}.rel")
        joins.append(f"JOIN deg db{i} ON db{i}.id = h{i}.b AND db{i}.rel = h{i}.rel")
        weights.append(f"pow(da{i}.degree, -0.4) * pow(db{i}.degree, -0.4)")
    k = len(rels)
    return (
        f"SELECT '{mid}' AS metapath, h0.a AS source, h{k - 1}.b AS target, count(*) AS path_count, "
        f"sum({' * '.join(weights)}) AS dwpc\n" + "\n".join(joins)
        + f"\nWHERE h0.rel = {longs[0]}\nGROUP BY h0.a, h{k - 1}.b"
    )


PUSHDOWN_TRAIL_SCORES_SQL = "WITH " + _DB_CTES + "\nUNION ALL\n".join(
    _db_select(mid, el) for mid, el in STANDARD_METAPATHS.items()
)
