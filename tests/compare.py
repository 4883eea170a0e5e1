"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "kg_nodes", "kg_edges", "db_nodes", "db_rels", "matched_paths", "rel_vocabulary", "metapath_catalog",
)


def data_dir(sf: str) -> str:
    """A test table folder below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return v
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple(
        ("f", round(x, 6)) if isinstance(x, float) else (("n",) if x is None else ("v", repr(x))) for x in row
    )


def same_multiset(spark_rows: list[tuple], ref_rows: list[tuple]) -> tuple[bool, str]:
    """True when both row lists hold the same rows, floats equal to a relative 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y):
            return False, f"first difference: {x} vs {y}"
    return True, ""
