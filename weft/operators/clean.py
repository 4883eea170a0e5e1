"""Validation, quarantine and edge-type normalization of raw node and edge rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NODE_COLUMNS = ("key", "name", "kind")
EDGE_COLUMNS = ("src_key", "rel", "dst_key")


def bind_by_position(df: DataFrame, names: tuple[str, ...], keep_rest: bool = False) -> DataFrame:
    """Rename the first ``len(names)`` columns by position; later columns are dropped or kept."""
    cols = df.columns
    if len(cols) < len(names):
        raise ValueError(f"expected at least {len(names)} columns, found {len(cols)}: {cols}")
    bound = [F.col(f"`{c}`").cast("string").alias(n) for c, n in zip(cols, names)]
    rest = [F.col(f"`{c}`") for c in cols[len(names):] if c not in names] if keep_rest else []
    return df.select(*bound, *rest)


def _all_present(names: tuple[str, ...]):
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def valid_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows whose key, name and kind are all present."""
    return nodes.where(_all_present(NODE_COLUMNS))


def valid_edges(edges: DataFrame) -> DataFrame:
    """Edge rows whose src_key, rel and dst_key are all present."""
    return edges.where(_all_present(EDGE_COLUMNS))


def _reason(names: tuple[str, ...]):
    expr = None
    for n in names:
        expr = (F.when(F.col(n).isNull(), F.lit(f"null {n}")) if expr is None
                else expr.when(F.col(n).isNull(), F.lit(f"null {n}")))
    return expr


def quarantine(rows: DataFrame, names: tuple[str, ...], file: str) -> DataFrame:
    """Rows with a missing required field: ``file, reason, c1, c2, c3``; the first null field names it."""
    reason = _reason(names)
    return rows.where(reason.isNotNull()).select(
        F.lit(file).alias("file"),
        reason.alias("reason"),
        *[F.col(n).alias(f"c{i + 1}") for i, n in enumerate(names)],
    )


def invalid_rows(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Quarantine report over both files, repeats kept."""
    return quarantine(nodes, NODE_COLUMNS, "nodes").unionByName(quarantine(edges, EDGE_COLUMNS, "edges"))


def normalize_rel_types(edges: DataFrame, vocabulary: DataFrame, style: str = "short", column: str = "rel") -> DataFrame:
    """Rewrite edge types to short names (``style='short'``) or long names (``'long'``).

    A value equal to a name of the other style is replaced; anything else, null included, passes
    through. The vocabulary is a small fixed table, so the planner broadcasts it.
    """
    if style not in ("short", "long"):
        raise ValueError(f"style must be 'short' or 'long', not {style!r}")
    src, dst = ("long_name", "short_name") if style == "short" else ("short_name", "long_name")
    mapping = vocabulary.groupBy(F.col(src).alias("_from")).agg(F.min(dst).alias("_to"))
    cols = [F.coalesce(F.col("_to"), F.col(column)).alias(column) if c == column else F.col(c)
            for c in edges.columns]
    return edges.join(mapping, F.col(column) == F.col("_from"), "left").select(*cols)
