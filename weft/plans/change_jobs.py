"""Jobs that compare the scores of the graph at two times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.clean import normalize_rel_types, valid_edges
from weft.plans.context import standard_metapaths, store_rows
from weft.plans.scoring import score_metapaths
from weft.session import new_folder
from weft.sources.tables import TableFolder

#: Scores that differ by less than this share are equal.
SAME_SCORE = 1e-9


def dwpc_delta(spark: SparkSession, tables: str, start: str = "2026-06-24T00:00:00Z", end: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """The anchors' standard scores that edges recorded from ``start`` to before ``end`` have changed.

    New edges also lower scores without new paths, as they raise degrees. Both can only happen where a metapath
    has one of the new edges' types, so the others aren't scored.
    """
    folder, out = TableFolder(spark, tables), new_folder(spark, "score-change")
    edges, at = folder.edge_rows(), F.col("recorded_at")
    first, last = (F.to_timestamp(F.lit(t)) for t in (start, end))
    recorded = normalize_rel_types(valid_edges(edges.where((at >= first) & (at < last))), folder.vocabulary, "short")
    # One row per edge type.
    new = {r["rel"] for r in recorded.select("rel").distinct().collect()}
    metapaths = {mid: mp for mid, mp in standard_metapaths(spark, tables).items() if new & set(mp.rels)}

    def scores(time: F.Column, name: str) -> DataFrame:
        g = store_rows(folder.node_rows(), edges.where(at < time), folder.vocabulary, f"{out}/{name}")
        found = score_metapaths(spark, g, metapaths, "trail")
        return found.withColumnsRenamed({"path_count": f"count_{name}", "dwpc": f"dwpc_{name}"})

    both = scores(first, "before").join(scores(last, "after"), ["metapath", "source", "target"], "full")
    both = both.fillna(0, ["count_before", "dwpc_before", "count_after", "dwpc_after"])
    differs = F.abs(F.col("dwpc_after") - F.col("dwpc_before")) > SAME_SCORE * F.greatest("dwpc_before", "dwpc_after")
    return both.where((F.col("count_before") != F.col("count_after")) | differs).select(
        "metapath", "source", "target", "count_before", "dwpc_before", "count_after", "dwpc_after"
    )
