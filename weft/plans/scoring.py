"""Scoring jobs: degree-weighted path counts from the anchor compounds over the stored graph.

Every job runs on the link table of ``weft.plans.context.stored_graph``: degrees are computed once
per edge type for all metapaths, and each hop reads the link files of one type.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.metapath import Metapath
from weft.operators.clean import invalid_rows
from weft.operators.disjoint import disjoint_dwpc
from weft.operators.metapaths import valid_metapaths, validate_catalog
from weft.operators.topk import top_k_per_group
from weft.operators.traverse import dwpc as dwpc_op
from weft.operators.traverse import LinkSample, dwpc_frontier, meeting_hops, met_dwpc, pair_dwpc
from weft.plans.context import (
    ANCHOR_KIND,
    ANCHOR_NAMES,
    StoredGraph,
    long_names,
    standard_metapaths,
    stored_graph,
)
from weft.session import Stager, new_folder, write_table
from weft.sources.tables import TableFolder
from weft.vocabulary import DEFAULT_W, STANDARD_METAPATHS

SCORE_COLUMNS = ("source", "target", "path_count", "dwpc")
SWEEP_WS = (0.0, 0.2, 0.4, 0.6, 1.0)


def score_metapaths(
    spark: SparkSession,
    g: StoredGraph,
    metapaths: dict[str, Metapath],
    mode: str,
    w: float = DEFAULT_W,
    names: Sequence[str] | None = ANCHOR_NAMES,
    stage: Stager | None = None,
) -> DataFrame:
    """Union of the scores of several metapaths, tagged by metapath id, as one plan.

    Paths are followed from the anchors and from the targets, and met where both sides stay small; see
    ``met_dwpc``. Metapaths with the same first hops share the sums of the anchors. Metapaths with different first
    kinds get anchors of their own kind. ``stage`` writes the anchors and their sums. If all vertices of a kind are
    anchors (``names=None``), paths are followed from them alone.
    """
    parts = []
    stage = stage or Stager(spark)
    links = g.links(rel for mp in metapaths.values() for rel in mp.rels) if metapaths else None
    for kind in sorted({mp.kinds[0] for mp in metapaths.values()}):
        anchors, halves = stage(g.anchors(kind, names).select("key")), {}
        own = {mid: mp for mid, mp in metapaths.items() if mp.kinds[0] == kind}
        meet = {}
        if names is not None:
            share = anchors.count() / max(g.vertices.where(F.col("kind") == kind).count(), 1)
            meet = meeting_hops(links, [mp for mp in own.values() if mp.hops > 1], mode, share)
        for mid, mp in own.items():
            if meet.get(mp):
                # Parts dealt to equally many tasks would share them, and one task would hold the sums of all metapaths.
                tasks = 4 * spark.sparkContext.defaultParallelism + len(parts)
                scores = met_dwpc(links, anchors, mp, meet[mp], stage, w, mode, halves, tasks)
            else:
                scores = dwpc_op(links, anchors, mp, w, mode)
            parts.append(scores.select(F.lit(mid).alias("metapath"), *SCORE_COLUMNS))
    if not parts:
        return spark.createDataFrame([], "metapath string, source string, target string, path_count bigint, dwpc double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def score_pairs(spark: SparkSession, g: StoredGraph, metapaths: dict[str, Metapath], pairs: DataFrame, w: float = DEFAULT_W) -> DataFrame:
    """Trail-mode scores of several metapaths for the given distinct pairs (``source, target``)."""
    stage, halves = Stager(spark), {}
    links = g.links(rel for mp in metapaths.values() for rel in mp.rels)
    meet = meeting_hops(links, metapaths.values())
    parts = [
        pair_dwpc(links, pairs, mp, meet[mp], w, stage=stage, halves=halves).select(F.lit(mid).alias("metapath"), *SCORE_COLUMNS)
        for mid, mp in metapaths.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def score_one(spark: SparkSession, tables: str, metapath: Metapath, mode: str = "trail", w: float = DEFAULT_W,
              names: Sequence[str] | None = ANCHOR_NAMES, stage: Stager | None = None) -> DataFrame:
    """Scores of one metapath from the anchors: source, target, path_count, dwpc."""
    return score_metapaths(spark, stored_graph(spark, tables), {"": metapath}, mode, w, names, stage).select(*SCORE_COLUMNS)


def _standard(mid: str) -> Metapath:
    return Metapath.parse(STANDARD_METAPATHS[mid])


def dwpc_cbgbctd(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases treated by a compound that binds a gene the anchor binds (trail mode)."""
    return score_one(spark, tables, _standard("CbGbCtD"))


def dwpc_cbgad(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases associated with a gene the anchor binds (trail mode)."""
    return score_one(spark, tables, _standard("CbGaD"))


def dwpc_cipcictd(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases treated by a compound in the anchor's pharmacologic class (trail mode)."""
    return score_one(spark, tables, _standard("CiPCiCtD"))


def dwpc_crctd(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases treated by a compound resembling the anchor (trail mode)."""
    return score_one(spark, tables, _standard("CrCtD"))


def dwpc_ctdrd(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases resembling a disease the anchor treats (trail mode)."""
    return score_one(spark, tables, _standard("CtDrD"))


def dwpc_crcrctd(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases treated by a compound two resemblance steps from the anchor (trail mode)."""
    return score_one(spark, tables, _standard("CrCrCtD"))


def dwpc_cpdpctd(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases treated by a compound palliating a disease the anchor palliates (trail mode)."""
    return score_one(spark, tables, _standard("CpDpCtD"))


def dwpc_cbgppwpgad(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases associated with a gene sharing a pathway with a gene the anchor binds (trail mode)."""
    return score_one(spark, tables, _standard("CbGpPWpGaD"))


def dwpc_cbgeald(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases localizing to an anatomy that expresses a gene the anchor binds (trail mode)."""
    return score_one(spark, tables, _standard("CbGeAlD"))


def dwpc_crcbgad(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases associated with a gene bound by a compound resembling the anchor (trail mode)."""
    return score_one(spark, tables, _standard("CrCbGaD"))


def dwpc_cbgdcrctd(spark: SparkSession, tables: str) -> DataFrame:
    """Diseases treated by a compound resembling one that downregulates a gene the anchor binds."""
    return score_one(spark, tables, _standard("CbGdCrCtD"))


def resolve_metapath(spark: SparkSession, tables: str, metapath: str | Sequence[str]) -> Metapath:
    """A metapath given as a standard or catalog id or as an element list; long type names become short."""
    if isinstance(metapath, str):
        if metapath in STANDARD_METAPATHS:
            return _standard(metapath)
        folder = TableFolder(spark, tables)
        entry = folder.catalog.where(F.col("metapath_id") == metapath)
        found = valid_metapaths(validate_catalog(entry, folder.vocabulary))
        if metapath not in found:
            raise ValueError(f"metapath {metapath!r} is not a valid catalog entry")
        return found[metapath]
    mp = Metapath.parse(metapath)
    short = {long: short for short, long in long_names(spark, tables).items()}
    return mp.renamed(short)


def dwpc(spark: SparkSession, tables: str, metapath: str | Sequence[str] = "CbGbCtD",
         names: Sequence[str] | None = ANCHOR_NAMES, w: float = DEFAULT_W, mode: str = "trail") -> DataFrame:
    """Degree-weighted path count of one metapath from the anchors to every reachable target."""
    return score_one(spark, tables, resolve_metapath(spark, tables, metapath), mode, w, names)


def dwpc_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog's standard metapaths in walk mode, as one result tagged by metapath."""
    return score_metapaths(spark, stored_graph(spark, tables), standard_metapaths(spark, tables), "walk")


def trail_batch(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog's standard metapaths in trail mode, as one result tagged by metapath."""
    return score_metapaths(spark, stored_graph(spark, tables), standard_metapaths(spark, tables), "trail")


def node_disjoint_dwpc(spark: SparkSession, tables: str) -> DataFrame:
    """The catalog's standard metapaths, scored over the paths that visit no node twice."""
    g, metapaths = stored_graph(spark, tables), standard_metapaths(spark, tables)
    links = g.links(rel for mp in metapaths.values() for rel in mp.rels)
    parts = [
        disjoint_dwpc(links, g.anchors(mp.kinds[0]).select("key"), mp, DEFAULT_W).select(F.lit(mid).alias("metapath"), *SCORE_COLUMNS)
        for mid, mp in metapaths.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


def by_name(scores: DataFrame, vertices: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Scores summed per (source name, target name): vertices sharing a name merge."""
    names = vertices.select("key", "name")
    src = names.select(F.col("key").alias("source"), F.col("name").alias("source_name"))
    dst = names.select(F.col("key").alias("target"), F.col("name").alias("target_name"))
    return (
        scores.join(src, "source").join(dst, "target")
        .groupBy(*group, "source_name", "target_name")
        .agg(F.sum("path_count").alias("path_count"), F.sum("dwpc").alias("dwpc"))
    )


def dwpc_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Walk-mode scores of CbGaD summed per endpoint name pair."""
    g = stored_graph(spark, tables)
    return by_name(score_one(spark, tables, _standard("CbGaD"), "walk"), g.vertices)


def csv_variant_dwpc_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """The file-based job end to end: the standard metapaths in walk mode, keyed by names.

    The node and edge files are bound by position and invalid rows are quarantined when the graph
    is stored; degrees are computed once into the link table; all metapaths run in one union, and
    the score table is written.
    """
    folder = TableFolder(spark, tables)
    out = new_folder(spark, "csv-variant")
    write_table(invalid_rows(folder.node_rows(), folder.edge_rows()), f"{out}/quarantine")
    g = stored_graph(spark, tables)
    scores = score_metapaths(spark, g, standard_metapaths(spark, tables), "walk")
    named = by_name(scores, g.vertices, ("metapath",))
    return write_table(named, f"{out}/scores")


def metapath_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Each catalog entry checked against the vocabulary, with the first failing check."""
    folder = TableFolder(spark, tables)
    return validate_catalog(folder.catalog, folder.vocabulary).select("metapath_id", "valid", "reason", "hops")


def catalog_dwpc_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Validate every catalog entry, report the rejected ones, score the rest in trail mode."""
    folder = TableFolder(spark, tables)
    out = new_folder(spark, "catalog-batch")
    validation = write_table(validate_catalog(folder.catalog, folder.vocabulary), f"{out}/validation")
    validation.where(~F.col("valid")).select("metapath_id", "reason").write.parquet(f"{out}/rejected")
    # The anchors are compounds, so metapaths that start elsewhere give no rows.
    reachable = {mid: mp for mid, mp in valid_metapaths(validation).items() if mp.kinds[0] == ANCHOR_KIND}
    scores = score_metapaths(spark, stored_graph(spark, tables), reachable, "trail")
    return write_table(scores, f"{out}/scores")


def _all_compounds(spark: SparkSession, tables: str, metapaths: dict[str, Metapath]) -> DataFrame:
    return score_metapaths(spark, stored_graph(spark, tables), metapaths, "trail", names=None)


def dwpc_all_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Unanchored trail-mode CtDrD scores: every compound is a source."""
    scores = _all_compounds(spark, tables, {"CtDrD": _standard("CtDrD")})
    return scores.select(*SCORE_COLUMNS)


def all_pairs_dwpc_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compound-disease feature matrix: one DWPC column per standard metapath, 0.0 without a path."""
    metapaths = standard_metapaths(spark, tables)
    order = [m for m in STANDARD_METAPATHS if m in metapaths] + sorted(set(metapaths) - set(STANDARD_METAPATHS))
    scores = _all_compounds(spark, tables, metapaths)
    features = scores.groupBy("source", "target").agg(*[
        F.sum(F.when(F.col("metapath") == m, F.col("dwpc")).otherwise(0.0)).alias(f"dwpc_{m.lower()}") for m in order
    ])
    return write_table(features, new_folder(spark, "dwpc-features"))


def walk_trail_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Anchor-target pairs whose walk and trail path counts differ, per standard metapath.

    Counts can only differ where a type repeats or a self-loop may lie on the path, so the other
    metapaths aren't scored.
    """
    g = stored_graph(spark, tables)
    metapaths = {
        mid: mp for mid, mp in standard_metapaths(spark, tables).items()
        if mp.recurring_hops() or any(a == b for a, b in itertools.pairwise(mp.kinds))
    }
    walk = score_metapaths(spark, g, metapaths, "walk").select(
        "metapath", "source", "target", F.col("path_count").alias("walk_count"), F.col("dwpc").alias("walk_dwpc")
    )
    trail = score_metapaths(spark, g, metapaths, "trail").select(
        "metapath", "source", "target", F.col("path_count").alias("trail_count"), F.col("dwpc").alias("trail_dwpc")
    )
    both = walk.join(trail, ["metapath", "source", "target"], "left").select(
        "metapath", "source", "target", "walk_count",
        F.coalesce("trail_count", F.lit(0)).cast("long").alias("trail_count"),
        "walk_dwpc", F.coalesce("trail_dwpc", F.lit(0.0)).alias("trail_dwpc"),
    )
    return both.where(F.col("walk_count") != F.col("trail_count"))


def dwpc_w_sweep(spark: SparkSession, tables: str, metapath: str = "CbGaD", ws: Sequence[float] = SWEEP_WS) -> DataFrame:
    """One traversal that carries a score per damping exponent, unpivoted to one row per w."""
    g = stored_graph(spark, tables)
    mp = _standard(metapath) if metapath in STANDARD_METAPATHS else resolve_metapath(spark, tables, metapath)
    out = dwpc_frontier(g.links(mp.rels), g.anchors(mp.kinds[0], ANCHOR_NAMES).select("key"), mp, "trail", tuple(ws))
    per_w = F.array(*[F.struct(F.lit(float(w)).alias("w"), F.col(f"dwpc_{i}").alias("dwpc")) for i, w in enumerate(ws)])
    return out.select("source", "target", "path_count", F.inline(per_w)).select(
        "w", "source", "target", "path_count", "dwpc"
    )


def top_targets_per_metapath(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` targets with the highest trail-mode score per standard metapath."""
    per_target = trail_batch(spark, tables).groupBy("metapath", "target").agg(
        F.sum("path_count").alias("path_count"), F.sum("dwpc").alias("dwpc")
    )
    ranked = top_k_per_group(per_target, ["metapath"], [F.col("dwpc").desc(), F.col("target").asc()], k)
    return ranked.select("metapath", F.col("rank").cast("int").alias("rank"), "target", "path_count", "dwpc")


def metapath_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs reached, paths and total score per standard metapath and mode; zeros when unreached."""
    g = stored_graph(spark, tables)
    metapaths = standard_metapaths(spark, tables)
    parts = [
        score_metapaths(spark, g, metapaths, mode).groupBy("metapath").agg(
            F.count(F.lit(1)).alias("pairs"), F.sum("path_count").alias("paths"), F.sum("dwpc").alias("total_dwpc")
        ).withColumn("mode", F.lit(mode))
        for mode in ("walk", "trail")
    ]
    totals = parts[0].unionByName(parts[1])
    folder = TableFolder(spark, tables)
    grid = folder.catalog.where(F.col("in_reference_set")).select(
        F.col("metapath_id").alias("metapath"), F.explode(F.array(F.lit("walk"), F.lit("trail"))).alias("mode")
    )
    return grid.join(totals, ["metapath", "mode"], "left").select(
        "metapath", "mode",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("paths", F.lit(0)).cast("long").alias("paths"),
        F.coalesce("total_dwpc", F.lit(0.0)).alias("total_dwpc"),
    )


def pushdown_variant_dwpc(spark: SparkSession, tables: str) -> DataFrame:
    """The property-graph job: standard metapaths in trail mode over native ids and long type names."""
    g = stored_graph(spark, tables, source="property")
    to_long = long_names(spark, tables)
    metapaths = {mid: mp.renamed(to_long) for mid, mp in standard_metapaths(spark, tables).items()}
    return score_metapaths(spark, g, metapaths, "trail")


def estimate_dwpc(links: DataFrame, anchors: DataFrame, metapath: Metapath, sample: LinkSample,
                  w: float = DEFAULT_W, mode: str = "trail") -> DataFrame:
    """Sampled DWPC per (source, target): the replicate mean and its standard error.

    A replicate without a surviving path to a target counts as zero, so sums over replicates are
    divided by the number of replicates, not by the number of rows.
    """
    reps = float(sample.replicates)
    per = dwpc_frontier(links, anchors, metapath, mode, (w,), sample=sample)
    agg = per.groupBy("source", "target").agg(
        F.sum("path_count").alias("_c"), F.sum("dwpc_0").alias("_s1"), F.sum(F.col("dwpc_0") ** 2).alias("_s2"),
        F.count(F.lit(1)).alias("replicates_hit"),
    )
    mean = F.col("_s1") / F.lit(reps)
    var = F.greatest(F.lit(0.0), (F.col("_s2") - F.lit(reps) * mean * mean) / F.lit(max(reps - 1.0, 1.0)))
    return agg.select(
        "source", "target", (F.col("_c") / F.lit(reps)).alias("path_count_estimate"),
        mean.alias("dwpc_estimate"), F.sqrt(var / F.lit(reps)).alias("dwpc_stderr"), "replicates_hit",
    )


def sampled_dwpc_estimate(spark: SparkSession, tables: str, min_hops: int = 4,
                          sample: LinkSample = LinkSample()) -> DataFrame:
    """Sampled trail-mode scores of the standard metapaths with at least ``min_hops`` hops.

    Hub-heavy hops (a pathway or gene hop after the first) fan out to many vertices; sampling
    links independently per hop thins the frontier by ``rate`` at each sampled hop while keeping
    the estimate unbiased, and the replicates give its standard error.
    """
    g = stored_graph(spark, tables)
    parts = []
    for mid, mp in standard_metapaths(spark, tables).items():
        if mp.hops < min_hops:
            continue
        est = estimate_dwpc(g.links(mp.rels), g.anchors(mp.kinds[0]).select("key"), mp, sample)
        parts.append(est.select(F.lit(mid).alias("metapath"), "*"))
    if not parts:
        return spark.createDataFrame([], "metapath string, source string, target string, path_count_estimate double, "
                                     "dwpc_estimate double, dwpc_stderr double, replicates_hit bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
