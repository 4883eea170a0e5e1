"""Typed traversal and degree-weighted path counts.

The link table
--------------
Edge rows between the same two vertices with the same type are interchangeable for matching, so
they are collapsed into one *link* per direction with a multiplicity ``rows``. Each link carries the
kinds and typed degrees of both ends, so one hop is one join. Degrees come in two self-loop rules:
``twice`` (a loop adds 2, as when each row is mirrored into two arcs) and ``once`` (a loop adds 1).

Scoring without listing paths
-----------------------------
The path-degree product is a product of one weight per hop,
``deg(v_i, r_i) ** -w * deg(v_i+1, r_i) ** -w``, so the sum over paths distributes over the hops.
Each hop joins the frontier ``(source, cur)`` to the links leaving ``cur``, multiplies in the weight
and the multiplicity, and sums per ``(source, next vertex)``. The frontier never holds more rows
than ``sources x vertices of the current kind``, however many paths exist.

Walk mode lets paths reuse edge rows and traverses a self-loop both ways. Trail mode forbids using
one edge row twice. Only hops of the same type can share a row, and rows are chosen per collapsed
group, so trails are counted exactly: a hop that re-enters a group already used by ``c`` earlier
same-type hops has ``rows - c`` rows left. To know that, the frontier keeps the unordered pair of a
hop while a later hop has the same type. When a type occurs exactly twice, on consecutive hops, a
row can only be reused by walking straight back over it. On hops 0 and 1 that means returning to
the source, which the frontier's key already tells; on later hops those back-and-forth terms are
a per-vertex aggregate of the links and are subtracted, so the frontier keeps no pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions import damped, pair_high, pair_low
from weft.metapath import Metapath
from weft.operators.graph import Graph

MODES = ("walk", "trail")
Stage = Callable[[DataFrame], DataFrame]


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def collapsed_arcs(edges: DataFrame) -> DataFrame:
    """One row per (src_key, rel, dst_key) direction with ``rows``, the edge rows joining the pair.

    Each row is mirrored (a self-loop once) and counted with partial aggregation, shuffled on the
    full triple, so a hub's links spread over all tasks.
    """
    fwd = F.struct(F.col("src_key").alias("a"), F.col("dst_key").alias("b"))
    rev = F.struct(F.col("dst_key").alias("a"), F.col("src_key").alias("b"))
    one_way = F.when(F.col("src_key") == F.col("dst_key"), F.array(fwd)).otherwise(F.array(fwd, rev))
    return (
        edges.select("rel", F.inline(one_way))
        .groupBy(F.col("a").alias("src_key"), "rel", F.col("b").alias("dst_key"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def annotate_links(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """Attach both ends' kinds (null without a vertex) and typed degrees (``once``, ``twice``) to collapsed arcs."""
    loop_rows = F.when(F.col("src_key") == F.col("dst_key"), F.col("rows")).otherwise(F.lit(0))
    degrees = links.groupBy(F.col("src_key").alias("key"), "rel").agg(
        F.sum("rows").alias("deg_once"), F.sum(loop_rows).alias("loops")
    )
    ends = degrees.join(vertices.select("key", "kind"), "key", "left").select(
        "key", "rel", "kind", F.col("deg_once"), (F.col("deg_once") + F.col("loops")).alias("deg_twice"),
    )

    def side(prefix: str) -> DataFrame:
        return ends.select(
            F.col("key").alias(f"{prefix}_key"), "rel",
            F.col("kind").alias(f"{prefix}_kind"),
            F.col("deg_once").alias(f"{prefix}_deg_once"),
            F.col("deg_twice").alias(f"{prefix}_deg_twice"),
        )

    return links.join(side("src"), ["src_key", "rel"]).join(side("dst"), ["dst_key", "rel"]).select(
        "src_key", "rel", "dst_key", "src_kind", "dst_kind", "rows",
        "src_deg_once", "src_deg_twice", "dst_deg_once", "dst_deg_twice",
    )


def link_table(graph: Graph) -> DataFrame:
    """Collapsed, degree-annotated arcs.

    Columns: src_key, rel, dst_key, src_kind, dst_kind, rows (edge rows joining the pair; a loop's
    rows once), src_deg_once, src_deg_twice, dst_deg_once, dst_deg_twice. Stored jobs write
    ``collapsed_arcs`` first, so the aggregation is not repeated for the degree joins.
    """
    return annotate_links(collapsed_arcs(graph.edges), graph.vertices)


def _multiplicity(mode: str) -> Column:
    if mode == "walk":
        return F.col("rows") * F.when(F.col("src_key") == F.col("dst_key"), F.lit(2)).otherwise(F.lit(1))
    return F.col("rows")


def _hop_weight(mode: str, ws: Sequence[float]) -> list[Column]:
    rule = "twice" if mode == "walk" else "once"
    return [damped(f"src_deg_{rule}", w) * damped(f"dst_deg_{rule}", w) for w in ws]


def hop_links(links: DataFrame, rel: str, src_kind: str | None, dst_kind: str) -> DataFrame:
    """Links of one type between two kinds; the filters reach the scan of a stored link table."""
    cond = (F.col("rel") == F.lit(rel)) & (F.col("dst_kind") == F.lit(dst_kind))
    if src_kind is not None:
        cond = cond & (F.col("src_kind") == F.lit(src_kind))
    return links.where(cond)


def start_frontier(anchors: DataFrame, n_measures: int) -> DataFrame:
    """One row per anchor vertex: it is both the source and the current vertex of an empty path."""
    return anchors.select(
        F.col("key").alias("source"), F.col("key").alias("cur"), F.lit(1).cast("long").alias("path_count"),
        *[F.lit(1.0).alias(f"dwpc_{i}") for i in range(n_measures)],
    )


@dataclass(frozen=True)
class LinkSample:
    """Independent link sampling for estimates: from hop ``first_hop`` on, each replicate keeps a
    link at a hop with probability ``rate`` and weights it by ``1 / rate``.

    The coin is a hash of (seed, replicate, hop, link), so it is reproducible, and every hop draws
    its own coin: a path survives with probability ``rate ** sampled_hops`` even if it reuses a
    link, which makes the weighted sum an unbiased estimate of the exact one.
    """

    rate: float = 0.1
    replicates: int = 8
    seed: int = 17
    first_hop: int = 1

    def thinned(self, step: DataFrame, hop: int) -> DataFrame:
        """The links of a hop once for each ``replicate`` that keeps them, before any frontier is joined."""

        def keeps(replicate: Column) -> Column:
            bucket = F.xxhash64(F.lit(self.seed), replicate, F.lit(hop), F.col("cur"), F.col("nxt"))
            return F.pmod(bucket, F.lit(1 << 30)) < F.lit(int(self.rate * (1 << 30)))

        kept = F.filter(F.sequence(F.lit(0), F.lit(self.replicates - 1)), keeps)
        return step.select("*", F.explode(kept).alias("replicate"))


def dwpc_frontier(
    links: DataFrame,
    anchors: DataFrame,
    metapath: Metapath,
    mode: str = "trail",
    ws: Sequence[float] = (0.4,),
    stage: Stage | None = None,
    sample: LinkSample | None = None,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Sum of path counts and PDPs per (source, target), one ``dwpc_i`` column per exponent in ``ws``.

    ``anchors`` holds the start vertices (column ``key``), already restricted to the first kind.
    ``stage``, when given, materializes the frontier after every hop but the last. With
    ``sample``, the result has a ``replicate`` column and path counts become weighted doubles.
    With ``ends`` (column ``key``), only paths that end at these vertices are followed on the last hop.
    """
    _check_mode(mode)
    measures = [f"dwpc_{i}" for i in range(len(ws))]
    frontier = start_frontier(anchors, len(ws))
    extra_keys: list[str] = []
    if sample is not None:
        frontier = frontier.withColumn("path_count", F.col("path_count").cast("double")).select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(sample.replicates - 1))).alias("replicate")
        )
        extra_keys = ["replicate"]
    recurring = metapath.recurring_hops() if mode == "trail" else {}
    paired = back_and_forth_pairs(metapath) if mode == "trail" and sample is None else {}
    for first in paired.values():
        recurring.pop(first, None)
    # A pair on hops 0 and 1 reuses a row only by returning to the source: no memory, no correction.
    back_to_source = paired.pop(1, None) is not None
    remembered: list[int] = []
    before_pair: DataFrame | None = None
    for hop in range(metapath.hops):
        rel = metapath.rels[hop]
        if hop in paired.values():
            before_pair = frontier
        step = hop_links(links, rel, metapath.kinds[hop], metapath.kinds[hop + 1]).select(
            F.col("src_key").alias("cur"), F.col("dst_key").alias("nxt"), _multiplicity(mode).alias("_m"),
            *[w.alias(f"_w{i}") for i, w in enumerate(_hop_weight(mode, ws))],
        )
        if ends is not None and hop == metapath.hops - 1:
            step = step.join(ends.select(F.col("key").alias("nxt")), "nxt", "left_semi")
        sampled = sample is not None and hop >= sample.first_hop
        joined = frontier.join(sample.thinned(step, hop), ["cur", "replicate"]) if sampled else frontier.join(step, "cur")
        lo, hi = pair_low("cur", "nxt"), pair_high("cur", "nxt")
        used = F.lit(0)
        for i in remembered:
            if metapath.rels[i] == rel:
                used = used + ((F.col(f"_lo{i}") == lo) & (F.col(f"_hi{i}") == hi)).cast("long")
        if hop == 1 and back_to_source:
            used = used + (F.col("nxt") == F.col("source")).cast("long")
        factor = (F.col("_m") - used).cast("long")
        keep = [i for i in remembered if recurring[i] > hop]
        new_memory = []
        if hop in recurring:
            new_memory = [lo.alias(f"_lo{hop}"), hi.alias(f"_hi{hop}")]
        moved = joined.withColumn("_f", factor).where(F.col("_f") > 0)
        if sampled:
            moved = moved.withColumn("_f", F.col("_f") / F.lit(float(sample.rate)))
        moved = moved.select(
            "source",
            *extra_keys,
            F.col("nxt").alias("cur"),
            *[c for i in keep for c in (F.col(f"_lo{i}"), F.col(f"_hi{i}"))],
            *new_memory,
            (F.col("path_count") * F.col("_f")).alias("path_count"),
            *[(F.col(m) * F.col("_f") * F.col(f"_w{i}")).alias(m) for i, m in enumerate(measures)],
        )
        remembered = keep + ([hop] if hop in recurring else [])
        keys = ["source", *extra_keys, "cur"] + [c for i in remembered for c in (f"_lo{i}", f"_hi{i}")]
        frontier = moved.groupBy(*keys).agg(
            F.sum("path_count").alias("path_count"), *[F.sum(m).alias(m) for m in measures]
        )
        if hop in paired and before_pair is not None:
            frontier = _without_reused_rows(frontier, before_pair, links, metapath, hop, mode, ws, measures, keys)
        if stage is not None and hop < metapath.hops - 1:
            frontier = stage(frontier)
    return frontier.select(F.col("source"), *extra_keys, F.col("cur").alias("target"), "path_count", *measures)


def back_and_forth_pairs(metapath: Metapath) -> dict[int, int]:
    """Hops ``j`` whose type occurs exactly twice, at ``j - 1`` and ``j``, mapped to ``j - 1``.

    For such a pair the only way to use one edge row twice is to walk straight back over it, so
    the trail sum is the unconstrained sum minus those back-and-forth terms, and the frontier needs
    no pair memory.
    """
    out = {}
    for j in range(1, metapath.hops):
        rel = metapath.rels[j]
        if metapath.rels[j - 1] == rel and metapath.rels.count(rel) == 2:
            out[j] = j - 1
    return out


def _back_and_forth(links: DataFrame, rel: str, k_from: str, k_mid: str, weights: list[Column]) -> DataFrame:
    """Per vertex ``cur``, the ways ``_bm`` to walk over an edge row and straight back, and their weights ``_bw0`` and so on."""
    return hop_links(links, rel, k_from, k_mid).groupBy(F.col("src_key").alias("cur")).agg(
        F.sum("rows").alias("_bm"),
        *[F.sum(F.col("rows") * w * w).alias(f"_bw{i}") for i, w in enumerate(weights)],
    )


def _without_reused_rows(
    frontier: DataFrame, before: DataFrame, links: DataFrame, metapath: Metapath, hop: int, mode: str,
    ws: Sequence[float], measures: list[str], keys: list[str],
) -> DataFrame:
    """Subtract the paths that traverse one edge row at hops ``hop - 1`` and ``hop``.

    Such a path goes v -> u -> v over one row of the link {v, u}: for each of its ``rows`` rows,
    the two hop weights are equal, so per start vertex v the removed amount is the frontier at v
    times sum over u of rows and of rows * weight ** 2.
    """
    k_from, k_mid, k_to = metapath.kinds[hop - 1], metapath.kinds[hop], metapath.kinds[hop + 1]
    if k_to != k_from:
        return frontier
    back = _back_and_forth(links, metapath.rels[hop], k_from, k_mid, _hop_weight(mode, ws))
    reused = before.join(back, "cur").select(
        *keys,
        (-F.col("path_count") * F.col("_bm")).alias("path_count"),
        *[(-F.col(m) * F.col(f"_bw{i}")).alias(m) for i, m in enumerate(measures)],
    )
    merged = frontier.select(*keys, "path_count", *measures).unionByName(reused).groupBy(*keys).agg(
        F.sum("path_count").alias("path_count"), *[F.sum(m).alias(m) for m in measures]
    )
    return merged.where(F.col("path_count") > 0)


def dwpc(
    links: DataFrame,
    anchors: DataFrame,
    metapath: Metapath,
    w: float = 0.4,
    mode: str = "trail",
    stage: Stage | None = None,
) -> DataFrame:
    """Degree-weighted path count per (source, target): ``source, target, path_count, dwpc``."""
    out = dwpc_frontier(links, anchors, metapath, mode, (w,), stage)
    return out.select("source", "target", "path_count", F.col("dwpc_0").alias("dwpc"))


def meeting_hops(links: DataFrame, metapaths: Iterable[Metapath], mode: str = "trail", share: float | None = None) -> dict[Metapath, int]:
    """For each metapath, after how many hops its paths are best met from both ends; 0 if that can't be done.

    The walks of each half are estimated from the links per vertex, so that no half expands a hub. In trail
    mode, a type on both sides must stand right at the meeting vertex, where its reuse can be subtracted.
    With ``share``, paths start from that share of the vertices only, and the other half is followed on its last
    hop only to where they lead.
    """
    ends = links.groupBy("src_key", "src_kind", "rel", "dst_kind").agg(F.count(F.lit(1)).cast("double").alias("n"))
    onward = ends.select("src_key", F.col("rel").alias("next_rel"), F.col("dst_kind").alias("next_kind"), F.col("n").alias("next_n"))
    counted = ends.join(onward, "src_key").groupBy("dst_kind", "rel", "src_kind", "next_rel", "next_kind").agg(F.sum(F.col("n") * F.col("next_n")))
    # One row per pair of types that share a kind.
    walks = {tuple(r)[:5]: r[5] for r in counted.collect()}
    single = {tuple(r)[:3]: r[3] for r in ends.groupBy("src_kind", "rel", "dst_kind").agg(F.sum("n")).collect()}

    def estimate(mp: Metapath) -> float:
        total = single.get(mp.elements[:3], 0.0)
        for i in range(1, mp.hops):
            total *= walks.get(mp.elements[2 * i - 2 : 2 * i + 3], 0.0) / max(single.get(mp.elements[2 * i - 2 : 2 * i + 1], 0.0), 1.0)
        return total

    def cost(mp: Metapath, c: int) -> float:
        first, second = estimate(mp.part(0, c)), estimate(mp.part(c, mp.hops).reversed())
        if share is None:
            return first + second
        before_last = estimate(mp.part(c + 1, mp.hops).reversed()) if c + 1 < mp.hops else 0.0
        return share * (first + second) + before_last

    out = {}
    for mp in metapaths:
        shared = {c: set(mp.rels[:c]) & set(mp.rels[c:]) for c in range(1, mp.hops)}
        paired = back_and_forth_pairs(mp)
        fits = [c for c, rels in shared.items() if mode == "walk" or not rels or (rels == {mp.rels[c]} and c in paired)]
        out[mp] = min(fits, key=lambda c: cost(mp, c), default=0)
    return out


def met_dwpc(links: DataFrame, anchors: DataFrame, metapath: Metapath, meet: int, stage: Stage, w: float = 0.4,
             mode: str = "trail", halves: dict[tuple, DataFrame] | None = None, tasks: int | None = None) -> DataFrame:
    """The same scores as ``dwpc``, for few anchors: ``source, target, path_count, dwpc``.

    Beyond a hub, every anchor reaches nearly every vertex. So only the first ``meet`` hops are summed per anchor. The
    others are summed per target, towards the vertices that the anchors reach, and both sums meet there. The
    sums of a target stay in one task, so that its scores are added up without another shuffle.
    ``stage`` writes the anchors' sums; ``halves`` keeps them for further metapaths with the same anchors.
    The targets are dealt to so many ``tasks``.
    """
    halves = {} if halves is None else halves
    before, after = metapath.part(0, meet), metapath.part(meet, metapath.hops).reversed()
    again = mode == "trail" and metapath.rels[meet - 1] == metapath.rels[meet] and metapath.kinds[meet - 1] == metapath.kinds[meet + 1]

    def sums(starts: DataFrame, half: Metapath, end: str, turned: bool, ends: DataFrame | None = None) -> DataFrame:
        return dwpc_frontier(links, starts, half, mode, (w,), ends=ends).select(
            F.col("source").alias(end), F.col("target").alias("mid"), F.lit(turned).alias("turned"),
            F.col("path_count").alias(f"_n_{end}"), F.col("dwpc_0").alias(f"_d_{end}"),
        )

    key = (before, metapath.rels[meet] if again else None)
    if key not in halves:
        first = sums(anchors, before, "source", False)
        if again:
            # Paths that walk straight back over one edge row at the meeting vertex are no trails: they count negatively.
            back = _back_and_forth(links, metapath.rels[meet], metapath.kinds[meet - 1], metapath.kinds[meet], _hop_weight(mode, (w,)))
            turning = sums(anchors, metapath.part(0, meet - 1), "source", True).join(back.withColumnRenamed("cur", "mid"), "mid")
            first = first.unionByName(turning.select(
                "source", "mid", "turned", (-F.col("_n_source") * F.col("_bm")).alias("_n_source"), (-F.col("_d_source") * F.col("_bw0")).alias("_d_source")
            ))
        halves[key] = stage(first)
    first = halves[key]
    reached = first.where(~F.col("turned")).select(F.col("mid").alias("key")).distinct()
    targets = hop_links(links, after.rels[0], after.kinds[1], after.kinds[0]).select(F.col("dst_key").alias("key")).distinct()
    second = sums(targets, after, "target", False, reached)
    if again:
        second = second.unionByName(sums(targets, metapath.part(meet + 1, metapath.hops).reversed(), "target", True))
    tasks = tasks or 4 * links.sparkSession.sparkContext.defaultParallelism
    return second.repartition(tasks, "target").join(first, ["mid", "turned"]).groupBy("source", "target").agg(
        F.sum(F.col("_n_source") * F.col("_n_target")).alias("path_count"), F.sum(F.col("_d_source") * F.col("_d_target")).alias("dwpc")
    ).where(F.col("path_count") > 0)


def pair_dwpc(links: DataFrame, pairs: DataFrame, metapath: Metapath, meet: int, w: float = 0.4, mode: str = "trail",
              stage: Stage | None = None, halves: dict[tuple[str, Metapath], DataFrame] | None = None) -> DataFrame:
    """Degree-weighted path count of the given distinct pairs (``source, target``) that have a path.

    Paths are summed from the sources over ``meet`` hops and from the targets over the others, and both sums
    meet at the pairs. So the cost follows the pairs, not all that the sources reach. ``stage`` writes every sum;
    ``halves`` keeps them for further metapaths with the same pairs.
    """
    halves = {} if halves is None else halves
    sources, targets = (pairs.select(F.col(c).alias("key")).distinct() for c in ("source", "target"))
    if not meet:
        return dwpc(links, sources, metapath, w, mode).join(pairs, ["source", "target"], "left_semi")

    def side(anchors: DataFrame, half: Metapath, end: str) -> DataFrame:
        if (end, half) not in halves:
            found = dwpc_frontier(links, anchors, half, mode, (w,)).select(
                F.col("source").alias(end), F.col("target").alias("mid"), F.col("path_count").alias(f"_n_{end}"), F.col("dwpc_0").alias(f"_d_{end}")
            )
            halves[end, half] = stage(found) if stage is not None else found
        return halves[end, half]

    def met(first: DataFrame, second: DataFrame, count: Column, weight: Column) -> DataFrame:
        return pairs.join(first, "source").join(second, ["target", "mid"]).groupBy("source", "target").agg(
            F.sum(F.col("_n_source") * F.col("_n_target") * count).alias("path_count"),
            F.sum(F.col("_d_source") * F.col("_d_target") * weight).alias("dwpc"),
        )

    whole = met(
        side(sources, metapath.part(0, meet), "source"), side(targets, metapath.part(meet, metapath.hops).reversed(), "target"),
        F.lit(1), F.lit(1.0),
    )
    before, after = metapath.kinds[meet - 1], metapath.kinds[meet + 1]
    if mode == "walk" or metapath.rels[meet - 1] != metapath.rels[meet] or before != after:
        return whole
    # Paths that walk straight back over one edge row at the meeting vertex are no trails.
    back = _back_and_forth(links, metapath.rels[meet], before, metapath.kinds[meet], _hop_weight(mode, (w,))).withColumnRenamed("cur", "mid")
    first = side(sources, metapath.part(0, meet - 1), "source").join(back, "mid")
    reused = met(first, side(targets, metapath.part(meet + 1, metapath.hops).reversed(), "target"), -F.col("_bm"), -F.col("_bw0"))
    merged = whole.unionByName(reused).groupBy("source", "target").agg(F.sum("path_count").alias("path_count"), F.sum("dwpc").alias("dwpc"))
    return merged.where(F.col("path_count") > 0)


def routes(links: DataFrame, anchors: DataFrame, metapath: Metapath, mode: str = "trail", w: float = 0.4) -> DataFrame:
    """Every vertex sequence ``v0 .. vK`` with a path, the number ``n`` of its paths, and the ``pdp`` of each."""
    _check_mode(mode)
    recurring = metapath.recurring_hops() if mode == "trail" else {}
    state = anchors.select(F.col("key").alias("v0"), F.lit(1).cast("long").alias("n"), F.lit(1.0).alias("pdp"))
    for hop in range(metapath.hops):
        rel = metapath.rels[hop]
        step = hop_links(links, rel, metapath.kinds[hop], metapath.kinds[hop + 1]).select(
            F.col("src_key").alias(f"v{hop}"), F.col("dst_key").alias(f"v{hop + 1}"),
            _multiplicity(mode).alias("_m"), _hop_weight(mode, [w])[0].alias("_w"),
        )
        joined = state.join(step, f"v{hop}")
        lo, hi = pair_low(f"v{hop}", f"v{hop + 1}"), pair_high(f"v{hop}", f"v{hop + 1}")
        used = F.lit(0)
        for i in recurring:
            if i < hop and metapath.rels[i] == rel:
                same = (pair_low(f"v{i}", f"v{i + 1}") == lo) & (pair_high(f"v{i}", f"v{i + 1}") == hi)
                used = used + same.cast("long")
        factor = (F.col("_m") - used).cast("long")
        state = joined.withColumn("n", F.col("n") * factor).where(F.col("n") > 0).select(
            *[f"v{i}" for i in range(hop + 2)], "n", (F.col("pdp") * F.col("_w")).alias("pdp")
        )
    return state


def node_keys(metapath: Metapath) -> Column:
    """The vertex keys of a row of ``routes`` as a list."""
    return F.array(*[f"v{i}" for i in range(metapath.hops + 1)])


def list_paths(links: DataFrame, anchors: DataFrame, metapath: Metapath, mode: str = "walk") -> DataFrame:
    """Every path instance as ``node_keys, rels``; paths over distinct identical rows are separate rows."""
    rows = routes(links, anchors, metapath, mode).select(
        node_keys(metapath).alias("node_keys"), F.array(*[F.lit(r) for r in metapath.rels]).alias("rels"), "n"
    )
    return repeated(rows, "n")


def expand(links: DataFrame, frontier: DataFrame, rel: str, kind: str) -> DataFrame:
    """One hop over mirrored arcs: ``cur, rel, nbr`` once per arc, so repeated rows repeat."""
    step = hop_links(links, rel, None, kind).select(
        F.col("src_key").alias("cur"), "rel", F.col("dst_key").alias("nbr"), _multiplicity("walk").alias("_m")
    )
    joined = frontier.select(F.col("key").alias("cur")).join(step, "cur")
    return repeated(joined.select("cur", "rel", "nbr", "_m"), "_m")


def repeated(rows: DataFrame, count: str, slice_rows: int = 10_000) -> DataFrame:
    """Every row as often as its column ``count`` says, without that column.

    The copies of a row are dealt to the tasks in slices of ``slice_rows``, so that no task writes out a
    hot pair alone and no list of its copies is ever held whole.
    """
    names = [c for c in rows.columns if c != count]
    slices = rows.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col(count) - 1) / slice_rows))).alias("_slice"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = F.least(F.lit(slice_rows), F.col(count) - F.col("_slice") * slice_rows).cast("int")
    dealt = slices.repartition(tasks, *names, "_slice")
    return dealt.select(*names, F.explode(F.array_repeat(F.lit(0), left)).alias("_copy")).select(*names)
