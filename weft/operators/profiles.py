"""Profiles of a graph: data-quality reports, degree statistics and time slices.

Every report aggregates before it joins or ranks, so hub keys and repeated rows are collapsed by
partial aggregation on the map side instead of landing in one shuffle partition.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions import pair_high, pair_low, utc_day
from weft.operators.graph import typed_degrees, with_end_kind
from weft.operators.topk import top_k_per_group
from weft.vocabulary import KNOWN_KINDS


def node_kind_counts(vertices: DataFrame) -> DataFrame:
    """Vertices per kind value exactly as stored."""
    return vertices.groupBy("kind").agg(F.count(F.lit(1)).alias("n"))


def _unordered(edges: DataFrame) -> DataFrame:
    return edges.withColumn("key_a", pair_low("src_key", "dst_key")).withColumn("key_b", pair_high("src_key", "dst_key"))


def metaedge_summary(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per type: rows, distinct unordered pairs, extra rows, self-loops and observed kind pairs.

    Rows are counted before any kind is known. Most pairs occur in one place only, so they are dealt out before they are
    counted: counting them as they are read would fill each reading task with all its pairs. Kinds are looked up
    for one end, and what is left is one row per type, that kind and other end, so a hub's rows never meet in
    the second lookup.
    """
    dealt = _unordered(edges).select("rel", "key_a", "key_b").repartition("rel", "key_a", "key_b")
    pairs = dealt.groupBy("rel", "key_a", "key_b").agg(
        F.count(F.lit(1)).alias("rows"), F.sum((F.col("key_a") == F.col("key_b")).cast("long")).alias("loops"),
    )
    per_rel = pairs.groupBy("rel").agg(
        F.sum("rows").alias("edge_rows"), F.count(F.lit(1)).alias("distinct_pairs"), F.sum("loops").alias("self_loops")
    )
    ends = with_end_kind(edges.select("src_key", "rel", "dst_key"), vertices, "src").select("rel", "src_kind", "dst_key").distinct()
    kind_pair = F.concat_ws(">", F.col("src_kind"), F.col("dst_kind"))
    kinds = (
        with_end_kind(ends, vertices, "dst").select("rel", kind_pair.alias("kp")).distinct()
        .groupBy("rel").agg(F.sort_array(F.collect_list("kp")).alias("kind_pairs"))
    )
    return per_rel.join(kinds, "rel").select(
        "rel", "edge_rows", "distinct_pairs", (F.col("edge_rows") - F.col("distinct_pairs")).alias("extra_rows"),
        "self_loops", "kind_pairs",
    )


def kind_mismatch_edges(edges_with_kinds: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Edge rows whose type is unknown or whose endpoint kinds fit the type in neither order."""
    types = vocabulary.select(F.col("short_name").alias("rel"), "source_kind", "target_kind").dropDuplicates(["rel"])
    joined = edges_with_kinds.join(types, "rel", "left")
    fits = (
        ((F.col("src_kind") == F.col("source_kind")) & (F.col("dst_kind") == F.col("target_kind")))
        | ((F.col("src_kind") == F.col("target_kind")) & (F.col("dst_kind") == F.col("source_kind")))
    )
    problem = F.when(F.col("source_kind").isNull(), F.lit("unknown type")).when(
        ~F.coalesce(fits, F.lit(False)), F.lit("kinds")
    )
    return joined.where(problem.isNotNull()).select(
        "src_key", "rel", "dst_key", "src_kind", "dst_kind", problem.alias("problem")
    )


def dangling_endpoints(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Endpoint keys without a valid node row, with the number of edge rows that use them."""
    used = edges.select(F.explode(F.array_distinct(F.array("src_key", "dst_key"))).alias("key")).groupBy("key").agg(
        F.count(F.lit(1)).alias("rows")
    )
    # An anti join would be moved below the aggregation and so sort all edge rows.
    known = nodes.select("key").distinct().withColumn("known", F.lit(True))
    return used.join(known, "key", "left").where(F.col("known").isNull()).select("key", "rows")


def duplicate_node_keys(nodes: DataFrame) -> DataFrame:
    """Keys with several valid rows: copies, distinct (name, kind) variants and the pair kept."""
    variants = nodes.groupBy("key", "name", "kind").agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy("key").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("variants"),
        F.min(F.struct("name", "kind")).alias("_kept"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        "key", "copies", "variants", (F.col("variants") > 1).alias("conflicting"),
        F.col("_kept.name").alias("kept_name"), F.col("_kept.kind").alias("kept_kind"),
    )


def shared_node_names(vertices: DataFrame) -> DataFrame:
    """(kind, name) pairs held by two or more real vertices."""
    return (
        vertices.where(~F.col("placeholder")).groupBy("kind", "name").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def isolated_nodes(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Real vertices that no valid edge row touches."""
    ends = edges.select(F.explode(F.array("src_key", "dst_key")).alias("key")).distinct()
    return vertices.where(~F.col("placeholder")).join(ends, "key", "left_anti").select("key", "name", "kind")


def parallel_edge_groups(edges: DataFrame) -> DataFrame:
    """Groups of two or more rows with one type and one unordered pair; ``reversed`` counts target-first rows."""
    rev = ((F.col("src_key") == F.col("key_b")) & (F.col("dst_key") == F.col("key_a")) & (F.col("key_a") != F.col("key_b")))
    return (
        _unordered(edges).groupBy("rel", "key_a", "key_b")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(rev.cast("long")).alias("reversed"))
        .where(F.col("rows") >= 2)
    )


def edge_dedup(edges: DataFrame) -> DataFrame:
    """One edge per type and unordered pair, with multiplicity, first recording and sorted sources."""
    return _unordered(edges).groupBy("rel", "key_a", "key_b").agg(
        F.count(F.lit(1)).alias("multiplicity"),
        F.min("recorded_at").alias("first_recorded"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Vertices per (rel, degree)."""
    return degrees.groupBy("rel", "degree").agg(F.count(F.lit(1)).alias("vertices"))


def top_hubs(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-degree keys per type, ties by key; ``share`` is degree over twice the rows."""
    degrees = typed_degrees(edges, "twice")
    rows = edges.groupBy("rel").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = top_k_per_group(degrees, ["rel"], [F.col("degree").desc(), F.col("key").asc()], k)
    return ranked.join(rows, "rel").select(
        "rel", F.col("rank").cast("int").alias("rank"), "key", "degree",
        (F.col("degree") / (F.col("_rows") * 2)).alias("share"),
    )


def approx_degree_quantiles(degrees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """q50, q90, q99 per type from mergeable quantile sketches (rank error about 1/accuracy); max exact."""
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy)
    return degrees.groupBy("rel").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("degree").alias("max")
    ).select(
        "rel", "n", *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("q50", "q90", "q99"))], "max"
    )


def distinct_neighbours(edges: DataFrame) -> DataFrame:
    """Distinct other keys joined to each key by any row in either direction.

    The pairs are deduplicated first, shuffled on both ends, then counted with partial
    aggregation: a hub's neighbours spread over all tasks, and the count is exact.
    """
    arcs = edges.select(
        F.explode(F.array(F.struct(F.col("src_key").alias("key"), F.col("dst_key").alias("nbr")),
                          F.struct(F.col("dst_key").alias("key"), F.col("src_key").alias("nbr")))).alias("a")
    ).select("a.key", "a.nbr")
    keys = arcs.select("key").distinct()
    counts = arcs.where(F.col("key") != F.col("nbr")).distinct().groupBy("key").agg(F.count(F.lit(1)).alias("neighbours"))
    return keys.join(counts, "key", "left").select("key", F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"))


def before(edges: DataFrame, cutoff: datetime) -> DataFrame:
    """Edge rows recorded strictly before ``cutoff``."""
    return edges.where(F.col("recorded_at") < F.lit(cutoff))


def edge_source_counts(edges: DataFrame) -> DataFrame:
    """Rows and first/last recording per (type, source label); a null label is its own group."""
    return edges.groupBy("rel", "source").agg(
        F.count(F.lit(1)).alias("rows"), F.min("recorded_at").alias("first_recorded"),
        F.max("recorded_at").alias("last_recorded"),
    )


def edges_added_between(edges: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per touched (key, rel): rows added in [start, end), the degree before and after."""
    window = edges.where((F.col("recorded_at") >= F.lit(start)) & (F.col("recorded_at") < F.lit(end)))
    added = typed_degrees(window, "twice").withColumnRenamed("degree", "added")
    prior = typed_degrees(before(edges, start), "twice").withColumnRenamed("degree", "degree_before")
    return added.join(prior, ["key", "rel"], "left").select(
        "key", "rel", "added", F.coalesce("degree_before", F.lit(0)).cast("long").alias("degree_before"),
        (F.coalesce("degree_before", F.lit(0)) + F.col("added")).cast("long").alias("degree_after"),
    )


def daily_edge_counts(edges: DataFrame) -> DataFrame:
    """Rows and distinct source labels per (UTC day, type)."""
    return edges.groupBy(utc_day("recorded_at").alias("day"), "rel").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source").alias("distinct_sources")
    )


def anchor_profile(anchors: DataFrame, degrees: DataFrame) -> DataFrame:
    """Degree per (anchor, rel); an anchor without edges gets one row with rel null and degree 0."""
    return anchors.select("key").join(degrees, "key", "left").select(
        "key", "rel", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    )


def unknown_kinds(nodes: DataFrame) -> DataFrame:
    """Kind values that are not exactly a known kind, with the known kind they match loosely."""
    folded = {k.lower(): k for k in KNOWN_KINDS}
    lookup = F.create_map(*[F.lit(x) for pair in folded.items() for x in pair])
    loose = F.lower(F.regexp_replace(F.col("kind"), r"(?U)\s+", ""))
    return (
        nodes.where(F.col("kind").isNotNull() & ~F.col("kind").isin(list(KNOWN_KINDS)))
        .groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))
        .select("kind", "rows", F.try_element_at(lookup, loose).alias("suggestion"))
    )


def label_counts(db_nodes: DataFrame) -> DataFrame:
    """Nodes per first label of a property graph, with multi-label and unnamed counts."""
    return db_nodes.groupBy(F.get("labels", 0).alias("kind")).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum((F.size("labels") > 1).cast("long")).alias("multi_label"),
        F.sum(F.col("name").isNull().cast("long")).alias("unnamed"),
    )
