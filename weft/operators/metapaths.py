"""Validation of metapath catalogs against the edge-type vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.metapath import Metapath
from weft.vocabulary import KNOWN_KINDS

REASONS = ("length", "empty", "kind", "type", "mismatch")


def validate_catalog(catalog: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per catalog entry: metapath_id, valid, reason, hops, and ``short_elements``.

    An entry is valid when it has an odd length of at least 3, no empty element, known kinds at
    even positions, vocabulary types (short or long name) at odd positions, and every type joins
    its neighbouring kinds in either order. ``reason`` names the first failing check. The element
    list with types translated to short names is returned for scoring.
    """
    names = vocabulary.select(
        F.explode(
            F.array(
                F.struct(F.col("short_name").alias("_name"), "short_name", "source_kind", "target_kind"),
                F.struct(F.col("long_name").alias("_name"), "short_name", "source_kind", "target_kind"),
            )
        ).alias("v")
    ).select("v.*").groupBy("_name").agg(F.min(F.struct("short_name", "source_kind", "target_kind")).alias("t"))
    n = F.size("elements")
    items = catalog.select("metapath_id", "elements", F.posexplode_outer("elements").alias("pos", "el"))
    typed = items.join(names, F.col("el") == F.col("_name"), "left")
    is_type_pos = (F.col("pos") % 2) == 1
    left = F.get("elements", F.col("pos") - 1)
    right = F.get("elements", F.col("pos") + 1)
    fits = ((left == F.col("t.source_kind")) & (right == F.col("t.target_kind"))) | (
        (left == F.col("t.target_kind")) & (right == F.col("t.source_kind"))
    )
    checks = typed.select(
        "metapath_id",
        "pos",
        F.when(is_type_pos, F.coalesce(F.col("t.short_name"), F.col("el"))).otherwise(F.col("el")).alias("short_el"),
        (F.col("el").isNull() | (F.col("el") == "")).alias("bad_empty"),
        (~is_type_pos & F.col("el").isNotNull() & ~F.col("el").isin(list(KNOWN_KINDS))).alias("bad_kind"),
        (is_type_pos & F.col("el").isNotNull() & (F.col("el") != "") & F.col("t").isNull()).alias("bad_type"),
        (is_type_pos & F.col("t").isNotNull() & ~F.coalesce(fits, F.lit(False))).alias("bad_fit"),
    )
    per_entry = checks.groupBy("metapath_id").agg(
        F.max(F.col("bad_empty").cast("int")).alias("e"),
        F.max(F.col("bad_kind").cast("int")).alias("k"),
        F.max(F.col("bad_type").cast("int")).alias("t"),
        F.max(F.col("bad_fit").cast("int")).alias("m"),
        F.sort_array(F.collect_list(F.struct("pos", "short_el"))).alias("_els"),
    )
    out = catalog.select("metapath_id", "elements").join(per_entry, "metapath_id", "left")
    odd = (n >= 3) & ((n % 2) == 1)
    reason = (
        F.when(~odd, F.lit("length"))
        .when(F.col("e") == 1, F.lit("empty"))
        .when(F.col("k") == 1, F.lit("kind"))
        .when(F.col("t") == 1, F.lit("type"))
        .when(F.col("m") == 1, F.lit("mismatch"))
    )
    return out.select(
        "metapath_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.when((n % 2) == 1, ((n - 1) / 2).cast("int")).alias("hops"),
        F.transform("_els", lambda x: x["short_el"]).alias("short_elements"),
    )


def valid_metapaths(validation: DataFrame) -> dict[str, Metapath]:
    """The scorable entries as driver-side parameters; a catalog is a small fixed table."""
    rows = validation.where("valid").select("metapath_id", "short_elements").collect()
    return {r["metapath_id"]: Metapath.parse(r["short_elements"]) for r in rows}


def reference_metapaths(catalog: DataFrame, vocabulary: DataFrame) -> dict[str, Metapath]:
    """The catalog entries flagged ``in_reference_set``, validated, in short type names."""
    flagged = catalog.where(F.col("in_reference_set"))
    validation = validate_catalog(flagged, vocabulary)
    bad = validation.where(~F.col("valid")).select("metapath_id", "reason").limit(5).collect()
    if bad:
        raise ValueError(f"reference metapaths failed validation: {[tuple(r) for r in bad]}")
    return valid_metapaths(validation)
