"""Catalog validation against the vocabulary."""

from tests.compare import data_dir
from weft.operators.metapaths import validate_catalog
from weft.sources.tables import TableFolder


def test_reasons_in_order(spark):
    vocab = TableFolder(spark, data_dir("sf0.001")).vocabulary
    catalog = spark.createDataFrame(
        [
            ("ok", ["Compound", "BINDS_CbG", "Gene", "DaG", "Disease"]),
            ("short", ["Compound"]),
            ("even", ["Compound", "CbG", "Gene", "DaG"]),
            ("empty", ["Compound", "", "Gene"]),
            ("kind", ["compound", "CbG", "Gene"]),
            ("type", ["Compound", "CxG", "Gene"]),
            ("mismatch", ["Compound", "CbG", "Disease"]),
            ("reversed", ["Gene", "CbG", "Compound"]),
        ],
        "metapath_id string, elements array<string>",
    )
    got = {r["metapath_id"]: (r["valid"], r["reason"], r["hops"], r["short_elements"])
           for r in validate_catalog(catalog, vocab).collect()}
    assert got["ok"] == (True, None, 2, ["Compound", "CbG", "Gene", "DaG", "Disease"])
    assert got["short"][:3] == (False, "length", 0)
    assert got["even"][:3] == (False, "length", None)
    assert got["empty"][1] == "empty"
    assert got["kind"][1] == "kind"
    assert got["type"][1] == "type"
    assert got["mismatch"][1] == "mismatch"
    assert got["reversed"][:2] == (True, None)


def test_unknown_kinds_get_loose_suggestions(spark):
    from weft.plans.profile_jobs import unknown_kinds

    got = {r["kind"]: (r["rows"], r["suggestion"]) for r in unknown_kinds(spark, data_dir("sf0.1")).collect()}
    assert got["Pharmacologic Class"][1] == "PharmacologicClass"
    assert all(s is None or s.lower() == k.replace(" ", "").lower() for k, (_, s) in got.items())
    assert all(n > 0 for n, _ in got.values())
