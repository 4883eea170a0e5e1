r"""Run one job over a folder of input tables and write its result.

    python -m weft JOB TABLES OUT [--format parquet|csv|json]
    spark-submit --py-files weft.zip weft/__main__.py JOB TABLES OUT
    python -m weft --list

Score a graph held in two text files, for chosen names and metapaths:

    python -m weft score-files NODES.csv EDGES.csv OUT --name Aspirin --w 0.4 \
        --metapath "CbGaD=Compound CbG Gene DaG Disease"

``score-tables NODES.parquet RELS.parquet OUT`` does the same for an exported property graph.

The session comes from the launcher (``spark-submit`` settings or ``SparkSession.builder``), so
cluster, memory and ``spark.checkpoint.dir`` are set there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weft.operators.traverse import MODES
from weft.plans import (
    change_jobs,
    explore_jobs,
    graph_jobs,
    network_jobs,
    permutation_jobs,
    profile_jobs,
    property_jobs,
    scoring,
    stream_jobs,
    treatment_jobs,
)
from weft.plans.file_scores import score_csv_files, score_property_tables
from weft.vocabulary import DEFAULT_W

_MODULES = (
    change_jobs, explore_jobs, graph_jobs, network_jobs, permutation_jobs, profile_jobs, property_jobs, scoring,
    stream_jobs, treatment_jobs,
)
_SCORING = {
    "score-files": "Score a graph held in two text files.",
    "score-tables": "Score a property graph exported to two Parquet tables.",
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function: those whose first two parameters are ``spark`` and ``tables``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _write(result: DataFrame, out: str, kind: str) -> None:
    writer = result.write.option("header", "true") if kind == "csv" else result.write
    writer.format(kind).save(out)


def _score_files(command: str, argv: list[str]) -> int:
    tables = command == "score-tables"
    parser = argparse.ArgumentParser(prog=f"weft {command}", description=_SCORING[command])
    parser.add_argument("nodes", help="node table: id, labels, name" if tables else "node file: key, name, kind, with a header")
    parser.add_argument("edges", help="relationship table: src, dst, relationship" if tables else "edge file: source key, type, target key, with a header")
    parser.add_argument("out", help="folder to write the scores to (must not exist)")
    parser.add_argument("--name", action="append", required=True, help="name of an anchor; may be repeated")
    parser.add_argument("--metapath", action="append", required=True, metavar="ID=ELEMENTS",
                        help="an id and the kinds and types of a metapath, separated by spaces; may be repeated")
    parser.add_argument("--w", type=float, default=DEFAULT_W, help="damping exponent")
    parser.add_argument("--mode", choices=MODES, default="trail" if tables else "walk", help="whether a path may reuse an edge")
    parser.add_argument("--vocabulary", help="Parquet table of long and short type names")
    if not tables:
        parser.add_argument("--split-files", action="store_true", help="don't look for line breaks inside values first; no value may hold one")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    args = parser.parse_args(argv)
    metapaths = {mid: elements.split(" ") for mid, _, elements in (m.partition("=") for m in args.metapath)}
    spark = SparkSession.builder.appName(f"weft {command}").getOrCreate()
    vocabulary = spark.read.parquet(args.vocabulary) if args.vocabulary else None
    if tables:
        scores = score_property_tables(spark, args.nodes, args.edges, args.name, metapaths, args.w, vocabulary, args.mode)
    else:
        scores = score_csv_files(spark, args.nodes, args.edges, args.name, metapaths, args.w, vocabulary, False if args.split_files else None, args.mode)
    _write(scores, args.out, args.format)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in _SCORING:
        return _score_files(argv[0], argv[1:])
    parser = argparse.ArgumentParser(prog="weft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.tables or not args.out:
        parser.error(f"give a job from --list, a tables folder and an output folder (job {args.job!r})")
    spark = SparkSession.builder.appName(f"weft {args.job}").getOrCreate()
    _write(available[args.job](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
