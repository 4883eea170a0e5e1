"""weft: metapath analytics on typed knowledge graphs, written as Spark DataFrame jobs.

A graph arrives as a node file (key, name, kind) and an edge file (src_key, rel, dst_key), or as a
property-graph export (integer ids, label lists, relationship rows). The library cleans and loads
either form, computes typed degrees, follows typed path patterns (metapaths) and scores node pairs
by degree-weighted path count (DWPC), which discounts paths that run through hubs.

Layout:

- ``weft.sources``: readers and writers for node/edge text files, parquet tables and property graphs.
- ``weft.functions``: column expressions shared by the operators (ids, damping, UTC days).
- ``weft.operators``: the graph operators (cleaning, vertices, arcs, degrees, traversal, scoring).
- ``weft.plans``: named jobs over a folder of input tables, one function per job.
- ``weft.streaming``: Structured Streaming jobs that ingest edge rows as they arrive.
"""

from weft.metapath import Metapath
from weft.operators.graph import Graph

__all__ = ["Graph", "Metapath"]
