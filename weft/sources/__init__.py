"""Readers and writers: parquet table folders, node/edge text files and property-graph exports."""
from weft.sources.tables import TableFolder

__all__ = [
    "TableFolder",
]
