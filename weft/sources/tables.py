"""A folder of parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weft.operators.clean import EDGE_COLUMNS, NODE_COLUMNS, bind_by_position

EDGE_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("src_key", T.StringType()),
        T.StructField("rel", T.StringType()),
        T.StructField("dst_key", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


class TableFolder:
    """Lazy access to the tables of one folder; every read is a pruned, pushed-down parquet scan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def node_rows(self) -> DataFrame:
        """The node file, its first three columns bound by position as key, name, kind."""
        return bind_by_position(self.table("kg_nodes"), NODE_COLUMNS)

    def edge_rows(self) -> DataFrame:
        """The edge file, its first three columns bound by position; later columns are kept."""
        return bind_by_position(self.table("kg_edges"), EDGE_COLUMNS, keep_rest=True)

    def edge_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The edge table, one file or a folder of part files, read as a stream of arriving rows."""
        reader = self.spark.readStream.schema(EDGE_STREAM_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # A stream takes a plain path for a folder; a pattern that matches only this path may be a file too.
        return reader.parquet(f"{self.path('kg_edges')[:-1]}[t]")

    def version(self, names: tuple[str, ...]) -> str:
        """A digest of the files of some tables, with their sizes and times, which changes when they do."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        seen = []
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            files = path.getFileSystem(conf).listFiles(path, True)
            while files.hasNext():
                status = files.next()
                seen.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()

    @property
    def vocabulary(self) -> DataFrame:
        return self.table("rel_vocabulary")

    @property
    def catalog(self) -> DataFrame:
        return self.table("metapath_catalog")

    @property
    def db_nodes(self) -> DataFrame:
        return self.table("db_nodes")

    @property
    def db_rels(self) -> DataFrame:
        return self.table("db_rels")

    @property
    def matched_paths(self) -> DataFrame:
        return self.table("matched_paths")
