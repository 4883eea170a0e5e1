"""Where jobs put the tables they write for reuse, and how a plan is cut into stages."""

from __future__ import annotations

import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[str, str] = {}


def storage_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir`` of the session.

    A checkpoint folder set with ``SparkContext.setCheckpointDir`` is used when the setting is
    absent. On a cluster one of them must name shared storage. Only a local-mode session without
    either gets a fresh folder of its own, which also becomes the session's checkpoint folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    configured = spark.sparkContext._jsc.sc().getCheckpointDir()
    if configured.isDefined():
        return str(configured.get()).rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running weft jobs")
    root = tempfile.mkdtemp(prefix="weft-")
    spark.sparkContext.setCheckpointDir(root + "/rdd")
    _LOCAL_ROOTS[app] = root
    return root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder name under the storage root."""
    return new_path(storage_root(spark), label)


def new_path(folder: str, label: str) -> str:
    """A fresh, not yet existing path below ``folder``."""
    return f"{folder}/{label}-{uuid.uuid4().hex[:12]}"


class Stager:
    """Writes intermediate results as parquet tables and reads them back.

    A written stage cuts the lineage, survives lost executors, and gives the planner the real size
    of the table, so a small frontier is broadcast and a large one is shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, "stages")
        self._n = itertools.count()

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/s{next(self._n):04d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new parquet folder and return the table read back.

    Rows of a partitioned table are first rebalanced by its column: large values are spread over several
    files, and small ones don't leave a file from every task. Folder names can't tell an empty text from
    a null, so the files are partitioned by a copy of the column, and it keeps its exact values itself.
    """
    if not partition_by:
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    folder = f"{partition_by}_folder"
    rows = df.withColumn(folder, F.col(partition_by)).hint("rebalance", partition_by)
    rows.write.partitionBy(folder).parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path).select(*df.columns)

