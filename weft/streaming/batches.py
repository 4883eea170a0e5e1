"""Per-micro-batch output folders that make ``foreachBatch`` sinks exactly-once.

Every attempt at batch ``n`` writes a new folder ``<root>/batch_id=n/attempt=<id>``. Spark's writer leaves
``_SUCCESS`` there only on job commit, and readers take one such folder per batch. So an attempt that
was stopped at any point is never read, and a batch that is already committed is skipped on replay.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, root: str, batch_id: int | None = None) -> dict[int, str]:
    """The committed folder of every batch under ``root``, or of one batch, by ascending batch id."""
    fs, pattern = _fs_path(spark, f"{root}/batch_id={'*' if batch_id is None else batch_id}/attempt=*/_SUCCESS")
    folders = sorted(str(status.getPath().getParent()) for status in fs.globStatus(pattern) or [])
    found: dict[int, str] = {}
    for folder in folders:
        found.setdefault(int(folder.rsplit("/batch_id=", 1)[1].split("/")[0]), folder)
    return dict(sorted(found.items()))


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write one micro-batch's rows once; returns False when the batch was already committed."""
    if committed_batches(df.sparkSession, root, batch_id):
        return False
    df.write.parquet(f"{root}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
    return True
