"""Top-k rows per group without funnelling a large group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), ranked from 1.

    Rows are first ranked within ``buckets`` hash slices of each group, keeping k per slice, and
    only those ``k * buckets`` candidates per group meet in the final ranking. A group holding a
    third of all rows is therefore sorted by many tasks.
    """
    slice_col = F.abs(F.xxhash64(*[o for o in _order_inputs(df, group)])) % F.lit(buckets)
    sliced = df.withColumn("_slice", slice_col)
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    cand = sliced.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_slice")
    final = Window.partitionBy(*group).orderBy(*order)
    return cand.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def _order_inputs(df: DataFrame, group: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in df.columns if c not in group]
