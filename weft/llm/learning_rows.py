"""Rows to learn from: a fold by document id, and samples of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
_PARTS = 2**30


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids that models never learn from; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def bounded_sample(rows: DataFrame, size: int, key: str) -> DataFrame:
    """About ``size`` of the rows at most, picked by a hash of ``key``; all of them where they are fewer."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(_PARTS)) < int(share * _PARTS))
