"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

Every positive of an anchor opens a window of scores below its own. The windows overlap, so their upper limits
cut the scores into disjoint slots. One pass over all rows keeps the best few per anchor and slot. The best of a
window are then among those of its own slot and of all lower ones.

Anchors and rows are dealt to the cells of a grid. A cell holds a bounded block of anchors and reads its
share of the rows as a stream, so no task needs all anchors or all rows, whatever label or vector is common.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.topk import top_k_per_group
from weft.session import Stager

#: Anchors and rows of a cell, tasks at most, and scores that are worked out at once.
BLOCK_ANCHORS, SLICE_ROWS, MOST_TASKS, TILE_SCORES = 16_384, 262_144, 100_000, 4_000_000
FOUND = "anchor_id bigint, slot int, id bigint, score bigint"


def clean_vectors(rows: DataFrame, vec_id: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` (hashed) and ``vector`` of the rows that have an id, a label and only finite components.

    Of rows with the same id, the one with the smallest label and vector counts.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    known = rows.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    one = known.groupBy(F.col(vec_id).cast("bigint").alias("id")).agg(F.min(F.struct(F.col(label), F.col(vector))).alias("row"))
    return one.select("id", F.xxhash64(f"row.{label}").alias("label"), F.col(f"row.{vector}").cast("array<double>").alias("vector"))


def matrix(vectors: pa.ListArray, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down, in ``width`` columns; missing components are 0."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(vectors.flatten().to_numpy() * scale)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = column < width
    out[row[inside], column[inside]] = values[inside]
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All products of whole-numbered rows, in the fastest type that holds them exactly (up to 64 bits)."""
    most = a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0)
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.longdouble
    return a.astype(kind) @ b.astype(kind).T


class SlotBest:
    """The ``keep`` best rows per slot of each anchor of a block. Rows must come in ascending order of their ids."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, limits: list[list[int]] | None, keep: int):
        self.ids, self.labels, self.vectors, self.keep = ids, labels, vectors, keep
        #: Without limits, all rows of the anchor's own label share one slot.
        self.same_label = limits is None
        slots = 1 if limits is None else max(map(len, limits), default=1) - 1
        #: The highest score of each slot, and the score below which no row of an anchor matters.
        self.upper = np.full((len(ids), slots), np.inf if limits is None else -np.inf, np.longdouble)
        self.low = np.full(len(ids), -np.inf, np.longdouble)
        for row, (least, *upper) in enumerate(limits or ()):
            self.upper[row, : len(upper)], self.low[row] = upper, least - 1
        self.last = np.maximum((self.upper > -np.inf).sum(axis=1) - 1, 0)
        self.score = np.full((len(ids) * slots, keep), -np.inf, np.longdouble)
        self.row = np.zeros((len(ids) * slots, keep), np.int64)
        self.tile = 64

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        # The first tiles are small: once every slot is full, few rows still get in.
        at = 0
        while at < len(ids):
            part = slice(at, at + self.tile)
            at, self.tile = at + self.tile, min(self.tile * 2, max(64, TILE_SCORES // len(self.ids)))
            if self.same_label:
                for label in np.intersect1d(labels[part], self.labels):
                    own = np.flatnonzero(labels[part] == label)
                    self._take(np.flatnonzero(self.labels == label), ids[part][own], vectors[part][own])
            else:
                self._take(np.arange(len(self.ids)), ids[part], vectors[part], labels[part])

    def _take(self, anchors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray | None = None) -> None:
        scores = inner_products(self.vectors[anchors], vectors)
        low, top = (x[anchors].astype(scores.dtype)[:, None] for x in (self.low, self.upper[:, 0]))
        near = (scores > low) & (scores <= top)
        if labels is not None:
            near &= self.labels[anchors][:, None] != labels
        at, column = np.nonzero(near)
        score, row, at = scores[at, column].astype(np.longdouble), ids[column], anchors[at]
        group = at * self.upper.shape[1] + (self.upper[at] >= score[:, None]).sum(axis=1) - 1
        # An equal score has a larger id than the rows before it, so it doesn't displace any of them.
        new = (score > self.score[group, -1]) & (row != self.ids[at])
        if new.any():
            self._merge(group[new], score[new], row[new])

    def _merge(self, group: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        changed = np.unique(group)
        group = np.concatenate([np.repeat(changed, self.keep), group])
        score, row = np.concatenate([self.score[changed].ravel(), score]), np.concatenate([self.row[changed].ravel(), row])
        order = np.lexsort((row, -score, group))
        group, score, row = group[order], score[order], row[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        best = rank < self.keep
        self.score[group[best], rank[best]], self.row[group[best], rank[best]] = score[best], row[best]
        anchors = np.unique(changed // self.upper.shape[1])
        lowest = self.score[anchors * self.upper.shape[1] + self.last[anchors], -1]
        self.low[anchors] = np.maximum(self.low[anchors], lowest)

    def found(self) -> pa.RecordBatch:
        group, rank = np.nonzero(self.score > -np.inf)
        anchor, slot = np.divmod(group, self.upper.shape[1])
        columns = self.ids[anchor], slot.astype(np.int32), self.row[group, rank], self.score[group, rank].astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "slot", "id", "score"])


def best_in_slots(anchors: DataFrame, rows: DataFrame, keep: int, scale: int) -> DataFrame:
    """The ``keep`` best rows for every anchor and slot (anchor_id, slot, id, score); ties go to the smaller id.

    ``anchors`` have ``limits``: the least score that matters, then the highest score of each slot, descending.
    With null limits, an anchor gets the best other rows of its own label, else of all other labels.
    """
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    blocks, slices = math.ceil(anchors.count() / BLOCK_ANCHORS) or 1, max(parallel, math.ceil(rows.count() / SLICE_ROWS))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))

    asked = anchors.select(every(slices).alias("cell"), part(blocks).alias("block"), "id", "label", "vector", "limits")
    asked = asked.withColumn("cell", F.col("block") * slices + F.col("cell")).withColumn("is_row", F.lit(False))
    given = rows.select(every(blocks).alias("block"), part(slices).alias("cell"), "id", "label", "vector")
    given = given.withColumn("cell", F.col("block") * slices + F.col("cell")).withColumn("is_row", F.lit(True))
    dealt = asked.drop("block").unionByName(given.drop("block"), allowMissingColumns=True)
    dealt = dealt.select("cell", "is_row", "id", "label", "vector", "limits").repartition(min(blocks * slices, MOST_TASKS), "cell")

    def search(stream):
        best, waiting, cell = None, [], None
        for batch in stream:
            cells, is_row = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.r_[True, (np.diff(cells) != 0) | (np.diff(is_row.astype(np.int8)) != 0)])
            for a, b in zip(starts, [*starts[1:], len(batch)], strict=True):
                part_ = batch.slice(a, b - a)
                if cells[a] != cell:
                    if best:
                        yield best.found()
                    best, waiting, cell = None, [], cells[a]
                if not is_row[a]:
                    waiting.append(part_)
                    continue
                if waiting:
                    own = pa.Table.from_batches(waiting).combine_chunks()
                    ids, labels, vectors, limits = (own.column(c).combine_chunks() for c in ("id", "label", "vector", "limits"))
                    width = max(1, pc.max(pc.list_value_length(vectors)).as_py())
                    lists = None if limits.null_count else limits.to_pylist()
                    best = SlotBest(ids.to_numpy(), labels.to_numpy(), matrix(vectors, width, scale), lists, keep)
                    waiting = []
                if best:
                    vectors = matrix(part_.column(4), best.vectors.shape[1], scale)
                    best.add(part_.column(2).to_numpy(), part_.column(3).to_numpy(), vectors)
        if best:
            yield best.found()

    found = dealt.sortWithinPartitions("cell", "is_row", "id").mapInArrow(search, FOUND)
    order = [F.col("score").desc(), F.col("id").asc()]
    return top_k_per_group(found, ["anchor_id", "slot"], order, keep, buckets=8)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = 5,
    negatives: int = 3,
    percent: Sequence[int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """The hardest negatives of every anchor row and each of its positives.

    A score is the inner product of two vectors whose components are rounded down to one part in ``scale``.
    The ``positives`` of an anchor are the other rows of its label with the highest scores. Its negatives for one of
    them are the ``negatives`` best rows of other labels whose scores lie in the ``percent`` range of the positive's.
    Ties go to the smaller id. Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score,
    negative_score.

    Rows without id or label and rows with a null vector or a component that is null or not finite take no part.
    Rows that share an id count once. Components missing at the end of a shorter vector are 0. Anchors
    without positives, and positives without negatives, have no rows. Scores must fit 64 bits.
    """
    stage = Stager(rows.sparkSession)
    clean = stage(clean_vectors(rows, vec_id, vector, label))
    marked = rows.where(is_anchor).select(F.col(vec_id).cast("bigint").alias("id")).distinct()
    anchors = stage(clean.join(marked, "id", "left_semi"))
    no_limits = F.lit(None).cast("array<bigint>").alias("limits")
    near = stage(best_in_slots(anchors.select("*", no_limits), clean, positives, scale))
    near = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), "rank")

    def limit(share: int) -> Column:
        return F.floor(F.col("positive_score").cast("decimal(30,0)") * share / 100).cast("bigint")

    low, high = percent
    ranked = F.array_sort(F.collect_list(F.struct("rank", limit(high).alias("upper"))))
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.concat(F.array(F.min(limit(low))), F.transform(ranked, lambda x: x["upper"])).alias("limits")
    )
    hard = best_in_slots(anchors.join(limits, "id"), clean, negatives, scale)
    # At most ``positives`` times ``negatives`` rows for each anchor.
    per_anchor = hard.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("hard"))

    def in_window(row: Column) -> Column:
        score = -row["below"].cast("decimal(30,0)") * 100
        positive = F.col("positive_score").cast("decimal(30,0)")
        return (score >= positive * low) & (score <= positive * high)

    windows = near.join(per_anchor, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(F.filter("hard", in_window), 1, negatives)).alias("at", "row")
    )
    return windows.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
        "positive_score", (-F.col("row.below")).alias("negative_score"),
    )
