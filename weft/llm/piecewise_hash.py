"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes ends a piece wherever it hits a multiple of the block size, so
the pieces depend on the text around them and not on their position. One character per piece makes the
signature. A fingerprint holds the block size and the signatures for it and for twice the size. Two
fingerprints are compared by edit distance wherever they share a block size.
"""

from __future__ import annotations

import functools
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW, LEAST_BLOCK, SIGNATURE = 7, 3, 64
#: Signatures without a common run of this length are taken as unrelated.
COMMON_RUN = 4
SYMBOLS = np.frombuffer((string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(), np.uint8)
#: Bytes hashed at a time, and the odd number whose powers weigh them.
STRETCH, BASE = 2**16, 0xD6E8FEB86659FD93


@functools.lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and of its inverse, for one stretch of text."""
    up, down = (np.full(STRETCH + WINDOW + 1, b, np.uint64) for b in (BASE, pow(BASE, -1, 2**64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _sums(data: np.ndarray) -> np.ndarray:
    """Hashes of all beginnings of one stretch; the difference of two, scaled, is the hash of what lies between."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers()[0][: len(data)], out=sums[1:])
    return sums


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the last ``WINDOW`` bytes (fewer at the start) at every byte."""
    rolling, down = np.empty(len(data), np.uint32), _powers()[1]
    for start in range(0, len(data), STRETCH):
        begin = max(0, start - WINDOW + 1)
        sums = _sums(data[begin : start + STRETCH])
        end = np.arange(start - begin + 1, len(sums))
        first = np.maximum(end - WINDOW, 0)
        mixed = (sums[end] - sums[first]) * down[first]
        rolling[start : start + STRETCH] = (mixed ^ mixed >> np.uint64(31)) >> np.uint64(8)
    return rolling


def fingerprint(text: bytes) -> str:
    """``block size:signature:signature for twice the size``; equal texts have equal fingerprints.

    Long texts are hashed in stretches, so that little more than four bytes per byte of text are held.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    if not n:
        return f"{LEAST_BLOCK}::"
    rolling = rolling_hashes(data)
    size = LEAST_BLOCK
    while size * SIGNATURE < n:
        size *= 2
    while True:
        ends = np.flatnonzero(rolling % np.uint32(size) == size - 1) + 1
        if size == LEAST_BLOCK or len(ends) >= SIGNATURE // 2:
            break
        size //= 2
    double = rolling[ends - 1] % np.uint32(2 * size) == 2 * size - 1
    inner = ends < n
    edges = np.concatenate([[0], ends[inner], [n]])
    sums, down = _at_edges(data, edges)
    kept = np.concatenate([[True], double[inner], [True]])
    return f"{size}:{_signature(sums, down)}:{_signature(sums[kept], down[kept])}"


def _at_edges(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the text before each edge, and what scales it back; the edges ascend from 0."""
    sums, scale = np.zeros(len(edges), np.uint64), np.ones(len(edges), np.uint64)
    before = np.uint64(0)
    for start in range(0, len(data), STRETCH):
        own = _sums(data[start : start + STRETCH])
        up, down = (np.full(1, pow(BASE, power, 2**64), np.uint64) for power in (start, -start))
        a, b = np.searchsorted(edges, [start, start + len(own) - 1], side="right")
        at = edges[a:b] - start
        sums[a:b], scale[a:b] = own[at] * up + before, _powers()[1][at] * down
        before = (own[-1:] * up + before)[0]
    return sums, scale


def _signature(sums: np.ndarray, scale: np.ndarray) -> str:
    """One character per piece between two edges; the last piece ends with the text."""
    pieces = (sums[1:] - sums[:-1]) * scale[:-1]
    pieces ^= pieces >> np.uint64(32)
    return SYMBOLS[(pieces * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)).astype(np.int64)].tobytes().decode()


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, all of ``a`` held in the bits of one integer."""
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for c in b:
        hit = row & places.get(c, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 less the edit distance (insertions and deletions) by the summed length; 0 without a common run."""
    if a == b:
        return 1.0
    run = min(COMMON_RUN, len(a), len(b))
    runs = {a[i : i + run] for i in range(len(a) - run + 1)}
    if not run or not any(b[i : i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * common_length(a, b) / (len(a) + len(b))


def likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1: the best over the block sizes that both have."""
    if a == b:
        return 1.0
    (size_a, *a_parts), (size_b, *b_parts) = a.split(":"), b.split(":")
    by_a, by_b = ({int(size) * (k + 1): part for k, part in enumerate(parts)} for size, parts in ((size_a, a_parts), (size_b, b_parts)))
    return max((signature_likeness(by_a[s], by_b[s]) for s in by_a.keys() & by_b.keys()), default=0.0)


def range_starts(ids: DataFrame, doc_id: str) -> list[int]:
    """Existing ids at which about equal ranges of the table begin, as many as there are shuffle partitions."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    least, inner = ids.agg(F.min(doc_id), F.percentile_approx(doc_id, shares, 100 * parts)).first()
    return [] if least is None else sorted({least, *inner})


COMPARED = "n_chars bigint, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness, to judge the method on own data.

    The edit replaces the last quarter of a text by the beginning of the next one, in ascending order of
    ids; the last document is followed by the first. ``near_next`` compares with that next document.
    Null texts count as empty. Rows without id come first, repeated ids are sorted by text, and all rows
    stay. Other columns are left out.

    Each range of ids also gets the first document of the following range, so all ranges are compared apart.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    starts = range_starts(rows, "id")
    last = max(0, len(starts) - 1)

    def place(ids: pa.Array) -> pa.Array:
        """The range of each id, and the range that also needs it as the next document; else null."""
        known = np.array(ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False))
        own = np.maximum(np.searchsorted(starts, known, side="right") - 1, 0)
        begins = np.isin(known, starts[1:])
        also = pa.array(own - 1, pa.int32(), mask=~begins)
        return pa.StructArray.from_arrays([pa.array(own, pa.int32()), also], ["own", "also"])

    place.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    placed = rows.withColumn("range", F.arrow_udf(place, "own int, also int")("id"))
    # The very first document follows the last one.
    first = rows.orderBy(F.asc_nulls_first("id"), "text").limit(1).select("id", "text", F.lit(last).alias("part"), F.lit(1).alias("next"))
    both = placed.select("id", "text", F.col("range.own").alias("part"), F.lit(0).alias("next"))
    borrowed = placed.where("range.also is not null").select("id", "text", F.col("range.also").alias("part"), F.lit(1).alias("next"))
    dealt = both.unionByName(borrowed).unionByName(first).repartitionById(last + 1, "part")
    dealt = dealt.sortWithinPartitions("part", "next", F.asc_nulls_first("id"), "text")

    schema = pa.schema(
        [(doc_id, pa.int64()), ("n_chars", pa.int64())]
        + [(c, pa.string()) for c in ("edited_text", "fingerprint", "edited_fingerprint")]
        + [(c, pa.float64()) for c in ("near_edited", "near_next")]
    )

    def compared(stream):
        held = None  # the document before, with its range and fingerprint, until its next one is known
        for batch in stream:
            out = []
            for name, own, part, follows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held is None and follows:
                    continue
                mark = fingerprint(own.encode())
                if held is not None:
                    before, old, _, old_mark = held
                    n = len(old)
                    edited = old[: n - n // 4] + own[: n // 4]
                    new_mark = fingerprint(edited.encode())
                    values = before, n, edited, old_mark, new_mark, likeness(old_mark, new_mark), likeness(old_mark, mark)
                    out.append(dict(zip(schema.names, values, strict=True)))
                held = None if follows else (name, own, part, mark)
            yield pa.RecordBatch.from_pylist(out, schema)

    return dealt.select("id", "text", "part", "next").mapInArrow(compared, f"`{doc_id}` bigint, {COMPARED}")
