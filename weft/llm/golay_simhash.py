"""Near-duplicates by SimHash, found with Golay-code fuzzy hashing.

A fingerprint of 64 bits is cut into three segments of at most 23 bits. The binary Golay code places
every 23-bit word within three bits of exactly one code word, and within four bits of up to five more.
The indices of these nearby code words are fuzzy keys: words that differ in few bits share some.

If two fingerprints differ in at most four bits, two of the three segments together hold at most two
of these (pigeonhole). For such a pair of segments, the keys combine the nearest code word of one with
all nearby code words of the other, both ways:

- one differing bit in each segment: the nearest code word of either side is nearby for the other side;
- no difference in one and two in the other: the nearest code words of the first agree, and the word
  halfway between the second ones has a code word that is nearby for both.

So every link has a common key. Fingerprints with a common key are compared bit by bit. Groups with one
key are cut into blocks that meet pairwise, so that no task holds a large group, and a task reports only
enough links to connect what it has found, not all pairs.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.arrow_text import utf8_bytes
from weft.llm.components import connected_components
from weft.session import Stager

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
#: First bit and length of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
NEARBY = 6
#: Fingerprints of one key that meet in one block.
BLOCK = 1024
SHINGLES_AT_ONCE = 100_000


def fingerprint(text: bytes) -> int:
    """The SimHash over word shingles of one text in UTF-8; words are split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= SHINGLE_WORDS:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)), strict=False))
    n = len(words) - SHINGLE_WORDS + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for first in range(0, n, SHINGLES_AT_ONCE):
        part = hashes[first : first + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint`` (a signed 64-bit integer); 0 for texts without words."""

    def simhash(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        raw = [fingerprint(data[a:b].tobytes()) for a, b in itertools.pairwise(offsets.tolist())]
        return pa.array(np.array(raw, np.uint64).view(np.int64))

    simhash.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("fingerprint", F.arrow_udf(simhash, "bigint")(F.col(text).cast("string")))


def remainder(words: np.ndarray) -> np.ndarray:
    """The syndromes of 23-bit words: their remainders by the generator polynomial."""
    rest = np.array(words, np.uint32)
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        rest ^= np.where(rest >> np.uint32(bit) & np.uint32(1), np.uint32(GENERATOR << (bit - CHECK_BITS)), np.uint32(0))
    return rest


@functools.lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """For each syndrome the errors of up to four bits that explain it, the fewest bits first.

    Columns that a syndrome doesn't need repeat the first.
    """
    patterns = [sum(1 << b for b in bits) for n in range(5) for bits in itertools.combinations(range(WORD_BITS), n)]
    held: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for pattern, syndrome in zip(patterns, remainder(np.array(patterns)).tolist(), strict=True):
        held[syndrome].append(pattern)
    return np.array([h + h[:1] * (NEARBY - len(h)) for h in held], np.uint32)


def nearby_indices(segment: np.ndarray) -> np.ndarray:
    """Indices of the code words within four bits, the nearest first, in ``NEARBY`` columns."""
    words = segment.astype(np.uint32)
    return (words[:, None] ^ error_patterns()[remainder(words)]) >> np.uint32(CHECK_BITS)


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of all distinct keys of the fingerprints."""
    near = [nearby_indices((prints >> np.uint64(at)) & np.uint64((1 << size) - 1)) for at, size in SEGMENTS]
    rows, keys = [], []
    for pair, (i, j) in enumerate(itertools.combinations(range(3), 2)):
        a, b = near[i].astype(np.int64), near[j].astype(np.int64)
        both = np.concatenate([a[:, :1] << INDEX_BITS | b, a[:, 1:] << INDEX_BITS | b[:, :1]], axis=1)
        both |= pair << 2 * INDEX_BITS
        both.sort(axis=1)
        new = np.ones(both.shape, bool)
        new[:, 1:] = both[:, 1:] != both[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append(both[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of at most ``MOST_BITS`` bits that connect all fingerprints of a block as all such links do."""
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= MOST_BITS
    left, a, b = np.ones(len(prints), bool), [], []
    for root in range(len(prints)):
        if not left[root]:
            continue
        left[root] = False
        front = [root]
        while front:
            at = front.pop()
            found = np.flatnonzero(near[at] & left)
            left[found] = False
            a += [at] * len(found)
            b += found.tolist()
            front += found.tolist()
    return prints[a], prints[b]


def compare_sorted(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links within groups of equal keys, of rows sorted by key."""
    edge = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
    sizes = np.diff(edge)
    small = np.repeat(sizes <= 8, sizes)
    a, b = [], []
    for step in range(1, 8):
        at = np.flatnonzero(small[:-step] & (keys[:-step] == keys[step:])) if len(keys) > step else []
        if not len(at):
            break
        close = np.bitwise_count(prints[at] ^ prints[at + step]) <= MOST_BITS
        a.append(prints[at[close]])
        b.append(prints[at[close] + step])
    for group in np.flatnonzero(sizes > 8):
        x, y = spanning_links(np.unique(prints[edge[group] : edge[group + 1]]))
        a.append(x)
        b.append(y)
    return tuple(np.concatenate([np.zeros(0, np.uint64), *x]) for x in (a, b))


def _key_rows(stream):
    for batch in stream:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for first in range(0, len(prints), 50_000):
            part = prints[first : first + 50_000]
            rows, keys = fuzzy_keys(part)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part[rows].view(np.int64))], ["key", "print"])


def _link_rows(stream):
    """Compares runs of equal keys in partitions sorted by key; a run may go on in the next batch."""
    held = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in itertools.chain(stream, [None]):
        keys, prints = held
        if batch is not None:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if not len(keys):
            continue
        done = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1]))
        held = keys[done:], prints[done:]
        if done:
            a, b = compare_sorted(keys[:done], prints[:done])
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def find_links(prints: DataFrame, stage: Stager) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of ``prints`` as all links of few bits do."""
    keys = stage(prints.mapInArrow(_key_rows, "key bigint, print bigint"))
    crowded = stage(keys.groupBy("key").count().where(F.col("count") > BLOCK))
    # Half a block each, as two of them meet in one comparison.
    cut = crowded.select("key", F.ceil(F.col("count") * 2 / BLOCK).cast("int").alias("parts"))
    spread = keys.join(cut, "key", "left")
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("parts") - 1)))
    spread = spread.withColumn("part", part).withColumn("other", other)
    meeting = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    group = F.when(F.col("parts").isNull(), F.col("key")).otherwise(meeting)
    grouped = spread.select(group.alias("group"), "print").repartition("group").sortWithinPartitions("group")
    return stage(grouped.mapInArrow(_link_rows, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The id and ``fingerprint`` of every row, and ``component_id``, the least id reachable over links.

    Fingerprints link at ``MOST_BITS`` or fewer differing bits. Texts without words, null ones too, have the
    fingerprint 0 and link like any other. Repeated rows stay; rows without id get the component of their
    fingerprint. Other columns are left out.
    """
    stage = Stager(docs.sparkSession)
    marked = stage(fingerprints(docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("__text")), "__text").drop("__text"))
    copies = stage(marked.groupBy("fingerprint").agg(F.min("__id").alias("least")))
    nodes = connected_components(find_links(copies.select("fingerprint"), stage), stage)
    grouped = copies.join(nodes, copies["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stage(grouped.join(names, "component").select("fingerprint", "component_id"))
    return marked.join(named, "fingerprint").select(F.col("__id").alias(doc_id), "fingerprint", "component_id")


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of every group of near-duplicates, the one with the least id.

    Rows with equal ids are told apart by their text, and so are rows without id, which come first.
    All columns stay.
    """
    key = F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    found = near_duplicates(docs.select(key.alias("__key"), text), text, "__key")
    first = found.where("__key = component_id").select("__key.*").distinct()
    chosen = docs[doc_id].eqNullSafe(first["id"]) & (F.xxhash64(docs[text]) == first["text"])
    names = docs.columns
    kept = docs.join(first, chosen, "left_semi").withColumns({"__id": F.col(doc_id), "__hash": F.xxhash64(text)})
    return kept.dropDuplicates(["__id", "__hash"]).select(*names)
