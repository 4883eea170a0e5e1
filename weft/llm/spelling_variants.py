"""Spelling variants of words, found with bitsets over the vocabulary.

For every position and letter, a bitset says which words have the letter there. A word is compared with 64 others
at a time, one letter after the other. One set follows the words that agree so far. Three more follow those with one
error: a letter replaced (same position), inserted (next position) or left out (previous position).

Two words that differ by one letter share their first letters or their last ones. So only words with a common
beginning or a common end meet. Large groups are cut into parts of bounded size, which all their words search.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.arrow_text import slices, utf8_bytes
from weft.session import Stager

#: On lower-cased UTF-8: runs of a to z and of À to ÿ, whose first byte is C3.
RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A variant's form is at least so many times as frequent.
FORM_RATIO = 2
#: Letters at the begin or end that words of a group share, at most.
SHARED = 3
#: Words per bitset, words compared at once, and words and text bytes that a task holds while it counts.
PART_WORDS, ASKED, HELD_WORDS, SLICE_BYTES = 16_384, 1024, 300_000, 4_000_000
#: Bytes of a bitset before it is packed, and rows that a task gives out at once.
ONE_HOT_BYTES, ROWS_OUT = 16_000_000, 20_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n`` of all words with enough letters and occurrences; only A to Z are lower-cased."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(stream):
        counts: Counter = Counter()
        for batch in stream:
            data, offsets = utf8_bytes(batch.column(0))
            for first, last in slices(offsets, SLICE_BYTES):
                # Texts are joined by a byte that no word holds.
                texts = (data[a:b].tobytes() for a, b in itertools.pairwise(offsets[first : last + 1].tolist()))
                counts.update(w for w in RUN.findall(b"\n".join(texts).lower()) if len(w) >= LEAST_LETTERS)
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n bigint")
    return counted.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


class LetterIndex:
    """Bitsets over words of ``size`` or ``size + 1`` letters, which come in descending order of preference."""

    def __init__(self, words: list[bytes], size: int, by_end: bool):
        self.size = size
        #: In groups by common end, pairs with a common beginning too are left to the groups by beginning.
        self.seen_elsewhere = shared_letters(size)[0] if by_end else None
        codes = letter_codes(words, size + 1)
        self.width = -(-len(words) // 64)
        # Letters that no word of the index has share the last row, an empty set.
        used = np.flatnonzero(np.bincount(codes.ravel(), minlength=256)[1:]) + 1
        self.number = np.full(256, len(used))
        self.number[used] = np.arange(len(used))
        self.having = np.zeros((size + 1, len(used) + 1, self.width), "<u8")
        step = max(1, ONE_HOT_BYTES // (len(used) * len(words)))
        for at in range(0, size + 1, step):
            self.having[at : at + step, :-1] = self.bits(codes[:, at : at + step].T[:, None] == used[:, None])
        self.short, self.long = self.bits(np.stack([codes[:, size] == 0, codes[:, size] != 0]))

    def bits(self, rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, axis=-1, bitorder="little")
        out = np.zeros((*rows.shape[:-1], self.width * 8), np.uint8)
        out[..., : packed.shape[-1]] = packed
        return out.view("<u8")

    def near(self, asked: np.ndarray, longer: bool) -> np.ndarray:
        """The words one error away from each word of ``asked`` (letter codes), all of ``size`` or one letter more."""
        length, letters = self.size + longer, self.number[asked]
        agree = np.full((len(asked), self.width), ~np.uint64(0))
        replaced, inserted, left_out = np.zeros_like(agree), agree, np.zeros_like(agree)
        same_start = None
        for i in range(length):
            here = self.having[i, letters[:, i]]
            if longer:
                # Only shorter words are wanted: those that agree but for one letter of the asked word.
                left_out = left_out & self.having[i - 1, letters[:, i]] | agree if i else agree
            else:
                replaced = replaced & here | agree & ~here
                inserted = inserted & self.having[i + 1, letters[:, i]]
            agree = agree & here
            if not longer:
                inserted = inserted | agree
            if i + 1 == self.seen_elsewhere:
                same_start = agree
        found = left_out & self.short if longer else replaced & self.short | inserted & self.long
        return found if same_start is None else found & ~same_start


def shared_letters(size: int) -> tuple[int, int]:
    """How many letters at the begin, or else at the end, words of ``size`` letters share with words one error away."""
    return min(size // 2, SHARED), min(size - size // 2, SHARED)


def letter_codes(words: list[bytes], width: int) -> np.ndarray:
    """Latin-1 letters of each word, filled up with zeros."""
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


NEAR = "word string, n_near bigint, near string, near_n bigint"


def near_words(counts: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word with its count, for all words that have a near word.

    Near words differ by exactly one inserted, deleted or replaced letter.
    """
    length = F.length("word")
    # A pair of words belongs to the size of the shorter one, so a word takes part in two sizes.
    sized = counts.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).where(F.col("size") >= LEAST_LETTERS)
    begin, end = F.least(F.floor(F.col("size") / 2), F.lit(SHARED)), F.least(F.ceil(F.col("size") / 2), F.lit(SHARED))
    ends = F.array(
        F.struct(F.lit(False).alias("by_end"), F.left("word", begin.cast("int")).alias("letters")),
        F.struct(F.lit(True).alias("by_end"), F.right("word", end.cast("int")).alias("letters")),
    )
    stage = Stager(counts.sparkSession)
    keys = ["size", "by_end", "letters"]
    members = stage(sized.select("word", "n", "size", F.inline(ends)))
    parts = members.groupBy(*keys).agg(F.ceil(F.count("*") / PART_WORDS).alias("parts")).where("parts > 1")
    members = members.join(parts, keys, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    members = members.withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
    dealt = members.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    dealt = dealt.withColumn("only_asks", F.col("part") != F.col("own"))
    tasks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [*keys, "part", "only_asks", F.col("n").desc(), "word"]
    ordered = dealt.repartition(tasks, *keys, "part").sortWithinPartitions(*order).select(*keys, "part", "only_asks", "word", "n")
    found = ordered.mapInArrow(_search_groups, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("below"), "near")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.below")).alias("near_n"))


def _search_groups(stream) -> Iterator[pa.RecordBatch]:
    """Near words within each group; the words of its index come first, then those that only search it."""
    group, words, counts, index = None, [], [], None
    found: list[tuple[bytes, int, bytes, int]] = []

    def search(asked: list[bytes]) -> None:
        for longer in (False, True):
            own = [w for w in asked if len(w) == index.size + longer]
            for at in range(0, len(own), ASKED):
                part = own[at : at + ASKED]
                sets = index.near(letter_codes(part, index.size + longer), longer)
                n_near = np.bitwise_count(sets).sum(axis=1, dtype=np.int64)
                hit = np.flatnonzero(n_near)
                block = (sets[hit] != 0).argmax(axis=1)
                first = sets[hit, block]
                # The lowest bit is the most frequent word.
                best = block * 64 + np.bitwise_count((first & (~first + np.uint64(1))) - np.uint64(1))
                found.extend((part[i], n, words[b], counts[b]) for i, n, b in zip(hit.tolist(), n_near[hit].tolist(), best.tolist(), strict=True))

    def search_index() -> None:
        """Builds the index of a group once all its words are there. A word alone in it has no near words there."""
        nonlocal index
        if index is None and words:
            index = LetterIndex(words, group[0], group[1])
            if len(words) > 1:
                search(words)

    def rows() -> pa.RecordBatch:
        word, n_near, near, near_n = zip(*found, strict=True) if found else [()] * 4
        texts = [pa.array([w.decode("latin-1") for w in column], pa.string()) for column in (word, near)]
        found.clear()
        columns = [texts[0], pa.array(n_near, pa.int64()), texts[1], pa.array(near_n, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "n_near", "near", "near_n"])

    for batch in stream:
        columns = [c.to_pylist() for c in batch.columns]
        for key, members in itertools.groupby(zip(*columns, strict=True), lambda r: r[:4]):
            if key != group:
                search_index()
                group, words, counts, index = key, [], [], None
            asking = []
            for *_, only_asks, word, n in members:
                if only_asks:
                    asking.append(word.encode("latin-1"))
                else:
                    words.append(word.encode("latin-1"))
                    counts.append(n)
            if asking:
                search_index()
                if index:
                    search(asking)
            if len(found) > ROWS_OUT:
                yield rows()
    search_index()
    yield rows()


def roots(forms: DataFrame, stage: Stager) -> DataFrame:
    """``word`` and ``root``, the last form reached from it, for all rows (word, form).

    Each round doubles the steps taken. A form is at least twice as frequent as its word, so there are few rounds.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stage(reached.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if moved.where("further IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every word of the texts with the more frequent spelling that it is a variant of.

    Words are runs of Latin letters (A to Z lower-cased, À to ÿ as they are) with at least five letters and three
    occurrences. ``form`` is the most frequent word one letter away (ties: the first in code-point order), if it is at
    least twice as frequent, and ``root`` the end of the chain of forms, or the word itself. Further columns: ``n``,
    ``n_near`` (words one letter away) and ``form_n``. Null and empty texts have no words, repeated rows count
    each time, and an empty table gives no rows.
    """
    stage = Stager(docs.sparkSession)
    counts = stage(word_counts(docs, text))
    near = stage(counts.join(near_words(counts), "word", "left"))
    known = F.col("near_n") >= FORM_RATIO * F.col("n")
    rows = near.select("word", F.when(known, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                       F.when(known, F.col("near_n")).alias("form_n"))
    ends = roots(rows.where("form IS NOT NULL"), stage)
    return rows.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
