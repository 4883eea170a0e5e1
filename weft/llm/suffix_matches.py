"""Verbatim matches of test items in training documents, found with suffix arrays.

Each task cuts its documents into shards and builds a suffix array of every shard. The suffixes of the
test items are searched in it by bisection, one word deeper at a time, which gives the longest
verbatim match of each test suffix and the places of all matches that reach the window length. A window
that many items share is searched once and has one match at a place.

Words that no test item contains end a match, so only suffixes that begin a run of test words long
enough for the shortest window enter the array. Test items are handed to the tasks in blocks of
bounded size, with one pass over the documents for each block.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.arrow_text import slices, utf8_bytes
from weft.session import Stager

#: On UTF-8 bytes with A-Z lower-cased: runs of ASCII digits and letters and of all that is not ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW_WORDS = 10
SHARD_BYTES = 2_000_000
#: Bytes of test text that one pass takes along.
BLOCK_BYTES = 8_000_000


def words_of(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


class TestSuffixes:
    """The windows of a block of test items as word numbers from 1; 0 stands for any other word.

    A window is as long as wanted, or a whole item that is shorter. Each distinct window has its suffixes, the places
    in the items where it begins, and the items themselves.
    """

    __test__ = False

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        texts = [(item, words) for item, text in items if (words := words_of((text or "").encode()))]
        names = sorted({item for item, _ in texts if item is not None})
        self.items = pa.array(names, pa.string())
        self.numbers = {w: n for n, w in enumerate(sorted({w for _, words in texts for w in words}), 1)}
        sizes = np.array([len(words) for _, words in texts], np.int64)
        self.words = np.array([self.numbers[w] for _, words in texts for w in words] + [0] * window, np.int32)
        place = {name: n for n, name in enumerate(names)}
        owner = np.repeat([place.get(item, -1) for item, _ in texts], sizes).astype(np.int64)
        start, left = np.arange(len(owner)), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(owner))
        needed = np.minimum(window, np.repeat(sizes, sizes))
        start = start[left >= needed]
        contents = np.lib.stride_tricks.sliding_window_view(self.words, window)[start] * (np.arange(window) < needed[start, None])
        contents = np.ascontiguousarray(contents).view(np.dtype((np.void, 4 * window))).ravel()
        _, first, number = np.unique(contents, return_index=True, return_inverse=True)
        #: One place and the number of words of each distinct window.
        self.first, self.needed = start[first], needed[start[first]]
        #: The suffixes by window, and where those of each window begin.
        by_window = np.argsort(number, kind="stable")
        self.suffix, self.window = start[by_window], number[by_window]
        self.suffix_left = left[self.suffix]
        #: The distinct items with an id of each window, and where they begin.
        known = owner[self.suffix] >= 0
        pairs = np.unique(self.window[known] * max(1, len(names)) + owner[self.suffix[known]])
        of_window, self.item = np.divmod(pairs, max(1, len(names)))
        self.item_begin = np.searchsorted(of_window, np.arange(len(self.first) + 1))
        self.least, self.most = (int(self.needed.min()), int(sizes.max())) if len(texts) else (0, 0)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, position, longest match of an item from that window on) for every match."""
        if not len(self.first):
            return (np.zeros(0, np.int64),) * 3
        order = suffix_array(words, self.least, self.most)
        padded = np.append(words, np.zeros(1, words.dtype))
        low, high = np.zeros(len(self.first), np.int64), np.full(len(self.first), len(order))

        def narrow(live, depth, starts, low, high):
            wanted = self.words[starts[live] + depth]
            low[live], high[live] = (bisect(padded, order, depth, wanted, low[live], high[live], right) for right in (False, True))
            return live[low[live] < high[live]]

        live = np.arange(len(self.first))
        for depth in range(int(self.needed.max())):
            ended = self.needed[live] <= depth
            live = np.concatenate([live[ended], narrow(live[~ended], depth, self.first, low, high)])
        found = np.sort(live)
        # Only the suffixes of windows that were found are followed further.
        longest = self.needed.copy()
        live = np.flatnonzero(np.isin(self.window, found))
        deep_low, deep_high, depths = low[self.window], high[self.window], self.needed[self.window]
        depth = int(depths[live].min()) if len(live) else 0
        while len(live):
            waiting = live[depths[live] > depth]
            live = live[(depths[live] <= depth) & (self.suffix_left[live] > depth)]
            live = narrow(live, depth, self.suffix, deep_low, deep_high)
            depth += 1
            np.maximum.at(longest, self.window[live], depth)
            live = np.concatenate([live, waiting])
        counts = high[found] - low[found]
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        window = np.repeat(found, counts)
        return window, order[np.repeat(low[found], counts) + inner], longest[window]

    def items_of(self, group: np.ndarray, window: np.ndarray, groups: int) -> pa.ListArray:
        """The distinct items of the windows of each group."""
        pairs = np.unique(group * len(self.first) + window)
        group, window = np.divmod(pairs, max(1, len(self.first)))
        counts = self.item_begin[window + 1] - self.item_begin[window]
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        items = np.unique(np.repeat(group, counts) * max(1, len(self.items)) + self.item[np.repeat(self.item_begin[window], counts) + inner])
        group, item = np.divmod(items, max(1, len(self.items)))
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(group, np.arange(groups + 1)), pa.int32()), self.items.take(pa.array(item)))


def suffix_array(words: np.ndarray, least: int, most: int) -> np.ndarray:
    """Starts of all runs of at least ``least`` non-zero words, sorted by up to ``most`` words.

    Sorting doubles the compared length in each round and stops once every suffix has its own rank.
    """
    ended = np.append(words, 0) == 0
    stops, run = np.flatnonzero(ended), np.cumsum(ended) - ended
    place = np.arange(len(words))
    length = stops[run[:-1]] - place
    starts = np.flatnonzero(length >= max(1, least))
    # Ends of long enough runs are ranked too, as the longer suffixes are compared by them.
    whole = np.diff(stops, prepend=-1) - 1
    kept = np.flatnonzero((length > 0) & (whole[run[:-1]] >= least))
    rank = np.append(words.astype(np.int64), 0)
    width = 1
    while width < most and len(kept):
        after = np.where(length[kept] > width, rank[np.minimum(kept + width, len(words))], 0)
        key = rank[kept] * (int(rank.max()) + 1) + after
        values, new = np.unique(key, return_inverse=True)
        rank[kept] = new + 1
        width *= 2
        if len(values) == len(kept):
            break
    return starts[np.argsort(rank[starts], kind="stable")]


def bisect(words, order, depth, wanted, low, high, right) -> np.ndarray:
    """For each range of the suffix array, where ``wanted`` belongs among the words at ``depth``."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        there = words[np.minimum(order[middle] + depth, len(words) - 1)]
        below = there <= wanted[open_] if right else there < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


def item_blocks(items: DataFrame, item_id: str, text: str, limit: int = BLOCK_BYTES) -> Iterator[list[tuple[str | None, str]]]:
    """Test items in blocks of about ``limit`` bytes, read one partition at a time."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text).cast("string")).toLocalIterator():
        if not row[1]:
            continue
        block.append((row[0], row[1]))
        size += len(row[1].encode())
        if size >= limit:
            yield block
            block, size = [], 0
    if block:
        yield block


HITS = "array<struct<start:int,words:int,longest:int>>"


def _shard_hits(tests: TestSuffixes, raw: bytes, ends: list[int]) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Word counts, sorted hits and distinct items of the texts of one shard."""
    shard, sizes = [], []
    for a, b in itertools.pairwise(ends):
        words = words_of(raw[a:b])
        sizes.append(len(words))
        shard += [np.fromiter(map(tests.numbers.get, words, itertools.repeat(0)), np.int32, len(words)), np.zeros(1, np.int32)]
    begin = np.cumsum([0] + [n + 1 for n in sizes])
    window, position, longest = tests.search(np.concatenate(shard))
    order = np.lexsort((window, position))
    window, position, longest = (x[order] for x in (window, position, longest))
    doc = np.searchsorted(begin, position, side="right") - 1
    columns = position - begin[doc], tests.needed[window] if len(window) else window, longest
    hits = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], ["start", "words", "longest"])
    rows = pa.array(np.searchsorted(doc, np.arange(len(sizes) + 1)), pa.int32())
    return np.array(sizes), pa.ListArray.from_arrays(rows, hits), tests.items_of(doc, window, len(sizes))


def find_matches(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """The id of every document row with ``n_words``, ``hits``, the places where test items occur, and their ``items``.

    A hit gives the first word, the number of words that had to match (the window, or a whole item that is
    shorter) and the longest match of an item's text from there in the shard. Hits are sorted by place, and each
    item is listed once. Null and empty texts have no words and no hits, as have items without words. Items without
    id are searched too, but not listed. Repeated rows stay. Other columns are left out.
    """
    stage = Stager(docs.sparkSession)
    none = F.lit(0).cast("bigint").alias("n_words"), F.array().cast(HITS).alias("hits"), F.array().cast("array<string>").alias("items")
    out = docs.select(F.col(doc_id), F.col(text).cast("string").alias("__text"), *none)
    names = out.columns
    added = T.StructType.fromDDL(f"__text string, n_words bigint, hits {HITS}, items array<string>")
    schema = T.StructType(out.schema.fields[:1] + added.fields)
    blocks = item_blocks(items, item_id, item_text)
    block = next(blocks, [])
    while True:
        following = next(blocks, None)
        out = out.mapInArrow(_search_pass(TestSuffixes(block, window), names, following is not None), schema)
        if following is None:
            return out.select(doc_id, "n_words", "hits", "items")
        out, block = stage(out), following


def _search_pass(tests: TestSuffixes, names: list[str], keep_text: bool):
    """One pass over the documents with a block of test items; adds to the hits of earlier passes."""

    def batches(stream):
        for batch in stream:
            data, offsets = utf8_bytes(batch.column(1))
            for first, last in slices(offsets, SHARD_BYTES):
                part = batch.slice(first, last - first)
                raw = data[offsets[first] : offsets[last]].tobytes()
                sizes, hits, items = _shard_hits(tests, raw, (offsets[first : last + 1] - offsets[first]).tolist())
                if pc.sum(pc.list_value_length(part.column(3))).as_py():
                    earlier, own = part.column(3).to_pylist(), hits.to_pylist()
                    hits = pa.array([sorted(a + b, key=lambda h: h["start"]) for a, b in zip(earlier, own, strict=True)], hits.type)
                    earlier, own = part.column(4).to_pylist(), items.to_pylist()
                    items = pa.array([sorted({*a, *b}) for a, b in zip(earlier, own, strict=True)], items.type)
                text = part.column(1) if keep_text else pa.nulls(len(part), pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), text, pa.array(sizes, pa.int64()), hits, items], names)

    return batches


def words_hit(hits: F.Column) -> F.Column:
    """How many words lie inside any of the hits, which are sorted by their start."""

    def add(seen, hit):
        end = hit["start"] + hit["words"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], hit["start"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], end).alias("end"))

    return F.aggregate(hits, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda seen: seen["n"])


def without_matches(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no test item occurs, with all their columns.

    Rows with null and empty texts stay, and repeated rows stay or go together.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text))
    return find_matches(rows, items, doc_id="row", text=text).where(F.size("hits") == 0).select("row.*")
