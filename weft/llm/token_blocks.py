"""Token ids in compressed files: a context-mixing range coder over independent blocks.

Every id is coded in one step. Two models guess it: one knows which id last followed the previous id, the
other which followed the previous two. A third, without context, knows how often ids of each size occur.
The guesses get shares of the coder's range by their past success, and the third model shares out the rest.
Every block starts with fresh models and carries its own checksum, so a damaged block is noticed and
leaves the others readable.

A frame holds whole documents and up to about a million ids in blocks. All blocks of a frame are
coded side by side in numpy, one id of each at a time. Frames are rows of Parquet files, which any
Spark storage can hold.
"""

from __future__ import annotations

import functools
import itertools
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weft.llm.arrow_text import slices, utf8_bytes

BLOCK_IDS, FRAME_IDS = 1024, 1_000_000
MAGIC = b"IDB2"
#: Followers remembered per block and order, as a power of two.
SLOT_BITS = 11
#: Words whose ids a task keeps, and bytes of text that it splits at a time.
KEPT_WORDS, SLICE_BYTES = 500_000, 1_000_000
#: Words that go to the tokenizer at once, in lines of so many, and how it marks the last token of a word.
NEW_WORDS, LINE_WORDS, WORD_END = 20_000, 200, "</w>"
#: Runs of Latin letters before white space or a mark, and all else that stands between white space.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++")
PIECE = re.compile(LETTERS.pattern + rb"(?=[\s.,;:!?]|\Z)|\S+")
FRAMES = "part int, frame int, doc_ids array<bigint>, sizes array<int>, payload binary"

#: Ids are grouped by size: 0, 1, 2, 3, 4-5, 6-7, 8-11, 12-15 and so on, each group with its first id and its bits.
GROUP_FIRST = np.array([0, 1] + [2**k + half * 2 ** (k - 1) for k in range(1, 16) for half in (0, 1)], np.uint64)
GROUP_BITS = np.array([0, 0] + [k - 1 for k in range(1, 16) for _ in (0, 1)], np.uint64)
GROUPS = len(GROUP_FIRST)
GROUP_OF = (np.searchsorted(GROUP_FIRST, np.arange(2**16, dtype=np.uint64), "right") - 1).astype(np.int64)
#: Steps after which the shares of the groups are worked out anew, and the units that they share.
GROUP_STEPS, GROUP_UNITS = 16, 1024
WORD = np.uint64(32)


class IdModel:
    """The mixed prediction of the next id in each of several blocks."""

    def __init__(self, blocks: int):
        # A follower is an id and, from bit 16 on, how often it was right in a row: 0 (none known) to 3.
        self.followers = np.zeros(2 * blocks << SLOT_BITS, np.int32)
        self.base = (np.arange(2 * blocks) << SLOT_BITS).reshape(2, blocks)
        self.success = np.tile(np.array([0, 8192, 32768, 49152], np.int32), 2 * blocks)
        self.success_base = (np.arange(2 * blocks) * 4).reshape(2, blocks)
        self.context = np.zeros((2, blocks), np.uint32)
        self.lanes = np.arange(blocks) * GROUPS
        self.counts = np.ones((blocks, GROUPS), np.int64)
        self.bounds = np.zeros((blocks, GROUPS + 1), np.uint64)
        self.count_groups(np.zeros((0, blocks), np.int32))

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Guesses after one and after two ids; where the share of the second, then that of both, ends (of 4096)."""
        self.at = self.base + ((self.context * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - SLOT_BITS))
        known = self.followers[self.at]
        self.guesses, self.streak = known & 0xFFFF, known >> 16
        self.success_at = self.success_base + self.streak
        self.seen = self.success[self.success_at]
        after_one, after_two = np.clip(self.seen >> 4, 1, 3584)
        both = 4096 - ((4096 - after_one) * (4096 - after_two) >> 12)
        second = np.where(self.guesses[0] == self.guesses[1], both, after_two)
        return self.guesses, second.astype(np.uint64), both.astype(np.uint64)

    def learn(self, ids: np.ndarray) -> None:
        right = self.guesses == ids
        self.success[self.success_at] = self.seen + ((right * np.int32(65535) - self.seen) >> 4)
        self.followers[self.at] = ids | np.where(right, np.minimum(self.streak + 1, 3), 1) << 16
        one = (ids + 1).astype(np.uint32) * np.uint32(0x9E3779B1)
        self.context[1] = one ^ (self.context[0] >> np.uint32(7))
        self.context[0] = one

    def count_groups(self, ids: np.ndarray) -> None:
        """Takes the latest ``ids`` (steps, blocks) into the shares of the groups."""
        self.counts += np.bincount((GROUP_OF[ids] + self.lanes).ravel(), minlength=self.counts.size).reshape(self.counts.shape)
        widths = self.counts * (GROUP_UNITS - GROUPS) // self.counts[:1].sum() + 1
        self.bounds[:, 1:] = widths.cumsum(axis=1)
        self.bounds[:, -1] = GROUP_UNITS


def _shares(in_second: np.ndarray, in_both: np.ndarray, second: np.ndarray, both: np.ndarray):
    """Start and width of the share that holds each id."""
    start = np.where(in_second, np.uint64(0), np.where(in_both, second, both))
    return start, np.where(in_second, second, np.where(in_both, both, np.uint64(4096))) - start


def encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes ``ids`` (steps, blocks); gives 32-bit words (words, blocks) and how many of them each block uses."""
    steps, blocks = ids.shape
    model = IdModel(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, used = np.zeros((steps + 2, blocks), np.uint32), np.zeros(blocks, np.int64)
    for step, own in enumerate(ids):
        if step % GROUP_STEPS == 0 and step:
            model.count_groups(ids[step - GROUP_STEPS : step])
        guesses, second, both = model.predict()
        in_one, in_two = guesses == own
        start, width = _shares(in_two, in_one, second, both)
        part = span >> np.uint64(12)
        moved, span = low + start * part, width * part
        rest = np.flatnonzero(~(in_one | in_two))
        group = GROUP_OF[own[rest]]
        part, first = span[rest] >> np.uint64(10), model.bounds[rest, group]
        fine = (model.bounds[rest, group + 1] - first) * part >> GROUP_BITS[group]
        moved[rest] += first * part + (own[rest].astype(np.uint64) - GROUP_FIRST[group]) * fine
        span[rest] = fine
        carried = np.flatnonzero(moved < low)
        row = used[carried] - 1
        while len(carried):
            words[row, carried] += np.uint32(1)
            over = words[row, carried] == 0
            carried, row = carried[over], row[over] - 1
        low = moved
        short = np.flatnonzero(span < 2**32)
        words[used[short], short] = low[short] >> WORD
        used[short] += 1
        low[short] <<= WORD
        span[short] <<= WORD
        model.learn(own)
    lanes = np.arange(blocks)
    words[used, lanes], words[used + 1, lanes] = low >> WORD, low & np.uint64(2**32 - 1)
    return words, used + 2


def decode_blocks(words: np.ndarray, steps: int) -> np.ndarray:
    """The ids (steps, blocks) that ``encode_blocks`` has coded; ``words`` has two rows more than there are steps."""
    blocks = words.shape[1]
    model = IdModel(blocks)
    code = words[0].astype(np.uint64) << WORD | words[1]
    span, used = np.full(blocks, 2**64 - 1, np.uint64), np.full(blocks, 2)
    ids = np.zeros((steps, blocks), np.int32)
    for step in range(steps):
        if step % GROUP_STEPS == 0 and step:
            model.count_groups(ids[step - GROUP_STEPS : step])
        guesses, second, both = model.predict()
        part = span >> np.uint64(12)
        in_two, in_both = code < second * part, code < both * part
        start, width = _shares(in_two, in_both, second, both)
        code -= start * part
        span = width * part
        own = np.where(in_two, guesses[1], guesses[0])
        rest = np.flatnonzero(~in_both)
        left, part = code[rest], span[rest] >> np.uint64(10)
        unit = np.minimum(left // part, np.uint64(GROUP_UNITS - 1))
        group = (model.bounds[rest, 1:] <= unit[:, None]).sum(axis=1)
        first = model.bounds[rest, group]
        fine = (model.bounds[rest, group + 1] - first) * part >> GROUP_BITS[group]
        left -= first * part
        # Only damaged words can point behind the end of a group.
        inside = np.minimum(left // fine, (np.uint64(1) << GROUP_BITS[group]) - np.uint64(1))
        code[rest], span[rest] = left - inside * fine, fine
        own[rest] = GROUP_FIRST[group] + inside
        short = np.flatnonzero(span < 2**32)
        code[short] = code[short] << WORD | words[used[short], short]
        used[short] += 1
        span[short] <<= WORD
        model.learn(own)
        ids[step] = own
    return ids


def pack(ids: np.ndarray) -> bytes:
    """A frame: magic, counts of ids and blocks, then words and checksum of each block, then the blocks."""
    length = min(BLOCK_IDS, max(1, len(ids)))
    blocks = -(-len(ids) // length)
    padded = np.zeros(blocks * length, np.int32)
    padded[: len(ids)] = ids
    padded = padded.reshape(blocks, length)
    words, sizes = encode_blocks(np.ascontiguousarray(padded.T))
    sums = [zlib.crc32(row.astype("<u4").tobytes()) for row in padded]
    head = np.array([len(ids), length, blocks, *sizes, *sums], "<u4").tobytes()
    return MAGIC + head + b"".join(row[:size].astype("<u4").tobytes() for row, size in zip(words.T, sizes, strict=True))


def unpack(frame: bytes) -> np.ndarray:
    """The ids of a frame; fails where a block does not match its checksum."""
    if frame[:4] != MAGIC:
        raise ValueError("not a frame of token ids")
    count, length, blocks = np.frombuffer(frame, "<u4", 3, 4).tolist()
    sizes, sums = np.frombuffer(frame, "<u4", 2 * blocks, 16).reshape(2, blocks).tolist()
    words = np.zeros((blocks, length + 2), np.uint32)
    at = 16 + 8 * blocks
    for row, size in zip(words, sizes, strict=True):
        row[:size] = np.frombuffer(frame, "<u4", size, at)
        at += 4 * size
    ids = np.ascontiguousarray(decode_blocks(np.ascontiguousarray(words.T), length).T)
    for row, (own, crc) in enumerate(zip(ids, sums, strict=True)):
        if zlib.crc32(own.astype("<u4").tobytes()) != crc:
            raise ValueError(f"block {row} is damaged")
    return ids.ravel()[:count]


class WordIds:
    """Ids of texts whose tokenizer never joins over white space, nor letters with the marks after them.

    Each distinct piece of text is encoded once. New runs of letters go to the tokenizer as lines of many words, whose
    ids are told apart by the tokens that end a word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[n for token, n in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def _learn(self, lines: list[list[bytes]]) -> None:
        encoded = self.tokenizer.encode_batch_fast([b" ".join(line).decode() for line in lines], add_special_tokens=False)
        for line, found in zip(lines, encoded, strict=True):
            ids = np.array(found.ids, "<i4")
            ends = 4 * np.flatnonzero(self.ends_word[ids]) + 4 if len(line) > 1 else np.array([4 * len(ids)])
            raw = ids.tobytes()
            self.known.update(zip(line, (raw[a:b] for a, b in itertools.pairwise([0, *ends.tolist()])), strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        split = [PIECE.findall(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list(set(itertools.chain.from_iterable(split)) - self.known.keys())
        for at in range(0, len(new), NEW_WORDS):
            words, others = [], []
            for piece in new[at : at + NEW_WORDS]:
                (words if piece.isalpha() or LETTERS.fullmatch(piece) else others).append(piece)
            self._learn([words[i : i + LINE_WORDS] for i in range(0, len(words), LINE_WORDS)] + [[piece] for piece in others])
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text: str = "text", doc_id: str = "doc_id"
) -> None:
    """Write the ids of all documents to a new folder, in ascending order of their ids, each with an end id.

    The tokenizer must split at white space and drop it. Null and empty texts have the end id alone;
    repeated rows are written each time, rows without id come first. An empty table gives no frames.
    """

    def frames(stream):
        own, part, number = word_ids(tokenizer_path), TaskContext.get().partitionId(), itertools.count()
        end, held, names, size = array("i", [end_id]).tobytes(), [], [], 0

        def frame():
            payload = pack(np.frombuffer(b"".join(held), "<i4"))
            row = [part], [next(number)], [names], [[len(h) // 4 for h in held]], [payload]
            kinds = pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()
            arrays = [pa.array(v, k) for v, k in zip(row, kinds, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, ["part", "frame", "doc_ids", "sizes", "payload"])

        for batch in stream:
            data, offsets = utf8_bytes(batch.column(1))
            all_names = batch.column(0).to_pylist()
            for first, last in slices(offsets, SLICE_BYTES):
                texts = [data[a:b].tobytes() for a, b in itertools.pairwise(offsets[first : last + 1].tolist())]
                for name, ids in zip(all_names[first:last], own.encode(texts), strict=True):
                    held.append(ids + end)
                    names.append(name)
                    size += len(held[-1]) // 4
                    if size >= FRAME_IDS:
                        yield frame()
                        held, names, size = [], [], 0
        if held:
            yield frame()

    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(frames, FRAMES).write.parquet(path)


def read_token_files(frames: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``token_ids`` of every written document."""
    per_frame = frames.select("part", "frame", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n"))
    parts = per_frame.groupBy("part").agg(F.sum("n").alias("n"))
    # One row per written partition, so the running sum over them is short.
    before_part = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", before_part.alias("before_part"))
    in_part = Window.partitionBy("part").orderBy("frame").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_frame.withColumn("in_part", F.coalesce(F.sum("n").over(in_part), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "frame", (F.col("before_part") + F.col("in_part")).alias("start"))

    def documents(stream):
        for batch in stream:
            for row in range(len(batch)):
                start, names, sizes, payload = (batch.column(c)[row] for c in range(4))
                sizes = sizes.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(unpack(payload.as_py()).astype(np.int32)))
                begin = pa.array(ends[:-1].astype(np.int64) + start.as_py())
                yield pa.RecordBatch.from_arrays([names.values, begin, ids], ["doc_id", "start", "token_ids"])

    rows = frames.join(starts, ["part", "frame"]).select("start", "doc_ids", "sizes", "payload")
    return rows.mapInArrow(documents, "doc_id bigint, start bigint, token_ids array<int>")


def id_checksums(token_ids: F.Column) -> F.Column:
    """The CRC-32 of an array of ids as little-endian 32-bit integers."""

    def crc(lists: pa.Array) -> pa.Array:
        return pa.array([zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in lists], pa.int64())

    crc.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(crc, "bigint")(token_ids)
