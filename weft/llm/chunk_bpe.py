"""BPE encoding and decoding that reuses content-defined chunks.

A rolling hash over the last eight bytes picks chunk ends, so a passage that several documents share
falls into the same chunks in each of them, whatever stands before it. A task encodes and decodes
each distinct chunk once and keeps it for later documents. Inside a new chunk the same is done with
its words. Chunk joins are then checked by encoding the words beside them together; while the ids
differ from those of the parts, the two chunks are merged and encoded anew.

The reuse is per worker process: sharing chunks between machines would send the whole text through a
shuffle, which costs more than encoding it.
"""

from __future__ import annotations

import functools
import itertools
import json
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.arrow_text import list_column, slices, utf8_bytes

#: Bytes that never occur in UTF-8 mark the ends of words and of chunks.
WORD_END, CHUNK_END = b"\xff", b"\xfe"
#: One in so many word ends also ends a chunk.
WORDS_PER_CHUNK = 256
#: Entries kept per worker process; a full cache starts anew.
KEPT_WORDS, KEPT_CHUNK_BYTES = 600_000, 48_000_000
SLICE_BYTES = 1_000_000
#: The split pattern of byte-level BPE vocabularies, as the rank encoder takes it.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, with its byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def mark_cuts(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A copy of the UTF-8 texts with the spaces that may end a word replaced by word or chunk ends.

    Such a space stands between two characters of one text that are surely not white space. There,
    byte-level BPE always starts a new word, so the parts can be encoded apart.
    """
    out = data.copy()
    at = np.flatnonzero(data == 0x20)
    at = at[(at > 1) & (at < len(data) - 1)]
    before, lead, after = data[at - 1], data[at - 2], data[at + 1]
    # Latin letters with accents have the lead byte C3; the white space beyond ASCII has C2, E1, E2 or E3.
    solid = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead == 0xC3))
    solid &= ((after > 0x20) & (after < 0x7F)) | (after == 0xC3)
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    at = at[solid & ~edge[at] & ~edge[at + 1]]
    out[at] = WORD_END[0]
    at = at[at >= 8]
    rolling = np.zeros(len(at), np.uint64)
    for back in range(1, 9):
        rolling = rolling * np.uint64(0x100000001B3) + data[at - back]
    rolling ^= rolling >> np.uint64(29)
    out[at[rolling * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32) < np.uint64(2**32 // WORDS_PER_CHUNK)]] = CHUNK_END[0]
    return out


class ChunkCodec:
    """Encodes and decodes whole texts with one tokenizer file, keeping what it has encoded before."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        spec = json.loads(self.tokenizer.to_str())
        self.added = [t["content"].encode() for t in spec["added_tokens"]]
        self.ranks = self._ranks(spec)
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0
        symbols = byte_symbols()
        tokens = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        pieces = [bytes(symbols[c] for c in t) if all(c in symbols for c in t) else t.encode() for t in tokens]
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_ends = np.cumsum([0, *map(len, pieces)])

    def _ranks(self, spec: dict):
        """A faster encoder of the same ids, where merges come in the order of their ids; else None."""
        import tiktoken

        vocab, split = spec["model"]["vocab"], spec["pre_tokenizer"] or {}
        merged = [vocab.get("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in spec["model"]["merges"]]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
        if not plain or spec["normalizer"] or None in merged or merged != sorted(set(merged)):
            return None
        symbols, added = byte_symbols(), {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in added}
        return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: bytes) -> bytes:
        """The ids of a text without reuse, as little-endian 32-bit integers."""
        if self.ranks:
            return array("i", self.ranks.encode_ordinary(text.decode())).tobytes()
        return self.whole(text)

    def whole(self, text: bytes) -> bytes:
        return array("i", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that the ids stand for, and where in them each id begins, with the end."""
        begin, size = self.piece_ends[ids], self.piece_ends[ids + 1] - self.piece_ends[ids]
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(size, out=ends[1:])
        at = np.arange(ends[-1])
        at += np.repeat(begin - ends[:-1], size)
        return self.piece_bytes[at], ends

    def _chunk(self, chunk: bytes, first: bool) -> bytes:
        """The ids of a marked chunk; all but a text's first chunk follow a space."""
        key = chunk if not first else WORD_END + chunk
        found = self.chunks.get(key)
        if found is not None:
            return found
        words, known = chunk.split(WORD_END), self.words
        ids = self.ids(words.pop(0)) if first else b""
        try:
            ids += b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > KEPT_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.ids(b" " + word)
            ids += b"".join(map(known.__getitem__, words))
        if self.chunk_bytes > KEPT_CHUNK_BYTES:
            self.chunks.clear()
            self.chunk_bytes = 0
        self.chunks[key] = ids
        self.chunk_bytes += len(chunk) + len(ids) + 200
        return ids

    def _agree(self, left: bytes, right: bytes, first: bool) -> bool:
        """Whether the words beside a join have the same ids together as apart."""
        before = left.rsplit(WORD_END, 1)
        start = b"" if first and len(before) == 1 else b" "
        a, b = start + before[-1], b" " + right.split(WORD_END, 1)[0]
        return self.ids(a + b) == self.ids(a) + self.ids(b)

    def encode(self, marked: bytes) -> bytes:
        """The ids of one text with marked cuts."""
        if not marked:
            return b""
        if any(a in marked for a in self.added):  # added tokens take precedence over words
            return self.whole(marked.replace(CHUNK_END, b" ").replace(WORD_END, b" "))
        chunks = marked.split(CHUNK_END)
        out = [self._chunk(chunks[0], True)]
        left, begin = chunks[0], True
        for right in chunks[1:]:
            if self._agree(left, right, begin):
                out.append(self._chunk(right, False))
                left, begin = right, False
            else:
                left = left + b" " + right
                out[-1] = self.ids((b"" if begin else b" ") + left.replace(WORD_END, b" "))
        return b"".join(out)


@functools.lru_cache(maxsize=2)
def codec(path: str) -> ChunkCodec:
    return ChunkCodec(path)


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The id column, ``token_ids`` (array of int) and ``decoded`` (their text) of every row.

    Ids equal those of the tokenizer file's own library without special tokens added. A null or empty text
    has no ids and decodes to the empty text. Repeated rows stay; other columns are left out. The
    tokenizer file must lie at the same path on every machine.
    """

    def batches(stream):
        own = codec(tokenizer_path)
        for batch in stream:
            data, offsets = utf8_bytes(batch.column(1))
            for first, last in slices(offsets, SLICE_BYTES):
                ends = offsets[first : last + 1] - offsets[first]
                marked = mark_cuts(data[offsets[first] : offsets[last]], ends).tobytes()
                ids = list_column([own.encode(marked[a:b]) for a, b in itertools.pairwise(ends.tolist())], pa.int32())
                decoded, at = own.decode(ids.values.to_numpy())
                text_ends = at[ids.offsets.to_numpy()].astype(np.int32)
                texts = pa.StringArray.from_buffers(last - first, pa.py_buffer(text_ends), pa.py_buffer(decoded))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], ids, texts], [id_column, "token_ids", "decoded"]
                )

    rows = docs.select(F.col(id_column), F.col(text).cast("string"))
    added = T.StructType.fromDDL("token_ids array<int>, decoded string")
    return rows.mapInArrow(batches, T.StructType(rows.schema.fields[:1] + added.fields))
