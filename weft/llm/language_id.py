"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are read as lower-case letters, with everything else as a space. Bigrams and trigrams of these
characters are hashed into a fixed number of buckets. The log-probabilities of all buckets and
languages form one small matrix that every task receives, and texts are scored in batches.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.arrow_text import slices, utf8_bytes
from weft.llm.learning_rows import bounded_sample

BUCKETS = 2**15
#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 40_000
#: Tasks that count the n-grams of these documents; each sends up to one row per language and bucket.
COUNTING_TASKS = 16
SLICE_BYTES = 500_000
UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it isn't a letter."""
    codes = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            codes[point] = ord(letter.lower()[0])
    return codes


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every n-gram, sorted by text, and whether each text has a letter."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data, _ = utf8_bytes(texts)
    sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    # One space between texts keeps their n-grams apart.
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)
    codes = np.zeros(len(points) + len(sizes) + 1, np.uint32)
    codes[np.arange(len(points)) + np.repeat(np.arange(len(sizes)), sizes)] = letter_codes()[points]
    letters = np.bincount(owner[np.flatnonzero(codes[:-1])], minlength=len(sizes)) > 0
    one, two = codes[:-1], codes[1:]
    three = np.append(codes[2:], np.uint32(0))
    at2 = np.flatnonzero((one != 0) | (two != 0))
    pair = one * np.uint32(0x9E3779B1) ^ two * np.uint32(0x85EBCA77)
    at3 = np.flatnonzero(two)  # a trigram has a letter in the middle
    triple = (pair[at3] ^ (pair[at3] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + three[at3] * np.uint32(0x27D4EB2F)
    mixed = np.concatenate([pair[at2], triple])
    mixed ^= mixed >> np.uint32(16)
    buckets = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - 15)
    return np.concatenate([owner[at2], owner[at3]]), buckets.astype(np.int64), letters


class LanguageModel:
    """Languages and the log-probability of each bucket in them, with the log-share of each language."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        self.log = np.log((counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)).astype(np.float32)
        self.prior = np.log((documents + 1) / (documents.sum() + len(documents)))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language's number, its probability, and whether the text has a letter."""
        owner, buckets, letters = grams(texts)
        sums = np.stack([np.bincount(owner, weights=row[buckets], minlength=len(texts)) for row in self.log], axis=1)
        sums = sums + self.prior
        sums -= sums.max(axis=1, keepdims=True)
        share = np.exp(sums)
        return sums.argmax(axis=1), 1 / share.sum(axis=1), letters


def fit(labelled: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id") -> LanguageModel:
    """Learn from rows with a language, at most about ``SAMPLE_DOCUMENTS`` of them.

    The driver receives one row per language and used bucket, however large the table is.
    """
    rows = bounded_sample(labelled.where(F.col(lang).isNotNull()), SAMPLE_DOCUMENTS, doc_id)

    def count(stream):
        sums: dict[str, np.ndarray] = {}
        for batch in stream:
            _, offsets = utf8_bytes(batch.column(1))
            for first, last in slices(offsets, SLICE_BYTES):
                names = np.array(batch.column(0)[first:last].to_pylist(), object)
                owner, buckets, letters = grams(batch.column(1)[first:last])
                for name in set(names):
                    mine = names == name
                    held = sums.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    held[:BUCKETS] += np.bincount(buckets[mine[owner]], minlength=BUCKETS)
                    held[BUCKETS] += int((mine & letters).sum())
        for name, held in sums.items():
            at = np.flatnonzero(held)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(held[at])], ["lang", "bucket", "n"]
            )

    few = rows.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    few = few.repartition(COUNTING_TASKS)  # the sample only: all tasks scan the table
    parts = few.mapInArrow(count, "lang string, bucket long, n long")
    table = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS + 1))
    counts[table["lang"].map({name: i for i, name in enumerate(languages)}), table["bucket"]] = table["n"]
    return LanguageModel(languages, counts[:, :BUCKETS], counts[:, BUCKETS])


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``language``: ``lang_pred`` and ``score``, its probability.

    Texts that are null or have no letter, and all texts where nothing was learned, get ``und`` and 0.
    A column of that name is replaced; all other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(texts: pa.Array) -> pa.Array:
        own = shared.value
        names, scores = [], []
        _, offsets = utf8_bytes(texts)
        for first, last in slices(offsets, SLICE_BYTES):
            if not own.languages:
                names += [UNKNOWN] * (last - first)
                scores.append(np.zeros(last - first))
                continue
            best, score, letters = own.score(texts[first:last])
            names += [own.languages[b] if has else UNKNOWN for b, has in zip(best, letters, strict=True)]
            scores.append(np.where(letters, score, 0.0))
        score = pa.array(np.concatenate(scores) if scores else np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), score], ["lang_pred", "score"])

    label.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn("language", F.arrow_udf(label, "lang_pred string, score double")(F.col(text).cast("string")))
