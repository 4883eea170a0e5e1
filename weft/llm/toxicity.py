"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled. Every sentence gets a score from its words, and a document is clean
only if all its sentences are: the scores combine by noisy-or, next to a small chance that a document is
toxic for no reason seen in its words. The weights of the words are fitted through that combination, so
the model learns from document labels which sentences offend.

Words are known by a hash. Before the fit, words that occur about as often in toxic as in other
documents are set aside (chi-squared), which leaves few weights to learn.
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
from weft.session import Stager

BUCKETS = 2**20
#: Labelled documents to learn from, at most.
SAMPLE_DOCUMENTS = 20_000
#: Words must differ this much between the classes, and occur in so many documents, to get a weight.
LEAST_CHI, LEAST_DOCUMENTS = 20.0, 5
STEPS, RATE, SHRINK = 300, 0.1, 1e-3
#: Sentences scored at least so high are reported as offending.
OFFENDING = 0.5
SLICE_BYTES = 500_000

_LETTERS = np.zeros(256, np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[0x80:] = 1
_STOPS = np.zeros(256, bool)
_STOPS[list(b".!?\n")] = True


@functools.lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64 and of its inverse."""
    base = 0x9E3779B97F4A7C15
    up = np.full(length, base, np.uint64)
    down = np.full(length, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash bucket of every word, a run of letters within one text. The bytes are lower-cased."""
    length = 1 << max(4, int(len(data)).bit_length())
    up, down = _powers(length)
    letter = np.zeros(len(data) + 2, np.int8)
    letter[1:-1] = _LETTERS[data]
    change = np.diff(letter)
    edge = offsets[1:-1]
    joined = np.unique(edge[(edge > 0) & (edge < len(data))])
    joined = joined[(letter[joined] == 1) & (letter[joined + 1] == 1)]
    start = np.union1d(np.flatnonzero(change == 1), joined)
    end = np.union1d(np.flatnonzero(change == -1), joined)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * up[: len(data)], out=sums[1:])
    mixed = (sums[end] - sums[start]) * down[start]
    mixed ^= mixed >> np.uint64(32)
    return start, (mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(44)).astype(np.int64)


def sentences_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The starts of all sentences; they end at a full stop, ``!``, ``?``, line break or the text's end."""
    return np.union1d(np.flatnonzero(_STOPS[data]) + 1, offsets[:-1])


class ToxicityModel:
    """Weights per word bucket, and the chance of a label that no word explains as a log-sum term."""

    def __init__(self, weights: np.ndarray, bias: float, unexplained: float):
        self.weights, self.bias, self.unexplained = weights, bias, unexplained

    def score(self, data: np.ndarray, offsets: np.ndarray):
        """Document scores, and start, end and score of the sentences that have a weighted word."""
        start, bucket = words_of(data, offsets)
        known = np.flatnonzero(self.weights[bucket])
        begins = sentences_of(data, offsets)
        sentence = np.searchsorted(begins, start[known], side="right") - 1
        used, place = np.unique(sentence, return_inverse=True)
        z = np.bincount(place, weights=self.weights[bucket[known]], minlength=len(used)) + self.bias
        doc = np.searchsorted(offsets, begins[used], side="right") - 1
        clean = np.bincount(doc, weights=np.logaddexp(0, z), minlength=len(offsets) - 1)
        ends = np.append(begins, offsets[-1])[used + 1]
        return -np.expm1(-(clean + self.unexplained)), doc, begins[used], ends, 1 / (1 + np.exp(-z))


def fit_weights(
    toxic: np.ndarray, doc: np.ndarray, sentence: np.ndarray, bucket: np.ndarray, chosen: np.ndarray
) -> ToxicityModel:
    """Fit to the occurrences of the chosen words, each with its document, sentence and bucket.

    Sentences are numbered over all documents; ``chosen`` has the sorted buckets that get a weight.
    """
    weights = np.zeros(BUCKETS, np.float32)
    if not len(chosen):
        return ToxicityModel(weights, 0.0, float(-np.log1p(-(toxic.sum() + 0.5) / (len(toxic) + 1))))
    x, (used, place) = np.searchsorted(chosen, bucket), np.unique(sentence, return_inverse=True)
    owner = np.zeros(len(used), np.int64)
    owner[place] = doc
    # The parameters: word weights, the bias of a sentence, the log of the unexplained term.
    theta = np.append(np.ones(len(chosen)), [-2.0, np.log(0.02)])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        z = np.bincount(place, weights=theta[x], minlength=len(used)) + theta[-2]
        rest = np.exp(theta[-1])
        total = np.bincount(owner, weights=np.logaddexp(0, z), minlength=len(toxic)) + rest
        slope = np.where(toxic == 1, -1 / np.expm1(np.clip(total, 1e-6, 50)), 1.0)
        by_sentence = slope[owner] / (1 + np.exp(-z))
        gradient = np.empty_like(theta)
        gradient[:-2] = np.bincount(x, weights=by_sentence[place], minlength=len(chosen))
        gradient[-2:] = by_sentence.sum(), slope.sum() * rest
        gradient = gradient / len(toxic) + SHRINK * np.append(theta[:-2], [0, 0]) / len(chosen)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta -= RATE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    weights[chosen] = theta[:-2]
    return ToxicityModel(weights, float(theta[-2]), float(np.exp(theta[-1])))


def _lower(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8_bytes(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")))


def _telling_words(rows: DataFrame) -> np.ndarray:
    """Sorted buckets of the words that occur clearly more often in toxic documents."""

    def count(stream):
        for batch in stream:
            data, offsets = _lower(batch.column(1))
            toxic = batch.column(0).to_numpy()
            for first, last in slices(offsets, SLICE_BYTES):
                own = offsets[first : last + 1] - offsets[first]
                start, bucket = words_of(data[offsets[first] : offsets[last]], own)
                doc = np.searchsorted(own, start, side="right") - 1
                # Each word counts once in a document; bucket -1 counts the documents.
                pairs = np.unique(doc * BUCKETS + bucket)
                bad = toxic[first + pairs // BUCKETS]
                values, place = np.unique(pairs % BUCKETS, return_inverse=True)
                columns = np.append(values, -1), np.append(np.bincount(place), last - first)
                bad = np.append(np.bincount(place, weights=bad, minlength=len(values)), toxic[first:last].sum())
                arrays = [pa.array(c.astype(np.int64)) for c in (*columns, bad)]
                yield pa.RecordBatch.from_arrays(arrays, ["bucket", "seen", "bad"])

    counts = rows.mapInArrow(count, "bucket bigint, seen bigint, bad bigint").groupBy("bucket")
    counts = Stager(rows.sparkSession)(counts.agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad")))
    documents = counts.where("bucket = -1").first()
    if documents is None:
        return np.zeros(0, np.int64)
    rate = (documents["bad"] + 0.5) / (documents["seen"] + 1)
    expected = F.col("seen") * rate
    telling = (F.col("bad") > expected) & (F.pow(F.col("bad") - expected, 2) >= LEAST_CHI * expected * (1 - rate))
    found = counts.where((F.col("bucket") >= 0) & (F.col("seen") >= LEAST_DOCUMENTS) & telling).select("bucket").collect()
    return np.array(sorted(r["bucket"] for r in found), np.int64)


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", toxic: str = "toxic") -> ToxicityModel:
    """Learn from documents with a label, at most about ``SAMPLE_DOCUMENTS`` of them.

    The sampled labels are few enough to send to every task, so the texts are not shuffled. Only the
    places of the words that tell toxic documents from others come to the driver, as numbers. Of several
    labels of one document the highest counts. Rows without id or label are left out.
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull())
    known = known.groupBy(F.col(doc_id).alias("__id")).agg((F.max(toxic) > 0).cast("int").alias("__toxic"))
    sample = F.broadcast(bounded_sample(known, SAMPLE_DOCUMENTS, "__id"))
    rows = docs.select(F.col(doc_id).alias("__id"), F.col(text).cast("string").alias("__text")).join(sample, "__id")
    rows = rows.select("__toxic", "__text")
    chosen = _telling_words(rows)

    def places(stream):
        for batch in stream:
            data, offsets = _lower(batch.column(1))
            for first, last in slices(offsets, SLICE_BYTES):
                own = offsets[first : last + 1] - offsets[first]
                part = data[offsets[first] : offsets[last]]
                start, bucket = words_of(part, own)
                kept = np.isin(bucket, chosen)
                start, bucket = start[kept], bucket[kept]
                sentence = np.searchsorted(sentences_of(part, own), start, side="right")
                ends = pa.array(np.searchsorted(start, own), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int32))) for v in (sentence, bucket)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], *lists], ["toxic", "sentence", "bucket"])

    table = rows.mapInArrow(places, "toxic int, sentence array<int>, bucket array<int>").toArrow()
    labelled, sentence, bucket = (pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in table.columns)
    doc = np.repeat(np.arange(len(labelled)), pc.list_value_length(bucket).to_numpy(zero_copy_only=False))
    # Sentence numbers start anew in each slice; with the document they are unique.
    numbers = doc * 2**31 + sentence.flatten().to_numpy(zero_copy_only=False)
    places_ = bucket.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return fit_weights(labelled.to_numpy(zero_copy_only=False), doc, numbers, places_, chosen)


def score_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``toxicity``: ``score`` and the ``offending`` sentences with theirs.

    Null and empty texts get the score of a document in which nothing offends. A column of that name is
    replaced; all other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        data, offsets = _lower(texts)
        scores, found = [np.zeros(0)], [[] for _ in range(len(texts))]
        for first, last in slices(offsets, SLICE_BYTES):
            part = data[offsets[first] : offsets[last]]
            own, doc, begin, end, by_sentence = shared.value.score(part, offsets[first : last + 1] - offsets[first])
            scores.append(own)
            for i in np.flatnonzero(by_sentence >= OFFENDING):
                sentence = part[begin[i] : end[i]].tobytes().decode("utf-8", "replace").strip()
                found[first + doc[i]].append({"sentence": sentence, "score": float(by_sentence[i])})
        kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(found, kind)], ["score", "offending"])

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    kind = "score double, offending array<struct<sentence:string,score:double>>"
    return docs.withColumn("toxicity", F.arrow_udf(score, kind)(F.col(text).cast("string")))


def without_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that score below one half, with all their columns."""
    names = docs.columns
    scored = score_documents(docs.withColumn("__text", F.col(text)), fit(docs, labels, text, doc_id), "__text")
    return scored.where("toxicity.score < 0.5").select(*names)
