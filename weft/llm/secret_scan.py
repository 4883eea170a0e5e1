"""Secrets in texts: known patterns, and strings too random to be words.

Known patterns are assignments to a password-like name, access keys and long hex strings. Every other
long run of token characters goes through a battery of tests. Its encoding, the smallest alphabet that
holds it, sets the expectations. Chi-squared compares the use of the alphabet with that of written
words, a runs test the changes between digits, small and capital letters, and a serial-correlation test
the likeness of neighbours. Their combined p-value says how likely a word-like string looks so random.

Short strings are many and say little, long ones are few and say much. So the share of false findings
is controlled within bands of length (Benjamini-Hochberg), on counts over the whole table.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.arrow_text import utf8_bytes

ASSIGN = re.compile(
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Least lengths of an assigned value, an access key, a hex string and a tested string.
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX, LEAST_TOKEN = 6, 20, 24, 20
KINDS = ("assign", "access", "hex", "random")
SPANS = "array<struct<kind:string,start:int,end:int>>"
REDACTED = "[secret]"

#: Alphabets from small to large, each with the chance that two letters of a written word in it agree.
ENCODINGS = (
    ("digits", "0123456789", 0.2),
    ("hex", "0123456789abcdef", 0.15),
    ("capital hex", "0123456789ABCDEF", 0.15),
    ("letters", "abcdefghijklmnopqrstuvwxyz", 0.065),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.065),
    ("small alphanumeric", "abcdefghijklmnopqrstuvwxyz0123456789", 0.065),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=", 0.06),
)
#: In words and numbers, the share of neighbours of different classes and the correlation of neighbours.
CLASS_CHANGES, CORRELATION = 0.12, 0.35
#: Length bands begin at these lengths; p-values are counted by their negative decimal logarithm.
BANDS = (20, 24, 32, 40, 64, 128)
LOG_BINS = 40
FALSE_SHARE = 0.001


def encoding_of(token: str) -> tuple[str, str, float]:
    used = set(token)
    return next((e for e in ENCODINGS if used <= set(e[1])), ENCODINGS[-1])


def log_p(token: str) -> float:
    """Negative decimal logarithm of the chance that words or numbers look as random as ``token``."""
    _, alphabet, agree = encoding_of(token)
    codes = np.array([alphabet.find(c) for c in token])
    n, k = len(codes), len(alphabet)
    counts = np.bincount(codes, minlength=k)
    chi = k / n * float((counts * counts).sum()) - n
    beyond = n * (k * agree - 1)
    uniform = (chi - (k - 1 + beyond)) / math.sqrt(2 * (k - 1) + 4 * beyond)
    classes = np.array([0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in token])
    changes = int((np.diff(classes) != 0).sum())
    runs = ((n - 1) * CLASS_CHANGES - changes) / math.sqrt((n - 1) * CLASS_CHANGES * (1 - CLASS_CHANGES))
    centred = codes - codes.mean()
    spread = float((centred * centred).sum())
    serial = abs(float((centred[:-1] * centred[1:]).sum()) / spread) if spread else 1.0
    z = (uniform + runs + (serial - CORRELATION) * math.sqrt(n)) / math.sqrt(3)
    return min(float(LOG_BINS - 1), -math.log10(max(1e-300, 0.5 * math.erfc(-z / math.sqrt(2)))))


def band(length: int) -> int:
    return int(np.searchsorted(BANDS, length, side="right")) - 1


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the known patterns, without overlaps within a kind."""
    out = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    out += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    return out + [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]


_TOKEN_BYTES = np.zeros(256, bool)
_TOKEN_BYTES[list(ENCODINGS[-1][1].encode())] = True
_SIGNS = np.zeros(256, bool)
_SIGNS[list(b":=")] = True
_BEFORE_SIGN = np.zeros(256, bool)
_BEFORE_SIGN[list(b" \"'dDtTnNyY")] = True


def suspects(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Texts that may hold a span: those with a long run of token characters or a sign after a name."""
    edges = np.concatenate([[-1], np.flatnonzero(~_TOKEN_BYTES[data]), [len(data)]])
    long_runs = np.flatnonzero(np.diff(edges) > LEAST_TOKEN)
    signs = np.flatnonzero(_SIGNS[data])
    signs = signs[(signs > 0) & _BEFORE_SIGN[data[np.maximum(signs - 1, 0)]]]
    # A run may go on through several texts; each of them is looked at.
    begin = np.concatenate([edges[long_runs] + 1, signs])
    end = np.concatenate([edges[long_runs + 1] - 1, signs])
    marks = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(marks, np.searchsorted(offsets, begin, side="right") - 1, 1)
    np.add.at(marks, np.searchsorted(offsets, end, side="right"), -1)
    return np.flatnonzero(np.cumsum(marks)[: len(offsets) - 1] > 0)


def scan(text: str, least: list[float] | None) -> list[tuple[int, int, int]]:
    """All spans of a text; ``least`` has the p-value logarithm that a finding needs in each band."""
    out = known_spans(text)
    if least is not None:
        for m in TOKEN.finditer(text):
            inside = any(start <= m.start() and m.end() <= end for start, _, end in out)
            if not inside and log_p(m[0]) >= least[band(m.end() - m.start())]:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def fit_limits(docs: DataFrame, text: str = "text") -> list[float]:
    """The least p-value logarithm of a finding in each length band, from the counts of all strings.

    The driver receives one number per band and logarithm.
    """

    def count(stream):
        sums = np.zeros((len(BANDS), LOG_BINS), np.int64)
        for batch in stream:
            for i in suspects(*utf8_bytes(batch.column(0))):
                for token in TOKEN.findall(batch.column(0)[i].as_py() or ""):
                    sums[band(len(token)), int(log_p(token))] += 1
        at = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(sums[at])], ["band", "bin", "n"])

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "band long, bin long, n long")
    sums = np.zeros((len(BANDS), LOG_BINS))
    for row in counted.groupBy("band", "bin").agg(F.sum("n").alias("n")).collect():
        sums[row["band"], row["bin"]] = row["n"]
    return [false_discovery_limit(row) for row in sums]


def false_discovery_limit(counts: np.ndarray) -> float:
    """Benjamini-Hochberg on binned p-values: the first logarithm whose findings keep the false share."""
    found = np.cumsum(counts[::-1])[::-1]
    for log, n in enumerate(found):
        if n and counts.sum() * 10.0**-log <= FALSE_SHARE * n:
            return float(log)
    return math.inf


def _spans_of(least: list[float]):
    def spans(texts: pa.Array) -> pa.Array:
        held = {}
        for i in suspects(*utf8_bytes(texts)):
            held[int(i)] = [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in scan(texts[int(i)].as_py() or "", least)]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([held.get(i, []) for i in range(len(texts))], kind)

    spans.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(spans, SPANS)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``spans``: kind, start and end (exclusive, code points) of every secret.

    Spans are sorted by start, then by kind in the order of ``KINDS``. Null and empty texts have none.
    A column named ``spans`` is replaced; all other columns and repeated rows stay.
    """
    return docs.withColumn("spans", _spans_of(fit_limits(docs, text))(F.col(text).cast("string")))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; null texts stay null."""
    least = fit_limits(docs, text)

    def redact(texts: pa.Array) -> pa.Array:
        # Only texts with a secret are built anew; the others stay in their Arrow buffer.
        changed, new = np.zeros(len(texts), bool), []
        for i in suspects(*utf8_bytes(texts)):
            whole, parts, done = texts[int(i)].as_py() or "", [], 0
            for start, _, end in scan(whole, least):
                if start >= done:
                    parts += [whole[done:start], REDACTED]
                done = max(done, end)
            if parts:
                changed[i] = True
                new.append("".join([*parts, whole[done:]]))
        return pc.replace_with_mask(texts, pa.array(changed), pa.array(new, texts.type))

    redact.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn(text, F.arrow_udf(redact, "string")(F.col(text).cast("string")))
