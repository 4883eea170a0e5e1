"""Personal data in texts: known patterns, and the terms that give away whom they belong to.

E-mail addresses, IP addresses, card and phone numbers are found by their form. A name or an account that keeps
turning up beside one of them discloses it even where the address itself is missing. How much a term discloses is
estimated from the whole corpus: the pointwise mutual information of term and address, as a share of the information
in the address itself. It is 1 if every text with the term has the address too. Terms above a first threshold
are replaced by something general, those above a second one are removed.

Copies of a text are no new evidence. Min-hashes of the texts tell copies from different texts.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.session import Stager

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: A match can only begin where a run of digits does, which spares long runs a search from every digit.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")
MAY_HOLD = "[0-9@]"

#: Base kinds, then terms to remove and terms to generalise.
KINDS = ("email", "ip", "card", "phone", "reveals", "hints")
BASE = 4
SPANS = "array<struct<order:int,start:int,end:int>>"

TERM = re.compile(r"\w{2,}")
#: Words on each side of an address that count as beside it.
BESIDE = 8
#: Different texts that must show a term beside an address, and their least share of all texts that do.
LEAST_TEXTS, LEAST_DIFFERENT = 3, 0.5
GENERALISE, REMOVE = 0.8, 0.9
#: Terms that one pass over the texts looks for.
BLOCK_TERMS = 200_000


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the known patterns in this order, without overlaps within a kind."""
    out, done = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            out.append((0, start, m.end()))
            done = m.end()
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            out.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() and 16 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            out.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((3, m.start(), m.end()))
    return out


def terms_of(text: str, base: list[tuple[int, int, int]]) -> list[tuple[str, int, int]]:
    """Lower-cased words outside the known patterns, with start and end."""
    covered = sorted((start, end) for _, start, end in base)
    out, at = [], 0
    for m in TERM.finditer(text):
        while at < len(covered) and covered[at][1] <= m.start():
            at += 1
        if at == len(covered) or m.end() <= covered[at][0]:
            out.append((m[0].lower(), m.start(), m.end()))
    return out


def with_pairs(text: str, terms: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """The terms, and each two of them with only white space between."""
    before = None
    for term in terms:
        yield term
        if before and text[before[2] : term[1]].isspace():
            yield f"{before[0]} {term[0]}", before[1], term[2]
        before = term


def sketch(terms: list[tuple[str, int, int]]) -> list[int]:
    """Three min-hashes of the word pairs of a text."""
    words = np.array([zlib.crc32(t.encode()) for t, _, _ in terms] or [0], np.uint64)
    pairs = words * np.uint64(0x9E3779B97F4A7C15) + np.roll(words, 1)
    return [int(((pairs ^ (pairs >> np.uint64(29))) * np.uint64(odd)).min() >> np.uint64(1)) for odd in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def evidence(text: str) -> Iterator[tuple[int, str, int, int, int]]:
    """Each address of a text (hashed) with the empty term and with every term beside it, and the text's min-hashes."""
    base = base_spans(text)
    if not base:
        return
    terms = terms_of(text, base)
    hashes, starts, seen = sketch(terms), [start for _, start, _ in terms], set()
    for kind, start, end in base:
        value = text[start:end].lower() if kind == 0 else text[start:end] if kind == 1 else NOT_DIGIT.sub("", text[start:end])
        address, at = xxhash.xxh64_intdigest(f"{kind}:{value}") - 2**63, bisect.bisect(starts, start)
        for term, _, _ in [("", 0, 0), *with_pairs(text, terms[max(0, at - BESIDE) : at + BESIDE])]:
            if (address, term) not in seen:
                seen.add((address, term))
                yield address, term, *hashes


class Terms:
    """A bounded block of terms to look for, each with a number."""

    def __init__(self, numbers: dict[str, int]):
        self.numbers = numbers
        self.first = {term.split(" ")[0] for term in numbers}

    def find(self, text: str) -> Iterator[tuple[int, str, int, int]]:
        """(number, term, start, end) of every place."""
        if self.first.isdisjoint(map(str.lower, set(TERM.findall(text)))):
            return
        for term, start, end in with_pairs(text, terms_of(text, base_spans(text))):
            if (number := self.numbers.get(term)) is not None:
                yield number, term, start, end


def term_blocks(rows: DataFrame) -> Iterator[Terms]:
    """The rows (term, number) in blocks of ``BLOCK_TERMS``, read one partition at a time."""
    block: dict[str, int] = {}
    for term, number in rows.toLocalIterator():
        block[term] = number
        if len(block) == BLOCK_TERMS:
            yield Terms(block)
            block = {}
    if block:
        yield Terms(block)


def texts_with(docs: DataFrame, terms: Terms) -> DataFrame:
    """``term`` and ``texts``, the number of texts that have it, as partial counts."""

    def count(stream):
        counts: Counter = Counter()
        for batch in stream:
            for text in batch.column(0):
                counts.update({term for _, term, _, _ in terms.find(text.as_py() or "")})
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], ["term", "texts"])

    return docs.mapInArrow(count, "term string, texts bigint")


def disclosing_terms(docs: DataFrame, text: str = "text") -> DataFrame:
    """``term`` and ``share`` (0 to 1) of the information in an address that the term discloses, from ``GENERALISE`` on."""
    stage = Stager(docs.sparkSession)
    texts = docs.select(F.col(text).cast("string").alias("text")).where("text IS NOT NULL")

    def collect(stream):
        names = ["address", "term", "h0", "h1", "h2"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        for batch in stream:
            rows = [r for text in batch.column(0) for r in evidence(text.as_py())]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    beside = texts.where(F.col("text").rlike(MAY_HOLD)).mapInArrow(collect, "address bigint, term string, h0 bigint, h1 bigint, h2 bigint")
    different = F.least(*[F.approx_count_distinct(h) for h in ("h0", "h1", "h2")])
    counts = beside.groupBy("address", "term").agg(F.count("*").alias("both"), different.alias("different"))
    often = (F.col("different") >= LEAST_TEXTS) & (F.col("different") >= LEAST_DIFFERENT * F.col("both"))
    counts = stage(counts.where(often | (F.col("term") == "") & (F.col("both") >= LEAST_TEXTS)))
    pairs = counts.where("term != ''")
    totals = None
    for terms in term_blocks(pairs.select("term", F.lit(0)).distinct()):
        found = texts_with(texts, terms)
        totals = found if totals is None else totals.unionByName(found)
    if totals is None:
        return docs.sparkSession.createDataFrame([], "term string, share double")
    totals = totals.groupBy("term").agg(F.sum("texts").alias("texts"))
    alone = counts.where("term = ''").select("address", F.col("both").alias("with_address"))
    information = F.log(F.lit(float(texts.count())) / F.col("with_address"))
    share = F.when(information > 0, 1 + F.log(F.col("both") / F.col("texts")) / information)
    shares = pairs.join(totals, "term").join(alone, "address").groupBy("term").agg(F.max(share).alias("share"))
    return stage(shares.where(F.col("share") >= GENERALISE))


def _base_of(texts: pa.Array) -> pa.Array:
    held = pc.fill_null(pc.match_substring_regex(texts, MAY_HOLD), False).to_numpy(zero_copy_only=False)
    return _span_lists(len(texts), {i: base_spans(texts[int(i)].as_py()) for i in np.flatnonzero(held)})


def _span_lists(count: int, found: dict[int, list[tuple[int, int, int]]]) -> pa.Array:
    kind = pa.list_(pa.struct([("order", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("order", "start", "end"), s, strict=True)) for s in found.get(i, ())] for i in range(count)], kind)


def _terms_in(terms: Terms):
    def spans(texts: pa.Array) -> pa.Array:
        return _span_lists(len(texts), {i: [(n, a, b) for n, _, a, b in terms.find(t.as_py() or "")] for i, t in enumerate(texts)})

    return spans


def _arrow(function, kind: str) -> Column:
    function.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(function, kind)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``spans``: kind, start and end (exclusive, code points) of all personal data.

    Spans are sorted by kind in the order of ``KINDS``, then by start. Null and empty texts have none. A column
    named ``spans`` is replaced; all other columns and repeated rows stay.
    """
    terms = disclosing_terms(docs, text)
    number = F.when(F.col("share") >= REMOVE, KINDS.index("reveals")).otherwise(KINDS.index("hints"))
    whole = F.col(text).cast("string")
    parts = [_arrow(_base_of, SPANS)(whole)]
    parts += [_arrow(_terms_in(block), SPANS)(whole) for block in term_blocks(terms.select("term", number))]
    names = F.array(*map(F.lit, KINDS))

    def named(span: Column) -> Column:
        return F.struct(F.get(names, span["order"]).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    return docs.withColumn("spans", F.transform(F.array_sort(F.concat(*parts)), named))


def general_form(term: str) -> str:
    """What stands for a term that hints at a person."""
    return "[number]" if term[0].isdigit() else "[name]" if term[0].isupper() else "[word]"


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all personal data in the text replaced; null texts stay null.

    Known patterns become their kind, such as ``[email]``. Terms that reveal an address are removed, and
    those that hint at one become ``[name]``, ``[number]`` or ``[word]``.
    """

    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        changed = pc.fill_null(pc.greater(pc.list_value_length(spans), 0), False).to_numpy(zero_copy_only=False)
        new = []
        for i in np.flatnonzero(changed):
            whole, parts, done = texts[int(i)].as_py(), [], 0
            for span in sorted(spans[int(i)].as_py(), key=lambda s: (s["start"], -s["end"])):
                start, end, kind = max(span["start"], done), span["end"], span["kind"]
                if end > start:
                    stands = "" if kind == "reveals" else general_form(whole[start:end]) if kind == "hints" else f"[{kind}]"
                    parts += [whole[done:start], stands if start == span["start"] else ""]
                    done = end
            new.append("".join([*parts, whole[done:]]))
        return pc.replace_with_mask(texts, pa.array(changed), pa.array(new, texts.type))

    clean.__annotations__ = {"texts": pa.Array, "spans": pa.Array, "return": pa.Array}
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("row"), F.col(text).cast("string").alias("text")))
    cleaned = found.select("row.*", F.arrow_udf(clean, "string")("text", "spans").alias("__clean"))
    return cleaned.withColumn(text, F.col("__clean")).drop("__clean")
