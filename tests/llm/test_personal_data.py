import random
import re

from weft.llm import personal_data as p

# All names, addresses and numbers here are made up for the test.
PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def plain(text):
    """The patterns as they are, with their checks."""
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            good = (True, kind == 1 and all(int(x) <= 255 for x in m[0].split(".")), 16 <= len(digits) <= 19 and luhn, 8 <= len(digits) <= 15)
            if good[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_equal_plain_patterns():
    rng = random.Random(1)
    pieces = ["a", "é", "@", ".", "b.de", "@x.org", "1", "25", "256", "10.0.0.1", " ", "-", "+4", "(", ")", "_", "\n", "4111 1111 1111 1111", "555-0199"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        assert p.base_spans(text) == plain(text), text


def test_long_runs_take_no_time():
    for text in ("1" * 1_000_000, "a" * 1_000_000, "1." * 500_000, "+1" + "(" * 1_000_000, "@a" * 400_000, "a.b@" * 300_000):
        p.base_spans(text)


def corpus(rng):
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]

    def prose(n=60):
        return " ".join(rng.choice(words) for _ in range(n))

    texts = [prose() for _ in range(300)]
    texts += [f"{prose()} Ada Quill ada.q@mail.example, {prose()}" for _ in range(6)]
    # One text and its copies, of which each has another word.
    copied = f"{prose()} Zoe Unseen writes zoe@mail.example {prose()}"
    texts += [f"{copied} {rng.choice(words)}" for _ in range(6)]
    return texts


def test_terms_that_reveal_an_address(spark):
    texts = [*corpus(random.Random(2)), "Only Ada Quill knows", "Only Zoe Unseen knows", None, ""]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in p.find_personal_data(df).collect()}
    last = len(texts)
    assert ("reveals", "Ada Quill") in found[last - 4] and {k for k, _ in found[last - 4]} <= {"reveals", "hints"}
    assert ("email", "ada.q@mail.example") in found[300]
    # Copies are no evidence, and texts without personal data stay as they are.
    assert found[last - 3] == found[last - 2] == found[last - 1] == []
    assert not any(found[i] for i in range(300))
    clean = {r.doc_id: r for r in p.sanitise(df).collect()}
    assert clean[5].text == texts[5] and clean[5].spans == 1 and clean[last - 2].text is None
    assert "Quill" not in clean[last - 4].text and "[email]" in clean[300].text and "ada.q" not in clean[300].text


def test_empty_table(spark):
    assert p.find_personal_data(spark.createDataFrame([], "text string")).collect() == []
