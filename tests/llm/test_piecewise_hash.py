import random

from weft.llm import piecewise_hash as p


def test_common_length_equals_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choices("abcd", k=rng.randrange(20))) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert p.common_length(a, b) == table[-1][-1]


def test_likeness_follows_the_shared_text():
    rng = random.Random(2)
    text = lambda n: bytes(rng.choices(b"abcdefgh  ", k=n))
    near, far = [], []
    for n in (80, 300, 1000, 20_000):
        for _ in range(40):
            a, b = text(n), text(n)
            near.append(p.likeness(p.fingerprint(a), p.fingerprint(a[: n * 3 // 4] + b[: n // 4])))
            far.append(p.likeness(p.fingerprint(a), p.fingerprint(b)))
    assert sum(near) / len(near) > 0.6
    assert sum(far) / len(far) < 0.05


def test_every_document_meets_its_next(spark):
    rng = random.Random(3)
    rows = [(i * 3, "".join(rng.choices("abcd é", k=rng.randrange(200)))) for i in range(150)]
    rows += [(None, "no id"), (7, None), (9, rows[3][1]), (11, "long text " * 20_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = p.compare_with_edits(docs).collect()
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for (i, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        edited = t[: len(t) - len(t) // 4] + following[: len(t) // 4]
        want.append((i, len(t), edited, p.fingerprint(t.encode()), p.fingerprint(edited.encode())))
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(want, key=key)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert p.compare_with_edits(docs.limit(1)).count() == 1
    assert p.compare_with_edits(docs.limit(0)).count() == 0


def plain_fingerprint(text: bytes) -> str:
    """The fingerprint by its definition, one byte after the other."""
    whole = lambda part: sum((c + 1) * pow(p.BASE, i, 2**64) for i, c in enumerate(part)) % 2**64
    marks = []
    for i in range(len(text)):
        own = whole(text[max(0, i + 1 - p.WINDOW) : i + 1])
        marks.append((own ^ own >> 31) >> 8 & 0xFFFFFFFF)
    size = p.LEAST_BLOCK
    while size * p.SIGNATURE < len(text):
        size *= 2
    while size > p.LEAST_BLOCK and sum(m % size == size - 1 for m in marks) < p.SIGNATURE // 2:
        size //= 2
    signatures = []
    for block in (size, 2 * size):
        signature, start = "", 0
        for end in range(1, len(text) + 1):
            if end == len(text) or marks[end - 1] % block == block - 1:
                own = whole(text[start:end])
                own = (own ^ own >> 32) * 0x9E3779B97F4A7C15 % 2**64
                signature, start = signature + chr(p.SYMBOLS[own >> 58]), end
        signatures.append(signature)
    return f"{size}:{signatures[0]}:{signatures[1]}"


def test_fingerprint_equals_plain_definition(monkeypatch):
    monkeypatch.setattr(p, "STRETCH", 50)
    p._powers.cache_clear()
    rng = random.Random(4)
    for n in [*range(12), 49, 50, 51, 99, 100, 101, 700, 1500]:
        for letters in (b"ab", b"a", bytes(range(256))):
            text = bytes(rng.choices(letters, k=n))
            assert p.fingerprint(text) == plain_fingerprint(text), (n, letters[:2])
    p._powers.cache_clear()
