import random
import re
from collections import Counter

import pytest

from weft.llm import spelling_variants as s


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain(texts):
    """All pairs of words compared."""
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", t.translate(lower)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-counts[v], v) for v in counts if one_apart(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 2 * counts[w] else None for w, v in near.items()}

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("part", [64, 16_384])
def test_equals_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(s, "PART_WORDS", part)
    monkeypatch.setattr(s, "ASKED", 50)
    rng = random.Random(part)
    # Few letters, so that many words are near each other and most begin alike.
    words = ["aab" + "".join(rng.choice("abéÀ") for _ in range(rng.randrange(1, 7))) for _ in range(500)]
    words += ["".join(rng.choice("abÿ÷") for _ in range(rng.randrange(4, 9))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(200)) for _ in range(40)]
    texts += [None, "", "1 2 3", "Straße STRASSE straßen, x’abcde’ abcde_ABCDE 漢字abcdé abcdé-abcdé", "q" * 3000 + " " + "q" * 3001] * 3
    found = s.spelling_variants(spark.createDataFrame([(t, 1) for t in texts], "text string, word int")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == plain(texts)


def test_no_words(spark):
    assert s.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert s.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).collect() == []
