import random

import numpy as np
import xxhash

from weft.llm import golay_simhash as g


def components(prints):
    """Union of all pairs within the bit distance, by brute force."""
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= g.MOST_BITS:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def test_every_close_pair_shares_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 4000, dtype=np.uint64)
    changed = prints.copy()
    for i in range(len(prints)):
        for bit in rng.choice(64, i % 5, replace=False):
            changed[i] ^= np.uint64(1) << np.uint64(bit)
    keys = [set(zip(*map(np.ndarray.tolist, g.fuzzy_keys(p)), strict=True)) for p in (prints, changed)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(prints)))


def test_code_has_distance_seven():
    words = np.arange(2**23, dtype=np.uint32)
    code = words[g.remainder(words) == 0]
    assert len(code) == 2**12
    assert np.bitwise_count(code[code > 0]).min() == 7


def test_links_connect_like_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(20)}
    prints |= {centres[0] ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)} | {0}
    prints = sorted(prints)
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    for block in (g.BLOCK, 64):
        monkeypatch.setattr(g, "BLOCK", block)
        stage = g.Stager(spark)
        found = g.connected_components(g.find_links(df, stage), stage).collect()
        label = {r.node % 2**64: r.component % 2**64 for r in found}
        want = {}
        for p, c in zip(prints, components(prints), strict=True):
            want.setdefault(c, set()).add(p)
        got = {}
        for p in prints:
            got.setdefault(label.get(p, p), set()).add(p)
        assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_documents(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [(5, base), (3, base.upper()), (9, base + " more"), (1, None), (2, " \n"), (7, "alone here"), (7, "alone here")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, fingerprint int")
    got = {r.doc_id: r for r in g.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == {5: 3, 3: 3, 9: 3, 1: 1, 2: 1, 7: 7}
    assert got[1].fingerprint == 0
    assert got[7].fingerprint % 2**64 == xxhash.xxh64_intdigest("alone here", 42)
    assert g.near_duplicates(docs).count() == 7
    assert g.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_equals_a_plain_count():
    words = [f"w{i * i % 37}" for i in range(90)]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(87)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 87)
    assert g.fingerprint(" ".join(words).upper().encode()) == want
