"""SimHash groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from tripwire.llm.shingles import xxh64_spans
from tripwire.llm.simhash import golay_keys, near_duplicates, near_links


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _roots(values, bits):
    root = dict.fromkeys(values)
    for v in values:
        if root[v] is None:
            root[v], todo = v, [v]
            while todo:
                at = todo.pop()
                for w in values:
                    if root[w] is None and (at ^ w).bit_count() <= bits:
                        root[w] = v
                        todo.append(w)
    return root


def test_xxh64_equals_the_library():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 3000, np.uint8).tobytes()
    start, length = rng.integers(0, 2000, 400), rng.integers(0, 900, 400) % rng.choice([9, 40, 900], 400)
    got = xxh64_spans(data, start, length)
    assert [int(x) for x in got] == [xxhash.xxh64_intdigest(data[s:s + n], 42) for s, n in zip(start, length)]


def test_keys_meet_within_three_bits():
    rng = random.Random(2)
    a = np.array([rng.getrandbits(64) for _ in range(3000)], np.uint64)
    b = a.copy()
    for i in range(len(b)):
        for bit in rng.sample(range(64), 1 + i % 3):
            b[i] ^= np.uint64(1 << bit)
    keys = [{(int(r), int(k)) for r, k in zip(*golay_keys(x))} for x in (a, b)]
    assert {r for r, _ in keys[0] & keys[1]} == set(range(len(a)))


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(300)]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  words", "x" * 50_000, "a b\x0bc d"]
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(3, 300))
        texts += [" ".join(words), "  ".join(words).upper() if rng.random() < .2 else " ".join(words)]
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    rows = [(100 - i, t, "extra") for i, t in enumerate(texts)]
    got = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = {i: _plain(t) for i, t, _ in rows}
    root = _roots(sorted(set(prints.values())), 3)
    first = {}
    for i, p in prints.items():
        first[root[p]] = min(i, first.get(root[p], i))
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {
        (i, f"{p:016x}", first[root[p]]) for i, p in prints.items()}
    assert len(got) == len(rows)


def test_crowded_keys_keep_every_link(spark, monkeypatch):
    import tripwire.llm.simhash as module
    monkeypatch.setattr(module, "_BLOCK", 20)
    rng = random.Random(4)
    base = rng.getrandbits(32) << 32
    values = sorted({base | rng.getrandbits(7) << 3 * rng.randrange(8) for _ in range(300)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_links(spark, spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 3).collect()
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= 3 for r in links)
    want = _roots(values, 3)
    root = {v: v for v in values}
    find = lambda v: v if root[v] == v else find(root[v])
    for r in links:
        root[find(r.a % (1 << 64))] = find(r.b % (1 << 64))
    assert len({find(v) for v in values}) == len(set(want.values()))


def test_empty_table(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
