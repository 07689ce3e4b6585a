"""Removed passages against counting every string of the least length."""

import hashlib
import random
from collections import Counter

import pytest

import tripwire.llm.repeats as module
from tripwire.llm.repeats import maximal_repeats, remove_repeats

import numpy as np


def _brute(texts, least):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - least + 1):
            if seen[d[i:i + least]] > 1:
                gone[i:i + least] = b"\x01" * least
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not p for g, p in zip(gone, b"\0" + bytes(gone)))
        yield len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def _texts(rng):
    word = lambda n: "".join(rng.choices("abcdeé ", k=n))
    shared = [word(n) for n in (90, 380, 399, 400, 401, 650, 3000)]
    texts = [None, "", "short", "a" * 2000, "ab" * 700, word(400), "z" * 399]
    for _ in range(70):
        texts.append("".join(word(rng.randint(0, 500)) + rng.choice(shared) for _ in range(rng.randint(0, 4))))
    for t in texts[20:30]:
        texts += [t, t[:len(t) // 2] + "#" + t[len(t) // 2:]]
    return texts


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(module, "_CROWD", crowd)
    monkeypatch.setattr(module, "_CHUNK_BYTES", 5000)
    texts = _texts(random.Random(1))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(spark, docs).collect()}
    assert got == dict(enumerate(_brute(texts, 400)))


def test_maximal_repeats_have_all_occurrences():
    parts = [b"xHELLO WORLDy", b"HELLO WORLD", b"zHELLO WORK.", b"qqHELLO WOR"]
    size = np.array([len(p) for p in parts])
    at, found = maximal_repeats(b"".join(parts), np.cumsum(size) - size, size, 5)
    groups = {(length, tuple(sorted(at[a:b + 1].tolist()))) for a, b, length in found}
    assert groups == {(11, (1, 13)), (9, (1, 13, 25, 38))}


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    text = "".join(random.Random(3).choices("abcdef", k=500))
    twice = remove_repeats(spark, spark.createDataFrame([(1, text)] * 2 + [(None, "w")], schema)).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in twice) == [(1, 0), (500, 500), (500, 500)]
    assert remove_repeats(spark, spark.createDataFrame([], schema)).count() == 0
