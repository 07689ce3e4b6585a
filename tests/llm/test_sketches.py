"""Sketches estimate containment, merge, and are equal for equal texts."""

import random

import numpy as np

from tripwire.llm.sketches import containment, fingerprint_texts, from_text, likeness, merge, sketch, to_text


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_containment_of_unequal_texts():
    rng = random.Random(1)
    long = _text(rng, 40_000)
    words = long.split()
    part, other = " ".join(words[3000:6000]), _text(rng, 3000)
    mixed = " ".join(words[:1500]) + " " + _text(rng, 1500)
    a, b, c, d = sketch([part, long, other, mixed])
    assert containment(a, b) > 0.99 and containment(c, b) < 0.01
    assert abs(containment(d, b) - 0.5) < 0.1 and abs(containment(b, a) - 0.075) < 0.02
    assert abs(len(b) / 40_000 - 1 / 8) < 0.01
    halves = merge(*sketch([" ".join(words[:20_000]), " ".join(words[20_000:])]))
    assert containment(halves, b) == 1 and len(b) - len(halves) <= 4
    assert np.array_equal(from_text(to_text(b)), b)


def _shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def test_likeness_against_all_shingles():
    rng = random.Random(3)
    for n in [*range(8, 132, 3), 200, 1000, 5000]:
        text = _text(rng, n)
        words = text.split()
        edited = " ".join(words[:n - n // 4]) + " " + _text(rng, n // 4)
        both, a, b = _shingles(text) & _shingles(edited), _shingles(text), _shingles(edited)
        want = max(len(both) / len(a), len(both) / len(b))
        got = likeness(*sketch([text, edited]))
        assert abs(got - want) < (1e-9 if n <= 132 else 0.3 if n < 1000 else 0.12), n


def test_short_texts_meet_long_ones():
    rng = random.Random(4)
    long = _text(rng, 3000)
    part = " ".join(long.split()[500:620])
    whole, short, other = sketch([long, part, _text(rng, 120)])
    assert len(short) == 116 and containment(short, whole) == 1 and containment(other, whole) == 0
    assert np.array_equal(merge(short, whole), whole) and len(merge(short, other)) == 232
    repeated, again = sketch(["ha " * 5000, "ha " * 9000])
    assert len(repeated) == 1 and likeness(repeated, again) == 1


def test_table(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "One", "a b c d e", _text(rng, 90_000), *(_text(rng, rng.randint(1, 400)) for _ in range(50))]
    rows = [(i, t, texts[i - 1], 1.0) for i, t in enumerate(texts)] + [(1, "", "", 2.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, text_fingerprint double")
    got = fingerprint_texts(spark, docs, ["text", "other"], [("text", "other"), ("text", "text")]).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, r in by_id.items():
        assert r.other_fingerprint == by_id[(i - 1) % len(texts)].text_fingerprint or i == 1
        assert r.text_text_likeness == 1 and 0 <= r.text_other_likeness <= 1
        assert (r.text_fingerprint == "") == (not (texts[i] or "").split())
    assert by_id[3].text_fingerprint == by_id[4].text_fingerprint
    assert by_id[4].text_other_likeness == 1 and by_id[3].text_other_likeness == 0


def test_empty_table(spark):
    assert fingerprint_texts(spark, spark.createDataFrame([], "doc_id long, text string"), ["text"]).count() == 0
