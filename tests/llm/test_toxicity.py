"""Toxicity scores on texts not learned from. The insulting words are made up for the test."""

import random

from tripwire.llm.toxicity import fold, learn_lexicon, score_toxicity


def test_folding():
    assert fold("Ｃlοwn, сl0wn! CLÓWN 1diot") == " ciown ciown ciown idiot "
    assert fold(None) == fold("12 !? 3.5") == "  "


def _text(rng, n, extra):
    words = ["".join(rng.choices("abcdeghnorst", k=rng.randint(2, 7))) for _ in range(n)]
    for word in extra:
        words.insert(rng.randrange(len(words) + 1), word)
    return " ".join(words)


def test_held_out_disguised_and_excepted(spark):
    rng = random.Random(1)
    bad = ["grufflik", "snorvel", "blimpf"]
    rows, labels = [], []
    for i in range(1500):
        toxic = i % 4 == 0
        extra = rng.choices(bad, k=rng.randint(2, 4)) if toxic else ["snorvel soup"] if i % 4 == 1 else []
        rows.append((i, _text(rng, rng.randint(5, 120), extra), 0.5))
        labels.append((i, int(toxic)))
    labels += [(9000, 1), (9001, None), (1, 7)]
    odd = {5000: None, 5001: "", 5002: _text(rng, 40_000, []), 5003: "you GRUFFL1K and 5norvel", 5004: "i like snorvel soup", 5005: "gruffІik blimpf"}
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in odd.items()], "doc_id long, text string, score double")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = learn_lexicon(spark, docs, known.filter("doc_id % 5 != 0"))
    got = {r.doc_id: r for r in score_toxicity(spark, docs, lexicon).collect()}
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    held = [i for i in range(0, 1500, 5)]
    assert sum(got[i].predicted == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert [got[i].predicted for i in sorted(odd)] == [0, 0, 0, 1, 0, 1]


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    lexicon = learn_lexicon(spark, empty, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(spark, empty, lexicon).count() == 0
    assert score_toxicity(spark, spark.createDataFrame([(1, "w")], "doc_id long, text string"), lexicon).first().predicted == 0
