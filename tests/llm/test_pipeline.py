"""The stages of the corpus pipeline, one after the other, on a small corpus that the test builds."""

import random
from collections import Counter

import corpus_pipeline as pipeline


def _corpus(rng):
    stems = {"en": "thre wen oner stion hath and", "fr": "eaux ment retre queoi les une"}
    for i in range(400):
        lang = "en" if i % 3 else "fr"
        words = ["".join(rng.sample(stems[lang].split(), 2)) for _ in range(rng.randint(20, 300))]
        yield i, " ".join(words), lang, rng.choice(["a", "a", "b", None]), -1, "kept"


def test_stages(spark):
    rng = random.Random(1)
    rows = list(_corpus(rng))
    rows += [(500, None, None, "a", 0, None), (501, "", "en", None, 0, None), (502, "12 34 !", "fr", "b", 0, None), (503, "привет мир снова", None, "b", 0, None)]
    rows += [(600 + i, rows[7][1], "en", "a", 0, None) for i in range(9)] + [rows[8]]
    rows.append((700, rows[9][1].replace(" ", " call +1 (437) 555-0689 now ", 1), "fr", "b", 0, None))  # a made-up number
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies string")
    known = pipeline.known_language(spark, docs, "").cache()
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == {r[0] for r in rows} - {500, 501, 502, 503}
    single = pipeline.without_near_duplicates(spark, known, "")
    ids = Counter(r.doc_id for r in single.collect())
    assert max(ids.values()) == 1 and 7 in ids and not any(600 <= i < 700 for i in ids)
    clean = pipeline.without_personal_data(spark, single, "").cache()
    assert clean.columns == docs.columns and clean.count() == len(ids)
    for r in clean.collect():
        assert r.n_chars == len(r.text) and "555-0689" not in r.text and (r.doc_id != 700 or "[PHONE]" in r.text)
    mix = pipeline.mixed_sources(spark, clean, "").cache()
    assert mix.columns == docs.columns and max(Counter(r.doc_id for r in mix.collect()).values()) <= 3
    packed = pipeline.packed_sequences(spark, mix, "")
    assert packed.agg({"size": "sum"}).first()[0] == sum(len(r.text.split()) for r in mix.collect())


def test_languages_of_large_scripts_stay(spark):
    # Made-up texts: letters drawn from thousands, few of them often, as in Chinese, Japanese and Korean.
    rng = random.Random(4)
    letters = {"zh": range(0x4E00, 0x4E00 + 3000), "ja": [*range(0x3041, 0x3091)] * 8 + [*range(0x4E00, 0x4E00 + 2000)], "ko": range(0xAC00, 0xAC00 + 1500)}
    rows = []
    for lang, points in letters.items():
        points = rng.sample(list(points), len(points))
        weights = [1 / (i + 10) for i in range(len(points))]
        rows += [(len(rows) + i, "\u3002".join("".join(map(chr, rng.choices(points, weights, k=12))) for _ in range(8)), lang) for i in range(150)]
    rows += [(1000 + i, text, lang) for i, text, lang, *_ in _corpus(rng)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in pipeline.known_language(spark, docs, "").collect()}
    assert kept == {i: lang for i, _, lang in rows}


def test_documents_without_an_id_of_their_own_stay(spark):
    rows = [(None if i < 5 else 7 if i < 12 else i, text, lang, "a", 0) for i, text, lang, *_ in list(_corpus(random.Random(6)))[:40]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert Counter(map(tuple, pipeline.without_near_duplicates(spark, docs, "").collect())) == Counter(rows)
    twice = docs.union(docs.limit(8))
    assert Counter(map(tuple, pipeline.mixed_sources(spark, twice, "").collect())) == Counter(map(tuple, twice.collect()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.count() == 0
    assert pipeline.STAGES[-1][1](spark, docs, "").count() == 0
