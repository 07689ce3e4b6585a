"""Phrase search against a scan of every place in every text."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tripwire.llm.phrases import find_phrases, index_terms, terms
from tripwire.llm.queries import contaminated_documents


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _plain(text, items):
    words, hit, ids = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        for i in range(max(len(own) - 9, 1) if own else 0):
            part = own[i:i + 10]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    ids.add(str(item_id))
    listed = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
    return len(words), len(hit), len(ids), listed, bool(hit)


def _run(spark, folder, docs, items):
    spark.createDataFrame([(*d, "extra", 1) for d in docs], "doc_id long, text string, words string, row int").write.parquet(
        str(folder / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return contaminated_documents(spark, str(folder)).collect()


def test_equals_a_scan_of_all_places(spark, tmp_path):
    rng = random.Random(11)
    vocabulary = ["a", "the", "of", "É", "é", "x1", "Zebra", "漢字"]
    draw = lambda n: rng.choices(vocabulary, k=n)
    items = [(i, " ".join(draw(rng.randint(9, 16)))) for i in range(20)]
    items += [(30, None), (31, ""), (32, "!?"), (33, "two words"), (34, "the"), (35, items[0][1]), (35, items[1][1]), (36, "the the the")]
    docs = [(100, None), (101, ""), (102, " \n."), (103, "two, WORDS"), (104, "THE" * 3), (105, "a of")]
    for i in range(60):
        words = draw(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            part = items[rng.randrange(20)][1].split()
            cut = rng.randint(0, 3)
            at = rng.randint(0, len(words))
            words[at:at] = part[cut:cut + rng.randint(8, 14)]
        docs.append((i, rng.choice([" ", ", ", "_"]).join(words)))
    docs += [(200, "the " * 20_000), (7, docs[12][1])]
    got = _run(spark, tmp_path, docs, items)
    assert sorted(map(tuple, got)) == sorted((i, *_plain(text, items)) for i, text in docs)


def test_empty_tables(spark, tmp_path):
    (tmp_path / "a").mkdir(), (tmp_path / "b").mkdir()
    assert _run(spark, tmp_path / "a", [], [(1, "word")]) == []
    got = _run(spark, tmp_path / "b", [(1, "a word")], [])
    assert [(r.n_words, r.n_hit, r.n_items, r.contaminated) for r in got] == [(2, 0, 0, False)]


def test_words_near_their_place(spark):
    texts = spark.createDataFrame([(1, "one two three four"), (2, "one very two three four"), (3, "four three two one"), (4, "one two")],
                                  "id int, text string")
    index = index_terms(spark, texts, ["id"])
    phrases = spark.createDataFrame([("one two three four",)], "text string").select(terms(F.col("text")).alias("phrase"))
    ids = index.words.select("row", "id")
    found = lambda slack: {(r.id, r.exact) for r in find_phrases(spark, index, phrases, slack).join(ids, "row").collect()}
    assert found(0) == {(1, True)}
    assert found(1) == {(1, True), (2, False)}
    assert found(4) == {(1, True), (2, False), (3, False)}
