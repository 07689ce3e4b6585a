"""Language identification on labelled texts it has not seen, and on odd ones."""

import random

from tripwire.llm.language import identify_language, learn_languages

# Made-up vocabularies that stand for four languages.
_WORDS = {"aa": "thre wen oner stion hath", "bb": "eaux ment retre queoi les", "cc": "schung keit enber dasz ung",
          "dd": "мир дом слово река поле"}


def test_held_out_and_odd_texts(spark):
    rng = random.Random(5)
    text = lambda lang, n: " ".join("".join(rng.sample(_WORDS[lang].split(), 2)) for _ in range(n)).capitalize()
    rows = [(i, text(lang, 40), lang, "x") for i, lang in enumerate(list(_WORDS) * 60)]
    rows += [(900, None, "aa", None), (901, text("aa", 9), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = learn_languages(spark, docs)
    odd = [None, "", "12 + 34 = 46\n", "😀 ퟿\u0000", "ж", text("dd", 30_000)]
    new = [(i, text(lang, 12), lang, None) for i, lang in enumerate(list(_WORDS) * 20)]
    new += [(1000 + i, t, None, None) for i, t in enumerate(odd)]
    got = identify_language(spark, spark.createDataFrame(new, docs.schema), model, keep=["doc_id", "lang"]).collect()
    assert len(got) == len(new) and all(0 <= r.score <= 1 for r in got)
    assert all(r.lang_pred == r.lang for r in got if r.doc_id < 1000)
    last = {r.doc_id: r.lang_pred for r in got if r.doc_id >= 1000}
    assert [last[1000], last[1001], last[1002], last[1005]] == ["und", "und", "und", "dd"]
    assert last[1004] in _WORDS


def test_nothing_learned(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn_languages(spark, empty)
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert identify_language(spark, docs, model).collect()[0].lang_pred == "und"
    assert identify_language(spark, empty, model).count() == 0
