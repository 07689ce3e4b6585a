"""Positional inverted index of a corpus, and the test phrases that stand in it, in DataFrame operations only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm.common import materialise

# Words are runs of digits, Latin letters and anything beyond ASCII.
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def terms(text: Column) -> Column:
    """The words of a text with A to Z lowered; none for null."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(_TERM), F.lit(0)), F.array().cast("array<string>"))


@dataclass(frozen=True)
class PhraseIndex:
    """``words(row, *keep, n_words, words)`` holds each text's words, parted by spaces;
    ``postings(term, row, at)`` says where a term stands."""

    words: DataFrame
    postings: DataFrame


def index_terms(spark: SparkSession, texts: DataFrame, keep: list[str], wanted: DataFrame | None = None) -> PhraseIndex:
    """Index the column ``text`` of ``texts``; ``wanted(term)`` limits the postings to those terms."""
    words = texts.select(F.monotonically_increasing_id().alias("row"), *keep, terms(F.col("text")).alias("words"))
    # As one string, words take a fraction of the room that they need as an array.
    words = materialise(spark, words.withColumns({"n_words": F.size("words").cast("long"), "words": F.array_join("words", " ")}), "words")
    postings = words.filter("n_words > 0").select("row", F.posexplode(F.split("words", " ")).alias("at", "term"))
    if wanted is not None:
        postings = postings.join(wanted.select("term").distinct(), "term", "left_semi")
    return PhraseIndex(words, materialise(spark, postings.select("term", "row", "at"), "postings"))


def phrase_windows(items: DataFrame, length: int) -> DataFrame:
    """``(words, start, phrase)``: every run of ``length`` words of each different text of ``items(words)``.

    A text of fewer words is a run of its own; one without words has none.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    return items.filter(F.size("words") > 0).select("words").distinct().select(
        "words", F.explode(starts).alias("start")).withColumn("phrase", F.slice("words", F.col("start") + 1, length))


def find_phrases(spark: SparkSession, index: PhraseIndex, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """``(row, at, phrase, exact)`` for every place where one of ``phrases(phrase)`` stands.

    The two rarest words of a phrase are looked up first. Their positions, less their
    offsets in the phrase, must meet in one place; only there is the whole phrase
    compared. With ``slack`` a phrase also matches nearby: each of its words stands at
    most that many words from its place as seen from the rarest word, and ``exact``
    tells whether all stand in place. The rarest terms are judged by how often they
    occur in the corpus, so a phrase with a word that doesn't occur costs nothing.
    """
    counts = index.postings.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    phrases = phrases.select("phrase").distinct()
    parts = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term")).join(counts, "term", "left")
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term")
    ranked = parts.groupBy("phrase").agg(F.array_sort(F.collect_list(order)).alias("rare"))
    first, second = F.col("rare")[0], F.coalesce(F.get("rare", F.lit(1)), F.col("rare")[0])
    probes = ranked.filter(first["n"] > 0).select(
        "phrase", first["term"].alias("term"), first["offset"].alias("offset"),
        second["term"].alias("other"), (second["offset"] - first["offset"]).alias("apart"))
    # Neighbouring phrases of one text share their rarest words, so each pair of words is looked up once.
    probes = materialise(spark, probes, "probes")
    pairs = probes.select("term", "other", "apart").distinct()
    near = F.explode(F.sequence(F.col("at") + F.col("apart") - slack, F.col("at") + F.col("apart") + slack))
    places = index.postings.join(pairs, "term").select("row", "at", "term", "other", "apart", near.alias("there"))
    others = index.postings.join(pairs.select(F.col("other").alias("term")).distinct(), "term", "left_semi").select(
        F.col("term").alias("other"), "row", F.col("at").alias("there"))
    met = materialise(spark, places.join(others, ["row", "there", "other"]).select("row", "at", "term", "other", "apart").distinct(), "places")
    asked = met.join(probes, ["term", "other", "apart"]).select("row", "phrase", "offset", (F.col("at") - F.col("offset")).alias("at"))
    found = asked.join(index.words.select("row", "words"), "row")
    words = F.split("words", " ")
    in_place = (F.col("at") >= 0) & (F.slice(words, F.greatest("at", F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    if not slack:
        return found.filter(in_place).select("row", "at", "phrase", F.lit(True).alias("exact"))
    there = lambda text, at: F.coalesce(F.when(at >= 0, F.get(text, at)), F.lit(""))
    # The one-element array has the text split once for all comparisons.
    moved = F.exists(F.array(words), lambda text: F.forall(F.sequence(F.lit(0), F.size("phrase") - 1), lambda i: F.exists(
        F.sequence(F.lit(-slack), F.lit(slack)), lambda d: there(text, F.col("at") + i + d) == F.get("phrase", i))))
    return found.filter(moved).select("row", "at", "phrase", in_place.alias("exact"))


def contamination(spark: SparkSession, texts: DataFrame, items: DataFrame, keep: list[str], length: int = 10) -> DataFrame:
    """Which words of each text stand in a run of ``length`` words of a test item.

    Returns ``(*keep, n_words, n_hit, items, contaminated)`` for every row of ``texts``
    (text, *keep): its words, those inside any such run, and the ids of the items whose
    runs occur, as sorted text. ``items`` has the columns ``item_id`` and ``text``; of
    fewer words than ``length``, the whole item is one run.

    Null texts and items have no words and match nothing. Items without an id count as
    hits but are not listed. Rows and items may be repeated. Empty tables are allowed.
    """
    items = materialise(spark, items.select("item_id", terms(F.col("text")).alias("words")), "items")
    windows = materialise(spark, phrase_windows(items, length), "windows")
    index = index_terms(spark, texts, keep, items.select(F.explode("words").alias("term")))
    found = materialise(spark, find_phrases(spark, index, windows), "matches")
    hit = found.select("row", F.explode(F.sequence("at", F.col("at") + F.size("phrase") - 1)).alias("at")).distinct()
    hit = hit.groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    whose = found.select("row", "phrase").distinct().join(windows, "phrase").select("row", "words").distinct()
    ids = whose.join(items.filter("item_id is not null"), "words").groupBy("row").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    rows = index.words.select("row", *keep, "n_words")
    return rows.join(hit, "row", "left").join(ids, "row", "left").select(
        *keep, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
