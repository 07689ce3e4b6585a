"""Toxicity from a weighted lexicon that is learned, folded and matched in one pass.

Texts and lexicon are folded alike: accents and look-alike letters of other
alphabets become Latin letters, digits and signs that stand in for letters become
those letters, and anything else separates words. The lexicon holds whole words and word
beginnings that labelled toxic texts use far more than others, with the log of that
ratio as weight. One Aho-Corasick automaton finds them all; exception phrases, pairs
of words that labelled clean texts have around a lexicon word, cancel their match.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare, slices

# Letters of other alphabets and signs that look like a Latin letter, and the letter.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "з": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ѵ": "v", "ѡ": "w", "ո": "n", "α": "a",
    "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ω": "w",
    "ı": "i", "ł": "l", "ø": "o", "đ": "d", "ß": "ss", "æ": "ae", "œ": "oe",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "€": "e",
    "£": "l", "|": "i", "!": "i",
}
# The letters l and i are the same here, as 1, | and ! may stand for either.
_SAME = {"l": "i"}
_STEMS = (4, 5, 6)


class _Folding(dict):
    """Translation of single characters, worked out when first met."""

    def __missing__(self, point: int) -> str | None:
        char = chr(point)
        out = []
        for part in unicodedata.normalize("NFKD", char.lower()):
            part = LOOKALIKES.get(part, part)
            if part.isalpha():
                out.append(_SAME.get(part, part))
            elif unicodedata.category(part)[0] != "M" and unicodedata.category(part) != "Cf":
                out.append(" ")
        self[point] = value = "".join(out)
        return value


@lru_cache(maxsize=1)
def _folding() -> _Folding:
    return _Folding()


def fold(text: str | None) -> str:
    """Folded words, each with one space before and after. Words without a letter and punctuation around words go."""
    words = []
    for word in (text or "").split():
        core = word if word.isalpha() else word.strip("!|.,;:?\"'()[]{}*#&%-_")
        if word.isalpha() or any(map(str.isalpha, core)):
            words.append(core)
    return f" {' '.join(' '.join(words).translate(_folding()).split())} "


def _terms(words: set[str]) -> set[str]:
    """Whole words and word beginnings, as patterns of folded text."""
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in _STEMS if len(w) > n}


@dataclass
class Lexicon:
    """Weights of the terms, exception phrases around them, and the calibration of the score."""

    weights: dict[str, float]
    exceptions: set[str]
    slope: float = 1.0
    middle: float = 0.0

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_automaton"}

    def automaton(self) -> ahocorasick.Automaton:
        if "_automaton" not in self.__dict__:
            found = ahocorasick.Automaton()
            for term, weight in self.weights.items():
                found.add_word(term, (len(term), weight))
            if self.weights:
                found.make_automaton()
            self.__dict__["_automaton"] = found
        return self.__dict__["_automaton"]

    def evidence(self, folded: str) -> float:
        """Weight of the matched words, one term per word, over the root of the text's words."""
        if not self.weights:
            return 0.0
        best: dict[int, float] = {}
        for end, (size, weight) in self.automaton().iter(folded):
            start = end - size + 1
            if weight > best.get(start, 0.0) and not (self.exceptions and self._excepted(folded, start)):
                best[start] = weight
        return sum(best.values()) / (1 + folded.count(" ")) ** 0.5

    def _excepted(self, folded: str, start: int) -> bool:
        end = folded.find(" ", start + 1)
        before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
        return folded[max(before, 0):end + 1] in self.exceptions or folded[start:after + 1] in self.exceptions

    def score(self, text: str | None) -> float:
        """Probability-like score from 0 to 1; 0.5 parts toxic texts from others."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * (self.evidence(fold(text)) - self.middle), -30, 30))))


def learn_lexicon(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample_docs: int = 40_000, min_texts: int = 5,
                  min_weight: float = 2.0) -> Lexicon:
    """Learn from the texts of ``docs`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    About ``sample_docs`` labels are used, taken by a hash of the id.

    A term counts once per text. Its weight is the log of how much more of the toxic
    texts than of the others have it, less one standard error. All terms of at least
    ``min_weight`` in ``min_texts`` toxic texts stay, and all exception phrases seen in as
    many other texts and no toxic one; the sample bounds their number. Slope and middle of the score are fitted on the same sample.
    """
    prepare(spark)
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    rate = min(1.0, sample_docs / max(marked.count(), 1))
    few = marked.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(rate * (1 << 30))))
    # The sample bounds the size of what is broadcast.
    sample = materialise(spark, docs.select("doc_id", "text").join(F.broadcast(few), "doc_id").select("text", "toxic"), "labelled")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Lexicon({}, set(), 1.0, 10.0)

    def terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            found = [(t, y) for text, y in zip(part["text"], part["toxic"]) for t in _terms(set(fold(text).split()))]
            seen = pd.DataFrame(found, columns=["term", "toxic"]).value_counts().reset_index(name="n")
            yield seen

    seen = sample.mapInPandas(terms, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("good"))
    bad, good = F.col("bad") + 0.5, F.col("good") + 0.5
    weight = F.log(bad / (totals[1] + 1) / (good / (totals[0] + 1))) - F.sqrt(1 / bad + 1 / good)
    top = seen.filter(F.col("bad") >= min_texts).withColumn("weight", weight).filter(F.col("weight") >= min_weight)
    weights = {r["term"]: r["weight"] for r in top.collect()}
    lexicon = Lexicon(weights, set())
    if not weights:
        return Lexicon({}, set(), 1.0, 10.0)
    shared = spark.sparkContext.broadcast(lexicon)

    def phrases(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            found = []
            for text, y in zip(part["text"], part["toxic"]):
                folded, pairs = fold(text), set()
                for end, (size, _) in shared.value.automaton().iter(folded):
                    start = end - size + 1
                    stop = folded.find(" ", start + 1)
                    before, after = folded.rfind(" ", 0, start), folded.find(" ", stop + 1)
                    pairs |= {folded[before:stop + 1]} if before >= 0 else set()
                    pairs |= {folded[start:after + 1]} if after >= 0 else set()
                found += [(p, y) for p in pairs]
            yield pd.DataFrame(found, columns=["phrase", "toxic"])

    around = sample.mapInPandas(phrases, "phrase string, toxic int").groupBy("phrase").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    lexicon.exceptions = {r["phrase"] for r in around.filter((F.col("bad") == 0) & (F.col("good") >= min_texts)).collect()}
    shared = spark.sparkContext.broadcast(lexicon)

    def evidence(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            yield pd.DataFrame({"toxic": part["toxic"], "x": [shared.value.evidence(fold(t)) for t in part["text"]]})

    fitted = sample.mapInPandas(evidence, "toxic int, x double").groupBy("toxic", F.round("x", 2).alias("x")).count().toPandas()
    lexicon.slope, lexicon.middle = _calibrate(fitted["x"].to_numpy(), fitted["toxic"].to_numpy(), fitted["count"].to_numpy())
    return lexicon


def _calibrate(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and middle: the cut with fewest errors, and a slope by the spread of the evidence."""
    order = np.argsort(x)
    x, bad, good = x[order], (y * n)[order], ((1 - y) * n)[order]
    errors = np.append(0, np.cumsum(bad)) + good.sum() - np.append(0, np.cumsum(good))
    levels = np.concatenate([[x[0] - 0.1], x, [x[-1] + 0.1]])
    cut = np.where(np.append(True, x[1:] > x[:-1]), errors[:-1], errors.max() + 1)
    best = int(np.append(cut, errors[-1]).argmin())
    middle = (levels[best] + levels[best + 1]) / 2
    return float(4 / max(x.std(), 0.05)), float(middle)


def score_toxicity(spark: SparkSession, docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score, predicted)`` of every text; ``predicted`` is 1 from a score of 0.5.

    A null or empty text has no evidence and scores low. Rows are judged one by one by
    their text alone; an empty table gives an empty result.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(lexicon)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            score = np.array([shared.value.score(t) for t in part["text"]])
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": score, "predicted": (score >= 0.5).astype("int32")})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double, predicted int")
