"""Language identification with one Bloom filter for all languages.

Each slot of the filter is a bit mask with one bit per language. A gram is a letter
with its neighbours, or the letter alone in scripts that have hundreds of them, such
as Chinese, Japanese and Korean, whose triples hardly ever recur. It is stored by setting its language's bit in three slots; looking it up ANDs
those slots, which gives at once every language that has the gram. A text's grams
are looked up, the hits counted per language and corrected for the share of false
positives that the language's fill predicts; the language with most hits wins.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare, slices

UNKNOWN = "und"
_SPACE, _END = 32, 10
_HASHES = 3
# Scripts whose letters stand for syllables or words: Ethiopic to Canadian syllabics, kana
# to Vai, Hangul, compatibility ideographs, half-width kana, and the planes of rare ideographs.
_LARGE_SCRIPTS = [(0x1200, 0x167F), (0x3040, 0xA63F), (0xAC00, 0xD7A3), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """Per code point its lower-case letter, itself for a combining mark, else a space."""
    fold = np.full(0x110000, _SPACE, np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            fold[point] = ord(char.lower()[0])
        elif point > 767 and unicodedata.category(char)[0] == "M":
            fold[point] = point
    fold[_END] = _END
    return fold


def text_grams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all grams, one per letter or word end, and the text each is from.

    A gram has three letters, word ends included, or one of a large script. Anything that isn't a letter counts as one space between words. A text without
    a letter has no grams.
    """
    flat = "\n".join(" " + (t or "").replace("\n", " ") + " " for t in texts)
    points = _folding()[np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), np.uint32)]
    owner = np.cumsum(points == _END)
    keep = (points != _END) & np.append(True, (points[1:] != _SPACE) | (points[:-1] != _SPACE))
    points, owner = points[keep].astype(np.uint64), owner[keep]
    large = np.zeros(len(points), bool)
    if len(points) and points.max() >= _LARGE_SCRIPTS[0][0]:
        for first, last in _LARGE_SCRIPTS:
            large |= (points >= first) & (points <= last)
    alone, points = points, np.where(large, np.uint64(_SPACE), points)
    with np.errstate(over="ignore"):
        grams = ((points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F)
                 + points[2:]) * np.uint64(0x165667B19E3779F9)
        grams = np.where(large[1:-1], alone[1:-1] * np.uint64(0x9E3779B97F4A7C15), grams)
        grams ^= grams >> np.uint64(32)
    same = owner[2:] == owner[:-2]
    return grams[same], owner[2:][same]


@dataclass
class LanguageFilter:
    """The filter and, per language, the share of its bits that are set and of its labelled texts' grams that it has."""

    languages: list[str]
    slots: np.ndarray  # (slots, 64-bit words per mask)
    fill: np.ndarray
    reach: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, language: np.ndarray, reach: np.ndarray, bits: int) -> LanguageFilter:
        slots = np.zeros((1 << bits, -(-len(languages) // 64)), np.uint64)
        for at in cls._places(grams, bits):
            np.bitwise_or.at(slots, (at, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))
        fill = np.array([(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(languages))])
        return cls(languages, slots, fill, reach)

    @staticmethod
    def _places(grams: np.ndarray, bits: int) -> list[np.ndarray]:
        return [(grams >> np.uint64(i * 64 // _HASHES) & np.uint64((1 << bits) - 1)).astype(np.int64) for i in range(_HASHES)]

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``(lang_pred, score, coverage)`` of each text."""
        grams, owner = text_grams(texts)
        bits = int(len(self.slots)).bit_length() - 1
        masks = None
        for at in self._places(grams, bits):
            masks = self.slots[at] if masks is None else masks & self.slots[at]
        total = np.bincount(owner, minlength=len(texts))
        share = np.zeros((len(texts), len(self.languages)))
        for i, fill in enumerate(self.fill):
            hit = masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
            found = np.bincount(owner, weights=hit.astype(float), minlength=len(texts)) / np.maximum(total, 1)
            wrong = fill ** _HASHES
            share[:, i] = np.clip((found - wrong) / max(1 - wrong, 1e-9), 0, 1)
        best = share.argmax(axis=1) if self.languages else np.zeros(len(texts), int)
        known = (total > 0) & bool(self.languages)
        top = share[np.arange(len(texts)), best] if self.languages else np.zeros(len(texts))
        names = np.array([*self.languages, UNKNOWN], object)
        return pd.DataFrame({
            "lang_pred": names[np.where(known, best, len(self.languages))],
            "score": np.where(known, top / np.maximum(share.sum(axis=1), 1e-9), 0.0),
            "coverage": np.where(known, np.minimum(top / np.maximum(self.reach[best], 1e-9), 1), 0.0) if self.languages else 0.0})


def learn_languages(spark: SparkSession, labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id", rows_per_language: int = 2000,
                    known_share: float = 0.9, bits: int = 18, max_languages: int = 1024) -> LanguageFilter:
    """Fit the filter on about ``rows_per_language`` labelled texts of each language.

    The sample is taken by a hash of the id, so reruns agree. A language's grams
    are its most frequent ones, as many as make up ``known_share`` of the sample,
    without those that are over three times as frequent in another language. Rows
    without a text or a language are ignored.

    More than ``max_languages`` different labels raise an error, as such a column
    doesn't hold languages.
    """
    prepare(spark)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.col(id_col).alias("id")).dropna(
        subset=["text", "lang"])
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().limit(max_languages + 1).collect()}
    if len(counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages: {lang_col} doesn't hold languages")
    languages = sorted(counts, key=lambda x: (-counts[x], x))
    if not languages:
        return LanguageFilter.build([], np.array([], np.uint64), np.array([], np.int64), np.array([]), bits)
    limit = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1, rows_per_language / n) * (1 << 30)))])
    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < F.element_at(limit, F.col("lang")))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            grams, owner = text_grams(part["text"].tolist())
            own = part["lang"].to_numpy()[owner]
            for lang in set(own):
                gram, n = np.unique(grams[own == lang], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram.view(np.int64), "n": n})

    seen = materialise(spark, sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n")), "grams").withColumn("step", F.floor(F.log2("n") * 8))
    # Grams of like frequency are kept or left out together.
    steps = seen.groupBy("lang", "step").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "step"], ascending=[True, False])
    if not len(steps):
        return LanguageFilter.build(languages, np.array([], np.uint64), np.array([], np.int64), np.zeros(len(languages)), bits)
    total = steps.groupby("lang")["n"].sum()
    before = steps.groupby("lang")["n"].cumsum() - steps["n"]
    least = steps[before < known_share * steps["lang"].map(total)].groupby("lang")["step"].min()
    of = lambda table: F.element_at(F.create_map(*[F.lit(x) for k, n in table.items() for x in (k, int(n))]), F.col("lang"))
    shares = seen.withColumns({"share": F.col("n") / of(total), "kept": F.col("step") >= of(least)})
    top = shares.groupBy("gram").agg(F.max("share").alias("top"), F.collect_list(F.when(F.col("kept"), F.struct("lang", "share"))).alias("in"))
    common = top.select("gram", "top", F.inline("in")).filter(F.col("share") * 3 >= F.col("top")).select("lang", "gram", "share").toPandas()
    place = {lang: i for i, lang in enumerate(languages)}
    return LanguageFilter.build(languages, common["gram"].to_numpy(np.int64).view(np.uint64), common["lang"].map(place).to_numpy(np.int64),
                                common.groupby("lang")["share"].sum().reindex(languages, fill_value=0.0).to_numpy(), bits)


def identify_language(spark: SparkSession, docs: DataFrame, model: LanguageFilter,
                      keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``coverage`` to the columns ``keep``.

    ``score`` (0 to 1) is the winner's part of all languages' corrected hits,
    ``coverage`` (0 to 1) the share of the text's grams that the winner has, measured
    against the share that it has of its own labelled texts. Both are 0 for a text
    that no language knows a gram of; it gets the most frequent one. A null text or
    one without a letter is ``und`` with score 0, as is every text if no language
    was learned. Each row is judged by its text alone; repeated rows get the same answer.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(model)
    given = docs.select(F.struct(*keep).alias("row"), "text")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            yield pd.concat([part[["row"]], shared.value.predict(part["text"].tolist())], axis=1)

    schema = f"row {given.schema['row'].dataType.simpleString()}, lang_pred string, score double, coverage double"
    return given.mapInPandas(run, schema).select("row.*", "lang_pred", "score", "coverage")
