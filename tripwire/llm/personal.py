"""Personal data in texts: exact patterns, and boosted trees for what they miss.

Strict patterns with validation give the base spans, which always count. Generators
with loose patterns propose further, overlapping spans: other separators, missing
plus signs, spelled-out ``at`` and ``dot``, numbers that run into each other. Trees
judge them by format and context, and thresholds set per kind on held-out
candidates select those that are redacted as well.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.boosting import BoostedTrees
from tripwire.llm.common import prepare, slices

# Held-out candidates of a kind that a threshold needs at least.
_LEAST_HELD = 20
KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


_DIGIT = re.compile("[0-9]")
_LOCAL_REVERSED = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = re.compile(r"\s?[\[(]\s?(?:at|@)\s?[\])]\s?|\s(?:at|AT)\s|\s?@\s?")
_LOOSE_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\s?[\[(]\s?(?:dot|\.)\s?[\])]\s?|\s(?:dot|DOT)\s|\.)[A-Za-z0-9-]{1,63}){1,5}")
_LOOSE = {
    "ip": re.compile(r"(?<![0-9])[0-9]{1,3}(?:\s?[\[(]?(?:\.|dot)[\])]?\s?[0-9]{1,3}){3}(?![0-9])"),
    "card": re.compile(r"(?<![0-9])(?:[0-9]{4}(?:[ ./_-]{0,2}[0-9]{4}){3}|3[47][0-9]{2}[ ./_-]?[0-9]{6}[ ./_-]?[0-9]{5})(?![0-9])"),
    "phone": re.compile(r"(?<![0-9])(?:\+|00)?(?:[0-9]{1,3}[ ./-]{0,2})?\(?[0-9]{3}\)?[ ./-]{0,2}[0-9]{3}[ ./-]{0,2}[0-9]{4}(?![0-9])"),
}
# Any digits with the usual separators; as phone numbers, 8 to 15 of them are proposed.
_RUN = re.compile(r"(?<![0-9])(?:\+|\(\+?)?[0-9](?:[ ./()-]{0,3}+[0-9])++")


def luhn(digits: str) -> bool:
    """True if the check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first: around each @ the whole run before it and the domain after it."""
    free, floor, at = 0, 0, text.find("@")
    while at >= 0:
        start = at - _LOCAL_REVERSED.match(text[max(floor, free):at][::-1]).end()
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield Span("email", start, found.end())
            free = found.end()
        floor = at + 1
        at = text.find("@", max(floor, free))


def _octets(text: str) -> bool:
    """True if all numbers of a dotted text are at most 255."""
    return all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in text.split(".")))


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and start."""
    spans = list(_emails(text))
    if not _DIGIT.search(text):
        return spans
    spans += [Span("ip", *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
    spans += [Span("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        spans += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def proposals(text: str) -> list[Span]:
    """Loose candidates of every kind; they may overlap."""
    found = []
    for m in _AT.finditer(text):
        size, local = 64, 64
        while local == size:  # the name may go on before what was looked at
            size *= 2
            local = _LOCAL_REVERSED.match(text[max(0, m.start() - size):m.start()][::-1]).end()
        domain = _LOOSE_DOMAIN.match(text, m.end())
        if local and domain:
            found.append(Span("email", m.start() - local, domain.end()))
    if _DIGIT.search(text):
        found += [Span(kind, *m.span()) for kind, pattern in _LOOSE.items() for m in pattern.finditer(text)]
        found += [Span("phone", *m.span()) for m in _RUN.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return list(dict.fromkeys(found))


def features(kind: str, span: str, before: str, after: str) -> list[float]:
    """Format of a candidate and of the 20 characters on either side."""
    groups = [len(g) for g in re.findall("[0-9]+", span)] or [0]
    digits = _digits(span)
    parts = re.findall("[0-9]+", span)
    near = before + after
    labels = re.split(r"\W+", span)
    return [
        *(float(kind == k) for k in KINDS), len(span), len(digits), len(groups), max(groups), min(groups), groups[-1],
        span.count("."), span.count("-"), span.count(" "), span.count("(") + span.count("["), float(span[:1] == "+"),
        float(13 <= len(digits) <= 19 and luhn(digits)), float(len(parts) == 4 and all(len(p) < 4 and int(p) < 256 for p in parts)),
        float("@" in span), len(labels), len(labels[-1]), float(any(c.isdigit() for c in labels[0])),
        float(before[-1:].isalnum()), float(after[:1].isalnum()), len(_digits(near)) / max(len(near), 1),
        float(bool(re.search(r"(?i)mail|contact|tel|phone|call|fax|card|visa|addr|\bip\b", before)))]


def _national(first: str, separator: str, *sizes: int) -> Callable[[str], str]:
    """Writes the last digits of a number after ``first``, in groups of the given sizes."""
    def write(span: str) -> str:
        digits = iter(first + (2 * _digits(span))[len(first) - sum(sizes):])
        return separator.join("".join(islice(digits, n)) for n in sizes)
    return write


# Other ways to write a span of each kind; the trees learn from them too.
_VARIANTS = {
    "email": [lambda s: s.replace("@", " at ").replace(".", " dot "), lambda s: s.replace("@", "[at]"),
              lambda s: s.replace("@", " [at] ").replace(".", " [dot] "),
              lambda s: s.replace("@", " (at) ").replace(".", "(dot)")],
    "ip": [lambda s: s.replace(".", "[.]"), lambda s: s.replace(".", " . ")],
    "card": [lambda s: ".".join(re.findall("....", _digits(s))), lambda s: "/".join(re.findall("....", _digits(s)))],
    "phone": [lambda s: s.lstrip("+"), lambda s: s[s.find("("):] if "(" in s else s[1:], lambda s: re.sub(r"[ ()-]+", ".", s.lstrip("+")).strip("."),
              _national("0", " ", 2, 2, 2, 2, 2), _national("0", ".", 2, 2, 2, 2, 2), _national("0", " ", 3, 4, 4), _national("0", " ", 5, 6),
              _national("0", " ", 4, 7), _national("", "-", 3, 3, 4)],
}


def _context(text: str, span: Span) -> tuple[str, str]:
    return text[max(0, span.start - 20):span.start], text[span.end:span.end + 20]


def fails(kind: str, span: str, before: str, after: str) -> bool:
    """True if a candidate breaks a rule that all data of its kind keeps; one that doesn't may be real."""
    digits = _digits(span)
    if kind == "email":
        # "us at example.com" names a site.
        site = re.fullmatch(r"[a-z]+ at [^\s\[(]+", span) and not re.search(r"(?i)mail|contact|write", before)
        return bool(site) or not re.search(r"(?<![A-Za-z0-9])(?:[a-z]{2,24}|[A-Z]{2,24})$", span)
    if before[-1:].isalnum() or re.search(r"[0-9][ .,/-]$", before) or re.match(r"\w|[ .,/-][0-9]", after):
        return True
    if kind == "ip":
        return not _octets(".".join(re.findall("[0-9]+", span)))
    if kind == "card":
        return not luhn(digits)
    local = digits[-10:]
    american = len(digits) == 10 + (digits[0] == "1") and local[0] > "1" and local[3] > "1"
    if span[0] == "+" or digits[0] == "0" and 9 <= len(digits) <= 15 or american:
        return False
    # Plain numbers, dates, spans of years and amounts.
    return bool(re.fullmatch(r"[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+|(?:19|20)[0-9]{2}[ ./-].*|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}.*", span)
                or len(digits) == 10 and re.fullmatch(r"\(?[0-9]{3}\)?[ ./-]*[0-9]{3}[ ./-]*[0-9]{4}", span))


def _training_rows(text: str) -> Iterator[tuple[str, int, list[float]]]:
    base = base_spans(text)
    for span in base:
        own = text[span.start:span.end]
        for form in (own, *(v(own) for v in _VARIANTS[span.kind])):
            yield span.kind, 1, features(span.kind, form, *_context(text, span))
    for span in proposals(text):
        own = text[span.start:span.end]
        if not _overlaps(span, base) and fails(span.kind, own, *_context(text, span)):
            yield span.kind, 0, features(span.kind, own, *_context(text, span))


def _overlaps(span: Span, others: list[Span]) -> bool:
    return any(span.start < o.end and o.start < span.end for o in others)


@dataclass
class SpanJudge:
    """The trees and, per kind, the lowest probability that selects a candidate."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Base spans, and all spans: base ones and selected candidates apart from them and each other."""
        base = base_spans(text)
        open_ = [s for s in proposals(text) if not _overlaps(s, base)]
        if not open_:
            return base, base
        scores = self.trees.predict(np.array([features(s.kind, text[s.start:s.end], *_context(text, s)) for s in open_]))
        chosen: list[Span] = []
        for score, span in sorted(zip(scores.tolist(), open_), key=lambda x: (-x[0], x[1])):
            if score >= self.thresholds[span.kind] and not _overlaps(span, chosen):
                chosen.append(span)
        return base, sorted([*base, *chosen], key=lambda s: (KINDS.index(s.kind), s.start))


def learn_spans(spark: SparkSession, docs: DataFrame, sample_docs: int = 20_000, precision: float = 0.98) -> SpanJudge:
    """Fit trees and thresholds on candidates from about ``sample_docs`` documents.

    Base spans and their other spellings are positive. Negative are loose candidates
    that touch no base span and fail a check of their kind; others may be real data
    and teach nothing. Of more than five candidates a document, in all, a part drawn by
    hash is used. A quarter of the candidates is held out to set, per kind, the lowest
    threshold of at least 0.5 that keeps the wanted precision; a kind with fewer than
    ``_LEAST_HELD`` of them is left to the base patterns.
    """
    prepare(spark)
    rate = min(1.0, sample_docs / max(docs.count(), 1))
    sample = docs.select("doc_id", "text").filter(
        F.col("text").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.lit(int(rate * (1 << 30)))))

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            found = [row for text in part["text"] for row in _training_rows(text)]
            yield pd.DataFrame(found, columns=["kind", "label", "x"])

    seen = sample.mapInPandas(rows, "kind string, label int, x array<double>")
    seen = seen.withColumn("order", F.xxhash64("kind", "label", "x")).orderBy("order").limit(5 * sample_docs).toPandas()
    if not len(seen):
        return SpanJudge(BoostedTrees.fit(np.zeros((0, 1)), np.zeros(0)), dict.fromkeys(KINDS, 1.1))
    x, y, held = np.stack(seen["x"]), seen["label"].to_numpy(float), np.arange(len(seen)) % 4 == 0
    trees = BoostedTrees.fit(x[~held], y[~held])
    score, thresholds = trees.predict(x), {}
    for kind in KINDS:
        own = held & (seen["kind"] == kind).to_numpy()
        order = np.argsort(-score[own], kind="stable")
        ranked = np.append(score[own][order], 0.0)
        good = np.flatnonzero(np.cumsum(y[own][order]) >= precision * np.arange(1, own.sum() + 1))
        # Halfway between the last candidate that is let in and the next one.
        thresholds[kind] = max(0.5, float(ranked[good[-1]:good[-1] + 2].mean())) if len(good) else 0.9
        if own.sum() < _LEAST_HELD:
            thresholds[kind] = 1.1
    return SpanJudge(trees, thresholds)


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; of overlapping spans the first names the whole stretch."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done:span.start], f"[{span.kind.upper()}]"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def find_personal_data(spark: SparkSession, docs: DataFrame, judge: SpanJudge, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Spans of every text and the text without them.

    Returns per row the columns ``keep``, the number of base spans of each kind,
    ``base_sha256`` (of the base spans written ``kind:start:end`` and joined by
    commas, positions in characters), ``spans`` (all spans, written likewise) and
    ``redacted`` (null for a null text, which has no spans). Rows are judged one by
    one, so repeated rows and ids get the same answer; an empty table gives an
    empty result.
    """
    prepare(spark)
    shared = spark.sparkContext.broadcast(judge)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            rows = []
            for row, text in zip(part["row"], part["text"]):
                base, spans = shared.value.spans(text or "")
                rows.append((row, *(sum(s.kind == k for s in base) for k in KINDS),
                             hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans),
                             text if text is None or not spans else redact(text, spans)))
            yield pd.DataFrame(rows, columns=["row", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "redacted"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    given = docs.select(F.struct(*keep).alias("row"), "text")
    found = given.mapInPandas(run, f"row {given.schema['row'].dataType.simpleString()}, {counts}, "
                                   "base_sha256 string, spans string, redacted string")
    return found.select("row.*", *found.columns[1:])
