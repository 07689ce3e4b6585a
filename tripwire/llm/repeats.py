"""Remove passages that repeat anywhere in a corpus, found with suffix arrays.

A suffix array of a whole corpus fits no machine, so the corpus is first cut into
groups that can't share a repeat. Every string of the least length is anchored at
its 48-byte gram with the smallest hash; equal strings have the same anchor gram, so
only strings under one gram need comparing. Grams that occur once are dropped, and of equal
surroundings one copy is enough.

For the texts of each group an enhanced suffix array is built over the places where
a repeat can begin. Scanning its common prefixes with a stack gives a tree of
intervals: all suffixes in one share a prefix. Those with different bytes before
them are maximal repeats, with all their occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare, slices, whole_groups

_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Bytes whose hash chooses where a passage is anchored.
_GRAM = 48
_PLACE = np.uint64((1 << 30) - 1)
# Different surroundings of one gram that are compared in one task; grams with more
# have their strings counted by hash instead.
_CROWD = 20_000
# At most this many grams are handled as frequent.
_FREQUENT = 1000
_CHUNK_BYTES = 750_000
# Texts that a task unpacks at once.
_UNPACKED_ROWS = 500


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    with np.errstate(over="ignore"):
        up, down = (np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, b, np.uint64))) for b in (
            np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))))
    return up, down


class SpanHashes:
    """64-bit hashes of any span of a byte string, equal for equal spans wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        up, self.down = _powers(max(20, len(data).bit_length()))
        with np.errstate(over="ignore"):
            self.sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)]))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        with np.errstate(over="ignore"):
            h = (self.sums[end] - self.sums[start]) * self.down[start]
            h = (h ^ (h >> np.uint64(32))) * _MIX
            return (h ^ (h >> np.uint64(32))) * _MIX


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def anchors(texts: list[bytes], least: int) -> pd.DataFrame:
    """Where every string of ``least`` bytes is anchored.

    A string is anchored at its gram with the smallest hash, the first of equals, so
    equal strings have their anchors at equal places. Returns per anchor: the text,
    ``key`` (hash of the gram), ``start`` and ``size`` of the context (all bytes of
    the strings anchored there), ``lead`` (bytes before the gram) and ``context``
    (hash of these bytes).
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(size) - size
    if len(data) < least:
        return pd.DataFrame({c: np.array([], np.int64) for c in ("text", "key", "start", "size", "lead", "context")})
    hashes = SpanHashes(data)
    n = len(data) - _GRAM + 1
    grams = hashes.of(slice(0, n), slice(_GRAM, _GRAM + n))
    place = (_sliding_min((grams & ~_PLACE) | np.arange(n, dtype=np.uint64), least - _GRAM + 1) & _PLACE).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), size)
    whole = owner[:len(place)] == owner[least - 1:]
    starts = np.flatnonzero(whole)
    at, text = place[starts], owner[starts]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))[:len(at)])
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    start, end, at = starts[first], starts[last] + least, at[first]
    lead = at - start
    with np.errstate(over="ignore"):
        context = hashes.of(start, end) + lead.astype(np.uint64) * _MIX
    return pd.DataFrame({"text": text[first], "key": grams[at].view(np.int64), "start": start - begin[text[first]],
                         "size": end - start, "lead": lead, "context": context.view(np.int64)})


def maximal_repeats(data: bytes, begin: np.ndarray, size: np.ndarray, least: int) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Maximal repeats of at least ``least`` bytes within and between the given parts of ``data``.

    Returns places in suffix order and intervals ``(first, last, length)`` of them: the
    ``length`` bytes from each of these places are equal, and can't all be extended
    by a byte on either side.
    """
    flat = np.frombuffer(data, np.uint8)
    hashes = SpanHashes(flat)
    room = np.maximum(size - least + 1, 0)
    at = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + np.repeat(begin, room)
    end = np.repeat(begin + size, room)
    # The byte before; a part's first place has none and counts as different.
    left = np.where(at == np.repeat(begin, room), -1 - at, flat[np.maximum(at - 1, 0)])
    _, group, count = np.unique(hashes.of(at, at + least), return_inverse=True, return_counts=True)
    low, high = np.full(len(count), np.iinfo(np.int64).max), np.full(len(count), np.iinfo(np.int64).min)
    np.minimum.at(low, group, left)
    np.maximum.at(high, group, left)
    open_ = ((count > 1) & (low < high))[group]
    at, end, left = at[open_], end[open_], left[open_]
    if not len(at):
        return at, []
    texts = [data[a:e] for a, e in zip(at.tolist(), end.tolist())]
    order = np.array(sorted(range(len(texts)), key=texts.__getitem__))
    at, end, left = at[order], end[order], left[order].tolist()
    # Common prefixes of neighbours, by halving the possible lengths.
    same, over = np.zeros(len(at) - 1, np.int64), np.minimum(end[1:] - at[1:], end[:-1] - at[:-1]) + 1
    while (over - same > 1).any():
        middle = (same + over) // 2
        equal = hashes.of(at[:-1], at[:-1] + middle) == hashes.of(at[1:], at[1:] + middle)
        same, over = np.where(equal, middle, same), np.where(equal, over, middle)
    intervals: list[tuple[int, int, int]] = []
    stack: list[list] = []  # length, first place, the byte before all places or None if they differ
    for i, length in enumerate([*same.tolist(), 0]):
        first, before = i, left[i]
        while stack and stack[-1][0] > length:
            depth, first, known = stack.pop()
            known = known if known == before else None
            if known is None:
                intervals.append((first, i, depth))
            before = known
        if length >= least:
            if stack and stack[-1][0] == length:
                stack[-1][2] = stack[-1][2] if stack[-1][2] == before else None
            else:
                stack.append([length, first, before])
    return at, intervals


def _covered(frame: pd.DataFrame, least: int) -> pd.DataFrame:
    """Per context the stretch that repeats in another; all its repeats hold the anchor, so there is one."""
    size = frame["data"].str.len().to_numpy(np.int64)
    begin = np.cumsum(size) - size
    at, intervals = maximal_repeats(b"".join(frame["data"]), begin, size, least)
    reach = np.zeros(len(at), np.int64)
    for first, last, length in sorted(intervals, key=lambda x: x[2]):
        reach[first:last + 1] = length
    part = np.searchsorted(begin, at, side="right") - 1
    low, high = size.copy(), np.zeros(len(size), np.int64)
    used = reach > 0
    np.minimum.at(low, part[used], (at - begin[part])[used])
    np.maximum.at(high, part[used], (at - begin[part] + reach)[used])
    return frame[["key", "context"]].assign(low=low, high=high)[high > 0]


def _packed(docs: DataFrame) -> DataFrame:
    """``(row, doc_id, size, data)``: compressed UTF-8 texts, ready to be moved."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = pa.Codec("zstd", 1)
        for frame in frames:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in frame["text"]]
            yield pd.DataFrame({"row": frame["row"], "doc_id": frame["doc_id"], "size": [len(t) for t in texts],
                                "data": [codec.compress(t, asbytes=True) for t in texts]})

    return _rows(docs).withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        run, "row long, doc_id string, size long, data binary")


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")


def _few(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for start in range(0, len(frame), _UNPACKED_ROWS):
            yield frame.iloc[start:start + _UNPACKED_ROWS]


def _unpack(data: bytes, size: int) -> bytes:
    return pa.Codec("zstd").decompress(data, size, asbytes=True)


def repeated_spans(spark: SparkSession, docs: DataFrame, least: int = 400) -> DataFrame:
    """``(row, start, end)`` of stretches in bytes that cover every repeated string of ``least`` bytes.

    ``row`` is a hash of id and text. Stretches of one row may overlap.
    """
    if least < 2 * _GRAM:
        raise ValueError(f"repeats must have at least {2 * _GRAM} bytes")
    prepare(spark)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            found = anchors([(t or "").encode("utf-8", "surrogatepass") for t in part["text"]], least)
            yield found.assign(row=part["row"].to_numpy()[found["text"]])[["row", "key", "context", "start", "size"]]

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _few(frames):
            rows = [(c["key"], c["context"], text[c["start"]:c["start"] + c["size"]])
                    for data, size, needs in zip(frame["data"], frame["size"], frame["needs"])
                    for text in [_unpack(data, size)] for c in needs]
            yield pd.DataFrame(rows, columns=["key", "context", "data"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in whole_groups(frames, ["key"]):
            held.append(frame)
            size += frame["data"].str.len().sum()
            if size > _CHUNK_BYTES:
                yield _covered(pd.concat(held, ignore_index=True), least)
                held, size = [], 0
        if held:
            yield _covered(pd.concat(held, ignore_index=True), least)

    found = materialise(spark, _rows(docs).select("row", "text").mapInPandas(
        find, "row long, key long, context long, start int, size int"), "anchors")
    keys = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("context") != F.max("context")).alias("mixed"))
    shared = materialise(spark, _with_keys(found, materialise(spark, keys.filter("n > 1"), "keys")), "shared")
    # One copy of each different surrounding, fetched from a text it was seen in.
    contexts = materialise(spark, shared.filter("mixed").groupBy("key", "context").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "size")).alias("seen")), "contexts")
    needs = contexts.groupBy("seen.row").agg(F.collect_set(F.struct("key", "context", "seen.start", "seen.size")).alias("needs"))
    texts = _packed(docs).select("row", "size", "data").join(needs, "row").drop("row").mapInPandas(
        cut, "key long, context long, data binary")
    crowded = materialise(spark, contexts.groupBy("key").count().filter(F.col("count") > _CROWD).select("key"), "crowded")
    is_crowded = not crowded.isEmpty()
    if is_crowded:
        texts = materialise(spark, texts, "texts")
    apart = texts.join(crowded, "key", "left_anti") if is_crowded else texts
    covered = apart.repartition("key").sortWithinPartitions("key").mapInPandas(compare, "key long, context long, low long, high long")
    if is_crowded:
        covered = covered.union(_counted(texts.join(crowded, "key", "left_semi"), least))
    # Surroundings seen more than once repeat as a whole.
    covered = contexts.filter("n > 1").select("key", "context", F.lit(0).cast("long").alias("low"), F.col("seen.size").cast("long").alias("high")).union(
        materialise(spark, covered, "covered").join(contexts.filter("n = 1").select("key", "context"), ["key", "context"], "left_semi"))
    part = shared.filter("mixed").join(covered, ["key", "context"]).select("row", F.col("start") + F.col("low"), F.col("start") + F.col("high"))
    return shared.filter("not mixed").select("row", F.col("start").cast("long").alias("start"), (F.col("start") + F.col("size")).cast("long").alias("end")).union(part)


def _with_keys(found: DataFrame, keys: DataFrame) -> DataFrame:
    """Anchors whose gram is in ``keys``, with its ``mixed``.

    Grams that make up over a share of all anchors are so few that they go to every
    task; their anchors stay where they are.
    """
    often = F.col("n") > found.count() / _FREQUENT
    frequent = F.broadcast(keys.filter(often).drop("n"))
    rest = found.join(frequent.select("key"), "key", "left_anti").join(keys.filter(~often).drop("n"), "key")
    return found.join(frequent, "key").unionByName(rest)


def _counted(texts: DataFrame, least: int) -> DataFrame:
    """What ``_covered`` finds, for grams with too many surroundings for one task: each string is counted by its hash."""
    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, context, data in zip(frame["key"], frame["context"], frame["data"]):
                at = np.arange(len(data) - least + 1)
                yield pd.DataFrame({"key": key, "context": context, "at": at, "string": SpanHashes(
                    np.frombuffer(data, np.uint8)).of(at, at + least).view(np.int64)})

    every = texts.mapInPandas(strings, "key long, context long, at long, string long")
    repeated = every.groupBy("string").count().filter("count > 1").select("string")
    return every.join(repeated, "string").groupBy("key", "context").agg(F.min("at").alias("low"), (F.max("at") + least).alias("high"))


def remove_repeats(spark: SparkSession, docs: DataFrame, least: int = 400) -> DataFrame:
    """Remove every byte that a string of ``least`` bytes covers which also starts elsewhere.

    Texts are UTF-8 bytes, null is empty. Strings are judged on the input, within and
    across texts; all occurrences go. Returns ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs removed), ``kept`` (the remaining bytes) and ``kept_sha256`` for
    every row. Rows repeated under one id are occurrences of their own. An empty
    table gives an empty result.
    """
    spans = repeated_spans(spark, docs, least).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _few(frames):
            rows = []
            for doc_id, size, data, found in zip(frame["doc_id"], frame["size"], frame["data"], frame["spans"]):
                text, kept, done, removed, runs = _unpack(data, size), [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in (found if found is not None else [])):
                    if start > done or not runs:
                        kept.append(text[done:start])
                        runs, done = runs + 1, start
                    removed, done = removed + max(0, end - done), max(done, end)
                rest = b"".join([*kept, text[done:]])
                rows.append((doc_id, size, removed, runs, rest, hashlib.sha256(rest).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kind = docs.schema["doc_id"].dataType
    return _packed(docs).join(spans, "row", "left").drop("row").mapInPandas(
        run, "doc_id string, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string").withColumn(
        "doc_id", F.col("doc_id").cast(kind))
