"""Near duplicates by SimHash fingerprints, joined on Golay-code keys.

A 64-bit fingerprint is cut into two halves of 32 bits. Two fingerprints that
differ in at most three bits differ in at most one bit of some half. That half
gives the keys they are joined on: its first 23 bits as they are (the differing bit
is among the last nine), and the indices of all Golay codewords within four bits of
the first 23, each with the last nine bits (the differing bit is among the first
23). Every 23-bit word is within three bits of exactly one codeword, so words one
bit apart always share an index. The keys have 21 and 23 bits, and a half gives
six on average. Candidates are verified by counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare, slices, whole_groups
from tripwire.llm.shingles import shingle_hashes
from tripwire.operators.graph import connected_components

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
_GENERATOR = 0b110001110101
_WORD_BITS, _CHECK_BITS = 23, 11
# The keys above find every pair up to this distance.
MAX_BITS = 3
# Fingerprints under one key that one task compares with each other; larger groups
# are dealt out as pairs of blocks.
_BLOCK = 8192


def _syndrome(words: np.ndarray) -> np.ndarray:
    rest = words.astype(np.int64)
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        rest = np.where(rest >> bit & 1, rest ^ (_GENERATOR << (bit - _CHECK_BITS)), rest)
    return rest


@lru_cache(maxsize=1)
def _near_errors() -> np.ndarray:
    """Per syndrome the error patterns of up to four bits, padded with -1."""
    patterns = np.array([sum(1 << b for b in bits) for k in range(5) for bits in combinations(range(_WORD_BITS), k)])
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    sizes = np.bincount(syndromes, minlength=1 << _CHECK_BITS)
    column = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    table = np.full((1 << _CHECK_BITS, sizes.max()), -1)
    table[syndromes[order], column] = patterns[order]
    return table


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of uint64 fingerprints: row numbers and one int64 key per row."""
    rows, keys = [], []
    for half in range(2):
        bits = (fingerprints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        word, tail = bits >> 9, bits & 511
        rows.append(np.arange(len(bits)))
        keys.append(half << 25 | 1 << 24 | word)
        errors = _near_errors()[_syndrome(word)]
        row, column = np.nonzero(errors >= 0)
        index = (word[row] ^ errors[row, column]) >> _CHECK_BITS
        rows.append(row)
        keys.append(half << 25 | index << 9 | tail[row])
    return np.concatenate(rows), np.concatenate(keys)


def simhash(texts: list[str | None], words: int) -> np.ndarray:
    """SimHash of each text as uint64: a bit is 1 if over half of the shingle hashes set it."""
    hashes, count = shingle_hashes(texts, words)
    out = np.zeros(len(texts), np.uint64)
    if len(hashes):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
        full = np.flatnonzero(count)
        starts = (np.cumsum(count) - count)[full]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[full] = np.packbits(ones * 2 > count[full][:, None], axis=1).view(">u8").ravel()
    return out


def add_fingerprint(spark: SparkSession, docs: DataFrame, words: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number.

    A null text and one without words have fingerprint 0.
    """
    prepare(spark)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(frames, "text"):
            yield pd.DataFrame({"id": part["id"], "fingerprint": simhash(part["text"].tolist(), words).view(np.int64)})

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run, "id long, fingerprint long")


def hex_fingerprint(column: str) -> Column:
    return F.lower(F.lpad(F.hex(column), 16, "0"))


def _forest(values: np.ndarray, bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join whatever values are connected, one fewer than each component's size."""
    left, right, rest = [], [], values
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            seed = front.pop()
            near = np.bitwise_count(rest ^ seed) <= bits
            if near.any():
                found, rest = rest[near], rest[~near]
                front.extend(found)
                left.append(np.full(len(found), seed))
                right.append(found)
    return left, right


def _bucket_links(frame: pd.DataFrame, bits: int) -> pd.DataFrame:
    """Links within the groups of equal ``(key, block)``, which are contiguous."""
    values = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
    group = frame["key"].to_numpy(np.int64) * (1 << 36) + frame["block"].to_numpy(np.int64)
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    sizes = np.diff(np.append(starts, len(group)))
    left, right = [], []
    small = np.repeat(sizes <= 16, sizes)
    for step in range(1, 16):
        near = small[step:] & (group[step:] == group[:-step])
        if not near.any():
            break
        at = np.flatnonzero(near)
        at = at[np.bitwise_count(values[at] ^ values[at + step]) <= bits]
        left.append(values[at])
        right.append(values[at + step])
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        a, b = _forest(values[start:start + size], bits)
        left.extend(a)
        right.extend(b)
    join = lambda parts: np.concatenate([np.array([], np.uint64), *parts]).view(np.int64)
    return pd.DataFrame({"a": join(left), "b": join(right)})


def near_links(spark: SparkSession, fingerprints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all different fingerprints at most ``bits`` apart.

    ``fingerprints`` has one row per value. Within a group of candidates only
    enough links to hold it together are returned, not every pair.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"bits must be 0 to {MAX_BITS}")
    prepare(spark)

    def to_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64)
            rows, keys = golay_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": values[rows]})

    def link(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["key", "block"]):
            yield _bucket_links(frame, bits)

    keyed = materialise(spark, fingerprints.select("fingerprint").mapInPandas(to_keys, "key long, fingerprint long"), "keys")
    crowded = keyed.groupBy("key").count().filter(F.col("count") > _BLOCK).select(
        "key", F.ceil(F.col("count") / _BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pair = lambda other: F.least(own, other) * (1 << 18) + F.greatest(own, other)
    dealt = keyed.join(crowded, "key", "left").select(
        "key", "fingerprint", F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
            F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), pair))).alias("block"))
    return dealt.repartition("key", "block").sortWithinPartitions("key", "block").mapInPandas(
        link, "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 3, bits: int = 3, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most ``bits`` bits.

    Returns ``(doc_id, fingerprint, component_id)``, a row for each input row under
    the input's id name; ``component_id`` is the smallest id of the group. Equal
    fingerprints are compared once, however many rows share them. Texts without
    words share fingerprint 0. Rows repeated under one id stay repeated; an empty
    table gives an empty result. Other columns are not read.
    """
    prints = materialise(spark, add_fingerprint(spark, docs, words, id_col, text_col), "fingerprints")
    distinct = materialise(spark, prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct")
    linked = connected_components(spark, near_links(spark, distinct, bits))
    group = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    first = group.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialise(spark, group.join(first, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), hex_fingerprint("fingerprint").alias("fingerprint"), "component_id")
