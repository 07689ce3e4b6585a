"""Near-duplicate embeddings by product quantisation.

Vectors are put into coarse inverted lists by their nearest centroid, and what is
left after subtracting it is coded by the nearest codeword in each of several
subspaces. A vector searches the lists, from its own on, whose border is near enough
for a neighbour beyond it, so each pair meets once and counts for both. How near is
measured: sampled vectors are compared with all others, which tells how far neighbours
lie apart in the directions from list to list. In a list a vector adds up tabled
distances from itself to the codewords, drops whatever is too far even after
the known coding error, and compares the rest by exact cosine. Neighbouring lists
share a shelf, and a vector is sent once to each shelf it searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare, whole_groups
from tripwire.llm.components import local_roots
from tripwire.operators.graph import connected_components

_SUBSPACES, _CODEWORDS = 8, 64
# Lists hold about this many rows, until there are so many lists; the centroids and
# codewords are fitted on a sample that grows with the lists.
_LIST_ROWS, MAX_LISTS, _ROWS_PER_LIST = 150, 4096, 64
# Sampled vectors whose neighbours are looked at to set the reach of the search, the lists
# around each whose directions count, and the share of neighbours' shifts that it covers.
_PROBES, _AROUND, _COVERED = 1000, 8, 0.999
# Members of a shelf, and vectors searching it, that meet in one group on average: larger
# groups of large tables need fewer copies of each vector.
_BLOCK, _LARGEST_BLOCK, _SHELVES = 3000, 6000, 24
# Tabled distances held at a time.
_TABLE = 2_000_000
_SLACK = 1e-6


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of x and y."""
    return np.maximum((x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T, 0)


def _nearest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Number of the nearest row of y for each row of x."""
    step = max(1, _TABLE // len(y))
    return np.concatenate([_distances(x[i:i + step], y).argmin(1) for i in range(0, len(x), step)])


def _centroids(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's k-means from evenly spaced rows; a centroid that loses all rows stays."""
    at = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(x, at)
        count = np.bincount(near, minlength=k)
        total = np.zeros_like(at)
        np.add.at(total, near, x)
        at[count > 0] = total[count > 0] / count[count > 0][:, None]
    return at


@dataclass
class Quantiser:
    """Coarse centroids, the first list of each shelf and, per subspace, the codewords of what
    centroids leave over. Neighbours up to ``reach`` behind the border of a list are searched for."""

    coarse: np.ndarray
    shelves: np.ndarray
    words: list[np.ndarray]
    reach: float = np.inf

    @cached_property
    def between(self) -> np.ndarray:
        """Distances from centroid to centroid."""
        return (_distances(self.coarse, self.coarse) ** 0.5).astype(np.float32)

    def __getstate__(self) -> dict:
        # Each process works these distances out anew; they would be most of what is sent.
        return {k: v for k, v in self.__dict__.items() if k != "between"}

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, shelves: int) -> Quantiser:
        coarse = _centroids(sample, min(lists, len(sample)))
        # Along the direction in which centroids differ most, lists near each other share a shelf.
        coarse = coarse[np.argsort(coarse @ np.linalg.eigh(np.cov(coarse.T, bias=True).reshape(coarse.shape[1], -1))[1][:, -1])]
        home = _nearest(sample, coarse)
        before = np.cumsum(np.bincount(home, minlength=len(coarse))) - np.bincount(home, minlength=len(coarse))
        starts = np.unique(before * shelves // len(sample), return_index=True)[1]
        rest = sample - coarse[home]
        return cls(coarse, starts, [_centroids(part, min(_CODEWORDS, len(part)), 4) for part in np.array_split(rest, _SUBSPACES, axis=1)])

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each row."""
        home = _nearest(x, self.coarse)
        parts = np.array_split(x - self.coarse[home], _SUBSPACES, axis=1)
        codes = np.stack([_distances(p, w).argmin(1) for p, w in zip(parts, self.words)], axis=1)
        error = sum(((p - w[c]) ** 2).sum(1) for p, w, c in zip(parts, self.words, codes.T)) ** 0.5
        return home, codes.astype(np.uint8), error

    def reaches(self, x: np.ndarray, home: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Per row and list: is the list, if not before the row's own, to be searched?

        A vector in another list is on the far side of the plane halfway between the
        two centroids, so the row must be within the reach of that plane.
        """
        beyond = _distances(x, self.coarse[lists]) - ((x - self.coarse[home]) ** 2).sum(1)[:, None]
        return (beyond <= 2 * self.reach * self.between[home][:, lists] + _SLACK) & (lists >= home[:, None])

    def searched(self, x: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Per row and shelf: does the row search any of its lists?"""
        return np.logical_or.reduceat(self.reaches(x, home, np.arange(len(self.coarse))), self.shelves, axis=1)

    def shelf(self, home: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.shelves, home, side="right") - 1

    def table_distances(self, x: np.ndarray, home: int, codes: np.ndarray) -> np.ndarray:
        """Squared distances from the rows of x to coded members of one list, by table lookup."""
        total = np.zeros((len(x), len(codes)), np.float32)
        for part, words, code in zip(np.array_split(x - self.coarse[home], _SUBSPACES, axis=1), self.words, codes.T):
            total += np.take(_distances(part, words).astype(np.float32), code, axis=1)
        return total


def _matrix(column: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def _near(model: Quantiser, x: np.ndarray, y: np.ndarray, at: int, codes: np.ndarray, error: np.ndarray,
          cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of x and members y of list ``at`` whose cosine reaches the threshold."""
    # The tables are in single precision, hence the wider slack; the exact cosine decides.
    most = (((2 - 2 * cosine) ** 0.5 + error + 1e-3) ** 2).astype(np.float32)
    i, j = np.nonzero(model.table_distances(x, at, codes) <= most)
    if len(i) * 20 > len(x) * len(y):
        return np.nonzero(x @ y.T >= cosine)
    keep = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
    return i[keep], j[keep]


def _search(group: pd.DataFrame, model: Quantiser, cosine: float, kind: str) -> pd.DataFrame:
    """Links within one block of a shelf: their number for either vector, and who holds together."""
    member = group["codes"].notna().to_numpy()
    inside, asking = group[member], group[~member]
    x, y = (_unit(_matrix(side["vector"], kind).astype(float)) for side in (asking, inside))
    home, lists = asking["list"].to_numpy(), inside["list"].to_numpy()
    codes, error = _matrix(inside["codes"], np.uint8), inside["error"].to_numpy()
    nodes, place = np.unique(np.concatenate([asking["id"], inside["id"]]), return_inverse=True)
    mine, theirs = place[:len(asking)], place[len(asking):]
    links, joined = np.zeros(len(nodes)), [np.zeros((2, 0), np.int64)]
    for at in np.unique(lists):
        them = np.flatnonzero(lists == at)
        us = np.flatnonzero(model.reaches(x, home, np.array([at]))[:, 0])
        step = max(1, _TABLE // len(them))
        for start in range(0, len(us), step):
            some = us[start:start + step]
            i, j = _near(model, x[some], y[them], at, codes[them], error[them], cosine)
            i, j = some[i], them[j]
            # Within a list both vectors search for each other; the one with the smaller id counts.
            keep = np.where(home[i] == at, mine[i] < theirs[j], mine[i] != theirs[j])
            i, j = i[keep], j[keep]
            if len(i):
                links += np.bincount(mine[i], inside["n"].to_numpy()[j], len(nodes)) + np.bincount(theirs[j], asking["n"].to_numpy()[i], len(nodes))
                found, ends = np.unique(np.concatenate([mine[i], theirs[j]]), return_inverse=True)
                joined.append(np.stack([found, found[local_roots(len(found), ends[:len(i)], ends[len(i):])]]))
    a, b = np.concatenate(joined, axis=1)
    linked = np.flatnonzero(links)
    return pd.DataFrame({"a": nodes[linked], "b": nodes[local_roots(len(nodes), a, b)[linked]], "links": links[linked].astype(np.int64)})


def near_vectors(spark: SparkSession, vectors: DataFrame, cosine: float = 0.9, id_col: str = "vec_id",
                 vector_col: str = "embedding", exhaustive: bool = False) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` and group what links join.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id``
    (smallest id of the group) and ``kept`` (true for that row), one row per input row.
    Every vector is indexed and searched for. How far beyond the border of its list a
    vector searches is set so that 99.9% of the neighbours of sampled vectors would still be
    found if they were as far away as the threshold allows; closer ones are found more
    surely. ``exhaustive`` searches wherever a link is possible at all, as happens where the
    sample has no neighbours; time then grows with the square of the table.
    Equal vectors are searched once and counted as often as they occur. A vector
    that is null, zero or of another length than most, or that holds null or
    non-finite components, links with nothing. An empty table gives an empty
    result. Other columns are not read.
    """
    prepare(spark)
    # Vectors move in the precision they are stored in.
    kind = "<f4" if vectors.schema[vector_col].dataType.simpleString() == "array<float>" else "<f8"
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sizes = given.filter("size(v) > 0").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    length = sizes["size"] if sizes else 0
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.coalesce((F.size("v") == length) & ~bad & F.exists("v", lambda x: x != 0), F.lit(False))
    # Two hashes with different seeds stand for the vector in the joins below.
    keyed = given.withColumns({"k1": F.when(good, F.xxhash64("v")), "k2": F.when(good, F.xxhash64(F.lit(1), "v"))})
    distinct = materialise(spark, keyed.filter("k1 is not null").groupBy("k1", "k2").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("v").alias("v")), "vectors")
    count = distinct.count()
    if count:
        lists = min(MAX_LISTS, -(-count // _LIST_ROWS))
        share = min(1.0, _ROWS_PER_LIST * lists / count)
        sample = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= F.lit(int(share * (1 << 30)))).select("id", "v")
        table = sample.toPandas().sort_values("id")
        if not len(table):
            table = distinct.limit(1).toPandas()
        block = max(_BLOCK, min(_LARGEST_BLOCK, count // _SHELVES))
        x = _unit(np.stack(table["v"]))
        model = Quantiser.fit(x, lists, -(-count // block))
        model.reach = (2 - 2 * cosine) ** 0.5 * (1.0 if exhaustive else _spread(spark, distinct, model, x, cosine))
        found = materialise(spark, _links(spark, distinct, model, cosine, kind, _blocks(model, x, count / block)), "near")
        groups = connected_components(spark, found.select("a", "b"))
        links = found.groupBy("a").agg(F.sum("links").alias("links"))
        known = distinct.select("k1", "k2", "id", "n").join(links, F.col("id") == F.col("a"), "left").join(
            groups, F.col("id") == F.col("node"), "left").select(
            "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    else:
        known = spark.createDataFrame([], "k1 long, k2 long, links long, root long")
    out = keyed.drop("v").join(materialise(spark, known, "known"), ["k1", "k2"], "left")
    return out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("root", "id").alias("component_id"), F.coalesce(F.col("id") == F.coalesce("root", "id"), F.lit(True)).alias("kept"))


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(1)[:, None]
    return x / (x**2).sum(1)[:, None] ** 0.5


def _spread(spark: SparkSession, distinct: DataFrame, model: Quantiser, sample: np.ndarray, cosine: float) -> float:
    """How much of the distance between neighbours goes from list to list, from 0 to 1.

    Some sampled vectors are compared with all others. For each neighbour, the shift from
    the vector to it is projected on the lines to the surrounding lists. Returned is the
    share that covers most of these projections, each sampled vector counting alike, or
    1 if none has a neighbour.
    """
    asked = sample[np.linspace(0, len(sample) - 1, min(len(sample), _PROBES)).astype(int)]
    home = _nearest(asked, model.coarse)
    around = np.argsort(_distances(asked, model.coarse), axis=1)[:, 1:1 + _AROUND]
    lines = model.coarse[around] - model.coarse[home][:, None]
    lines /= np.maximum(np.linalg.norm(lines, axis=2, keepdims=True), 1e-300)
    shared = spark.sparkContext.broadcast((asked, lines))

    def shifts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vectors, along = shared.value
        seen = np.zeros((len(vectors), 101), np.int64)
        for frame in frames:
            for start in range(0, len(frame), 1000):
                x = _unit(np.stack(frame["v"].iloc[start:start + 1000]))
                likeness = vectors @ x.T
                i, j = np.nonzero((likeness >= cosine) & (likeness < 1 - 1e-12))
                for some in range(0, len(i), 10_000):
                    a, b = i[some:some + 10_000], j[some:some + 10_000]
                    apart = x[b] - vectors[a]
                    share = np.abs(np.einsum("nd,nld->nl", apart, along[a])) / np.linalg.norm(apart, axis=1)[:, None]
                    np.add.at(seen, (a[:, None], np.ceil(np.minimum(share, 1) * 100).astype(int)), 1)
        probe, percent = np.nonzero(seen)
        yield pd.DataFrame({"probe": probe, "percent": percent, "n": seen[probe, percent]})

    found = distinct.select("v").mapInPandas(shifts, "probe long, percent long, n long").groupBy("probe", "percent").agg(
        F.sum("n").alias("n")).toPandas()
    if not len(found):
        return 1.0
    weight = found["n"] / found.groupby("probe")["n"].transform("sum")
    upto = weight.groupby(found["percent"]).sum().sort_index().cumsum()
    return float(upto.index[np.searchsorted(upto.to_numpy(), _COVERED * upto.iloc[-1])]) / 100


def _blocks(model: Quantiser, sample: np.ndarray, blocks: float) -> np.ndarray:
    """Into how many blocks the members of each shelf, and the vectors searching it, are dealt; all vectors fill ``blocks``."""
    home = _nearest(sample, model.coarse)
    members = np.bincount(model.shelf(home), minlength=len(model.shelves))
    asking = sum(model.searched(sample[s:s + 1000], home[s:s + 1000]).sum(0) for s in range(0, len(sample), 1000))
    # A shelf slightly over the average stays whole.
    return np.maximum(np.round(np.stack([members, asking]) * blocks / len(sample)), 1).astype(np.int64)


def _links(spark: SparkSession, distinct: DataFrame, model: Quantiser, cosine: float, kind: str, blocks: np.ndarray) -> DataFrame:
    """``(a, b, links)``: links of vector a, and a link path from a to b; summed over ``a`` the links are whole."""
    shared = spark.sparkContext.broadcast(model)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quantiser = shared.value
        for whole in frames:
            for start in range(0, len(whole), 1000):
                frame = whole.iloc[start:start + 1000]
                given = np.stack(frame["v"])
                x, raw = _unit(given), np.array([row.tobytes() for row in given.astype(kind)], object)
                ids, n = frame["id"].to_numpy(), frame["n"].to_numpy()
                mixed = pd.util.hash_array(ids).astype(np.uint64) >> np.uint64(1)
                home, codes, error = quantiser.encode(x)
                shelf = quantiser.shelf(home)
                yield pd.DataFrame({"shelf": shelf, "block": mixed.astype(np.int64) % blocks[0][shelf], "others": blocks[1][shelf], "list": home,
                                    "id": ids, "n": n, "vector": raw, "codes": [c.tobytes() for c in codes], "error": error})
                row, at = np.nonzero(quantiser.searched(x, home))
                yield pd.DataFrame({"shelf": at, "block": mixed[row].astype(np.int64) % blocks[1][at], "others": blocks[0][at], "list": home[row],
                                    "id": ids[row], "n": n[row], "vector": raw[row], "codes": None, "error": 0.0})

    keys = ["shelf", "member_block", "asking_block"]

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            for _, group in frame.groupby(keys, sort=False):
                if 0 < group["codes"].notna().sum() < len(group):
                    yield _search(group, shared.value, cosine, kind)

    placed = distinct.select("id", "n", "v").mapInPandas(
        place, "shelf long, block long, others long, list long, id long, n long, vector binary, codes binary, error double")
    member = F.col("codes").isNotNull()
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1))).select(
        "shelf", F.when(member, F.col("block")).otherwise(F.col("other")).alias("member_block"),
        F.when(member, F.col("other")).otherwise(F.col("block")).alias("asking_block"), "list", "id", "n", "vector", "codes", "error")
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(search, "a long, b long, links long")
