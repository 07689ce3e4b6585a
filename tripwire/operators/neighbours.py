"""Exact k-nearest-neighbour join in two passes over space cells.

Space is cut into cells of about equal numbers of different vectors: medians of
a sample of the reference rows, each cut along the feature that spreads most.
Pass one compares a query with the rows of its own cell, which bounds the
distance of its k-th neighbour. Pass two compares it with the other cells within
that bound, so the answer is exact however the sample fell. Equal vectors count
once: of each, only the k + 1 smallest ids can be in an answer, and queries with
equal vectors share one search. A value that a third of all rows carry is
therefore no larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.session import ship_package, work_path

ROWS_PER_CELL = 1024
# Bounds of the cell directory, which every task holds; more rows only make larger cells.
MOST_CELLS = 1 << 15
SAMPLE_PER_CELL = 16
PAIRS_AT_ONCE = 1 << 21


class Cells:
    """A binary tree of cuts; ``find`` gives the cell of a point, ``within`` all cells near it."""

    def __init__(self, sample: np.ndarray, cells: int) -> None:
        self.axis, self.cut, self.child = [-1], [0.0], [0]
        todo = [(0, sample, cells)]
        while todo:
            node, rows, parts = todo.pop()
            if parts < 2 or len(rows) < 2:
                continue
            low, high = np.percentile(rows, [10, 90], axis=0)
            spread = np.where(high > low, high - low, np.ptp(rows, axis=0) * 1e-9)
            axis = int(np.argmax(spread))
            values = np.unique(rows[:, axis])
            if len(values) < 2:
                continue
            cut = min(float(np.median(rows[:, axis])), float(values[-2]))
            left = rows[:, axis] <= cut
            self.axis[node], self.cut[node], self.child[node] = axis, cut, len(self.axis)
            for part in (rows[left], rows[~left]):
                todo.append((len(self.axis), part, parts // 2))
                self.axis.append(-1)
                self.cut.append(0.0)
                self.child.append(0)

    def within(self, x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, cell) of every cell that reaches into the row's radius."""
        rows, cells = [np.empty(0, int)], [np.empty(0, int)]
        todo = [(0, np.arange(len(x)))]
        while todo:
            node, at = todo.pop()
            if not len(at):
                continue
            if self.axis[node] < 0:
                rows.append(at)
                cells.append(np.full(len(at), node))
                continue
            value, cut = x[at, self.axis[node]], self.cut[node]
            todo.append((self.child[node], at[value - radius[at] <= cut]))
            todo.append((self.child[node] + 1, at[value + radius[at] > cut]))
        return np.concatenate(rows), np.concatenate(cells)

    def find(self, x: np.ndarray) -> np.ndarray:
        rows, cells = self.within(x, np.zeros(len(x)))
        return cells[np.argsort(rows, kind="stable")]


# Distances over more axes than this are first judged by a matrix product.
_MANY_AXES = 16


def _matrix(features: pd.Series) -> np.ndarray:
    return np.stack(features.to_numpy()).astype(float)


def _nearest(queries: pd.DataFrame, refs: pd.DataFrame, k: int, apart: str | None) -> pd.DataFrame:
    """The k nearest of ``refs`` for each query, as (query position, rid, dist) in that order."""
    refs = refs.sort_values("rid")
    x, y, ids = _matrix(queries["qf"]), _matrix(refs["rf"]), refs["rid"].to_numpy()
    found = []
    step = max(PAIRS_AT_ONCE // len(y), 1)
    for start in range(0, len(x), step):
        part = x[start:start + step]
        wide, margin = x.shape[1] > _MANY_AXES, 0.0
        if wide:
            # One matrix product is fast but rounded, so whatever may be near is measured again below.
            squares = (part**2).sum(axis=1)[:, None] + (y**2).sum(axis=1)
            dist, margin = squares - 2 * part @ y.T, 1e-12 * squares.max()
        else:
            dist = np.sqrt(sum((part[:, axis, None] - y[None, :, axis]) ** 2 for axis in range(x.shape[1])))
        if apart:
            dist[queries[apart].to_numpy()[start:start + step, None] == refs[apart].to_numpy()[None]] = np.inf
        last = np.partition(dist, k - 1, axis=1)[:, k - 1] if k < len(y) else np.full(len(part), np.inf)
        q, r = np.nonzero((dist <= last[:, None] + margin) & np.isfinite(dist))
        near = np.sqrt(((part[q] - y[r]) ** 2).sum(axis=1)) if wide else dist[q, r]
        found.append(pd.DataFrame({"q": q + start, "rid": ids[r], "dist": near}))
    pairs = pd.concat(found).sort_values(["q", "dist", "rid"])
    return pairs[pairs.groupby("q").cumcount() < k]


def knn(queries: DataFrame, refs: DataFrame, k: int, *, exclude_self: bool = True, by: Sequence[str] = (),
        apart: str | None = None) -> DataFrame:
    """``(*by, qid, rid, dist, rank)``: for each row of ``queries`` (qid, qf) its ``k``
    nearest rows of ``refs`` (rid, rf) by Euclidean distance, ties broken by the
    smaller ``rid``; rank 1..k. A query with fewer than k allowed rows gets all.

    ``exclude_self`` drops pairs with ``qid == rid``. Both sides carry the columns
    ``by``, which must agree (many searches in one call), and ``apart``, which must
    differ (for example, the fold).
    """
    spark = queries.sparkSession
    ship_package(spark)
    by, same = list(by), [*by, *([apart] if apart else [])]
    out_type = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in queries.select(*same, "qf").schema)
    need = k + 1 if exclude_self else k

    turn = F.row_number().over(Window.partitionBy(*same, "rf").orderBy("rid"))
    different = refs.select(*same, "rid", "rf").withColumn("turn", turn).filter(F.col("turn") <= need)
    ref_path = work_path(spark, "knn-refs")
    different.write.parquet(ref_path)
    different = spark.read.parquet(ref_path)
    firsts = different.filter("turn = 1")
    sizes = firsts.groupBy(*by).count().agg(F.max("count"), F.sum("count")).first()
    cells = min(max(int(sizes[0] or 0) // ROWS_PER_CELL, 1), MOST_CELLS)
    share = min(1.0, cells * SAMPLE_PER_CELL * 4 / max(int(sizes[1] or 0), 1))
    sample = firsts.sample(share, seed=0).select("rf").toPandas()["rf"] if cells > 1 else []
    tree = Cells(_matrix(sample) if len(sample) else np.empty((0, 1)), 1 << (cells - 1).bit_length())

    @F.pandas_udf("int")
    def cell_of(features: pd.Series) -> pd.Series:
        return pd.Series(tree.find(_matrix(features)) if len(features) else [], dtype="int32")

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = [*same, "qf", "cell", "near"]
        if left.empty:
            return pd.DataFrame(columns=names)
        near = [[] for _ in range(len(left))]
        if len(right):
            pairs = _nearest(left, right, need, apart)
            for q, rid, dist in zip(pairs["q"], pairs["rid"].tolist(), pairs["dist"].tolist()):
                near[q].append({"dist": dist, "rid": rid})
        return left.assign(near=near)[names]

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # A hair more than the bound, as distances are rounded.
                radius = np.array([n[need - 1]["dist"] * (1 + 1e-9) if len(n) >= need else np.inf for n in batch["near"]])
                rows, cell = tree.within(_matrix(batch["qf"]), radius)
                more = batch.iloc[rows].assign(home=batch["cell"].to_numpy()[rows], cell=cell.astype("int32"))
                yield more[more["cell"] != more["home"]][[*same, "qf", "cell"]]

    placed = different.withColumn("cell", cell_of("rf")).drop("turn")
    near_type = f"{out_type}, cell int, near array<struct<dist: double, rid: bigint>>"

    # A stated count, as few bytes here are much work and would be merged into few tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def search(rows: DataFrame) -> DataFrame:
        left, right = (side.repartition(tasks, *by, "cell").groupBy(*by, "cell") for side in (rows, placed))
        return left.cogroup(right).applyInPandas(compare, near_type)

    path = work_path(spark, "knn-near")
    search(queries.select(*same, "qf").distinct().withColumn("cell", cell_of("qf"))).write.parquet(path)
    near = spark.read.parquet(path)
    if len(tree.axis) > 1:
        near = near.unionByName(search(near.mapInPandas(others, f"{out_type}, cell int")))
        near = near.groupBy(*same, "qf").agg(F.flatten(F.collect_list("near")).alias("near"))
    best = F.slice(F.array_sort("near"), 1, need)
    allowed = F.filter(best, lambda n: n["rid"] != F.col("qid")) if exclude_self else best
    answer = queries.select(*same, "qid", "qf").join(near.hint("merge"), [*same, "qf"]).select(
        *by, "qid", F.posexplode(F.slice(allowed, 1, k)).alias("at", "n"))
    found = work_path(spark, "knn")
    answer.select(*by, "qid", F.col("n.rid").alias("rid"), F.col("n.dist").alias("dist"),
                  (F.col("at") + 1).cast("int").alias("rank")).write.parquet(found)
    return spark.read.parquet(found)
