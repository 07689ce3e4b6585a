"""Whitening of vectors: uncorrelated components of unit variance, by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm.common import materialise, prepare

_EPS = np.finfo(float).eps
_MOST_PASSES = 12


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors were fitted, with exact sums per dimension ``sums``. ``components`` holds
    unit directions as rows, by falling variance ``variances``; ``total`` is the variance of all dimensions.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def grid_vectors(rows: DataFrame, vector: str, steps: int = 256) -> DataFrame:
    """``rows`` with ``x``, the vector in whole numbers: ``floor(steps * entry)``.

    Rows go whose vector is null, empty, or holds an entry that is null, non-finite or,
    in steps, 2**40 or more. Where lengths differ, the most frequent one stays, of
    equally frequent ones the shortest.
    """
    entry = lambda c: c.cast("double") * steps
    kept = rows.filter((F.size(vector) > 0) & F.forall(vector, lambda c: F.abs(entry(c)) < 2.0**40))
    usual = kept.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    kept = kept.filter(F.size(vector) == (usual["size"] if usual else 0))
    return kept.withColumn("x", F.transform(vector, lambda c: F.floor(entry(c))))


def _stacked(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["x"].to_numpy()).astype(np.int64)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x - sums / n``, rounded once; the difference is exact where it fits."""
    if n * float(np.abs(x).max(initial=1)) < 2.0**62:
        return (n * x - sums) / n
    return x - sums / n


def _sums(x: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and their exact sum in each dimension."""
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"n": [len(frame)], "sums": [_stacked(frame).sum(axis=0)]})

    parts = x.mapInPandas(partial, "n long, sums array<long>").select("n", F.posexplode("sums").alias("at", "part"))
    rows = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum("part").alias("total")).orderBy("at").collect()
    return (rows[0]["n"] if rows else 0), np.array([r["total"] for r in rows], np.int64)


def _gram(spark: SparkSession, x: DataFrame, project: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """``P'P`` over all rows, where ``P`` is what ``project`` makes of a block of them.

    Each task adds up its rows into one matrix; rows of these matrices are added up by
    their number, so the driver receives a single matrix of ``width`` columns.
    """
    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for frame in frames:
            block = project(_stacked(frame))
            total += block.T @ block
        yield pd.DataFrame({"row": np.arange(width), "values": list(total)})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for row, values in zip(frame["row"], frame["values"]):
                sums[row] = sums.get(row, 0.0) + values
        if sums:
            yield pd.DataFrame({"row": list(sums), "values": list(sums.values())})

    schema = "row int, values array<double>"
    found = x.mapInPandas(partial, schema).repartition("row").mapInPandas(added, schema).collect()
    out = np.zeros((width, width))
    for r in found:
        out[r.row] = r["values"]
    return (out + out.T) / 2


def fit_whitening(spark: SparkSession, vectors: DataFrame, components: int) -> Whitening:
    """Fit on every different ``x`` of ``vectors``, each once. Equal or no vectors give no components.

    The centred vectors are the rows of a tall matrix ``A``. Each pass computes the
    Gram matrix of ``A`` times the inverse of the triangular factors found so far, and
    its Cholesky factor joins them, until the rows are orthonormal. A small shift on the
    diagonal keeps every factor regular, also where dimensions depend on each other.
    The product ``R`` of the factors has the singular values and right singular vectors
    of ``A``, so its decomposition gives the components to full precision, which the
    covariance matrix itself would not. Directions without variance are left out.
    """
    prepare(spark)
    x = materialise(spark, vectors.select("x").distinct(), "vectors")
    n, sums = _sums(x)
    width, total = len(sums), 0.0
    nothing = Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0, 0.0)
    if not n:
        return nothing
    r, back = np.eye(width), np.eye(width)
    for turn in range(_MOST_PASSES):
        gram = _gram(spark, x, lambda block: _centred(block, n, sums) @ back, width)
        size = np.trace(gram)
        if turn == 0:
            if size <= 0:
                return nothing
            total = size / n
        values = np.linalg.eigvalsh(gram)
        rounding = 11 * (n * width + width * (width + 1)) * _EPS if turn == 0 else 10 * width * _EPS
        r = np.linalg.cholesky(gram + min(rounding, 1e-3) * size * np.eye(width)).T @ r
        # Rows this close to orthonormal are so to full precision after the factor just taken.
        # Eigenvalues near 0 belong to directions without variance.
        if turn and np.where(values < 1e-8, 0.0, np.abs(values - 1)).max() < 1e-6:
            break
        back = np.linalg.solve(r, np.eye(width))
    _, singular, right = np.linalg.svd(r)
    # The shifts leave less than this in directions that have no variance of their own.
    real = singular**2 > 1e-13 * singular[0] ** 2
    kept = min(components, int(real.sum()))
    variances, directions = singular[:kept] ** 2 / n, right[:kept]
    scale = directions.T / np.sqrt(variances)
    identity = _gram(spark, x, lambda block: _centred(block, n, sums) @ scale, kept) / n
    return Whitening(n, sums, directions, variances, total, float(np.abs(identity - np.eye(kept)).max()))


def whiten(spark: SparkSession, vectors: DataFrame, model: Whitening, keep: list[str]) -> DataFrame:
    """``(*keep, component, n, deviation, whitened, explained, identity_error)`` for each
    vector ``x`` and component, numbered from 1.

    ``deviation`` is the exact sum of ``(n * x - sums) ** 2``, null where it exceeds a
    long. ``explained`` is the component's share of all variance.
    """
    prepare(spark)
    scale = model.components.T / np.sqrt(model.variances)
    count = len(model.variances)

    def whitened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = _stacked(frame)
                apart = _centred(x, model.n, model.sums)
                rough = ((apart * model.n) ** 2).sum(axis=1)
                fits = rough < 2.0**62
                exact = np.zeros(len(x), np.int64)
                exact[fits] = ((model.n * x[fits] - model.sums) ** 2).sum(axis=1)
                out = frame[keep].loc[frame.index.repeat(count)].reset_index(drop=True)
                yield out.assign(
                    component=np.tile(np.arange(1, count + 1), len(x)),
                    deviation=pd.Series(np.repeat(exact, count), dtype="Int64").where(np.repeat(fits, count)),
                    whitened=(apart @ scale).ravel(), explained=np.tile(model.variances / model.total, len(x)))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.select(*keep).schema)
    rows = vectors.select(*keep, "x").mapInPandas(
        whitened, f"{types}, component int, deviation long, whitened double, explained double")
    return rows.select(*keep, "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained",
                       F.lit(model.identity_error).alias("identity_error"))
