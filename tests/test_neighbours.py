"""Exact neighbours over many axes, ties included."""

import numpy as np

from tripwire.operators.neighbours import knn


def test_many_axes_equal_a_plain_search(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 2, (300, 40)).astype(float)
    x[200:] += rng.normal(size=(100, 40))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = knn(spark.createDataFrame(rows, "qid long, qf array<double>"), spark.createDataFrame(rows, "rid long, rf array<double>"), 3)
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(dist, np.inf)
    want = {(i, int(j), at + 1) for i in range(300) for at, j in enumerate(np.lexsort((np.arange(300), dist[i].round(12)))[:3])}
    assert {(r.qid, r.rid, r.rank) for r in got.collect()} == want
