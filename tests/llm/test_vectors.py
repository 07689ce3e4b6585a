"""Vector links and groups against all pairwise cosines."""

import numpy as np

import tripwire.llm.vectors as module
from tripwire.llm.vectors import near_vectors


def _brute(rows, least):
    good = {i: np.array(v, float) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    ids = list(good)
    x = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    root = {i: i for i, _ in rows}
    for _ in ids:
        new = {i: min([root[i], *(root[ids[j]] for j in np.flatnonzero(near[k]))]) for k, i in enumerate(ids)}
        if all(root[i] == new[i] for i in ids):
            break
        root |= new
    links = dict(zip(ids, near.sum(1).tolist()))
    return {(i, links.get(i, 0), root[i], root[i] == i) for i, _ in rows}


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "_BLOCK", 40)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 24))
    x[300:420] = x[0] + 0.25 * rng.normal(size=(120, 24))  # a crowd around one vector
    x[420:450] = x[1]
    for i in range(450, 600):
        x[i] = x[i - 440] + rng.uniform(0.02, 0.6) * rng.normal(size=24)
    x[600] = 7 * x[2]
    rows = [(1000 - i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [None, *[1.0] * 23]), (2004, [float("inf"), *[1.0] * 23]), (2005, [])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, links int")
    got = near_vectors(spark, vectors).collect()
    assert {tuple(r) for r in got} == _brute(rows, 0.9) and len(got) == len(rows)


def test_finds_all_links_of_vectors_that_vary_in_few_directions(spark):
    rng = np.random.default_rng(3)
    few = rng.normal(size=(3000, 8))
    few[1500:] = few[:1500] + 0.3 * rng.normal(size=(1500, 8))
    x = few @ np.linalg.qr(rng.normal(size=(256, 8)))[0].T + 0.002 * rng.normal(size=(3000, 256))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = near_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in got.collect()} == _brute(rows, 0.9)


def test_small_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_vectors(spark, spark.createDataFrame([], schema)).count() == 0
    one = near_vectors(spark, spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0])], schema)).collect()
    assert sorted(map(tuple, one)) == [(1, 1, 1, True), (1, 1, 1, True), (2, 0, 2, True)]
    assert near_vectors(spark, spark.createDataFrame([(1, None)], schema)).first().kept
