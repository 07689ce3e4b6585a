"""Whitening against numpy's own decomposition of the covariance."""

import numpy as np
import pytest

from tripwire.llm.queries import whitened_vectors


def _run(spark, folder, rows, components=4):
    schema = "vec_id long, embedding array<float>, label int, n string, x int"
    spark.createDataFrame([(i, v, 0, "extra", 1) for i, v in rows], schema).write.parquet(str(folder / "embeddings.parquet"))
    return whitened_vectors(spark, str(folder), components).toPandas()


def _grid(vector):
    return np.floor(np.asarray(vector, np.float32).astype(float) * 256).astype(np.int64)


@pytest.mark.parametrize("dependent", [False, True])
def test_equals_the_eigenvectors_of_the_covariance(spark, tmp_path, dependent):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(900, 6)) * [9, 5, 2, 1, .3, .1] + 3
    data = base @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    if dependent:  # one dimension twice, one constant
        data = np.column_stack([data[:, :3], data[:, 0], np.full(len(data), 2.0)])
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(5000 + i, rows[3][1]) for i in range(400)]
    odd = [None, [], [1.0], [None, *rows[0][1][1:]], [float("nan"), *rows[0][1][1:]], [float("inf"), *rows[0][1][1:]], [1e30, *rows[0][1][1:]]]
    got = _run(spark, tmp_path, rows + [(9000 + i, v) for i, v in enumerate(odd)])

    x = {i: _grid(v) for i, v in rows}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    sums, n = fit.sum(axis=0), len(fit)
    apart = fit - sums / n
    values, vectors = np.linalg.eigh(apart.T @ apart / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    count = 3 if dependent else 4
    assert len(got) == len(rows) * count and set(got.n) == {n}
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(x)].to_numpy()
    want = (np.stack(list(x.values())) - sums / n) @ vectors[:, :count] / np.sqrt(values[:count])
    assert np.abs(wide * np.sign((wide * want).sum(axis=0)) - want).max() < 1e-8
    first = got[got.component == 1].set_index("vec_id")
    assert all(first.deviation[i] == ((n * v - sums) ** 2).sum() for i, v in x.items())
    assert np.allclose(got.groupby("component").explained.first(), values[:count] / values.sum(), rtol=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_without_variance_there_are_no_components(spark, tmp_path, rows):
    assert len(_run(spark, tmp_path, rows)) == 0


def test_fewer_dimensions_than_components(spark, tmp_path):
    got = _run(spark, tmp_path, [(1, [0.0]), (2, [1.0])])
    assert sorted(got.whitened.round(9)) == [-1, 1] and set(got.deviation) == {256**2}
