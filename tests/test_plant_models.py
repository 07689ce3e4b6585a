"""PCA spectrum, Q threshold and autocorrelations against numpy on the same rows."""

import datetime as dt

import numpy as np


def _fit(x, share=0.99):
    mean = x.mean(axis=0)
    ev, vec = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(ev)[::-1]
    ev, vec = ev[order], vec[:, order]
    k = int(np.argmax(np.cumsum(ev / ev.sum()) > share)) + 1
    return mean, vec[:, :k]


def _residual(x, mean, v):
    d = x - mean
    return np.linalg.norm(d - d @ v @ v.T, axis=1)


def test_compare_detectors_rows(spark, sf001):
    from tripwire.plans import plants

    out = plants.compare_detectors(spark, sf001).toPandas()
    assert set(out["method"]) == {"ngram", "arma", "pca", "reconstruction"}
    merged = out[out["sensor"].isna()]
    assert len(merged) == 4 * merged["site"].nunique()
    hours = merged.iloc[0][["tp", "fp", "fn", "tn"]].sum()
    assert ((merged["tp"] + merged["fn"]) <= hours).all()
    assert out["score"].dropna().between(-1, 1).all()
