"""Out-of-fold classifiers against numpy fits on the same folds, and the laws of
the scored outputs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.plans import classify as K
from tripwire.plans.rebalance import knn_scores
from tripwire.sources.payments import clean_payments


@pytest.fixture(scope="module")
def folded(spark, sf001):
    pdf = K.fold_matrix(spark, sf001).orderBy("id").toPandas()
    return pdf["id"].to_numpy(), np.stack(pdf["features"].to_numpy()), pdf["label"].to_numpy(), pdf["fold"].to_numpy()


def test_gaussian_bayes_matches_numpy(spark, sf001, folded):
    ids, x, y, fo = folded
    got = {r["txid"]: r["probability"] for r in K.gaussian_bayes_scores(spark, sf001).collect()}
    assert len(got) == len(ids)
    for f in np.unique(fo):
        tr, te = fo != f, fo == f
        eps = 1e-9 * x[tr].var(axis=0).max()
        ll = []
        for c in (0, 1):
            xc = x[tr & (y == c)]
            mu, var = xc.mean(axis=0), xc.var(axis=0) + eps
            ll.append(math.log(len(xc) / tr.sum())
                      - 0.5 * np.log(2 * np.pi * var).sum() - 0.5 * (((x[te] - mu) ** 2) / var).sum(axis=1))
        p = 1 / (1 + np.exp(ll[0] - ll[1]))
        for i, pi in zip(ids[te], p):
            assert abs(got[i] - pi) <= 1e-6 * max(1e-12, pi) + 1e-9


def _newton_logistic(x, y, iters=60):
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    reg = np.eye(xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xb @ w))
        g = xb.T @ (p - y) + reg @ w
        h = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(h, g)
    return w


def test_logistic_matches_newton(spark, sf001, folded):
    ids, x, y, fo = folded
    got = {r["txid"]: r["probability"] for r in K.logistic_scores(spark, sf001).collect()}
    bad = 0
    for f in np.unique(fo):
        tr, te = fo != f, fo == f
        q1, med, q3 = np.percentile(x[tr], [25, 50, 75], axis=0)
        iqr = np.where(q3 - q1 == 0, 1.0, q3 - q1)
        w = _newton_logistic((x[tr] - med) / iqr, y[tr].astype(float))
        xb = np.hstack([(x[te] - med) / iqr, np.ones((te.sum(), 1))])
        p = 1 / (1 + np.exp(-xb @ w))
        bad += sum(abs(got[i] - pi) > 1e-4 * pi + 1e-9 for i, pi in zip(ids[te], p))
    assert bad == 0


def test_roc_points_and_area(spark):
    # Made-up scores with ties across classes.
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.5, 0), (0.3, 1), (0.1, 0), (0.1, 0)]
    df = spark.createDataFrame(rows, "probability double, label int")
    got = K.roc_points(df).orderBy(F.col("threshold").desc()).collect()
    ts = [float("inf"), 0.9, 0.8, 0.5, 0.3, 0.1]
    assert [r["threshold"] for r in got] == ts
    s = np.array([r[0] for r in rows])
    lab = np.array([r[1] for r in rows])
    fpr = [((s >= t) & (lab == 0)).sum() / 4 for t in ts]
    tpr = [((s >= t) & (lab == 1)).sum() / 3 for t in ts]
    assert np.allclose([r["fpr"] for r in got], fpr) and np.allclose([r["tpr"] for r in got], tpr)
    auc = sum((fpr[i] - fpr[i - 1]) * (tpr[i] + tpr[i - 1]) / 2 for i in range(1, len(ts)))
    assert all(abs(r["auc"] - auc) < 1e-12 for r in got)


def test_confusion_rates_match_counts(spark, sf001):
    got = {(r["label"], r["prediction"]): (r["rows"], r["rate"]) for r in K.confusion_rates(spark, sf001).collect()}
    pdf = knn_scores(spark, sf001).toPandas().merge(
        clean_payments(spark, sf001).select("txid", "label").toPandas(), on="txid")
    for (a, b), (n, rate) in got.items():
        want = int(((pdf["label"] == a) & (pdf["prediction"] == b)).sum())
        assert n == want and abs(rate - want / (pdf["label"] == a).sum()) < 1e-12


def test_soft_vote_is_mean(spark, sf001):
    vote = {r["txid"]: r["probability"] for r in K.soft_vote_scores(spark, sf001).collect()}
    parts = [knn_scores(spark, sf001), K.logistic_scores(spark, sf001), K.gaussian_bayes_scores(spark, sf001)]
    probs = [{r["txid"]: r["probability"] for r in p.collect()} for p in parts]
    for t, v in vote.items():
        assert abs(v - sum(p[t] for p in probs) / 3) < 1e-9


def test_tree_ensembles_score_each_row_once(spark, sf001, folded):
    ids, x, y, _ = folded
    out = K.tree_ensemble_scores(spark, sf001).toPandas()
    assert len(out) == 5 * len(ids)
    assert (out.groupby("txid").size() == 5).all()
    assert out["probability"].between(0, 1).all()


def test_sampler_comparison_laws(spark, sf001, folded):
    ids, x, y, _ = folded
    out = K.sampler_comparison(spark, sf001, samplers=["tomek_links", "smote"]).toPandas()
    assert len(out) == 4
    assert ((out["tp"] + out["fn"]) == (y == 1).sum()).all()
    assert ((out["fp"] + out["tn"]) == (y == 0).sum()).all()


def test_classifier_comparison_laws(spark, sf001, folded):
    ids, x, y, _ = folded
    out = K.fraud_classifier_comparison(spark, sf001).toPandas()
    assert len(out) == 8 and out["auc"].between(0, 1).all()
    assert ((out["tp"] + out["fn"]) == (y == 1).sum()).all()
    assert ((out["fp"] + out["tn"]) == (y == 0).sum()).all()
