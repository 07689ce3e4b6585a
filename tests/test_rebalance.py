"""Neighbour-based rebalancing against brute-force numpy on the same matrix."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.operators import resample
from tripwire.operators.neighbours import knn
from tripwire.plans import rebalance as R
from tripwire.plans.payments import assign_folds
from tripwire.sources.payments import clean_payments


def brute_knn(ids, x, k, allow=None):
    """k nearest other rows by (distance, id) for every row."""
    out = {}
    order = np.argsort(ids)
    ids, x = ids[order], x[order]
    for i in range(len(ids)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        ok = np.arange(len(ids)) != i
        if allow is not None:
            ok &= allow(i)
        cand = np.where(ok)[0]
        best = cand[np.lexsort((ids[cand], d[cand]))][:k]
        out[int(ids[i])] = [(int(ids[j]), float(d[j])) for j in best]
    return out


def to_numpy(m):
    pdf = m.orderBy("id").toPandas()
    return pdf["id"].to_numpy(), np.stack(pdf["features"].to_numpy()), pdf["label"].to_numpy()


@pytest.fixture(scope="module")
def matrix(spark, sf001):
    return R.payment_matrix(spark, sf001)


@pytest.fixture(scope="module")
def brute(matrix):
    ids, x, y = to_numpy(matrix)
    return ids, x, y, brute_knn(ids, x, 5)


def test_knn_equals_brute_force(matrix, brute):
    ids, x, y, want = brute
    q = matrix.select(F.col("id").alias("qid"), F.col("features").alias("qf"))
    r = matrix.select(F.col("id").alias("rid"), F.col("features").alias("rf"))
    got = {}
    for row in knn(q, r, 5).collect():
        got.setdefault(row["qid"], []).append((row["rank"], row["rid"], row["dist"]))
    assert set(got) == set(want)
    for qid, nbrs in got.items():
        nbrs.sort()
        assert [n[1] for n in nbrs] == [w[0] for w in want[qid]]


def test_knn_with_ties_and_duplicates(spark):
    # Made-up rows: repeated vectors, equal distances and a far outlier.
    rows = [(1, [0.0, 0.0]), (2, [0.0, 0.0]), (3, [1.0, 0.0]), (4, [-1.0, 0.0]), (5, [0.0, 1.0]),
            (6, [0.0, 0.0]), (7, [1000.0, 5.0]), (8, [3.0, 4.0])]
    df = spark.createDataFrame(rows, "id long, features array<double>")
    ids = np.array([r[0] for r in rows])
    x = np.array([r[1] for r in rows])
    want = brute_knn(ids, x, 3)
    got = {}
    nn = knn(df.select(F.col("id").alias("qid"), F.col("features").alias("qf")),
             df.select(F.col("id").alias("rid"), F.col("features").alias("rf")), 3)
    for row in nn.collect():
        got.setdefault(row["qid"], []).append((row["rank"], row["rid"]))
    assert {q: [r for _, r in sorted(v)] for q, v in got.items()} == {q: [a for a, _ in v] for q, v in want.items()}


def test_tomek_links(spark, sf001, brute):
    ids, x, y, nn = brute
    lab = dict(zip(ids.tolist(), y.tolist()))
    drop = {a for a in nn if nn[a][0][0] in nn and nn[nn[a][0][0]][0][0] == a
            and lab[a] != lab[nn[a][0][0]] and lab[a] == 0}
    got = {r[0] for r in R.tomek_links(spark, sf001).collect()}
    assert got == set(ids.tolist()) - drop


def test_edited_neighbours(spark, sf001, brute):
    ids, x, y, nn = brute
    lab = dict(zip(ids.tolist(), y.tolist()))
    keep = {a for a in nn if lab[a] == 1 or all(lab[b] == 0 for b, _ in nn[a][:3])}
    got = {r[0] for r in R.edited_neighbours(spark, sf001).collect()}
    assert got == keep


def test_neighbourhood_cleaning(spark, sf001, brute):
    ids, x, y, nn = brute
    lab = dict(zip(ids.tolist(), y.tolist()))
    a = {i for i in nn if lab[i] == 0 and sum(lab[b] for b, _ in nn[i][:3]) >= 2}
    b = {j for i in nn if lab[i] == 1 and sum(lab[b] for b, _ in nn[i][:3]) <= 1
         for j, _ in nn[i][:3] if lab[j] == 0}
    got = {r[0] for r in R.neighbourhood_cleaning(spark, sf001).collect()}
    assert got == set(ids.tolist()) - a - b


def test_smote_laws(spark, sf001, brute):
    ids, x, y, _ = brute
    minority = ids[y == 1]
    mi, ma = int((y == 1).sum()), int((y == 0).sum())
    xm = x[y == 1]
    mnn = brute_knn(minority, xm, 5)
    vec = dict(zip(ids.tolist(), map(tuple, x)))
    out = R.smote_oversample(spark, sf001).toPandas()
    real = out[~out["synthetic"]]
    synth = out[out["synthetic"]]
    assert len(real) == len(ids) and len(synth) == math.floor(0.3 * ma - mi)
    assert (synth["label"] == 1).all() and synth["txid"].isna().all() and synth["parent"].notna().all()
    for _, r in synth.iterrows():
        p = np.array(vec[int(r["parent"])])
        f = np.array(r["features"])
        ok = False
        for nb, _ in mnn[int(r["parent"])]:
            d = np.array(vec[nb]) - p
            u = np.dot(f - p, d) / max(np.dot(d, d), 1e-300)
            if -1e-9 <= u <= 1 + 1e-9 and np.allclose(p + u * d, f, rtol=1e-9, atol=1e-6):
                ok = True
                break
        assert ok


def test_adasyn_quota(spark, sf001, brute):
    ids, x, y, nn = brute
    lab = dict(zip(ids.tolist(), y.tolist()))
    mi, ma = int((y == 1).sum()), int((y == 0).sum())
    g = math.floor(0.3 * ma - mi)
    h = {i: sum(1 for b, _ in nn[i] if lab[b] == 0) / 5 for i in nn if lab[i] == 1}
    tot = sum(h.values())
    want = {i: int(np.round(g * v / tot)) for i, v in h.items() if int(np.round(g * v / tot)) > 0}
    out = R.adasyn_oversample(spark, sf001).toPandas()
    got = out[out["synthetic"]].groupby("parent").size().to_dict()
    assert {int(k): int(v) for k, v in got.items()} == want


def test_one_sided_selection_keeps_minority(spark, sf001, brute):
    ids, x, y, _ = brute
    got = R.one_sided_selection(spark, sf001).toPandas()
    assert set(ids[y == 1].tolist()) <= set(got["txid"].tolist())
    assert got["txid"].is_unique


def test_smote_enn_majority_keeps_minority(spark, sf001):
    over = R.smote_oversample(spark, sf001)
    got = R.smote_enn(spark, sf001, clean="majority")
    assert got.filter("label = 1").count() == over.filter("label = 1").count()


def test_knn_scores_match_brute_force(spark, sf001):
    clean = clean_payments(spark, sf001)
    folds = assign_folds(clean).select(F.col("txid").alias("id"), "fold")
    m = R.feature_matrix(clean, R.CLASSIFIER_FEATURES).join(folds, "id").orderBy("id").toPandas()
    ids, x, y, fo = m["id"].to_numpy(), np.stack(m["features"].to_numpy()), m["label"].to_numpy(), m["fold"].to_numpy()
    want = brute_knn(ids, x, 3, allow=lambda i: fo != fo[i])
    lab = dict(zip(ids.tolist(), y.tolist()))
    got = {r["txid"]: r["probability"] for r in R.knn_scores(spark, sf001).collect()}
    assert len(got) == len(ids)
    for q, nbrs in want.items():
        zero = [b for b, d in nbrs if d == 0]
        if zero:
            p = sum(lab[b] for b in zero) / len(zero)
        else:
            p = sum(lab[b] / d for b, d in nbrs) / sum(1 / d for _, d in nbrs)
        assert abs(got[q] - p) < 1e-9


def test_real_rows_win_ties_against_synthetic_ones(spark):
    """Of equally near neighbours the real row counts, so the link between rows 0 and 3 is found."""
    from tripwire.operators import resample as R
    rows = [(i, [float(i)], int(i % 5 == 0)) for i in range(40)]
    out = R.smote(spark.createDataFrame(rows, "id long, features array<double>, label int"), 0.5).collect()
    real, made = ([r.row_id for r in out if r.synthetic is flag] for flag in (False, True))
    assert made and min(made) > max(real)
    at = {0: (0.0, 0), 3: (1.0, 1), min(made): (-1.0, 1), 9: (-1.5, 1)}
    ends = spark.createDataFrame([(i, [x], label) for i, (x, label) in at.items()], "id long, features array<double>, label int")
    assert 0 not in {r.id for r in R.tomek_drop(ends, "majority").collect()}
