"""1-D k-means inertia against the exact optimum by dynamic programming."""

import numpy as np

from tripwire.plans import flows as P
from tripwire.sources.flows import distinct_flows


def optimal_inertia(values, k_max):
    v, w = np.unique(values, return_counts=True)
    v, w = v.astype(float), w.astype(float)
    cw, cv, cq = (np.concatenate([[0.0], np.cumsum(a)]) for a in (w, w * v, w * v * v))

    def cost(i, j):  # values i..j-1 as one cluster
        n, s, q = cw[j] - cw[i], cv[j] - cv[i], cq[j] - cq[i]
        return q - s * s / n

    m = len(v)
    prev = np.array([cost(0, j) if j else 0.0 for j in range(m + 1)])
    out = [prev[m]]
    for _ in range(2, k_max + 1):
        cur = prev.copy()
        for j in range(1, m + 1):
            cur[j] = min(prev[i] + cost(i, j) for i in range(j)) if j > 1 else 0.0
        prev = cur
        out.append(prev[m])
    return out


def test_elbow_close_to_optimum(spark, sf001):
    flows = distinct_flows(spark, sf001, ["label", "packets"], P.LABELLED).toPandas()
    want = optimal_inertia(flows["packets"].to_numpy(), 10)
    got = P.elbow_curve(spark, sf001).orderBy("k").toPandas()["inertia"].to_numpy()
    assert abs(got[0] - want[0]) <= 1e-6 * max(1.0, want[0])
    assert all(g <= w * 1.01 + 1e-6 for g, w in zip(got, want))
    assert all(b <= a + 1e-9 for a, b in zip(got, got[1:]))
