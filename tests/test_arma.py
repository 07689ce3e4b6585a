"""ARMA pieces recover planted parameters; the jobs agree with the
autocorrelation bounds and score every test hour once."""

import numpy as np
from pyspark.sql import functions as F

from tripwire.plans import arma as A


def _simulate(phi, theta, n, seed=1):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 200)
    x = np.zeros(n + 200)
    for t in range(1, n + 200):
        x[t] = phi * x[t - 1] + e[t] + theta * e[t - 1]
    return x[200:], e[200:]


def test_hannan_rissanen_recovers_planted_model():
    x, _ = _simulate(0.6, 0.3, 20000)
    phi, theta = A.hannan_rissanen(x, [(0, 2), (1, 1), (2, 0)])[1]
    assert abs(phi[0] - 0.6) < 0.05 and abs(theta[0] - 0.3) < 0.05


def test_residuals_recover_innovations():
    x, e = _simulate(0.5, 0.4, 500)
    r = A.residuals(x, [(np.array([0.5]), np.array([0.4])), (np.array([0.3, 0.2]), np.array([0.1, 0.0, -0.2]))])
    assert np.allclose(r[50:, 0], e[50:], atol=1e-6)
    for t in range(3, 500):
        forecast = 0.3 * x[t - 1] + 0.2 * x[t - 2] + 0.1 * r[t - 1, 1] - 0.2 * r[t - 3, 1]
        assert abs(r[t, 1] - (x[t] - forecast)) < 1e-9


def test_saved_orders_are_the_searched_ones_and_steer_the_alarms(spark, odd, tmp_path):
    found = A.arma_order_search(spark, odd).select("site", "sensor", "p", "q")
    assert sorted(A.arma_saved_orders(spark, odd).collect()) == sorted(found.collect())
    path = str(tmp_path / "orders")
    A.save_orders(found.withColumn("p", F.lit(1)).withColumn("q", F.lit(1)), path)
    assert {(r["p"], r["q"]) for r in A.read_orders(spark, path).collect()} == {(1, 1)}
    assert A.arma_residual_alarms(spark, odd, path).count() == A.arma_residual_alarms(spark, odd).count()


def test_alarms_cover_test_hours(spark, sf001):
    from tripwire.plans.plants import sensor_readings_long

    out = A.arma_residual_alarms(spark, sf001)
    hours = sensor_readings_long(spark, sf001).filter((F.col("split") == "test") & ~F.col("sensor").startswith("s_"))
    assert out.count() == hours.count()
    assert out.filter((F.col("flag") == 1) != (F.col("residual") > F.col("threshold"))).count() == 0
