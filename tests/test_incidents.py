"""Incidents are unbroken runs of alarmed hours, and name the signals behind them."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.plans import incidents as I
from tripwire.streaming.plants import incidents


def test_a_missing_hour_ends_an_incident(spark):
    def hour(h):
        return dt.datetime(2020, 1, 1, h)

    # Made-up alarms: 04:00 arrives twice, and 06:00 before the others.
    alarms = [("a", hour(6), 2.0), ("a", hour(3), 1.0), ("a", hour(4), 3.0), ("a", hour(4), 3.0), ("b", hour(5), 4.0)]
    got = incidents(spark.createDataFrame(alarms, "site string, reading_time timestamp, residual double")).collect()
    assert sorted(tuple(r) for r in got) == [
        ("a", hour(3), hour(4), 2, 3.0), ("a", hour(6), hour(6), 1, 2.0), ("b", hour(5), hour(5), 1, 4.0)]


def test_deviation_is_what_the_vectors_leave(spark):
    rng = np.random.default_rng(2)
    vecs, d = np.linalg.qr(rng.normal(size=(5, 2)))[0].T, rng.normal(size=5)
    row = spark.createDataFrame([(d.tolist(), vecs.tolist())], "d array<double>, vecs array<array<double>>")
    got = row.select(I.deviation_from_model(F.col("d"), F.col("vecs"))).first()[0]
    assert np.allclose(got, d - vecs.T @ (vecs @ d))


def test_shares_by_hand(spark):
    # Made-up deviations of three signals: two hours of one incident, and a later one.
    at = [dt.datetime(2020, 1, 1, h) for h in (3, 4, 6)]
    rows = [("a", at[0], [3.0, 0.0, -1.0]), ("a", at[1], [1.0, 0.0, -3.0]), ("a", at[2], [0.0, 2.0, 0.0])]
    alarms = spark.createDataFrame(rows, "site string, reading_time timestamp, deviation array<double>")
    got = sorted(tuple(r) for r in I.signal_shares(alarms, ["z", "y", "x"]).collect())
    assert got == [("a", at[0], "x", at[1], 1, 0.5, -2.0), ("a", at[0], "z", at[1], 2, 0.5, 2.0),
                   ("a", at[2], "y", at[2], 1, 1.0, 2.0)]
