"""Anchored frames, and how well samples and sketches find the most frequent peers."""

import datetime as dt

import pytest

import numpy as np
from tripwire.plans import flows as P


def test_a_sample_of_all_flows_misses_no_peer(spark, sf001):
    n = P.focus_population(spark, sf001).count()
    out = {r["sample_size"]: r for r in P.reservoir_heavy_hitters(spark, sf001, sizes=[50, n]).collect()}
    # Ten shares that are each rounded to two decimals differ by at most this.
    assert out[n]["missed"] == 0 and out[n]["distance"] <= 10**0.5 * 0.005 + 1e-6
    assert 0 <= out[50]["missed"] <= 10 and out[50]["distance"] > 0


def test_wide_sketches_find_the_frequent_peers(spark, sf001):
    out = P.cms_heavy_hitters(spark, sf001).toPandas()
    assert len(out) == 28 and (out["cells"] == out["width"] * out["depth"]).all()
    assert out["missed"].between(0, 10).all()
    widest, narrowest = out.sort_values("cells").iloc[[-1, 0]].itertuples()
    assert widest.missed <= 1 and widest.distance <= narrowest.distance


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_point_estimates_are_never_low(spark, request, which):
    out = P.cms_point_estimates(spark, request.getfixturevalue(which)).toPandas()
    assert (out["estimate"] >= out["true_flows"]).all()
    assert (out["estimate"] <= out["true_flows"] + 0.01 * out["true_flows"].sum()).mean() >= 0.98
