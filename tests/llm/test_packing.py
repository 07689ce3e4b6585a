"""Packed sequences hold every token once, without overlap, and waste little."""

import random

import numpy as np

from tripwire.llm.packing import LENGTHS, pack, pack_documents


def test_every_token_has_one_place(spark):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(5.5, 1.3)) for _ in range(4000)] + [0, None, -3, 60_000]
    rows = [(i, n, "x") for i, n in enumerate(sizes)] + [(5, sizes[5], "y"), (5, sizes[5] + 1, "z")]
    got = pack_documents(spark, spark.createDataFrame(rows, "doc_id long, size long, bin_id string")).toPandas()
    assert got["size"].sum() == sum(n for _, n, _ in rows if n and n > 0)
    assert not got.duplicated(["doc_id", "copy", "piece", "size"]).any()
    used = 0
    for _, one in got.sort_values("bin_start").groupby("bin_id"):
        ends = (one["bin_start"] + one["size"]).tolist()
        assert one["bin_start"].tolist() == [0, *ends[:-1]] and one["bin_length"].nunique() == 1
        length = one["bin_length"].iloc[0]
        assert length == min(x for x in LENGTHS if x >= ends[-1])
        used += length
    assert got["size"].sum() / used > 0.97
    whole = got[got.doc_id == 4003].sort_values("piece")
    assert whole["size"].tolist() == [4096] * 14 + [2656] and whole["from_token"].tolist() == [4096 * i for i in range(15)]


def test_best_fit_and_downsizing():
    bins, starts, lengths = pack(np.array([60, 50, 40, 30, 10]), (64, 100), cost=lambda n: n)
    assert bins.tolist() == [0, 1, 0, 1, 1] and starts.tolist() == [0, 0, 60, 50, 80]
    assert lengths.tolist() == [100, 100]
    assert pack(np.array([9]), (16, 64))[2].tolist() == [16]


def test_empty_table(spark):
    assert pack_documents(spark, spark.createDataFrame([], "doc_id long, size long")).count() == 0
