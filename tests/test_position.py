"""Row positions against a sort in Python."""

import random

from tripwire.operators.position import number_rows


def test_rows_are_numbered_within_groups_of_any_key(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, "a", "a", "a", "b", "é"]), rng.choice([None, *range(400)]), i) for i in range(3000)]
    got = number_rows(spark.createDataFrame(rows, "g string, k int, i int"), ["g"], ["k", "i"], size_col="n").collect()
    want = {}
    for g, k, i in sorted(rows, key=lambda r: (r[0] or "", r[1] is not None, r[1] or 0, r[2])):
        want.setdefault(g, []).append(i)
    assert {(r.g, r.i, r.position, r.n) for r in got} == {
        (g, i, at, len(ids)) for g, ids in want.items() for at, i in enumerate(ids)}
    assert len(got) == len(rows)


def test_an_empty_table_and_no_groups(spark):
    empty = spark.createDataFrame([], "k int")
    assert number_rows(empty, [], ["k"]).count() == 0
    assert [r.position for r in number_rows(spark.range(5).toDF("k"), [], ["k"]).orderBy("k").collect()] == [0, 1, 2, 3, 4]
