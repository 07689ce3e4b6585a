"""The source mix against targets worked out by plain resharing."""

import random
from collections import defaultdict

from tripwire.llm.mixing import mix_sources


def _targets(sizes):
    """Share by weight, cut at three times the size, and share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: 1 + i % 3 for i, s in enumerate(order)}
    target, left, free = {}, float(sum(sizes.values())), set(order)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * sizes[s] + 1e-9}
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3.0 * sizes[s] for s in over)
        free -= over
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(1)
    rows = []
    for i in range(6000):
        source = rng.choice(["hot"] * 6 + ["b", "ä", "Z", "small", None])
        words = rng.randint(0, 3) if source == "small" else int(rng.lognormvariate(4, 1))
        rows.append((i, source, None if i % 97 == 0 else "w \t" * words, 1.5))
    rows += [(7000, "empty", "", 0.0), (7001, "empty", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies double")
    got = mix_sources(spark, docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, source, text, _ in rows:
        sizes[source] += len((text or "").split())
    want = _targets(dict(sizes))
    for r in got:
        taken[r.source] += r.taken
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source])
    assert len(got) == len(rows)
    for source, target in want.items():
        assert abs(taken[source] - target) <= 0.03 * target + 60
    again = mix_sources(spark, docs.repartition(13)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_the_seed_draws_which_documents_are_taken(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "w " * (1 + i % 5)) for i in range(400)], "doc_id long, source string, text string")
    draws = [{r.doc_id: r.copies for r in mix_sources(spark, docs, seed=seed).collect()} for seed in range(6)]
    assert len({tuple(sorted(d.items())) for d in draws}) > 1
    # Every document is expected 2/3 or 4/3 times, so a draw takes it that often, rounded either way.
    assert all(d[i] in ((0, 1) if i % 2 == 0 else (1, 2)) for d in draws for i in range(400))


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, source string, text string"
    assert mix_sources(spark, spark.createDataFrame([], schema)).count() == 0
    assert mix_sources(spark, spark.createDataFrame([(1, "a", "x y")] * 4, schema)).count() == 4
