"""Running counts follow the flows that ingest accepts, also after stops and replayed batches."""

import datetime as dt

from pyspark.sql import functions as F

from tripwire.operators.sketch import cms_point
from tripwire.sources.tables import NETFLOWS
from tripwire.streaming import flows as S

START = dt.datetime(2026, 3, 2, 10, 58)
HOST = "10.0.0.1"


def _flows(spark, ids):
    """Made-up flows a minute apart; every tenth has the host at neither end, some have it at both."""
    rows = []
    for i in ids:
        src, dst = ("10.0.0.7", "10.0.0.8") if i % 10 == 0 else (HOST, f"10.0.0.{2 + i % 4}" if i % 3 else HOST)
        values = {"flow_id": i, "capture": f"c{i % 2}", "start_time": START + dt.timedelta(minutes=i), "src_addr": src, "dst_addr": dst}
        rows.append(tuple(values.get(f.name) for f in NETFLOWS.fields))
    return spark.createDataFrame(rows, NETFLOWS)


def _want(spark, ids):
    rows = _flows(spark, ids).filter(F.col("src_addr") == HOST).groupBy("dst_addr").count().collect()
    return {(HOST, r["dst_addr"], r["count"]) for r in rows}


def test_counts_survive_restarts_and_resent_flows(spark, tmp_path):
    source, table, pairs, cells, checkpoint = (str(tmp_path / n) for n in ("source", "table", "pairs", "cells", "checkpoint"))
    roles = spark.createDataFrame([(HOST, "infected"), ("10.0.0.2", "normal")], "host_addr string, role string")
    counts = {pairs: S.peer_counts(roles), cells: S.sketch_cells(HOST, 50, 3)}
    # The second phase sends old flows again, the third nothing but them.
    for ids in ([*range(150), *range(20)], range(90, 260), range(40)):
        _flows(spark, ids).coalesce(1).write.mode("append").parquet(source)
        S.ingest(S.flow_stream(spark, source, files_per_batch=1), table, checkpoint, counts)
    assert sorted(r.flow_id for r in S.read_ingested(spark, table).collect()) == list(range(260))
    want = _want(spark, range(260))
    assert {tuple(r) for r in S.read_peer_counts(spark, pairs).collect()} == want
    sketch = S.read_sketch(spark, cells)
    assert {r[0] for r in sketch.groupBy("sketch_row").agg(F.sum("count").alias("n")).select("n").collect()} == {sum(n for *_, n in want)}
    peers = spark.createDataFrame([(p, n) for _, p, n in want], "peer string, n long")
    assert all(r.estimate >= r.n for r in peers.join(cms_point(sketch, peers, "peer", 50, 3), "peer").collect())


def test_a_replayed_batch_counts_once(spark, tmp_path):
    table, pairs = str(tmp_path / "table"), str(tmp_path / "pairs")
    step = S._ingest_step(table, {pairs: S.peer_counts(spark.createDataFrame([(HOST, "infected")], "host_addr string, role string"))})
    for batch_id, ids in ((0, range(80)), (1, range(60, 130)), (1, range(60, 130))):
        step(_flows(spark, ids), batch_id)
    assert S.read_ingested(spark, table).count() == 130
    assert {tuple(r) for r in S.read_peer_counts(spark, pairs).collect()} == _want(spark, range(130))


def test_copies_are_looked_for_after_the_shuffle(spark):
    """No task sorts the rows of a file before they are dealt out."""
    flows = S.one_of_each(_flows(spark, [*range(30), *range(10)]))
    plan = flows._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Aggregate") < plan.index("Exchange")
    assert sorted(r.flow_id for r in flows.collect()) == list(range(30))


def test_large_batches_get_more_tasks_but_an_hour_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "FLOWS_PER_TASK", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        step = S._ingest_step(str(tmp_path), {})
        for batch_id, ids in enumerate((range(400), range(300, 700))):
            step(_flows(spark, ids), batch_id)
        assert S._more_tasks(spark, 400) == 20 and S._more_tasks(spark, 100) is None
        assert sorted(r.flow_id for r in S.read_ingested(spark, str(tmp_path)).collect()) == list(range(700))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert all(len(list(folder.glob("*.parquet"))) == 1 for folder in tmp_path.glob("capture=*/hour=*/batch_id=*"))
