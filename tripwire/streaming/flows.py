"""Flow records as a stream: ingest, minute windows, peer counts, count-min
sketch and reservoir sample, each restartable from its checkpoint.

Conventions shared by every job here:

* The source is a folder of Parquet files with the flow-table schema, read in
  file order (``maxFilesPerTrigger`` bounds a micro-batch).
* Re-sent records are identical copies (same ``flow_id`` and ``start_time``).
  They are removed with ``dropDuplicates(flow_id, start_time)`` under an event-time
  watermark, so the dedupe state holds only the flows of the lateness bound
  instead of every id ever seen; a copy older than the watermark is dropped as
  late, which is also right for a copy.
* A row with a null ``flow_id`` is a time marker (heartbeat): it advances the
  watermark, so that windows can close when traffic is idle or the input has
  ended, and it is never counted.
* Running peer counts and sketch cells are fed by the flows that :func:`ingest`
  has just accepted, so the flow table is the record of what was counted and the
  stream keeps no ids. Each micro-batch writes its own counts to a ``batch_id=N``
  folder with overwrite: a batch replayed after a failure rewrites the same folder.
  The current answer is the sum over the batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwire.functions.random import seeded_hash
from tripwire.operators import peers
from tripwire.operators.sketch import cms_cell
from tripwire.sources.tables import NETFLOWS
from tripwire.streaming.log import run_stream

LATENESS = "6 hours"
# Flows that one task of a micro-batch sorts at a time.
FLOWS_PER_TASK = 200_000

INGESTED = StructType([*NETFLOWS.fields, StructField("hour", StringType()), StructField("batch_id", LongType())])

Counts = Callable[[DataFrame], DataFrame]


def flow_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Flow records arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(NETFLOWS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def distinct_flows(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each flow once; markers advance the watermark and are then dropped."""
    timed = stream.withWatermark("start_time", lateness)
    return timed.dropDuplicates(["flow_id", "start_time"]).filter(F.col("flow_id").isNotNull())


def _hour_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd-HH")


def _written_flows(spark: SparkSession, base: str, hours: list[str], batch: int | str = "*") -> DataFrame:
    """Flows of some hours in the table. Only the folders of these hours are listed."""
    try:
        return spark.read.schema(INGESTED).option("basePath", base).parquet(
            f"{base}/capture=*/hour={{{','.join(hours)}}}/batch_id={batch}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], INGESTED)


def one_of_each(flows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each flow once. Copies are looked for after the shuffle only, as every task would
    otherwise first sort the whole file that it reads."""
    dealt = flows.repartition(tasks, "flow_id") if tasks else flows.repartition("flow_id")
    return dealt.dropDuplicates(["flow_id"])


def _more_tasks(spark: SparkSession, flows: int) -> int | None:
    """How many tasks so many flows need, if that is more than shuffles have anyway."""
    tasks = -(-flows // FLOWS_PER_TASK)
    return tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None


def _ingest_step(table: str, counts: dict[str, Counts]):
    """Append one micro-batch's new flows to the table, then count them.

    The table is partitioned by capture, hour of ``start_time`` and batch id.
    A copy is identical to its original, so it lies in the same hour: the batch is
    anti-joined with just the touched hours of earlier batches, whatever the
    lateness. A replayed batch overwrites its own ``batch_id`` partitions, so the
    append is exactly-once, and so are the counts, which read these partitions back.
    """
    base = table.rstrip("/")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = batch.filter(F.col("flow_id").isNotNull()).withColumn("hour", _hour_key(F.col("start_time")))
        sizes = {r["hour"]: r["count"] for r in arrived.groupBy("hour").count().collect()}
        if not sizes:
            return
        hours, tasks = sorted(sizes), _more_tasks(spark, sum(sizes.values()))
        rows = one_of_each(arrived, tasks)
        earlier = _written_flows(spark, base, hours).filter(F.col("batch_id") < batch_id).select("hour", "flow_id")
        if tasks:
            rows, earlier = (side.repartition(tasks, "hour", "flow_id") for side in (rows, earlier))
        new = rows.join(earlier, ["hour", "flow_id"], "left_anti")
        # Flows of an hour come together first, or every task would write a file for every hour.
        (new.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "capture", "hour")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("capture", "hour", "batch_id").parquet(base))
        for folder, count in counts.items():
            count(_written_flows(spark, base, hours, batch_id)).write.mode("overwrite").parquet(
                f"{folder.rstrip('/')}/batch_id={batch_id}")

    return step


def ingest(stream: DataFrame, table: str, checkpoint: str, counts: dict[str, Counts] | None = None,
           available_now: bool = True) -> StreamingQuery:
    """Append each distinct flow once to the Parquet flow table at ``table``.

    Exact for any arrival order: no dedupe state is kept in the stream; the
    table itself is the record of what was written (see :func:`_ingest_step`).
    ``counts`` maps a folder to the counts to keep there of the accepted flows, such
    as :func:`peer_counts` or :func:`sketch_cells`; :func:`running_totals` reads them.
    """
    w = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(_ingest_step(table, counts or {})))
    return run_stream(w, available_now)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The flow table written by :func:`ingest`."""
    return spark.read.parquet(table).select(*NETFLOWS.fieldNames())


def minute_windows(stream: DataFrame, roles: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Per clock minute and source: sums, and exact distinct destinations and
    ports (``size(collect_set)``, which a stream accepts). ``label`` is 1 for a
    source with role 'infected'. A window is emitted once, when the watermark
    passes its end."""
    flows = distinct_flows(stream, lateness)
    g = flows.groupBy(F.window("start_time", "1 minute").alias("w"), "src_addr").agg(
        F.sum("packets").cast("long").alias("packets"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum("flows").cast("long").alias("flows"),
        F.size(F.collect_set("dst_addr")).cast("long").alias("dst_ips"),
        F.size(F.collect_set("src_port")).cast("long").alias("src_ports"),
        F.size(F.collect_set("dst_port")).cast("long").alias("dst_ports"),
    )
    infected = roles.filter(F.col("role") == "infected").select(F.col("host_addr").alias("_inf")).distinct()
    j = g.join(infected, g["src_addr"] == infected["_inf"], "left")
    return j.select(F.col("w.start").alias("window_start"), "src_addr", "packets", "bytes", "flows", "dst_ips",
                    "src_ports", "dst_ports", F.col("_inf").isNotNull().cast("int").alias("label"))


def write_minute_windows(stream: DataFrame, roles: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    w = (minute_windows(stream, roles).writeStream.format("parquet").outputMode("append")
         .option("path", table).option("checkpointLocation", checkpoint))
    return run_stream(w, available_now)


def running_totals(spark: SparkSession, folder: str, keys: list[str], count: str) -> DataFrame:
    """Sum of the counts of all batches for each key."""
    return spark.read.parquet(folder).groupBy(*keys).agg(F.sum(count).alias(count))


def peer_counts(roles: DataFrame) -> Counts:
    """Flows per (infected host, peer); a self-flow counts once."""
    infected = roles.filter(F.col("role") == "infected")
    return lambda flows: peers.flows_of_hosts(flows, infected).groupBy("host", "peer").agg(
        F.count(F.lit(1)).alias("flows"))


def read_peer_counts(spark: SparkSession, folder: str) -> DataFrame:
    return running_totals(spark, folder, ["host", "peer"], "flows")


def sketch_cells(host: str, width: int, depth: int, seed: int = 0) -> Counts:
    """Count-min cells ``(sketch_row, bucket, count)`` over the peers of ``host``, at most
    ``width * depth`` for each batch. Sketches of batches add up to that of all flows."""
    def cells(flows: DataFrame) -> DataFrame:
        found = peers.flows_of_host(flows, host).select(
            F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("sketch_row"), "peer")
        bucket = cms_cell(F.col("peer"), F.col("sketch_row"), width, seed).cast("int")
        return found.groupBy("sketch_row", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
    return cells


def read_sketch(spark: SparkSession, folder: str) -> DataFrame:
    return running_totals(spark, folder, ["sketch_row", "bucket"], "count")


def _sample_step(folder: str, host: str, k: int, seed: int):
    """Merge one micro-batch into the k-row sample: the sample is the k flows
    with the smallest seeded hash of ``flow_id`` seen so far, which is uniform
    and independent of arrival order and batch boundaries. Only the previous
    sample (k rows) and the batch are read."""
    base = folder.rstrip("/")
    h: Column = seeded_hash(seed, "flow_id")

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pop = peers.flows_of_host(batch.filter(F.col("flow_id").isNotNull()), host).select(
            "flow_id", h.alias("h"))
        prev = None
        if batch_id > 0:
            try:
                log = spark.read.parquet(base)
            except AnalysisException:
                log = None
            if log is not None:
                last = log.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
                if last is not None:
                    prev = log.filter(F.col("batch_id") == F.lit(last)).select("flow_id", "h")
        cand = pop if prev is None else pop.unionByName(prev)
        kept = cand.distinct().orderBy("h", "flow_id").limit(k)
        kept.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    return step


def write_reservoir(stream: DataFrame, host: str, k: int, folder: str, checkpoint: str, seed: int = 0,
                    available_now: bool = True) -> StreamingQuery:
    """Keep a uniform sample of k flows of ``host`` current as flows arrive."""
    w = (stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(_sample_step(folder, host, k, seed)))
    return run_stream(w, available_now)


def read_reservoir(spark: SparkSession, folder: str) -> DataFrame:
    """The sample after the newest batch."""
    log = spark.read.parquet(folder)
    last = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == F.lit(last)).select("flow_id")
