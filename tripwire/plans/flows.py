"""Flow-log jobs: parsing, normalising, peer frequencies, samples, sketches,
window features, cohorts and code sequences for host profiling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import flow_windows as fw
from tripwire.operators import peers, sketch, stats
from tripwire.operators.encode import bin_by_cuts
from tripwire.operators.position import number_rows
from tripwire.session import work_path
from tripwire.sources.flows import distinct_flows, write_normalised_flows, write_parsed_flows
from tripwire.sources.tables import read_table

# The most active infected host of the captures.
FOCUS_HOST = "10.250.1.11"
RESERVOIR_SIZES = [100, 500, 1000, 5000, 10000, 20000]
SKETCH_ACCURACIES = [0.001, 0.005, 0.01, 0.1]
SKETCH_CONFIDENCES = [0.001, 0.005, 0.01, 0.1, 0.0001]
# Fixed sketch shapes, width x depth.
SKETCH_SHAPES = [(50, 2), (25, 4), (250, 4), (500, 2), (125, 8), (1250, 4), (2500, 2), (625, 8)]
# Adversarial offsets per step 1..5: (packets, bytes).
PERTURB_STEPS = [(1, 1), (10, 16), (15, 64), (30, 256), (100, 1024)]
FEATURE_SETS = ["packets", "bytes", "both"]
COHORT_FEATURES = ["duration", "tos", "packets", "bytes", "flows"]


def flow_text_parse(spark: SparkSession, root: str) -> DataFrame:
    flows_path, _ = write_parsed_flows(spark, root)
    return spark.read.parquet(flows_path)


def flow_log_normalise(spark: SparkSession, root: str) -> DataFrame:
    path = write_normalised_flows(spark, root)
    df = spark.read.parquet(path)
    return df.select("flow_id", "capture", "seq", *[c for c in df.columns if c not in ("flow_id", "capture", "seq")])


# Flows whose label is not exactly 'Background'.
LABELLED = "NOT (label <=> 'Background')"


def non_background_flows(spark: SparkSession, root: str) -> DataFrame:
    return distinct_flows(spark, root, ["label"], LABELLED).select("flow_id", "label")


def _roles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "host_roles")


def infected_peer_frequencies(spark: SparkSession, root: str) -> DataFrame:
    flows = read_table(spark, root, "netflows").select("flow_id", "src_addr", "dst_addr", "start_time")
    infected = _roles(spark, root).filter(F.col("role") == "infected")
    return peers.peer_frequencies(peers.flows_of_hosts(flows, infected).dropDuplicates(["flow_id", "host"]))


def host_peer_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return infected_peer_frequencies(spark, root)


def top_peers(spark: SparkSession, root: str) -> DataFrame:
    return peers.top_peers(infected_peer_frequencies(spark, root))


def focus_population(spark: SparkSession, root: str, host: str = FOCUS_HOST) -> DataFrame:
    """Distinct flows with ``host`` at either end, with ``peer``."""
    flows = read_table(spark, root, "netflows").select("flow_id", "src_addr", "dst_addr", "start_time")
    return peers.flows_of_host(flows, host).dropDuplicates(["flow_id"])


def reservoir_sample(spark: SparkSession, root: str, k: int = 1000, seed: int = 0) -> DataFrame:
    return sketch.reservoir_sample(focus_population(spark, root), "flow_id", k, seed).select("flow_id")


def _true_top(pop: DataFrame) -> DataFrame:
    return peers.top_peers(peers.peer_frequencies(pop)).select("peer", F.col("pct").alias("true_pct"))


def _estimated_top(est: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    w = Window.partitionBy(group_col).orderBy(F.col("est_pct").desc(), F.col("peer").asc())
    return est.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")


def reservoir_heavy_hitters(spark: SparkSession, root: str, sizes: list[int] | None = None,
                            seed: int = 0) -> DataFrame:
    """Missed true top-10 peers and share distance for reservoir samples of several sizes.

    One random order is drawn; the sample of size k is its first k rows, so all
    sizes come from one bounded top-k pass.
    """
    sizes = sizes or RESERVOIR_SIZES
    pop = focus_population(spark, root)
    ranked = sketch.sample_ranks(pop, "flow_id", max(sizes), seed)
    in_sample = ranked.select("peer", F.explode(F.filter(F.array(*[F.lit(k) for k in sizes]),
                                                         lambda k: F.col("sample_rank") <= k)).alias("sample_size"))
    counts = in_sample.groupBy("sample_size", "peer").agg(F.count(F.lit(1)).alias("_c"))
    est = counts.withColumn(
        "est_pct", F.lit(100.0) * F.col("_c") / F.sum("_c").over(Window.partitionBy("sample_size")))
    acc = sketch.topk_accuracy(_true_top(pop), _estimated_top(est, "sample_size"), "sample_size", sizes)
    return acc.select(F.col("sample_size").cast("int"), "missed", "distance")


def sketch_shapes() -> list[sketch.SketchShape]:
    shapes = [sketch.SketchShape(sketch.cms_width(e), sketch.cms_depth(d), e, d)
              for e in SKETCH_ACCURACIES for d in SKETCH_CONFIDENCES]
    return shapes + [sketch.SketchShape(w, d) for w, d in SKETCH_SHAPES]


def cms_heavy_hitters(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Missed true top-10 peers and share distance for count-min sketches of many sizes."""
    shapes = sketch_shapes()
    pop = focus_population(spark, root)
    counts = pop.groupBy("peer").agg(F.count(F.lit(1)).alias("_n"))
    est = sketch.cms_estimates_many(counts, "peer", "_n", shapes, seed)
    n = pop.count()
    est = est.withColumn("est_pct", F.lit(100.0) * F.col("estimate") / F.lit(max(n, 1)))
    acc = sketch.topk_accuracy(_true_top(pop), _estimated_top(est, "cfg"), "cfg", list(range(len(shapes))))
    cfg = spark.createDataFrame(
        [(i, s.epsilon, s.delta, s.width, s.depth, s.width * s.depth) for i, s in enumerate(shapes)],
        "cfg int, epsilon double, delta double, width int, depth int, cells int")
    return cfg.join(acc, "cfg").drop("cfg")


def cms_point_estimates(spark: SparkSession, root: str, epsilon: float = 0.01, delta: float = 0.01,
                        seed: int = 0) -> DataFrame:
    pop = focus_population(spark, root)
    w, d = sketch.cms_width(epsilon), sketch.cms_depth(delta)
    sk = sketch.cms_build(pop, "peer", w, d, seed)
    true = pop.groupBy("peer").agg(F.count(F.lit(1)).alias("true_flows"))
    return true.join(sketch.cms_point(sk, true, "peer", w, d, seed), "peer")


def flow_windows(spark: SparkSession, root: str) -> DataFrame:
    flows = distinct_flows(spark, root, ["start_time", "src_addr", "dst_addr", "src_port", "dst_port",
                                         "packets", "bytes", "flows"])
    return fw.minute_windows(flows, _roles(spark, root))


def host_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fw.host_rollup(flow_windows(spark, root))


def anchored_windows(spark: SparkSession, root: str) -> DataFrame:
    flows = distinct_flows(spark, root, ["capture", "start_time", "src_addr", "dst_addr", "src_port",
                                         "dst_port", "packets", "bytes", "flows"])
    return fw.anchored_windows(flows)


def discretize_flows(flows: DataFrame, categorical: str = "protocol", numeric: str = "packets",
                     bins: int = 4) -> DataFrame:
    """``(flow_id, protocol_code, value_bin, code)`` for the given flows.

    Category codes follow first appearance in (start_time, flow_id) order; value
    bins count the exact percentile cuts strictly below the value; the code is
    ``category * R + bin`` with R the largest bin + 1, so codes never collide.
    """
    firsts = flows.groupBy(categorical).agg(F.min(F.struct("start_time", "flow_id")).alias("_first"))
    cat_codes = firsts.select(categorical, (F.dense_rank().over(Window.orderBy("_first")) - 1)
                              .cast("int").alias("protocol_code"))
    counted = flows.filter(F.col(numeric).isNotNull()).groupBy(F.col(numeric).cast("double").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    shares = {f"cut{i}": i / bins for i in range(1, bins)}
    cuts = stats.value_count_quantiles(counted, [], "value", "rows", shares).select(F.array(*shares)).scalar()
    binned = flows.join(cat_codes, categorical).withColumn("_cuts", cuts).withColumn(
        "value_bin", bin_by_cuts(F.col(numeric), F.col("_cuts")))
    radix = binned.agg(F.max("value_bin") + 1).scalar()
    return binned.select("flow_id", "protocol_code", "value_bin",
                         (F.col("protocol_code") * radix + F.col("value_bin")).cast("int").alias("code"))


def flow_discretization(spark: SparkSession, root: str) -> DataFrame:
    flows = distinct_flows(spark, root, ["start_time", "protocol", "packets", "label"], LABELLED)
    out = work_path(spark, "flow_discretization")
    discretize_flows(flows).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cohorts(spark: SparkSession, root: str, columns: list[str], host: str = FOCUS_HOST) -> DataFrame:
    """Flows tagged ``cohort``: 'infected' (the focus host at either end) and
    'normal' (a normal host at one end, no infected host at the other)."""
    flows = read_table(spark, root, "netflows").select(*dict.fromkeys(["flow_id", "src_addr", "dst_addr", *columns]))
    roles = _roles(spark, root)
    src_r = roles.select(F.col("host_addr").alias("src_addr"), F.col("role").alias("_sr"))
    dst_r = roles.select(F.col("host_addr").alias("dst_addr"), F.col("role").alias("_dr"))
    tagged = flows.join(src_r, "src_addr", "left").join(dst_r, "dst_addr", "left")
    sr, dr = F.coalesce(F.col("_sr"), F.lit("")), F.coalesce(F.col("_dr"), F.lit(""))
    normal = ((sr == "normal") & (dr != "infected")) | ((dr == "normal") & (sr != "infected"))
    infected = (F.col("src_addr") == host) | (F.col("dst_addr") == host)
    tags = F.filter(F.array(F.when(infected, F.lit("infected")), F.when(normal, F.lit("normal"))),
                    lambda x: x.isNotNull())
    return tagged.withColumn("cohort", F.explode(tags)).drop("_sr", "_dr").dropDuplicates(["flow_id", "cohort"])


def cohort_flow_stats(spark: SparkSession, root: str) -> DataFrame:
    c = cohorts(spark, root, COHORT_FEATURES)
    long = c.select("cohort", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in COHORT_FEATURES
    ])).alias("_fv")).select("cohort", "_fv.feature", "_fv.value")
    basic = long.groupBy("cohort", "feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    vc = long.filter(F.col("value").isNotNull()).groupBy("cohort", "feature", "value").agg(
        F.count(F.lit(1)).alias("_c"))
    q = stats.value_count_quantiles(vc, ["cohort", "feature"], "value", "_c",
                                    {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return basic.join(q, ["cohort", "feature"], "left").select(
        "cohort", "feature", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def protocol_shares(spark: SparkSession, root: str) -> DataFrame:
    c = cohorts(spark, root, ["protocol"])
    g = c.groupBy("cohort", "protocol").agg(F.count(F.lit(1)).alias("flows"))
    return g.withColumn("share", F.lit(100.0) * F.col("flows") / F.sum("flows").over(Window.partitionBy("cohort")))


def code_windows(coded: DataFrame, window: int = 4) -> DataFrame:
    """``(host, position, codes)``: runs of ``window`` consecutive codes per host.

    ``coded`` has ``host, place, flows, code``. Windows start at positions
    0 .. n - window - 1 (the last complete run is left out). Each flow is sent to
    the few windows containing it, so no host's history meets in one task.
    """
    lo = F.greatest(F.lit(0), F.col("place") - (window - 1))
    hi = F.least(F.col("place"), F.col("flows") - window - 1)
    starts = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))
    parts = coded.select("host", "place", "code", F.explode(starts).alias("position"))
    g = parts.groupBy("host", "position").agg(
        F.sort_array(F.collect_list(F.struct((F.col("place") - F.col("position")).alias("o"), "code"))).alias("_oc"))
    return g.select("host", F.col("position").cast("int"),
                    F.transform("_oc", lambda x: x["code"]).cast("array<int>").alias("codes"))


def coded_host_flows(spark: SparkSession, root: str, host: str | None = None) -> DataFrame:
    """``(host, place, flows, code)``: encoded labelled flows with each known host, or only
    ``host``, at either end. ``place`` counts from 0 in time order, ``flows`` is the host's total."""
    flows = distinct_flows(spark, root, ["start_time", "protocol", "packets", "label", "src_addr", "dst_addr"], LABELLED)
    codes = discretize_flows(flows)
    known = _roles(spark, root)
    hosts = peers.flows_of_hosts(flows.select("flow_id", "start_time", "src_addr", "dst_addr"),
                                 known if host is None else known.filter(F.col("host_addr") == host))
    coded = hosts.join(codes, "flow_id").select("host", "start_time", "flow_id", "code")
    return number_rows(coded, ["host"], ["start_time", "flow_id"], "place", "flows").select("host", "place", "flows", "code")


def sliding_sequences(spark: SparkSession, root: str, window: int = 4) -> DataFrame:
    return code_windows(coded_host_flows(spark, root), window)


def perturb(botnet: DataFrame, steps: list[tuple[int, int]] | None = None) -> DataFrame:
    """``(feature_set, step, flow_id, packets, bytes)`` for every offset scenario."""
    steps = steps or PERTURB_STEPS
    scen = F.array(*[F.struct(F.lit(fs).alias("feature_set"), F.lit(i + 1).alias("step"),
                              F.lit(dp if fs in ("packets", "both") else 0).cast("long").alias("dp"),
                              F.lit(db if fs in ("bytes", "both") else 0).cast("long").alias("db"))
                     for fs in FEATURE_SETS for i, (dp, db) in enumerate(steps)])
    s = botnet.select("*", F.explode(scen).alias("_s"))
    return s.select(F.col("_s.feature_set").alias("feature_set"), F.col("_s.step").cast("int").alias("step"),
                    "flow_id", (F.col("packets") + F.col("_s.dp")).alias("packets"),
                    (F.col("bytes") + F.col("_s.db")).alias("bytes"))


def perturb_flows(spark: SparkSession, root: str) -> DataFrame:
    flows = distinct_flows(spark, root, ["packets", "bytes", "label"], "label = 'Botnet'")
    return perturb(flows)


def _optimal_inertia(max_k: int):
    """Exact 1-D k-means by dynamic programming over sorted value ranges (rows ``w``,
    their ``mean`` and variance ``spread``), with the divide-and-conquer split search
    (optimal split points are monotone), O(k * m * log m) for m ranges."""

    def run(pdf):
        import numpy as np
        import pandas as pd

        pdf = pdf.sort_values("v")
        v, w, spread = (pdf[c].to_numpy(dtype=float) for c in ("mean", "w", "spread"))
        m = len(v)
        if m == 0:
            return pd.DataFrame({"k": np.arange(1, max_k + 1, dtype="int32"), "inertia": 0.0})
        shift = float(np.average(v, weights=w))
        d = v - shift
        cw, cs, cq = (np.concatenate([[0.0], np.cumsum(a)]) for a in (w, w * d, w * (d * d + spread)))

        def cost(i, j):
            n = cw[j] - cw[i]
            s = cs[j] - cs[i]
            return max(cq[j] - cq[i] - s * s / n, 0.0) if n > 0 else 0.0

        prev = np.array([cost(0, j) for j in range(m + 1)])
        out = [prev[m]]
        for _ in range(2, max_k + 1):
            cur = np.full(m + 1, np.inf)
            cur[0] = 0.0
            stack = [(1, m, 0, m - 1)]
            while stack:
                lo, hi, olo, ohi = stack.pop()
                if lo > hi:
                    continue
                mid = (lo + hi) // 2
                best, arg = np.inf, olo
                for i in range(olo, min(mid - 1, ohi) + 1):
                    c = prev[i] + cost(i, mid)
                    if c < best:
                        best, arg = c, i
                cur[mid] = min(best, prev[mid])
                stack.append((lo, mid - 1, olo, arg))
                stack.append((mid + 1, hi, arg, ohi))
            prev = np.minimum(cur, prev)
            out.append(prev[m])
        return pd.DataFrame({"k": np.arange(1, max_k + 1, dtype="int32"), "inertia": np.array(out)})

    return run


def elbow(values: DataFrame, col: str, max_k: int = 10) -> DataFrame:
    """``(k, inertia)``: the smallest within-cluster sum of squares of the values
    split into at most k clusters, k = 1..max_k (repeated values all count).

    Values are first added up by narrow value range, a map-side combined aggregate.
    The best borders between ranges are then found in one task, whose table has a fixed
    greatest size. Small whole numbers have a range each, so their result is exact; a
    border inside a range shifts by less than 0.14% of its value.
    """
    from tripwire.session import ship_package

    ship_package(values.sparkSession)
    v = F.col(col).cast("double")
    counted = values.filter(v.isNotNull()).groupBy(stats.value_range(v).alias("v")).agg(
        F.count(F.lit(1)).cast("double").alias("w"), F.avg(v).alias("mean"), F.var_pop(v).alias("spread"))
    return counted.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(
        _optimal_inertia(max_k), "k int, inertia double")


def elbow_curve(spark: SparkSession, root: str, feature: str = "packets") -> DataFrame:
    return elbow(distinct_flows(spark, root, ["label", feature], LABELLED), feature)
