"""Samples and count-min sketches for heavy-hitter questions.

A uniform sample of k rows keeps the k smallest seeded hashes of the row key.
Each partition keeps only its own k best rows before they are merged
(``TakeOrderedAndProject``), so memory is bounded by k, not by the data, and the
sample does not depend on arrival order or partitioning.

A count-min sketch of width w and depth d is a table ``(sketch_row, bucket,
count)``: row i sends each key to one of w buckets with an independent hash, and
counts add up. Sketches of different data merge by summing counts per cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.random import seeded_hash


def reservoir_sample(df: DataFrame, key: str, k: int, seed: int = 0) -> DataFrame:
    """min(k, n) rows chosen uniformly without replacement."""
    h = seeded_hash(seed, key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(k).drop("_h")


def sample_ranks(df: DataFrame, key: str, max_k: int, seed: int = 0) -> DataFrame:
    """The first ``max_k`` rows of one seeded random order, with ``sample_rank``
    1, 2, ...; the rows with rank <= k form a uniform sample of size k."""
    h = seeded_hash(seed, key)
    top = df.withColumn("_h", h).orderBy("_h", key).limit(max_k)
    return top.withColumn("sample_rank", F.row_number().over(Window.orderBy("_h", key))).drop("_h")


def cms_width(epsilon: float) -> int:
    """Width round(e / epsilon) (rounded, not the ceiling)."""
    return int(round(math.e / epsilon))


def cms_depth(delta: float) -> int:
    """Depth round(ln(1 / delta))."""
    return int(round(math.log(1.0 / delta)))


def cms_cell(key: Column, row: Column, width: Column | int, seed: int = 0) -> Column:
    """Bucket of ``key`` in sketch row ``row``; rows use independent hashes."""
    w = width if isinstance(width, Column) else F.lit(width)
    return F.pmod(F.xxhash64(key.cast("string"), row, F.lit(seed)), w.cast("long")).cast("int")


def cms_build(df: DataFrame, key: str, width: int, depth: int, seed: int = 0,
              weight: str | None = None) -> DataFrame:
    """Sketch ``(sketch_row, bucket, count)`` of ``df`` keyed by ``key``.

    Rows are pre-aggregated by key map-side, so each key is hashed once per
    partition; the result has at most ``width * depth`` rows.
    """
    w = F.col(weight) if weight else F.lit(1)
    per_key = df.groupBy(key).agg(F.sum(w).cast("long").alias("_n"))
    cells = per_key.select(F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("sketch_row"),
                           key, "_n").withColumn("bucket", cms_cell(F.col(key), F.col("sketch_row"), width, seed))
    return cells.groupBy("sketch_row", "bucket").agg(F.sum("_n").alias("count"))


def cms_point(sketch: DataFrame, keys: DataFrame, key: str, width: int, depth: int, seed: int = 0) -> DataFrame:
    """``(key, estimate)``: the minimum of each key's d cells (0 for empty cells)."""
    probes = keys.select(key).distinct().select(
        key, F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("sketch_row")
    ).withColumn("bucket", cms_cell(F.col(key), F.col("sketch_row"), width, seed))
    j = probes.join(sketch, ["sketch_row", "bucket"], "left")
    return j.groupBy(key).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("long").alias("estimate"))


@dataclass(frozen=True)
class SketchShape:
    width: int
    depth: int
    epsilon: float | None = None
    delta: float | None = None


def cms_estimates_many(key_counts: DataFrame, key: str, count_col: str, shapes: list[SketchShape],
                       seed: int = 0) -> DataFrame:
    """``(cfg, key, estimate)`` for every sketch shape at once.

    The shapes are a parameter list expanded by a generator; the whole sweep is
    one aggregation over (shape, row, bucket) and one join back.
    """
    cfg = F.array(*[F.struct(F.lit(i).alias("cfg"), F.lit(s.width).alias("w"), F.lit(s.depth).alias("d"))
                    for i, s in enumerate(shapes)])
    per = key_counts.select(key, count_col, F.explode(cfg).alias("_c")).select(key, count_col, "_c.*")
    cells = per.select("cfg", "w", key, count_col,
                       F.explode(F.sequence(F.lit(0), F.col("d") - 1)).alias("sketch_row")).withColumn(
        "bucket", cms_cell(F.col(key), F.col("sketch_row"), F.col("w"), seed))
    counts = cells.groupBy("cfg", "sketch_row", "bucket").agg(F.sum(count_col).alias("_cell"))
    j = cells.join(counts, ["cfg", "sketch_row", "bucket"])
    return j.groupBy("cfg", key).agg(F.min("_cell").cast("long").alias("estimate"))


def topk_accuracy(true_top: DataFrame, est: DataFrame, group_col: str, groups: list,
                  k: int = 10) -> DataFrame:
    """``(group, missed, distance)`` of estimated shares against true top-k shares.

    ``true_top`` is ``(peer, true_pct)`` for the true top k; ``est`` is
    ``(group, peer, est_pct)`` for the estimated top k of each group. ``missed``
    counts true top peers absent from the estimated top k; ``distance`` is the
    square root of the summed squared share differences over the true top k,
    with 0 as the estimate of a peer outside the estimated top k.
    """
    per_group = true_top.select("peer", "true_pct", F.explode(F.array(*[F.lit(g) for g in groups])).alias(group_col))
    j = per_group.join(est, [group_col, "peer"], "left")
    return j.groupBy(group_col).agg(
        F.sum(F.when(F.col("est_pct").isNull(), 1).otherwise(0)).cast("int").alias("missed"),
        F.sqrt(F.sum(F.pow(F.col("true_pct") - F.coalesce(F.col("est_pct"), F.lit(0.0)), 2))).alias("distance"),
    )
