"""Mixing sources to target weights by systematic sampling, in DataFrame operations only."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.llm.common import WORD, materialise

# Rows that one task numbers at most, on average.
_RUN_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3.0) -> DataFrame:
    """``(source, source_size, target)`` from one row ``(source, source_size)`` per source.

    Sources take the weights in turn, by name with null last. The targets share the
    sum of all sizes by weight, but none is above ``max_repeats`` times its source's
    size; what that cuts off goes to the others by weight. All targets are thus
    ``min(weight * level, cap)`` for one level, which is found by ranking the sources
    by the level at which they reach their cap.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    ranked = ranked.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))).withColumn("full", F.col("cap") / F.col("weight"))
    upward = Window.orderBy("full", F.col("source").asc_nulls_last())
    before, everything = upward.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / open_weight
    reached = ranked.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") <= F.col("full"), F.col("level"))).over(everything))
    return reached.select("source", "source_size", F.least("cap", F.coalesce(
        F.col("weight") * F.col("level"), F.col("cap"))).alias("target"))


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3.0,
                seed: int = 0, size: Column | None = None) -> DataFrame:
    """How often to take each document so that sources come near their target sizes.

    Returns ``(doc_id, source, size, source_size, target, copies, taken)`` for every
    row. A document of a source is expected ``target / source_size`` times. These
    expectations are summed along the source, one offset drawn from the seed is added,
    and a document is taken once for each whole number that its step crosses. The order
    puts documents of like size together, so that every size is sampled evenly. It
    depends on ids and sizes only: reruns with one seed agree.

    Null texts have size 0; a source of empty texts has target 0 and its documents
    are not taken. A null source is a source. Rows repeated under one id are
    sampled one by one. An empty table gives an empty result.
    """
    size = word_count(F.col("text")) if size is None else size
    sized = materialise(spark, docs.select("doc_id", "source", size.cast("long").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    runs = sized.agg(F.ceil(F.count(F.lit(1)) / _RUN_ROWS)).first()[0] or 1
    order = F.xxhash64("doc_id")
    keyed = sized.withColumns({"step": F.floor(F.log2(F.col("size") + 1) * 8), "run": F.pmod(order, F.lit(runs)),
                               "order": order})
    run = Window.partitionBy("source", "step", "run")
    numbered = keyed.withColumn("place", F.row_number().over(run.orderBy("order", "doc_id")))
    earlier = Window.partitionBy("source").orderBy("step", "run").rowsBetween(Window.unboundedPreceding, -1)
    counts = keyed.groupBy("source", "step", "run").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    counts = counts.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select(
        F.col("c.source").alias("of"), F.col("step").alias("of_step"), F.col("run").alias("of_run"), "earlier", "source_size", "target")
    placed = numbered.join(counts, F.expr("source <=> of and step = of_step and run = of_run"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = random.Random(seed).random()
    upto = lambda place: F.floor(place * each + F.lit(offset))
    at = F.col("earlier") + F.col("place")
    return placed.withColumn("copies", F.least(upto(at) - upto(at - 1), F.ceil(F.lit(max_repeats))).cast("long")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
