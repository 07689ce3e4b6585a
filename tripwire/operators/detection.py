"""Scoring detectors against known attacks: episodes, first detection, confusion
counts, the combined time-to-detection score and running precision/recall."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def episodes(labels: DataFrame, keys: list[str], time_col: str = "reading_time") -> DataFrame:
    """Maximal runs of consecutive ``idx`` with label 1, as half-open
    ``[start_idx, end_idx)`` with the first and last hour, numbered from 0.

    Gaps and islands: within label-1 rows, ``idx - row_number`` is constant
    along a run.
    """
    pos = labels.filter(F.col("label") == 1)
    run = F.col("idx") - F.row_number().over(Window.partitionBy(*keys).orderBy("idx"))
    g = pos.withColumn("_run", run).groupBy(*keys, "_run").agg(
        F.min("idx").alias("start_idx"), (F.max("idx") + 1).alias("end_idx"),
        F.min(time_col).alias("start_time"), F.max(time_col).alias("end_time"))
    num = F.row_number().over(Window.partitionBy(*keys).orderBy("start_idx")) - 1
    return g.select(*keys, num.cast("int").alias("episode"), F.col("start_idx").cast("int"),
                    F.col("end_idx").cast("int"), "start_time", "end_time")


def first_detection(eps: DataFrame, alarms: DataFrame, keys: list[str]) -> DataFrame:
    """First alarmed idx inside each episode (an equi-join on the episode's
    positions), the delay, and the number of detected episodes per group."""
    cover = eps.select(*keys, "episode", F.explode(F.sequence("start_idx", F.col("end_idx") - 1)).alias("idx"))
    hits = cover.join(alarms.filter(F.col("flag") == 1).select(*keys, "idx"), [*keys, "idx"])
    first = hits.groupBy(*keys, "episode").agg(F.min("idx").cast("int").alias("first_idx"))
    j = eps.join(first, [*keys, "episode"], "left")
    return j.select(
        *keys, "episode", "start_idx", "end_idx", "first_idx",
        (F.col("first_idx") - F.col("start_idx")).cast("int").alias("delay"),
        F.col("first_idx").isNotNull().cast("int").alias("detected"),
    ).withColumn("episodes_detected", F.sum("detected").over(Window.partitionBy(*keys)).cast("long"))


def confusion_counts(scored: DataFrame, keys: list[str], pred: str = "flag", truth: str = "label") -> DataFrame:
    p, t = F.col(pred) == 1, F.col(truth) == 1
    return scored.groupBy(*keys).agg(
        F.count_if(p & t).alias("tp"), F.count_if(p & ~t).alias("fp"),
        F.count_if(~p & t).alias("fn"), F.count_if(~p & ~t).alias("tn"))


def detection_scores(scored: DataFrame, eps: DataFrame, keys: list[str], ep_keys: list[str] | None = None) -> DataFrame:
    """Per group: confusion counts, ``s_ttd = 1 - mean(delay / length, 1 if
    missed)``, ``s_cm = (tpr + tnr) / 2`` and ``score = (s_ttd + s_cm) / 2``.

    ``scored`` has ``keys, idx, flag, label``; ``eps`` has the episodes of the
    groups' plants, keyed by ``ep_keys`` (by default ``keys``).
    """
    ep_keys = ep_keys or keys
    cm = confusion_counts(scored, keys)
    group_eps = eps.join(scored.select(*keys).distinct(), ep_keys) if ep_keys != keys else eps
    fd = first_detection(group_eps, scored.select(*keys, "idx", "flag"), keys)
    ttd = fd.groupBy(*keys).agg(
        F.avg(F.when(F.col("detected") == 1, F.col("delay") / (F.col("end_idx") - F.col("start_idx")))
              .otherwise(F.lit(1.0))).alias("_mean_delay"),
        F.sum("detected").cast("long").alias("episodes_detected"))
    j = cm.join(ttd, keys, "left")
    tpr = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn"), F.col("tn") + F.col("fp"))
    s_ttd = F.lit(1.0) - F.col("_mean_delay")
    s_cm = (tpr + tnr) / 2
    return j.select(*keys, "tp", "fp", "fn", "tn", F.coalesce("episodes_detected", F.lit(0)).alias(
        "episodes_detected"), s_ttd.alias("s_ttd"), s_cm.alias("s_cm"), ((s_ttd + s_cm) / 2).alias("score"))


def running_precision_recall(scored: DataFrame, keys: list[str], order_col: str = "reading_time") -> DataFrame:
    """Precision and recall of every prefix in time order (each 1 when its
    denominator is 0), counts including the current row."""
    w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    p, t = (F.col("flag") == 1).cast("long"), (F.col("label") == 1).cast("long")
    hits = F.sum(p * t).over(w)
    alarms, attacks = F.sum(p).over(w), F.sum(t).over(w)
    return scored.select(
        *keys, order_col,
        F.when(alarms == 0, F.lit(1.0)).otherwise(hits / alarms).alias("precision"),
        F.when(attacks == 0, F.lit(1.0)).otherwise(hits / attacks).alias("recall"))


def alarm_overlap(scored: DataFrame, keys: list[str], order_col: str = "reading_time") -> DataFrame:
    """Hours alarmed and attacked ('both'), alarmed only, and attacked only."""
    p, t = F.col("flag") == 1, F.col("label") == 1
    kind = F.when(p & t, "both").when(p, "alarm_only").when(t, "attack_only")
    return scored.select(*keys, order_col, kind.alias("kind")).filter(F.col("kind").isNotNull())
