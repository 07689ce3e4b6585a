"""Causes of plant incidents: which signals depart most from the detector's model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.plans.plant_models import complete_hours, distance_from_model, pca_detector
from tripwire.session import written
from tripwire.sources.tables import DETECTOR_SIGNALS
from tripwire.streaming.plants import SESSION_GAP


def deviation_from_model(d: Column, vecs: Column) -> Column:
    """d (I - V V^T): what the model's vectors leave of a centred reading ``d``."""
    def scaled(v: Column) -> Column:
        along = F.aggregate(F.zip_with(v, d, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
        return F.transform(F.arrays_zip(v.alias("v"), F.array_repeat(along, F.size(v)).alias("p")), lambda x: x["v"] * x["p"])

    return F.aggregate(F.transform(vecs, scaled), d, lambda left, part: F.zip_with(left, part, lambda a, b: a - b))


def signal_shares(alarms: DataFrame, signals: list[str]) -> DataFrame:
    """Per incident, the signals with at least an even part of its squared deviation, largest first.

    ``alarms`` has ``site, reading_time, deviation`` once for each alarmed hour, the
    deviations in the order of ``signals``. Incidents are unbroken runs of alarmed hours.
    """
    names = F.array(*map(F.lit, signals))
    each = alarms.select("site", "reading_time", F.posexplode("deviation").alias("at", "x")).groupBy(
        "site", F.session_window("reading_time", SESSION_GAP), "at").agg(
        F.min("reading_time").alias("start_time"), F.max("reading_time").alias("end_time"),
        F.sum(F.col("x") * F.col("x")).alias("squares"), F.avg("x").alias("mean_deviation"))
    incident = Window.partitionBy("site", "start_time")
    shares = each.select("site", "start_time", names[F.col("at")].alias("sensor"), "end_time", "mean_deviation",
                         (F.col("squares") / F.sum("squares").over(incident)).alias("share"))
    ranked = shares.withColumn("rank", F.row_number().over(incident.orderBy(F.desc("share"), "sensor")))
    return ranked.filter(F.col("share") >= 1 / len(signals)).select(
        "site", "start_time", "sensor", "end_time", "rank", "share", "mean_deviation")


def incident_signals(spark: SparkSession, root: str) -> DataFrame:
    """The signals behind each incident of the principal-component detector in the test
    period, and whether they read higher or lower than the model expects."""
    wide = complete_hours(spark, root)
    model, limit = pca_detector(wide)
    centred = F.zip_with(F.array(*DETECTOR_SIGNALS), "mean", lambda x, m: x - m)
    hours = wide.filter("split = 'test'").join(model, "site").join(limit, "site").withColumn("centred", centred)
    alarmed = hours.filter(distance_from_model(F.col("centred"), F.col("vecs")) > F.col("threshold"))
    alarms = alarmed.select("site", "reading_time", deviation_from_model(F.col("centred"), F.col("vecs")).alias("deviation"))
    return signal_shares(written(spark, alarms, "alarm-deviations"), DETECTOR_SIGNALS)
