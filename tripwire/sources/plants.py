"""Plant readings: one row per plant hour, reshaped to a long table with labels.

Readings arrive wide (one column per signal); repeated hours are identical and
kept once. Each hour's position within its plant split (``idx``) is what the
sequence detectors index by, so missing hours are simply absent positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.position import with_positions
from tripwire.session import work_path
from tripwire.sources.tables import PLANT_SIGNALS, read_table

DAY_MICROS = 86_400_000_000


def distinct_hours(spark: SparkSession, root: str, signals: list[str]) -> DataFrame:
    """Each plant hour once, with one column per signal."""
    wide = read_table(spark, root, "plant_readings").select("site", "split", "reading_time", *signals)
    return wide.dropDuplicates(["site", "split", "reading_time"])


def plant_hours(spark: SparkSession, root: str, signals: list[str] | None = None) -> DataFrame:
    """Distinct plant hours, wide, with ``idx``: the 0-based position of the hour
    within its (site, split) in time order."""
    wide = distinct_hours(spark, root, PLANT_SIGNALS if signals is None else signals)
    pos = with_positions(wide, ["site", "split"], F.unix_micros("reading_time"), [], 30 * DAY_MICROS,
                         pos_col="idx")
    return pos.withColumn("idx", F.col("idx").cast("int"))


def attack_intervals(spark: SparkSession, root: str) -> DataFrame:
    """``(site, split, spans)``: each plant split's attack intervals as one array,
    so that overlapping intervals can never duplicate a labelled row."""
    aw = read_table(spark, root, "attack_windows")
    return aw.groupBy("site", "split").agg(
        F.collect_list(F.struct(F.col("start_time").alias("s"), F.col("end_time").alias("e"))).alias("spans"))


def label_hours(hours: DataFrame, intervals: DataFrame, time_col: str = "reading_time") -> DataFrame:
    """label = 1 when the hour lies in an interval of its site and split (both ends
    included), else 0."""
    j = hours.join(intervals, ["site", "split"], "left")
    inside = F.exists(F.coalesce(F.col("spans"), F.array().cast(intervals.schema["spans"].dataType)),
                      lambda x: (F.col(time_col) >= x["s"]) & (F.col(time_col) <= x["e"]))
    return j.withColumn("label", inside.cast("int")).drop("spans")


def to_long(wide: DataFrame, signals: list[str], keep: list[str]) -> DataFrame:
    """Unpivot signal columns to ``(sensor, value)`` rows (nulls kept)."""
    return wide.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("sensor"), F.col(c).cast("double").alias("value")) for c in signals
    ])).alias("_sv")).select(*keep, "_sv.sensor", "_sv.value")


def readings_long(spark: SparkSession, root: str, signals: list[str] | None = None) -> DataFrame:
    """``(site, split, sensor, reading_time, idx, value, label)`` for every distinct
    plant hour and signal."""
    signals = PLANT_SIGNALS if signals is None else signals
    hours = label_hours(plant_hours(spark, root, signals), attack_intervals(spark, root))
    return to_long(hours, signals, ["site", "split", "reading_time", "idx", "label"]).select(
        "site", "split", "sensor", "reading_time", "idx", "value", "label")


def write_readings_long(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the long readings table partitioned by split."""
    out = out or work_path(spark, "sensor_readings_long")
    readings_long(spark, root).write.mode("errorifexists").partitionBy("split").parquet(out)
    return out
