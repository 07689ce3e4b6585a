"""Plant readings as a stream: incidents of the principal-component detector.

An incident is an unbroken run of alarmed hours of a plant. It is a session of
alarmed hours, so the stream's state is one row for each incident, however many
hours it has, and a late hour joins the incidents on both sides of it. Repeated
readings change nothing: an incident's length follows from its first and last hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwire.plans.plant_models import complete_hours, distance_from_model, pca_detector
from tripwire.session import written
from tripwire.sources.plants import distinct_hours
from tripwire.sources.tables import DETECTOR_SIGNALS, PLANT_READINGS
from tripwire.streaming.log import log_writer, run_stream

# Longer than an hour and shorter than two: hours that follow each other share a session.
SESSION_GAP = "90 minutes"


def reading_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Plant readings arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(PLANT_READINGS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def fit_detector(spark: SparkSession, root: str) -> DataFrame:
    """One row per plant with what scores a raw reading: each signal's mean and deviation
    in train, the component model and the residual threshold."""
    train = distinct_hours(spark, root, DETECTOR_SIGNALS).filter(F.col("split") == "train")
    deviation = [F.stddev_pop(c) for c in DETECTOR_SIGNALS]
    scale = train.groupBy("site").agg(F.array(*[F.avg(c) for c in DETECTOR_SIGNALS]).alias("centre"),
                                      F.array(*[F.when(d == 0, 1.0).otherwise(d) for d in deviation]).alias("spread"))
    model, limit = pca_detector(complete_hours(spark, root))
    return written(spark, scale.join(model, "site").join(limit, "site"), "plant-detector")


def alarmed_hours(readings: DataFrame, detector: DataFrame) -> DataFrame:
    """``(site, reading_time, residual)`` of the test readings above their plant's threshold;
    readings with a null signal raise no alarm."""
    rows = readings.filter(F.col("split") == "test").dropna(subset=DETECTOR_SIGNALS).select(
        "site", "reading_time", F.array(*DETECTOR_SIGNALS).alias("reading")).join(detector, "site")
    scaled = F.zip_with(F.zip_with("reading", "centre", lambda x, m: x - m), "spread", lambda x, s: x / s)
    centred = rows.withColumn("centred", F.zip_with(scaled, "mean", lambda x, m: x - m))
    judged = centred.withColumn("residual", distance_from_model(F.col("centred"), F.col("vecs")))
    return judged.filter(F.col("residual") > F.col("threshold")).select("site", "reading_time", "residual")


def incidents(alarms: DataFrame) -> DataFrame:
    """``(site, start_time, end_time, hours, peak_residual)`` of each run of alarmed hours."""
    runs = alarms.groupBy("site", F.session_window("reading_time", SESSION_GAP)).agg(
        F.min("reading_time").alias("start_time"), F.max("reading_time").alias("end_time"),
        F.max("residual").alias("peak_residual"))
    hours = F.timestamp_diff("HOUR", F.col("start_time"), F.col("end_time")) + 1
    return runs.select("site", "start_time", "end_time", hours.alias("hours"), "peak_residual")


def write_incidents(stream: DataFrame, detector: DataFrame, folder: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Keep the table of incidents in ``folder`` current while readings arrive."""
    return run_stream(log_writer(incidents(alarmed_hours(stream, detector)), folder, checkpoint, "complete"), available_now)


def read_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The incidents after the newest batch."""
    log = spark.read.parquet(folder)
    newest = log.agg(F.max("batch_id")).first()[0]
    return log.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")
