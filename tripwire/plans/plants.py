"""Water-plant jobs: long readings, profiles, scaling, the SAX n-gram detector,
the reconstruction-error detector and their scores against known attacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import detection, series
from tripwire.session import ship_package, work_path
from tripwire.sources.plants import (attack_intervals, label_hours, plant_hours, readings_long,
                                     write_readings_long)
from tripwire.sources.tables import DETECTOR_SIGNALS, PLANT_SIGNALS

HOUR_KEYS = ["site", "split", "reading_time", "idx"]


def sensor_readings_long(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(write_readings_long(spark, root)).select(
        "site", "split", "sensor", "reading_time", "idx", "value", "label")


def sensor_time_slice(spark: SparkSession, root: str, split: str = "test",
                      sensors: tuple[str, ...] = ("l_t1", "f_pu10", "p_j14"),
                      start_date: str = "2017-01-10", end_date: str = "2017-01-20") -> DataFrame:
    """Chosen signals of one split from ``start_date`` 00:00 up to the end of
    ``end_date`` (the whole end day included)."""
    wide = plant_hours(spark, root, list(sensors)).filter(
        (F.col("split") == split)
        & (F.col("reading_time") >= F.to_timestamp(F.lit(start_date)))
        & (F.col("reading_time") < F.to_timestamp(F.date_add(F.to_date(F.lit(end_date)), 1))))
    return series_long(wide, list(sensors)).select("site", "sensor", "reading_time", "value")


def series_long(wide: DataFrame, signals: list[str]) -> DataFrame:
    return wide.select("site", "split", "reading_time", "idx", F.explode(F.array(*[
        F.struct(F.lit(c).alias("sensor"), F.col(c).alias("value")) for c in signals])).alias("_sv")
    ).select("site", "split", "reading_time", "idx", "_sv.sensor", "_sv.value")


def constant_signal_table(long: DataFrame) -> DataFrame:
    """Signals whose non-null values all agree within a plant split (or that have
    none), with that value."""
    g = long.groupBy("site", "split", "sensor").agg(F.min("value").alias("value"), F.max("value").alias("_mx"))
    return g.filter(F.col("value").isNull() | (F.col("value") == F.col("_mx"))).drop("_mx")


def constant_signals(spark: SparkSession, root: str) -> DataFrame:
    return constant_signal_table(series_long(plant_hours(spark, root), PLANT_SIGNALS))


def _pair_sums(signals: list[str], keys: list[str]):
    """Per partition and group: masked pair sums of centred values (numpy)."""

    def run(batches):
        import numpy as np
        import pandas as pd

        k = len(signals)
        iu = np.triu_indices(k, 1)
        a_names = np.array(signals)[iu[0]]
        b_names = np.array(signals)[iu[1]]
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for key, grp in pdf.groupby(keys, dropna=False, sort=False):
            x = grp[signals].to_numpy(dtype="float64")
            m = ~np.isnan(x)
            xm = np.where(m, x, 0.0)
            mf = m.astype("float64")
            n = mf.T @ mf
            sa = xm.T @ mf
            saa = (xm * xm).T @ mf
            sab = xm.T @ xm
            key = key if isinstance(key, tuple) else (key,)
            out = {c: [v] * len(iu[0]) for c, v in zip(keys, key)}
            out.update(sensor_a=a_names, sensor_b=b_names, n=n[iu], sa=sa[iu], sb=sa.T[iu],
                       saa=saa[iu], sbb=saa.T[iu], sab=sab[iu])
            yield pd.DataFrame(out)

    return run


def correlation_pairs(wide: DataFrame, signals: list[str], keys: list[str]) -> DataFrame:
    """Pearson correlation of every signal pair over the rows where both are
    non-null. Null with fewer than two such rows or a zero variance.

    Values are first centred by their group means (a small aggregate), then each
    task reduces its rows to masked pair sums with matrix products, and the
    partial sums are added up per group and pair; no rows are paired up.
    """
    ship_package(wide.sparkSession)
    means = wide.groupBy(*keys).agg(*[F.avg(c).alias(f"_m_{c}") for c in signals])
    centred = wide.join(means, keys).select(
        *keys, *[(F.col(c) - F.col(f"_m_{c}")).alias(c) for c in signals])
    schema = ", ".join([f"{k} string" for k in keys] + [
        "sensor_a string", "sensor_b string", "n double", "sa double", "sb double", "saa double",
        "sbb double", "sab double"])
    part = centred.mapInPandas(_pair_sums(signals, keys), schema)
    tot = part.groupBy(*keys, "sensor_a", "sensor_b").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    vx = F.col("saa") / n - F.pow(F.col("sa") / n, 2)
    vy = F.col("sbb") / n - F.pow(F.col("sb") / n, 2)
    cov = F.col("sab") / n - F.col("sa") * F.col("sb") / (n * n)
    tiny = F.lit(1e-12)
    ok = (n >= 2) & (vx > tiny * (F.col("saa") / n)) & (vy > tiny * (F.col("sbb") / n))
    return tot.select(*keys, "sensor_a", "sensor_b", F.when(ok, cov / F.sqrt(vx * vy)).alias("corr"))


def signal_correlation(spark: SparkSession, root: str) -> DataFrame:
    wide = plant_hours(spark, root)
    const = constant_signal_table(series_long(wide, PLANT_SIGNALS)).select("site", "split", "sensor")
    half = correlation_pairs(wide, PLANT_SIGNALS, ["site", "split"])
    for side in ("sensor_a", "sensor_b"):
        half = half.join(const.withColumnRenamed("sensor", side), ["site", "split", side], "left_anti")
    swapped = half.select("site", "split", F.col("sensor_b").alias("sensor_a"), F.col("sensor_a").alias("sensor_b"),
                          "corr")
    return half.select("site", "split", "sensor_a", "sensor_b", "corr").unionByName(swapped)


def scaled_readings(spark: SparkSession, root: str, signals: list[str] | None = None) -> DataFrame:
    long = series_long(plant_hours(spark, root, signals or PLANT_SIGNALS), signals or PLANT_SIGNALS)
    return series.standard_scale(long)


def sensor_standard_scale(spark: SparkSession, root: str) -> DataFrame:
    return scaled_readings(spark, root).select("site", "split", "sensor", "reading_time", "scaled")


def sax_table(spark: SparkSession, root: str, segments: dict[str, int] | None = None) -> DataFrame:
    """SAX symbols of every detector signal series."""
    segments = segments or series.SAX_SEGMENTS
    long = series_long(plant_hours(spark, root, DETECTOR_SIGNALS), DETECTOR_SIGNALS)
    z = series.znorm(series.fill_gaps(long))
    w = F.element_at(F.create_map(*[x for k, v in segments.items() for x in (F.lit(k), F.lit(v))]), F.col("split"))
    p = series.paa(z, w)
    return p.withColumn("symbol", series.sax_symbol(F.col("mean")))


def sax_symbols(spark: SparkSession, root: str) -> DataFrame:
    return sax_table(spark, root).select("site", "split", "sensor", "segment", "start_idx", "end_idx", "mean",
                                         "symbol")


def ngram_models(sax: DataFrame, g: int = 2) -> DataFrame:
    return series.ngram_model(sax.filter(F.col("split").isin("train", "calib")), g)


def ngram_model(spark: SparkSession, root: str) -> DataFrame:
    return ngram_models(sax_table(spark, root)).select("site", "split", "sensor", "prev", "curr", "freq")


def ngram_alarm_table(spark: SparkSession, root: str, g: int = 2, threshold: float | None = None) -> DataFrame:
    """``(site, sensor, reading_time, idx, flag)`` for every test hour and detector signal."""
    sax = sax_table(spark, root)
    models = ngram_models(sax, g)
    keys = ["site", "sensor"]
    train = models.filter(F.col("split") == "train").drop("split")
    calib = models.filter(F.col("split") == "calib").drop("split")
    test = sax.filter(F.col("split") == "test").drop("split")
    flags = series.expand_segments(series.ngram_segment_flags(test, train, calib, g, threshold, keys), keys)
    hours = series_long(plant_hours(spark, root, DETECTOR_SIGNALS).filter(F.col("split") == "test"),
                        DETECTOR_SIGNALS).select("site", "sensor", "reading_time", "idx")
    return hours.join(flags, ["site", "sensor", "idx"], "left").select(
        "site", "sensor", "reading_time", "idx", F.coalesce(F.col("flag"), F.lit(0)).cast("int").alias("flag"))


def ngram_alarms(spark: SparkSession, root: str) -> DataFrame:
    out = work_path(spark, "ngram_alarms")
    ngram_alarm_table(spark, root).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def merge_alarms(alarms: DataFrame) -> DataFrame:
    """One plant alarm per hour: logical OR over signals, with the flagged count."""
    return alarms.groupBy("site", "reading_time").agg(
        F.min("idx").alias("idx"), F.max("flag").alias("flag"), F.sum("flag").cast("long").alias("sensors"))


def merged_alarms(spark: SparkSession, root: str) -> DataFrame:
    return merge_alarms(ngram_alarm_table(spark, root))


def labelled_hours(spark: SparkSession, root: str) -> DataFrame:
    """``(site, split, reading_time, idx, label)`` per distinct plant hour."""
    return label_hours(plant_hours(spark, root, []), attack_intervals(spark, root))


def episode_table(spark: SparkSession, root: str) -> DataFrame:
    return detection.episodes(labelled_hours(spark, root), ["site", "split"])


def attack_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episode_table(spark, root)


def reconstruction_alarm_table(spark: SparkSession, root: str, outputs: DataFrame | None = None,
                               limit: float = 1.0) -> DataFrame:
    """Mean squared error of test hours' standardised detector signals against a
    model output (``outputs``: site, reading_time, sensor, output; 0 when absent
    by default), flagged above ``limit``. Hours with a null signal are left out."""
    sc = scaled_readings(spark, root, DETECTOR_SIGNALS).filter(F.col("split") == "test")
    if outputs is not None:
        sc = sc.join(outputs, ["site", "reading_time", "sensor"], "left")
        m = F.coalesce(F.col("output"), F.lit(0.0))
    else:
        m = F.lit(0.0)
    g = sc.groupBy("site", "reading_time").agg(
        F.first("idx").alias("idx"), F.count("scaled").alias("_k"),
        F.avg(F.pow(F.col("scaled") - m, 2)).alias("error"))
    return g.filter(F.col("_k") == len(DETECTOR_SIGNALS)).select(
        "site", "reading_time", F.col("idx").cast("int"), "error",
        (F.col("error") > limit).cast("int").alias("flag"))


def reconstruction_alarms(spark: SparkSession, root: str) -> DataFrame:
    return reconstruction_alarm_table(spark, root)


def _test_episodes(spark: SparkSession, root: str) -> DataFrame:
    return episode_table(spark, root).filter(F.col("split") == "test").drop("split")


def first_detection(spark: SparkSession, root: str) -> DataFrame:
    return detection.first_detection(_test_episodes(spark, root),
                                     reconstruction_alarm_table(spark, root).select("site", "idx", "flag"), ["site"])


def scored_hours(spark: SparkSession, root: str, alarms: DataFrame) -> DataFrame:
    """Alarms joined to the true label of the same test hour (hours in both)."""
    truth = labelled_hours(spark, root).filter(F.col("split") == "test").select("site", "reading_time", "label")
    return alarms.join(truth, ["site", "reading_time"])


def detection_score(spark: SparkSession, root: str) -> DataFrame:
    scored = scored_hours(spark, root, reconstruction_alarm_table(spark, root))
    return detection.detection_scores(scored, _test_episodes(spark, root), ["site"]).drop("episodes_detected")


def running_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    scored = scored_hours(spark, root, reconstruction_alarm_table(spark, root))
    return detection.running_precision_recall(scored, ["site"])


def alarm_overlap(spark: SparkSession, root: str) -> DataFrame:
    scored = scored_hours(spark, root, reconstruction_alarm_table(spark, root))
    return detection.alarm_overlap(scored, ["site"])


def sax_detection_scores(spark: SparkSession, root: str) -> DataFrame:
    alarms = ngram_alarm_table(spark, root)
    eps = _test_episodes(spark, root)
    per_sensor = detection.detection_scores(scored_hours(spark, root, alarms), eps, ["site", "sensor"], ["site"])
    merged = detection.detection_scores(scored_hours(spark, root, merge_alarms(alarms)), eps, ["site"])
    cols = ["site", "sensor", "tp", "fp", "fn", "tn", "episodes_detected", "s_ttd", "s_cm", "score"]
    return per_sensor.select(*cols).unionByName(
        merged.withColumn("sensor", F.lit(None).cast("string")).select(*cols))


def compare_detectors(spark: SparkSession, root: str) -> DataFrame:
    """n-gram, PCA, ARMA and reconstruction detectors scored side by side
    against the known test attacks: per signal where a detector works per
    signal, and per plant for every detector (signal alarms merged by OR)."""
    from tripwire.plans.arma import arma_residual_alarms
    from tripwire.plans.plant_models import pca_residual_alarms

    eps = _test_episodes(spark, root)
    cols = ["method", "site", "sensor", "tp", "fp", "fn", "tn", "episodes_detected", "s_ttd", "s_cm", "score"]

    def per_sensor(name: str, alarms: DataFrame) -> DataFrame:
        s = detection.detection_scores(scored_hours(spark, root, alarms), eps, ["site", "sensor"], ["site"])
        return s.withColumn("method", F.lit(name)).select(*cols)

    def per_site(name: str, alarms: DataFrame) -> DataFrame:
        s = detection.detection_scores(scored_hours(spark, root, alarms), eps, ["site"])
        return s.withColumn("method", F.lit(name)).withColumn("sensor", F.lit(None).cast("string")).select(*cols)

    ngram = ngram_alarms(spark, root)
    arma = arma_residual_alarms(spark, root).select("site", "sensor", "reading_time", "idx", "flag")
    parts = [per_sensor("ngram", ngram), per_site("ngram", merge_alarms(ngram)),
             per_sensor("arma", arma), per_site("arma", merge_alarms(arma)),
             per_site("pca", pca_residual_alarms(spark, root).select("site", "reading_time", "idx", "flag")),
             per_site("reconstruction", reconstruction_alarm_table(spark, root).select("site", "reading_time", "idx",
                                                                                       "flag"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
