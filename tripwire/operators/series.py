"""Per-series transforms for hourly signals: scaling, SAX symbols and n-gram models.

A series is one (site, split, sensor); its length is bounded by the hours of a
split, so a window over one series is a natural unit of work, and the number of
series (plants x signals) is what grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["site", "split", "sensor"]
# Normal-distribution breakpoints for a five-letter SAX alphabet, to 2 decimals.
SAX_BREAKPOINTS_5 = [-0.84, -0.25, 0.25, 0.84]
# Segments per series for each split.
SAX_SEGMENTS = {"train": 500, "calib": 250, "test": 125}


# The split whose statistics scale each split.
FIT_SPLITS = {"train": "train", "calib": "calib", "test": "train"}


def _fit_split(fit_split_of: dict[str, str]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in fit_split_of.items() for x in pair]), F.col("split"))


def _scaled(value: Column, mean: Column, deviation: Column) -> Column:
    return (value - mean) / F.when(deviation == 0, F.lit(1.0)).otherwise(deviation)


def split_statistics(wide: DataFrame, signals: list[str]) -> DataFrame:
    """Mean and population deviation of each signal column, one row per plant split."""
    return wide.groupBy("site", F.col("split").alias("_fit")).agg(
        *[f(c).alias(f"{name}_{c}") for c in signals for name, f in (("_m", F.avg), ("_s", F.stddev_pop))])


def standard_scale_wide(wide: DataFrame, statistics: DataFrame, signals: list[str]) -> DataFrame:
    """As :func:`standard_scale`, for hours with one column per signal and their
    :func:`split_statistics`. Hours stay whole, so none is shuffled once per signal."""
    rows = wide.withColumn("_fit", _fit_split(FIT_SPLITS)).join(statistics, ["site", "_fit"], "left")
    return rows.select("site", "split", "reading_time",
                       *[_scaled(F.col(c), F.col(f"_m_{c}"), F.col(f"_s_{c}")).alias(c) for c in signals])


def standard_scale(long: DataFrame, fit_split_of: dict[str, str] | None = None) -> DataFrame:
    """``scaled = (value - mean) / std`` with population statistics per (site,
    sensor) from the fit split (std 0 taken as 1; null stays null).

    ``fit_split_of`` maps each split to the split whose statistics scale it;
    by default train and test use train, calib uses itself.
    """
    st = long.groupBy("site", "split", "sensor").agg(
        F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    rows = long.withColumn("_fit", _fit_split(fit_split_of or FIT_SPLITS))
    st = st.withColumnRenamed("split", "_fit")
    j = rows.join(st, ["site", "_fit", "sensor"], "left")
    return j.withColumn("scaled", _scaled(F.col("value"), F.col("_m"), F.col("_s"))).drop("_fit", "_m", "_s")


def fill_gaps(long: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Nulls take the previous non-null value of their series; leading nulls the
    next one."""
    keys = keys or SERIES
    before = Window.partitionBy(*keys).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    # Leading nulls take the series' first non-null value; a whole-series frame
    # is evaluated once per series (a shrinking frame would be quadratic).
    whole = Window.partitionBy(*keys).orderBy("idx").rowsBetween(Window.unboundedPreceding,
                                                                 Window.unboundedFollowing)
    return long.withColumn("value", F.coalesce(F.last("value", ignorenulls=True).over(before),
                                               F.first("value", ignorenulls=True).over(whole)))


def znorm(long: DataFrame, keys: list[str] | None = None, eps: float = 1e-6) -> DataFrame:
    """``z``: population z-score within each series; all zeros when std < eps.
    Adds ``n``, the series length."""
    keys = keys or SERIES
    w = Window.partitionBy(*keys)
    m, s = F.avg("value").over(w), F.stddev_pop("value").over(w)
    return long.withColumn("_m", m).withColumn("_s", s).withColumn("n", F.count(F.lit(1)).over(w)).withColumn(
        "z", F.when(F.col("_s") < eps, F.lit(0.0)).otherwise((F.col("value") - F.col("_m")) / F.col("_s"))
    ).drop("_m", "_s")


def _ceil_div(a: Column, b: Column) -> Column:
    return F.floor((a + b - 1) / b)


def paa(series: DataFrame, segments: Column, keys: list[str] | None = None, value_col: str = "z") -> DataFrame:
    """Piecewise aggregate approximation: segment i of w starts at floor(i*n/w)
    and spans ceil(n/w) samples (cut at n), so neighbours may share a sample.

    ``series`` needs ``idx`` and ``n``. Each sample is sent to the segments that
    cover it and segment means are a grouped average.
    """
    keys = keys or SERIES
    n, w, i = F.col("n"), segments, F.col("idx")
    length = _ceil_div(n, w)
    hi = F.least(w - 1, F.floor(((i + 1) * w - 1) / n))
    first_start = i - length + 1
    lo = F.when(first_start <= 0, F.lit(0)).otherwise(_ceil_div(first_start * w, n))
    covered = F.when(lo <= hi, F.sequence(lo.cast("long"), hi.cast("long"))).otherwise(F.array().cast("array<long>"))
    parts = series.select(*keys, "n", w.alias("_w"), value_col, F.explode(covered).alias("segment"))
    g = parts.groupBy(*keys, "segment").agg(F.avg(value_col).alias("mean"), F.first("n").alias("_n"),
                                            F.first("_w").alias("_w"))
    start = F.floor(F.col("segment") * F.col("_n") / F.col("_w"))
    return g.select(*keys, F.col("segment").cast("int"), start.cast("int").alias("start_idx"),
                    F.least(start + _ceil_div(F.col("_n"), F.col("_w")), F.col("_n")).cast("int").alias("end_idx"),
                    "mean")


def sax_symbol(mean: Column, breakpoints: list[float] | None = None) -> Column:
    """Number of breakpoints <= the segment mean (a tie goes up)."""
    b = F.array(*[F.lit(x) for x in (breakpoints or SAX_BREAKPOINTS_5)])
    return F.size(F.filter(b, lambda x: x <= mean)).cast("int")


def grams(symbols: DataFrame, g: int = 2, keys: list[str] | None = None) -> DataFrame:
    """``(keys, segment, gram, prev)``: gram j = symbols of segments j..j+g-1
    (for j = 0..w-g); ``prev`` is gram j-1, an empty array for j = 0."""
    keys = keys or SERIES
    ahead = Window.partitionBy(*keys).orderBy("segment").rowsBetween(0, g - 1)
    back = Window.partitionBy(*keys).orderBy("segment")
    gr = symbols.withColumn("gram", F.collect_list("symbol").over(ahead)).filter(F.size("gram") == g)
    return gr.withColumn("prev", F.coalesce(F.lag("gram").over(back), F.array().cast("array<int>")))


def ngram_model(symbols: DataFrame, g: int = 2, keys: list[str] | None = None) -> DataFrame:
    """Joint frequencies of consecutive gram transitions: occurrences / grams."""
    keys = keys or SERIES
    gr = grams(symbols, g, keys)
    c = gr.groupBy(*keys, "prev", F.col("gram").alias("curr")).agg(F.count(F.lit(1)).alias("_c"))
    return c.withColumn("freq", F.col("_c") / F.sum("_c").over(Window.partitionBy(*keys))).drop("_c")


def ngram_segment_flags(test_symbols: DataFrame, train_model: DataFrame, calib_model: DataFrame,
                        g: int = 2, threshold: float | None = None, keys: list[str] | None = None) -> DataFrame:
    """``(keys, segment, start_idx, end_idx, flag)`` for test segments.

    The transition into gram j >= 1 is anomalous when neither model has it, or
    the calib model has it with a frequency below the threshold (by default the
    train frequency of the series' start transition). Segment 0 and segments
    without a gram are 0.
    """
    keys = keys or ["site", "sensor"]
    gr = grams(test_symbols, g, keys)
    tr = train_model.select(*keys, "prev", "curr", F.col("freq").alias("_tf"))
    ca = calib_model.select(*keys, "prev", "curr", F.col("freq").alias("_cf"))
    start = train_model.filter(F.size("prev") == 0).groupBy(*keys).agg(F.max("freq").alias("_thr"))
    j = (gr.join(tr, [gr[k] == tr[k] for k in keys] + [gr["prev"] == tr["prev"], gr["gram"] == tr["curr"]],
                 "left")
         .select(*[gr[c] for c in gr.columns], "_tf"))
    j = (j.join(ca, [j[k] == ca[k] for k in keys] + [j["prev"] == ca["prev"], j["gram"] == ca["curr"]], "left")
         .select(*[j[c] for c in j.columns], "_cf"))
    j = j.join(start, keys, "left")
    thr = F.lit(threshold) if threshold is not None else F.col("_thr")
    anomalous = (F.col("_tf").isNull() & F.col("_cf").isNull()) | (F.col("_cf").isNotNull() & (F.col("_cf") < thr))
    flagged = j.select(*keys, "segment", F.when((F.col("segment") >= 1) & anomalous, 1).otherwise(0).alias("flag"))
    return test_symbols.select(*keys, "segment", "start_idx", "end_idx").join(
        flagged, [*keys, "segment"], "left").withColumn("flag", F.coalesce(F.col("flag"), F.lit(0)))


def expand_segments(seg_flags: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``(keys, idx, flag)``: each sample takes the largest flag of the segments
    covering it."""
    keys = keys or ["site", "sensor"]
    e = seg_flags.select(*keys, "flag", F.explode(F.sequence("start_idx", F.col("end_idx") - 1)).alias("idx"))
    return e.groupBy(*keys, "idx").agg(F.max("flag").alias("flag"))
