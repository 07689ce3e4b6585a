"""ARMA detector for plant signals: an order search on calib within bounds from
train autocorrelations, saved orders, a Hannan-Rissanen fit on train, and alarms
above the largest calib attack residual.

One grouped pandas step per (site, signal): a group is one signal of one plant
over its splits, bounded by the plant's hours, and the number of groups grows
with plants and signals. All orders of a signal are fitted from one matrix of
products, and their residuals are found in one pass through time. Fitting uses
least squares only, so coefficients differ somewhat from an exact likelihood fit.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.session import ship_package, work_path, written
from tripwire.sources.plants import readings_long
from tripwire.sources.tables import DETECTOR_SIGNALS

MAX_LAG = 20

Fit = tuple[np.ndarray, np.ndarray]


def _lagged(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    return np.column_stack([x[start - j: len(x) - j] for j in range(1, lags + 1)]) if lags else np.empty(
        (len(x) - start, 0))


def order_bounds(x: np.ndarray, max_lag: int = MAX_LAG) -> tuple[int, int]:
    """(p_bound, q_bound): first lag whose signed PACF / ACF is below
    1.96/sqrt(n), minus one; 19 when none. If either is 0, both become 1."""
    n = len(x)
    d = x - x.mean()
    den = float((d * d).sum())
    if n < 3 or den == 0:
        return 19, 19
    lim = 1.96 / np.sqrt(n)
    q = next((k - 1 for k in range(1, max_lag + 1) if (d[: n - k] * d[k:]).sum() / den < lim), 19)
    p = 19
    for k in range(1, max_lag + 1):
        if n - k <= k + 1:
            break
        xb = np.column_stack([np.ones(n - k), _lagged(x, k, k)])
        if np.linalg.lstsq(xb, x[k:], rcond=None)[0][-1] < lim:
            p = k - 1
            break
    return (p, q) if p and q else (1, 1)


def hannan_rissanen(x: np.ndarray, orders: Sequence[tuple[int, int]]) -> list[Fit] | None:
    """Zero-mean ARMA coefficients for each (p, q) by two least-squares stages: a long
    AR for the innovations, then x_t on its own and the innovations' lags. None when
    the series is too short for the largest order."""
    top_p, top_q = (max(o[i] for o in orders) for i in (0, 1))
    n, m = len(x), max(top_p, top_q) + 10
    if n <= 2 * m + top_p + top_q + 2:
        return None
    e = np.zeros(n)
    long = _lagged(x, m, m)
    e[m:] = x[m:] - long @ np.linalg.lstsq(long, x[m:], rcond=None)[0]
    start = m + max(top_p, top_q)
    lags = np.column_stack([_lagged(x, top_p, start), _lagged(e, top_q, start)])
    products, target = lags.T @ lags, lags.T @ x[start:]
    fits = []
    for p, q in orders:
        used = [*range(p), *range(top_p, top_p + q)]
        coef = np.linalg.lstsq(products[np.ix_(used, used)], target[used], rcond=None)[0] if used else np.empty(0)
        fits.append((coef[:p], coef[p:]))
    return fits


def residuals(x: np.ndarray, fits: Sequence[Fit]) -> np.ndarray:
    """One-step errors e_t = x_t - forecast from t - 1, a column for each model, the
    filter restarted at the series start (earlier values taken as 0)."""
    n, depth = len(x), max((len(theta) for _, theta in fits), default=0)
    out = np.zeros((depth + n, len(fits)))
    weights = np.zeros((depth, len(fits)))
    for i, (phi, theta) in enumerate(fits):
        out[depth:, i] = x - np.convolve(np.append(0.0, phi), x)[:n]
        weights[depth - len(theta):, i] = theta[::-1]
    with np.errstate(over="ignore", invalid="ignore"):
        for t in range(n if depth else 0):
            out[depth + t] -= (weights * out[t: t + depth]).sum(axis=0)
    return out[depth:]


def _series(pdf: pd.DataFrame) -> dict:
    """Each split's gap-filled values, scaled by train (calib by itself), with its rows."""
    out = {}
    for split, g in pdf.groupby("split"):
        g = g.sort_values("idx")
        out[split] = (g["value"].ffill().bfill().to_numpy(dtype=float), g)
    stats = {}
    for split in out:
        fit = "calib" if split == "calib" else "train"
        if fit in out:
            v = out[fit][0]
            sd = v.std() if len(v) else 0.0
            stats[split] = (v.mean() if len(v) else 0.0, sd if sd > 0 else 1.0)
    return {s: ((v - stats[s][0]) / stats[s][1], g) for s, (v, g) in out.items() if s in stats}


def search(pdf: pd.DataFrame) -> tuple[int, int, int, int, float | None]:
    """(p_bound, q_bound, p, q, aic) of one signal: the orders of lowest Akaike criterion
    on calib, the bounds where no model can be fitted, and 1 and 1 where the best
    model lacks either part or the signal never changes in train."""
    ser = _series(pdf)
    if "train" not in ser:
        return 1, 1, 1, 1, None
    train = ser["train"][0]
    pb, qb = order_bounds(train)
    if np.ptp(train) == 0:
        return pb, qb, 1, 1, None
    x = ser["calib"][0] if "calib" in ser else np.empty(0)
    orders = [(p, q) for p in range(pb + 1) for q in range(qb + 1)]
    fits = hannan_rissanen(x, orders) if np.isfinite(x).all() else None
    if fits is None:
        return pb, qb, pb, qb, None
    with np.errstate(over="ignore", invalid="ignore"):
        var = np.mean(residuals(x, fits) ** 2, axis=0)
    criterion = len(x) * np.log(np.maximum(var, 1e-300)) + 2 * np.array([p + q for p, q in orders])
    best = int(np.argmin(np.where(np.isfinite(criterion), criterion, np.inf)))
    p, q = orders[best]
    return pb, qb, *((p, q) if p and q else (1, 1)), float(criterion[best])


def _order_search(pdf: pd.DataFrame) -> pd.DataFrame:
    pb, qb, p, q, a = search(pdf)
    return pd.DataFrame({"site": [pdf["site"].iloc[0]], "sensor": [pdf["sensor"].iloc[0]], "p_bound": [pb],
                         "q_bound": [qb], "p": [p], "q": [q], "aic": [a]})


def _alarms(pdf: pd.DataFrame) -> pd.DataFrame:
    cols = ["site", "sensor", "reading_time", "idx", "residual", "threshold", "flag"]
    ser = _series(pdf)
    if "train" not in ser or "test" not in ser:
        return pd.DataFrame(columns=cols)
    fits = hannan_rissanen(ser["train"][0], [(int(pdf["p"].iloc[0]), int(pdf["q"].iloc[0]))])
    if fits is None:
        return pd.DataFrame(columns=cols)
    res = {s: np.abs(residuals(v, fits)[:, 0]) for s, (v, _) in ser.items()}
    thr = None
    if "calib" in ser:
        lab = ser["calib"][1]["label"].to_numpy()
        if (lab == 1).any():
            thr = float(res["calib"][lab == 1].max())
    if thr is None:
        thr = float(res["train"].max())
    g = ser["test"][1]
    return pd.DataFrame({"site": g["site"].to_numpy(), "sensor": g["sensor"].to_numpy(),
                         "reading_time": g["reading_time"].to_numpy(), "idx": g["idx"].to_numpy().astype("int32"),
                         "residual": res["test"], "threshold": thr,
                         "flag": (res["test"] > thr).astype("int32")})


def _long(spark: SparkSession, root: str) -> DataFrame:
    ship_package(spark)
    return readings_long(spark, root, DETECTOR_SIGNALS).select("site", "split", "sensor", "reading_time", "idx",
                                                               "value", "label")


def arma_order_search(spark: SparkSession, root: str) -> DataFrame:
    """Per (site, signal): AR and MA bounds from train, and the (p, q) within them
    with the lowest AIC on calib."""
    return _long(spark, root).groupBy("site", "sensor").applyInPandas(
        _order_search, "site string, sensor string, p_bound int, q_bound int, p int, q int, aic double")


def save_orders(found: DataFrame, path: str) -> None:
    """Write the orders ``(site, sensor, p, q)`` to a new folder: for each site one JSON
    object from sensor to [p, q]."""
    pairs = F.sort_array(F.collect_list(F.struct("sensor", F.array("p", "q").alias("order"))))
    found.groupBy("site").agg(F.to_json(F.map_from_entries(pairs)).alias("value")).write.partitionBy("site").text(path)


def read_orders(spark: SparkSession, path: str) -> DataFrame:
    """``(site, sensor, p, q)`` from the folder that :func:`save_orders` wrote."""
    saved = spark.read.schema("value string, site string").text(path)
    orders = saved.select("site", F.explode(F.from_json("value", "map<string, array<int>>")).alias("sensor", "order"))
    return orders.select("site", "sensor", F.col("order")[0].alias("p"), F.col("order")[1].alias("q"))


def arma_saved_orders(spark: SparkSession, root: str) -> DataFrame:
    """Search the order of every plant signal, save all orders and read them back."""
    path = work_path(spark, "arma_orders")
    save_orders(arma_order_search(spark, root), path)
    return read_orders(spark, path)


def arma_residual_alarms(spark: SparkSession, root: str, orders: str | None = None) -> DataFrame:
    """Test hours per (site, signal) with the absolute one-step residual of the
    train-fitted ARMA model, flagged above the largest calib attack residual (or
    the largest train residual when calib has no attack hours).

    ``orders`` is a folder of saved orders; without one they are searched and saved first."""
    known = read_orders(spark, orders) if orders else arma_saved_orders(spark, root)
    alarms = _long(spark, root).join(known, ["site", "sensor"]).groupBy("site", "sensor").applyInPandas(
        _alarms, "site string, sensor string, reading_time timestamp, idx int, residual double, threshold double, "
                 "flag int")
    return written(spark, alarms, "arma_alarms")
