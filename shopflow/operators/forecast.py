"""ARMA(1,1) forecasts per series.

Spark builds the weekly series (one row per series and week, aggregated
before the shuffle).  Series are then hashed into fit buckets of a few
hundred series each, and every bucket is fitted in one ``applyInPandas``
call that evaluates the likelihood of all its series, and of many candidate
parameters, in the same vectorised pass.  A hot product's series is no
larger than any other: it has one value per week.

The model is ``y_t = c + phi y_(t-1) + e_t + theta e_(t-1)`` with Gaussian
``e``.  The exact likelihood comes from the Kalman filter of the state
``(z_t, theta e_t)``, which for ARMA(1,1) reduces to two scalar recursions
started at the stationary variance.  The filter is linear in the data, so
running it on the series and on a constant gives the innovations for every
mean at once: the mean and the innovation variance are concentrated out in
closed form, and only ``(phi, theta)`` is searched, by a coarse grid over
``(-1, 1)^2`` followed by successively finer grids around the best points.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize

#: The search runs over u with phi = tanh(u), likewise theta, which spans all of (-1, 1); this u is 1 - 1e-7.
_REACH = 8.4


def profile_nll(phi: np.ndarray, theta: np.ndarray, y: np.ndarray, mask: np.ndarray):
    """Concentrated negative log-likelihood, mean and filter state of many series and candidates.

    ``y`` and ``mask`` are (series, time), left-aligned; ``phi`` and ``theta``
    are (series, candidates).  Returns (nll, mu, a_y, a_1): a_y - mu a_1 is
    the one-step prediction of the centred series after its last value.
    """
    # Longest series first: those that still have a value at a time are the first rows, and only these are worked on.
    n = mask.sum(axis=1)
    order = np.argsort(-n, kind="stable")
    phi, theta, y, n = phi[order], theta[order], y[order], n[order][:, None].astype(float)
    th2 = theta * theta
    f = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi)
    a_y = np.zeros_like(phi)
    a_1 = np.zeros_like(phi)
    s_yy = np.zeros_like(phi)
    s_y1 = np.zeros_like(phi)
    s_11 = np.zeros_like(phi)
    det = np.ones_like(phi)
    logdet = np.zeros_like(phi)
    for t, k in enumerate(mask.sum(axis=0)):
        yt = y[:k, t][:, None]
        vy = yt - a_y[:k]
        v1 = 1.0 - a_1[:k]
        inv = 1.0 / f[:k]
        wy = vy * inv
        w1 = v1 * inv
        s_yy[:k] += vy * wy
        s_y1[:k] += v1 * wy
        s_11[:k] += v1 * w1
        # After the first, variances lie between 1 and 2, so a product of 256 stays far from overflow.
        det[:k] *= f[:k]
        if t % 256 == 255:
            logdet += np.log(det)
            det[:] = 1.0
        a_y[:k] = phi[:k] * yt + theta[:k] * wy
        a_1[:k] = phi[:k] + theta[:k] * w1
        f[:k] = 1.0 + th2[:k] - th2[:k] * inv
    logdet += np.log(det)
    mu = s_y1 / s_11
    ssum = np.maximum(s_yy - s_y1 * mu, 1e-300)
    nll = 0.5 * (n * np.log(ssum / n) + logdet)
    back = np.argsort(order)
    return nll[back], mu[back], a_y[back], a_1[back]


def fit_many(y: np.ndarray, mask: np.ndarray, starts: int = 6, levels: int = 16):
    """Exact-likelihood (phi, theta, mu, next prediction) of each row's series."""
    p = y.shape[0]
    coarse = np.linspace(-3.5, 3.5, 29)
    gp, gt = np.meshgrid(coarse, coarse, indexing="ij")
    phi = np.broadcast_to(gp.ravel(), (p, gp.size)).copy()
    theta = np.broadcast_to(gt.ravel(), (p, gt.size)).copy()
    nll, _, _, _ = profile_nll(np.tanh(phi), np.tanh(theta), y, mask)
    best = np.argsort(nll, axis=1)[:, :starts]
    cp = np.take_along_axis(phi, best, 1)
    ct = np.take_along_axis(theta, best, 1)
    offs = np.arange(-3, 4)
    op, ot = np.meshgrid(offs, offs, indexing="ij")
    op, ot = op.ravel().astype(float), ot.ravel().astype(float)
    h = coarse[1] - coarse[0]
    for _ in range(levels):
        h /= 2.0
        cand_p = np.clip(cp[:, :, None] + op[None, None, :] * h, -_REACH, _REACH).reshape(p, -1)
        cand_t = np.clip(ct[:, :, None] + ot[None, None, :] * h, -_REACH, _REACH).reshape(p, -1)
        nll, _, _, _ = profile_nll(np.tanh(cand_p), np.tanh(cand_t), y, mask)
        k = np.argmin(nll.reshape(p, starts, -1), axis=2)
        cp = np.take_along_axis(cand_p.reshape(p, starts, -1), k[:, :, None], 2)[:, :, 0]
        ct = np.take_along_axis(cand_t.reshape(p, starts, -1), k[:, :, None], 2)[:, :, 0]
    cp, ct = np.tanh(cp), np.tanh(ct)
    nll, mu, a_y, a_1 = profile_nll(cp, ct, y, mask)
    j = np.argmin(nll, axis=1)[:, None]

    def pick(a):
        return np.take_along_axis(a, j, 1)[:, 0]

    mu_b = pick(mu)
    return pick(cp), pick(ct), mu_b, pick(a_y) - mu_b * pick(a_1)


def forecast_many(series: list[np.ndarray], steps: int, chunk: int = 64) -> np.ndarray:
    """(len(series), steps) forecasts; each series is standardised before fitting.

    Series are fitted in chunks of similar length, so a short series is not
    padded to the length of the longest one.
    """
    order = sorted(range(len(series)), key=lambda i: len(series[i]))
    out = np.empty((len(series), steps))
    for start in range(0, len(order), chunk):
        idx = order[start:start + chunk]
        out[idx] = _forecast_chunk([series[i] for i in idx], steps)
    return out


def _forecast_chunk(series: list[np.ndarray], steps: int) -> np.ndarray:
    p = len(series)
    length = max(len(s) for s in series)
    y = np.zeros((p, length))
    mask = np.zeros((p, length), dtype=bool)
    loc = np.array([float(np.mean(s)) for s in series])
    scale = np.array([float(np.std(s)) or 1.0 for s in series])
    for i, s in enumerate(series):
        y[i, :len(s)] = (np.asarray(s, dtype=float) - loc[i]) / scale[i]
        mask[i, :len(s)] = True
    phi, _, mu, a = fit_many(y, mask)
    out = np.empty((p, steps))
    for h in range(steps):
        out[:, h] = loc + scale * (mu + a)
        a = phi * a
    return out


def fit_arma11(y) -> tuple[float, float, float]:
    """(mean, phi, theta) of one series."""
    y = np.asarray(y, dtype=float)
    loc, scale = float(np.mean(y)), float(np.std(y)) or 1.0
    phi, theta, mu, _ = fit_many(((y - loc) / scale)[None, :], np.ones((1, len(y)), dtype=bool))
    return loc + scale * float(mu[0]), float(phi[0]), float(theta[0])


def forecast_arma11(y, steps: int) -> np.ndarray:
    return forecast_many([np.asarray(y, dtype=float)], steps)[0]


def weekly_series(mart: DataFrame, by=()) -> DataFrame:
    """Sales per series and Monday-to-Sunday week; weeks without sales are absent."""
    from shopflow.functions.dates import week_start
    from shopflow.functions.money import money_sum
    return mart.groupBy(*by, week_start("order_created_at").alias("week_start")).agg(
        money_sum("item_unit_total").alias("sales"))


def arima_forecast(series: DataFrame, by=(), steps: int = 8, min_weeks: int = 10, value: str = "sales",
                   period: str = "week_start", series_per_fit: int = 256) -> DataFrame:
    """Per series: ``steps`` forecasts on the Mondays after its last observed week.

    Series with fewer than ``min_weeks`` observations get no rows.  Observed
    weeks are treated as equally spaced.  Long-enough series are counted,
    then hashed into ``ceil(count / series_per_fit)`` fit buckets (at least
    one per core of the cluster).
    """
    by = list(by)
    keys = by or ["_series"]
    data = series if by else series.withColumn("_series", F.lit(0))
    # Counted, then fitted: stored in between, so what the series are made from is computed once.
    data = materialize(data.select(*keys, period, F.col(value).cast("double").alias(value)))
    counts = data.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_weeks)
    n_series = counts.count()
    spark = series.sparkSession
    buckets = max(1, -(-n_series // series_per_fit), min(n_series, spark.sparkContext.defaultParallelism))
    # An explicit partition count: fitting is CPU-bound, and adaptive
    # execution would otherwise merge the small shuffle into one task.
    data = (data.join(counts.select(*keys), keys, "left_semi")
            .withColumn("_fit", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)))
            .repartition(buckets, "_fit"))
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in data.select(*keys).schema.fields)
    schema = f"{key_schema}, step int, week_start date, forecast double"
    columns = keys + ["step", "week_start", "forecast"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=columns)
        pdf = pdf.sort_values(keys + [period])
        groups = list(pdf.groupby(keys, sort=False))
        values = [g[value].to_numpy(dtype=float) for _, g in groups]
        fc = forecast_many(values, steps)
        frames = []
        for (key, g), row in zip(groups, fc):
            last = pd.Timestamp(g[period].iloc[-1])
            out = pd.DataFrame({
                "step": np.arange(1, steps + 1, dtype="int32"),
                "week_start": [(last + pd.Timedelta(days=7 * s)).date() for s in range(1, steps + 1)],
                "forecast": row,
            })
            key = key if isinstance(key, tuple) else (key,)
            for k, v in reversed(list(zip(keys, key))):
                out.insert(0, k, v)
            frames.append(out)
        return pd.concat(frames, ignore_index=True)[columns]

    out = data.groupBy("_fit").applyInPandas(fit, schema)
    return out.drop("_series") if not by else out


# Ship this module's functions to Python workers by value, so executors need
# no installed copy of the package to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
