"""Per-series rank forecasts: additive piecewise-linear trend plus seasonality.

The model is that of Taylor and Letham, *Forecasting at Scale* (2018):
``y(t) = k t + m + sum_j delta_j (t - s_j)_+ + Fourier terms + noise``, with
``t`` scaled to [0, 1] over the history and ``y`` divided by its largest
absolute value. Changepoints ``s_j`` are spread by row over the first 80% of
the history; weekly terms apply once the span reaches 14 days and yearly
terms once it reaches 730. Priors: ``k, m ~ N(0, 5^2)``, ``delta ~
Laplace(0, 0.3)``, Fourier weights ``~ N(0, 10^2)``, noise sd ``~ half-N(0,
0.5^2)``.

The fit is a posterior mode. For a given noise sd it is a convex problem,
solved exactly by an active set of changepoints (``solve_trend``), and the
noise sd then has a closed form; the two alternate, from the noise around a
straight line downwards, until the noise stays. Series of few points can be
fitted without error, so the noise has a floor.

Bounds are the 10th and 90th percentiles of simulated outcomes: observation
noise plus, beyond the history, new slope changes at the historical rate sized
``Laplace(0, mean |delta|)``. A fit to its own history is surer than its
forecasts deserve, so the outcomes are spread by what the series' own past
shows: the model is fitted again at earlier origins, and the forecast errors
there, in units of the expected spread, give the factor (``widening``). Draws
are seeded from a stable hash of the series key, so any partitioning gives the
same numbers.

Spark parallelises the fits: one group per series through
``applyInArrow``; a group is one daily series, bounded by its span in days.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForecastOptions:
    horizon: int = 10
    n_changepoints: int = 150
    changepoint_range: float = 0.8
    changepoint_prior_scale: float = 0.3
    seasonality_prior_scale: float = 10.0
    trend_prior_scale: float = 5.0
    sigma_prior_scale: float = 0.5
    interval_width: float = 0.8
    uncertainty_samples: int = 1000
    weekly_order: int = 3
    yearly_order: int = 10
    sigma_floor: float = 1e-3
    # Earlier origins at which the bounds are tried out, none of them before this many points.
    calibration_origins: int = 8
    calibration_history: int = 14


@dataclass
class FittedSeries:
    t0: float
    span: float
    scale: float
    changepoints: np.ndarray
    theta: np.ndarray
    sigma: float
    weekly: bool
    yearly: bool
    options: ForecastOptions
    constant: float | None = None
    # Noise sd over the points left when the fit's own terms are taken off, never below ``sigma``.
    interval_sd: float = 0.0
    widening: float = 1.0

    @property
    def deltas(self) -> np.ndarray:
        return self.theta[2 : 2 + len(self.changepoints)]


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    x = 2.0 * np.pi * np.arange(1, order + 1) * days[:, None] / period
    return np.stack([np.sin(x), np.cos(x)], axis=2).reshape(len(days), 2 * order)


def _design(fit: FittedSeries, days: np.ndarray) -> np.ndarray:
    t = (days - fit.t0) / fit.span
    parts = [t[:, None], np.ones((len(t), 1))]
    if len(fit.changepoints):
        parts.append(np.maximum(t[:, None] - fit.changepoints[None, :], 0.0))
    if fit.weekly:
        parts.append(_fourier(days, 7.0, fit.options.weekly_order))
    if fit.yearly:
        parts.append(_fourier(days, 365.25, fit.options.yearly_order))
    return np.hstack(parts)


def solve_trend(
    gram: np.ndarray, target: np.ndarray, kinks: np.ndarray, penalty: float, theta: np.ndarray, ridge: np.ndarray | None = None
) -> np.ndarray:
    """The exact minimum of ``theta' (gram + diag(ridge)) theta / 2 - target' theta + penalty * sum |theta[kinks]|.

    An active set from ``theta`` on: solve for the coefficients in use with
    their signs held, stop at the first that would change its sign and take it
    out, and otherwise bring in the unused one whose slope exceeds the penalty
    most. None does at the minimum. ``ridge`` is zero for the ``kinks``.
    """
    theta = theta.copy()
    sign = np.zeros(len(theta))
    sign[kinks] = np.sign(theta[kinks])
    used = np.ones(len(theta), dtype=bool)
    used[kinks] = sign[kinks] != 0
    refused = np.zeros(len(theta), dtype=bool)
    slack = 1e-9 * penalty + 1e-13 * float(np.abs(target).max())
    while True:
        idx = used.nonzero()[0]
        rows = gram[idx]
        square = rows[:, idx]
        if ridge is not None:
            square.flat[:: len(idx) + 1] += ridge[idx]
        signs = sign[idx]
        best = np.linalg.solve(square, target[idx] - penalty * signs)
        crossing = ((signs != 0) & (best * signs <= 0)).nonzero()[0]
        if len(crossing):
            now = theta[idx]
            shares = now[crossing] / (now[crossing] - best[crossing])
            share = float(shares.min())
            theta[idx] = now + share * (best - now)
            out = idx[crossing[shares <= share]]
            theta[out], sign[out], used[out] = 0.0, 0.0, False
            # One that leaves without any progress would only come back.
            refused = refused & (share == 0)
            refused[out] |= share == 0
            continue
        theta[idx] = best
        left = target - best @ rows
        slope = np.abs(left)
        slope[used | refused] = 0.0
        worst = int(slope.argmax())
        if slope[worst] <= penalty + slack:
            return theta
        used[worst] = True
        sign[worst] = np.sign(left[worst])


@lru_cache(maxsize=16)
def _terms(days: bytes, options: ForecastOptions) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What a fit takes from its sorted days alone: changepoints, design, its gram matrix and the priors' precisions.

    Kept for the next series, which often has the same days: the scenarios of
    one app differ in their ranks only. 16 hold a series and its earlier origins.
    """
    at = np.frombuffer(days)
    n, t0, span = len(at), at[0], at[-1] - at[0]
    t = (at - t0) / span
    hist_size = int(np.floor(n * options.changepoint_range))
    n_cp = min(options.n_changepoints, hist_size - 1)
    changepoints = t[np.linspace(0, hist_size - 1, n_cp + 1).round().astype(int)[1:]] if n_cp > 0 else np.empty(0)
    X = _design(FittedSeries(t0, span, 1.0, changepoints, np.empty(0), 0.0, span >= 14, span >= 730, options), at)
    precision = np.full(X.shape[1], 1.0 / options.seasonality_prior_scale**2)
    precision[:2] = 1.0 / options.trend_prior_scale**2
    precision[2 : 2 + len(changepoints)] = 0.0
    return changepoints, X, X.T @ X, precision


def fit_series(days: np.ndarray, y: np.ndarray, options: ForecastOptions = ForecastOptions()) -> FittedSeries | None:
    """Posterior-mode fit of one series; ``days`` are whole days since 1970-01-01.

    Returns None for fewer than two points, which cannot be fitted.
    """
    order = np.argsort(days, kind="stable")
    days = np.asarray(days, dtype=float)[order]
    y = np.asarray(y, dtype=float)[order]
    n = len(y)
    if n < 2:
        return None
    t0, span = days[0], days[-1] - days[0]
    if span <= 0:
        return None
    if np.ptp(y) == 0:
        return FittedSeries(t0, span, 1.0, np.empty(0), np.zeros(2), 0.0, False, False, options, constant=float(y[0]))
    scale = float(np.max(np.abs(y)))
    ys = y / scale
    t = (days - t0) / span
    changepoints, X, gram, precision = _terms(days.tobytes(), options)
    fit = FittedSeries(t0, span, scale, changepoints, np.empty(0), 0.0, span >= 14, span >= 730, options)
    kinks = np.arange(2, 2 + len(changepoints))
    target = X.T @ ys
    from_mean, run = ys - ys.mean(), t - t.mean()
    sigma2 = max(float(np.mean((from_mean - run * (run @ from_mean) / (run @ run)) ** 2)), options.sigma_floor**2)
    s2 = options.sigma_prior_scale**2
    theta = np.zeros(X.shape[1])
    while True:
        theta = solve_trend(gram, target, kinks, sigma2 / options.changepoint_prior_scale, theta, sigma2 * precision)
        rss = float(np.sum((ys - X @ theta) ** 2))
        # Mode of the noise sd given the fit: RSS/(2s^2) + n log s + s^2/(2 s2).
        new = max((-n * s2 + np.sqrt((n * s2) ** 2 + 4.0 * s2 * rss)) / 2.0, options.sigma_floor**2)
        # Less noise means a closer fit and so less noise again: from above, it falls to the largest value that stays.
        if new >= sigma2 * (1 - 1e-9):
            break
        sigma2 = new
    fit.theta, fit.sigma = theta, float(np.sqrt(sigma2))
    terms = np.count_nonzero(theta)
    fit.interval_sd = max(fit.sigma, float(np.sqrt(rss / (n - terms)))) if n > terms else fit.sigma
    return fit


def expected_spread(fit: FittedSeries, days: np.ndarray) -> np.ndarray:
    """Sd of the simulated outcomes at ``days``: noise, and slope changes after the history."""
    ahead = np.maximum((days - fit.t0) / fit.span - 1.0, 0.0)
    size = float(np.mean(np.abs(fit.deltas))) if len(fit.deltas) else 0.0
    return fit.scale * np.sqrt(fit.interval_sd**2 + 2.0 * size**2 * len(fit.changepoints) * ahead**3 / 3.0)


def calibrate(fit: FittedSeries, days: np.ndarray, y: np.ndarray, horizon: int) -> None:
    """Set ``fit.widening`` from the errors of forecasts up to ``horizon`` days made at earlier origins of the sorted series.

    Each origin keeps at least half of the points. Without any, or where all
    earlier points are equal, the model's own spread stays.
    """
    options = fit.options
    first = max(len(y) // 2, options.calibration_history)
    if fit.constant is not None or first >= len(y):
        return
    scores = []
    for n in np.unique(np.linspace(first, len(y), options.calibration_origins, endpoint=False).astype(int)):
        ahead = (days >= days[n]) & (days <= days[n - 1] + horizon)
        past = fit_series(days[:n], y[:n], options) if ahead.any() else None
        if past is not None and past.constant is None:
            error = np.abs(y[ahead] - _design(past, days[ahead]) @ past.theta * past.scale)
            scores.append(error / np.maximum(expected_spread(past, days[ahead]), fit.interval_sd * fit.scale))
    if scores:
        ranked = np.sort(np.concatenate(scores))
        covering = min(len(ranked), int(np.ceil((len(ranked) + 1) * options.interval_width)))
        fit.widening = float(ranked[covering - 1]) / NormalDist().inv_cdf((1 + options.interval_width) / 2)


@lru_cache(maxsize=8)
def _fitted(days: bytes, y: bytes, horizon: int, options: ForecastOptions) -> FittedSeries | None:
    """The calibrated fit of a sorted series, kept for the next series: small uplifts often leave all ranks as they are."""
    at, values = np.frombuffer(days, np.int64), np.frombuffer(y)
    fit = fit_series(at, values, options)
    if fit is not None:
        calibrate(fit, at, values, horizon)
    return fit


def point_forecast(fit: FittedSeries, days: np.ndarray) -> np.ndarray:
    return np.full(len(days), fit.constant) if fit.constant is not None else _design(fit, days) @ fit.theta * fit.scale


def predict_series(fit: FittedSeries, days: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Point forecast and bounds at ``days``; days past the history get simulated trend changes."""
    days = np.asarray(days, dtype=float)
    yhat = point_forecast(fit, days)
    if fit.constant is not None:
        return yhat, yhat.copy(), yhat.copy()
    opts = fit.options
    lo_q, hi_q = (1 - opts.interval_width) / 2, (1 + opts.interval_width) / 2
    half = NormalDist().inv_cdf(hi_q) * fit.interval_sd * fit.scale
    lower, upper = yhat - half, yhat + half
    t = (days - fit.t0) / fit.span
    future = t > 1.0
    if future.any():
        rng = np.random.default_rng(seed)
        tf = t[future]
        t_max = float(tf.max())
        m = opts.uncertainty_samples
        counts = rng.poisson(len(fit.changepoints) * (t_max - 1.0), size=m)
        k = int(counts.max())
        trend = np.zeros((m, len(tf)))
        if k > 0:
            locs = 1.0 + rng.random((m, k)) * (t_max - 1.0)
            sizes = rng.laplace(0.0, float(np.mean(np.abs(fit.deltas))) + 1e-8, size=(m, k))
            drawn = np.arange(k)[None, :] < counts[:, None]
            locs, sizes = locs[drawn], sizes[drawn]
            # A change bends the trend from the first day after it on: the sum of size * (day - place) over all before.
            order = np.argsort(tf)
            day = np.minimum(np.searchsorted(tf[order], locs), len(tf) - 1)
            cell = np.repeat(np.arange(m) * len(tf), counts) + day
            slope, offset = (np.bincount(cell, w, trend.size).reshape(trend.shape).cumsum(axis=1) for w in (sizes, sizes * locs))
            trend[:, order] = tf[order] * slope - offset
        noise = rng.normal(0.0, fit.interval_sd, size=(m, len(tf)))
        draws = yhat[future] + fit.widening * (trend + noise) * fit.scale
        lower[future], upper[future] = np.quantile(draws, (lo_q, hi_q), axis=0)
    return yhat, np.minimum(lower, yhat), np.maximum(upper, yhat)


def series_seed(key: Sequence) -> int:
    """A stable seed from the series key values."""
    return zlib.crc32("\x1f".join("" if v is None else str(v) for v in key).encode("utf-8"))


_EPOCH = np.datetime64("1970-01-01", "D")


def _to_days(values: pd.Series) -> np.ndarray:
    return (pd.to_datetime(values).values.astype("datetime64[D]") - _EPOCH).astype(np.int64)


def forecast_table(series: pa.Table, keys: Sequence[str], options: ForecastOptions) -> pa.Table:
    """Fitted history days (step 0) and the ``horizon`` days after the last one (steps 1..h)."""
    key = [series.column(k)[0] for k in keys]
    days = series.column("ds").to_numpy().astype("datetime64[D]").astype(np.int64)
    y = series.column("y").to_numpy().astype(float)
    order = np.argsort(days, kind="stable")
    days, y = days[order], y[order]
    steps = np.arange(1, options.horizon + 1)
    all_days = np.concatenate([days, days[-1] + steps])
    fit = _fitted(days.tobytes(), y.tobytes(), options.horizon, options)
    if fit is None:
        yhat = lower = upper = np.full(len(all_days), np.nan)
    else:
        yhat, lower, upper = predict_series(fit, all_days, series_seed([k.as_py() for k in key]))
    columns = {k: pa.repeat(v, len(all_days)) for k, v in zip(keys, key)}
    columns["ds"] = pa.array(all_days.astype("datetime64[D]"))
    columns["step"] = pa.array(np.concatenate([np.zeros(len(days)), steps]).astype(np.int32))
    # Series too short to fit have no forecast, which is NULL in the table.
    fitted = {"yhat": yhat, "yhat_lower": lower, "yhat_upper": upper}
    return pa.table({**columns, **{name: pa.array(v, from_pandas=True) for name, v in fitted.items()}})


def backtest_frame(pdf: pd.DataFrame, keys: Sequence[str], options: ForecastOptions) -> pd.DataFrame:
    """Fit on the 'train' points and forecast the 'test' days of one series."""
    key = [pdf[k].iloc[0] for k in keys]
    train = pdf[pdf["split"] == "train"].sort_values("ds")
    test = pdf[pdf["split"] == "test"]
    cols = list(keys) + ["ds", "y", "yhat", "yhat_lower", "yhat_upper"]
    if len(test) == 0:
        return pd.DataFrame(columns=cols)
    days, y = _to_days(train["ds"]), train["y"].to_numpy(dtype=float)
    fit = fit_series(days, y, options)
    test_days = _to_days(test["ds"])
    if fit is None:
        yhat = lower = upper = np.full(len(test_days), np.nan)
    else:
        calibrate(fit, days, y, int(test_days.max() - days[-1]))
        yhat, lower, upper = predict_series(fit, test_days, series_seed(key))
    out = pd.DataFrame({k: [v] * len(test) for k, v in zip(keys, key)})
    out["ds"] = list(test["ds"])
    out["y"] = test["y"].to_numpy(dtype=float)
    out["yhat"] = yhat
    out["yhat_lower"] = lower
    out["yhat_upper"] = upper
    return out


def _fit_partitions(series: DataFrame, keys: Sequence[str], partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = series.sparkSession
    return max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def forecast_series(
    series: DataFrame,
    keys: Sequence[str] = ("app_id",),
    options: ForecastOptions = ForecastOptions(),
    partitions: int | None = None,
    flexibility: str | None = None,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Fit every series of ``(keys..., ds, y)`` in parallel and forecast ``options.horizon`` days.

    ``flexibility`` names a column with each series' own changepoint prior scale.
    Series that agree in the keys ``together`` are fitted one after another in
    one task, where those with the same days or ranks share work.

    Series are hash-partitioned by key into an explicit number of tasks so
    that fits spread over the cluster; the grouped call reuses that
    partitioning instead of shuffling again.
    """
    key_fields = [series.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField("ds", T.DateType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("yhat", T.DoubleType()),
            T.StructField("yhat_lower", T.DoubleType()),
            T.StructField("yhat_upper", T.DoubleType()),
        ]
    )
    keys = list(keys)
    n = _fit_partitions(series, keys, partitions)

    def run(one: pa.Table) -> pa.Table:
        own = replace(options, changepoint_prior_scale=one.column(flexibility)[0].as_py()) if flexibility else options
        return forecast_table(one, keys, own)

    own_columns = [flexibility] if flexibility else []
    data = series.select(*keys, "ds", F.col("y").cast("double").alias("y"), *own_columns).repartition(n, *(together or keys))
    return data.groupBy(*keys).applyInArrow(run, schema)


def backtest_series(
    split: DataFrame,
    keys: Sequence[str] = ("app_id",),
    options: ForecastOptions = ForecastOptions(),
    partitions: int | None = None,
) -> DataFrame:
    """Per test point of ``(keys..., ds, y, split)``: the forecast from the series' train points."""
    key_fields = [split.schema[k] for k in keys]
    schema = T.StructType(
        [T.StructField(f.name, f.dataType, True) for f in key_fields]
        + [
            T.StructField("ds", T.DateType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("yhat", T.DoubleType()),
            T.StructField("yhat_lower", T.DoubleType()),
            T.StructField("yhat_upper", T.DoubleType()),
        ]
    )
    keys = list(keys)
    n = _fit_partitions(split, keys, partitions)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return backtest_frame(pdf, keys, options)

    data = split.select(*keys, "ds", F.col("y").cast("double").alias("y"), "split").repartition(n, *keys)
    return data.groupBy(*keys).applyInPandas(run, schema)


def flexibility_errors(
    split: DataFrame,
    scales: Sequence[float],
    keys: Sequence[str] = ("app_id",),
    options: ForecastOptions = ForecastOptions(),
    partitions: int | None = None,
) -> DataFrame:
    """Mean error on each series' test points of a fit to its train points, for each changepoint prior scale.

    Takes ``(keys..., ds, y, split)`` with at least two train points and one
    test point in every series; returns ``(keys..., prior_scale, n_test, mae)``.
    """
    keys = list(keys)
    schema = T.StructType(
        [T.StructField(k, split.schema[k].dataType) for k in keys]
        + [T.StructField("prior_scale", T.DoubleType()), T.StructField("n_test", T.LongType()), T.StructField("mae", T.DoubleType())]
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        days, y, train = _to_days(pdf["ds"]), pdf["y"].to_numpy(dtype=float), (pdf["split"] == "train").to_numpy()
        rows = []
        for scale in scales:
            fit = fit_series(days[train], y[train], replace(options, changepoint_prior_scale=scale))
            error = np.abs(point_forecast(fit, days[~train].astype(float)) - y[~train])
            rows.append((*pdf[keys].iloc[0], scale, len(error), float(error.mean())))
        return pd.DataFrame(rows, columns=schema.fieldNames())

    n = _fit_partitions(split, keys, partitions)
    data = split.select(*keys, "ds", F.col("y").cast("double").alias("y"), "split").repartition(n, *keys)
    return data.groupBy(*keys).applyInPandas(run, schema)


def choose_flexibility(errors: DataFrame, default: float, keys: Sequence[str] = ("app_id",), tolerance: float = 0.001) -> DataFrame:
    """Mark one scale of each series as ``chosen``.

    Of those whose error is within ``tolerance`` of the least, that is
    ``default`` if it is among them, else the smallest.
    """
    series = Window.partitionBy(*keys)
    close = F.col("mae") <= F.min("mae").over(series) + tolerance
    order = series.orderBy(F.desc("close"), F.col("prior_scale") != default, "prior_scale")
    return errors.withColumn("close", close).withColumn("chosen", F.row_number().over(order) == 1).drop("close")
