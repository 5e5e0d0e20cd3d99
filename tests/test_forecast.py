from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankcast.operators import forecast
from rankcast.operators.forecast import ForecastOptions, _design, calibrate, fit_series, predict_series, solve_trend

START = dt.date(2024, 6, 1)


def _days(n: int, start: dt.date = START) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range(n)]


def _series_df(spark, series: dict[str, list[float]], gaps: dict[str, set[int]] | None = None):
    rows = []
    for app, ys in series.items():
        skip = (gaps or {}).get(app, set())
        rows += [(app, d, float(y)) for i, (d, y) in enumerate(zip(_days(len(ys)), ys)) if i not in skip]
    return spark.createDataFrame(rows, "app_id string, ds date, y double")


def _epoch_days(n: int) -> np.ndarray:
    return np.arange(n, dtype=float) + (START - dt.date(1970, 1, 1)).days


def test_plain_line_matches_least_squares():
    n = 40
    rng = np.random.default_rng(3)
    days = _epoch_days(n)
    y = 120.0 - 0.8 * np.arange(n) + rng.normal(0, 2.0, n)
    opts = ForecastOptions(n_changepoints=0, weekly_order=0, yearly_order=0, trend_prior_scale=1e6)
    fit = fit_series(days, y, opts)
    yhat, _, _ = predict_series(fit, days, seed=1)
    slope, intercept = np.polyfit(np.arange(n), y, 1)
    np.testing.assert_allclose(yhat, intercept + slope * np.arange(n), atol=1e-4)


def test_recovers_line_weekly_pattern_and_slope_change():
    n = 140
    t = np.arange(n)
    weekly = 6.0 * np.sin(2 * np.pi * t / 7.0)
    trend = np.where(t < 90, 200.0 - 0.5 * t, 155.0 - 1.5 * (t - 90))
    y = trend + weekly
    days = _epoch_days(n)
    fit = fit_series(days, y)
    future = days[-1] + np.arange(1, 11)
    yhat, lower, upper = predict_series(fit, np.concatenate([days, future]), seed=7)
    assert np.max(np.abs(yhat[:n] - y)) < 3.0
    expected = 155.0 - 1.5 * (np.arange(n, n + 10) - 90) + 6.0 * np.sin(2 * np.pi * np.arange(n, n + 10) / 7.0)
    assert np.max(np.abs(yhat[n:] - expected)) < 6.0
    assert np.all(lower <= yhat) and np.all(yhat <= upper)


def test_constant_and_too_short_series():
    days = _epoch_days(5)
    const = fit_series(days, np.full(5, 12.0))
    yhat, lower, upper = predict_series(const, days[-1] + np.arange(1, 4), seed=0)
    assert list(yhat) == [12.0] * 3 and list(lower) == [12.0] * 3 and list(upper) == [12.0] * 3
    assert fit_series(days[:1], np.array([4.0])) is None


def test_forecast_rows_bounds_and_short_series(spark):
    rng = np.random.default_rng(5)
    df = _series_df(
        spark,
        {
            "long": list(80 + np.cumsum(rng.normal(0, 2, 60))),
            "gappy": list(40 + rng.normal(0, 3, 50)),
            "one": [7.0],
        },
        gaps={"gappy": {3, 4, 5, 20, 21}},
    )
    out = forecast.forecast_series(df, ("app_id",), partitions=3).toPandas()
    counts = out.groupby("app_id").size().to_dict()
    assert counts == {"long": 70, "gappy": 55, "one": 11}
    assert set(out.loc[out.app_id == "gappy", "ds"]).isdisjoint({START + dt.timedelta(days=i) for i in (3, 4, 5, 20, 21)})
    fitted = out[out.app_id != "one"]
    assert (fitted.yhat_lower <= fitted.yhat).all() and (fitted.yhat <= fitted.yhat_upper).all()
    assert out.loc[out.app_id == "one", "yhat"].isna().all()
    last = out[out.app_id == "long"].sort_values("ds")
    assert list(last.step.tail(10)) == list(range(1, 11))
    assert last.ds.iloc[-1] == START + dt.timedelta(days=69)


def test_same_answer_under_any_partitioning(spark):
    rng = np.random.default_rng(11)
    df = _series_df(spark, {f"app{i}": list(50 + np.cumsum(rng.normal(0, 2, 30 + i))) for i in range(6)})
    a = forecast.forecast_series(df, ("app_id",), partitions=1).toPandas()
    b = forecast.forecast_series(df.repartition(5), ("app_id",), partitions=7).toPandas()
    key = ["app_id", "ds"]
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)


def test_held_out_coverage_is_plausible(spark):
    rng = np.random.default_rng(21)
    series = {f"s{i}": list(100 - 0.3 * np.arange(80) + rng.normal(0, 4, 80)) for i in range(12)}
    df = _series_df(spark, series)
    n = F.count(F.lit(1)).over(Window.partitionBy("app_id"))
    rn = F.row_number().over(Window.partitionBy("app_id").orderBy("ds"))
    split = df.withColumn("split", F.when(rn <= F.floor(n * 0.9), "train").otherwise("test"))
    pts = forecast.backtest_series(split, ("app_id",)).toPandas()
    assert len(pts) == 12 * 8
    inside = ((pts.y >= pts.yhat_lower) & (pts.y <= pts.yhat_upper)).mean()
    assert 0.5 <= inside <= 1.0
    assert (pts.yhat - pts.y).abs().mean() < 8.0


@pytest.mark.parametrize("n_changepoints", [25, 150])
def test_bounds_widen_with_horizon(n_changepoints):
    rng = np.random.default_rng(2)
    n = 90
    days = _epoch_days(n)
    y = 60 + np.cumsum(rng.normal(0, 1.5, n))
    fit = fit_series(days, y, ForecastOptions(n_changepoints=n_changepoints))
    future = days[-1] + np.arange(1, 11)
    _, lower, upper = predict_series(fit, future, seed=3)
    width = upper - lower
    assert np.all(width > 0)
    assert width[-1] >= width[0] - 1e-9


def test_without_changepoints_bounds_are_noise_only():
    rng = np.random.default_rng(2)
    n = 90
    days = _epoch_days(n)
    y = 60 - 0.2 * np.arange(n) + rng.normal(0, 3.0, n)
    fit = fit_series(days, y, ForecastOptions(n_changepoints=0))
    _, lower, upper = predict_series(fit, days[-1] + np.arange(1, 11), seed=3)
    noise_width = 2 * 1.2815515655446004 * fit.interval_sd * fit.scale
    np.testing.assert_allclose(upper - lower, noise_width, rtol=0.2)


def _jumpy(seed: int, n: int) -> np.ndarray:
    """A made-up rank series: a random walk with rare large jumps, in whole places."""
    rng = np.random.default_rng(seed)
    return np.maximum(1, np.round(80 + np.cumsum(rng.normal(0, 1.5, n) + (rng.random(n) < 0.03) * rng.normal(0, 15, n))))


@pytest.mark.parametrize("n", [2, 5, 14, 21, 40, 150, 400, 760])
def test_fit_is_a_posterior_mode(n):
    days, y = _epoch_days(n), _jumpy(n, n)
    fit = fit_series(days, y)
    if fit.constant is not None:
        return
    o, X, ys = fit.options, _design(fit, days), y / fit.scale
    pull = X.T @ (ys - X @ fit.theta) / fit.sigma**2
    kinks = slice(2, 2 + len(fit.changepoints))
    smooth = np.r_[0:2, kinks.stop : len(fit.theta)]
    prior = np.r_[[o.trend_prior_scale] * 2, [o.seasonality_prior_scale] * (len(smooth) - 2)] ** -2.0
    rate, size = 1 / o.changepoint_prior_scale, np.abs(pull).max() + 1
    np.testing.assert_allclose(pull[smooth], prior * fit.theta[smooth], atol=1e-5 * size)
    assert np.all(np.abs(pull[kinks]) <= rate * (1 + 1e-5) + 1e-7 * size)
    used = fit.deltas != 0
    np.testing.assert_allclose(pull[kinks][used], rate * np.sign(fit.deltas[used]), rtol=1e-4, atol=1e-7 * size)
    if fit.sigma > o.sigma_floor:
        rss = np.sum((ys - X @ fit.theta) ** 2)
        assert n / fit.sigma + fit.sigma / o.sigma_prior_scale**2 == pytest.approx(rss / fit.sigma**3, rel=1e-5)


def test_solver_ends_at_the_minimum_with_equal_and_opposed_columns():
    rng = np.random.default_rng(4)
    X = rng.normal(size=(30, 12))
    X[:, 5], X[:, 6] = X[:, 4] + 1e-7 * rng.normal(size=30), -X[:, 4] + 1e-7 * rng.normal(size=30)
    y = X[:, 4] * 3 + rng.normal(size=30)
    kinks = np.arange(2, 12)

    def cost(theta):
        return np.sum((y - X @ theta) ** 2) / 2 + 2.0 * np.abs(theta[kinks]).sum()

    found = solve_trend(X.T @ X, X.T @ y, kinks, 2.0, np.zeros(12))
    assert all(cost(found) <= cost(found + s * rng.normal(size=12)) + 1e-9 for s in 10.0 ** -np.arange(1, 7) for _ in range(50))
    np.testing.assert_allclose(X @ solve_trend(X.T @ X, X.T @ y, kinks, 2.0, found), X @ found, atol=1e-6)
    ridge = np.where(np.isin(np.arange(12), kinks), 0.0, 0.5)
    added = solve_trend(X.T @ X + np.diag(ridge), X.T @ y, kinks, 2.0, np.zeros(12))
    np.testing.assert_allclose(solve_trend(X.T @ X, X.T @ y, kinks, 2.0, np.zeros(12), ridge), added, atol=1e-9)


def test_series_too_short_to_fit_have_null_forecasts(spark):
    rows = forecast.forecast_series(_series_df(spark, {"a": [4.0]}), partitions=1).collect()
    assert len(rows) == 11 and all(r.yhat is r.yhat_lower is r.yhat_upper is None for r in rows)


def test_bounds_learn_from_earlier_errors():
    inside = {"plain": [], "calibrated": []}
    for seed in range(40):
        y, days = _jumpy(seed, 220), _epoch_days(220)
        fit = fit_series(days[:210], y[:210])
        for kind in inside:
            _, lower, upper = predict_series(fit, days[210:], seed)
            inside[kind].append(np.mean((lower <= y[210:]) & (y[210:] <= upper)))
            calibrate(fit, days[:210], y[:210], 10)
    assert np.mean(inside["plain"]) < np.mean(inside["calibrated"])
    assert 0.7 <= np.mean(inside["calibrated"]) <= 0.9


def test_short_series_keep_the_spread_of_the_model():
    days = _epoch_days(14)
    fit = fit_series(days, _jumpy(1, 14))
    calibrate(fit, days, _jumpy(1, 14), 10)
    assert fit.widening == 1.0


def test_scenarios_of_an_app_share_work_in_one_task(spark):
    days = np.arange(20000, 20060)
    ranks = {0: _jumpy(3, 60), 5: _jumpy(3, 60), 10: _jumpy(4, 60)}

    def table(uplift):
        return pa.table({"app_id": ["a"] * 60, "uplift_pct": [uplift] * 60, "ds": pa.array(days.astype("datetime64[D]")), "y": ranks[uplift].astype(float)})

    alone = {}
    for uplift in ranks:
        forecast._fitted.cache_clear()
        forecast._terms.cache_clear()
        alone[uplift] = forecast.forecast_table(table(uplift), ["app_id", "uplift_pct"], ForecastOptions())
    fits = forecast._terms.cache_info().misses
    forecast._fitted.cache_clear()
    forecast._terms.cache_clear()
    assert {u: forecast.forecast_table(table(u), ["app_id", "uplift_pct"], ForecastOptions()) for u in ranks} == alone
    assert forecast._fitted.cache_info().misses == 2 and forecast._terms.cache_info().misses == fits
    rows = [(f"app{i}", u, dt.date(2025, 1, 1) + dt.timedelta(days=k), float(1 + k % 5)) for i in range(12) for u in (0, 5, 10) for k in range(5)]
    s = spark.createDataFrame(rows, "app_id string, uplift_pct int, ds date, y double")
    out = forecast.forecast_series(s, ("app_id", "uplift_pct"), partitions=6, together=("app_id",))
    tasks = out.select("app_id", "uplift_pct", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == 36 and len({(r.app_id, r.task) for r in tasks}) == 12


def test_simulated_trends_add_up_all_changes_before_a_day():
    days = np.arange(20000, 20040)
    fit = fit_series(days, _jumpy(5, 40))
    ahead = np.array([20049.0, 20041.0, 20044.0])
    yhat, lower, upper = predict_series(fit, ahead, 7)
    rng, t = np.random.default_rng(7), (ahead - fit.t0) / fit.span
    m, far = fit.options.uncertainty_samples, float(t.max()) - 1.0
    counts = rng.poisson(len(fit.changepoints) * far, size=m)
    places = 1.0 + rng.random((m, counts.max())) * far
    sizes = rng.laplace(0.0, float(np.mean(np.abs(fit.deltas))) + 1e-8, size=places.shape)
    trend = [[sum(s * max(day - at, 0.0) for s, at in zip(sizes[i, :n], places[i, :n])) for day in t] for i, n in enumerate(counts)]
    draws = yhat + (np.array(trend) + rng.normal(0.0, fit.interval_sd, size=(m, 3))) * fit.widening * fit.scale
    assert np.allclose((lower, upper), np.quantile(draws, (0.1, 0.9), axis=0))
