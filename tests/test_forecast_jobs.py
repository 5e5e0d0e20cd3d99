"""Jobs that fit only the series requests need return the rows of the every-app jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rankcast.operators import forecast, series
from rankcast.plans import forecasts
from rankcast.plans.panel import panel

VALUES = ["yhat", "yhat_lower", "yhat_upper", "position", "step"]


def _same_rows(part, whole, key):
    joined = part.alias("a").join(whole.alias("b"), key)
    assert joined.count() == part.count() > 0
    differs = [~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in VALUES]
    cond = differs[0]
    for d in differs[1:]:
        cond = cond | d
    assert joined.where(cond).count() == 0


def test_tuned_settings_agree_with_the_backtest_and_shape_the_forecasts(spark, data_root, monkeypatch, scratch_dir):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(forecasts, "new_run_dir", lambda *_: scratch_dir)
    rows = forecasts.tune_forecast_settings(spark, folder, (0.03, 0.3)).collect()
    errors = {r.app_id: r for r in forecasts.forecast_backtest(spark, folder).collect()}
    assert len(rows) == 2 * len(errors) > 0
    chosen = {}
    for r in rows:
        if r.prior_scale == 0.3:
            assert r.n_test == errors[r.app_id].n_test and abs(r.mae - errors[r.app_id].mae) < 1e-9
        if r.chosen:
            assert r.app_id not in chosen and r.mae <= min(x.mae for x in rows if x.app_id == r.app_id) + 0.001
            chosen[r.app_id] = r.prior_scale
    assert chosen.keys() == errors.keys() and set(chosen.values()) == {0.03, 0.3}
    # Apps that keep the default have the forecast of the plain job.
    tuned, plain = spark.read.parquet(scratch_dir + "/forecasts"), forecasts.forecast_baseline(spark, folder)
    assert tuned.count() == plain.count()
    default = [a for a, scale in chosen.items() if scale == 0.3]
    _same_rows(tuned.where(F.col("app_id").isin(default)), plain, ["app_id", "uplift_pct", "ds"])


def test_close_settings_keep_the_default_else_the_smallest(spark):
    errors = {"a": (2.0, 1.0005, 1.0), "b": (1.0005, 2.0, 1.0), "c": (3.0, 2.0, 1.0), "d": (1.0, 1.0, 1.0)}
    table = spark.createDataFrame([(a, s, e) for a, es in errors.items() for s, e in zip((0.1, 0.3, 1.0), es, strict=True)], "app_id string, prior_scale double, mae double")
    found = forecast.choose_flexibility(table, 0.3).where("chosen").collect()
    assert {r.app_id: r.prior_scale for r in found} == {"a": 0.3, "b": 0.1, "c": 1.0, "d": 0.3} and len(found) == 4
