"""Merges in place drop what is gone, also when it was the last row of its partition; scenario 0 is the baseline."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from helpers import d, rows_of
from pyspark.sql import functions as F

from rankcast.operators.forecast import ForecastOptions, fit_series, forecast_series, predict_series
from rankcast.plans.forecasts import baseline
from rankcast.schemas import SOURCE_SCHEMAS
from rankcast.sources.sinks import read_back, replace_partitions, write_table


def test_partition_left_without_rows_is_emptied(spark, scratch_dir):
    path = scratch_dir + "/table"
    write_table(spark.createDataFrame([(1, "a"), (2, " b c"), (3, "c")], "x int, part string"), path, partition_by=("part",))
    new = spark.createDataFrame([(9, "a")], "x int, part string")
    replace_partitions(new, path, ("part",), spark.createDataFrame([("a",), (" b c",), ("new",)], "part string"))
    assert rows_of(read_back(spark, path, new.schema)) == [(3, "c"), (9, "a")]


def _restatement(spark, number: int, app: str, store: str, op: str, position: int | None = None):
    values = {"restatement_id": number, "app_id": app, "date": d("2025-01-01"), "store": store, "country": "br", "category": "game", "op": op, "position": position, "restated_at": dt.datetime(2025, 2, number)}
    schema = SOURCE_SCHEMAS["position_restatements"]
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def test_scenario_without_uplift_equals_the_baseline(spark):
    ranks = np.random.default_rng(4).integers(1, 60, 50)
    s = spark.createDataFrame([("com.a", dt.date(2025, 1, 1) + dt.timedelta(days=i), float(y)) for i, y in enumerate(ranks)], "app_id string, ds date, y double")
    scenario = forecast_series(s.withColumn("uplift_pct", F.lit(0)), ("app_id", "uplift_pct"), ForecastOptions())
    columns = ["ds", "yhat", "yhat_lower", "yhat_upper"]
    assert rows_of(baseline(s), *columns) == rows_of(scenario, *columns)


def test_narrower_intervals_on_history_days():
    days, y = np.arange(40.0), np.random.default_rng(5).normal(20, 5, 40)
    wide, narrow = (predict_series(fit_series(days, y, ForecastOptions(interval_width=w)), days, 0) for w in (0.8, 0.5))
    assert ((narrow[2] - narrow[1]) < (wide[2] - wide[1])).all()
