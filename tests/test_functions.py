"""Scalar rules: bands, rounding, uplift, clamping, damping, splits and date labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rankcast.functions import apply_uplift, rank_band, rating_band, to_rank
from rankcast.operators import series


def _one(spark, values, expr, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_rank_band_edges(spark):
    got = _one(spark, [1, 2, 5, 6, 10, 11, 20, 21, 50, 51, 100], rank_band, "int")
    assert got == ["Top 1", "Top 5", "Top 5", "Top 10", "Top 10", "Top 20", "Top 20", "Top 50", "Top 50", "Top 100", "Top 100"]
    assert _one(spark, [0.0, 1.5, 101.0, 201.0, None], rank_band, "double") == ["Top 200"] * 5


def test_rating_band_edges(spark):
    got = _one(spark, [2.99, 3.0, 3.99, 4.0, None, float("nan")], rating_band, "double")
    assert got == ["negativa", "neutra", "neutra", "positiva", None, None]


def test_uplift_keeps_operation_order(spark):
    df = spark.createDataFrame([(100.0, 15), (17.5, 10), (19.0, 5)], "x double, p int")
    assert [r[0] for r in df.select(apply_uplift("x", F.col("p"))).collect()] == [115, 19, 19]


def test_to_rank_clamps_then_rounds_half_even(spark):
    got = _one(spark, [-3.2, 1.0, 1.5, 2.5, 3.5, 250.4, None], to_rank, "double")
    assert got == [1, 1, 2, 2, 4, 250, None]


def _series(spark, values):
    start = dt.date(2024, 1, 1)
    rows = [("s", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "app_id string, ds date, y double")


def test_damping_cases(spark):
    def damped(values):
        out = series.damp_outliers(_series(spark, values)).orderBy("ds").collect()
        return [r.damped for r in out]

    assert damped([10] * 9 + [50])[-1] == 20.0
    assert damped([100] * 9 + [50])[-1] == 42.0
    assert damped([10] * 4 + [60]) == [10.0] * 4 + [60.0]
    assert damped([7] * 5) == [7.0] * 5
    assert damped([3]) == [3.0]


def test_outlier_flag_exactly_two_sd_is_not_outlier(spark):
    out = series.outlier_flags(_series(spark, [10, 10, 10, 10, 60])).collect()
    assert not any(r.is_outlier for r in out)
    assert {r.sd for r in out} == {20.0}


def test_holdout_training_counts(spark):
    for n, train in [(1, 0), (10, 9), (19, 17), (30, 27)]:
        out = series.holdout_split(_series(spark, range(n))).where("split = 'train'").count()
        assert out == train


def test_future_calendar_leaves_gaps(spark):
    s = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0), ("a", dt.date(2024, 1, 3), 2.0)], "app_id string, ds date, y double")
    cal = series.future_calendar(s, horizon=3).orderBy("ds").collect()
    assert [(str(r.ds), r.step) for r in cal] == [
        ("2024-01-01", 0), ("2024-01-03", 0), ("2024-01-04", 1), ("2024-01-05", 2), ("2024-01-06", 3)
    ]
