"""Daily rank series: reshaping, statistics, splits, calendars and outliers.

A series is one row per (keys..., ds) with ``y`` the best (smallest) rank of
that day. ``keys`` defaults to the app; add store, country or category to
treat each chart separately. Per-series windows are bounded by the series
length (days), not by the data volume, so they stay small as apps are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APP = ("app_id",)


def rank_series(panel: DataFrame, keys: Sequence[str] = APP) -> DataFrame:
    """Best rank per key and day, as DOUBLE, with the number of panel rows merged."""
    return panel.groupBy(*keys, F.col("date").alias("ds")).agg(
        F.min("position").cast("double").alias("y"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def series_stats(series: DataFrame, keys: Sequence[str] = APP) -> DataFrame:
    """Length, first and last day, mean, population standard deviation, best and worst."""
    return series.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
        F.avg("y").alias("mean"),
        F.stddev_pop("y").alias("sd"),
        F.min("y").alias("best"),
        F.max("y").alias("worst"),
    )


def holdout_split(series: DataFrame, keys: Sequence[str] = APP, train_fraction: float = 0.9) -> DataFrame:
    """Number points by day; the first ``floor(train_fraction * n)`` train, the rest test."""
    ordered = Window.partitionBy(*keys).orderBy("ds")
    whole = Window.partitionBy(*keys)
    row_num = F.row_number().over(ordered)
    n = F.count(F.lit(1)).over(whole)
    return series.select(
        *keys, "ds", "y",
        row_num.alias("row_num"),
        F.when(row_num <= F.floor(n * F.lit(train_fraction)), F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def future_calendar(series: DataFrame, keys: Sequence[str] = APP, horizon: int = 10) -> DataFrame:
    """History days at step 0 plus the ``horizon`` days after each series' own last day."""
    history = series.select(*keys, "ds", F.lit(0).alias("step"))
    last = series.groupBy(*keys).agg(F.max("ds").alias("last_ds"))
    future = last.select(*keys, "last_ds", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")).select(
        *keys, F.date_add(F.col("last_ds"), F.col("step")).alias("ds"), "step"
    )
    return history.unionByName(future)


def with_moments(series: DataFrame, keys: Sequence[str] = APP, value: str = "y") -> DataFrame:
    """Add exact series moments of whole-number values: n, sum, mean, population sd, outlier flag.

    With ``S`` the sum and ``V = n * sum(x^2) - S^2`` computed in BIGINT, a
    point is an outlier when ``(n * x - S)^2 > 4 * V``, which is
    ``|x - mean| > 2 * sd`` without rounding: a point exactly two standard
    deviations away is never flagged, whatever the row order.
    """
    w = Window.partitionBy(*keys)
    x = F.col(value).cast("long")
    n = F.count(F.lit(1)).over(w)
    s = F.sum(x).over(w)
    q = F.sum(x * x).over(w)
    v = n * q - s * s
    dev = n * x - s
    return series.select(
        *series.columns,
        (s.cast("double") / n).alias("mean"),
        (F.sqrt(v.cast("double")) / n).alias("sd"),
        (dev * dev > F.lit(4) * v).alias("is_outlier"),
    )


def outlier_flags(series: DataFrame, keys: Sequence[str] = APP) -> DataFrame:
    """Each point with its series mean and population sd, flagged when strictly beyond 2 sd."""
    return with_moments(series, keys).select(*keys, "ds", "y", "mean", "sd", "is_outlier")


def damp_expression(value: str = "y", mae: float = 6.0):
    """Replacement of an outlier: ``round_half_even((mae + mean + sd + x) / 4)``."""
    return F.when(
        F.col("is_outlier"),
        F.bround((F.lit(mae) + F.col("mean") + F.col("sd") + F.col(value)) / F.lit(4.0), 0),
    ).otherwise(F.col(value).cast("double"))


def damp_outliers(series: DataFrame, keys: Sequence[str] = APP, value: str = "y", mae: float = 6.0) -> DataFrame:
    """One pass of the product's damping rule, with moments of the undamped series."""
    m = with_moments(series, keys, value)
    return m.select(*series.columns, damp_expression(value, mae).alias("damped"))


def stand_in_forecast(series: DataFrame, keys: Sequence[str] = APP, horizon: int = 10) -> DataFrame:
    """A fixed, exactly computable forecast over the calendar, for checking the logic around fits.

    With ``b`` the series' best rank: ``yhat = b - step/2``,
    ``yhat_lower = yhat - 1 - step/4``, ``yhat_upper = yhat + 1 + step/8``.
    """
    calendar = future_calendar(series, keys, horizon)
    best = series.groupBy(*keys).agg(F.min("y").alias("b"), F.count(F.lit(1)).alias("n_points"))
    step = F.col("step").cast("double")
    yhat = F.col("b") - step / 2.0
    return calendar.join(best, list(keys), "inner").select(
        *keys, "ds", "step",
        yhat.alias("yhat"),
        (yhat - 1.0 - step / 4.0).alias("yhat_lower"),
        (yhat + 1.0 + step / 8.0).alias("yhat_upper"),
        "n_points",
    )


def attach_observed(forecast: DataFrame, series: DataFrame, keys: Sequence[str] = APP) -> DataFrame:
    """Put the observed best rank beside each fitted day; future days get NULL."""
    observed = series.select(*keys, "ds", F.col("y").cast("int").alias("position"))
    return forecast.join(observed, list(keys) + ["ds"], "left")
