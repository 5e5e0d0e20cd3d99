"""Jobs over the daily rank series of the market panel, and the fixed stand-in forecast.

The stand-in forecast is an exact formula in place of the fitted model,
so that the calendar, observed-rank, normalization and report logic around
the model can be checked row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.operators import report, series
from rankcast.operators.requests import UPLIFTS
from rankcast.plans.panel import panel


def rank_series_of(spark: SparkSession, folder: str) -> DataFrame:
    return series.rank_series(panel(spark, folder))


def rank_series(spark: SparkSession, folder: str) -> DataFrame:
    """One best-rank point per app and charted day."""
    return rank_series_of(spark, folder)


def rank_series_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Length, span, mean, population sd, best and worst rank of each app's series."""
    return series.series_stats(rank_series_of(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each point marked train or test by time, the first 90% training."""
    return series.holdout_split(rank_series_of(spark, folder))


def future_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """History days plus the ten days after each app's last day."""
    return series.future_calendar(rank_series_of(spark, folder))


def outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Points more than two population sd from their series mean."""
    return series.outlier_flags(rank_series_of(spark, folder))


def damp_rank_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outlying points pulled toward the series centre by the damping rule."""
    return series.damp_outliers(rank_series_of(spark, folder)).select("app_id", "ds", "y", "damped")


def _stand_in(spark: SparkSession, folder: str) -> DataFrame:
    return series.stand_in_forecast(rank_series_of(spark, folder))


def _with_scenarios(df: DataFrame) -> DataFrame:
    return df.withColumn("uplift_pct", F.explode(F.array(*[F.lit(p) for p in UPLIFTS])))


def attach_observed(spark: SparkSession, folder: str) -> DataFrame:
    """Observed ranks beside the stand-in forecast of every scenario; future days empty."""
    s = rank_series_of(spark, folder)
    fc = _with_scenarios(series.stand_in_forecast(s))
    return series.attach_observed(fc, s).select("app_id", "uplift_pct", "ds", "step", "yhat", "position")


def normalize_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in forecast normalized by the focal rule."""
    fc = _stand_in(spark, folder).select("app_id", "ds", "step", "yhat", "yhat_lower", "yhat_upper")
    return report.normalize(fc, "focal")


def normalize_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in forecast normalized by the competitor rule."""
    fc = _stand_in(spark, folder).select("app_id", "ds", "step", "yhat", "yhat_lower", "yhat_upper")
    return report.normalize(fc, "competitor")


def consistent_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """The stand-in forecast normalized by one rule for every app."""
    fc = _stand_in(spark, folder).select("app_id", "ds", "step", "yhat", "yhat_lower", "yhat_upper")
    return report.normalize(fc, consistent=True)


def report_on_fixed_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The five-day table of every app and scenario from the stand-in forecast."""
    fc = _with_scenarios(_stand_in(spark, folder))
    short = F.col("n_points") < 2
    fc = fc.select(
        "app_id", "uplift_pct", "ds", "step",
        *[F.when(short, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")],
    )
    return report.forecast_report(report.normalize(fc, "focal"))
