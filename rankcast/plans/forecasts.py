"""Forecast jobs: every app, every scenario, competitors, charts, reports and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankcast.functions.bands import rank_band
from rankcast.operators import forecast, history, market, report, requests, series
from rankcast.operators.forecast import ForecastOptions
from rankcast.plans import models
from rankcast.plans.panel import all_markets_panel, panel, written_panel
from rankcast.plans.requests import checked_requests
from rankcast.schemas import FORECAST, _schema
from rankcast.session import new_run_dir
from rankcast.sources.sinks import read_back, write_table
from rankcast.sources.tables import Tables

OPTIONS = ForecastOptions()


def baseline(s: DataFrame, options: ForecastOptions = OPTIONS, flexibility: str | None = None) -> DataFrame:
    """Forecast each app's observed series (uplift 0) with observed ranks attached."""
    # The key seeds the simulated bounds, so it is the same here as among the scenarios.
    fc = forecast.forecast_series(s.withColumn("uplift_pct", F.lit(0)), ("app_id", "uplift_pct"), options, flexibility=flexibility)
    return series.attach_observed(fc, s).select(*FORECAST.fieldNames())


def forecast_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-day forecast of every app's daily rank with 80% bounds."""
    return baseline(series.rank_series(panel(spark, folder)))


def scenario_series(
    spark: SparkSession, folder: str, s: DataFrame, wanted: DataFrame | None = None, p: DataFrame | None = None
) -> DataFrame:
    """Series per (app, uplift): observed ranks for 0, best daily what-if rank otherwise.

    With ``wanted``, only its (app_id, uplift_pct) pairs are built and scored.
    """
    observed = s.select("app_id", F.lit(0).alias("uplift_pct"), "ds", "y")
    if wanted is not None:
        observed = observed.join(wanted.where(F.col("uplift_pct") == 0).select("app_id"), "app_id", "left_semi")
        wanted = wanted.where(F.col("uplift_pct") != 0)
    what_if = (
        models.what_if_rows(spark, folder, wanted=wanted, p=p)
        .groupBy("app_id", "uplift_pct", F.col("date").alias("ds"))
        .agg(F.min("position").cast("double").alias("y"))
    )
    return observed.unionByName(what_if)


def scenarios(spark: SparkSession, folder: str, options: ForecastOptions = OPTIONS, p: DataFrame | None = None) -> DataFrame:
    """Forecasts of every app under every uplift; ``p`` is the folder's prepared panel when the caller has it written."""
    p = written_panel(spark, folder) if p is None else p
    s = series.rank_series(p)
    fc = forecast.forecast_series(scenario_series(spark, folder, s, p=p), ("app_id", "uplift_pct"), options, together=("app_id",))
    return series.attach_observed(fc, s).select(*FORECAST.fieldNames())


def forecast_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    """Every app under all six uplifts in one job, written partitioned by uplift."""
    path = new_run_dir(spark, "scenario_forecasts") + "/forecasts"
    write_table(scenarios(spark, folder), path, partition_by=("uplift_pct",))
    return read_back(spark, path, FORECAST)


def _competitor_ids(spark: SparkSession, folder: str) -> DataFrame:
    valid = requests.valid_requests(checked_requests(spark, folder))
    return valid.select(F.explode("competitors").alias("app_id")).distinct()


def competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Competitor forecasts of valid requests, normalized by the competitor rule."""
    s = series.rank_series(panel(spark, folder))
    wanted = s.join(_competitor_ids(spark, folder), "app_id", "left_semi")
    fc = baseline(wanted)
    return report.normalize(fc, "competitor").select(
        "app_id", "ds", "step", "yhat", "yhat_lower", "yhat_upper", "position"
    )


def forecast_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of every app named as a competitor in a valid request, never with uplift."""
    return competitors(spark, folder)


def forecast_every_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Each app forecast separately in every active market and category chart it appears in."""
    keys = ("store", "country", "category", "app_id")
    s = series.rank_series(all_markets_panel(spark, folder), keys)
    fc = forecast.forecast_series(s, keys, OPTIONS)
    return series.attach_observed(fc, s, keys).select(
        *keys, "ds", "step", "yhat", "yhat_lower", "yhat_upper", "position"
    )


REPORT = _schema(
    "app_id string, uplift_pct int, step int, date_label string, predicted_position bigint, "
    "min_position bigint, max_position bigint"
)


def report_rows(spark: SparkSession, folder: str) -> DataFrame:
    return report.forecast_report(report.normalize(scenarios(spark, folder), "focal"))


def forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Five-day table of every app and uplift, written partitioned by uplift."""
    path = new_run_dir(spark, "forecast_report") + "/report"
    write_table(report_rows(spark, folder), path, partition_by=("uplift_pct",))
    return read_back(spark, path, REPORT)


def requested_forecasts(spark: SparkSession, folder: str, valid: DataFrame, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit only the series that ``valid`` requests need and write them under ``run``.

    Returns the rank series, the forecasts (each focal app under its requested
    uplift, each competitor without uplift) and, of these, the forecasts
    without uplift normalized by the competitor rule, read back from storage so
    later steps reuse them instead of refitting. An app that is a competitor in
    one request and the focal app of another is fitted once for both. A series'
    fit depends only on the series and its key, so these rows equal those of
    the every-app jobs.
    """
    p = written_panel(spark, folder)
    s = series.rank_series(p)
    focal = valid.select(F.col("focal_app_id").alias("app_id"), "uplift_pct")
    rivals = valid.select(F.explode("competitors").alias("app_id"), F.lit(0).alias("uplift_pct"))
    wanted = scenario_series(spark, folder, s, focal.unionByName(rivals).distinct(), p)
    fc = series.attach_observed(forecast.forecast_series(wanted, ("app_id", "uplift_pct"), OPTIONS, together=("app_id",)), s)
    write_table(fc.select(*FORECAST.fieldNames()), run + "/requested_forecasts")
    fc = read_back(spark, run + "/requested_forecasts", FORECAST)
    return s, fc, report.normalize(fc.where(F.col("uplift_pct") == 0), "competitor")


COMPARISON = _schema(
    "request_id bigint, focal_app_id string, uplift_pct int, app_id string, role string, kind string, "
    "label string, ds date, value double, lower double, upper double"
)


def comparison_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart data of every valid request: observed ranks and forecasts of focal and competitors."""
    run = new_run_dir(spark, "comparison")
    valid = _valid_requests(spark, run, checked_requests(spark, folder))
    s, fc, comp_fc = requested_forecasts(spark, folder, valid, run)
    write_table(report.comparison_series(valid, s, report.normalize(fc, "focal"), comp_fc), run + "/comparison")
    return read_back(spark, run + "/comparison", COMPARISON)


def _valid_requests(spark: SparkSession, run: str, checked: DataFrame) -> DataFrame:
    """Valid requests written under ``run`` and read back, so they are checked once per job."""
    write_table(requests.valid_requests(checked), run + "/valid_requests")
    return spark.read.parquet(run + "/valid_requests")


def competitor_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Focal versus each competitor's forecast position on every shared forecast day."""
    comp = comparison_series(spark, folder).where(F.col("kind") == "forecast")
    focal = comp.where(F.col("role") == "focal").select("request_id", "ds", F.col("value").alias("focal_position"))
    rivals = comp.where(F.col("role") == "competitor").select(
        "request_id", F.col("app_id").alias("competitor_id"), "ds", F.col("value").alias("competitor_position")
    )
    gap = F.col("competitor_position") - F.col("focal_position")
    return rivals.join(focal, ["request_id", "ds"]).select(
        "request_id", "competitor_id", "ds", "focal_position", "competitor_position", gap.alias("gap"), (gap > 0).alias("ahead")
    )


def scenario_forecast_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Chart places gained at step 10 under each uplift versus no uplift."""
    rows = forecast_report(spark, folder).where(F.col("step") == 10)
    base = rows.where(F.col("uplift_pct") == 0).select("app_id", F.col("predicted_position").alias("baseline_position"))
    scen = rows.where(F.col("uplift_pct") != 0).select(
        "app_id", "uplift_pct", F.col("predicted_position").alias("scenario_position")
    )
    out = scen.join(base, "app_id").where(F.col("baseline_position").isNotNull() & F.col("scenario_position").isNotNull())
    return out.select(
        "app_id", "uplift_pct", "baseline_position", "scenario_position",
        (F.col("baseline_position") - F.col("scenario_position")).alias("gain"),
    )


def top_forecast_movers(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """Per category, the apps forecast to gain the most places over the next ten days."""
    p = written_panel(spark, folder)
    s = series.rank_series(p)
    fc = baseline(s)
    last = s.groupBy("app_id").agg(F.max(F.struct("ds", "y")).alias("l")).select(
        "app_id", F.col("l.ds").alias("last_ds"), F.col("l.y").alias("last_position")
    )
    step10 = fc.where((F.col("step") == 10) & F.col("yhat").isNotNull()).select("app_id", F.col("yhat").alias("forecast_position"))
    cat = (
        p.join(last.select("app_id", F.col("last_ds").alias("date")), ["app_id", "date"])
        .groupBy("app_id")
        .agg(F.min(F.struct("position", "category")).alias("c"))
        .select("app_id", F.col("c.category").alias("category"))
    )
    movers = last.join(step10, "app_id").join(cat, "app_id").withColumn(
        "gain", F.col("last_position") - F.col("forecast_position")
    )
    order = Window.partitionBy("category").orderBy(F.desc("gain"), F.asc("app_id"))
    ranked = movers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "category", F.col("rank").cast("int").alias("rank"), "app_id", "last_position", "forecast_position", "gain"
    )


def judged_apps(split: DataFrame) -> DataFrame:
    """Apps with enough points to fit and to judge a forecast, their point counts and last training point."""
    train = F.col("split") == "train"
    counts = split.groupBy("app_id").agg(
        F.count_if(train).alias("n_train"),
        F.count_if(~train).alias("n_test"),
        F.max(F.when(train, F.struct("ds", "y"))).alias("last_train"),
    )
    return counts.where((F.col("n_train") >= 2) & (F.col("n_test") >= 1))


def backtest_points(spark: SparkSession, folder: str) -> DataFrame:
    """Every held-out point with its forecast, the series' point counts and its last training point."""
    split = series.holdout_split(series.rank_series(panel(spark, folder)))
    eligible = judged_apps(split)
    points = forecast.backtest_series(split.join(eligible.select("app_id"), "app_id", "left_semi"))
    return points.join(eligible, "app_id")


def _accuracy(points: DataFrame, keys: list[str]) -> list:
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return [
        F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
        F.avg(inside.cast("double")).alias("coverage"),
    ]


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Per app: fit on the first 90% of its series, error and coverage on the rest."""
    pts = backtest_points(spark, folder)
    return pts.groupBy("app_id", "n_train", "n_test").agg(*_accuracy(pts, ["app_id"]))


def forecast_accuracy_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest error and coverage grouped by the chart tier of the observed rank."""
    pts = backtest_points(spark, folder).withColumn("rank_band", rank_band(F.col("y")))
    return pts.groupBy("rank_band").agg(
        F.countDistinct("app_id").alias("apps"), F.count(F.lit(1)).alias("points"), *_accuracy(pts, ["rank_band"])
    )


def forecast_interval_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of held-out ranks inside the 80% bounds, by the chart tier before the forecast and the days ahead."""
    pts = backtest_points(spark, folder)
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    return pts.groupBy(
        rank_band(F.col("last_train.y")).alias("rank_band"), F.date_diff("ds", "last_train.ds").alias("step")
    ).agg(F.count(F.lit(1)).alias("points"), F.avg(inside.cast("double")).alias("coverage"))


FLEXIBILITIES = (0.01, 0.03, 0.1, 0.3, 1.0)
SETTINGS = _schema("app_id string, prior_scale double, n_test bigint, mae double, chosen boolean")


def tune_forecast_settings(spark: SparkSession, folder: str, scales: Sequence[float] = FLEXIBILITIES) -> DataFrame:
    """Errors of each app's held-out days by trend flexibility, and the one chosen for it.

    Writes these rows (``settings``), the flexibility of every app, which stays
    the default where there is too little to judge by (``chosen``), and every
    app's ten-day forecast with it (``forecasts``).
    """
    run, default = new_run_dir(spark, "forecast_settings"), OPTIONS.changepoint_prior_scale
    s = series.rank_series(written_panel(spark, folder))
    split = series.holdout_split(s)
    errors = forecast.flexibility_errors(split.join(judged_apps(split), "app_id", "left_semi"), scales, options=OPTIONS)
    write_table(forecast.choose_flexibility(errors, default).select(*SETTINGS.fieldNames()), run + "/settings")
    settings = read_back(spark, run + "/settings", SETTINGS)
    own = s.select("app_id").distinct().join(settings.where("chosen").select("app_id", "prior_scale"), "app_id", "left")
    write_table(own.na.fill(default, ["prior_scale"]), run + "/chosen")
    write_table(baseline(s.join(spark.read.parquet(run + "/chosen"), "app_id"), flexibility="prior_scale"), run + "/forecasts")
    return settings


def replay_past_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the forecasts that each past month start would have given, beside those of keeping the last rank."""
    t = Tables(spark, folder)
    actual = series.rank_series(written_panel(spark, folder)).select("app_id", "ds", "y")
    span = actual.agg(F.min("ds").alias("first"), F.max("ds").alias("last")).select(
        F.add_months(F.trunc("first", "month"), 1), F.trunc("last", "month")
    ).first()
    none = spark.createDataFrame([], "origin date, step int, points bigint, mae double, mae_last double")
    if span[0] is None or span[0] > span[1]:
        return none
    chart, traffic = market.select_market_chart(t.chart_positions()), market.select_market_traffic(t.channel_traffic())
    path = new_run_dir(spark, "known_series") + "/series"
    write_table(history.known_rank_series(chart, traffic, *span), path)
    known = spark.read.parquet(path)
    last = known.groupBy("origin", "app_id").agg(F.max_by("y", "ds").alias("last"), F.count(F.lit(1)).alias("n")).where("n >= 2")
    # Only point forecasts are compared, so bounds are not tried out.
    fitted = forecast.forecast_series(known, ("origin", "app_id"), replace(OPTIONS, calibration_origins=0))
    judged = fitted.where("step > 0").join(last.hint("merge"), ["origin", "app_id"]).join(actual.hint("merge"), ["app_id", "ds"])
    return judged.groupBy("origin", "step").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.col("last") - F.col("y"))).alias("mae_last"),
    )


def answer_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every stored request end to end: validate, forecast, report and chart data.

    Only the series that valid requests need are fitted: each focal app under
    its requested uplift, and each named competitor without uplift. The fits
    are written once and both the chart data and the report read them.
    """
    run = new_run_dir(spark, "answers")
    checked = checked_requests(spark, folder)
    write_table(checked, run + "/checked_requests")
    checked = spark.read.parquet(run + "/checked_requests")
    write_table(requests.quarantined_requests(checked), run + "/quarantine")
    valid = _valid_requests(spark, run, checked)
    s, fc, comp_fc = requested_forecasts(spark, folder, valid, run)
    write_table(report.comparison_series(valid, s, report.normalize(fc, "focal"), comp_fc), run + "/comparison")
    rows = report.forecast_report(report.normalize(fc, "focal"))
    answers = valid.select("request_id", F.col("focal_app_id").alias("app_id"), "uplift_pct").join(
        rows, ["app_id", "uplift_pct"]
    )
    write_table(answers.select("request_id", *REPORT.fieldNames()), run + "/answers")
    return read_back(spark, run + "/answers", ANSWERS)


ANSWERS = _schema(
    "request_id bigint, app_id string, uplift_pct int, step int, date_label string, "
    "predicted_position bigint, min_position bigint, max_position bigint"
)
