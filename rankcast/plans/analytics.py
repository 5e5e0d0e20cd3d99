"""Analytics jobs over the raw chart feed and the prepared market panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import analytics, competition, outcomes, series
from rankcast.plans.panel import all_markets_panel, panel
from rankcast.sources import ingest
from rankcast.sources.tables import Tables


def approx_apps_per_market_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct apps charted per store, country and day: sketched, exact for small charts."""
    return analytics.apps_per_market_day(Tables(spark, folder).chart_positions())


def approx_visit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of panel visits and installs per category."""
    return analytics.visit_quantiles(panel(spark, folder))


def traffic_rank_association(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of log traffic with log chart position per category."""
    return analytics.traffic_rank_association(panel(spark, folder))


def daily_chart_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-ranked apps of each category chart per day."""
    return analytics.daily_chart_leaders(panel(spark, folder))


def chart_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Apps entering and leaving each chart between consecutive days."""
    return analytics.chart_churn(Tables(spark, folder).chart_positions())


def source_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows breaking each data rule, per table, country and rule."""
    t = Tables(spark, folder)
    return analytics.source_quality_report(t.chart_positions(), t.channel_traffic())


def install_conversion_by_band(spark: SparkSession, folder: str) -> DataFrame:
    """Installs per visit per category and chart tier of the prepared panel."""
    return analytics.install_conversion_by_band(panel(spark, folder))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly visits and installs per app, country and acquisition channel, with shares."""
    return analytics.channel_mix(Tables(spark, folder).channel_traffic())


def rank_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day spread of each app's daily rank in the market panel."""
    return analytics.rank_volatility(series.rank_series(panel(spark, folder)).select("app_id", "ds", "y"))


def category_competition(spark: SparkSession, folder: str) -> DataFrame:
    """Apps of each chart tier by category and day, and how concentrated their installs are."""
    return competition.category_competition(panel(spark, folder))


def suggest_competitors(spark: SparkSession, folder: str) -> DataFrame:
    """The five apps that each app of an active market most often shares a chart tier with."""
    return competition.suggest_competitors(all_markets_panel(spark, folder))


def campaign_results(spark: SparkSession, folder: str) -> DataFrame:
    """How each traffic campaign's app stood in its charts before, during and after it."""
    t = Tables(spark, folder)
    chart, traffic = ingest.split_chart_rows(t.chart_positions())[0], ingest.split_traffic_rows(t.channel_traffic())[0]
    return outcomes.campaign_results(chart, traffic, t.markets())


def new_entry_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """How apps new in a chart fared over their next ten days, by the tier they entered in."""
    t = Tables(spark, folder)
    return outcomes.new_entry_outlook(ingest.split_chart_rows(t.chart_positions())[0], t.markets())
