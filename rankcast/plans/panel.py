"""Jobs over one market's prepared panel (store 'google', country 'br' by default)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import market
from rankcast.schemas import MARKET_PANEL, PANEL
from rankcast.session import new_run_dir
from rankcast.sources.sinks import read_back, write_table
from rankcast.sources.tables import Tables

STORE = "google"
COUNTRY = "br"


def _inputs(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t.chart_positions(), t.channel_traffic()


def panel(spark: SparkSession, folder: str, store: str = STORE, country: str = COUNTRY) -> DataFrame:
    """The prepared panel of one market, computed from the source tables."""
    chart, traffic = _inputs(spark, folder)
    return market.prepare_metrics(chart, traffic, store, country)


def load_market_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows of the market paired with its traffic rows, as the product's source query."""
    chart, traffic = _inputs(spark, folder)
    return market.load_market_rows(chart, traffic, STORE, COUNTRY)


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and installs totalled per app, day, position, rating and category."""
    chart, traffic = _inputs(spark, folder)
    return market.daily_totals(chart, traffic, STORE, COUNTRY)


def app_means(spark: SparkSession, folder: str) -> DataFrame:
    """Per-app mean daily visits and installs used to fill missing days."""
    chart, traffic = _inputs(spark, folder)
    return market.app_means(chart, traffic, STORE, COUNTRY)


def written_panel(spark: SparkSession, folder: str, store: str = STORE, country: str = COUNTRY) -> DataFrame:
    """The market panel written once under a fresh run folder and read back.

    Jobs that use the panel in several branches (series, what-if scoring,
    observed ranks) start from this table, so the source tables are scanned
    once per job and the lineage behind the panel is cut.
    """
    path = new_run_dir(spark, "prepared_panel") + "/panel"
    write_table(panel(spark, folder, store, country), path)
    return read_back(spark, path, PANEL)


def prepare_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Write the market's prepared panel as a table and return it read back."""
    return written_panel(spark, folder)


def imputed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Panel values filled in by the app mean, with whether the day was zero or missing."""
    chart, traffic = _inputs(spark, folder)
    return market.imputed_cells(chart, traffic, STORE, COUNTRY)


def excluded_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Charted apps that preparation drops entirely, with the reason."""
    chart, traffic = _inputs(spark, folder)
    return market.excluded_apps(chart, traffic, STORE, COUNTRY)


def duplicate_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """App-days with several chart rows, which multiply their joined traffic."""
    chart, traffic = _inputs(spark, folder)
    return market.duplicate_fanout_report(chart, traffic, STORE, COUNTRY)


def band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows per category, month, rank band and rating band."""
    return market.band_distribution(panel(spark, folder))


def all_markets_panel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return market.prepare_all_markets(t.chart_positions(), t.channel_traffic(), t.markets())


def prepare_all_markets(spark: SparkSession, folder: str) -> DataFrame:
    """Every active market's panel in one job, written partitioned by store and country."""
    path = new_run_dir(spark, "all_markets_panel") + "/panel"
    write_table(all_markets_panel(spark, folder), path, partition_by=("store", "country"))
    return read_back(spark, path, MARKET_PANEL)
