"""Jobs that load the raw feeds into tables and keep them current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import history, market
from rankcast.schemas import CHANNEL_TRAFFIC, CHART_POSITIONS, PANEL, _schema
from rankcast.session import new_run_dir
from rankcast.sources import catalog, ingest, restatements
from rankcast.sources.sinks import read_back, write_table
from rankcast.sources.tables import Tables, table_path
from rankcast.sources.versions import TableStore


def ingest_chart_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish usable chart scrapes partitioned by store and country; quarantine the rest."""
    run = new_run_dir(spark, "chart_ingest")
    raw = spark.read.parquet(table_path(folder, "chart_positions"))
    ingest.ingest_chart(raw, run + "/chart_positions", run + "/chart_quarantine")
    return read_back(spark, run + "/chart_positions", CHART_POSITIONS)


def ingest_channel_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Publish traffic rows partitioned by day; quarantine rows with negative counts."""
    run = new_run_dir(spark, "traffic_ingest")
    raw = spark.read.parquet(table_path(folder, "channel_traffic"))
    ingest.ingest_traffic(raw, run + "/channel_traffic", run + "/traffic_quarantine")
    return read_back(spark, run + "/channel_traffic", CHANNEL_TRAFFIC)


def latest_app_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the scraped app metadata into a catalog of one current record per app."""
    run = new_run_dir(spark, "catalog")
    return catalog.upsert_catalog(spark, run + "/app_catalog", Tables(spark, folder).app_catalog())


def chart_store(spark: SparkSession, folder: str, root: str) -> TableStore:
    """A store under ``root`` that holds the folder's chart rows as ``chart_positions``."""
    tables = TableStore(spark, root)
    change = tables.change()
    change.replace("chart_positions", Tables(spark, folder).chart_positions(), restatements.CHART_PARTITIONS)
    change.commit()
    return tables


def apply_position_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the provider's restatements in place into a chart table and return the table."""
    tables = chart_store(spark, folder, new_run_dir(spark, "restatements"))
    restatements.merge_into_chart_table(tables, Tables(spark, folder).position_restatements())
    return tables.read("chart_positions", CHART_POSITIONS, restatements.CHART_PARTITIONS)


def restated_chart(spark: SparkSession, folder: str) -> DataFrame:
    """The chart rows with the winning restatements applied, computed without writing."""
    t = Tables(spark, folder)
    winners = restatements.winning_restatements(t.position_restatements())
    return restatements.apply_restatements(t.chart_positions(), winners)


def prepare_restated_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The market panel prepared from the restated chart table, written and read back."""
    traffic = Tables(spark, folder).channel_traffic()
    p = market.prepare_metrics(restated_chart(spark, folder), traffic)
    path = new_run_dir(spark, "restated_panel") + "/panel"
    write_table(p, path)
    return read_back(spark, path, PANEL)


CHART_HISTORY = _schema(
    "store string, country string, category string, app_id string, date date, position int, score double, visits bigint, installs bigint"
)


def settle_chart_history(spark: SparkSession, folder: str) -> DataFrame:
    """The chart history of record of all markets, written partitioned by store and country."""
    chart, traffic = (spark.read.parquet(table_path(folder, name)) for name in ("chart_positions", "channel_traffic"))
    settled = history.settle_chart_history(
        ingest.split_chart_rows(chart)[0], Tables(spark, folder).position_restatements(), ingest.split_traffic_rows(traffic)[0]
    )
    path = new_run_dir(spark, "chart_history") + "/history"
    write_table(settled, path, partition_by=("store", "country"))
    return read_back(spark, path, CHART_HISTORY)
