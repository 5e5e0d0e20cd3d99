"""Relational sources read over JDBC, with filters and columns pushed to the database.

``read_market_rows`` reads the two source tables as partitioned JDBC scans
and lets Spark push the market predicates and the projection into each
scan, so only the rows and columns needed leave the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators.market import load_market_rows
from rankcast.schemas import CHANNEL_TRAFFIC, CHART_POSITIONS
from rankcast.sources.tables import conform


def read_sql_source(
    spark: SparkSession,
    url: str,
    table: str | None = None,
    query: str | None = None,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | str | None = None,
    upper_bound: int | str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table or a query result of a relational database as a DataFrame.

    With ``partition_column`` and bounds, Spark reads ``num_partitions``
    ranges in parallel instead of one stream through one connection.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    reader = reader.option("dbtable", table) if table is not None else reader.option("query", query)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_market_rows(
    spark: SparkSession,
    url: str,
    chart_table: str = "chart_positions",
    traffic_table: str = "channel_traffic",
    store: str = "google",
    country: str = "br",
    **options,
) -> DataFrame:
    """One market's chart rows paired with its traffic rows, read from a database."""
    chart = conform(read_sql_source(spark, url, table=chart_table, **options), CHART_POSITIONS, chart_table)
    traffic = conform(read_sql_source(spark, url, table=traffic_table, **options), CHANNEL_TRAFFIC, traffic_table)
    return load_market_rows(chart, traffic, store, country)
