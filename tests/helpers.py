from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rankcast.schemas import CHANNEL_TRAFFIC, CHART_POSITIONS

T0 = dt.datetime(2024, 1, 1, 6, 0, 0)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def chart_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Chart rows from (app_id, date, store, country, position, score, category) tuples."""
    out = []
    for i, (app, day, store, country, position, score, category) in enumerate(rows):
        out.append((app, d(day) if day else None, store, country, category, position, score, T0 + dt.timedelta(minutes=i)))
    return spark.createDataFrame(out, CHART_POSITIONS)


def traffic_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Traffic rows from (app_id, date, country, visits, installs, title) tuples."""
    out = []
    for i, (app, day, country, visits, installs, title) in enumerate(rows):
        out.append((app, d(day), country, "organic_search", None, visits, installs, title, T0 + dt.timedelta(days=1, minutes=i)))
    return spark.createDataFrame(out, CHANNEL_TRAFFIC)


def rows_of(df: DataFrame, *cols: str) -> list[tuple]:
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))
