"""Helpers to compare a job's result with SQL evaluated by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math

import pandas as pd

SOURCE_TABLES = (
    "chart_positions",
    "channel_traffic",
    "app_catalog",
    "position_restatements",
    "forecast_requests",
    "markets",
)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with one view per source table of ``folder``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).df()


def _normalize_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if type(v).__name__ == "NaTType":
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "ndim") and getattr(v, "ndim", 0) == 0 and hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float) and math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_normalize_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_normalize_value(x) for x in v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normalize_value(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    problems: list[str] = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} != {list(expected.columns)}"]
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_key)
    e = sorted(_rows(expected, cols), key=_key)
    if len(a) != len(e):
        problems.append(f"row counts differ: {len(a)} != {len(e)}")
        return problems
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            if not _close(x, y, rel):
                problems.append(f"row {i} column {c}: {x!r} != {y!r}")
                if len(problems) > 10:
                    return problems
    return problems


def spark_result(df) -> pd.DataFrame:
    """Collect a small Spark result as pandas, keeping column order."""
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)
