"""Declared schemas of the source tables and of the main outputs."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``"name type, ..."`` text, without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


CHART_POSITIONS = _schema(
    "app_id string, date date, store string, country string, category string, "
    "position int, score double, captured_at timestamp"
)

CHANNEL_TRAFFIC = _schema(
    "app_id string, date date, country string, channel string, campaign string, "
    "visits bigint, installs bigint, title string, loaded_at timestamp"
)

APP_CATALOG = _schema(
    "app_id string, store string, title string, developer string, category string, "
    "released_on date, description string, updated_at timestamp"
)

POSITION_RESTATEMENTS = _schema(
    "restatement_id bigint, app_id string, date date, store string, country string, "
    "category string, position int, score double, op string, restated_at timestamp"
)

FORECAST_REQUESTS = _schema(
    "request_id bigint, requested_at timestamp, store string, country string, "
    "focal_app_id string, competitor_ids array<string>, uplift_pct int"
)

MARKETS = _schema(
    "market_id string, store string, country string, market_name string, "
    "chart_depth int, active boolean"
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "chart_positions": CHART_POSITIONS,
    "channel_traffic": CHANNEL_TRAFFIC,
    "app_catalog": APP_CATALOG,
    "position_restatements": POSITION_RESTATEMENTS,
    "forecast_requests": FORECAST_REQUESTS,
    "markets": MARKETS,
}

PANEL = _schema(
    "app_id string, date date, position int, score double, category string, "
    "visits double, installs double, rank_band string, rating_band string"
)

MARKET_PANEL = _schema(
    "store string, country string, app_id string, date date, position int, score double, "
    "category string, visits double, installs double, rank_band string, rating_band string"
)

FORECAST = _schema(
    "app_id string, uplift_pct int, ds date, step int, yhat double, "
    "yhat_lower double, yhat_upper double, position int"
)
