"""Read source tables with their declared schema.

Column names are resolved case-insensitively (a feed may spell ``APPID`` or
``appId``); values are compared exactly. A column whose stored type cannot
be widened safely to the declared type is an error, so a feed that changes
type fails loudly instead of being silently cast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankcast.schemas import SOURCE_SCHEMAS

# Stored type -> declared types it may be widened to without loss.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.LongType: (T.DoubleType,),
    T.FloatType: (T.DoubleType,),
    T.DecimalType: (T.DoubleType,),
    T.TimestampNTZType: (T.TimestampType,),
}


class SchemaMismatch(TypeError):
    """A stored column is missing or has a type that does not fit the declared one."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table", strict: bool = False) -> DataFrame:
    """Select the declared columns of ``df`` by case-insensitive name, in declared order.

    With ``strict``, every stored type must equal the declared one; otherwise
    lossless widenings (such as INT to BIGINT) are applied.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        stored = by_lower.get(field.name.lower())
        if stored is None:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        if stored.dataType == field.dataType:
            columns.append(F.col(f"`{stored.name}`").alias(field.name))
            continue
        allowed = () if strict else _WIDENINGS.get(type(stored.dataType), ())
        if not isinstance(field.dataType, allowed):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {stored.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        columns.append(F.col(f"`{stored.name}`").cast(field.dataType).alias(field.name))
    return df.select(*columns)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` conformed to the declared schema of ``name``."""
    return conform(spark.read.parquet(table_path(folder, name)), SOURCE_SCHEMAS[name], name, strict)


class Tables:
    """The product's source tables in one folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def chart_positions(self) -> DataFrame:
        return self.read("chart_positions")

    def channel_traffic(self) -> DataFrame:
        return self.read("channel_traffic")

    def app_catalog(self) -> DataFrame:
        return self.read("app_catalog")

    def position_restatements(self) -> DataFrame:
        return self.read("position_restatements")

    def forecast_requests(self) -> DataFrame:
        return self.read("forecast_requests")

    def markets(self) -> DataFrame:
        return self.read("markets")
