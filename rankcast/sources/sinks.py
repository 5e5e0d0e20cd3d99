"""Writing result tables and reading them back with their declared types."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic_partitions: bool = True,
    fmt: str = "parquet",
) -> None:
    """Write ``df`` to ``path``; with partitions, overwrite only the partitions written.

    Partitioned writes are rebalanced on the partition columns first, so each
    partition folder gets few files instead of one per task; adaptive
    execution splits a partition value that is too large over several tasks
    and merges small ones, so a very large day or market does not end up in
    one task. Batches of a stateful stream run without adaptive execution,
    which would ignore the hint; there each partition is written by one task.
    """
    if partition_by:
        adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        df = df.hint("rebalance", *partition_by) if adaptive else df.repartition(*partition_by)
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic_partitions and mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str], touched: DataFrame) -> None:
    """Write the new content of every partition in ``touched``, which ``df`` holds in full.

    A partition that is left without rows is overwritten with an empty file,
    as a partitioned write alone would leave its old rows in place. ``df`` is
    read more than once, so pass a checkpointed or written one.
    """
    write_table(df, path, partition_by=partition_by)
    keys = list(partition_by)
    emptied = touched.select(*keys).distinct().join(df.select(*keys).distinct(), keys, "left_anti")
    if emptied.isEmpty():
        return
    files = df.sparkSession.read.schema(df.schema).parquet(path).select(*keys, F.col("_metadata.file_path").alias("file"))
    folders = {unquote(r.file.rpartition("/")[0]) for r in files.join(emptied, keys, "left_semi").select("file").distinct().collect()}
    for folder in sorted(folders):
        df.drop(*keys).limit(0).write.mode("overwrite").parquet(folder)


def read_back(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the given schema, columns in schema order.

    Partition columns take their type from ``schema`` instead of being inferred.
    """
    df = spark.read.format(fmt).schema(schema).load(path)
    return df.select(*[f.name for f in schema.fields])


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV copy with a header, for tools that cannot read Parquet."""
    df.write.mode(mode).option("header", "true").csv(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Append or overwrite a relational table through Spark's JDBC sink."""
    df.write.mode(mode).jdbc(url, table, properties=properties or {})


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path`` read with ``schema``, or None when nothing was written there yet."""
    from pyspark.errors import AnalysisException

    try:
        df = read_back(spark, path, schema, fmt)
        _ = df.schema
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
