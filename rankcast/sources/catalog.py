"""The app catalog: one current record per app, upserted from scraped metadata.

Merging keeps, per app, the row with the greatest ``updated_at`` and adds
up the number of scraped versions. The merge is associative and
commutative, so applying the scrapes in any order or in any number of
batches gives the same catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankcast.schemas import APP_CATALOG

_COLUMNS = APP_CATALOG.fieldNames()
_REST = [c for c in _COLUMNS if c not in ("app_id", "updated_at")]


def merge_catalog(current: DataFrame | None, scraped: DataFrame) -> DataFrame:
    """The catalog after upserting ``scraped`` rows into ``current`` (None for an empty catalog)."""
    batch = scraped.select(*_COLUMNS, F.lit(1).cast("long").alias("versions"))
    rows = batch if current is None else current.select(*_COLUMNS, "versions").unionByName(batch)
    merged = rows.groupBy("app_id").agg(
        F.max(F.struct("updated_at", *_REST)).alias("latest"),
        F.sum("versions").alias("versions"),
    )
    return merged.select("app_id", *[F.col(f"latest.{c}").alias(c) for c in _COLUMNS if c != "app_id"], "versions").select(
        *_COLUMNS, "versions"
    )


def upsert_catalog(spark, path: str, scraped: DataFrame) -> DataFrame:
    """Merge ``scraped`` into the catalog table at ``path`` by app id, and return it.

    The merged rows are checkpointed before the table is rewritten, since a
    table cannot be overwritten while it is being read.
    """
    from rankcast.session import ensure_checkpoint_dir
    from rankcast.sources.sinks import read_back, read_if_exists, write_table

    schema = T.StructType([*APP_CATALOG.fields, T.StructField("versions", T.LongType())])
    current = read_if_exists(spark, path, schema)
    merged = merge_catalog(current, scraped)
    if current is not None:
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint()
    write_table(merged, path)
    return read_back(spark, path, schema)
