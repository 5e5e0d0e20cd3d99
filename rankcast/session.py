"""Session helpers: a local session for tests and tools, and storage locations.

Jobs that write tables put them under one storage root, chosen in this order:
the ``rankcast.storage.dir`` setting, the cluster's ``spark.checkpoint.dir``,
then the session's warehouse folder. All three are shared locations on a
cluster; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession

STORAGE_SETTING = "rankcast.storage.dir"


def local_session(app_name: str = "rankcast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on, UTC time and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the cluster names, or None when it is unset."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def storage_root(spark: SparkSession) -> str:
    """Root folder for the tables, models and stream state the jobs write."""
    configured = spark.conf.get(STORAGE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    # The context's own checkpoint folder is new in every session; the configured one is where the next finds its tables.
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/rankcast"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rankcast"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, naming one under the storage root only if unset."""
    ckpt = checkpoint_dir(spark)
    if ckpt:
        return ckpt
    path = storage_root(spark) + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return f"{storage_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def kept_dir(spark: SparkSession, job: str, folder: str) -> str:
    """The folder in which a job keeps its tables for one input folder, the same in every run."""
    return f"{storage_root(spark)}/kept/{job}-{zlib.crc32(folder.rstrip('/').encode()):08x}"
